"""Tests for the models on held-out data and on catalogs with known ground truth."""

import os
import random

import numpy as np
import pytest

from tests.support import at, create_df, collect_sorted_rows
from tremorlake.models.forecasts import forecast_counts
from tremorlake.schemas import STATS_SCHEMA

YEAR_2015_MILLIS = 1_420_070_400_000


def area_under_curve(
    positive_scores: list[float], negative_scores: list[float]
) -> float:
    score_diffs = np.subtract.outer(positive_scores, negative_scores)
    return float(np.mean((score_diffs > 0) + 0.5 * (score_diffs == 0)))


def test_forecasts_ignore_years_outside_training_window(spark):
    def run_forecast(extra_counts: dict[int, int]):
        counts_by_region = {
            "steady": [40, 44, 36] * 3,
            "renamed": [90] * 3 + [0] * 6,
            "new": [],
        }
        rows = [
            (region, str(year), count, 4.0, 4.0, 0)
            for region, counts in counts_by_region.items()
            for year, count in [*enumerate(counts, 2015), *extra_counts.items()]
            if count
        ]
        return {
            row[0]: row[3]
            for row in collect_sorted_rows(
                forecast_counts(create_df(spark, rows, STATS_SCHEMA))
            )
        }

    assert run_forecast({}) == run_forecast({2014: 999, 2024: 999, 2025: 999})
    assert run_forecast({}) == pytest.approx({"steady": 40, "renamed": 0}, abs=2)
