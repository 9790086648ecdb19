import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tremorlake.operators import ordered


@pytest.fixture(autouse=True)
def many_slices(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def generate_skewed_keys(rng: random.Random, size: int) -> list[str]:
    return [
        rng.choice(["hot", "hot", "warm", f"k{rng.randint(0, 60)}"])
        for _ in range(size)
    ]


def test_window_columns_span_partition_boundaries(spark):
    rng = random.Random(3)
    # Keep `mark` sparse so that it is entirely null in some partitions.
    rows = [
        (key, n, rng.choice([None, -1, 5]), n if rng.random() < 0.01 else None)
        for n, key in enumerate(generate_skewed_keys(rng, 600))
    ]
    result = ordered.with_window_columns(
        create_df(
            spark,
            rng.sample(rows, len(rows)),
            "key string, n int, amount int, mark int",
        ),
        ["key"],
        ["n"],
        earlier=ordered.sum_before("amount"),
        total=ordered.group_sum("n"),
        last_mark=ordered.last_before("mark"),
        next_n=ordered.next_value("n"),
    )
    expected = []
    for row in rows:
        group = [other for other in rows if other[0] == row[0]]
        preceding, following = group[: group.index(row)], group[group.index(row) + 1 :]
        marks = [other[3] for other in preceding if other[3] is not None]
        sums = sum(other[2] or 0 for other in preceding), sum(
            other[1] for other in group
        )
        expected.append(
            (
                *row,
                *sums,
                marks[-1] if marks else None,
                following[0][1] if following else None,
            )
        )
    assert set(collect_sorted_rows(result)) == set(expected)


def test_exact_percentiles_match_numpy_interpolation(spark):
    rng = random.Random(4)
    rows = [(key, rng.randint(-20, 90) / 10) for key in generate_skewed_keys(rng, 900)]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    probabilities = {"low": 0.0, "middle": 0.5, "high": 0.99, "top": 1.0}
    df = create_df(spark, rows, "key string, value double")
    expected = [
        (key, len(group), *np.quantile(group, list(probabilities.values())).tolist())
        for key, group in sorted(groups.items())
    ]
    percentiles = ordered.exact_percentiles(df, ["key"], "value", **probabilities)
    assert_same_rows(collect_sorted_rows(percentiles), expected)


def test_sum_over_spans_uses_inclusive_bounds(spark):
    rng = random.Random(5)
    points = [
        (key, n, rng.randint(0, 40))
        for n, key in enumerate(generate_skewed_keys(rng, 300))
    ]
    starts = [(key, rng.randint(0, 40)) for key in generate_skewed_keys(rng, 300)]
    spans = [
        (key, start, start + rng.randint(0, 3), rng.randint(0, 2))
        for key, start in starts
    ]
    result = ordered.sum_over_spans(
        create_df(spark, points, "key string, n int, at int"),
        create_df(spark, spans, "key string, start int, end int, weight int"),
        ["key"],
        "n",
        ["weight"],
    )
    assert set(collect_sorted_rows(result)) == {
        (
            key,
            n,
            position,
            sum(
                w for k, start, end, w in spans if k == key and start <= position <= end
            ),
        )
        for key, n, position in points
    }


def test_group_positions_are_consecutive_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    group_sizes = {"a": 1, "hot": 700, "z": 99}
    expected = [
        (key, -n, n, size) for key, size in group_sizes.items() for n in range(size)
    ]
    df = create_df(spark, [row[:2] for row in expected], "key string, value int")
    assert set(
        collect_sorted_rows(ordered.with_positions(df, "key", df["value"].desc()))
    ) == set(expected)


def test_estimated_id_quantiles_are_within_tolerance(spark):
    df = ordered.with_ordered_ids(
        spark.range(8_000).selectExpr("-id AS value"), "value"
    )
    probabilities = [0.01, 0.16, 0.4]
    quantiles = ordered.estimate_id_quantiles(df, 8_000, probabilities)
    fractions_below = [
        df.filter(df["number"] < quantile).count() / 8_000 for quantile in quantiles
    ]
    assert len(df.inputFiles()) > 1 and fractions_below == pytest.approx(
        probabilities, rel=0.3
    )
