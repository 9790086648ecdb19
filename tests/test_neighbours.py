"""Tests for spatiotemporal neighbour searches on earthquake swarms, against pairwise reference SQL."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import udf

from tests.support import (
    format_timestamp,
    get_executed_plan,
    make_raw_row,
    write_dataset,
)
from tremorlake.analyses import aftershocks
from tremorlake.functions.instants import DAY_MILLIS, HOUR_MILLIS, WEEK_MILLIS
from tremorlake.operators.earthquakes import located_earthquakes
from tremorlake.sources.dataset import read_catalog

START_MILLIS = 1_672_000_000_000


def generate_swarm(rng, size, latitude, longitude, degrees, millis, start=START_MILLIS):
    for _ in range(size):
        lon = longitude + rng.uniform(-degrees, degrees)
        yield {
            "latitude": round(min(90, latitude + rng.uniform(-degrees, degrees)), 4),
            "longitude": round((lon + 180) % 360 - 180, 4),
            "event_time": format_timestamp(start + rng.randint(0, millis)),
            "mag": round(min(9, 3 + rng.expovariate(0.8)), 1),
            "net": rng.choice(["aa", "aa", "aa", "bb", "cc", ""]),
        }


@pytest.fixture(scope="module")
def swarms(tmp_path_factory):
    rng = random.Random(8)
    events = [
        *generate_swarm(rng, 250, 10, 20, degrees=0.5, millis=40 * DAY_MILLIS),
        *generate_swarm(
            rng,
            120,
            10,
            20,
            degrees=0.01,
            millis=60_000,
            start=START_MILLIS + WEEK_MILLIS,
        ),
        *generate_swarm(rng, 60, 10, 20, degrees=0, millis=0),
        *generate_swarm(rng, 100, -30, 180, degrees=0.15, millis=3 * DAY_MILLIS),
        *generate_swarm(rng, 60, 89.95, 0, degrees=0.1, millis=HOUR_MILLIS),
        *generate_swarm(
            rng, 30, 0, 0, degrees=0.05, millis=2 * DAY_MILLIS, start=-DAY_MILLIS
        ),
    ]
    # Boundary cases: time lags exactly at each window limit and 1 ms past it.
    for limit in (16_000, DAY_MILLIS, WEEK_MILLIS, 30 * DAY_MILLIS):
        for lag in (0, limit, limit + 1):
            events += generate_swarm(
                rng, 1, 50, 50, degrees=0, millis=0, start=START_MILLIS + lag
            )
            events[-1] |= {"mag": 6, "net": f"n{lag}"}
    ids = rng.sample(range(len(events)), len(events))
    rows = [make_raw_row(id=f"e{n}", **event) for n, event in zip(ids, events)]
    return write_dataset(tmp_path_factory.mktemp("swarms"), quake_catalog=rows)


def test_decluster_evaluates_each_earthquake_once_and_reuses_exchange(
    spark, swarms, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda mag: call_count.add(1) or mag, "double")
    quakes = located_earthquakes(read_catalog(spark, swarms))
    result = aftershocks.decluster(quakes.withColumn("mag", counting_udf("mag")))
    assert len(result.collect()) == call_count.value
    assert "ReusedExchange" in get_executed_plan(result)
