"""Sessionization of the form and lookup logs, including visitors' lookups of their own reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tremorlake.functions.fields import row_key
from tremorlake.functions.instants import SECOND_MICROS, floor_div
from tremorlake.operators.forms import validate_submissions
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.lookups import validate_requests
from tremorlake.sources.scratch import materialize

SESSION_GAP_MINUTES = 30

_SLOT = ["visitor_id", "slot"]
_SESSION = ["visitor_id", "started"]


def build_visitor_sessions(
    forms: DataFrame, requests: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per session of a known visitor, splitting on gaps longer than `gap_minutes`.

    Invalid and duplicate actions are included. `num_own_lookups` counts valid lookups of a key
    submitted strictly earlier in an accepted form of the same session.

    A time bucket of `gap_minutes` cannot contain a session break, so actions are pre-aggregated to
    one row per visitor and bucket. This avoids skew from bots that account for much of the log.
    """
    gap_micros = gap_minutes * 60 * SECOND_MICROS

    def bucket_actions(
        df: DataFrame, time_col: str, *extra_cols: Column | str
    ) -> DataFrame:
        micros = unix_micros(time_col)
        actions = df.filter(col("visitor_id").isNotNull() & micros.isNotNull())
        return actions.select(
            "visitor_id",
            floor_div(micros, gap_micros).alias("slot"),
            micros.alias("at"),
            *extra_cols
        )

    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    is_same_session = (
        col("first") - lag("last").over(visitor_window) <= gap_micros
    ).eqNullSafe(True)
    buckets = materialize(
        bucket_actions(forms, "received_at", lit(True).alias("is_form"))
        .unionByName(
            bucket_actions(requests, "requested_at", lit(False).alias("is_form"))
        )
        .groupBy(*_SLOT)
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            count_if("is_form").alias("num_forms"),
            count_if(~col("is_form")).alias("num_lookups"),
        )
        .withColumn("started", when(~is_same_session, col("first")))
        .withColumn("started", F.max("started").over(visitor_window))
    )

    sessions = buckets.select(*_SLOT, "started")
    submissions = bucket_actions(
        validate_submissions(forms)[0], "received_at", row_key()
    )
    first_submissions = (
        submissions.join(sessions, _SLOT)
        .groupBy(*_SESSION, "region_year")
        .agg(F.min("at").alias("reported_at"))
    )
    lookups = bucket_actions(
        validate_requests(requests)[0], "requested_at", "region_year"
    )
    own_lookups = (
        lookup_join(
            lookups.join(sessions, _SLOT), first_submissions, [*_SESSION, "region_year"]
        )
        .filter(col("reported_at") < col("at"))
        .select(*_SESSION, lit(True).alias("is_own"))
    )
    return (
        buckets.unionByName(own_lookups, allowMissingColumns=True)
        .groupBy("visitor_id", timestamp_micros("started").alias("started_at"))
        .agg(
            timestamp_micros(F.max("last")).alias("ended_at"),
            F.sum("num_forms").alias("num_forms"),
            F.sum("num_lookups").alias("num_lookups"),
            count("is_own").alias("num_own_lookups"),
        )
    )
