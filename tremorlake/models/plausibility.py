"""Plausibility scoring for submitted earthquake reports.

Five checks each give a plausibility from 0 to 1, and a form's score is one minus their product.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tremorlake.functions.fields import row_key
from tremorlake.functions.instants import utc_day
from tremorlake.operators.earthquakes import MAX_MAGNITUDE, MIN_MAGNITUDE
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.ordered import sum_before, with_window_columns
from tremorlake.sources.scratch import materialize

# A magnitude is fully plausible if this fraction of the region's events is at least as extreme.
USUAL_TAIL = 0.02
# Pseudo-count for smoothing a region's magnitude distribution towards the global distribution.
PRIOR_EVENTS = 20
# A year is fully plausible if its event count reaches this fraction of the peak year's count.
USUAL_YEAR_SHARE = 0.05
USUAL_FORMS_PER_DAY = 5
UNKNOWN_REGION = REPEATED_FORM = 0.1
# Forms scoring at or above this threshold get a `reason`.
SUSPECT_SCORE = 0.5

CHECKS = ["region", "year", "magnitude", "sender", "repeat"]

_FIRST_BIN = 10 * MIN_MAGNITUDE - 1
_LAST_BIN = 10 * MAX_MAGNITUDE + 1


def plausibility_scores(submissions: DataFrame, events: DataFrame) -> DataFrame:
    """Score each accepted form against catalog `events`, from 0 (plausible) to 1 (implausible).

    The checks cover the catalog's support for the region, the year and the magnitude in that
    region, the sender's submission count so far that day, and duplicates among those submissions.
    Each has a `..._plausibility` column, and `reason` names the least plausible check of a suspect
    form. Scores never depend on forms received later.
    """
    counts = materialize(
        events.filter(col("mag").between(MIN_MAGNITUDE, MAX_MAGNITUDE))
        .groupBy("region", col("year").cast("int").alias("year"), _magnitude_bin("mag"))
        .count()
    )
    forms = submissions.select(
        "*", _magnitude_bin("magnitude"), utc_day(col("received_at")).alias("day")
    )
    scored = _check_senders(
        _check_years(_check_magnitudes(forms, counts), counts), forms
    )

    plausibilities = [col(f"{check}_plausibility") for check in CHECKS]
    score = 1 - aggregate(
        array(*plausibilities), lit(1.0), lambda acc, value: acc * value
    )
    named_checks = zip(plausibilities, map(lit, CHECKS))
    worst_check = least(
        *[
            struct(value.alias("value"), name.alias("check"))
            for value, name in named_checks
        ]
    )
    return scored.select(
        "submission_id",
        row_key(),
        "magnitude",
        score.alias("score"),
        when(score >= SUSPECT_SCORE, worst_check["check"]).alias("reason"),
        *plausibilities,
    )


def _magnitude_bin(column: str) -> Column:
    """Bin magnitudes in steps of 0.1, with an underflow and an overflow bin."""
    tenths = greatest(least(col(column) * 10, lit(_LAST_BIN)), lit(_FIRST_BIN))
    return F.round(tenths).cast("int").alias("bin")


def _cap_at_one(value: Column) -> Column:
    return least(value, lit(1.0))


def _check_magnitudes(forms: DataFrame, counts: DataFrame) -> DataFrame:
    def build_histograms(*keys: str) -> DataFrame:
        bins = counts.groupBy(*keys, "bin").agg(F.sum("count").alias("count"))
        return bins.groupBy(*keys).agg(
            collect_list(struct("bin", "count")).alias("bins")
        )

    def count_events(bins: str, predicate) -> Column:
        total = aggregate(
            bins,
            lit(0.0),
            lambda acc, entry: acc
            + entry["count"] * predicate(entry["bin"]).cast("int"),
        )
        return coalesce(total, lit(0.0))

    def tail_probability(predicate) -> Column:
        prior = (count_events("all_bins", predicate) + 0.5) / (col("all_events") + 1)
        return (count_events("bins", predicate) + PRIOR_EVENTS * prior) / (
            col("region_events") + PRIOR_EVENTS
        )

    form_bin = col("bin")
    region_events = col("region_events")
    # A histogram has at most 123 entries. Each distinct (region, bin) pair is scored only once.
    region_bins = (
        forms.select("region", "bin")
        .distinct()
        .join(build_histograms("region"), "region", "left")
        .withColumn("all_bins", build_histograms().scalar())
        .withColumn("region_events", count_events("bins", isnotnull))
        .withColumn("all_events", count_events("all_bins", isnotnull))
    )
    min_tail = least(
        tail_probability(lambda x: x >= form_bin),
        tail_probability(lambda x: x <= form_bin),
    )
    plausibilities = region_bins.select(
        "region",
        "bin",
        ((region_events + UNKNOWN_REGION) / (region_events + 1)).alias(
            "region_plausibility"
        ),
        _cap_at_one(min_tail / USUAL_TAIL).alias("magnitude_plausibility"),
    )
    return lookup_join(forms, plausibilities, ["region", "bin"])


def _check_years(forms: DataFrame, counts: DataFrame) -> DataFrame:
    yearly_counts = counts.groupBy("year").agg(F.sum("count").alias("year_events"))
    threshold = USUAL_YEAR_SHARE * yearly_counts.agg(F.max("year_events")).scalar()
    year, received_year = col("year"), F.year("day")
    coverage = _cap_at_one(coalesce("year_events", lit(0)) / threshold)
    plausibility = (
        when(year > received_year, 0.0)
        .when(year == received_year, 1.0)
        .otherwise(coverage)
    )
    # Safe to broadcast: years have four digits, so there are at most 10,000 of them.
    return forms.join(broadcast(yearly_counts), "year", "left").withColumn(
        "year_plausibility", plausibility
    )


def _check_senders(scored: DataFrame, forms: DataFrame) -> DataFrame:
    sender_key = ["visitor_id", "day"]
    order_by = ["received_at", "submission_id"]
    duplicate_key = [*sender_key, "region", "year", "magnitude"]
    with_sender = forms.filter(col("visitor_id").isNotNull())
    first_submissions = with_sender.groupBy(*duplicate_key).agg(
        F.min(struct(*order_by)).alias("first"), count("*").alias("copies")
    )
    running_counts = with_sender.select(*sender_key, *order_by, lit(1).alias("one"))
    running_counts = with_window_columns(
        running_counts, sender_key, order_by, earlier=sum_before("one")
    )
    over_limit = running_counts.filter(col("earlier") >= USUAL_FORMS_PER_DAY).select(
        "submission_id", "earlier"
    )
    scored = lookup_join(
        scored, first_submissions.filter(col("copies") > 1), duplicate_key, "left"
    )
    is_duplicate = col("submission_id") != col("first.submission_id")
    num_submitted = col("earlier") + 1
    return scored.join(over_limit, "submission_id", "left").withColumns(
        {
            "sender_plausibility": coalesce(
                USUAL_FORMS_PER_DAY / num_submitted, lit(1.0)
            ),
            "repeat_plausibility": when(is_duplicate, REPEATED_FORM).otherwise(1.0),
        }
    )
