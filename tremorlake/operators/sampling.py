"""Deterministic random sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)


def _deterministic_exponential(*inputs: Column | str) -> Column:
    """Derive an exponentially distributed value from a hash of `inputs`."""
    return -log((shiftrightunsigned(xxhash64(*inputs), 11) + 1) / 2.0**53)


def stratified_sample(
    df: DataFrame, strata: list[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows per stratum (all if it has fewer) and add a sampling `weight`.

    Each row gets an exponential arrival time, and the earliest rows are selected. Times are derived
    from a row hash, so the sample is stable across reruns and executor loss. Duplicates are sampled
    individually: with `c` copies remaining, the next arrives at `c` times the rate of a single row.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    stratum_totals = row_counts.groupBy(*strata).agg(F.sum("_copies").alias("_total"))
    row_hash = xxhash64(lit(seed), to_json(struct(*df.columns)))

    def compute_arrival_time(copy_index: Column) -> Column:
        return aggregate(
            sequence(lit(0), copy_index),
            lit(0.0),
            lambda acc, i: acc
            + _deterministic_exponential("_content", i) / (col("_copies") - i),
        )

    arrival_window = Window.partitionBy(*strata).orderBy("_arrival", *df.columns)
    sampled = (
        row_counts.withColumn("_content", row_hash)
        .withColumn(
            "_copy", explode(sequence(lit(0), least("_copies", lit(sample_size)) - 1))
        )
        .withColumn("_arrival", compute_arrival_time(col("_copy")))
        .withColumn("_rank", row_number().over(arrival_window))
        .filter(col("_rank") <= sample_size)
    )
    weight = col("_total") / least("_total", lit(sample_size))
    return sampled.join(stratum_totals, strata).select(
        *df.columns, weight.alias("weight")
    )
