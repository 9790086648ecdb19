"""Mergeable sketches stored as ordinary tables: HyperLogLog, top-k, Bloom filter and count-min."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    pmod,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tremorlake.sources.scratch import materialize_with_count

ALL_YEARS = "all"
# 4,096 registers: about 2 KB per sketch and a standard error of 1.6%.
_HLL_BITS = 12

# Bloom filter sizing: 16 bits per key, 6 of them set, for a false positive rate of about 1 in 250.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 6

# Count-min sketch depth and width. For any key distribution, the probability of overestimating
# by more than 0.05% of the total row count is below 0.03%.
COUNTER_ROWS = 4
COUNTER_COLUMNS = 16_384

# Per-task sketches are first merged into this many buckets, so that no task has to merge them all.
_MERGE_LANES = 64


def event_summaries(events: DataFrame) -> DataFrame:
    """Compute `num_rows` and a HyperLogLog sketch `ids` of non-empty IDs per region and year."""
    return events.groupBy("region", "year").agg(
        count("*").alias("num_rows"),
        hll_sketch_agg(nullif("id", lit("")), _HLL_BITS).alias("ids"),
    )


def estimate_distinct_events(summaries: DataFrame) -> DataFrame:
    """Estimate distinct events per region and year, with a per-region rollup under year 'all'.

    `summaries` may come from multiple downloads; an ID that appears in several is counted once.
    """
    return (
        summaries.withColumn("year", explode(array("year", lit(ALL_YEARS))))
        .groupBy("region", "year")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("est_events"),
        )
    )


def frequent_keys(df: DataFrame, key: str, support: float = 0.002) -> DataFrame:
    """Find keys whose fraction of rows exceeds `support`, with `estimate` and the exact `total`.

    Keys below `support / 2` are never returned, and the error is at most `support / 8` of the total.
    Memory use and shuffle size depend only on `support`, not on key cardinality.
    """
    max_tracked = math.ceil(20 / support)
    k = math.ceil(2 / support)
    partial_sketches = df.groupBy(
        (spark_partition_id() % _MERGE_LANES).alias("lane")
    ).agg(
        call_function("approx_top_k_accumulate", col(key), lit(max_tracked)).alias(
            "sketch"
        ),
        count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), lit(max_tracked)).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(k))
    candidates = merged.select(inline(top_k).alias(key, "estimate"), "total")
    return candidates.filter(col("estimate") >= 0.75 * support * col("total"))


def _word_index(key: Column, num_words: int) -> Column:
    return pmod(xxhash64(key), lit(num_words)).alias("word_no")


def _bit_mask(key: Column) -> Column:
    """Build the key's mask within its word. Each 6-bit chunk of a second hash selects one bit."""
    bit_hash = xxhash64(lit("bits"), key)
    positions = [
        shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    one = lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, position) for position in positions],
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter with two bytes per key, as rows of `word_no`, `bits` and `num_words`.

    The filter is blocked: all of a key's bits fall in one word. It can therefore be built with an
    aggregate and probed with a join, and never has to fit on a single machine.
    """
    distinct_keys, num_keys = materialize_with_count(df.select(key).distinct())
    num_words = num_keys // _KEYS_PER_WORD + 1
    return (
        distinct_keys.groupBy(_word_index(col(key), num_words))
        .agg(bit_or(_bit_mask(col(key))).alias("bits"))
        .withColumn("num_words", lit(num_words).cast("bigint"))
        .orderBy("word_no")
    )


def probe_bloom_filter(df: DataFrame, key: str, bloom_filter: DataFrame) -> DataFrame:
    """Add a `may_exist` membership flag, which can have false positives but no false negatives."""
    first_row = bloom_filter.select("num_words").first()
    mask = _bit_mask(col(key))
    return (
        df.select("*", _word_index(col(key), first_row.num_words if first_row else 1))
        .join(bloom_filter, "word_no", "left")
        .select(
            *df.columns,
            col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("may_exist"),
        )
    )


def _explode_key_counters(key: str) -> Column:
    """Emit one row for each count-min counter that the key hashes to."""
    counter_indexes = [
        pmod(xxhash64(lit(row), key), lit(COUNTER_COLUMNS)) + row * COUNTER_COLUMNS
        for row in range(COUNTER_ROWS)
    ]
    return explode(array(*counter_indexes)).alias("counter_no")


def build_count_min_sketch(df: DataFrame, key: str) -> DataFrame:
    """Build a fixed-size count-min sketch (`counter_no`, `count`) of a batch or streaming `df`."""
    return df.select(_explode_key_counters(key)).groupBy("counter_no").count()


def estimate_counts(keys_df: DataFrame, key: str, sketch: DataFrame) -> DataFrame:
    """Return one count-min `estimate` per distinct key, never below its true count."""
    # Safe to broadcast: the sketch has at most COUNTER_ROWS * COUNTER_COLUMNS rows for any input.
    return (
        keys_df.select(key, _explode_key_counters(key))
        .join(broadcast(sketch), "counter_no", "left")
        .groupBy(key)
        .agg(F.min(coalesce("count", lit(0))).alias("estimate"))
    )
