"""Fuzzy name matching within an edit distance of two, without a cross join.

Short names are matched on deletion variants: two names can only match if deleting up to two
characters from each yields the same string (Bocek et al., 2007). Long names would have too many
variants, so they are split into three segments. Two edits must leave one segment intact and near
its original position (Li et al., 2011), which serves as the blocking key. Large blocks are searched
again on the remaining text, after removing that segment and the block's common prefix and suffix.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    explode,
    floor,
    greatest,
    left,
    levenshtein,
    lit,
    overlay,
    reverse,
    sequence,
    split,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tremorlake.operators.joins import repartition_across_tasks, shuffle_join
from tremorlake.sources.scratch import materialize

MAX_EDITS = 2
_MAX_SHORT_NAME_LENGTH = 40
_NUM_SEGMENTS = MAX_EDITS + 1
_LARGE_BLOCK_THRESHOLD = 32


def fuzzy_match_names(
    queries: DataFrame, known: DataFrame, every: bool = False
) -> DataFrame:
    """Find the known names within two edits of each distinct `text` in `queries`.

    `known` has the `text` to compare, the `name` to return and its `weight`. The result has
    `text`, `name`, `weight` and `distance`, and may contain duplicates. Set `every` to return all
    matches. Otherwise, among names that differ from a query at the same positions, only the one
    with the highest weight is guaranteed to be returned, with ties broken by ascending name.
    """
    return (
        generate_candidate_pairs(queries, known, every)
        .select(
            "text",
            "known.name",
            (-col("known.lightness")).alias("weight"),
            levenshtein("text", "known.text", MAX_EDITS).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )


def generate_candidate_pairs(
    queries: DataFrame, known: DataFrame, every: bool = False
) -> DataFrame:
    """Generate the candidate (`text`, `known`) pairs for `fuzzy_match_names` to compare."""
    # `rest` is the text left to match; `context` is the blocking key for the parts already removed.
    initial_columns = [
        lit(0).cast("bigint").alias("context"),
        col("text").alias("rest"),
    ]
    queries = queries.select("text", *initial_columns)
    known = known.select(
        struct((-col("weight")).alias("lightness"), "name", "text").alias("known"),
        *initial_columns
    )
    candidates = []
    while True:
        candidates.append(_short_name_candidates(queries, known, every))
        queries = _probe_segments(queries)
        known = _index_segments(known)
        large_blocks = materialize(
            known.groupBy("context")
            .count()
            .filter(col("count") > _LARGE_BLOCK_THRESHOLD)
        )
        small_block_names = shuffle_join(known, large_blocks, "context", "left_anti")
        candidates.append(
            shuffle_join(queries, small_block_names, "context").select("text", "known")
        )
        if large_blocks.isEmpty():
            return reduce(DataFrame.unionByName, candidates)
        known = shuffle_join(known, large_blocks, "context", "left_semi")
        for _ in ("start", "end"):
            queries, known = _strip_common_prefix_and_reverse(queries, known)
        queries = materialize(queries.distinct())
        known = materialize(known)


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return explode(sequence(lit(first), lit(last)))


def _deletion_variants(names: DataFrame, max_length: int) -> DataFrame:
    """Generate all variants with up to two characters deleted. Positions past the end are no-ops."""
    length = F.length("rest")
    after_first_deletion = overlay("rest", lit(""), "first", 1)
    return (
        repartition_across_tasks(names.filter(length <= max_length), "context", "rest")
        .withColumns({"length": length})
        .withColumn("first", _explode_range(1, length + 1))
        .withColumn("second", _explode_range(col("first"), greatest("first", length)))
        .withColumn("remainder", overlay(after_first_deletion, lit(""), "second", 1))
    )


def _short_name_candidates(
    queries: DataFrame, known: DataFrame, every: bool
) -> DataFrame:
    join_keys = ["context", "remainder"]
    known = _deletion_variants(known, _MAX_SHORT_NAME_LENGTH)
    if not every:
        # Keep one name per variant and pair of deletion positions to bound the join fan-out.
        known = known.groupBy(*join_keys, "length", "first", "second").agg(
            F.min("known").alias("known")
        )
    # Hash the join keys to reduce shuffle size. A collision only adds an extra candidate pair.
    key_hash = xxhash64(*join_keys).alias("hash")
    query_variants = _deletion_variants(
        queries, _MAX_SHORT_NAME_LENGTH + MAX_EDITS
    ).select("text", key_hash)
    return shuffle_join(query_variants, known.select("known", key_hash), "hash").select(
        "text", "known"
    )


def _move_segment_to_context(shift: Column | int) -> list[Column]:
    """Remove a segment from `rest` and hash it into `context`.

    The segment is located by its index `segment` in a name of `length`, offset by `shift`.
    """
    length = col("length")
    segment = col("segment")
    start, end = (
        floor(length * n / _NUM_SEGMENTS).cast("int") for n in (segment, segment + 1)
    )
    segment_span = (start + shift + 1, end - start)
    context = xxhash64("context", length, segment, substring("rest", *segment_span))
    return [
        context.alias("context"),
        overlay("rest", lit(""), *segment_span).alias("rest"),
    ]


def _index_segments(known: DataFrame) -> DataFrame:
    return (
        known.withColumn("length", F.length("rest"))
        .filter(col("length") > _MAX_SHORT_NAME_LENGTH)
        .withColumn("segment", _explode_range(0, MAX_EDITS))
        .select("known", *_move_segment_to_context(0))
    )


def _probe_segments(queries: DataFrame) -> DataFrame:
    """Generate the segment blocking keys to probe for each long query.

    In any match, some intact segment has no more edits on each side than it has segments there.
    """
    length = F.length("rest")
    segment = col("segment")
    shift = col("shift")
    return (
        queries.filter(length > _MAX_SHORT_NAME_LENGTH - MAX_EDITS)
        .withColumn("length", _explode_range(length - MAX_EDITS, length + MAX_EDITS))
        .withColumn("segment", _explode_range(0, MAX_EDITS))
        .withColumn("shift", _explode_range(-segment, segment))
        .filter(F.abs(length - col("length") - shift) <= MAX_EDITS - segment)
        .select("text", *_move_segment_to_context(shift))
    )


def _strip_common_prefix_and_reverse(
    queries: DataFrame, known: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Strip the prefix shared by all known names in a block and reverse the remaining text.

    A query without that exact prefix yields one row for each of its prefixes within two edits of it.
    """
    min_chars, max_chars = (split(agg_func("rest"), "") for agg_func in (F.min, F.max))
    char_matches = array_append(
        zip_with(min_chars, max_chars, Column.eqNullSafe), lit(False)
    )
    common_prefix = left(
        F.min("rest"), (array_position(char_matches, False) - 1).cast("int")
    )
    prefixes = materialize(known.groupBy("context").agg(common_prefix.alias("start")))

    def reverse_suffix(offset: Column) -> Column:
        return reverse(substring("rest", offset + 1, F.length("rest"))).alias("rest")

    prefix_length = F.length("start")
    offset = col("cut")
    tolerance = when(col("rest").startswith(col("start")), 0).otherwise(MAX_EDITS)
    queries = (
        shuffle_join(queries, prefixes, "context")
        .withColumn(
            "cut",
            _explode_range(
                greatest(prefix_length - tolerance, lit(0)), prefix_length + tolerance
            ),
        )
        .filter(levenshtein(left("rest", offset), "start", MAX_EDITS) >= 0)
        .select("text", "context", reverse_suffix(offset))
    )
    known = shuffle_join(known, prefixes, "context")
    return queries, known.select("known", "context", reverse_suffix(prefix_length))
