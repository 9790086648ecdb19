"""Skew-safe window computations over groups of any size.

A Spark window processes each group in a single task, which fails when the data is skewed towards
one region, key or topic partition. This module range-partitions rows into evenly sized slices
along the sort order. The window runs within each slice, and contributions from other slices come
from partial aggregates of the few groups at slice boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tremorlake.functions.evaluation import ROW_BITS
from tremorlake.sources.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    `summarize` computes a group's partial aggregate within one slice. `over` is applied both to a
    slice's rows and to a group's partial aggregates, and `merge` combines the two results.
    """

    column: str
    summarize: Callable[[Column, Column], Column]
    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = coalesce


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(column: str) -> SlicedWindowFunction:
    """Sum `column` over the group's preceding rows, defaulting to 0."""
    return SlicedWindowFunction(
        column,
        summarize=lambda value, order: F.sum(value),
        over=lambda value, window: F.sum(value).over(_preceding_rows(window)),
        merge=lambda local_sum, prior_sum: coalesce(local_sum, lit(0))
        + coalesce(prior_sum, lit(0)),
    )


def group_sum(column: str) -> SlicedWindowFunction:
    """Sum `column` over the whole group."""
    return SlicedWindowFunction(
        column,
        summarize=lambda value, order: F.sum(value),
        over=lambda value, window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        merge=lambda local_sum, total_sum: coalesce(total_sum, local_sum),
    )


def last_before(column: str) -> SlicedWindowFunction:
    """Get the last non-null value of `column` in the group's preceding rows."""
    return SlicedWindowFunction(
        column,
        summarize=lambda value, order: max_by(value, when(value.isNotNull(), order)),
        over=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_rows(window)
        ),
    )


def next_value(column: str) -> SlicedWindowFunction:
    """Get the value from the group's next row, like `lead`. `column` must not contain nulls."""
    return SlicedWindowFunction(
        column, min_by, over=lambda value, window: lead(value).over(window)
    )


def with_window_columns(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    **window_funcs: SlicedWindowFunction,
) -> DataFrame:
    """Add a column per window function, partitioned by non-null `keys` in ascending `order`.

    Rows that tie on `order` are never split across slices, so it should be unique within a group.
    """
    sliced = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(_SLICE_COLUMN, *keys).orderBy(*order)
    local_results = sliced.withColumns(
        {
            name: func.over(col(func.column), slice_window)
            for name, func in window_funcs.items()
        }
    )
    contributions = broadcast(
        _cross_slice_contributions(sliced, keys, order, window_funcs)
    )
    merged_columns = [
        func.merge(col(name), col("_carried")[name]).alias(name)
        for name, func in window_funcs.items()
    ]
    return local_results.join(contributions, [_SLICE_COLUMN, *keys], "left").select(
        *df.columns, *merged_columns
    )


def _cross_slice_contributions(
    sliced: DataFrame,
    keys: list[str],
    order: list[str],
    window_funcs: dict[str, SlicedWindowFunction],
) -> DataFrame:
    """Compute cross-slice results for each slice's first and last group (up to two rows per slice)."""
    group_key = struct(*keys)
    boundary_groups = (
        sliced.groupBy(_SLICE_COLUMN)
        .agg(array(F.min(group_key), F.max(group_key)).alias("_ends"))
        .select(_SLICE_COLUMN, inline("_ends"))
    )
    partial_aggregates = (
        sliced.join(broadcast(boundary_groups), [_SLICE_COLUMN, *keys], "left_semi")
        .groupBy(_SLICE_COLUMN, *keys)
        .agg(
            *[
                func.summarize(col(func.column), struct(*order)).alias(name)
                for name, func in window_funcs.items()
            ]
        )
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    contributions = [
        func.over(col(name), cross_slice_window).alias(name)
        for name, func in window_funcs.items()
    ]
    return partial_aggregates.select(
        _SLICE_COLUMN, *keys, struct(*contributions).alias("_carried")
    )


def with_ordered_ids(df: DataFrame, *order: Column | str) -> DataFrame:
    """Sort by a unique `order`, add an increasing, non-consecutive ID `number`, and materialize.

    Selecting the top-ranked row then becomes an integer `min`, which Spark computes without a sort.
    """
    return materialize(
        df.orderBy(*order).withColumn("number", monotonically_increasing_id())
    )


def estimate_id_quantiles(
    df: DataFrame, num_rows: int, quantiles: list[float]
) -> list[int]:
    """Estimate quantiles of the IDs assigned by `with_ordered_ids` without scanning the data.

    Relies on each input file holding one slice of the sort order, with slices of similar size.
    """
    num_slices = max(len(df.inputFiles()), 1)
    positions = (divmod(quantile * num_slices, 1) for quantile in quantiles)
    return [
        int(slice_id) * 2**ROW_BITS + int(fraction * num_rows / num_slices)
        for slice_id, fraction in positions
    ]


def with_positions(df: DataFrame, key: str, *order: Column | str) -> DataFrame:
    """Add each row's zero-based `position` within its non-null `key` group, and the `group_size`.

    The input is read twice, to sample slice boundaries and to sort, and then materialized. Rows
    that tie on `order` are positioned arbitrarily but stay in the same slice.
    """
    sliced = with_ordered_ids(df, key, *order).withColumn(
        _SLICE_COLUMN, shiftright("number", ROW_BITS)
    )
    slice_stats = sliced.groupBy(key, _SLICE_COLUMN).agg(
        F.max("number").alias("last"), count("*").alias("n")
    )
    group_window = Window.partitionBy(key)
    offsets = slice_stats.select(
        key,
        _SLICE_COLUMN,
        (F.sum("n").over(group_window.orderBy(_SLICE_COLUMN)) - col("last") - 1).alias(
            "shift"
        ),
        F.sum("n").over(group_window).alias("group_size"),
    )
    position = (col("number") + col("shift")).alias("position")
    return sliced.join(offsets, [key, _SLICE_COLUMN]).select(
        *df.columns, position, "group_size"
    )


def exact_percentiles(
    df: DataFrame, keys: list[str], column: str, **quantiles: float
) -> DataFrame:
    """Compute each group's `size` and the named percentiles, using linear interpolation.

    Unlike Spark's `percentile`, this does not hold all of a group's distinct values in one task.
    """
    value_counts = df.groupBy(*keys, column).agg(count("*").alias("copies"))
    ranked = with_window_columns(
        value_counts,
        keys,
        [column],
        rank=sum_before("copies"),
        size=group_sum("copies"),
    )

    def get_value_at(position: Column) -> Column:
        covers_position = (col("rank") <= position) & (
            position < col("rank") + col("copies")
        )
        return F.max(when(covers_position, col(column)))

    def compute_percentile(quantile: float) -> Column:
        position = quantile * (col("size") - 1)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return least(lower + (upper - lower) * F.max(position % 1), upper)

    return ranked.groupBy(*keys).agg(
        F.max("size").alias("size"),
        *[
            compute_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
    )


def sum_over_spans(
    points: DataFrame,
    intervals: DataFrame,
    keys: list[str],
    point_id: str,
    weights: list[str],
) -> DataFrame:
    """For each point, sum the `weights` of the intervals that share its keys and contain it.

    An interval contains a point if `start <= at <= end`. Instead of a range join, a single
    sweep-line pass adds each weight at the interval's start and subtracts it after its end.
    """
    start_phase, point_phase, end_phase = 0, 1, 2

    def make_endpoint(position_col: str, phase: int, sign: int) -> Column:
        deltas = [(sign * col(name)).alias(f"_{name}") for name in weights]
        return struct(
            col(position_col).alias("at"), lit(phase).alias("_phase"), *deltas
        )

    endpoints = (
        intervals.select(
            *keys,
            inline(
                array(
                    make_endpoint("start", start_phase, 1),
                    make_endpoint("end", end_phase, -1),
                )
            ),
        )
        .groupBy(*keys, "at", "_phase")
        .agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in weights])
    )
    sweep_events = points.withColumn("_phase", lit(point_phase)).unionByName(
        endpoints, allowMissingColumns=True
    )
    running_sums = {name: sum_before(f"_{name}") for name in weights}
    return (
        with_window_columns(
            sweep_events, keys, ["at", "_phase", point_id], **running_sums
        )
        .filter(col("_phase") == point_phase)
        .select(*points.columns, *weights)
    )
