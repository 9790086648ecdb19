"""Root resolution and connected components at any depth, in a logarithmic number of joins.

Each pass is materialized to shared storage, so losing an executor recomputes at most that pass.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
)

from tremorlake.sources.scratch import materialize, materialize_measured

_JUMPS_PER_PASS = 3


def _jump_pointers(walking: DataFrame, ahead: DataFrame) -> DataFrame:
    """Advance each `root` pointer in `walking` to the node that its target points to in `ahead`."""
    next_pointers = ahead.toDF("root", "next_root", "next_steps", "next_arrived")
    return walking.join(next_pointers, "root", "left").select(
        "node",
        coalesce("next_root", "root").alias("root"),
        (col("steps") + coalesce("next_steps", lit(0))).alias("steps"),
        coalesce("next_arrived", lit(True)).alias("arrived"),
    )


def resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve `links` (one `parent` per `node`) to roots, returning `node`, `root` and `steps`.

    A root is a node without a parent. Nodes that are in a cycle or lead into one are excluded.
    Each pointer-jumping pass quadruples the distance covered by the unresolved nodes.
    """
    unresolved = links.select(
        "node", col("parent").alias("root"), lit(1).cast("bigint").alias("steps")
    ).withColumn("arrived", lit(False))
    resolved: list[DataFrame] = []
    while True:
        pointers = reduce(DataFrame.unionByName, [unresolved, *resolved])
        # Stop if all nodes resolve, or if none does: depths are contiguous, so only cycles remain.
        advanced, should_continue = materialize_measured(
            reduce(_jump_pointers, [pointers] * _JUMPS_PER_PASS, unresolved),
            bool_or("arrived") & ~bool_and("arrived"),
        )
        resolved.append(advanced.filter(col("arrived")))
        unresolved = advanced.filter(~col("arrived"))
        if not should_continue:
            return reduce(DataFrame.unionByName, resolved).drop("arrived")


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    labels = roots.select(col("node").alias(column), col("root").alias("_label"))
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(df.columns)


def _distinct_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    normalized = edges.filter(col("a") != col("b")).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize_measured(normalized.distinct(), count("*"))


def with_connected_components(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add `component`: the smallest node connected to each row's `node` by `edges` (`a`, `b`).

    Each pass links nodes to their smallest neighbour and contracts the resulting trees to their
    roots, then repeats on the remaining edges. Every two passes at least halve the node count.
    """
    edges, num_edges = _distinct_edges(edges)
    roots_by_pass = []
    while num_edges:
        links = edges.groupBy(col("b").alias("node")).agg(F.min("a").alias("parent"))
        roots = resolve_roots(materialize(links)).select("node", "root")
        roots_by_pass.append(roots)
        edges, num_edges = _distinct_edges(
            _relabel(_relabel(edges, "a", roots), "b", roots)
        )

    df = df.withColumn("component", col(node))
    if not roots_by_pass:
        return df
    # Compose the per-pass mappings first, so that the input is joined only once.
    labels = roots_by_pass.pop()
    for roots in reversed(roots_by_pass):
        labels = materialize(_relabel(roots, "root", labels).unionByName(labels))
    return _relabel(df, "component", labels)
