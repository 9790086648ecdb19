import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import create_df, get_executed_plan, collect_sorted_rows
from tremorlake.operators import graphs
from tremorlake.operators.aliases import resolve_aliases
from tremorlake.operators.graphs import resolve_roots, with_connected_components
from tremorlake.schemas import ALIAS_SCHEMA


def test_resolve_roots_follows_long_chains_and_excludes_cycles(spark):
    chain = [(n, n - 1) for n in range(1, 300)]
    cycles = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-5, -5)]
    roots = resolve_roots(create_df(spark, chain + cycles, "node int, parent int"))
    assert set(collect_sorted_rows(roots)) == {(n, 0, n) for n in range(1, 300)}


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(6)
    nodes = rng.sample(range(400), 400)
    path = list(zip(nodes[:150], nodes[1:150]))
    star = [(nodes[150], node) for node in nodes[151:250]]
    random_edges = [tuple(rng.choices(nodes[250:], k=2)) for _ in range(90)]
    edges = path + star + random_edges + path[:5]

    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])

    nodes_df = create_df(spark, [(node,) for node in nodes], "node int")
    components = with_connected_components(
        nodes_df, "node", create_df(spark, edges, "a int, b int")
    )
    assert dict(collect_sorted_rows(components)) == labels


def test_hub_node_triggers_skew_join_without_forced_optimization(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
            # AQE splits skewed partitions by map task, so each materialized step needs multiple files.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1000",
        }
    )
    materialized_dfs = []

    def count_skew_joins(df):
        df.collect()
        return (
            get_executed_plan(df)
            .split("== Initial Plan ==")[0]
            .count("Join(skew=true)")
        )

    def make_spy(materialize_fn):
        return lambda df, *args: materialized_dfs.append(df) or materialize_fn(
            df, *args
        )

    for name in ("materialize", "materialize_measured"):
        monkeypatch.setattr(graphs, name, make_spy(getattr(graphs, name)))

    # All leaves are children of node 3, whose path to the root is 3 -> 2 -> 1 -> 0.
    nodes = spark.range(1, 20_000, numPartitions=8)
    roots = resolve_roots(nodes.selectExpr("id AS node", "least(id - 1, 3) AS parent"))
    assert collect_sorted_rows(
        roots.groupBy("root").agg(F.max("steps"), count("*"))
    ) == [(0, 4, 19_999)]
    assert count_skew_joins(materialized_dfs[0]) == 3

    # The hub accounts for 90% of the rows and is the smaller endpoint of nearly every edge.
    skewed_df = nodes.selectExpr("id", "IF(id % 10 > 0, 3, id) AS node")
    edges = nodes.selectExpr("least(id - 1, 3) AS a", "id AS b")
    # The extra edge remains after the first iteration. With empty input, Spark would prune the joins.
    labelled = with_connected_components(
        skewed_df, "node", edges.union(create_df(spark, [(-1, 9)], "a long, b long"))
    )
    assert collect_sorted_rows(labelled.groupBy("component").count()) == [(-1, 19_999)]
    relabelled_edges = [df for df in materialized_dfs if df.columns == ["a", "b"]][1]
    assert count_skew_joins(relabelled_edges) >= 1 and count_skew_joins(labelled) == 1


def test_resolve_aliases_handles_multiple_targets_cycles_and_missing_names(spark):
    aliases = [("a", "c"), ("a", "b"), ("a", "a"), ("b", "é"), ("b", "é"), ("é", "é")]
    aliases += [
        ("x", "y"),
        ("y", "x"),
        ("z", "x"),
        (None, "a"),
        ("", "a"),
        ("c", ""),
        ("c", None),
    ]
    assert collect_sorted_rows(
        resolve_aliases(create_df(spark, aliases, ALIAS_SCHEMA))
    ) == [
        ("a", "é", 2),
        ("b", "é", 1),
        ("x", None, None),
        ("y", None, None),
        ("z", None, None),
    ]
