"""Prefix trie tests. All chat turns are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import to_multiset
from tremorlake.llm import prefix_trie
from tremorlake.llm.bitmaps import iter_set_bits, traverse_trie
from tremorlake.llm.prefix_trie import build_prefix_trie
from tremorlake.llm.reports import prefix_sharing_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURNS = [
    ("user", "hi"),
    ("user", "é😀"),
    ("assistant", "hi"),
    (None, None),
    ("use", "rhi"),
]


def table(spark, rows):
    turns_df = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    return turns_df.select(
        "*", *[lit(1).alias(name) for name in ("depth", "key", "row", "a.b")]
    )


def make_branching_rows() -> list[tuple]:
    """Generate conversations with many shared prefixes; about a third are identical."""
    rng, rows = random.Random(3), []
    for conv_id in rng.sample(range(-20, 2000), 300):
        random_turns = rng.choices(TURNS, [8, 3, 2, 1, 1], k=rng.randint(1, 7))
        turns = TURNS[:3] if conv_id % 3 == 0 else random_turns
        rows += [(conv_id, 5 * n or None, *turn) for n, turn in enumerate(turns)]
    return rng.sample(rows, len(rows))


def test_traverse_trie_yields_member_and_end_bitmaps_per_node():
    nodes = traverse_trie(["ab", "", "ac", "ab", "bb"])
    actual = [
        (n.depth, n.first, list(iter_set_bits(n.members)), list(iter_set_bits(n.ends)))
        for n in nodes
    ]
    assert sorted(actual) == [
        (0, 0, [0, 1, 2, 3, 4], [1]),
        (1, 0, [0, 2, 3], []),
        (1, 4, [4], []),
        (2, 0, [0, 3], [0, 3]),
        (2, 2, [2], [2]),
        (2, 4, [4], [4]),
    ]


@pytest.mark.parametrize(
    "shard_turns, band_turns", [(8192, 1024), (40, 1024), (1, 3), (90, 4)]
)
def test_trie_matches_brute_force_across_shard_and_band_sizes(
    spark, settings, shard_turns, band_turns
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_branching_rows()
    conv_ids_df = spark.createDataFrame(
        [(-99,), (-99,), (7000,), (None,), rows[0][:1]], "conv_id int"
    )
    trie = build_prefix_trie(table(spark, rows), conv_ids_df, shard_turns, band_turns)
    expected = plain.group_turns_by_conversation(rows) | {-99: [], 7000: []}
    assert to_multiset(
        trie.with_end_digests().drop("n_chars").collect()
    ) == to_multiset(plain.build_trie(expected))
    id_lists = [row.conv_ids for row in trie.ends.collect()]
    assert (
        sorted(sum(id_lists, [])) == sorted(expected)
        and max(map(len, id_lists)) <= shard_turns
    )


def test_window_input_excludes_turns_of_long_conversation(spark):
    bands_df = prefix_trie._split_into_bands(
        table(spark, [(1, n, "user", "hi") for n in range(50)]), 4
    )
    plan = bands_df._jdf.queryExecution().optimizedPlan().toString()
    window_input = re.search(r"Window .*\n(.*)", plan)[1]
    assert "high" in window_input and "steps" not in window_input
    assert len({row.stem for row in bands_df.collect()}) == 13


def test_report_handles_duplicates_ties_null_ids_and_long_text(spark):
    long_text = "é" * 2_000_000
    rows = [(conv_id, 0, "user", long_text) for conv_id in (1, 1, 2)] + [
        (None, 0, "user", "lost")
    ]
    rows += [
        (3, 0, "user", "a"),
        (3, 0, "user", "b"),
        (4, 0, "user", "b"),
        (4, 0, "user", "a"),
    ]
    expected = plain.build_trie(plain.group_turns_by_conversation(rows))
    assert to_multiset(
        prefix_sharing_report(table(spark, rows)).collect()
    ) == to_multiset(expected)


def test_empty_turns_table_yields_at_most_root_node(spark):
    assert prefix_sharing_report(table(spark, [])).isEmpty()
    root_only_df = prefix_sharing_report(
        table(spark, []), spark.range(4, 6).toDF("conv_id")
    )
    assert to_multiset(root_only_df.collect()) == to_multiset(
        plain.build_trie({4: [], 5: []})
    )
