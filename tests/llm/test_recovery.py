"""Verify that results match the brute-force reference despite repeated shuffle output loss."""

import pytest

from tests.llm import plain, test_chat, test_manifest, test_prefix_trie
from tests.llm.corpus import to_multiset
from tests.support import losing_shuffle_output
from tremorlake.llm.chat import ChatTemplate, audit_examples, build_prefix_examples
from tremorlake.llm.manifest import build_manifest
from tremorlake.llm.prefix_trie import build_prefix_trie


@pytest.fixture(autouse=True)
def several_tasks(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_manifest_proofs_recover_from_shuffle_loss(spark):
    rows = test_manifest.make_rows(100)
    with losing_shuffle_output(spark):
        manifest = build_manifest(test_manifest.table(spark, rows), leaves_per_key=5)
        actual = test_manifest.collect_proofs(manifest.proofs())
    root, expected = plain.manifest(rows)
    assert manifest.root == root and to_multiset(actual) == to_multiset(expected)


def test_chat_examples_recover_from_shuffle_loss(spark):
    rows = test_chat.make_adversarial_rows(ChatTemplate())
    with losing_shuffle_output(spark):
        examples = build_prefix_examples(
            test_chat.table(spark, rows), ChatTemplate(), True, 2
        )
        report = audit_examples(examples).collect()
    assert to_multiset(row[:5] for row in report) == to_multiset(
        plain.build_chat_report(plain.group_turns_by_conversation(rows))
    )


def test_trie_recovers_from_shuffle_loss(spark):
    rows = test_prefix_trie.make_branching_rows()
    with losing_shuffle_output(spark):
        trie = build_prefix_trie(
            test_prefix_trie.table(spark, rows), shard_turns=90, band_turns=4
        )
        actual = trie.with_end_digests().drop("n_chars").collect()
    assert to_multiset(actual) == to_multiset(
        plain.build_trie(plain.group_turns_by_conversation(rows))
    )
