import random

import pytest
from pyspark.sql.functions import lit

from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, to_multiset
from tremorlake.llm.manifest import build_manifest, load_manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"


def table(spark, rows):
    colliding_cols = [
        "node",
        "digest",
        "group",
        "proof",
        "found",
        "id",
        "position",
        "`a.b`",
    ]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(3)
    return docs.select("*", *[lit(1).alias(name.strip("`")) for name in colliding_cols])


def make_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(n_rows)
    langs = ["en"] * 6 + [None, "", "de", "é", "￿", "😀"]
    ids = rng.sample(range(-50, 5000), n_rows)
    return [
        (i, rng.choice([None, "a"]), rng.choice(langs), i, rng.choice(EDGE_CASE_TEXTS))
        for i in ids
    ]


def collect_proofs(proofs_df) -> list[tuple]:
    rows = proofs_df.select("doc_id", "leaf", "subroot", "proof").collect()
    return [(*row[:3], [tuple(step) for step in row.proof]) for row in rows]


@pytest.mark.parametrize("n_rows, fan_out", [(1, 8), (2, 8), (130, 2), (600, 8)])
def test_root_and_proofs_match_brute_force(spark, settings, n_rows, fan_out):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_rows(n_rows)
    manifest = build_manifest(table(spark, rows), fan_out=fan_out, leaves_per_key=5)
    root, expected = plain.manifest(rows, fan_out)
    assert manifest.root == root
    assert to_multiset(collect_proofs(manifest.proofs())) == to_multiset(expected)
    assert all(
        plain.compute_root_from_proof(leaf, proof) == root
        for _, leaf, _, proof in expected
    )


def test_handles_nulls_duplicate_rows_duplicate_ids_and_long_text(spark):
    rows = [(None,) * 5, (None, "a", "en", 0, ""), (7, "a", "en", 1, "x" * 5_000_000)]
    rows += [(3, "a", "en", 1, text) for text in "abca"] + [
        (4, None, "lone", None, None)
    ]
    manifest = build_manifest(table(spark, rows), fan_out=2)
    root, expected = plain.manifest(rows, 2)
    assert manifest.root == root and to_multiset(
        collect_proofs(manifest.proofs())
    ) == to_multiset(expected)
    assert [row.verified for row in manifest.verify(table(spark, rows)).collect()] == [
        True
    ] * 8


def test_saved_manifest_detects_modified_added_and_missing_rows(spark, tmp_path):
    rows = [(n, "web", "en", 2, "ab") for n in range(20)]
    build_manifest(table(spark, rows)).save(str(tmp_path / "manifest"))
    manifest = load_manifest(spark, str(tmp_path / "manifest"))
    # Synthetic rows that simulate tampering.
    tampered_rows = [
        (0, "web", "en", 2, "aB"),
        (1, "we", "ben", 2, "ab"),
        (99, "web", "en", 2, "ab"),
    ]
    tampered_df = table(spark, tampered_rows + rows[3:])

    results = {row.doc_id: row for row in manifest.verify(tampered_df).collect()}
    assert {doc_id for doc_id, row in results.items() if not row.verified} == {0, 1, 99}
    assert len(results) == 20 and results[99].folded_root is None
    assert results[0].folded_root == plain.compute_root_from_proof(
        plain.leaf(*tampered_rows[0]), results[0].proof
    )
    assert {row.doc_id for row in manifest.missing_from(tampered_df).collect()} == {
        0,
        1,
        2,
    }


def test_empty_manifest_has_no_root_and_verifies_no_rows(spark):
    manifest = build_manifest(table(spark, []))
    assert manifest.root is None and manifest.proofs().isEmpty()
    assert manifest.verify(table(spark, make_rows(1))).first().verified is False
    with pytest.raises(ValueError, match="fan-out"):
        build_manifest(table(spark, []), fan_out=1)
