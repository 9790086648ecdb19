"""Summary reports for manifests, chat examples and prefix tries, with large values as digests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, concat, lit, sha2, transform

from tremorlake.llm.chat import audit_examples, build_prefix_examples
from tremorlake.llm.manifest import build_manifest
from tremorlake.llm.prefix_trie import build_prefix_trie


def copy_verification_report(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Build the manifest of `original` and verify each row of `copy` against its Merkle proof."""
    manifest = build_manifest(original)
    siblings = transform("proof", lambda step: concat(step["left"], step["right"]))
    return manifest.verify(copy).select(
        "doc_id",
        "leaf",
        "subroot",
        lit(manifest.root).cast("string").alias("root"),
        sha2(array_join(siblings, ""), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )


def formatting_report(conversations: DataFrame) -> DataFrame:
    """Expand conversations into examples and report what can be parsed back from each one."""
    return audit_examples(build_prefix_examples(conversations, keep_unanswered=True))


def prefix_sharing_report(
    conversations: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Report each shared or unique prefix, its conversations and the savings from sharing it."""
    return build_prefix_trie(conversations, conv_ids).with_end_digests().drop("n_chars")
