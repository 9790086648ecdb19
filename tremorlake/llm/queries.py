"""Predefined queries that run the corpus operators on a dataset directory with default parameters.

The directory contains `documents.parquet`; some queries also need `benchmark.parquet` or
`labels.parquet`. Large outputs (texts, ids) are reported as digests so runs are easy to compare.
Vocabulary files are loaded from the directory set by TOKENIZER_DIR.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2, size

from tremorlake.llm import (
    byte_bpe,
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    quality,
    repeats,
    token_counts,
    token_files,
    toxicity,
)
from tremorlake.llm.minhash import SimilarityConfig
from tremorlake.llm.pieces import get_vocabulary_path
from tremorlake.llm.tasks import in_fold
from tremorlake.sources.dataset import table_path
from tremorlake.sources.scratch import scratch_folder

CONTEXT_TOKENS = 4096
END_ID = 2
TOXICITY_THRESHOLD = 0.7
BYTE_BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark passages, and which items match."""
    contamination = decontamination.find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, distance to the nearest language and `kept` flag."""
    return quality.assess_quality(read_corpus_table(spark, data_dir))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the 4,096-token context window."""
    counts = token_counts.count_tokens(
        read_corpus_table(spark, data_dir), get_vocabulary_path("piece_bpe_32k.model")
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each document's byte-level BPE token ids and their decoded bytes."""
    round_tripped = byte_bpe.round_trip(
        read_corpus_table(spark, data_dir), get_vocabulary_path(BYTE_BPE_RANKS_FILE)
    )
    return round_tripped.select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_store_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, read it back and report their offsets and checksums."""
    path = scratch_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir)
    token_files.write_tokens(
        docs, path, get_vocabulary_path("word_bpe_49k.json"), END_ID
    )
    stored = token_files.read_tokens(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", crc32("packed_ids").alias("ids_crc32")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    centroids = language_id.fit_languages(docs.filter(~held_out))
    predictions = language_id.identify_languages(docs, centroids)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document repeats earlier 100-byte substrings, with a digest of the rest."""
    deduplicated = repeats.find_repeats(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood with and without context, holding out a fifth from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(5, 1)
    model = language_model.fit_language_model(docs.filter(~held_out))
    return language_model.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir)
    return near_duplicates.group_near_duplicates(
        docs, SimilarityConfig(shingle_words=2)
    )
