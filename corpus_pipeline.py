"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage consumes the output of the previous one. Its result is checkpointed as Parquet in the
shared directory and read back, so a failure loses at most one stage of work. Each checkpoint is
deleted once the next one is written.

The first stage drops null, empty and short texts, the second drops duplicate rows, and the third
drops texts made up of repeated passages. Other columns pass through the first four stages
unchanged, except `n_chars`, which is updated to match the text. Empty input yields an empty result.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tremorlake.llm import byte_bpe, decontamination, near_duplicates, quality, repeats
from tremorlake.llm.pieces import get_vocabulary_path
from tremorlake.llm.queries import BYTE_BPE_RANKS_FILE, read_corpus_table
from tremorlake.sources.scratch import run_in_stages


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive or do not resemble natural language."""
    return quality.drop_low_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group (80% five-word shingle overlap)."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 100 bytes or more, keeping the first occurrence."""
    deduped_df = repeats.remove_repeats(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    n_chars = coalesce(length("text"), "n_chars").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", n_chars)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item or a whole short item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE, returning `doc_id`, `n_tokens` and `ids`."""
    return byte_bpe.encode_documents(docs, get_vocabulary_path(BYTE_BPE_RANKS_FILE))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in a dataset directory."""
    stages = [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES]
    return run_in_stages(read_corpus_table(spark, sf_dir), stages)
