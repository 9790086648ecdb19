"""Helpers for running vectorized code in Spark tasks on size-bounded chunks of the input."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tremorlake
from tremorlake.llm.arrays import split_by_weight, find_run_bounds
from tremorlake.llm.texts import Texts
from tremorlake.sources.folders import resolve_hadoop_path
from tremorlake.sources.scratch import scratch_folder

CHUNK_BYTES = 1 << 20
MAX_BROADCAST_IDS = 2_000_000

_ROW_BYTES = 128
_SAMPLE_STEPS = 1 << 40
_contexts_with_library = weakref.WeakSet()

Batches = Iterator[pa.RecordBatch]


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(tremorlake.__file__).parent
    if sc in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = scratch_folder(spark, "library") + ".zip"
    hadoop_path, file_system = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(buffer.getvalue())
    sc.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _contexts_with_library.add(sc)


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `work` with `mapInArrow`, casting each list of columns it yields to `schema`."""
    _ship_library(rows.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in work(batches):
            arrays = [
                (
                    values.cast(dtype)
                    if isinstance(values, pa.Array)
                    else pa.array(values, dtype)
                )
                for values, dtype in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def text_chunks(
    batches: Batches, limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield `(chunk, texts)` pairs of about `limit` bytes. An oversized text gets its own chunk."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in split_by_weight(sizes + _ROW_BYTES, limit):
            chunk = batch.slice(start, end - start)
            yield chunk, Texts.of(chunk[column])


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types the operators expect, plus `extra_cols`."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def annotate(
    docs: DataFrame,
    func: Callable,
    fields: str,
    limit: int = CHUNK_BYTES,
    *extra_cols: Column,
) -> DataFrame:
    """Return `doc_id` and the `fields` computed by `func(texts, *extra_cols)`, without a shuffle."""

    def process_partition(batches: Batches):
        for chunk, texts in text_chunks(batches, limit):
            yield [chunk["doc_id"], *func(texts, *chunk.columns[2:])]

    return map_batches(
        select_id_and_text(docs, *extra_cols),
        process_partition,
        f"doc_id bigint, {fields}",
    )


def filter_by_text(
    docs: DataFrame, predicate: Callable[..., np.ndarray], *extra_cols: Column
) -> DataFrame:
    """Filter rows by `predicate(texts, *extra_cols)`, keeping all columns, without a shuffle."""
    n_cols = len(docs.columns)
    text_col = str(docs.columns.index("text"))

    def filter_partition(batches: Batches):
        for chunk, texts in text_chunks(batches, column=text_col):
            yield chunk.filter(
                pa.array(predicate(texts, *chunk.columns[n_cols:]))
            ).columns[:n_cols]

    # Rename columns by position, since Spark would parse a dot in a name as struct field access.
    positional_df = docs.select("*", *extra_cols).toDF(
        *map(str, range(n_cols + len(extra_cols)))
    )
    return map_batches(
        positional_df, filter_partition, positional_df.schema[:n_cols]
    ).toDF(*docs.columns)


def iter_group_chunks(batches: Batches, key: str, limit: int) -> Iterator[pa.Table]:
    """Yield tables of about `limit` bytes from rows sorted by `key`, never splitting a group."""
    buffered, buffered_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        bounds = find_run_bounds(keys)
        row_bytes = max(1, batch.nbytes // max(1, len(batch)))
        for start_group, stop_group in split_by_weight(
            np.diff(bounds) * row_bytes, limit // 4
        ):
            start = bounds[start_group]
            stop = bounds[stop_group]
            if buffered_bytes >= limit and keys[start] != last_key:
                yield pa.Table.from_batches(buffered).combine_chunks()
                buffered, buffered_bytes = [], 0
            buffered.append(batch.slice(start, stop - start))
            buffered_bytes = buffered_bytes + buffered[-1].nbytes
            last_key = keys[stop - 1]
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def map_groups(
    rows: DataFrame,
    key: str,
    work: Callable[[pa.Table], Iterable[Sequence]],
    schema: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `work` to Arrow tables of complete groups, sorted by the integer column `key`.

    Small groups are batched into one call. The caller must ensure each group fits in task memory.
    """

    def process_partition(batches: Batches):
        for table in iter_group_chunks(batches, key, limit):
            yield from work(table)

    return map_batches(
        rows.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def broadcast_if_small(ids_df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint for up to `MAX_BROADCAST_IDS` rows. Larger tables use a shuffle join."""
    return broadcast(ids_df) if n_rows <= MAX_BROADCAST_IDS else ids_df


def is_sampled(fraction: Column | float) -> Column:
    """Return a predicate that deterministically samples about `fraction` of rows by `doc_id`."""
    return (
        pmod(xxhash64("doc_id", lit("draw")), _SAMPLE_STEPS) < fraction * _SAMPLE_STEPS
    )


def sample_texts(docs: DataFrame, n_docs: int, max_bytes: int) -> Texts:
    """Sample up to `n_docs` texts from the whole table, skipping those over `max_bytes`."""
    fraction = n_docs / max(1, docs.count())
    sample_df = select_id_and_text(docs).where(
        is_sampled(fraction) & (octet_length("text") <= max_bytes)
    )
    return Texts.of(sample_df.select("text").limit(n_docs).toArrow()["text"])


def sample_excerpts(docs: DataFrame, n_docs: int, max_chars: int) -> Texts:
    """Sample excerpts from up to `n_docs` texts of any length, at most `max_chars` in total."""
    n_rows = max(1, docs.count())
    excerpt_len = max_chars // max(1, min(n_docs, n_rows))
    start = (
        pmod(xxhash64("doc_id"), greatest(length("text") - excerpt_len, lit(0)) + 1) + 1
    )
    sample_df = select_id_and_text(docs).where(is_sampled(n_docs / n_rows))
    return Texts.of(
        sample_df.select(substr("text", start, lit(excerpt_len)))
        .limit(n_docs)
        .toArrow()[0]
    )


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False if null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)
