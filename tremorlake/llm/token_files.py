"""A compressed token id store with random access to individual documents.

Each document is one zstandard frame. Short documents compress poorly alone, so all frames share a
dictionary trained on serialized token id arrays. A store is a directory of three Parquet tables:

- `blocks`: batches of documents sorted by `doc_id`. Each row holds their concatenated frames, an
  offset index, and the SHA-256 of the dictionary required to decompress them.
- `parts`: the global token offset of each partition of `blocks`.
- `header`: the dictionary, its SHA-256, whether it was trained and the token id width in bytes.
  This table is written last.
"""

import hashlib
import logging
from collections.abc import Collection
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    asc_nulls_last,
    broadcast,
    col,
    lit,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorlake.llm.arrays import counts_to_bounds
from tremorlake.llm.pieces import IdCache, Tokenizer, load_tokenizer
from tremorlake.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    sample_excerpts,
    text_chunks,
)
from tremorlake.llm.texts import Texts

log = logging.getLogger(__name__)

DICTIONARY_BYTES = 1 << 16
SAMPLE_DOCS = 500

_CHARACTERS_PER_SAMPLE_DOC = 1 << 13
# The dictionary targets short documents, so it is trained on slices of this size.
_SLICE_BYTES = 1 << 11
_COMPRESSION_LEVEL = 1
_ROW_GROUP_BYTES = 1 << 23

_BLOCKS_SCHEMA = (
    "part int, part_start bigint, min_doc_id bigint, max_doc_id bigint, n_ids bigint, "
    "dictionary_sha256 string, doc_ids array<bigint>, id_counts array<bigint>, "
    "offsets array<bigint>, frames binary"
)
_PARTS_SCHEMA = "part int, ids_before bigint"
_HEADER_SCHEMA = "dictionary binary, dictionary_sha256 string, trained boolean, id_bytes int, end_id long"


class TokenSerializer:
    """Serialize texts as little-endian token ids: uint16 if the vocabulary fits, else uint32."""

    def __init__(self, tokenizer: Tokenizer, end_id: int):
        self._tokenizer, self._end_id = tokenizer, end_id
        self.id_bytes = 2 if max(tokenizer.n_ids, end_id + 1) <= 1 << 16 else 4

    @cached_property
    def _cache(self) -> IdCache:
        return IdCache(self._tokenizer.encode)

    def serialize(self, texts: Texts) -> Texts:
        packed = self._cache.ids(self._tokenizer.split(texts))
        ids = packed.data.view("<u4").astype(f"<u{self.id_bytes}")
        ids = np.insert(ids, packed.offsets[1:] // 4, self._end_id)
        return Texts(
            ids.view(np.uint8),
            self.id_bytes * counts_to_bounds(packed.lengths // 4 + 1),
        )


def _train_dictionary(sample: Texts, dict_size: int) -> tuple[bytes, bool]:
    """Return `(dictionary, is_trained)`, using the raw sample if it is too small to train on."""
    slices = [
        serialized[start : start + _SLICE_BYTES]
        for serialized in sample.to_arrow().to_pylist()
        for start in range(0, len(serialized), _SLICE_BYTES)
    ]
    try:
        return (
            zstandard.train_dictionary(
                dict_size, slices, k=256, d=6, level=_COMPRESSION_LEVEL
            ).as_bytes(),
            True,
        )
    except zstandard.ZstdError as error:
        log.warning(
            "%d bytes of ids serve as the dictionary: %s", len(sample.data), error
        )
        # Prefix with zeros so the token ids cannot be mistaken for a trained dictionary's header.
        return bytes(8) + sample.data[-dict_size:].tobytes(), False


def _write_single_parquet(
    spark: SparkSession, path: str, schema: str, *columns: list
) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    spark.createDataFrame(pa.table(list(columns), schema=arrow_schema)).coalesce(
        1
    ).write.parquet(path)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = DICTIONARY_BYTES,
    sample_docs: int = SAMPLE_DOCS,
) -> None:
    """Tokenize each text, append `end_id`, and write a token store to the new directory `path`.

    The compression dictionary is trained on excerpts from up to `sample_docs` documents of any
    length and does not affect the token ids. Texts are range-partitioned by `doc_id` in a single
    shuffle, and each task encodes and writes its own partition. Each text is encoded whole, using
    about 15 times its size in memory.

    Null text is treated as empty and stored as just `end_id`. All rows are kept: duplicate
    `doc_id`s are ordered by text hash, and null `doc_id`s sort last.
    """
    spark = docs.sparkSession
    serializer = TokenSerializer(load_tokenizer(spark, tokenizer_path), end_id)
    serializer_bc = spark.sparkContext.broadcast(serializer)
    sample = sample_excerpts(
        docs, sample_docs, sample_docs * _CHARACTERS_PER_SAMPLE_DOC
    )
    dictionary, is_trained = _train_dictionary(
        serializer.serialize(sample), dictionary_bytes
    )
    digest = hashlib.sha256(dictionary).hexdigest()
    id_bytes = serializer.id_bytes

    def encode_partition(batches: Batches):
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstd_dict, write_dict_id=False
        )
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        for chunk, texts in text_chunks(batches):
            serialized = serializer_bc.value.serialize(texts)
            frames = [
                compressor.compress(serialized[i]) for i in range(len(serialized))
            ]
            doc_ids, counts = (
                chunk["doc_id"].to_pylist(),
                serialized.lengths // id_bytes,
            )
            non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None] or [
                None
            ]
            index = (doc_ids, counts, counts_to_bounds(list(map(len, frames))))
            block = (
                partition_id,
                token_offset,
                non_null_ids[0],
                non_null_ids[-1],
                counts.sum(),
                digest,
                *index,
            )
            yield [[value] for value in (*block, b"".join(frames))]
            token_offset += counts.sum()

    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    partitioned_df = select_id_and_text(
        docs, xxhash64("text").alias("tie")
    ).repartitionByRange(*sort_keys)
    blocks_df = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys),
        encode_partition,
        _BLOCKS_SCHEMA,
    )
    # Each block is a large row, so keep row groups small and check their size after every row.
    write_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    blocks_df.write.options(**write_options).parquet(
        f"{path}/blocks", compression="none"
    )

    written_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    totals = sorted(written_df.groupBy("part").sum("n_ids").collect())
    part_offsets = counts_to_bounds([total for _, total in totals]).tolist()
    _write_single_parquet(
        spark,
        f"{path}/parts",
        _PARTS_SCHEMA,
        [part for part, _ in totals],
        part_offsets[:-1],
    )
    header = (dictionary, digest, is_trained, id_bytes, end_id)
    _write_single_parquet(
        spark, f"{path}/header", _HEADER_SCHEMA, *([value] for value in header)
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read a token store as `doc_id`, `start` (global token offset), `n_tokens` and `packed_ids`.

    Token ids are packed as little-endian uint32. If `doc_ids` is given, only blocks that may
    contain those documents are read, and only their frames are decompressed. The read fails if a
    block was written with a different dictionary.
    """
    header = spark.read.parquet(f"{path}/header").first()
    dictionary = bytes(header.dictionary)
    id_bytes = header.id_bytes
    digest = hashlib.sha256(dictionary).hexdigest()
    requested_ids = None if doc_ids is None else frozenset(doc_ids)

    def decode_partition(batches: Batches):
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for (block,) in map(pa.RecordBatch.to_pylist, rows):
            if block["dictionary_sha256"] != digest:
                raise ValueError(f"a block in {path} needs another dictionary")
            ids, offsets, counts = (
                block["doc_ids"],
                block["offsets"],
                np.array(block["id_counts"]),
            )
            selected = [
                i
                for i, doc_id in enumerate(ids)
                if requested_ids is None or doc_id in requested_ids
            ]
            frames = (block["frames"][offsets[i] : offsets[i + 1]] for i in selected)
            serialized = Texts.of(list(map(decompressor.decompress, frames)))
            packed = serialized.data.view(f"<u{id_bytes}").astype("<u4").view(np.uint8)
            starts = (
                block["ids_before"] + block["part_start"] + counts_to_bounds(counts)
            )
            yield [
                [ids[i] for i in selected],
                starts[selected],
                serialized.lengths // id_bytes,
                Texts(packed, serialized.offsets // id_bytes * 4).to_arrow(),
            ]

    blocks_df = spark.read.schema(_BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    if requested_ids is not None:
        min_id = col("min_doc_id")
        max_id = col("max_doc_id")
        in_range = (max_id >= min(requested_ids, default=0)) & (
            min_id <= max(requested_ids, default=-1)
        )
        requested_ids_col = lit(sorted(requested_ids)).cast("array<bigint>")
        blocks_df = blocks_df.where(
            in_range & arrays_overlap("doc_ids", requested_ids_col)
        )
    # Small enough to broadcast: one row per file in the store.
    parts_df = broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
    return map_batches(blocks_df.join(parts_df, "part"), decode_partition, schema)
