"""Byte-level BPE tokenizer that loads a ranks file and produces the same token ids as tiktoken.

Each task pre-tokenizes its texts (see `pretokens`), applies BPE merges to the distinct pre-tokens
missing from the worker's cache, and assembles the token ids. No shuffle is required.
"""

import base64
import heapq
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tremorlake.llm.arrays import (
    HashIndex,
    counts_to_bounds,
    split_by_weight,
    mix64,
    bounds_to_group_ids,
)
from tremorlake.llm.pieces import (
    PieceCache,
    encode_with_cache,
    packed_ids,
    read_vocabulary,
)
from tremorlake.llm.pretokens import code_point_classes, split_pretokens
from tremorlake.llm.tasks import CHUNK_BYTES, Batches, annotate, map_batches
from tremorlake.llm.texts import Texts

_SHORT_BYTES = 48
_NO_MERGE = np.iinfo(np.int32).max


class ByteBpe:
    """Byte-level BPE tokenizer. `ranks` maps tokens to ids; lower ids have merge priority."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._classes = code_point_classes()
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = [
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = HashIndex(
            mix64(np.array([pair for pair, _ in merges], np.uint64))
        )
        self._merged = np.array([*(rank for _, rank in merges), _NO_MERGE])
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    def _merge_short(self, pieces: Texts) -> list[bytes]:
        """Apply vectorized BPE: each pass merges the lowest-rank pair in every unfinished piece."""
        ids = self._byte_ids[pieces.data]
        piece_ids = bounds_to_group_ids(pieces.offsets)
        lengths = pieces.lengths
        finished_ids = [ids[:0]]
        finished_piece_ids = [piece_ids[:0]]
        while len(ids):
            bounds = counts_to_bounds(lengths)
            merged_ids = self._merged[
                self._pairs.find(mix64(ids << 32 | np.roll(ids, -1)))
            ]
            merged_ids[bounds[1:] - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                merged_ids << 32 | np.arange(len(ids)), bounds[:-1]
            )
            has_merge = best_merges >> 32 != _NO_MERGE
            active_mask = np.repeat(has_merge, lengths)
            finished_ids.append(ids[~active_mask])
            finished_piece_ids.append(piece_ids[~active_mask])
            left_indices = best_merges[has_merge] & 0xFFFFFFFF
            ids[left_indices], active_mask[left_indices + 1] = (
                merged_ids[left_indices],
                False,
            )
            ids = ids[active_mask]
            piece_ids = piece_ids[active_mask]
            lengths = lengths[has_merge] - 1
        piece_ids = np.concatenate(finished_piece_ids)
        ids = np.concatenate(finished_ids)[np.argsort(piece_ids, kind="stable")].astype(
            "<u4"
        )
        offsets = 4 * counts_to_bounds(np.bincount(piece_ids, minlength=len(pieces)))
        return Texts(ids.view(np.uint8), offsets).to_arrow().to_pylist()

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE to one piece, using a heap to keep the runtime roughly linear in its length."""
        ranks, n = self._ranks, len(piece)
        ends = list(range(1, n + 1))
        prev_starts = list(range(-1, n))
        heap = []

        def push_candidate(start: int) -> None:
            if start >= 0 and ends[start] < n:
                end = ends[ends[start]]
                if (rank := ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, end))

        for start in range(n):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if 0 < middle < n and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        ranks = self._ranks
        short_pieces = [
            piece
            for piece in pieces
            if len(piece) <= _SHORT_BYTES and piece not in ranks
        ]
        ids_by_piece = dict(
            zip(short_pieces, self._merge_short(Texts.of(short_pieces)))
        )
        remaining = [piece for piece in pieces if piece not in ids_by_piece]
        ids = [
            [ranks[piece]] if piece in ranks else self._merge_long(piece)
            for piece in remaining
        ]
        ids_by_piece.update(zip(remaining, packed_ids(ids)))
        return [ids_by_piece[piece] for piece in pieces]

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._merge)

    def encode(self, texts: Texts) -> Texts:
        """Encode each text as token ids, packed as little-endian 32-bit integers."""
        return encode_with_cache(split_pretokens(texts, self._classes), self._cache)

    def decode(self, ids: Texts) -> tuple[Texts, np.ndarray]:
        """Decode each list of packed ids, returning its bytes and each token's start offset."""
        tokens = self._tokens.take(ids.data.view("<u4"))
        if tokens.null_count:
            raise ValueError("an id is not in the vocabulary")
        tokens = Texts.of(tokens)
        bounds = ids.offsets // 4
        offsets = tokens.offsets[bounds]
        return (
            Texts(tokens.data, offsets),
            tokens.offsets[:-1] - offsets[bounds_to_group_ids(bounds)],
        )


def _shared(spark: SparkSession, ranks_path: str):
    entries = (
        line.split() for line in read_vocabulary(spark, ranks_path).splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return spark.sparkContext.broadcast(ByteBpe(ranks))


def encode_documents(
    docs: DataFrame, ranks_path: str, with_offsets: bool = False
) -> DataFrame:
    """Tokenize each row into `doc_id`, `n_tokens`, `ids` and, optionally, token byte `offsets`.

    `ranks_path` is a `.tiktoken` file. Special token strings are encoded as plain text. The ids are
    validated by decoding them, and the job fails if the round trip is not lossless.

    Null is treated as empty text and produces no ids. Each row is encoded independently, regardless
    of its id, and without splitting, which takes about 25 times its size in memory.
    """
    tokenizer_bc = _shared(docs.sparkSession, ranks_path)

    def encode_batch(texts: Texts) -> list:
        ids = tokenizer_bc.value.encode(texts)
        decoded, offsets = tokenizer_bc.value.decode(ids)
        if not decoded.to_arrow().equals(texts.to_arrow()):
            raise ValueError(f"the ids of {ranks_path} do not decode to their text")
        bounds = ids.offsets // 4
        values = [ids.data.view("<u4"), offsets][: 1 + with_offsets]
        return [
            np.diff(bounds),
            *(pa.LargeListArray.from_arrays(bounds, v) for v in values),
        ]

    schema = "n_tokens bigint, ids array<int>" + ", offsets array<int>" * with_offsets
    return annotate(docs, encode_batch, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row of `doc_id` and `ids` into `doc_id` and the `decoded` bytes.

    The output is binary because a slice of a text's ids may end mid-character. A null array is
    treated as empty. An id that is null or out of vocabulary raises an error.
    """
    tokenizer_bc = _shared(encoded.sparkSession, ranks_path)

    def decode_partition(batches: Batches):
        for batch in batches:
            lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for start, end in split_by_weight(lengths + 1, CHUNK_BYTES):
                ids = batch["ids"][start:end].flatten().to_numpy()
                packed = Texts(
                    ids.view(np.uint8), 4 * counts_to_bounds(lengths[start:end])
                )
                decoded, _ = tokenizer_bc.value.decode(packed)
                yield [batch["doc_id"][start:end], decoded.to_arrow()]

    ids_df = encoded.select(col("doc_id").cast("bigint"), col("ids").cast("array<int>"))
    return map_batches(ids_df, decode_partition, "doc_id bigint, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `packed_ids` and `decoded`.

    The ids match those from `encode_documents`, packed as little-endian unsigned 32-bit integers.
    """
    tokenizer_bc = _shared(docs.sparkSession, ranks_path)

    def round_trip_batch(texts: Texts) -> list:
        ids = tokenizer_bc.value.encode(texts)
        return [
            ids.lengths // 4,
            ids.to_arrow(),
            tokenizer_bc.value.decode(ids)[0].to_arrow(),
        ]

    return annotate(
        docs, round_trip_batch, "n_tokens bigint, packed_ids binary, decoded binary"
    )
