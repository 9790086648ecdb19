"""Exact substring deduplication at the byte level, keeping the first occurrence.

A window is a substring of `length` bytes. The suffix array of a corpus does not fit in one task, so
windows are partitioned to co-locate identical ones, and each task indexes its own partition:

1. A window's anchor (minimizer) is its short substring with the smallest hash, so identical windows
   share an anchor. Only anchors are shuffled. A window whose anchor occurs once must be unique.
2. The remaining windows get a partition key (route) from their anchor's first occurrence. Adjacent
   windows of a duplicated passage get the same route and are shuffled as one segment.
3. Each task builds the Burrows-Wheeler transform of its segments and finds the duplicates (`bwt`).
4. To limit skew, the occurrences of a hot anchor are salted into slices. Each slice is deduplicated
   locally, and the first occurrences are then compared across slices by a 128-bit fingerprint.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    xxhash64,
)

from tremorlake.llm import bwt
from tremorlake.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    combine_hashes,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
    find_run_bounds,
    sums,
    find_true_runs,
)
from tremorlake.llm.packing import PACKED_RECORDS_SCHEMA, pack_records, unpack_records
from tremorlake.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    text_chunks,
    iter_group_chunks,
)
from tremorlake.llm.texts import Texts

MIN_LENGTH = 100
SLICE_COPIES = 64

_BLOCK_BYTES = 1 << 16
_MAX_BUFFERED_RECORDS = 1 << 19
_RECORDS_PER_ANCHOR = 1 << 19
_TEXT_PER_BUCKET = 1 << 22
_BUCKET_BYTES = 1 << 24
_INDEX_BYTES = 1 << 17
_MAX_RANK = (1 << 63) - 1

# (rank, variant) is the document key. A record covers `count` consecutive windows from offset `first`.
_WINDOW_FIELDS = [
    ("rank", "<i8"),
    ("variant", "<i8"),
    ("first", "<i4"),
    ("count", "<i4"),
]
_RECORD_DTYPE = np.dtype([("key", "<u8"), *_WINDOW_FIELDS, ("kind", "u1")])
_FINGERPRINT_DTYPE = np.dtype(
    [("key", "<u8"), ("check", "<u8"), *_WINDOW_FIELDS, ("kind", "u1")]
)
# `key` holds an anchor or fingerprint (_OPEN), an already routed hot anchor (_FREQUENT), an unsalted
# route (_WHOLE) or the route of one slice (_SLICE). _REMOVED records are only passed through.
_OPEN, _FREQUENT, _WHOLE, _SLICE, _REMOVED = range(5)

_DOCUMENT_RECORDS_SCHEMA = "rank bigint, variant bigint, records binary"
_SEGMENTS_SCHEMA = (
    "route bigint, rank bigint, variant bigint, first int, sliced boolean, bytes binary"
)


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each short substring and the position of each window's anchor."""
    hashes, width = data.astype(np.uint64), 1
    while 2 * width <= length // 3:
        hashes = (
            hashes[:-width] * (GOLDEN_RATIO_64 + np.uint64(2 * width)) + hashes[width:]
        )
        if width >= 4:
            hashes ^= hashes >> np.uint64(29)
        width *= 2
    minimizers = hashes * GOLDEN_RATIO_64
    minimizers &= np.uint64(0xFFFFFFFF00000000)
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_candidates, n_covered = length - width + 1, 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    return hashes, minimizers.astype(np.int32)


def _anchor_records(
    chunk: pa.RecordBatch, texts: Texts, length: int
) -> Iterator[np.ndarray]:
    """Yield arrays with one record for each run of windows that share an anchor."""
    ranks = chunk["rank"].to_numpy()
    variants = chunk["variant"].to_numpy()
    for start in range(0, len(texts.data) - length + 1, _BLOCK_BYTES):
        hashes, anchors = _find_anchors(
            texts.data[start : start + _BLOCK_BYTES + length - 1], length
        )
        text_starts = texts.offsets[
            (texts.offsets > start) & (texts.offsets < start + len(anchors))
        ]
        bounds = np.union1d(find_run_bounds(anchors) + start, text_starts)
        rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
        records = np.zeros(len(rows), _RECORD_DTYPE)
        records["key"] = mix64(hashes[anchors[bounds[:-1] - start]])
        records["rank"], records["variant"] = ranks[rows], variants[rows]
        records["first"] = bounds[:-1] - texts.offsets[rows]
        ends = np.minimum(bounds[1:], texts.offsets[rows + 1] - length + 1)
        records["count"] = ends - bounds[:-1]
        yield records[records["count"] > 0]


def _split_by_key_frequency(
    records: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records whose key occurs at least `min_count` times, and the indices of the rest.

    The returned records are sorted by key, then by corpus position.
    """
    order = np.argsort(records["key"])
    counts = np.diff(find_run_bounds(records["key"][order]))
    is_frequent = np.repeat(counts >= min_count, counts)
    frequent = records[order[is_frequent]]
    frequent_order = np.lexsort(
        [frequent[name] for name in ("first", "variant", "rank", "key")]
    )
    return frequent[frequent_order], order[~is_frequent]


def _assign_routes(records: np.ndarray, slice_copies: int, partial: bool) -> np.ndarray:
    """Replace the anchor keys of sorted records with routes.

    `partial` means that other occurrences of these anchors may be routed elsewhere.
    """
    bounds = find_run_bounds(records["key"])
    group_ids = bounds_to_group_ids(bounds)
    earliest = records[bounds[:-1]]
    # Round up to a power of two, so adjacent anchors usually map a document to the same slice.
    n_slices = 1 << np.ceil(
        np.log2(np.maximum(np.diff(bounds) / slice_copies, 1))
    ).astype(int)
    is_sliced = (
        partial | (n_slices > 1) | (sums(records["kind"] == _FREQUENT, bounds) > 0)
    )

    def hash_block_ids(entries: np.ndarray) -> np.ndarray:
        return combine_hashes(
            entries["rank"], entries["variant"], entries["first"] // _BLOCK_BYTES
        )

    slice_ids = hash_block_ids(records) % n_slices.astype(np.uint64)[group_ids]
    routed = records.copy()
    routed["key"] = combine_hashes(
        combine_hashes(hash_block_ids(earliest), n_slices)[group_ids], slice_ids
    )
    routed["kind"] = np.where(is_sliced, _SLICE, _WHOLE)[group_ids]
    return routed[records["kind"] == _OPEN]


def _merge_adjacent_records(records: np.ndarray) -> np.ndarray:
    """Sort records by position and merge adjacent ones with the same document, key and kind."""
    records = records[
        np.lexsort([records[name] for name in ("first", "variant", "rank")])
    ]
    ends = records["first"] + records["count"]
    run_ids = np.cumsum(records["first"] != np.roll(ends, 1))
    bounds = find_run_bounds(
        run_ids, *(records[name] for name in ("rank", "variant", "key", "kind"))
    )
    merged = records[bounds[:-1]]
    merged["count"] = ends[bounds[1:] - 1] - merged["first"]
    return merged


def _bucket_records(records: np.ndarray, n_buckets: int) -> list:
    """Pack records into hash buckets: unresolved records by key, and the rest by document."""
    is_unresolved = records["kind"] <= _FREQUENT
    keys = np.where(
        is_unresolved,
        records["key"],
        combine_hashes(records["rank"], records["variant"]),
    )
    return pack_records(records, keys % np.uint64(n_buckets))


def _batch_records(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer records into batches large enough to pack efficiently."""
    buffer, n_buffered = [], 0
    for records in arrays:
        buffer.append(records)
        n_buffered += len(records)
        if n_buffered >= _MAX_BUFFERED_RECORDS:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _group_by_document(packed_records: DataFrame) -> DataFrame:
    """Group resolved records into one row per document, serialized as a single binary value."""

    def group_bucket(table: pa.Table):
        records = _merge_adjacent_records(unpack_records(table, _RECORD_DTYPE))
        bounds = find_run_bounds(records["rank"], records["variant"])
        first_records = records[bounds[:-1]]
        blobs = Texts(records.view(np.uint8), bounds * records.itemsize)
        yield [
            first_records["rank"].copy(),
            first_records["variant"].copy(),
            blobs.to_arrow(),
        ]

    return map_groups(
        packed_records,
        "bucket",
        group_bucket,
        _DOCUMENT_RECORDS_SCHEMA,
        limit=_BUCKET_BYTES,
    )


def _attach_records(keyed_docs: DataFrame, packed_records: DataFrame) -> DataFrame:
    """Left-join each document to its `records`, which is null for documents that have none."""
    return keyed_docs.join(
        _group_by_document(packed_records).hint("shuffle_hash"),
        ["rank", "variant"],
        "left",
    )


def _unpack_attached_records(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the records that `_attach_records` added to a chunk, and the row index of each."""
    blobs = Texts.of(chunk["records"])
    return blobs.data.view(_RECORD_DTYPE), bounds_to_group_ids(
        blobs.offsets // _RECORD_DTYPE.itemsize
    )


def _route_windows(
    keyed_docs: DataFrame, length: int, slice_copies: int, n_buckets: int
) -> DataFrame:
    """Assign routes to the windows whose anchor occurs more than once.

    An anchor that is moderately frequent in every batch is a hot key overall. The per-batch limit on
    records per anchor therefore shrinks as the number of batches (at most about one per bucket) grows.
    """
    hot_key_threshold = max(2, min(slice_copies // 2, _RECORDS_PER_ANCHOR // n_buckets))

    def pack_for_shuffle(records: np.ndarray) -> list:
        # Slice locally hot anchors map-side, and send only one marker record to the anchor's bucket.
        frequent, other_indices = _split_by_key_frequency(records, hot_key_threshold)
        markers = frequent[find_run_bounds(frequent["key"])[:-1]]
        markers["kind"] = _FREQUENT
        routed = _merge_adjacent_records(
            _assign_routes(frequent, slice_copies, partial=True)
        )
        return _bucket_records(
            np.concatenate([records[np.sort(other_indices)], markers, routed]),
            n_buckets,
        )

    def find_anchors(batches: Batches):
        anchor_records = (
            _anchor_records(chunk, texts, length)
            for chunk, texts in text_chunks(batches)
        )
        return map(
            pack_for_shuffle, _batch_records(chain.from_iterable(anchor_records))
        )

    def route_bucket(table: pa.Table):
        records = unpack_records(table, _RECORD_DTYPE)
        is_unresolved = records["kind"] <= _FREQUENT
        repeated, _ = _split_by_key_frequency(records[is_unresolved], 2)
        routed = np.append(
            _assign_routes(repeated, slice_copies, partial=False),
            records[~is_unresolved],
        )
        yield _bucket_records(_merge_adjacent_records(routed), n_buckets)

    packed_records = map_batches(
        keyed_docs.select("rank", "variant", "text"),
        find_anchors,
        PACKED_RECORDS_SCHEMA,
    )
    return map_groups(
        packed_records,
        "bucket",
        route_bucket,
        PACKED_RECORDS_SCHEMA,
        limit=_BUCKET_BYTES,
    )


def _extract_segments(
    keyed_docs: DataFrame, routes: DataFrame, length: int
) -> DataFrame:
    def process_partition(batches: Batches):
        for chunk, texts in text_chunks(batches):
            records, rows = _unpack_attached_records(chunk)
            starts = texts.offsets[rows] + records["first"]
            ends = starts + records["count"] + length - 1
            yield [
                records["key"].astype(np.int64),
                chunk["rank"].take(rows),
                chunk["variant"].take(rows),
                records["first"].copy(),
                records["kind"] == _SLICE,
                [texts.data[start:end].tobytes() for start, end in zip(starts, ends)],
            ]

    return map_batches(
        _attach_records(keyed_docs, routes), process_partition, _SEGMENTS_SCHEMA
    )


def _index_segments(table: pa.Table, length: int) -> np.ndarray:
    """Return the duplicate windows in these segments, plus fingerprints of the other sliced windows."""
    table = table.sort_by([("rank", "ascending"), ("variant", "ascending")])
    ranks, variants, start_offsets = (
        table[name].to_numpy() for name in ("rank", "variant", "first")
    )
    segments = Texts.of(table["bytes"])
    symbols = np.insert(
        segments.data.astype(np.uint16) + 1, segments.offsets[1:], bwt.SENTINEL
    )
    bounds = counts_to_bounds(segments.lengths + 1)
    doc_indices = bounds_to_group_ids(find_run_bounds(ranks, variants))
    positions = concat_ranges((doc_indices << 32) + start_offsets, np.diff(bounds))
    is_duplicate = bwt.flag_repeated_substrings(symbols, positions, length)

    def build_records(starts: np.ndarray, counts, kind: int) -> np.ndarray:
        rows = np.searchsorted(bounds, starts, "right") - 1
        records = np.zeros(len(starts), _FINGERPRINT_DTYPE)
        records["rank"], records["variant"] = ranks[rows], variants[rows]
        records["first"], records["count"], records["kind"] = (
            positions[starts] & 0xFFFFFFFF,
            counts,
            kind,
        )
        return records

    starts, ends = find_true_runs(is_duplicate)
    is_sliced = table["sliced"].to_numpy()
    unresolved = concat_ranges(
        bounds[:-1][is_sliced], segments.lengths[is_sliced] - length + 1
    )
    unresolved = unresolved[~is_duplicate[unresolved]]
    fingerprints = build_records(unresolved, 1, _OPEN)
    data = (symbols - 1).astype(np.uint8).tobytes()
    digests = b"".join(
        xxhash.xxh3_128_digest(data[offset : offset + length])
        for offset in unresolved.tolist()
    )
    fingerprints["key"], fingerprints["check"] = (
        np.frombuffer(digests, "<u8").reshape(-1, 2).T
    )
    return np.append(build_records(starts, ends - starts, _REMOVED), fingerprints)


def _find_duplicate_windows(
    segments: DataFrame, length: int, n_buckets: int
) -> DataFrame:
    def index_partition(batches: Batches):
        tables = iter_group_chunks(batches, "route", _INDEX_BYTES)
        for records in _batch_records(
            _index_segments(table, length) for table in tables
        ):
            yield _bucket_records(records, n_buckets)

    def resolve_fingerprints(table: pa.Table):
        records = unpack_records(table, _FINGERPRINT_DTYPE)
        candidates, _ = _split_by_key_frequency(records[records["kind"] == _OPEN], 2)
        candidates = candidates[np.lexsort([candidates["check"], candidates["key"]])]
        bounds = find_run_bounds(candidates["key"], candidates["check"])
        earliest = candidates[bounds[:-1]][bounds_to_group_ids(bounds)]
        position_fields = ["rank", "variant", "first"]
        duplicates = candidates[
            candidates[position_fields] != earliest[position_fields]
        ]
        all_duplicates = np.append(records[records["kind"] == _REMOVED], duplicates)
        removed = np.zeros(len(all_duplicates), _RECORD_DTYPE)
        for name, _ in _WINDOW_FIELDS:
            removed[name] = all_duplicates[name]
        removed["kind"] = _REMOVED
        yield _bucket_records(_merge_adjacent_records(removed), n_buckets)

    by_route = segments.repartition("route").sortWithinPartitions("route")
    packed_records = map_batches(by_route, index_partition, PACKED_RECORDS_SCHEMA)
    return map_groups(
        packed_records,
        "bucket",
        resolve_fingerprints,
        PACKED_RECORDS_SCHEMA,
        limit=_BUCKET_BYTES,
    )


def _with_duplicate_windows(
    docs: DataFrame, length: int, slice_copies: int
) -> DataFrame:
    """Add a `records` column listing each document's windows that also occur earlier in the corpus."""
    rank = coalesce(col("doc_id").cast("bigint"), lit(_MAX_RANK))
    n_rows, n_ranks, n_bytes = docs.agg(
        count("*"), count_distinct(rank), F.sum(octet_length("text"))
    ).first()
    variant = xxhash64("text") if n_ranks < n_rows else lit(0).cast("bigint")
    keyed_docs = docs.select("*", rank.alias("rank"), variant.alias("variant"))
    n_buckets = 1 + (n_bytes or 0) // _TEXT_PER_BUCKET
    n_buckets = max(n_buckets, docs.sparkSession.sparkContext.defaultParallelism)

    routes = _route_windows(keyed_docs, length, slice_copies, n_buckets)
    segments = _extract_segments(keyed_docs, routes, length)
    return _attach_records(
        keyed_docs, _find_duplicate_windows(segments, length, n_buckets)
    )


def _remove_spans(
    chunk: pa.RecordBatch, texts: Texts, length: int
) -> tuple[Texts, np.ndarray, ...]:
    """Return the deduplicated texts, and the row indices, starts and ends of the removed spans."""
    records, rows = _unpack_attached_records(chunk)
    starts = texts.offsets[rows] + records["first"]
    order = np.argsort(starts)
    rows, starts = rows[order], starts[order]
    ends = np.maximum.accumulate(starts + records["count"][order] + length - 1)
    bounds = find_run_bounds(rows, np.cumsum(starts > np.roll(ends, 1)))
    rows = rows[bounds[:-1]]
    starts = starts[bounds[:-1]]
    ends = ends[bounds[1:] - 1]

    edges = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    n_removed = sums(ends - starts, np.searchsorted(rows, np.arange(len(texts) + 1)))
    deduplicated = Texts(
        texts.data[keep_mask], counts_to_bounds(texts.lengths - n_removed)
    )
    return deduplicated, rows, starts - texts.offsets[rows], ends - texts.offsets[rows]


def find_repeats(
    docs: DataFrame, length: int = MIN_LENGTH, slice_copies: int = SLICE_COPIES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the remaining bytes (`kept`) for each row.

    A UTF-8 byte is removed if it is part of a `length`-byte substring that also occurs earlier: in a
    document with a smaller id, or at a lower offset in the same document. Substrings may overlap,
    never cross documents, and are matched against the original input. `spans` are the maximal
    removed ranges, as half-open intervals. `slice_copies` limits how many occurrences of an anchor
    go to one task; it does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one
    document and get the same result; other rows that share an id are ordered by text hash. Long
    texts are scanned for anchors in 64 KB blocks, and are only needed in full for slicing.
    """

    def process_partition(batches: Batches):
        for chunk, texts in text_chunks(batches):
            deduplicated, rows, starts, ends = _remove_spans(chunk, texts, length)
            bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
            spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
            spans = pa.LargeListArray.from_arrays(bounds, spans)
            yield [chunk["doc_id"], texts.lengths, spans, deduplicated.to_arrow()]

    input_df = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    fields = (
        "n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )
    annotated_docs = _with_duplicate_windows(input_df, length, slice_copies)
    return map_batches(annotated_docs, process_partition, f"doc_id bigint, {fields}")


def remove_repeats(
    docs: DataFrame, length: int = MIN_LENGTH, slice_copies: int = SLICE_COPIES
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, leaving other columns unchanged.

    Partial UTF-8 characters left at span boundaries are also removed. Rows whose text is removed
    entirely are dropped, but rows whose text was already null or empty are preserved.
    """
    column_names = [
        name if name in ("doc_id", "text") else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    input_df = docs.toDF(*column_names)

    def process_partition(batches: Batches):
        for chunk, texts in text_chunks(batches):
            deduplicated, changed_rows, _, _ = _remove_spans(chunk, texts, length)
            output_texts, keep_mask = chunk["text"].to_pylist(), np.ones(
                len(texts), bool
            )
            for row in np.unique(changed_rows):
                output_texts[row] = deduplicated[row].tobytes().decode(errors="ignore")
                keep_mask[row] = bool(output_texts[row])
            columns = [
                pa.array(output_texts, pa.string()) if name == "text" else chunk[name]
                for name in column_names
            ]
            yield [column.filter(keep_mask) for column in columns]

    annotated_docs = _with_duplicate_windows(input_df, length, slice_copies)
    return map_batches(annotated_docs, process_partition, input_df.schema).toDF(
        *docs.columns
    )
