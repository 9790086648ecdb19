"""Text batches stored in one contiguous UTF-8 buffer for vectorized splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import regex
import xxhash

from tremorlake.llm.arrays import GOLDEN_RATIO_64, mix64, bounds_to_group_ids

_SHORT_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LENGTH_SEEDS = mix64(np.arange(_SHORT_BYTES + 1, dtype=np.uint64) + GOLDEN_RATIO_64)
_N_CODE_POINTS = 0x110000


def byte_set(pattern: bytes) -> bytes:
    """Build a `Texts.flags` lookup table marking the bytes that match a character class."""
    return bytes(
        regex.match(pattern, bytes([value])) is not None for value in range(256)
    )


WHITESPACE = byte_set(rb"[\x20\x09-\x0D]")
NON_WHITESPACE = byte_set(rb"[^\x20\x09-\x0D]")
UTF8_START_BYTES = byte_set(rb"[^\x80-\xBF]")


@cache
def character_classes(*patterns: str) -> np.ndarray:
    """Map each code point to the index of its first matching class, or `len(patterns)` if none."""
    alphabet = (
        np.arange(_N_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.full(_N_CODE_POINTS, len(patterns), np.uint8)
    for index, pattern in reversed(list(enumerate(patterns))):
        for match in regex.finditer(pattern + "+", alphabet):
            table[match.start() : match.end()] = index
    return table


@dataclass
class Texts:
    """A batch of texts in one byte buffer. Text `i` is `data[offsets[i] : offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray | list) -> "Texts":
        """Create a view over strings or byte strings, treating nulls as empty."""
        if isinstance(values, list):
            values = pa.array(values, pa.large_binary())
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        values = values.cast(pa.large_binary())
        if values.null_count:
            values = values.fill_null(b"")
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.data[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def blocks(self, limit: int, *delimiters: bytes) -> Iterator["Texts"]:
        """Split a single long text into blocks for incremental counting. Yield other batches whole.

        A block ends after `limit` to `2 * limit` bytes, just before a delimiter. `delimiters` are
        `byte_set` tables tried in priority order. If none matches, the block grows until one does.
        """
        start, pos = 0, limit
        while len(self) == 1 and pos < len(self.data):
            window = self.data[pos : pos + limit].tobytes()
            offset = next(
                (i for d in delimiters if (i := window.translate(d).find(1)) >= 0), None
            )
            if offset is not None:
                pos += offset
                yield Texts(self.data[start:pos], np.array([0, pos - start]))
                start = pos
            pos += limit
        yield Texts(self.data[start:], np.maximum(self.offsets - start, 0))

    def translated(self, table: bytes) -> "Texts":
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets)

    def flags(self, table: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that belong to a `byte_set`."""
        return self.translated(table).data.view(bool)

    def runs(self, mask: np.ndarray, opens: np.ndarray | None = None) -> "Spans":
        """Return maximal runs of True in `mask`, split at text starts and where `opens` is set."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        if opens is not None:
            continues_run[:-1] &= ~opens
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask > continues_run[:-1])
        return Spans(self, starts, np.flatnonzero(mask > continues_run[1:]) + 1)

    def words(self, table: bytes = NON_WHITESPACE) -> "Spans":
        return self.runs(self.flags(table))

    def cut(self, starts: np.ndarray) -> "Spans":
        """Split at the ascending offsets in `starts`, which must include the start of each text."""
        return Spans(self, starts, np.append(starts[1:], len(self.data))[: len(starts)])

    def code_points(self) -> tuple[np.ndarray, np.ndarray]:
        """Decode the buffer into code points and their starting byte offsets."""
        is_start_byte = self.flags(UTF8_START_BYTES).copy()
        is_start_byte[self.offsets[:-1][self.lengths > 0]] = True
        positions = np.flatnonzero(is_start_byte)
        points = self.data[positions].astype(np.int32)
        multibyte = np.flatnonzero(points >= 0xC0)
        lead_bytes = points[multibyte]
        lead_positions = positions[multibyte]
        n_continuation = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
        decoded = lead_bytes & (0x3F >> n_continuation)
        for step in (1, 2, 3):
            payload_bits = self.data.take(lead_positions + step, mode="clip") & 0x3F
            decoded = np.where(
                n_continuation >= step, decoded << 6 | payload_bits, decoded
            )
        points[multibyte] = np.minimum(decoded, _N_CODE_POINTS - 1)
        return points, positions


@dataclass
class Spans:
    """Sorted, non-overlapping byte ranges within a batch of texts, such as words."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def bounds(self) -> np.ndarray:
        """Span index boundaries. Text `i` contains spans `bounds[i] : bounds[i + 1]`."""
        return np.searchsorted(self.starts, self.texts.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        return bounds_to_group_ids(self.bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def select(self, indexer: np.ndarray) -> "Spans":
        return Spans(self.texts, self.starts[indexer], self.ends[indexer])

    def to_arrow(self) -> pa.Array:
        if not len(self):
            return pa.array([], pa.large_binary())
        if np.array_equal(self.starts[1:], self.ends[:-1]):
            return Texts(
                self.texts.data, np.append(self.starts, self.ends[-1])
            ).to_arrow()
        offsets = np.stack([self.starts, self.ends], axis=1).ravel()
        return (
            Texts(self.texts.data, offsets)
            .to_arrow()
            .take(np.arange(0, len(offsets), 2))
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the unique byte strings and each span's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes. Short spans are read eight bytes at a time."""
        data = self.texts.data
        u64_view = np.ndarray(
            len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), 0, (1,)
        )
        lengths = self.ends - self.starts

        def update_hash(state, indexer, offset):
            mask = _LOW_BYTE_MASKS.take(lengths[indexer] - offset, mode="clip")
            return mix64(state ^ (u64_view[self.starts[indexer] + offset] & mask))

        result = update_hash(_LENGTH_SEEDS.take(lengths, mode="clip"), slice(None), 0)
        remaining = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_BYTES, 8):
            result[remaining] = update_hash(result[remaining], remaining, offset)
            remaining = remaining[lengths[remaining] > offset + 8]
        for index in remaining:
            result[index] = xxhash.xxh3_64_intdigest(
                data[self.starts[index] : self.ends[index]]
            )
        return result
