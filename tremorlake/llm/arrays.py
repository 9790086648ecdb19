"""NumPy helpers for ragged arrays: groups are stored contiguously, with offsets in `bounds`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    mixed = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine integer arrays into one hash per row. The result depends on argument order."""
    result = first.astype(np.uint64, copy=False)
    for other in others:
        result = mix64(
            result * GOLDEN_RATIO_64
            + other.astype(np.uint64, copy=False)
            + GOLDEN_RATIO_64
        )
    return result


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group id of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + count)` for each (start, count) pair."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def reduce_groups(ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype=None):
    """Reduce each group with `ufunc`, returning zero for empty groups."""
    result = np.zeros(len(bounds) - 1, dtype or values.dtype)
    nonempty = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(nonempty):
        result[nonempty] = ufunc.reduceat(
            values[: bounds[-1]], bounds[nonempty], dtype=dtype
        )
    return result


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each group as int64 or float64."""
    return reduce_groups(
        np.add, values, bounds, float if values.dtype.kind == "f" else np.int64
    )


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal rows."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode integers as zero-based codes, in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges of at most `max_weight`. An oversized element gets its own range."""
    prefix_sums, start = counts_to_bounds(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield start, end
        start = end


class HashIndex:
    """An open-addressing hash table mapping distinct, well-mixed 64-bit keys to their positions."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self.slots = np.full(4 << len(keys).bit_length(), -1, np.int32)
        pending = np.arange(len(keys))
        slots = self._home(self.keys[:-1])
        while len(pending):
            is_free = self.slots[slots] < 0
            self.slots[slots[is_free]] = pending[is_free]
            collided = self.slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self.slots)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(65 - len(self.slots).bit_length())).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's position in the array the index was built from, or -1 if absent."""
        slots = self._home(keys)
        positions = self.slots[slots].astype(np.int64)
        pending = np.flatnonzero((positions >= 0) & (self.keys[positions] != keys))
        slots = slots[pending]
        while len(pending):
            slots = (slots + 1) % len(self.slots)
            positions[pending] = entries = self.slots[slots]
            collided = (entries >= 0) & (self.keys[entries] != keys[pending])
            pending = pending[collided]
            slots = slots[collided]
        return positions


class KeyCounter:
    """An exact counter for 64-bit keys that buffers input and compacts it periodically."""

    _PENDING_KEYS = 1 << 21

    def __init__(self):
        self._keys = np.zeros(0, np.uint64)
        self._counts = np.zeros(0, np.int64)
        self._pending, self._n_pending = [], 0

    def __len__(self) -> int:
        """Return the number of compacted and buffered entries, as a proxy for memory usage."""
        return len(self._keys) + self._n_pending

    def add(self, keys: np.ndarray) -> None:
        self._pending.append(keys)
        self._n_pending += len(keys)
        if self._n_pending >= self._PENDING_KEYS:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys, as signed integers, and their counts."""
        if self._pending:
            keys, counts = np.unique(np.concatenate(self._pending), return_counts=True)
            keys = np.append(self._keys, keys)
            counts = np.append(self._counts, counts)
            order = np.argsort(keys, kind="stable")
            bounds = find_run_bounds(keys[order])
            self._keys, self._counts = keys[order[bounds[:-1]]], sums(
                counts[order], bounds
            )
            self._pending, self._n_pending = [], 0
        return self._keys.view(np.int64), self._counts
