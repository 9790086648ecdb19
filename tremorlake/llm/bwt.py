"""Find long repeated substrings in a bounded set of strings using the Burrows-Wheeler transform.

Longest common prefix (LCP) values are computed by breadth-first backward extension (Beller, Gog,
Ohlebusch and Schnattinger, 2013). They are produced in increasing order, so the search stops at
the minimum repeat length.
"""

import numpy as np

from tremorlake.llm.arrays import (
    bounds_to_group_ids,
    concat_ranges,
    reduce_groups,
    find_run_bounds,
)

SENTINEL = 0
_SYMBOL_BITS, _KEY_SYMBOLS = 9, 7


def _sort_order(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (sort indices, sorted keys) for non-negative keys. Packing avoids a slower argsort."""
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return order, keys[order]
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1), packed >> index_bits


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `SENTINEL`-terminated strings. Earlier sentinels sort first.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each round.
    """
    n, bits = len(symbols), len(symbols).bit_length()
    padded = np.append(symbols, np.zeros(_KEY_SYMBOLS, symbols.dtype))
    keys = np.zeros(n, np.int64)
    in_string = np.ones(n, bool)
    for offset in range(_KEY_SYMBOLS):
        next_symbols = padded[offset : offset + n] * in_string
        in_string &= next_symbols != SENTINEL
        keys <<= _SYMBOL_BITS
        keys |= next_symbols
    suffixes = np.argsort(keys)
    # For suffixes that terminate within the key, break ties by the input order of their strings.
    terminated = np.flatnonzero(~in_string[suffixes])
    suffixes[terminated] = suffixes[terminated][
        np.lexsort((suffixes[terminated], keys[suffixes[terminated]]))
    ]
    keys = keys[suffixes]
    keys[terminated] = -1 - terminated

    ranks = np.empty(n, np.int64)
    rows = np.arange(n)
    tied_suffixes = suffixes
    prefix_length = _KEY_SYMBOLS
    while len(rows):
        is_group_start = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        group_starts = np.maximum.accumulate(rows * is_group_start[:-1])
        ranks[tied_suffixes] = group_starts
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows[unresolved]
        tied_suffixes = tied_suffixes[unresolved]
        order, keys = _sort_order(
            group_starts[unresolved] << bits | ranks[tied_suffixes + prefix_length],
            2 * bits,
        )
        suffixes[rows] = tied_suffixes = tied_suffixes[order]
        prefix_length *= 2
    return suffixes


def find_lcp_boundaries(bwt: np.ndarray, min_length: int) -> np.ndarray:
    """Flag rows whose suffix has an LCP shorter than `min_length` with the next row's suffix.

    Rows that share a prefix form an interval. Prepending a symbol to that prefix gives, through
    the last-to-first (LF) mapping, the interval of a prefix one symbol longer. If no shorter prefix
    has reached an interval's end, that interval determines the LCP value there. Only those
    intervals are extended further.
    """
    n = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    first_column = bwt[symbol_order]
    last_to_first = np.empty(n, np.int64)
    last_to_first[symbol_order] = np.arange(n)
    n_strings = np.searchsorted(first_column, SENTINEL, "right")
    bits = n.bit_length()

    bounds = np.union1d(np.arange(n_strings), find_run_bounds(first_column))
    first_rows = bounds[:-1]
    last_rows = bounds[1:] - 1
    is_boundary = np.zeros(n, bool)
    is_boundary[last_rows] = True
    for _ in range(min_length - 1):
        sizes = last_rows - first_rows + 1
        packed = last_to_first[concat_ranges(first_rows, sizes)] << bits | np.repeat(
            first_rows, sizes
        )
        packed.sort()
        packed = packed[np.searchsorted(packed, n_strings << bits) :]
        if not len(packed):
            break
        rows = packed >> bits
        bounds = find_run_bounds(packed & ((1 << bits) - 1), first_column[rows])
        first_rows = rows[bounds[:-1]]
        last_rows = rows[bounds[1:] - 1]
        unvisited = np.flatnonzero(~is_boundary[last_rows])
        first_rows = first_rows[unvisited]
        last_rows = last_rows[unvisited]
        is_boundary[last_rows] = True
    return is_boundary


def flag_repeated_substrings(
    symbols: np.ndarray, positions: np.ndarray, min_length: int
) -> np.ndarray:
    """Flag offsets whose next `min_length` symbols also occur earlier, ordered by `positions`."""
    suffixes = suffix_array(symbols)
    is_boundary = find_lcp_boundaries(symbols[suffixes - 1], min_length)
    bounds = np.append(0, np.flatnonzero(is_boundary) + 1)
    positions = positions[suffixes]
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffixes] = (
        positions
        > reduce_groups(np.minimum, positions, bounds)[bounds_to_group_ids(bounds)]
    )
    return is_repeated
