"""An Aho-Corasick automaton over word ids, stored in flat arrays.

The patterns are the sliding windows of a set of items. Because they overlap, the trie is implicit:
a state is an n-gram of at most `window` item words, identified by its length and the position of
its first occurrence. The edge to the next word of that occurrence is implicit; only the remaining
edges, at most one per item word, are stored in a hash table. The failure link drops the n-gram's
first word. Memory usage is about 90 bytes per item word.

A state depends only on the last `window` words, so each text is split into chunks (lanes) that are
scanned in lockstep, with one vectorized step per word.
"""

from collections.abc import Iterator

import numpy as np

from tremorlake.llm.arrays import HashIndex, mix64, bounds_to_group_ids, concat_ranges

ROOT = 0
_LANE_WORDS = 48


class WindowAutomaton:
    """A matcher built from item word hashes and bounds. Items shorter than `window` match whole."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, window: int):
        vocabulary, word_ids = np.unique(hashes, return_inverse=True)
        self._vocabulary = HashIndex(vocabulary)
        self._n_ids = len(vocabulary)
        self._window = window
        positions = np.arange(len(word_ids))
        item_ids = bounds_to_group_ids(bounds).astype(np.int32)
        length_dtype = np.min_scalar_type(window)
        n_states = len(word_ids) * window + 1
        self._words = np.append(word_ids, -1).astype(np.int32)
        self._reach = np.minimum(bounds[item_ids + 1] - positions, window).astype(
            length_dtype
        )
        self._fail = np.zeros(n_states, np.min_scalar_type(-n_states))
        self._of_word = np.zeros(len(vocabulary) + 1, np.int64)
        # Length of the longest pattern that ends at each state.
        self.longest = np.zeros(n_states, length_dtype)

        ngram_states = np.zeros(len(word_ids) + 1, np.int64)
        is_item_start = positions == bounds[item_ids]
        edges, output_keys = [], []
        for length in range(1, window + 1):
            positions = positions[self._reach[positions] >= length]
            states = self._extend(ngram_states, positions, length, edges)
            pattern_starts = (
                positions if length == window else positions[is_item_start[positions]]
            )
            pattern_starts = pattern_starts[self._reach[pattern_starts] == length]
            self.longest[states] = self.longest[self._fail[states]]
            self.longest[ngram_states[pattern_starts]] = length
            output_keys.append(
                ngram_states[pattern_starts] * len(bounds) + item_ids[pattern_starts]
            )
        keys, targets = map(np.concatenate, zip(*edges))
        self._edges = HashIndex(keys)
        self._targets = np.append(targets, np.zeros(1, targets.dtype))
        state_item_pairs = np.divmod(
            np.unique(np.concatenate(output_keys)), len(bounds)
        )
        self._accepting = state_item_pairs[0]
        self._items = state_item_pairs[1].astype(np.int32)

    def _edge_keys(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        return mix64(states * self._n_ids + word_ids)

    def _extend(
        self, ngram_states: np.ndarray, positions: np.ndarray, length: int, edges: list
    ) -> np.ndarray:
        """Extend the n-grams starting at `positions` by one word and return the new states."""
        keys = self._edge_keys(
            ngram_states[positions], self._words[positions + length - 1]
        )
        keys, first_positions, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        first_positions = positions[first_positions]
        states = first_positions * self._window + length
        self._fail[states] = ngram_states[first_positions + 1]
        if length == 1:
            self._of_word[self._words[first_positions]] = states
        is_explicit_edge = (ngram_states[first_positions] != states - 1) & (length > 1)
        edges.append(
            (keys[is_explicit_edge], states[is_explicit_edge].astype(self._fail.dtype))
        )
        ngram_states[positions] = states[inverse]
        return states

    def _advance(self, states: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Transition each state on its input word, following failure links as needed."""
        result = self._of_word[word_ids]
        lanes = np.arange(len(word_ids))
        while len(lanes):
            positions, last_offsets = np.divmod(states - 1, self._window)
            has_implicit_edge = (last_offsets + 1 < self._reach[positions]) & (
                self._words[positions + last_offsets + 1] == word_ids
            )
            explicit_targets = self._targets[
                self._edges.find(self._edge_keys(states, word_ids))
            ]
            next_states = np.where(has_implicit_edge, states + 1, explicit_targets)
            result[lanes[next_states != ROOT]] = next_states[next_states != ROOT]
            states = self._fail[states].astype(np.int64)
            pending = np.flatnonzero((next_states == ROOT) & (states != ROOT))
            lanes = lanes[pending]
            states = states[pending]
            word_ids = word_ids[pending]
        return result

    def scan(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the state after each word of the texts. Unknown words reset to the root."""
        word_ids = self._vocabulary.find(hashes)
        positions = np.arange(len(hashes))
        continues_run = np.zeros(len(word_ids) + 1, bool)
        continues_run[1:-1] = (word_ids[1:] >= 0) & (word_ids[:-1] >= 0)
        continues_run[bounds] = False
        run_starts = np.maximum.accumulate(np.where(continues_run[:-1], 0, positions))
        lane_starts = np.flatnonzero((positions - run_starts) % _LANE_WORDS == 1)
        # Start scanning early enough for each lane to be in the correct state at its first word.
        cursors = np.maximum(lane_starts - self._window + 1, run_starts[lane_starts])
        states = self._of_word[word_ids]
        lane_states = states[cursors]
        while len(lane_starts):
            active = np.flatnonzero(
                continues_run[cursors + 1] & (cursors + 1 < lane_starts + _LANE_WORDS)
            )
            lane_starts = lane_starts[active]
            cursors = cursors[active] + 1
            lane_states = self._advance(lane_states[active], word_ids[cursors])
            states[cursors[cursors >= lane_starts]] = lane_states[
                cursors >= lane_starts
            ]
        return states

    def items_ending_at(self, states: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the ids of items with a pattern that ends at any of the given states."""
        while len(states := np.unique(states[self.longest[states] > 0])):
            starts, ends = (
                np.searchsorted(self._accepting, states, side)
                for side in ("left", "right")
            )
            yield self._items[concat_ranges(starts, ends - starts)]
            states = self._fail[states].astype(np.int64)
