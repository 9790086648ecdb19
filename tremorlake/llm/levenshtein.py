"""Fuzzy matching of words against a lexicon.

A Levenshtein automaton runs over the lexicon's trie: each state is the set of trie nodes reachable
from the input prefix, with the minimum edit distance to each. States are built lazily and cached in
a transition table, so a batch of words advances with one vectorized lookup per character.
"""

from dataclasses import dataclass

import numpy as np

from tremorlake.llm.texts import Texts

NO_MATCH = -1
_DEAD, _START = 0, 1
_MAX_TRANSITIONS = 1 << 23


@dataclass(frozen=True)
class LexiconTerm:
    """A word with a maximum edit distance, or a stem that is matched as an exact prefix."""

    text: str
    max_edits: int = 0
    is_stem: bool = False


class LexiconAutomaton:
    def __init__(self, terms: list[LexiconTerm]):
        self._terms = terms
        alphabet = sorted({char for term in terms for char in term.text})
        self._symbols = np.zeros(0x110000, np.int32)
        self._symbols[list(map(ord, alphabet))] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        # Per trie node: its children, the terms ending there, and the max edits in its subtree.
        self._children = [{}]
        self._ending = [[]]
        self._budget = [0]
        for term_index, term in enumerate(terms):
            self._insert(term_index, term)
        self._reset()

    def _insert(self, term_index: int, term: LexiconTerm) -> None:
        node, path = 0, [0]
        for symbol in self._symbols[list(map(ord, term.text))].tolist():
            if symbol not in self._children[node]:
                self._children[node][symbol] = len(self._children)
                self._children.append({})
                self._ending.append([])
                self._budget.append(0)
            path.append(node := self._children[node][symbol])
        self._ending[node].append(term_index)
        for node in path:
            self._budget[node] = max(self._budget[node], term.max_edits)

    def _reset(self) -> None:
        self._numbers, self._states = {}, []
        self._table = np.full((64, self._width), -1, np.int32)
        self._outcomes = np.zeros((64, 2), np.int32)
        self._state({}, None)
        self._state({0: 0}, None)

    def _state(self, distances: dict[int, int], stem: int | None) -> int:
        """Get or create a state and return its ID. `stem` is the lowest matched stem index."""
        stack = list(distances)
        while stack:
            node = stack.pop()
            edits = distances[node] + 1
            for child in (
                self._children[node].values() if edits <= self._budget[node] else ()
            ):
                if edits <= self._budget[child] and edits < distances.get(
                    child, edits + 1
                ):
                    distances[child] = edits
                    stack.append(child)
        matches = [
            (edits, index)
            for node, edits in distances.items()
            for index in self._ending[node]
            if edits <= self._terms[index].max_edits
        ] + [(0, stem)] * (stem is not None)
        stem = min(
            (index for _, index in matches if self._terms[index].is_stem), default=None
        )

        key = (frozenset(distances.items()), stem)
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            if len(self._states) == len(self._table):
                self._table = np.concatenate(
                    [self._table, np.full_like(self._table, -1)]
                )
                self._outcomes = np.concatenate([self._outcomes, self._outcomes])
            self._outcomes[len(self._states)] = min(matches, default=(0, NO_MATCH))
            self._states.append(key)
        return self._numbers[key]

    def _follow(self, state: int, symbol: int) -> int:
        nodes, stem = self._states[state]
        distances = {}
        for node, edits in nodes:
            children = self._children[node]
            transitions = [(children[symbol], edits)] if symbol in children else []
            if edits < self._budget[node]:
                transitions += [
                    (target, edits + 1) for target in (node, *children.values())
                ]
            for target, cost in transitions:
                if cost <= self._budget[target] and cost < distances.get(
                    target, cost + 1
                ):
                    distances[target] = cost
        return self._state(distances, stem)

    def match(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index and edit distance. Ties go to the first term."""
        if self._table.size > _MAX_TRANSITIONS:
            self._reset()
        code_points, positions = words.code_points()
        symbols = self._symbols[code_points]
        bounds = np.searchsorted(positions, words.offsets)
        states = np.full(len(words), _START)
        lengths = np.diff(bounds)
        active = np.arange(len(words))
        max_length = max(
            (len(term.text) + term.max_edits for term in self._terms), default=0
        )
        # Beyond `max_length` only stems can match, so further characters cannot change the result.
        for step in range(max_length + 1):
            active = active[(lengths[active] > step) & (states[active] != _DEAD)]
            cells = states[active] * self._width + symbols[bounds[active] + step]
            for cell in np.unique(cells[self._table.ravel()[cells] < 0]).tolist():
                state, symbol = divmod(cell, self._width)
                next_state = self._follow(state, symbol)
                self._table[state, symbol] = next_state
            states[active] = self._table.ravel()[cells]
        edits, term_indices = self._outcomes[states].T
        return term_indices, edits
