"""Word shingle sets, MinHash signatures and chosen-path trees for similarity search.

A tree (Christiani, Pagh and Sivertsen, 2018) starts with all sets at its root. Each node samples
signature positions using its own hash. For each position, a set is assigned to the child keyed by
its MinHash value there. A node samples 1 / threshold positions on average, so a pair at the
threshold shares one node per level in expectation, while dissimilar pairs diverge quickly.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tremorlake.llm.arrays import (
    counts_to_bounds,
    combine_hashes,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
    reduce_groups,
    sums,
)
from tremorlake.llm.texts import Texts

SIGNATURE_LENGTH = 128
MAX_DEPTH = 10

_PERMUTATIONS = mix64(np.arange(1, SIGNATURE_LENGTH + 1)).astype(np.uint32) | np.uint32(
    1
)
_MARGIN_STDDEVS = 4.5


def compute_shingle_sets(texts: Texts, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, deduplicated 64-bit shingle hashes of each text, and their bounds."""
    words = texts.lowered().words()
    shingles = hashes = words.hashes()
    remaining = words.bounds[words.owners + 1] - np.arange(len(words))
    for shift in range(1, n_words):
        shingles = np.where(
            remaining > shift,
            combine_hashes(shingles, np.roll(hashes, -shift)),
            shingles,
        )
    is_complete = remaining >= np.minimum(n_words, words.counts)[words.owners]
    shingles = shingles[is_complete]
    bounds = counts_to_bounds(sums(is_complete, words.bounds))
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[bounds[:-1][words.counts > 0]] = True
    return shingles[is_first], counts_to_bounds(sums(is_first, bounds))


def compute_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each set's MinHash signature: the low 16 bits of its minimum per permutation."""
    values = shingles.astype(np.uint32)
    minima = [
        reduce_groups(np.minimum, values * factor, bounds) for factor in _PERMUTATIONS
    ]
    return np.stack(minima, axis=1).astype(np.uint16)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingles is at least `percent` / 100.

    `recall` is the minimum probability of finding a pair that is exactly at the threshold and must
    be searched to the maximum depth. Recall is much higher for all other matching pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    recall: float = 0.999

    @cached_property
    def n_trees(self) -> int:
        """Minimum number of trees to reach the target recall, accounting for signature noise."""
        threshold = self.percent / 100
        n = SIGNATURE_LENGTH
        n_matches = np.arange(n + 1)
        binomial_coeffs = np.array([float(math.comb(n, k)) for k in n_matches])
        match_pmf = (
            binomial_coeffs * threshold**n_matches * (1 - threshold) ** (n - n_matches)
        )
        n_samples, p_extra = divmod(1 / threshold, 1)
        p_survival = np.ones(n + 1)
        for _ in range(MAX_DEPTH):
            p_miss = 1 - p_survival * n_matches / n
            p_survival = 1 - p_miss**n_samples * (1 - p_extra + p_extra * p_miss)
        n_trees = 1
        while match_pmf @ (1 - p_survival) ** n_trees > 1 - self.recall:
            n_trees += 1
        return n_trees

    @cached_property
    def min_agreeing(self) -> float:
        """Minimum number of matching signature positions to qualify for an exact comparison."""
        threshold = self.percent / 100
        stddev = math.sqrt(SIGNATURE_LENGTH * threshold * (1 - threshold))
        return SIGNATURE_LENGTH * threshold - _MARGIN_STDDEVS * stddev

    def links(self, n_common, size_a, size_b):
        return 100 * n_common >= self.percent * (size_a + size_b - n_common)

    def roots(self, n_sets: int) -> tuple[np.ndarray, np.ndarray]:
        """Assign every set to the root of every tree, returning node IDs and set row indices."""
        nodes = np.tile(mix64(np.arange(1, self.n_trees + 1)), n_sets)
        return nodes, np.repeat(np.arange(n_sets), self.n_trees)

    def branch(self, nodes: np.ndarray, rows: np.ndarray, signatures: np.ndarray):
        """Assign sets to the next tree level, returning child node IDs and set row indices."""
        n_samples = (100 / self.percent + (nodes >> np.uint64(40)) / (1 << 24)).astype(
            np.int64
        )
        parents = bounds_to_group_ids(counts_to_bounds(n_samples))
        hashes = combine_hashes(
            nodes[parents], concat_ranges(np.zeros_like(n_samples), n_samples)
        )
        rows = rows[parents]
        return (
            combine_hashes(
                hashes, signatures[rows, hashes % np.uint64(SIGNATURE_LENGTH)]
            ),
            rows,
        )
