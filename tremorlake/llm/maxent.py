"""Maximum-entropy next-symbol model with feature hashing and a hierarchical softmax.

Symbols are grouped into a hierarchy of classes of roughly equal frequency. A symbol's probability
is the product of one small softmax per level, instead of one over the whole vocabulary, and
frequent symbols have short paths. Each context feature is hashed together with the current class
to select a row of weights.
"""

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np

from tremorlake.llm.arrays import combine_hashes, mix64, bounds_to_group_ids

_ROW_HASH_MULTIPLIER = np.uint32(mix64(np.ones(1))[0] >> 32 | 1)
_BATCH_TOKENS = 4096
# Both clipping limits keep float32 exponentials finite and positive.
_MAX_LOGIT, _MAX_WEIGHT = 40, 20
_EMPTY_MEMBER_EPSILON = 1e-12
_LEARNING_RATE = 1.0
_PRIOR_COUNT = 50
_DAMPING = 0.5


@dataclass(frozen=True)
class ModelLayout:
    """Model dimensions: vocabulary size, class `width` (must be even) and weight table size."""

    n_words: int = 50_000
    width: int = 16
    table_bits: int = 18


def hash_context_features(
    word_hashes: np.ndarray, is_common: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return a 32-bit hash per feature and token, from the hashes of the preceding whole words.

    The features are the previous word, the previous bigram, and a skip-gram: the most recent common
    word at any distance. Features never cross text boundaries.
    """
    positions = np.arange(len(word_hashes))
    starts = bounds[bounds_to_group_ids(bounds)]
    common = np.append(-1, np.flatnonzero(is_common))
    n_before = np.cumsum(is_common) - is_common

    def hash_at(indices: np.ndarray) -> np.ndarray:
        return word_hashes.take(indices, mode="clip") * (indices >= starts)

    prev = hash_at(positions - 1)
    features = [
        prev,
        combine_hashes(prev, hash_at(positions - 2)),
        ~hash_at(common[n_before]),
    ]
    return (np.stack(features) >> np.uint64(32)).astype(np.uint32)


def _split_by_mass(cumsum: list[float], start: int, end: int, width: int) -> list[int]:
    """Split a symbol range into at most `width` ranges of similar mass, given cumulative counts."""
    bounds = [start]
    while (pos := bounds[-1]) < end:
        n_left = width + 1 - len(bounds)
        split = (
            bisect_right(
                cumsum, cumsum[pos] + (cumsum[end] - cumsum[pos]) / n_left, pos, end
            )
            - 1
        )
        bounds.append(
            end if n_left == 1 else max(pos + 1, min(split, end - n_left + 1))
        )
    return bounds


@dataclass
class MaxEnt:
    """Maximum-entropy language model with a hierarchical softmax.

    `biases` has one row per class, and `seen` counts the updates to each row of `weights`. For each
    level, `paths` maps a symbol to its flat index in `biases`, or -1 past the end of its path.
    """

    layout: ModelLayout
    paths: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    _factors: np.ndarray | None = None

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, layout: ModelLayout = ModelLayout()
    ) -> "MaxEnt":
        """Initialize a model that predicts the unigram distribution given by `counts`.

        Counts must be positive. Adjacent symbols are grouped into the same classes.
        """
        width = layout.width
        cumsum = list(accumulate(counts.tolist(), initial=0.0))
        classes = [(0, len(counts), 0)]
        paths = []
        biases = []
        for start, end, level in classes:
            if level == len(paths):
                paths.append(np.full(len(counts), -1, np.int32))
            members = list(pairwise(_split_by_mass(cumsum, start, end, width)))
            for lo, hi in members:
                paths[level][lo:hi] = len(biases)
                biases.append((cumsum[hi] - cumsum[lo]) / (cumsum[end] - cumsum[start]))
            biases += [_EMPTY_MEMBER_EPSILON] * (width - len(members))
            classes += [(lo, hi, level + 1) for lo, hi in members if hi - lo > 1]
        biases = np.log(np.float32(biases)).reshape(-1, width)
        n_rows = 1 << layout.table_bits
        return cls(
            layout,
            paths,
            biases,
            np.zeros((n_rows, width), np.float32),
            np.zeros(n_rows),
        )

    def _levels(self, symbols: np.ndarray, features: np.ndarray):
        """Yield each level's active tokens, their classes, weight rows and flat target indices."""
        width = self.layout.width
        tokens = np.arange(len(symbols))
        for path in self.paths:
            cells = path.take(symbols)
            if len(active := np.flatnonzero(cells >= 0)) < len(cells):
                arrays = (cells, tokens, symbols, features)
                cells, tokens, symbols, features = (
                    array.take(active, axis=-1) for array in arrays
                )
            classes = cells // width
            hashes = (features + classes.view(np.uint32)) * _ROW_HASH_MULTIPLIER
            rows = (hashes >> (32 - self.layout.table_bits)).astype(np.intp)
            yield tokens, classes, rows, (
                np.arange(len(cells)) - classes
            ) * width + cells

    def log10_probabilities(
        self, symbols: np.ndarray, features: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each symbol given its context features.

        The exponentiated weights are cached, so each softmax only multiplies rows.
        """
        if self._factors is None:
            self._factors = np.exp(np.clip(self.weights, -_MAX_WEIGHT, _MAX_WEIGHT))
        priors = np.exp(self.biases)
        ones = np.ones(self.layout.width, np.float32)
        probs = np.ones(len(symbols))
        for start in range(0, len(symbols), _BATCH_TOKENS):
            batch = slice(start, start + _BATCH_TOKENS)
            for tokens, classes, rows, targets in self._levels(
                symbols[batch], features[:, batch]
            ):
                scores = priors.take(classes, axis=0)
                for feature_rows in rows:
                    scores *= self._factors.take(feature_rows, axis=0)
                probs[batch][tokens] *= scores.take(targets).astype(float) / (
                    scores @ ones
                )
        return np.log10(probs)

    def learn(self, symbols: np.ndarray, features: np.ndarray) -> None:
        """Run one epoch of mini-batch SGD. A row's learning rate decays with its update count."""
        self._factors, n_batches = None, -(-len(symbols) // _BATCH_TOKENS)
        for offset in range(n_batches):
            batch = (
                np.ascontiguousarray(a[..., offset::n_batches])
                for a in (symbols, features)
            )
            for _, classes, rows, targets in self._levels(*batch):
                self._descend(classes, rows, targets)

    def _descend(
        self, classes: np.ndarray, rows: np.ndarray, targets: np.ndarray
    ) -> None:
        logits = self.biases.take(classes, axis=0)
        for feature_rows in rows:
            logits += self.weights.take(feature_rows, axis=0)
        # The gradients stay scaled by `normalizers`; the learning rates compensate for this.
        gradients = np.exp(
            np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits
        )
        normalizers = gradients @ np.ones(self.layout.width, np.float32)
        gradients.ravel()[targets] -= normalizers

        old_counts = self.seen.take(rows)
        np.add.at(self.seen, rows.ravel(), 1.0)
        new_counts = self.seen.take(rows)
        inverse_rates = (
            np.sqrt(new_counts.astype(np.float32) + _PRIOR_COUNT) / _LEARNING_RATE
        )
        inverse_rates += _DAMPING * (new_counts - old_counts).astype(np.float32)
        for feature_rows, rates in zip(rows, -1 / (inverse_rates * normalizers)):
            # View each pair of weights as one complex number to halve the scatter-add work.
            updates = (gradients * rates[:, None]).view(np.complex64)
            for column, update in zip(self.weights.view(np.complex64).T, updates.T):
                np.add.at(column, feature_rows, update)
