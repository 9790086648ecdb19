"""Language identification with a nearest-centroid classifier.

Each text is an L2-normalised TF-IDF vector over hashed character n-grams of length one to three.
Texts are clustered per language, since a language spans several styles and topics. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that
similarity is below a threshold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    size,
    try_element_at,
    xxhash64,
)

from tremorlake.llm.arrays import (
    counts_to_bounds,
    mix64,
    bounds_to_group_ids,
    find_run_bounds,
    sums,
)
from tremorlake.llm.tasks import (
    Batches,
    annotate,
    is_sampled,
    map_batches,
    map_groups,
    text_chunks,
)
from tremorlake.llm.texts import UTF8_START_BYTES, WHITESPACE, Texts, character_classes
from tremorlake.sources.scratch import materialize

UNDETERMINED = "und"
CENTROIDS = 4
SAMPLE_DOCS = 2000
MAX_LANGUAGES = 10_000
MAX_MODEL_BYTES = 1 << 28

_FEATURE_BITS = 16
_N_FEATURES = 1 << _FEATURE_BITS
_CHUNK_BYTES = 1 << 18
_ENTRY_BYTES = 8
_NGRAM_HASH_MULTIPLIERS = mix64(np.arange(1, 4)).astype(np.uint32) | np.uint32(1)
_KMEANS_ITERATIONS = 8
# The rejection threshold is this fraction of a language's 5th-percentile cosine similarity.
_FAR_QUANTILE, _FAR_SHARE = 0.05, 0.5


@dataclass
class Vectors:
    """Sparse vectors in CSR layout: vector `i` holds the entries in `bounds[i]:bounds[i + 1]`."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Build vectors from the list columns `features` and `weights`."""
        arrays = [
            pc.list_flatten(table[name]).to_numpy() for name in ("features", "weights")
        ]
        return cls(
            *arrays,
            counts_to_bounds(pc.list_value_length(table["features"]).to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def owners(self) -> np.ndarray:
        return bounds_to_group_ids(self.bounds)

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalised TF-IDF weights."""
        weights = (1 + np.log(self.weights, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(sums(weights * weights, self.bounds)).astype(np.float32)
        return Vectors(self.features, weights / norms[self.owners], self.bounds)

    def dense(self) -> Iterator[np.ndarray]:
        """Yield each vector as a dense array."""
        for start, end in pairwise(self.bounds):
            vector = np.zeros(_N_FEATURES, np.float32)
            vector[self.features[start:end]] = self.weights[start:end]
            yield vector

    def cosines(self, centroids: Iterable[np.ndarray]) -> np.ndarray:
        products = (
            centroid.take(self.features) * self.weights for centroid in centroids
        )
        return np.stack([sums(product, self.bounds) for product in products], axis=1)

    def mean_direction(self, mask: np.ndarray) -> np.ndarray:
        total = np.bincount(
            self.features, self.weights * mask[self.owners], _N_FEATURES
        )
        return (total / np.linalg.norm(total)).astype(np.float32)


def count_grams(texts: Texts) -> Vectors:
    """Count the n-grams in each text, treating non-letters as word boundaries."""
    if len(texts) != 1 or len(texts.data) <= _CHUNK_BYTES:
        return _count_chunk_ngrams(texts)
    counts = np.zeros(_N_FEATURES, np.int64)
    for block in map(
        _count_chunk_ngrams, texts.blocks(_CHUNK_BYTES, WHITESPACE, UTF8_START_BYTES)
    ):
        counts[block.features] += block.weights
    features = np.flatnonzero(counts)
    return Vectors(features, counts[features], np.array([0, len(features)]))


def _count_chunk_ngrams(texts: Texts) -> Vectors:
    code_points, byte_offsets = texts.lowered().code_points()
    bounds = np.searchsorted(byte_offsets, texts.offsets)
    char_classes = character_classes(r"\p{L}", r"\p{M}").take(code_points)
    has_letter = sums(char_classes == 0, bounds) > 0
    letters = np.insert((code_points * (char_classes < 2)).astype(np.uint32), bounds, 0)
    text_ids = np.append(
        bounds_to_group_ids(bounds + np.arange(len(bounds))), 0
    ).astype(np.uint32)

    keys = []
    hashes = np.zeros_like(letters)
    is_valid = has_letter[text_ids]
    for shift, multiplier in enumerate(_NGRAM_HASH_MULTIPLIERS):
        shifted_letters = np.roll(letters, -shift)
        hashes = ((hashes ^ (hashes >> 15)) + shifted_letters) * multiplier
        # An n-gram may have word boundaries only at its ends and must not consist solely of them.
        is_valid = is_valid & (np.roll(letters, -1) != 0) if shift == 2 else is_valid
        mask = is_valid & ((letters | shifted_letters) != 0) if shift < 2 else is_valid
        keys.append((text_ids << _FEATURE_BITS | hashes >> (32 - _FEATURE_BITS))[mask])
    keys = np.sort(np.concatenate(keys))
    run_bounds = find_run_bounds(keys)
    keys = keys[run_bounds[:-1]].astype(np.int64)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return Vectors(keys & (_N_FEATURES - 1), np.diff(run_bounds), bounds)


@dataclass
class CentroidModel:
    """Classifier with a label (`langs`) and rejection threshold (`least_cosines`) per centroid."""

    idf: np.ndarray
    langs: list[str]
    centroids: Vectors
    least_cosines: np.ndarray

    def predict(self, texts: Texts) -> list:
        if not self.langs:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            ]
        vectors = count_grams(texts).weighted(self.idf)
        similarities = vectors.cosines(self.centroids.dense())
        nearest = similarities.argmax(axis=1)
        scores = np.clip(similarities.max(axis=1), 0, 1)
        has_no_letters = np.diff(vectors.bounds) == 0
        langs = np.where(
            has_no_letters, UNDETERMINED, np.array(self.langs, object)[nearest]
        )
        return [langs, scores, has_no_letters | (scores < self.least_cosines[nearest])]


def _compute_idf(labelled_df: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_frequencies(batches: Batches):
        counts = np.zeros(_N_FEATURES, np.int64)
        for _, texts in text_chunks(batches, _CHUNK_BYTES):
            counts += np.bincount(count_grams(texts).features, minlength=_N_FEATURES)
        yield [np.flatnonzero(counts), counts[counts > 0]]

    partial_counts_df = map_batches(
        labelled_df.select("text"), count_doc_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    doc_frequencies = np.zeros(_N_FEATURES)
    doc_frequencies[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _fit_spherical_kmeans(
    vectors: Vectors, n_centroids: int
) -> tuple[np.ndarray, float]:
    """Fit spherical k-means and return the centroids and the rejection threshold.

    Clusters are initialised from quantile buckets of cosine similarity to the mean vector.
    """
    similarity_to_mean = vectors.cosines(
        vectors.mean_direction(np.ones(len(vectors)))[None]
    )[:, 0]
    clusters = (
        np.argsort(np.argsort(similarity_to_mean, kind="stable"))
        * n_centroids
        // len(vectors)
    )
    for _ in range(_KMEANS_ITERATIONS):
        centroids = np.stack(
            [vectors.mean_direction(clusters == c) for c in np.unique(clusters)]
        )
        similarities = vectors.cosines(centroids)
        clusters = similarities.argmax(axis=1)
    return centroids, _FAR_SHARE * np.quantile(similarities.max(axis=1), _FAR_QUANTILE)


def fit_languages(
    docs: DataFrame,
    n_centroids: int = CENTROIDS,
    sample_docs: int = SAMPLE_DOCS,
    max_languages: int = MAX_LANGUAGES,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> CentroidModel:
    """Fit a language classifier on the rows with non-null `text` and `lang`.

    Document frequencies use all of those rows. Each language is clustered in one task, on a
    deterministic sample of at most `sample_docs` texts. The sparse centroids are broadcast, so
    exceeding `max_languages` or `max_model_bytes` raises an error rather than dropping languages.
    """
    labelled_df = docs.select(
        "doc_id", col("text").cast("string"), col("lang").cast("string")
    ).dropna(subset=["text", "lang"])
    doc_counts = dict(
        labelled_df.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"lang has more than max_languages={max_languages} values")
    idf = _compute_idf(labelled_df, sum(doc_counts.values()))
    labels = sorted(doc_counts)

    def vectorize(batches: Batches):
        for chunk, texts in text_chunks(batches, _CHUNK_BYTES):
            vectors = count_grams(texts).weighted(idf)
            list_arrays = [
                pa.LargeListArray.from_arrays(vectors.bounds, values)
                for values in (vectors.features, vectors.weights)
            ]
            columns = [chunk["language"], chunk["draw"], *list_arrays]
            yield [column.filter(np.diff(vectors.bounds) > 0) for column in columns]

    def fit_centroids(table: pa.Table):
        bounds = find_run_bounds(table["language"].to_numpy())
        for start, end in zip(bounds, bounds[1:]):
            sample = table[start:end].sort_by("draw")[:sample_docs]
            centroids, threshold = _fit_spherical_kmeans(
                Vectors.of(sample), n_centroids
            )
            for index, centroid in enumerate(centroids):
                features = np.flatnonzero(centroid)
                row = (
                    sample["language"][0].as_py(),
                    index,
                    features,
                    centroid[features],
                    threshold,
                )
                yield [[value] for value in row]

    lang_id = array_position(lit(labels).cast("array<string>"), col("lang")).cast("int")
    fractions = lit([min(1.0, sample_docs / doc_counts[label]) for label in labels])
    sampled_df = labelled_df.filter(
        is_sampled(try_element_at(fractions.cast("array<double>"), lang_id))
    )
    train_df = sampled_df.select(
        "text", lang_id.alias("language"), xxhash64("text").alias("draw")
    )
    vector_schema = "features array<int>, weights array<float>"
    vectors_df = map_batches(
        train_df, vectorize, f"language int, draw bigint, {vector_schema}"
    )
    centroid_schema = f"language int, number int, {vector_schema}, least double"
    centroids_df = materialize(
        map_groups(vectors_df, "language", fit_centroids, centroid_schema)
    )
    n_bytes = centroids_df.agg(F.sum(_ENTRY_BYTES * size("features"))).first()[0] or 0
    if n_bytes > max_model_bytes:
        raise ValueError(
            f"the centroids take {n_bytes} bytes, which is more than max_model_bytes"
        )
    centroid_table = centroids_df.toArrow().sort_by(
        [("language", "ascending"), ("number", "ascending")]
    )
    langs = [labels[lang_id - 1] for lang_id in centroid_table["language"].to_pylist()]
    return CentroidModel(
        idf, langs, Vectors.of(centroid_table), centroid_table["least"].to_numpy()
    )


def identify_languages(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, cosine `score` and `rejected`.

    Predictions use only the text. A rejected text still reports its nearest language, but scores
    far below that language's training texts, so it is likely in a language the model has not seen.

    Texts that are null or have no letters are rejected as `und` with score 0, as is every text if
    the model is empty. Ties go to the language that sorts first. Rows are classified independently.
    Long texts are counted block by block in constant memory; a word that fills a block is split.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, rejected boolean"
    return annotate(
        docs, lambda texts: model_bc.value.predict(texts), schema, _CHUNK_BYTES
    )
