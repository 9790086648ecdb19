"""Quality filtering based on a document's distance from the language profiles of the corpus.

Two reference histograms are built from each language's documents: one of character classes and one
of its most common words. Documents are compared with them by Jensen-Shannon distance. The first
detects symbol spam, tables and all-caps text; the second detects word lists and keyword stuffing.

Documents without a language label are clustered by their most frequent word, which differs between
languages. Every sufficiently large cluster gets its own reference profile.
"""

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    floor,
    lit,
    row_number,
    struct,
)

from tremorlake.llm.arrays import (
    HashIndex,
    KeyCounter,
    counts_to_bounds,
    combine_hashes,
    bounds_to_group_ids,
    reduce_groups,
    sums,
)
from tremorlake.llm.tasks import (
    Batches,
    annotate,
    filter_by_text,
    map_batches,
    text_chunks,
)
from tremorlake.llm.texts import (
    NON_WHITESPACE,
    UTF8_START_BYTES,
    WHITESPACE,
    Texts,
    byte_set,
    character_classes,
)
from tremorlake.sources.scratch import materialize

# Lowercase or uncased letters, uppercase letters, digits, whitespace, symbols and punctuation.
# All other characters fall into one additional class.
_CHAR_CLASS_PATTERNS = (
    r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]",
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"\s",
    r"[\p{S}#*%&@\\_]",
    r"\p{P}",
)
_N_CLASSES = len(_CHAR_CLASS_PATTERNS) + 1
_SHARE_STEPS = 1000
_MAX_COUNT_ENTRIES = 1 << 22
_CHUNK_BYTES = 1 << 18
_GROUP_COLUMNS = ("lang", "cluster")

_SYMBOLS = byte_set(rb"[#*$%&|<>]")
_DIGITS = byte_set(rb"[0-9]")
_NON_NEWLINE = byte_set(rb"[^\n]")
_LETTERS = byte_set(rb"[a-z\x80-\xFF]")

_QUALITY_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, "
    "nearest_lang string, class_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1; short texts get a margin for sampling noise.

    A language's profile always applies to its own documents. With at least `min_shared_docs`
    documents it also applies to all others. A cluster's profile applies only to unlabelled
    documents, and the cluster must also contain at least `min_cluster_share` of them.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.16
    max_word_distance: float = 0.30
    common_words: int = 24
    min_shared_docs: int = 10
    min_cluster_share: float = 0.002
    max_languages: int = 20_000


def _word_hashes(
    texts: Texts, tokenize: Callable = Texts.words
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the bounds of each text within it."""
    hashes, counts = [], 0
    for words in map(tokenize, texts.blocks(_CHUNK_BYTES, WHITESPACE)):
        hashes.append(words.hashes())
        counts += words.counts
    return np.concatenate(hashes), counts_to_bounds(counts)


def _letter_word_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    return _word_hashes(texts, lambda block: block.lowered().words(_LETTERS))


def _sum_over_blocks(
    count_fn: Callable[[Texts], np.ndarray], texts: Texts
) -> np.ndarray:
    return sum(map(count_fn, texts.blocks(_CHUNK_BYTES, WHITESPACE, UTF8_START_BYTES)))


def _count_words_and_repeats(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's words, and the words covered by a trigram repeated within that text."""
    hashes, bounds = _word_hashes(texts)
    if len(texts) > 1:
        # Salt the hashes by text, so a trigram that crosses a text boundary is unique.
        hashes = combine_hashes(hashes, bounds_to_group_ids(bounds))
    trigrams = np.zeros(max(len(hashes) - 2, 0), np.uint64)
    chunks = [
        slice(offset, offset + _CHUNK_BYTES)
        for offset in range(0, len(trigrams), _CHUNK_BYTES)
    ]
    for chunk in chunks:
        trigrams[chunk] = combine_hashes(
            hashes[:-2][chunk], hashes[1:-1][chunk], hashes[2:][chunk]
        )
    covered = np.zeros(len(hashes), bool)
    hashes = np.sort(trigrams)
    duplicate_index = HashIndex(np.unique(hashes[1:][hashes[1:] == hashes[:-1]]))
    for chunk in chunks:
        starts = chunk.start + np.flatnonzero(
            duplicate_index.find(trigrams[chunk]) >= 0
        )
        covered[starts[:, None] + np.arange(3)] = True
    return np.diff(bounds), np.diff(np.searchsorted(np.flatnonzero(covered), bounds))


def _count_chars_and_symbols(texts: Texts) -> np.ndarray:
    is_word_char = texts.flags(NON_WHITESPACE) & texts.flags(UTF8_START_BYTES)
    return np.stack(
        [sums(is_word_char, texts.offsets), sums(texts.flags(_SYMBOLS), texts.offsets)]
    )


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines = texts.words(_NON_NEWLINE)
    line_bounds = np.append(lines.starts, len(texts.data))
    lines = lines.select(
        reduce_groups(np.logical_or, texts.flags(NON_WHITESPACE), line_bounds)
    )
    distinct_keys = np.unique(lines.owners * len(lines) + lines.distinct()[1])
    return lines.counts - np.bincount(
        distinct_keys // max(1, len(lines)), minlength=len(texts)
    )


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _histograms(
    bins: np.ndarray, text_ids: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    return np.bincount(text_ids * n_bins + bins, minlength=n_texts * n_bins).reshape(
        -1, n_bins
    )


def _class_counts(texts: Texts) -> np.ndarray:
    """Count characters per class. A run of digits counts once, as prose can contain long numbers."""
    code_points, byte_offsets = texts.code_points()
    text_ids = bounds_to_group_ids(np.searchsorted(byte_offsets, texts.offsets))
    counts = _histograms(
        character_classes(*_CHAR_CLASS_PATTERNS)[code_points],
        text_ids,
        len(texts),
        _N_CLASSES,
    )
    digit_runs = texts.words(_DIGITS)
    counts[:, _CHAR_CLASS_PATTERNS.index(r"\p{N}")] -= sums(
        digit_runs.ends - digit_runs.starts - 1, digit_runs.bounds
    )
    return counts


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between distributions along the last axis."""

    def entropy(probs):
        return -(probs * np.log2(np.maximum(probs, 1e-300))).sum(axis=-1)

    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.sqrt(np.clip(divergence, 0, 1))


def _distances_and_limit_ratios(
    counts: np.ndarray, reference: np.ndarray, limit: float
) -> tuple[np.ndarray, ...]:
    """Return the distances and their ratios to the limit, widened by twice the expected sampling noise."""
    distance = jensen_shannon(_normalize_counts(counts), reference)
    noise_margin = len(reference) / (4 * np.log(2) * np.maximum(counts.sum(axis=1), 1))
    return distance, distance / np.sqrt(limit**2 + noise_margin)


@dataclass
class ReferenceProfile:
    """Profile of a language, or a cluster if `lang` is None. `word_shares[-1]` covers all other words."""

    lang: str | None
    n_docs: int
    class_shares: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray


class QualityEvaluator:
    """Applies quality rules using reference profiles, given in descending order of document count."""

    def __init__(self, references: list[ReferenceProfile], rules: QualityRules):
        self.rules = rules
        self._shared = [
            ref for ref in references if ref.n_docs >= rules.min_shared_docs
        ]
        self._private = {
            ref.lang: ref for ref in references if ref.n_docs < rules.min_shared_docs
        }

    def _nearest(self, texts: Texts, labels: np.ndarray) -> list[np.ndarray]:
        """Return the language, both distances and the limit ratio of each text's nearest profile."""
        distinct_labels = set(labels)
        references = [
            ref
            for ref in self._shared
            if ref.lang is not None or None in distinct_labels
        ]
        references += [
            self._private[lang] for lang in distinct_labels & self._private.keys()
        ]
        vocabulary = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *(ref.words for ref in references)])
        )
        index, (hashes, bounds) = HashIndex(vocabulary), _letter_word_hashes(texts)
        word_counts = np.zeros((len(texts), len(vocabulary) + 1), np.int64)
        for offset in range(0, len(hashes), _CHUNK_BYTES):
            word_ids = index.find(hashes[offset : offset + _CHUNK_BYTES]) + 1
            text_ids = bounds_to_group_ids(np.clip(bounds - offset, 0, len(word_ids)))
            word_counts += _histograms(word_ids, text_ids, *word_counts.shape)
        class_counts = _sum_over_blocks(_class_counts, texts)

        langs = np.full(len(texts), None)
        best_scores = np.full((3, len(texts)), np.inf)
        for ref in references:
            common_counts = word_counts[:, index.find(ref.words) + 1]
            common_counts = np.column_stack(
                [common_counts, np.diff(bounds) - common_counts.sum(axis=1)]
            )
            class_scores = _distances_and_limit_ratios(
                class_counts, ref.class_shares, self.rules.max_class_distance
            )
            word_scores = _distances_and_limit_ratios(
                common_counts, ref.word_shares, self.rules.max_word_distance
            )
            scores = np.stack(
                [
                    class_scores[0],
                    word_scores[0],
                    np.maximum(class_scores[1], word_scores[1]),
                ]
            )
            applies_to_all = (
                ref.lang is not None and ref.n_docs >= self.rules.min_shared_docs
            )
            is_closer = (scores[2] < best_scores[2]) & (
                applies_to_all | (labels == ref.lang)
            )
            best_scores[:, is_closer], langs[is_closer] = scores[:, is_closer], ref.lang
        return [langs, *best_scores]

    def assess(self, texts: Texts, labels: pa.Array) -> list:
        """Compute the `_QUALITY_SCHEMA` columns for the given texts and their `lang` labels."""
        n_words, n_repeated = _count_words_and_repeats(texts)
        base_failed = _fails_base_rules(n_words, n_repeated, self.rules)
        langs, class_distance, word_distance, limit_ratio = self._nearest(
            texts, labels.to_numpy(False)
        )
        is_scored = np.isfinite(limit_ratio) & (n_words >= self.rules.min_words)
        return [
            n_words,
            *_sum_over_blocks(_count_chars_and_symbols, texts),
            _count_duplicate_lines(texts),
            n_repeated,
            base_failed,
            ~base_failed & ~(is_scored & (limit_ratio > 1)),
            *(
                np.where(is_scored, column, None)
                for column in (langs, class_distance, word_distance)
            ),
        ]

    def keeps(self, texts: Texts, labels: pa.Array) -> np.ndarray:
        return self.assess(texts, labels)[6]


def _lang_column(docs: DataFrame) -> Column:
    return (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )


def _most_frequent(hashes: np.ndarray) -> int:
    distinct_hashes, counts = np.unique(
        np.append(hashes.view(np.int64), 0), return_counts=True
    )
    return distinct_hashes[counts.argmax()]


def _group_counts(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute per-group word counts and document histograms of each character class's share."""

    def flush(counters: dict):
        while counters:
            group_key, counter = counters.popitem()
            keys, counts = counter.totals()
            yield [*(pa.repeat(value, len(keys)) for value in group_key), keys, counts]

    def process_partition(batches: Batches):
        counters = defaultdict(KeyCounter)
        for chunk, texts in text_chunks(batches, _CHUNK_BYTES):
            passes_base_rules = ~_fails_base_rules(
                *_count_words_and_repeats(texts), rules
            )
            share_bins = np.rint(
                _normalize_counts(_sum_over_blocks(_class_counts, texts)) * _SHARE_STEPS
            )
            share_bins = (
                share_bins + np.arange(_N_CLASSES) * (_SHARE_STEPS + 1)
            ).astype(np.uint64)
            (hashes, bounds), langs = (
                _letter_word_hashes(texts),
                chunk["lang"].to_pylist(),
            )
            groups = defaultdict(list)
            for index in np.flatnonzero(passes_base_rules):
                doc_hashes = hashes[bounds[index] : bounds[index + 1]]
                lang = langs[index]
                groups[lang, _most_frequent(doc_hashes) if lang is None else 0].append(
                    index
                )
            for group, members in groups.items():
                doc_hashes = [
                    hashes[bounds[index] : bounds[index + 1]] for index in members
                ]
                counters[*group, True].add(np.concatenate(doc_hashes))
                counters[*group, False].add(share_bins[members].ravel())
            if sum(map(len, counters.values())) > _MAX_COUNT_ENTRIES:
                yield from flush(counters)
        yield from flush(counters)

    input_df = docs.select(_lang_column(docs), col("text").cast("string"))
    counts = map_batches(
        input_df,
        process_partition,
        "lang string, cluster long, is_word boolean, key long, n long",
    )
    return counts.groupBy(*_GROUP_COLUMNS, "is_word", "key").agg(F.sum("n").alias("n"))


def _build_reference(row) -> ReferenceProfile:
    words = sorted(row.words)
    counts = [word.n for word in words]
    keys = np.array([word.key for word in words], np.int64).view(np.uint64)
    word_shares = _normalize_counts(
        np.array([*counts, (row.n_words or 0) - sum(counts)])
    )
    medians = np.sort(row.medians) % (_SHARE_STEPS + 1)
    return ReferenceProfile(
        row.lang, row.n_docs, _normalize_counts(medians), keys, word_shares
    )


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[ReferenceProfile]:
    """Fit a reference profile per `lang` and per cluster on the documents that pass the base rules.

    Class shares are medians across documents, which makes them robust to outliers. They are smoothed
    with one pseudo-document of the corpus average, so a single junk document cannot define its own
    language. Raises ValueError for more than `max_languages` profiles, because they are broadcast.
    """
    counts = materialize(_group_counts(docs, rules))
    word_counts = counts.filter("is_word")
    share_bins = counts.filter("NOT is_word")
    rank = row_number().over(
        Window.partitionBy(*_GROUP_COLUMNS).orderBy(desc("n"), "key")
    )
    top_words = word_counts.withColumn("rank", rank).filter(
        col("rank") <= rules.common_words
    )
    class_window = Window.partitionBy(
        *_GROUP_COLUMNS, floor(col("key") / (_SHARE_STEPS + 1))
    )
    share_bins = share_bins.withColumns(
        {
            "n_docs": F.sum("n").over(class_window),
            "up_to": F.sum("n").over(class_window.orderBy("key")),
        }
    )
    medians = share_bins.filter("2 * up_to >= n_docs AND 2 * (up_to - n) < n_docs")
    groups = (
        medians.select(*_GROUP_COLUMNS, "n_docs", col("key").alias("median"))
        .unionByName(
            top_words.select(*_GROUP_COLUMNS, struct("key", "n").alias("word")), True
        )
        .unionByName(
            word_counts.groupBy(*_GROUP_COLUMNS).agg(F.sum("n").alias("n_words")), True
        )
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            collect_list("median").alias("medians"),
            collect_list("word").alias("words"),
            F.sum("n_words").alias("n_words"),
            F.max("n_docs").alias("n_docs"),
        )
    )
    n_unlabelled = (
        share_bins.filter("lang IS NULL").agg(F.sum("n") / _N_CLASSES).first()[0] or 0
    )
    min_cluster_size = max(
        rules.min_shared_docs, rules.min_cluster_share * n_unlabelled
    )
    eligible_groups = groups.filter(
        col("lang").isNotNull() | (col("n_docs") >= min_cluster_size)
    )
    rows = (
        eligible_groups.orderBy(desc("n_docs"), *_GROUP_COLUMNS)
        .limit(rules.max_languages + 1)
        .collect()
    )
    if len(rows) > rules.max_languages:
        raise ValueError(
            f"lang has more than max_languages={rules.max_languages} values"
        )
    references = list(map(_build_reference, rows))
    corpus_average = _normalize_counts(
        sum((ref.n_docs * ref.class_shares for ref in references), np.zeros(_N_CLASSES))
    )
    return [
        replace(
            ref,
            class_shares=_normalize_counts(
                ref.n_docs * ref.class_shares + corpus_average
            ),
        )
        for ref in references
    ]


def _broadcast_evaluator(
    docs: DataFrame, rules: QualityRules, references: list[ReferenceProfile] | None
):
    references = fit_references(docs, rules) if references is None else references
    return docs.sparkSession.sparkContext.broadcast(QualityEvaluator(references, rules))


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[ReferenceProfile] | None = None,
) -> DataFrame:
    """Return `doc_id`, word, symbol and repeat counts, distances and the `kept` flag for each row.

    Words are delimited by ASCII whitespace. `base_failed` flags a text with fewer than `min_words`
    words, or with too many words in repeated trigrams. Any other text is kept if it is within both
    distance limits of some profile: that of its own `lang`, however rare, or of any common language.
    If `lang` is null or the column is missing, the text is also compared with the cluster profiles.
    Profiles are fitted on `docs` unless `references` is given.

    Null text is treated as empty and fails. Distances are null for a text below `min_words`, and
    when no profile applies, in which case only the base rules are used. Ties between profiles go to
    the language with more documents. Each row is evaluated independently, regardless of its id. Long
    texts are processed in blocks, retaining one hash per word; peak memory is about 8x the text size.
    """
    evaluator = _broadcast_evaluator(docs, rules, references)
    lang = _lang_column(docs)
    return annotate(
        docs,
        lambda *args: evaluator.value.assess(*args),
        _QUALITY_SCHEMA,
        _CHUNK_BYTES,
        lang,
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: list[ReferenceProfile] | None = None,
) -> DataFrame:
    """Filter `docs` to the rows that `assess_quality` marks as `kept`, leaving them unchanged."""
    evaluator = _broadcast_evaluator(docs, rules, references)
    return filter_by_text(
        docs, lambda *args: evaluator.value.keeps(*args), _lang_column(docs)
    )
