"""Toxicity scoring with a learned lexicon and fuzzy matching for misspellings.

The lexicon contains words and stems that are far more frequent in toxic texts than in clean ones.
Every word of a text is matched against it (see `levenshtein`). Each match is weighted by how well
the term separates the two classes and by its context window: lower for reported or quoted speech,
higher when directed at someone. Logistic regression converts the total and density of this
evidence into a probability.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, length, lit, log, octet_length

from tremorlake.llm.arrays import HashIndex, counts_to_bounds, bounds_to_group_ids, sums
from tremorlake.llm.levenshtein import NO_MATCH, LexiconAutomaton, LexiconTerm
from tremorlake.llm.tasks import (
    Batches,
    annotate,
    select_id_and_text,
    is_sampled,
    map_batches,
    text_chunks,
)
from tremorlake.llm.texts import Spans, Texts, byte_set
from tremorlake.sources.scratch import materialize

SAMPLE_DOCS = 10_000
CONTEXT_WORDS = 6

_PLAIN, _REPORTED, _AIMED, _QUOTED = range(4)
# Prior weight of a match in each context, and the prior's strength as a pseudo-count of texts.
_PRIOR_FACTORS = np.array([1.0, 0.15, 1.5, 0.15])
_PRIOR_TEXTS = 200
_STEM_LENGTHS = (4, 5, 6, 7)
_FUZZY_LETTERS = 5
_MIN_SURPRISE, _MIN_RATIO = 7.0, 8.0
# Prior for the fraction of a term's toxic documents that contain a misspelling of it.
_MISSPELLED_SHARE = 0.25
_FREE_HITS, _FREE_HIT_SHARE = 2, 0.015
_RIDGE, _NEWTON_STEPS = 0.1, 25

# Treat digits and @ as word characters because they are used as letter substitutes.
_WORD_BYTES = byte_set(rb"[a-z0-9@\x80-\xFF]")
_SEPARATORS = {
    "“": '  "',
    "”": '"  ',
    "„": '  "',
    "«": ' "',
    "»": '" ',
    "’": "'  ",
    "\xa0": "  ",
}
# Bytes that may directly precede an opening quotation mark.
_OPENING_QUOTE_PREFIXES = list(b" \t\n([:")
# Cue words for reported speech and second-person address in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = (
    "said says wrote called calling quoted word term insult slur "
    "sagte schrieb nannte wort dit écrit traité mot dijo escribió llamó palabra"
)
_SECOND_PERSON_WORDS = "you your yourself du dich dein toi vous tu eres usted"


def _words(texts: Texts) -> Spans:
    """Split into lowercase words, normalizing typographic quotes while preserving byte offsets."""
    data = texts.data.tobytes().lower()
    for separator, replacement in _SEPARATORS.items():
        data = data.replace(separator.encode(), replacement.encode())
    return Texts(np.frombuffer(data, np.uint8), texts.offsets).words(_WORD_BYTES)


def _classify_match_contexts(
    words: Spans, matches: np.ndarray, cues: HashIndex, n_reporting_cues: int
) -> np.ndarray:
    """Classify each match's context. A quotation must open and close within the window to count."""
    text_ids = words.owners[matches]
    first = words.bounds[text_ids]
    last = words.bounds[text_ids + 1] - 1
    low = np.maximum(matches - CONTEXT_WORDS, first)
    high = np.minimum(matches + CONTEXT_WORDS, last)
    cue_ids = cues.find(words.hashes())
    reporting_cumsum = counts_to_bounds((cue_ids >= 0) & (cue_ids < n_reporting_cues))
    pronoun_cumsum = counts_to_bounds(cue_ids >= n_reporting_cues)

    # The byte window extends to the nearest words outside it, or to the text boundaries.
    data = words.texts.data
    offsets = words.texts.offsets
    start = np.where(low > first, words.ends[low - 1], offsets[text_ids])
    end = np.where(
        high < last, words.starts.take(high + 1, mode="clip"), offsets[text_ids + 1]
    )
    quotes = np.concatenate([[-1], np.flatnonzero(data == ord('"')), [len(data)]])
    next_quote = np.searchsorted(quotes, words.starts[matches])
    opening = quotes[next_quote - 1]
    closing = quotes[next_quote]
    is_opening = (opening == offsets[text_ids]) | np.isin(
        data.take(opening - 1, mode="clip"), _OPENING_QUOTE_PREFIXES
    )
    quoted = is_opening & (opening >= start) & (closing < end)
    reported = reporting_cumsum[matches] > reporting_cumsum[low]
    targeted = pronoun_cumsum[high + 1] > pronoun_cumsum[low]
    return np.select([reported, targeted, quoted], [_REPORTED, _AIMED, _QUOTED], _PLAIN)


class LexiconMatcher:
    """Match lexicon terms in texts. A match's slot is `2 * term_index`, plus one if misspelled."""

    def __init__(self, terms: list[LexiconTerm]):
        self.terms, self.n_slots = terms, 2 * len(terms)
        cues = Texts.of([f"{_REPORTED_SPEECH_WORDS} {_SECOND_PERSON_WORDS}"]).words()
        self._cues = HashIndex(cues.hashes())

    @cached_property
    def _automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.terms)

    def find(self, texts: Texts) -> tuple[np.ndarray, ...]:
        """Return word counts, matched slots, their counts by context, and per-text slot bounds."""
        words = _words(texts)
        vocab, word_ids = words.distinct()
        term_ids, edits = self._automaton.match(Texts.of(vocab))
        matches = np.flatnonzero(term_ids[word_ids] != NO_MATCH)
        slots = (2 * term_ids + (edits > 0))[word_ids[matches]]
        contexts = _classify_match_contexts(
            words, matches, self._cues, len(_REPORTED_SPEECH_WORDS.split())
        )
        keys, inverse = np.unique(
            words.owners[matches] * self.n_slots + slots, return_inverse=True
        )
        text_ids, slots = np.divmod(keys, max(1, self.n_slots))
        bounds = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        context_counts = np.zeros((len(keys), len(_PRIOR_FACTORS)))
        np.add.at(context_counts, (inverse, contexts), 1)
        return words.counts, slots, context_counts, bounds


def _build_features(n_words, weights, match_counts, bounds) -> np.ndarray:
    """Build intercept, log evidence and log density features. Cap counts so no term dominates."""
    max_counts = _FREE_HITS + _FREE_HIT_SHARE * n_words[bounds_to_group_ids(bounds)]
    evidence = sums(weights * np.minimum(match_counts, max_counts), bounds)
    density = 100 * evidence / (n_words + 20)
    return np.column_stack(
        [np.ones(len(n_words)), np.log1p(evidence), np.log1p(density)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass
class ToxicityModel:
    matcher: LexiconMatcher
    slot_weights: np.ndarray
    context_factors: np.ndarray
    coefficients: np.ndarray

    def score(self, texts: Texts) -> list:
        n_words, slots, context_counts, bounds = self.matcher.find(texts)
        weights = self.slot_weights[slots]
        match_counts = context_counts @ self.context_factors
        scores = _sigmoid(
            _build_features(n_words, weights, match_counts, bounds) @ self.coefficients
        )
        lexicon = pa.array([term.text for term in self.matcher.terms], pa.string())
        has_weight = weights > 0
        terms = lexicon.take(slots[has_weight] // 2)
        return [
            scores,
            pa.LargeListArray.from_arrays(
                counts_to_bounds(sums(has_weight, bounds)), terms
            ),
        ]


def _labelled_sample(docs: DataFrame, labels: DataFrame, sample_docs: int) -> DataFrame:
    """Return deduplicated texts stratified by `toxic`, with the inverse sampling rate as `weight`."""
    labels_df = labels.select(
        col("doc_id").cast("bigint"), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    class_counts = dict(labels_df.groupBy("toxic").count().collect())
    strata = []
    for toxic in (True, False):
        fraction = min(1.0, sample_docs / class_counts.get(toxic, 1))
        stratum_df = labels_df.filter((col("toxic") == toxic) & is_sampled(fraction))
        stratum_df = stratum_df.orderBy("doc_id").limit(sample_docs)
        strata.append(stratum_df.withColumn("weight", lit(1 / fraction)))
    sample_df = select_id_and_text(docs).join(
        broadcast(strata[0].union(strata[1])), "doc_id"
    )
    deduped_df = sample_df.groupBy("text", "toxic").agg(F.max("weight").alias("weight"))
    return materialize(
        deduped_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )


def _log_likelihood_ratio(n_toxic, n_clean, toxic_fraction: float, log_fn):
    """Return the log-likelihood ratio against a term occurring in proportion to class text size."""
    n = n_toxic + n_clean + 1e-9
    toxic_llr = n_toxic * log_fn((n_toxic + 1e-9) / (n * toxic_fraction))
    return toxic_llr + n_clean * log_fn((n_clean + 1e-9) / (n * (1 - toxic_fraction)))


def _mine_terms(sample_df: DataFrame, toxic_fraction: float) -> list[LexiconTerm]:
    """Return all words and stems strongly associated with toxic texts, most significant first."""

    def count_doc_frequencies(batches: Batches):
        for chunk, texts in text_chunks(batches, 1 << 22):
            words, toxic = _words(texts), chunk["toxic"].to_numpy(False)
            vocab, word_ids = words.distinct()
            text_ids, word_ids = np.divmod(
                np.unique(words.owners << 32 | word_ids), 1 << 32
            )
            decoded = [word.decode(errors="replace") for word in vocab.to_pylist()]
            decoded = pa.array(decoded, pa.string())
            lengths = pc.utf8_length(decoded).to_numpy()[word_ids]
            for stem_len in (None, *_STEM_LENGTHS):
                is_stem = stem_len is not None
                terms = pc.utf8_slice_codeunits(
                    decoded, 0, stem_len
                ).dictionary_encode()
                long_enough = lengths >= (stem_len or 0)
                keys = (
                    text_ids[long_enough] << 32
                    | terms.indices.to_numpy()[word_ids[long_enough]]
                )
                term_text_ids, term_ids = np.divmod(np.unique(keys), 1 << 32)
                n = len(terms.dictionary)
                counts = [
                    np.bincount(term_ids[toxic[term_text_ids] == label], minlength=n)
                    for label in (1, 0)
                ]
                seen = np.flatnonzero(counts[0] + counts[1])
                stem_flags = np.full(len(seen), is_stem)
                yield [
                    terms.dictionary.take(seen),
                    stem_flags,
                    *(count[seen] for count in counts),
                ]

    counts_df = map_batches(
        sample_df,
        count_doc_frequencies,
        "term string, is_stem boolean, n_toxic long, n_clean long",
    )
    totals_df = counts_df.groupBy("term", "is_stem").sum().toDF(*counts_df.columns)
    n_toxic = col("n_toxic")
    n_clean = col("n_clean")
    candidates_df = totals_df.filter(
        n_toxic / toxic_fraction >= _MIN_RATIO * n_clean / (1 - toxic_fraction)
    )
    scored_df = candidates_df.withColumn(
        "surprise", _log_likelihood_ratio(n_toxic, n_clean, toxic_fraction, log)
    )
    significant_df = scored_df.filter(col("surprise") >= _MIN_SURPRISE).orderBy(
        desc("surprise"), "is_stem", desc(length("term")), "term"
    )
    # Skip a stem that is a prefix of a selected term and occurs in no additional toxic texts,
    # since it would only mask misspellings.
    terms, covered_stems = [], set()
    for row in significant_df.collect():
        if not (row.is_stem and (row.term, row.n_toxic) in covered_stems):
            is_fuzzy = not row.is_stem and len(row.term) >= _FUZZY_LETTERS
            terms.append(LexiconTerm(row.term, int(is_fuzzy), row.is_stem))
            covered_stems.update(
                (row.term[:stem_len], row.n_toxic) for stem_len in _STEM_LENGTHS
            )
    return terms


def _context_factors(
    context_counts: np.ndarray,
    text_ids: np.ndarray,
    toxic: np.ndarray,
    toxic_fraction: float,
):
    """Estimate each context's toxicity weight relative to a plain match, smoothed by the prior."""
    has_context = np.zeros((len(toxic), len(_PRIOR_FACTORS)), bool)
    np.logical_or.at(has_context, text_ids, context_counts > 0)
    n_toxic = has_context[toxic].sum(axis=0)
    n_texts = has_context.sum(axis=0)
    odds = (n_toxic + toxic_fraction) / (n_texts - n_toxic + 1 - toxic_fraction)
    log_odds_ratio = np.log(np.maximum(odds * (1 - toxic_fraction) / toxic_fraction, 1))
    observed = (
        log_odds_ratio / log_odds_ratio[_PLAIN]
        if log_odds_ratio[_PLAIN]
        else _PRIOR_FACTORS
    )
    return (n_texts * observed + _PRIOR_TEXTS * _PRIOR_FACTORS) / (
        n_texts + _PRIOR_TEXTS
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression using Newton's method with a bounded step size."""
    coefficients = np.zeros(features.shape[1])
    ridge = _RIDGE * np.eye(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge @ coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max() / 2)
    return coefficients


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS
) -> ToxicityModel:
    """Fit a model from `labels` (`doc_id`, `toxic`) on up to `sample_docs` documents per class.

    Only the sample limits the lexicon: every term with enough support is included, at any length.

    Label rows with a null are ignored, conflicting labels resolve to toxic, and duplicate texts
    count once. If either class has no words, the lexicon is empty and all texts get the same score.
    """
    sample_df = _labelled_sample(docs, labels, sample_docs)
    class_bytes = dict(
        sample_df.groupBy("toxic").agg(F.sum(octet_length("text"))).collect()
    )
    toxic_bytes = class_bytes.get(True) or 0
    clean_bytes = class_bytes.get(False) or 0
    toxic_fraction = (
        toxic_bytes / (toxic_bytes + clean_bytes)
        if toxic_bytes and clean_bytes
        else 0.5
    )
    terms = (
        _mine_terms(sample_df, toxic_fraction) if toxic_bytes and clean_bytes else []
    )
    matcher = LexiconMatcher(terms)

    def match_partition(batches: Batches):
        for chunk, texts in text_chunks(batches):
            n_words, slots, context_counts, bounds = matcher.find(texts)
            slots = pa.LargeListArray.from_arrays(bounds, slots)
            hits = pa.LargeListArray.from_arrays(
                bounds * len(_PRIOR_FACTORS), context_counts.ravel()
            )
            yield [chunk["toxic"], chunk["weight"], n_words, slots, hits]

    schema = "toxic boolean, weight double, n_words bigint, slots array<int>, hits array<double>"
    matches = map_batches(sample_df, match_partition, schema).toArrow()
    toxic = matches["toxic"].to_numpy()
    n_words = matches["n_words"].to_numpy()
    slots, hits = (
        pc.list_flatten(matches[name]).to_numpy() for name in ("slots", "hits")
    )
    context_counts = hits.reshape(-1, len(_PRIOR_FACTORS))
    bounds = counts_to_bounds(pc.list_value_length(matches["slots"]).to_numpy())
    in_toxic_doc = toxic[bounds_to_group_ids(bounds)]
    n_toxic = np.bincount(slots[in_toxic_doc], minlength=matcher.n_slots)
    n_clean = np.bincount(slots[~in_toxic_doc], minlength=matcher.n_slots)

    def compute_slot_weights(
        slots: np.ndarray, held_out_toxic=0, held_out_clean=0
    ) -> np.ndarray:
        """Return each slot's log ratio of toxic to clean rates, or 0 below the lexicon thresholds."""
        exact, misspelled = slots & ~1, slots & 1
        support = (n_toxic[exact] - held_out_toxic * (1 - misspelled), n_clean[exact])
        is_significant = (
            _log_likelihood_ratio(*support, toxic_fraction, np.log) >= _MIN_SURPRISE
        )
        toxic_docs = (
            n_toxic[slots]
            - held_out_toxic
            + misspelled * _MISSPELLED_SHARE * n_toxic[exact]
        )
        ratio = (
            (toxic_docs + 0.1)
            / toxic_fraction
            / ((n_clean[slots] - held_out_clean + 0.5) / (1 - toxic_fraction))
        )
        return np.where(is_significant & (ratio >= _MIN_RATIO), np.log(ratio), 0)

    # Fit the regression on leave-one-out weights so training documents are scored like unseen ones.
    loo_weights = compute_slot_weights(
        slots, in_toxic_doc.astype(int), 1 - in_toxic_doc
    )
    factors = _context_factors(
        context_counts * (loo_weights > 0)[:, None],
        bounds_to_group_ids(bounds),
        toxic,
        toxic_fraction,
    )
    features = _build_features(n_words, loo_weights, context_counts @ factors, bounds)
    coefficients = _fit_logistic_regression(
        features, toxic, matches["weight"].to_numpy()
    )
    slot_weights = compute_slot_weights(np.arange(matcher.n_slots))
    return ToxicityModel(LexiconMatcher(terms), slot_weights, factors, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, the toxicity probability `score` and the matched `terms` for each row.

    Scoring uses only the text and needs no shuffle. A term is listed twice if it has both exact and
    fuzzy matches. Null or empty text scores the same as any text without matches. Each row is
    scored independently, regardless of its id, and is processed whole, using about 15 times its
    size in memory.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    fields = "score double, terms array<string>"
    return annotate(docs, lambda texts: model_bc.value.score(texts), fields)
