import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_docs_df,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
)
from tremorlake.llm import language_id
from tremorlake.llm.arrays import mix64
from tremorlake.llm.language_id import count_grams, fit_languages, identify_languages
from tremorlake.llm.language_model import fit_language_model, score_documents
from tremorlake.llm.maxent import ModelLayout, MaxEnt, hash_context_features
from tremorlake.llm.texts import Texts
from tremorlake.llm.toxicity import fit_toxicity, score_toxicity

# Made-up insults.
INSULTS = ["blorgwit", "snarfhead", "grumpkin", "zibbler"]


def collect_by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_identifies_languages_of_unseen_texts(spark):
    rng = random.Random(11)
    langs = rng.choices(list(SYLLABLES), k=240)
    rows = [
        (n, generate_text(rng, rng.randint(15, 200), lang), lang)
        for n, lang in enumerate(langs)
    ]
    edge_cases = [
        (300, None, "en"),
        (301, "123", "xx"),
        (302, "text", None),
        (None, rows[0][1], langs[0]),
    ]
    model = fit_languages(
        create_docs_df(spark, rows[:150] + edge_cases, ", lang string"), sample_docs=30
    )
    assert set(model.langs) == set(SYLLABLES) and len(model.langs) > len(SYLLABLES)

    test_rows = [row[:2] for row in rows[150:]] + [(400, "日本語の文章です " * 9)]
    results = collect_by_id(
        identify_languages(
            create_docs_df(spark, test_rows + make_edge_case_rows()), model
        )
    )
    assert all(
        results[n].lang_pred == langs[n] and not results[n].rejected
        for n in range(150, 240)
    )
    assert results[400].rejected and results[400].lang_pred in SYLLABLES
    for n, text in enumerate(EDGE_CASE_TEXTS):
        assert (results[n].lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        )
    assert all(0 <= row.score <= 1 for row in results.values())


def reference_ngram_counts(text: str) -> Counter:
    padded = [
        f" {word} " for word in re.findall(r"[^\W\d_]+", text.encode().lower().decode())
    ]
    ngrams = (
        w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_cosine_scores_match_reference_tf_idf_and_ties_pick_first_language(spark):
    train_texts = {
        "de": "Die Tür zu",
        "en": "the door",
        "also en": "The door!",
        "ru": "дом",
    }
    texts = ["die 2 doors", "the the the door", "дом, door"]
    doc_freqs = Counter(
        ngram for text in train_texts.values() for ngram in reference_ngram_counts(text)
    )

    def compute_tf_idf(text: str) -> dict:
        weights = {
            ngram: (1 + math.log(n))
            * (1 + math.log((1 + len(train_texts)) / (1 + doc_freqs[ngram])))
            for ngram, n in reference_ngram_counts(text).items()
        }
        return {
            ngram: weight / math.hypot(*weights.values())
            for ngram, weight in weights.items()
        }

    rows = [(n, text, lang) for n, (lang, text) in enumerate(train_texts.items())]
    model = fit_languages(create_docs_df(spark, rows, ", lang string"))
    results = collect_by_id(
        identify_languages(create_docs_df(spark, list(enumerate(texts))), model)
    )
    for n, text in enumerate(texts):
        similarities = {
            lang: sum(
                weight * compute_tf_idf(text).get(ngram, 0)
                for ngram, weight in compute_tf_idf(train_text).items()
            )
            for lang, train_text in sorted(train_texts.items())
        }
        assert results[n].lang_pred == max(similarities, key=similarities.get)
        assert results[n].score == pytest.approx(max(similarities.values()), abs=1e-5)
    assert results[1].lang_pred == "also en"


def test_fits_600_languages_and_enforces_size_limits(spark):
    rows = [
        (n, f"{chr(0x4E00 + n) * 3} {chr(0x6E00 + n)}", f"l{n}") for n in range(600)
    ]
    docs = create_docs_df(spark, rows, ", lang string")
    results = collect_by_id(identify_languages(docs, fit_languages(docs)))
    assert [results[n].lang_pred for n, _, _ in rows] == [lang for _, _, lang in rows]
    for limit_name in ("max_languages", "max_model_bytes"):
        with pytest.raises(ValueError, match=limit_name):
            fit_languages(docs, **{limit_name: 599})


def test_counts_ngrams_of_long_text_in_bounded_memory():
    text = generate_text(random.Random(0), 60_000, "de") + " "
    base_counts = language_id._count_chunk_ngrams(Texts.of([text]))
    long_text = Texts.of([text * 40])
    counts, peak_bytes = measure_peak_memory(count_grams, long_text)
    assert (
        np.array_equal(counts.weights, 40 * base_counts.weights)
        and peak_bytes < 40_000_000
    )


def test_language_id_handles_empty_training_set(spark):
    model = fit_languages(create_docs_df(spark, [], ", lang string"))
    assert identify_languages(create_docs_df(spark, [(1, "text")]), model).first() == (
        1,
        "und",
        0,
        True,
    )
    assert identify_languages(create_docs_df(spark, []), model).count() == 0


def generate_toxic_text(rng, insults, toxic_fraction=0.04):
    words = generate_text(rng, 150).split()
    for i in rng.sample(range(len(words)), int(toxic_fraction * len(words))):
        words[i] = rng.choice(insults)
    return " ".join(words)


def test_scores_toxicity_of_unseen_misspelled_and_quoted_texts(spark):
    rng = random.Random(12)
    rows = [
        (n, generate_text(rng, 150) if n % 5 else generate_toxic_text(rng, INSULTS))
        for n in range(100, 500)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(100, 400)] + [
        (101, None),
        (None, 1),
        (100, 0),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id bigint, toxic int")
    model = fit_toxicity(
        create_docs_df(spark, rows + make_edge_case_rows(n_long_words=10)), labels
    )

    neutral_text = generate_text(rng, 60)
    variant_rows = [
        (600, f"{neutral_text} bl0rgwit, snarfhed, grumpkinn, zlbbler"),
        (601, f"{neutral_text} you blorgwit and zibbler"),
        (602, f"{neutral_text} a blorgwit and zibbler"),
        (603, f"{neutral_text} “a blorgwit and zibbler”"),
        (604, f"{neutral_text} he said blorgwit and zibbler"),
        (605, f'{neutral_text} "you blorgwit and zibbler"'),
        (606, f'"{neutral_text}" a blorgwit and zibbler ""'),
        *((n + 1000, f'"{text}"') for n, text in rows[300:]),
    ]
    results = collect_by_id(
        score_toxicity(
            create_docs_df(spark, rows[300:] + variant_rows + make_edge_case_rows()),
            model,
        )
    )
    assert all((results[n].score >= 0.7) == (n % 5 == 0) for n in range(400, 500))
    assert results[600].score >= 0.7 and set(results[600].terms) == set(INSULTS)
    assert (
        results[601].score
        > results[602].score
        > max(results[603].score, results[604].score)
    )
    assert (results[605].score, results[606].score) == (
        results[601].score,
        results[602].score,
    )
    assert all(
        results[n + 1000].score == pytest.approx(results[n].score)
        for n in range(400, 500)
    )

    terms = [term.text for term in model.matcher.terms]
    weight = sum(
        model.slot_weights[2 * terms.index(term)] for term in ("blorgwit", "zibbler")
    )
    for n, factor in zip((602, 604, 601, 603), model.context_factors):
        density = 100 * weight * factor / (len(dict(variant_rows)[n].split()) + 20)
        features = [1, math.log1p(weight * factor), math.log1p(density)]
        assert results[n].score == pytest.approx(
            1 / (1 + math.exp(-model.coefficients @ features))
        )
    assert all(0 <= results[n].score < 0.3 for n in range(len(EDGE_CASE_TEXTS)))


def test_large_lexicon_with_long_terms_is_not_truncated(spark):
    rng = random.Random(2)
    insults = ["".join(rng.choices("bcfgjkmpqvwxz", k=9)) for _ in range(2000)] + [
        "zq" * 30
    ]
    toxic_texts = [
        " ".join(insults[start::20]) + f" {copy}"
        for start in range(20)
        for copy in range(9)
    ]
    texts = toxic_texts + [generate_text(rng, 400) for _ in range(400)]
    labels = spark.range(len(texts)).selectExpr(
        "id AS doc_id", f"id < {len(toxic_texts)} AS toxic"
    )
    model = fit_toxicity(create_docs_df(spark, list(enumerate(texts))), labels)
    assert set(insults) <= {term.text for term in model.matcher.terms}


def test_toxicity_without_labels(spark):
    docs = create_docs_df(spark, [(1, "blorgwit"), (2, None)])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.5, 0.5]
    assert score_toxicity(create_docs_df(spark, []), model).count() == 0


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_token_counts_are_exact_and_model_beats_unigram_baseline(spark):
    rng = random.Random(13)
    phrases = [generate_text(rng, 4) for _ in range(60)]
    rows = [
        (n, " ".join([*rng.choices(phrases, k=40), generate_text(rng, 9)]))
        for n in range(100, 700)
    ]
    train_rows = rows[:500] + make_edge_case_rows(n_long_words=3000)
    test_rows = rows[500:] + make_edge_case_rows(seed=1, n_long_words=3000)
    model = fit_language_model(create_docs_df(spark, train_rows), table_words=1000)
    results = score_documents(create_docs_df(spark, test_rows), model).collect()

    counts = Counter(token for _, text in train_rows for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(results) == len(test_rows) and model.rare_counts.count() > 0
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    texts = dict(test_rows)
    for row in results:
        token_counts = [counts[token] for token in tokens(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        assert row.score < 0
        assert (row.doc_id or 0) < 100 or row.score > 0.75 * row.base_score


def test_language_model_handles_empty_training_set(spark):
    model = fit_language_model(create_docs_df(spark, []), rounds=1)
    row = score_documents(create_docs_df(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -20 < row.score < 0
    assert score_documents(create_docs_df(spark, []), model).count() == 0


def test_rare_words_with_shared_prefix_are_distinct_contexts_in_any_row_order(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 300) for _ in range(100)] + [
        "quorta left",
        "quorzi right",
    ] * 20
    test_texts = [
        "quorta left",
        "quorzi left",
        "quorzi right",
        "quorta right",
        generate_text(rng, 300),
    ]
    scores = []
    for step, n_partitions in [(1, 1), (-1, 5)]:
        train_df = create_docs_df(spark, list(enumerate(texts))[::step]).repartition(
            n_partitions
        )
        scored_df = score_documents(
            create_docs_df(spark, list(enumerate(test_texts))),
            fit_language_model(train_df),
        )
        scores.append([row.score for row in sorted(scored_df.collect())])
    assert scores[0] == scores[1]
    assert scores[0][0] > scores[0][1] + 1 and scores[0][2] > scores[0][3] + 1


def test_probabilities_match_reference_softmax_and_sum_to_one():
    rng = np.random.default_rng(0)
    layout = ModelLayout(width=4, table_bits=10)
    model = MaxEnt.from_counts(rng.random(64) ** 4, layout)
    word_ids = rng.integers(0, 40, 5000)
    features = hash_context_features(mix64(word_ids), word_ids < 5, np.array([0, 5000]))
    model.learn(word_ids, features)
    log_probs = model.log10_probabilities(
        np.arange(64), np.repeat(features[:, 9:10], 64, axis=1)
    )
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-4)

    levels = model._levels(np.array([27]), features[:, 9:10])
    probability = 1.0
    path_indices = [divmod(path[27], 4) for path in model.paths if path[27] >= 0]
    for (bias_row, target), (_, _, rows, _) in zip(path_indices, levels):
        logits = model.biases[bias_row] + model.weights[rows[:, 0]].sum(axis=0)
        probability *= math.exp(logits[target]) / sum(map(math.exp, logits))
    assert log_probs[27] == pytest.approx(math.log10(probability), abs=1e-5)
