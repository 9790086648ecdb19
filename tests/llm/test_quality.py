import math
import random
import re
import statistics
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    measure_peak_memory,
    generate_text,
)
from tremorlake.llm.quality import (
    QualityEvaluator,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_references,
    jensen_shannon,
)
from tremorlake.llm.queries import read_corpus_table
from tremorlake.llm.texts import Texts


def reference_quality_counts(text):
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigram_counts = Counter(zip(words, words[1:], words[2:]))
    repeat_starts = [
        i for i in range(len(words) - 2) if trigram_counts[tuple(words[i : i + 3])] > 1
    ]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(3)})
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def test_base_counts_match_brute_force(spark):
    rng = random.Random(2)
    chars = ["a", "b", "é", " ", " ", "\n", "\n", "\r", "#", "<"]
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(chars, k=n - 100))) for n in range(100, 400)
    ]
    actual = assess_quality(create_docs_df(spark, rows)).collect()
    assert to_multiset(row[:7] for row in actual) == to_multiset(
        (n, *reference_quality_counts(text)) for n, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return clean documents (one with a wrong lang, one with a null lang) and junk (IDs >= 1000)."""
    rng = random.Random(3)
    langs = rng.choices(list(SYLLABLES), k=120)
    rows = [
        (n, generate_text(rng, rng.randint(60, 900), lang), lang)
        for n, lang in enumerate(langs)
    ]
    rows += [
        (200, generate_text(rng, 400, "ru"), "en"),
        (201, generate_text(rng, 400, "de"), None),
    ]
    rows.append(
        (
            202,
            generate_text(rng, 70) + " call 4876689123053285 or 0595765450607129",
            "en",
        )
    )
    words = generate_text(rng, 600).split()
    junk_texts = [
        " ".join(word + "$$$" for word in words),
        " ".join(words).upper(),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(word for word in words if len(word) > 4),
        " ".join(f"{rng.random():.3f}" for _ in words),
    ]
    rows += [(n, text, "en") for n, text in enumerate(junk_texts, 1000)]
    return create_docs_df(spark, rows, ", lang string")


def test_drops_junk_and_keeps_clean_documents(corpus):
    references = fit_references(corpus)
    assert {reference.lang for reference in references} == set(SYLLABLES)
    results_by_id = {
        row.doc_id: row
        for row in assess_quality(corpus, references=references).collect()
    }
    assert all(
        row.kept == (doc_id < 1000) and not row.base_failed
        for doc_id, row in results_by_id.items()
    )
    assert (results_by_id[200].nearest_lang, results_by_id[201].nearest_lang) == (
        "ru",
        "de",
    )
    filtered_df = drop_low_quality(corpus, references=references)
    assert to_multiset(filtered_df.collect()) == to_multiset(
        corpus.filter("doc_id < 1000").collect()
    )


def test_distances_and_verdicts_match_reference_implementation(spark):
    rng = random.Random(6)

    def make_text(*weights: int) -> str:
        return " ".join(
            rng.choices(["aa", "b,", "Cc", "d", "e.", "f 12"], weights, k=60)
        )

    def count_char_classes(text: str) -> np.ndarray:
        patterns = ("[a-z]", "[A-Z]", r"\d+", " ", "[#$]", "[.,]", "\0")
        return np.array([len(re.findall(pattern, text)) for pattern in patterns])

    def count_words(text: str) -> np.ndarray:
        counts = Counter(re.findall("[a-z]+", text.lower()))
        return np.array(
            [counts["aa"], counts["b"], counts.total() - counts["aa"] - counts["b"]]
        )

    def js_distance(p_counts: np.ndarray, q_counts: np.ndarray) -> float:
        pairs = list(zip(p_counts / p_counts.sum(), q_counts / q_counts.sum()))
        symmetric_pairs = pairs + [pair[::-1] for pair in pairs]
        return math.sqrt(
            sum(p * math.log2(2 * p / (p + q)) for p, q in symmetric_pairs if p) / 2
        )

    texts = [make_text(9, 6, 2, 2, 2, 1) for _ in range(20)] + [
        make_text(0, 0, 9, 1, 1, 1),
        make_text(*[1] * 6),
    ]
    class_permille = [
        np.rint(1000 * count_char_classes(text) / count_char_classes(text).sum())
        for text in texts
    ]
    class_medians = np.array(
        [statistics.median_low(column) for column in zip(*class_permille)]
    )
    # Both languages have identical texts, so every document ties on nearest language.
    rows = [(*row, lang) for row in enumerate(texts) for lang in "yx"]
    docs_df = create_docs_df(spark, rows, ", lang string")
    actual = assess_quality(
        docs_df, QualityRules(max_repeat_percent=100, common_words=2)
    ).collect()
    for row in actual:
        text = texts[row.doc_id]
        distances = js_distance(count_char_classes(text), class_medians), js_distance(
            count_words(text), count_words(" ".join(texts))
        )
        assert (row.class_distance, row.word_distance) == pytest.approx(
            distances, abs=1e-6
        )
        noise_margins = [
            len(c) / (4 * math.log(2) * c.sum())
            for c in (count_char_classes(text), count_words(text))
        ]
        within_limits = [
            d**2 <= limit**2 + margin
            for d, limit, margin in zip(distances, (0.16, 0.30), noise_margins)
        ]
        assert (row.kept, row.nearest_lang) == (all(within_limits), "x")
    assert {row.kept for row in actual} == {True, False}


@pytest.mark.parametrize("n_docs", [1, 9])
def test_keeps_clean_docs_and_drops_junk_in_rare_languages(spark, n_docs):
    rng = random.Random(n_docs)
    langs = ["en"] * 30 + ["ru"] * n_docs
    rows = [(n, generate_text(rng, 300, lang), lang) for n, lang in enumerate(langs)]
    junk_row = (1000, " ".join(f"{rng.random():.3f} $$$" for _ in range(300)), "xx")
    filtered_df = drop_low_quality(
        create_docs_df(spark, [*rows, junk_row], ", lang string")
    )
    assert to_multiset(row[:3] for row in filtered_df.collect()) == to_multiset(rows)


def test_missing_lang_column_keeps_per_language_counts_within_two_percent(
    spark, data_dir
):
    docs_df = read_corpus_table(spark, data_dir)
    labelled_counts, unlabelled_counts = (
        dict(
            drop_low_quality(docs_df.withColumnRenamed("lang", name))
            .groupBy(name)
            .count()
            .collect()
        )
        for name in ("lang", "hidden")
    )
    assert unlabelled_counts == pytest.approx(labelled_counts, rel=0.02)


def test_evaluator_peak_memory_is_bounded_for_long_text(corpus):
    evaluator = QualityEvaluator(fit_references(corpus), QualityRules())
    text = generate_text(random.Random(8), 1_500_000)
    keep_mask, peak_bytes = measure_peak_memory(
        evaluator.keeps, Texts.of([text]), pa.array(["en"])
    )
    assert keep_mask.all() and peak_bytes < 8 * len(text)


def test_falls_back_to_base_rules_without_references(spark):
    assert assess_quality(create_docs_df(spark, [])).count() == 0
    row = assess_quality(
        create_docs_df(spark, [(1, generate_text(random.Random(0), 60))])
    ).first()
    assert row.kept and row.class_distance is None


def test_jensen_shannon_distance_ranges_from_zero_to_one():
    distances = jensen_shannon(np.array([[1, 0], [0, 1], [0.5, 0.5]]), np.array([1, 0]))
    assert distances == pytest.approx([0, 1, 0.5579], abs=1e-4)
