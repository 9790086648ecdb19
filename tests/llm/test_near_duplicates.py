import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tremorlake.llm import near_duplicates
from tremorlake.llm.minhash import (
    MAX_DEPTH,
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from tremorlake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tremorlake.llm.texts import Texts


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(len(words) - n, 0) + 1) if words}


def brute_force(rows, shingle_size):
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in itertools.combinations(
        [doc_id for doc_id in sets if doc_id is not None], 2
    ):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * (
            len(sets[a]) + len(sets[b] - sets[a])
        ):
            low, high = sorted([component[a], component[b]])
            component = {
                key: low if value == high else value for key, value in component.items()
            }
    return [
        (key, len(sets[key]), component[key], component[key] == key) for key, _ in rows
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("task_members", [1024, 12])
def test_connected_components_match_brute_force(spark, task_members):
    rng = random.Random(9)
    base_text, chained_text = generate_text(rng, 120), generate_text(rng, 120)
    texts = [
        apply_random_edits(rng, base_text, rng.randint(0, 9)) for _ in range(90)
    ] + [base_text.upper(), "one", "ONE"]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 5) for _ in range(25)
    ]
    # Bigram Jaccard similarity of 8/10 is exactly at the threshold; 7/9 is just below it.
    for prefix, size in zip("ppqq", (9, 11, 8, 10)):
        texts.append(" ".join(f"{prefix}{n}" for n in range(size)))
    rows = make_edge_case_rows(n_long_words=3000) + list(
        zip(rng.sample(range(100, 999), len(texts)), texts)
    )
    groups = group_near_duplicates(
        create_docs_df(spark, rows), SimilarityConfig(2), task_members
    )
    assert to_multiset(groups.collect()) == to_multiset(brute_force(rows, 2))


@pytest.mark.parametrize("n_fillers", [10**9, 60])
def test_templated_pages_avoid_quadratic_shuffle(spark, monkeypatch, n_fillers):
    """A small filler vocabulary covers the case where no shingle is unique to a page."""
    rng = random.Random(5)
    original_map_groups = near_duplicates.map_groups
    shuffled_counts = []

    def spy_map_groups(df, *args):
        shuffled_counts[-1] += df.count() if "text" in df.columns else 0
        return original_map_groups(df, *args)

    def generate_page() -> str:
        filler_words = (f"f{rng.randrange(n_fillers)}" for _ in range(43))
        return " ".join([*(f"t{n}" for n in range(200)), *filler_words])

    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    for n_pages in (200, 400):
        texts = [generate_page() for _ in range(n_pages)]
        rows = list(
            enumerate(
                [*texts, *(apply_random_edits(rng, text, 3) for text in texts[50:55])]
            )
        )
        shuffled_counts.append(0)
        groups = group_near_duplicates(create_docs_df(spark, rows), SimilarityConfig(2))
        assert to_multiset(groups.collect()) == to_multiset(brute_force(rows, 2))
        assert shuffled_counts[-1] <= 10 * n_pages
    assert shuffled_counts[1] <= 2.5 * shuffled_counts[0]


def test_meets_default_recall_at_threshold_end_to_end(spark):
    # Each pair has 80 of its 100 five-word shingles in common.
    texts = [
        " ".join(f"{pair}_{n}" for n in range(start, start + 94))
        for pair in range(3000)
        for start in (0, 10)
    ]
    groups = group_near_duplicates(create_docs_df(spark, list(enumerate(texts))))
    assert groups.filter("component_id != doc_id - doc_id % 2").count() <= 3


def test_keeps_one_row_per_duplicate_group(spark):
    rng = random.Random(10)
    base_text = generate_text(rng, 400)
    other_text = generate_text(rng, 400)
    expected = [
        (1, base_text),
        (4, other_text),
        (5, None),
        (6, ""),
        (None, generate_text(rng, 9)),
    ]
    docs = create_docs_df(
        spark,
        [
            *expected,
            expected[0],
            (2, apply_random_edits(rng, base_text, 2)),
            (4, base_text),
            (None, other_text),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(row[:2] for row in deduped_df.collect()) == to_multiset(expected)


def test_empty_input(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).count() == 0


def test_threshold_pairs_collide_at_max_depth_with_target_recall():
    config = SimilarityConfig(1, recall=0.95)
    n_pairs = 600
    texts = [
        " ".join(f"{pair}_{n}" for n in range(start, start + 90))
        for pair in range(n_pairs)
        for start in (0, 10)
    ]
    signatures = compute_signatures(*compute_shingle_sets(Texts.of(texts), 1))
    nodes, rows = config.roots(len(texts))
    for _ in range(MAX_DEPTH):
        nodes, rows = config.branch(nodes, rows, signatures)
    is_shared = np.isin(nodes[rows % 2 == 0], nodes[rows % 2 == 1])
    assert len(np.unique(rows[rows % 2 == 0][is_shared])) >= 0.92 * n_pairs
