import random
import re

import pytest

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tremorlake.llm import repeats
from tremorlake.llm.repeats import find_repeats, remove_repeats


def brute_force(rows, length):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        retained_bytes = bytes(
            value
            for value, is_duplicate in zip(data, duplicate_mask)
            if not is_duplicate
        )
        results[doc_id] = (doc_id, len(data), spans, retained_bytes)
    return [results[doc_id] for doc_id, _ in rows]


def found(spark, rows, **options):
    result = find_repeats(create_docs_df(spark, rows), **options).collect()
    return to_multiset(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept)
        for row in result
    )


@pytest.mark.parametrize("slice_copies", [64, 2])
def test_repeats_match_brute_force_across_slice_sizes(spark, slice_copies):
    rng = random.Random(6)
    rows = make_edge_case_rows(n_long_words=30_000)
    long_text = rows[-3][1]
    passage = generate_text(rng, 60, "de")
    texts = [
        f"{generate_text(rng, 20)} {passage[rng.randrange(50) :]} {generate_text(rng, 9)}"
        for _ in range(150)
    ]
    texts += [
        long_text[65_000:66_000],
        long_text[500:599],
        long_text[700:800],
        passage * 3,
        "x" * 100,
        "x" * 99,
    ]
    rows += list(zip(rng.sample(range(-500, -1), len(texts)), texts))
    assert found(spark, rows, slice_copies=slice_copies) == to_multiset(
        brute_force(rows, 100)
    )


def test_repeats_match_brute_force_with_limit_of_one_record_per_anchor(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_RECORDS_PER_ANCHOR", 1)
    rng = random.Random(5)
    passages = [generate_text(rng, 40) for _ in range(5)]
    rows = [(n, f"{generate_text(rng, 15)} {rng.choice(passages)}") for n in range(60)]
    assert found(spark, rows) == to_multiset(brute_force(rows, 100))


def test_repeats_match_brute_force_with_short_windows_and_small_alphabet(spark):
    rng = random.Random(7)
    rows = [(n, "".join(rng.choices("abé", k=rng.randrange(60)))) for n in range(300)]
    assert found(spark, rows, length=13, slice_copies=8) == to_multiset(
        brute_force(rows, 13)
    )


def test_remove_repeats_preserves_columns_and_utf8_boundaries(spark):
    shared_text = generate_text(random.Random(8), 40)
    rows = [
        (1, f"{shared_text}é"),
        (2, f"<{shared_text}è>"),
        (3, shared_text),
        (4, None),
        (5, ""),
    ]
    rows += [(6, shared_text[::-1]), (6, "other")]
    docs_df = create_docs_df(spark, rows)
    deduplicated_df = remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(row[:3] for row in deduplicated_df.collect()) == to_multiset(
        (*row, "id") for row in [rows[0], (2, "<>"), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(create_docs_df(spark, [])).count() == 0
