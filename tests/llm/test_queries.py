"""Compare the built-in queries, column by column, with pure Python on the smallest sample."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm import (
    test_decontamination,
    test_near_duplicates,
    test_quality,
    test_tokens,
)
from tests.llm.corpus import to_multiset
from tests.llm.plain import sha256
from tests.llm.test_learned_scores import tokens
from tremorlake.llm import queries


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.001")


def read_text_pairs(folder: str, table_name: str, key_col: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet").sort_by(key_col)
    return list(zip(table[key_col].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="module")
def docs(folder):
    return read_text_pairs(folder, "documents", "doc_id")


def hash_bucket(doc_id: int, n_buckets: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_buckets


def test_benchmark_contamination(spark, folder, docs):
    items = read_text_pairs(folder, "benchmark", "item_id")
    expected = []
    item_words = [set(test_decontamination.words(text)) for _, text in items]
    for doc_id, text in docs:
        doc_words = set(test_decontamination.words(text))
        candidates = [
            item for item, words in zip(items, item_words) if doc_words & words
        ]
        n_words, n_matched, item_ids = test_decontamination.brute_force(
            text, candidates
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_matched,
                len(item_ids),
                sha256(",".join(item_ids)),
                n_matched > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert to_multiset(
        queries.benchmark_contamination(spark, folder).collect()
    ) == to_multiset(expected)


def test_quality_verdicts(spark, folder, docs):
    actual = queries.quality_verdicts(spark, folder).collect()
    expected = [
        (doc_id, *test_quality.reference_quality_counts(text)) for doc_id, text in docs
    ]
    assert to_multiset(row[:7] for row in actual) == to_multiset(expected)
    assert {(row.base_failed, row.kept) for row in actual} == {(1, 0), (0, 0), (0, 1)}


def test_token_lengths(spark, folder, docs):
    encode = test_tokens.load_reference_encoder("piece_bpe_32k.model")
    sizes = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in docs]
    expected = [(*row, row[2] > 4096) for row in sizes]
    assert to_multiset(queries.token_lengths(spark, folder).collect()) == to_multiset(
        expected
    )


def test_token_store_contents(spark, folder, docs):
    encode = test_tokens.load_reference_encoder("word_bpe_49k.json")
    expected = []
    offset = 0
    for doc_id, text in docs:
        token_ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert to_multiset(
        queries.token_store_contents(spark, folder).collect()
    ) == to_multiset(expected)


def test_repeated_passages(spark, folder, docs):
    seen, expected = set(), []
    for doc_id, text in docs:
        data = text.encode()
        duplicate_mask = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - 99):
            if data[start : start + 100] in seen:
                duplicate_mask[start : start + 100] = True
            seen.add(data[start : start + 100])
        retained_digest = hashlib.sha256(
            np.frombuffer(data, np.uint8)[~duplicate_mask[:-1]]
        ).hexdigest()
        n_spans = int((duplicate_mask[:-1] > duplicate_mask[1:]).sum())
        expected.append(
            (doc_id, len(data), int(duplicate_mask.sum()), n_spans, retained_digest)
        )
    assert to_multiset(
        queries.repeated_passages(spark, folder).collect()
    ) == to_multiset(expected)


def test_language_model_scores(spark, folder, docs):
    train_counts = Counter(
        token
        for doc_id, text in docs
        if hash_bucket(doc_id, 5) != 1
        for token in tokens(text)
    )
    smoothed_total = train_counts.total() + 0.5 * (len(train_counts) + 1)
    actual = sorted(queries.language_model_scores(spark, folder).collect())
    for row, (doc_id, text) in zip(actual, docs, strict=True):
        token_counts = [train_counts[token] for token in tokens(text)]
        assert row[:5] == (
            doc_id,
            hash_bucket(doc_id, 5) == 1,
            len(token_counts),
            sum(map(bool, token_counts)),
            train_counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )


def test_held_out_log_likelihood_exceeds_threshold_on_larger_sample(spark, data_dir):
    held_out_df = queries.language_model_scores(spark, data_dir).filter("held_out")
    assert held_out_df.selectExpr("sum(score) / sum(n_tokens)").first()[0] > -3.8


def test_near_duplicate_groups(spark, folder, docs):
    actual = queries.near_duplicate_groups(spark, folder).collect()
    assert to_multiset(actual) == to_multiset(test_near_duplicates.brute_force(docs, 2))


def test_classifier_holdout_splits_and_decision_threshold(spark, folder, docs):
    predictions = queries.language_predictions(spark, folder).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(
        (n, hash_bucket(n, 4) == 2) for n, _ in docs
    )
    scores = queries.toxicity_scores(spark, folder).collect()
    assert to_multiset(row[:2] for row in scores) == to_multiset(
        (n, hash_bucket(n, 3) == 1) for n, _ in docs
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
