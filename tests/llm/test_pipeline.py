import hashlib
import random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_docs_df, generate_text
from tremorlake.llm import queries
from tremorlake.sources.scratch import materialize


def write_dataset(spark, folder, rows, benchmark_text):
    rows = [(n, text, "en" if (n or 0) % 7 else None) for n, text in rows]
    docs = create_docs_df(spark, rows, ", lang string")
    docs.withColumn("n_chars", length("text").cast("bigint")).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(14)
    clean_texts = {n: generate_text(rng, 300) for n in [*range(100, 140), None]}
    benchmark_text = generate_text(rng, 20)
    unique_suffix = generate_text(rng, 200)
    dirty_rows = [
        (200, " ".join(word + "###" for word in generate_text(rng, 300).split())),
        (201, clean_texts[100] + " more"),
        (101, clean_texts[101]),
        (202, f"{clean_texts[102][:600]}#{unique_suffix}"),
        (203, f"{generate_text(rng, 100)} {benchmark_text} {generate_text(rng, 100)}"),
    ]
    write_dataset(
        spark,
        tmp_path,
        [*clean_texts.items(), *dirty_rows, *enumerate(EDGE_CASE_TEXTS)],
        benchmark_text,
    )

    docs = queries.read_corpus_table(spark, str(tmp_path))
    schema, ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == schema
        ids_by_stage.append(
            [row.doc_id for row in docs.collect() if row.doc_id not in range(102, 140)]
        )
    assert [sorted(n or 0 for n in ids) for ids in ids_by_stage] == [
        [0, 100, 101, 101, 201, 202, 203],
        [0, 100, 101, 202, 203],
        [0, 100, 101, 202, 203],
        [0, 100, 101, 202],
    ]
    texts = {row.doc_id: (row.text, row.n_chars) for row in docs.collect()}
    assert texts == {
        n: (text, len(text))
        for n, text in (clean_texts | {202: f"#{unique_suffix}"}).items()
    }
    encoded = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in encoded if len(row.ids) == row.n_tokens > 200} == set(
        texts
    )


def test_empty_corpus(spark, tmp_path):
    write_dataset(spark, tmp_path, [], "item")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return {
        row.doc_id: row for row in queries.read_corpus_table(spark, data_dir).collect()
    }


def test_byte_bpe_round_trip_on_sample_data(spark, data_dir, documents):
    for row in queries.byte_bpe_digests(spark, data_dir).collect():
        assert (
            row.decoded_sha256
            == hashlib.sha256(documents[row.doc_id].text.encode()).hexdigest()
        )


def test_language_id_accuracy_on_held_out_sample(spark, data_dir, documents):
    held_out = (
        queries.language_predictions(spark, data_dir).filter("held_out").collect()
    )
    n_correct = sum(row.lang_pred == documents[row.doc_id].lang for row in held_out)
    assert len(held_out) > 200 and n_correct >= 0.98 * len(held_out)


def test_toxicity_recall_and_false_positives_on_held_out_sample(spark, data_dir):
    labels = queries.read_corpus_table(spark, data_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    outcomes = [(row.toxic, row.predicted) for row in held_out.collect()]
    true_positives, false_negatives, false_positives = (
        outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1))
    )
    assert true_positives >= 2 * false_negatives and false_positives <= 1
