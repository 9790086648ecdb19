import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, sequence, transform

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan
from tremorlake.llm.decontamination import (
    ContaminationScanner,
    drop_contaminated,
    find_contamination,
)
from tremorlake.llm.texts import Texts

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def brute_force(text, items, window=10):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        ngrams = {
            tuple(item[i : i + size]) for i in range(len(item) - size + 1) if size
        }
        for i in range(len(doc_words) - size + 1):
            if tuple(doc_words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), len(hit_positions), sorted(matched_ids)


@pytest.fixture(scope="module")
def case(spark):
    rng = random.Random(1)
    de_item = generate_text(rng, 30, "de")
    ru_item = generate_text(rng, 14, "ru")
    items = [
        (2, de_item),
        (10, de_item),
        (3, ru_item),
        (3, ru_item),
        (4, "Short Ítem"),
        (5, None),
        (6, "?!"),
    ]
    items.append((None, "nameless item"))
    de_words = de_item.split()
    injected_texts = [
        f"é before, {de_item.upper()} after",
        " ".join(de_words[:9]) + " gap " + " ".join(de_words[9:18]),
        "x" + " ".join(de_words[:10]),
        "__".join(de_words[3:15]) + f"\n{ru_item} short...Ítem Ítem",
        "shortÍtem, nameless item",
    ]
    rows = make_edge_case_rows(n_long_words=20_000) + list(
        enumerate(injected_texts, 100)
    )
    return rows, items, spark.createDataFrame(items, "item_id bigint, text string")


def test_hits_match_brute_force(spark, case):
    rows, items, benchmark = case
    docs = create_docs_df(spark, rows)
    actual = find_contamination(docs, benchmark).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (n, *brute_force(text, items)) for n, text in rows
    )

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    expected = [row for row in rows if not brute_force(row[1], items)[1]]
    assert to_multiset(row[:2] for row in clean_df.collect()) == to_multiset(expected)


@pytest.mark.parametrize(
    "window, alphabet", [(1, "abcdefghijk"), (3, "abcde"), (10, "ab")]
)
def test_scanner_finds_all_overlapping_ngrams(window, alphabet):
    rng = random.Random(window)

    def random_text(size: int, letters: str = alphabet) -> str:
        return " ".join(rng.choices(letters, k=size))

    for _ in range(30):
        sizes = [rng.randint(window // 2, 3 * window) for _ in range(4)]
        items = [(str(n), random_text(size)) for n, size in enumerate(sizes)]
        texts = [
            random_text(rng.choice([0, 1, 9, 300]), alphabet * 40 + "z")
            for _ in range(8)
        ]
        scanner = ContaminationScanner(
            pa.table(list(zip(*items)), ["item_id", "text"]), window
        )
        actual = list(zip(*scanner.scan(Texts.of(texts))[:3]))
        assert actual == [brute_force(text, items, window) for text in texts]


def test_large_benchmark_uses_single_scan_without_materializing(spark, tmp_path):
    words_col = transform(sequence(lit(1), lit(50)), lambda n: F.hash("id", n) % 20_000)
    benchmark = (
        spark.range(20_000)
        .select("id", concat_ws(" ", words_col))
        .toDF("item_id", "text")
    )
    leaked_text = benchmark.filter("item_id = 19999").first().text
    create_docs_df(spark, [(1, f"so {leaked_text}"), (2, "1 2 3")]).write.parquet(
        str(tmp_path / "docs")
    )
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result_df = find_contamination(docs, benchmark)
    assert (
        get_executed_plan(result_df).count("MapInArrow") == 1
        and result_df.inputFiles() == docs.inputFiles()
    )
    assert to_multiset(row[:4] for row in result_df.collect()) == to_multiset(
        [(1, 51, 50, ["19999"]), (2, 3, 0, [])]
    )
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(docs, benchmark, max_benchmark_bytes=5_000_000)


def test_span_offsets_index_original_text(spark):
    text = "Ärger 😀: WHAT is—it? no; What,  is   two + two? Four it is."
    benchmark = spark.createDataFrame(
        [(1, "what is two two", "four it is")],
        "item_id int, question string, answer string",
    )
    result = find_contamination(
        create_docs_df(spark, [(1, text)]), benchmark, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in result.spans] == [
        "What,  is   two + two? Four it is"
    ]


def test_empty_inputs(spark, case):
    benchmark = case[2]
    assert find_contamination(create_docs_df(spark, []), benchmark).count() == 0
    assert (
        find_contamination(create_docs_df(spark, [(1, "a b")]), benchmark.limit(0))
        .first()
        .n_hit
        == 0
    )
