import base64
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
import tiktoken
import tokenizers
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    to_multiset,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tremorlake.llm.byte_bpe import decode_documents, encode_documents, round_trip
from tremorlake.llm.pieces import (
    IdCache,
    PieceCache,
    HuggingFaceTokenizer,
    get_vocabulary_path,
)
from tremorlake.llm.texts import Texts
from tremorlake.llm.token_counts import count_tokens
from tremorlake.llm.token_files import read_tokens, write_tokens

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *"'stdlre1!.,é😀Σ▁́ ՘\U00010d4a  \n\t\r",
    "ve",
    "ll",
    "<|endoftext|>",
    "a" * 40,
]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    return make_edge_case_rows() + list(enumerate(random_texts, 100))


def load_reference_encoder(name):
    path = get_vocabulary_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_token_counts_match_reference_tokenizer(spark, rows, name):
    encode = load_reference_encoder(name)
    counts_df = count_tokens(
        create_docs_df(spark, rows), get_vocabulary_path(name), table_entries=200
    )
    texts = [(n, text or "") for n, text in rows]
    assert to_multiset(counts_df.collect()) == to_multiset(
        (n, len(t.encode()), len(encode(t))) for n, t in texts
    )
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_byte_bpe_ids_match_tiktoken_and_round_trip(spark, rows, name):
    encode = load_reference_encoder(name)
    expected = []
    for doc_id, text in rows:
        token_ids = encode(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                np.array(token_ids, "<u4").tobytes(),
                (text or "").encode(),
            )
        )
    assert to_multiset(
        round_trip(create_docs_df(spark, rows), get_vocabulary_path(name)).collect()
    ) == to_multiset(expected)


def test_offsets_match_individually_decoded_tokens(spark):
    path = get_vocabulary_path("byte_bpe_50k.tiktoken")
    text = "Hello wörld's end"
    encoded_df = encode_documents(
        create_docs_df(spark, [(1, text), (2, None)]), path, with_offsets=True
    )
    text_row, null_row = sorted(encoded_df.collect())
    assert (text_row.ids, null_row.ids) == (
        load_reference_encoder("byte_bpe_50k.tiktoken")(text),
        [],
    )
    token_rows = [(n, [token]) for n, token in enumerate(text_row.ids)] + [(99, None)]
    decoded_df = decode_documents(
        spark.createDataFrame(token_rows, "doc_id int, ids array<int>"), path
    )
    data = text.encode()
    boundaries = [*text_row.offsets, None]
    pieces = [data[start:end] for start, end in zip(boundaries, boundaries[1:])]
    assert [row.decoded for row in sorted(decoded_df.collect())] == [*pieces, b""]


@pytest.fixture(scope="module")
def store(spark, rows, tmp_path_factory):
    rng = random.Random(5)
    path = str(tmp_path_factory.mktemp("tokens") / "store")
    input_rows = rows[:400] + [(n, generate_text(rng, 100)) for n in range(5000, 5200)]
    rng.shuffle(input_rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tokens(
            create_docs_df(spark, input_rows),
            path,
            get_vocabulary_path("word_bpe_49k.json"),
            2,
            2048,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    encode = load_reference_encoder("word_bpe_49k.json")
    expected = []
    offset = 0
    for doc_id, text in sorted(input_rows, key=lambda row: (row[0] is None, row[0])):
        token_ids = [*encode(text or ""), 2]
        expected.append(
            (doc_id, offset, len(token_ids), np.array(token_ids, "<u4").tobytes())
        )
        offset += len(token_ids)
    return path, expected


def test_token_store_round_trips_with_offsets_in_doc_id_order(spark, store):
    path, expected = store
    assert spark.read.parquet(f"{path}/parts").count() > 1
    assert to_multiset(read_tokens(spark, path).collect()) == to_multiset(expected)


def test_index_lookup_returns_requested_documents(spark, store):
    path, expected = store
    selected_df = read_tokens(spark, path, [3, 5100, 777_777])
    assert to_multiset(selected_df.collect()) == to_multiset(
        row for row in expected if row[0] in (3, 5100)
    )


def test_read_tokens_raises_on_dictionary_mismatch(spark, store, tmp_path):
    for name in ("blocks", "parts", "header"):
        df = spark.read.parquet(f"{store[0]}/{name}")
        df = df.withColumn("dictionary", lit(b"other")) if name == "header" else df
        df.write.parquet(str(tmp_path / name))
    with pytest.raises(PythonException, match="another dictionary"):
        read_tokens(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "n_docs, n_words, trained", [(100, 2000, True), (1, 90_000, True), (1, 3, False)]
)
def test_header_records_dictionary_training_or_fallback(
    spark, tmp_path, n_docs, n_words, trained
):
    docs_df = create_docs_df(
        spark, [(n, generate_text(random.Random(n), n_words)) for n in range(n_docs)]
    )
    write_tokens(docs_df, str(tmp_path), get_vocabulary_path("word_bpe_49k.json"), 2)
    header = spark.read.parquet(f"{tmp_path}/header").first()
    assert header.trained == (len(header.dictionary) > 10_000) == trained


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs_df = create_docs_df(spark, [])
    path = str(tmp_path / "store")
    assert (
        count_tokens(docs_df, get_vocabulary_path("piece_bpe_32k.model")).count() == 0
    )
    assert (
        encode_documents(docs_df, get_vocabulary_path("byte_bpe_50k.tiktoken")).count()
        == 0
    )
    write_tokens(docs_df, path, get_vocabulary_path("word_bpe_49k.json"), 2)
    assert read_tokens(spark, path).count() == 0


def test_piece_cache_returns_correct_values_when_full():
    cache = PieceCache(lambda pieces: [len(piece) for piece in pieces], capacity=4)
    for size in range(1, 30):
        pieces = [b"x" * n for n in range(size)]
        assert cache.get(pieces) == list(range(size))


def test_id_cache_returns_correct_ids_when_full():
    rng, cache_misses = random.Random(1), []
    cache = IdCache(
        lambda pieces: cache_misses.extend(pieces) or list(map(list, pieces)),
        capacity=8,
    )
    for size in [0, 30, *[3] * 200]:
        words = [
            "".join(rng.choices("ab", k=rng.choice([1, 1, 2, 90]))) for _ in range(size)
        ]
        ids = cache.ids(Texts.of([" ".join(words), ""]).words())
        assert ids[0].view("<u4").tolist() == list("".join(words).encode())
    assert len(cache_misses) < 500


def test_latin_word_fast_path_matches_reference_tokenizer():
    rng, name = random.Random(2), "word_bpe_49k.json"
    letters = [chr(code) for code in (*range(0x41, 0x7B), *range(0xAA, 0x100))]
    words = letters + [
        "".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(5000)
    ]
    tokenizer = HuggingFaceTokenizer(Path(get_vocabulary_path(name)).read_bytes())
    assert tokenizer.encode(list(map(str.encode, words))) == list(
        map(load_reference_encoder(name), words)
    )
