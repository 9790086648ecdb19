import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tremorlake.llm import bwt
from tremorlake.llm.arrays import HashIndex, KeyCounter, split_by_weight, mix64
from tremorlake.llm.levenshtein import NO_MATCH, LexiconAutomaton, LexiconTerm
from tremorlake.llm.packing import pack_records, unpack_records
from tremorlake.llm.tasks import iter_group_chunks
from tremorlake.llm.texts import Texts

hypothesis_settings = settings(deadline=None, database=None)


@hypothesis_settings
@given(st.lists(st.text("ab é😀\n\x00", max_size=80), max_size=6))
def test_words_and_code_points(strings):
    texts = Texts.of(strings)
    words = texts.words()
    expected = [word for string in strings for word in string.encode().split()]
    assert words.to_arrow().to_pylist() == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )
    assert texts.code_points()[0].tolist() == [
        ord(c) for string in strings for c in string
    ]


def test_hash_index_finds_only_indexed_keys():
    keys = mix64(np.arange(5000))
    assert HashIndex(keys[:3000]).find(keys).tolist() == [*range(3000), *[-1] * 2000]
    assert HashIndex(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def test_key_counter_is_exact_across_compactions():
    rng = np.random.default_rng(0)
    counter = KeyCounter()
    expected = Counter()
    for _ in range(4):
        keys = rng.integers(0, 50, 300).astype(np.uint64)
        counter.add(keys)
        expected.update(keys.tolist())
        assert dict(zip(*map(np.ndarray.tolist, counter.totals()))) == expected


def test_split_by_weight_isolates_oversized_element():
    assert list(split_by_weight(np.array([1, 2, 9, 1]), 3)) == [(0, 2), (2, 3), (3, 4)]


def test_packed_records_round_trip():
    records = np.array([(n, -n) for n in range(9)], [("a", "<u8"), ("b", "<i4")])
    buckets, fields = pack_records(records, records["a"] % 4)
    assert buckets.tolist() == [0, 1, 2, 3]
    assert np.array_equal(
        np.sort(unpack_records(pa.table({"fields": fields}), records.dtype)), records
    )


def test_groups_are_not_split_across_chunks():
    keys = sorted(random.Random(0).choices(range(20), k=500))
    batches = pa.table({"key": keys}).to_batches(max_chunksize=37)
    chunks = [
        table["key"].to_pylist()
        for table in iter_group_chunks(iter(batches), "key", 400)
    ]
    assert sum(chunks, []) == keys and len(chunks) > 3
    assert all(first[-1] != second[0] for first, second in zip(chunks, chunks[1:]))


@hypothesis_settings
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=5), st.integers(1, 12))
def test_bwt_repeated_substrings_match_brute_force(strings, length):
    symbols = np.array(
        [n for string in strings for n in [*string.encode(), bwt.SENTINEL]], np.uint16
    )
    seen, expected = set(), []
    for string in strings:
        for start in range(len(string) + 1):
            window = string[start : start + length]
            expected.append(len(window) == length and window in seen)
            seen.add(window)
    assert (
        bwt.flag_repeated_substrings(symbols, np.arange(len(symbols)), length).tolist()
        == expected
    )


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.text("abé", min_size=1, max_size=5), st.integers(-1, 2)),
        max_size=6,
    ),
    st.lists(st.text("abéz", min_size=1, max_size=9), min_size=1, max_size=20),
)
def test_automaton_finds_nearest_term(entries, words):
    terms = [
        LexiconTerm(text, max(edits, 0), is_stem=edits < 0) for text, edits in entries
    ]

    def find_nearest_term(word):
        distances = [
            (
                (
                    0
                    if t.is_stem and word.startswith(t.text)
                    else edit_distance(word, t.text)
                ),
                n,
            )
            for n, t in enumerate(terms)
        ]
        return min(
            (d for d in distances if d[0] <= terms[d[1]].max_edits),
            default=(0, NO_MATCH),
        )

    term_ids, edits = LexiconAutomaton(terms).match(Texts.of(words))
    assert list(zip(edits.tolist(), term_ids.tolist())) == [
        find_nearest_term(word) for word in words
    ]
