"""Detect benchmark contamination in documents with an Aho-Corasick automaton (see `automaton`).

Documents and benchmark items are normalised alike: A-Z is lowercased, and anything other than ASCII
letters, digits and non-ASCII characters is a word separator. The automaton indexes every window of
the benchmark items and is broadcast once. Each task scans its texts in a single pass and maps
matches back to the original character offsets, so no text is shuffled or copied.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, octet_length

from tremorlake.llm.arrays import counts_to_bounds, concat_ranges, sums, find_true_runs
from tremorlake.llm.automaton import WindowAutomaton
from tremorlake.llm.tasks import annotate, filter_by_text, text_chunks
from tremorlake.llm.texts import UTF8_START_BYTES, Spans, Texts, byte_set

WINDOW_WORDS = 10
MAX_BENCHMARK_BYTES = 1 << 27

_WORD_BYTES = byte_set(rb"[0-9a-z\x80-\xFF]")
_FINDINGS_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>, "
    "spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)


def _words(texts: Texts) -> Spans:
    return texts.lowered().words(_WORD_BYTES)


class ContaminationScanner:
    """Scans texts with an automaton built from a benchmark table of `item_id` and `text`."""

    def __init__(self, items: pa.Table, window: int):
        hashes = [np.zeros(0, np.uint64)]
        counts = [np.zeros(0, np.int64)]
        for words in (_words(texts) for _, texts in text_chunks(items.to_batches())):
            hashes.append(words.hashes())
            counts.append(words.counts)
        self._item_ids = items["item_id"].combine_chunks()
        bounds = counts_to_bounds(np.concatenate(counts))
        self._automaton = WindowAutomaton(np.concatenate(hashes), bounds, window)

    def _states(self, words: Spans) -> np.ndarray:
        return self._automaton.scan(words.hashes(), words.bounds)

    def is_clean(self, texts: Texts) -> np.ndarray:
        words = _words(texts)
        return sums(self._automaton.longest[self._states(words)], words.bounds) == 0

    def scan(self, texts: Texts) -> list:
        """Scan texts for benchmark matches and return the columns of `_FINDINGS_SCHEMA`."""
        words = _words(texts)
        states = self._states(words)
        last_indices = np.flatnonzero(self._automaton.longest[states])
        match_lengths = self._automaton.longest[states[last_indices]]
        hit_mask = np.zeros(len(words), bool)
        hit_mask[concat_ranges(last_indices + 1 - match_lengths, match_lengths)] = True
        n_hit = sums(hit_mask, words.bounds)
        item_ids = [[]] * len(texts)
        spans = [[]] * len(texts)
        for index in np.flatnonzero(n_hit):
            doc_slice = slice(words.bounds[index], words.bounds[index + 1])
            item_indices = np.unique(
                np.concatenate(list(self._automaton.items_ending_at(states[doc_slice])))
            )
            item_ids[index] = sorted(set(self._item_ids.take(item_indices).to_pylist()))

            starts, ends = find_true_runs(hit_mask[doc_slice])
            span_offsets = np.stack(
                [words.starts[doc_slice][starts], words.ends[doc_slice][ends - 1]]
            )
            char_starts = np.flatnonzero(
                Texts.of([texts[index].tobytes()]).flags(UTF8_START_BYTES)
            )
            span_offsets = np.searchsorted(
                char_starts, span_offsets - texts.offsets[index]
            )
            spans[index] = list(zip(starts, ends, *span_offsets))
        return [words.counts, n_hit, item_ids, spans]


def _broadcast_scanner(
    benchmark: DataFrame, text_columns: Sequence[str], window: int, max_bytes: int
):
    """Check that the benchmark fits in `max_bytes`, then build and broadcast its scanner."""
    items_df = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        explode(array(*text_columns)).alias("text"),
    ).dropna()
    n_bytes = (
        items_df.agg(F.sum(octet_length("text") + octet_length("item_id"))).first()[0]
        or 0
    )
    if n_bytes > max_bytes:
        raise ValueError(
            f"the benchmark has {n_bytes} bytes, more than max_benchmark_bytes"
        )
    scanner = ContaminationScanner(items_df.distinct().toArrow(), window)
    return benchmark.sparkSession.sparkContext.broadcast(scanner)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and `spans` for each row of `docs`.

    `benchmark` contains `item_id` and the `text_columns`, such as question and answer. A window is
    an n-gram of `window` words from one column, or the whole text if it is shorter. A word is a hit
    if it falls within a match of any window. `spans` are the runs of consecutive hits, given as
    half-open ranges of word indices and of character offsets in the original text.

    Each worker holds the automaton in memory, at about 15 times the benchmark's size, so exceeding
    `max_benchmark_bytes` raises an error. Texts are scanned whole, with a similar memory factor.

    Null and empty texts have no words in either input. A null item id is treated as `""`, and item
    ids are deduplicated. Each row of `docs` is scanned independently, regardless of its id.
    """
    scanner_bc = _broadcast_scanner(
        benchmark, text_columns, window, max_benchmark_bytes
    )
    return annotate(docs, lambda texts: scanner_bc.value.scan(texts), _FINDINGS_SCHEMA)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a hit, preserving all columns."""
    scanner_bc = _broadcast_scanner(
        benchmark, text_columns, window, max_benchmark_bytes
    )
    return filter_by_text(docs, lambda texts: scanner_bc.value.is_clean(texts))
