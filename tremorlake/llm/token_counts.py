"""Exact token counts without a shuffle.

A text's token count is the sum over its pre-tokens. Frequent pre-tokens are looked up in a compact
hash table broadcast to every executor. The rest are encoded on demand and cached per worker.
"""

from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from tremorlake.llm.arrays import HashIndex, sums
from tremorlake.llm.pieces import PieceCache, Tokenizer, load_tokenizer
from tremorlake.llm.tasks import annotate, sample_texts
from tremorlake.llm.texts import Texts

TABLE_ENTRIES = 1 << 17
SAMPLE_DOCS = 4000
_SAMPLE_DOC_BYTES = 1 << 13


class TwoTierCounter:
    """Count tokens using a precomputed lookup table, with a per-worker cache for misses.

    The table maps 64-bit hashes of the most frequent pre-tokens in `sample` to their token counts.
    """

    def __init__(self, tokenizer: Tokenizer, sample: Texts, max_entries: int):
        self._tokenizer = tokenizer
        unique, inverse = tokenizer.split(sample).distinct()
        most_frequent = unique.take(
            np.argsort(-np.bincount(inverse), kind="stable")[:max_entries]
        )
        texts = Texts.of(most_frequent)
        self._index = HashIndex(texts.cut(texts.offsets[:-1]).hashes())
        self._lengths = np.array(
            [*self._encoded_lengths(most_frequent.to_pylist()), 0], np.int32
        )

    def _encoded_lengths(self, pretokens: list[bytes]) -> list[int]:
        return [len(ids) for ids in self._tokenizer.encode(pretokens)]

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encoded_lengths)

    def count(self, texts: Texts) -> np.ndarray:
        pretokens = self._tokenizer.split(texts)
        table_indices = self._index.find(pretokens.hashes())
        lengths = self._lengths[table_indices]
        misses = np.flatnonzero(table_indices < 0)
        unique, inverse = pretokens.select(misses).distinct()
        lengths[misses] = np.array(self._cache.get(unique.to_pylist()), np.int32)[
            inverse
        ]
        return sums(lengths, pretokens.bounds)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8 length) and `n_tokens` for each row.

    Counts match the tokenizer library's output for the full text, without added special tokens,
    truncation or padding. The lookup table holds up to `table_entries` pre-tokens from at most
    `sample_docs` documents. It is only a cache, so neither parameter affects the counts.

    Null text is treated as empty and has no tokens. Each row is counted independently, regardless
    of its id, and is processed whole, using about 20 times its size in memory.
    """
    spark = docs.sparkSession
    sample = sample_texts(docs, sample_docs, _SAMPLE_DOC_BYTES)
    counter = TwoTierCounter(
        load_tokenizer(spark, tokenizer_path), sample, table_entries
    )
    counter_bc = spark.sparkContext.broadcast(counter)
    fields = "n_bytes bigint, n_tokens bigint"
    return annotate(
        docs, lambda texts: [texts.lengths, counter_bc.value.count(texts)], fields
    )
