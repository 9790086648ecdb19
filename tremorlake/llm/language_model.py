"""Score documents with a language model trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-sequence (EOS) token added.
Context features use every word as is. As targets, the most frequent words (50,000 by default) have
their own symbols in the maximum-entropy model (`maxent`). Other words are bucketed by their first
two bytes (their shape) and share the bucket's probability in proportion to their counts. All corpus
counts therefore contribute, although only a bounded lookup table is broadcast.

Training runs for one epoch, split into a few rounds. In each round, every shard applies local
gradient updates, and Spark averages the deltas for each weight row, weighted by usage count. A hash
of id and text determines each document's round, shard and sort order.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from tremorlake.llm.arrays import (
    HashIndex,
    KeyCounter,
    counts_to_bounds,
    find_run_bounds,
    sums,
)
from tremorlake.llm.maxent import ModelLayout, MaxEnt, hash_context_features
from tremorlake.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    annotate,
    select_id_and_text,
    map_batches,
    map_groups,
    text_chunks,
)
from tremorlake.llm.texts import Texts
from tremorlake.sources.scratch import materialize

TRAINING_ROUNDS = 3
TABLE_WORDS = 1 << 18
MAX_SHARDS = 4096
SMOOTHING = 0.5

_N_SHAPES = 256
_COMMON_WORDS = 64
_EOS_HASH = np.uint64(0x5EED0F7E87E0D000)
_MAX_COUNTER_ENTRIES = 1 << 22
_SHARD_TOKENS = 3_000_000
_BLOCK_ROWS = 512
_WEIGHT_UPDATES_SCHEMA = "block bigint, rows binary, changes binary, uses binary"


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit key per token, with its shape in the low byte, and each text's bounds."""
    words = texts.lowered().words()
    data = words.texts.data
    shapes = (
        data[words.starts] * np.uint8(37)
        + data[np.minimum(words.starts + 1, words.ends - 1)]
    )
    keys = words.hashes() & ~np.uint64(_N_SHAPES - 1) | shapes
    return np.insert(keys, words.bounds[1:], _EOS_HASH), counts_to_bounds(
        words.counts + 1
    )


class Vocabulary:
    """Frequent words by descending count, their symbols, and the smoothed count of each symbol.

    Word symbols are ordered next to the symbol for their shape. Each class therefore contains
    similarly spelled words, and rare words benefit from updates to their neighbours.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        shape_masses: np.ndarray,
        n_word_symbols: int,
    ):
        self._index = HashIndex(keys)
        self.counts = np.append(counts, 0)
        word_masses = counts[:n_word_symbols] + SMOOTHING
        shapes = (keys[: len(word_masses)] % np.uint64(_N_SHAPES)).astype(np.int64)
        # Reserve some probability mass in each shape for unseen words.
        residual_masses = (
            shape_masses - np.bincount(shapes, word_masses, _N_SHAPES) + SMOOTHING
        )
        order = np.argsort(np.append(np.arange(_N_SHAPES), shapes), kind="stable")
        self._symbols = np.argsort(order)
        self.masses = np.append(residual_masses, word_masses)[order]

    def look_up(self, keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each token's symbol, context features and count (0 if out of vocabulary)."""
        ranks = self._index.find(keys)
        shapes = (keys & np.uint64(_N_SHAPES - 1)).astype(np.int64)
        has_symbol = (ranks >= 0) & (ranks < len(self._symbols) - _N_SHAPES)
        symbols = self._symbols[np.where(has_symbol, _N_SHAPES + ranks, shapes)]
        features = hash_context_features(
            keys, (ranks >= 0) & (ranks < _COMMON_WORDS), bounds
        )
        return symbols, features, self.counts[ranks]


@dataclass
class LanguageModel:
    """A fitted model. `rare_counts` (`key`, `n`) stores the counts of words not in `vocabulary`."""

    vocabulary: Vocabulary
    network: MaxEnt
    rare_counts: DataFrame
    n_tokens: int
    n_distinct: int


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition_tokens(batches: Batches):
        counter = KeyCounter()
        for _, texts in text_chunks(batches):
            counter.add(_tokens(texts)[0])
            if len(counter) > _MAX_COUNTER_ENTRIES:
                yield counter.totals()
                counter = KeyCounter()
        yield counter.totals()

    partial_counts_df = map_batches(
        docs.select("text"), count_partition_tokens, "key bigint, n bigint"
    )
    return partial_counts_df.groupBy("key").agg(F.sum("n").alias("n"))


def _find_min_count_threshold(counts_df: DataFrame, table_words: int) -> int:
    """Return the lowest count threshold that keeps at most `table_words` words.

    The histogram is safe to collect: N tokens have fewer than 2 * sqrt(N) distinct counts.
    """
    cumulative_words = 0
    for count, n_words in sorted(
        counts_df.groupBy("n").count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + n_words) > table_words:
            return count + 1
    return 1


def _pack_updates(
    rows: np.ndarray, deltas: np.ndarray, usage_counts: np.ndarray
) -> list:
    """Serialize updates into `_WEIGHT_UPDATES_SCHEMA` columns. `rows` must be sorted ascending."""
    bounds = find_run_bounds(rows // _BLOCK_ROWS)
    columns = (
        rows.astype(np.int32),
        deltas.astype(np.float16),
        usage_counts.astype(np.float32),
    )
    packed = (
        [column[start:end].tobytes() for start, end in pairwise(bounds)]
        for column in columns
    )
    return [rows[bounds[:-1]] // _BLOCK_ROWS, *packed]


def _unpack_updates(table: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    rows, deltas, usage_counts = (
        Texts.of(table[name]).data for name in ("rows", "changes", "uses")
    )
    return (
        rows.view(np.int32),
        deltas.view(np.float16).reshape(-1, width),
        usage_counts.view(np.float32),
    )


def _average_updates(table: pa.Table, width: int):
    """Yield each weight row's usage-weighted mean delta across shards and its total usage count."""
    rows, deltas, usage_counts = _unpack_updates(table, width)
    rows, group_ids = np.unique(rows, return_inverse=True)
    total_usage = np.bincount(group_ids, usage_counts)
    # These sums are exact in float64, so the result does not depend on shard order.
    weighted_sums = np.column_stack(
        [np.bincount(group_ids, usage_counts * c.astype(float)) for c in deltas.T]
    )
    yield _pack_updates(rows, weighted_sums / total_usage[:, None], total_usage)


def _split_by_shard(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in pairwise(find_run_bounds(batch["shard"].to_numpy())):
            yield batch[start:end]


def _rechunk_texts(batches: Batches) -> Iterator[Texts]:
    """Yield chunks of texts whose boundaries are independent of the input batch boundaries."""
    buffer, buffer_size = [], 0
    for text in (text.as_py() or "" for batch in batches for text in batch["text"]):
        buffer.append(text)
        if (buffer_size := buffer_size + len(text) + 1) >= CHUNK_BYTES:
            yield Texts.of(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield Texts.of(buffer)


def _train_round(docs: DataFrame, vocabulary_bc, network: MaxEnt) -> None:
    network_bc = docs.sparkSession.sparkContext.broadcast(network)
    width = network.layout.width

    def train_partition(batches: Batches):
        base_network = network_bc.value
        for _, shard_batches in groupby(
            _split_by_shard(batches), lambda batch: batch["shard"][0]
        ):
            local_network = copy.deepcopy(base_network)
            for texts in _rechunk_texts(shard_batches):
                local_network.learn(*vocabulary_bc.value.look_up(*_tokens(texts))[:2])
            usage_counts = local_network.seen - base_network.seen
            rows = np.flatnonzero(usage_counts)
            yield _pack_updates(
                rows,
                local_network.weights[rows] - base_network.weights[rows],
                usage_counts[rows],
            )

    updates_df = map_batches(
        docs.select("shard", "text"), train_partition, _WEIGHT_UPDATES_SCHEMA
    )
    averaged_df = map_groups(
        updates_df,
        "block",
        lambda table: _average_updates(table, width),
        _WEIGHT_UPDATES_SCHEMA,
    )
    rows, deltas, usage_counts = _unpack_updates(averaged_df.toArrow(), width)
    network_bc.destroy()
    network.weights[rows] += deltas
    network.seen[rows] += usage_counts


def fit_language_model(
    docs: DataFrame,
    layout: ModelLayout = ModelLayout(),
    rounds: int = TRAINING_ROUNDS,
    table_words: int = TABLE_WORDS,
    max_shards: int = MAX_SHARDS,
) -> LanguageModel:
    """Fit a language model on every token in `docs`. Null is treated as empty text (EOS only).

    `layout` configures the vocabulary, its classes and the weight table. At most `table_words`
    counts are broadcast; the rest are joined at scoring time. Up to `max_shards` shards train in
    parallel. The result is independent of input row order and partitioning.
    """
    if layout.width % 2:
        raise ValueError(f"classes need an even width, not {layout.width}")
    docs = select_id_and_text(docs)
    counts_df = materialize(_count_tokens(docs))
    grouped_by_shape = counts_df.groupBy(pmod("key", lit(_N_SHAPES)))
    shape_stats = grouped_by_shape.agg(F.sum("n"), F.count("*")).collect()
    shape_masses = np.zeros(_N_SHAPES)
    for shape, n, n_words in shape_stats:
        shape_masses[shape] = n + SMOOTHING * n_words
    n_tokens, n_distinct = (sum(row[index] for row in shape_stats) for index in (1, 2))

    is_frequent = col("n") >= _find_min_count_threshold(counts_df, table_words)
    vocab_table = (
        counts_df.filter(is_frequent)
        .toArrow()
        .sort_by([("n", "descending"), ("key", "ascending")])
    )
    keys = vocab_table["key"].to_numpy().view(np.uint64)
    vocabulary = Vocabulary(
        keys, vocab_table["n"].to_numpy(), shape_masses, layout.n_words
    )

    network = MaxEnt.from_counts(vocabulary.masses, layout)
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    n_shards = min(1 + n_tokens // (max(1, rounds) * _SHARD_TOKENS), max_shards)
    hashed_df = docs.select("text", xxhash64("doc_id", "text").alias("draw"))
    sharded_df = hashed_df.withColumn(
        "shard", pmod(xxhash64("draw"), lit(n_shards)).cast("int")
    )
    for round_index in range(rounds):
        round_df = sharded_df.filter(pmod("draw", lit(rounds)) == round_index)
        round_df = round_df.repartitionById(n_shards, "shard")
        _train_round(
            round_df.sortWithinPartitions("shard", "draw"), vocabulary_bc, network
        )
    vocabulary_bc.destroy()
    return LanguageModel(
        vocabulary, network, counts_df.filter(~is_frequent), n_tokens, n_distinct
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` and two document-level log10 probabilities per row.

    `score` comes from the model. `base_score` is a unigram baseline, (c + 0.5) / (N + 0.5 (V + 1))
    per token, for measuring the gain from context. `n_known` counts the tokens seen in training.

    Null is treated as empty text, with one EOS token. If the model had no training data, all tokens
    are unknown. Each row is scored independently, regardless of its id, and without splitting,
    which takes about 25 times its size in memory.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.network)
    )
    log_total_mass = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))

    def score_batch(texts: Texts) -> list:
        """Score texts, treating words outside the broadcast table as unknown and emitting their keys."""
        vocabulary, network = model_bc.value
        keys, bounds = _tokens(texts)
        symbols, features, counts = vocabulary.look_up(keys, bounds)
        log_counts = np.log10(counts + SMOOTHING)
        scores = network.log10_probabilities(symbols, features)
        scores += log_counts - np.log10(vocabulary.masses[symbols])
        n_tokens = np.diff(bounds)
        n_rare = sums(counts == 0, bounds)
        rare_keys = pa.LargeListArray.from_arrays(
            counts_to_bounds(n_rare), keys[counts == 0].view(np.int64)
        )
        base_scores = sums(log_counts, bounds) - n_tokens * log_total_mass
        return [
            n_tokens,
            n_tokens - n_rare,
            base_scores,
            sums(scores, bounds),
            rare_keys,
        ]

    schema = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>"
    scored_df = annotate(docs, score_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    scored_df = materialize(scored_df)
    rare_tokens_df = scored_df.select("row", explode("rare").alias("key")).join(
        model.rare_counts, "key"
    )
    adjustments_df = rare_tokens_df.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(log10(col("n") / SMOOTHING + 1)).alias("gain"),
    )
    adjustment = coalesce("gain", lit(0.0))
    return scored_df.join(adjustments_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_rare", lit(0))).alias("n_known"),
        (col("base_score") + adjustment).alias("base_score"),
        (col("score") + adjustment).alias("score"),
    )
