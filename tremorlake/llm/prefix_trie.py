"""Build a trie of the conversation prefixes that prefix caching or tree-packed training would share.

Turns are hashed map-side, so no text is shuffled. Conversations are sorted by these hashes and
split into shards of bounded size, and each shard's trie is built from vertical bitmaps (see
`bitmaps`). A very common prefix or a large group of duplicates simply spans several shards.

Because of the sort order, a node can have members in another shard only if it lies on the path of a
shard's first or last conversation. These boundary paths are identified by the `trail` column. Spark
merges the nodes on them, and all other nodes are finalized within their task. A very long
conversation is split into bands of consecutive turns, which may land in any shard, so its entire
path also counts as a boundary path.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, pairwise
from operator import itemgetter, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tremorlake.functions.instants import floor_div
from tremorlake.llm.arrays import counts_to_bounds, split_by_weight
from tremorlake.llm.bitmaps import iter_set_bits, lowest_bit, traverse_trie
from tremorlake.llm.conversations import clean_turns
from tremorlake.llm.tasks import Batches, map_batches
from tremorlake.operators.ordered import with_positions
from tremorlake.sources.scratch import materialize

SHARD_TURNS = 8192
BAND_TURNS = 1024

_KEY_HALVES = ("high", "low")
_KEY_BYTES = 16
_TOTAL_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# `key` is set for nodes on a boundary path (`trail`), and `parent_key` for their children.
_SHARD_NODES_SCHEMA = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_chars bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends array<bigint>, "
    "trail bigint, key binary, parent_key binary"
)


def _to_binary_key(high: Column, low: Column) -> Column:
    return unhex(concat(*[lpad(F.hex(half), _KEY_BYTES, "0") for half in (high, low)]))


def _split_into_bands(conversations: DataFrame, band_turns: int) -> DataFrame:
    """Split conversations into bands, each with its turn keys (`path`) and prefix key (`stem`).

    A turn key is a 128-bit hash of position, role and text. A prefix key is the XOR of its turn keys.
    """
    digest = unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256))
    hashed = clean_turns(conversations).select(
        "conv_id",
        "turn",
        digest.alias("digest"),
        length("text").alias("n_chars"),
        monotonically_increasing_id().alias("row"),
    )
    turns = with_positions(
        materialize(hashed), "conv_id", "turn", "digest", "row"
    ).withColumns(
        {half: xxhash64(lit(half), "position", "digest") for half in _KEY_HALVES}
    )
    turn_struct = struct(
        "position", _to_binary_key(*map(col, _KEY_HALVES)).alias("key"), "n_chars"
    )
    bands = turns.groupBy(
        "conv_id",
        (floor_div(col("position"), band_turns) * band_turns).alias("depth"),
        col("group_size").alias("n_turns"),
    ).agg(
        sort_array(collect_list(turn_struct)).alias("steps"),
        *[bit_xor(half).alias(half) for half in _KEY_HALVES],
    )
    path = col("steps.key").alias("path")
    keyed_bands = _with_prefix_keys(materialize(bands), band_turns)
    return keyed_bands.select(
        "conv_id", "depth", "n_turns", "stem", path, "steps.n_chars"
    )


def _with_prefix_keys(bands: DataFrame, band_turns: int) -> DataFrame:
    """Add `stem`, the key of all turns before each band. The window holds only one row per band."""
    conv_window = Window.partitionBy("conv_id").orderBy("depth")
    prefix_key = _to_binary_key(
        *[bit_xor(half).over(conv_window).bitwiseXOR(col(half)) for half in _KEY_HALVES]
    )
    long_conv_bands = bands.filter(col("n_turns") > band_turns)
    prefix_keys = long_conv_bands.select("conv_id", "depth", prefix_key.alias("stem"))
    first_bands = bands.filter("depth = 0").withColumn("stem", lit(bytes(_KEY_BYTES)))
    return first_bands.unionByName(
        bands.filter("depth > 0").join(prefix_keys, ["conv_id", "depth"])
    )


def _empty_conversation_bands(conv_ids: DataFrame, bands: DataFrame) -> DataFrame:
    """Return an empty band for each conversation in `conv_ids` that has no bands."""
    distinct_ids = conv_ids.select(col("conv_id").cast("bigint")).dropna().distinct()
    empty_band = [lit(0), lit(0), lit(bytes(_KEY_BYTES)), array(), array()]
    missing_ids = distinct_ids.join(bands.filter("depth = 0"), "conv_id", "left_anti")
    return missing_ids.select("conv_id", *empty_band).toDF(*bands.columns)


def _iter_shard_nodes(bands: list[tuple]) -> Iterator[tuple]:
    """Yield `_SHARD_NODES_SCHEMA` rows for bands that share a prefix key and are sorted by path.

    A boundary node gets one row per boundary path through it. Only the first row carries its member
    count within this shard and the totals of the finalized subtrees below it.
    """
    boundary_ids = {bands[0][0], bands[-1][0]}
    conv_ids, (base_depth, *_), n_turns, (prefix_key, *_), paths, turn_lengths = zip(
        *sorted(bands)
    )
    keys = {
        member: _prefix_keys(prefix_key, paths[member])
        for member, conv_id in enumerate(conv_ids)
        if n_turns[member] > len(paths[member]) or conv_id in boundary_ids
    }
    boundary_mask = sum(1 << member for member in keys)
    nodes = traverse_trie(paths)
    # Skip the root of a continuation band, since it is the last node of the previous band.
    for node in reversed(nodes[1:] if base_depth else nodes):
        parent, depth, n_convs = node.parent, node.depth, node.members.bit_count()
        n_chars = turn_lengths[node.first][depth - 1] if parent else 0
        node_id = (conv_ids[node.first], base_depth + depth)
        ending_ids = [
            conv_ids[index]
            for index in iter_set_bits(node.ends)
            if n_turns[index] == base_depth + depth
        ]
        if node.members & boundary_mask:
            stats = (n_convs, node.n_children, node.n_leaves, node.saved, ending_ids)
            for member in iter_set_bits(node.members & boundary_mask):
                node_keys = (
                    keys[member][depth],
                    keys[member][depth - 1] if parent else None,
                )
                yield *node_id, None, n_chars, *stats, conv_ids[member], *node_keys
                stats = (0, 0, 0, 0, [])
            continue
        n_leaves = node.n_leaves or 1
        saved_chars = node.saved + (n_convs - 1) * n_chars
        parent.n_children += 1
        parent.n_leaves += n_leaves
        parent.saved += saved_chars
        stats = (n_chars, n_convs, node.n_children, n_leaves, saved_chars, ending_ids)
        if parent.members & boundary_mask:
            member = lowest_bit(parent.members & boundary_mask)
            yield *node_id, None, *stats, conv_ids[member], None, keys[member][
                depth - 1
            ]
        else:
            yield *node_id, conv_ids[parent.first], *stats, None, None, None


def _prefix_keys(prefix_key: bytes, path: list[bytes]) -> list[bytes]:
    return [
        key.to_bytes(_KEY_BYTES)
        for key in accumulate(map(int.from_bytes, [prefix_key, *path]), xor)
    ]


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow column without nulls to a Python list, much faster than `to_pylist`."""
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    values = _to_python_list(column.flatten())
    bounds = counts_to_bounds(column.value_lengths().to_numpy())
    return [values[start:end] for start, end in pairwise(bounds.tolist())]


def _build_shard_nodes(bands: DataFrame, shard_turns: int) -> DataFrame:
    def build_nodes(batches: Batches):
        for batch in batches:
            weights = np.maximum(batch["path"].value_lengths().to_numpy(), 1)
            for start, end in split_by_weight(weights, shard_turns):
                shard = zip(
                    *map(_to_python_list, batch.slice(start, end - start).columns)
                )
                by_prefix = groupby(
                    shard, itemgetter(batch.schema.get_field_index("stem"))
                )
                yield list(
                    zip(
                        *[
                            row
                            for _, group in by_prefix
                            for row in _iter_shard_nodes(list(group))
                        ]
                    )
                )

    return map_batches(
        bands.orderBy("stem", "path", "conv_id"), build_nodes, _SHARD_NODES_SCHEMA
    )


def _merge_partial_nodes(
    partial_nodes: DataFrame, band_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the merged boundary nodes and a lookup of each partial node's merged `conv_id`.

    Each node's own leaf count and savings are assigned to one boundary path through it. Summing each
    path bottom-up, then across the paths through a node, counts every descendant exactly once.
    """
    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    merged = partial_nodes.groupBy("key", "parent_key", "depth", "n_chars").agg(
        F.min("conv_id").alias("conv_id"), F.min("trail").alias("trail"), *sums
    )
    boundary_child_counts = merged.groupBy(col("parent_key").alias("key")).count()
    n_children = col("n_children") + coalesce("count", lit(0))
    updated_totals = {
        "n_children": n_children,
        "n_leaves": col("n_leaves") + (n_children == 0).cast("bigint"),
        "saved_tokens": col("saved_tokens") + (col("n_convs") - 1) * col("n_chars"),
    }
    merged = materialize(
        merged.join(boundary_child_counts, "key", "left").withColumns(updated_totals)
    )

    metrics = ["n_leaves", "saved_tokens"]
    node_metrics = merged.select(
        "key", "conv_id", col("trail").alias("owner"), *metrics
    )
    path_nodes = partial_nodes.select("trail", "depth", "key").join(node_metrics, "key")
    is_owner = col("trail") == col("owner")
    path_nodes = materialize(
        path_nodes.withColumns(
            {name: when(is_owner, col(name)).otherwise(0) for name in metrics}
        )
    )
    cumulative_sums = _reverse_cumulative_sums(path_nodes, metrics, band_turns)
    totals = cumulative_sums.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
    return merged.drop("count", *metrics).join(totals, "key"), path_nodes


def _reverse_cumulative_sums(
    path_nodes: DataFrame, columns: list[str], band_turns: int
) -> DataFrame:
    """Compute bottom-up running sums per boundary path. A window holds one band or one row per band."""
    path_nodes = path_nodes.withColumn("band", floor_div(col("depth"), band_turns))
    band_window = Window.partitionBy("trail", "band").orderBy(desc("depth"))
    path_window = Window.partitionBy("trail").orderBy(desc("band"))
    later_band_sums = [
        (F.sum(F.sum(name)).over(path_window) - F.sum(name)).alias(name)
        for name in columns
    ]
    band_offsets = path_nodes.groupBy("trail", "band").agg(
        struct(*later_band_sums).alias("later")
    )
    sums = [
        (F.sum(name).over(band_window) + col("later")[name]).alias(name)
        for name in columns
    ]
    return path_nodes.join(band_offsets, ["trail", "band"]).select("key", *sums)


@dataclass(frozen=True)
class PrefixTrie:
    """Conversation prefix trie, with nodes identified by their minimum `conv_id` and their `depth`.

    A node represents the first `depth` turns of that conversation. `nodes` also has
    `parent_conv_id`, `n_chars` (length of the last turn), `n_convs` (member count) and `n_children`.
    Two columns aggregate over the subtree, including its root: `n_leaves` counts the leaves, and
    `saved_tokens` sums the characters saved by sharing, `(n_convs - 1) * n_chars` per node.

    `ends` lists the `conv_ids` that end at a node, with one row per shard that has any. The lists
    are sorted ascending and do not overlap. `is_whole` means the node can have no other row.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return `nodes` with `ends_sha256`, a hash of the sorted, comma-joined ids ending there.

        SHA-256 is sequential, so each node's lists stream through a single task in constant memory.
        """

        def hash_id_lists(batches: Batches):
            rows = (
                row
                for batch in batches
                for row in zip(*map(_to_python_list, batch.columns))
            )
            for node_id, node_rows in groupby(rows, itemgetter(0, 1)):
                digest = hashlib.sha256(next(node_rows)[2].encode())
                for *_, ids_csv in node_rows:
                    digest.update(f",{ids_csv}".encode())
                yield [[value] for value in (*node_id, digest.hexdigest())]

        key_columns = ["conv_id", "depth"]
        ids_csv = array_join(col("conv_ids").cast("array<string>"), ",").alias("listed")
        partial_ends = self.ends.filter("NOT is_whole").repartition(*key_columns)
        sorted_ends = partial_ends.sortWithinPartitions(
            *key_columns, col("conv_ids")[0]
        ).select(*key_columns, ids_csv)
        digests = map_batches(
            sorted_ends, hash_id_lists, "conv_id bigint, depth bigint, digest string"
        )
        digests = digests.union(
            self.ends.filter("is_whole").select(*key_columns, sha2(ids_csv, 256))
        )
        digest = coalesce("digest", sha2(lit(""), 256)).alias("ends_sha256")
        return self.nodes.join(digests, key_columns, "left").select(
            *self.nodes.columns, digest
        )


def build_prefix_trie(
    conversations: DataFrame,
    conv_ids: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    band_turns: int = BAND_TURNS,
) -> PrefixTrie:
    """Build a trie with a root and one node per distinct prefix of (role, text) turns.

    `conv_ids` optionally lists conversations; those without turns end at the root. A shard holds
    about `shard_turns` turns and a band at most `band_turns`. Neither setting affects the result.

    Turns are ordered by `turn`, nulls first, with ties broken by a hash of role and text. Duplicate
    rows are kept. See `clean_turns` for other null handling. With no conversations there are no
    nodes, not even a root. Each text is scanned once, and turns are compared by 128-bit hashes.
    """
    bands = _split_into_bands(conversations, band_turns)
    if conv_ids is not None:
        bands = bands.unionByName(_empty_conversation_bands(conv_ids, bands))
    shard_nodes = materialize(_build_shard_nodes(bands, shard_turns))
    merged, path_nodes = _merge_partial_nodes(
        shard_nodes.filter("key IS NOT NULL"), band_turns
    )

    def resolve_conv_ids(df: DataFrame, key_column: str, id_column: str) -> DataFrame:
        id_lookup = path_nodes.select("trail", "key", "conv_id").toDF(
            "trail", key_column, id_column
        )
        resolved = df.drop(id_column).join(id_lookup, ["trail", key_column])
        return df.filter(col(key_column).isNull()).unionByName(resolved)

    nodes = shard_nodes.filter("key IS NULL").unionByName(
        merged, allowMissingColumns=True
    )
    nodes = resolve_conv_ids(nodes, "parent_key", "parent_conv_id")
    ends = resolve_conv_ids(shard_nodes.filter(size("ends") > 0), "key", "conv_id")
    is_whole = col("key").isNull().alias("is_whole")
    return PrefixTrie(
        nodes.select("conv_id", "depth", "parent_conv_id", "n_chars", *_TOTAL_COLUMNS),
        ends.select("conv_id", "depth", col("ends").alias("conv_ids"), is_whole),
    )
