"""Group near-duplicate documents with a chosen-path similarity join (see `minhash`).

1. Deduplicate identical shingle sets, then expand the first levels of all trees without a shuffle.
   A set that shares no node with another set needs no further work.
2. Compare each remaining set with one pivot, the most frequent minimum id across its nodes. This
   connects a large group of near-duplicates with one comparison per member.
3. Prune nodes whose members are already connected, or have too many unique shingles for any pair to
   match (e.g. pages that share a template). Split the other nodes further, across the cluster while
   they are large and then within a task, and compare small nodes exhaustively.
4. Assign components with the same initial pivot to one candidate group (the `venue` column). A set
   that resembles members of other components probes their group once and is compared with all its
   build-side sets. Texts are therefore shuffled per block of a group, never per pair.

Signatures only generate candidates. Every edge is verified against the full shingle sets.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    flatten,
    greatest,
    least,
    lit,
    mode,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tremorlake.llm.arrays import (
    counts_to_bounds,
    split_by_weight,
    factorize,
    bounds_to_group_ids,
    concat_ranges,
    reduce_groups,
    find_run_bounds,
    sums,
)
from tremorlake.llm.minhash import (
    MAX_DEPTH,
    SIGNATURE_LENGTH,
    SimilarityConfig,
    compute_shingle_sets,
    compute_signatures,
)
from tremorlake.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    broadcast_if_small,
    select_id_and_text,
    map_batches,
    map_groups,
    text_chunks,
)
from tremorlake.llm.texts import Texts
from tremorlake.operators.graphs import resolve_roots, with_connected_components
from tremorlake.operators.joins import lookup_join
from tremorlake.sources.scratch import materialize, materialize_with_count

MAX_MEMBERS_PER_TASK = 1024

_TOP_DEPTH = 5
_MAX_LEAF_MEMBERS = 48
_PAIR_BATCH_SIZE = 1 << 16
_SET_BATCH_SIZE = 2048
# Length of the digest prefix that identifies a shingle set as a bigint.
_MARK_BYTES = 8


def _unpack_signatures(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        Texts.of(rows["signature"]).data.view(np.uint16).reshape(-1, SIGNATURE_LENGTH)
    )


def _hash_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes | None]:
    sets = (shingles[start:end] for start, end in pairwise(bounds))
    return [
        xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
        for shingle_set in sets
    ]


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute the digest (null if empty), size and MinHash signature of each row's shingle set."""

    def sketch_batches(batches: Batches):
        for chunk, texts in text_chunks(batches, CHUNK_BYTES // 2):
            shingles, bounds = compute_shingle_sets(texts, similarity.shingle_words)
            digests = _hash_shingle_sets(shingles, bounds)
            signatures = [row.tobytes() for row in compute_signatures(shingles, bounds)]
            yield [
                chunk["doc_id"],
                chunk["variant"],
                digests,
                np.diff(bounds),
                signatures,
            ]

    schema = "doc_id bigint, variant bigint, digest binary, n_shingles bigint, signature binary"
    return map_batches(
        select_id_and_text(docs, xxhash64("text").alias("variant")),
        sketch_batches,
        schema,
    )


def _descend(sets: DataFrame, similarity: SimilarityConfig, levels: int) -> DataFrame:
    """Return the (`node`, `id`) rows `levels` below each set's `node`, or the roots if absent."""

    def descend_batches(batches: Batches):
        for batch in batches:
            for start in range(0, len(batch), _SET_BATCH_SIZE):
                chunk = batch.slice(start, _SET_BATCH_SIZE)
                if "node" in chunk.schema.names:
                    nodes = chunk["node"].to_numpy().view(np.uint64)
                    rows = np.arange(len(chunk))
                else:
                    nodes, rows = similarity.roots(len(chunk))
                for _ in range(levels):
                    nodes, rows = similarity.branch(
                        nodes, rows, _unpack_signatures(chunk)
                    )
                yield [nodes.view(np.int64), chunk["id"].take(rows)]

    input_columns = [
        name for name in ("node", "id", "signature") if name in sets.columns
    ]
    return map_batches(
        sets.select(input_columns), descend_batches, "node bigint, id bigint"
    )


def _find_tile_edges(
    shingles: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    n_build: int,
    similarity,
) -> Iterator[tuple[int, int]]:
    """Yield enough label pairs to connect each probe set to all matching build-side sets.

    The `n_build` build-side sets must come first, and `shingles` must be numbered from 0.
    """
    sizes = np.diff(bounds)
    build_shingles = shingles[: bounds[n_build]]
    # Sets that are not yet connected can only share shingles that occur under multiple labels.
    shingle_labels = np.repeat(labels, sizes)
    sample_label = np.zeros(len(shingles), labels.dtype)
    sample_label[shingles] = shingle_labels
    is_shared, in_probe = np.zeros((2, len(shingles)), bool)
    is_shared[shingles[sample_label[shingles] != shingle_labels]] = True
    n_shared = sums(is_shared[shingles], bounds)
    components = labels.copy()
    build_rows = slice(n_build)
    for probe in range(n_build, len(labels)):
        max_overlap = np.minimum(n_shared[build_rows], n_shared[probe])
        can_match = similarity.links(max_overlap, sizes[build_rows], sizes[probe])
        candidates = np.flatnonzero(
            can_match
            & (max_overlap > 0)
            & (components[build_rows] != components[probe])
        )
        if not len(candidates):
            continue
        probe_shingles = shingles[bounds[probe] : bounds[probe + 1]]
        in_probe[probe_shingles] = True
        overlap = sums(
            in_probe[
                build_shingles[concat_ranges(bounds[candidates], sizes[candidates])]
            ],
            counts_to_bounds(sizes[candidates]),
        )
        in_probe[probe_shingles] = False
        matched = np.unique(
            components[
                candidates[similarity.links(overlap, sizes[candidates], sizes[probe])]
            ]
        )
        yield from ((component, components[probe]) for component in matched)
        matched = np.append(matched, components[probe])
        components[np.isin(components, matched)] = matched.min()


def _compare_tiles(
    rows: pa.Table, similarity: SimilarityConfig
) -> Iterator[np.ndarray]:
    """Compare the sets within each tile and yield the edges as two columns of labels."""
    rows = rows.sort_by([("tile", "ascending"), ("outside", "ascending")])
    shingles, bounds = compute_shingle_sets(
        Texts.of(rows["text"]), similarity.shingle_words
    )
    labels = rows["label"].to_numpy()
    is_probe = rows["outside"].to_numpy()
    edges = []
    for start, end in pairwise(find_run_bounds(rows["tile"].to_numpy())):
        tile_shingles = factorize(shingles[bounds[start] : bounds[end]])
        tile_bounds = bounds[start : end + 1] - bounds[start]
        n_build = (~is_probe[start:end]).sum()
        edges += _find_tile_edges(
            tile_shingles, tile_bounds, labels[start:end], n_build, similarity
        )
    yield np.array(edges, np.int64).reshape(-1, 2).T


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig, limit: int
) -> DataFrame:
    """Compare candidates on full shingle sets and return the edges (`a`, `b`) between their labels.

    `candidates` holds the candidate group as `node`, plus each set's `id`, `label` and `outside`
    flag, which is true on the probe side.
    """
    candidates = materialize(candidates)
    sizes = candidates.groupBy("node").agg(
        count_if("outside").alias("n_outside"),
        count_if(~col("outside")).alias("n_inside"),
    )
    tiles = _replicate_into_tiles(
        lookup_join(candidates, sizes, "node"), limit, among_outsiders=False
    )
    rows = tiles.select("id", "tile", "label", "outside").join(
        texts.toDF("id", "text"), "id"
    )
    edges = map_groups(
        rows,
        "tile",
        lambda table: _compare_tiles(table, similarity),
        "a bigint, b bigint",
    )
    return materialize(edges.distinct())


def _with_shared_shingles(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `n_shared`, an upper bound on the number of shingles each set shares with the others."""

    def count_shingles(batches: Batches):
        for _, chunk_texts in text_chunks(batches, 4 * CHUNK_BYTES):
            shingles, bounds = compute_shingle_sets(
                chunk_texts, similarity.shingle_words
            )
            prefixes = [
                (digest or b"")[:_MARK_BYTES]
                for digest in _hash_shingle_sets(shingles, bounds)
            ]
            set_keys = [int.from_bytes(prefix, signed=True) for prefix in prefixes]
            shingles, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            yield [
                shingles.view(np.int64),
                np.array(set_keys)[bounds_to_group_ids(bounds)[first_indices]],
                counts,
            ]

    texts = texts.join(sets.select(col("id").alias("doc_id")), "doc_id", "left_semi")
    partial_counts = map_batches(
        texts, count_shingles, "shingle bigint, mark bigint, n bigint"
    )
    totals = partial_counts.groupBy("shingle").agg(
        F.min("mark").alias("mark"), F.sum("n").alias("n")
    )
    unique_counts = totals.filter("n = 1").groupBy("mark").count()
    set_key = conv(F.hex(substring("digest", 1, _MARK_BYTES)), 16, -10).cast("bigint")
    n_shared = (col("n_shingles") - zeroifnull("count")).alias("n_shared")
    return (
        sets.withColumn("mark", set_key)
        .join(unique_counts, "mark", "left")
        .select(*sets.columns, n_shared)
    )


def _iter_leaf_pairs(
    rows: np.ndarray, bounds: np.ndarray, is_outside: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each `outside` member with every later member of its node, in bounded batches."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    outside_indices = np.flatnonzero(is_outside[rows])
    counts = ends[outside_indices] - outside_indices - 1
    for start, end in split_by_weight(counts, _PAIR_BATCH_SIZE):
        indices = outside_indices[start:end]
        n_pairs = counts[start:end]
        yield np.repeat(rows[indices], n_pairs), rows[
            concat_ranges(indices + 1, n_pairs)
        ]


def _search_nodes(members: pa.Table, similarity: SimilarityConfig) -> Iterator[list]:
    """Split nodes into small leaves and yield each candidate's build group and the groups it probes.

    For each similar pair, the set with the greater component label probes the other set's group.
    """
    columns = ("id", "label", "venue", "n_shingles", "n_shared", "outside", "depth")
    ids, labels, groups, sizes, n_shared, is_outside, depths = (
        members[name].to_numpy() for name in columns
    )
    signatures = _unpack_signatures(members)
    paths = members["node"].to_numpy().view(np.uint64)
    tiles, rows, depth_offset = members["tile"].to_numpy(), np.arange(len(members)), 0
    unique_groups, group_indices = np.unique(groups, return_inverse=True)
    probe_keys = np.zeros(0, np.int64)
    is_build = np.zeros(len(members), bool)
    while len(rows):
        order = np.lexsort([~is_outside[rows], paths, tiles[rows]])
        paths, rows = paths[order], rows[order]
        bounds = find_run_bounds(tiles[rows], paths)
        min_labels, max_labels = (
            reduce_groups(ufunc, labels[rows], bounds)
            for ufunc in (np.minimum, np.maximum)
        )
        n_members = np.diff(bounds)
        at_max_depth = depths[rows[bounds[:-1]]] + depth_offset >= MAX_DEPTH
        is_leaf = (n_members <= _MAX_LEAF_MEMBERS) | at_max_depth
        is_unresolved, is_leaf = (
            np.repeat(flag, n_members) for flag in (min_labels < max_labels, is_leaf)
        )

        leaf_mask = is_unresolved & is_leaf
        leaf_bounds = find_run_bounds(tiles[rows[leaf_mask]], paths[leaf_mask])
        for a, b in _iter_leaf_pairs(rows[leaf_mask], leaf_bounds, is_outside):
            max_overlap = np.minimum(n_shared[a], n_shared[b])
            can_match = (labels[a] != labels[b]) & similarity.links(
                max_overlap, sizes[a], sizes[b]
            )
            a, b = a[can_match], b[can_match]
            is_similar = (signatures[a] == signatures[b]).sum(
                axis=1
            ) >= similarity.min_agreeing
            a, b = np.where(labels[a] > labels[b], (a, b), (b, a))[:, is_similar]
            probe_keys = np.union1d(
                probe_keys, a * len(unique_groups) + group_indices[b]
            )
            is_build[b] = True
        should_split = is_unresolved & ~is_leaf
        paths, rows = similarity.branch(
            paths[should_split], rows[should_split], signatures
        )
        depth_offset += 1

    probe_rows, probe_group_indices = np.divmod(probe_keys, len(unique_groups))
    candidate_rows = np.union1d(probe_rows, np.flatnonzero(is_build))
    bounds = np.append(np.searchsorted(probe_rows, candidate_rows), len(probe_rows))
    build_groups = pa.array(groups[candidate_rows], mask=~is_build[candidate_rows])
    probe_groups = pa.LargeListArray.from_arrays(
        bounds, unique_groups[probe_group_indices]
    )
    yield [ids[candidate_rows], labels[candidate_rows], build_groups, probe_groups]


def _filter_unresolved_members(members: DataFrame) -> DataFrame:
    """Keep the members of nodes that have more than one `side` value.

    Members with the same `side` need no comparison. Those not on their node's largest side are
    flagged as `outside`.
    """
    members = materialize(members.select("node", "id", "side"))
    nodes = (
        members.groupBy("node", "side")
        .count()
        .groupBy("node")
        .agg(
            F.max(struct("count", "side")).alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
    )
    return lookup_join(members, nodes.filter("n_outside > 0"), "node").select(
        "node",
        "id",
        (~col("side").eqNullSafe(col("largest.side"))).alias("outside"),
        col("largest.count").alias("n_inside"),
        "n_outside",
    )


def _build_candidate_profiles(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add the shared shingle count `n_shared` and the `side` to each candidate set.

    The overlap of two sets is at most their smaller `n_shared`. If a set's `n_shared` is too low to
    match a set of the same size, it cannot match any other such set either. These sets get a null
    `side`, and all others use their label.
    """
    profiles = _with_shared_shingles(candidates, texts, similarity).drop("digest")
    has_enough_overlap = similarity.links(
        col("n_shared"), col("n_shingles"), col("n_shingles")
    )
    return materialize(
        profiles.withColumn("side", when(has_enough_overlap, col("label")))
    )


def _replicate_into_tiles(
    members: DataFrame, members_per_task: int, among_outsiders: bool = True
) -> DataFrame:
    """Replicate members into bounded tiles that pair each `outside` member with the rest of its node.

    Members are hashed into blocks, with `outside` blocks numbered first. A tile is a pair of blocks.
    """
    n_outside_blocks, n_inside_blocks = (
        ceil(col(name) / members_per_task) for name in ("n_outside", "n_inside")
    )
    block = when(col("outside"), pmod(xxhash64("id"), n_outside_blocks))
    block = block.otherwise(n_outside_blocks + pmod(xxhash64("id"), n_inside_blocks))
    last_block = (
        when(col("outside"), n_outside_blocks + n_inside_blocks).otherwise(
            n_outside_blocks
        )
        - 1
    )
    first_block = when(
        col("outside") & lit(not among_outsiders), n_outside_blocks
    ).otherwise(0)
    other_blocks = explode(sequence(first_block, last_block))
    paired = members.select("*", block.alias("own"), other_blocks.alias("other"))
    # Skip diagonal tiles: pairs within an `outside` block are covered by any of its other tiles.
    tile = xxhash64("node", least("own", "other"), greatest("own", "other"))
    return paired.filter("own != other").withColumn("tile", tile)


def _find_candidate_groups(
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    members_per_task: int,
) -> DataFrame:
    """Return each group's probe and build rows for `_verify_candidates`, from similar leaf pairs."""
    task_inputs, depth = [], _TOP_DEPTH
    while True:
        members = materialize(
            _filter_unresolved_members(members.join(profiles, "id")).join(
                profiles, "id"
            )
        )
        is_large = (col("n_outside") > members_per_task) & lit(depth < MAX_DEPTH)
        task_inputs.append(members.filter(~is_large).withColumn("depth", lit(depth)))
        members = members.filter(is_large)
        if members.isEmpty():
            break
        members = _descend(members, similarity, 1)
        depth = depth + 1
    tiles = _replicate_into_tiles(
        reduce(DataFrame.unionByName, task_inputs), members_per_task
    )
    schema = "id bigint, label bigint, sought_at bigint, visits array<bigint>"
    tile_candidates = map_groups(
        tiles, "tile", lambda table: _search_nodes(table, similarity), schema
    )
    probe_groups = array_distinct(flatten(collect_list("visits")))
    groups = array_prepend(probe_groups, F.max("sought_at")).alias("venues")
    merged = tile_candidates.groupBy("id", "label").agg(groups)
    candidates = merged.select(
        "id", "label", posexplode("venues").alias("number", "node")
    ).dropna()
    return candidates.select(
        "node", "id", "label", (col("number") > 0).alias("outside")
    )


def _find_components(
    docs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    members_per_task: int,
):
    """Return `id` and `component` for every set with a match. Some unmatched sets may appear too."""
    members = _descend(sets, similarity, _TOP_DEPTH)
    nodes = members.groupBy("node").agg(
        F.min("id").alias("pivot"), F.max("id").alias("last")
    )
    members = materialize(
        lookup_join(members, nodes.filter("pivot < last").drop("last"), "node")
    )

    pivot = when(col("pivot") < col("id"), col("pivot"))
    pivots, n_candidates = materialize_with_count(
        members.groupBy("id").agg(mode(pivot, deterministic=True).alias("pivot"))
    )
    candidate_ids = broadcast_if_small(
        pivots.select(col("id").alias("doc_id")), n_candidates
    )
    texts = materialize(
        select_id_and_text(docs).join(candidate_ids, "doc_id", "left_semi").dropna()
    )
    probe_rows = pivots.dropna().select("pivot", "id", "id", lit(True))
    build_rows = (
        pivots.dropna().select("pivot", "pivot", "pivot", lit(False)).distinct()
    )
    candidates = probe_rows.union(build_rows).toDF("node", "id", "label", "outside")
    parents = _verify_candidates(candidates, texts, similarity, members_per_task).toDF(
        "parent", "node"
    )
    labels = resolve_roots(parents).select(
        col("node").alias("id"), col("root").alias("label")
    )
    labelled = materialize(
        pivots.join(labels, "id", "left").select(
            "id", coalesce("label", "id").alias("label")
        )
    )

    members = materialize(
        _filter_unresolved_members(members.join(labelled.toDF("id", "side"), "id"))
    )
    groups = pivots.select("id", coalesce("pivot", "id")).toDF("label", "venue")
    unresolved_sets = (
        labelled.join(members, "id", "left_semi").join(groups, "label").join(sets, "id")
    )
    profiles = _build_candidate_profiles(
        materialize(unresolved_sets), texts, similarity
    )
    candidates = _find_candidate_groups(
        members.select("node", "id"), profiles, similarity, members_per_task
    )
    edges = _verify_candidates(candidates, texts, similarity, members_per_task)
    return with_connected_components(labelled, "label", edges).select("id", "component")


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, members_per_task: int
) -> DataFrame:
    sketches = materialize(_compute_sketches(docs, similarity))
    sets = materialize(
        sketches.dropna(subset=["doc_id", "digest"])
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            first("n_shingles").alias("n_shingles"),
            first("signature").alias("signature"),
        )
    )
    components = _find_components(docs, sets, similarity, members_per_task)
    components_by_digest = sets.join(components, "id", "left").select(
        "digest", coalesce("component", "id").alias("component")
    )
    component_id = coalesce("component", "doc_id")
    return sketches.join(components_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "variant",
    )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    members_per_task: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle forms
    a single shingle. `component_id` is the minimum id in the connected component, and the document
    with that id is kept. `members_per_task` limits how much of a node one task processes.

    Null or blank texts have no shingles and match nothing. Rows that share an id may be connected
    through it. A row with a null id takes the component of an identical shingle set that has an id,
    and is kept if there is none. Each text is shingled whole, using about 15x its size in memory.
    """
    return _assign_duplicate_groups(docs, similarity, members_per_task).drop("variant")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    members_per_task: int = MAX_MEMBERS_PER_TASK,
) -> DataFrame:
    """Return the original rows that `group_near_duplicates` keeps, one per `doc_id` and `text`."""
    n_rows, n_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if n_ids < n_rows:
        docs = materialize(docs.dropDuplicates(["doc_id", "text"]))
    grouped = _assign_duplicate_groups(docs, similarity, members_per_task)
    duplicates, n_duplicates = materialize_with_count(
        grouped.filter("NOT kept").select("doc_id", "variant")
    )
    join_condition = docs["doc_id"].eqNullSafe(duplicates["doc_id"]) & (
        xxhash64(docs["text"]) == duplicates["variant"]
    )
    return docs.join(
        broadcast_if_small(duplicates, n_duplicates), join_condition, "left_anti"
    )
