"""Merkle manifest of a dataset: a root digest and an inclusion proof for each row.

Each group of rows (e.g. a language) forms a subtree, and the subroots form a top-level tree.
Proofs are built by pointer jumping. Each node starts with a parent pointer and a proof segment
holding its sibling digests. Each self-join replaces the pointer with the ancestor's pointer and
appends that ancestor's segment, so a tree of height h takes log2(h) joins.

Most nodes are leaves, and nothing points to them. They are therefore joined only once, at the end,
and their full proofs are never shuffled. Texts are hashed map-side.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    collect_list,
    concat,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tremorlake.functions.instants import floor_div
from tremorlake.operators.ordered import with_positions
from tremorlake.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8
LEAVES_PER_KEY = 256


def _sha256_concat(*parts: Column) -> Column:
    return sha2(concat(*parts), 256)


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as `<byte length>:<text>`, or `-` if null."""
    values = [F.col(name).cast("string") for name in fields]
    encoded = [
        concat(octet_length(col).cast("string"), lit(":"), col) for col in values
    ]
    return _sha256_concat(*[coalesce(col, lit("-")) for col in encoded])


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf and its proof, without the rest of the manifest."""
    return aggregate(
        proof, leaf, lambda acc, step: _sha256_concat(step["left"], acc, step["right"])
    )


def _build_parent_level(nodes: DataFrame, level: int, fan_out: int) -> DataFrame:
    """Build one parent per `fan_out` consecutive nodes, skipping groups with a single node."""
    child = struct("position", "node", "doc_id", "digest", "subroot", "n_leaves")
    children = nodes.filter("group_size > 1").select(
        "group",
        floor_div(F.col("position"), fan_out).alias("position"),
        floor_div(F.col("group_size") + fan_out - 1, fan_out).alias("group_size"),
        child.alias("child"),
        "n_leaves",
    )
    parents = children.groupBy("group", "position", "group_size").agg(
        sort_array(collect_list("child")).alias("children"),
        F.sum("n_leaves").alias("n_leaves"),
    )
    return parents.withColumns(
        {
            "node": _node_id(level, F.col("children")[0]["node"]["first_row"]),
            "doc_id": lit(None).cast("bigint"),
            "digest": _sha256_concat(array_join("children.digest", "")),
            "subroot": lit(None).cast("string"),
        }
    )


def _node_id(level: int, first_row: Column) -> Column:
    return struct(lit(level).alias("level"), first_row.alias("first_row"))


def _build_tree_levels(
    nodes: DataFrame, first_level: int, fan_out: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the materialized parent levels above positioned `nodes`, and each group's root."""
    levels = [nodes]
    max_group_size = nodes.agg(F.max("group_size")).first()[0] or 0
    while max_group_size > 1:
        levels.append(
            materialize(
                _build_parent_level(levels[-1], first_level + len(levels), fan_out)
            )
        )
        max_group_size = -(-max_group_size // fan_out)
    columns = ["group", "node", "doc_id", "digest", "subroot", "n_leaves"]
    group_roots = [level.filter("group_size = 1").select(columns) for level in levels]
    return levels[1:], materialize(reduce(DataFrame.unionByName, group_roots))


def _build_parent_pointers(parents: DataFrame) -> DataFrame:
    """Return each child with its parent as `ancestor` and its siblings as a one-step `proof`."""
    children = parents.select(
        F.col("node").alias("ancestor"),
        F.col("n_leaves").alias("ancestor_leaves"),
        F.col("children.digest").alias("run"),
        posexplode("children").alias("at", "child"),
    )
    left = F.slice("run", 1, "at")
    right = F.slice("run", F.col("at") + 2, size("run"))
    step = struct(
        array_join(left, "").alias("left"), array_join(right, "").alias("right")
    )
    return children.select(
        "child.*", "ancestor", "ancestor_leaves", array(step).alias("proof")
    )


def _jump_pointers(
    nodes: DataFrame, ancestors: DataFrame, leaves_per_key: int
) -> DataFrame:
    """Replace each node's pointer with its ancestor's and concatenate their proof segments.

    Ancestors near the root are hot keys, so the join is salted to avoid skew. Each ancestor is
    replicated once per `leaves_per_key` leaves, and its descendants are hashed across the replicas.
    """

    def salt_count(leaf_count_col: str) -> Column:
        return floor_div(F.col(leaf_count_col) - 1, leaves_per_key) + 1

    replicated_ancestors = ancestors.select(
        F.col("node").alias("ancestor"),
        explode(sequence(lit(0), salt_count("n_leaves") - 1)).alias("copy"),
        struct("ancestor", "ancestor_leaves", "proof", "subroot").alias("onward"),
    )
    pending = nodes.filter(F.col("ancestor").isNotNull())
    salted = pending.withColumn(
        "copy", pmod(xxhash64("node"), salt_count("ancestor_leaves"))
    )
    updated = salted.join(replicated_ancestors, ["ancestor", "copy"]).withColumns(
        {
            "ancestor": F.col("onward.ancestor"),
            "ancestor_leaves": F.col("onward.ancestor_leaves"),
            "proof": concat("proof", "onward.proof"),
            "subroot": coalesce("subroot", "onward.subroot"),
        }
    )
    return updated.select(nodes.columns).unionByName(
        nodes.filter(F.col("ancestor").isNull())
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle tree. `root` is None for an empty table.

    `leaves` point to their parents, and only `branches` (the internal nodes) store full proofs.
    This is several times smaller than storing a proof for every row.
    """

    root: str | None
    fields: Sequence[str]
    leaves: DataFrame
    branches: DataFrame
    leaves_per_key: int = LEAVES_PER_KEY

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `leaf`, the group's `subroot` and `proof` for each row of the dataset.

        A proof has one step per level, with the sibling digests `left` and `right` of the path.
        """
        return self._completed(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs`, returning the `proofs` columns, `folded_root` and `verified`.

        Each row is rehashed and the root is recomputed from the proof stored for its ID. If several
        entries share the ID, the first with a matching digest is used, falling back to the first
        overall. Rows with an unknown ID get nulls and fail verification.
        """
        hashed_docs = docs.select(_entry_id(), leaf_digest(self.fields).alias("found"))
        entries = self.leaves.groupBy(_entry_id(), F.col("digest").alias("found")).agg(
            F.min("node").alias("same")
        )
        fallback_entries = entries.groupBy("id").agg(
            min_by("same", "found").alias("first")
        )
        resolved = materialize(
            hashed_docs.join(entries, ["id", "found"], "left")
            .join(fallback_entries, "id", "left")
            .select("id.doc_id", "found", coalesce("same", "first").alias("node"))
        )
        matched = self._completed(
            resolved.drop("doc_id").join(self.leaves, "node"), "found"
        )
        unmatched = resolved.filter(F.col("node").isNull()).drop("node")
        return (
            matched.unionByName(unmatched, allowMissingColumns=True)
            .withColumn(
                "folded_root", compute_root_from_proof(F.col("found"), F.col("proof"))
            )
            .withColumn(
                "verified", (F.col("folded_root") == self.root).eqNullSafe(True)
            )
            .drop("found")
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `leaf` for entries whose rows are missing or modified in `docs`."""
        doc_digests = docs.select(leaf_digest(self.fields).alias("leaf")).distinct()
        entries = self.leaves.select("doc_id", F.col("digest").alias("leaf"))
        return entries.join(doc_digests, "leaf", "left_anti").select(entries.columns)

    def save(self, path: str) -> None:
        """Write the manifest to the new directory `path`. The header is written last."""
        self.leaves.write.parquet(f"{path}/leaves")
        self.branches.write.parquet(f"{path}/branches")
        header = [lit(self.root).cast("string"), lit(list(self.fields))]
        one_row = self.leaves.sparkSession.range(1, numPartitions=1)
        one_row.select(*header).toDF("root", "fields").write.parquet(f"{path}/header")

    def _completed(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        proofs = _jump_pointers(leaves, self.branches, self.leaves_per_key)
        return proofs.select(
            "doc_id", F.col("digest").alias("leaf"), "subroot", "proof", *extra_cols
        )


def _entry_id() -> Column:
    """Wrap `doc_id` in a struct to make a null-safe join key."""
    return struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("id")


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by `Manifest.save`. Check its `root` against a trusted source."""
    root, fields = spark.read.parquet(f"{path}/header").first()
    tables = (spark.read.parquet(f"{path}/{name}") for name in ("leaves", "branches"))
    return Manifest(root, tuple(fields), *tables)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    group_by: str = "lang",
    fan_out: int = FAN_OUT,
    leaves_per_key: int = LEAVES_PER_KEY,
) -> Manifest:
    """Hash the `fields` of every row into a leaf, then build the Merkle trees and proofs.

    Leaves are sorted by `doc_id` within each group. Until one node remains, each chunk of `fan_out`
    nodes (the last may be shorter) is replaced by the SHA-256 of its concatenated hex digests. The
    subroots, sorted by the UTF-8 bytes of their group keys, are reduced to the root the same way.

    A null group sorts first and is distinct from an empty one, as are null and empty fields. Null
    IDs sort first, ties on ID are broken by digest, and duplicate rows each get a leaf, so the root
    is independent of row order. Each text is hashed in a single pass over its bytes.
    """
    if fan_out < 2:
        raise ValueError(f"a tree needs a fan-out of 2 or more, not {fan_out}")
    group_key = concat(lit("+"), F.col(group_by).cast("string"))
    hashed_docs = docs.select(
        coalesce(group_key, lit("")).alias("group"),
        _node_id(0, monotonically_increasing_id()).alias("node"),
        F.col("doc_id").cast("bigint"),
        leaf_digest(fields).alias("digest"),
        lit(None).cast("string").alias("subroot"),
        lit(1).cast("bigint").alias("n_leaves"),
    )
    leaves = with_positions(
        materialize(hashed_docs), "group", "doc_id", "digest", "node"
    )
    lower, group_roots = _build_tree_levels(leaves, 0, fan_out)
    subroots = group_roots.withColumns(
        {"name": F.col("group"), "group": lit(""), "subroot": F.col("digest")}
    )
    upper, root = _build_tree_levels(
        with_positions(subroots, "group", "name"), len(lower), fan_out
    )

    # The root has a null ancestor. Any other node's proof is complete once its ancestor is null.
    levels = [*lower, *upper] or [_build_parent_level(leaves, 1, fan_out)]
    nodes = _build_parent_pointers(reduce(DataFrame.unionByName, levels)).drop(
        "position"
    )
    root_with_proof = root.drop("group").withColumn("proof", array())
    nodes = nodes.unionByName(root_with_proof, allowMissingColumns=True)
    is_leaf = F.col("node.level") == 0
    branches = materialize(nodes.filter(~is_leaf).drop("doc_id", "digest"))
    for _ in range((len(levels) - 1).bit_length()):
        branches = materialize(_jump_pointers(branches, branches, leaves_per_key))
    root_digest = next((row.digest for row in root.collect()), None)
    return Manifest(
        root_digest, tuple(fields), nodes.filter(is_leaf), branches, leaves_per_key
    )
