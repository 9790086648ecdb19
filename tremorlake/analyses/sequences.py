"""Earthquake sequence clustering and cross-network duplicate detection.

All functions take located earthquakes. Distances are great-circle and limits are inclusive.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, struct

from tremorlake.functions.fields import is_non_empty
from tremorlake.functions.instants import DAY_MILLIS, SECOND_MILLIS
from tremorlake.functions.sphere import AXES
from tremorlake.operators.graphs import with_connected_components
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.neighbours import (
    EventCells,
    Grid,
    Neighbours,
    Reach,
    Summary,
    as_points,
    near_other_kinds,
)
from tremorlake.operators.ordered import with_ordered_ids
from tremorlake.sources.scratch import materialize

LINK_KM, LINK_MILLIS = 10, DAY_MILLIS
DUPLICATE_KM = 100
DUPLICATE_MILLIS = 16 * SECOND_MILLIS

# Cells are small enough that any two events in the same cell are linked.
_LINKED_GRID = Grid(0.999 * LINK_KM / math.sqrt(3), LINK_MILLIS)
_FORWARD_WINDOW = Reach(LINK_KM, 0, LINK_MILLIS)

_DUPLICATE_GRID = Grid(10 * DUPLICATE_KM, 8 * DUPLICATE_MILLIS)
_DUPLICATE_WINDOW = Reach(DUPLICATE_KM, -DUPLICATE_MILLIS, DUPLICATE_MILLIS)


def find_sequences(quakes: DataFrame) -> DataFrame:
    """Cluster events into connected components, linking those within 10 km and 24 hours.

    Events are initially grouped by small grid cell. Dense swarms are first merged using one
    representative event per cell. Only links to larger groups are then searched, so events in a
    swarm can skip neighbors in their own group (Sutton et al., 2018).
    """
    points = materialize(as_points(quakes).withColumn("group", _LINKED_GRID.cell()))
    spatial_index = EventCells(points, _FORWARD_WINDOW.grid())
    search_window = _FORWARD_WINDOW
    if spatial_index.is_crowded:
        points = _rank_groups_by_size(_merge(points, _find_links_between_cells(points)))
        spatial_index = EventCells(points, _FORWARD_WINDOW.grid())
        search_window = Reach(
            LINK_KM, -LINK_MILLIS, LINK_MILLIS, min_grade=col("grade") + 1
        )

    clustered = _merge(points, _find_links(spatial_index, points, search_window))
    sequence_stats = clustered.groupBy("group").agg(
        F.min("id").alias("sequence_id"),
        count("*").alias("sequence_size"),
        F.max("mag").alias("max_mag"),
    )
    return lookup_join(clustered.select("id", "group"), sequence_stats, "group").drop(
        "group"
    )


def _find_links(
    spatial_index: EventCells, probes: DataFrame, search_window: Reach
) -> DataFrame:
    """Return edges (`a`, `b`) between groups that preserve the neighbor search's connectivity."""
    neighbors = spatial_index.find(
        probes, search_window, Summary({"group": F.min("group")})
    )
    # A probe that matches a whole block connects all its groups, so one can represent the block.
    block_links = (
        neighbors.blocks.select("block", col("group").alias("probe_group"))
        .distinct()
        .join(neighbors.members, "block")
    )
    edge_cols = ["probe_group", "group"]
    return (
        neighbors.matches.select(edge_cols)
        .unionByName(block_links.select(edge_cols))
        .toDF("a", "b")
    )


def _find_links_between_cells(points: DataFrame) -> DataFrame:
    """Find links between cells using only the earliest event in each cell."""
    first_events = materialize(
        points.groupBy("group")
        .agg(F.min(struct("millis", *AXES)).alias("first"))
        .select("group", "first.*")
    )
    symmetric_window = Reach(LINK_KM, -LINK_MILLIS, LINK_MILLIS)
    return _find_links(
        EventCells(first_events, _FORWARD_WINDOW.grid()), first_events, symmetric_window
    )


def _merge(points: DataFrame, links: DataFrame) -> DataFrame:
    merged = with_connected_components(points, "group", links)
    return merged.drop("group").withColumnRenamed("component", "group")


def _rank_groups_by_size(points: DataFrame) -> DataFrame:
    """Add `grade`, a unique rank per group in ascending order of size."""
    ranks = with_ordered_ids(points.groupBy("group").count(), "count", "group")
    return materialize(
        points.join(ranks.select("group", col("number").alias("grade")), "group")
    )


def _find_nearby_entries(quakes: DataFrame) -> Neighbours:
    points = materialize(as_points(quakes.filter(is_non_empty(col("net"))), "net"))
    return EventCells(points, _DUPLICATE_GRID).find(points, _DUPLICATE_WINDOW)


def find_duplicate_candidates(quakes: DataFrame) -> DataFrame:
    """Prefilter materialized `quakes` to a superset of those with a cross-network duplicate."""
    quake_struct = struct(*quakes.columns).alias("quake")
    points = as_points(quakes.filter(is_non_empty(col("net"))), "net", quake_struct)
    return near_other_kinds(points, "net", _DUPLICATE_WINDOW, _DUPLICATE_GRID).select(
        "quake.*"
    )


def find_network_links(quakes: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between ids with the same connectivity as `find_network_duplicates`.

    To avoid a cross join of two networks' swarms, a probe that matches a whole block is linked to
    one representative of each other network in it. That network's remaining events in the block
    are linked to the same representative.
    """
    neighbors = _find_nearby_entries(quakes)
    is_other_network = col("probe_net") < col("net")
    direct_links = (
        neighbors.singles.filter(is_other_network)
        .select("probe_id", "id")
        .toDF("a", "b")
    )
    if neighbors.members.isEmpty():
        return direct_links
    members = neighbors.members.select(col("id").alias("a"), "block", "net")
    representatives = members.groupBy("block", "net").agg(F.min("a").alias("b"))
    probes = neighbors.blocks.select(col("probe_id").alias("a"), "probe_net", "block")
    probe_links = materialize(
        lookup_join(probes, representatives, "block").filter(is_other_network)
    )
    block_links = lookup_join(
        members, probe_links.select("block", "net", "b").distinct(), ["block", "net"]
    )
    return direct_links.unionByName(probe_links.select("a", "b")).unionByName(
        block_links.select("a", "b")
    )


def find_network_duplicates(quakes: DataFrame) -> DataFrame:
    """Find pairs of events from different networks within 16 seconds and 100 km of each other."""
    neighbors = _find_nearby_entries(quakes)
    probe_cols = ["probe_id", "probe_millis", "probe_mag"]
    pair_cols = [*probe_cols, "id", "millis", "mag"]
    is_other_network = col("probe_net") < col("net")
    # Expand blocks per network to avoid joining one network's swarm with itself.
    block_pairs = (
        neighbors.blocks.select(*probe_cols, "probe_net", "block")
        .join(neighbors.members.select("block", "net").distinct(), "block")
        .filter(is_other_network)
        .join(neighbors.members, ["block", "net"])
    )
    direct_pairs = neighbors.singles.filter(is_other_network).select(pair_cols)

    def pack_event(prefix: str) -> Column:
        return struct(col(f"{prefix}id").alias("id"), col(f"{prefix}mag").alias("mag"))

    a = least(pack_event("probe_"), pack_event(""))
    b = greatest(pack_event("probe_"), pack_event(""))
    return direct_pairs.unionByName(block_pairs.select(pair_cols)).select(
        a["id"].alias("id_a"),
        b["id"].alias("id_b"),
        F.abs(col("millis") - col("probe_millis")).alias("millis_apart"),
        a["mag"].alias("mag_a"),
        b["mag"].alias("mag_b"),
    )
