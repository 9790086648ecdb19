"""Build a unified catalog by deduplicating earthquakes reported by multiple networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, struct

from tremorlake.analyses.sequences import find_network_links, find_duplicate_candidates
from tremorlake.operators.earthquakes import is_earthquake, is_located, typed_events
from tremorlake.operators.graphs import with_connected_components
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.versions import latest_versions
from tremorlake.schemas import RAW_SCHEMA, RAW_COLUMNS
from tremorlake.sources.folders import latest_run, write_success_marker, next_run_path
from tremorlake.sources.scratch import materialize, temporary_steps

REVIEWED_STATUS = "reviewed"
_NUMERIC_COLUMNS = ["millis", "latitude", "longitude", "mag"]


def unify_catalog(raw: DataFrame, path: str) -> None:
    """Write the unified catalog and the preferred id mapping as a new run under `path`.

    Entries are the latest versions of located earthquakes. Each connected component of duplicate
    reports is one earthquake, represented by its preferred entry: reviewed first, then most
    recently updated, then lowest id. Both tables become visible to readers atomically.
    """
    spark = raw.sparkSession
    run_path = next_run_path(spark, path)
    with temporary_steps(spark):
        latest = latest_versions(raw).withColumn("row", struct(*RAW_COLUMNS))
        entries = typed_events(latest, "row").filter(is_earthquake() & is_located())
        # Materialize with the numeric columns so later steps don't repeat parsing and filtering.
        entries = materialize(entries.select("row", *_NUMERIC_COLUMNS))
        linked_entries = materialize(_resolve_linked_entries(entries))
        # Nearly all entries have no duplicate, so `preferred_id` defaults to their own id.
        resolved = (
            entries.select("row.*")
            .join(linked_entries, "id", "left")
            .fillna(1, ["num_entries"])
        )
        resolved = resolved.withColumn("preferred_id", coalesce("preferred_id", "id"))
        events = resolved.filter("id = preferred_id").select(
            *RAW_COLUMNS, "num_entries"
        )
        events.write.parquet(f"{run_path}/events")
        event_ids = spark.read.schema("id string").parquet(f"{run_path}/events")
        duplicate_ids = linked_entries.filter("id <> preferred_id").select(
            "id", "preferred_id"
        )
        preferred_ids = event_ids.withColumn("preferred_id", col("id")).unionByName(
            duplicate_ids
        )
        preferred_ids.write.parquet(f"{run_path}/preferred_ids")
    write_success_marker(spark, run_path)


def _resolve_linked_entries(entries: DataFrame) -> DataFrame:
    """Return `preferred_id` and `num_entries` for each `id` with a duplicate in another network."""
    is_reviewed = col("row.status").eqNullSafe(REVIEWED_STATUS).alias("final")
    entries = entries.select(
        "row.id", "row.net", "row.updated", is_reviewed, *_NUMERIC_COLUMNS
    )
    # Matching and ranking take several passes, so filter to duplicate candidates first.
    candidates = materialize(find_duplicate_candidates(entries))
    links = materialize(find_network_links(candidates))
    linked_ids = links.select(explode(array("a", "b")).alias("id"))
    linked_entries = candidates.select("id", "updated", "final").join(
        linked_ids, "id", "left_semi"
    )
    components = materialize(with_connected_components(linked_entries, "id", links))
    resolved = lookup_join(
        components, _select_preferred_entries(components), "component"
    )
    return resolved.select("id", "preferred_id", "num_entries")


def _select_preferred_entries(components: DataFrame) -> DataFrame:
    """Select one entry per component. Aggregates twice, as id sorts opposite to the other keys."""
    tie_groups = components.groupBy("component", "final", "updated").agg(
        F.min("id").alias("id"), count("*").alias("num_entries")
    )
    return tie_groups.groupBy("component").agg(
        F.max(struct("final", "updated", "id"))["id"].alias("preferred_id"),
        F.sum("num_entries").alias("num_entries"),
    )


def read_unified_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the preferred entries: the 22 raw columns the batch layer expects and `num_entries`."""
    reader = spark.read.schema(f"{RAW_SCHEMA}, num_entries bigint")
    return reader.parquet(f"{latest_run(spark, path)}/events")


def read_preferred_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping from each entry's `id` to its `preferred_id` in the unified catalog."""
    return spark.read.parquet(f"{latest_run(spark, path)}/preferred_ids")
