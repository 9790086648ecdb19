"""Entity resolution for region names that refer to the same place.

A name is matched to a more frequent one on three signals: spelling similarity, epicenter grid cell
overlap and town overlap. Every target that could reach the threshold is scored on all three.
Candidates come from fuzzy matching or from blocking on the name's rarest locations (cells and
towns), so names are not paired just for sharing a common location.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    floor,
    levenshtein,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    when,
)

from tremorlake.functions.fields import derive_town, is_non_empty
from tremorlake.operators.aliases import resolve_aliases
from tremorlake.operators.earthquakes import has_epicenter
from tremorlake.operators.joins import shuffle_join
from tremorlake.operators.ordered import sum_before, with_window_columns
from tremorlake.operators.spelling import MAX_EDITS, fuzzy_match_names
from tremorlake.sources.scratch import materialize

# No single signal can reach the threshold on its own.
WEIGHTS = {"spelling": 0.4, "epicenter_overlap": 0.3, "town_overlap": 0.3}
MIN_SCORE = 0.45
CELL_DEGREES = 2

# Matches boilerplate around a name in place descriptions, and Unicode combining marks.
_NAME_NOISE_PATTERN = r"^(?:off|near) the (?:\w+ )?coast of |^(?:north|south|east|west) of | region$|\p{M}"
_OVERLAP_COLUMNS = ["epicenter_overlap", "town_overlap"]
_PAIR_COLUMNS = ["alias_name", "target_name"]
_CANDIDATE_COLUMNS = [*_PAIR_COLUMNS, "num_quakes", "target_quakes"]


def discover_aliases(events: DataFrame, aliases: DataFrame) -> DataFrame:
    """Propose the best-matching, more frequent name as the alias target for each region name.

    The three signals and their weighted `score` range from 0 to 1. `is_listed` indicates whether
    the alias list already resolves both names to the same region. Ties are broken in favour of the
    most frequent target.
    """
    location_counts = materialize(_count_by_location(events))
    names = materialize(
        location_counts.filter(col("kind") == _OVERLAP_COLUMNS[0])
        .groupBy("name")
        .agg(F.sum("count").alias("weight"))
        .withColumn("text", _normalize_name("name"))
    )
    location_counts = location_counts.dropna()
    candidates = (
        _location_candidates(location_counts, names)
        .unionByName(_spelling_candidates(names))
        .distinct()
    )

    distance = levenshtein(
        _normalize_name("alias_name"), _normalize_name("target_name"), MAX_EDITS
    )
    spelling_score = when(distance < 0, 0.0).otherwise(1 - distance / (MAX_EDITS + 1))
    proposals = (
        _compute_overlaps(candidates, location_counts)
        .withColumn("spelling", spelling_score)
        .withColumn(
            "score", sum(weight * col(signal) for signal, weight in WEIGHTS.items())
        )
        .filter(col("score") >= MIN_SCORE)
        .groupBy("alias_name", "num_quakes")
        .agg(
            F.max(struct("score", "target_quakes", "target_name", *WEIGHTS)).alias(
                "best"
            )
        )
        .select("alias_name", "num_quakes", "best.*")
    )
    known_aliases = resolve_aliases(aliases).select("alias_name", "canonical_name")
    for name in _PAIR_COLUMNS:
        proposals = proposals.join(
            known_aliases.toDF(name, f"final_{name}"), name, "left"
        )
    alias, target = (coalesce(f"final_{name}", name) for name in _PAIR_COLUMNS)
    is_listed = (alias == target).alias("is_listed")
    return proposals.select(*_PAIR_COLUMNS, "num_quakes", "score", *WEIGHTS, is_listed)


def _normalize_name(column: str) -> Column:
    return regexp_replace(lower(column), _NAME_NOISE_PATTERN, "")


def _count_by_location(events: DataFrame) -> DataFrame:
    """Count each name's events per cell and per town. `mark` is the location, null if unknown."""
    indices = [
        floor(col(coordinate) / CELL_DEGREES)
        for coordinate in ("latitude", "longitude")
    ]
    cell = when(has_epicenter(), concat_ws(" ", *indices))
    town = nullif(derive_town(col("place")), lit(""))
    return (
        events.filter(is_non_empty(col("region")))
        .select("region", cell, town)
        .toDF("name", *_OVERLAP_COLUMNS)
        .unpivot("name", _OVERLAP_COLUMNS, "kind", "mark")
        .groupBy("name", "kind", "mark")
        .count()
    )


def _location_candidates(location_counts: DataFrame, names: DataFrame) -> DataFrame:
    """Pair each name with more frequent names that could reach the threshold on overlap alone.

    Uses prefix filtering: a qualifying target can miss only a limited share of a name's locations,
    so it must match one of the rarest locations whose combined weight exceeds that slack. A name
    with only one kind of location has no such target.
    """
    location_key = ["kind", "mark"]
    weighted = materialize(
        shuffle_join(location_counts, names.select("name", "weight"), "name")
    )
    totals = (
        location_counts.groupBy("name", "kind")
        .agg(F.sum("count").alias("total"))
        .withColumn("num_kinds", F.count("*").over(Window.partitionBy("name")))
        .filter(col("num_kinds") == len(_OVERLAP_COLUMNS))
    )
    frequencies = materialize(
        location_counts.groupBy(*location_key).agg(F.count("*").alias("holders"))
    )
    kind_weight = create_map(
        *[lit(x) for kind in _OVERLAP_COLUMNS for x in (kind, WEIGHTS[kind])]
    )
    joined = shuffle_join(
        shuffle_join(weighted, frequencies, location_key), totals, ["name", "kind"]
    )
    share = kind_weight[col("kind")] * col("count") / col("total")
    shares = joined.withColumn("share", share)
    cumulative = with_window_columns(
        shares, ["name"], ["holders", *location_key], rarer=sum_before("share")
    )
    slack = sum(WEIGHTS[kind] for kind in _OVERLAP_COLUMNS) - MIN_SCORE
    prefix = cumulative.filter(col("rarer") <= slack + 1e-9).select(
        "name", "weight", *location_key
    )
    targets = weighted.select("name", "weight", *location_key).toDF(
        "target_name", "target_quakes", *location_key
    )
    return (
        shuffle_join(
            prefix.toDF("alias_name", "num_quakes", *location_key),
            targets,
            location_key,
        )
        .filter(col("target_quakes") > col("num_quakes"))
        .select(*_CANDIDATE_COLUMNS)
    )


def _spelling_candidates(names: DataFrame) -> DataFrame:
    """Pair each name with more frequent names within an edit distance of two."""
    # Many names normalize to the same text, so deduplicate before fuzzy matching.
    texts = names.select("text").distinct()
    vocabulary = texts.withColumns({"name": col("text"), "weight": lit(0)})
    matches = (
        fuzzy_match_names(texts, vocabulary, every=True)
        .select("text", "name")
        .toDF("text", "close_text")
    )
    name_lookup = names.select("text", "name", "weight")
    aliases = shuffle_join(
        matches.distinct(), name_lookup.toDF("text", "alias_name", "num_quakes"), "text"
    )
    targets = name_lookup.toDF("close_text", "target_name", "target_quakes")
    return (
        shuffle_join(aliases, targets, "close_text")
        .filter(col("target_quakes") > col("num_quakes"))
        .select(*_CANDIDATE_COLUMNS)
    )


def _compute_overlaps(candidates: DataFrame, location_counts: DataFrame) -> DataFrame:
    """Compute, per kind, the fraction of the alias's events at locations shared with the target."""
    target_locations = location_counts.select(
        col("name").alias("target_name"), "kind", "mark", lit(True).alias("is_shared")
    )

    def overlap_ratio(kind: str) -> Column:
        count = when(col("kind") == kind, col("count"))
        ratio = F.sum(when(col("is_shared"), count)) / F.sum(count)
        return coalesce(ratio, lit(0.0)).alias(kind)

    alias_locations = shuffle_join(
        candidates,
        location_counts.withColumnRenamed("name", "alias_name"),
        "alias_name",
    )
    return (
        shuffle_join(
            alias_locations, target_locations, ["target_name", "kind", "mark"], "left"
        )
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(*[overlap_ratio(kind) for kind in _OVERLAP_COLUMNS])
    )
