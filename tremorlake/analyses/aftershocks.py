"""What follows an earthquake, and what it follows.

All functions take located earthquakes. Distances are great-circle and limits are inclusive.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    desc,
    expm1,
    floor,
    lit,
    log,
    row_number,
    sequence,
    when,
)

from tremorlake.functions.fields import flag_strong
from tremorlake.functions.instants import DAY_MILLIS, WEEK_MILLIS
from tremorlake.operators.graphs import resolve_roots
from tremorlake.operators.joins import lookup_join
from tremorlake.operators.neighbours import (
    EventCells,
    Grid,
    Reach,
    Summary,
    as_points,
    find_neighbours,
    in_one_bin,
)
from tremorlake.operators.ordered import with_ordered_ids, estimate_id_quantiles
from tremorlake.sources.scratch import materialize, materialize_measured

AFTERSHOCK_RADIUS_KM = 50
PARENT_RADIUS_KM = 20

# The Omori law: the rate of aftershocks falls as (t + c) ** -p, with t in days.
OMORI_C_DAYS, OMORI_DAYS = 0.05, 30
OMORI_P_RANGE = (0.2, 3.0)
OMORI_MIN_AFTERSHOCKS = 5
_LOG_TERMS = 10

# These affect speed only, never the result.
_DECLUSTER_GRID = Grid(160, 180 * DAY_MILLIS)
_FIRST_TIER, _TIER_GROWTH = 20_000, 16
_LEADER_GRID = Grid(20, DAY_MILLIS)
_LEADERS_PER_CELL = 32
_LOOK_BACK_GROWTH, _MAX_SHORTER_LOOKS = 64, 3


def count_aftershocks(quakes: DataFrame) -> DataFrame:
    """For each strong earthquake, the events that follow within 50 km and a week."""
    points = materialize(as_points(quakes))
    strong = points.filter(flag_strong(col("mag")))
    summary = Summary(
        {"mag": F.max("mag")},
        even_in_time=in_one_bin("min_lag", "max_lag", [DAY_MILLIS]),
    )
    followers = (
        find_neighbours(
            strong, points, Reach(AFTERSHOCK_RADIUS_KM, 1, WEEK_MILLIS), summary
        )
        .matches.groupBy(col("probe_id").alias("id"))
        .agg(
            F.sum("size").alias("num_followers"),
            F.sum(when(col("max_lag") <= DAY_MILLIS, col("size"))).alias(
                "num_first_day"
            ),
            F.max("mag").alias("max_follower_mag"),
        )
    )
    counted = strong.select("id", "mag").join(followers, "id", "left")
    return counted.fillna(0, ["num_followers", "num_first_day"])


def compute_mean_log_delays(quakes: DataFrame) -> DataFrame:
    """Per strong earthquake with followers in 30 days: their number, and mean of log(1 + t / c).

    A block of a swarm counts at once if t + c varies by under 5% in it. The series of the logarithm
    around its middle then has a remainder below 2e-19 after ten terms, less than a double resolves.
    """
    points = materialize(as_points(quakes))
    from_middle = col("millis") - col("middle")
    moments = {
        f"moment_{n}": avg(F.pow(from_middle, n)) for n in range(1, _LOG_TERMS + 1)
    }
    events = points.withColumns(
        {"center": col("millis").cast("double")} | dict.fromkeys(moments, lit(0.0))
    )
    offset = OMORI_C_DAYS * DAY_MILLIS
    summary = Summary(
        {"center": F.max("middle")} | moments,
        even_in_time=col("max_lag") - col("min_lag")
        <= 0.05 * (F.abs("min_lag") + offset),
        uses_middle=True,
    )
    reach = Reach(AFTERSHOCK_RADIUS_KM, 1, OMORI_DAYS * DAY_MILLIS)
    followers = find_neighbours(
        points.filter(flag_strong(col("mag"))), events, reach, summary
    )

    series = lit(0.0)
    for n in range(_LOG_TERMS, 0, -1):
        series = (col(f"moment_{n}") / n - series) / col("delay")
    mean_log = log(col("delay") / offset) + series
    return (
        followers.matches.withColumn(
            "delay", col("center") - col("probe_millis") + offset
        )
        .groupBy(col("probe_id").alias("id"))
        .agg(
            F.sum("size").alias("num_followers"),
            (F.sum(col("size") * mean_log) / F.sum("size")).alias("mean_log"),
        )
    )


def estimate_decay_exponents(quakes: DataFrame) -> DataFrame:
    """The most likely Omori exponent for the 30 days after each strong earthquake.

    The likelihood depends on the followers only through `mean_log_delays`.
    """
    delays = compute_mean_log_delays(quakes).filter(
        col("num_followers") >= OMORI_MIN_AFTERSHOCKS
    )
    return delays.select(
        "id", "num_followers", _solve_omori_exponent(col("mean_log")).alias("decay_p")
    )


def _solve_omori_exponent(mean_log: Column) -> Column:
    """The p under which the expected log(1 + t / c) is `mean_log`, found by bisection."""
    span = math.log1p(OMORI_DAYS / OMORI_C_DAYS)
    low, high = OMORI_P_RANGE

    def expected(p: Column) -> Column:
        s = (1 - p) * span
        return span * when(F.abs(s) < 1e-3, 0.5 + s / 12).otherwise(
            -1 / expm1(-s) - 1 / s
        )

    def narrow(p: Column, step: Column) -> Column:
        larger = p + (high - low) * F.pow(0.5, step)
        return when(expected(larger) > mean_log, larger).otherwise(p)

    root = aggregate(sequence(lit(1), lit(45)), lit(low), narrow)
    return when(expected(lit(high)) >= mean_log, high).otherwise(root)


def decluster(quakes: DataFrame) -> DataFrame:
    """Mark the events that an earlier, no weaker one covers, and name the strongest of those.

    The windows are those of Gardner and Knopoff (1974) and grow with the magnitude. The events
    search in tiers, the strongest first, and what one tier covers is settled. The denser a catalog
    is, the more the few strongest settle, and the less is left for the many weak ones to look at.
    """
    # Stored, because a sort computes its input twice: first to sample it.
    points, n_points = materialize_measured(as_points(quakes), count("*"))
    # An event can only be covered by one with a lesser number, and the least such number wins.
    number = col("number")
    points = with_ordered_ids(points, desc("mag"), "millis", "id")
    events = points.drop("id", "mag").withColumn("grade", number)
    waiting = points
    settled = []
    cells = EventCells(events, _DECLUSTER_GRID)
    ends = _compute_tier_boundaries(points, n_points, cells)
    for last in ends:
        covers = materialize(
            _find_tier_mainshocks(events, cells, waiting.filter(number <= last))
        )
        settled.append(covers)
        events = events.filter(number > last)
        waiting = points.filter(number > last)
        events = _assign_mainshocks(events, covers).filter(col("grade") > last)
        # The weakest tier reads its events only once, unless they are crowded.
        if last < ends[-1] or cells.is_crowded:
            events = materialize(events)
        cells = EventCells(events, _DECLUSTER_GRID).taken_from(cells)

    # With the filter that one of the joins would add, both share a single scan and shuffle.
    names = points.select("number", "id").filter(number.isNotNull())
    covers = reduce(
        DataFrame.unionByName, settled, _find_tier_mainshocks(events, cells, waiting)
    )
    mainshocks = (
        covers.toDF("covered", "number").join(names, "number").select("covered", "id")
    )
    return names.join(
        mainshocks.toDF("number", "mainshock_id"), "number", "left"
    ).select("id", col("mainshock_id").isNull().alias("is_independent"), "mainshock_id")


def _compute_tier_boundaries(
    points: DataFrame, n_points: int, cells: EventCells
) -> list[int]:
    """The last `number` of each tier but the weakest. The first is too small to crowd a cell."""
    share, shares = _FIRST_TIER / max(n_points, 1), []
    if cells.is_crowded:
        share = min(share, 1 / (_TIER_GROWTH * cells.crowding))
    while share < 0.5:
        shares.append(share)
        share *= _TIER_GROWTH
    return estimate_id_quantiles(points, n_points, shares)


def _gardner_knopoff_window() -> Reach:
    mag = col("mag")
    days = F.pow(
        10.0, when(mag < 6.5, 0.5409 * mag - 0.547).otherwise(0.032 * mag + 2.7389)
    )
    km = F.pow(10.0, 0.1238 * mag + 0.983)
    return Reach(km, 1, floor(days * DAY_MILLIS), col("number") + 1)


def _find_tier_mainshocks(
    events: DataFrame, cells: EventCells, probes: DataFrame
) -> DataFrame:
    """The `_covers` of a tier, where in a swarm the locally strongest `probes` go first.

    They settle nearly every event, and all others then have to look only at the few for which they
    could still do better.
    """
    if cells.crowded_for(probes, _gardner_knopoff_window()) is not None:
        local = Window.partitionBy(_LEADER_GRID.cell())
        rank = col("rank")
        leaders = materialize(
            probes.withColumn("rank", row_number().over(local.orderBy("number")))
            .filter(rank <= _LEADERS_PER_CELL)
            .withColumn("is_swarm", F.max(rank).over(local) == _LEADERS_PER_CELL)
            .filter(col("is_swarm"))
            .select(probes.columns)
        )
        if not leaders.isEmpty():
            led = materialize(_find_mainshocks(cells, leaders))
            cells = EventCells(
                materialize(_assign_mainshocks(events, led)), _DECLUSTER_GRID
            )
            return _find_mainshocks(cells, probes, led)
    return _find_mainshocks(cells, probes)


def _find_mainshocks(
    cells: EventCells, probes: DataFrame, *known: DataFrame
) -> DataFrame:
    """The `number` of each event that `probes` or `known` ones cover, and their least number."""
    found = cells.find(probes, _gardner_knopoff_window())

    least = F.min("probe_number").alias("probe_number")
    covers = found.singles.select("number", "probe_number")
    if cells.is_crowded:
        in_blocks = lookup_join(
            found.members, found.blocks.groupBy("block").agg(least), "block"
        )
        covers = covers.unionByName(in_blocks.select(covers.columns))
    return reduce(DataFrame.unionByName, known, covers).groupBy("number").agg(least)


def _assign_mainshocks(events: DataFrame, covers: DataFrame) -> DataFrame:
    """Lower each event's `grade` to the number of the probe that `covers` names for it."""
    return (
        events.join(covers, "number", "left")
        .withColumn("grade", F.least("grade", "probe_number"))
        .drop("probe_number")
    )


def trace_cascades(quakes: DataFrame) -> DataFrame:
    """Trace each event back to the start of its cascade.

    An event's parent is the latest earlier one within 20 km and a week that is no weaker.
    """
    points = with_ordered_ids(
        as_points(quakes, col("mag").alias("grade")), desc("millis"), "id"
    )
    links = _find_parents(points)
    lineage = links.join(resolve_roots(links), "node").withColumnRenamed("node", "id")
    return points.join(lineage, "id", "left").select(
        "id",
        col("parent").alias("parent_id"),
        coalesce("root", "id").alias("root_id"),
        coalesce("steps", lit(0)).cast("int").alias("generation"),
    )


def _find_parents(points: DataFrame) -> DataFrame:
    """The `parent` of each `node` that has one: its neighbour with the least number.

    In a swarm most parents are moments old. So the search first looks back only briefly, and
    only the events that found nothing look further.
    """
    whole_week = EventCells(points, Reach(PARENT_RADIUS_KM, -WEEK_MILLIS, -1).grid())
    num_shorter = math.ceil(math.log(max(whole_week.crowding, 1), _LOOK_BACK_GROWTH))
    latest = F.min("number")
    seeking, links = points, []
    for shortening in range(min(num_shorter, _MAX_SHORTER_LOOKS), -1, -1):
        look_back = math.ceil(WEEK_MILLIS / _LOOK_BACK_GROWTH**shortening)
        reach = Reach(PARENT_RADIUS_KM, -look_back, -1, min_grade=col("mag"))
        cells = EventCells(points, reach.grid()) if shortening else whole_week
        found = materialize(
            cells.find(seeking, reach, Summary({"number": latest}))
            .matches.groupBy(col("probe_id").alias("node"))
            .agg(latest.alias("number"))
            .join(points, "number")
            .select("node", col("id").alias("parent"))
        )
        links.append(found)
        if shortening:
            seeking = materialize(
                seeking.join(found, col("id") == col("node"), "left_anti")
            )
    return reduce(DataFrame.unionByName, links)
