"""Check that estimates match exact results within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean, pstdev

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, format_string, length

from tests.support import create_df, query_with_common_ctes, collect_sorted_rows
from tremorlake.operators import sketches
from tremorlake.operators.sampling import stratified_sample
from tremorlake.plans import estimates


def test_merged_sketches_count_overlapping_events_once(spark):
    def build_summaries(year: str, ids: range):
        rows = [("Arda", year, f"e{n}") for n in ids] + [
            ("Void", year, ""),
            ("Void", year, None),
        ]
        return sketches.event_summaries(
            create_df(spark, rows, "region string, year string, id string")
        )

    summaries_df = (
        build_summaries("2019", range(30_000))
        .union(build_summaries("2019", range(20_000, 50_000)))
        .union(build_summaries("2020", range(45_000, 60_000)))
    )
    assert summaries_df.agg(F.max(length("ids"))).first()[0] < 4_200
    exact_counts = {
        "2019": (60_000, 50_000),
        "2020": (15_000, 15_000),
        "all": (75_000, 60_000),
    }
    for region, year, num_rows, estimate in collect_sorted_rows(
        sketches.estimate_distinct_events(summaries_df)
    ):
        if region == "Void":
            assert estimate == 0
        else:
            assert num_rows == exact_counts[year][0]
            assert math.isclose(estimate, exact_counts[year][1], rel_tol=0.05)


def test_approx_distinct_events_within_error_bounds(spark, data_dir):
    exact_rows = query_with_common_ctes(
        data_dir,
        "SELECT region, coalesce(year, 'all'), count(*), count(DISTINCT nullif(id, '')) "
        "FROM counted GROUP BY GROUPING SETS ((region, year), (region))",
    )
    estimated_rows = collect_sorted_rows(
        estimates.approx_distinct_events(spark, data_dir)
    )
    assert [row[:3] for row in estimated_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(a[3] - b[3]) <= max(1, 0.05 * b[3])
        for a, b in zip(estimated_rows, exact_rows)
    )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    hot_key_counts = {f"hot{n}": 150 + 25 * n for n in range(40)}
    # Put the frequent keys first, where they are most likely to be evicted from the sketch.
    keys = [*Counter(hot_key_counts).elements(), *[f"k{n}" for n in range(200_000)]]
    keys_df = create_df(spark, [(key,) for key in keys], "key string")
    total = len(keys)
    for partitioned_df in (keys_df.coalesce(1), keys_df.repartition(100)):
        estimated_rows = collect_sorted_rows(
            sketches.frequent_keys(partitioned_df, "key")
        )
        expected_keys = {
            key for key, count in hot_key_counts.items() if count > 0.002 * total
        }
        assert expected_keys <= {row[0] for row in estimated_rows}
        for key, estimate, reported_total in estimated_rows:
            assert hot_key_counts[key] >= 0.001 * total and reported_total == total
            assert abs(estimate - hot_key_counts[key]) <= 0.00025 * total


def test_bloom_filter_is_compact_and_has_no_false_negatives(spark, tmp_path):
    def create_keys_df(start: int, end: int):
        return spark.range(start, end).select(
            format_string("Region %d_2019", "id").alias("key")
        )

    num_keys = 100_000
    stored_keys_df = create_keys_df(0, num_keys).union(create_keys_df(0, 500))
    sketches.build_bloom_filter(stored_keys_df, "key").write.orc(str(tmp_path / "f"))
    assert (
        sum(file.stat().st_size for file in Path(tmp_path / "f").glob("*.orc"))
        < 2.5 * num_keys
    )

    def get_positive_rate(probe_df):
        result_df = sketches.probe_bloom_filter(
            probe_df, "key", spark.read.orc(str(tmp_path / "f"))
        )
        return result_df.agg(avg(col("may_exist").cast("int"))).first()[0]

    assert get_positive_rate(create_keys_df(0, num_keys)) == 1
    assert get_positive_rate(create_keys_df(num_keys, 2 * num_keys)) < 0.01


def test_count_min_sketch_never_undercounts_and_has_bounded_size(spark):
    rng = random.Random(11)
    exact_counts = Counter(f"k{int(rng.paretovariate(0.2))}" for _ in range(400_000))
    events_df = create_df(
        spark, [(key,) for key in exact_counts.elements()], "key string"
    )
    sketch_df = sketches.build_count_min_sketch(events_df, "key")
    assert (
        sketch_df.count()
        <= sketches.COUNTER_ROWS * sketches.COUNTER_COLUMNS
        < 2 * len(exact_counts)
    )
    probe_df = create_df(
        spark, [(key,) for key in [*exact_counts, "never sent"]], "key string"
    )
    estimated_rows = collect_sorted_rows(
        sketches.estimate_counts(probe_df, "key", sketch_df)
    )
    errors = [estimate - exact_counts[key] for key, estimate in estimated_rows]
    assert min(errors) >= 0
    assert fmean(error <= 0.0005 * exact_counts.total() for error in errors) > 0.999


def test_stratified_sample_selects_duplicate_rows_with_equal_probability(spark):
    # Each stratum has 60 identical rows, 30 unique rows and 10 rows with a null value.
    values = [0] * 60 + list(range(1, 31)) + [None] * 10
    df = create_df(
        spark, [(n, v) for n in range(300) for v in values], "stratum int, value int"
    )
    sample = collect_sorted_rows(stratified_sample(df, ["stratum"], 20))
    assert set(Counter(row[0] for row in sample).values()) == {20}
    assert {row[2] for row in sample} == {5.0}
    assert max(count for row, count in Counter(sample).items() if row[1]) == 1
    assert math.isclose(fmean(row[1] == 0 for row in sample), 0.6, abs_tol=0.02)
    assert math.isclose(fmean(row[1] is None for row in sample), 0.1, abs_tol=0.015)
    assert (
        collect_sorted_rows(stratified_sample(df.repartition(7), ["stratum"], 20))
        == sample
    )
    assert collect_sorted_rows(stratified_sample(df, ["stratum"], 20, seed=1)) != sample


def test_stratified_sample_is_representative_of_population(spark, data_dir):
    population = query_with_common_ctes(
        data_dir, "SELECT region, year, id, event_time, mag_number FROM counted"
    )
    sample = collect_sorted_rows(estimates.catalog_stratified_sample(spark, data_dir))
    assert not Counter(row[:5] for row in sample) - Counter(population)

    weights_by_stratum = defaultdict(list)
    for row in sample:
        weights_by_stratum[row[:2]].append(row[5])
    for stratum, size in Counter(row[:2] for row in population).items():
        assert len(weights_by_stratum[stratum]) == min(size, 20) and math.isclose(
            sum(weights_by_stratum[stratum]), size
        )

    magnitudes = [row[4] for row in population]
    all_weights = [row[5] for row in sample]
    error = fmean([row[4] for row in sample], all_weights) - fmean(magnitudes)
    assert abs(error) < 4 * pstdev(magnitudes) * math.hypot(*all_weights) / sum(
        all_weights
    )


def test_approx_magnitude_quantiles_within_error_bounds(spark, data_dir):
    mags_by_region = defaultdict(list)
    for region, mag in query_with_common_ctes(
        data_dir, "SELECT region, mag_number FROM counted"
    ):
        mags_by_region[region].append(mag)
    estimated_rows = collect_sorted_rows(
        estimates.approx_magnitude_quantiles(spark, data_dir)
    )
    assert {row[0]: row[1] for row in estimated_rows} == {
        r: len(m) for r, m in mags_by_region.items()
    }
    for region, n, *quantiles in estimated_rows:
        sorted_mags = sorted(mags_by_region[region])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                value in sorted_mags
                and bisect_left(sorted_mags, value) <= (probability + 0.005) * n + 1
            )
            assert bisect_right(sorted_mags, value) >= (probability - 0.005) * n - 1


def count_by_region_year(data_dir: str, table_name: str) -> dict[str, int]:
    return dict(
        query_with_common_ctes(
            data_dir, f"SELECT region_year, count(*) FROM {table_name} GROUP BY ALL"
        )
    )


def test_approx_hot_lookup_keys_within_error_bounds(spark, data_dir):
    exact_counts = count_by_region_year(data_dir, "requests")
    total = sum(exact_counts.values())
    hot_key_rows = collect_sorted_rows(
        estimates.approx_hot_lookup_keys(spark, data_dir)
    )
    assert {key for key, n in exact_counts.items() if n > 0.002 * total} <= {
        row[0] for row in hot_key_rows
    }
    for key, estimate, reported_total in hot_key_rows:
        assert (
            reported_total == total
            and abs(estimate - exact_counts[key]) <= 0.001 * total <= exact_counts[key]
        )


def test_approx_stored_key_filter_within_error_bounds(spark, data_dir):
    keys_query = "SELECT row_key FROM stats_cells UNION SELECT row_key FROM speed_cells"
    stored_keys = {key for (key,) in query_with_common_ctes(data_dir, keys_query)}
    probe_results = collect_sorted_rows(
        estimates.approx_stored_key_filter(spark, data_dir)
    )
    assert {row[0]: row[1] for row in probe_results} == count_by_region_year(
        data_dir, "requests"
    )
    assert all(may_exist for key, _, may_exist in probe_results if key in stored_keys)
    false_positive_flags = [
        may_exist for key, _, may_exist in probe_results if key not in stored_keys
    ]
    assert (
        false_positive_flags
        and sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5
    )


def test_approx_stream_counters_within_error_bounds(spark, data_dir):
    exact_counts = dict(
        query_with_common_ctes(
            data_dir, "SELECT region_year, num_quakes FROM speed_view"
        )
    )
    estimated_counts = dict(
        collect_sorted_rows(estimates.approx_stream_counters(spark, data_dir))
    )
    assert estimated_counts.keys() == count_by_region_year(data_dir, "requests").keys()
    errors = [
        estimate - exact_counts.get(key, 0)
        for key, estimate in estimated_counts.items()
    ]
    assert min(errors) >= 0
    assert (
        fmean(error <= 0.0005 * sum(exact_counts.values()) + 1 for error in errors)
        >= 0.99
    )
