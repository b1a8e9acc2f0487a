"""Tests that the skew-handling code paths for hot keys return the same results as the default paths."""

from datetime import timedelta
from itertools import accumulate, combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from faultledger.operators import double_entries, feeders, incidents
from faultledger.operators.components import connected_components
from faultledger.operators.running import with_running_sums
from faultledger.operators.skew import find_hot_key_hashes, route_by_key_size
from faultledger.operators.timelines import (
    BLOCK_COLUMN,
    BlockedTimeline,
    Timeline,
    preceding_max,
    preceding_sum,
)
from faultledger.plans.catalog import get_all_queries, get_reference_sql
from faultledger.sources.datasets import create_small_dataframe
from tests.support.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.records import create_outages_df, record, utc

SKEW_AWARE_QUERIES = [
    "identifier_conflicts",
    "near_duplicate_outages",
    "interruption_upsert",
    "feeder_repeat_faults",
    "feeder_downtime",
    "faults_after_planned_work",
    "incident_linking",
    "peak_concurrent_outages",
    "filing_delay",
    "outage_mart_job",
]


def test_routes_only_skewed_key_to_hot_path_without_dropping_rows(spark):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") >= 10_000, F.col("id"))
    )
    routed_df = route_by_key_size(
        df,
        ["key"],
        ordinary=lambda subset_df: subset_df.withColumn("method", F.lit("ordinary")),
        hot=lambda subset_df: subset_df.withColumn("method", F.lit("hot")),
    )
    assert dict(routed_df.groupBy("method").count().collect()) == {
        "hot": 10_000,
        "ordinary": 20_000,
    }


def test_preaggregated_counts_yield_same_hot_key_as_raw_rows(spark):
    df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") >= 10_000, F.col("id") % 50)
    )
    (hot_key_hash,) = find_hot_key_hashes(df, ["key"])
    assert find_hot_key_hashes(df.groupBy("key").count(), ["key"], counted="count") == [
        hot_key_hash
    ]


@pytest.mark.usefixtures("small_keys_can_be_hot")
@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_hot_key_path_matches_reference_sql(spark, messy_dir, name):
    query = get_all_queries()[name]
    assert_matches_sql(query(spark, messy_dir), get_reference_sql(query), messy_dir)


@pytest.mark.usefixtures("small_keys_can_be_hot")
def test_downtime_intervals_merge_across_days_with_and_without_new_outages(spark):
    rows = [
        record("2024-06-01 08:00", 60),
        record("2024-06-01 23:00", 3 * 1440),
        record("2024-06-02 12:00", 10),
        record("2024-06-04 23:00", 90),
        record("2024-06-05 00:10", 30),
        record("2024-06-05 00:40:00.000001", 30),
    ]
    assert_same_rows(
        feeders.feeder_downtime(create_outages_df(spark, rows)).select(
            "spell_start", "outages"
        ),
        [
            (utc("2024-06-01 08:00"), 1),
            (utc("2024-06-01 23:00"), 4),
            (utc("2024-06-05 00:40:00.000001"), 1),
        ],
    )


def test_blocks_are_balanced_when_half_of_rows_share_a_timestamp(spark):
    event_time = F.when(F.col("id") % 2 == 0, 500).otherwise(F.col("id"))
    df = spark.range(16_000, numPartitions=32).select(
        F.lit("only").alias("key"), event_time.alias("at")
    )
    block_sizes = (
        BlockedTimeline(["key"], ["at"]).cut(df).groupBy(BLOCK_COLUMN).count().collect()
    )
    assert [size for _, size in block_sizes] == pytest.approx([2000] * 8, rel=0.5)


def test_skewed_day_is_split_evenly_and_peaks_match_sweep_line(spark, monkeypatch):
    rng = Random(0)
    storm_start = utc("2024-06-15")
    blocked_dfs = []
    original_cut = BlockedTimeline.cut
    monkeypatch.setattr(
        BlockedTimeline,
        "cut",
        lambda self, df: blocked_dfs.append(original_cut(self, df)) or blocked_dfs[-1],
    )
    start_times = [
        storm_start + timedelta(microseconds=offset)
        for offset in rng.sample(range(80_000_000_000), 4000)
    ]
    storm_rows = [
        record(start, rng.randint(1, 90), customers=rng.randint(0, 50))
        for start in start_times
    ]
    baseline_rows = [
        record(storm_start + timedelta(minutes=i), edb=str(i % 20)) for i in range(8000)
    ]
    peaks_df = feeders.peak_concurrent_outages(
        create_outages_df(spark, storm_rows + baseline_rows)
    ).filter("edb = 'Alpha'")

    signs = {"start_datetime": 1, "end_datetime": -1}
    events = sorted(
        (row[column], sign, sign * row["customers_interrupted"])
        for row in storm_rows
        for column, sign in signs.items()
    )
    fault_counts, customer_counts = (
        list(accumulate(event[index] for event in events)) for index in (1, 2)
    )
    assert collect_rows(peaks_df) == [
        (
            "Alpha",
            "2024-06",
            max(fault_counts),
            events[fault_counts.index(max(fault_counts))][0],
            max(customer_counts),
        )
    ]
    assert [
        size for _, size in blocked_dfs[0].groupBy(BLOCK_COLUMN).count().collect()
    ] == pytest.approx([1000] * 8, rel=0.5)


@pytest.mark.usefixtures("small_keys_can_be_hot")
@pytest.mark.parametrize(
    ("few_points", "reach"), [(0, 120_000_000), (2, 7), (0, 8), (0, 0)]
)
def test_near_duplicates_in_dense_data_match_brute_force(
    spark, monkeypatch, few_points, reach
):
    monkeypatch.setattr(double_entries, "FEW_POINTS", few_points)
    rng = Random(reach)
    base_start = utc("1969-12-31 23:59:59")
    microsecond = timedelta(microseconds=1)
    identifiers = ["TBA"] * 60 + ["big"] * 40 + [f"id{i % 25}" for i in range(70)]
    points = sorted(
        (identifier, rng.randint(0, 3 * reach + 3), rng.randint(0, 3 * reach + 3))
        for identifier in identifiers
    )
    min_gaps = {}
    for (a, start_a, end_a), (b, start_b, end_b) in combinations(points, 2):
        if a != b and abs(start_a - start_b) <= reach and abs(end_a - end_b) <= reach:
            min_gaps[a, b] = min(abs(start_a - start_b), min_gaps.get((a, b), reach))
    base_end = base_start + timedelta(hours=1)
    rows = [
        record(
            base_start + start * microsecond,
            identifier=identifier,
            end_datetime=base_end + end * microsecond,
        )
        for identifier, start, end in points
    ]
    duplicates_df = double_entries.near_duplicate_outages(
        create_outages_df(spark, rows), reach * microsecond
    )
    assert_same_rows(
        duplicates_df,
        [("Alpha", 1, *pair, gap / 1e6) for pair, gap in min_gaps.items()],
    )


def test_blocked_timeline_matches_unblocked_timeline(spark):
    sparse_value = F.when(F.col("id") % 97 == 50, F.hash("id") % 100)
    df = spark.range(400).select(
        (F.col("id") % 7 == 0).alias("key"), "id", sparse_value.alias("value")
    )
    aggregations = {
        "greatest": preceding_max(F.col("value")),
        "sum": preceding_sum(F.col("value")),
    }
    expected_df = Timeline(["key"], ["id"]).with_earlier(df, **aggregations)
    blocked_timeline = BlockedTimeline(["key"], ["id"])
    assert_same_rows(
        blocked_timeline.with_earlier(blocked_timeline.cut(df), **aggregations).select(
            expected_df.columns
        ),
        expected_df,
    )


def test_running_sums_accumulate_across_blocks(spark):
    df = spark.range(20).withColumn("key", F.col("id") % 2)
    sums_df = with_running_sums(
        df, ["key"], F.col("id"), F.floor(F.col("id") / 7), ["id"]
    )
    assert_same_rows(
        sums_df.select("id", "running_id", "overall_id"),
        [(n, sum(range(n % 2, n + 1, 2)), sum(range(n % 2, 20, 2))) for n in range(20)],
    )


def test_running_sums_drop_null_keys_and_sort_nulls_first(spark):
    df = spark.sql(
        "VALUES ('a', NULL, 1), ('a', 1, 2), ('a', 9, 4), (NULL, 1, 8) AS t(key, place, size)"
    )
    sums_df = with_running_sums(
        df, ["key"], F.col("place"), F.floor(F.col("place") / 7), ["size"]
    )
    assert sums_df.columns == ["key", "place", "size", "running_size", "overall_size"]
    assert_same_rows(
        sums_df, [("a", None, 1, 1, 7), ("a", 1, 2, 3, 7), ("a", 9, 4, 7, 7)]
    )


@pytest.mark.usefixtures("small_keys_can_be_hot")
def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain_edges = [(node, node + 1) for node in range(400)]
    star_edges = [(1500, leaf) for leaf in range(1000, 1300)]
    random_edges = [rng.sample(range(2000, 2300), 2) for _ in range(160)]
    edges = chain_edges + star_edges + random_edges

    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = create_small_dataframe(
        spark,
        [{"a": a, "b": b} for a, b in [*edges, (9, 9), (-1, -1)]],
        "a bigint, b bigint",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
    )
    assert sorted(nodes for _, nodes in components_df.collect()) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def test_incident_linking_is_transitive_and_ignores_placeholder_ids_and_adjacent_intervals(
    spark,
):
    chained_rows = [
        record(identifier=f"link{(step + 1) // 2}", feeder_id=step // 2)
        for step in range(12)
    ]
    unlinked_rows = [
        record(start, identifier="TBA", feeder_id=0)
        for start in ("2024-06-01 01:00", "2024-07-01")
    ]
    incidents_df = incidents.link_incidents(
        create_outages_df(spark, chained_rows + unlinked_rows)
    ).orderBy("first_start")
    assert collect_rows(incidents_df.select("outages", "feeders")) == [
        (12, 6),
        (1, 1),
        (1, 1),
    ]
