"""Test the physical plan properties that determine performance at scale."""

import re
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from faultledger.jobs.silver import write_silver
from faultledger.operators import breakdowns, feeders, gold, sampling
from faultledger.operators.standard_causes import standard_vocabulary
from faultledger.operators.vocabulary import categorise
from faultledger.plans import layers
from faultledger.plans.catalog import get_all_queries
from faultledger.plans.inputs import Inputs
from faultledger.sources.lake import Lake
from faultledger.sources.scratch import materialise
from faultledger.streaming.silver import filter_new_records
from tests.support.records import create_outages_df, publish, record, utc

# These queries use their cleaned input in two branches of one plan, or are at risk of doing so.
SINGLE_PASS_QUERIES = [
    "company_performance",
    "duration_stats",
    "restoration_profile",
    "peak_concurrent_outages",
    "audit_sample",
    "rolling_saidi",
    "saidi_gap_by_cause",
    "cause_adjusted_restoration",
    "saidi_confidence_intervals",
    "unmapped_causes",
    "raw_value_frequencies",
]


@pytest.fixture
def executed_plan(capsys):
    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture(scope="module")
def stored_outages(spark, small_dir, tmp_path_factory):
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    inputs = Inputs(spark, small_dir)
    return write_silver(
        lake, date(2026, 6, 9), inputs.records(), inputs.vocabulary()
    ).read()


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def collect_stage_metrics(spark, action):
    """Run the action and return Spark's metrics for each of its stages."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_query_scans_records_once_without_python_udfs_or_cross_joins(
    spark, small_dir, executed_plan, name
):
    plan = executed_plan(get_all_queries()[name](spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[(?!alias)", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_raw_reports_scan_records_three_times(spark, small_dir, monkeypatch, capsys):
    written_dfs = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or original_write(self, path),
    )
    layers.raw_exploration_job(spark, small_dir)
    for df in written_dfs:
        if any("interruptions.parquet" in name for name in df.inputFiles()):
            df.explain()
    assert capsys.readouterr().out.count("FileScan") == 3


def test_column_profile_scans_each_column_once_in_separate_scans(
    spark, small_dir, executed_plan
):
    inputs = Inputs(spark, small_dir)
    plan = executed_plan(get_all_queries()["raw_column_profile"](spark, small_dir))
    columns_per_scan = [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]
    assert sorted(columns_per_scan) == sorted(
        [name] for name in inputs.records().columns + inputs.disclosures().columns
    )
    assert "Expand" not in plan


def test_mart_scans_outages_five_times_and_disclosures_once(spark, tmp_path):
    records = [record(identifier=str(i), feeder_id=i % 5) for i in range(6000)]
    disclosures = [
        record(submitted_at=utc("2024-02-01"), amount=1.0, measure_name="customers")
    ] * 2000
    input_dir = publish(
        tmp_path, {"interruptions": records, "disclosures": disclosures}
    )
    stages = collect_stage_metrics(
        spark, lambda: layers.outage_mart_job(spark, input_dir).collect()
    )
    assert sum(stage.inputRecords() for stage in stages) == pytest.approx(
        5 * len(records) + len(disclosures), abs=200
    )


def test_silver_micro_batch_deduplicates_before_shuffle_without_python_udfs(
    spark, small_dir, executed_plan
):
    records_df = Inputs(spark, small_dir).records()
    plan = executed_plan(
        filter_new_records(
            records_df, materialise(filter_new_records(records_df.limit(100), None))
        )
    )
    assert re.search(
        r"Exchange hashpartitioning\(.*explanation.*\n.*HashAggregate", plan
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_gold_prunes_unused_columns(stored_outages, executed_plan):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]",
        executed_plan(gold.company_performance(stored_outages)),
    )
    required_columns = {
        "edb",
        "interruption_identifier",
        "saidi_value",
        "saifi_value",
        "duration_minutes",
        "is_unplanned",
    }
    assert set(re.findall(r"(\w+)#", scanned_columns)) == required_columns


def test_scorecard_does_not_shuffle_per_duration_sums(spark):
    def measure_shuffle_bytes(weight):
        records = [record(minutes=i / 100, saidi=weight / i) for i in range(1, 6000)]
        scorecard_df = gold.company_performance(
            materialise(create_outages_df(spark, records))
        )
        return sum(
            stage.shuffleWriteBytes()
            for stage in collect_stage_metrics(spark, scorecard_df.collect)
        )

    assert measure_shuffle_bytes(weight=1) == pytest.approx(
        measure_shuffle_bytes(weight=0), rel=0.05
    )


def test_running_sums_do_not_shuffle_or_sort_by_block_after_join(
    stored_outages, executed_plan
):
    post_join_plan, _ = executed_plan(gold.company_performance(stored_outages)).split(
        "Join"
    )
    assert not re.search("(Exchange|Sort) .*_block", post_join_plan)


def test_reporting_period_filter_is_pushed_down_through_deduplication(
    spark, small_dir, capsys
):
    get_all_queries()["monthly_trend"](spark, small_dir).explain("formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert "GreaterThanOrEqual(start_datetime" in pushed_filters
    assert "LessThan(start_datetime" in pushed_filters


def test_drilldown_pushes_down_company_filter(spark, small_dir, capsys):
    get_all_queries()["company_cause_drilldown"](spark, small_dir, "Alpha").explain(
        "formatted"
    )
    assert "EqualTo(edb,Alpha)" in capsys.readouterr().out


@pytest.mark.parametrize("operator", [feeders.worst_feeders, sampling.audit_sample])
def test_top_n_limit_is_applied_before_shuffle(stored_outages, executed_plan, operator):
    assert re.search(
        "WindowGroupLimit .* Partial", executed_plan(operator(stored_outages))
    )


@pytest.mark.parametrize(
    "operator",
    [
        feeders.feeder_downtime,
        feeders.feeder_repeat_faults,
        feeders.faults_after_planned_work,
    ],
)
def test_feeder_operators_shuffle_once_without_skew(
    stored_outages, executed_plan, operator
):
    assert count_shuffles(executed_plan(operator(stored_outages))) == 1


def test_cube_does_not_shuffle_exploded_rows(stored_outages, executed_plan):
    post_explode_plan = executed_plan(
        breakdowns.reliability_cube(stored_outages)
    ).split("Generate")[0]
    assert not re.search("Exchange .*feeder_id", post_explode_plan)


@pytest.mark.usefixtures("tasks_take_ten_rows")
@pytest.mark.parametrize(("faults", "tasks"), [(15, 12), (30, 24)])
def test_cube_partition_count_scales_with_fault_count(
    spark, executed_plan, faults, tasks
):
    cube_df = breakdowns.reliability_cube(
        create_outages_df(spark, [record(feeder_id=i) for i in range(faults)])
    )
    assert re.search(
        rf"Exchange hashpartitioning\(feeder_id#\w+, {tasks}\)", executed_plan(cube_df)
    )
    assert [(row.faults, row.feeders) for row in cube_df.collect()] == [
        (faults, faults)
    ] * 8


def test_vocabulary_join_handles_skew_when_too_large_to_broadcast(spark, executed_plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    causes_df = session.range(50_000, numPartitions=8).selectExpr(
        "id", "if(id % 50 = 0, string(id), 'Trees') as cause"
    )
    assert "SortMergeJoin(skew=true)" in executed_plan(
        categorise(causes_df, standard_vocabulary(session))
    )
