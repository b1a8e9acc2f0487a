from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from faultledger.functions.periods import Period
from faultledger.jobs import gold, ingest, refresh, reports, silver
from faultledger.plans import layers, profiles, quality, revisions, scorecards
from faultledger.plans.inputs import Inputs, lake_as_of
from faultledger.sources.datasets import MissingColumnsError, create_small_dataframe
from faultledger.sources.schemas import LOADS_SCHEMA, VOCABULARY_SCHEMA
from faultledger.sources.tables import MANIFEST_FILE
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.records import record, create_records_df, utc, write_parquet
from tests.support.worked_example import EXAMPLE_RECORDS

MONDAY = date(2026, 6, 8)
TUESDAY = date(2026, 6, 9)
WEDNESDAY = date(2026, 6, 10)


@pytest.fixture
def sources(tmp_path):
    return {
        "interruptions": write_parquet(tmp_path / "outages.parquet", EXAMPLE_RECORDS)
    }


def get_write_id(table):
    return table.receipt()["id"]


def simulate_incomplete_write(table):
    """Delete the manifest to simulate a job that stopped after writing the data files."""
    Path(table.path, MANIFEST_FILE).unlink()


def test_ingest_continues_after_dataset_failure(lake, sources, tmp_path):
    # Synthetic test data: a download that is not valid Parquet.
    (tmp_path / "garbled.parquet").write_text("<html>try again later</html>")
    registry = {
        "garbled": str(tmp_path / "garbled.parquet"),
        "nameless": write_parquet(
            tmp_path / "nameless.parquet", [{"cause": "Trees"}], "cause string"
        ),
        "absent": str(tmp_path / "absent.parquet"),
        **sources,
    }
    outcomes = ingest.ingest(lake, registry, MONDAY)
    assert [(outcome.status, bool(outcome.error)) for outcome in outcomes[:3]] == [
        ("failed", True)
    ] * 3
    assert outcomes[3] == ingest.Outcome("interruptions", "ok", 16, 5, 13)
    assert [path.name for path in Path(lake.root, "bronze").iterdir()] == [
        "interruptions"
    ]
    lineage = (
        lake.bronze()
        .snapshot()
        .read()
        .select("source", "ingested_at")
        .distinct()
        .collect()
    )
    assert [row.source for row in lineage] == ["COMCOM"]


def test_ingest_job_reports_every_dataset_and_is_idempotent(spark, lake, small_dir):
    datasets = ("interruptions", "cause_aliases", "absent", "disclosures")
    first_df, second_df = (
        layers.bronze_ingest_job(spark, small_dir, lake.root, MONDAY, datasets)
        for _ in range(2)
    )
    assert_same_rows(first_df.drop("error"), second_df.drop("error"))
    assert [row.status for row in first_df.collect()] == [
        "ok",
        "failed",
        "failed",
        "ok",
    ]
    assert (
        first_df.first().row_count
        == spark.read.parquet(f"{small_dir}/interruptions.parquet").count()
    )


def test_silver_reads_single_snapshot_and_stores_audit(spark, lake, sources):
    ingest.ingest(lake, sources, MONDAY)
    ingest.ingest(lake, sources, TUESDAY)
    snapshot = silver.build_silver(lake, MONDAY, processed_at=utc("2026-06-08 12:00"))
    assert lake.silver().days() == [MONDAY]
    assert collect_rows(silver.build_cleaning_reports(snapshot)["cleaning_audit"]) == [
        (16, 1, 4, 11)
    ]
    assert (
        collect_rows(snapshot.read().select("silver_processed_at"))
        == [(utc("2026-06-08 12:00"),)] * 11
    )


def test_silver_raises_on_missing_required_column(spark, lake):
    with pytest.raises(MissingColumnsError, match="end_datetime"):
        silver.write_silver(
            lake, MONDAY, create_records_df(spark, EXAMPLE_RECORDS).drop("end_datetime")
        )


def test_every_distinct_record_is_accepted_or_quarantined(spark, lake, messy_dir):
    rejected_df = layers.silver_quarantine(spark, messy_dir, lake.root)
    audit = profiles.cleaning_audit(spark, messy_dir).first()
    assert (rejected_df.count(), lake.silver().snapshot().read().count()) == (
        audit.invalid_removed,
        audit.silver_rows,
    )


def test_restarted_refresh_skips_complete_layers_and_rebuilds_incomplete_ones(
    lake, sources
):
    bronze_snapshot = lake.bronze().snapshot(MONDAY)
    silver_snapshot = lake.silver().snapshot(MONDAY)

    def get_layer_versions():
        return [
            get_write_id(bronze_snapshot),
            get_write_id(silver_snapshot),
            lake.gold().current().path,
        ]

    refresh.refresh_lake(lake, sources, MONDAY, through="silver")
    assert not lake.gold().current().is_finished()
    initial_versions = [get_write_id(bronze_snapshot), get_write_id(silver_snapshot)]

    refresh.refresh_lake(lake, sources, MONDAY)
    complete_versions = get_layer_versions()
    refresh.refresh_lake(lake, sources, MONDAY)
    assert get_layer_versions() == complete_versions
    assert complete_versions[:2] == initial_versions

    simulate_incomplete_write(silver_snapshot)
    refresh.refresh_lake(lake, sources, MONDAY)
    assert [version in complete_versions for version in get_layer_versions()] == [
        True,
        False,
        False,
    ]
    assert [
        row.row_count
        for row in refresh.count_stored_rows(lake, sources, MONDAY).collect()
    ] == [16, 11, 5, 6, 3]
    assert not gold.is_gold_current(lake, MONDAY, Period.reporting_year(2024))


def test_refresh_builds_gold_before_raising_for_failed_dataset(lake, sources, tmp_path):
    with pytest.raises(ingest.IngestError, match="disclosures"):
        refresh.refresh_lake(
            lake, {**sources, "disclosures": str(tmp_path / "absent")}, MONDAY
        )
    assert gold.is_gold_current(lake, MONDAY)


def test_same_day_refresh_applies_corrections_and_retains_data_from_deleted_source(
    lake, sources, tmp_path
):
    def refresh_and_get_companies(path):
        refresh.refresh_lake(lake, {"interruptions": path}, MONDAY)
        return [row.edb for row in lake.gold().read()["company_performance"].collect()]

    assert len(refresh_and_get_companies(sources["interruptions"])) == 5
    corrected_path = tmp_path / "corrected.parquet"
    assert refresh_and_get_companies(
        write_parquet(corrected_path, [record(edb="Elsewhere")])
    ) == ["Elsewhere"]
    assert refresh_and_get_companies(
        write_parquet(corrected_path, [record(edb="In place")])
    ) == ["In place"]
    corrected_path.unlink()
    assert refresh_and_get_companies(str(corrected_path)) == ["In place"]


def test_failed_rebuild_preserves_previous_gold_tables_and_reports(
    spark, lake, monkeypatch
):
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('storage went away')) as edb"
    )
    silver.write_silver(lake, MONDAY, create_records_df(spark, [record(edb="Old")]))
    silver.write_silver(lake, TUESDAY, create_records_df(spark, [record(edb="New")]))
    gold.build_gold(lake, MONDAY)
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            "faultledger.operators.gold.cause_breakdown", lambda _: failing_df
        )
        gold.build_gold(lake, TUESDAY)
    assert (
        reports.write_reports(lake, reports.build_dashboard_reports(lake))["headline"]
        .first()
        .worst_edb
        == "Old"
    )
    with pytest.raises(PySparkException):
        reports.write_reports(lake, {"headline": failing_df})
    assert lake.report("headline").read().first().worst_edb == "Old"
    gold.build_gold(lake, TUESDAY)
    assert reports.build_dashboard_reports(lake)["headline"].first().worst_edb == "New"


def test_source_columns_colliding_with_internal_names_are_preserved(spark, lake):
    records_df = create_records_df(
        spark, [record(), record(), record(minutes=0)]
    ).selectExpr("*", "7 as copies", "'x' as reason")
    snapshot = silver.write_silver(lake, MONDAY, records_df)
    assert collect_rows(snapshot.read().select("copies", "reason")) == [(7, "x")]
    assert collect_rows(silver.build_cleaning_reports(snapshot)["cleaning_audit"]) == [
        (3, 1, 1, 1)
    ]
    rejected_df = silver.write_quarantine(lake, MONDAY, records_df).read()
    assert collect_rows(
        rejected_df["source_copies", "source_reason", "copies", "reason"]
    ) == [(7, "x", 1, "zero_duration")]


def test_lake_query_reads_same_snapshot_date_in_every_layer(spark, lake):
    def read_edb_per_layer(input_dir):
        inputs = Inputs(spark, input_dir)
        return inputs.records().first().edb, inputs.outages().first().edb

    for day in (MONDAY, TUESDAY, WEDNESDAY):
        ingest.write_bronze_snapshot(
            lake.bronze().snapshot(day),
            create_records_df(spark, [record(edb=f"{day:%d}")]),
        )
    silver.backfill(lake, max_days=2)
    assert read_edb_per_layer(lake.root) == ("09", "09")
    assert [
        read_edb_per_layer(lake_as_of(lake.root, day)) for day in (MONDAY, WEDNESDAY)
    ] == [("08", "08"), ("10", "10")]
    assert Inputs(spark, lake_as_of(lake.root, TUESDAY)).loads().count() == 2
    ingest.write_bronze_snapshot(
        lake.bronze().snapshot(TUESDAY),
        create_records_df(spark, [record(edb="corrected")]),
    )
    assert read_edb_per_layer(lake.root) == ("corrected", "corrected")


def test_gold_rebuild_overwrites_all_tables(spark, lake):
    silver.write_silver(lake, MONDAY, create_records_df(spark, EXAMPLE_RECORDS))
    silver.write_silver(lake, TUESDAY, create_records_df(spark, [record(edb="Omega")]))
    gold.build_gold(lake, MONDAY)
    gold.build_gold(lake)
    assert_same_rows(
        gold.list_gold_rows(lake).select("row_key"),
        [("Omega",), ("Omega|Vegetation",), ("2024-06",)],
    )
    assert (
        len({table.first().gold_processed_at for table in lake.gold().read().values()})
        == 1
    )


def test_backfill_processes_missing_incomplete_and_stale_days(spark, lake):
    def ingest_loads_at(*timestamps):
        rows = [record(ingested_at=utc(timestamp)) for timestamp in timestamps]
        ingest.ingest_loads(lake, create_records_df(spark, rows, LOADS_SCHEMA))

    ingest_loads_at("2026-06-08", "2026-06-09", "2026-06-10")
    assert silver.backfill(lake, max_days=1) == [MONDAY]
    monday_write_id = get_write_id(lake.silver().snapshot(MONDAY))
    assert silver.backfill(lake) == [TUESDAY, WEDNESDAY]
    assert silver.find_pending_days(lake) == []

    simulate_incomplete_write(lake.silver().snapshot(TUESDAY))
    ingest_loads_at("2026-06-10 18:00", "2026-06-10 18:00")
    assert silver.backfill(lake) == [TUESDAY, WEDNESDAY]
    assert get_write_id(lake.silver().snapshot(MONDAY)) == monday_write_id
    assert collect_rows(silver.daily_audit(lake))[1:] == [
        (TUESDAY, 1, 0, 0, 1),
        (WEDNESDAY, 2, 1, 0, 1),
    ]


def test_replaying_same_or_older_loads_leaves_bronze_unchanged(spark, lake):
    morning = record(ingested_at=utc("2026-06-08 06:00"))
    evening = record(ingested_at=utc("2026-06-08 18:00"))
    ingest.ingest_loads(
        lake, create_records_df(spark, [morning, evening], LOADS_SCHEMA)
    )
    original_write_id = get_write_id(lake.bronze().snapshot())
    for replayed_rows in ([morning, evening], [morning]):
        ingest.ingest_loads(lake, create_records_df(spark, replayed_rows, LOADS_SCHEMA))
    assert get_write_id(lake.bronze().snapshot()) == original_write_id
    assert ingest.get_ingested_at(lake.bronze().snapshot()) == evening["ingested_at"]


def test_silver_is_rebuilt_only_when_vocabulary_changes(spark, lake, sources):
    def create_vocabulary(*entries):
        return create_small_dataframe(
            spark,
            [{"alias": alias, "category": name} for alias, name in entries],
            VOCABULARY_SCHEMA,
        )

    def get_gold_categories():
        return {
            row.cause_normalised
            for row in lake.gold().read()["cause_breakdown"].collect()
        }

    trees = ("trees", "Vegetation")
    meteor = ("meteor", "Space")
    refresh.refresh_lake(lake, sources, MONDAY, create_vocabulary())
    assert get_gold_categories() == {"Unknown"}
    refresh.refresh_lake(lake, sources, MONDAY, create_vocabulary(trees, meteor))
    assert get_gold_categories() == {"Space", "Unknown", "Vegetation"}
    assert (
        silver.find_pending_days(lake)
        == silver.find_pending_days(lake, create_vocabulary(meteor, trees))
        == []
    )
    assert silver.backfill(lake, create_vocabulary(trees)) == [MONDAY]


def test_raw_exploration_job_writes_reports(spark, lake, messy_dir):
    layers.raw_exploration_job(spark, messy_dir, lake.root)
    for query in (
        profiles.top_raw_causes,
        profiles.raw_industry_summary,
        profiles.missing_values,
    ):
        assert_same_rows(lake.report(query.__name__).read(), query(spark, messy_dir))
    frequencies_df = profiles.raw_value_frequencies(spark, messy_dir)
    assert_same_rows(
        lake.report("planning_labels").read(),
        frequencies_df.filter("column_name like 'planned%'"),
    )
    causes_df = frequencies_df.filter("column_name = 'cause'").select("raw_value")
    assert_same_rows(lake.report("distinct_causes").read(), causes_df)
    assert ("end_datetime", 5, "timestamp") in collect_rows(
        lake.report("raw_column_types").read()
    )


def test_silver_exploration_job_writes_reports(spark, lake, messy_dir):
    layers.silver_exploration_job(spark, messy_dir, lake.root)
    queries_by_report = {
        "duration_stats": profiles.duration_stats,
        "top_causes_per_company": profiles.top_causes_per_company,
        "trend_over_all_months": profiles.monthly_trend_all_months,
        "long_outages": profiles.duration_outliers,
    }
    for name, query in queries_by_report.items():
        assert_same_rows(lake.report(name).read(), query(spark, messy_dir))
    assert collect_rows(lake.report("silver_size").read()) == [
        (lake.silver().snapshot().receipt()["silver_rows"], 19)
    ]


def test_dashboard_job_writes_reports_and_reuses_current_layers(spark, lake, messy_dir):
    layers.dashboard_job(spark, messy_dir, lake.root)
    for name in (
        "league_table",
        "worst_company_causes",
        "dominant_cause",
        "unknown_cause_alert",
    ):
        assert_same_rows(
            lake.report(name).read(), getattr(scorecards, name)(spark, messy_dir)
        )
    layer_versions = get_write_id(lake.silver().snapshot()), lake.gold().current()
    layers.dashboard_job(spark, messy_dir, lake.root)
    assert (
        get_write_id(lake.silver().snapshot()),
        lake.gold().current(),
    ) == layer_versions


def test_query_results_match_between_lake_and_source_files(spark, lake, messy_dir):
    layers.lake_refresh_job(spark, messy_dir, lake.root)
    for query in (
        scorecards.league_table,
        profiles.raw_column_profile,
        quality.unknown_cause_audit,
    ):
        assert_same_rows(query(spark, lake.root), query(spark, messy_dir))
    assert all(
        "/silver/" in name
        for name in scorecards.league_table(spark, lake.root).inputFiles()
    )


def test_revision_queries_read_lake_snapshots(spark, lake, messy_dir):
    layers.bronze_daily_snapshots(spark, messy_dir, lake.root)
    for query in (revisions.snapshot_diff, revisions.interruption_history):
        assert_same_rows(query(spark, lake.root), query(spark, messy_dir))
    tuesday_df = ingest.get_daily_snapshots(ingest.read_stored_loads(lake))[TUESDAY]
    assert {Path(name).parent.name for name in tuesday_df.inputFiles()} == {
        "snapshot_date=2026-06-09"
    }


def test_snapshot_diff_distinguishes_late_arriving_snapshots(spark, lake):
    for day, identifier in [(MONDAY, "old"), (TUESDAY, "new")]:
        ingest.write_bronze_snapshot(
            lake.bronze().snapshot(day),
            create_records_df(spark, [record(identifier=identifier)]),
            utc("2026-07-01"),
        )
    changes_df = revisions.snapshot_diff(spark, lake.root)
    assert_same_rows(
        changes_df.select("snapshot_date", "interruption_identifier", "change_type"),
        [(TUESDAY, "old", "removed"), (TUESDAY, "new", "added")],
    )
