from datetime import date
from pathlib import Path

import pytest

from faultledger.jobs import incremental
from faultledger.jobs.ingest import get_daily_snapshots, select_load
from faultledger.operators import revisions
from faultledger.plans.inputs import Inputs
from faultledger.sources.schemas import LOADS_SCHEMA
from faultledger.sources.tables import Table
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.records import create_outages_df, record, create_records_df, utc

EARLY, LATE = utc("2026-06-01"), utc("2026-06-02")
MONDAY = date(2026, 6, 8)
TUESDAY = date(2026, 6, 9)

EXPECTED_CURRENT_ROWS = [("corrected", 3.0, LATE), ("withdrawn", 1.0, EARLY)]


@pytest.fixture
def loads(spark):
    rows = [
        record(identifier="corrected", saidi=1.0, ingested_at=EARLY),
        record(identifier="corrected", saidi=2.0, ingested_at=EARLY),
        record(identifier="withdrawn", ingested_at=EARLY),
        record(identifier=None, ingested_at=EARLY),
        record(identifier="corrected", saidi=3.0, ingested_at=LATE),
        record(identifier="corrected", saidi=3.0, ingested_at=LATE),
        record(edb=None, ingested_at=LATE),
    ]
    return create_records_df(spark, rows, LOADS_SCHEMA)


def current(lake):
    return (
        incremental.current_outages_table(lake)
        .read()
        .select("interruption_identifier", "saidi_value", "ingested_at")
    )


def test_merge_load_handles_out_of_order_and_replayed_loads(lake, loads):
    for ingested_at in (LATE, EARLY, LATE):
        incremental.merge_load(lake, select_load(loads, ingested_at), ingested_at)
    assert_same_rows(current(lake), EXPECTED_CURRENT_ROWS)
    assert [
        incremental.rejected_rows_table(lake, ingested_at).read().count()
        for ingested_at in (EARLY, LATE)
    ] == [1, 1]


def test_merge_loads_resumes_after_last_completed_load(lake, loads):
    incremental.merge_loads(lake, select_load(loads, EARLY))
    for _ in range(2):
        incremental.merge_loads(lake, loads)
    assert incremental.current_outages_table(lake).latest_version() == 1
    assert_same_rows(current(lake), EXPECTED_CURRENT_ROWS)


def test_merge_loads_deletes_only_its_own_superseded_versions(spark, lake, loads):
    incremental.merge_load(
        lake, create_records_df(spark, [], LOADS_SCHEMA), utc("2026-05-01")
    )
    incremental.merge_loads(lake, loads)
    version_dirs = Path(incremental.current_outages_table(lake).path).iterdir()
    assert sorted(version_dir.name for version_dir in version_dirs) == [
        "version=0",
        "version=2",
    ]
    assert_same_rows(current(lake), EXPECTED_CURRENT_ROWS)


def test_snapshot_with_new_column_does_not_rewrite_closed_history(spark, lake):
    def get_closed_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(lake.root).glob("**/closed/*/*.parquet")
        }

    for day, identifiers in [(MONDAY, "ab"), (TUESDAY, "b")]:
        incremental.record_snapshot(
            lake,
            create_records_df(spark, [record(identifier=i) for i in identifiers]),
            day,
        )
    mtimes_before = get_closed_file_mtimes()
    wednesday = date(2026, 6, 10)
    incremental.record_snapshot(
        lake,
        create_records_df(spark, [record()]).selectExpr("*", "1 as crew"),
        wednesday,
    )
    assert mtimes_before and mtimes_before.items() < get_closed_file_mtimes().items()
    assert spark.read.parquet(*map(str, get_closed_file_mtimes())).count() == 2
    assert_same_rows(
        incremental.read_outage_history(lake).select(
            "interruption_identifier", "crew", "valid_to"
        ),
        [("a", None, TUESDAY), ("b", None, wednesday), ("a1", 1, None)],
    )


def test_history_reproduces_every_snapshot_and_is_idempotent(spark, lake, messy_dir):
    loads_df = Inputs(spark, messy_dir).loads()
    history_df = incremental.record_snapshots(lake, loads_df)
    for day, snapshot_df in get_daily_snapshots(loads_df).items():
        assert_same_rows(
            revisions.get_snapshot_as_of(history_df, day),
            snapshot_df.drop("ingested_at").distinct(),
        )
    assert_same_rows(incremental.record_snapshots(lake, loads_df), history_df)


def test_record_snapshot_overwrites_latest_day_and_rejects_earlier_days(spark, lake):
    for day, identifiers in [(MONDAY, "ab"), (TUESDAY, "ax"), (TUESDAY, "bc")]:
        incremental.record_snapshot(
            lake,
            create_records_df(spark, [record(identifier=i) for i in identifiers]),
            day,
        )
    assert_same_rows(
        incremental.read_outage_history(lake).select(
            "interruption_identifier", "valid_from", "valid_to"
        ),
        [("a", MONDAY, TUESDAY), ("b", MONDAY, None), ("c", TUESDAY, None)],
    )
    with pytest.raises(ValueError, match="already reaches"):
        incremental.record_snapshot(lake, create_records_df(spark, []), MONDAY)


def test_refresh_writes_only_changed_company_months_and_matches_full_rebuild(
    spark, lake
):
    initial_rows = [
        record(edb="Same"),
        record(edb="Reworded", explanation="limb"),
        record(edb="Gone"),
    ]
    updated_rows = [
        record(edb="Same"),
        record(edb="Reworded", explanation="branch"),
        record(edb="New"),
    ]
    table = incremental.company_months_table(lake)
    latest_df = create_outages_df(spark, updated_rows * 2)
    incremental.refresh_company_months(lake, create_outages_df(spark, initial_rows))

    actions_df = incremental.refresh_company_months(lake, latest_df).select(
        "edb", "action"
    )
    assert dict(actions_df.collect()) == {
        "Same": "keep",
        "Reworded": "update",
        "Gone": "delete",
        "New": "insert",
    }
    assert_same_rows(table.read(), revisions.aggregate_company_months(latest_df))
    assert Table(spark, f"{table.path}/version=1").read().count() == 3

    assert set(
        collect_rows(
            incremental.refresh_company_months(lake, latest_df).select("action")
        )
    ) == {("keep",)}
    assert table.latest_version() == 1
