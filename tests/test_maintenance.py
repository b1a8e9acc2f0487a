from datetime import date
from pathlib import Path

import pytest

from faultledger.cli import main
from faultledger.jobs import ingest
from faultledger.jobs.maintenance import (
    OBSOLETE_FILES,
    MergeError,
    maintain_lake,
    compact_small_files,
)
from faultledger.sources.schemas import LOADS_SCHEMA
from faultledger.sources.tables import MissingTableError
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.records import record, create_records_df, utc

# TOO_OLD and JUST_KEPT are 91 and 90 days before LATEST, either side of the retention cutoff.
TOO_OLD = date(2026, 4, 1)
JUST_KEPT = date(2026, 4, 2)
LATEST = date(2026, 7, 1)
ROWS = [
    record(),
    record(),
    record(None, edb=None, saidi=None),
    record(edb="", saidi=0.5),
]


def write_fragmented_snapshot(lake, day):
    snapshot = lake.bronze().snapshot(day)
    ingest.write_bronze_snapshot(snapshot, create_records_df(lake.spark, ROWS))
    return snapshot


def data_files(lake):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(lake.bronze().path).rglob("*.parquet")
    }


def get_obsolete_paths(lake):
    return {
        Path(row.path.removeprefix("file:"))
        for row in lake.report(OBSOLETE_FILES).read().collect()
    }


def test_maintenance_expires_snapshots_compacts_files_and_lists_deletable_files(lake):
    expired, _, latest = (
        write_fragmented_snapshot(lake, day) for day in (TOO_OLD, JUST_KEPT, LATEST)
    )
    rows = collect_rows(latest.read())
    commit_metadata = latest.receipt()
    files_before = data_files(lake)
    expected_retained = [(day, "kept", 4, 4, 4, 1, 2.5) for day in (JUST_KEPT, LATEST)]
    assert collect_rows(maintain_lake(lake)) == [
        (TOO_OLD, "expired", 4, 0, 4, 0, 0.0),
        *expected_retained,
    ]
    assert latest.receipt() == commit_metadata
    with pytest.raises(MissingTableError):
        expired.read()

    files_after = data_files(lake)
    assert files_before.items() < files_after.items() and get_obsolete_paths(
        lake
    ) == set(files_before)
    assert main(["maintain", "--lake", lake.root]) == 0
    assert data_files(lake) == files_after and get_obsolete_paths(lake) == set(
        files_before
    )

    for path in files_before:
        path.unlink()
    assert_same_rows(latest.read(), rows)
    inventory_df = ingest.bronze_inventory(lake).select("snapshot_date", "row_count")
    assert_same_rows(inventory_df, [(JUST_KEPT, 4), (LATEST, 4)])


def test_compaction_that_drops_duplicate_row_is_not_committed(lake, monkeypatch):
    snapshot = write_fragmented_snapshot(lake, LATEST)
    rows = collect_rows(snapshot.read())
    with monkeypatch.context() as patch, pytest.raises(MergeError):
        patch.setattr(
            type(snapshot.read()), "coalesce", lambda self, _: self.distinct()
        )
        maintain_lake(lake)
    assert_same_rows(snapshot.read(), rows)
    files_after_failure = set(data_files(lake))
    assert collect_rows(maintain_lake(lake)) == [(LATEST, "kept", 4, 4, 4, 1, 2.5)]
    assert get_obsolete_paths(lake) == files_after_failure


def test_compaction_skips_large_file_until_target_size_grows_and_resets_on_overwrite(
    spark, lake
):
    snapshot = lake.bronze().snapshot(LATEST)
    df = (
        spark.range(0, 5000, 1, 1)
        .union(spark.range(0, 3, 1, 3))
        .selectExpr("id", "md5(string(id)) as note")
    )
    snapshot.write(df)
    largest_file = snapshot.data_files().listing.orderBy("length").collect()[-1]
    assert compact_small_files(snapshot, 100_000) and not compact_small_files(
        snapshot, 100_000
    )
    assert snapshot.data_files().listing.orderBy("length").collect()[1:] == [
        largest_file
    ]
    assert_same_rows(snapshot.read(), df)
    assert compact_small_files(snapshot) and snapshot.data_files().listing.count() == 1
    assert_same_rows(snapshot.read(), df)
    snapshot.write(df.filter("id = 1"))
    assert snapshot.read().count() == 2


def test_reingesting_same_loads_does_not_restore_expired_snapshot(spark, lake):
    loads_df = create_records_df(
        spark,
        [record(ingested_at=utc(str(day))) for day in (TOO_OLD, LATEST)],
        LOADS_SCHEMA,
    )
    ingest.ingest_loads(lake, loads_df)
    maintain_lake(lake)
    ingest.ingest_loads(lake, loads_df)
    assert lake.bronze().days() == [LATEST]


def test_negative_retention_raises(lake):
    with pytest.raises(ValueError, match="retention"):
        maintain_lake(lake, retention_days=-1)
