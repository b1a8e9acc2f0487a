import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from faultledger.session import run_concurrently
from faultledger.sources.datasets import (
    MissingColumnsError,
    read_dataset,
    create_small_dataframe,
)
from faultledger.sources.releases import read_releases
from faultledger.sources.scratch import materialise, new_scratch_folder, scratch_scope
from faultledger.sources.tables import MissingTableError
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.records import record, utc, write_parquet

MONDAY = date(2026, 6, 8)
TUESDAY = date(2026, 6, 9)


def create_failing_df(spark):
    return spark.range(4, numPartitions=2).filter(
        F.assert_true(F.col("id") < 3).isNull()
    )


def test_read_dataset_normalises_nan_and_timestamp_types(spark, tmp_path):
    # This local time does not exist in the session time zone, where daylight saving time starts that night.
    naive_timestamp = datetime(2024, 9, 29, 2, 30, 0, 123456)
    columns = {
        "start_datetime": pa.array([naive_timestamp], pa.timestamp("us")),
        "end_datetime": pa.array([naive_timestamp], pa.timestamp("ns", "UTC")),
        "saidi.value": [math.nan],
    }
    pq.write_table(pa.table(columns), tmp_path / "file.parquet")
    utc_timestamp = utc(naive_timestamp.isoformat())
    assert collect_rows(read_dataset(spark, str(tmp_path / "file.parquet"))) == [
        (utc_timestamp, utc_timestamp, None)
    ]


def test_error_lists_missing_columns(spark, tmp_path):
    path = write_parquet(tmp_path / "file.parquet", [], "edb string")
    with pytest.raises(MissingColumnsError, match="cause, saidi_value"):
        read_dataset(spark, path, ["edb", "cause", "saidi_value"])


def test_releases_are_unioned_by_name_and_rejected_if_missing_required_columns(
    spark, tmp_path
):
    schemas = {
        "old": "end_datetime timestamp, start_datetime timestamp, edb string",
        "new": "edb string, start_datetime timestamp, end_datetime timestamp, feeder_id int, crew string",
        "broken": "edb string, start_datetime timestamp",
    }
    paths = {
        name: write_parquet(tmp_path / name, [record(crew="blue")], schemas[name])
        for name in schemas
    }
    records_df, rejected = read_releases(spark, paths)
    assert rejected == {"broken": "missing required columns: end_datetime"}
    assert_same_rows(
        records_df.select(
            "release_name", "start_datetime", "feeder_id", "crew", "cause"
        ),
        [
            ("old", utc("2024-06-01"), None, None, None),
            ("new", utc("2024-06-01"), 1, "blue", None),
        ],
    )


def test_snapshot_overwrites_only_its_date_partition(spark, lake):
    bronze = lake.bronze()
    for day, num_rows in [(MONDAY, 2), (TUESDAY, 5), (TUESDAY, 3)]:
        bronze.snapshot(day).write(spark.range(num_rows))
    assert [bronze.snapshot(day).read().count() for day in bronze.days()] == [2, 3]
    assert bronze.snapshot().day == TUESDAY
    assert all(
        "snapshot_date=2026-06-08" in uri
        for uri in bronze.snapshot(MONDAY).read().inputFiles()
    )
    assert_same_rows(
        spark.read.parquet(bronze.path).groupBy("snapshot_date").count(),
        [(MONDAY, 2), (TUESDAY, 3)],
    )


def test_empty_snapshot_overwrites_existing_data(spark, lake):
    snapshot = lake.bronze().snapshot(MONDAY)
    snapshot.write(spark.range(3))
    snapshot.write(spark.range(3).filter("id < 0"))
    assert snapshot.read().collect() == []


def test_failed_overwrite_preserves_previous_snapshot(spark, lake):
    snapshot = lake.bronze().snapshot(MONDAY)
    snapshot.write(spark.range(10, 12))
    with pytest.raises(PySparkException):
        snapshot.write(create_failing_df(spark))
    assert_same_rows(snapshot.read(), [(10,), (11,)])


def test_uncommitted_files_are_not_treated_as_snapshot(spark, lake):
    spark.range(3).write.parquet(lake.bronze().snapshot(MONDAY).path)
    assert lake.bronze().days() == []
    with pytest.raises(MissingTableError):
        lake.bronze().snapshot(MONDAY).read()


@pytest.mark.parametrize("name", ["", "..", "a/../..", "_hidden"])
def test_rejects_path_traversal_and_invalid_table_names(lake, name):
    with pytest.raises(ValueError, match="cannot be the name"):
        lake.gold(name)


@pytest.mark.usefixtures("tables_fold_often")
def test_merge_applies_upserts_and_deletes_across_compactions(spark, lake):
    table = lake.maintained("letters", "key")
    expected = {}
    batches = [
        {"a": 1, "b": 1, "z": None},
        {"b": 2, "c": 2},
        {"a": None, "c": 3},
        {"a": 4},
        {"b": None},
        {},
        {"c": 7},
    ]
    for batch in batches:
        changes = [
            {"key": key, "value": value, "_deleted": value is None}
            for key, value in batch.items()
        ]
        table.merge(
            create_small_dataframe(
                spark, changes, "value int, key string, _deleted boolean"
            )
        )
        expected.update(batch)
        assert_same_rows(
            table.read(), [(value, key) for key, value in expected.items() if value]
        )
    assert table.receipt()["parts"] == [3, 5, 6]
    assert not any("version=0" in uri for uri in table.read().inputFiles())


def test_failed_merge_preserves_previous_version(spark, lake):
    table = lake.maintained("numbers", "id")
    table.replace(spark.range(10, 12), step="first")
    with pytest.raises(PySparkException):
        table.merge(create_failing_df(spark), step="second")
    assert table.receipt()["step"] == "first"
    table.merge(spark.range(1))
    assert_same_rows(table.read(), [(0,), (10,), (11,)])


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialised_df = materialise(spark.range(3))
    assert materialised_df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in uri
        for uri in materialised_df.inputFiles()
    )


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        (scoped_uri,) = materialise(spark.range(3, numPartitions=1)).inputFiles()
        assert Path(scoped_uri.removeprefix("file://")).exists()
    assert not Path(scoped_uri.removeprefix("file://")).parent.exists()
    assert unscoped_df.count() == 3


def test_scratch_scope_propagates_to_concurrent_jobs_but_not_unrelated_threads(spark):
    def write_scratch_file(num_rows):
        (uri,) = materialise(spark.range(num_rows, numPartitions=1)).inputFiles()
        return Path(uri.removeprefix("file://"))

    with ThreadPoolExecutor(1) as pool:
        pool.submit(write_scratch_file, 1).result()
        with scratch_scope(spark):
            scoped_paths = run_concurrently(spark, write_scratch_file, [1, 2])
            unscoped_path = pool.submit(write_scratch_file, 3).result()
    assert [path.exists() for path in (*scoped_paths, unscoped_path)] == [
        False,
        False,
        True,
    ]


def create_session_without_shared_storage(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.configure_mock(master=master, applicationId="app")
    return session


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(create_session_without_shared_storage("yarn"), "table")


def test_local_mode_falls_back_to_local_scratch_dir():
    path = new_scratch_folder(
        create_session_without_shared_storage("local[2]"), "table"
    )
    assert Path(path.removeprefix("file://")).parents[1].is_dir()
