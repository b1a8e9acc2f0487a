"""Tests that streams converge to the batch result regardless of record order, batching, restarts and replays."""

import os
import re
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from faultledger.operators.standard_causes import standard_vocabulary
from faultledger.plans import streams
from faultledger.plans.catalog import get_all_queries
from faultledger.sources import files
from faultledger.sources.schemas import LOADS_SCHEMA
from faultledger.sources.versioned import VersionedTable
from faultledger.streaming import bursts, episodes, scorecards, silver
from faultledger.streaming.arrivals import read_file_stream
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.records import TABLE_SCHEMAS, record, utc, write_parquet

STREAMING_QUERIES = [
    query
    for query in get_all_queries().values()
    if query.__module__ == streams.__name__
]


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that adds a Parquet file to the input directory and returns that directory as a stream."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_input_file(
        *rows, schema=TABLE_SCHEMAS["interruptions"], modified=None, **options
    ):
        path = write_parquet(
            input_dir / f"{len(os.listdir(input_dir))}.parquet", rows, schema
        )
        if modified:
            os.utime(path, (modified.timestamp(), modified.timestamp()))
        return read_file_stream(spark, str(input_dir), schema, **options)

    return add_input_file


def delete_last_checkpoint_commit(lake):
    """Simulate a crash after the last micro-batch was written but before Spark committed it to the checkpoint."""
    (commits_dir,) = Path(lake.root).rglob("_checkpoint/commits")
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


def test_table_is_updated_after_every_batch_including_duplicate_only_batches(
    lake, arrive
):
    arrive(record(identifier="a"))
    arrive(record(identifier="a"))
    stream_df = arrive(record(identifier="b"), max_batch_bytes=1)
    scorecards.follow_monthly_trend(lake, stream_df).awaitTermination()
    assert scorecards.trend_table(lake).latest_version() == 2
    assert collect_rows(scorecards.trend_table(lake).read()) == [
        ("2024-06", 2, 2.0, 60.0, 1)
    ]


def test_alert_is_raised_then_cleared_by_file_with_old_mtime(spark, lake, arrive):
    def run_and_collect_alerts(stream_df):
        scorecards.follow_unknown_causes(
            lake, stream_df, standard_vocabulary(spark)
        ).awaitTermination()
        return collect_rows(scorecards.alerts_table(lake).read())

    assert run_and_collect_alerts(arrive(record(cause=None), record())) == [
        ("Alpha", "2024-06", 2, 1, 0.5)
    ]
    known_cause_rows = [record(identifier=str(i)) for i in range(8)]
    assert (
        run_and_collect_alerts(arrive(*known_cause_rows, modified=utc("2020-01-01")))
        == []
    )


def test_late_arriving_fault_merges_two_episodes(lake, arrive):
    def run_and_read_episodes(*start_times):
        episodes.follow_episodes(
            lake, arrive(*map(record, start_times))
        ).awaitTermination()
        return episodes.episodes_table(lake).read().select("first_start", "faults")

    assert (
        run_and_read_episodes(
            "2024-06-01 00:00", "2024-06-01 12:00", "2024-06-01 18:00:01"
        ).count()
        == 3
    )
    assert_same_rows(
        run_and_read_episodes("2024-06-01 06:00"),
        [(utc("2024-06-01"), 3), (utc("2024-06-01 18:00:01"), 1)],
    )


def test_older_load_does_not_overwrite_newer_load(lake, arrive):
    for ingestion_date, saidi in [
        ("2026-06-02", 2.0),
        ("2026-06-01", 7.0),
        ("2026-06-02", 3.0),
    ]:
        loads_df = arrive(
            record(saidi=saidi, ingested_at=utc(ingestion_date)), schema=LOADS_SCHEMA
        )
        scorecards.follow_latest_loads(lake, loads_df).awaitTermination()
    assert collect_rows(scorecards.latest_load_table(lake).read()) == [
        ("Alpha", utc("2026-06-02"), 2, 5.0)
    ]


def test_bursts_recover_from_failure_between_table_writes(lake, arrive, monkeypatch):
    table = bursts.bursts_table(lake)
    original_merge = VersionedTable.merge
    bursts.follow_bursts(
        lake, arrive(record("2024-06-01 10:30", subnetwork="North"))
    ).awaitTermination()

    def fail_on_bursts_merge(self, changes, **metadata):
        if self == table:
            raise OSError("storage went away")
        original_merge(self, changes, **metadata)

    stream_df = arrive(record("2024-06-01 12:59", subnetwork="North", feeder_id=2))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "merge", fail_on_bursts_merge)
        bursts.follow_bursts(lake, stream_df).awaitTermination()
    bursts.follow_bursts(lake, stream_df).awaitTermination()
    assert collect_rows(table.read()) == [
        ("Alpha", "North", utc("2024-06-01 10:00"), 2, 2, 20)
    ]


@pytest.mark.usefixtures("tasks_take_ten_rows")
def test_bursts_plan_scales_partitions_with_batch_size_and_avoids_grouping_by_feeder(
    lake, arrive, monkeypatch, capsys
):
    table = bursts.bursts_table(lake)
    original_merge = VersionedTable.merge

    def explain_and_merge(self, changes, **metadata):
        if self == table:
            changes.explain()
        original_merge(self, changes, **metadata)

    monkeypatch.setattr(VersionedTable, "merge", explain_and_merge)
    rows = [
        record(
            f"2024-06-01 {hour}:30", subnetwork="North", feeder_id=first_feeder_id + i
        )
        for hour, first_feeder_id in [(10, 0), (11, 5), (13, 0), (14, 20)]
        for i in range(10)
    ]
    bursts.follow_bursts(lake, arrive(*rows)).awaitTermination()
    plan = capsys.readouterr().out
    assert not re.search(r"Aggregate\(keys=\[[^\]]*feeder_id", plan)
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan) == ["12", "12"]
    assert [row.feeders for row in table.read().orderBy("period_start").collect()] == [
        10,
        15,
        15,
        15,
        20,
        20,
        10,
    ]


def test_silver_recovers_from_failure_during_file_move(
    spark, lake, arrive, monkeypatch
):
    stream_df = arrive(record(), record(), record(identifier="a2"))
    original_move = files.move

    def move_and_fail(*args):
        original_move(*args)
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "move", move_and_fail)
        silver.append_silver(
            lake, stream_df, standard_vocabulary(spark)
        ).awaitTermination()
    silver.append_silver(lake, stream_df, standard_vocabulary(spark)).awaitTermination()
    assert_same_rows(
        silver.read_silver(lake).select("interruption_identifier"), [("a1",), ("a2",)]
    )


def test_query_downstream_of_silver_keeps_no_deduplication_state(spark, lake, arrive):
    for rows in ([record(), record(minutes=0)], [record(), record(identifier="a2")]):
        silver.append_silver(
            lake, arrive(*rows), standard_vocabulary(spark)
        ).awaitTermination()
        query = scorecards.follow_company_totals(
            lake, silver.read_silver_stream(lake), deduplicate=False
        )
        query.awaitTermination()
    assert [
        operator.operatorName for operator in query.lastProgress.stateOperators
    ] == ["stateStoreSave"]
    assert scorecards.live_league_table(lake).first().total_events == 2


def test_processing_time_trigger_picks_up_new_files(lake, arrive):
    query = scorecards.follow_company_totals(
        lake, arrive(record()), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        arrive(record(edb="Beta", saidi=2.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert dict(
        scorecards.live_league_table(lake).select("edb", "saidi_rank").collect()
    ) == {"Beta": 1, "Alpha": 2}
