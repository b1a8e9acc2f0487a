"""Tables that are updated incrementally with each load instead of being rebuilt."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.jobs.ingest import get_daily_snapshots, select_load, get_load_times
from faultledger.operators import revisions
from faultledger.operators.skew import find_hot_key_hashes
from faultledger.session import shuffle_partitions
from faultledger.sources.lake import Lake
from faultledger.sources.schemas import OUTAGE_KEY
from faultledger.sources.scratch import materialise, scratch_scope
from faultledger.sources.tables import Table
from faultledger.sources.versioned import DELETED_COLUMN, VersionedTable


def current_outages_table(lake: Lake) -> VersionedTable:
    """Return the table holding the latest version of every outage ever published."""
    return lake.maintained("current_outages")


def rejected_rows_table(lake: Lake, ingested_at: datetime) -> Table:
    """Return the table of rows rejected from one load because the company or identifier is missing."""
    return Table(
        lake.spark,
        f"{current_outages_table(lake).path}_set_aside/load={ingested_at:%Y%m%dT%H%M%S%f}",
    )


def read_outage_history(lake: Lake) -> DataFrame:
    """Read the SCD Type 2 history: every version of every record, with the snapshot dates bounding its validity."""
    table = _open_versions_table(lake)
    return _union_closed_versions(table, table.receipt()["closed"].values())


def _open_versions_table(lake: Lake) -> VersionedTable:
    """Return the table of open versions. Its commit metadata maps each day to the folder of versions closed then."""
    return lake.maintained("outage_history")


def _union_closed_versions(table: VersionedTable, folders: Iterable[str]) -> DataFrame:
    open_df = table.read()
    paths = [f"{table.path}/{folder}" for folder in folders]
    return (
        open_df.union(table.spark.read.schema(open_df.schema).parquet(*paths))
        if paths
        else open_df
    )


def company_months_table(lake: Lake) -> VersionedTable:
    """Return the table of outage counts and SAIDI per company and month."""
    return lake.maintained("company_months", *revisions.COMPANY_MONTH_KEY)


def merge_load(lake: Lake, load_df: DataFrame, ingested_at: datetime) -> None:
    """Upsert one load into the ``current_outages`` table. Loads may arrive out of order or more than once.

    The rejected rows table is written last, so its commit marks the whole load as merged.
    """
    _upsert_load(
        current_outages_table(lake), load_df, rejected_rows_table(lake, ingested_at)
    )


def merge_loads(lake: Lake, loads_df: DataFrame) -> DataFrame:
    """Upsert all pending loads, oldest first, and return the current outages.

    A run retains only one new version of the table, regardless of how many loads it merges.
    """
    table = current_outages_table(lake)
    for load_times in get_load_times(loads_df).values():
        for load_time in load_times:
            if not rejected_rows_table(lake, load_time).is_finished():
                _upsert_load(
                    table,
                    select_load(loads_df, load_time),
                    rejected_rows_table(lake, load_time),
                )
    return table.read() if table.exists() else loads_df.limit(0)


def _upsert_load(
    table: VersionedTable, load_df: DataFrame, rejected_table: Table
) -> None:
    # An outage's stored rows all come from one load, so the hot keys are known without sampling the table.
    load_hot_keys = find_hot_key_hashes(
        load_df.filter(revisions.has_outage_key()), OUTAGE_KEY
    )
    hot_keys = list(
        dict.fromkeys([*load_hot_keys, *table.receipt().get("hot_keys", [])])
    )[: 4 * shuffle_partitions(table.spark)]
    table.replace(
        revisions.upsert_outages(
            table.read() if table.exists() else load_df.limit(0), load_df, hot_keys
        ),
        hot_keys=hot_keys,
    )
    table.retire_own_versions()
    rejected_table.write(load_df.filter(~revisions.has_outage_key()))


def record_snapshot(lake: Lake, snapshot_df: DataFrame, day: date) -> None:
    """Apply the snapshot for ``day`` to the ``outage_history`` table. Versions closed on earlier days are unchanged.

    Reprocessing the latest recorded day overwrites that day's changes; earlier days are rejected.
    """
    _apply_scd2_snapshot(_open_versions_table(lake), snapshot_df, day)


def record_snapshots(lake: Lake, loads_df: DataFrame) -> DataFrame:
    """Apply each day's last load, resuming from the latest recorded day, and return the history."""
    table = _open_versions_table(lake)
    resume_from = _latest_recorded_day(table) or date.min
    for day, snapshot_df in get_daily_snapshots(loads_df).items():
        if day >= resume_from:
            _apply_scd2_snapshot(table, snapshot_df, day)
    return (
        read_outage_history(lake)
        if table.exists()
        else revisions.init_history(loads_df.limit(0), date.max)
    )


def _apply_scd2_snapshot(
    table: VersionedTable, snapshot_df: DataFrame, day: date
) -> None:
    """Apply one snapshot. Closed versions go to a new folder, visible once the open versions' commit references it."""
    latest_day = _latest_recorded_day(table)
    day_key = day.isoformat()
    if latest_day is None:
        table.replace(revisions.init_history(snapshot_df, day), day=day_key, closed={})
        return
    if day < latest_day:
        raise ValueError(
            f"cannot record {day}: the history already reaches {latest_day}"
        )
    closed_dirs = table.receipt()["closed"]
    is_open = F.col("valid_to").isNull()
    previous_df = revisions.get_history_before(
        _union_closed_versions(
            table, [closed_dirs[day_key]] if day_key in closed_dirs else []
        ),
        day,
    )
    closed_dirs[day_key] = f"closed/{day_key}-after-{table.latest_version()}"
    with scratch_scope(table.spark):
        merged_df = materialise(
            revisions.merge_snapshot_into_history(previous_df, snapshot_df, day)
        )
        Table(table.spark, f"{table.path}/{closed_dirs[day_key]}").write(
            merged_df.filter(~is_open)
        )
        table.replace(merged_df.filter(is_open), day=day_key, closed=closed_dirs)
    table.retire_own_versions()


def _latest_recorded_day(history_table: VersionedTable) -> date | None:
    return (
        date.fromisoformat(history_table.receipt()["day"])
        if history_table.exists()
        else None
    )


def refresh_company_months(lake: Lake, outages_df: DataFrame) -> DataFrame:
    """Sync the ``company_months`` table with a snapshot's outages and return the action taken per company-month.

    Only inserted, updated and deleted rows are written; the write is skipped if an existing table has no changes.
    """
    table = company_months_table(lake)
    source_df = revisions.aggregate_company_months(outages_df)
    target_df = table.read() if table.exists() else source_df.limit(0)
    actions_df = materialise(revisions.diff_company_months(target_df, source_df))
    changes_df = actions_df.filter(F.col("action") != "keep")
    if not (table.exists() and changes_df.isEmpty()):
        table.merge(
            changes_df.withColumn(DELETED_COLUMN, F.col("action") == "delete").drop(
                "action"
            )
        )
    return actions_df.select(
        *revisions.COMPANY_MONTH_KEY, "action", "row_count", "total_saidi"
    )
