"""Retention and small-file compaction for the daily bronze snapshots.

This job never deletes files. It marks them obsolete and lists them in the ``obsolete_files`` report, so the storage
owner can remove them once active readers have finished. Until then they still take up space.
"""

import math
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.rows import get_columns, row_fingerprint
from faultledger.session import run_concurrently
from faultledger.sources.datasets import conform, create_small_dataframe
from faultledger.sources.lake import Lake
from faultledger.sources.tables import Snapshot

RETENTION_DAYS = 90
TARGET_BYTES = 128 << 20
OBSOLETE_FILES = "obsolete_files"

OUTCOME_SCHEMA = (
    "snapshot_date date, action string, rows_before bigint, rows_after bigint, "
    "files_before bigint, files_after bigint, total_saidi double"
)


class MergeError(RuntimeError):
    """Raised when compacted files do not contain the same rows as the files they would replace."""


def maintain_lake(
    lake: Lake, retention_days: int = RETENTION_DAYS, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Expire outage snapshots more than ``retention_days`` older than the latest one, and compact the rest.

    Returns one row per previously active snapshot: its ``action``, its row and data file counts before and after, and
    its current SAIDI. An interrupted run loses no retained rows, and the next run compacts only the remaining files.
    """
    if retention_days < 0 or target_bytes < 1:
        raise ValueError(
            "the retention must not be negative, and the target size must be positive"
        )
    bronze = lake.bronze()
    days = bronze.days()

    def maintain_snapshot(day: date) -> dict[str, Any]:
        snapshot = bronze.snapshot(day)
        before = _get_snapshot_stats(snapshot)
        if (days[-1] - day).days > retention_days:
            snapshot.expire()
            action = "expired"
            after = Row(rows=0, files=0, saidi=0.0)
        else:
            action = "kept"
            after = (
                _get_snapshot_stats(snapshot)
                if compact_small_files(snapshot, target_bytes)
                else before
            )
        return {
            "snapshot_date": day,
            "action": action,
            "rows_before": before.rows,
            "rows_after": after.rows,
            "files_before": before.files,
            "files_after": after.files,
            "total_saidi": after.saidi,
        }

    outcomes = run_concurrently(lake.spark, maintain_snapshot, days)
    lake.report(OBSOLETE_FILES).replace(bronze.obsolete_files())
    return create_small_dataframe(lake.spark, outcomes, OUTCOME_SCHEMA)


def compact_small_files(snapshot: Snapshot, target_bytes: int = TARGET_BYTES) -> bool:
    """Compact files smaller than half of ``target_bytes`` without a shuffle, and return whether any were compacted.

    Larger files are not read. The compacted files are committed only if they contain the same rows, duplicates included.
    """
    threshold_bytes = math.ceil(target_bytes / 2)
    if threshold_bytes <= snapshot.merged_below():
        return False
    small_files = snapshot.small_files(threshold_bytes)
    file_count, total_bytes = small_files.listing.agg(
        F.count("*"), total("length")
    ).first()
    if file_count < 2:
        return False

    def verify_checksum(compacted_df: DataFrame) -> None:
        if _compute_checksum(compacted_df) != _compute_checksum(small_files.rows):
            raise MergeError(
                f"merging changed the rows of {snapshot.path}; its former files stay in use"
            )

    snapshot.replace_small_files(
        threshold_bytes,
        small_files.rows.coalesce(
            min(file_count, math.ceil(total_bytes / target_bytes))
        ),
        verify_checksum,
    )
    return True


def _get_snapshot_stats(snapshot: Snapshot) -> Row:
    data_files = snapshot.data_files()
    row_count, saidi = (
        conform(data_files.rows).agg(F.count("*"), total("saidi_value")).first()
    )
    return Row(rows=row_count, files=data_files.listing.count(), saidi=saidi)


def _compute_checksum(df: DataFrame) -> Row:
    """Return an order-independent checksum of the rows."""
    hash_sums = (
        total(hash_part.cast("decimal(20,0)"))
        for hash_part in row_fingerprint(get_columns(df))
    )
    return df.agg(F.count("*"), *hash_sums).first()
