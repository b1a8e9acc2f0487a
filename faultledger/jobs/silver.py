"""Clean bronze snapshots into the silver layer. This is the only step that shuffles full rows."""

import logging
from collections.abc import Iterable
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from faultledger.functions.rows import unique_column_name
from faultledger.operators import cleaning, summaries
from faultledger.operators.disclosures import pivot_feeder_measures
from faultledger.operators.standard_causes import standard_vocabulary
from faultledger.operators.vocabulary import (
    category_transitions,
    merge_alias_edits,
    recategorise,
    vocabulary_checksum,
)
from faultledger.session import run_concurrently
from faultledger.sources.datasets import require_columns, create_small_dataframe
from faultledger.sources.lake import VOCABULARY, Lake
from faultledger.sources.schemas import CORE_COLUMNS
from faultledger.sources.tables import Snapshot

log = logging.getLogger(__name__)

AUDIT_SCHEMA = "raw_rows bigint, duplicates_removed bigint, invalid_removed bigint, silver_rows bigint"


def build_silver(
    lake: Lake,
    day: date | None = None,
    vocabulary: DataFrame | None = None,
    processed_at: datetime | None = None,
) -> Snapshot:
    """Clean the bronze snapshot of ``day`` (default: the latest) and write it as that day's silver snapshot."""
    bronze = lake.bronze().snapshot(day)
    bronze_id = bronze.receipt()["id"]
    return write_silver(
        lake, bronze.day, bronze.read(), vocabulary, processed_at, built_from=bronze_id
    )


def write_silver(
    lake: Lake,
    day: date,
    records: DataFrame,
    vocabulary: DataFrame | None = None,
    processed_at: datetime | None = None,
    **metadata: Any,
) -> Snapshot:
    """Clean ``records`` and write them as the silver snapshot of ``day``, along with the vocabulary used.

    The audit counts and vocabulary checksum are collected as observed metrics during the writes, which avoids an
    extra pass, and are saved in the snapshot's receipt (its commit metadata).
    """
    require_columns(records, CORE_COLUMNS)
    vocabulary = standard_vocabulary(lake.spark) if vocabulary is None else vocabulary
    checksum_observation = Observation()
    audit_observation = Observation()
    count_col = unique_column_name(records, "copies")
    vocabulary_snapshot = lake.silver(VOCABULARY).snapshot(day)
    vocabulary_snapshot.write(
        vocabulary.observe(
            checksum_observation, vocabulary_checksum().alias("vocabulary")
        )
    )
    outages = (
        cleaning.with_outage_columns(
            cleaning.count_duplicates(records, count_col), vocabulary_snapshot.read()
        )
        .observe(audit_observation, *cleaning.audit_count_aggregates(count_col))
        .filter(F.col("duration_minutes") > 0)
        .drop(count_col)
    )
    silver = lake.silver().snapshot(day)
    silver.write(
        cleaning.with_processed_at(outages, "silver", processed_at),
        audit_observation,
        **checksum_observation.get,
        **metadata,
    )
    log.info("cleaned %s: %s", day, audit_observation.get)
    return silver


def build_cleaning_reports(silver: Snapshot) -> dict[str, DataFrame]:
    """Build the cleaning audit for a stored silver snapshot, plus summaries of the retained rows."""
    outages = silver.read()
    return {
        "cleaning_audit": create_small_dataframe(
            silver.spark, [silver.receipt()], AUDIT_SCHEMA
        ),
        "silver_summary": summaries.silver_summary(outages),
        "category_counts": summaries.category_counts(outages),
    }


def write_quarantine(lake: Lake, day: date, records: DataFrame) -> Snapshot:
    """Write the records rejected by cleaning, with their rejection reasons, to the quarantine snapshot of ``day``."""
    quarantine = lake.silver("quarantine").snapshot(day)
    quarantine.write(cleaning.get_rejected_records(records))
    return quarantine


def write_feeder_metrics(lake: Lake, day: date, disclosures: DataFrame) -> Snapshot:
    """Write the latest disclosed metrics per feeder and year as a silver snapshot of ``day``."""
    snapshot = lake.silver("feeder_figures").snapshot(day)
    snapshot.write(pivot_feeder_measures(disclosures))
    return snapshot


def find_pending_days(
    lake: Lake, vocabulary: DataFrame | None = None, among: Iterable[date] | None = None
) -> list[date]:
    """Return the days in ``among`` (default: all bronze days) whose silver snapshot is missing, incomplete or stale.

    A snapshot is stale if its bronze source was replaced, or if ``vocabulary`` is given and differs from the one used.
    """
    bronze, silver = lake.bronze(), lake.silver()
    days = bronze.days() if among is None else sorted(among)
    up_to_date_days = {
        day for day in days if silver.snapshot(day).is_built_from(bronze.snapshot(day))
    }
    if up_to_date_days and vocabulary is not None:
        (checksum,) = vocabulary.agg(vocabulary_checksum()).first()
        up_to_date_days = {
            day
            for day in up_to_date_days
            if silver.snapshot(day).receipt().get("vocabulary") == checksum
        }
    return [day for day in days if day not in up_to_date_days]


def backfill(
    lake: Lake, vocabulary: DataFrame | None = None, max_days: int | None = None
) -> list[date]:
    """Build silver for the pending days, optionally only the oldest ``max_days``, and return the days built."""
    days = find_pending_days(lake, vocabulary)[:max_days]
    run_concurrently(lake.spark, lambda day: build_silver(lake, day, vocabulary), days)
    return days


def daily_audit(lake: Lake) -> DataFrame:
    """Return the cleaning audit counts and the actual stored row count for each silver snapshot."""

    def audit_snapshot(day: date) -> dict[str, Any]:
        silver = lake.silver().snapshot(day)
        metadata = silver.receipt()
        row_counts = {
            "bronze_rows": metadata["raw_rows"],
            "silver_rows": silver.read().count(),
        }
        return {"snapshot_date": day, **metadata, **row_counts}

    schema = f"snapshot_date date, {AUDIT_SCHEMA.replace('raw_rows', 'bronze_rows')}"
    return create_small_dataframe(
        lake.spark,
        run_concurrently(lake.spark, audit_snapshot, lake.silver().days()),
        schema,
    )


def reclassify(
    lake: Lake, day: date, outages: DataFrame, vocabulary: DataFrame, edits: DataFrame
) -> DataFrame:
    """Write the edited vocabulary and the outages recategorised with it, and return the category transitions.

    Both are written to separate tables. The silver snapshot of ``day`` is unchanged until the edits are applied
    by running a backfill with the ``edited_aliases`` table.
    """
    edited_aliases = lake.silver("edited_aliases").snapshot(day)
    edited_aliases.write(merge_alias_edits(vocabulary, edits))
    reclassified = lake.silver("reclassified_interruptions").snapshot(day)
    reclassified.write(recategorise(outages, edited_aliases.read()))
    return category_transitions(reclassified.read())
