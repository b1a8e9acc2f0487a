"""Clean raw records into outages by removing exact duplicates and rows without a positive duration."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.periods import MINUTE, elapsed_time, run_timestamp
from faultledger.functions.rows import get_columns, rename_conflicting_column
from faultledger.operators.vocabulary import categorise
from faultledger.sources.schemas import DERIVED_COLUMNS, LINEAGE_COLUMNS


def duration_minutes() -> Column:
    """Return the duration in minutes, rounded half-even to two decimal places; null if either timestamp is null."""
    return F.rint(elapsed_time("start_datetime", "end_datetime", MINUTE / 100)) / 100


def has_valid_duration() -> Column:
    """Return whether the rounded duration is positive. Never null."""
    return F.coalesce(duration_minutes() > 0, F.lit(False))


def has_planning_label(label: str) -> Column:
    """Return whether the lowercased planning label equals ``label``. Whitespace is not trimmed; null gives false."""
    return F.lower("planned_or_unplanned").eqNullSafe(label)


def clean_outages(records: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Deduplicate the records, then apply ``filter_valid_outages``.

    Deduplication compares all columns, because the stages of one outage share an identifier and must all be kept.
    """
    return filter_valid_outages(records.distinct(), vocabulary)


def filter_valid_outages(
    records: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Apply ``with_outage_columns`` and keep records with a positive duration. Supports streaming DataFrames."""
    return with_outage_columns(records, vocabulary).filter(
        F.col("duration_minutes") > 0
    )


def with_outage_columns(
    records: DataFrame, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Add ``duration_minutes``, ``is_unplanned`` and, if a vocabulary is given, ``cause_normalised``."""
    enriched = records.withColumn("duration_minutes", duration_minutes())
    if vocabulary is not None:
        enriched = categorise(enriched, vocabulary)
    return enriched.withColumn("is_unplanned", has_planning_label("unplanned"))


def with_processed_at(
    rows: DataFrame, layer: str, processed_at: datetime | None = None
) -> DataFrame:
    """Add ``<layer>_processed_at``, defaulting to the current timestamp."""
    return rows.withColumn(f"{layer}_processed_at", run_timestamp(processed_at))


def get_source_columns(rows: DataFrame) -> list[Column]:
    """Return the source columns, excluding the lineage and derived columns added by ingestion and cleaning."""
    return get_columns(rows, without=[*LINEAGE_COLUMNS, *DERIVED_COLUMNS])


def known(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that support predicate pushdown."""
    for column in columns:
        rows = rows.filter(F.col(column).isNotNull())
    return rows


def faults(outages: DataFrame, *having: str) -> DataFrame:
    """The unplanned outages, whatever their cause, in which none of the ``having`` columns is null."""
    return known(outages.filter("is_unplanned"), *having)


def count_duplicates(records: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return each distinct record with its occurrence count in ``count_column``."""
    records = rename_conflicting_column(records, count_column)
    return records.groupBy(get_columns(records)).agg(F.count("*").alias(count_column))


def audit_count_aggregates(count_column: str = "copies") -> list[Column]:
    """Return aggregates that reconcile row counts over ``count_duplicates``; the first is the sum of the rest."""
    return [
        total(count_column).alias("raw_rows"),
        total(F.col(count_column) - 1).alias("duplicates_removed"),
        F.count_if(~has_valid_duration()).alias("invalid_removed"),
        F.count_if(has_valid_duration()).alias("silver_rows"),
    ]


def cleaning_audit(records: DataFrame) -> DataFrame:
    """Return one row with the counts of raw, duplicate, invalid and retained records."""
    return count_duplicates(records).agg(*audit_count_aggregates())


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the distinct records rejected by cleaning, with the ``reason`` and occurrence count (``copies``)."""
    start = F.col("start_datetime")
    end = F.col("end_datetime")
    reason = (
        F.when(start.isNull() | end.isNull(), "missing_time")
        .when(end < start, "end_before_start")
        .otherwise("zero_duration")
    )
    return count_duplicates(
        rename_conflicting_column(records, "reason")
        .filter(~has_valid_duration())
        .withColumn("reason", reason)
    )
