"""Change tracking across downloads of the published dataset: snapshot diffs, upserts and SCD Type 2 history.

A *load* is one download of the whole dataset: all rows that share an ``ingested_at``. A day's *snapshot* is
its last load.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import (
    cross_company_window,
    rounded_total,
    saidi_rank,
    total,
)
from faultledger.functions.periods import month_label, month_number, utc_date
from faultledger.functions.rounding import round_half_even
from faultledger.functions.rows import get_columns, row_fingerprint
from faultledger.operators.cleaning import clean_outages, known, get_source_columns
from faultledger.operators.skew import route_by_key_size, with_hot_group_aggregate
from faultledger.sources.schemas import LINEAGE_COLUMNS, OUTAGE_KEY
from faultledger.sources.scratch import materialise

COMPANY_MONTH_KEY = ["edb", "month"]


def snapshot_calendar(loads: DataFrame) -> DataFrame:
    """Return one row per load date, with its latest ``ingested_at``, sequence number and next snapshot date."""
    date_window = Window.orderBy("snapshot_date")
    return (
        loads.groupBy(utc_date("ingested_at").alias("snapshot_date"))
        .agg(F.max("ingested_at").alias("ingested_at"))
        .withColumn("snapshot_no", F.row_number().over(date_window))
        .withColumn("next_date", F.lead("snapshot_date").over(date_window))
    )


def _select_daily_snapshot_rows(loads: DataFrame) -> DataFrame:
    """Return the rows of each day's last load, joined to the snapshot calendar."""
    return loads.join(materialise(snapshot_calendar(loads)), "ingested_at")


def snapshot_diff(loads: DataFrame) -> DataFrame:
    """Return the outages added, removed or changed in each snapshot relative to the previous one.

    Outages are keyed by company and identifier, and compared by their sets of distinct rows. Each row is exploded
    into two comparisons, for its own snapshot and the next, so one shuffle covers any number of snapshots.
    """
    snapshot_date = F.col("snapshot_date")
    in_current = F.col("is_there")
    in_previous = F.col("was_there")
    comparison_dates = F.array(
        F.when(F.col("snapshot_no") > 1, snapshot_date), "next_date"
    )
    change_type = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        known(_select_daily_snapshot_rows(loads), *OUTAGE_KEY)
        .select(
            *get_source_columns(loads),
            F.posexplode(comparison_dates).alias("age", "snapshot_date")
        )
        .filter(snapshot_date.isNotNull())
        .groupBy(snapshot_date, *get_source_columns(loads))
        .agg(
            (F.min("age") == 0).alias("is_there"),
            (F.max("age") == 1).alias("was_there"),
        )
        .groupBy(snapshot_date, *OUTAGE_KEY)
        .agg(
            F.count_if(in_previous).alias("rows_before"),
            F.count_if(in_current).alias("rows_after"),
            F.bool_or(in_previous != in_current).alias("differs"),
        )
        .filter("differs")
        .select(
            snapshot_date,
            *OUTAGE_KEY,
            change_type.alias("change_type"),
            "rows_before",
            "rows_after"
        )
    )


def scorecard_restatements(loads: DataFrame) -> DataFrame:
    """Return each company's SAIDI and rank per snapshot, with changes since the immediately preceding snapshot."""
    previous_snapshot_window = (
        Window.partitionBy("edb").orderBy("snapshot_no").rangeBetween(-1, -1)
    )

    def diff_from_previous(column: str) -> Column:
        return F.col(column) - F.max(column).over(previous_snapshot_window)

    return (
        known(clean_outages(_select_daily_snapshot_rows(loads)), "edb")
        .groupBy("snapshot_no", "snapshot_date", "edb")
        .agg(rounded_total("saidi_value").alias("total_saidi"))
        .withColumn("saidi_rank", saidi_rank("snapshot_no"))
        .withColumn("saidi_change", round_half_even(diff_from_previous("total_saidi")))
        .withColumn("rank_change", diff_from_previous("saidi_rank"))
        .drop("snapshot_no")
    )


def download_shortfalls(loads: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find companies whose row count in a load is below ``min_share`` of their count in the previous load.

    Every load should contain the full dataset, so such a drop indicates a truncated download.
    """
    next_load_window = Window.orderBy("load_no").rangeBetween(1, 1)
    return (
        loads.groupBy("ingested_at", "edb")
        .count()
        .withColumn(
            "load_no",
            F.dense_rank().over(cross_company_window().orderBy("ingested_at")),
        )
        .select(
            F.max("ingested_at").over(next_load_window).alias("ingested_at"),
            "edb",
            F.col("count").alias("rows_before"),
            F.coalesce(
                F.max("count").over(next_load_window.partitionBy("edb")), F.lit(0)
            ).alias("rows_after"),
        )
        .transform(known, "ingested_at", "edb")
        .filter(F.col("rows_after") < F.col("rows_before") * min_share)
    )


def has_outage_key() -> Column:
    """Return a predicate that is true when both the company and the identifier are non-null."""
    return F.col("edb").isNotNull() & F.col("interruption_identifier").isNotNull()


def upsert_outages(
    current: DataFrame, load: DataFrame, hot_hashes: Sequence[int] | None = None
) -> DataFrame:
    """Upsert a load into the current table, keeping each outage's distinct rows with the latest ``ingested_at``.

    Outages missing from the load are retained. The upsert is idempotent and independent of load order.
    """
    max_ingested_at = F.max("ingested_at")

    def keep_latest(df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("ingested_at") == F.col("_newest"))
            .drop("_newest")
            .distinct()
        )

    return route_by_key_size(
        current.unionByName(load.filter(has_outage_key()), allowMissingColumns=True),
        OUTAGE_KEY,
        ordinary=lambda df: keep_latest(
            df.withColumn(
                "_newest", max_ingested_at.over(Window.partitionBy(*OUTAGE_KEY))
            )
        ),
        hot=lambda df: keep_latest(
            with_hot_group_aggregate(df, OUTAGE_KEY, "_newest", max_ingested_at)
        ),
        hot_hashes=hot_hashes,
    )


def init_history(snapshot: DataFrame, snapshot_date: date) -> DataFrame:
    """Initialise the SCD Type 2 history with one open version per distinct row, valid from ``snapshot_date``."""
    versions = snapshot.drop(*LINEAGE_COLUMNS).distinct()
    return versions.withColumns(
        {"valid_from": F.lit(snapshot_date), "valid_to": F.lit(None).cast("date")}
    )


def merge_snapshot_into_history(
    history: DataFrame, snapshot: DataFrame, snapshot_date: date
) -> DataFrame:
    """Merge the next snapshot into the history, closing removed rows and opening new ones on ``snapshot_date``.

    ``valid_to`` is exclusive, and a row that reappears gets a new version.
    """
    is_open = F.col("valid_to").isNull()
    incoming = snapshot.drop(*LINEAGE_COLUMNS).withColumn(
        "valid_from", F.lit(snapshot_date)
    )
    # Provisionally close every open version; the aggregation reopens those that match a snapshot row.
    provisionally_closed = history.filter(is_open).withColumn(
        "valid_to", F.lit(snapshot_date)
    )
    candidates = provisionally_closed.unionByName(incoming, allowMissingColumns=True)
    merged = candidates.groupBy(
        get_columns(candidates, without=["valid_from", "valid_to"])
    ).agg(
        F.min("valid_from").alias("valid_from"),
        F.when(~F.bool_or(is_open), F.lit(snapshot_date)).alias("valid_to"),
    )
    return merged.unionByName(history.filter(~is_open), allowMissingColumns=True)


def get_history_before(history: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the history rolled back to its state before the snapshot for ``snapshot_date`` was merged."""
    valid_to = F.col("valid_to")
    prior_versions = history.filter(F.col("valid_from") < F.lit(snapshot_date))
    return prior_versions.withColumn(
        "valid_to", F.when(valid_to < F.lit(snapshot_date), valid_to)
    )


def get_snapshot_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the distinct rows of the snapshot that was current on ``as_of_date``."""
    is_valid = (F.col("valid_from") <= F.lit(as_of_date)) & F.coalesce(
        F.col("valid_to") > F.lit(as_of_date), F.lit(True)
    )
    return history.filter(is_valid).drop("valid_from", "valid_to")


def aggregate_company_months(outages: DataFrame) -> DataFrame:
    """Compute outage count and SAIDI per company and start month, with a 128-bit ``fingerprint`` of the input rows.

    The fingerprint ignores row order and lineage columns, so a later refresh can detect which company-months
    changed without rereading the previous snapshot.
    """
    return (
        known(outages, "edb")
        .groupBy("edb", month_number("start_datetime").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            total("saidi_value").alias("total_saidi"),
            F.array(
                *map(F.bit_xor, row_fingerprint(get_source_columns(outages)))
            ).alias("fingerprint"),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def diff_company_months(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` and removed company-months, each with an ``action``: insert, update, delete or keep."""
    old_fingerprint = F.col("stored_fingerprint")
    new_fingerprint = F.col("fingerprint")
    action = (
        F.when(old_fingerprint.isNull(), "insert")
        .when(new_fingerprint.isNull(), "delete")
        .when(old_fingerprint == new_fingerprint, "keep")
        .otherwise("update")
    )
    stored_fingerprints = stored.select(
        *COMPANY_MONTH_KEY, new_fingerprint.alias("stored_fingerprint")
    )
    return (
        incoming.join(stored_fingerprints, COMPANY_MONTH_KEY, "full")
        .withColumn("action", action)
        .drop(old_fingerprint)
    )
