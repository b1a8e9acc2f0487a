"""Streaming totals by company and month. Spark's state holds the unrounded sums; each batch upserts changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faultledger.functions.measures import rounded_total, saidi_rank
from faultledger.functions.periods import Period, month_label, month_number
from faultledger.functions.rounding import rounded_ratio
from faultledger.operators import gold
from faultledger.operators.cleaning import (
    faults,
    has_valid_duration,
    known,
    filter_valid_outages,
)
from faultledger.operators.dashboard import UNKNOWN_SHARE_LIMIT
from faultledger.operators.vocabulary import UNKNOWN_CAUSE, categorise
from faultledger.sources.lake import Lake
from faultledger.sources.schemas import OUTAGE_KEY, TIME_COLUMNS
from faultledger.sources.versioned import DELETED_COLUMN, VersionedTable
from faultledger.streaming.arrivals import deduplicate_stream
from faultledger.streaming.sinks import start_merge_stream


def trend_table(lake: Lake) -> VersionedTable:
    """Return the monthly fault trend table."""
    return lake.maintained("live_monthly_trend", "month")


def totals_table(lake: Lake) -> VersionedTable:
    """Return the table of running totals per company."""
    return lake.maintained("live_company_totals", "edb")


def alerts_table(lake: Lake) -> VersionedTable:
    """Return the table of company-months whose share of unknown-cause faults exceeds the limit."""
    return lake.maintained("unknown_cause_alerts", "edb", "month")


def latest_load_table(lake: Lake) -> VersionedTable:
    """Return the table of each company's totals from the latest load that contains it."""
    return lake.maintained("latest_load_totals", "edb")


def follow_monthly_trend(
    lake: Lake,
    arrivals: DataFrame,
    period: Period = gold.REPORTING_PERIOD,
    every: str | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the stream that updates ``trend_table``. Late records update the month they belong to."""
    in_period_df = faults(filter_valid_outages(arrivals)).filter(
        period.contains(F.col("start_datetime"))
    )
    columns = [
        *OUTAGE_KEY,
        "start_datetime",
        "saidi_value",
        "duration_minutes",
        "is_unplanned",
    ]
    outages_df = deduplicate_stream(in_period_df, *columns, deduplicate=deduplicate)
    return start_merge_stream(
        trend_table(lake), gold.monthly_totals(outages_df, period), every
    )


def follow_company_totals(
    lake: Lake, arrivals: DataFrame, every: str | None = None, deduplicate: bool = True
) -> StreamingQuery:
    """Start the stream that updates ``totals_table``."""
    columns = [
        *OUTAGE_KEY,
        "start_datetime",
        "saidi_value",
        "saifi_value",
        "is_unplanned",
    ]
    outages_df = deduplicate_stream(
        known(filter_valid_outages(arrivals), "edb"), *columns, deduplicate=deduplicate
    )
    return start_merge_stream(
        totals_table(lake), gold.company_totals(outages_df), every
    )


def live_league_table(lake: Lake) -> DataFrame:
    """Return company totals with SAIDI ranks. Ranks are computed on read, as one new outage can change them all."""
    return totals_table(lake).read().withColumn("saidi_rank", saidi_rank())


def follow_unknown_causes(
    lake: Lake,
    arrivals: DataFrame,
    vocabulary: DataFrame,
    limit: float = UNKNOWN_SHARE_LIMIT,
    every: str | None = None,
    deduplicate: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps an alert for each company-month while its unknown-cause share exceeds ``limit``."""
    columns = ["edb", "start_datetime", "cause"]
    faults_df = deduplicate_stream(
        faults(filter_valid_outages(arrivals), "edb"), *columns, deduplicate=deduplicate
    )
    shares_df = (
        categorise(faults_df, vocabulary)
        .groupBy("edb", month_number("start_datetime").alias("month"))
        .agg(
            F.count("*").alias("faults"),
            F.count_if(F.col("cause_normalised") == UNKNOWN_CAUSE).alias(
                "unknown_faults"
            ),
        )
        .withColumn("month", month_label(F.col("month")))
        .withColumn(
            "unknown_share", rounded_ratio(F.col("unknown_faults"), F.col("faults"))
        )
    )
    return start_merge_stream(
        alerts_table(lake),
        shares_df.withColumn(DELETED_COLUMN, F.col("unknown_share") <= limit),
        every,
    )


def follow_latest_loads(
    lake: Lake, loads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the stream that updates ``latest_load_table``. Rows from an older load may arrive at any time."""
    table = latest_load_table(lake)
    load_totals_df = (
        deduplicate_stream(
            known(loads, "edb"), "edb", "ingested_at", *TIME_COLUMNS, "saidi_value"
        )
        .groupBy("edb", "ingested_at")
        .agg(
            F.count_if(has_valid_duration()).alias("clean_rows"),
            rounded_total(F.when(has_valid_duration(), F.col("saidi_value"))).alias(
                "total_saidi"
            ),
        )
    )

    def drop_stale_loads(updates_df: DataFrame, _batch_id: int) -> DataFrame:
        totals = F.struct("ingested_at", "clean_rows", "total_saidi")
        latest_df = (
            updates_df.groupBy("edb")
            .agg(F.max(totals).alias("totals"))
            .select("edb", "totals.*")
        )
        if not table.exists():
            return latest_df
        stored_df = table.read().select("edb", F.col("ingested_at").alias("stored_at"))
        is_current = F.col("stored_at").isNull() | (
            F.col("stored_at") <= F.col("ingested_at")
        )
        return (
            latest_df.join(stored_df, "edb", "left")
            .filter(is_current)
            .drop("stored_at")
        )

    return start_merge_stream(table, load_totals_df, every, drop_stale_loads)
