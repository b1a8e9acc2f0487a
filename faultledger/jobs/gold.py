"""Build and publish the gold tables from a single silver snapshot."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.functions.periods import Period
from faultledger.operators import gold
from faultledger.operators.cleaning import with_processed_at
from faultledger.sources.lake import Lake


def build_gold(
    lake: Lake,
    day: date | None = None,
    period: Period = gold.REPORTING_PERIOD,
    processed_at: datetime | None = None,
) -> None:
    """Rebuild the three gold tables from the silver snapshot for ``day`` (default: the latest).

    Only the monthly trend is filtered to ``period``. Each table scans only the silver columns it needs.
    Publishing is atomic: readers see the previous version until all three tables are written.
    """
    silver = lake.silver().snapshot(day)
    outages_df = silver.read()
    processed_at = processed_at or datetime.now(UTC)
    metadata = {
        "built_from": silver.receipt()["id"],
        "period": [period.first, period.last],
    }
    tables = {
        "company_performance": gold.company_performance(outages_df),
        "cause_breakdown": gold.cause_breakdown(outages_df),
        "monthly_trend": gold.monthly_trend(outages_df, period),
    }
    lake.gold().publish(
        {
            name: with_processed_at(df, "gold", processed_at)
            for name, df in tables.items()
        },
        **metadata
    )


def is_gold_current(
    lake: Lake, day: date, period: Period = gold.REPORTING_PERIOD
) -> bool:
    """Return whether the gold tables were built for ``period`` from the current silver snapshot for ``day``."""
    version = lake.gold().current()
    return (
        version.is_built_from(lake.silver().snapshot(day))
        and Period(*version.receipt()["period"]) == period
    )


def list_gold_rows(lake: Lake) -> DataFrame:
    """Union the rows of all three gold tables, keeping the table name, row key and shared measures."""
    tables = lake.gold().read()

    def select_common_columns(name: str, count_col: str, *key_cols: str) -> DataFrame:
        return tables[name].select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *key_cols).alias("row_key"),
            F.col(count_col).alias("events"),
            "total_saidi",
            "avg_duration_minutes",
        )

    return (
        select_common_columns("company_performance", "total_events", "edb")
        .unionByName(
            select_common_columns(
                "cause_breakdown", "event_count", "edb", "cause_normalised"
            )
        )
        .unionByName(select_common_columns("monthly_trend", "total_events", "month"))
    )
