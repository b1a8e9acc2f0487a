"""Change detection between downloads, and the tables maintained incrementally from those changes."""

from pyspark.sql import DataFrame, SparkSession

from faultledger.jobs import incremental
from faultledger.jobs.ingest import get_daily_snapshots
from faultledger.operators import revisions
from faultledger.operators.cleaning import clean_outages
from faultledger.plans.inputs import Inputs, get_output_lake
from faultledger.sources.schemas import OUTAGE_KEY, TIME_COLUMNS

# The stored tables keep every column; these are the ones that corrections usually affect.
OUTPUT_COLUMNS = (*OUTAGE_KEY, *TIME_COLUMNS, "cause", "saidi_value")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages inserted, deleted or updated between consecutive snapshots."""
    return revisions.snapshot_diff(Inputs(spark, data_dir).loads())


def scorecard_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each company's SAIDI and rank between consecutive snapshots."""
    return revisions.scorecard_restatements(Inputs(spark, data_dir).loads())


def download_shortfalls(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Find companies that lost most of their rows between consecutive downloads, which suggests a partial file."""
    return revisions.download_shortfalls(Inputs(spark, data_dir).loads(), min_share)


def interruption_upsert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert the downloads into a current-state table, where corrections replace earlier records."""
    current_df = incremental.merge_loads(
        get_output_lake(spark, lake_root), Inputs(spark, data_dir).loads()
    )
    return current_df.select(*OUTPUT_COLUMNS, "feeder_id", "ingested_at")


def interruption_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store every published version of each record with its validity interval (SCD Type 2)."""
    history_df = incremental.record_snapshots(
        get_output_lake(spark, lake_root), Inputs(spark, data_dir).loads()
    )
    return history_df.select(*OUTPUT_COLUMNS, "valid_from", "valid_to")


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Incrementally refresh the company-month table from the latest snapshot, and report each row's outcome.

    If the table does not exist yet, it is initialised from the previous snapshot, if any.
    """
    loads_df = Inputs(spark, data_dir).loads()
    lake = get_output_lake(spark, lake_root)
    *prior_dfs, latest_df = get_daily_snapshots(loads_df).values() or [loads_df]
    if prior_dfs and not incremental.company_months_table(lake).exists():
        incremental.company_months_table(lake).replace(
            revisions.aggregate_company_months(clean_outages(prior_dfs[-1]))
        )
    return incremental.refresh_company_months(lake, clean_outages(latest_df))
