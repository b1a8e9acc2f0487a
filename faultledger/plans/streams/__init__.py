"""Streaming jobs that process all available files in a data directory, then return their output table.

When rerun with the same ``lake_root``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from faultledger.plans.inputs import LOADS, Inputs, get_output_lake
from faultledger.sources.lake import INTERRUPTIONS
from faultledger.sources.schemas import (
    DERIVED_COLUMNS,
    LOADS_SCHEMA,
    OUTAGE_KEY,
    TIME_COLUMNS,
)
from faultledger.streaming import bursts, episodes, scorecards, silver
from faultledger.streaming.arrivals import read_file_stream


def stream_silver(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Clean records as they arrive, appending each valid one to silver exactly once."""
    lake = get_output_lake(spark, lake_root)
    vocabulary_df = Inputs(spark, data_dir).vocabulary()
    silver.append_silver(
        lake, _read_interruptions_stream(spark, data_dir), vocabulary_df
    ).awaitTermination()
    return silver.read_silver(lake).select(
        *OUTAGE_KEY, *TIME_COLUMNS, "saidi_value", *DERIVED_COLUMNS
    )


def stream_monthly_trend(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain the monthly trend, updating earlier months when filings arrive late."""
    lake = get_output_lake(spark, lake_root)
    scorecards.follow_monthly_trend(
        lake, _read_interruptions_stream(spark, data_dir)
    ).awaitTermination()
    return scorecards.trend_table(lake).read()


def stream_company_totals(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain each company's running totals, and rank the companies by them."""
    lake = get_output_lake(spark, lake_root)
    scorecards.follow_company_totals(
        lake, _read_interruptions_stream(spark, data_dir)
    ).awaitTermination()
    return scorecards.live_league_table(lake)


def stream_unknown_cause_alert(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain a table of the company-months whose share of unknown-cause faults exceeds the alert threshold."""
    lake = get_output_lake(spark, lake_root)
    vocabulary_df = Inputs(spark, data_dir).vocabulary()
    scorecards.follow_unknown_causes(
        lake, _read_interruptions_stream(spark, data_dir), vocabulary_df
    ).awaitTermination()
    return scorecards.alerts_table(lake).read()


def stream_fault_bursts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain a table of the three-hour windows in which multiple feeders of one subnetwork failed."""
    lake = get_output_lake(spark, lake_root)
    bursts.follow_bursts(
        lake, _read_interruptions_stream(spark, data_dir)
    ).awaitTermination()
    return bursts.bursts_table(lake).read()


def stream_feeder_sessions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Sessionise each feeder's faults into episodes, merging episodes bridged by a late-arriving record."""
    lake = get_output_lake(spark, lake_root)
    episodes.follow_episodes(
        lake, _read_interruptions_stream(spark, data_dir)
    ).awaitTermination()
    return episodes.episodes_table(lake).read()


def stream_latest_load_totals(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain each company's totals from the latest download that contains the company."""
    lake = get_output_lake(spark, lake_root)
    loads_df = read_file_stream(
        spark, Inputs(spark, data_dir).path(LOADS), LOADS_SCHEMA
    )
    scorecards.follow_latest_loads(lake, loads_df).awaitTermination()
    return scorecards.latest_load_table(lake).read()


def _read_interruptions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_file_stream(spark, Inputs(spark, data_dir).path(INTERRUPTIONS))
