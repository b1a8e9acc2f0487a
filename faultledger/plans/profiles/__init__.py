"""Profiles of the outage data before and after cleaning."""

from pyspark.sql import DataFrame, SparkSession

from faultledger.jobs.reports import union_profiles
from faultledger.operators import cleaning, durations, profiling, summaries
from faultledger.plans.inputs import Inputs
from faultledger.sources.lake import DISCLOSURES, INTERRUPTIONS
from faultledger.sources.schemas import TIME_COLUMNS


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and distinct count of every column in both raw datasets."""
    inputs = Inputs(spark, data_dir)
    datasets = {INTERRUPTIONS: inputs.records(), DISCLOSURES: inputs.disclosures()}
    return union_profiles(
        {name: profiling.column_profile(df) for name, df in datasets.items()}
    )


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count of each outage column that contains nulls."""
    return profiling.count_nulls(Inputs(spark, data_dir).records())


def raw_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each filing year, planned/unplanned label and raw cause value."""
    columns = ["disc_yr", "planned_or_unplanned", "cause"]
    records_df = Inputs(spark, data_dir).records()
    return profiling.value_frequencies(
        records_df, columns, with_null=["planned_or_unplanned"]
    )


def top_raw_causes(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent raw cause values."""
    return profiling.top_values(Inputs(spark, data_dir).records(), "cause", count)


def timestamp_preview(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Preview the earliest start and end times, to check that they were read as timestamps."""
    return profiling.preview(Inputs(spark, data_dir).records(), TIME_COLUMNS, count)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outage records that are duplicated in the raw data."""
    return profiling.duplicate_rows(Inputs(spark, data_dir).records())


def raw_company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the company scorecard from the raw data, without cleaning."""
    return profiling.raw_company_summary(Inputs(spark, data_dir).records())


def raw_industry_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean SAIDI and the best and worst company from the raw data, without cleaning."""
    return profiling.raw_industry_summary(raw_company_summary(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that cleaning drops as duplicates, drops as invalid, and retains."""
    return cleaning.cleaning_audit(Inputs(spark, data_dir).records())


def silver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range, mean duration and unplanned share of the cleaned outages."""
    return summaries.silver_summary(Inputs(spark, data_dir).outages())


def normalised_cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned outages per cause category."""
    return summaries.category_counts(Inputs(spark, data_dir).outages(categorised=True))


def duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of outage duration."""
    return durations.duration_stats(Inputs(spark, data_dir).outages())


def top_causes_per_company(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each company's most frequent fault causes."""
    return summaries.top_causes_per_company(
        Inputs(spark, data_dir).outages(categorised=True), count
    )


def monthly_trend_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault trend over every month in the data, including incomplete months."""
    return summaries.trend_over_all_months(Inputs(spark, data_dir).outages())


def duration_outliers(
    spark: SparkSession,
    data_dir: str,
    threshold_minutes: float = durations.LONG_OUTAGE_MINUTES,
) -> DataFrame:
    """Return the implausibly long outages, sorted by duration in descending order."""
    return durations.long_outages(
        Inputs(spark, data_dir).outages(categorised=True), threshold_minutes
    )
