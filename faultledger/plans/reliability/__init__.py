"""Detailed company reliability metrics: over time, by cause and area, and normalised by network size."""

from pyspark.sql import DataFrame, SparkSession

from faultledger.operators import (
    breakdowns,
    concentration,
    disclosures,
    durations,
    trends,
)
from faultledger.plans.inputs import Inputs, get_output_lake
from faultledger.sources.scratch import materialise


def annual_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company scorecard per reporting year, with year-over-year changes."""
    return trends.annual_scorecard(Inputs(spark, data_dir).outages())


def reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SAIDI, SAIFI, CAIDI (mean restoration time) and ASAI (availability) per company and reporting year."""
    return trends.reliability_indices(Inputs(spark, data_dir).outages())


def rolling_saidi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly unplanned SAIDI, with trailing twelve-month and year-to-date totals."""
    return trends.rolling_saidi(Inputs(spark, data_dir).outages())


def prorated_monthly_saidi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate outage minutes and SAIDI across the months that each outage spans."""
    return trends.prorated_monthly_saidi(Inputs(spark, data_dir).outages())


def major_event_normalised_saidi(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the major event days to the lake, and return each company's SAIDI with and without them."""
    days_df = materialise(
        trends.classify_major_event_days(Inputs(spark, data_dir).outages())
    )
    get_output_lake(spark, lake_root).report("major_event_days").replace(
        trends.major_event_days(days_df)
    )
    return trends.normalised_saidi(days_df)


def reliability_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company-years whose unplanned SAIDI or SAIFI, excluding major event days, exceeds the regulatory limit."""
    inputs = Inputs(spark, data_dir)
    return trends.limit_breaches(inputs.outages(), inputs.limits())


def regional_storm_days(
    spark: SparkSession, data_dir: str, min_companies: int = 2
) -> DataFrame:
    """Find major event days shared by multiple companies, which suggest weather rather than poor maintenance."""
    return trends.regional_storm_days(
        trends.classify_major_event_days(Inputs(spark, data_dir).outages()),
        min_companies,
    )


def reliability_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate faults into a cube over company, cause and month, including all subtotals."""
    return breakdowns.reliability_cube(
        Inputs(spark, data_dir).outages(categorised=True)
    )


def saidi_gap_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each company's gap to the industry average SAIDI by cause."""
    return breakdowns.saidi_gap_by_cause(
        Inputs(spark, data_dir).outages(categorised=True)
    )


def cause_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the year-over-year shift in each company's fault cause mix, and the cause it shifted towards."""
    return breakdowns.cause_mix_shift(Inputs(spark, data_dir).outages(categorised=True))


def saidi_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest outages that account for 50% and 80% of each company's SAIDI."""
    return concentration.saidi_concentration(Inputs(spark, data_dir).outages())


def subnetwork_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's SAIDI by subnetwork, with share, rank and top fault cause."""
    return breakdowns.subnetwork_scorecard(
        Inputs(spark, data_dir).outages(categorised=True)
    )


def restoration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact restoration-time percentiles and faults restored within set thresholds, per company and cause."""
    return durations.restoration_profile(
        Inputs(spark, data_dir).outages(categorised=True)
    )


def peer_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find faults that lasted far longer than is typical for the same company and cause."""
    return durations.peer_duration_outliers(
        Inputs(spark, data_dir).outages(categorised=True)
    )


def customer_weighted_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's annual SAIDI with the industry average weighted by disclosed customer count."""
    inputs = Inputs(spark, data_dir)
    return disclosures.customer_weighted_benchmark(
        inputs.outages(), inputs.figures("customers")
    )


def worst_served_customers(
    spark: SparkSession, data_dir: str, min_failures: int = 5
) -> DataFrame:
    """Compute the share of each company's customers whose feeder failed repeatedly within a year."""
    inputs = Inputs(spark, data_dir)
    return disclosures.worst_served_customers(
        inputs.outages(), inputs.figures("customers"), min_failures
    )


def fault_rate_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute faults per 100 km of disclosed line length, per company and year."""
    inputs = Inputs(spark, data_dir)
    return disclosures.fault_rate_per_km(inputs.outages(), inputs.figures("line_km"))


def asset_age_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equipment faults per 100 km by feeder age, to show whether older lines fail more often."""
    inputs = Inputs(spark, data_dir)
    measures_df = inputs.figures("line_km", "asset_age_years")
    return disclosures.asset_age_fault_rates(
        inputs.outages(categorised=True), measures_df
    )


def vegetation_spend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vegetation faults per 100 km in the spending year and the following year, by spend per km."""
    inputs = Inputs(spark, data_dir)
    measures_df = inputs.figures("line_km", "vegetation_spend")
    return disclosures.vegetation_spend_effect(
        inputs.outages(categorised=True), measures_df
    )
