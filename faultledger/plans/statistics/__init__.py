"""Robust, approximate and resampled statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultledger.operators import adjustments, estimates, sampling
from faultledger.plans.inputs import Inputs, get_output_lake


def duration_sigma_clipping(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Compute the mean fault duration per cause after removing outliers by iterative sigma clipping."""
    return adjustments.sigma_clipped_durations(
        Inputs(spark, data_dir).outages(categorised=True), deviations
    )


def cause_adjusted_restoration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's restoration time, adjusted for its cause mix."""
    return adjustments.cause_adjusted_restoration(
        Inputs(spark, data_dir).outages(categorised=True)
    )


def unknown_cause_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reallocate each company's unknown-cause faults to their likely causes."""
    return adjustments.reallocate_unknown_causes(
        Inputs(spark, data_dir).outages(categorised=True)
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate duration quartiles and 99th percentile per company."""
    return estimates.approx_duration_quantiles(Inputs(spark, data_dir).outages())


def approx_distinct_outages(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store monthly sketches, and use them to estimate distinct outage and feeder counts per month and overall."""
    sketch_table = get_output_lake(spark, lake_root).report("monthly_sketches")
    sketch_table.replace(estimates.monthly_sketches(Inputs(spark, data_dir).records()))
    monthly_df = estimates.estimate_distinct_counts(sketch_table.read(), F.col("month"))
    return monthly_df.unionByName(
        estimates.estimate_distinct_counts(sketch_table.read(), F.lit("all"))
    )


def approx_frequent_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw cause values (heavy hitters) in bounded memory."""
    return estimates.frequent_causes(Inputs(spark, data_dir).records())


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of outages, stratified by company and cause, for manual review."""
    return sampling.audit_sample(
        Inputs(spark, data_dir).outages(categorised=True), size, seed
    )


def saidi_confidence_intervals(
    spark: SparkSession, data_dir: str, replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Compute a bootstrap confidence interval for each company's SAIDI."""
    return sampling.saidi_confidence_intervals(
        Inputs(spark, data_dir).outages(), replicates, seed
    )
