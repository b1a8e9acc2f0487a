"""Exact outage duration distributions and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.rounding import to_hundredths, round_half_even, rounded_ratio
from faultledger.operators.cleaning import faults
from faultledger.operators.quantiles import (
    histogram_total,
    duration_histogram,
    quartile_in_hundredths,
    histogram_quantile,
    rounded_quartile,
)
from faultledger.sources.scratch import materialise

LONG_OUTAGE_MINUTES = 10_000
RESTORATION_TARGET_MINUTES = {"within_1h": 60, "within_3h": 180, "within_24h": 1440}
PEER_GROUP_KEY = ["edb", "cause_normalised"]


def duration_stats(outages: DataFrame) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, min, max and quartiles of all durations."""
    duration = F.col("duration_minutes")
    row_count = total("rows")
    histogram = duration_histogram(outages, [], units=total(to_hundredths(duration)))
    deviation = duration - F.col("overall_units") / F.col("overall_rows") / 100
    variance = F.try_divide(F.sum(F.col("rows") * deviation * deviation), row_count - 1)
    return histogram.agg(
        row_count.alias("row_count"),
        rounded_ratio(histogram_total("units"), row_count * 100, 2).alias(
            "mean_minutes"
        ),
        round_half_even(F.sqrt(variance)).alias("std_minutes"),
        F.min(duration).alias("min_minutes"),
        *(
            rounded_quartile(quartile).alias(f"p{25 * quartile}_minutes")
            for quartile in (1, 2, 3)
        ),
        F.max(duration).alias("max_minutes"),
    )


def long_outages(
    outages: DataFrame, threshold_minutes: float = LONG_OUTAGE_MINUTES
) -> DataFrame:
    """Return outages strictly longer than the threshold, longest first, with the total outlier count on each row."""
    outliers = materialise(
        outages.filter(F.col("duration_minutes") > threshold_minutes).select(
            "edb",
            "start_datetime",
            "end_datetime",
            "duration_minutes",
            "cause_normalised",
        )
    )
    with_count = outliers.withColumn(
        "outlier_count", outliers.agg(F.count("*")).scalar()
    )
    return with_count.orderBy(F.desc("duration_minutes"), "start_datetime", "edb")


def restoration_profile(outages: DataFrame) -> DataFrame:
    """Compute exact fault duration percentiles and counts within each restoration target, per company and cause."""
    restored_counts = (
        total(F.when(F.col("duration_minutes") <= minutes, F.col("rows"))).alias(name)
        for name, minutes in RESTORATION_TARGET_MINUTES.items()
    )
    return (
        duration_histogram(faults(outages, "edb"), PEER_GROUP_KEY)
        .groupBy(PEER_GROUP_KEY)
        .agg(
            F.sum("rows").alias("faults"),
            *(
                histogram_quantile(percentile / 100).alias(f"p{percentile}_minutes")
                for percentile in (50, 90, 99)
            ),
            *restored_counts,
        )
    )


def peer_duration_outliers(outages: DataFrame, min_peers: int = 20) -> DataFrame:
    """Return faults whose duration is a high outlier for their company and cause.

    The threshold is Tukey's outer fence, Q3 + 3 * IQR. Groups with fewer than ``min_peers`` faults
    are skipped.
    """
    candidates = materialise(
        faults(outages, "edb").select(
            *PEER_GROUP_KEY,
            "interruption_identifier",
            "start_datetime",
            "duration_minutes",
        )
    )
    upper_fence = (
        quartile_in_hundredths(3)
        + 3 * (quartile_in_hundredths(3) - quartile_in_hundredths(1))
    ) / 100
    thresholds = materialise(
        duration_histogram(candidates, PEER_GROUP_KEY)
        .filter(F.col("overall_rows") >= min_peers)
        .groupBy(PEER_GROUP_KEY)
        .agg(upper_fence.alias("fence_minutes"))
    )
    return candidates.join(thresholds, PEER_GROUP_KEY).filter(
        F.col("duration_minutes") > F.col("fence_minutes")
    )
