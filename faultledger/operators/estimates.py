"""Approximate aggregations in bounded memory, using sketches built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.functions.periods import month_label, month_number
from faultledger.operators.cleaning import known

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2**14 registers give distinct counts a standard error of 0.8%, using at most 16 kB per sketch.
DISTINCT_SKETCH_BITS = 14

# Number of counters in the top-k sketch; the count error is below 0.05% of all rows.
MAX_TRACKED_ITEMS = 10_000

# Scan-task sketches are first merged into this many groups, so that no single task has to read them all.
SKETCH_MERGE_PARTITIONS = 512


def approx_duration_quantiles(
    outages: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute the exact outage count and approximate duration percentiles per company."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        "duration_minutes", probabilities, QUANTILE_ACCURACY
    )
    return (
        known(outages, "edb")
        .groupBy("edb")
        .agg(
            F.count("*").alias("outages"),
            *(
                estimates[i].alias(f"p{percentile}_minutes")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def monthly_sketches(records: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of identifiers and feeders, per company and start month."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), DISTINCT_SKETCH_BITS
        )

    return (
        known(records, "edb", "start_datetime")
        .groupBy("edb", month_number("start_datetime").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            build_sketch("interruption_identifier").alias("outage_sketch"),
            build_sketch("feeder_id").alias("feeder_sketch"),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def estimate_distinct_counts(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimate distinct outages and feeders per company and ``period``, any expression over the ``month`` column."""
    return sketches.groupBy("edb", period.alias("period")).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("outage_sketch")).alias("approx_outages"),
        F.hll_sketch_estimate(F.hll_union_agg("feeder_sketch")).alias("approx_feeders"),
    )


def frequent_causes(records: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the raw cause values whose estimated share of all non-null causes is at least ``min_share``.

    Allowing for sketch error, the default reports every value above 1% and none below 0.5%.
    """
    if not 1 / MAX_TRACKED_ITEMS <= min_share <= 1:
        raise ValueError(f"min_share must lie between {1 / MAX_TRACKED_ITEMS} and 1")
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("cause"), F.lit(MAX_TRACKED_ITEMS)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(MAX_TRACKED_ITEMS)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(1 / min_share))
    )
    return (
        known(records, "cause")
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_PARTITIONS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        # Without a grouping key, Spark would also run the merge on empty partitions, where it fails.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(top_k).alias("cause", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * min_share)
    )
