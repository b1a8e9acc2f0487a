"""Stratified sampling and bootstrap resampling of outages.

Randomness comes from a seeded hash of each outage's content, never from ``rand()``, so results are deterministic
regardless of file order, partitioning or task retries.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.rows import row_hash
from faultledger.operators.cleaning import known, get_source_columns

STRATUM_KEY = ["edb", "cause_normalised"]

# Replicates summed per aggregation row; a much larger batch would exceed Spark's codegen size limits.
REPLICATES_PER_PANEL = 20

# The Poisson(1) CDF at 0 to 11, scaled to the range of a signed 64-bit hash.
POISSON_CDF_THRESHOLDS = [
    int(probability * 2**64) - 2**63
    for probability in accumulate(
        math.exp(-1) / math.factorial(count) for count in range(12)
    )
]


def audit_sample(outages: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a stratified sample of ``size`` outages per company and cause, or all of them if there are fewer.

    ``weight`` is the number of outages that each sampled row represents. Each task keeps only its ``size`` lowest
    hashes per stratum, so a large stratum is never shuffled in full to one task.
    """
    output_columns = ["interruption_identifier", "start_datetime", "duration_minutes"]
    population = known(outages, "edb")
    stratum_window = Window.partitionBy(STRATUM_KEY).orderBy("ticket", *output_columns)
    sampled = (
        population.select(
            *STRATUM_KEY, *output_columns, _seeded_record_hash(outages, seed)
        )
        .withColumn("sample_no", F.row_number().over(stratum_window))
        .filter(F.col("sample_no") <= size)
    )
    stratum_sizes = population.groupBy(STRATUM_KEY).agg(
        F.count("*").alias("stratum_rows")
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return sampled.join(stratum_sizes, STRATUM_KEY).select(
        *STRATUM_KEY,
        "sample_no",
        "stratum_rows",
        weight.alias("weight"),
        *output_columns
    )


def saidi_confidence_intervals(
    outages: DataFrame, replicates: int = 200, seed: int = 0
) -> DataFrame:
    """Return each company's SAIDI with its Poisson bootstrap standard error and 95% confidence interval.

    Each replicate gives every outage a Poisson(1) weight, so all replicates are weighted sums computed in
    one pass. ``replicates`` is rounded up to a multiple of ``REPLICATES_PER_PANEL``.
    """
    if replicates < 2:
        raise ValueError("an interval needs at least two replicates")
    saidi = F.col("saidi")
    panel_ids = F.lit(list(range(math.ceil(replicates / REPLICATES_PER_PANEL))))
    replicate_sums = (
        F.sum(saidi * _poisson_from_hash(F.xxhash64("ticket", "panel", F.lit(index))))
        for index in range(REPLICATES_PER_PANEL)
    )
    return (
        known(outages, "edb")
        .select(
            "edb",
            F.coalesce("saidi_value", F.lit(0.0)).alias("saidi"),
            _seeded_record_hash(outages, seed),
        )
        .withColumn("panel", F.explode(panel_ids))
        .groupBy("edb", "panel")
        .agg(F.sum(saidi).alias("saidi"), F.array(*replicate_sums).alias("replicates"))
        .select("edb", saidi, F.explode("replicates").alias("replicate"))
        .groupBy("edb")
        .agg(
            F.max(saidi).alias("total_saidi"),
            F.stddev_samp("replicate").alias("std_error"),
            F.percentile("replicate", 0.025).alias("lower_saidi"),
            F.percentile("replicate", 0.975).alias("upper_saidi"),
        )
    )


def _seeded_record_hash(outages: DataFrame, seed: int) -> Column:
    """Return a pseudorandom hash that depends only on the seed and the record's source columns."""
    return row_hash(get_source_columns(outages), seed).alias("ticket")


def _poisson_from_hash(uniform_hash: Column) -> Column:
    """Map a uniform 64-bit hash to a Poisson(1) count by inverse transform sampling."""
    count = F.when(uniform_hash < POISSON_CDF_THRESHOLDS[0], 0)
    for value, threshold in enumerate(POISSON_CDF_THRESHOLDS[1:], start=1):
        count = count.when(uniform_hash < threshold, value)
    return count.otherwise(len(POISSON_CDF_THRESHOLDS))
