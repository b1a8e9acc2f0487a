"""Measure how concentrated each company's SAIDI is in its largest outages.

To avoid sorting all of a company's outages, values are aggregated into coarse bands. Only the bands where the
running sum crosses a target are expanded into individual values.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.operators.cleaning import known
from faultledger.operators.running import with_running_sums
from faultledger.sources.scratch import materialise

# Bands per doubling of the value. Coarse bands locate the targets; fine bands distribute the sort within them.
COARSE_BANDS = 32
FINE_BANDS = 2**18

# Floating-point tolerance: a running sum within this fraction of the total from its target counts as reaching it.
SUM_TOLERANCE = 1e-13

# Bands this close to a target are also expanded, in case a different summation order moves the target into them.
BAND_MARGIN = 1e-9


def saidi_concentration(
    outages: DataFrame, percents: Sequence[int] = (50, 80)
) -> DataFrame:
    """Compute the minimum number of outages that account for each given percentage of a company's positive SAIDI."""
    value = F.col("saidi_value")
    row_count = F.col("rows")
    total_saidi = F.col("overall_saidi")
    positive_saidi = materialise(
        known(outages, "edb").filter(value > 0).select("edb", value)
    )
    running_totals = with_running_sums(
        _build_saidi_histogram(positive_saidi, percents),
        ["edb"],
        value.desc(),
        _log_band_index(value, FINE_BANDS),
        ["rows", "saidi"],
    )

    def min_outages_to_reach(percent: int) -> Column:
        excess_saidi = F.col("running_saidi") - total_saidi * (
            percent / 100 - SUM_TOLERANCE
        )
        excess_rows = F.least(F.floor(excess_saidi / value), row_count - 1)
        return F.min(F.when(excess_saidi >= 0, F.col("running_rows") - excess_rows))

    return running_totals.groupBy("edb").agg(
        F.sum(row_count).alias("outages"),
        F.max(total_saidi).alias("total_saidi"),
        *(
            min_outages_to_reach(percent).alias(f"outages_for_{percent}")
            for percent in percents
        ),
        F.max(value / total_saidi).alias("largest_share"),
    )


def _build_saidi_histogram(
    positive_saidi: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Aggregate ``rows`` and ``saidi`` per distinct value in bands near a target, and per band elsewhere.

    An unexpanded band is represented by its maximum ``saidi_value``.
    """
    value = F.col("saidi_value")
    company_window = Window.partitionBy("edb")
    running_saidi = F.sum("saidi").over(company_window.orderBy("band"))
    total_saidi = F.sum("saidi").over(company_window)
    share_before = (running_saidi - F.col("saidi")) / total_saidi
    share_after = running_saidi / total_saidi
    contains_target = (
        F.lit(percent / 100).between(
            share_before - BAND_MARGIN, share_after + BAND_MARGIN
        )
        for percent in percents
    )
    banded = positive_saidi.withColumn("band", _log_band_index(value, COARSE_BANDS))
    bands = materialise(
        banded.groupBy("edb", "band")
        .agg(
            F.max(value).alias("saidi_value"),
            F.count("*").alias("rows"),
            F.sum(value).alias("saidi"),
        )
        .withColumn("is_opened", reduce(or_, contains_target))
    )
    value_counts = (
        banded.join(bands.filter("is_opened"), ["edb", "band"], "left_semi")
        .groupBy("edb", value)
        .agg(F.count("*").alias("rows"))
        .withColumn("saidi", value * F.col("rows"))
    )
    return value_counts.unionByName(
        bands.filter(~F.col("is_opened")).select(value_counts.columns)
    )


def _log_band_index(value: Column, bands_per_doubling: int) -> Column:
    """Return a log-scale band index that increases as the value decreases."""
    return F.floor(-F.log2(value) * bands_per_doubling)
