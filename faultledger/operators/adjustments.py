"""Iterative adjustments to restoration statistics.

Each operator scans the faults once, pre-aggregates them to the counts and sums it needs, and iterates on that
much smaller table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from math import inf, sqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from faultledger.functions.measures import cross_company_window
from faultledger.operators.cleaning import faults
from faultledger.operators.vocabulary import UNKNOWN_CAUSE
from faultledger.sources.datasets import create_small_dataframe
from faultledger.sources.scratch import materialise

# Inclusive upper bounds of the duration bands, in minutes; a final overflow band holds longer durations.
DURATION_BANDS = (30, 60, 180, 360)

CLIPPED_STATS_SCHEMA = (
    "cause_normalised string, faults bigint, kept bigint, rounds int, "
    "mean_minutes double, min_minutes double, max_minutes double"
)


@dataclass(frozen=True)
class _Range:
    """Clipping bounds for one cause's log durations, with a centring value close to their mean."""

    low: float = -inf
    high: float = inf
    centre: float = 0.0

    def narrowed(self, moments: Row, sigma: float) -> "_Range":
        mean_offset = moments.offset_sum / moments.kept
        variance = (moments.square_sum - moments.offset_sum * mean_offset) / (
            moments.kept - 1
        )
        mean = self.centre + mean_offset
        margin = sigma * sqrt(max(variance, 0.0))
        return _Range(max(self.low, mean - margin), min(self.high, mean + margin), mean)


def sigma_clipped_durations(outages: DataFrame, sigma: float = 3.0) -> DataFrame:
    """Compute the mean fault duration per cause after iterative sigma clipping on a log scale.

    Each iteration drops faults more than ``sigma`` standard deviations from the mean of the remaining faults;
    ``rounds`` counts the iterations that dropped any. The remaining durations always form a contiguous range, so
    each iteration is a single aggregation over the duration counts and returns one row per cause.
    """
    if sigma < 1:
        raise ValueError("clipping inside one standard deviation can drop every fault")
    counts = materialise(
        faults(outages).groupBy("cause_normalised", "duration_minutes").count()
    )
    log_mean = F.sum(F.log("duration_minutes") * F.col("count")) / F.sum("count")
    cause_stats = (
        counts.groupBy("cause_normalised").agg(F.sum("count"), log_mean).collect()
    )
    results = {
        cause: {"faults": fault_count, "kept": fault_count, "rounds": 0}
        for cause, fault_count, _ in cause_stats
    }
    pending_ranges = {cause: _Range(centre=centre) for cause, _, centre in cause_stats}

    while pending_ranges:
        ranges, pending_ranges = pending_ranges, {}
        for moments in _compute_moments_in_ranges(counts, ranges):
            cause = moments.cause_normalised
            dropped_outliers = moments.kept < results[cause]["kept"]
            results[cause].update(
                moments.asDict(), rounds=results[cause]["rounds"] + dropped_outliers
            )
            is_unclipped = ranges[cause].high == inf
            if (
                dropped_outliers or is_unclipped
            ) and moments.min_minutes < moments.max_minutes:
                pending_ranges[cause] = ranges[cause].narrowed(moments, sigma)
    return create_small_dataframe(
        outages.sparkSession, list(results.values()), CLIPPED_STATS_SCHEMA
    )


def _compute_moments_in_ranges(
    counts: DataFrame, ranges: Mapping[str, _Range]
) -> list[Row]:
    """Collect one row per cause in ``ranges`` with summary statistics for the durations within its range."""
    duration = F.col("duration_minutes")
    count = F.col("count")
    # Use a map literal instead of a join to avoid a broadcast on every iteration.
    range_map = F.map_from_arrays(
        F.lit(list(ranges)),
        F.lit([list(astuple(bounds)) for bounds in ranges.values()]),
    )
    low, high, centre = (
        F.try_element_at(range_map, "cause_normalised")[index] for index in range(3)
    )
    offset = F.log(duration) - centre
    return (
        counts.filter(F.log(duration).between(low, high))
        .groupBy("cause_normalised")
        .agg(
            F.sum(count).alias("kept"),
            F.sum(count * offset).alias("offset_sum"),
            F.sum(count * offset * offset).alias("square_sum"),
            (F.sum(count * duration) / F.sum(count)).alias("mean_minutes"),
            F.min(duration).alias("min_minutes"),
            F.max(duration).alias("max_minutes"),
        )
        .collect()
    )


def cause_adjusted_restoration(outages: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each company's fault duration relative to the industry, both raw and adjusted for cause mix.

    Log duration is modelled as a cause effect plus a company effect, fitted by backfitting on one row per
    company and cause. A factor of 1.2 means 20% longer.
    """
    fault_count = F.col("faults")

    def mean_residual(other_effect: Column, *partition_columns: str) -> Column:
        window = cross_company_window(*partition_columns)
        return F.sum(F.col("log_sum") - fault_count * other_effect).over(
            window
        ) / F.sum(fault_count).over(window)

    fitted = (
        faults(outages, "edb")
        .groupBy("edb", "cause_normalised")
        .agg(
            F.count("*").alias("faults"),
            F.sum(F.log("duration_minutes")).alias("log_sum"),
        )
        .withColumns(
            {"overall_mean": mean_residual(F.lit(0.0)), "company_effect": F.lit(0.0)}
        )
    )
    for _ in range(iterations):
        fitted = fitted.withColumn(
            "cause_effect", mean_residual(F.col("company_effect"), "cause_normalised")
        )
        fitted = fitted.withColumn(
            "company_effect", mean_residual(F.col("cause_effect"), "edb")
        )
    return fitted.groupBy("edb").agg(
        F.sum(fault_count).alias("faults"),
        F.exp(F.sum("log_sum") / F.sum(fault_count) - F.max("overall_mean")).alias(
            "raw_factor"
        ),
        F.exp(F.max("company_effect")).alias("adjusted_factor"),
    )


def reallocate_unknown_causes(
    outages: DataFrame, iterations: int = 20, bands: Sequence[float] = DURATION_BANDS
) -> DataFrame:
    """Estimate how many of each company's unknown-cause faults belong to each known cause, based on duration.

    Industry-wide faults with a known cause give each cause a likelihood per duration band. Each company's cause
    mix is then fitted to the band counts of its unknown-cause faults by expectation maximisation, within one row.
    """
    band_index = sum(
        (F.col("duration_minutes") > upper_bound).cast("int") for upper_bound in bands
    )
    band_indices = range(len(bands) + 1)
    band_counts = F.array(*(F.count_if(band_index == index) for index in band_indices))
    is_unknown = F.col("cause_normalised") == UNKNOWN_CAUSE
    # One row per known cause across all companies, plus one row per company for its unknown-cause faults.
    histograms = materialise(
        faults(outages, "edb")
        .groupBy("cause_normalised", F.when(is_unknown, F.col("edb")).alias("edb"))
        .agg(band_counts.alias("in_bands"), F.count("*").alias("faults"))
    )
    likelihoods = F.transform(
        "in_bands", lambda count: (count + 1) / (F.col("faults") + len(band_indices))
    )
    cause_entry = F.struct("cause_normalised", likelihoods.alias("likelihoods"))
    known_causes = histograms.filter(~is_unknown).agg(
        F.sort_array(F.collect_list(cause_entry))
    )

    weights = F.aggregate(
        F.array_repeat(F.lit(0), iterations),
        F.transform("causes", lambda _: F.lit(1.0)),
        lambda acc, _: _update_cause_weights(
            acc, F.col("causes.likelihoods"), F.col("in_bands")
        ),
    )
    return (
        histograms.filter(is_unknown)
        .withColumn("causes", known_causes.scalar())
        .select(
            "edb", F.col("causes.cause_normalised"), weights.alias("estimated_faults")
        )
        .select("edb", F.inline(F.arrays_zip("cause_normalised", "estimated_faults")))
    )


def _update_cause_weights(
    weights: Column, likelihoods: Column, band_counts: Column
) -> Column:
    """Run one EM step, allocating each band's faults to causes in proportion to weight times likelihood."""

    def accumulate_band(totals: Column, band: Column) -> Column:
        scores = F.zip_with(
            weights,
            likelihoods,
            lambda weight, band_likelihoods: weight * band_likelihoods[band],
        )
        return F.aggregate(
            scores,
            F.lit(0.0),
            lambda acc, score: acc + score,
            lambda score_sum: F.zip_with(
                totals,
                scores,
                lambda acc, score: acc + band_counts[band] * score / score_sum,
            ),
        )

    band_indices = F.sequence(F.lit(0), F.size(band_counts) - 1)
    return F.aggregate(
        band_indices, F.transform(weights, lambda _: F.lit(0.0)), accumulate_band
    )
