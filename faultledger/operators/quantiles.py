"""Exact quantiles from value counts. Spark's built-in ``percentile`` holds a whole group's values in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.functions.rounding import to_hundredths
from faultledger.operators.running import with_running_sums

# Durations have two decimal places, so a one-hour bucket holds at most 6,000 distinct values.
BAND_MINUTES = 60


def duration_histogram(
    outages: DataFrame, keys: Sequence[str], **sums: Column
) -> DataFrame:
    """Return one row per group and duration, with ``rows``, ``running_rows`` and ``overall_rows``.

    ``sums`` are additional non-null aggregates to accumulate in the same pass over the outages.
    """
    duration = F.col("duration_minutes")
    measures = {"rows": F.count("*"), **sums}
    counts = outages.groupBy(*keys, duration).agg(
        *(aggregate.alias(name) for name, aggregate in measures.items())
    )
    return with_running_sums(
        counts, keys, duration, F.floor(duration / BAND_MINUTES), list(measures)
    )


def histogram_quantile(
    quantile: float, value: Column | str = "duration_minutes"
) -> Column:
    """Aggregate a histogram to the linearly interpolated value at position ``quantile * (n - 1)``."""
    value = F.col(value) if isinstance(value, str) else value
    target_position = (F.col("overall_rows") - 1) * quantile
    first_position = F.col("running_rows") - F.col("rows")
    lower = F.max(F.when(first_position <= F.floor(target_position), value))
    upper = F.max(F.when(first_position <= F.ceil(target_position), value))
    return lower + (upper - lower) * F.max(target_position - F.floor(target_position))


def quartile_in_hundredths(quartile: int) -> Column:
    """Aggregate a duration histogram to the exact ``quartile`` (1, 2 or 3), in hundredths of a minute."""
    return histogram_quantile(quartile / 4, to_hundredths(F.col("duration_minutes")))


def rounded_quartile(quartile: int) -> Column:
    """Aggregate a duration histogram to the given ``quartile`` in minutes, rounded half-even to two decimal places."""
    return F.rint(quartile_in_hundredths(quartile)) / 100


def histogram_total(measure: str) -> Column:
    """Aggregate a duration histogram to a measure's total, taken from its running sum at the longest duration."""
    return F.max_by(f"running_{measure}", "duration_minutes")
