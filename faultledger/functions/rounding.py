"""Half-even rounding that detects ties on the decimal value rather than its floating-point approximation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trillion values below this limit sum without decimal overflow. Larger and infinite values are summed
# separately as doubles.
_MAX_EXACT_MAGNITUDE = 1e7
_EXACT_DECIMAL_TYPE = "decimal(25,18)"


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round half-even to ``places`` decimals: 2.675 gives 2.68 even though its double is slightly smaller.

    Floating-point error can push a sum of doubles to either side of a tie, so round an ``exact_sum`` instead.
    """
    # Adding zero normalises -0.0 to 0.0.
    return F.bround(value, places) + 0.0


def exact_sum(value: Column, weight: Column | None = None) -> Column:
    """Aggregate: sum the values as decimals of scale 18, optionally multiplied by an integer ``weight``.

    The sum is independent of row order. Returns a struct with the decimal sum in ``exact`` and the sum of
    out-of-range values in ``beyond``.
    """
    is_exact = F.abs(value) < _MAX_EXACT_MAGNITUDE
    exact_part = F.when(is_exact, value.cast(_EXACT_DECIMAL_TYPE))
    overflow_part = F.when(~is_exact, value)
    if weight is not None:
        exact_part = exact_part * weight.cast("decimal(12,0)")
        overflow_part = overflow_part * weight
    return _sum_parts(exact_part, overflow_part)


def merge_exact_sums(partial_sums: Column) -> Column:
    """Aggregate: merge partial ``exact_sum`` results into one."""
    return _sum_parts(partial_sums["exact"], partial_sums["beyond"])


def exact_sum_to_double(sum_struct: Column) -> Column:
    """Convert an ``exact_sum`` result to the nearest double."""
    return sum_struct["exact"].cast("double") + sum_struct["beyond"]


def round_exact_sum(sum_struct: Column) -> Column:
    """Convert an ``exact_sum`` result to a double, rounded half-even to two decimal places."""
    inexact = round_half_even(exact_sum_to_double(sum_struct))
    return F.when(
        sum_struct["beyond"] == 0, F.bround(sum_struct["exact"], 2).cast("double")
    ).otherwise(inexact)


def _sum_parts(exact_part: Column, overflow_part: Column) -> Column:
    parts = {"exact": exact_part, "beyond": overflow_part}
    return F.struct(
        *(F.coalesce(F.sum(part), F.lit(0)).alias(name) for name, part in parts.items())
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int = 3) -> Column:
    """Divide two integers and round half-even. Returns null if the denominator is zero."""
    return _from_scaled_units(
        F.rint(F.try_divide(numerator * 10.0**places, denominator)), places
    )


def to_hundredths(value: Column) -> Column:
    """Scale a two-decimal value to whole hundredths, which can be summed without floating-point error."""
    return F.rint(value * 100)


def rounded_mean(value: Column, places: int = 2) -> Column:
    """Aggregate: return the exact mean of two-decimal values, rounded half-even."""
    return rounded_ratio(F.sum(to_hundredths(value)), F.count(value) * 100, places)


def _from_scaled_units(units: Column, places: int) -> Column:
    return units / 10.0**places + 0.0
