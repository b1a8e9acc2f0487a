"""Aggregate and ranking expressions shared by the reliability reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from faultledger.functions.rounding import exact_sum, rounded_mean, round_exact_sum


def total(value: Column | str) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_total(value: Column | str) -> Column:
    """Aggregate: return the exact ``total``, rounded half-even to two decimal places."""
    return round_exact_sum(exact_sum(F.col(value) if isinstance(value, str) else value))


def event_count() -> Column:
    """Aggregate: count rows with a non-null identifier. Outage stages that share an identifier count separately."""
    return F.count("interruption_identifier")


def mean_duration(places: int = 2) -> Column:
    """Aggregate: return the mean outage duration in minutes."""
    return rounded_mean(F.col("duration_minutes"), places)


def cross_company_window(*partition_cols: Column | str) -> WindowSpec:
    """Return a window spanning all companies. Apply it only to rows already aggregated to company level."""
    return Window.partitionBy(*partition_cols)


def saidi_rank(*partition_cols: str) -> Column:
    """Rank companies by ``total_saidi`` descending, so 1 is the worst. Ties share a rank and leave a gap."""
    return (
        F.rank()
        .over(cross_company_window(*partition_cols).orderBy(F.desc("total_saidi")))
        .cast("long")
    )


def row_position(window: WindowSpec) -> Column:
    """Return the 1-based row number within an ordered window."""
    return F.row_number().over(window).cast("long")


def worst_company_value(value: Column | str, saidi_col: str = "total_saidi") -> Column:
    """Aggregate: return ``value`` for the company with the highest SAIDI. On ties, the name that sorts first wins."""
    return F.min_by(value, _saidi_sort_key(saidi_col))


def best_company_value(value: Column | str, saidi_col: str = "total_saidi") -> Column:
    """Aggregate: return ``value`` for the company with the lowest SAIDI. On ties, the name that sorts last wins."""
    return F.max_by(value, _saidi_sort_key(saidi_col))


def _saidi_sort_key(saidi_col: str) -> Column:
    return F.struct(-F.col(saidi_col), "edb")
