"""Summary statistics of cleaned outages, for reviewing a silver snapshot before building gold from it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import (
    cross_company_window,
    mean_duration,
    row_position,
    rounded_total,
)
from faultledger.functions.periods import month_label, month_number, utc_date
from faultledger.functions.rounding import rounded_ratio
from faultledger.operators.cleaning import faults, known


def silver_summary(outages: DataFrame) -> DataFrame:
    """Summarise outages in one row: counts, date range, mean duration and unplanned share."""
    return outages.agg(
        F.count("*").alias("total_records"),
        F.count_distinct("edb").alias("companies"),
        utc_date(F.min("start_datetime")).alias("first_date"),
        utc_date(F.max("start_datetime")).alias("last_date"),
        mean_duration(places=1).alias("avg_duration_minutes"),
        F.count_if("is_unplanned").alias("unplanned_events"),
        rounded_ratio(F.count_if("is_unplanned"), F.count("*")).alias(
            "unplanned_share"
        ),
    )


def category_counts(outages: DataFrame) -> DataFrame:
    """Count outages per cause category, most frequent first."""
    return (
        outages.groupBy("cause_normalised")
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "row_order",
            row_position(Window.orderBy(F.desc("row_count"), "cause_normalised")),
        )
        .orderBy("row_order")
    )


def saidi_by_company(outages: DataFrame) -> DataFrame:
    """Return each company's total SAIDI across all dates, highest first."""
    return (
        known(outages, "edb")
        .groupBy("edb")
        .agg(rounded_total("saidi_value").alias("total_saidi"))
        .withColumn(
            "row_order",
            row_position(cross_company_window().orderBy(F.desc("total_saidi"), "edb")),
        )
        .orderBy("row_order")
    )


def top_causes_per_company(outages: DataFrame, top_n: int = 3) -> DataFrame:
    """Return at most ``top_n`` fault causes per company, ranked by frequency with ties broken by name."""
    frequency_window = Window.partitionBy("edb").orderBy(
        F.desc("count"), "cause_normalised"
    )
    return (
        faults(outages, "edb")
        .groupBy("edb", "cause_normalised")
        .count()
        .withColumn("row_order", row_position(frequency_window))
        .filter(F.col("row_order") <= top_n)
        .orderBy("edb", "row_order")
    )


def trend_over_all_months(outages: DataFrame) -> DataFrame:
    """Aggregate faults by UTC start month, including partial months. ``events`` excludes null companies."""
    return (
        faults(outages)
        .groupBy(month_number("start_datetime").alias("month"))
        .agg(
            F.count("edb").alias("events"),
            rounded_total("saidi_value").alias("total_saidi"),
            mean_duration().alias("avg_duration"),
        )
        .withColumn("month", month_label(F.col("month")))
        .orderBy("month")
    )
