"""Company reliability trends: annual, monthly and rolling metrics, and major event day normalisation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import (
    cross_company_window,
    event_count,
    worst_company_value,
    rounded_total,
    saidi_rank,
    total,
)
from faultledger.functions.periods import (
    DAY,
    MINUTE,
    days_covered,
    elapsed_time,
    month_label,
    month_number,
    month_start,
    reporting_year,
    utc_date,
)
from faultledger.functions.rounding import (
    exact_sum,
    merge_exact_sums,
    round_half_even,
    exact_sum_to_double,
)
from faultledger.operators.cleaning import faults, known

# Standard deviation multiplier from the IEEE 1366 "2.5 beta" method for major event days.
MAJOR_EVENT_DEVIATIONS = 2.5


def annual_scorecard(outages: DataFrame) -> DataFrame:
    """Build the scorecard per company and reporting year of outage start, with year-over-year SAIDI change."""
    previous_year_window = (
        Window.partitionBy("edb").orderBy("reporting_year").rangeBetween(-1, -1)
    )
    saidi = F.col("total_saidi")
    return (
        known(outages, "edb")
        .groupBy(
            "edb",
            reporting_year(month_number("start_datetime")).alias("reporting_year"),
        )
        .agg(
            event_count().alias("total_events"),
            rounded_total("saidi_value").alias("total_saidi"),
            rounded_total("saifi_value").alias("total_saifi"),
            rounded_total(F.when(F.col("is_unplanned"), F.col("saidi_value"))).alias(
                "unplanned_saidi"
            ),
        )
        .withColumn("saidi_rank", saidi_rank("reporting_year"))
        .withColumn(
            "saidi_change",
            round_half_even(saidi - F.max(saidi).over(previous_year_window)),
        )
    )


def reliability_indices(outages: DataFrame) -> DataFrame:
    """Compute the IEEE 1366 customer reliability indices per company and reporting year.

    CAIDI is the average restoration time for an interrupted customer. It uses only outages with non-null SAIDI and
    SAIFI, since a missing value in either would bias the ratio. ASAI is the fraction of time supply was available
    over ``days_covered``: the days of the year between the first and last outage across all companies.
    """
    saidi = F.col("saidi_value")
    saifi = F.col("saifi_value")
    start_date = utc_date("start_datetime")
    has_both_indices = saidi.isNotNull() & saifi.isNotNull()
    date_range = F.min("first_day").over(cross_company_window()), F.max(
        "last_day"
    ).over(cross_company_window())
    return (
        known(outages, "edb")
        .groupBy(
            "edb",
            reporting_year(month_number("start_datetime")).alias("reporting_year"),
        )
        .agg(
            F.sum(saidi).alias("saidi"),
            F.sum(saifi).alias("saifi"),
            F.try_divide(
                F.sum(F.when(has_both_indices, saidi)),
                F.sum(F.when(has_both_indices, saifi)),
            ).alias("caidi"),
            F.min(start_date).alias("first_day"),
            F.max(start_date).alias("last_day"),
        )
        .withColumn("days_covered", days_covered(F.col("reporting_year"), *date_range))
        .withColumn(
            "asai", 1 - F.col("saidi") / (F.col("days_covered") * (DAY / MINUTE))
        )
        .drop("first_day", "last_day")
    )


def rolling_saidi(outages: DataFrame) -> DataFrame:
    """Compute each company's unplanned SAIDI for every month in the data, with trailing and year-to-date sums.

    The trailing sum is null until twelve months are available.
    """
    month = F.col("month")
    company_window = Window.partitionBy("edb")
    trailing_sum = F.sum("monthly_saidi").over(
        company_window.orderBy(month).rowsBetween(-11, 0)
    )
    ytd_window = Window.partitionBy("edb", reporting_year(month)).orderBy(month)
    return (
        faults(outages, "edb")
        .groupBy("edb", month_number("start_datetime").alias("month"))
        .agg(total("saidi_value").alias("saidi"))
        .withColumn("first_month", F.min(month).over(cross_company_window()))
        .withColumn("last_month", F.max(month).over(cross_company_window()))
        .groupBy("edb", "first_month", "last_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, "saidi"))).alias(
                "by_month"
            )
        )
        .withColumn("month", F.explode(F.sequence("first_month", "last_month")))
        .withColumn(
            "monthly_saidi", F.coalesce(F.try_element_at("by_month", month), F.lit(0.0))
        )
        .select(
            "edb",
            month_label(month).alias("month"),
            "monthly_saidi",
            F.when(month - F.col("first_month") >= 11, trailing_sum).alias(
                "trailing_12_saidi"
            ),
            F.sum("monthly_saidi").over(ytd_window).alias("year_to_date_saidi"),
        )
    )


def prorated_monthly_saidi(outages: DataFrame) -> DataFrame:
    """Compute outage minutes and SAIDI per company and month, prorating each outage across the months it spans.

    Each outage is split into its first month (head), its last month (tail) and the full months between. Outages
    with the same first and last month are pre-aggregated before the explode, so a mistyped year fans out one row only.
    """
    start = F.col("start_datetime")
    end = F.col("end_datetime")
    month = F.col("month")
    first_month = F.col("first_month")
    last_month = F.col("last_month")
    head_minutes = elapsed_time(
        start, F.least(end, month_start(first_month + 1)), MINUTE
    )
    tail_minutes = elapsed_time(month_start(last_month), end, MINUTE)
    saidi_per_minute = F.col("saidi_value") / elapsed_time(start, end, MINUTE)
    span_totals = (
        known(outages, "edb")
        .withColumn("first_month", month_number(start))
        .withColumn(
            "last_month", month_number(F.timestamp_micros(F.unix_micros(end) - 1))
        )
        .groupBy("edb", first_month, last_month)
        .agg(
            F.count("*").alias("outages"),
            total(saidi_per_minute).alias("saidi_per_minute"),
            total(head_minutes).alias("head_minutes"),
            total(head_minutes * saidi_per_minute).alias("head_saidi"),
            total(tail_minutes).alias("tail_minutes"),
            total(tail_minutes * saidi_per_minute).alias("tail_saidi"),
        )
    )

    def prorate_to_month(measure: str, rate_column: str) -> Column:
        return (
            F.when(month == first_month, F.col(f"head_{measure}"))
            .when(month == last_month, F.col(f"tail_{measure}"))
            .otherwise(
                F.col(rate_column)
                * elapsed_time(month_start(month), month_start(month + 1), MINUTE)
            )
        )

    return (
        span_totals.withColumn("month", F.explode(F.sequence(first_month, last_month)))
        .groupBy("edb", month)
        .agg(
            F.sum("outages").alias("outages"),
            F.sum(prorate_to_month("minutes", rate_column="outages")).alias(
                "outage_minutes"
            ),
            F.sum(prorate_to_month("saidi", rate_column="saidi_per_minute")).alias(
                "prorated_saidi"
            ),
        )
        .withColumn("month", month_label(month))
    )


def classify_major_event_days(
    outages: DataFrame,
    num_stddevs: float = MAJOR_EVENT_DEVIATIONS,
    **extra_aggregates: Column,
) -> DataFrame:
    """Compute each company's unplanned SAIDI per UTC day, with its major event ``threshold`` and ``is_major`` flag.

    Daily SAIDI is roughly log-normal, so the threshold is ``num_stddevs`` standard deviations above the mean in
    log space. It is null unless the company has at least two distinct positive daily values. ``extra_aggregates``
    are also computed over each day's faults.
    """
    company_window = Window.partitionBy("edb")
    positive_saidi = F.when(F.col("saidi") > 0, F.col("saidi"))
    has_variance = F.min(positive_saidi).over(company_window) < F.max(
        positive_saidi
    ).over(company_window)
    log_mean = F.avg(F.log(positive_saidi)).over(company_window)
    log_stddev = F.stddev_samp(F.log(positive_saidi)).over(company_window)
    return (
        faults(outages, "edb")
        .groupBy("edb", utc_date("start_datetime").alias("event_date"))
        .agg(
            total("saidi_value").alias("saidi"),
            *(expr.alias(name) for name, expr in extra_aggregates.items()),
        )
        .withColumn(
            "threshold",
            F.when(has_variance, F.exp(log_mean + num_stddevs * log_stddev)),
        )
        .withColumn(
            "is_major", F.coalesce(F.col("saidi") > F.col("threshold"), F.lit(False))
        )
    )


def major_event_days(classified_days: DataFrame) -> DataFrame:
    """Filter the output of ``classify_major_event_days`` to major event days."""
    return classified_days.filter("is_major").select(
        "edb", "event_date", "saidi", "threshold"
    )


def regional_storm_days(
    classified_days: DataFrame, min_companies: int = 2
) -> DataFrame:
    """Return major event dates shared by at least ``min_companies`` companies, with the worst-affected company."""
    return (
        major_event_days(classified_days)
        .groupBy("event_date")
        .agg(
            F.count("*").alias("companies"),
            F.avg("saidi").alias("mean_saidi"),
            worst_company_value("edb", "saidi").alias("worst_edb"),
            F.max("saidi").alias("worst_saidi"),
        )
        .filter(F.col("companies") >= min_companies)
    )


def normalised_saidi(classified_days: DataFrame) -> DataFrame:
    """Sum each company's unplanned SAIDI overall, on major event days, and excluding major event days."""
    saidi = F.col("saidi")
    is_major = F.col("is_major")
    return classified_days.groupBy("edb").agg(
        F.max("threshold").alias("threshold"),
        F.count_if(is_major).alias("major_days"),
        total(saidi).alias("total_saidi"),
        total(F.when(is_major, saidi)).alias("major_saidi"),
        total(F.when(~is_major, saidi)).alias("normalised_saidi"),
    )


def limit_breaches(outages: DataFrame, limits: DataFrame) -> DataFrame:
    """Return company-years whose unplanned SAIDI or SAIFI, excluding major event days, exceeds the regulatory limit.

    If a year has multiple limits, the strictest applies. Sums are exact, so a total equal to the limit is never
    flagged as a breach.
    """
    indices = ("saidi", "saifi")
    join_keys = ["edb", "reporting_year"]
    is_major = F.col("is_major")
    classified_days = classify_major_event_days(
        outages,
        **{f"{index}_sum": exact_sum(F.col(f"{index}_value")) for index in indices},
    )
    normalised_totals = (
        exact_sum_to_double(
            merge_exact_sums(F.when(~is_major, F.col(f"{index}_sum")))
        ).alias(f"normalised_{index}")
        for index in indices
    )
    strictest_limits = limits.groupBy(join_keys).agg(
        *(F.min(f"{index}_limit").alias(f"{index}_limit") for index in indices)
    )
    breach_flags = {
        f"{index}_breach": F.coalesce(
            F.col(f"normalised_{index}") > F.col(f"{index}_limit"), F.lit(False)
        )
        for index in indices
    }
    return (
        classified_days.groupBy(
            "edb", F.year(F.add_months("event_date", 9)).alias("reporting_year")
        )
        .agg(F.count_if(is_major).alias("major_days"), *normalised_totals)
        .join(strictest_limits, join_keys)
        .withColumns(breach_flags)
        .filter(F.col("saidi_breach") | F.col("saifi_breach"))
    )
