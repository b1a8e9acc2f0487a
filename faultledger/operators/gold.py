"""Gold-layer reporting tables: company performance, cause breakdown and monthly trend."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import (
    cross_company_window,
    event_count,
    mean_duration,
    rounded_total,
    saidi_rank,
)
from faultledger.functions.periods import Period, month_label, month_number
from faultledger.functions.rounding import (
    exact_sum,
    to_hundredths,
    merge_exact_sums,
    round_half_even,
    rounded_ratio,
    round_exact_sum,
)
from faultledger.operators.cleaning import faults, known
from faultledger.operators.quantiles import (
    histogram_total,
    duration_histogram,
    rounded_quartile,
)

# The last complete April-to-March year in the published data, and the default period of the monthly trend.
REPORTING_YEAR = 2025
REPORTING_PERIOD = Period.reporting_year(REPORTING_YEAR)


def company_totals(outages: DataFrame) -> DataFrame:
    """Aggregate SAIDI, SAIFI, event counts and the latest outage start per company. Supports streaming input."""
    return (
        known(outages, "edb")
        .groupBy("edb")
        .agg(
            rounded_total("saidi_value").alias("total_saidi"),
            rounded_total("saifi_value").alias("total_saifi"),
            event_count().alias("total_events"),
            F.count_if("is_unplanned").alias("unplanned_events"),
            F.max("start_datetime").alias("latest_start"),
        )
    )


def with_benchmarks(totals: DataFrame) -> DataFrame:
    """Add the unplanned rate, industry average SAIDI, difference from that average and rank to company totals.

    The average is the unweighted mean of the rounded totals. The rate divides unplanned rows by rows with an
    identifier, so it can exceed 1, and is null for a company that reports no identifiers.
    """
    saidi = F.col("total_saidi")
    industry_window = cross_company_window()
    avg_saidi = rounded_ratio(
        F.sum(to_hundredths(saidi)).over(industry_window),
        F.count("*").over(industry_window) * 100,
        2,
    )
    return totals.withColumns(
        {
            "unplanned_rate": rounded_ratio(
                F.col("unplanned_events"), F.col("total_events")
            ),
            "industry_avg_saidi": avg_saidi,
            "saidi_vs_avg": round_half_even(saidi - avg_saidi),
            "saidi_rank": saidi_rank(),
        }
    )


def company_performance(outages: DataFrame) -> DataFrame:
    """Build each company's scorecard over all dates, including planned work, ordered by worst SAIDI first."""
    index_cols = ("saidi_value", "saifi_value")
    sum_fields = ("exact", "beyond")
    sums = {
        f"{name}_{field}": exact_sum(F.col(name))[field]
        for name in index_cols
        for field in sum_fields
    }
    counts = {
        "rows": F.count_if("is_duration"),
        "events": event_count(),
        "unplanned": F.count_if("is_unplanned"),
    }
    exploded = _split_duration_and_measure_rows(
        known(outages, "edb"), "interruption_identifier", "is_unplanned", *index_cols
    )
    histogram = duration_histogram(exploded, ["edb"], **counts, **sums)

    def sum_index(name: str) -> Column:
        return round_exact_sum(
            F.struct(
                *(
                    histogram_total(f"{name}_{field}").alias(field)
                    for field in sum_fields
                )
            )
        )

    duration_sum = F.sum(to_hundredths(F.col("duration_minutes")) * F.col("rows"))
    totals = histogram.groupBy("edb").agg(
        sum_index("saidi_value").alias("total_saidi"),
        sum_index("saifi_value").alias("total_saifi"),
        histogram_total("events").alias("total_events"),
        histogram_total("unplanned").alias("unplanned_events"),
        rounded_ratio(duration_sum, F.sum("rows") * 100, 2).alias(
            "avg_duration_minutes"
        ),
        rounded_quartile(2).alias("median_duration_minutes"),
    )
    return with_benchmarks(totals).orderBy("saidi_rank", "edb")


def _split_duration_and_measure_rows(
    outages: DataFrame, *measure_cols: str
) -> DataFrame:
    """Explode each outage into an ``is_duration`` row with null ``measure_cols`` and a row holding those measures.

    The duration histogram then aggregates the measures into one row per company, sorted before its durations, which
    avoids shuffling exact sums for every distinct duration. A separate aggregation would scan the outages twice.
    """
    is_duration = F.col("is_duration")
    duration = F.col("duration_minutes")
    return outages.withColumn("is_duration", F.explode(F.lit([True, False]))).select(
        "edb",
        is_duration,
        # Negative durations sort before the per-company row, so their measure rows keep the duration in order to be
        # included in the running totals.
        F.when(is_duration | (duration < 0), duration).alias("duration_minutes"),
        *(F.when(~is_duration, F.col(name)).alias(name) for name in measure_cols),
    )


def cause_totals(outages: DataFrame) -> DataFrame:
    """Aggregate event count, mean duration and the ``exact_sum`` of SAIDI per company, cause and ``is_unplanned``."""
    return (
        known(outages, "edb")
        .groupBy("edb", "cause_normalised", "is_unplanned")
        .agg(
            event_count().alias("event_count"),
            exact_sum(F.col("saidi_value")).alias("saidi"),
            mean_duration().alias("avg_duration_minutes"),
        )
    )


def company_saidi(totals: DataFrame) -> DataFrame:
    """Roll up the output of ``cause_totals`` to ``total_saidi`` per company."""
    return totals.groupBy("edb").agg(
        round_exact_sum(merge_exact_sums(F.col("saidi"))).alias("total_saidi")
    )


def cause_breakdown(outages: DataFrame) -> DataFrame:
    """Rank each company's fault causes by event count over all dates, with each cause's share of events."""
    return rank_causes(cause_totals(outages))


def rank_causes(totals: DataFrame) -> DataFrame:
    """Build the cause breakdown from the output of ``cause_totals``."""
    company_window = Window.partitionBy("edb")
    saidi = round_exact_sum(F.col("saidi")).alias("total_saidi")
    return (
        faults(totals)
        .select("edb", "cause_normalised", "event_count", saidi, "avg_duration_minutes")
        .withColumn(
            "cause_rank",
            F.rank().over(company_window.orderBy(F.desc("event_count"))).cast("long"),
        )
        .withColumn("total_unplanned", F.sum("event_count").over(company_window))
        .withColumn(
            "cause_share", rounded_ratio(F.col("event_count"), F.col("total_unplanned"))
        )
        .orderBy("edb", "cause_rank", "cause_normalised")
    )


def monthly_totals(outages: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Aggregate faults by UTC start month within ``period``, without sorting. Supports streaming input.

    Months with no faults are omitted. Faults with a null company count in every metric but ``companies_affected``.
    """
    return (
        faults(outages)
        .filter(period.contains(F.col("start_datetime")))
        .groupBy(month_number("start_datetime").alias("month"))
        .agg(
            event_count().alias("total_events"),
            rounded_total("saidi_value").alias("total_saidi"),
            mean_duration().alias("avg_duration_minutes"),
            # Streaming does not support exact count_distinct, and this set is bounded by the number of companies.
            F.size(F.collect_set("edb")).cast("long").alias("companies_affected"),
        )
        .withColumn("month", month_label(F.col("month")))
    )


def monthly_trend(outages: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Return ``monthly_totals`` sorted by month."""
    return monthly_totals(outages, period).orderBy("month")
