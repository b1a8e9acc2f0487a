"""Break down each company's SAIDI by cause, month and subnetwork."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import cross_company_window, total
from faultledger.functions.periods import (
    FULL_YEAR_DAYS,
    days_covered,
    month_label,
    month_number,
    reporting_year,
    utc_date,
)
from faultledger.operators.cleaning import faults, known
from faultledger.session import partitions_for
from faultledger.sources.scratch import materialise


def reliability_cube(outages: DataFrame) -> DataFrame:
    """Aggregate faults by company, cause and month with all subtotals; rolled-up dimensions are null.

    An exact distinct feeder count requires computing every subtotal per feeder first. A feeder has at most one row
    per company, cause and month, so it is safe to partition by feeder. Unlike ``cube``, exploding the grouping sets
    preserves that partitioning and avoids shuffling eight times the rows. Each task holds all subtotals for its
    feeders, so the faults are materialised and counted first to scale the partition count with the input.
    """
    dimensions = ["edb", "cause_normalised", "month"]
    sums = [
        F.sum(name).alias(name)
        for name in ("faults", "total_saidi", "total_saifi", "minutes")
    ]
    masked_dimensions = {
        name: F.when(F.getbit("level", F.lit(bit)) == 1, F.col(name))
        for bit, name in enumerate(dimensions)
    }
    grouping_set_count = 2 ** len(dimensions)
    with_month = faults(outages, "edb").withColumn(
        "month", month_number("start_datetime")
    )
    facts = materialise(
        with_month.select(
            *dimensions, "feeder_id", "saidi_value", "saifi_value", "duration_minutes"
        )
    )
    return (
        facts.groupBy(*dimensions, "feeder_id")
        .agg(
            F.count("*").alias("faults"),
            total("saidi_value").alias("total_saidi"),
            total("saifi_value").alias("total_saifi"),
            F.sum("duration_minutes").alias("minutes"),
        )
        .repartition(
            partitions_for(facts.sparkSession, facts.count() * grouping_set_count),
            "feeder_id",
        )
        .withColumn("level", F.explode(F.lit(list(range(grouping_set_count)))))
        .withColumns(masked_dimensions)
        .groupBy(*dimensions, "feeder_id")
        .agg(*sums)
        .groupBy(dimensions)
        .agg(F.count("feeder_id").alias("feeders"), *sums)
        .select(
            "edb",
            "cause_normalised",
            F.when(F.col("month").isNotNull(), month_label(F.col("month"))).alias(
                "month"
            ),
            "faults",
            "feeders",
            "total_saidi",
            "total_saifi",
            (F.col("minutes") / F.col("faults")).alias("avg_duration_minutes"),
        )
    )


def saidi_gap_by_cause(outages: DataFrame) -> DataFrame:
    """Compute each company's SAIDI gap to the industry average by cause. Missing causes are filled with 0."""
    cause = F.col("cause_normalised")
    saidi = F.col("company_saidi")
    return (
        known(outages, "edb")
        .groupBy("edb", cause)
        .agg(total("saidi_value").alias("saidi"))
        .withColumn("all_causes", F.collect_set(cause).over(cross_company_window()))
        .groupBy("edb", "all_causes")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(cause, "saidi"))).alias(
                "by_cause"
            )
        )
        .withColumn("cause_normalised", F.explode("all_causes"))
        .withColumn(
            "company_saidi", F.coalesce(F.try_element_at("by_cause", cause), F.lit(0.0))
        )
        .withColumn(
            "industry_avg_saidi",
            F.avg(saidi).over(cross_company_window("cause_normalised")),
        )
        .withColumn("saidi_gap", saidi - F.col("industry_avg_saidi"))
        .drop("all_causes", "by_cause")
    )


def cause_mix_shift(outages: DataFrame) -> DataFrame:
    """Measure the drift in each company's fault cause distribution between consecutive reporting years.

    ``shift`` is the total variation distance between the two distributions. A large value often means that the
    company changed how it classifies causes; ``rising_cause`` is the cause whose share grew the most.

    ``is_significant`` is true only if the data fully covers both years, so that no season is missing, and a
    chi-squared test finds the distributions different at the 1% level.
    """
    year = F.col("reporting_year")
    count = F.col("count")
    prev_count = F.col("count_before")
    prev_year_window = Window.partitionBy("edb").orderBy(year).rangeBetween(-1, -1)
    year_total = F.col("faults").cast("double")
    prev_total = F.col("faults_before").cast("double")
    share_delta = count / year_total - prev_count / prev_total
    day = utc_date("start_datetime")
    date_range = F.min("first_day").over(cross_company_window()), F.max(
        "last_day"
    ).over(cross_company_window())
    missing_causes_term = (prev_total - F.sum(prev_count)) * year_total / prev_total
    chi_squared = (
        F.sum(share_delta**2 * year_total * prev_total / (count + prev_count))
        + missing_causes_term
    )
    degrees_of_freedom = F.count_if(prev_count == 0) + F.max("causes_before") - 1
    is_comparable = F.least("days_before", "days_covered") >= FULL_YEAR_DAYS
    return (
        known(outages, "edb")
        .groupBy(
            "edb",
            reporting_year(month_number("start_datetime")).alias("reporting_year"),
            "cause_normalised",
            "is_unplanned",
        )
        .agg(
            F.count("*").alias("count"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
        .withColumns(
            {
                "days_before": days_covered(year - 1, *date_range),
                "days_covered": days_covered(year, *date_range),
            }
        )
        .transform(faults)
        .withColumns(
            {
                "faults": F.sum(count).over(Window.partitionBy("edb", year)),
                "faults_before": F.sum(count).over(prev_year_window),
                "causes_before": F.count(count).over(prev_year_window),
                "count_before": F.coalesce(
                    F.max(count).over(
                        prev_year_window.partitionBy("edb", "cause_normalised")
                    ),
                    F.lit(0),
                ),
            }
        )
        .transform(known, "faults_before")
        .groupBy("edb", year, "days_before", "days_covered", "faults_before", "faults")
        .agg(
            total(F.when(share_delta > 0, share_delta)).alias("shift"),
            F.min(F.when(share_delta > 0, F.struct(-share_delta, "cause_normalised")))[
                "cause_normalised"
            ].alias("rising_cause"),
            (is_comparable & _is_significant(chi_squared, degrees_of_freedom)).alias(
                "is_significant"
            ),
        )
    )


def _is_significant(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Test a chi-squared statistic at the 1% level using the Wilson-Hilferty approximation."""
    variance = F.try_divide(F.lit(2 / 9), degrees_of_freedom)
    critical_value = (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(0.99) * F.sqrt(variance)) ** 3
    )
    return F.coalesce(chi_squared > critical_value, F.lit(False))


def subnetwork_scorecard(outages: DataFrame) -> DataFrame:
    """Compute each subnetwork's outage count, SAIDI, share and rank within its company, and top fault cause.

    Outages with a null subnetwork form their own group. Subnetwork cardinality grows with the data, so the ranking
    window sorts only a company's distinct outage counts, of which there are at most sqrt(2n) for n outages.
    """
    top_cause = F.min(
        F.when(F.col("faults") > 0, F.struct(-F.col("faults"), "cause_normalised"))
    )
    subnetworks = materialise(
        known(outages, "edb")
        .groupBy("edb", "subnetwork", "cause_normalised")
        .agg(
            F.count("*").alias("outages"),
            F.count_if("is_unplanned").alias("faults"),
            total("saidi_value").alias("saidi"),
        )
        .groupBy("edb", "subnetwork")
        .agg(
            F.sum("outages").alias("outages"),
            F.sum("saidi").alias("total_saidi"),
            top_cause["cause_normalised"].alias("top_cause"),
        )
    )
    company_window = Window.partitionBy("edb")
    running_subnetwork_count = F.sum("areas").over(
        company_window.orderBy(F.desc("outages"))
    )
    ranks = (
        subnetworks.groupBy("edb", "outages")
        .agg(F.count("*").alias("areas"), F.sum("total_saidi").alias("saidi"))
        .withColumn("outage_rank", running_subnetwork_count - F.col("areas") + 1)
        .withColumn("company_saidi", F.sum("saidi").over(company_window))
    )
    return subnetworks.join(ranks, ["edb", "outages"]).select(
        "edb",
        "subnetwork",
        "outages",
        "total_saidi",
        F.try_divide("total_saidi", "company_saidi").alias("company_share"),
        "outage_rank",
        "top_cause",
    )
