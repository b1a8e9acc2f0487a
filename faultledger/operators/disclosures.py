"""Annual per-feeder company disclosures, and outage metrics normalised by them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import cross_company_window, total
from faultledger.operators.cleaning import faults, known
from faultledger.sources.schemas import FEEDER_KEY

DISCLOSURE_MEASURES = (
    "customers",
    "line_km",
    "asset_age_years",
    "vegetation_spend",
    "renewal_spend",
)
FILING_KEY = ["edb", "disc_yr"]
FEEDER_FILING_KEY = [*FILING_KEY, "feeder_id"]


def pivot_feeder_measures(
    disclosures: DataFrame, measures: Sequence[str] = DISCLOSURE_MEASURES
) -> DataFrame:
    """Pivot disclosures to one row per company, year and feeder, keeping the latest amount of each measure.

    A null ``submitted_at`` sorts as the oldest submission. Timestamp ties are broken by the largest amount.
    """
    measure = F.lower("measure_name")
    latest_amounts = (
        F.max(F.when(measure == name, F.struct("submitted_at", "amount")))[
            "amount"
        ].alias(name)
        for name in measures
    )
    filtered = known(disclosures, *FEEDER_FILING_KEY, "amount").filter(
        measure.isin(*measures)
    )
    return filtered.groupBy(FEEDER_FILING_KEY).agg(*latest_amounts)


def filing_coverage(records: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Report which of the two datasets each company filed per year, and count the feeders present in only one."""

    def tag_source(df: DataFrame, is_outage: bool) -> DataFrame:
        return known(df, *FILING_KEY).select(
            *FEEDER_FILING_KEY, F.lit(is_outage).alias("is_outage")
        )

    in_records = F.col("in_records")
    in_disclosures = F.col("in_disclosures")
    status = (
        F.when(F.sum(in_disclosures) == 0, "interruptions_only")
        .when(F.sum(in_records) == 0, "disclosures_only")
        .otherwise("both")
    )
    return (
        tag_source(records, True)
        .unionByName(tag_source(disclosures, False))
        .groupBy(FEEDER_FILING_KEY)
        .agg(
            F.count_if("is_outage").alias("in_records"),
            F.count_if(~F.col("is_outage")).alias("in_disclosures"),
        )
        .groupBy(FILING_KEY)
        .agg(
            F.sum(in_records).alias("interruption_rows"),
            F.sum(in_disclosures).alias("disclosure_rows"),
            status.alias("status"),
            F.count(F.when(in_disclosures == 0, F.col("feeder_id"))).alias(
                "undisclosed_feeders"
            ),
            F.count(F.when(in_records == 0, F.col("feeder_id"))).alias("quiet_feeders"),
        )
    )


def customer_weighted_benchmark(
    outages: DataFrame, feeder_measures: DataFrame
) -> DataFrame:
    """Compare each company's SAIDI per filing year with that year's average, weighted by disclosed customers."""
    customers = F.col("customers")
    saidi = F.col("total_saidi")
    year_window = cross_company_window("disc_yr")
    saidi_totals = outages.groupBy(FILING_KEY).agg(
        total("saidi_value").alias("total_saidi")
    )
    return (
        _sum_disclosed_customers(feeder_measures)
        .join(saidi_totals, FILING_KEY)
        .withColumn(
            "weighted_avg_saidi",
            F.sum(saidi * customers).over(year_window)
            / F.sum(customers).over(year_window),
        )
        .withColumn("saidi_vs_weighted", saidi - F.col("weighted_avg_saidi"))
    )


def customer_base_check(outages: DataFrame, feeder_measures: DataFrame) -> DataFrame:
    """Compare the customer count implied by each company's indices with its disclosed customer count.

    SAIFI is customers interrupted divided by customers served, so the denominator can be derived from outages that
    report both values. A ``base_ratio`` well above 1 means that the company's SAIDI and SAIFI are understated.
    """
    interrupted = F.col("customers_interrupted")
    saifi = F.col("saifi_value")
    implied_customers = (
        outages.filter((interrupted > 0) & (saifi > 0))
        .groupBy(FILING_KEY)
        .agg((F.sum(interrupted) / F.sum(saifi)).alias("implied_customers"))
    )
    joined = _sum_disclosed_customers(feeder_measures).join(
        implied_customers, FILING_KEY
    )
    return joined.withColumn(
        "base_ratio", F.col("implied_customers") / F.col("customers")
    )


def worst_served_customers(
    outages: DataFrame, feeder_measures: DataFrame, min_failures: int = 5
) -> DataFrame:
    """Count customers on feeders with at least ``min_failures`` failures, per company and filing year.

    Averages such as SAIFI mask these customers. Their share is the IEEE 1366 CEMI index, computed per feeder because
    filings have no customer-level data. Faults with the same start time count as one failure.
    """
    customers = F.col("customers")
    is_worst_served = F.col("failures") >= min_failures
    failures = (
        faults(outages)
        .groupBy(FEEDER_FILING_KEY)
        .agg(F.count_distinct("start_datetime").alias("failures"))
    )
    return (
        feeder_measures.filter(customers > 0)
        .join(failures, FEEDER_FILING_KEY, "left")
        .groupBy(FILING_KEY)
        .agg(
            F.sum(customers).alias("customers"),
            F.count_if(is_worst_served).alias("poor_feeders"),
            total(F.when(is_worst_served, customers)).alias("worst_served"),
        )
        .withColumn("worst_served_share", F.col("worst_served") / customers)
    )


def fault_rate_per_km(outages: DataFrame, feeder_measures: DataFrame) -> DataFrame:
    """Compute faults per 100 km of disclosed line, per company and filing year.

    Faults on a feeder with no disclosed length are excluded from the rate and reported as ``unmatched_faults``.
    """
    line_km = F.col("line_km")
    fault_count = F.col("count")
    line_lengths = feeder_measures.filter(line_km > 0).select(
        *FEEDER_FILING_KEY, line_km
    )
    fault_counts = faults(outages, *FILING_KEY).groupBy(FEEDER_FILING_KEY).count()
    return (
        line_lengths.join(fault_counts, FEEDER_FILING_KEY, "full")
        .groupBy(FILING_KEY)
        .agg(
            F.count(line_km).alias("feeders"),
            F.sum(line_km).alias("line_km"),
            total(F.when(line_km.isNotNull(), fault_count)).alias("faults"),
            total(F.when(line_km.isNull(), fault_count)).alias("unmatched_faults"),
        )
        .filter(F.col("feeders") > 0)
        .withColumn("faults_per_100km", 100 * F.col("faults") / line_km)
    )


def asset_age_fault_rates(
    outages: DataFrame, feeder_measures: DataFrame, cause: str = "Defective Equipment"
) -> DataFrame:
    """Compute annual equipment faults per 100 km, by disclosed feeder age in 10-year buckets."""
    age = F.col("asset_age_years")
    return (
        _with_cause_fault_counts(cause, outages, feeder_measures.filter(age >= 0))
        .groupBy((F.floor(age / 10) * 10.0).alias("age_from_years"))
        .agg(
            F.count("*").alias("feeder_years"),
            F.sum("line_km").alias("line_km"),
            F.sum("faults").alias("faults"),
        )
        .withColumn("faults_per_100km", 100 * F.col("faults") / F.col("line_km"))
        .orderBy("age_from_years")
    )


def vegetation_spend_effect(
    outages: DataFrame, feeder_measures: DataFrame, cause: str = "Vegetation"
) -> DataFrame:
    """Compute vegetation faults per 100 km in the spend year and the next, by log2 bucket of spend per km.

    Only feeders with a disclosed length in both years are included, so both rates cover the same feeders.
    """
    spend = F.col("vegetation_spend")
    next_year_window = (
        Window.partitionBy(*FEEDER_KEY).orderBy("disc_yr").rangeBetween(1, 1)
    )
    return (
        _with_cause_fault_counts(cause, outages, feeder_measures)
        .withColumns(
            {
                f"next_{name}": F.max(name).over(next_year_window)
                for name in ("line_km", "faults")
            }
        )
        .filter((spend > 0) & F.col("next_line_km").isNotNull())
        .groupBy(
            F.pow(2, F.floor(F.log2(spend / F.col("line_km")))).alias(
                "spend_per_km_from"
            )
        )
        .agg(
            F.count("*").alias("feeder_years"),
            (100 * F.sum("faults") / F.sum("line_km")).alias("faults_per_100km"),
            (100 * F.sum("next_faults") / F.sum("next_line_km")).alias(
                "next_year_faults_per_100km"
            ),
        )
        .orderBy("spend_per_km_from")
    )


def _sum_disclosed_customers(feeder_measures: DataFrame) -> DataFrame:
    """Sum disclosed ``customers`` per company and filing year."""
    return (
        feeder_measures.filter(F.col("customers") > 0)
        .groupBy(FILING_KEY)
        .agg(F.sum("customers").alias("customers"))
    )


def _with_cause_fault_counts(
    cause: str, outages: DataFrame, feeder_measures: DataFrame
) -> DataFrame:
    """Keep feeder-years with a positive line length and add ``faults``, their fault count for ``cause``."""
    fault_counts = (
        faults(outages)
        .filter(F.col("cause_normalised") == cause)
        .groupBy(FEEDER_FILING_KEY)
        .count()
    )
    joined = feeder_measures.filter(F.col("line_km") > 0).join(
        fault_counts, FEEDER_FILING_KEY, "left"
    )
    return joined.withColumn("faults", F.coalesce("count", F.lit(0)))
