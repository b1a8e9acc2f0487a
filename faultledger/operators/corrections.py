"""Correct two data quality issues that make companies rank better than they should in the league table.

A mistyped company name is treated as a separate company with very little SAIDI, and a company that reports null
SAIDI gets a total of zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import cross_company_window, saidi_rank, total
from faultledger.functions.rounding import (
    exact_sum,
    to_hundredths,
    merge_exact_sums,
    round_half_even,
    rounded_ratio,
    round_exact_sum,
)
from faultledger.functions.text import fold
from faultledger.operators.cleaning import known


def company_name_variants(records: DataFrame) -> DataFrame:
    """Find company names that differ from a more frequent name only in case or surrounding whitespace."""
    return (
        known(records, "edb")
        .groupBy("edb")
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                "usual_edb": _canonical_variant_value("edb"),
                "usual_row_count": _canonical_variant_value("row_count"),
            }
        )
        .filter(F.col("edb") != F.col("usual_edb"))
    )


def corrected_league_table(
    outages: DataFrame, max_duration_minutes: float = 10_000
) -> DataFrame:
    """Rank companies from worst to best, with name variants merged and null SAIDI imputed.

    ``estimated_saidi`` imputes an outage's SAIDI as SAIFI times duration; ``unrated_outages`` have neither index.
    A duration above ``max_duration_minutes`` is probably a mistyped date, so these ``implausible_outages`` are
    imputed using the mean of the company's plausible durations, falling back to the industry mean.
    ``filed_rank`` is the rank of the company's canonical name in the uncorrected table.
    """
    is_missing_saidi = F.col("saidi_value").isNull()
    saifi = F.col("saifi_value")
    duration = F.col("duration_minutes")
    is_plausible = duration <= max_duration_minutes

    def mean_plausible_duration(*partition_columns: Column) -> Column:
        window = cross_company_window(*partition_columns)
        return F.try_divide(
            F.sum("plausible_units").over(window), F.sum("plausible").over(window) * 100
        )

    variant_totals = (
        known(outages, "edb")
        .groupBy("edb")
        .agg(
            F.count("*").alias("row_count"),
            exact_sum(F.col("saidi_value")).alias("filed"),
            exact_sum(
                F.when(is_missing_saidi & is_plausible, saifi), to_hundredths(duration)
            ).alias("estimated_units"),
            total(F.when(is_missing_saidi & ~is_plausible, saifi)).alias(
                "implausible_saifi"
            ),
            F.count_if(is_missing_saidi & ~is_plausible & saifi.isNotNull()).alias(
                "implausible"
            ),
            F.count_if(is_missing_saidi & saifi.isNull()).alias("unrated"),
            F.count_if(is_plausible).alias("plausible"),
            total(F.when(is_plausible, to_hundredths(duration))).alias(
                "plausible_units"
            ),
        )
        .withColumn("total_saidi", round_exact_sum(F.col("filed")))
        .withColumn("filed_rank", saidi_rank())
        .withColumn(
            "typical",
            F.coalesce(
                mean_plausible_duration(fold("edb")),
                mean_plausible_duration(),
                F.lit(0),
            ),
        )
    )
    merged_sum = merge_exact_sums(F.col("estimated_units"))
    imputed_hundredths = (
        merged_sum["exact"]
        + merged_sum["beyond"]
        + F.sum(F.col("implausible_saifi") * F.col("typical")) * 100
    )
    return (
        variant_totals.withColumns(
            {
                "edb": _canonical_variant_value("edb"),
                "filed_rank": _canonical_variant_value("filed_rank"),
            }
        )
        .groupBy("edb", "filed_rank")
        .agg(
            round_exact_sum(merge_exact_sums(F.col("filed"))).alias("filed_saidi"),
            rounded_ratio(F.rint(imputed_hundredths), F.lit(100), 2).alias(
                "estimated_saidi"
            ),
            F.sum("unrated").alias("unrated_outages"),
            F.sum("implausible").alias("implausible_outages"),
        )
        .withColumn(
            "total_saidi",
            round_half_even(F.col("filed_saidi") + F.col("estimated_saidi")),
        )
        .withColumn("saidi_rank", saidi_rank())
        .orderBy("saidi_rank", "edb")
    )


def _canonical_variant_value(column: str) -> Column:
    """Return ``column`` from the variant with the highest ``row_count``, ties broken by name. Expects one row per name."""
    return F.first(column).over(
        cross_company_window(fold("edb")).orderBy(F.desc("row_count"), "edb")
    )
