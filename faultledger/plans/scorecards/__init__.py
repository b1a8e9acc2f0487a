"""Gold tables and the dashboard queries over them, computed without writing to the lake."""

from pyspark.sql import DataFrame, SparkSession

from faultledger.functions.periods import Period
from faultledger.operators import dashboard, gold
from faultledger.operators.cleaning import with_processed_at
from faultledger.plans.inputs import Inputs
from faultledger.sources.scratch import materialise


def company_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's SAIDI, SAIFI, event counts, durations, gap to the industry average and rank."""
    return with_processed_at(
        gold.company_performance(Inputs(spark, data_dir).outages()), "gold"
    )


def cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fault count, SAIDI, mean duration, rank and share per company and cause."""
    return with_processed_at(
        gold.cause_breakdown(Inputs(spark, data_dir).outages(categorised=True)), "gold"
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, year: int = gold.REPORTING_YEAR
) -> DataFrame:
    """Compute the fault count, SAIDI, mean duration and companies affected per month of a reporting year."""
    return with_processed_at(
        gold.monthly_trend(
            Inputs(spark, data_dir).outages(), Period.reporting_year(year)
        ),
        "gold",
    )


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies from worst to best, labelling each as better or worse than the industry average."""
    totals_df = gold.company_totals(Inputs(spark, data_dir).outages())
    return dashboard.league_table(gold.with_benchmarks(totals_df))


def company_cause_drilldown(
    spark: SparkSession, data_dir: str, company: str = "Brindlemere Lines"
) -> DataFrame:
    """Return the fault cause breakdown for one company."""
    breakdown_df = gold.cause_breakdown(
        Inputs(spark, data_dir).outages(categorised=True)
    )
    return dashboard.company_causes(breakdown_df, company)


def worst_company_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst-performing company's fault causes, sorted by share in descending order."""
    totals_df = materialise(
        gold.cause_totals(Inputs(spark, data_dir).outages(categorised=True))
    )
    return dashboard.worst_company_causes(
        gold.company_saidi(totals_df), gold.rank_causes(totals_df)
    )


def dominant_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the worst-performing company's most frequent fault cause."""
    return dashboard.dominant_cause(worst_company_causes(spark, data_dir))


def unknown_cause_alert(
    spark: SparkSession, data_dir: str, limit: float = dashboard.UNKNOWN_SHARE_LIMIT
) -> DataFrame:
    """Return an alert row if the worst-performing company's share of unknown-cause faults exceeds ``limit``."""
    return dashboard.unknown_cause_alert(worst_company_causes(spark, data_dir), limit)
