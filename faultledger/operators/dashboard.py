"""Queries over the gold tables for the reliability dashboard.

``performance`` is the company scorecard and ``breakdown`` is the cause breakdown, either stored or freshly computed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import (
    cross_company_window,
    best_company_value,
    worst_company_value,
    row_position,
)
from faultledger.functions.text import format_decimal, percent_label
from faultledger.operators.vocabulary import UNKNOWN_CAUSE

# Alert threshold for the share of a company's faults with an unknown cause.
UNKNOWN_SHARE_LIMIT = 0.10


def headline_metrics(performance: DataFrame) -> DataFrame:
    """Return the company count, industry average SAIDI, and the best and worst companies with their gaps to it."""
    return performance.agg(
        F.count("*").alias("companies"),
        F.max("industry_avg_saidi").alias("industry_avg_saidi"),
        best_company_value("edb").alias("best_edb"),
        F.abs(best_company_value("saidi_vs_avg")).alias("best_gap"),
        worst_company_value("edb").alias("worst_edb"),
        worst_company_value("saidi_vs_avg").alias("worst_gap"),
    ).filter(F.col("companies") > 0)


def league_table(performance: DataFrame) -> DataFrame:
    """Return companies from worst to best with a performance label. Exactly average is labelled as better."""
    label = F.when(F.col("saidi_vs_avg") > 0, "Worse than average").otherwise(
        "Better than average"
    )
    return performance.select(
        "edb",
        "total_saidi",
        "total_events",
        "unplanned_rate",
        "saidi_vs_avg",
        "saidi_rank",
        label.alias("performance"),
        row_position(
            cross_company_window().orderBy(F.desc("total_saidi"), "edb")
        ).alias("row_order"),
    ).orderBy("row_order")


def company_causes(breakdown: DataFrame, company: str) -> DataFrame:
    """Return the fault causes for one company. The name must match exactly."""
    company_breakdown = breakdown.filter(F.col("edb") == company)
    return company_breakdown.select(
        "cause_normalised", "event_count", "cause_share", "total_saidi"
    )


def worst_company_causes(performance: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Return the worst company's fault causes, ordered by descending share."""
    worst_company = performance.agg(worst_company_value("edb").alias("edb"))
    return (
        breakdown.join(worst_company, "edb")
        .select("edb", "cause_normalised", "event_count", "total_saidi", "cause_share")
        .withColumn("share_label", percent_label(F.col("cause_share")))
        .orderBy(F.desc("cause_share"), "cause_normalised")
    )


def dominant_cause(worst_causes: DataFrame) -> DataFrame:
    """Return the most frequent cause from ``worst_company_causes``, with a summary sentence in ``insight``."""
    insight = F.format_string(
        "At %s the leading cause of faults is %s, with %s of them and %s SAIDI minutes.",
        "edb",
        "cause_normalised",
        F.coalesce(percent_label(F.col("cause_share"), 1), F.lit("an unknown share")),
        format_decimal(F.col("total_saidi"), 2),
    )
    top_cause = worst_causes.orderBy(F.desc("cause_share"), "cause_normalised").limit(1)
    return top_cause.select(
        "edb",
        "cause_normalised",
        "cause_share",
        "total_saidi",
        insight.alias("insight"),
    )


def unknown_cause_alert(
    worst_causes: DataFrame, threshold: float = UNKNOWN_SHARE_LIMIT
) -> DataFrame:
    """Return one row if the unknown-cause share in ``worst_company_causes`` exceeds ``threshold``, otherwise none."""
    should_alert = (F.col("cause_normalised") == UNKNOWN_CAUSE) & (
        F.col("cause_share") > threshold
    )
    return worst_causes.filter(should_alert).select(
        "edb", F.col("cause_share").alias("unknown_share")
    )
