"""Data quality checks per company: rule violations, SAIDI reconciliation, identifier conflicts and unknown causes."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.periods import month_number, reporting_year
from faultledger.functions.rounding import rounded_ratio
from faultledger.functions.rows import quoted_col
from faultledger.operators.cleaning import (
    count_duplicates,
    faults,
    has_valid_duration,
    has_planning_label,
    known,
)
from faultledger.operators.dashboard import UNKNOWN_SHARE_LIMIT
from faultledger.operators.skew import route_by_key_size
from faultledger.operators.vocabulary import UNKNOWN_CAUSE, with_mapped_category
from faultledger.sources.schemas import OUTAGE_KEY


def filing_rules() -> dict[str, Column]:
    """Map each validation rule to a predicate that is true when a record violates it, and is never null."""
    violations = {
        "missing_identifier": F.coalesce("interruption_identifier", F.lit("")) == "",
        "invalid_duration": ~has_valid_duration(),
        "missing_saidi": F.col("saidi_value").isNull(),
        "negative_saidi": F.col("saidi_value") < 0,
        "odd_label": ~has_planning_label("planned") & ~has_planning_label("unplanned"),
        "wrong_year": F.col("disc_yr")
        != reporting_year(month_number("start_datetime")),
    }
    return {rule: predicate.eqNullSafe(True) for rule, predicate in violations.items()}


def company_quality_report(records: DataFrame) -> DataFrame:
    """Count raw rows, duplicates and distinct rows violating each rule, per company (including null)."""
    rules = filing_rules()
    return (
        count_duplicates(records)
        .withColumns(rules)
        .groupBy("edb")
        .agg(
            F.sum("copies").alias("raw_rows"),
            F.sum(F.col("copies") - 1).alias("duplicate_rows"),
            *(F.count_if(rule).alias(rule) for rule in rules),
            F.count_if(~reduce(or_, map(F.col, rules))).alias("passing_rows"),
        )
    )


def saidi_reconciliation(records: DataFrame) -> DataFrame:
    """Break down each company's raw SAIDI into duplicates, invalid durations, unplanned outages and other outages."""
    saidi = F.col("saidi_value")
    is_valid = has_valid_duration()
    is_unplanned = has_planning_label("unplanned")
    return (
        count_duplicates(known(records, "edb"))
        .groupBy("edb")
        .agg(
            total(saidi * F.col("copies")).alias("raw_saidi"),
            total(F.when(F.col("copies") > 1, saidi * (F.col("copies") - 1))).alias(
                "duplicate_saidi"
            ),
            total(F.when(~is_valid, saidi)).alias("invalid_saidi"),
            total(F.when(is_valid & is_unplanned, saidi)).alias("unplanned_saidi"),
            total(F.when(is_valid & ~is_unplanned, saidi)).alias("other_saidi"),
        )
    )


def identifier_conflicts(records: DataFrame) -> DataFrame:
    """Find identifiers that a company used for multiple distinct records, and list the columns that differ."""

    def name_if_differing(name: str) -> Column:
        column = quoted_col(name)
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return F.when(is_partly_null | (F.min(column) != F.max(column)), name)

    def find_conflicts(df: DataFrame) -> DataFrame:
        differing_columns = (
            name_if_differing(name) for name in df.columns if name not in OUTAGE_KEY
        )
        return (
            df.distinct()
            .groupBy(*OUTAGE_KEY)
            .agg(
                F.count("*").alias("distinct_rows"),
                F.concat_ws(",", *differing_columns).alias("differing_columns"),
                F.min("start_datetime").alias("first_start"),
                F.max("end_datetime").alias("last_end"),
            )
            .filter(F.col("distinct_rows") > 1)
        )

    def find_conflicts_with_prefilter(df: DataFrame) -> DataFrame:
        # Every step reuses one shuffle on the outage key, and the many unique identifiers are filtered out first.
        with_key_counts = df.withColumn(
            "_uses", F.count("*").over(Window.partitionBy(*OUTAGE_KEY))
        )
        return find_conflicts(with_key_counts.filter(F.col("_uses") > 1).drop("_uses"))

    return route_by_key_size(
        known(records, *OUTAGE_KEY),
        OUTAGE_KEY,
        ordinary=find_conflicts_with_prefilter,
        hot=find_conflicts,
    )


def unknown_cause_audit(
    outages: DataFrame,
    vocabulary: DataFrame,
    alert_threshold: float = UNKNOWN_SHARE_LIMIT,
) -> DataFrame:
    """Count each company's unknown-cause faults by reason, alerting when their share exceeds ``alert_threshold``."""
    cause = F.col("cause")
    mapped_category = F.col("listed_category")
    unknown_count = (
        F.col("missing_cause") + F.col("declared_unknown") + F.col("unlisted_cause")
    )
    return (
        with_mapped_category(faults(outages, "edb"), vocabulary, "listed_category")
        .groupBy("edb")
        .agg(
            F.count("*").alias("faults"),
            F.count_if(cause.isNull()).alias("missing_cause"),
            F.count_if(mapped_category == UNKNOWN_CAUSE).alias("declared_unknown"),
            F.count_if(cause.isNotNull() & mapped_category.isNull()).alias(
                "unlisted_cause"
            ),
        )
        .withColumn("unknown_share", rounded_ratio(unknown_count, F.col("faults")))
        .withColumn("alert", F.col("unknown_share") > alert_threshold)
    )
