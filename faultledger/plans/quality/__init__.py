"""Data quality checks on the companies' filings, and maintenance of the cause vocabulary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultledger.jobs.silver import reclassify
from faultledger.operators import (
    corrections,
    disclosures,
    double_entries,
    filings,
    quality,
    vocabulary,
)
from faultledger.plans.inputs import PUBLICATION_DAY, Inputs, get_output_lake


def company_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each filing rule, per company."""
    return quality.company_quality_report(Inputs(spark, data_dir).records())


def saidi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's raw SAIDI and the amounts removed with duplicates and invalid durations."""
    return quality.saidi_reconciliation(Inputs(spark, data_dir).records())


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misspelled company names, which the scorecards count as separate companies."""
    return corrections.company_name_variants(Inputs(spark, data_dir).records())


def corrected_league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the league table with misspelled company names merged and missing SAIDI imputed from SAIFI."""
    return corrections.corrected_league_table(Inputs(spark, data_dir).outages())


def customer_base_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customer count implied by each company's SAIFI with its disclosed count."""
    inputs = Inputs(spark, data_dir)
    return disclosures.customer_base_check(
        inputs.outages(), inputs.figures("customers")
    )


def identifier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers shared by multiple distinct records, which therefore count as separate events."""
    return quality.identifier_conflicts(Inputs(spark, data_dir).records())


def near_duplicate_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate outages filed under different identifiers."""
    return double_entries.near_duplicate_outages(Inputs(spark, data_dir).outages())


def filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the two datasets each company filed per year, and the feeders found in only one."""
    inputs = Inputs(spark, data_dir)
    return disclosures.filing_coverage(inputs.records(), inputs.disclosures())


def filing_delay(
    spark: SparkSession, data_dir: str, cut_off: str = "2025-05"
) -> DataFrame:
    """Report each company's filing delay, and each month's completeness as of the start of ``cut_off``."""
    inputs = Inputs(spark, data_dir)
    return filings.filing_delay(inputs.outages(), inputs.receipts(), cut_off)


def unknown_cause_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company's unknown causes into missing, unmapped and declared unknown."""
    inputs = Inputs(spark, data_dir)
    return quality.unknown_cause_audit(inputs.outages(), inputs.vocabulary())


def unmapped_causes(
    spark: SparkSession, data_dir: str, max_edits: int = 3
) -> DataFrame:
    """Return the cause values missing from the vocabulary, each with its closest alias by edit distance."""
    inputs = Inputs(spark, data_dir)
    return vocabulary.unmapped_causes(inputs.records(), inputs.vocabulary(), max_edits)


def cause_reclassification(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = PUBLICATION_DAY,
) -> DataFrame:
    """Apply manual edits to the vocabulary, reclassify the outages, and report the category changes."""
    inputs = Inputs(spark, data_dir)
    lake = get_output_lake(spark, lake_root)
    return reclassify(
        lake,
        day,
        inputs.outages(categorised=True),
        inputs.vocabulary(),
        inputs.alias_edits(),
    )
