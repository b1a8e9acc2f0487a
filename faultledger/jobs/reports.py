"""Build human-readable reports for the raw data, silver snapshots and the dashboard."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.operators import dashboard, durations, profiling, summaries
from faultledger.session import run_concurrently
from faultledger.sources.lake import DISCLOSURES, INTERRUPTIONS, Lake
from faultledger.sources.schemas import TIME_COLUMNS
from faultledger.sources.scratch import materialise


def write_reports(lake: Lake, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write the reports concurrently, each under its name, and return them read back from storage."""
    run_concurrently(
        lake.spark, lambda name: lake.report(name).replace(reports[name]), reports
    )
    return {name: lake.report(name).read() for name in reports}


def union_profiles(profiles: Mapping[str, DataFrame]) -> DataFrame:
    """Union the profiles of several datasets, adding a leading ``dataset`` column with each one's name."""
    labelled_dfs = (
        df.select(F.lit(name).alias("dataset"), "*") for name, df in profiles.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def build_raw_reports(
    records: DataFrame, disclosures: DataFrame
) -> dict[str, DataFrame]:
    """Profile the two raw datasets to inform the cleaning rules.

    ``records`` is scanned three times: in full for the totals, and two columns each for the frequencies and preview.
    """
    label_col = "planned_or_unplanned"
    aggregations = (
        profiling.filing_totals(
            records, *profiling.raw_sum_aggregates(F.col("copies"))
        ),
        profiling.value_frequencies(
            records, [label_col, "cause"], with_null=[label_col]
        ),
    )
    filings, frequencies = run_concurrently(
        records.sparkSession, materialise, aggregations
    )
    causes = frequencies.filter(F.col("column_name") == "cause").withColumnRenamed(
        "raw_value", "cause"
    )
    companies = profiling.summarise_companies(filings)
    overviews = {
        INTERRUPTIONS: profiling.dataset_overview(filings, records.columns),
        DISCLOSURES: profiling.dataset_overview(
            profiling.filing_totals(disclosures), disclosures.columns
        ),
    }
    return {
        "dataset_overview": union_profiles(overviews),
        "planning_labels": frequencies.filter(F.col("column_name") == label_col),
        "top_raw_causes": profiling.top_values(causes, "cause", weight="row_count"),
        "distinct_causes": profiling.distinct_values(causes, "cause"),
        "raw_company_summary": companies,
        "raw_industry_summary": profiling.raw_industry_summary(companies),
        "raw_column_types": profiling.column_types(records),
        "timestamp_preview": profiling.preview(records, TIME_COLUMNS),
        "missing_values": profiling.count_nulls(records, filings),
    }


def build_silver_reports(lake: Lake, day: date | None = None) -> dict[str, DataFrame]:
    """Build summary reports for the stored silver snapshot of ``day`` (default: the latest)."""
    outages = lake.silver().snapshot(day).read()
    return {
        "silver_size": profiling.table_shape(outages),
        "silver_column_types": profiling.column_types(outages),
        "saidi_by_company": summaries.saidi_by_company(outages),
        "duration_stats": durations.duration_stats(outages),
        "top_causes_per_company": summaries.top_causes_per_company(outages),
        "trend_over_all_months": summaries.trend_over_all_months(outages),
        "long_outages": durations.long_outages(outages),
    }


def build_dashboard_reports(lake: Lake) -> dict[str, DataFrame]:
    """Build all dashboard reports using only the stored gold tables."""
    gold = lake.gold().read()
    performance = gold["company_performance"]
    worst_causes = materialise(
        dashboard.worst_company_causes(performance, gold["cause_breakdown"])
    )
    return {
        "headline": dashboard.headline_metrics(performance),
        "league_table": dashboard.league_table(performance),
        "worst_company_causes": worst_causes,
        "dominant_cause": dashboard.dominant_cause(worst_causes),
        "unknown_cause_alert": dashboard.unknown_cause_alert(worst_causes),
    }
