"""Data profiling for a raw published dataset, including its duplicate and invalid rows."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import (
    cross_company_window,
    best_company_value,
    worst_company_value,
    row_position,
    total,
)
from faultledger.functions.rounding import (
    exact_sum,
    to_hundredths,
    merge_exact_sums,
    rounded_ratio,
    round_exact_sum,
)
from faultledger.functions.rows import (
    get_columns,
    rename_conflicting_column,
    quoted_col,
)
from faultledger.operators.cleaning import count_duplicates, known
from faultledger.sources.datasets import create_small_dataframe


def filing_totals(records: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``rows``, ``distinct_rows`` and per-column null counts (``missing``) by company and filing year.

    Several reports can reuse this single pass. ``extra_aggs`` are evaluated on the output of ``count_duplicates``.
    """
    deduplicated = count_duplicates(records)
    copies = F.col("copies")
    null_counts = F.array(
        *(
            total(F.when(column.isNull(), copies))
            for column in get_columns(deduplicated)[:-1]
        )
    )
    row_counts = F.sum(copies).alias("rows"), F.count("*").alias("distinct_rows")
    return deduplicated.groupBy("edb", "disc_yr").agg(
        *row_counts, null_counts.alias("missing"), *extra_aggs
    )


def dataset_overview(filings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summarise ``filing_totals`` in one row: dataset size, company count, filing years and duplicate count."""
    return filings.agg(
        total("rows").alias("row_count"),
        F.lit(len(columns)).alias("column_count"),
        F.count_distinct("edb").alias("companies"),
        F.array_join(
            F.sort_array(F.collect_set("disc_yr")).cast("array<string>"), ","
        ).alias("years"),
        total(F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row and column counts."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's name, ordinal position and data type."""
    column_metadata = [
        {"column_name": name, "ordinal": ordinal, "data_type": data_type}
        for ordinal, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return create_small_dataframe(
        df.sparkSession,
        column_metadata,
        "column_name string, ordinal int, data_type string",
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return ``column_types`` with each column's exact count of distinct non-null values.

    Each column is scanned and aggregated separately; in a single aggregation, every task would hold the values of
    all columns, each padded to the full row width. Each Parquet column is still read only once, but a derived
    DataFrame should be materialised first.
    """
    distinct_counts = (
        df.agg(F.lit(index).alias("place"), F.count_distinct(column).alias("count"))
        for index, column in enumerate(get_columns(df))
    )
    ordered_counts = F.sort_array(F.collect_list(F.struct("place", "count")))["count"]
    return _build_column_report(
        df,
        "distinct_values",
        reduce(DataFrame.union, distinct_counts).agg(ordered_counts),
    )


def count_nulls(df: DataFrame, filings: DataFrame | None = None) -> DataFrame:
    """Return the null count of each column that has nulls. Pass the ``filing_totals`` of ``df`` to avoid a rescan.

    Empty strings do not count as missing.
    """
    if filings is None:
        null_counts = df.agg(
            F.array(*(F.count("*") - F.count(column) for column in get_columns(df)))
        )
    else:
        null_counts = filings.agg(
            F.array(
                *(F.sum(F.col("missing")[index]) for index in range(len(df.columns)))
            )
        )
    return (
        _build_column_report(df, "missing", null_counts)
        .filter(F.col("missing") > 0)
        .select("column_name", "missing")
    )


def _build_column_report(
    df: DataFrame, metric_name: str, metrics: DataFrame
) -> DataFrame:
    """Explode the single array in ``metrics`` into ``metric_name``, one row per column of ``df`` with its metadata."""
    index = F.col("place")
    return (
        metrics.toDF("figures")
        .select(F.posexplode("figures").alias("place", metric_name))
        .select(
            F.lit(df.columns)[index].alias("column_name"),
            (index + 1).alias("ordinal"),
            F.lit([data_type for _, data_type in df.dtypes])[index].alias("data_type"),
            metric_name,
        )
    )


def value_frequencies(
    df: DataFrame, columns: Sequence[str], with_null: Collection[str] = ()
) -> DataFrame:
    """Count the rows for each value of the given columns, cast to string, in a single scan.

    Nulls are included only for the columns in ``with_null``.
    """
    as_strings = df.select(
        *(quoted_col(name).cast("string").alias(name) for name in columns)
    )
    return (
        as_strings.unpivot([], get_columns(as_strings), "column_name", "raw_value")
        .filter(
            F.col("raw_value").isNotNull() | F.col("column_name").isin(list(with_null))
        )
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the sorted distinct non-null values of a column."""
    return known(df, column).select(column).distinct().orderBy(column)


def top_values(
    df: DataFrame, column: str, limit: int = 10, weight: str | None = None
) -> DataFrame:
    """Return the ``limit`` most frequent non-null values of a column, breaking ties by ascending value.

    For pre-aggregated input, ``weight`` names the column that holds each row's count.
    """
    sort_order = [F.desc("row_count"), F.col(column)]
    frequencies = (
        known(df, column)
        .groupBy(column)
        .agg(F.sum(weight or F.lit(1)).alias("row_count"))
    )
    top = frequencies.orderBy(sort_order).limit(limit)
    return top.withColumn("row_order", row_position(Window.orderBy(sort_order)))


def preview(df: DataFrame, columns: Sequence[str], limit: int = 3) -> DataFrame:
    """Return the first ``limit`` rows sorted by the given columns, so the result is independent of file order."""
    return df.select(*columns).orderBy(*map(F.asc_nulls_last, columns)).limit(limit)


def duplicate_rows(records: DataFrame) -> DataFrame:
    """Return the records that occur more than once, with the number of extra occurrences as ``surplus_copies``."""
    duplicates = count_duplicates(
        rename_conflicting_column(records, "surplus_copies")
    ).filter(F.col("copies") > 1)
    return duplicates.withColumn("surplus_copies", F.col("copies") - 1).drop("copies")


def raw_company_summary(records: DataFrame) -> DataFrame:
    """Build the company scorecard from uncleaned records, sorted by descending SAIDI.

    Only the exact label ``Unplanned`` counts towards the rate. ``total_saidi_2025`` is named after the
    publication and covers every year in it.
    """
    return summarise_companies(
        records.groupBy("edb").agg(F.count("*").alias("rows"), *raw_sum_aggregates())
    )


def raw_sum_aggregates(copies: Column | None = None) -> list[Column]:
    """Return the aggregate expressions for ``summarise_companies``, optionally weighting records by ``copies``."""
    unplanned = F.when(
        F.col("planned_or_unplanned") == "Unplanned",
        F.lit(1) if copies is None else copies,
    )
    return [
        exact_sum(F.col("saidi_value"), copies).alias("saidi"),
        total(unplanned).alias("unplanned"),
    ]


def summarise_companies(totals: DataFrame) -> DataFrame:
    """Roll up partial aggregates (``rows`` and ``raw_sum_aggregates``) by company into ``raw_company_summary``."""
    return (
        known(totals, "edb")
        .groupBy("edb")
        .agg(
            round_exact_sum(merge_exact_sums(F.col("saidi"))).alias("total_saidi_2025"),
            rounded_ratio(F.sum("unplanned"), F.sum("rows")).alias("unplanned_rate"),
            F.sum("rows").alias("event_count"),
        )
        .withColumn(
            "row_order",
            row_position(
                cross_company_window().orderBy(F.desc("total_saidi_2025"), "edb")
            ),
        )
        .orderBy("row_order")
    )


def raw_industry_summary(company_summary: DataFrame) -> DataFrame:
    """Summarise ``raw_company_summary``: mean SAIDI, best and worst company, and counts above and at or below the mean."""
    saidi_col = "total_saidi_2025"
    saidi_hundredths = to_hundredths(F.col(saidi_col))
    return (
        company_summary.withColumn(
            "mean_units", F.avg(saidi_hundredths).over(cross_company_window())
        )
        .agg(
            F.count("*").alias("companies"),
            (F.max("mean_units") / 100).alias("industry_avg_saidi"),
            best_company_value("edb", saidi_col).alias("best_edb"),
            F.min(saidi_col).alias("best_saidi"),
            worst_company_value("edb", saidi_col).alias("worst_edb"),
            F.max(saidi_col).alias("worst_saidi"),
            F.count_if(saidi_hundredths > F.col("mean_units")).alias("above_average"),
            F.count_if(saidi_hundredths <= F.col("mean_units")).alias("below_average"),
        )
        .filter(F.col("companies") > 0)
    )
