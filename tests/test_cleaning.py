import math
from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException

from faultledger.operators import cleaning, durations, profiling, summaries, vocabulary
from faultledger.operators.standard_causes import (
    STANDARD_CAUSE_ALIASES,
    standard_vocabulary,
)
from faultledger.sources.datasets import create_small_dataframe
from faultledger.sources.schemas import (
    EDITS_SCHEMA,
    INTERRUPTIONS_SCHEMA,
    VOCABULARY_SCHEMA,
)
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.messy import generate_messy_tables
from tests.support.records import create_outages_df, record, create_records_df, utc
from tests.support.worked_example import EXAMPLE_RECORDS


def test_cleaning_audit_reconciles_row_counts(spark):
    records_df = create_records_df(spark, EXAMPLE_RECORDS)
    assert collect_rows(cleaning.cleaning_audit(records_df)) == [(16, 1, 4, 11)]
    assert_same_rows(
        cleaning.get_rejected_records(records_df).select(
            "interruption_identifier", "reason"
        ),
        [
            ("b3", "zero_duration"),
            ("b4", "end_before_start"),
            ("b5", "missing_time"),
            ("d1", "zero_duration"),
        ],
    )


def test_summaries_match_worked_example(spark):
    outages_df = create_outages_df(spark, EXAMPLE_RECORDS)
    expected_summary = (11, 5, date(2024, 3, 31), date(2025, 4, 1), 1861.4, 8, 0.727)
    assert collect_rows(summaries.silver_summary(outages_df)) == [expected_summary]
    assert collect_rows(durations.duration_stats(outages_df)) == [
        (11, 1861.41, 4043.8, 5, 17.5, 45, 105, 10_080)
    ]


def test_long_outages_uses_exclusive_threshold_and_sorts_descending(spark):
    outages_df = create_outages_df(
        spark, [record(minutes=minutes) for minutes in (10_000.01, 10_000, 20_000, 5)]
    )
    result_df = durations.long_outages(outages_df).select(
        "duration_minutes", "outlier_count"
    )
    assert collect_rows(result_df) == [(20_000, 2), (10_000.01, 2)]


def test_cleaning_is_invariant_to_duplicates_and_row_order(spark):
    assert_same_rows(
        create_outages_df(spark, EXAMPLE_RECORDS[::-1] + EXAMPLE_RECORDS),
        create_outages_df(spark, EXAMPLE_RECORDS),
    )


def test_durations_round_half_even_before_validation(spark):
    durations_us = [300_000, 300_001, 900_000, 1_500_000]
    rows = [
        record(end_datetime=utc("2024-06-01") + timedelta(microseconds=duration))
        for duration in durations_us
    ]
    assert_same_rows(
        create_outages_df(spark, rows).select("duration_minutes"),
        [(0.01,), (0.02,), (0.02,)],
    )


def test_extra_columns_are_preserved_and_used_in_deduplication(spark):
    rows = [record(**{"crew.name": crew}) for crew in ("red", "blue", "blue")]
    records_df = create_records_df(
        spark, rows, f"{INTERRUPTIONS_SCHEMA}, `crew.name` string"
    )
    assert_same_rows(
        cleaning.clean_outages(records_df).select("`crew.name`"), [("red",), ("blue",)]
    )
    assert collect_rows(
        profiling.duplicate_rows(records_df).select("`crew.name`", "surplus_copies")
    ) == [("blue", 1)]


def test_deduplication_treats_nan_as_null(spark):
    assert (
        create_outages_df(spark, [record(saidi=math.nan), record(saidi=None)]).count()
        == 1
    )


def test_standard_aliases_map_to_their_categories(spark):
    expected = {
        f"\u00a0{alias.upper()}\n": name
        for name, aliases in STANDARD_CAUSE_ALIASES.items()
        for alias in aliases
    }
    assert (len(expected), len(STANDARD_CAUSE_ALIASES)) == (75, 8)
    expected |= dict.fromkeys(
        [None, "", "tree", "adverse  weather", "trees down"], "Unknown"
    )
    causes_df = create_small_dataframe(
        spark, [{"cause": cause} for cause in expected], "cause string"
    )
    assert (
        dict(vocabulary.categorise(causes_df, standard_vocabulary(spark)).collect())
        == expected
    )


def test_categorise_allows_duplicate_aliases_and_rejects_conflicts(spark):
    def categorise_with(*categories):
        entries = [{"alias": "trees", "category": category} for category in categories]
        vocabulary_df = create_small_dataframe(spark, entries, VOCABULARY_SCHEMA)
        return vocabulary.categorise(
            create_records_df(spark, [record()]), vocabulary_df
        ).collect()

    assert len(categorise_with("Vegetation", "Vegetation")) == 1
    with pytest.raises(PySparkException, match="several categories: trees"):
        categorise_with("Vegetation", "Wildlife")


def test_merge_alias_edits_applies_upserts_and_deletes_idempotently(spark):
    tables = generate_messy_tables(size=8)
    edits_df = create_small_dataframe(spark, tables["alias_edits"], EDITS_SCHEMA)
    merged_df = vocabulary.merge_alias_edits(
        create_small_dataframe(spark, tables["cause_aliases"], VOCABULARY_SCHEMA),
        edits_df,
    )
    category_by_alias = dict(merged_df.collect())
    assert [
        category_by_alias.get(alias)
        for alias in ("stork", "tres", "works", "bird", "trees")
    ] == [
        *("Adverse Weather", "Vegetation", "Maintenance"),
        *(None, "Vegetation"),
    ]
    assert_same_rows(
        vocabulary.merge_alias_edits(merged_df, edits_df), category_by_alias.items()
    )
