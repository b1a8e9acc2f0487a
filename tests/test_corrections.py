"""Tests for the data quality checks that explain misleading metrics, using small hand-verifiable cases."""

from faultledger.operators import (
    breakdowns,
    corrections,
    disclosures,
    feeders,
    revisions,
    trends,
)
from faultledger.sources.datasets import create_small_dataframe
from faultledger.sources.schemas import LOADS_SCHEMA
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.records import create_outages_df, record, create_records_df, utc


def create_feeder_customers_df(spark, *customer_counts):
    rows = [
        record(feeder_id=feeder_id) | {"customers": count}
        for feeder_id, count in enumerate(customer_counts, start=1)
    ]
    return create_small_dataframe(
        spark, rows, "edb string, disc_yr int, feeder_id bigint, customers double"
    )


def make_date_boundary_records(first_day, last_day):
    """Build planned outages for an unrelated company to set the dataset's date range."""
    return [record(day, edb="Other", label="Planned") for day in (first_day, last_day)]


def make_fault_records(day, **column_values):
    ((column, values),) = column_values.items()
    return [
        record(day, identifier=str(index), **{column: value})
        for index, value in enumerate(values)
    ]


def test_name_variants_differ_only_in_case_or_surrounding_whitespace(spark):
    names = ["Alpha", "Alpha", "ALPHA", "Alpha\u00a0", "Al pha", "Älpha", None]
    variants_df = corrections.company_name_variants(
        create_records_df(spark, [record(edb=name) for name in names])
    )
    assert_same_rows(
        variants_df, [("ALPHA", 1, "Alpha", 2), ("Alpha\u00a0", 1, "Alpha", 2)]
    )


def test_corrected_league_table_merges_name_variants_and_imputes_null_saidi(spark):
    rows = [
        record(identifier="a1", saidi=4.0),
        record(identifier="a2", saidi=5.0),
        record(edb="ALPHA ", saidi=0.5),
        record(edb="Beta", minutes=60, saidi=None, saifi=0.25),
        record(edb="Beta", saidi=None, saifi=None),
    ]
    assert collect_rows(
        corrections.corrected_league_table(create_outages_df(spark, rows))
    ) == [
        ("Beta", 3, 0.0, 15.0, 1, 0, 15.0, 1),
        ("Alpha", 1, 9.5, 0.0, 0, 0, 9.5, 2),
    ]


def test_end_date_off_by_one_year_does_not_change_ranking(spark):
    def collect_league_table(minutes):
        rows = [
            record(saidi=5.0),
            record(edb="Beta", minutes=minutes, saidi=None, saifi=0.01),
        ]
        corrected_df = corrections.corrected_league_table(
            create_outages_df(spark, rows)
        )
        return collect_rows(
            corrected_df.select("edb", "total_saidi", "implausible_outages")
        )

    assert collect_league_table(60) == [("Alpha", 5.0, 0), ("Beta", 0.6, 0)]
    assert collect_league_table(60 + 365 * 1440) == [
        ("Alpha", 5.0, 0),
        ("Beta", 0.6, 1),
    ]


def test_customer_base_check_detects_inflated_customer_count(spark):
    rows = [
        record(customers=10, saifi=0.005),
        record(customers=30, saifi=0.015),
        record(customers=None, saifi=0.5),
    ]
    result_df = disclosures.customer_base_check(
        create_outages_df(spark, rows), create_feeder_customers_df(spark, 400.0, 600.0)
    )
    assert_same_rows(result_df, [("Alpha", 2025, 1000.0, 2000.0, 2.0)])


def test_worst_served_customers_counts_multi_stage_failure_once(spark):
    separate_failures = [record("2024-06-01"), record("2024-07-01")]
    multi_stage_failure = [
        record(feeder_id=2, minutes=minutes) for minutes in (10, 20, 30)
    ]
    result_df = disclosures.worst_served_customers(
        create_outages_df(spark, separate_failures + multi_stage_failure),
        create_feeder_customers_df(spark, 100.0, 200.0, 100.0),
        min_failures=2,
    )
    assert collect_rows(result_df) == [("Alpha", 2025, 400.0, 1, 100.0, 0.25)]


def test_download_shortfalls_reports_partial_load_but_not_recovery(spark):
    companies_by_day = {
        "2026-06-01": "AAAABBBCC",
        "2026-06-02": "AAB",
        "2026-06-03": "AAAABBBCC",
    }
    rows = [
        record(edb=name, ingested_at=utc(day))
        for day, names in companies_by_day.items()
        for name in names
    ]
    shortfalls_df = revisions.download_shortfalls(
        create_records_df(spark, rows, LOADS_SCHEMA)
    )
    assert_same_rows(
        shortfalls_df, [(utc("2026-06-02"), "B", 3, 1), (utc("2026-06-02"), "C", 2, 0)]
    )


def test_cause_mix_shift_compares_only_consecutive_years(spark):
    causes_by_year = {
        2020: ["trees"],
        2022: ["trees", "wildlife"],
        2023: ["trees", "other"],
        2024: ["trees", "other"] * 2,
    }
    rows = [
        record(f"{year}-06-01", cause=cause, identifier=str(index))
        for year, causes in causes_by_year.items()
        for index, cause in enumerate(causes)
    ]
    assert_same_rows(
        breakdowns.cause_mix_shift(create_outages_df(spark, rows)),
        [
            ("Alpha", 2024, 365, 366, 2, 2, 0.5, "Unknown", False),
            ("Alpha", 2025, 366, 62, 2, 4, 0.0, None, False),
        ],
    )


def test_chronic_feeders_ignores_single_outlier_year(spark):
    feeder_ids_by_year = {2022: [1, 1, 2], 2023: [1] + [2] * 9, 2024: [1, 1, 1, 2]}
    rows = [
        record(f"{year}-06-01", feeder_id=feeder_id, identifier=str(index))
        for year, feeder_ids in feeder_ids_by_year.items()
        for index, feeder_id in enumerate(feeder_ids)
    ]
    outages_df = create_outages_df(
        spark, rows + make_date_boundary_records("2022-04-01", "2025-03-31")
    )
    assert collect_rows(feeders.chronic_feeders(outages_df, count=1)) == [
        ("Alpha", 1, 2, 0, 2023, 2025, 5, True)
    ]


def test_partial_year_and_id_tiebreak_do_not_flag_feeder_as_chronic(spark):
    feeder_ids_by_day = {
        "2022-03-25": [1],
        "2022-06-01": [1, 1, 2],
        "2023-06-01": [1, 2],
    }
    rows = [
        row
        for day, ids in feeder_ids_by_day.items()
        for row in make_fault_records(day, feeder_id=ids)
    ]
    outages_df = create_outages_df(
        spark, rows + make_date_boundary_records("2022-03-20", "2024-03-31")
    )
    assert collect_rows(feeders.chronic_feeders(outages_df, count=1)) == [
        ("Alpha", 1, 1, 1, 2022, 2023, 3, False)
    ]


def test_cause_mix_shift_flags_only_significant_shifts_between_full_years(spark):
    causes_by_day = {
        "2022-03-25": ["wildlife"] * 20,
        "2022-06-01": ["trees"] * 20,
        "2023-06-01": ["trees", "other"] * 10,
        "2024-06-01": ["trees"] * 8 + ["other"] * 12,
    }
    rows = [
        row
        for day, causes in causes_by_day.items()
        for row in make_fault_records(day, cause=causes)
    ]
    shifts_df = breakdowns.cause_mix_shift(
        create_outages_df(
            spark, rows + make_date_boundary_records("2022-03-20", "2025-03-31")
        )
    )
    assert_same_rows(
        shifts_df.select("reporting_year", "days_before", "shift", "is_significant"),
        [(2023, 12, 1.0, False), (2024, 365, 0.5, True), (2025, 366, 0.1, False)],
    )


def test_availability_is_prorated_for_partial_years(spark):
    indices_df = trends.reliability_indices(
        create_outages_df(
            spark,
            [
                record("2022-03-20", saidi=12.0, saifi=0.5),
                record("2023-03-31", saidi=365.0, saifi=None),
            ],
        )
    )
    assert_same_rows(
        indices_df,
        [
            ("Alpha", 2022, 12.0, 0.5, 24.0, 12, 1439 / 1440),
            ("Alpha", 2023, 365.0, None, None, 365, 1439 / 1440),
        ],
    )
