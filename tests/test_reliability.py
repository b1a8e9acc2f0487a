"""Tests for the detailed reliability reports, using inputs small enough to verify by hand."""

import math
from datetime import date, timedelta

import pytest

from faultledger.jobs import mart
from faultledger.operators import (
    breakdowns,
    concentration,
    disclosures,
    double_entries,
    durations,
    feeders,
    trends,
)
from faultledger.operators.filings import filing_delay
from faultledger.operators.star_schema import denormalise, build_star_schema
from faultledger.plans import reliability
from faultledger.sources.schemas import (
    DISCLOSURES_SCHEMA,
    FILINGS_SCHEMA,
    LIMITS_SCHEMA,
)
from tests.support.comparing import assert_same_rows, collect_rows
from tests.support.records import (
    create_outages_df,
    publish,
    record,
    create_records_df,
    utc,
)

FEEDER_METRICS_SCHEMA = "edb string, disc_yr int, feeder_id bigint, line_km double, asset_age_years double, vegetation_spend double"


def make_baseline_and_storm_records(edb="Alpha", storm=math.exp(4)):
    """Return records for 15 days with a SAIDI of 1, followed by one day with a SAIDI of `storm`.

    By default, log(SAIDI) has mean 0.25 and standard deviation 1.
    """
    return [
        record(f"2024-06-{day:02}", edb=edb, saidi=storm if day == 16 else 1.0)
        for day in range(1, 17)
    ]


def test_annual_scorecard(spark):
    rows = [
        record("2023-03-31 23:59", saidi=1.0),
        record("2023-04-01", saidi=2.5),
        record("2023-05-01", saidi=0.125, label="Planned", identifier=None),
        record("2025-04-01", saidi=None),
        record("2023-06-01", edb="Beta", saidi=3.0),
    ]
    assert_same_rows(
        trends.annual_scorecard(create_outages_df(spark, rows)),
        [
            ("Alpha", 2023, 1, 1.0, 0.01, 1.0, 1, None),
            ("Alpha", 2024, 1, 2.62, 0.02, 2.5, 2, 1.62),
            ("Alpha", 2026, 1, 0.0, 0.01, 0.0, 1, None),
            ("Beta", 2024, 1, 3.0, 0.01, 3.0, 1, None),
        ],
    )


def test_rolling_saidi_fills_gaps_and_resets_in_april(spark):
    rows = [
        record("2023-03-05", saidi=1.0),
        record("2023-04-05", saidi=2.0),
        record("2024-04-05", saidi=4.0),
    ]
    months = collect_rows(
        trends.rolling_saidi(create_outages_df(spark, rows))
        .orderBy("month")
        .drop("edb")
    )
    assert months[:3] == [
        ("2023-03", 1.0, None, 1.0),
        ("2023-04", 2.0, None, 2.0),
        ("2023-05", 0.0, None, 2.0),
    ]
    assert months[11:] == [
        ("2024-02", 0.0, 3.0, 2.0),
        ("2024-03", 0.0, 2.0, 2.0),
        ("2024-04", 4.0, 4.0, 4.0),
    ]


def test_outage_is_prorated_across_months(spark):
    rows = [
        record("2024-01-31", 32 * 1440, saidi=64.0),
        record("2024-03-31 23:00", 60, saidi=None),
    ]
    assert_same_rows(
        trends.prorated_monthly_saidi(create_outages_df(spark, rows)).drop("edb"),
        [
            ("2024-01", 1, 1440.0, 2.0),
            ("2024-02", 1, 29 * 1440.0, 58.0),
            ("2024-03", 2, 2940.0, 4.0),
        ],
    )


def test_major_event_days_are_excluded_and_reported(spark, lake, tmp_path):
    input_dir = publish(
        tmp_path / "published",
        {"interruptions": [*make_baseline_and_storm_records(), record(edb="Beta")]},
    )
    storm_saidi = math.exp(4)
    threshold = math.exp(2.75)
    assert_same_rows(
        reliability.major_event_normalised_saidi(spark, input_dir, lake.root),
        [
            ("Alpha", threshold, 1, 15 + storm_saidi, storm_saidi, 15.0),
            ("Beta", None, 0, 1.0, 0.0, 1.0),
        ],
    )
    assert_same_rows(
        lake.report("major_event_days").read(),
        [("Alpha", date(2024, 6, 16), storm_saidi, threshold)],
    )


def test_regional_storm_requires_major_event_at_multiple_companies(spark):
    rows = (
        make_baseline_and_storm_records(storm=50.0)
        + make_baseline_and_storm_records("Beta", 70.0)
        + make_baseline_and_storm_records("Calm", 1.0)
    )
    days_df = trends.classify_major_event_days(create_outages_df(spark, rows))
    assert collect_rows(trends.regional_storm_days(days_df)) == [
        (date(2024, 6, 16), 2, 60.0, "Beta", 70.0)
    ]
    assert trends.regional_storm_days(days_df, min_companies=3).collect() == []


def test_breach_requires_exceeding_strictest_limit_excluding_major_events(spark):
    limits = [
        {"edb": edb, "reporting_year": 2025, "saidi_limit": saidi, "saifi_limit": saifi}
        for edb, saidi, saifi in [
            ("Alpha", 15.0, 0.15),
            ("Beta", 20.0, None),
            ("Beta", 14.0, math.nan),
        ]
    ]
    rows = [
        row
        for edb in ("Alpha", "Beta", "Unlimited")
        for row in make_baseline_and_storm_records(edb)
    ]
    breaches_df = trends.limit_breaches(
        create_outages_df(spark, rows), create_records_df(spark, limits, LIMITS_SCHEMA)
    )
    assert collect_rows(breaches_df) == [
        ("Beta", 2025, 1, 15.0, 0.15, 14.0, None, True, False)
    ]


def test_cube_counts_distinct_feeders_in_each_subtotal(spark):
    rows = [
        record(minutes=30),
        record(minutes=90, cause="wildlife"),
        record("2024-07-01", feeder_id=None, saidi=None),
    ]
    cube_df = breakdowns.reliability_cube(create_outages_df(spark, rows))
    assert cube_df.count() == 16
    assert_same_rows(
        cube_df.filter("edb is null and cause_normalised is null").drop(
            "edb", "cause_normalised"
        ),
        [
            (None, 3, 1, 2.0, 0.03, 60.0),
            ("2024-06", 2, 1, 2.0, 0.02, 60.0),
            ("2024-07", 1, 0, 0.0, 0.01, 60.0),
        ],
    )


def test_concentration_counts_tied_outages_individually(spark):
    rows = [
        record(feeder_id=i, saidi=saidi)
        for i, saidi in enumerate([4.0, 2.0, 2.0, 2.0, 0.0, -1.0, None])
    ]
    assert collect_rows(
        concentration.saidi_concentration(create_outages_df(spark, rows))
    ) == [("Alpha", 4, 10.0, 2, 3, 0.4)]


def test_subnetwork_scorecard(spark):
    north_rows = [
        record(subnetwork="North", cause="wildlife"),
        record(subnetwork="North", saidi=2.0),
    ]
    assert_same_rows(
        breakdowns.subnetwork_scorecard(
            create_outages_df(spark, [*north_rows, record(label="Planned")])
        ),
        [
            ("Alpha", "North", 2, 3.0, 0.75, 1, "Vegetation"),
            ("Alpha", None, 1, 1.0, 0.25, 2, None),
        ],
    )


def test_outlier_must_exceed_peer_group_upper_fence(spark):
    # Q1 and Q3 of these 21 durations are 6 and 16, so the upper fence is 46 minutes.
    rows = [record(minutes=minutes) for minutes in [*range(1, 20), 46, 47]] + [
        record(minutes=999, cause="wildlife")
    ]
    outliers_df = durations.peer_duration_outliers(create_outages_df(spark, rows))
    assert collect_rows(outliers_df.select("duration_minutes", "fence_minutes")) == [
        (47.0, 46.0)
    ]


def test_peak_concurrency_includes_prior_month_faults_and_is_end_exclusive(spark):
    rows = [
        record("2024-05-31 23:00", 120),
        record("2024-06-01 00:30", 30),
        record("2024-06-01 01:00", customers=25),
    ]
    assert_same_rows(
        feeders.peak_concurrent_outages(create_outages_df(spark, rows)).drop("edb"),
        [
            ("2024-05", 1, utc("2024-05-31 23:00"), 10),
            ("2024-06", 2, utc("2024-06-01 00:30"), 25),
        ],
    )


def test_near_duplicates_match_on_start_and_end_and_are_not_transitive(spark):
    start_times = {"a": "00:00:00", "b": "00:02:00", "c": "00:03:59.5"}
    rows = [
        record(f"2024-06-01 {time}", identifier=identifier)
        for identifier, time in start_times.items()
    ]
    rows += [
        record(minutes=50, identifier="shorter"),
        record(identifier="elsewhere", feeder_id=2),
    ]
    duplicates_df = double_entries.near_duplicate_outages(
        create_outages_df(spark, rows)
    )
    assert_same_rows(
        duplicates_df, [("Alpha", 1, "a", "b", 120.0), ("Alpha", 1, "b", "c", 119.5)]
    )


def test_fault_rates_include_fault_free_feeders_and_count_undisclosed_separately(spark):
    feeder_specs = [(1, 30.0, 12.0), (2, 20.0, 19.9), (3, 0.0, 15.0), (4, 50.0, 20.0)]
    metrics_df = create_records_df(
        spark,
        [
            record(feeder_id=n, line_km=km, asset_age_years=age)
            for n, km, age in feeder_specs
        ],
        FEEDER_METRICS_SCHEMA,
    )
    rows = [
        record(cause="Defective Equipment"),
        record(),
        record(feeder_id=3),
        record(feeder_id=None),
    ]
    outages_df = create_outages_df(spark, rows)
    assert collect_rows(disclosures.fault_rate_per_km(outages_df, metrics_df)) == [
        ("Alpha", 2025, 3, 100.0, 2, 2, 2.0)
    ]
    rates_by_age_df = disclosures.asset_age_fault_rates(outages_df, metrics_df)
    assert collect_rows(rates_by_age_df) == [
        (10.0, 2, 50.0, 1, 2.0),
        (20.0, 1, 50.0, 0, 0.0),
    ]


def test_vegetation_spend_is_joined_to_next_year_faults(spark):
    annual_spend = [(1, 2024, 50.0), (1, 2025, 999.0), (2, 2024, 50.0)]
    spend_rows = [
        record(feeder_id=n, disc_yr=year, line_km=10.0, vegetation_spend=spend)
        for n, year, spend in annual_spend
    ]
    rows = [
        record(disc_yr=2024),
        record(disc_yr=2024, minutes=5),
        record(),
        record(cause="wildlife"),
    ]
    effect_df = disclosures.vegetation_spend_effect(
        create_outages_df(spark, rows),
        create_records_df(spark, spend_rows, FEEDER_METRICS_SCHEMA),
    )
    assert collect_rows(effect_df) == [(4.0, 1, 20.0, 10.0)]


def test_filing_delay_uses_first_valid_filing_and_estimates_from_complete_months(spark):
    quick = record("2024-04-01", identifier=None)
    slow = record("2024-04-01")
    recent = record("2025-04-01")
    delays = [
        (quick, -1),
        (quick, 0),
        (quick, 5),
        (slow, 50),
        (slow, 50),
        (recent, 30),
        (record(edb="Stray"), 1),
    ]
    filings = [
        row | {"filed_at": row["start_datetime"] + timedelta(days=delay)}
        for row, delay in delays
    ]
    outages_df = create_outages_df(spark, [quick, slow, recent, record("2025-02-01")])
    assert_same_rows(
        filing_delay(
            outages_df, create_records_df(spark, filings, FILINGS_SCHEMA), "2025-05"
        ).drop("edb"),
        [
            ("2024-04", 2, 0, 600.0, 1080.0, 0.0, 0.0),
            ("2025-02", 0, 1, None, None, None, 0.0),
            ("2025-04", 1, 0, 720.0, 720.0, 1.0, 0.5),
        ],
    )


def test_mart_joins_disclosures_point_in_time_and_enforces_referential_integrity(
    spark, lake
):
    submissions = [
        ("2024-02-01", 2024, 10.0),
        ("2024-03-01", 2023, 99.0),
        ("2024-04-01", 2024, 12.0),
    ] * 2
    disclosure_rows = [
        record(submitted_at=utc(day), disc_yr=y, amount=x, measure_name="LINE_KM")
        for day, y, x in submissions
    ]
    rows = [record(f"2024-0{month}-01") for month in range(1, 5)]
    rows += [record(edb=None), record("2024-07-01", feeder_id=None)]
    mart.build_mart(
        lake,
        create_outages_df(spark, rows),
        create_records_df(spark, disclosure_rows, DISCLOSURES_SCHEMA),
    )
    tables = mart.outage_mart_tables(lake).read()
    versions_df = (
        tables["feeders"].filter("line_km = 12").select("valid_from", "valid_to")
    )
    assert collect_rows(versions_df) == [(utc("2024-04-01"), None)]

    for invalid_causes_df in (
        tables["causes"].limit(0),
        tables["causes"].union(tables["causes"]),
    ):
        with pytest.raises(mart.ReferentialIntegrityError, match="causes"):
            mart.outage_mart_tables(lake).publish(
                {**tables, "causes": invalid_causes_df}, mart.require_sound_references
            )
    denormalised_df = denormalise(mart.outage_mart_tables(lake).read()).orderBy(
        "start_datetime"
    )
    assert [row.line_km for row in denormalised_df.collect()] == [
        None,
        10.0,
        10.0,
        12.0,
        None,
        None,
    ]


def test_dimensions_include_unknown_undisclosed_and_outage_free_feeders_once(spark):
    day = utc("2024-02-01")
    disclosure = record(submitted_at=day, amount=7.0, measure_name="customers")
    disclosure_rows = [
        disclosure,
        disclosure,
        disclosure | {"edb": "Quiet"},
        disclosure | {"edb": None},
        disclosure | {"feeder_id": None},
    ]
    rows = [
        record(),
        record(),
        record(minutes=5),
        record(edb=None),
        record(edb=None, feeder_id=None, cause=None),
    ]
    outages_df = create_outages_df(spark, rows).replace(
        "Unknown", None, "cause_normalised"
    )
    tables = build_star_schema(
        outages_df, create_records_df(spark, disclosure_rows, DISCLOSURES_SCHEMA)
    )
    assert_same_rows(
        tables["companies"].select("edb"), [("Alpha",), ("Quiet",), (None,)]
    )
    assert_same_rows(
        tables["causes"].select("cause_normalised"), [("Vegetation",), (None,)]
    )
    disclosed_versions = [
        (edb, 1, *version)
        for edb in ("Alpha", "Quiet")
        for version in [(None, day, None), (day, None, 7.0)]
    ]
    assert_same_rows(
        tables["feeders"].select(
            "edb", "feeder_id", "valid_from", "valid_to", "customers"
        ),
        [*disclosed_versions, (None, 1, None, None, None), (None,) * 5],
    )
    assert_same_rows(
        denormalise(tables).select("edb", "customers"),
        [("Alpha", 7.0), (None, None)] * 2,
    )


@pytest.mark.parametrize("dimension", ["companies", "causes", "feeders"])
def test_foreign_keys_are_validated_per_dimension(spark, dimension):
    outages_df = create_outages_df(spark, [record(edb=None, feeder_id=None)])
    tables = build_star_schema(
        outages_df, create_records_df(spark, [], DISCLOSURES_SCHEMA)
    )
    mart.require_sound_references(tables)
    with pytest.raises(mart.ReferentialIntegrityError, match=dimension):
        mart.require_sound_references({**tables, dimension: tables[dimension].limit(0)})
