import pytest

from faultledger.functions.periods import Period
from faultledger.operators import dashboard, gold, summaries
from faultledger.operators.cleaning import with_outage_columns
from faultledger.sources.scratch import materialise
from tests.support.comparing import collect_rows
from tests.support.records import create_outages_df, record, create_records_df
from tests.support.worked_example import EXAMPLE_RECORDS


@pytest.fixture(scope="module")
def outages(spark):
    return materialise(create_outages_df(spark, EXAMPLE_RECORDS))


def get_worst_causes(outages_df):
    return dashboard.worst_company_causes(
        gold.company_totals(outages_df), gold.cause_breakdown(outages_df)
    )


def test_company_performance(outages):
    assert collect_rows(gold.company_performance(outages)) == [
        ("Alpha", 55.0, 0.21, 4, 3, 2572.62, 90.0, 0.75, 20.0, 35.0, 1),
        ("Delta", 20.0, 0.3, 1, 0, 15.0, 15.0, 0.0, 20.0, 0.0, 2),
        ("Beta", 10.0, 0.3, 1, 2, 50.0, 50.0, 2.0, 20.0, -10.0, 3),
        ("Gamma", 10.0, 0.0, 2, 1, 5022.5, 5022.5, 0.5, 20.0, -10.0, 3),
        ("Epsilon", 5.0, 0.02, 0, 1, 5.0, 5.0, None, 20.0, -15.0, 5),
    ]


def test_company_performance_does_not_filter_duplicates_or_invalid_durations(spark):
    rows = [
        *[record(minutes=10, saidi=2.0)] * 2,
        record(minutes=40, identifier=None, label=None, saidi=None, saifi=None),
        record(minutes=None, saidi=2e7),
        record(edb="Beta", minutes=-90, saidi=3.0),
        record(edb="Gamma", minutes=0),
        record(edb=None),
    ]
    scorecard_df = gold.company_performance(
        with_outage_columns(create_records_df(spark, rows))
    )
    assert [row[:7] for row in collect_rows(scorecard_df)] == [
        ("Alpha", 20_000_004.0, 0.03, 3, 3, 15.0, 10.0),
        ("Beta", 3.0, 0.01, 1, 1, -90.0, -90.0),
        ("Gamma", 1.0, 0.01, 1, 1, 0.0, 0.0),
    ]


def test_cause_breakdown(outages):
    assert collect_rows(gold.cause_breakdown(outages)) == [
        ("Alpha", "Vegetation", 2, 15.5, 45.25, 1, 3, 0.667),
        ("Alpha", "Unknown", 1, 4.5, 120.0, 2, 3, 0.333),
        ("Beta", "Adverse Weather", 1, 6.0, 90.0, 1, 1, 1.0),
        ("Beta", "Wildlife", 0, 4.0, 10.0, 2, 1, 0.0),
        ("Epsilon", "Third Party Interference", 0, 5.0, 5.0, 1, 0, None),
        ("Gamma", "Unknown", 1, 10.0, 45.0, 1, 1, 1.0),
    ]


def test_monthly_trend_filters_to_period(outages):
    assert collect_rows(gold.monthly_trend(outages)) == [
        ("2024-04", 3, 20.5, 30.12, 2),
        ("2024-09", 0, 5.0, 5.0, 1),
        ("2025-03", 1, 4.5, 120.0, 1),
    ]
    assert collect_rows(gold.monthly_trend(outages, Period.reporting_year(2024))) == [
        ("2024-03", 1, 6.0, 90.0, 1)
    ]


def test_dashboard_panels(outages):
    performance_df = gold.company_performance(outages)
    causes_df = get_worst_causes(outages)
    assert collect_rows(dashboard.headline_metrics(performance_df)) == [
        (5, 20.0, "Epsilon", 15.0, "Alpha", 35.0)
    ]
    labels = collect_rows(
        dashboard.league_table(performance_df).select("edb", "performance")
    )
    assert labels[:2] == [
        ("Alpha", "Worse than average"),
        ("Delta", "Better than average"),
    ]
    assert collect_rows(causes_df.select("cause_normalised", "share_label")) == [
        ("Vegetation", "67%"),
        ("Unknown", "33%"),
    ]
    assert dashboard.dominant_cause(causes_df).first().insight == (
        "At Alpha the leading cause of faults is Vegetation, with 66.7% of them and 15.50 SAIDI minutes."
    )
    assert collect_rows(dashboard.unknown_cause_alert(causes_df)) == [("Alpha", 0.333)]


def test_no_unknown_cause_alert_at_exactly_ten_percent(spark):
    rows = [record(identifier=f"a{i}", cause="Trees" if i else None) for i in range(10)]
    assert dashboard.unknown_cause_alert(
        get_worst_causes(create_outages_df(spark, rows))
    ).isEmpty()


def test_dominant_cause_is_empty_when_worst_company_has_no_faults(spark):
    rows = [record(label="Planned", saidi=9.0), record(edb="Beta")]
    assert dashboard.dominant_cause(
        get_worst_causes(create_outages_df(spark, rows))
    ).isEmpty()


def test_tied_causes_share_rank_but_top_causes_are_limited_to_three(spark):
    outages_df = create_outages_df(
        spark,
        [record(cause=cause) for cause in ("wildlife", "trees", "other", "lightning")],
    )
    assert [row.cause_rank for row in gold.cause_breakdown(outages_df).collect()] == [
        1,
        1,
        1,
        1,
    ]
    top_causes = summaries.top_causes_per_company(outages_df).collect()
    assert [row.cause_normalised for row in top_causes] == [
        "Adverse Weather",
        "Unknown",
        "Vegetation",
    ]
