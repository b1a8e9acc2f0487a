from datetime import UTC, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultledger.functions import periods
from faultledger.functions.periods import Period
from faultledger.functions.rounding import round_half_even, rounded_mean, rounded_ratio
from faultledger.functions.rows import get_columns, row_hash
from faultledger.functions.text import WHITESPACE, format_decimal, fold, percent_label
from faultledger.sources.datasets import create_small_dataframe
from tests.support.comparing import collect_rows
from tests.support.records import utc

property_test_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate_expression(spark, data_type, values, expression):
    df = create_small_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )
    return [result for (result,) in collect_rows(df.select(expression(F.col("x"))))]


def test_round_half_even_matches_exact_rounding_for_three_decimal_places(spark):
    exact_values = [
        Fraction(thousandths, 1000) + offset
        for thousandths in range(-3000, 3000)
        for offset in (0, 526_000)
    ]
    rounded = evaluate_expression(
        spark, "double", map(float, exact_values), round_half_even
    )
    assert rounded == [float(round(value, 2)) for value in exact_values]


def test_round_half_even_preserves_null_and_infinity_and_avoids_negative_zero(spark):
    rounded = evaluate_expression(
        spark, "double", [None, float("inf"), -0.001], round_half_even
    )
    assert list(map(str, rounded)) == ["None", "inf", "0.0"]


def test_rounded_ratio_is_exact_and_returns_null_for_zero_divisor(spark):
    ratios = evaluate_expression(
        spark, "bigint", range(4001), lambda x: rounded_ratio(F.lit(7), x)
    )
    assert ratios == [None] + [
        float(round(Fraction(7, divisor), 3)) for divisor in range(1, 4001)
    ]


@property_test_settings
@given(st.lists(st.lists(st.integers(1, 10**8), min_size=1, max_size=4), min_size=30))
def test_rounded_mean_is_exact_for_two_decimal_places(spark, groups):
    rows = [
        {"group": group_id, "x": hundredths / 100}
        for group_id, group in enumerate(groups)
        for hundredths in group
    ]
    means_df = (
        create_small_dataframe(spark, rows, "group int, x double")
        .groupBy("group")
        .agg(rounded_mean(F.col("x")))
    )
    expected = [round(Fraction(sum(group), len(group))) / 100 for group in groups]
    assert dict(means_df.collect()) == dict(enumerate(expected))


@property_test_settings
@given(st.lists(st.text(WHITESPACE + "aZÉß\u200b\U0001d504"), min_size=30))
def test_fold_matches_python_lower_and_strip(spark, texts):
    assert evaluate_expression(spark, "string", texts, fold) == [
        text.lower().strip() for text in texts
    ]


def test_number_formatting_rounds_half_even(spark):
    assert evaluate_expression(
        spark, "double", [0.125, 0.135, 0.545, 1.0, None], percent_label
    ) == [
        *("12%", "14%", "54%", "100%"),
        None,
    ]
    assert evaluate_expression(
        spark, "double", [1234.25, -0.04], lambda x: format_decimal(x, 1)
    ) == ["1,234.2", "0.0"]


@property_test_settings
@given(
    st.lists(
        st.datetimes(min_value=datetime(1900, 1, 1), timezones=st.just(UTC)),
        min_size=30,
    )
)
def test_date_functions_use_utc_regardless_of_session_time_zone(
    spark, generated_timestamps
):
    boundary_timestamps = [
        utc(day) - timedelta(microseconds=1)
        for day in ("1970-01-01", "2024-04-01", "9999-12-01")
    ]
    timestamps = [*generated_timestamps, *boundary_timestamps, utc("2024-04-01")]

    def extract_date_parts(x):
        month = periods.month_number(x)
        parts = [periods.utc_date(x), periods.utc_hour(x), periods.month_label(month)]
        return F.struct(
            *parts, periods.month_start(month), periods.reporting_year(month)
        )

    assert [
        tuple(row.values())
        for row in evaluate_expression(
            spark, "timestamp", timestamps, extract_date_parts
        )
    ] == [
        (
            ts.date(),
            ts.hour,
            f"{ts:%Y-%m}",
            utc(f"{ts:%Y-%m}-01"),
            ts.year + (ts.month >= 4),
        )
        for ts in timestamps
    ]


def test_reporting_year_runs_from_april_to_march():
    year = Period.reporting_year(2025)
    assert (year.start, year.end) == (utc("2024-04-01"), utc("2025-04-01"))
    with pytest.raises(ValueError, match="cannot end before"):
        Period.of("2025-02", "2025-01")


def test_row_hash_distinguishes_nulls_and_strings_by_column_position(spark):
    pairs = [(None, "a"), ("a", None), ("a", ""), ("", "a"), (None, None), ("", "")]
    df = create_small_dataframe(
        spark, [{"p.q": p, "r`s": r} for p, r in pairs], "`p.q` string, `r``s` string"
    )
    assert df.select(row_hash(get_columns(df), seed=0)).distinct().count() == len(pairs)
