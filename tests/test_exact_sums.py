"""Sums that fall on a rounding tie must round consistently, regardless of row count or partitioning."""

import math
from decimal import Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from faultledger.functions.rounding import exact_sum
from faultledger.operators import gold
from faultledger.plans import layers, profiles, reliability, scorecards, streams
from faultledger.session import run_concurrently
from faultledger.sources.datasets import create_small_dataframe
from tests.support.comparing import collect_rows
from tests.support.records import create_outages_df, record, write_parquet

# Month (also used as the company name) -> (row count, SAIDI per row, exact total rounded half-even).
CASES = {
    "2024-06": (50_003, 0.105, 5250.32),
    "2024-07": (200_001, 0.105, 21000.10),
    "2024-08": (1, 0.0050000004, 0.01),
}

QUERIES = (
    scorecards.company_performance,
    scorecards.cause_breakdown,
    scorecards.monthly_trend,
    scorecards.league_table,
    profiles.monthly_trend_all_months,
    reliability.annual_scorecard,
    layers.gold_job,
    streams.stream_monthly_trend,
    streams.stream_company_totals,
)


@pytest.fixture(scope="module")
def faults():
    return [
        base_record | {"feeder_id": feeder_id}
        for month, (row_count, saidi, _) in CASES.items()
        for base_record in [record(f"{month}-01", edb=month, saidi=saidi)]
        for feeder_id in range(row_count)
    ]


@pytest.mark.parametrize("partitions", [1, 4, 32])
def test_large_sums_round_ties_exactly_in_batch_and_streaming(
    spark, tmp_path, faults, partitions
):
    for partition in range(partitions):
        write_parquet(
            tmp_path / f"interruptions.parquet/{partition}.parquet",
            faults[partition::partitions],
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    results = run_concurrently(
        session,
        lambda query: collect_rows(query(session, str(tmp_path)).select("total_saidi")),
        QUERIES,
    )
    assert list(map(set, results)) == [{case[-1:] for case in CASES.values()}] * len(
        QUERIES
    )


@pytest.mark.parametrize(
    "operator", [gold.company_performance, gold.company_totals, gold.cause_breakdown]
)
def test_sums_preserve_huge_infinite_and_tiny_values(spark, operator):
    values = {
        "huge": [1e30, 1.0],
        "endless": [math.inf, 1.0],
        "offset": [1e30, -1e30, 0.015],
        "fine": [0.005, 1e-18],
    }
    rows = [
        record(minutes=99 * n, edb=name, saidi=x)
        for name in values
        for n, x in enumerate(values[name], 1)
    ]
    totals = dict(
        collect_rows(
            operator(create_outages_df(spark, rows)).select("edb", "total_saidi")
        )
    )
    assert totals == {"huge": 1e30, "endless": math.inf, "offset": 0.02, "fine": 0.01}


def test_exact_sum_matches_decimal_across_signs_precisions_and_scales(spark):
    rng = Random(0)
    precision_scales = [
        (precision, scale)
        for precision in range(1, 16)
        for scale in range(max(0, precision - 6), 19)
    ]
    values = [
        Decimal(rng.randint(-(10**precision), 10**precision)).scaleb(-scale)
        for precision, scale in precision_scales
    ]
    values += map(
        Decimal, ("1099.511627775", "1099.511627776", "-1099.511627775", "-0.000000001")
    )
    rows = [
        {"value": float(value), "times": rng.choice([1, 3, 10**6])} for value in values
    ]
    df = create_small_dataframe(
        spark, [*rows, {"value": None, "times": 1}], "value double, times long"
    )
    unweighted_sum, weighted_sum = df.agg(
        exact_sum(F.col("value")), exact_sum(F.col("value"), F.col("times"))
    ).first()
    with localcontext(prec=50):
        assert tuple(unweighted_sum) == (sum(values), 0)
        assert tuple(weighted_sum) == (
            sum(value * row["times"] for value, row in zip(values, rows)),
            0,
        )
