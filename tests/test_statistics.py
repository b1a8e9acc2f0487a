"""Tests for the iterative, approximate and randomised statistics against simple reference implementations."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultledger.operators import adjustments, estimates, sampling
from faultledger.plans import statistics
from faultledger.plans.inputs import Inputs
from tests.support.comparing import (
    assert_same_rows,
    run_sql_with_shared_ctes,
    collect_rows,
)
from tests.support.messy import generate_messy_records
from tests.support.records import create_outages_df, record


@pytest.fixture(params=["medium_dir", "messy_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sigma_clipping(spark, folder):
    faults = run_sql_with_shared_ctes(
        "SELECT * FROM categorised WHERE is_unplanned", folder
    )
    expected = []
    for cause, durations in faults.groupby("cause_normalised").duration_minutes:
        inliers, iterations = durations, 0
        while inliers.nunique() > 1:
            log_durations = np.log(inliers)
            is_outlier = (
                log_durations - log_durations.mean()
            ).abs() > 3 * log_durations.std()
            if not is_outlier.any():
                break
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        expected.append(
            (
                cause,
                len(durations),
                len(inliers),
                iterations,
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        )
    assert_same_rows(statistics.duration_sigma_clipping(spark, folder), expected)


def test_sigma_clipping_stops_on_zero_variance_or_single_fault(spark):
    rows = [record(identifier=str(i)) for i in range(30)]
    rows += [
        record(minutes=500_000),
        record(minutes=61),
        record(cause="wildlife", minutes=7),
    ]
    assert_same_rows(
        adjustments.sigma_clipped_durations(create_outages_df(spark, rows)),
        [
            ("Vegetation", 32, 30, 2, 60.0, 60.0, 60.0),
            ("Wildlife", 1, 1, 0, 7.0, 7.0, 7.0),
        ],
    )


def test_cause_adjusted_restoration(spark, folder):
    faults = run_sql_with_shared_ctes(
        "SELECT *, ln(duration_minutes) AS y, 0e0 AS effect FROM company_faults", folder
    )
    for _ in range(10):
        cause_effect = (
            (faults.y - faults.effect)
            .groupby(faults.cause_normalised)
            .transform("mean")
        )
        faults["effect"] = (
            (faults.y - cause_effect).groupby(faults.edb).transform("mean")
        )
    expected = [
        (
            edb,
            len(group),
            np.exp(group.y.mean() - faults.y.mean()),
            np.exp(group.effect.iloc[0]),
        )
        for edb, group in faults.groupby("edb")
    ]
    assert_same_rows(statistics.cause_adjusted_restoration(spark, folder), expected)


def test_unknown_cause_reallocation(spark, folder):
    faults = run_sql_with_shared_ctes("SELECT * FROM company_faults", folder)
    faults["band"] = np.searchsorted([30, 60, 180, 360], faults.duration_minutes)
    known = faults[faults.cause_normalised != "Unknown"]
    unknown = faults[faults.cause_normalised == "Unknown"]
    counts = pd.crosstab(known.band, known.cause_normalised).reindex(
        range(5), fill_value=0
    )
    likelihood = (counts + 1) / (counts.sum() + 5)
    expected = []
    for edb, group in unknown.groupby("edb"):
        weights = pd.Series(1.0, counts.columns)
        for _ in range(20):
            weighted_likelihood = likelihood.loc[group.band] * weights
            weights = weighted_likelihood.div(
                weighted_likelihood.sum(axis=1), axis=0
            ).sum()
        expected += [(edb, cause, weight) for cause, weight in weights.items()]
    assert_same_rows(statistics.unknown_cause_reallocation(spark, folder), expected)


def test_reallocation_is_empty_without_known_causes(spark):
    assert adjustments.reallocate_unknown_causes(
        create_outages_df(spark, [record(cause=None)])
    ).isEmpty()


def test_approx_quantiles_are_within_rank_error(spark, folder):
    durations_by_edb = (
        run_sql_with_shared_ctes("SELECT * FROM outages", folder)
        .groupby("edb")
        .duration_minutes
    )
    result = collect_rows(statistics.approx_duration_quantiles(spark, folder))
    assert {
        edb: num_rows for edb, num_rows, *_ in result
    } == durations_by_edb.size().to_dict()
    for edb, num_rows, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            assert (durations_by_edb.get_group(edb) < estimate).sum() <= (
                probability + 0.002
            ) * num_rows + 1
            assert (durations_by_edb.get_group(edb) <= estimate).sum() >= (
                probability - 0.002
            ) * num_rows - 1


def test_approx_quantiles_stay_accurate_when_merging_many_sketches(spark):
    num_rows = 300_000
    permuted_duration = (
        (F.col("id") * 7919 % num_rows).cast("double").alias("duration_minutes")
    )
    outages_df = spark.range(num_rows, numPartitions=24).select(
        F.lit("Alpha").alias("edb"), permuted_duration
    )
    ((_, _, *quantiles),) = collect_rows(
        estimates.approx_duration_quantiles(outages_df)
    )
    assert [estimate / num_rows for estimate in quantiles] == pytest.approx(
        [0.25, 0.5, 0.75, 0.99], abs=0.002
    )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_counts = run_sql_with_shared_ctes(
        """
        SELECT edb, coalesce(month, 'all'), sum(copies)::BIGINT,
            count(DISTINCT interruption_identifier), count(DISTINCT feeder_id)
        FROM described WHERE edb IS NOT NULL AND month IS NOT NULL GROUP BY edb, ROLLUP (month)
        """,
        folder,
    )
    approx_counts = sorted(
        collect_rows(statistics.approx_distinct_outages(spark, folder))
    )
    for actual, expected in zip(
        approx_counts,
        sorted(exact_counts.itertuples(index=False, name=None)),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        for estimate, count in zip(actual[3:], expected[3:], strict=True):
            assert abs(estimate - count) <= (max(3, 0.05 * count) if count else 0)


def test_finds_frequent_causes_in_high_cardinality_data(spark):
    num_rows, bucket = 400_000, F.col("id") % 1000
    cause = (
        F.when(bucket < 300, "").when(bucket < 311, "Météo").when(bucket < 315, "rare")
    )
    records_df = spark.range(num_rows, numPartitions=16).select(
        cause.otherwise(F.col("id").cast("string")).alias("cause")
    )
    rows_by_cause = {
        row.cause: row for row in estimates.frequent_causes(records_df).collect()
    }
    assert {
        cause: row.approx_rows for cause, row in rows_by_cause.items()
    } == pytest.approx(
        {"": 0.3 * num_rows, "Météo": 0.011 * num_rows}, abs=0.005 * num_rows
    )
    assert {row.total_rows for row in rows_by_cause.values()} == {num_rows}


def test_finds_frequent_causes_in_published_records(spark, folder):
    causes = run_sql_with_shared_ctes(
        "SELECT cause FROM records WHERE cause IS NOT NULL", folder
    ).cause
    shares = causes.value_counts(normalize=True)
    result = statistics.approx_frequent_causes(spark, folder).toPandas()
    assert (
        set(shares[shares > 0.01].index)
        <= set(result.cause)
        <= set(shares[shares >= 0.005].index)
    )
    assert set(result.total_rows) == {len(causes)}


def test_audit_sample_has_expected_stratum_sizes_and_is_subset_of_outages(
    spark, folder
):
    outages_df = Inputs(spark, folder).outages(categorised=True)
    sample_df = statistics.audit_sample(spark, folder)
    stratum_sizes = (
        run_sql_with_shared_ctes("SELECT * FROM categorised", folder)
        .groupby(["edb", "cause_normalised"])
        .size()
    )
    assert_same_rows(
        sample_df.select(
            "edb", "cause_normalised", "sample_no", "stratum_rows", "weight"
        ),
        [
            (*key, i + 1, size, size / min(size, 20))
            for key, size in stratum_sizes.items()
            for i in range(min(size, 20))
        ],
    )
    sampled_outages_df = sample_df.drop("sample_no", "stratum_rows", "weight")
    assert sampled_outages_df.exceptAll(
        outages_df.select(sampled_outages_df.columns)
    ).isEmpty()


@pytest.mark.parametrize(
    "draw", [sampling.audit_sample, sampling.saidi_confidence_intervals]
)
def test_sampling_is_deterministic_for_given_seed(spark, draw):
    rows = generate_messy_records(Random(5), 600)
    reordered_df = (
        create_outages_df(spark, rows[::-1])
        .repartition(3)
        .withColumn("ingested_at", F.current_timestamp())
    )
    assert_same_rows(
        draw(create_outages_df(spark, rows), seed=1), draw(reordered_df, seed=1)
    )
    with pytest.raises(AssertionError):
        assert_same_rows(draw(reordered_df, seed=1), draw(reordered_df, seed=2))


def test_audit_sample_is_uniform_within_strata(spark):
    rows = [
        record(edb=f"Company {i}", minutes=minutes)
        for i in range(2000)
        for minutes in range(1, 5)
    ]
    counts_df = (
        sampling.audit_sample(create_outages_df(spark, rows), size=1)
        .groupBy("duration_minutes")
        .count()
    )
    assert [count for _, count in counts_df.collect()] == pytest.approx(
        [500] * 4, abs=80
    )


def test_bootstrap_intervals_match_analytical_standard_error(spark, folder):
    saidi_by_edb = (
        run_sql_with_shared_ctes(
            "SELECT edb, coalesce(saidi_value, 0) AS saidi FROM outages", folder
        )
        .groupby("edb")
        .saidi
    )
    intervals = statistics.saidi_confidence_intervals(spark, folder).collect()
    assert {row.edb: row.total_saidi for row in intervals} == pytest.approx(
        saidi_by_edb.sum().to_dict()
    )
    for row in intervals:
        expected_std_error = np.sqrt((saidi_by_edb.get_group(row.edb) ** 2).sum())
        assert row.std_error == pytest.approx(expected_std_error, rel=0.3)
        assert (
            0.5 * expected_std_error
            <= row.total_saidi - row.lower_saidi
            <= 4.5 * expected_std_error
        )
        assert (
            0.5 * expected_std_error
            <= row.upper_saidi - row.total_saidi
            <= 4.5 * expected_std_error
        )
