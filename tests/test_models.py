"""Test the models on holdout data, messy data and insufficient training data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faultledger.functions.periods import Period
from faultledger.models import (
    anomalies,
    cause_classifier,
    fault_forecast,
    feeder_clusters,
    feeder_risk,
    restoration_time,
)
from faultledger.models.alias_suggestions import suggest_aliases
from faultledger.operators.standard_causes import standard_vocabulary
from faultledger.plans import predictions
from faultledger.plans.inputs import Inputs
from tests.support.comparing import (
    assert_same_rows,
    run_sql_with_shared_ctes,
    collect_rows,
)
from tests.support.records import create_outages_df, record, utc

CUTOFF = utc("2024-04-01")
QUARTER = Period.of("2025-01", "2025-03")


def get_expected_rows(sql, input_dir):
    result_pdf = run_sql_with_shared_ctes(sql, input_dir).astype(object)
    return list(
        result_pdf.where(result_pdf.notna(), None).itertuples(index=False, name=None)
    )


def test_classifier_beats_baseline_on_holdout(spark, lake, medium_dir):
    labelled_df = predictions.cause_classifier(spark, medium_dir, lake.root).where(
        "cause_normalised != 'Unknown'"
    )
    metrics = lake.report("cause_classifier_quality").read().first()
    assert (
        metrics.accuracy
        == labelled_df.where("cause_normalised = predicted_cause").count()
        / labelled_df.count()
    )
    assert metrics.accuracy >= metrics.baseline_accuracy + 0.2


def test_classifier_predicts_every_holdout_fault_with_explanation(spark, messy_dir):
    predictions_df = predictions.cause_classifier(spark, messy_dir)
    holdout_sql = """
        SELECT edb, interruption_identifier, cause_normalised FROM categorised
        WHERE is_unplanned AND explanation <> '' AND month >= '2024-04'
    """
    assert_same_rows(
        predictions_df.drop("start_datetime", "predicted_cause"),
        get_expected_rows(holdout_sql, messy_dir),
    )
    assert predictions_df.where(
        "predicted_cause is null or predicted_cause = 'Unknown'"
    ).isEmpty()


def test_classifier_uses_full_explanation_and_trains_only_on_known_causes_before_cutoff(
    spark,
):
    rows = [
        record("2023-06-01", cause="trees", explanation="Limb on line"),
        record("2023-06-01", cause="wildlife", explanation="Nest on line"),
        record("2023-06-01", cause="other", explanation="limb limb limb"),
        record("2024-04-01", cause="lightning", explanation="on line " * 2000 + "LIMB"),
        record("2024-06-01", cause=None, explanation="nest!"),
    ]
    predictions_df = cause_classifier.backtest(
        create_outages_df(spark, rows), CUTOFF
    ).predictions
    assert [
        row.predicted_cause
        for row in predictions_df.orderBy("start_datetime").collect()
    ] == ["Vegetation", "Wildlife"]


def test_held_out_aliases_are_recovered_from_explanations(spark, medium_dir):
    inputs = Inputs(spark, medium_dir)
    second_most_common_sql = """
        SELECT spelling, cause_normalised FROM categorised WHERE cause_normalised <> 'Unknown'
        GROUP BY spelling, cause_normalised
        QUALIFY row_number() OVER (PARTITION BY cause_normalised ORDER BY count(explanation) DESC, spelling) = 2
    """
    held_out_aliases = dict(get_expected_rows(second_most_common_sql, medium_dir))
    vocabulary_df = inputs.vocabulary().where(~F.col("alias").isin(*held_out_aliases))
    is_vague = F.pmod(F.xxhash64("start_datetime"), F.lit(20)) == 0
    outages_df = inputs.outages().withColumn(
        "cause", F.when(is_vague, "to be advised").otherwise(F.col("cause"))
    )
    suggestions = {
        row.spelling: row
        for row in suggest_aliases(outages_df, vocabulary_df).collect()
    }
    assert {
        spelling: suggestions[spelling].suggested_category
        for spelling in held_out_aliases
    } == held_out_aliases
    assert all(suggestions[spelling].is_reliable for spelling in held_out_aliases)
    assert not suggestions["to be advised"].is_reliable


def test_suggests_aliases_only_for_unmapped_spellings_with_explanations(spark):
    cause_notes = [
        *[
            ("trees", "limb"),
            ("wildlife", "nest"),
            ("other", "limb"),
            (None, "limb"),
            (" ", "limb"),
            ("x9", None),
        ],
        *[(" V1", "limb down"), ("v1", "big limb"), ("V1", "limb"), ("v1", "nest")],
    ]
    outages_df = create_outages_df(
        spark, [record(cause=cause, explanation=note) for cause, note in cause_notes]
    )
    suggestions_df = suggest_aliases(outages_df, standard_vocabulary(spark))
    assert collect_rows(suggestions_df) == [("v1", 4, "Vegetation", 0.75, False)]


@pytest.mark.parametrize(
    ("model", "only_answer"),
    [(cause_classifier, "Vegetation"), (restoration_time, pytest.approx(60))],
)
def test_predicts_null_without_training_data_and_constant_with_one_example(
    spark, model, only_answer
):
    holdout_row = record(
        edb=None, cause=None, customers=None, minutes=5, explanation="?"
    )
    for training_rows, expected in [
        ([], None),
        ([record("2023-06-01", explanation="limb")], only_answer),
    ]:
        result = model.backtest(
            create_outages_df(spark, [*training_rows, holdout_row]), CUTOFF
        )
        assert [row[-1] for row in result.predictions.collect()] == [expected]
        assert result.quality.count() == 1


def test_restoration_model_beats_median_baseline_on_holdout(spark, lake, medium_dir):
    predictions_pdf = predictions.restoration_time_model(
        spark, medium_dir, lake.root
    ).toPandas()
    median = run_sql_with_shared_ctes(
        "SELECT * FROM faults WHERE month < '2024-04'", medium_dir
    ).duration_minutes.median()
    error = (
        np.log(predictions_pdf.predicted_minutes / predictions_pdf.duration_minutes)
        .abs()
        .mean()
    )
    assert error <= 0.9 * np.log(median / predictions_pdf.duration_minutes).abs().mean()
    assert lake.report(
        "restoration_time_quality"
    ).read().first().mean_log_error == pytest.approx(error)


def test_restoration_model_predicts_finite_duration_for_every_holdout_fault(
    spark, messy_dir
):
    predicted_minutes = (
        predictions.restoration_time_model(spark, messy_dir)
        .toPandas()
        .predicted_minutes
    )
    assert len(predicted_minutes) == len(
        run_sql_with_shared_ctes(
            "SELECT * FROM faults WHERE month >= '2024-04'", messy_dir
        )
    )
    assert (np.isfinite(predicted_minutes) & (predicted_minutes > 0)).all()


def test_feeder_risk_ranks_failed_feeders_higher(spark, lake, medium_dir):
    scores_pdf = predictions.feeder_risk_model(spark, medium_dir, lake.root).toPandas()
    margins = np.subtract.outer(
        scores_pdf.risk[scores_pdf.failed].to_numpy(),
        scores_pdf.risk[~scores_pdf.failed].to_numpy(),
    )
    roc_auc = (np.sign(margins).mean() + 1) / 2
    assert roc_auc >= 0.65
    assert lake.report("feeder_risk_quality").read().first().roc_area == pytest.approx(
        roc_auc
    )
    assert scores_pdf.risk.mean() == pytest.approx(scores_pdf.failed.mean(), abs=0.1)


def test_feeder_risk_has_correct_counts_and_no_data_leakage(spark, messy_dir):
    outages_df = Inputs(spark, messy_dir).outages()
    scores_df = feeder_risk.backtest(outages_df, QUARTER).predictions
    outcomes_sql = """
        SELECT edb, feeder_id, count(*) FILTER (month < '2025-01') AS past,
            bool_or(month BETWEEN '2025-01' AND '2025-03')
        FROM faults WHERE edb IS NOT NULL AND feeder_id IS NOT NULL GROUP BY edb, feeder_id HAVING past > 0
    """
    assert_same_rows(
        scores_df.where("risk between 0 and 1").drop("risk"),
        get_expected_rows(outcomes_sql, messy_dir),
    )
    history_only_df = feeder_risk.backtest(
        outages_df.where(F.col("start_datetime") < QUARTER.start), QUARTER
    ).predictions
    assert_same_rows(scores_df.drop("failed"), history_only_df.drop("failed"))


def test_feeder_risk_defaults_to_half_without_training_quarters(spark):
    scores_df = feeder_risk.backtest(
        create_outages_df(spark, [record("2024-12-31")]), QUARTER
    ).predictions
    assert collect_rows(scores_df) == [("Alpha", 1, 1, False, 0.5)]


def test_forecast_is_no_worse_than_seasonal_naive_baseline(spark, lake, medium_dir):
    forecast_pdf = predictions.monthly_fault_forecast(
        spark, medium_dir, lake.root
    ).toPandas()
    error = (forecast_pdf.forecast_faults - forecast_pdf.actual_faults).abs().mean()
    assert (
        error
        <= (forecast_pdf.year_earlier_faults - forecast_pdf.actual_faults).abs().mean()
    )
    assert lake.report(
        "fault_forecast_quality"
    ).read().first().mean_error == pytest.approx(error)


def test_forecast_has_correct_counts_and_no_data_leakage(spark, messy_dir):
    training_period = Period.of("2022-04", "2024-09")
    outages_df = Inputs(spark, messy_dir).outages()
    counts = (
        run_sql_with_shared_ctes("SELECT * FROM faults", messy_dir)
        .groupby(["edb", "month"])
        .size()
    )
    expected = [
        (
            edb,
            str(month),
            counts.get((edb, str(month)), 0),
            counts.get((edb, str(month - 12)), 0),
        )
        for edb in {
            edb for edb, month in counts.index if "2022-04" <= month <= "2024-09"
        }
        for month in pd.period_range("2024-10", "2025-03", freq="M")
    ]
    forecast_df = fault_forecast.backtest(outages_df, training_period).predictions
    assert_same_rows(
        forecast_df.where("forecast_faults >= 0").drop("forecast_faults"), expected
    )
    history_only_result = fault_forecast.backtest(
        outages_df.where(training_period.contains(F.col("start_datetime"))),
        training_period,
    )
    assert_same_rows(
        forecast_df.drop("actual_faults"),
        history_only_result.predictions.drop("actual_faults"),
    )


@pytest.mark.parametrize(
    ("data", "unexplained"), [("medium_dir", 0.6), ("messy_dir", 1.0)]
)
def test_clusters_explain_profile_variance_and_report_centroid_distances(
    spark, lake, request, data, unexplained
):
    input_dir = request.getfixturevalue(data)
    faults_pdf = run_sql_with_shared_ctes(
        "SELECT * FROM company_faults WHERE feeder_id IS NOT NULL", input_dir
    )
    counts = pd.crosstab(
        [faults_pdf.edb, faults_pdf.feeder_id], faults_pdf.cause_normalised
    )
    counts = counts[counts.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    members_pdf = (
        predictions.feeder_cause_clusters(spark, input_dir, lake.root)
        .toPandas()
        .set_index(["edb", "feeder_id"])
    )
    assert members_pdf.faults.to_dict() == counts.sum(axis=1).to_dict()
    squared_distances = (
        (profiles - profiles.groupby(members_pdf.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert members_pdf.distance.to_dict() == pytest.approx(
        np.sqrt(squared_distances).to_dict()
    )
    assert (
        squared_distances.sum()
        <= unexplained * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )
    cluster_sizes_df = (
        lake.report("feeder_cluster_profiles").read().select("cluster_id", "feeders")
    )
    assert (
        dict(cluster_sizes_df.collect())
        == members_pdf.cluster_id.value_counts().to_dict()
    )


def test_identical_profiles_share_one_cluster(spark):
    causes = (
        "trees",
        "trees",
        "trees",
        "wildlife",
        "wildlife",
        "wildlife",
        "other",
        "other",
    )
    rows = [
        record(feeder_id=feeder, cause=cause, minutes=1 + i)
        for feeder in (1, 2, 3)
        for i, cause in enumerate(causes)
    ]
    members_df = feeder_clusters.cluster_feeders(create_outages_df(spark, rows)).members
    assert set(collect_rows(members_df.select("cluster_id", "distance"))) == {(0, 0.0)}


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    def create_consistent_record(
        identifier, start=CUTOFF, minutes=70, customers=20, **overrides
    ):
        overrides.setdefault("saidi", minutes * customers / 10_000)
        return record(
            start, minutes, identifier=identifier, customers=customers, **overrides
        )

    normal_rows = [
        create_consistent_record(str(day), CUTOFF + timedelta(days=day), 64 + day % 60)
        for day in range(200)
    ]
    anomalous_rows = [
        create_consistent_record("duration", minutes=90_000),
        create_consistent_record("customers", customers=50_000),
        create_consistent_record("saidi", saidi=-3.0),
        create_consistent_record("cause", cause="planned outage"),
        create_consistent_record("time", CUTOFF + timedelta(hours=13)),
    ]
    ranked = (
        anomalies.score_anomalies(
            create_outages_df(spark, normal_rows + anomalous_rows)
        )
        .orderBy(F.desc("anomaly_score"))
        .collect()
    )
    assert all(row.main_reason == row.interruption_identifier for row in ranked[:5])
    assert {(row.anomaly_score, row.main_reason) for row in ranked[5:]} == {(0, None)}


def test_every_distinct_record_has_finite_anomaly_score(spark, messy_dir):
    scores = (
        predictions.outage_anomaly_scores(spark, messy_dir).toPandas().anomaly_score
    )
    assert len(scores) == len(
        run_sql_with_shared_ctes("SELECT * FROM counted", messy_dir)
    )
    assert (np.isfinite(scores) & (scores >= 0)).all()
