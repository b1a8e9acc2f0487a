"""Train and apply the models on a data directory. Backtests write a quality report to the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from faultledger.functions.periods import Period, utc_midnight
from faultledger.models import (
    anomalies,
    fault_forecast,
    feeder_clusters,
    feeder_risk,
    restoration_time,
)
from faultledger.models import cause_classifier as classifier
from faultledger.models.alias_suggestions import suggest_aliases
from faultledger.operators.cleaning import with_outage_columns
from faultledger.plans.inputs import Inputs, get_output_lake

# The first day of the reporting year that is held out from training.
HOLDOUT_START_DATE = date(2024, 4, 1)


def cause_classifier(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cut_off: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Predict the cause of each fault on or after ``cut_off`` from the crew's explanation, where there is one."""
    result = classifier.backtest(
        Inputs(spark, data_dir).outages(categorised=True), utc_midnight(cut_off)
    )
    get_output_lake(spark, lake_root).report("cause_classifier_quality").replace(
        result.quality
    )
    return result.predictions


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each cause value missing from the vocabulary, based on the crews' explanations."""
    inputs = Inputs(spark, data_dir)
    return suggest_aliases(inputs.outages(), inputs.vocabulary())


def restoration_time_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cut_off: date = HOLDOUT_START_DATE,
) -> DataFrame:
    """Return the predicted and actual duration of each fault on or after ``cut_off``."""
    result = restoration_time.backtest(
        Inputs(spark, data_dir).outages(categorised=True), utc_midnight(cut_off)
    )
    get_output_lake(spark, lake_root).report("restoration_time_quality").replace(
        result.quality
    )
    return result.predictions


def feeder_risk_model(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    first_month: str = "2025-01",
    last_month: str = "2025-03",
) -> DataFrame:
    """Return each feeder's predicted failure probability for a quarter, with the actual outcome."""
    result = feeder_risk.backtest(
        Inputs(spark, data_dir).outages(), Period.of(first_month, last_month)
    )
    get_output_lake(spark, lake_root).report("feeder_risk_quality").replace(
        result.quality
    )
    return result.predictions


def monthly_fault_forecast(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    train_from: str = "2022-04",
    train_to: str = "2024-09",
) -> DataFrame:
    """Forecast each company's monthly fault count six months ahead, and return it with the actuals."""
    result = fault_forecast.backtest(
        Inputs(spark, data_dir).outages(), Period.of(train_from, train_to)
    )
    get_output_lake(spark, lake_root).report("fault_forecast_quality").replace(
        result.quality
    )
    return result.predictions


def feeder_cause_clusters(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, clusters: int = 4
) -> DataFrame:
    """Cluster feeders by their distribution of fault causes, to find peers across companies."""
    result = feeder_clusters.cluster_feeders(
        Inputs(spark, data_dir).outages(categorised=True), clusters
    )
    get_output_lake(spark, lake_root).report("feeder_cluster_profiles").replace(
        result.clusters
    )
    return result.members


def outage_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score and the anomalous feature for each distinct record, including invalid ones."""
    inputs = Inputs(spark, data_dir)
    return anomalies.score_anomalies(
        with_outage_columns(inputs.records().distinct(), inputs.vocabulary())
    )
