"""Forecast each company's monthly fault count as a company level times an industry-wide seasonal factor.

A single company's history is too short and too distorted by storms to estimate seasonality reliably, so it is
pooled across all companies.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.measures import cross_company_window
from faultledger.functions.periods import Period, month_label, month_number
from faultledger.models.backtest import BacktestResult
from faultledger.operators.cleaning import faults
from faultledger.sources.scratch import materialise

# Half-life of the exponential decay that down-weights older months when estimating a company's level.
HALF_LIFE_MONTHS = 18


def backtest(
    outages: DataFrame, training_period: Period, horizon: int = 6
) -> BacktestResult:
    """Fit on ``training_period`` and forecast the next ``horizon`` months for each company with faults in it.

    Reports mean absolute error against a seasonal naive baseline, which repeats the count from twelve months earlier.
    """
    if training_period.last - training_period.first < 11:
        raise ValueError(
            "a seasonal forecast needs at least twelve months to learn from"
        )
    full_period = Period(training_period.first, training_period.last + horizon)
    month = F.col("month")
    actual = F.col("actual_faults")
    seasonal_factor = F.col("season")
    is_training = month <= training_period.last
    company_window = Window.partitionBy("edb")
    weight = F.when(
        is_training, F.pow(0.5, (training_period.last - month) / HALF_LIFE_MONTHS)
    )
    level = F.sum(weight * actual).over(company_window) / F.sum(
        weight * seasonal_factor
    ).over(company_window)

    predictions = materialise(
        faults(outages, "edb")
        .filter(full_period.contains(F.col("start_datetime")))
        .groupBy("edb", month_number("start_datetime").alias("month"))
        .count()
        .groupBy("edb")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(month, "count"))).alias(
                "by_month"
            )
        )
        .filter(F.array_min(F.map_keys("by_month")) <= training_period.last)
        .withColumn(
            "month",
            F.explode(F.sequence(F.lit(full_period.first), F.lit(full_period.last))),
        )
        .select(
            "edb",
            month,
            F.coalesce(F.try_element_at("by_month", month), F.lit(0)).alias(
                "actual_faults"
            ),
        )
        .withColumn("calendar_month", month % 12)
        .withColumn(
            "season",
            F.avg(F.when(is_training, actual)).over(
                cross_company_window("calendar_month")
            ),
        )
        .withColumn(
            "year_earlier_faults", F.lag(actual, 12).over(company_window.orderBy(month))
        )
        .withColumn("forecast_faults", level * seasonal_factor)
        .filter(~is_training)
        .select(
            "edb",
            month_label(month).alias("month"),
            actual,
            "year_earlier_faults",
            "forecast_faults",
        )
    )
    metrics = predictions.agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(F.col("forecast_faults") - actual)).alias("mean_error"),
        F.avg(F.abs(F.col("year_earlier_faults") - actual)).alias("baseline_error"),
    )
    return BacktestResult(predictions, metrics)
