"""Predict a fault's duration from the features available when it starts.

Log duration is modelled as additive effects of cause, company, customer count and time of day. All four features
are categorical, so the ridge regression is fitted on one weighted row per combination instead of one per fault.
"""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.periods import utc_hour
from faultledger.models.backtest import BacktestResult
from faultledger.operators.cleaning import faults
from faultledger.operators.quantiles import duration_histogram, histogram_quantile
from faultledger.sources.scratch import materialise

# Fraction of durations winsorised in each tail before fitting, so outliers from mistyped dates cannot distort the fit.
WINSORISED_SHARE = 0.02

# Ridge penalty as a pseudo-count: each effect is shrunk as if this many extra faults had shown zero effect.
PRIOR_FAULTS = 10


@dataclass(frozen=True)
class RestorationModel:
    """A fitted duration model. ``low``, ``median`` and ``high`` are quantiles of the training log durations."""

    regression: PipelineModel
    low: float
    median: float
    high: float

    @classmethod
    def fit(cls, training_faults: DataFrame) -> Self | None:
        """Fit the model on categorised faults, or return None if the input is empty."""
        probabilities = (WINSORISED_SHARE, 0.5, 1 - WINSORISED_SHARE)
        log_quantiles = (
            F.log(histogram_quantile(probability)) for probability in probabilities
        )
        row_count, low, median, high = (
            duration_histogram(training_faults, [])
            .agg(total("rows"), *log_quantiles)
            .first()
        )
        if row_count == 0:
            return None
        log_duration = F.log("duration_minutes")
        weighted_examples = materialise(
            training_faults.groupBy(_fault_feature_tokens().alias("circumstances")).agg(
                F.count("*").alias("weight"),
                F.avg(_clamp(log_duration, low, high)).alias("label"),
            )
        )
        vectorizer = CountVectorizer(inputCol="circumstances", outputCol="features")
        ridge = LinearRegression(
            weightCol="weight", regParam=PRIOR_FAULTS / row_count, standardization=False
        )
        return cls(
            Pipeline(stages=[vectorizer, ridge]).fit(weighted_examples),
            low,
            median,
            high,
        )

    def predict(self, new_faults: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Feature values not seen in training are ignored."""
        scored = self.regression.transform(
            new_faults.withColumn("circumstances", _fault_feature_tokens())
        )
        minutes = F.exp(_clamp(F.col("prediction"), self.low, self.high))
        return scored.withColumn("predicted_minutes", minutes).drop(
            "circumstances", "features", "prediction"
        )


def backtest(outages: DataFrame, cut_off: datetime) -> BacktestResult:
    """Train on the faults before ``cut_off`` and predict the duration of the remaining ones.

    The metric is mean absolute error on log duration, compared with a baseline that predicts the training median.
    """
    output_columns = [
        "edb",
        "interruption_identifier",
        "start_datetime",
        "duration_minutes",
    ]
    dataset = materialise(
        faults(outages).select(
            *output_columns, "cause_normalised", "customers_interrupted"
        )
    )
    is_test = F.col("start_datetime") >= F.lit(cut_off)
    model = RestorationModel.fit(dataset.filter(~is_test))
    test_faults = dataset.filter(is_test)
    if model is None:
        predictions = test_faults.select(
            *output_columns, F.lit(None).cast("double").alias("predicted_minutes")
        )
    else:
        predictions = materialise(
            model.predict(test_faults).select(*output_columns, "predicted_minutes")
        )

    actual = F.log("duration_minutes")
    baseline = F.lit(model.median if model else None)
    metrics = predictions.agg(
        F.count("*").alias("faults"),
        F.avg(F.abs(F.log("predicted_minutes") - actual)).alias("mean_log_error"),
        F.avg(F.abs(baseline - actual)).alias("baseline_log_error"),
    )
    return BacktestResult(predictions, metrics)


def _fault_feature_tokens() -> Column:
    """Encode the features available at fault start as tokens like ``cause=Wildlife``. Nulls get their own token."""
    features = {
        "cause": F.col("cause_normalised"),
        "company": F.col("edb"),
        "customer_digits": F.floor(F.log10("customers_interrupted")),
        "quarter_of_day": F.floor(utc_hour("start_datetime") / 6),
    }
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(value, F.lit(high)))
