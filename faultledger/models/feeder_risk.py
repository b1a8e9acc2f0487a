"""Predict each feeder's failure probability for the next quarter with logistic regression on its fault history.

The model trains on the four quarters before the cut-off, using point-in-time features as of each quarter's start.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.functions.measures import total
from faultledger.functions.periods import Period, floor_divide, month_number
from faultledger.functions.rounding import round_half_even
from faultledger.models.backtest import BacktestResult
from faultledger.operators.cleaning import faults
from faultledger.operators.running import with_running_sums
from faultledger.sources.schemas import FEEDER_KEY
from faultledger.sources.scratch import materialise

TRAINING_QUARTERS = (-4, -3, -2, -1)
REGULARISATION = 1e-3

# Further decimal places would only reflect floating-point summation order during fitting.
RISK_PLACES = 6


def backtest(outages: DataFrame, quarter: Period) -> BacktestResult:
    """Score every feeder with a prior fault for ``quarter``, alongside the actual ``failed`` label.

    The quality metric is ROC AUC: the probability that a failed feeder outscores a non-failed one, ties counting half.
    """
    if quarter.last - quarter.first != 2:
        raise ValueError("the period to score must be three months long")
    histories = materialise(
        faults(outages, *FEEDER_KEY)
        .filter(F.col("start_datetime") < F.lit(quarter.end))
        .withColumn(
            "quarter", floor_divide(month_number("start_datetime") - quarter.first, 3)
        )
        .groupBy(*FEEDER_KEY)
        .agg(
            _history_as_of(0).alias("scored"),
            F.array(*map(_history_as_of, TRAINING_QUARTERS)).alias("training"),
        )
    )
    examples = histories.select(F.inline("training")).filter(F.col("past_faults") > 0)
    feeders = histories.select(*FEEDER_KEY, "scored.*").filter(F.col("past_faults") > 0)
    weighted_examples = (
        examples.groupBy(examples.columns)
        .count()
        .sortWithinPartitions(examples.columns)
    )
    scored = _add_risk_scores(feeders, materialise(weighted_examples))
    predictions = materialise(
        scored.select(*FEEDER_KEY, "past_faults", "failed", "risk")
    )
    return BacktestResult(predictions, evaluate_ranking(predictions))


def evaluate_ranking(predictions: DataFrame) -> DataFrame:
    """Return one row with the failed and non-failed (``held``) feeder counts and the exact ROC AUC."""
    risk = F.col("risk")
    failed = F.col("failed")
    not_failed = F.col("held")
    counts = predictions.groupBy(risk).agg(
        F.count_if(failed).alias("failed"), F.count_if(~failed).alias("held")
    )
    ranked = with_running_sums(counts, [], risk, F.floor(risk * 1000), ["held"])
    concordant_pairs = F.sum(failed * (F.col("running_held") - not_failed / 2))
    return ranked.agg(
        total(failed).alias("failed"),
        total(not_failed).alias("held"),
        F.try_divide(
            F.try_divide(concordant_pairs, F.sum(failed)), F.sum(not_failed)
        ).alias("roc_area"),
    )


def _history_as_of(origin: int) -> Column:
    """Aggregate a feeder's fault history as of the start of quarter ``origin``, and whether it failed that quarter."""
    quarters_ago = origin - F.col("quarter")
    return F.struct(
        F.count_if(quarters_ago > 0).alias("past_faults"),
        F.count_if(quarters_ago.between(1, 4)).alias("last_year"),
        F.count_if(quarters_ago == 1).alias("last_quarter"),
        F.max(quarters_ago).alias("quarters_known"),
        F.lit(float(origin % 4 == 0)).alias("same_season"),
        F.bool_or(quarters_ago == 0).alias("failed"),
    )


def _feature_columns() -> list[Column]:
    long_run_rate = F.col("past_faults") / (F.col("quarters_known") + 1)
    return [
        F.log(long_run_rate),
        F.log1p("last_year"),
        F.log1p("last_quarter"),
        F.col("same_season"),
    ]


def _add_risk_scores(feeders: DataFrame, examples: DataFrame) -> DataFrame:
    """Add a ``risk`` column from a model fitted on the distinct ``examples``, weighted by ``count``."""
    sample_count, failure_count = examples.agg(
        total("count"), total(F.when(F.col("failed"), F.col("count")))
    ).first()
    if failure_count in (0, sample_count):
        # A classifier needs both classes, so fall back to Laplace's rule of succession.
        return feeders.withColumn(
            "risk", F.lit((failure_count + 1) / (sample_count + 2))
        )
    inputs = {
        "features": array_to_vector(F.array(_feature_columns())),
        "label": F.col("failed").cast("double"),
    }
    model = LogisticRegression(weightCol="count", regParam=REGULARISATION).fit(
        examples.withColumns(inputs)
    )
    terms = zip(model.coefficients.toArray().tolist(), _feature_columns(), strict=True)
    log_odds = model.intercept + sum(weight * feature for weight, feature in terms)
    return feeders.withColumn(
        "risk", round_half_even(1 / (1 + F.exp(-log_odds)), RISK_PLACES)
    )
