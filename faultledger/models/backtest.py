"""Result type for evaluating a model on a holdout period."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class BacktestResult(NamedTuple):
    """Predictions alongside actual values, and a single row of evaluation metrics."""

    predictions: DataFrame
    quality: DataFrame
