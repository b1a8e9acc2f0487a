"""Predict the cause of a fault from the crew's explanation, using naive Bayes on hashed word features."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.models.backtest import BacktestResult
from faultledger.operators.cleaning import faults
from faultledger.operators.vocabulary import UNKNOWN_CAUSE
from faultledger.sources.scratch import materialise

# Feature hashing keeps the model size fixed regardless of vocabulary size.
WORD_BUCKETS = 2**16

# Most buckets are empty, so add-one smoothing would overwhelm the counts of the rarer causes.
SMOOTHING = 0.01

# Each training task returns a full-size partial model, so cap the number of tasks.
MAX_TRAINING_TASKS = 4096

# Match letters only. Digits are pole and switch numbers, which carry no signal about the cause.
WORD_PATTERN = r"[\p{L}\p{M}]+"


@dataclass(frozen=True)
class CauseClassifier:
    """A fitted classifier. ``causes`` lists the categories seen in training, most frequent first."""

    causes: list[str]
    bayes: NaiveBayesModel | None

    @classmethod
    def fit(cls, df: DataFrame) -> Self:
        """Train on the ``explanation`` of rows whose ``cause_normalised`` is not unknown."""
        labelled = df.filter(F.col("cause_normalised") != UNKNOWN_CAUSE)
        class_counts = dict(labelled.groupBy("cause_normalised").count().collect())
        causes = sorted(class_counts, key=lambda cause: (-class_counts[cause], cause))
        if not causes:
            return cls(causes, None)
        label = F.array_position(F.lit(causes), F.col("cause_normalised")) - 1
        training_df = _add_features(labelled.coalesce(MAX_TRAINING_TASKS)).withColumn(
            "label", label
        )
        return cls(
            causes,
            NaiveBayes(rawPredictionCol="", probabilityCol="", smoothing=SMOOTHING).fit(
                training_df
            ),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_cause``, which is null only if there was no training data."""
        if self.bayes is None:
            return df.withColumn("predicted_cause", F.lit(None).cast("string"))
        scored = self.bayes.transform(_add_features(df))
        predictions = scored.withColumn(
            "predicted_cause", F.lit(self.causes)[F.col("prediction").cast("int")]
        )
        return predictions.drop("features", "prediction")


def backtest(outages: DataFrame, cut_off: datetime) -> BacktestResult:
    """Train on faults with an explanation before ``cut_off`` and predict a cause for those from then on.

    Accuracy is measured on the holdout faults with a known cause, against a majority-class baseline.
    """
    output_columns = [
        "edb",
        "interruption_identifier",
        "start_datetime",
        "cause_normalised",
    ]
    explained_faults = materialise(
        faults(outages)
        .filter(F.col("explanation") != "")
        .select(*output_columns, "explanation")
    )
    is_holdout = F.col("start_datetime") >= F.lit(cut_off)
    classifier = CauseClassifier.fit(explained_faults.filter(~is_holdout))
    predictions = materialise(
        classifier.predict(explained_faults.filter(is_holdout)).drop("explanation")
    )

    cause = F.col("cause_normalised")
    majority_class = F.lit(next(iter(classifier.causes), None))
    metrics = predictions.filter(cause != UNKNOWN_CAUSE).agg(
        F.count("*").alias("faults"),
        F.avg((cause == F.col("predicted_cause")).cast("int")).alias("accuracy"),
        F.avg((cause == majority_class).cast("int")).alias("baseline_accuracy"),
    )
    return BacktestResult(predictions, metrics)


def _add_features(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(F.coalesce("explanation", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    return hashing_tf.transform(df.withColumn("_words", words)).drop("_words")
