"""Suggest categories for unmapped cause spellings from the crew explanations recorded with them.

Unlike edit distance, this also works for company codes and synonyms, which resemble no known alias. Each
explanation's predicted cause counts as one vote. Vague explanations default to the majority class, so categories
are ranked by how significantly their vote share exceeds their baseline share rather than by raw vote count.
"""

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.text import fold
from faultledger.models.cause_classifier import CauseClassifier
from faultledger.operators.cleaning import known
from faultledger.operators.vocabulary import UNKNOWN_CAUSE, with_mapped_category
from faultledger.sources.scratch import materialise


def suggest_aliases(
    outages: DataFrame, vocabulary: DataFrame, max_p_value: float = 0.001
) -> DataFrame:
    """Suggest a category for each unmapped spelling that has explanations, with the share of ``notes`` that agree.

    A suggestion is flagged ``is_reliable`` if an uninformative spelling, such as "see notes", would reach
    that level of agreement with a probability of at most ``max_p_value``.
    """
    votes = materialise(_count_votes(outages, vocabulary))
    count = F.col("count")
    agreement = F.col("agreement")
    baseline = F.col("usual_share")
    baseline_shares = votes.filter(F.col("spelling").isNull()).select(
        "suggested_category",
        (count / F.sum(count).over(Window.partitionBy())).alias("usual_share"),
    )
    spelling_window = Window.partitionBy("spelling")
    return (
        known(votes, "spelling")
        .withColumn("notes", F.sum(count).over(spelling_window))
        .withColumn("agreement", count / F.col("notes"))
        .join(baseline_shares, "suggested_category")
        .withColumn(
            "evidence",
            F.signum(agreement - baseline)
            * F.col("notes")
            * _kl_divergence(agreement, baseline),
        )
        .withColumn(
            "place",
            F.row_number().over(
                spelling_window.orderBy(F.desc("evidence"), "suggested_category")
            ),
        )
        .filter(F.col("place") == 1)
        .withColumn("is_reliable", F.col("evidence") >= -log(max_p_value))
        .select("spelling", "notes", "suggested_category", "agreement", "is_reliable")
    )


def _count_votes(outages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count votes per unmapped spelling and category. Outages with a known cause are grouped under a null spelling."""
    cause = F.col("cause_normalised")
    spelling = F.col("spelling")
    explained_outages = materialise(
        with_mapped_category(
            outages.filter(F.col("explanation") != ""), vocabulary, "cause_normalised"
        )
        .select(
            F.when(cause.isNull(), fold("cause")).alias("spelling"),
            cause,
            "explanation",
        )
        .filter((cause != UNKNOWN_CAUSE) | (spelling != ""))
    )
    predictions = CauseClassifier.fit(explained_outages).predict(explained_outages)
    return predictions.groupBy(
        spelling, F.col("predicted_cause").alias("suggested_category")
    ).count()


def _kl_divergence(observed: Column, expected: Column) -> Column:
    """Return the KL divergence between two Bernoulli proportions.

    By the Chernoff bound, n samples deviate this far with a probability below exp(-n * divergence).
    """
    outcomes = [(observed, expected), (1 - observed, 1 - expected)]
    return sum(
        F.coalesce(p * F.log(F.try_divide(p, q)), F.lit(0.0)) for p, q in outcomes
    )
