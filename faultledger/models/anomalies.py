"""Compute an anomaly score for each outage record, to prioritise records for audit.

Normal records are modelled as a set of histograms, following the histogram-based outlier score (HBOS) of Goldstein
and Dengel (2012). Each feature is compared within the record's peer group and scored in bits: 0 in the group's most
frequent bin, plus one for each halving of the frequency. The feature scores are additive and individually explainable.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultledger.functions.periods import MINUTE, elapsed_time, utc_hour
from faultledger.functions.rows import row_hash
from faultledger.sources.scratch import materialise

DISPLAY_COLUMNS = (
    "edb",
    "interruption_identifier",
    "feeder_id",
    "start_datetime",
    "end_datetime",
    "duration_minutes",
    "customers_interrupted",
    "saidi_value",
    "cause_normalised",
    "is_unplanned",
)


class AnomalyFeature(NamedTuple):
    """A peer group key and the values that determine a record's histogram bin within that group."""

    peers: Column
    values: Sequence[Column]

    @property
    def bin(self) -> Column:
        """Hash the peer group and bin into one key, so nulls are counted and joined like any other value."""
        return row_hash([self.peers, *self.values], seed=0)


def get_anomaly_features() -> dict[str, AnomalyFeature]:
    """Return the features used for anomaly scoring, keyed by name."""
    company = F.col("edb")
    cause = F.col("cause_normalised")
    is_unplanned = F.col("is_unplanned")
    # Within a company, SAIDI is proportional to the customer minutes lost, so their ratio exposes data entry errors.
    customer_minutes = elapsed_time("start_datetime", "end_datetime", MINUTE) * F.col(
        "customers_interrupted"
    )
    return {
        "duration": AnomalyFeature(cause, _log2_bin(F.col("duration_minutes"))),
        "customers": AnomalyFeature(company, _log2_bin(F.col("customers_interrupted"))),
        "saidi": AnomalyFeature(
            company, _log2_bin(F.try_divide("saidi_value", customer_minutes))
        ),
        "cause": AnomalyFeature(is_unplanned, [cause]),
        "time": AnomalyFeature(is_unplanned, [utc_hour("start_datetime")]),
    }


def score_anomalies(records: DataFrame) -> DataFrame:
    """Score records with the outage columns, valid or not, against histograms fitted on the whole input.

    Adds a score per feature, their sum as ``anomaly_score``, and the highest-scoring feature as ``main_reason``.
    """
    bin_columns = {
        f"{name}_bin": feature.bin for name, feature in get_anomaly_features().items()
    }
    scored = materialise(records.select(*DISPLAY_COLUMNS).withColumns(bin_columns))
    histograms = materialise(_fit_histograms(scored))
    scores = {name: F.col(f"{name}_score") for name in get_anomaly_features()}
    for name in scores:
        bin_scores = histograms.filter(F.col("aspect") == name).select("bin", "bits")
        scored = scored.join(
            bin_scores.toDF(f"{name}_bin", f"{name}_score"), f"{name}_bin"
        )

    max_score = F.greatest(*scores.values())
    reason = F.coalesce(
        *(
            F.when((score == max_score) & (score > 0), name)
            for name, score in scores.items()
        )
    )
    return scored.drop(*bin_columns).withColumns(
        {"anomaly_score": sum(scores.values()), "main_reason": reason}
    )


def _fit_histograms(binned: DataFrame) -> DataFrame:
    """Compute ``bits`` per feature and bin: log2 of the peer group's largest bin count divided by this bin's count.

    Bins are powers of two, hours or causes, so the model size is independent of the number of records.
    """
    observations = (
        F.struct(
            F.lit(name).alias("aspect"),
            F.xxhash64(peers).alias("peers"),
            F.col(f"{name}_bin").alias("bin"),
        )
        for name, (peers, _) in get_anomaly_features().items()
    )
    max_count = F.max("count").over(Window.partitionBy("aspect", "peers"))
    counts = (
        binned.select(F.inline(F.array(*observations)))
        .groupBy("aspect", "peers", "bin")
        .count()
    )
    return counts.withColumn("bits", F.log2(max_count / F.col("count")))


def _log2_bin(value: Column) -> list[Column]:
    """Bin positive values by power of two; zero and negative values each get a separate bin."""
    return [F.signum(value), F.floor(F.log2(value))]
