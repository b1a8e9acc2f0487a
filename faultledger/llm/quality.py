"""A quality classifier: kernel ridge regression on document statistics, calibrated by isotonic regression.

Random Fourier features approximate a Gaussian kernel, which reduces training to a fixed-size linear system. The
normal equations are aggregated over all labelled rows on the executors, so neither the model nor the data collected
to the driver grows with the corpus.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.llm.arrays import (
    find_run_offsets,
    flatten_bytes,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
    limit_batch_bytes,
    split_words,
)
from faultledger.llm.corpus import binary_labels, select_texts
from faultledger.session import shuffle_partitions
from faultledger.sources.scratch import materialise

# Byte classes whose share of each text is used as a statistic. Unlisted bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": b" \t\r\v\f",
    "line_break_share": b"\n",
    "punctuation_share": b".,;:'\"()-?",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "symbol_share",
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_word_pair_share",
)

_BATCH_ROWS = 2048
_CALIBRATION_STEPS = 1000


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel, plus an intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, length_scales: np.ndarray, n_features: int, seed: int
    ) -> "FourierFeatures":
        """Sample random Fourier features for the kernel ``exp(-|(x - y) / length_scales|^2 / 2)``."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(length_scales), n_features)) / length_scales[:, None],
            rng.uniform(0, 2 * np.pi, n_features),
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([features, np.ones(len(features))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, and the isotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id, score, predicted, ridge_score`` for each row of ``document_statistics``."""

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, features in _featurise_batches(batches, self.features):
                ridge_scores = features @ self.weights
                calibrated_scores = np.interp(
                    ridge_scores, self.knots, self.probabilities
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": calibrated_scores,
                        "ridge_score": ridge_scores,
                    }
                )

        scored = statistics.mapInArrow(
            score_batches, "doc_id long, score double, ridge_score double"
        )
        return scored.select(
            "doc_id",
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
            "ridge_score",
        )


def score_quality(
    documents: DataFrame, labels: DataFrame, label_col: str = "quality"
) -> DataFrame:
    """Train on the labelled documents and return ``doc_id, score, predicted, ridge_score`` for every row.

    ``score`` is the probability of label 1, based only on the text. Null and empty texts have all-zero statistics
    and are scored normally. Duplicate rows get identical scores, and each counts as a training example. With no
    labelled documents every score is 0.5; with a single class every score equals that label. Texts are read once.
    """
    statistics = materialise(document_statistics(documents))
    return fit_quality(statistics, labels, label_col).score(statistics)


def document_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the values of ``STATISTICS`` computed over its full text."""

    def compute_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, 1 << 20):
            values = np.column_stack(
                [_byte_class_shares(batch["text"]), *_word_statistics(batch["text"])]
            )
            statistics = to_list_array(
                values.ravel(), np.arange(len(batch) + 1) * len(STATISTICS)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "statistics": statistics})

    return select_texts(documents).mapInArrow(
        compute_statistics, "doc_id long, statistics array<double>"
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    n_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all labelled rows of ``document_statistics``.

    ``bandwidth`` is the kernel's width in standard deviations of each statistic. Calibration uses leave-one-out
    scores, which reflect out-of-sample behaviour without requiring a holdout set.
    """
    examples = materialise(
        statistics.join(binary_labels(labels, label_col), "doc_id").select(
            "statistics", "label"
        )
    )
    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    ).first()
    length_scales = bandwidth * np.array(
        [max(stddev or 0.0, 1e-3) for stddev in stddevs]
    )
    feature_map = FourierFeatures.draw(length_scales, n_features, seed)
    gram, moments = _normal_equations(examples, feature_map)
    gram_inverse = np.linalg.inv(gram + penalty * np.eye(len(gram)))
    weights = gram_inverse @ moments
    calibration_points = _leave_one_out_scores(
        examples, feature_map, weights, gram_inverse
    )
    return QualityModel(
        feature_map, weights, *fit_isotonic_curve(calibration_points or [(0.0, 0.5, 1)])
    )


def fit_isotonic_curve(
    points: list[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to ``(x, mean, count)`` points sorted by x, using pool adjacent violators (PAVA)."""
    pools: list[tuple[float, int, int]] = []
    for _, mean, count in points:
        total, n_points = mean * count, 1
        while pools and pools[-1][0] * count >= total * pools[-1][1]:
            prev_total, prev_count, prev_n_points = pools.pop()
            total = total + prev_total
            count = count + prev_count
            n_points = n_points + prev_n_points
        pools.append((total, count, n_points))
    totals, counts, n_points = map(np.array, zip(*pools))
    return np.array([x for x, _, _ in points]), np.repeat(totals / counts, n_points)


def _featurise_batches(
    batches: Iterator[pa.RecordBatch], feature_map: FourierFeatures
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(start, _BATCH_ROWS)
            yield rows, feature_map(
                rows["statistics"].flatten().to_numpy().reshape(len(rows), -1)
            )


def _normal_equations(
    examples: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'y`` by tree aggregation: per partition, per group of partitions, then globally."""
    size = len(feature_map.phases) + 2

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cross_products = np.zeros((size, size))
        for batch, features in _featurise_batches(batches, feature_map):
            augmented = np.column_stack([features, batch["label"].to_numpy()])
            cross_products += augmented.T @ augmented
        upper_triangle = cross_products[np.triu_indices(size)]
        yield pa.record_batch(
            {"sums": to_list_array(upper_triangle, np.array([0, len(upper_triangle)]))}
        )

    partition_group = F.spark_partition_id() % math.isqrt(
        shuffle_partitions(examples.sparkSession)
    )
    partition_sums = examples.mapInArrow(accumulate, "sums array<double>")
    vector_sum = Summarizer.sum(F.col("sums")).alias("sums")
    group_sums = (
        partition_sums.select(
            partition_group.alias("group"), array_to_vector("sums").alias("sums")
        )
        .groupBy("group")
        .agg(vector_sum)
    )
    cross_products = np.zeros((size, size))
    for total in group_sums.groupBy(F.lit(True)).agg(vector_sum).collect():
        cross_products[np.triu_indices(size)] = total.sums.toArray()
    cross_products += np.triu(cross_products, 1).T
    return cross_products[:-1, :-1], cross_products[:-1, -1]


def _leave_one_out_scores(
    examples: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin leave-one-out ridge scores on a fixed grid, returning each bin's score, mean label and row count."""

    def bin_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in _featurise_batches(batches, feature_map):
            leverage = np.einsum("ij,ij->i", features @ gram_inverse, features)
            scores = (features @ weights - leverage * batch["label"].to_numpy()) / (
                1 - leverage
            )
            bin_ids = np.rint(scores.clip(-0.5, 1.5) * _CALIBRATION_STEPS).astype(
                np.int64
            )
            yield pa.record_batch({"step": bin_ids, "label": batch["label"]})

    bin_stats = (
        examples.mapInArrow(bin_scores, "step long, label int")
        .groupBy("step")
        .agg(F.avg("label"), F.count("*"))
    )
    return sorted(
        (bin_id / _CALIBRATION_STEPS, mean, count)
        for bin_id, mean, count in bin_stats.collect()
    )


def _byte_class_shares(texts: pa.Array) -> np.ndarray:
    n_classes = len(_BYTE_CLASSES) + 1
    class_by_byte = np.full(256, n_classes - 1, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values()):
        class_by_byte[list(byte_values)] = class_id
    data, offsets = flatten_bytes(texts)
    counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_classes + class_by_byte[data],
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(-1, n_classes) / np.diff(offsets).clip(min=1)[:, None]


def _word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    text_ids = offsets_to_segment_ids(words.bounds)
    word_lengths = np.diff(flatten_bytes(words.distinct)[1])[words.codes]
    # Sorting by (text, word) keeps each text's words in the same index range, so ``text_ids`` stays aligned.
    text_word_keys = text_ids * len(words.distinct) + words.codes
    word_run_offsets = find_run_offsets(np.sort(text_word_keys))
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(
        top_word_counts, text_ids[word_run_offsets[:-1]], np.diff(word_run_offsets)
    )
    next_word_codes = np.where(
        np.diff(text_ids, append=-1) == 0, np.roll(words.codes, -1) + 1, 0
    )
    bigram_run_offsets = find_run_offsets(
        np.sort(text_word_keys * (len(words.distinct) + 1) + next_word_codes)
    )
    divisor = word_counts.clip(min=1)
    return [
        np.log1p(word_counts),
        np.log1p(segment_sums(word_lengths, words.bounds) / divisor),
        segment_sums(word_lengths <= 3, words.bounds) / divisor,
        np.bincount(text_ids[word_run_offsets[:-1]], minlength=len(texts)) / divisor,
        top_word_counts / divisor,
        np.bincount(text_ids[bigram_run_offsets[:-1]], minlength=len(texts)) / divisor,
    ]
