"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

The ratios (Wang and Manning, 2012) scale up discriminative n-grams, so regularisation shrinks those the least.
Character n-grams need no vocabulary and generalise to inflected and misspelt forms in any language.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructType

from faultledger.llm.arrays import (
    to_code_points,
    normalise_text,
    ngram_hashes,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
    limit_batch_bytes,
)
from faultledger.llm.corpus import (
    binary_labels,
    drop_null_doc_ids,
    materialise_and_free_shuffle,
    select_utf8_texts,
)

NGRAM_LENGTHS = (4, 5, 6)

_SLOT_BITS = 20
_NO_NGRAM_SLOT = 1 << _SLOT_BITS
_BATCH_BYTES = 1 << 18
_ROWS_PER_TRAINING_TASK = 10_000

# Counts are divided by sqrt(text length + this prior), so a single word cannot dominate a very short text.
_LENGTH_PRIOR = 200
# Smoothing pseudo-count for every n-gram, split between the classes in proportion to their total counts.
_PRIOR_COUNT = 4
# Critical value of the likelihood-ratio test; about one n-gram in 10,000 reaches it by chance.
_SIGNIFICANCE_THRESHOLD = 15.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the hash slots of the selected n-grams, their log-count ratios and their learned weights."""

    slots: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text is scored by the intercept alone."""

        @F.arrow_udf("double")
        def predict_probability(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            slot_weights = np.zeros(_NO_NGRAM_SLOT + 1, np.float32)
            slot_weights[self.slots] = self.ratios * self.weights
            for texts in text_arrays:
                margins = [np.empty(0)]
                for batch in limit_batch_bytes(
                    [pa.record_batch({"text": texts})], _BATCH_BYTES
                ):
                    slots, offsets = _ngram_slots(batch["text"])
                    margins.append(
                        segment_sums(slot_weights.take(slots).sum(axis=0), offsets)
                        * _length_scale(offsets)
                    )
                yield pa.array(
                    np.exp(
                        -np.logaddexp(0, -(np.concatenate(margins) + self.intercept))
                    )
                )

        # Marked nondeterministic only to stop Spark from re-evaluating the UDF for every reference to the score.
        return predict_probability.asNondeterministic()(
            F.make_valid_utf8(F.coalesce(text, F.lit("")))
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_training_rows: int = 50_000,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on a deterministic random sample of at most ``max_training_rows`` distinct, untruncated labelled texts.

    The cap lets the sampled labels be broadcast, so texts outside the sample are never shuffled. The model uses every
    n-gram whose frequency differs significantly between the classes. If there are none, as with a single class or no
    labels, every text scores the smoothed fraction of toxic examples. Duplicate texts count once and take their
    majority label, with ties resolved to 1.
    """
    labelled = materialise_and_free_shuffle(
        _sample_training_texts(
            documents, binary_labels(labels, label), max_training_rows
        )
    )
    doc_freqs = _count_document_frequencies(labelled)
    num_clean, num_toxic = doc_freqs[:, _NO_NGRAM_SLOT]
    slots, ratios = _select_significant_ngrams(doc_freqs[:, :_NO_NGRAM_SLOT])
    if not len(slots):
        return ToxicityModel(
            slots, ratios, ratios, math.log((num_toxic + 0.5) / (num_clean + 1))
        )
    num_rows = int(num_clean + num_toxic)
    training_df = materialise_and_free_shuffle(
        _featurise(labelled, slots, ratios)
    ).coalesce(math.ceil(num_rows / _ROWS_PER_TRAINING_TASK))
    model = LogisticRegression(
        regParam=penalty / num_rows, standardization=False, maxIter=60, tol=1e-5
    ).fit(training_df)
    return ToxicityModel(slots, ratios, model.coefficients.toArray(), model.intercept)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` for each row; ``predicted`` is 1 when ``score >= 0.5``."""
    scored = drop_null_doc_ids(documents).select(
        F.col("doc_id").cast("long"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return drop_null_doc_ids(documents).where(model.score("text") < threshold)


def _sample_training_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``text, label`` for up to ``max_rows`` distinct texts, sampling by digest before fetching the text."""
    texts = select_utf8_texts(documents)
    digest = F.sha2("text", 256)
    by_digest = (
        texts.select("doc_id", digest.alias("digest"))
        .join(labels, "doc_id")
        .groupBy("digest")
    )
    deduplicated = by_digest.agg(
        F.min("doc_id").alias("first_id"),
        (F.avg("label") >= 0.5).cast("int").alias("label"),
    )
    sample = F.broadcast(
        _sample_by_hash(materialise_and_free_shuffle(deduplicated), max_rows)
    )
    sampled_texts = texts.join(
        sample, (F.col("doc_id") == F.col("first_id")) & (digest == F.col("digest"))
    )
    return sampled_texts.select("text", "label").distinct()


def _sample_by_hash(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the rows with the lowest hashes, pre-filtering to about ``2 * max_rows`` before the single-task limit."""
    unit_hash = F.pmod(F.xxhash64("digest"), F.lit(1 << 53)) / (1 << 53)
    candidates = labels.where(unit_hash < (2 * max_rows + 100) / max(1, labels.count()))
    return candidates.orderBy(unit_hash, "digest").limit(max_rows)


def _ngram_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot for each n-gram length and character position, and the offsets that delimit each text."""
    code_points, offsets = to_code_points(
        [f" {normalise_text(text)} " for text in texts.to_pylist()]
    )
    slots = np.empty((len(NGRAM_LENGTHS), len(code_points)), np.int64)
    for row, length in zip(slots, NGRAM_LENGTHS):
        hashes = ngram_hashes(code_points, length) * np.uint32(0x2C1B3C6D)
        row[: len(hashes)] = hashes >> (32 - _SLOT_BITS)
        row[(offsets[1:, None] - np.arange(1, length)).clip(min=0)] = _NO_NGRAM_SLOT
    return slots, offsets


def _length_scale(offsets: np.ndarray) -> np.ndarray:
    return np.sqrt(1000 / (np.diff(offsets) + _LENGTH_PRIOR))


def _count_document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Count documents per class and slot. Every document has ``_NO_NGRAM_SLOT``, so it holds the class totals."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * (_NO_NGRAM_SLOT + 1), np.int64)
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            slots, offsets = _ngram_slots(batch["text"])
            for start, stop, label in zip(
                offsets, offsets[1:], batch["label"].to_pylist()
            ):
                counts.reshape(2, -1)[label][slots[:, start:stop].ravel()] += 1
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "rows": counts[nonzero_indices]}
        )

    totals = (
        labelled.mapInArrow(count_partition, "cell long, rows long")
        .groupBy("cell")
        .sum("rows")
        .toArrow()
    )
    doc_freqs = np.zeros(2 * (_NO_NGRAM_SLOT + 1))
    doc_freqs[totals[0].to_numpy()] = totals[1].to_numpy()
    return doc_freqs.reshape(2, -1)


def _select_significant_ngrams(doc_freqs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots that differ significantly between classes (G-test), ascending, and their log-count ratios."""
    if not doc_freqs.any(axis=1).all():
        return np.empty(0, np.int64), np.empty(0)
    class_shares = doc_freqs.sum(axis=1, keepdims=True) / doc_freqs.sum()
    expected = class_shares * doc_freqs.sum(axis=0).clip(min=1)
    g_statistic = 2 * (doc_freqs * np.log(doc_freqs.clip(min=1) / expected)).sum(axis=0)
    slots = np.flatnonzero(g_statistic >= _SIGNIFICANCE_THRESHOLD)
    log_clean, log_toxic = np.log(doc_freqs[:, slots] / class_shares + _PRIOR_COUNT)
    return slots, log_toxic - log_clean


def _featurise(labelled: DataFrame, slots: np.ndarray, ratios: np.ndarray) -> DataFrame:
    def featurise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slot_to_feature = np.full(_NO_NGRAM_SLOT + 1, -1, np.int32)
        slot_to_feature[slots] = np.arange(len(slots))
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            batch_slots, offsets = _ngram_slots(batch["text"])
            features = slot_to_feature.take(batch_slots)
            selected = np.nonzero(features >= 0)
            flat_indices, counts = np.unique(
                offsets_to_segment_ids(offsets)[selected[1]] * len(slots)
                + features[selected],
                return_counts=True,
            )
            row_ids, feature_ids = np.divmod(flat_indices, len(slots))
            values = counts * ratios[feature_ids] * _length_scale(offsets)[row_ids]
            vectors = _to_sparse_vectors(
                len(slots),
                feature_ids,
                values,
                np.searchsorted(row_ids, np.arange(len(batch) + 1)),
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})

    return labelled.mapInArrow(
        featurise_partition,
        StructType().add("label", IntegerType()).add("features", VectorUDT()),
    )


def _to_sparse_vectors(
    size: int, indices: np.ndarray, values: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Convert CSR matrix rows to Spark's ``VectorUDT`` layout: type (0 for sparse), size, indices and values."""
    vector_types = np.zeros(len(offsets) - 1, np.int8)
    sizes = np.full(len(offsets) - 1, size, np.int32)
    fields = [
        vector_types,
        sizes,
        to_list_array(indices.astype(np.int32), offsets),
        to_list_array(values, offsets),
    ]
    return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names).cast(
        to_arrow_type(VectorUDT.sqlType())
    )
