"""Document likelihood, marginalised over all subword segmentations and under a word-unigram baseline."""

import math
from collections.abc import Iterator
from dataclasses import replace
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.llm.arrays import (
    SplitTexts,
    lengths_to_offsets,
    to_list_array,
    slice_by_weight,
    segment_sums,
    limit_batch_bytes,
    split_words,
)
from faultledger.llm.corpus import (
    ROW_KEY,
    select_texts,
    materialise_and_free_shuffle,
    row_variant,
)
from faultledger.llm.piece_lattice import (
    LATTICE_BYTES,
    Lattice,
    LatticeBuilder,
    Vocabulary,
)

# End-of-document token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Longer words are looked up by digest, which bounds the size of every token that is joined or sent to tasks.
_MAX_WORD_BYTES = 64
_WORD_BATCH_BYTES = 8 << 20
# Spark closes a batch only after it exceeds this size, so keep it slightly below _WORD_BATCH_BYTES.
_MAX_TRANSFER_BYTES = 7 << 20
# Distinct words have few duplicate chunks, so they fill a lattice faster than running text does.
_LATTICE_WORD_BYTES = LATTICE_BYTES // 4

# Absolute discount subtracted from each distinct training word's count and redistributed to the subword model.
DISCOUNT = 0.75
# Total pseudo-count given to the vocabulary's original probabilities, so that no piece drops to zero probability.
PRIOR_PIECES = 1000


class _TokenTotals(NamedTuple):
    """Training token counts: total tokens, distinct tokens and occurrences of ``END_TOKEN``."""

    tokens: int
    kinds: int
    ends: int

    @property
    def spelt(self) -> float:
        """Count mass reserved for the subword model. With no training words, it alone determines word probabilities."""
        return DISCOUNT * (self.kinds - 1) if self.kinds > 1 else self.tokens + 1


def score_documents(
    documents_df: DataFrame,
    training_df: DataFrame,
    vocabulary: Vocabulary,
    common_words: int = 250_000,
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte`` for each row.

    Both scores are log10 probabilities of a text's tokens (its lower-cased words plus ``END_TOKEN``), estimated from
    ``training_df``. Below, ``c`` is a token's training count, ``N`` the total token count and ``V`` the distinct count.

    For ``score``, a word's lattice contains all its subword segmentations, weighted by ``fit_pieces`` and with total
    probability ``q``, plus a whole-word path if the word was seen in training. The combined probability is
    ``(max(c - DISCOUNT, 0) + DISCOUNT * (V - 1) * q) / (N + 1)``, and ``END_TOKEN`` has ``(c + 1) / (N + 1)``.
    ``base_score`` uses add-one smoothing, ``(c + 1) / (N + V + 1)``, so all out-of-vocabulary words score the same
    regardless of spelling.

    ``bits_per_byte`` normalises the score by text length and is null for an empty text.
    Duplicate rows are preserved: each gets its own result, and each is counted in training.

    Each input is scanned once. The ``common_words`` most frequent words are looked up map-side during the scan, and
    the rest with a join. This setting does not affect results: it keeps most tokens, including the hot keys, out of
    the shuffle.
    """
    counts_df = count_tokens(training_df)
    common_counts = most_frequent_tokens(counts_df, common_words)
    totals = _compute_totals(counts_df)
    fitted_vocabulary = fit_pieces(counts_df, vocabulary)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = LatticeBuilder(fitted_vocabulary)
        for batch in limit_batch_bytes(batches, _WORD_BATCH_BYTES):
            passthrough_cols = {name: batch[name] for name in (*ROW_KEY, "n_bytes")}
            words = split_words(batch["text"])
            log_subword_mass = _marginal_likelihoods(
                builder, words.distinct, _LATTICE_WORD_BYTES
            ) + math.log10(totals.spelt)
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    **_look_up_common_words(
                        _hash_long_words(words), log_subword_mass, common_counts
                    ),
                }
            )

    texts_df = select_texts(documents_df, row_variant()).withColumn(
        "n_bytes", F.octet_length("text")
    )
    schema = (
        "doc_id long, variant int, n_bytes int, n_words long, spelt_sum double, n_common long, common_sum double, "
        "common_gain double, rare_words array<struct<token string, spelt double>>"
    )
    scanned_df = materialise_and_free_shuffle(
        texts_df.mapInArrow(scan_batches, schema), _MAX_TRANSFER_BYTES
    )
    bits_per_byte = F.try_divide(
        -F.col("score") * math.log2(10), F.col("n_bytes")
    ).alias("bits_per_byte")
    scored_df = _add_scores(scanned_df, counts_df, totals)
    return scored_df.select(
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        bits_per_byte,
    )


def lattice_likelihood(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row, where ``score`` is the log10 likelihood over all segmentations.

    A segmentation's probability is the product of its piece probabilities. Every text has at least one segmentation,
    since unknown characters use byte fallback. A null or empty text scores 0. No shuffle is required.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = LatticeBuilder(vocabulary)
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": _marginal_likelihoods(builder, batch["text"]),
                }
            )

    return select_texts(documents_df).mapInArrow(
        score_batches, "doc_id long, score double"
    )


def count_tokens(documents_df: DataFrame) -> DataFrame:
    """Return a materialised ``token, occurrences, long_word`` table covering every word and ``END_TOKEN``.

    For a word over 64 bytes, the token is a space (which no word contains) followed by the word's SHA-256 hex digest,
    and ``long_word`` holds the original word. Otherwise ``long_word`` is null.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _WORD_BATCH_BYTES):
            words = split_words(batch["text"])
            words_with_end = pa.concat_arrays(
                [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
            )
            yield pa.record_batch(
                {
                    "word": words_with_end,
                    "occurrences": np.append(np.bincount(words.codes), len(batch)),
                }
            )

    partial_counts_df = (
        select_texts(documents_df)
        .select("text")
        .mapInArrow(count_batches, "word string, occurrences long")
    )
    counts_df = partial_counts_df.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    long_word = F.when(F.octet_length("word") > _MAX_WORD_BYTES, F.col("word"))
    token = F.coalesce(F.concat(F.lit(" "), F.sha2(long_word, 256)), "word")
    return materialise_and_free_shuffle(
        counts_df.select(
            token.alias("token"), "occurrences", long_word.alias("long_word")
        ),
        _MAX_TRANSFER_BYTES,
    )


def fit_pieces(
    counts_df: DataFrame, vocabulary: Vocabulary, steps: int = 3
) -> Vocabulary:
    """Return the vocabulary with probabilities fitted to the words from ``count_tokens`` by expectation maximisation.

    Each distinct word is counted once, because out-of-vocabulary words resemble rare words.
    """
    words_df = counts_df.select(F.coalesce("long_word", "token").alias("word"))
    prior = PRIOR_PIECES * np.exp(vocabulary.log_probs)
    for _ in range(steps):
        piece_counts = prior + _expected_piece_counts(words_df, vocabulary)
        with np.errstate(divide="ignore"):
            vocabulary = replace(
                vocabulary, log_probs=np.log(piece_counts / piece_counts.sum())
            )
    return vocabulary


def most_frequent_tokens(counts_df: DataFrame, max_tokens: int) -> pa.Table:
    """Collect ``count_tokens`` rows using the lowest power-of-two count threshold that keeps at most ``max_tokens``."""
    bit_length = F.length(F.bin("occurrences"))
    histogram = sorted(counts_df.groupBy(bit_length).count().collect(), reverse=True)
    cumulative_counts = np.cumsum([n_tokens for _, n_tokens in histogram])
    selected_lengths = [
        length
        for (length, _), n_tokens in zip(histogram, cumulative_counts)
        if n_tokens <= max_tokens
    ]
    return (
        counts_df.filter(bit_length.isin(selected_lengths))
        .select("token", "occurrences")
        .toArrow()
        .combine_chunks()
    )


def _compute_totals(counts_df: DataFrame) -> _TokenTotals:
    end_count = F.max(F.when(F.col("token") == END_TOKEN, F.col("occurrences")))
    return _TokenTotals(
        *(
            value or 0
            for value in counts_df.agg(
                F.sum("occurrences"), F.count("*"), end_count
            ).first()
        )
    )


def _expected_piece_counts(words_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Return the expected count of each piece over the segmentations of all words (the E-step)."""
    vocab_size = len(vocabulary.spellings)

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        builder = LatticeBuilder(vocabulary)
        piece_counts = np.zeros(vocab_size)
        for batch in batches:
            for lattice in _build_lattices(builder, batch["word"], _LATTICE_WORD_BYTES):
                piece_counts += np.bincount(
                    lattice.pieces, lattice.expected_uses(), vocab_size
                )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts_df = words_df.filter(F.col("word") != END_TOKEN).mapInArrow(
        accumulate_counts, "piece long, uses double"
    )
    piece_totals = materialise_and_free_shuffle(
        partial_counts_df.groupBy("piece").agg(F.sum("uses").alias("uses")),
        _MAX_TRANSFER_BYTES,
    ).toArrow()
    return np.bincount(
        piece_totals["piece"].to_numpy(), piece_totals["uses"].to_numpy(), vocab_size
    )


def _build_lattices(
    builder: LatticeBuilder, texts: pa.Array, max_bytes: int
) -> Iterator[Lattice]:
    return (
        builder.build(texts[batch])
        for batch in slice_by_weight(pc.binary_length(texts).to_numpy(), max_bytes)
    )


def _marginal_likelihoods(
    builder: LatticeBuilder, texts: pa.Array, max_bytes: int = LATTICE_BYTES
) -> np.ndarray:
    scores = [np.empty(0)]
    for lattice in _build_lattices(builder, texts, max_bytes):
        chunk_scores = lattice.forward[lattice.last_nodes] / math.log(10)
        scores.append(
            segment_sums(chunk_scores[lattice.chunks.codes], lattice.chunks.bounds)
        )
    return np.concatenate(scores)


def _hash_long_words(words: SplitTexts) -> SplitTexts:
    is_long = pc.greater(pc.binary_length(words.distinct), _MAX_WORD_BYTES)
    long_words = words.distinct.filter(is_long).cast(pa.binary()).to_pylist()
    digests = pa.array(
        [f" {sha256(word).hexdigest()}" for word in long_words], words.distinct.type
    )
    return (
        words._replace(distinct=pc.replace_with_mask(words.distinct, is_long, digests))
        if long_words
        else words
    )


def _look_up_common_words(
    words: SplitTexts, log_subword_mass: np.ndarray, common_counts: pa.Table
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's common-word contributions to both scores, along with its remaining rare words.

    ``log_subword_mass`` is the log10 of each distinct word's share of the subword model's count mass. A word's gain is
    the increase in that value from adding the whole-word path.
    """
    occurrences = (
        common_counts["occurrences"]
        .take(pc.index_in(words.distinct, common_counts["token"]))
        .fill_null(0)
        .to_numpy()
    )
    is_common = occurrences > 0
    gains = np.zeros(len(log_subword_mass))
    gains[is_common] = (
        np.log10(occurrences[is_common] - DISCOUNT + 10 ** log_subword_mass[is_common])
        - log_subword_mass[is_common]
    )
    is_rare = ~is_common[words.codes]
    n_words = np.diff(words.bounds)
    n_rare = segment_sums(is_rare, words.bounds)
    word_structs = pa.StructArray.from_arrays(
        [words.distinct, log_subword_mass], ["token", "spelt"]
    )
    return {
        "n_words": n_words,
        "spelt_sum": segment_sums(log_subword_mass[words.codes], words.bounds),
        "n_common": n_words - n_rare,
        "common_sum": segment_sums(
            np.log10(occurrences + 1)[words.codes], words.bounds
        ),
        "common_gain": segment_sums(gains[words.codes], words.bounds),
        "rare_words": to_list_array(
            word_structs.take(words.codes[is_rare]), lengths_to_offsets(n_rare)
        ),
    }


def _add_scores(
    scanned_df: DataFrame, counts_df: DataFrame, totals: _TokenTotals
) -> DataFrame:
    """Join rare words to their training counts and add ``n_tokens, n_known, train_tokens, base_score, score``."""
    occurrences = F.col("occurrences")
    log_subword_mass = F.col("spelt")
    aggregations = {
        "n_rare": F.count("*"),
        "rare_sum": F.sum(F.log10(occurrences + 1)),
        "rare_gain": F.sum(
            F.log10(occurrences - DISCOUNT + F.pow(10.0, log_subword_mass))
            - log_subword_mass
        ),
    }
    rare_stats_df = (
        scanned_df.select(*ROW_KEY, F.inline("rare_words"))
        .join(counts_df, "token")
        .groupBy(*ROW_KEY)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    # Duplicate rows share a key, so divide the aggregates above by the number of copies.
    duplicates_df = materialise_and_free_shuffle(
        scanned_df.groupBy(*ROW_KEY)
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    n_rare, rare_sum, rare_gain = (
        F.coalesce(name, F.lit(0)) / F.coalesce("copies", F.lit(1))
        for name in aggregations
    )
    n_tokens = F.col("n_words") + 1
    log_end_count = math.log10(totals.ends + 1)
    base_log_numerator = F.col("common_sum") + rare_sum + log_end_count
    model_log_numerator = (
        F.col("spelt_sum") + F.col("common_gain") + rare_gain + log_end_count
    )
    joined_df = scanned_df.join(rare_stats_df, ROW_KEY, "left").join(
        duplicates_df, ROW_KEY, "left"
    )
    return joined_df.withColumns(
        {
            "n_tokens": n_tokens,
            "n_known": F.col("n_common") + n_rare.cast("long") + int(totals.ends > 0),
            "train_tokens": F.lit(totals.tokens).cast("long"),
            "base_score": base_log_numerator
            - n_tokens * math.log10(totals.tokens + totals.kinds + 1),
            "score": model_log_numerator - n_tokens * math.log10(totals.tokens + 1),
        }
    )
