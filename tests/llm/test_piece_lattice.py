import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from faultledger.llm import queries
from faultledger.llm.likelihood import (
    DISCOUNT,
    PRIOR_PIECES,
    most_frequent_tokens,
    count_tokens,
    fit_pieces,
    lattice_likelihood,
    score_documents,
)
from faultledger.llm.piece_sampling import decode_pieces, sample_pieces
from faultledger.sources.datasets import create_small_dataframe
from tests.llm.support import make_corpus, normalise_rows, make_edge_case_rows, prose
from tests.support.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def next_pieces(vocabulary):
    """Return a function that yields (piece IDs, characters consumed) for each prefix match, with byte fallback."""
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings)
        if piece_id not in vocabulary.byte_ids
    }

    def match_prefixes(text):
        prefixes = (
            text[:length].encode() for length in range(1, min(len(text), 16) + 1)
        )
        yield from (
            ((piece_to_id[prefix],), length)
            for length, prefix in enumerate(prefixes, 1)
            if prefix in piece_to_id
        )
        if text[0].encode() not in piece_to_id:
            yield tuple(vocabulary.byte_ids[list(text[0].encode())].tolist()), 1

    return match_prefixes


def enumerate_segmentations(next_pieces, text):
    if not text:
        return [()]
    return [
        ids + rest
        for ids, length in next_pieces(text)
        for rest in enumerate_segmentations(next_pieces, text[length:])
    ]


def reference_unigram_scores(rows, is_training):
    tokenized = [
        (doc_id, [*text.encode().lower().split(), None])
        for doc_id, text in normalise_rows(rows)
    ]
    counts = Counter(
        token for doc_id, tokens in tokenized if is_training(doc_id) for token in tokens
    )
    for doc_id, tokens in tokenized:
        denominator = counts.total() + len(counts) + 1
        score = sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


def test_piece_probabilities_sum_to_one(vocabulary):
    assert np.exp(vocabulary.log_probs).sum() == pytest.approx(1)


def test_likelihood_sums_over_all_segmentations(spark, vocabulary, next_pieces):
    rows = list(enumerate(["the", "a cat.", "  é▁", "into\n🙂", "x   y"]))
    paths = {
        doc_id: enumerate_segmentations(next_pieces, f" {text}")
        for doc_id, text in rows
    }
    totals = {
        key: sum(math.exp(vocabulary.log_probs[list(ids)].sum()) for ids in paths[key])
        for key in paths
    }
    assert_same_rows(
        lattice_likelihood(make_corpus(spark, rows), vocabulary).select(
            "doc_id", "score"
        ),
        [(key, math.log10(total)) for key, total in totals.items()],
    )


def test_chunking_does_not_change_likelihood(spark, vocabulary, next_pieces):
    def compute_unchunked_score(text):
        forward = [0.0] + [-math.inf] * len(text)
        for pos in range(len(text)):
            for ids, length in next_pieces(text[pos : pos + 16]):
                log_prob = forward[pos] + vocabulary.log_probs[list(ids)].sum()
                forward[pos + length] = np.logaddexp(forward[pos + length], log_prob)
        return float(forward[-1] / math.log(10))

    rows = [
        *make_edge_case_rows(0),
        (20, prose(Random(0), 3000)),
        (21, "an" * 2000),
        (22, " " * 300),
    ]
    scores = lattice_likelihood(make_corpus(spark, rows), vocabulary).select(
        "doc_id", "score"
    )
    assert_same_rows(
        scores,
        [
            (doc_id, compute_unchunked_score(text and f" {text}"))
            for doc_id, text in normalise_rows(rows)
        ],
    )


@pytest.mark.parametrize(
    ("common_words", "trained_below"), [(0, 25), (50, 25), (10**6, 25), (50, 0)]
)
def test_baseline_matches_reference_unigram_model(
    spark, vocabulary, common_words, trained_below
):
    random = Random(0)
    rows = [
        *make_edge_case_rows(0),
        *((key, prose(random, 300).title()) for key in range(10, 30)),
        (12, "same id, other text"),
    ]
    documents = make_corpus(spark, rows)
    scores = score_documents(
        documents,
        documents.filter(f"doc_id < {trained_below}"),
        vocabulary,
        common_words,
    )
    assert_same_rows(
        scores.drop("score", "bits_per_byte"),
        reference_unigram_scores(rows, lambda key: key < trained_below),
    )


def test_long_hot_word_ranks_as_frequent_and_long_words_do_not_collide(
    spark, vocabulary
):
    hot_word = "é" * 5000
    rows = [
        (key, f"{hot_word} {hot_word}{key % 20} {'w' * (60 + key % 10)}")
        for key in range(40)
    ]
    documents = make_corpus(spark, rows)
    top_tokens = most_frequent_tokens(count_tokens(documents), 2)
    assert top_tokens["occurrences"].to_pylist() == [40, 40] and top_tokens.nbytes < 200
    scores = score_documents(
        documents, documents.filter("doc_id < 15"), vocabulary, common_words=2
    )
    assert_same_rows(
        scores.drop("score", "bits_per_byte"),
        reference_unigram_scores(rows, lambda key: key < 15),
    )


def test_mostly_in_vocabulary_held_out_texts_score_close_to_baseline(spark, vocabulary):
    random = Random(0)
    documents = make_corpus(
        spark, [(key, prose(random, 300).title()) for key in range(2010)]
    )
    scores = score_documents(
        documents.filter("doc_id >= 2000"),
        documents.filter("doc_id < 2000"),
        vocabulary,
    )
    assert [1.15 * row.base_score < row.score < 0 for row in scores.collect()] == [
        True
    ] * 10


def test_em_step_uses_expected_piece_counts_over_all_segmentations(
    spark, vocabulary, next_pieces
):
    words = ["then", "cat.", "then.", "é🙂", "7" * 70]
    expected_counts = PRIOR_PIECES * np.exp(vocabulary.log_probs)
    for word in words:
        paths = enumerate_segmentations(next_pieces, f" {word}")
        log_probs = np.array([vocabulary.log_probs[list(ids)].sum() for ids in paths])
        for ids, posterior in zip(
            paths, np.exp(log_probs - np.logaddexp.reduce(log_probs))
        ):
            np.add.at(expected_counts, list(ids), posterior)
    fitted = fit_pieces(
        count_tokens(make_corpus(spark, enumerate([*words, "Then then", None]))),
        vocabulary,
        steps=1,
    )
    np.testing.assert_allclose(
        np.exp(fitted.log_probs), expected_counts / expected_counts.sum()
    )


@pytest.mark.parametrize("common_words", [0, 10**6])
def test_score_interpolates_word_counts_with_subword_likelihood(
    spark, vocabulary, next_pieces, common_words
):
    training = [
        (0, "The cat the"),
        (0, "The cat the"),
        (1, f"then {'7' * 70}"),
        (2, None),
    ]
    rows = [*training, (3, "THE dog\té🙂"), (3, f"{'7' * 70} {'7' * 71}"), (4, "")]
    fitted = fit_pieces(count_tokens(make_corpus(spark, training)), vocabulary)
    counts = Counter(
        word for _, text in normalise_rows(training) for word in text.lower().split()
    )

    def compute_smoothed_count(word):
        subword_prob = sum(
            math.exp(fitted.log_probs[list(ids)].sum())
            for ids in enumerate_segmentations(next_pieces, f" {word}")
        )
        return max(counts[word] - DISCOUNT, 0) + DISCOUNT * len(counts) * subword_prob

    def compute_score(text):
        eos_count = len(training) + 1
        return sum(
            math.log10(count / (counts.total() + eos_count))
            for count in [*map(compute_smoothed_count, text.lower().split()), eos_count]
        )

    scores = score_documents(
        make_corpus(spark, rows), make_corpus(spark, training), vocabulary, common_words
    )
    assert_same_rows(
        scores.select("doc_id", "score"),
        [(key, compute_score(text)) for key, text in normalise_rows(rows)],
    )


@pytest.mark.parametrize("training", [[], [(1, "an" * 2000)]])
def test_scores_are_finite_with_little_or_no_training_data(spark, vocabulary, training):
    rows = [*make_edge_case_rows(0), (20, "an" * 2000), (21, "🙂" * 2000)]
    scores = score_documents(
        make_corpus(spark, rows), make_corpus(spark, training), vocabulary
    )
    assert [-math.inf < row.score <= 0 for row in scores.collect()] == [True] * len(
        normalise_rows(rows)
    )


def test_query_holds_out_one_of_seven_folds(spark, small_dir):
    rows = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    held_out = {doc_id for doc_id, _ in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    assert_same_rows(
        queries.document_likelihoods(spark, small_dir).drop("score", "bits_per_byte"),
        [
            (key, key in held_out, *rest)
            for key, *rest in reference_unigram_scores(
                rows, lambda key: key not in held_out
            )
        ],
    )


@pytest.mark.parametrize("alpha", [0.0, 0.1])
def test_segmentations_are_sampled_in_proportion_to_their_weight(
    spark, vocabulary, next_pieces, alpha
):
    samples_df = sample_pieces(
        spark.range(20_000).selectExpr("id as doc_id", "'then a' as text"),
        vocabulary,
        alpha,
    )
    observed = Counter(
        tuple(ids) for (ids,) in collect_rows(samples_df.select("piece_ids"))
    )
    paths = enumerate_segmentations(next_pieces, " then a")
    weights = np.exp([alpha * vocabulary.log_probs[list(ids)].sum() for ids in paths])
    expected = 20_000 * weights / weights.sum()
    assert set(observed) == set(paths)
    assert all(
        abs(observed[ids] - count) < 4.5 * math.sqrt(count)
        for ids, count in zip(paths, expected)
    )


def test_sampling_depends_on_seed_and_doc_id_but_not_partitioning(spark, vocabulary):
    rows = [(key, prose(Random(key % 2), 200)) for key in range(12)]
    baseline, repartitioned, reseeded = (
        dict(
            collect_rows(
                sample_pieces(
                    make_corpus(spark, rows, num_partitions), vocabulary, seed=seed
                ).select("doc_id", "piece_ids")
            )
        )
        for num_partitions, seed in [(1, 0), (7, 0), (1, 1)]
    )
    assert baseline == repartitioned
    assert (
        len(
            {tuple(ids) for samples in (baseline, reseeded) for ids in samples.values()}
        )
        == 24
    )


@pytest.mark.parametrize("alpha", [0.0, 0.5, 50.0])
def test_decoding_is_lossless(spark, vocabulary, alpha):
    random = Random(0)
    noise = "".join(
        chr(random.choice(block))
        for block in [range(0x250), range(0xE000, 0x20000)] * 500
    )
    rows = [
        *make_edge_case_rows(0),
        (20, prose(random, 500_000)),
        (21, "e" * 5000),
        (22, noise),
    ]
    pieces = sample_pieces(make_corpus(spark, rows), vocabulary, alpha)
    assert_same_rows(
        pieces.select("doc_id", decode_pieces("piece_ids", vocabulary)),
        normalise_rows(rows),
    )
    assert pieces.filter("not round_trips").isEmpty()


def test_nulls_and_control_pieces_decode_to_empty_string(spark, vocabulary):
    piece_id = vocabulary.spellings.index(b" the")
    ids_df = create_small_dataframe(
        spark,
        [{"ids": ids} for ids in (None, [], [1, piece_id, None, piece_id, 2])],
        "ids array<int>",
    )
    assert collect_rows(ids_df.select(decode_pieces("ids", vocabulary))) == [
        ("",),
        ("",),
        ("the the",),
    ]


def test_sentencepiece_decodes_query_output_to_original_texts(
    spark, small_dir, tokenizer_dir
):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_MODEL_FILE)
    )
    sampled = collect_rows(
        queries.sampled_segmentations(spark, small_dir).select(
            "doc_id", "piece_ids", "round_trips"
        )
    )
    texts = queries.read_table(spark, small_dir, "documents").selectExpr(
        "doc_id", "text", "true"
    )
    assert_same_rows(
        [
            (doc_id, processor.decode(ids), is_lossless)
            for doc_id, ids, is_lossless in sampled
        ],
        texts,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, vocabulary, rows):
    documents = make_corpus(spark, rows)
    assert collect_rows(sample_pieces(documents, vocabulary)) == [
        (1, [], 0, True)
    ] * len(rows)
    assert collect_rows(
        score_documents(documents, documents, vocabulary).select("score")
    ) == [(0.0,)] * len(rows)
