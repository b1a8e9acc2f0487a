from itertools import combinations
from random import Random

import numpy as np
import pytest

from faultledger.llm import queries
from faultledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import make_corpus, normalise_rows, make_edge_case_rows, prose
from tests.support.comparing import assert_same_rows, collect_rows


def brute_force_near_duplicates(rows, shingle_size):
    shingles = {}
    for doc_id, text in normalise_rows(rows):
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(1, len(words) - shingle_size + 1))
            if words
        }
    group_by_id = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            group_by_id.update(
                dict.fromkeys(merged := group_by_id[a] | group_by_id[b], merged)
            )
    return [
        (doc, len(shingles[doc]), min(group_by_id[doc]), doc == min(group_by_id[doc]))
        for doc, _ in normalise_rows(rows)
    ]


def edit_random_words(random, text, num_edits):
    words = text.split()
    for pos in random.sample(range(len(words)), num_edits):
        words[pos] = prose(random, 1)
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(chunks=8, chunk_errors=2)]
)
def test_signatures_within_max_distance_always_share_a_bucket(similarity):
    random = np.random.default_rng(0)
    signatures = random.integers(0, 256, (2000, similarity.signature_bytes), np.uint8)
    # Worst case: give every chunk one more error than it tolerates, then remove a single error overall.
    ranks = random.random(
        (len(signatures), similarity.chunks, similarity.chunk_bytes)
    ).argsort(axis=2)
    over_limit_errors = (ranks <= similarity.chunk_errors).reshape(signatures.shape)
    errors = over_limit_errors.copy()
    errors[
        np.arange(len(errors)), (errors * random.random(errors.shape)).argmax(axis=1)
    ] = False
    assert set(errors.sum(axis=1)) == {similarity.max_distance}
    assert (
        (similarity.buckets(signatures) == similarity.buckets(signatures ^ errors))
        .any(axis=1)
        .all()
    )
    assert not (
        similarity.buckets(signatures)
        == similarity.buckets(signatures ^ over_limit_errors)
    ).any()


@pytest.mark.parametrize(("width", "tile_rows"), [(2, 512), (2, 3), (5, 512)])
def test_duplicate_groups_match_brute_force(spark, width, tile_rows):
    random = Random(width)
    template = prose(random, 150)
    edit_chain = [prose(random, 200)]
    long_text = prose(random, 40_000)
    for _ in range(25):
        edit_chain.append(edit_random_words(random, edit_chain[-1], 16 // width))
    words = prose(random, 10 + width).split()
    texts = [
        *(
            edit_random_words(random, template, random.randint(6, 24) // width)
            for _ in range(80)
        ),
        *edit_chain,
        *[prose(random, 30)] * 40,
        *(" ".join(words[: width - 1 + num_shingles]) for num_shingles in (6, 8, 10)),
        *(
            long_text,
            edit_random_words(random, long_text, 50),
            long_text[: len(long_text) // 2],
            "ONE",
            "one\n",
            "Été",
            "été",
        ),
    ]
    random.shuffle(texts)
    rows = [*enumerate(texts, -20), *make_edge_case_rows(1000)]
    groups = find_near_duplicate_groups(
        make_corpus(spark, rows), SimilarityConfig(width, tile_rows=tile_rows)
    )
    assert_same_rows(groups, brute_force_near_duplicates(rows, width))


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = prose(Random(1), 100)
    other_text = prose(Random(2), 100)
    expected_rows = [
        (2, text.encode().upper().decode()),
        (5, other_text),
        (6, None),
        (7, ""),
    ]
    documents = make_corpus(
        spark,
        [
            *expected_rows,
            (3, text),
            (4, f"{text} more"),
            (5, other_text),
            (None, other_text),
        ],
    )
    assert_same_rows(drop_near_duplicates(documents), make_corpus(spark, expected_rows))


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []


def test_rejects_similarity_threshold_too_low_for_signature():
    with pytest.raises(ValueError, match="missed"):
        SimilarityConfig(percent=50)


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.near_duplicate_documents(spark, small_dir),
        brute_force_near_duplicates(rows, 2),
    )
