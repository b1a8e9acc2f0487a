import math
from random import Random

import numpy as np
import pytest

from faultledger.llm import queries
from faultledger.llm.hamming_search import MultiIndex, find_nearest_codes, sign_code
from faultledger.sources.datasets import create_small_dataframe
from tests.support.comparing import assert_same_rows, collect_rows


def make_codes_df(spark, rows):
    records = [{"id": key, "code": code, "shard": "other"} for key, code in rows]
    return create_small_dataframe(spark, records, "id long, code binary, shard string")


def brute_force_top_k(query_codes, codes, k):
    query_codes, codes = (
        {(key, code) for key, code in rows if key is not None and code}
        for rows in (query_codes, codes)
    )
    for query_id, query in query_codes:
        candidates = (row for row in codes if len(row[1]) == len(query))
        ranked = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), key)
            for key, code in candidates
        )
        yield from (
            (query_id, rank, key, distance)
            for rank, (distance, key) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("rows", "width", "k"),
    [(1, 1, 3), (9, 8, 20), (3000, 2, 10), (3000, 8, 10), (500, 33, 4)],
)
def test_index_search_is_exact_including_ties(rows, width, k):
    random = np.random.default_rng(rows)
    codes = random.integers(0, 256, (rows, width), np.uint8)
    query_codes = np.concatenate([codes[:20], ~codes[:20]])
    distances = np.unpackbits(query_codes[:, None] ^ codes, axis=2).sum(
        axis=2, dtype=np.int64
    )
    assert np.array_equal(
        MultiIndex(codes).search(query_codes, k),
        np.sort(distances << 32 | np.arange(rows))[:, :k],
    )


def test_search_stops_probing_once_top_k_is_guaranteed(monkeypatch):
    codes = np.random.default_rng(0).integers(0, 256, (5000, 8), np.uint8)
    codes[1] = codes[0] ^ np.array([0, 0, 0, 0, 0, 0, 0, 3], np.uint8)
    index, radii = MultiIndex(codes), []
    original_probe = index._probe
    monkeypatch.setattr(
        index, "_probe", lambda *args: radii.append(args[1]) or original_probe(*args)
    )
    assert index.search(codes[:1], 2).tolist() == [[0, 2 << 32 | 1]]
    assert radii == [0, 0, 0]


@pytest.mark.parametrize("shard_rows", [40, 1_000_000])
def test_nearest_neighbours_match_brute_force(spark, shard_rows):
    random = Random(0)
    codes = [
        (key, b"same" if key % 3 == 0 else random.randbytes(4))
        for key in range(-30, 270)
    ]
    codes += [
        (300, None),
        (301, b""),
        (None, b"same"),
        (302, b"a"),
        (303, b"b"),
        codes[1],
    ]
    query_codes = [*codes[::7], *codes[-6:], (999, b"of no code's length")]
    neighbours_df = find_nearest_codes(
        make_codes_df(spark, query_codes),
        make_codes_df(spark, codes),
        5,
        shard_rows,
        block_rows=10,
    )
    assert_same_rows(neighbours_df, brute_force_top_k(query_codes, codes, 5))


def test_empty_queries_or_codes_return_no_rows(spark):
    codes_df = make_codes_df(spark, [(1, b"a")])
    empty_df = make_codes_df(spark, [])
    assert (
        find_nearest_codes(codes_df, empty_df).collect()
        == find_nearest_codes(empty_df, codes_df).collect()
        == []
    )


def test_sign_code_sets_bits_only_for_positive_components(spark):
    vectors = [[1.0, 0.0, -1.0, None, math.nan, math.inf, 0.0, 0.0, 2.0], [], None]
    vectors_df = create_small_dataframe(
        spark, [{"vector": vector} for vector in vectors], "vector array<float>"
    )
    assert collect_rows(vectors_df.select(sign_code("vector"))) == [
        (bytes([0b10000100, 0b10000000]),),
        (b"",),
        (b"",),
    ]


def test_query_finds_neighbours_of_every_twentieth_embedding(spark, small_dir):
    embeddings = collect_rows(
        queries.read_table(spark, small_dir, "embeddings").select("vec_id", "embedding")
    )
    codes = [
        (key, np.packbits(np.array(vector) > 0).tobytes()) for key, vector in embeddings
    ]
    query_codes = [row for row in codes if row[0] % 20 == 0]
    assert_same_rows(
        queries.embedding_neighbours(spark, small_dir),
        brute_force_top_k(query_codes, codes, 10),
    )


def test_distance_bound_stops_search_early_without_missing_neighbours_in_range(
    monkeypatch,
):
    codes = np.random.default_rng(3).integers(0, 256, (5000, 8), dtype=np.uint8)
    index = MultiIndex(codes)
    original_probe = MultiIndex._probe
    probe_calls = []
    monkeypatch.setattr(
        MultiIndex,
        "_probe",
        lambda *args: probe_calls.append(1) or original_probe(*args),
    )
    unbounded = index.search(codes[:18], 10)
    unbounded_calls = len(probe_calls)
    max_distances = np.arange(18)
    bounded = index.search(codes[:18], 10, max_distances)
    in_range = unbounded >> 32 <= max_distances[:, None]
    assert (bounded[in_range] == unbounded[in_range]).all() and (
        bounded[~in_range].astype(np.int32) == -1
    ).all()
    assert len(probe_calls) - unbounded_calls == 18 < unbounded_calls


def test_ties_are_broken_by_smallest_id_across_shard_batches(spark):
    codes = spark.range(600).selectExpr("id", "unhex(left(md5(string(id)), 4)) as code")
    codes_by_id = {key: int.from_bytes(code) for key, code in codes.collect()}
    expected = [
        (query_id, rank, key, distance)
        for query_id in range(0, 600, 20)
        for ranked in [
            sorted(
                ((codes_by_id[query_id] ^ value).bit_count(), key)
                for key, value in codes_by_id.items()
            )
        ]
        for rank, (distance, key) in enumerate(ranked[:7], 1)
    ]
    assert_same_rows(
        find_nearest_codes(codes.filter("id % 20 = 0"), codes, k=7, shard_rows=6),
        expected,
    )
