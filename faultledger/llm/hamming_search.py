"""Exact k-nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each code is split into segments, with one hash table per segment. Each search step increases the radius of one table
and verifies every candidate. A code not found after ``s`` steps exceeds the radius in every segment, so its Hamming
distance is at least ``s``. Once a query's k-th best distance is below ``s``, its result is final, including ties.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from faultledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    flatten_bytes,
    slice_by_weight,
    ranges,
)
from faultledger.session import shuffle_partitions
from faultledger.sources.scratch import materialise

_PROBE_BATCH_SIZE = 1 << 18
_VERIFY_BATCH_SIZE = 1 << 19
_ROUND_GROWTH_FACTOR = 8
_UNBOUNDED_DISTANCE = (1 << 31) - 1
_ROW_SENTINEL = (1 << 32) - 1
_MATCHES_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("neighbour_id", pa.int64()), ("distance", pa.int64())]
)


def sign_code(vector: Column | str) -> Column:
    """Binarise a vector with one bit per component, set if the component is positive.

    Null and NaN components map to 0. An empty or null vector produces an empty code.
    """

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(-(-lengths // 8))
        bits = np.zeros(8 * offsets[-1], bool)
        bits[ranges(8 * offsets[:-1], lengths)] = (
            vectors.flatten().to_numpy(zero_copy_only=False) > 0
        )
        return to_binary_array(np.packbits(bits), offsets).cast(pa.binary())

    return pack(vector)


def find_nearest_codes(
    queries_df: DataFrame,
    codes_df: DataFrame,
    k: int = 10,
    shard_rows: int = 1_000_000,
    block_rows: int = 50_000,
) -> DataFrame:
    """Return the ``k`` nearest codes for each query as ``query_id, rank, neighbour_id, distance``.

    Both inputs have an ``id`` and a binary ``code`` column. Results are ranked by Hamming distance, with ties broken
    by the smaller id. A query that also appears in ``codes_df`` matches itself. Only codes of equal length are
    compared, rows with a null id or a null or empty code are dropped, and duplicate rows are removed. A query returns
    fewer than ``k`` rows only if there are not enough comparable codes.

    Codes are hash-partitioned into shards of about ``shard_rows`` rows, and queries into blocks of at most about
    ``block_rows`` rows. Each task searches one shard for one block. Shards are processed in rounds of increasing size,
    each bounded by the k-th best distance found so far, so most shards stop at a small radius and return no matches.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries_df = materialise(_select_valid_codes(queries_df))
    # Ties are broken by the smaller id, so only the first k rows of each distinct code can appear in a result.
    row_num = F.row_number().over(Window.partitionBy("code").orderBy("id"))
    codes_df = materialise(
        _select_valid_codes(codes_df)
        .withColumn("place", row_num)
        .filter(F.col("place") <= k)
        .drop("place")
    )
    n_shards = max(1, math.ceil(codes_df.count() / shard_rows))
    n_blocks = math.ceil(queries_df.count() / block_rows)
    codes_df = codes_df.withColumn("shard", _hash_partition_id(n_shards))

    shard_ids = range(1)
    top_k_df = _rank_top_k(
        _search_shards(
            queries_df.withColumn("reach", F.lit(_UNBOUNDED_DISTANCE)),
            codes_df,
            shard_ids,
            n_blocks,
            k,
        ),
        k,
    )
    while shard_ids := range(
        shard_ids.stop, min(n_shards, shard_ids.stop * _ROUND_GROWTH_FACTOR)
    ):
        top_k_df = materialise(top_k_df)
        max_distances_df = top_k_df.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id"), F.col("distance").alias("reach")
        )
        bounded_df = queries_df.join(max_distances_df, "id", "left").fillna(
            _UNBOUNDED_DISTANCE, "reach"
        )
        top_k_df = _rank_top_k(
            top_k_df.drop("rank").unionByName(
                _search_shards(bounded_df, codes_df, shard_ids, n_blocks, k)
            ),
            k,
        )
    return top_k_df


def _search_shards(
    queries_df: DataFrame, codes_df: DataFrame, shard_ids: range, n_blocks: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches per shard, up to the maximum distance in its ``reach`` column."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _MATCHES_SCHEMA.empty_table()
        shard = shard.sort_by("id")
        top_k = MultiIndex(_to_code_matrix(shard)).search(
            _to_code_matrix(block), k, block["reach"].to_numpy()
        )
        query_idx, rank_idx = np.nonzero(top_k & _ROW_SENTINEL != _ROW_SENTINEL)
        distances, row_idx = np.divmod(top_k[query_idx, rank_idx], 1 << 32)
        return pa.table(
            [block["id"].take(query_idx), shard["id"].take(row_idx), distances],
            _MATCHES_SCHEMA,
        )

    n_blocks = max(
        n_blocks, math.ceil(shuffle_partitions(codes_df.sparkSession) / len(shard_ids))
    )
    query_groups = _group_by_shard_and_block(
        queries_df.withColumn("block", _hash_partition_id(n_blocks)), "shard", shard_ids
    )
    code_groups = _group_by_shard_and_block(
        codes_df.filter(F.col("shard").between(shard_ids[0], shard_ids[-1])),
        "block",
        range(n_blocks),
    )
    return query_groups.cogroup(code_groups).applyInArrow(
        search_shard, "query_id long, neighbour_id long, distance long"
    )


def _rank_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    )
    return matches_df.select(
        "query_id", rank.alias("rank"), "neighbour_id", "distance"
    ).filter(F.col("rank") <= k)


class MultiIndex:
    """Index of equal-length codes with one hash table per segment, each with roughly as many buckets as codes."""

    def __init__(self, codes: np.ndarray):
        n_bits = 8 * codes.shape[1]
        self._segments = np.array_split(
            np.arange(n_bits),
            math.ceil(n_bits / min(20, max(4, len(codes).bit_length()))),
        )
        self._words = _words(codes)
        self._tables = []
        for segment, values in zip(self._segments, self._segment_values(codes)):
            bucket_sizes = np.bincount(values, minlength=1 << len(segment)).astype(
                np.int32
            )
            popcounts = np.bitwise_count(np.arange(len(bucket_sizes)))
            self._tables.append(
                (
                    np.argsort(values, stable=True),
                    lengths_to_offsets(bucket_sizes),
                    bucket_sizes,
                    popcounts,
                )
            )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        max_distance: np.ndarray | int = _UNBOUNDED_DISTANCE,
    ) -> np.ndarray:
        """Return each query's sorted top ``k`` matches, each packed as ``distance << 32 | row_index``.

        Codes beyond a query's ``max_distance`` are excluded. Unfilled entries have ``_ROW_SENTINEL`` as the row index.
        """
        query_words = _words(queries)
        segment_values = self._segment_values(queries)
        empty_entry = (
            np.asarray(max_distance, np.int64).reshape(-1, 1) << 32 | _ROW_SENTINEL
        )
        top_k = np.full((len(queries), min(k, len(self._words))), empty_entry)
        active = np.arange(len(queries))
        step = 0
        while len(active):
            radius, table_idx = divmod(step, len(self._tables))
            for query_idx, row_idx in self._probe(
                table_idx, radius, active, segment_values[table_idx]
            ):
                distances = np.bitwise_count(
                    query_words[query_idx] ^ self._words[row_idx]
                ).sum(axis=1, dtype=np.int64)
                # Candidates with a distance below the current step were already verified in an earlier step.
                better = np.flatnonzero(
                    (distances >= step)
                    & (distances << 32 | row_idx < top_k[query_idx, -1])
                )
                _merge_top_k(
                    top_k, query_idx[better], distances[better] << 32 | row_idx[better]
                )
            step += 1
            active = active[top_k[active, -1] >> 32 >= step]
        return top_k

    def _segment_values(self, codes: np.ndarray) -> list[np.ndarray]:
        return [
            sum(
                (codes[:, bit >> 3] >> (bit & 7) & 1).astype(np.int32) << shift
                for shift, bit in enumerate(segment)
            )
            for segment in self._segments
        ]

    def _probe(
        self,
        table_idx: int,
        radius: int,
        query_idx: np.ndarray,
        segment_values: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, code) index pairs whose segments differ in exactly ``radius`` bits."""
        rows, offsets, bucket_sizes, popcounts = self._tables[table_idx]
        masks = np.flatnonzero(popcounts == radius)
        for probe_batch in slice_by_weight(
            np.full(len(query_idx), len(masks)), _PROBE_BATCH_SIZE
        ):
            buckets = (segment_values[query_idx[probe_batch], None] ^ masks).ravel()
            non_empty = np.flatnonzero(bucket_sizes[buckets] > 0)
            hit_queries = query_idx[probe_batch][non_empty // max(1, len(masks))]
            buckets = buckets[non_empty]
            for batch in slice_by_weight(
                counts := bucket_sizes[buckets], _VERIFY_BATCH_SIZE
            ):
                yield np.repeat(hit_queries[batch], counts[batch]), rows[
                    ranges(offsets[buckets[batch]], counts[batch])
                ]


def _merge_top_k(
    top_k: np.ndarray, query_idx: np.ndarray, candidates: np.ndarray
) -> None:
    """Merge candidates into the sorted rows of ``top_k`` in place, skipping any that are already present."""
    unique_queries = query_idx[find_run_offsets(query_idx)[:-1]]
    is_new = (top_k[query_idx] != candidates[:, None]).all(axis=1)
    entry_queries = np.append(
        np.repeat(unique_queries, top_k.shape[1]), query_idx[is_new]
    )
    entries = np.append(top_k[unique_queries], candidates[is_new])
    order = np.lexsort((entries, entry_queries))
    top_k[unique_queries] = entries[
        order[
            find_run_offsets(entry_queries[order])[:-1, None]
            + np.arange(top_k.shape[1])
        ]
    ]


def _select_valid_codes(df: DataFrame) -> DataFrame:
    valid_df = df.select(F.col("id").cast("long"), "code").filter(
        F.col("id").isNotNull() & (F.length("code") > 0)
    )
    return valid_df.distinct()


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _group_by_shard_and_block(
    df: DataFrame, partition_col: str, partition_ids: range
) -> GroupedData:
    """Replicate each row across ``partition_ids`` in ``partition_col``, then group by code length, shard and block."""
    replicated_df = df.withColumn(
        partition_col,
        F.explode(F.sequence(F.lit(partition_ids[0]), F.lit(partition_ids[-1]))),
    )
    return replicated_df.withColumn("bytes", F.length("code")).groupBy(
        "bytes", "shard", "block"
    )


def _to_code_matrix(table: pa.Table) -> np.ndarray:
    return flatten_bytes(table["code"].combine_chunks())[0].reshape(len(table), -1)


def _words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
