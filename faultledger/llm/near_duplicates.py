"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature stores one byte per MinHash value, so the fraction of positions at which two signatures differ
approximates the Jaccard distance between their shingle sets. Signatures are split into chunks. By the pigeonhole
principle, two signatures that differ in fewer than ``chunks * (errors + 1)`` positions have a chunk with at most
``errors`` mismatches. Each document is therefore assigned to one LSH bucket per chunk and combination of ``errors``
masked positions, which guarantees that all pairs within that distance share a bucket. Candidate pairs are then
verified against the full shingle sets.

Only connected components are needed, so a bucket's pairs are never fully enumerated. Members are first compared with
a pivot, the bucket's most central member, which resolves most buckets regardless of size. The remaining buckets are
searched in bounded-size tiles for edges between documents that are not yet connected. In that stage, a bitmap filter
(Sandes, Teodoro and Melo, 2020) prunes most false positives within the task, before they are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from faultledger.llm.arrays import (
    flatten_bytes,
    slice_by_weight,
    ranges,
    mix64,
    limit_batch_bytes,
    split_words,
)
from faultledger.llm.corpus import (
    ROW_KEY,
    select_texts,
    drop_null_doc_ids,
    materialise_and_free_shuffle,
    row_variant,
)
from faultledger.operators.components import connected_components
from faultledger.session import shuffle_partitions

_BATCH_BYTES = 4 << 20
_HASH_BATCH_SIZE = 1024
_COMPARE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's shingle set contains the 64-bit hashes of
    its distinct ``shingle_words``-word n-grams; a shorter document forms a single shingle. Two documents match if
    the Jaccard similarity of their sets is at least ``percent`` percent.

    With the default signature, a pair at exactly 80% similarity exceeds ``max_distance`` about once in 9,000 times.
    Even then it almost always shares a bucket, so the false negative rate is about one in a billion, and lower for
    more similar pairs. ``tile_rows`` limits the work per task for a single bucket and does not affect the results.
    """

    shingle_words: int = 5
    percent: int = 80
    chunks: int = 24
    chunk_bytes: int = 6
    chunk_errors: int = 1
    tile_rows: int = 512

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1 and 0 <= self.chunk_errors < self.chunk_bytes <= 6
        ):
            raise ValueError(
                "need shingle_words >= 1 and 0 <= chunk_errors < chunk_bytes <= 6"
            )
        if self.max_distance < 1.5 * self.signature_bytes * (100 - self.percent) / 100:
            raise ValueError(
                "too many links would be missed: use shorter chunks or allow more errors in each"
            )

    @property
    def signature_bytes(self) -> int:
        """Signature length, at one byte per MinHash value."""
        return self.chunks * self.chunk_bytes

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which two signatures are guaranteed to share a bucket."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def credible_distance(self) -> float:
        """Hamming distance cutoff for candidate pairs, set well above the distance of a borderline match."""
        expected_distance = self.signature_bytes * (100 - self.percent) / 100
        return max(
            self.max_distance,
            expected_distance + 6.6 * math.sqrt(expected_distance * self.percent / 100),
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket keys, one per chunk and mask: the probe index, then the unmasked bytes."""
        masked_positions = combinations(range(self.chunk_bytes), self.chunk_errors)
        masks = np.array(
            [
                ~sum(0xFF << 8 * position for position in positions)
                for positions in masked_positions
            ]
        )
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_bytes] = signatures.reshape(
            -1, self.chunks, self.chunk_bytes
        )
        probe_ids = np.arange(self.chunks * len(masks))
        return (padded.view("<i8") & masks).reshape(
            -1, len(probe_ids)
        ) | probe_ids << 48


def find_near_duplicate_groups(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` in the group, and ``kept`` is true for rows with that id. Null texts
    and texts without words have an empty shingle set and match nothing. Duplicate rows get identical results.
    """
    groups = _assign_groups(documents, config)
    component_id = F.col("keeper.doc_id")
    return groups.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all columns, per group from ``find_near_duplicate_groups``. Also drops duplicate rows."""
    is_representative = F.struct(*ROW_KEY) == F.col("keeper")
    key_counts = (
        _assign_groups(documents, config)
        .groupBy(*ROW_KEY, is_representative.alias("is_keeper"))
        .count()
    )
    duplicate_keys = materialise_and_free_shuffle(
        key_counts.filter(~F.col("is_keeper") | (F.col("count") > 1))
    )
    rows = drop_null_doc_ids(documents).select(
        F.col("doc_id").cast("long"), row_variant(), F.struct("*").alias("row")
    )
    deduplicated = rows.join(duplicate_keys, ROW_KEY, "left_anti")
    if not (repeated_representatives := duplicate_keys.filter("is_keeper")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(repeated_representatives, ROW_KEY, "left_semi").dropDuplicates(
                ROW_KEY
            )
        )
    return deduplicated.select("row.*")


def _assign_groups(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``keeper``, the smallest row key in its group."""
    texts = select_texts(documents, row_variant())
    signatures = materialise_and_free_shuffle(_compute_signatures(texts, config))
    # Collapse identical shingle sets into one node, so exact duplicates cost no more than a single document.
    grouped_by_digest = signatures.filter(F.col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "signature"
    )
    nodes = grouped_by_digest.agg(*(F.first(name).alias(name) for name in ROW_KEY))
    nodes = materialise_and_free_shuffle(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    node_components = _join_components(
        nodes.select("node", "digest"), _find_components(nodes, texts, config)
    )
    rows = materialise_and_free_shuffle(
        signatures.select(*ROW_KEY, "n_shingles", "digest").join(
            materialise_and_free_shuffle(node_components), "digest", "left"
        )
    )
    representatives = rows.filter(F.col("component").isNotNull()).groupBy("component")
    representatives = materialise_and_free_shuffle(
        representatives.agg(F.min(F.struct(*ROW_KEY)).alias("keeper"))
    )
    representative_key = F.coalesce("keeper", F.struct(*ROW_KEY)).alias("keeper")
    return rows.join(representatives, "component", "left").select(
        *ROW_KEY, "n_shingles", representative_key
    )


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for each node with at least one verified match."""
    node_buckets = _assign_lsh_buckets(nodes, config)
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    members = materialise_and_free_shuffle(
        node_buckets.join(materialise_and_free_shuffle(shared_buckets), "bucket")
    )
    centralities = members.groupBy("node").agg(F.sum("members").alias("centrality"))
    candidate_nodes = materialise_and_free_shuffle(
        _add_shingle_sets(
            texts.join(
                materialise_and_free_shuffle(nodes.join(centralities, "node")), ROW_KEY
            ),
            config,
        ).distinct()
    )

    scored_members = members.join(candidate_nodes.select("node", "centrality"), "node")
    pivots = materialise_and_free_shuffle(
        scored_members.groupBy("bucket").agg(
            F.max_by("node", "centrality").alias("pivot")
        )
    )
    pivot_pairs = members.join(pivots, "bucket").filter(F.col("node") != F.col("pivot"))
    pivot_pairs = pivot_pairs.select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")
    ).distinct()
    components = materialise_and_free_shuffle(
        connected_components(
            _verify_pairs(
                _filter_by_signature_distance(pivot_pairs, candidate_nodes, config),
                candidate_nodes,
                config,
            )
        )
    )

    remaining_members = _join_components(
        members.filter(F.col("members") > 2).select("bucket", "node"), components
    )
    candidate_pairs = _search_tiles(
        _build_tiles(
            materialise_and_free_shuffle(remaining_members), candidate_nodes, config
        ),
        config,
    )
    cross_component_edges = materialise_and_free_shuffle(
        _verify_pairs(candidate_pairs, candidate_nodes, config)
    )
    if cross_component_edges.isEmpty():
        return components
    return connected_components(components.toDF("a", "b").union(cross_component_edges))


def _join_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _hash_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    words = split_words(texts)
    word_hashes = np.array(
        [
            xxh3_64_intdigest(word)
            for word in words.distinct.cast(pa.binary()).to_pylist()
        ],
        np.uint64,
    )
    for hashes in np.split(word_hashes[words.codes], words.bounds[1:-1]):
        n_shingles = max(1, len(hashes) - shingle_words + 1)
        shingles = hashes[:n_shingles]
        for offset in range(1, min(shingle_words, len(hashes))):
            shingles = mix64(shingles) + hashes[offset : offset + n_shingles]
        shingles = np.sort(shingles)
        yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the size, digest and MinHash signature of each row's shingle set."""
    multipliers = (
        mix64(np.arange(1, config.signature_bytes + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def compute_minhash(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
        hashes32 = shingles.astype(np.uint32) | 1
        for start in range(0, len(hashes32), _HASH_BATCH_SIZE):
            np.minimum(
                min_hashes,
                (multipliers[:, None] * hashes32[start : start + _HASH_BATCH_SIZE]).min(
                    axis=1
                ),
                out=min_hashes,
            )
        return (min_hashes * np.uint32(0x9E3779B1) >> 24).astype(np.uint8).tobytes()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            shingle_sets = list(_hash_shingles(batch["text"], config.shingle_words))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
                    ],
                    "signature": [
                        compute_minhash(shingles) for shingles in shingle_sets
                    ],
                }
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id long, variant int, n_shingles long, digest binary, signature binary",
    )


def _add_shingle_sets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each node's text with its shingle set (``shingles``) and parity bitmap (``parities``)."""
    passthrough_columns = {
        "node": "long",
        "centrality": "long",
        "n_shingles": "long",
        "signature": "binary",
    }

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            shingle_sets = list(_hash_shingles(batch["text"], config.shingle_words))
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_columns},
                    "shingles": [shingles.tobytes() for shingles in shingle_sets],
                    "parities": [_parity_bitmap(shingles) for shingles in shingle_sets],
                }
            )

    schema = ", ".join(
        [
            *map(" ".join, passthrough_columns.items()),
            "shingles binary, parities binary",
        ]
    )
    return nodes.select(*passthrough_columns, "text").mapInArrow(
        shingle_batches, schema
    )


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle toggles one bit. Its size is a power of two, at least 4 bits per shingle."""
    n_bits = max(64, 1 << (4 * len(shingles)).bit_length())
    return np.packbits(
        np.bincount((shingles >> 32).astype(np.int64) % n_bits, minlength=n_bits) & 1
    ).tobytes()


def _symmetric_difference_lower_bound(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Count the differing bits per pair of parity bitmaps, a lower bound on the sets' symmetric difference size."""
    lower_bounds = np.empty(len(left), np.int64)
    lengths = [np.diff(flatten_bytes(side)[1]) // 8 for side in (left, right)]
    for shape in np.unique(shapes := lengths[0] << 32 | lengths[1]):
        indices, min_words = np.flatnonzero(shapes == shape), min(
            divmod(shape, 1 << 32)
        )
        left_folded, right_folded = (
            np.bitwise_xor.reduce(
                flatten_bytes(side.take(indices))[0]
                .view(np.uint64)
                .reshape(len(indices), -1, min_words),
                1,
            )
            for side in (left, right)
        )
        lower_bounds[indices] = np.bitwise_count(left_folded ^ right_folded).sum(axis=1)
    return lower_bounds


def _to_signature_matrix(signatures: pa.Array, config: SimilarityConfig) -> np.ndarray:
    return flatten_bytes(signatures)[0].reshape(-1, config.signature_bytes)


def _assign_lsh_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    def explode_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = config.buckets(_to_signature_matrix(batch["signature"], config))
            node_ids = np.repeat(batch["node"].to_numpy(), buckets.shape[1])
            yield pa.record_batch({"bucket": buckets.ravel(), "node": node_ids})

    repartitioned = nodes.select("node", "signature").repartition(
        shuffle_partitions(nodes.sparkSession), "node"
    )
    return repartitioned.mapInArrow(explode_buckets, "bucket long, node long")


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join ``column`` from ``nodes`` onto both endpoints of each pair, as ``of_a`` and ``of_b``."""
    for endpoint in ("a", "b"):
        pairs = pairs.join(
            nodes.select(
                F.col("node").alias(endpoint), F.col(column).alias(f"of_{endpoint}")
            ),
            endpoint,
        )
    return pairs


def _filter_by_signature_distance(
    pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose signatures have a Hamming distance of at most ``credible_distance``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mismatches = _to_signature_matrix(
                batch["of_a"], config
            ) != _to_signature_matrix(batch["of_b"], config)
            yield batch.select(["a", "b"]).filter(
                mismatches.sum(axis=1) <= config.credible_distance
            )

    return _join_pair_values(pairs, nodes, "signature").mapInArrow(
        filter_batches, "a long, b long"
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the Jaccard similarity threshold."""

    def is_match(shingles_a: pa.Scalar, shingles_b: pa.Scalar) -> bool:
        merged = np.sort(
            np.frombuffer(shingles_a.as_py() + shingles_b.as_py(), np.uint64)
        )
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return 100 * intersection_size >= config.percent * (
            len(merged) - intersection_size
        )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(
                pa.array(map(is_match, batch["of_a"], batch["of_b"]), pa.bool_())
            )

    return _join_pair_values(pairs, shingle_sets, "shingles").mapInArrow(
        filter_batches, "a long, b long"
    )


def _build_tiles(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Partition each bucket into tiles that cover every pair of nodes from different components.

    Members of a bucket's largest component do not need to be compared with each other. The other members
    (``outsiders``) are hash-partitioned into rows, all members into columns, and each tile pairs a row with a column.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    tile_grids = component_sizes.groupBy("bucket").agg(
        F.max_by("component", "count").alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / config.tile_rows).alias("rows"),
        F.ceil(F.sum("count") / config.tile_rows).alias("columns"),
    )
    members_with_grid = members.join(
        materialise_and_free_shuffle(tile_grids.filter(F.col("rows") > 0)), "bucket"
    ).join(nodes, "node")
    is_outsider = F.col("component") != F.col("largest")
    member = F.struct(
        "node",
        "component",
        "n_shingles",
        "signature",
        "parities",
        is_outsider.alias("is_outsider"),
    )
    row, column = (
        F.pmod(F.xxhash64("node"), F.col(dimension))
        for dimension in ("rows", "columns")
    )
    row_tiles = F.sequence(row * F.col("columns"), (row + 1) * F.col("columns") - 1)
    column_tiles = F.sequence(
        column, F.col("rows") * F.col("columns") - 1, F.col("columns")
    )
    tiles_by_side = F.array(F.when(is_outsider, row_tiles), column_tiles)
    tile_assignments = members_with_grid.select(
        "bucket",
        member.alias("member"),
        F.posexplode(tiles_by_side).alias("side", "tiles"),
    )
    side_aggregations = (
        F.collect_list(F.when(F.col("side") == side, F.col("member"))).alias(name)
        for side, name in enumerate(("outsiders", "members"))
    )
    tiles = tile_assignments.select(
        "bucket", "member", "side", F.explode("tiles").alias("tile")
    ).repartition("bucket", "tile")
    return tiles.groupBy("bucket", "tile").agg(*side_aggregations)


def _search_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find cross-component candidate pairs in the tiles, emitting each pair only from its first shared bucket."""

    def find_candidate_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (
                _unpack_members(batch[side].flatten(), config)
                for side in ("outsiders", "members")
            )
            tile_indices = batch["outsiders"].value_parent_indices().to_numpy()
            offsets = batch["members"].offsets.to_numpy()
            starts = offsets[tile_indices]
            counts = np.diff(offsets)[tile_indices]
            probe_ids = batch["bucket"].to_numpy()[tile_indices] >> 48
            for row_slice in slice_by_weight(
                counts * (left["n_shingles"] + config.signature_bytes),
                _COMPARE_BATCH_BYTES,
            ):
                a = np.repeat(
                    np.arange(row_slice.start, row_slice.stop), counts[row_slice]
                )
                b = ranges(starts[row_slice], counts[row_slice])
                sizes = left["n_shingles"][a], right["n_shingles"][b]
                is_candidate = (
                    (left["component"][a] != right["component"][b])
                    & (~right["is_outsider"][b] | (left["node"][a] < right["node"][b]))
                    & (100 * np.minimum(*sizes) >= config.percent * np.maximum(*sizes))
                )
                a, b = a[is_candidate], b[is_candidate]
                mismatches = left["signature"].take(a, axis=0) != right[
                    "signature"
                ].take(b, axis=0)
                is_within_distance = (
                    mismatches.sum(axis=1, dtype=np.uint16) <= config.credible_distance
                )
                a = a[is_within_distance]
                b = b[is_within_distance]
                min_difference = _symmetric_difference_lower_bound(
                    left["parities"].take(a), right["parities"].take(b)
                )
                total_size = left["n_shingles"][a] + right["n_shingles"][b]
                is_candidate = 100 * (total_size - min_difference) >= config.percent * (
                    total_size + min_difference
                )
                a, b = a[is_candidate], b[is_candidate]
                bucket_matches = config.buckets(left["signature"][a]) == config.buckets(
                    right["signature"][b]
                )
                is_first_bucket = bucket_matches.argmax(axis=1) == probe_ids[a]
                yield pa.record_batch(
                    {
                        "a": left["node"][a[is_first_bucket]],
                        "b": right["node"][b[is_first_bucket]],
                    }
                )

    return tiles.mapInArrow(find_candidate_pairs, "a long, b long")


def _unpack_members(
    members: pa.StructArray, config: SimilarityConfig
) -> dict[str, np.ndarray | pa.Array]:
    scalar_fields = ("node", "component", "n_shingles", "is_outsider")
    columns = {
        name: members.field(name).to_numpy(zero_copy_only=False)
        for name in scalar_fields
    }
    signatures = _to_signature_matrix(members.field("signature"), config)
    return {**columns, "signature": signatures, "parities": members.field("parities")}
