"""SentencePiece encoding with sampled segmentations (subword regularisation), and lossless decoding."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    slice_by_weight,
    mix64,
    limit_batch_bytes,
)
from faultledger.llm.corpus import select_texts
from faultledger.llm.piece_lattice import (
    LATTICE_BYTES,
    Lattice,
    LatticeBuilder,
    Vocabulary,
)

_DECODE_BATCH_SIZE = 1 << 20


def sample_pieces(
    documents: DataFrame, vocabulary: Vocabulary, alpha: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample one segmentation per row using forward filtering and backward sampling over the piece lattice.

    Returns ``doc_id, piece_ids, n_pieces`` and ``round_trips``, which is true if the ids decode to the original
    text. Segmentations are sampled in proportion to their probability raised to the power ``alpha``: 0 samples
    uniformly, and a large value selects the most likely one. Sampling is deterministic given ``seed``, ``doc_id``
    and the position in the text, so it is unaffected by partitioning or task retries, and duplicate rows get the
    same pieces. Use a different seed for each epoch.

    Texts are not normalised. Out-of-vocabulary characters, such as a literal U+2581, fall back to byte pieces.
    Null and empty texts produce no pieces. No shuffle is required.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = LatticeBuilder(vocabulary, alpha)
        piece_bytes = pa.array(vocabulary.spellings)
        piece_lengths = pc.binary_length(piece_bytes).to_numpy()
        for batch in limit_batch_bytes(batches, LATTICE_BYTES):
            piece_ids, offsets = _sample_backward(
                builder.build(batch["text"]), batch["seed"].to_numpy(), piece_lengths
            )
            id_lists = to_list_array(piece_ids, offsets)
            counts = np.diff(offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece_ids": id_lists,
                    "n_pieces": counts,
                    "round_trips": pc.equal(
                        _decode_id_lists(id_lists, counts, piece_bytes),
                        batch["text"].cast(pa.binary()),
                    ),
                }
            )

    seeded_texts = select_texts(documents).withColumn(
        "seed", F.xxhash64("doc_id", F.lit(seed).cast("long"))
    )
    return seeded_texts.mapInArrow(
        encode, "doc_id long, piece_ids array<int>, n_pieces long, round_trips boolean"
    )


def decode_pieces(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of piece id lists back to the original text, byte for byte.

    A null list decodes to an empty string. Null ids and control pieces are skipped; an id outside the vocabulary
    raises an error.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece_bytes = pa.array(vocabulary.spellings)
        for id_lists in batches:
            counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
            decoded = [
                _decode_id_lists(id_lists[rows], counts[rows], piece_bytes)
                for rows in slice_by_weight(counts, _DECODE_BATCH_SIZE)
            ]
            yield pa.chunked_array(decoded, pa.binary()).combine_chunks()

    return decode(piece_ids).cast("string")


def _decode_id_lists(
    id_lists: pa.Array, counts: np.ndarray, piece_bytes: pa.Array
) -> pa.Array:
    data, piece_offsets = flatten_bytes(
        piece_bytes.take(id_lists.flatten()).fill_null(b"")
    )
    text_offsets = piece_offsets[lengths_to_offsets(counts)]
    has_leading_space = np.diff(text_offsets) > 0
    has_leading_space[has_leading_space] = data[
        text_offsets[:-1][has_leading_space]
    ] == ord(" ")
    return to_binary_array(
        np.delete(data, text_offsets[:-1][has_leading_space]),
        text_offsets - lengths_to_offsets(has_leading_space),
    ).cast(pa.binary())


def _sample_backward(
    lattice: Lattice, seeds: np.ndarray, piece_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a path from end to start for each chunk occurrence. Returns the piece ids and per-text offsets."""
    chunks = lattice.chunks
    cumulative_probs = _edge_cumulative_probs(lattice)
    chunk_offsets = lengths_to_offsets(lattice.chunk_lengths[chunks.codes])
    text_offsets = chunk_offsets[chunks.bounds]
    chunk_seeds = np.repeat(seeds - text_offsets[:-1], np.diff(chunks.bounds))
    piece_by_position = np.full(chunk_offsets[-1], -1, np.int32)
    nodes = lattice.last_nodes[chunks.codes]
    positions = chunk_offsets[1:]
    while len(nodes):
        uniform_samples = (mix64((chunk_seeds + positions).view(np.uint64)) >> 11).view(
            np.int64
        ) * 2.0**-53
        edges = lattice.edge_bounds[nodes - 1]
        pending = np.flatnonzero(uniform_samples >= cumulative_probs[edges])
        while len(pending):
            edges[pending] += 1
            pending = pending[
                uniform_samples[pending] >= cumulative_probs[edges[pending]]
            ]
        piece_ids = lattice.pieces[edges]
        nodes = lattice.sources[edges]
        positions = positions - piece_lengths[piece_ids]
        piece_by_position[positions] = piece_ids
        active = np.flatnonzero(nodes > 0)
        nodes = nodes[active]
        positions = positions[active]
        chunk_seeds = chunk_seeds[active]
    piece_starts = np.flatnonzero(piece_by_position >= 0)
    return piece_by_position[piece_starts], np.searchsorted(piece_starts, text_offsets)


def _edge_cumulative_probs(lattice: Lattice) -> np.ndarray:
    """Return the cumulative probability of each edge among the incoming edges of its target node."""
    first_edges = lattice.edge_bounds[:-1]
    in_degrees = np.diff(lattice.edge_bounds)
    probs = np.exp(
        lattice.forward[lattice.sources]
        + lattice.weights
        - np.repeat(lattice.forward[1:], in_degrees)
    )
    for rank in range(1, in_degrees.max(initial=0)):
        edges = first_edges[in_degrees > rank + 1] + rank
        probs[edges] += probs[edges - 1]
    probs[first_edges + in_degrees - 1] = 1.0
    return probs
