"""Segmentation lattices for tokenising text with an existing SentencePiece vocabulary.

If two adjacent bytes never occur together in a piece, every segmentation has a boundary between them. Texts are
split at these boundaries into *chunks*, roughly words, whose lattices are independent. Each task builds one
lattice per distinct chunk in a batch and processes them together with vectorised operations.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from faultledger.llm.arrays import (
    SplitTexts,
    lengths_to_offsets,
    find_run_offsets,
    flatten_bytes,
    offsets_to_segment_ids,
    ranges,
    split_before_mask,
)

SPACE_MARK = "▁"

# Bytes of text per lattice. Larger batches deduplicate more chunks but use more memory.
LATTICE_BYTES = 2 << 20

_NOWHERE, _ROOT = 0, 1


@dataclass(frozen=True)
class Vocabulary:
    """The byte string and natural log-probability of each piece id. Control pieces map to empty strings."""

    spellings: list[bytes]
    log_probs: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def parse(cls, model_proto: bytes) -> "Vocabulary":
        """Parse a serialised SentencePiece model. Byte fallback is required so that any text can be encoded."""
        processor = SentencePieceProcessor(model_proto=model_proto)
        ids = range(processor.get_piece_size())
        byte_ids = np.array(
            [piece_id for piece_id in ids if processor.is_byte(piece_id)], np.int32
        )
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary has no byte fallback")
        is_usable = np.array(
            [
                not (
                    processor.is_control(i)
                    or processor.is_unknown(i)
                    or processor.is_unused(i)
                )
                for i in ids
            ]
        )
        piece_bytes = [
            (
                processor.id_to_piece(i).replace(SPACE_MARK, " ").encode()
                if is_usable[i]
                else b""
            )
            for i in ids
        ]
        for byte_value, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([byte_value])
        is_usable[byte_ids] = False
        weights = np.full(len(ids), -np.inf)
        weights[is_usable] = _log_weights(
            np.array([processor.get_score(piece_id) for piece_id in ids])[is_usable]
        )
        weights[byte_ids] = weights[is_usable].min()
        return cls(piece_bytes, weights - np.logaddexp.reduce(weights), byte_ids)


def _log_weights(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert BPE scores (negated ranks) to log weights using Zipf's law."""
    if np.any(scores != np.round(scores)):
        return scores
    # Manually added pieces have placeholder scores, so use their index as the rank.
    ranks = np.where(
        np.abs(scores) <= 2 * len(scores), np.abs(scores), np.arange(len(scores))
    )
    return -np.log1p(ranks)


@dataclass(frozen=True)
class Lattice:
    """Segmentation lattices for the distinct chunks in a batch of texts, after the forward pass.

    A node is a position in a chunk where a piece can end, and node 0 is the start of every chunk. Edges are pieces,
    grouped by target node: the edges into node ``n`` start at ``edge_bounds[n - 1]``. ``forward[n]`` is the log of
    the total weight of all paths to ``n``. ``layers`` holds the offsets that group the nodes after 0 by depth.
    """

    chunks: SplitTexts
    chunk_lengths: np.ndarray
    last_nodes: np.ndarray
    edge_bounds: np.ndarray
    sources: np.ndarray
    pieces: np.ndarray
    weights: np.ndarray
    forward: np.ndarray
    layers: list[int]

    def expected_uses(self) -> np.ndarray:
        """Return the expected count of each edge across the texts, averaged over their segmentations by weight."""
        targets = offsets_to_segment_ids(self.edge_bounds) + 1
        edge_counts = np.exp(
            self.forward[self.sources] + self.weights - self.forward[targets]
        )
        node_counts = np.zeros(len(self.forward))
        node_counts[self.last_nodes] = np.bincount(self.chunks.codes)
        for layer_end, layer_start in pairwise(reversed(self.layers)):
            edges = slice(self.edge_bounds[layer_start], self.edge_bounds[layer_end])
            edge_counts[edges] *= node_counts[targets[edges]]
            np.add.at(node_counts, self.sources[edges], edge_counts[edges])
        return edge_counts


class LatticeBuilder:
    """Builds lattices in which each piece is weighted by its probability raised to the power ``alpha``."""

    def __init__(self, vocabulary: Vocabulary, alpha: float = 1.0):
        self._weights = alpha * vocabulary.log_probs.clip(min=np.finfo(np.float32).min)
        self._byte_ids = vocabulary.byte_ids
        data, offsets = flatten_bytes(pa.array(vocabulary.spellings))
        lengths = np.diff(offsets)
        lengths[vocabulary.byte_ids] = 0
        is_same_piece = np.diff(offsets_to_segment_ids(offsets)) == 0
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[data[:-1][is_same_piece], data[1:][is_same_piece]] = False
        self._is_cut[:, 0x80:0xC0] = False
        self._grow_trie(data, offsets[:-1], lengths)

    def _grow_trie(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Build the trie level by level, assigning a state to each piece prefix and filling the transition table."""
        states = np.full(len(starts), _ROOT)
        transitions = []
        n_states = _ROOT + 1
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            new_transitions, inverse = np.unique(
                states[active] * 256 + data[starts[active] + depth], return_inverse=True
            )
            states[active] = n_states + inverse
            transitions.append(new_transitions)
            n_states += len(new_transitions)
        self._next_state = np.zeros(n_states * 256, np.min_scalar_type(n_states))
        self._next_state[np.concatenate(transitions)] = np.arange(_ROOT + 1, n_states)
        self._piece_at = np.full(n_states, -1, np.int32)
        self._piece_at[states[lengths > 0]] = np.flatnonzero(lengths)

    def build(self, texts: pa.Array) -> Lattice:
        """Build the lattice for a batch of texts. As in SentencePiece, non-empty texts get a leading space."""
        data, offsets = flatten_bytes(texts)
        is_non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_non_empty)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        chunks = split_before_mask(data, offsets, self._is_cut.ravel()[byte_pairs])
        data, offsets = flatten_bytes(chunks.distinct)
        return self._forward(chunks, offsets, *self._edges(data, offsets))

    def _edges(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of every piece match. Out-of-vocabulary characters fall back to bytes."""
        is_chunk_end = np.zeros(len(data) + 1, bool)
        is_chunk_end[offsets] = True
        is_char_boundary = np.append(data & 0xC0 != 0x80, True) | is_chunk_end
        char_offsets = np.flatnonzero(is_char_boundary).astype(np.int32)
        is_in_vocabulary = np.zeros(len(data), bool)
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_offsets[:-1]] = char_offsets[1:]

        edges = []
        starts = char_offsets[:-1]
        ends = char_offsets[:-1]
        states = np.full(len(starts), _ROOT)
        while len(starts):
            states = self._next_state[states * 256 + data[ends]].astype(np.int64)
            ends = ends + 1
            piece_ids = self._piece_at[states]
            matches = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[matches]
            match_ends = ends[matches]
            edges.append((match_starts, match_ends, piece_ids[matches]))
            is_in_vocabulary[match_starts[char_ends[match_starts] == match_ends]] = True
            active = np.flatnonzero((states != _NOWHERE) & ~is_chunk_end[ends])
            starts = starts[active]
            ends = ends[active]
            states = states[active]

        oov_starts = char_offsets[:-1][~is_in_vocabulary[char_offsets[:-1]]]
        fallback_positions = ranges(
            oov_starts, char_ends[oov_starts] - oov_starts
        ).astype(np.int32)
        edges.append(
            (
                fallback_positions,
                fallback_positions + 1,
                self._byte_ids[data[fallback_positions]],
            )
        )
        return tuple(map(np.concatenate, zip(*reversed(edges))))

    def _forward(
        self,
        chunks: SplitTexts,
        offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        piece_ids: np.ndarray,
    ) -> Lattice:
        """Run the forward algorithm in log space, vectorised over all nodes at the same depth in their chunks."""
        depths = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
        depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        order = np.argsort(ends, stable=True)
        order = order[np.argsort(depths[ends[order] - 1], stable=True)]
        starts = starts[order]
        ends = ends[order]
        piece_ids = piece_ids[order]
        edge_offsets = find_run_offsets(ends)
        node_positions = ends[edge_offsets[:-1]]
        node_by_position = np.zeros(offsets[-1] + 1, np.int32)
        node_by_position[node_positions] = np.arange(1, len(node_positions) + 1)
        last_nodes = node_by_position[offsets[1:]]
        node_by_position[offsets] = 0
        sources = node_by_position[starts]
        weights = self._weights[piece_ids]

        forward = np.zeros(len(node_positions) + 1)
        layers = find_run_offsets(depths[node_positions - 1]).tolist()
        for layer_start, layer_end in zip(layers, layers[1:]):
            edges = slice(edge_offsets[layer_start], edge_offsets[layer_end])
            incoming_scores = forward[sources[edges]] + weights[edges]
            forward[layer_start + 1 : layer_end + 1] = np.logaddexp.reduceat(
                incoming_scores, edge_offsets[layer_start:layer_end] - edges.start
            )
        return Lattice(
            chunks,
            np.diff(offsets),
            last_nodes,
            edge_offsets,
            sources,
            piece_ids,
            weights,
            forward,
            layers,
        )
