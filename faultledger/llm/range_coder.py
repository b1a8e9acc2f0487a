"""Compress blocks of token ids with a range coder and an adaptive context-mixing model.

The model mixes three predictions of the next id: the frequency of each id so far (order 0), the id that usually
follows the previous one (order 1), and the id that usually follows the previous two (order 2). The mixing weights
depend on each predictor's recent accuracy and are learned online. The model is reset for every block, so blocks
decode independently and losing one does not affect the others.

A block's ids are split into *lanes* of equal length. Each lane has its own coder state, all lanes share the model,
and all advance one id per step, so each step can be vectorised with NumPy. The arithmetic is exact, so results are
identical on every machine.

Binary layout, all little-endian::

    "TKB1", body size in bytes, CRC-32 of the body                              3 x 4 bytes
    body:   vocabulary size, id/lane/document counts, CRC-32 of the raw ids     5 x uint32
            document ids                                                        int64 each
            document lengths in tokens                                          uint32 each
            code words, in the order the decoder reads them                     uint32 each
"""

import struct
import zlib
from typing import NamedTuple

import numpy as np

MAGIC = b"TKB1"
MAX_VOCABULARY_SIZE = 1 << 19

_FRAME, _FRAME_BYTES = "<4sII", 12
_HEADER, _HEADER_BYTES = "<5I", 20

_IDS_PER_LANE = 512
_MAX_LANES = 8192

# Order-0 frequencies sum to 2**20 and the three weights to 2**8, so probabilities are in units of 2**-28.
_FREQUENCY_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_WORD_BITS = 32
_MIN_RANGE = 1 << 30

_PAIR_BITS = 18
_CONFIDENCE_BITS = 4
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_CONFIDENCE_PER_HIT = 3
_CONFIDENCE_STATES = 1 << 2 * _CONFIDENCE_BITS


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class Block(NamedTuple):
    """A batch of complete documents: their ids, their lengths, and their concatenated token ids."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def encode_block(block: Block, vocabulary_size: int) -> bytes:
    """Compress a block to bytes. Token ids must be less than ``vocabulary_size``."""
    num_ids = len(block.ids)
    if not 0 < vocabulary_size <= MAX_VOCABULARY_SIZE or np.any(
        (block.ids < 0) | (block.ids >= vocabulary_size)
    ):
        raise ValueError(
            f"ids must lie within a vocabulary of at most {MAX_VOCABULARY_SIZE}"
        )
    num_lanes = min(_MAX_LANES, num_ids // _IDS_PER_LANE + 1)
    id_matrix = (
        np.pad(block.ids.astype(np.int32), (0, -num_ids % num_lanes))
        .reshape(num_lanes, -1)
        .T.copy()
    )
    ids_crc = zlib.crc32(block.ids.astype("<u4"))
    header = struct.pack(
        _HEADER, vocabulary_size, num_ids, num_lanes, len(block.doc_ids), ids_crc
    )
    sections = (
        block.doc_ids.astype("<i8"),
        block.lengths.astype("<u4"),
        _encode_lanes(id_matrix, vocabulary_size),
    )
    body = header + b"".join(section.tobytes() for section in sections)
    return struct.pack(_FRAME, MAGIC, len(body), zlib.crc32(body)) + body


def decode_block(data: bytes) -> Block:
    """Decode the output of ``encode_block``. Raises ``CorruptBlockError`` instead of returning incorrect ids."""
    body = memoryview(data)[_FRAME_BYTES:]
    if len(body) < _HEADER_BYTES or struct.unpack_from(_FRAME, data) != (
        MAGIC,
        len(body),
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the block fails its checksum")
    vocabulary_size, num_ids, num_lanes, num_docs, ids_crc = struct.unpack_from(
        _HEADER, body
    )
    doc_ids = np.frombuffer(body, "<i8", num_docs, _HEADER_BYTES).copy()
    lengths = np.frombuffer(body, "<u4", num_docs, _HEADER_BYTES + 8 * num_docs).astype(
        np.int64
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + 12 * num_docs).astype(
        np.int64
    )
    ids = _decode_lanes(
        words, -(-num_ids // num_lanes), num_lanes, vocabulary_size
    ).T.ravel()[:num_ids]
    if zlib.crc32(ids.astype("<u4")) != ids_crc:
        raise CorruptBlockError("the decoded ids fail their checksum")
    return Block(doc_ids, lengths, ids)


def _encode_lanes(id_matrix: np.ndarray, vocabulary_size: int) -> np.ndarray:
    """Encode a (steps, lanes) id matrix. A lane's words are digits of one number; carries propagate at the end."""
    num_lanes = id_matrix.shape[1]
    model = _MixtureModel(vocabulary_size, num_lanes)
    words = np.zeros(id_matrix.size + num_lanes, np.int64)
    prev_word_idx = np.zeros(id_matrix.size + num_lanes, np.int32)
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, 1 << _WORD_BITS)
    word_idx = np.arange(num_lanes)
    word_offsets = [num_lanes]
    for row in id_matrix:
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        flush_idx = word_idx[renorm_lanes]
        new_idx = np.arange(word_offsets[-1], word_offsets[-1] + len(renorm_lanes))
        words[flush_idx], prev_word_idx[new_idx] = low[renorm_lanes], flush_idx
        word_idx[renorm_lanes], low[renorm_lanes] = new_idx, 0
        range_size[renorm_lanes] <<= _WORD_BITS
        word_offsets.append(word_offsets[-1] + len(renorm_lanes))

        model.predict()
        start, size = model.observe(row)
        range_size >>= _TOTAL_BITS
        low += range_size * start
        range_size *= size
    words[word_idx] = low
    for first, stop in zip(word_offsets[-2::-1], word_offsets[::-1]):
        words[prev_word_idx[first:stop]] += words[first:stop] >> _WORD_BITS
    return words[: word_offsets[-1]].astype("<u4")


def _decode_lanes(
    words: np.ndarray, num_steps: int, num_lanes: int, vocabulary_size: int
) -> np.ndarray:
    model = _MixtureModel(vocabulary_size, num_lanes)
    id_matrix = np.empty((num_steps, num_lanes), np.int32)
    code = words[:num_lanes].copy()
    range_size = np.full(num_lanes, 1 << _WORD_BITS)
    words_read = num_lanes
    for row in id_matrix:
        renorm_lanes = np.flatnonzero(range_size < _MIN_RANGE)
        code[renorm_lanes] = (
            code[renorm_lanes] << _WORD_BITS
            | words[words_read : words_read + len(renorm_lanes)]
        )
        range_size[renorm_lanes] <<= _WORD_BITS
        words_read += len(renorm_lanes)

        model.predict()
        range_size >>= _TOTAL_BITS
        row[:] = ids = model.locate((code // range_size).astype(np.int32))
        start, size = model.observe(ids)
        code -= range_size * start
        range_size *= size
    return id_matrix


class _ContextPredictor:
    """Store one predicted next id and a confidence counter per context.

    Hits increase the confidence and misses decrease it. A miss at zero confidence replaces the prediction.
    """

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def consult(self, contexts: np.ndarray) -> None:
        """Look up each lane's context and set its predicted id (``guess``) and confidence (``trust``)."""
        self._contexts, self._entries = contexts, self._table.take(
            contexts, mode="wrap"
        )
        self.guess, self.trust = (
            self._entries >> _CONFIDENCE_BITS,
            self._entries & _MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the contexts last looked up. Return lane masks for correct and for too-low predictions."""
        error = self.guess - ids
        is_hit = _negative_mask(np.abs(error) - 1)
        confidence = np.minimum(
            self.trust - 1 + (is_hit & _CONFIDENCE_PER_HIT + 1), _MAX_CONFIDENCE
        )
        should_replace = _negative_mask(confidence)
        self._table[self._contexts] = (
            self.guess - (error & should_replace)
        ) << _CONFIDENCE_BITS | confidence - should_replace
        return is_hit, _negative_mask(error)


def _negative_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask for branchless selection: all 32 bits set where a value is negative, and zero elsewhere."""
    return values >> 31


class _MixtureModel:
    """Mixture distribution over each lane's next id.

    An id's interval is its order-0 probability mass, followed by the mass of any predictor that predicted it.
    """

    def __init__(self, vocabulary_size: int, num_lanes: int):
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._orders = _ContextPredictor(vocabulary_size), _ContextPredictor(
            1 << _PAIR_BITS
        )
        self._last = self._before_last = np.zeros(num_lanes, np.int64)
        # Each order's share of the probability of past ids (its EM responsibility), per pair of predictor confidences.
        self._credit = np.full((3, _CONFIDENCE_STATES), 1 << _WEIGHT_BITS) * [
            [2],
            [1],
            [1],
        ]
        self._step = 0
        self._reweigh()

    def predict(self) -> None:
        """Compute each lane's distribution for the current step."""
        if self._step.bit_count() <= 1:
            self._recount()
        order1, order2 = self._orders
        order1.consult(self._last)
        order2.consult(
            self._before_last * 0x9E3779B1 + self._last & (1 << _PAIR_BITS) - 1
        )
        self._situations = (order1.trust << _CONFIDENCE_BITS | order2.trust).astype(
            np.int64
        )
        self._masses = [
            masses.take(self._situations, mode="wrap") for masses in self._guess_masses
        ]
        self._base_weight = (1 << _TOTAL_BITS) - self._masses[0] - self._masses[
            1
        ] >> _FREQUENCY_BITS

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets (inverse CDF lookup)."""
        (order1, order2), (order1_mass, order2_mass) = self._orders, self._masses
        order2_is_first = _negative_mask(order2.guess - order1.guess)
        target_stops = targets + 1
        preceding_masses = order2_mass & order2_is_first, order1_mass & ~order2_is_first
        for predictor, mass, preceding_mass in zip(
            self._orders, self._masses, preceding_masses
        ):
            excess = (
                target_stops
                - self._base_weight * self._stops.take(predictor.guess, mode="wrap")
                - preceding_mass
            )
            targets = targets - (np.minimum(excess, mass) & ~_negative_mask(excess))
        if self._id_at is None:
            all_ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_at = np.repeat(all_ids, self._frequencies)
        return self._id_at.take(
            (targets / self._base_weight).astype(np.int64), mode="wrap"
        ).astype(np.int32)

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval, and update the model with the ids."""
        self._before_last, self._last = self._last, ids.astype(np.int64)
        contributions = [
            self._base_weight * self._frequencies.take(self._last, mode="wrap")
        ]
        start = (
            self._base_weight * self._stops.take(self._last, mode="wrap")
            - contributions[0]
        )
        for predictor, mass in zip(self._orders, self._masses):
            is_hit, is_lower = predictor.learn(ids)
            contributions.append(mass & is_hit)
            start += mass & is_lower
        size = contributions[0] + contributions[1] + contributions[2]
        if self._step < 16 or self._step % 16 == 0:
            for responsibility, contribution in zip(self._credit, contributions):
                np.add.at(
                    responsibility,
                    self._situations,
                    (contribution.astype(np.int64) << _WEIGHT_BITS) // size,
                )
            self._reweigh()
        np.add.at(self._counts, self._last, 1)
        self._step += 1
        return start, size

    def _recount(self) -> None:
        """Normalise counts to frequencies. These stabilise over time, so this runs only when the step count doubles."""
        smoothed_counts = 16 * self._counts + 1
        frequencies = (
            1
            + smoothed_counts
            * ((1 << _FREQUENCY_BITS) - len(smoothed_counts))
            // smoothed_counts.sum()
        )
        self._frequencies, self._stops = frequencies.astype(np.int32), np.cumsum(
            frequencies, dtype=np.int32
        )
        self._id_at = None

    def _reweigh(self) -> None:
        """Update the mixing weights with one expectation-maximisation step, then decay the responsibilities."""
        weights = (
            self._credit[1:] * ((1 << _WEIGHT_BITS) - 1) // self._credit.sum(axis=0)
        )
        self._guess_masses = weights.astype(np.int32) << _FREQUENCY_BITS
        self._credit = self._credit * 3 // 4 + self._credit.sum(axis=0) // 512 + 1
