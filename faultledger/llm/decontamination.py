"""Detect exact and approximate benchmark matches in a corpus using q-gram filtering and banded alignment.

By the q-gram lemma, a text within ``k`` edits of a passage of ``m`` characters shares at least
``m - q + 1 - k * q`` of its q-grams, and they lie on at most ``k + 1`` adjacent diagonals (position in the
text minus position in the passage). Counting shared q-grams in overlapping bands of diagonals therefore has no false
negatives and leaves few candidate regions to align (Rasmussen, Stoye and Myers, 2006).

A passage starts at every character of an item. Adjacent passages share most q-grams, so they are counted together as
a section. The edit distance of their common substring, the core, is a lower bound for each, so it is aligned first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultledger.llm.arrays import (
    lengths_to_offsets,
    to_code_points,
    find_run_offsets,
    normalise_text,
    ngram_hashes,
    offsets_to_segment_ids,
    slice_by_weight,
    ranges,
    segment_sums,
    limit_batch_bytes,
)
from faultledger.llm.corpus import drop_null_doc_ids, select_utf8_texts
from faultledger.sources.scratch import materialise

_SCANNED_AT_ONCE = 1 << 17
_HITS_AT_ONCE = 1 << 20
_ALIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MatchRule:
    """Contamination criteria: a document contains an item's passage with at most ``error_rate`` edits per character.

    Case and whitespace are normalised. Every substring of ``passage_chars`` characters of an item is a passage, so an
    excerpt can start anywhere; a shorter item is a single passage. For very short passages, edits are capped so that
    at least one q-gram stays intact. Items with fewer than ``q`` characters never match.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        if not (
            1 <= self.q <= self.passage_chars and 0 <= self.error_rate < 1 / self.q
        ):
            raise ValueError("need 1 <= q <= passage_chars and 0 <= error_rate < 1 / q")

    def passages(self, item: str) -> list[str]:
        """Return the distinct passages of an item."""
        text = normalise_text(item)
        return [
            text[start : start + self.passage_chars]
            for start in self.passage_starts(text)
        ]

    def passage_starts(self, text: str) -> list[int]:
        """Return the first start offset of each distinct passage in a normalised text, in ascending order."""
        first_starts: dict[str, int] = {}
        if len(text) >= self.q:
            for start in range(max(0, len(text) - self.passage_chars) + 1):
                first_starts.setdefault(text[start : start + self.passage_chars], start)
        return list(first_starts.values())

    def budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return min(int(length * self.error_rate), length // self.q - 1)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id, text``) with at least one matching passage.

    The columns are ``doc_id, item_id, matched_passages, item_passages, fewest_edits``. Null and empty texts on either
    side never match, and duplicate rows are reported once. Items without an id are reported with a null ``item_id``.

    Documents are never shuffled. The benchmark is sent to the tasks in blocks of about ``block_bytes``, and each
    block requires one scan of the documents.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter(F.col("text").isNotNull()).distinct()
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        ),
    )
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    match_dfs = [
        materialise(
            _scan_documents(documents, items.filter(block_id == n).toArrow(), rule)
        )
        for n in range(num_blocks)
    ]
    return reduce(DataFrame.union, match_dfs).distinct()


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop every row whose ``doc_id`` is null or has a benchmark match, preserving all columns."""
    contaminated_ids = materialise(
        find_contamination(documents, benchmark, rule).select("doc_id").distinct()
    )
    return drop_null_doc_ids(documents).join(
        contaminated_ids, documents["doc_id"] == contaminated_ids["doc_id"], "left_anti"
    )


def _scan_documents(
    documents: DataFrame, items: pa.Table, rule: MatchRule
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_texts = [normalise_text(text) for text in items["text"].to_pylist()]
        passage_starts = [
            np.array(rule.passage_starts(text), np.int64) for text in item_texts
        ]
        passage_counts = np.array(
            [len(item_starts) for item_starts in passage_starts], np.int64
        )
        if not passage_counts.any():
            return
        index = _PassageIndex(item_texts, passage_starts, rule)
        section_to_item = index.item_of
        for batch in limit_batch_bytes(batches, 4 << 20):
            row_indices, sections, match_counts, edits = index.search(
                [normalise_text(text) for text in batch["text"].to_pylist()]
            )
            pair_offsets = find_run_offsets(
                row_indices * len(items) + section_to_item[sections]
            )
            item_indices = section_to_item[sections[pair_offsets[:-1]]]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices[pair_offsets[:-1]]),
                    "item_id": items["item_id"].take(item_indices).combine_chunks(),
                    "matched_passages": segment_sums(match_counts, pair_offsets),
                    "item_passages": passage_counts[item_indices],
                    "fewest_edits": np.minimum.reduceat(edits, pair_offsets[:-1]),
                }
            )

    schema = "doc_id long, item_id long, matched_passages long, item_passages long, fewest_edits long"
    return select_utf8_texts(documents).mapInArrow(scan_partition, schema)


class _PassageIndex:
    """Inverted index from q-grams to section positions. Hash collisions only add candidates that alignment rejects.

    Each passage is assigned to one section, which fully contains it. ``item_of`` maps each section to its item.
    """

    def __init__(self, items: list[str], starts: list[np.ndarray], rule: MatchRule):
        self._q = rule.q
        self._characters, item_offsets = to_code_points(items)
        item_indices = offsets_to_segment_ids(
            lengths_to_offsets([len(item_starts) for item_starts in starts])
        )
        local_starts = np.concatenate(starts)
        self._passage_starts = item_offsets[item_indices] + local_starts
        section_offsets = find_run_offsets(
            item_indices << 32 | local_starts // max(1, rule.passage_chars // 2)
        )
        self._first_passages = section_offsets[:-1]
        self._passage_counts = np.diff(section_offsets)
        self.item_of = item_indices[self._first_passages]
        self._starts = self._passage_starts[self._first_passages]
        # Offset of the last passage within each section, which is also where the section's core starts.
        self._spreads = self._passage_starts[section_offsets[1:] - 1] - self._starts
        self._lengths = np.diff(item_offsets).clip(max=rule.passage_chars)[self.item_of]
        self._budgets = np.array(
            [rule.budget(length) for length in self._lengths.tolist()]
        )
        self._needed = self._lengths - rule.q + 1 - self._budgets * rule.q
        qgram_counts = self._spreads + self._lengths - rule.q + 1
        # A band spans two adjacent strips of diagonals, so any budget + 1 consecutive diagonals fit in one band.
        self._strip_bits = (max(1, int(self._budgets.max())) - 1).bit_length()

        slot_bits = min(22, int(qgram_counts.sum()).bit_length() + 4)
        self._slot_shift = 32 - slot_bits
        positions = ranges(self._starts, qgram_counts)
        slots = self._slots(self._characters)[positions]
        order = np.argsort(slots, stable=True)
        self._slot_bounds = lengths_to_offsets(
            np.bincount(slots, minlength=1 << slot_bits)
        ).astype(np.int32)
        self._is_used = np.diff(self._slot_bounds) > 0
        # Adding a text position to a posting gives the section in the high 32 bits and the diagonal in the low 32.
        sections = offsets_to_segment_ids(lengths_to_offsets(qgram_counts))
        self._margin = int((self._spreads + self._lengths).max())
        self._postings = (
            (sections << 32) + self._margin - (positions - self._starts[sections])
        )[order]
        self._width = (2 << self._strip_bits) + 2 * int(self._budgets.max())

    def search(
        self, texts: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return text indices, sections, matched passage counts and minimum edit distances, sorted by text and section."""
        code_points, text_offsets = to_code_points(texts)
        overlap = 2 * self._margin + (2 << self._strip_bits)
        chunk_starts = range(0, len(code_points) or 1, _SCANNED_AT_ONCE)
        bands = [
            self._full_bands(code_points, start, start + _SCANNED_AT_ONCE + overlap)
            for start in chunk_starts
        ]
        bands = np.unique(np.concatenate(bands)) << self._strip_bits
        sections = bands >> 32
        region_starts = (bands & 0xFFFFFFFF) - self._margin - self._budgets.max()

        # The texts are concatenated, so a region is aligned once against each text that it overlaps.
        first_texts = np.searchsorted(text_offsets[1:], region_starts, "right")
        region_ends = (
            region_starts
            + self._width
            + self._spreads[sections]
            + self._lengths[sections]
        )
        text_counts = np.searchsorted(text_offsets[:-1], region_ends) - first_texts
        text_indices, sections, region_starts = (
            ranges(first_texts, text_counts),
            np.repeat(sections, text_counts),
            np.repeat(region_starts, text_counts),
        )

        def align(
            regions: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            """Return the minimum edit distance of the given section substring within each region."""
            edits = np.empty(len(regions), np.int64)
            for start in range(0, len(regions), _ALIGNMENT_BATCH_SIZE):
                batch = slice(start, start + _ALIGNMENT_BATCH_SIZE)
                batch_regions = regions[batch]
                positions = (
                    region_starts[batch_regions]
                    + offsets[batch]
                    + np.arange(self._width + lengths[batch].max())[:, None]
                )
                in_bounds = (positions >= text_offsets[text_indices[batch_regions]]) & (
                    positions < text_offsets[text_indices[batch_regions] + 1]
                )
                region_chars = np.where(
                    in_bounds,
                    code_points.take(positions, mode="clip"),
                    np.uint32(0xFFFFFFFF),
                )
                edits[batch] = self._banded_edits(
                    region_chars,
                    self._starts[sections[batch_regions]] + offsets[batch],
                    lengths[batch],
                )
            return edits

        core_offsets = self._spreads[sections]
        core_edits = align(
            np.arange(len(text_indices)),
            core_offsets,
            self._lengths[sections] - core_offsets,
        )
        candidates = np.flatnonzero(core_edits <= self._budgets[sections])
        candidates = candidates[
            np.lexsort((sections[candidates], text_indices[candidates]))
        ]
        pair_offsets = find_run_offsets(
            text_indices[candidates] << 32 | sections[candidates]
        )
        candidate_to_pair = offsets_to_segment_ids(pair_offsets)
        passage_counts = self._passage_counts[sections[candidates]]

        # Batch all regions of a (text, section) pair together, so a passage found in several regions is counted once.
        match_counts = np.zeros(len(pair_offsets) - 1, np.int64)
        min_edits = np.full(len(pair_offsets) - 1, self._margin)
        for pair_slice in slice_by_weight(
            segment_sums(passage_counts, pair_offsets), _ALIGNMENT_BATCH_SIZE
        ):
            batch = slice(pair_offsets[pair_slice.start], pair_offsets[pair_slice.stop])
            regions, pair_ids = np.repeat(
                candidates[batch], passage_counts[batch]
            ), np.repeat(candidate_to_pair[batch], passage_counts[batch])
            passages = ranges(
                self._first_passages[sections[candidates[batch]]], passage_counts[batch]
            )
            batch_sections = sections[regions]
            edits = align(
                regions,
                self._passage_starts[passages] - self._starts[batch_sections],
                self._lengths[batch_sections],
            )
            is_match = edits <= self._budgets[batch_sections]
            np.add.at(
                match_counts,
                np.unique(pair_ids[is_match] << 32 | passages[is_match]) >> 32,
                1,
            )
            np.minimum.at(min_edits, pair_ids[is_match], edits[is_match])
        matched_pairs = np.flatnonzero(match_counts)
        return (
            text_indices[candidates[pair_offsets[matched_pairs]]],
            sections[candidates[pair_offsets[matched_pairs]]],
            match_counts[matched_pairs],
            min_edits[matched_pairs],
        )

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return (ngram_hashes(code_points, self._q) >> self._slot_shift).astype(np.int64)

    def _full_bands(self, code_points: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Return the first strip of each band in which a chunk of text meets a section's shared q-gram threshold."""
        slots = self._slots(code_points[start:stop])
        positions = np.flatnonzero(self._is_used[slots])
        posting_starts = self._slot_bounds[slots[positions]]
        posting_counts = self._slot_bounds[slots[positions] + 1] - posting_starts
        strips = np.empty(0, np.int64)
        hits = np.empty(0, np.int64)
        for batch in slice_by_weight(posting_counts, _HITS_AT_ONCE):
            hit_keys = self._postings[
                ranges(posting_starts[batch], posting_counts[batch])
            ] + np.repeat(positions[batch] + start, posting_counts[batch])
            new_strips, new_hits = np.unique(
                hit_keys >> self._strip_bits, return_counts=True
            )
            if batch.start:
                new_strips, inverse = np.unique(
                    np.append(strips, new_strips), return_inverse=True
                )
                new_hits = np.bincount(inverse, np.append(hits, new_hits)).astype(
                    np.int64
                )
            strips, hits = new_strips, new_hits
        hits[:-1] += hits[1:] * (np.diff(strips) == 1)
        return strips[hits >= self._needed[strips >> (32 - self._strip_bits)]]

    def _banded_edits(
        self, region_chars: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the minimum banded edit distance from each item substring to any substring of its region (a column)."""
        width = self._width
        costs = np.zeros(
            (width, len(starts)), np.min_scalar_type(lengths.max() + width)
        )
        edits = np.empty(len(starts), np.int64)
        for row in range(lengths.max()):
            next_costs = costs + (
                region_chars[row : row + width]
                != self._characters.take(starts + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in (1 << bit for bit in range(self._strip_bits + 1)):
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            costs = next_costs
            finished = np.flatnonzero(lengths == row + 1)
            edits[finished] = costs[:, finished].min(axis=0)
        return edits
