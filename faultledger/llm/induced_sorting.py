"""Suffix and LCP array construction by external-memory induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is S-type (``_RISING``) if it is smaller than the next suffix and L-type (``_FALLING``) otherwise. A leftmost
S-type (LMS) suffix, stored in ``valleys``, is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, an ascending pass induces the order of all L-type suffixes and a descending pass that of all S-type suffixes:
popping a suffix from the priority queue pushes the suffix that starts one symbol earlier, along with its longest common
prefix (LCP) with the previous suffix in sort order. The LMS suffixes are sorted by recursing on a reduced text that has
one name per LMS substring and is at most half as long.

Queues and all text-length arrays are stored on disk. Memory usage is a small multiple of ``block`` tuples, regardless
of text length. The text is memory-mapped, so looking up a preceding symbol is a random read.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from faultledger.llm.arrays import find_run_offsets
from faultledger.llm.spill import DiskQueue, create_memmap_array

# ``shared`` is the LCP with the previous suffix that has the same first symbol and queue, or 0 if unknown.
SUFFIX_DTYPE = np.dtype(
    [("position", "i8"), ("symbol", "u4"), ("shared", "u2")], align=True
)

# Suffix positions in sorted order, and the LCP of each suffix with the previous one.
Run = tuple[np.ndarray, np.ndarray]

_FALLING, _RISING = 0, 1
_BLOCKS_PER_QUEUE = 16


def iter_sorted_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, block: int = 1 << 16
) -> Iterator[Run]:
    """Iterate over runs of all suffixes in descending order, with LCP values capped at ``max_lcp``.

    All symbols in ``text`` must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if not 0 < max_lcp < np.iinfo(SUFFIX_DTYPE["shared"]).max:
        raise ValueError(f"cannot count common prefixes up to {max_lcp}")
    level = _RecursionLevel(text, alphabet_size, max_lcp, block)
    if level.has_no_repeats or len(text) == 1:
        return level.sorted_by_symbol()
    return level.induce(level.sorted_valleys())


class _RecursionLevel:
    """State of one recursion level: the text, its suffix types, LMS positions and symbol-to-bucket mapping."""

    def __init__(self, text: np.ndarray, alphabet_size: int, max_lcp: int, block: int):
        self.text = text
        self.alphabet = alphabet_size
        self.cap = max_lcp
        self.block = block
        self._classify()
        self._plan_lanes()

    def _spans(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, length))
            for start in range(0, length, self.block)
        ]

    def _classify(self) -> None:
        """Store ``symbol << 1 | suffix_type`` for each position in ``typed``, and the LMS positions in ``valleys``."""
        self.typed = create_memmap_array(
            len(self.text), np.min_scalar_type(2 * self.alphabet)
        )
        next_typed = _RISING
        for span in reversed(self._spans(len(self.text))):
            symbols = np.append(self.text[span].astype(np.int64), next_typed >> 1)
            run_offsets = find_run_offsets(symbols)
            is_s_type = np.append(
                np.diff(symbols[run_offsets[:-1]]) > 0, bool(next_typed & 1)
            )
            self.typed[span] = (
                symbols << 1 | np.repeat(is_s_type, np.diff(run_offsets))
            )[:-1]
            next_typed = int(self.typed[span.start])

        lms_positions = create_memmap_array(len(self.text) // 2, np.int64)
        count = 0
        for span in self._spans(len(self.text) - 1):
            types = self.typed[span.start : span.stop + 1] & 1
            span_lms = np.flatnonzero(types[1:] > types[:-1]) + span.start + 1
            lms_positions[count : count + len(span_lms)] = span_lms
            count += len(span_lms)
        self.valleys = lms_positions[:count]

    def _plan_lanes(self) -> None:
        """Map each symbol to a bucket in ``lane_of``.

        A bucket is one queue priority. It holds one frequent symbol, or rare symbols whose suffixes fit in a block.
        """
        counts = create_memmap_array(self.alphabet, np.int64)
        for span in self._spans(len(self.text)):
            np.add.at(counts, self.text[span], 1)
        target_size = min(self.block // 2, max(len(self.text) // 48, 2048))
        self.lane_of = create_memmap_array(
            self.alphabet,
            np.min_scalar_type(
                3 * len(self.text) // target_size + self.alphabet // target_size
            ),
        )
        self.lanes, self.has_no_repeats = 0, self.alphabet == len(self.text)
        for span in self._spans(self.alphabet):
            is_frequent = counts[span] > target_size
            starts_bucket = (
                np.diff(np.cumsum(counts[span]) // target_size, prepend=-1) > 0
            ) | np.roll(is_frequent, 1)
            self.lane_of[span] = self.lanes + np.cumsum(starts_bucket) - 1
            self.lanes += int(starts_bucket.sum())
            self.has_no_repeats &= bool(counts[span].all())

    def sorted_by_symbol(self) -> Iterator[Run]:
        """Handle the recursion's base case, where every symbol is unique and therefore equals its suffix's rank."""
        order = create_memmap_array(len(self.text), np.int64)
        for span in self._spans(len(self.text)):
            order[self.text[span]] = np.arange(span.start, span.stop)
        for span in reversed(self._spans(len(order))):
            yield order[span][::-1], np.zeros(span.stop - span.start, np.uint16)

    def induce(self, lms_runs: Iterable[Run]) -> Iterator[Run]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order."""
        l_type_runs = map(
            self._without_valleys, _InductionPass(self, _FALLING).run(lms_runs)
        )
        return _InductionPass(self, _RISING).run(
            self._reversed(l_type_runs, len(self.text))
        )

    def _without_valleys(self, run: Run) -> Run:
        """Drop the LMS suffixes, which the descending pass induces again. Keep the sentinel, which has no successor."""
        positions, lcp = run
        keep_idx = np.flatnonzero(
            (self.typed[positions] & 1 == _FALLING) | (positions == len(self.text) - 1)
        )
        return positions[keep_idx], lcp[keep_idx]

    def sorted_valleys(self) -> Iterator[Run]:
        """Yield the LMS suffixes in ascending order, converting LCPs in the reduced text to LCPs in this text."""
        reduced_text, n_names = self._name_stretches()
        descending_runs = iter_sorted_suffixes(
            reduced_text, n_names, self.cap // 2 + 1, self.block
        )
        prev_idx = len(reduced_text) - 1
        for lms_idx, reduced_lcp in self._reversed(descending_runs, len(reduced_text)):
            positions = self.valleys[lms_idx]
            prev_positions = self.valleys[np.append(prev_idx, lms_idx[:-1])]
            lcp = np.minimum(self.valleys[lms_idx + reduced_lcp] - positions, self.cap)
            yield positions, self.extend(positions, prev_positions, lcp)
            prev_idx = lms_idx[-1]

    def extend(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Extend the known LCP of each suffix pair in place by comparing subsequent symbols."""
        active = np.flatnonzero((lcp < self.cap) & (left != right))
        width = 1
        while len(active):
            offsets = lcp[active] + np.arange(width)[:, None]
            is_equal = self.text.take(
                left[active] + offsets, mode="clip"
            ) == self.text.take(right[active] + offsets, mode="clip")
            n_matched = (
                np.logical_and.accumulate(is_equal).sum(axis=0)
                if width > 1
                else is_equal[0]
            )
            lcp[active] = new_lcp = np.minimum(offsets[0] + n_matched, self.cap)
            active = active[(n_matched == width) & (new_lcp < self.cap)]
            width = min(2 * width, max(1, 4096 // max(1, len(active))))
        return lcp

    def _name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the lexicographic name (rank) of each LMS substring, and the number of distinct names."""
        lms_idx_by_position = create_memmap_array(
            len(self.text) // 2 + 1, np.min_scalar_type(len(self.valleys))
        )
        for span in self._spans(len(self.valleys)):
            lms_idx_by_position[self.valleys[span] >> 1] = np.arange(
                span.start, span.stop
            )

        # Inducing from unsorted LMS suffixes sorts every suffix by its prefix up to the next LMS position.
        spans = self._spans(len(self.valleys))
        unsorted_runs = (
            (self.valleys[span], np.ones(span.stop - span.start, np.uint16))
            for span in spans
        )
        names = create_memmap_array(len(self.valleys), np.uint32)
        n_names = 0
        carry_lcp, prev_start, prev_length = 0, 0, 0
        for positions, lcp in self.induce(unsorted_runs):
            lms_rows = np.flatnonzero(
                self.typed[positions] & 1 > self.typed[positions - 1] & 1
            )
            lms_lcp = np.minimum.reduceat(
                np.append(lcp, self.cap), np.append(0, lms_rows + 1)
            )
            lms_lcp[0] = min(lms_lcp[0], carry_lcp)
            carry_lcp = lms_lcp[-1]
            lms_idx = lms_idx_by_position[positions[lms_rows] >> 1].astype(np.int64)
            starts = np.append(prev_start, positions[lms_rows])
            lengths = np.append(
                prev_length,
                self.valleys.take(lms_idx + 1, mode="clip") - starts[1:] + 1,
            )
            is_new = (lengths[1:] != lengths[:-1]) | (
                lms_lcp[:-1] < np.minimum(lengths[1:], self.cap)
            )
            for i in np.flatnonzero(~is_new & (lengths[1:] > self.cap)):
                is_new[i] = not np.array_equal(
                    *(
                        self.text[start : start + lengths[i]]
                        for start in starts[i : i + 2]
                    )
                )
            names[lms_idx] = n_names + np.cumsum(is_new)
            n_names = n_names + int(is_new.sum())
            prev_start = starts[-1]
            prev_length = lengths[-1]
        for span in spans:
            names[span] = n_names - names[span]
        return names, n_names

    def _reversed(self, runs: Iterable[Run], capacity: int) -> Iterator[Run]:
        """Spill the runs to disk and yield their suffixes in reverse order."""
        positions = create_memmap_array(capacity, np.min_scalar_type(capacity))
        lcp = create_memmap_array(capacity + 1, np.uint16)
        count = 0
        for run in runs:
            span = slice(count, count + len(run[0]))
            (positions[span], lcp[span]), count = run, span.stop
        for span in reversed(self._spans(count)):
            yield positions[span][::-1].astype(np.int64), lcp[
                span.start + 1 : span.stop + 1
            ][::-1]


class _InductionPass:
    """A single pass over the alphabet that induces suffixes of one type from sorted seed suffixes of the other type."""

    def __init__(self, level: _RecursionLevel, induced_type: int):
        self._level, self._type = level, induced_type
        self._clock = 0
        self._previous = np.array([(0, level.alphabet, 0)], SUFFIX_DTYPE)
        # Logical timestamps of the last suffix induced for each symbol, and of the last LCP <= i for each index i.
        self._induced_at = create_memmap_array(level.alphabet, np.int64)
        self._short_at = np.zeros(level.cap + 1, np.int64)

    def run(self, seeds: Iterable[Run]) -> Iterator[Run]:
        """Yield the seed and induced suffixes in scan order."""
        level = self._level
        buffer_bytes = _BLOCKS_PER_QUEUE * self._level.block * SUFFIX_DTYPE.itemsize
        with closing(DiskQueue(SUFFIX_DTYPE, buffer_bytes)) as seed_queue, closing(
            DiskQueue(SUFFIX_DTYPE, buffer_bytes)
        ) as induced_queue:
            for positions, lcp in seeds:
                symbols = level.text[positions]
                order = np.argsort(buckets := level.lane_of[symbols], stable=True)
                seed_queue.push(
                    _make_suffix_records(positions, symbols, lcp).take(order),
                    buckets[order],
                )
            for bucket in range(level.lanes)[:: -1 if self._type == _RISING else 1]:
                while len(suffixes := self._next(induced_queue, seed_queue, bucket)):
                    positions, lcp = self._settle(suffixes)
                    self._push_predecessors(positions, lcp, induced_queue, bucket)
                    yield positions, lcp

    def _next(
        self, induced_queue: DiskQueue, seed_queue: DiskQueue, bucket: int
    ) -> np.ndarray:
        """Pop the bucket's next batch of suffixes in scan order. For each symbol, induced suffixes precede seeds."""
        block = self._level.block
        pending = induced_queue.pop(bucket, block)
        if self._has_one_symbol(bucket):
            return pending if len(pending) else seed_queue.pop(bucket, block)
        seeds = seed_queue.pop(bucket, block)
        suffixes = np.concatenate(
            [pending, self._induce_within(pending, seeds, bucket), seeds],
            dtype=SUFFIX_DTYPE,
        )
        return suffixes.take(_stable_argsort(self._in_sweep_order(suffixes["symbol"])))

    def _has_one_symbol(self, bucket: int) -> bool:
        bucket_by_symbol = self._level.lane_of
        key = bucket_by_symbol.dtype.type(bucket)
        return (
            bucket_by_symbol.searchsorted(key, "right")
            - bucket_by_symbol.searchsorted(key)
            == 1
        )

    def _in_sweep_order(self, symbols: np.ndarray) -> np.ndarray:
        return self._level.alphabet - 1 - symbols if self._type == _RISING else symbols

    def _predecessors(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of suffixes whose predecessor has the induced type, and those predecessors' symbols."""
        prev_typed = self._level.typed[positions - 1]
        source_idx = np.flatnonzero((prev_typed & 1 == self._type) & (positions > 0))
        return source_idx, prev_typed[source_idx] >> 1

    def _induce_within(
        self, pending: np.ndarray, seeds: np.ndarray, bucket: int
    ) -> np.ndarray:
        """Return the suffixes that a multi-symbol bucket induces into itself, sorted by prefix doubling."""
        frontier = np.append(pending["position"], seeds["position"])
        n_roots = len(frontier)
        positions = [frontier]
        symbols = [np.append(pending["symbol"], seeds["symbol"])]
        parents = [np.arange(n_roots)]
        offset = 0
        while len(frontier):
            source_idx, prev_symbols = self._predecessors(frontier)
            in_bucket = self._level.lane_of[prev_symbols] == bucket
            parents.append(offset + source_idx[in_bucket])
            symbols.append(prev_symbols[in_bucket])
            offset = offset + len(frontier)
            frontier = frontier[source_idx[in_bucket]] - 1
            positions.append(frontier)
        if offset == n_roots:
            return pending[:0]
        positions, symbols, parents = map(np.concatenate, (positions, symbols, parents))
        chain_idx = np.append(
            parents[n_roots:][parents[n_roots:] < n_roots], np.arange(n_roots, offset)
        )
        parents = np.searchsorted(chain_idx, parents[chain_idx])
        tiebreaker = np.where(
            chain_idx >= n_roots, len(pending), chain_idx + (chain_idx >= len(pending))
        )
        keys = (
            self._in_sweep_order(symbols[chain_idx]).astype(np.int64) * (n_roots + 1)
            + tiebreaker
        )
        while (ranks := np.unique(keys, return_inverse=True)[1]).max() < len(ranks) - 1:
            keys = ranks * len(ranks) + ranks[parents]
            parents = parents[parents]
        sorted_idx = chain_idx[np.argsort(ranks)]
        sorted_idx = sorted_idx[sorted_idx >= n_roots]
        return _make_suffix_records(positions[sorted_idx], symbols[sorted_idx], 0)

    def _settle(self, suffixes: np.ndarray) -> Run:
        """Finalise the LCP values: 0 where the first symbol changes, and by direct comparison at queue boundaries."""
        positions = suffixes["position"].copy()
        symbols = suffixes["symbol"]
        same_symbol = symbols == np.append(self._previous["symbol"], symbols[:-1])
        lcp = suffixes["shared"] * same_symbol
        boundaries = np.flatnonzero(same_symbol & (lcp == 0))
        if len(boundaries):
            prev_positions = np.where(
                boundaries > 0, positions[boundaries - 1], self._previous["position"]
            )
            lcp[boundaries] = self._level.extend(
                positions[boundaries],
                prev_positions,
                np.ones(len(boundaries), np.int64),
            )
        self._previous = suffixes[-1:]
        return positions, lcp

    def _push_predecessors(
        self, positions: np.ndarray, lcp: np.ndarray, queue: DiskQueue, bucket: int
    ) -> None:
        """Enqueue the induced predecessors with their LCP values.

        The LCP of two suffixes induced consecutively for a symbol is 1 plus the minimum LCP emitted between them.
        """
        level = self._level
        source_idx, symbols = self._predecessors(positions)
        if len(source_idx):
            order = _stable_argsort(symbols)
            source_idx = source_idx[order]
            symbols = symbols[order]
            run_offsets = find_run_offsets(symbols)
            run_starts = run_offsets[:-1]
            unique_symbols = symbols[run_offsets[:-1]]
            range_starts = np.append(0, source_idx[:-1] + 1)
            range_starts[run_starts] = 0
            min_lcp = _range_minima(lcp, range_starts, source_idx)
            last_induced_at = self._induced_at[unique_symbols]
            min_lcp[run_starts] = np.minimum(
                min_lcp[run_starts],
                np.searchsorted(self._short_at, last_induced_at, "right"),
            )
            induced_lcp = np.minimum(min_lcp + 1, level.cap)
            induced_lcp[run_starts[last_induced_at == 0]] = 0
            self._induced_at[unique_symbols] = (
                self._clock + source_idx[run_offsets[1:] - 1] + 1
            )

            suffixes = _make_suffix_records(
                positions[source_idx] - 1, symbols, induced_lcp
            )
            buckets = np.repeat(level.lane_of[unique_symbols], np.diff(run_offsets))
            if not self._has_one_symbol(bucket):
                suffixes, buckets = (
                    suffixes.take(outgoing_idx := np.flatnonzero(buckets != bucket)),
                    buckets[outgoing_idx],
                )
            queue.push(suffixes, buckets)
        self._short_at[lcp] = np.arange(self._clock + 1, self._clock + 1 + len(lcp))
        np.maximum.accumulate(self._short_at, out=self._short_at)
        self._clock += len(lcp)


def _make_suffix_records(
    positions: np.ndarray, symbols: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    suffixes = np.empty(len(positions), SUFFIX_DTYPE)
    suffixes["position"], suffixes["symbol"], suffixes["shared"] = (
        positions,
        symbols,
        lcp,
    )
    return suffixes


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    if symbols.itemsize <= 2:
        return np.argsort(symbols, stable=True)
    return (
        np.sort(symbols.astype(np.int64) << 31 | np.arange(len(symbols)))
        & (1 << 31) - 1
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:end + 1]`` for each range, using a sparse table."""
    powers = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = values
    for power in range(len(table) - 1):
        np.minimum(
            table[power, : -(1 << power)],
            table[power, 1 << power :],
            out=table[power + 1, : -(1 << power)],
        )
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << powers)),
    )
