"""Exact substring deduplication with suffix arrays: remove every *window* of bytes that occurs more than once.

A suffix array of the whole corpus is too large for one machine, so the corpus is sharded such that identical windows
land in the same shard. Each window has an *anchor* (a minimizer): its lowest-hash substring of a third of the window
length, which depends only on the window's bytes. Consecutive windows usually share an anchor, and together form a
*chunk* (also called a piece). Chunks are partitioned by anchor, and each shard's suffixes are sorted on disk; two
suffixes with a common prefix of at least one window indicate a repeat.

Three optimisations keep shards small and balanced without missing any repeats. Identical chunks are shuffled once,
with a count. An anchor with only one distinct chunk needs no comparison, so its bytes are not shuffled. Chunks of a
skewed anchor are split further and repartitioned by longer anchors.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from faultledger.functions.rows import get_columns
from faultledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    flatten_bytes,
    ngram_hashes,
    ranges,
    limit_batch_bytes,
)
from faultledger.llm.corpus import (
    ROW_KEY,
    select_texts,
    drop_null_doc_ids,
    materialise_and_free_shuffle,
    row_variant,
)
from faultledger.llm.induced_sorting import iter_sorted_suffixes
from faultledger.llm.spill import create_memmap_array, create_spill_file
from faultledger.session import shuffle_partitions

# Skew threshold: an anchor with fewer distinct chunks than this is never worth splitting.
MIN_CROWDED_PIECES = 1000

# Sorting needs about 20x the shard size on disk, so each task processes its chunks in shards of this size.
SHARD_BYTES = 2 << 20

_CHUNK_KEY = ["anchor", "content"]
_SPLIT_FACTOR = 12
_BATCH_BYTES = 1 << 16
_CHUNK_BATCH_SIZE = 1 << 12

# Shard encoding: 0 terminates the text, 1 terminates a chunk, and byte b is stored as b + 2.
_PIECE_END, _FIRST_BYTE = 1, 2
_SHARD_CHUNK_DTYPE = np.dtype(
    [("anchor", "i8"), ("content", "i8"), ("copies", "i8"), ("length", "i8")]
)


def remove_repeats(documents: DataFrame, window: int = 200) -> DataFrame:
    """Remove repeated passages, returning ``doc_id, n_bytes``, the removed ``spans`` and the ``kept`` bytes per row.

    Texts are compared as UTF-8 bytes. A byte is removed if it falls within ``window`` bytes that also occur at another
    position in any text, including its own. Every occurrence is removed, so duplicate rows all end up empty. Windows
    never cross text boundaries and are matched against the original input. Null, empty and short texts are unchanged.
    Spans are the maximal removed ranges, as ascending zero-based ``(start, stop)`` offsets.
    """
    deduplicated = _apply_repeat_removal(documents.select("doc_id", "text"), window)
    return deduplicated.select(
        "doc_id", F.length("bytes").cast("long").alias("n_bytes"), "spans", "kept"
    )


def strip_repeats(documents: DataFrame, window: int = 200) -> DataFrame:
    """Apply ``remove_repeats`` to the ``text`` column, preserving all input columns.

    Partial UTF-8 characters at span boundaries are also removed, and ``n_chars`` is updated if present. Rows whose
    text is removed entirely are dropped; rows without repeats are unchanged.
    """

    @F.arrow_udf("string")
    def decode_remaining_text(data: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_decode_outside_spans, data.to_pylist(), spans.to_pylist()), pa.string()
        )

    deduplicated = _apply_repeat_removal(documents, window)
    has_repeats = F.size("spans") > 0
    deduplicated = deduplicated.withColumn(
        "left",
        decode_remaining_text.asNondeterministic()(
            F.when(has_repeats, F.col("bytes")), "spans"
        ),
    )
    updates = {"text": F.col("left"), "n_chars": F.char_length("left")}
    columns = []
    for field in documents.schema:
        value = F.col("row")[field.name]
        if field.name in updates:
            value = F.when(
                has_repeats, updates[field.name].cast(field.dataType)
            ).otherwise(value)
        columns.append(value.alias(field.name))
    return deduplicated.filter(~has_repeats | (F.col("left") != "")).select(columns)


def find_repeated_spans(documents: DataFrame, window: int = 200) -> DataFrame:
    """Return the ``spans`` that ``remove_repeats`` would remove, by row key. Rows without repeats are omitted."""
    if window < 1:
        raise ValueError("the window must hold at least one byte")
    texts = select_texts(documents, row_variant()).withColumn(
        "text", F.col("text").cast("binary")
    )
    locations = materialise_and_free_shuffle(_locate_chunks(texts, window))
    has_distinct_chunks = (F.min("content") != F.max("content")).alias("is_mixed")
    anchor_stats = locations.groupBy("anchor").agg(
        F.count("*").alias("count"), has_distinct_chunks
    )
    locations = materialise_and_free_shuffle(
        locations.join(
            materialise_and_free_shuffle(
                anchor_stats.filter(F.col("count") > 1).drop("count")
            ),
            "anchor",
        )
    )
    candidates = locations.filter("is_mixed")
    exact_duplicates = locations.filter(~F.col("is_mixed"))
    repeats = _find_repeats_in_chunks(
        _deduplicate_chunks(texts, candidates),
        window,
        stride=window - _anchor_bytes(window) + 1,
    )

    # Pack each span into one long: the start in the high 32 bits and the length in the low 32 bits.
    packed_span = (
        F.shiftleft((F.col("start") + F.col("low")).cast("long"), 32)
        + F.col("high")
        - F.col("low")
    )
    spans_by_row = (
        candidates.join(repeats, _CHUNK_KEY)
        .unionByName(
            exact_duplicates.withColumns({"low": F.lit(0), "high": F.col("length")})
        )
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(packed_span)).alias("spans"))
    )
    return materialise_and_free_shuffle(
        spans_by_row.mapInArrow(
            _merge_spans,
            "doc_id long, variant int, spans array<struct<start:int, stop:int>>",
        )
    )


def _apply_repeat_removal(documents: DataFrame, window: int) -> DataFrame:
    """Return each input row as a ``row`` struct, along with its ``doc_id, bytes, spans`` and ``kept`` columns."""
    rows = drop_null_doc_ids(documents).select(
        F.col("doc_id").cast("long"),
        row_variant(),
        F.struct(*get_columns(documents)).alias("row"),
    )
    joined = rows.join(
        find_repeated_spans(documents, window), ROW_KEY, "left"
    ).withColumns(
        {
            "bytes": F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast(
                "binary"
            ),
            "spans": F.coalesce("spans", F.array()),
        }
    )

    @F.arrow_udf("binary")
    def remove_spans(data: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            (
                b"".join(_slices_outside_spans(*row))
                for row in zip(data.to_pylist(), spans.to_pylist())
            ),
            pa.binary(),
        )

    return joined.withColumn("kept", remove_spans("bytes", "spans"))


def _slices_outside_spans(data: bytes, spans: list[dict[str, int]]) -> list[bytes]:
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "stop")),
        len(data),
    ]
    return [data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]


def _decode_outside_spans(
    data: bytes | None, spans: list[dict[str, int]]
) -> str | None:
    return (
        None
        if data is None
        else "".join(
            part.decode(errors="ignore") for part in _slices_outside_spans(data, spans)
        )
    )


def _anchor_bytes(window: int) -> int:
    return max(1, window // 3)


def _hash_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(data[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _locate_chunks(texts: DataFrame, window: int) -> DataFrame:
    """Return each chunk's location, anchor offset (``lead``), anchor hash and content hash, without its bytes."""
    anchor_bytes = _anchor_bytes(window)

    def extract_chunk_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, 16 * _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            first_windows, anchors = _find_anchor_changes(data, window)
            # Clip each run of windows sharing an anchor to the windows that lie entirely within one text.
            last_windows = np.append(first_windows[1:] - 1, len(data) - window)[
                : len(first_windows)
            ]
            row_idx = np.searchsorted(offsets, anchors, "right") - 1
            starts = np.maximum(first_windows, offsets[row_idx])
            stops = np.minimum(last_windows + window, offsets[row_idx + 1])
            is_valid = stops - starts >= window
            row_idx, starts, stops, anchors, raw_bytes = (
                row_idx[is_valid],
                starts[is_valid],
                stops[is_valid],
                anchors[is_valid],
                data.tobytes(),
            )
            yield pa.record_batch(
                {
                    **{name: batch[name].take(row_idx) for name in ROW_KEY},
                    "start": (starts - offsets[row_idx]).astype(np.int32),
                    "length": (stops - starts).astype(np.int32),
                    "lead": (anchors - starts).astype(np.int32),
                    "anchor": _hash_ranges(raw_bytes, anchors, anchors + anchor_bytes),
                    "content": _hash_ranges(raw_bytes, starts, stops),
                }
            )

    schema = "doc_id long, variant int, start int, length int, lead int, anchor long, content long"
    return texts.mapInArrow(extract_chunk_metadata, schema)


def _find_anchor_changes(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of the windows whose anchor differs from the previous window's, and of those anchors."""
    anchor_bytes = _anchor_bytes(window)
    num_candidates = window - anchor_bytes + 1
    first_windows = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for start in range(0, len(data) - window + 1, _BATCH_BYTES):
        hashes = ngram_hashes(
            data[start : start + _BATCH_BYTES + window - 1], anchor_bytes
        ) * np.uint32(0x2C1B3C6D)
        rolling_min = hashes.astype(np.int64) << 31 | np.arange(
            start, start + len(hashes)
        )
        width = 1
        while width < num_candidates:
            step = min(width, num_candidates - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        run_starts = find_run_offsets(rolling_min)[:-1]
        first_windows.append(run_starts + start)
        anchors.append(rolling_min[run_starts] & (1 << 31) - 1)
    first_windows = np.concatenate(first_windows)
    anchors = np.concatenate(anchors)
    run_starts = find_run_offsets(anchors)[:-1]
    return first_windows[run_starts], anchors[run_starts]


def _deduplicate_chunks(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Return each distinct chunk with its ``copies`` count, its ``lead`` and the ``text`` of any one occurrence."""
    location_aggs = (
        F.first(name).alias(name) for name in (*ROW_KEY, "start", "length", "lead")
    )
    distinct_chunks = places.groupBy(*_CHUNK_KEY).agg(
        F.count("*").alias("copies"), *location_aggs
    )
    chunk_struct = F.struct(*_CHUNK_KEY, "copies", "lead", "start", "length")
    chunks_by_row = materialise_and_free_shuffle(
        distinct_chunks.groupBy(*ROW_KEY).agg(
            F.collect_list(chunk_struct).alias("pieces")
        )
    )
    exploded = texts.join(chunks_by_row, ROW_KEY).select("text", F.inline("pieces"))
    chunk_text = F.substring("text", F.col("start") + 1, F.col("length")).alias("text")
    return materialise_and_free_shuffle(
        exploded.select(*_CHUNK_KEY, "copies", "lead", chunk_text).distinct()
    )


def _find_repeats_in_chunks(pieces: DataFrame, window: int, stride: int) -> DataFrame:
    """Find the repeated byte ranges (``low`` to ``high``) in distinct chunks of at most ``stride`` windows each."""
    anchor_counts = materialise_and_free_shuffle(
        pieces.groupBy("anchor").count().filter(F.col("count") > MIN_CROWDED_PIECES)
    )
    avg_partition_rows = pieces.count() / shuffle_partitions(pieces.sparkSession)
    skewed_anchors = (
        [
            row.anchor
            for row in anchor_counts.filter(
                F.col("count") > avg_partition_rows
            ).collect()
        ]
        if stride > 1
        else []
    )
    is_skewed = F.col("anchor").isin(skewed_anchors)
    partitioned = (
        pieces.filter(~is_skewed)
        .drop("lead")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    schema = "anchor long, content long, low int, high int"
    repeats = materialise_and_free_shuffle(
        partitioned.mapInArrow(
            lambda batches: _find_repeats_in_partition(batches, window), schema
        )
    )
    if not skewed_anchors:
        return repeats

    stride = -(-stride // _SPLIT_FACTOR)
    subchunks = materialise_and_free_shuffle(
        _split_pieces(pieces.filter(is_skewed), window, stride)
    )
    repeated_anchors = materialise_and_free_shuffle(
        subchunks.groupBy("anchor")
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    grouped_subchunks = subchunks.join(repeated_anchors, "anchor", "left_semi").groupBy(
        *_CHUNK_KEY, "lead", "text"
    )
    subchunk_repeats = _find_repeats_in_chunks(
        materialise_and_free_shuffle(
            grouped_subchunks.agg(F.sum("copies").alias("copies"))
        ),
        window,
        stride,
    )
    parent_bounds = (F.col(bound) + F.col("start") for bound in ("low", "high"))
    return repeats.union(
        materialise_and_free_shuffle(
            subchunks.join(subchunk_repeats, _CHUNK_KEY).select(
                "whole_anchor", "whole_content", *parent_bounds
            )
        )
    )


def _split_pieces(pieces: DataFrame, window: int, stride: int) -> DataFrame:
    """Split chunks into subchunks of up to ``stride`` windows, anchored on the overlap of ``stride`` windows.

    Split points are relative to the original anchor, so identical windows still get identical anchors.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches, 4 * _BATCH_BYTES):
            data, offsets = flatten_bytes(batch["text"])
            anchor_offsets = batch["lead"].to_numpy()
            last_windows = np.diff(offsets) - window
            min_stride_idx = (anchor_offsets - last_windows) // stride
            subchunk_counts = anchor_offsets // stride - min_stride_idx + 1
            row_idx = np.repeat(np.arange(len(batch)), subchunk_counts)
            anchors = (
                anchor_offsets[row_idx]
                - ranges(min_stride_idx, subchunk_counts) * stride
            )
            starts = np.maximum(anchors - stride + 1, 0)
            stops = np.minimum(anchors, last_windows[row_idx]) + window
            base, raw_bytes = offsets[row_idx], data.tobytes()
            text = to_binary_array(
                data[ranges(base + starts, stops - starts)],
                lengths_to_offsets(stops - starts),
            )
            yield pa.record_batch(
                {
                    **{
                        f"whole_{name}": batch[name].take(row_idx)
                        for name in _CHUNK_KEY
                    },
                    "start": starts.astype(np.int32),
                    "anchor": _hash_ranges(
                        raw_bytes, base + anchors, base + anchors + window - stride + 1
                    ),
                    "content": _hash_ranges(raw_bytes, base + starts, base + stops),
                    "copies": batch["copies"].take(row_idx),
                    "lead": (anchors - starts).astype(np.int32),
                    "text": text.cast(pa.binary()),
                }
            )

    subchunk_schema = "anchor long, content long, copies long, lead int, text binary"
    return pieces.mapInArrow(
        split_batches,
        f"whole_anchor long, whole_content long, start int, {subchunk_schema}",
    )


def _find_repeats_in_partition(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in a partition sorted by anchor, one shard at a time.

    A new shard starts at the first new anchor after ``SHARD_BYTES``, so one anchor can make a shard arbitrarily large.
    """

    def assign_shard_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        shard_id, shard_size, last_anchor = 0, 0, None
        for batch in limit_batch_bytes(batches, _BATCH_BYTES):
            anchors = batch["anchor"].to_numpy()
            if shard_size >= SHARD_BYTES and anchors[-1] != last_anchor:
                split_idx = int(np.searchsorted(anchors, last_anchor, "right"))
                yield shard_id, batch[:split_idx]
                shard_id = shard_id + 1
                shard_size = 0
                batch = batch[split_idx:]
            yield shard_id, batch
            shard_size = shard_size + batch["text"].nbytes
            last_anchor = anchors[-1]

    for _, shard_batches in groupby(assign_shard_ids(), key=lambda item: item[0]):
        yield from _find_repeats_in_shard((batch for _, batch in shard_batches), window)


def _find_repeats_in_shard(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    text, chunks = _spill_shard(batches)
    is_repeated = create_memmap_array(len(text), bool)
    prev_position = 0
    for positions, lcp in iter_sorted_suffixes(text, _FIRST_BYTE + 256, window):
        match_idx = np.flatnonzero(lcp >= window)
        is_repeated[positions[match_idx]] = True
        is_repeated[
            np.where(match_idx > 0, positions[match_idx - 1], prev_position)
        ] = True
        prev_position = positions[-1]

    text_offset = 0
    for batch_start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
        chunk_batch = chunks[batch_start : batch_start + _CHUNK_BATCH_SIZE]
        offsets = lengths_to_offsets(chunk_batch["length"] + 1)
        # Only a chunk's first length - window + 1 bytes can start a window; later matches run past the chunk's end.
        mask_run_lengths = np.column_stack(
            [chunk_batch["length"] - window + 1, np.full(len(chunk_batch), window)]
        ).ravel()
        repeat_mask = is_repeated[text_offset : text_offset + offsets[-1]] | np.repeat(
            chunk_batch["copies"] > 1, np.diff(offsets)
        )
        repeat_mask &= np.repeat(
            np.tile([True, False], len(chunk_batch)), mask_run_lengths
        )
        starts, stops = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False)).reshape(-1, 2).T
        )
        row_idx = np.searchsorted(offsets, starts, "right") - 1
        text_offset += offsets[-1]
        yield pa.record_batch(
            {
                **{name: chunk_batch[name][row_idx] for name in _CHUNK_KEY},
                "low": (starts - offsets[row_idx]).astype(np.int32),
                "high": (stops - offsets[row_idx] + window - 1).astype(np.int32),
            }
        )


def _spill_shard(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Spill a shard to disk, and return its concatenated text and chunk metadata as memory-mapped arrays."""
    with create_spill_file() as text_file, create_spill_file() as chunk_file:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            text_file.write(
                np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _PIECE_END)
            )
            columns = [batch[name].to_numpy() for name in _SHARD_CHUNK_DTYPE.names[:-1]]
            chunk_file.write(np.column_stack([*columns, np.diff(offsets)]).tobytes())
        text_file.write(np.zeros(1, np.uint16))
        chunks = (
            np.memmap(chunk_file, _SHARD_CHUNK_DTYPE, "r")
            if chunk_file.tell()
            else np.empty(0, _SHARD_CHUNK_DTYPE)
        )
        return np.asarray(np.memmap(text_file, np.uint16, "r")), np.asarray(chunks)


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge adjacent or overlapping spans within each row. The spans must already be sorted."""
    for batch in batches:
        row_base = (
            batch["spans"].value_parent_indices().to_numpy().astype(np.int64) << 32
        )
        offsets, lengths = np.divmod(batch["spans"].flatten().to_numpy(), 1 << 32)
        starts = row_base + offsets
        stops = row_base + offsets + lengths
        running_max_stop = np.maximum.accumulate(stops)
        group_starts = np.flatnonzero(starts > np.append(-1, running_max_stop[:-1]))
        merged_bounds = [
            starts[group_starts].astype(np.int32),
            np.maximum.reduceat(stops, group_starts).astype(np.int32),
        ]
        spans = pa.ListArray.from_arrays(
            find_run_offsets(row_base[group_starts]),
            pa.StructArray.from_arrays(merged_bounds, ["start", "stop"]),
        )
        yield batch.drop_columns("spans").append_column("spans", spans)
