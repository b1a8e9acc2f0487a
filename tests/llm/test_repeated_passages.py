import hashlib
import os
import re
import tracemalloc
from collections import Counter
from contextlib import closing
from random import Random

import numpy as np
import pytest

from faultledger.llm import queries, repeated_passages
from faultledger.llm.induced_sorting import iter_sorted_suffixes
from faultledger.llm.repeated_passages import remove_repeats, strip_repeats
from faultledger.llm.spill import DiskQueue, create_memmap_array
from tests.llm.support import make_corpus, normalise_rows, make_edge_case_rows, prose
from tests.support.comparing import assert_same_rows, collect_rows


def brute_force_repeated_passages(rows, window):
    texts = [(doc_id, text.encode()) for doc_id, text in normalise_rows(rows)]
    window_counts = Counter(
        text[pos : pos + window]
        for _, text in texts
        for pos in range(len(text) - window + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = b"x" * window
        spans = [
            {"start": run.start(), "stop": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def make_texts_with_shared_passages(random, count):
    passages = [prose(random, num_words) for num_words in (6, 30, 45, 120)]
    return [
        " ".join(
            [
                prose(random, random.randint(0, 40)),
                random.choice(passages),
                prose(random, random.randint(0, 40)),
            ]
        )
        for _ in range(count)
    ]


@pytest.mark.parametrize("block", [2, 8, 64, 1 << 16])
def test_suffix_and_lcp_arrays_match_naive_sort(block):
    random = Random(block)
    for _ in range(40):
        alphabet_size, max_lcp, text = (
            random.choice([1, 2, 3, 40]),
            random.choice([3, 8, 1000]),
            [],
        )
        for _ in range(random.choice([0, 1, 2, 10, 40])):
            start = random.randint(0, len(text))
            text += text[start : start + random.choice([0, 0, 30])]
            text += [random.randint(1, alphabet_size)] * random.choice([1, 1, 2, 9])
        text.append(0)
        runs = iter_sorted_suffixes(
            np.array(text, np.uint16), alphabet_size + 1, max_lcp, block
        )
        positions, lcps = (np.concatenate(part).tolist() for part in zip(*runs))
        suffixes = sorted((text[pos:] for pos in range(len(text))), reverse=True)
        assert positions == [len(text) - len(suffix) for suffix in suffixes]
        assert lcps == [
            min(max_lcp, len(os.path.commonprefix(pair)))
            for pair in zip([[], *suffixes], suffixes)
        ]


def test_suffix_sort_peak_memory_is_well_below_output_size():
    text = create_memmap_array(400_000, np.uint8)
    text[:-1] = np.random.default_rng(0).integers(1, 3, len(text) - 1)
    tracemalloc.start()
    try:
        count = sum(
            len(positions)
            for positions, _ in iter_sorted_suffixes(text, 3, 200, block=2048)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == len(text)
    assert peak < 10 * len(text) / 2


def test_disk_queue_is_fifo_within_each_priority_across_spills():
    values = np.arange(5000)
    with closing(DiskQueue(values.dtype, memory=256)) as queue:
        for batch in np.split(values, 100):
            queue.push(batch, batch % 3)
        for priority in range(3):
            popped = np.concatenate([queue.pop(priority, 7) for _ in range(250)])
            assert popped.tolist() == values[priority::3].tolist()


@pytest.mark.parametrize("window", [1, 20, 200])
def test_remove_repeats_matches_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 500)
    monkeypatch.setattr(repeated_passages, "_BATCH_BYTES", 1000)
    random = Random(window)
    exact_passage, short_passage, split_passage = (
        random.randbytes(length).hex()[:length] for length in (200, 199, 300)
    )
    texts = [
        *make_texts_with_shared_passages(random, 40),
        *(
            f"{delimiter}{passage}{delimiter}"
            for passage in (exact_passage, short_passage)
            for delimiter in "<>"
        ),
        *(split_passage, split_passage[:150], split_passage[150:]),
        *(
            "a" * 200,
            "b" * 201,
            "spam and eggs " * 300,
            prose(random, 30_000),
            f"{prose(random, 50)} " * 2,
        ),
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(100),
        (3, texts[3]),
        (4, prose(random, 60)),
    ]
    assert_same_rows(
        remove_repeats(make_corpus(spark, rows), window),
        brute_force_repeated_passages(rows, window),
    )


def test_skewed_passage_is_split_and_still_removed_exactly(spark, monkeypatch):
    strides = []
    original_split = repeated_passages._split_pieces
    monkeypatch.setattr(repeated_passages, "MIN_CROWDED_PIECES", 1)
    monkeypatch.setattr(repeated_passages, "shuffle_partitions", lambda _: 1000)
    monkeypatch.setattr(
        repeated_passages,
        "_split_pieces",
        lambda *args: strides.append(args[2]) or original_split(*args),
    )
    rows = list(enumerate(make_texts_with_shared_passages(Random(5), 150)))
    assert_same_rows(
        remove_repeats(make_corpus(spark, rows)),
        brute_force_repeated_passages(rows, 200),
    )
    assert strides == [12, 1]


def test_strip_repeats_preserves_schema_and_utf8_boundaries_and_drops_emptied_rows(
    spark,
):
    shared_passage = "0123456789"
    rows = [
        (1, f"aé{shared_passage}éb"),
        (2, f"cũ{shared_passage}èd"),
        (3, shared_passage),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    documents = make_corpus(spark, rows)
    stripped_df = strip_repeats(documents, window=10)
    assert stripped_df.dtypes == documents.dtypes
    assert_same_rows(stripped_df, make_corpus(spark, [(1, "ab"), (2, "cd"), *rows[3:]]))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.repeated_passage_removal(spark, small_dir),
        [
            (
                doc_id,
                size,
                size - len(cleaned_bytes),
                len(spans),
                hashlib.sha256(cleaned_bytes).hexdigest(),
            )
            for doc_id, size, spans, cleaned_bytes in brute_force_repeated_passages(
                rows, 200
            )
        ],
    )
