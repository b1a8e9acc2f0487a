import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from faultledger.llm import queries, token_files
from faultledger.llm.range_coder import (
    MAX_VOCABULARY_SIZE,
    Block,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from faultledger.llm.token_files import TextEncoder, read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    normalise_rows,
    make_edge_case_rows,
    prose,
)
from tests.support.comparing import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def tokenizer_json(tokenizer_dir):
    return (tokenizer_dir / queries.BYTE_TOKENIZER_FILE).read_text("utf-8")


def make_single_document_block(ids):
    return Block(np.array([7]), np.array([len(ids)]), np.asarray(ids, np.int32))


def encode_with_reference_tokenizer(rows, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    offset = 0
    for doc_id, text in sorted(normalise_rows(rows)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        yield doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids
        offset += len(ids)


@pytest.mark.parametrize("vocabulary_size", [1, 2, 50_257, MAX_VOCABULARY_SIZE])
@pytest.mark.parametrize("count", [0, 1, 513, 40_000])
def test_blocks_round_trip(vocabulary_size, count):
    rng = np.random.default_rng(count)
    ids = np.where(
        rng.random(count) < 0.7,
        vocabulary_size - 1,
        rng.integers(0, vocabulary_size, count),
    )
    block = make_single_document_block(ids)
    assert all(
        map(np.array_equal, decode_block(encode_block(block, vocabulary_size)), block)
    )


def test_each_context_order_improves_compression():
    def bits_per_id(ids):
        return 8 * len(encode_block(make_single_document_block(ids), 50_000)) / len(ids)

    # Three sequences of 15 equally frequent token IDs: random (order 0), determined by the previous
    # token (order 1), and determined only by the previous two tokens (order 2).
    all_bigrams = [
        x for a in range(15) for b in range(a, 15) for x in ([a] if a == b else [a, b])
    ]
    assert 3.9 < bits_per_id(np.random.default_rng(0).integers(0, 15, 200_000)) < 4.3
    assert bits_per_id(np.arange(200_000) % 15) < 0.5
    assert bits_per_id(all_bigrams * 800) < 0.5


def test_decode_detects_bit_flips_and_truncation():
    data = encode_block(make_single_document_block(range(40)), 100)
    # Simulate corruption at every byte offset by truncating the block or flipping one bit.
    for offset in range(len(data)):
        for corrupted in (
            data[:offset],
            data[:offset] + bytes([data[offset] ^ 16]) + data[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                decode_block(corrupted)


def test_encode_rejects_out_of_vocabulary_id():
    with pytest.raises(ValueError, match="vocabulary"):
        encode_block(make_single_document_block([100]), 100)


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(token_files, "_REMEMBERED_WORDS", 3000)
    rng = Random(0)
    definition = (tokenizer_dir / name).read_text("utf-8")
    fragments = [
        *"   \n\t\r.,!'|<>aZ19é漢  　\u0085\x1c\x00",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    encoder = TextEncoder(definition)
    reference = Tokenizer.from_str(definition)
    for _ in range(4):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 25)))
                for _ in range(800)
            ),
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_files_round_trip_in_order_and_isolate_corrupt_blocks(
    spark, tmp_path, tokenizer_json
):
    rng = Random(0)
    rows = [
        *((-key, prose(rng, 80)) for key in range(1, 60)),
        (500, prose(rng, 30_000)),
        *make_edge_case_rows(0),
    ]
    write_tokens(
        make_corpus(spark, rows), str(tmp_path), tokenizer_json, block_ids=1000
    )
    expected = list(encode_with_reference_tokenizer(rows, tokenizer_json))
    assert_same_rows(read_tokens(spark, str(tmp_path)), expected)
    with pytest.raises(FileExistsError):
        write_tokens(make_corpus(spark, rows), str(tmp_path), tokenizer_json)

    # Simulate failures: truncate the last file by one byte and add an orphaned file from a failed task.
    last_file = max(tmp_path.glob("*.bin"))
    last_file.write_bytes(last_file.read_bytes()[:-1])
    (tmp_path / "tokens-000000-abandoned.bin").write_bytes(b"never read")
    assert_same_rows(
        read_tokens(spark, str(tmp_path), (-9, 3)),
        [row for row in expected if -9 <= row[0] <= 3],
    )
    with pytest.raises(PythonException, match=f"{last_file.name} at byte"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_corpus_returns_no_rows(spark, tmp_path, tokenizer_json):
    write_tokens(make_corpus(spark, []), str(tmp_path), tokenizer_json)
    assert read_tokens(spark, str(tmp_path)).collect() == []


def test_round_trip_query_matches_reference_tokenizer(spark, small_dir, tokenizer_json):
    rows = collect_rows(
        queries.read_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    expected = [
        row[:-1] for row in encode_with_reference_tokenizer(rows, tokenizer_json)
    ]
    assert_same_rows(queries.token_file_round_trip(spark, small_dir), expected)
