"""Store a corpus as files of range-coded token ids, sorted by ascending ``doc_id``.

A folder contains ``tokens-*.bin`` files, each a sequence of blocks in the ``range_coder`` format, and an ``index``
table with one row per block. The index is written last and acts as the manifest of committed files, so orphaned
output from failed or retried tasks is never read.
"""

import json
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from faultledger.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    slice_by_weight,
    ranges,
    limit_batch_bytes,
    split_before_mask,
)
from faultledger.llm.corpus import materialise_and_free_shuffle, select_utf8_texts
from faultledger.llm.range_coder import (
    Block,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from faultledger.llm.shared_files import new_file, open_file, qualify_path
from faultledger.session import shuffle_partitions
from faultledger.sources import files

_BATCH_BYTES = 8 << 20
_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 256
_BEFORE_PAIR, _WITHIN_PAIR = 1, 2


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int = 0,
    block_ids: int = 1 << 21,
) -> None:
    """Tokenise every row, append ``end_id``, and write the token ids to a folder that has no index yet.

    ``tokenizer_json`` is the content of a ``tokenizers`` file. A null or empty text is encoded as just ``end_id``.
    Rows with a duplicate ``doc_id`` are all written, consecutively. Documents are never split across blocks, so a
    block has at most ``block_ids`` ids unless a single document is longer. Writes one file per shuffle partition.
    """
    spark = documents.sparkSession
    root = qualify_path(spark, folder)
    if files.exists(spark, f"{root}/index"):
        raise FileExistsError(f"{folder} already holds token files")
    # Python workers reuse broadcast values across tasks, so an encoder stored here keeps its word cache.
    worker_state = spark.sparkContext.broadcast({"definition": tokenizer_json})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TextEncoder(
                worker_state.value["definition"]
            )
        encoder = worker_state.value["encoder"]
        partition_id = TaskContext.get().partitionId()
        entries = []
        start = 0
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}.bin"
        with new_file(f"{root}/{file_name}") as file:
            for block in _pack_blocks(
                _tokenise_batches(chain([first_batch], batches), encoder, end_id),
                block_ids,
            ):
                offset = file.tell()
                size = file.write(
                    encode_block(block, max(encoder.vocabulary_size, end_id + 1))
                )
                entries.append(
                    (
                        file_name,
                        partition_id,
                        offset,
                        size,
                        block.doc_ids[0],
                        block.doc_ids[-1],
                        len(block.ids),
                        start,
                    )
                )
                start += len(block.ids)
        yield pa.record_batch(
            list(map(pa.array, zip(*entries))), names=list(column_types)
        )

    numeric_columns = (
        "part",
        "offset",
        "size",
        "first_doc_id",
        "last_doc_id",
        "n_tokens",
        "start",
    )
    column_types = {"file": "string", **dict.fromkeys(numeric_columns, "long")}
    sorted_df = (
        select_utf8_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks = materialise_and_free_shuffle(
        sorted_df.mapInArrow(
            write_partition, ", ".join(map(" ".join, column_types.items()))
        )
    )
    # The unpartitioned window is cheap because its input has only one row per file.
    preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    partition_offsets = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("part", preceding_tokens.alias("earlier"))
    )
    index = blocks.join(partition_offsets, "part").withColumn(
        "start", F.col("start") + F.col("earlier")
    )
    index.drop("part", "earlier").write.parquet(f"{root}/index")


def read_tokens(
    spark: SparkSession,
    folder: str,
    between: tuple[int, int] | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids_crc32`` for each stored document, plus ``ids`` if ``with_ids`` is set.

    ``start`` is the total token count of all preceding documents, and ``ids_crc32`` is the checksum of the document's
    ids as little-endian 32-bit integers. ``between`` filters to an inclusive ``doc_id`` range, and only blocks that
    overlap it are read. A corrupt block fails the job with a ``CorruptBlockError`` giving its file and byte offset.
    """
    root = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            block = _read_block(
                f"{root}/{entry['file']}", entry["offset"], entry["size"]
            )
            offsets, ids_uint32 = lengths_to_offsets(block.lengths), block.ids.astype(
                "<u4"
            )
            columns = {
                "doc_id": block.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": block.lengths,
                "ids_crc32": [
                    zlib.crc32(ids) for ids in np.split(ids_uint32, offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                {**columns, "ids": to_list_array(block.ids, offsets)}
                if with_ids
                else columns
            )

    min_id, max_id = between or (-(1 << 63), (1 << 63) - 1)
    index = spark.read.parquet(f"{root}/index").filter(
        (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    documents = index.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )
    return documents.filter(F.col("doc_id").between(min_id, max_id))


class TextEncoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without adding special tokens.

    A plain byte-level tokenizer encodes words independently, so each distinct word is tokenised once and cached. Any
    other tokenizer falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._cut_kinds = _build_word_boundary_table(
            token.content for token in added_tokens
        )
        self._by_words = self._treats_words_alone(added_tokens)
        self._known = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_words:
            id_lists = pa.array(self._ask(texts.to_pylist()), pa.list_(pa.int32()))
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        data, text_offsets = flatten_bytes(texts)
        words = split_before_mask(data, text_offsets, self._cuts(data, text_offsets))
        cached_words, cached_ids = self._known
        positions = pc.index_in(cached_words, words.distinct).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(positions >= 0)
        cache_misses = np.setdiff1d(
            np.arange(len(words.distinct)), positions[cache_hits], assume_unique=True
        )
        new_words = words.distinct.take(cache_misses)
        new_ids = self._encode_words(new_words)
        # Words seen first tend to be the most frequent, so a full cache stops growing rather than evicting entries.
        if len(cached_words) < _REMEMBERED_WORDS:
            self._known = pa.concat_arrays([cached_words, new_words]), pa.concat_arrays(
                [cached_ids, new_ids]
            )

        id_lists = pa.concat_arrays([cached_ids.take(cache_hits), new_ids])
        order = np.argsort(np.append(positions[cache_hits], cache_misses))
        id_offsets = id_lists.offsets.to_numpy()
        starts = id_offsets[order].take(words.codes)
        counts = np.diff(id_offsets)[order].take(words.codes)
        return (
            id_lists.values.to_numpy().take(ranges(starts, counts)),
            lengths_to_offsets(counts)[words.bounds],
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries: before a word's leading space and after its last letter."""
        boundary_types = self._cut_kinds.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary = np.zeros(len(data), bool)
        is_boundary[:-1] = boundary_types == _BEFORE_PAIR
        is_boundary[1:] |= boundary_types == _WITHIN_PAIR
        # Ignore byte pairs that span two texts, since the next text must not affect how this one is split.
        is_boundary[offsets[offsets > 0] - 1] = False
        return is_boundary

    def _treats_words_alone(self, added_tokens: Iterable[AddedToken]) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        return (
            self._tokenizer.normalizer is None
            and [settings.get(key) for key in ("type", "use_regex", "add_prefix_space")]
            == ["ByteLevel", True, False]
            and np.count_nonzero(self._token_bytes == 1) == 256
            and all(
                token.content.isascii() and not token.content.endswith(" ")
                for token in added_tokens
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )

    def _ask(self, inputs: list, is_pretokenized: bool = False) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        strings = words.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        chunks = (
            strings[start : start + _WORDS_PER_CALL]
            for start in range(0, len(strings), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._ask([chunk], is_pretokenized=True)[0] for chunk in chunks
            ),
            np.int32,
        )
        return to_list_array(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
            ),
        )


def _build_word_boundary_table(protected_tokens: Iterable[str]) -> np.ndarray:
    """Build a lookup table of whether and where a text can be split at each byte pair."""
    table = np.zeros((256, 256), np.uint8)
    table[list(b" \n"), 0x21:] = _BEFORE_PAIR
    # In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
    table[:, [0xC2, 0xE1, 0xE2, 0xE3]] = 0
    table[
        np.ix_(
            list(string.ascii_letters.encode()),
            list(f"{string.punctuation}\n".encode()),
        )
    ] = _WITHIN_PAIR
    for token_bytes in map(str.encode, protected_tokens):
        table[:, token_bytes[0]] = table[
            list(token_bytes[:-1]), list(token_bytes[1:])
        ] = 0
    return table.ravel()


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[Block]:
    for batch in limit_batch_bytes(batches, _BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        yield Block(
            batch["doc_id"].to_numpy(),
            np.diff(offsets) + 1,
            np.insert(ids, offsets[1:], end_id),
        )


def _pack_blocks(parts: Iterable[Block], block_ids: int) -> Iterator[Block]:
    """Repack documents in order, filling each block as close to ``block_ids`` ids as possible."""
    remainder = None
    for part in parts:
        buffer = (
            part
            if remainder is None
            else Block(*map(np.concatenate, zip(remainder, part)))
        )
        offsets = lengths_to_offsets(buffer.lengths)
        *full_blocks, remainder = (
            Block(
                buffer.doc_ids[rows],
                buffer.lengths[rows],
                buffer.ids[offsets[rows.start] : offsets[rows.stop]],
            )
            for rows in slice_by_weight(buffer.lengths, block_ids)
        )
        yield from full_blocks
    if remainder is not None:
        yield remainder


def _read_block(uri: str, offset: int, size: int) -> Block:
    with open_file(uri) as file:
        data = file.read_at(size, offset)
    try:
        return decode_block(data)
    except CorruptBlockError as error:
        raise CorruptBlockError(f"{uri} at byte {offset}: {error}") from None
