"""Write web pages as WARC 1.1 files, and scan such files for records while tolerating corruption."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultledger.llm.shared_files import new_file, open_file, qualify_path
from faultledger.session import shuffle_partitions
from faultledger.sources import files
from faultledger.sources.scratch import materialise

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 20
_WINDOW_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 13
_BATCH_ROWS = 10_000

_RANGES_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "is_record": pa.bool_(),
        "url": pa.string(),
        "digest": pa.binary(),
    }
)


class _Record(NamedTuple):
    stop: int
    url: str | None


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write each ``page_id, url, html`` row as a gzipped ``resource`` record in a new folder.

    Returns ``file, records, bytes``. Each partition is written to one file, so there is no shuffle, and a retried task
    overwrites its entire file. Null HTML is stored as empty and a null URL as ``about:blank``; whitespace and
    control characters in a URL are percent-encoded. Duplicate rows and rows with a null id are all written.
    """
    spark = pages.sparkSession
    root = qualify_path(spark, folder)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    fs, path = files.locate(spark, root)
    if fs.exists(path) or not fs.mkdirs(path):
        raise FileExistsError(f"{folder} is not a new folder")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        count = 0
        with new_file(f"{root}/{file_name}") as file:
            for batch in chain([first_batch], batches):
                for count, page in enumerate(batch.to_pylist(), count + 1):
                    record = _build_resource_record(
                        page,
                        f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
                        f"{file_name}#{count}",
                    )
                    file.write(zlib.compress(record, level=3, wbits=_GZIP_WBITS))
            size = file.tell()
        yield pa.record_batch(
            {"file": [file_name], "records": [count], "bytes": [size]}
        )

    binary_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        F.col("html").cast("binary"),
    )
    return materialise(
        binary_pages.mapInArrow(
            write_partition, "file string, records long, bytes long"
        )
    )


def scan_archive(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Scan the ``*.warc`` and ``*.warc.gz`` files under a folder into byte ranges, each with its SHA-256 ``digest``.

    Returns ``file, offset, length, is_record, url, digest``. The ranges cover every byte: each is either one valid
    record or the whole gap between valid records, and an empty file yields none. Gzipped files must compress each
    record separately, as the standard recommends. Files are read in splits of ``split_bytes``, and each split emits
    the records that start within it.
    """
    root = qualify_path(spark, folder)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_name = split["path"].removeprefix(f"{root}/")
            with open_file(split["path"]) as file:
                for byte_range in _Scanner(file, file_name.endswith(".gz")).ranges(
                    split["start"], split["start"] + split_bytes
                ):
                    rows.append(
                        dict(zip(_RANGES_SCHEMA.names, (file_name, *byte_range)))
                    )
                    if len(rows) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _RANGES_SCHEMA)
                        rows = []
        yield pa.RecordBatch.from_pylist(rows, _RANGES_SCHEMA)

    listing = spark.read.load(
        root, "binaryFile", pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    split_start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = (
        listing.where(F.col("length") > 0)
        .select("path", split_start)
        .repartition(shuffle_partitions(spark))
    )
    return splits.mapInArrow(scan_partition, from_arrow_schema(_RANGES_SCHEMA))


def _build_resource_record(page: dict, date: str, record_key: str) -> bytes:
    body, url = page["html"] or b"", quote(
        page["url"] or b"about:blank", safe="%/:?#[]@!$&'()*+,;="
    )
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {date} {record_key}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Block-Digest": f"sha256:{base64.b32encode(hashlib.sha256(body).digest()).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1{header}".encode() + _BLANK_LINE + body + _BLANK_LINE


def _parse_header(prefix: bytes) -> _Record | None:
    """Parse a record's size and URL from its leading bytes, or return None if they are not a valid WARC header."""
    header, separator, _ = prefix.partition(_BLANK_LINE)
    length_match = re.search(rb"(?im)^Content-Length:[ \t]*(\d{1,18})\s*$", header)
    if not (separator and length_match and re.match(rb"WARC/\d+\.\d+\r\n", header)):
        return None
    url_match = re.search(rb"(?im)^WARC-Target-URI:[ \t]*(\S+)", header)
    return _Record(
        len(header) + 2 * len(_BLANK_LINE) + int(length_match[1]),
        url_match and url_match[1].decode(errors="replace"),
    )


class _Scanner:
    """Scans one file through a sliding buffer, so memory use is independent of file and record size."""

    def __init__(self, file: pa.NativeFile, is_gzipped: bool):
        self._file, self._size = file, file.size()
        self._marker, self._record_at = (
            (_GZIP_START, self._gzipped) if is_gzipped else (_PLAIN_START, self._plain)
        )
        self._window, self._window_start = b"", 0

    def ranges(self, start: int, stop: int) -> Iterator[tuple]:
        """Yield the byte range of each record starting in ``[start, stop)``, and of any unparseable bytes after it."""
        offset, record = self._next_record(start, self._size if start == 0 else stop)
        if start == 0 and offset > 0:
            yield 0, offset, False, None, self._digest(0, offset)
        while record and offset < stop:
            yield offset, record.stop - offset, True, record.url, self._digest(
                offset, record.stop
            )
            record_end = record.stop
            offset, record = self._next_record(record_end, self._size)
            if offset > record_end:
                yield record_end, offset - record_end, False, None, self._digest(
                    record_end, offset
                )

    def _next_record(self, offset: int, limit: int) -> tuple[int, _Record | None]:
        while (offset := self._find_marker(offset, limit)) < self._size:
            if record := self._record_at(offset):
                return offset, record
            offset += 1
        return self._size, None

    def _find_marker(self, offset: int, limit: int) -> int:
        for start in range(offset, min(limit, self._size), 4096):
            if (
                index := self._read(start, 4096 + len(self._marker)).find(self._marker)
            ) >= 0:
                return start + index
        return self._size

    def _plain(self, offset: int) -> _Record | None:
        record = _parse_header(self._read(offset, 4096)) or _parse_header(
            self._read(offset, _MAX_HEADER_BYTES)
        )
        if (
            not record
            or self._read((stop := offset + record.stop) - len(_BLANK_LINE), 4)
            != _BLANK_LINE
        ):
            return None
        # A truncated record's declared end can happen to land on a blank line inside a later record.
        ends_at_boundary = (
            stop == self._size or self._read(stop, len(self._marker)) == self._marker
        )
        return (
            record._replace(stop=stop)
            if ends_at_boundary or self._find_marker(offset + 1, stop) >= stop
            else None
        )

    def _gzipped(self, offset: int) -> _Record | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        prefix = b""
        size = 0
        while not decompressor.eof and offset < self._size:
            compressed = self._read(offset, _INFLATE_CHUNK_BYTES)
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            prefix += decompressed[: _MAX_HEADER_BYTES - len(prefix)]
            offset = offset + len(compressed)
            size = size + len(decompressed)
        record = _parse_header(prefix)
        if decompressor.eof and record and record.stop == size:
            return record._replace(stop=offset - len(decompressor.unused_data))
        return None

    def _digest(self, start: int, stop: int) -> bytes:
        digest = hashlib.sha256()
        for offset in range(start, stop, _WINDOW_BYTES):
            digest.update(self._read(offset, min(_WINDOW_BYTES, stop - offset)))
        return digest.digest()

    def _read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self._size)
        if offset >= stop:
            return b""
        if offset < self._window_start or stop > self._window_start + len(self._window):
            self._window, self._window_start = (
                self._file.read_at(max(length, _WINDOW_BYTES), offset),
                offset,
            )
        return self._window[offset - self._window_start : stop - self._window_start]
