"""Tests for WARC archives and fixity audits. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import shutil
from datetime import UTC, datetime
from random import Random

import pytest

from faultledger.llm import fixity
from faultledger.llm.fixity import (
    LEAF_LEVEL,
    MerkleTree,
    audit_replica,
    diff_merkle_trees,
)
from faultledger.llm.warc import scan_archive, write_archive
from faultledger.sources.datasets import create_small_dataframe
from tests.llm.support import prose
from tests.support.comparing import assert_same_rows, collect_rows


def make_pages(spark, rows):
    pages = [
        {"page_id": key, "url": url, "html": html, "file": "other"}
        for key, url, html in rows
    ]
    return create_small_dataframe(
        spark, pages, "page_id long, url string, html string, file string"
    )


def make_warc_record(record_id, body):
    return (
        b"WARC/1.0\r\nWARC-Target-URI: u%d\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (record_id, len(body), body)
    )


def write_files(directory, files):
    for name, records in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(b"".join(records))
    return str(directory)


def test_writes_valid_warc_records_that_scan_once_regardless_of_split_size(
    spark, tmp_path
):
    random = Random(0)
    archive_dir = tmp_path / "an archive"
    rows = [
        (key, f"https://example.com/{key}", f"<p>{prose(random, 50)}</p>")
        for key in range(30)
    ]
    rows += [rows[0], (None, None, None), (31, "https://example.com/a b\r\nX: é", "")]
    rows += [
        (32, "long", prose(random, 300_000)),
        (33, "nested", make_warc_record(1, b"inner").decode()),
    ]
    manifest_df = write_archive(
        make_pages(spark, rows).coalesce(1),
        str(archive_dir),
        datetime(2026, 1, 2, tzinfo=UTC),
    )
    ((name, count, size),) = collect_rows(manifest_df)
    data = (archive_dir / name).read_bytes()
    assert (count, size) == (len(rows), len(data))

    ranges = scan_archive(spark, str(archive_dir)).orderBy("offset").collect()
    for record, (_, _, html) in zip(ranges, rows, strict=True):
        compressed = data[record.offset : record.offset + record.length]
        header, _, body = gzip.decompress(compressed).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
            and b"2026-01-02T00:00:00Z" in header
        )
        assert (body, record.digest) == (
            f"{html or ''}\r\n\r\n".encode(),
            hashlib.sha256(compressed).digest(),
        )
    assert [record.url for record in ranges[31:33]] == [
        "about:blank",
        "https://example.com/a%20b%0D%0AX:%20%C3%A9",
    ]
    assert_same_rows(scan_archive(spark, str(archive_dir), split_bytes=3001), ranges)
    with pytest.raises(FileExistsError):
        write_archive(make_pages(spark, rows), str(archive_dir))


@pytest.mark.parametrize("name", ["a.warc", "a.warc.gz"])
def test_byte_ranges_cover_corrupt_file_exactly(spark, tmp_path, name):
    encode = gzip.compress if name.endswith(".gz") else bytes
    valid_records = [
        encode(make_warc_record(record_id, b"body")) for record_id in range(4)
    ]
    parts = [
        b"junk" * 50,
        valid_records[0],
        valid_records[1][:-9],
        valid_records[2],
        b"\x1f\x8b\x08WARC/" * 999,
        valid_records[3],
        valid_records[0][:20],
    ]
    for split_bytes in (64, 1 << 20):
        ranges = scan_archive(
            spark, write_files(tmp_path, {name: parts, "empty.warc": []}), split_bytes
        ).orderBy("offset")
        assert collect_rows(ranges.select("length", "is_record")) == [
            (len(part), part in valid_records) for part in parts
        ]


@pytest.mark.parametrize("named_parents", [0, 256])
def test_audit_locates_every_type_of_corruption(
    spark, tmp_path, monkeypatch, named_parents
):
    monkeypatch.setattr(fixity, "_NAMED_PARENTS", named_parents)
    records = [
        make_warc_record(record_id, b"x" * 3000) for record_id in range(100, 200)
    ]
    record_size = len(records[0])
    compressed = gzip.compress(records[0])
    original = {
        "same.warc": records,
        "sub/edited.warc": records,
        "lost.warc": records[:1],
    }
    edited = [
        *records[:40],
        records[40].replace(b"xx", b"xy", 1),
        records[42],
        records[41],
        *records[43:-1],
    ]
    bit_flipped = compressed[:30] + bytes([compressed[30] ^ 1]) + compressed[31:]
    replica = {
        "same.warc": records,
        "sub/edited.warc": edited,
        "new.warc": records[1:2],
    }
    original["bits.warc.gz"], replica["bits.warc.gz"] = [compressed] * 3, [
        compressed,
        bit_flipped,
        compressed,
    ]
    findings = audit_replica(
        spark,
        write_files(tmp_path / "original", original),
        write_files(tmp_path / "replica", replica),
    )
    assert_same_rows(
        findings.select("file", "offset", "problem", "url"),
        [
            *(
                ("sub/edited.warc", index * record_size, "altered", f"u1{index}")
                for index in (40, 41, 42)
            ),
            ("sub/edited.warc", 99 * record_size, "missing", "u199"),
            ("lost.warc", 0, "missing", "u100"),
            ("new.warc", 0, "unexpected", "u101"),
            ("bits.warc.gz", len(compressed), "unreadable", "u100"),
        ],
    )


def test_diff_short_circuits_when_merkle_roots_match(spark, tmp_path):
    files = {"a.warc": [make_warc_record(record_id, b"body") for record_id in range(5)]}
    original_tree, replica_tree = (
        MerkleTree.build(
            spark, write_files(tmp_path / name, files), f"{tmp_path}/{name}-tree"
        )
        for name in "ab"
    )
    assert original_tree.root() == replica_tree.root() is not None
    with pytest.raises(FileExistsError):
        MerkleTree.build(spark, str(tmp_path / "b"), original_tree.folder)
    for level in range(1, LEAF_LEVEL):
        shutil.rmtree(replica_tree.level(level).path)
    assert diff_merkle_trees(original_tree, replica_tree).collect() == []


def test_empty_input_writes_empty_archive_with_no_findings(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    assert write_archive(make_pages(spark, []), archive_dir).collect() == []
    assert audit_replica(spark, archive_dir, archive_dir).collect() == []
