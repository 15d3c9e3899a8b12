"""Tests for writing WARC archives and reading them back by byte range."""

import base64
import gzip
import hashlib
from datetime import datetime, timezone
from random import Random

import pyarrow as pa
import pytest

from fleetlog.llm import queries
from fleetlog.llm.warc import read_warc, write_warc
from fleetlog.llm.warc_format import ArchiveReader, CorruptArchiveError, encode
from tests.llm.support import generate_text, read_table_rows, with_conflicting_columns
from tests.support import to_multiset


def pages(spark, rows):
    return spark.createDataFrame(
        rows, "page_id BIGINT, url STRING, html STRING"
    ).coalesce(2)


def encode_warc_record(block: bytes, level: int = 6) -> bytes:
    return encode({"WARC-Type": "resource"}, block, level)


def read_blocks_by_range(content: bytes, split_bytes: int) -> list[bytes]:
    reader = ArchiveReader(pa.BufferReader(content))
    starts = range(0, len(content), split_bytes)
    return [
        record.block
        for start in starts
        for record in reader.records(start, start + split_bytes)
    ]


@pytest.mark.parametrize("size", [1, 97, 9000, 1 << 20])
def test_range_reads_return_each_record_once_regardless_of_payload(size):
    rng = Random(1)
    nested = b"".join(encode_warc_record(rng.randbytes(4000)) for _ in range(40))
    blocks = [
        b"",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"no record"),
        nested,
        b"x",
        encode_warc_record(b"inner"),
    ]
    assert (
        read_blocks_by_range(
            b"".join(encode_warc_record(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("place", [3, 50_000, 120_000, -2])
def test_corrupt_or_truncated_archive_raises(place):
    # Build a valid archive, then deliberately corrupt it.
    content = bytearray(
        b"".join(encode_warc_record(Random(seed).randbytes(5000)) for seed in range(40))
    )
    truncated = bytes(content[:place])
    content[place] ^= 0xFF
    for corrupted in (bytes(content), truncated):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_range(corrupted, 30_000)


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    output_dir = str(tmp_path / "my [crawl] 100%")
    long_html = generate_text(Random(2), 300_000)
    edge_html = "é😀\0\r\n\r\nWARC/1.1\r\n\r\n"
    rows = [
        (1, "u", edge_html),
        (3, "a b\r\nX: y", edge_html),
        (3, None, edge_html),
        (None, "", edge_html),
    ]
    rows += [
        (-4, "u", long_html),
        (5, "u", long_html),
        (6, "u", None),
        (7, "u", ""),
        (1, "u", "other"),
    ]
    warc_date = datetime(2024, 3, 9, 12, tzinfo=timezone.utc)
    write_warc(
        with_conflicting_columns(pages(spark, rows), "refers_to", "payload"),
        output_dir,
        1,
        warc_date,
    )
    records_df = read_warc(spark, output_dir, split_bytes=100_000)
    size = len(edge_html.encode())
    payload = edge_html.encode()
    columns = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload")
    assert to_multiset(records_df.select(*columns)) == to_multiset(
        [
            (1, "u", "revisit", 3, size, None),
            (3, "a%20b%0D%0AX:%20y", "response", None, size, payload),
            (3, None, "response", None, size, payload),
            (None, "", "response", None, size, payload),
            (-4, "u", "revisit", 5, len(long_html), None),
            (5, "u", "response", None, len(long_html), long_html.encode()),
            (6, "u", "response", None, 0, b""),
            (7, "u", "response", None, 0, b""),
            (1, "u", "response", None, 5, b"other"),
        ]
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.warc.gz")
    )
    assert decompressed.count(b"WARC-Date: 2024-03-09T12:00:00Z\r\n") == len(rows)
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, rows), output_dir)


def test_round_trip_handles_empty_table(spark, tmp_path):
    write_warc(pages(spark, []), str(tmp_path / "none"))
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


def test_warc_round_trip_query_returns_metadata_for_every_page(spark, sample):
    rows = sorted(
        (page_id, html.encode())
        for page_id, html in read_table_rows(sample, "pages", "page_id", "html")
    )
    response_ids = {html: page_id for page_id, html in rows}
    expected = [
        (page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode())
        + (
            ("response", None)
            if response_ids[html] == page_id
            else ("revisit", response_ids[html])
        )
        for page_id, html in rows
    ]
    assert to_multiset(queries.warc_round_trip(spark, sample)) == to_multiset(expected)
