"""Write web pages to compressed WARC archives and read archives of any size in parallel.

Tasks open files through ``pyarrow.fs``, so the directory must be accessible to it.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.llm import tasks, warc_format
from fleetlog.operators.salting import with_group_aggregates
from fleetlog.sources import scratch, storage

_RECORD_SCHEMA = (
    "file STRING, offset BIGINT, length BIGINT, record_type STRING, record_id STRING, "
    "page_id BIGINT, refers_to BIGINT, url STRING, date STRING, payload_bytes BIGINT, "
    "payload_digest STRING, payload BINARY"
)
# The standard WARC profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_RECORD_ID_PATTERN = re.compile(r"<urn:page:(-?\d{1,19}):")
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 1,
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to a new or empty directory.

    The payload is ``html`` encoded as UTF-8, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ID becomes a ``response`` and
    the others become ``revisit`` records that refer to it. Rows tied for that ID and rows with a
    null ID are all responses. Spaces and control characters in URLs are percent-encoded; a null URL
    is omitted from the headers.

    Each non-empty partition is written to one file, compressed at gzip ``level``. Files are renamed
    into place only once complete, so task retries are safe.

    Each page is a single record regardless of its size. Empty input produces an empty directory,
    and extra columns are ignored.
    """
    spark = pages.sparkSession
    if storage.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    storage.make_folder(spark, output_dir)
    uri = storage.resolve_task_uri(spark, output_dir)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, base_path = FileSystem.from_uri(uri)
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.tmp"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            for batch in chain([first_batch], batches):
                stream.write(
                    b"".join(_encoded(page, date, level) for page in batch.to_pylist())
                )
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        file_system.move(temp_path, f"{base_path}/{file_name}")
        yield {"file": [file_name]}

    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    page_payloads = pages.select(F.col("page_id").cast("long"), "url", payload)
    join_keys = {"page_id": F.col("page_id"), "version": F.xxhash64("payload")}
    with scratch.Workspace() as workspace:
        digests = workspace.save(
            page_payloads.where(F.length("payload") >= min_revisit_bytes)
            .withColumns(join_keys)
            .select(*join_keys, F.unhex(F.sha2("payload", 256)).alias("digest"))
        )
        duplicates = with_group_aggregates(
            digests, ["digest"], {"refers_to": F.max("page_id")}, "page_id", min_rows=2
        )
        revisits = workspace.save(
            duplicates.where("page_id < refers_to").drop("digest").distinct()
        )
        files = tasks.map_slices(
            tasks.attach_with_bloom_filter(page_payloads, revisits, join_keys),
            write_partition,
            "file STRING",
        )
        files.write.format("noop").mode("append").save()


def read_warc(
    spark: SparkSession,
    location: str,
    split_bytes: int = 8 << 20,
    payloads: bool = True,
) -> DataFrame:
    """Read a ``*.warc.gz`` file, or a directory of them, into one row per record.

    Files are divided into splits of ``split_bytes``, with no index required. Each task scans its
    split for the first gzip member that decodes to a record, then reads every record that starts in
    the split.

    ``offset`` and ``length`` locate a record in its ``file``. ``payload`` is the HTTP message body,
    or the whole block for non-HTTP records. It is null for revisits, and for all records if
    ``payloads`` is false; ``payload_bytes`` and ``payload_digest`` still describe the full payload.
    ``page_id`` and ``refers_to`` are null for archives not written by ``write_warc``. A corrupt
    archive fails the read.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values(), strict=True):
                yield from _batch_records(
                    _read_split(path, start, start + split_bytes, payloads)
                )

    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(storage.escape_glob(location))
        .where("length > 0")
    )
    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = files.select("_metadata.file_path", split_starts.alias("start"))
    num_splits = splits.count()
    num_partitions = max(
        1, min(num_splits, spark.sparkContext.defaultParallelism * 2), num_splits // 8
    )
    return tasks.map_slices(
        splits.repartition(num_partitions), read_partition, _RECORD_SCHEMA
    )


def _encoded(page: dict, date: str, level: int) -> bytes:
    payload, url = page["payload"], page["url"]
    digest = warc_format.payload_digest(payload)
    record_id = (
        uuid.uuid4().urn
        if page["page_id"] is None
        else f"urn:page:{page['page_id']}:{digest}"
    )
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if page["refers_to"] is None:
        return warc_format.encode(headers, http_head + payload, level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}:{digest}>",
    }
    return warc_format.encode(headers | revisit_headers, http_head, level)


def _read_split(path: str, start: int, end: int, payloads: bool) -> Iterator[dict]:
    file_system, fs_path = FileSystem.from_uri(storage.to_arrow_uri(path))
    with file_system.open_input_file(fs_path) as file:
        try:
            for record in warc_format.ArchiveReader(file).records(start, end):
                yield {"file": path} | _decode_record(record, payloads)
        except warc_format.CorruptArchiveError as error:
            raise warc_format.CorruptArchiveError(f"{path}: {error}") from error


def _decode_record(record: warc_format.Record, payloads: bool) -> dict:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = warc_format.split_message(record.block)
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        payload = None
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size = len(payload)
        digest = warc_format.payload_digest(payload)
    return {
        "offset": record.start,
        "length": record.end - record.start,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "page_id": _parse_page_id(headers.get("warc-record-id", "")),
        "refers_to": _parse_page_id(headers.get("warc-refers-to", "")),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if payloads else None,
    }


def _parse_page_id(record_id: str) -> int | None:
    return (
        int(match[1]) if (match := _PAGE_RECORD_ID_PATTERN.match(record_id)) else None
    )


def _batch_records(records: Iterator[dict]) -> Iterator[tasks.Columns]:
    """Group records into columnar batches of bounded size, regardless of the compression ratio."""
    for first_record in records:
        batch, batch_bytes = [], 0
        for record in chain([first_record], records):
            batch.append(record)
            batch_bytes += 500 + len(record["payload"] or b"")
            if batch_bytes >= tasks.SLICE_BYTES:
                break
        yield {name: [record[name] for record in batch] for name in first_record}
