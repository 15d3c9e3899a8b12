"""Read logs in Python tasks when Spark's text source can't read them or is too slow.

Hadoop has no xz codec, and fails on file names with a colon and on truncated compressed data. It
also takes far longer to find and open a small file than to read it. Tasks use ``pyarrow.fs``.
"""

import lzma
import math
import zlib
from bisect import bisect_left
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import accumulate
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.sources import listing
from fleetlog.sources.contents import UNPACKERS, UnpackedFile, line_batches, line_start

_BLOCK_BYTES = 4 << 20


def read_lines(
    files: DataFrame, split_bytes: int = 128 << 20, tasks: int | None = None
) -> DataFrame:
    """Read the lines of files from ``listing.list_files``, in the ``log_files.read_logs`` schema.

    Only uncompressed files are split across tasks. A file that ``mark_cut_off`` flagged as
    truncated is read up to its last line feed. ``tasks`` defaults to the shuffle partition count.
    """
    truncated_col = is_truncated(files).alias("is_cut_off")
    max_offset = F.when(F.col("packing") == "", F.col("size") - 1).otherwise(0)
    offsets = F.explode(F.sequence(F.lit(0), max_offset, F.lit(split_bytes)))
    splits = files.where("size > 0").select(
        "source_file",
        "path",
        "modified_at",
        "packing",
        truncated_col,
        offsets.alias("block_start"),
    )

    def read_splits(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, list[int], list[bytes]]]:
        columns = batch.select(
            ["path", "packing", "block_start", "is_cut_off"]
        ).to_pydict()
        for row_index, (uri, *split_args, truncated) in enumerate(
            zip(*columns.values())
        ):
            try:
                for positions, lines in _read_file_range(
                    uri, *split_args, split_bytes, truncated
                ):
                    yield row_index, positions, lines
            except (OSError, zlib.error, lzma.LZMAError) as error:
                raise OSError(f"{unquote(uri)} can't be read: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from line_batches(batch, read_splits(batch), "position")

    tasks = tasks or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"{splits.schema.toDDL()}, position BIGINT, line BINARY"
    lines = splits.repartition(tasks, "path", "block_start").mapInArrow(
        read_partition, schema
    )
    return lines.drop("packing", "is_cut_off").withColumns(
        {
            "line": F.make_valid_utf8(F.col("line").cast("string")),
            "modified_at": F.col("modified_at").cast("timestamp_ntz"),
        }
    )


def mark_cut_off(files: DataFrame) -> DataFrame:
    """Add ``is_cut_off`` to a file listing by decompressing the files to detect truncation.

    Corrupt data raises an error that names the file.
    """

    def detect_truncation(uri: str, compression: str) -> bool:
        try:
            with listing.open_file(uri) as file:
                return UnpackedFile(file, file.size(), compression).is_cut_off()
        except FileNotFoundError:
            return False
        except OSError as error:
            raise OSError(f"{unquote(uri)} can't be read: {error}") from error

    def add_flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flags = map(
                detect_truncation,
                batch["path"].to_pylist(),
                batch["packing"].to_pylist(),
            )
            yield batch.append_column("is_cut_off", pa.array(flags, pa.bool_()))

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    uncompressed = files.where("packing = ''").withColumn("is_cut_off", F.lit(False))
    compressed = files.where("packing != ''").repartition(tasks, "path")
    return compressed.mapInArrow(
        add_flags, f"{files.schema.toDDL()}, is_cut_off BOOLEAN"
    ).union(uncompressed)


def is_truncated(files: DataFrame) -> Column:
    """Return a boolean column that is true for files known to be truncated."""
    return F.col("is_cut_off") if "is_cut_off" in files.columns else F.lit(False)


def _read_file_range(
    uri: str, compression: str, start: int, length: int, truncated: bool = False
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield the lines that start in a byte range, or nothing if log rotation removed the file."""
    try:
        file = listing.open_file(uri)
    except FileNotFoundError:
        return
    with file:
        if truncated:
            decompressed = UnpackedFile(file, file.size(), compression)
            if end := line_start(decompressed, decompressed.size()):
                yield from _read_stream_range(decompressed, 0, 0, end)
        elif compression:
            yield from _read_stream_range(UNPACKERS[compression](file), 0, 0, math.inf)
        else:
            # Start one byte early to detect a line that begins exactly on the split boundary.
            file.seek(seek_offset := max(start - 1, 0))
            yield from _read_stream_range(file, seek_offset, start, start + length)


def _read_stream_range(
    stream: BinaryIO | UnpackedFile, position: int, start: int, end: float
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield the byte offsets and contents of the lines that start in ``[start, end)``.

    ``position`` is the stream's current offset.
    """
    buffer = stream.read(_BLOCK_BYTES)
    if position == 0 and buffer.startswith(BOM_UTF8):
        # The first line belongs to the first split, even if the BOM fills that split.
        buffer = buffer[len(BOM_UTF8) :]
        position = len(BOM_UTF8)
        start, end = start and max(start, position + 1), max(end, position + 1)
    while buffer and position < end:
        block = stream.read(_BLOCK_BYTES)
        lines = (buffer + block).splitlines(keepends=True)
        buffer = lines.pop() if block else b""
        offsets = list(accumulate(map(len, lines), initial=position))
        first, last = (
            bisect_left(offsets, bound, hi=len(lines)) for bound in (start, end)
        )
        yield offsets[first:last], [line.rstrip(b"\r\n") for line in lines[first:last]]
        position = offsets[-1]
