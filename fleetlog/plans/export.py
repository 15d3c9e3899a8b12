"""Export of events as compressed plain-text logs, with one gzip file per host and day.

A gzip file can contain multiple members, so lines are sorted and compressed in parallel regardless
of host skew. Only the compressed members are then shuffled by file and written in order.
"""

import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import event_date
from fleetlog.operators.pages import host_folder_name
from fleetlog.sources import scratch, storage
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.named_files import whole_file
from fleetlog.sources.shipping import ship_package

_FILE_SCHEMA = "host STRING, event_date DATE, path STRING"
_FILE_COLUMNS = ["host", "event_date", "path"]
_STATS_COLUMNS = ("lines", "size_bytes", "sha256")
_MANIFEST_SCHEMA = f"{_FILE_SCHEMA}, lines BIGINT, size_bytes BIGINT, sha256 STRING"
_BLOCK_BYTES = 4 << 20


def export_logs(events: DataFrame, export_dir: str) -> DataFrame:
    """Write ``<host>/<date>.log.gz`` files and a manifest, and return the ``verify_export`` result.

    Each file contains the raw lines ordered by timestamp and id, with embedded line breaks replaced
    by spaces. Re-exporting overwrites each file in full.
    """
    spark = events.sparkSession
    ship_package(spark)
    relative_path = F.concat(
        host_folder_name(F.col("host")), F.lit("/"), event_date(), F.lit(".log.gz")
    )
    single_line = F.replace(
        F.replace("raw_line", F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )
    lines = events.select(
        "host", "ts", "id", single_line.cast("binary").alias("content")
    )
    members = (
        lines.orderBy("host", "ts", "id")
        .select(
            "host", event_date(), relative_path.alias("path"), "ts", "id", "content"
        )
        .mapInArrow(
            _compress_batches,
            f"{_FILE_SCHEMA}, ts TIMESTAMP_NTZ, id BIGINT, content BINARY",
        )
    )
    manifest = (
        members.repartition("path")
        .sortWithinPartitions("path", "ts", "id")
        .mapInArrow(
            partial(_write_files, storage.resolve_task_uri(spark, export_dir)),
            _MANIFEST_SCHEMA,
        )
    )
    _manifest_log(spark, export_dir).commit_next(manifest.write.parquet)
    return verify_export(spark, export_dir)


def read_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the latest manifest, which lists each file's relative ``path`` and uncompressed stats."""
    latest_entry = _manifest_log(spark, export_dir).newest()
    if latest_entry is None:
        raise FileNotFoundError(f"nothing has been exported to {export_dir}")
    return storage.read_parquet(spark, [latest_entry], _MANIFEST_SCHEMA)


def verify_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Decompress every file in the manifest and return its full path and actual stats.

    Raises ``ValueError`` with an example path if any file is missing, corrupt or does not match the
    manifest.
    """
    ship_package(spark)
    manifest = read_manifest(spark, export_dir)
    num_partitions = max(
        spark.sparkContext.defaultParallelism, len(manifest.inputFiles())
    )
    expected = manifest.select(
        *_FILE_COLUMNS, F.struct(*_STATS_COLUMNS).alias("listed")
    ).repartition(num_partitions)
    schema = (
        f"{expected.schema.toDDL()}, lines BIGINT, size_bytes BIGINT, sha256 STRING"
    )
    read_stats = partial(_read_file_stats, storage.resolve_task_uri(spark, export_dir))
    actual = scratch.materialize(expected.mapInArrow(read_stats, schema))
    actual = actual.withColumn("path", F.concat(F.lit(f"{export_dir}/"), "path"))
    mismatches = actual.where(F.struct(*_STATS_COLUMNS) != F.col("listed"))
    count, example = mismatches.agg(F.count("*"), F.min("path")).first()
    if count:
        raise ValueError(
            f"{count} files are missing or unlike the manifest, such as {example}"
        )
    return actual.drop("listed")


def _manifest_log(spark: SparkSession, export_dir: str) -> CommitLog:
    return CommitLog(spark, f"{export_dir}/_manifest")


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress consecutive lines with the same path in each batch into one gzip member.

    Each output row takes its other columns from the member's first line.
    """
    for batch in filter(len, batches):
        offsets = np.append(0, pc.run_end_encode(batch["path"]).run_ends).astype(
            np.int32
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["content"]), b"\n"
        )
        members = [
            gzip.compress(text.as_py() + b"\n", compresslevel=6, mtime=0)
            for text in texts
        ]
        first_rows = batch.drop_columns("content").take(offsets[:-1])
        yield first_rows.append_column("content", pa.array(members, pa.binary()))


def _write_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(uri)

    def write_and_decompress(stream: pa.NativeFile, row: pa.RecordBatch) -> bytes:
        stream.write(member := row["content"][0].as_py())
        return gzip.decompress(member)

    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    for path, members in groupby(rows, lambda row: row["path"][0].as_py()):
        first = next(members)
        with whole_file(file_system, f"{base_path}/{path}") as stream:
            blocks = map(partial(write_and_decompress, stream), chain([first], members))
            stats_row = _with_file_stats(first.select(_FILE_COLUMNS), blocks)
        yield stats_row


def _read_file_stats(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(uri)
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        try:
            with file_system.open_input_file(f"{base_path}/{row['path'][0]}") as file:
                gzip_file = gzip.open(file)
                stats_row = _with_file_stats(
                    row, iter(partial(gzip_file.read, _BLOCK_BYTES), b"")
                )
        except (FileNotFoundError, gzip.BadGzipFile, EOFError, zlib.error):
            # Exported files are never empty, so empty stats cannot match the manifest.
            stats_row = _with_file_stats(row, [])
        yield stats_row


def _with_file_stats(row: pa.RecordBatch, blocks: Iterable[bytes]) -> pa.RecordBatch:
    line_count, size, digest = 0, 0, hashlib.sha256()
    for block in blocks:
        line_count = line_count + block.count(b"\n")
        size = size + len(block)
        digest.update(block)
    for name, value in zip(
        _STATS_COLUMNS, (line_count, size, digest.hexdigest()), strict=True
    ):
        row = row.append_column(name, pa.array([value]))
    return row
