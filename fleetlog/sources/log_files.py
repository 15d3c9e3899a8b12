"""Read log files into DataFrames with one row per line.

Text is read as UTF-8. A leading byte-order mark is dropped, undecodable bytes become U+FFFD, and a
line ends at LF, CRLF or a lone CR.

Spark's text source reads the files and decompresses gzip, bzip2 and Zstandard. However, it relies
on file names: it skips those starting with ``_`` or ``.`` and infers the codec from the suffix.
Hidden files, and files whose suffix doesn't match their magic bytes, are therefore mounted under a
suitable alias in Hadoop ViewFs, which copies no data. Only xz files, files with a colon in the name
and truncated compressed files fall back to ``task_files``.

Small files also use ``task_files`` when there are many of them. The text source would list them
again, hold all their paths on the driver, and schedule a task for every few files.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.sources import contents, listing, scratch, storage, task_files

logger = logging.getLogger(__name__)

Result = TypeVar("Result")

# Sort keys that restore file order for the output of ``read_logs``.
FILE_ORDER = ("path", "block_start", "position")

_LINES_SCHEMA = (
    "source_file STRING, line STRING, path STRING, modified_at TIMESTAMP_NTZ, "
    "block_start BIGINT, position BIGINT"
)
# Compression suffixes that can be verified against a file's magic bytes.
_COMPRESSION_SUFFIX_PATTERN = r"(?i)\.(gz|gzip|bz2|xz|zstd?)$"
# File names that the text source never reads directly.
_NEEDS_ALIAS_PATTERN = r"^[_.]|:|\.xz$"
# Cap the mount table size, since every task that opens an alias parses the whole table.
_MOUNTS_PER_TABLE = 500
# Maximum size of a small file, and the small-file count above which ``task_files`` is used.
_SMALL_BYTES, _FEW_FILES = 1 << 20, 500
# Target bytes per task for small files, and the open cost added to each file's size.
_TASK_BYTES, _OPENING_BYTES = 32 << 20, 4 << 10
# Error message substrings indicating that Spark, Python or Arrow could not read a whole file.
_READ_FAILURES = ("FAILED_READ_FILE", "EOFError", contents.ENDS_EARLY)


class LogFiles:
    """Log files matched by a list of file paths, directories (recursive) or glob patterns.

    ``listing`` holds the output of ``listing.list_files``. ``missing`` holds the paths that matched
    nothing; each is skipped with a warning.
    """

    def __init__(self, spark: SparkSession, paths: Sequence[str]):
        if isinstance(paths, str) or not paths:
            raise ValueError("expected a list with at least one log path")
        paths = list(dict.fromkeys(map(str, paths)))
        with ThreadPoolExecutor(max_workers=16) as pool:
            matches = list(pool.map(partial(storage.expand, spark), paths))
            self._roots = list(
                dict.fromkeys(root for roots in matches for root in roots)
            )
            uris = list(pool.map(partial(storage.qualified_uri, spark), self._roots))
        self.missing = [
            path for path, roots in zip(paths, matches, strict=True) if not roots
        ]
        for path in self.missing:
            logger.warning("log path %s does not exist and is skipped", path)
        self.listing = scratch.checkpoint(listing.list_files(spark, uris))

    def lines(self) -> DataFrame:
        """Return one row per log line. See ``read_logs``."""
        return read_listed_files(self.listing, self._roots)

    def feed(self, job: Callable[[DataFrame], Result]) -> Result:
        """Run an idempotent ``job`` on the log lines. See ``run_on_listed_files``."""
        return run_on_listed_files(job, self.listing, self._roots)


def read_logs(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row per line of the files matched by ``LogFiles``, regardless of file name.

    ``source_file`` is the file's base name and ``modified_at`` its modification time in the session
    time zone. Large uncompressed or bzip2 files are split across tasks. Files removed by log
    rotation while the job runs are skipped.
    """
    return LogFiles(spark, paths).lines()


def run_on_listed_files(
    job: Callable[[DataFrame], Result], files: DataFrame, roots: Sequence[str] = ()
) -> Result:
    """Run an idempotent job on ``read_listed_files`` output, tolerating truncated compressed files.

    A file may be truncated because it is still being copied or its host ran out of disk space.
    Truncation is checked only after a read failure. The job is then retried once, with a warning,
    reading truncated files up to their last line feed. Any other corruption still raises an error.
    """
    try:
        return job(read_listed_files(files, roots))
    except (Py4JJavaError, PySparkException) as error:
        if not any(message in str(error) for message in _READ_FAILURES):
            raise
        compressed_file = files.where("packing != ''").select("path").first()
        if compressed_file is None or not listing.can_reach(compressed_file.path):
            raise
    flagged_df = scratch.checkpoint(task_files.mark_cut_off(files))
    count, sample_path = (
        flagged_df.where("is_cut_off").agg(F.count("*"), F.min("path")).first()
    )
    if count:
        logger.warning(
            "%d packed files are cut off, such as %s", count, unquote(sample_path)
        )
    return job(read_listed_files(flagged_df))


def read_listed_files(files: DataFrame, roots: Sequence[str] = ()) -> DataFrame:
    """Read the files in a materialized ``listing.list_files`` result, in ``read_logs`` format.

    If the listing covers every file under ``roots``, pass them so Spark can discover the directly
    readable files itself. Otherwise Spark is given explicit paths. Large numbers of small files are
    read straight from the listing instead. Raises an error if no reader supports a file.
    """
    spark = files.sparkSession
    file_name = F.col("source_file")
    is_misnamed = F.regexp_extract(file_name, _COMPRESSION_SUFFIX_PATTERN, 0) != F.col(
        "packing"
    )
    unsupported_by_hadoop = file_name.contains(":") | (F.col("packing") == ".xz")
    route = (
        F.when(unsupported_by_hadoop | task_files.is_truncated(files), "tasks")
        .when(F.col("is_hidden") | is_misnamed, "alias")
        .otherwise("direct")
    )
    is_small = (F.col("size") <= _SMALL_BYTES) & (route != "tasks")
    routed_df = files.where("size > 0").withColumns(
        {"route": route, "is_small": is_small}
    )
    route_stats = (
        routed_df.groupBy("route", "is_small", F.substring_index("path", ":", 1))
        .agg(
            F.min("path").alias("example"),
            F.bool_or(is_misnamed).alias("is_misnamed"),
            F.count("*").alias("files"),
            F.sum(F.col("size") + _OPENING_BYTES).alias("cost"),
        )
        .collect()
    )
    can_use_roots = roots and not any(group.is_misnamed for group in route_stats)

    dfs = [storage.create_empty_df(spark, _LINES_SCHEMA)]
    small_file_stats = [group for group in route_stats if group.is_small]
    has_many_small_files = sum(group.files for group in small_file_stats) > _FEW_FILES
    if has_many_small_files and all(
        listing.can_reach(group.example) for group in small_file_stats
    ):
        # Path is a sort key, so normalize it to the text source's format on every route.
        routed_df = routed_df.withColumn(
            "path", F.regexp_replace("path", "^([^/]*)///", "$1/")
        )
        dfs.append(
            _read_small_files(
                routed_df.where("is_small"),
                sum(group.cost for group in small_file_stats),
            )
        )
        route_stats = [group for group in route_stats if not group.is_small]
        routed_df, can_use_roots = routed_df.where("NOT is_small"), False
    sample_paths = {group.route: group.example for group in route_stats}

    def collect_files(route: str) -> list[tuple[str, str]]:
        return (
            routed_df.where(F.col("route") == route).select("path", "packing").collect()
        )

    if "direct" in sample_paths:
        text_df = _read_text(
            spark,
            (
                roots
                if can_use_roots
                else [unquote(uri) for uri, _ in collect_files("direct")]
            ),
        )
        # Metadata filters prune the file list, so excluded files are never opened.
        direct_df = text_df.where(
            ~F.col("_metadata.file_name").rlike(_NEEDS_ALIAS_PATTERN)
        )
        dfs.append(_with_file_metadata(direct_df, F.col("_metadata.file_path")))
    aliased_files = collect_files("alias") if "alias" in sample_paths else []
    for start in range(0, len(aliased_files), _MOUNTS_PER_TABLE):
        dfs.append(
            _read_via_aliases(spark, aliased_files[start : start + _MOUNTS_PER_TABLE])
        )
    if "tasks" in sample_paths:
        if not listing.can_reach(sample_paths["tasks"]):
            raise ValueError(
                f"neither Spark nor pyarrow can read {unquote(sample_paths['tasks'])}"
            )
        dfs.append(task_files.read_lines(routed_df.where("route = 'tasks'")))
    return reduce(DataFrame.unionByName, dfs)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Explode files stored as ``path`` and binary ``content`` columns into one row per line.

    Replaces ``content`` with ``source_file``, ``position`` and ``line``. Null content yields no
    rows.
    """
    text = F.make_valid_utf8(F.col("content").cast("string"))
    text = F.when(text.startswith("\ufeff"), F.substr(text, F.lit(2))).otherwise(text)
    lines = F.regexp_extract_all(text, F.lit(r"(?!\z)([^\r\n]*)(?:\r\n?|\n|\z)"), 1)
    return archives.select(
        *(name for name in archives.columns if name != "content"),
        F.substring_index("path", "/", -1).alias("source_file"),
        F.posexplode(lines).alias("position", "line"),
    )


def decode_uri(encoded: Column) -> Column:
    """Percent-decode a URI without converting plus signs to spaces."""
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)


def _read_small_files(files: DataFrame, cost_bytes: int) -> DataFrame:
    """Read many small files per task, deduplicating by path in case roots overlap."""
    num_tasks = max(
        files.sparkSession.sparkContext.defaultParallelism, cost_bytes // _TASK_BYTES
    )
    # Match the text source, which percent-encodes only ASCII characters in a path.
    normalized_df = files.withColumn(
        "path", decode_uri(F.regexp_replace("path", "%(?=[0-7])", "%25"))
    )
    return task_files.read_lines(
        normalized_df.dropDuplicates(["path"]), tasks=num_tasks
    )


def _read_via_aliases(
    spark: SparkSession, files: Sequence[tuple[str, str]]
) -> DataFrame:
    """Read each URI through the ViewFs alias ``/<hex-encoded URI>/log<compression suffix>``."""
    mounts = {f"/{uri.encode().hex()}/log{suffix}": uri for uri, suffix in files}
    options = {
        f"fs.viewfs.mounttable.fleetlog.link.{alias}": uri
        for alias, uri in mounts.items()
    }
    options |= {
        "fs.viewfs.impl.disable.cache": "true",
        "fs.viewfs.enable.inner.cache": "false",
    }
    aliases = {
        f"viewfs://fleetlog{alias}": unquote(uri) for alias, uri in mounts.items()
    }
    uri = F.unhex(F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))).cast(
        "string"
    )
    return _with_file_metadata(_read_text(spark, list(aliases), aliases, options), uri)


def _read_text(
    spark: SparkSession,
    locations: Sequence[str],
    real: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``locations`` with Spark's text source, skipping any that no longer exist.

    ``real`` maps aliases to their underlying paths for the existence check.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreMissingFiles=True, **options or {}
    )
    with storage.limit_listing_parallelism(spark):
        try:
            return reader.text(list(map(storage.escape_glob, locations)))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        existing = (
            path
            for path in locations
            if storage.exists(spark, real[path] if real else path)
        )
        return reader.text(list(map(storage.escape_glob, existing)))


def _with_file_metadata(text: DataFrame, uri: Column) -> DataFrame:
    return text.select(
        decode_uri(F.substring_index(uri, "/", -1)).alias("source_file"),
        F.make_valid_utf8("value").alias("line"),
        uri.alias("path"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
        # Rows come directly from the file scan, so this id follows line order within a block.
        F.monotonically_increasing_id().alias("position"),
    )
