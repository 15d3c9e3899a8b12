"""File and folder utilities for any file system in the session's Hadoop configuration."""

import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fleetlog.session import switched_on


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, adding the default file system's scheme if it has none."""
    return unquote(qualified_uri(spark, location))


def resolve_mount_uri(spark: SparkSession, location: str) -> str:
    """Return a location's URI, resolving any mount point to the underlying file system."""
    file_system, path = resolve(spark, location)
    resolved_path = file_system.resolvePath(path) if file_system.exists(path) else None
    return qualified_uri(spark, resolved_path.toString() if resolved_path else location)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the same location as ``qualify_path``, but as a percent-encoded URI."""
    file_system, path = resolve(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def resolve_task_uri(spark: SparkSession, location: str) -> str:
    """Return the URI that tasks pass to ``pyarrow.fs.FileSystem.from_uri`` for a location."""
    return to_arrow_uri(qualified_uri(spark, location))


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI for Arrow by mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return re.sub(r"^s3[an]:", "s3:", hadoop_uri)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at this literal path."""
    file_system, path = resolve(spark, location)
    return file_system.exists(path)


def expand(spark: SparkSession, pattern: str) -> list[str]:
    """Return the literal path if it exists, otherwise the paths that match it as a glob.

    Hadoop's own glob expansion fails in any folder that contains a name with a colon.
    """
    if exists(spark, pattern):
        return [pattern]
    if escape_glob(pattern) == pattern:
        return []
    parent, slash, name_glob = pattern.rstrip("/").rpartition("/")
    regex = spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(name_glob).pattern()
    return [
        f"{folder.rstrip('/')}/{name}"
        for folder in expand(spark, parent or slash or ".")
        if is_folder(spark, folder)
        for name in list_names(spark, folder)
        if re.fullmatch(regex, name, re.DOTALL)
    ]


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether a location is a folder. The location must exist."""
    file_system, path = resolve(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly inside ``folder``, or an empty list if it doesn't exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    return sorted(child.rpartition("/")[2] for child in _to_string_list(spark, paths))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents unless they exist."""
    file_system, path = resolve(spark, folder)
    file_system.mkdirs(path)


def make_marker(spark: SparkSession, location: str) -> None:
    """Create a marker file unless it exists. It is empty, so it can't be partially written."""
    file_system, path = resolve(spark, location)
    file_system.createNewFile(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = resolve(spark, location)
    stream = file_system.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_head(file_system: JavaObject, path: JavaObject, length: int) -> bytes:
    """Read the first ``length`` bytes of a file, given its path from ``resolve`` or a listing."""
    stream = file_system.open(path)
    try:
        return bytes(stream.readNBytes(length))
    finally:
        stream.close()


def input_files(rows: DataFrame) -> list[str]:
    """Return the paths of the input files that a DataFrame has already listed."""
    return list(
        map(unquote, _to_string_list(rows.sparkSession, rows._jdf.inputFiles()))
    )


def _to_string_list(spark: SparkSession, array: JavaObject) -> list[str]:
    # Fetch all elements as one string, since each Py4J call costs more than listing a name.
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        array
    ).mkString("\0")
    return [text for text in joined.split("\0") if text]


def escape_glob(location: str) -> str:
    """Escape glob characters in a literal path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(location))


def read_parquet(
    spark: SparkSession,
    locations: Iterable[str],
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Read Parquet from literal paths. Passing ``schema`` avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    with limit_listing_parallelism(spark):
        return reader.options(**options).parquet(*map(escape_glob, locations))


def list_paths(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list the ``path`` of every data file under ``folders``, without opening any."""
    if not folders:
        return create_empty_df(spark, "path STRING")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with limit_listing_parallelism(spark):
        return reader.load(list(map(escape_glob, folders))).select("path")


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit file listing to one task per core instead of one per path."""
    cores = spark.sparkContext.defaultParallelism
    return switched_on(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age.

    By default Spark ignores files modified more than a week before the newest one it has seen.
    """
    return spark.readStream.option("maxFileAge", "100000d")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, unlike one built from an empty list."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))
        .limit(0)
    )
