"""Readers for a folder of input tables, each a Parquet file or folder named ``<table>.parquet``.

In place of ``log_events.parquet`` the folder may contain an ``EventTable`` named ``log_events``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.line_format import line_day
from fleetlog.sources import storage
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA, SCHEMAS


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    _require(spark, folder, table_name)
    return storage.read_parquet(
        spark, [f"{folder}/{table_name}.parquet"], SCHEMAS[table_name]
    )


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored events."""
    table = EventTable(spark, f"{folder}/log_events")
    if table.exists():
        return table.read().select(*EVENT_COLUMNS)
    return read_table(spark, folder, "log_events")


def open_events(spark: SparkSession, folder: str) -> EventTable | DataFrame:
    """Return the ``EventTable``, which supports reads by date, or fall back to plain Parquet."""
    table = EventTable(spark, f"{folder}/log_events")
    return table if table.exists() else read_table(spark, folder, "log_events")


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored and archived events, with ``line_day``, that a load deduplicates against."""
    table = EventTable(spark, f"{folder}/log_events")
    if table.exists():
        return table.with_archived(table.read())
    events = read_table(spark, folder, "log_events")
    return events.withColumn("line_day", line_day(F.col("raw_line")))


def stream_events(
    spark: SparkSession, folder: str, view_location: str | None = None
) -> DataFrame:
    """Read the stored events as a stream; see ``EventTable.read_stream``."""
    table = EventTable(spark, f"{folder}/log_events")
    if table.exists():
        return table.read_stream(view_location)
    _require(spark, folder, "log_events")
    # The file source rejects a single file as its path, but accepts a glob that matches one.
    pattern = f"{storage.escape_glob(folder)}/{{log_events.parquet}}"
    return storage.file_stream_reader(spark).schema(EVENT_SCHEMA).parquet(pattern)


def _require(spark: SparkSession, folder: str, table_name: str) -> None:
    if not storage.exists(spark, f"{folder}/{table_name}.parquet"):
        raise FileNotFoundError(f"no table {table_name} in {folder}")
