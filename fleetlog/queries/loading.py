"""Queries that parse, deduplicate and ingest delivered log lines and archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators import collection, dedup, multiline, parsing
from fleetlog.plans import catch_up, ingest, quarantine, tails
from fleetlog.sources import scratch
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.tables import read_events, read_history, read_table

# Log timestamps omit the year, so these queries assume this one when parsing ``log_lines``.
DELIVERY_YEAR = 2024

_PARSED_COLUMNS = ("ts", "host", "process", "pid", "message", "severity", "event_type")
LOADED_COLUMNS = (*dedup.IDENTITY_COLUMNS, *_PARSED_COLUMNS)


def parse_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the timestamp, host, process, PID and message of each parseable line."""
    events = parsing.parse_lines(read_table(spark, sf_dir, "log_lines"), DELIVERY_YEAR)
    return events.drop("severity", "event_type")


def tag_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the severity and event type of each parseable line."""
    events = parsing.parse_lines(read_table(spark, sf_dir, "log_lines"), DELIVERY_YEAR)
    return events.select("file_id", "line_no", "severity", "event_type")


def rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine unparseable lines and return them with their rejection reasons."""
    lines = read_table(spark, sf_dir, "log_lines")
    quarantine_path = scratch.new_scratch_path(spark)
    return quarantine.quarantine_rejects(
        lines, quarantine_path, "log_lines", DELIVERY_YEAR
    )


def recover_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay lines rejected for a priority prefix or a full date into a copy of the event table."""
    lines = read_table(spark, sf_dir, "log_lines")
    quarantine_path = scratch.new_scratch_path(spark)
    quarantine.quarantine_rejects(lines, quarantine_path, "log_lines", DELIVERY_YEAR)
    recovered = quarantine.replay_quarantine(
        quarantine_path, "log_lines", import_events(spark, sf_dir), DELIVERY_YEAR
    )
    return recovered.select(*LOADED_COLUMNS)


def follow_growing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each log file version's new lines and report how it differs from the previous one."""
    tailer = tails.FileTailer(spark, scratch.new_scratch_path(spark))
    tailer.follow(
        read_table(spark, sf_dir, "log_files"), read_table(spark, sf_dir, "log_lines")
    )
    return tailer.changes()


def dedupe_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct delivered line, its occurrence count and whether it is already stored."""
    lines = read_table(spark, sf_dir, "log_lines")
    return dedup.summarize_line_occurrences(
        lines, read_history(spark, sf_dir), DELIVERY_YEAR
    )


def new_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run a load and return the events it would append."""
    lines = read_table(spark, sf_dir, "log_lines")
    events = dedup.find_new_events(
        lines, read_history(spark, sf_dir), year=DELIVERY_YEAR
    )
    return events.select(*LOADED_COLUMNS)


def ingest_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count a load's inserted, duplicate and unparsed lines, per file name and in total."""
    lines = read_table(spark, sf_dir, "log_lines")
    events = read_events(spark, sf_dir)
    history = read_history(spark, sf_dir)
    return dedup.ingest_stats(lines, events, history, DELIVERY_YEAR)


def reload_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the delivery twice into a table copy using its digest index, and return stats per load."""
    lines = read_table(spark, sf_dir, "log_lines")
    table = import_events(spark, sf_dir)

    def run_load(load_number: int) -> DataFrame:
        result = ingest.load_lines(
            lines, table, dedup.LINE_ORDER, DELIVERY_YEAR, max_broadcast=0
        )
        return result.stats.select(F.lit(load_number).alias("load"), "*")

    return run_load(1).union(run_load(2))


def ingest_rotated_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the delivery into a copy of the event table, deduplicating across rotated files."""
    lines = read_table(spark, sf_dir, "log_lines")
    table = import_events(spark, sf_dir)
    result = ingest.load_lines(
        lines, table, dedup.LINE_ORDER, DELIVERY_YEAR, merge_rotated=True
    )
    return result.events.select(*LOADED_COLUMNS)


def ingest_hourly_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pending hourly loads on a copy of the event table and return their run records."""
    return catch_up.catch_up(
        read_table(spark, sf_dir, "log_files"),
        read_table(spark, sf_dir, "log_lines"),
        import_events(spark, sf_dir),
        run_log=scratch.new_scratch_path(spark),
        year=DELIVERY_YEAR,
    )


def backfill_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill archived rotated logs into a new event table, handling year rollover."""
    table = EventTable(spark, scratch.new_scratch_path(spark))
    result = ingest.backfill_archives(read_table(spark, sf_dir, "log_archives"), table)
    return result.events.select(*LOADED_COLUMNS)


def store_and_load_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write events to a date-partitioned table, read them back and summarize each partition."""
    stored_events = import_events(spark, sf_dir).read()
    return stored_events.groupBy("event_date").agg(
        F.count("*").alias("events"),
        F.count("pid").alias("with_pid"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
        F.sum(F.length("message")).alias("message_chars"),
        F.sum(F.length("raw_line")).alias("raw_chars"),
    )


def stitch_multiline_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return events with their stack traces and other indented continuation lines."""
    return multiline.stitch_multiline_events(
        read_table(spark, sf_dir, "log_lines"), DELIVERY_YEAR
    )


def suppressed_repeat_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events with the volume that "last message repeated" notices hide."""
    return multiline.suppressed_repeat_counts(
        read_table(spark, sf_dir, "log_lines"), DELIVERY_YEAR
    )


def collection_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which hosts deliver logs, which paths are missing and how many lines fail to parse."""
    return collection.collection_coverage(
        read_table(spark, sf_dir, "log_files"),
        read_table(spark, sf_dir, "log_lines"),
        read_table(spark, sf_dir, "fleet_hosts"),
        DELIVERY_YEAR,
    )


def import_events(spark: SparkSession, sf_dir: str) -> EventTable:
    """Copy ``log_events`` into a new event table in scratch space."""
    table = EventTable(spark, scratch.new_scratch_path(spark))
    table.append(read_events(spark, sf_dir))
    return table
