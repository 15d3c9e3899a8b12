"""Backfill of missed hourly loads, with a run log record for each."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.functions.clock import hour_start
from fleetlog.operators import dedup
from fleetlog.operators.multiline import BLOCK_LINES
from fleetlog.operators.parsing import Year
from fleetlog.operators.salting import join_salted, collect_salts
from fleetlog.plans.ingest import History, load_lines
from fleetlog.sources import scratch, storage
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.event_table import EventTable

_RUN_ORDER = ("run_hour", *dedup.LINE_ORDER)
_COUNT_COLUMNS = ("files", "missing_files", "inserted", "duplicates", "unparsed")
_FILES_SCHEMA = "file_id BIGINT, run_hour TIMESTAMP_NTZ, is_missing BOOLEAN"

# Marker file written once all of a log entry's events have been appended to the table.
_APPENDED = "_APPENDED"


def catch_up(
    files: DataFrame,
    lines: DataFrame,
    table: EventTable,
    run_log: str,
    year: Year = None,
) -> DataFrame:
    """Backfill the collected ``files`` that are not yet in the run log, and return the full log.

    Each clock hour of ``collected_at`` is one run. All runs are loaded in a single pass: a new line
    is attributed to the first run containing it, which gives the same counts as sequential loads.

    Counts are committed before events are appended. If the job is interrupted between the two, the
    next call completes the append and the counts remain correct.
    """
    spark = table.spark
    table.create()
    log = CommitLog(spark, run_log)
    entries = list(log.entries().values())
    if entries and not storage.exists(spark, f"{entries[-1]}/{_APPENDED}"):
        retry_files = _read_logged_files(spark, entries[-1:])
        load_lines(_join_file_lines(retry_files, lines), table, _RUN_ORDER, year)
        storage.make_marker(spark, f"{entries[-1]}/{_APPENDED}")

    pending = files.select(
        "file_id",
        hour_start("collected_at").alias("run_hour"),
        F.isnull("size_bytes").alias("is_missing"),
    )
    if entries:
        pending = pending.join(
            _read_logged_files(spark, entries), "file_id", "left_anti"
        )
    if not entries or not pending.isEmpty():
        _load_runs(pending, _join_file_lines(pending, lines), table, log, year)
    return read_run_log(spark, run_log)


def read_run_log(spark: SparkSession, run_log: str) -> DataFrame:
    """Return each run's file counts, line counts by outcome and resulting table row count."""
    entries = CommitLog(spark, run_log).entries().values()
    if not entries:
        raise FileNotFoundError(f"no run has been logged at {run_log}")
    # Late-arriving files add another record for an hour that was already loaded.
    records = storage.read_parquet(spark, [f"{entry}/runs" for entry in entries])
    return records.groupBy("run_hour").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("total_rows").alias("total_rows"),
    )


def _load_runs(
    files: DataFrame, lines: DataFrame, table: EventTable, log: CommitLog, year: Year
) -> None:
    history = History(table)
    with scratch.Workspace() as workspace:
        deduplicated = workspace.save(
            dedup.deduplicate_lines(lines, _RUN_ORDER, year, by=["run_hour"])
        )
        with history.unstored(deduplicated) as unstored:
            new_lines = workspace.save(dedup.merge_distinct_lines(unstored))
        run_counts = _compute_run_counts(files, deduplicated, new_lines, history.size)

        def write_entry(directory: str) -> None:
            files.write.parquet(f"{directory}/files")
            run_counts.write.parquet(f"{directory}/runs")

        entry = log.commit_next(write_entry)
        history.append(dedup.parse_first_occurrences(new_lines))
    storage.make_marker(table.spark, f"{entry}/{_APPENDED}")


def _join_file_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to ``files`` to add ``run_hour``. Only long files need more than one salt."""
    block = F.floor(F.col("line_no") / BLOCK_LINES)
    file_runs = (
        lines.groupBy("file_id")
        .agg(collect_salts(block))
        .join(files.drop("is_missing"), "file_id")
    )
    return join_salted(lines, scratch.materialize(file_runs), ["file_id"], block)


def _read_logged_files(spark: SparkSession, entries: list[str]) -> DataFrame:
    return storage.read_parquet(
        spark, [f"{entry}/files" for entry in entries], _FILES_SCHEMA
    )


def _compute_run_counts(
    files: DataFrame,
    deduplicated: DataFrame,
    new_lines: DataFrame,
    initial_row_count: int,
) -> DataFrame:
    def count_lines_if(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("copies"))))

    lines = deduplicated.select(
        "run_hour", "copies", F.isnotnull("first.ts").alias("parses")
    )
    inserts = new_lines.select("first.run_hour", F.lit(True).alias("is_new"))
    per_run = (
        files.unionByName(lines, allowMissingColumns=True)
        .unionByName(inserts, allowMissingColumns=True)
        .groupBy("run_hour")
        .agg(
            F.count("file_id").alias("files"),
            F.count_if("is_missing").alias("missing_files"),
            F.count("is_new").alias("inserted"),
            (count_lines_if(F.col("parses")) - F.count("is_new")).alias("duplicates"),
            count_lines_if(~F.col("parses")).alias("unparsed"),
        )
    )
    # There is one row per hour of the backlog, so the running total needs no partitioning.
    cumulative_inserted = F.sum("inserted").over(Window.orderBy("run_hour"))
    return per_run.withColumn("total_rows", cumulative_inserted + initial_row_count)
