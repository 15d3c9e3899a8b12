"""Quarantine lines rejected during ingestion and replay the recoverable ones."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from fleetlog.operators import dedup, parsing
from fleetlog.operators.parsing import Year
from fleetlog.plans.ingest import History
from fleetlog.sources import scratch, storage
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.event_table import EventTable


def quarantine_rejects(
    lines: DataFrame, quarantine_path: str, delivery_id: str, year: Year = None
) -> DataFrame:
    """Idempotently write a delivery's unparseable lines to quarantine and return the stored rows."""
    spark = lines.sparkSession
    rejected = parsing.rejected_lines(lines, year)
    commit_dir = CommitLog(spark, quarantine_path).commit(
        delivery_id, rejected.hint("rebalance").write.parquet
    )
    return storage.read_parquet(spark, [commit_dir], rejected.schema)


def read_quarantine(
    spark: SparkSession, quarantine_path: str, delivery_id: str
) -> DataFrame:
    """Return a delivery's remaining quarantined lines with their rejection ``reason``."""
    commit_dirs = CommitLog(spark, quarantine_path).entries()
    if delivery_id not in commit_dirs:
        raise FileNotFoundError(
            f"no delivery {delivery_id} is in quarantine at {quarantine_path}"
        )
    latest_replay_dir = _replay_log(spark, quarantine_path, delivery_id).newest()
    return storage.read_parquet(spark, [latest_replay_dir or commit_dirs[delivery_id]])


def replay_quarantine(
    quarantine_path: str, delivery_id: str, table: EventTable, year: Year = None
) -> DataFrame:
    """Ingest the quarantined numbered lines that ``parsing.parse_extended_lines`` accepts.

    Returns the appended events as stored. Events are appended before their lines are removed from
    quarantine, and existing events are skipped, so a retry causes no data loss or duplicates.
    """
    rejected = read_quarantine(table.spark, quarantine_path, delivery_id)
    history = History(table)
    with scratch.Workspace() as workspace:
        events = workspace.save(parsing.parse_extended_lines(rejected, year))
        deduplicated = workspace.save(dedup.deduplicate_events(events))
        with history.unstored(deduplicated) as new_events:
            appended = history.append(new_events)
        remaining = rejected.join(events, list(dedup.LINE_ORDER), "left_anti")
        _replay_log(table.spark, quarantine_path, delivery_id).commit_next(
            remaining.write.parquet
        )
    return appended


def _replay_log(
    spark: SparkSession, quarantine_path: str, delivery_id: str
) -> CommitLog:
    return CommitLog(
        spark, f"{quarantine_path}/replayed/{quote(delivery_id, safe='')}.replays"
    )
