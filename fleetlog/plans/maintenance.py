"""Event table maintenance: retagging, deduplication, archiving and compaction.

Each job updates its target table atomically, so an interruption leaves that table unchanged. The
source and target may be the same table.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.operators.collection import find_reloaded_duplicates
from fleetlog.operators.tag_rules import apply_tag_rules, tag_changes
from fleetlog.sources import scratch
from fleetlog.sources.event_table import EventTable


def retag_events(events: DataFrame, rules: DataFrame, target: EventTable) -> DataFrame:
    """Write ``events`` to ``target`` with their tags corrected by ``rules``; return the changes."""
    retagged = apply_tag_rules(events, rules)
    target.replace(retagged)
    return tag_changes(retagged)


def remove_reloaded_events(events: DataFrame, target: EventTable) -> DataFrame:
    """Write ``events`` to ``target`` without reloaded duplicates; return the removed rows."""
    duplicates = scratch.materialize(find_reloaded_duplicates(events))
    target.replace(events.join(duplicates.select("id"), "id", "left_anti"))
    return duplicates


def archive_old_events(live_table: EventTable, keep_days: int = 7) -> date | None:
    """Archive the events dated more than ``keep_days`` before the last load; return that cutoff.

    Rows are appended to the archive before being deleted from the live table, and already archived
    rows are skipped. Rerunning after an interruption therefore neither loses nor duplicates rows.
    """
    events = live_table.read()
    archive = live_table.archive
    archive.create()
    last_load, oldest = events.agg(
        F.max("ingested_at").cast("date"), F.min("event_date")
    ).first()
    if last_load is None:
        return None
    cutoff = last_load - timedelta(days=keep_days)
    if oldest < cutoff:
        is_expired = F.col("event_date") < cutoff
        archived_ids = (
            archive.read()
            .where(is_expired & (F.col("event_date") >= oldest))
            .select("id")
        )
        archive.append(events.where(is_expired).join(archived_ids, "id", "left_anti"))
        live_table.drop_dates_before(cutoff)
    return cutoff


def compact_events(table: EventTable) -> None:
    """Compact the small files from hourly loads into a few large files.

    The new files are sorted by tag, so Parquet statistics let tag filters skip most pages.
    """
    table.replace(table.read(), sort_by=("event_type", "severity", "ts"))
