"""Tests that ingestion stores each line exactly once despite duplicates, retries and interruptions."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetlog.operators.dedup import (
    prune_history,
    deduplicate_lines,
    count_lines_per_day,
)
from fleetlog.plans.catch_up import catch_up
from fleetlog.plans.maintenance import archive_old_events
from fleetlog.plans.quarantine import quarantine_rejects
from fleetlog.queries import loading, loading_sql
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    event,
    make_df,
    make_log_line_rows,
    physical_plan,
    read_rows,
)

A, B, C = (
    f"Mar {day} 02:30:00 h1 app[1]: {text}" for day, text in zip((10, 11, 12), "abc")
)


@pytest.fixture
def table(spark, tmp_path) -> EventTable:
    return EventTable(spark, str(tmp_path / "events"))


def counts(load_result) -> tuple[int, int, int]:
    return load_result.inserted, load_result.duplicates, load_result.unparsed


def read_stored_lines(table: EventTable) -> list[str]:
    return sorted(row.raw_line for row in table.read().collect())


@pytest.mark.parametrize(
    ("max_broadcast", "compared"),
    [(0, [B, f"{B}!", C, f"{C}!"]), (2, [B, C, f"{C}!"]), (3, [B, C])],
)
def test_prune_history_respects_broadcast_limit(spark, table, max_broadcast, compared):
    table.append(
        make_df(spark, [event(raw_line=line) for line in (A, B, f"{B}!", C, f"{C}!")])
    )
    deduped_df = deduplicate_lines(
        make_df(spark, make_log_line_rows(B, C, f"{C}?"), "log_lines"), (), 2024
    )
    history_df = prune_history(
        table.read(), deduped_df, count_lines_per_day(deduped_df), max_broadcast
    )
    assert sorted(row.raw_line for row in history_df.collect()) == compared
    assert "PartitionFilters: []" not in physical_plan(history_df)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_backfilled_archives_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = brute_force.backfill(read_rows(data_dir, "log_archives"))
    assert to_multiset(loading.backfill_archives(spark, data_dir)) == to_multiset(
        expected
    )


def test_quarantine_is_idempotent(spark, tmp_path):
    lines_df = make_df(spark, make_log_line_rows(A, "junk", None), "log_lines")
    for _ in range(2):
        quarantined_df = quarantine_rejects(
            lines_df, str(tmp_path), "2024/03/12 07:00", 2024
        )
    assert to_multiset(quarantined_df.select("line", "reason")) == to_multiset(
        [("junk", "no_match"), (None, "blank")]
    )
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 1


def test_catch_up_recovers_from_partial_insert_and_is_idempotent(
    spark, awkward, tmp_path, monkeypatch
):
    files_df, lines_df = (
        read_table(spark, awkward, name) for name in ("log_files", "log_lines")
    )
    table = loading.import_events(spark, awkward)
    run_log_dir = str(tmp_path)
    original_insert = table.insert

    def fail_after_partial_insert(events_df, *args):
        original_insert(events_df.where(F.col("host") == "h1"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(table, "insert", fail_after_partial_insert)
        early_files_df = files_df.where(
            "collected_at < TIMESTAMP_NTZ '2024-03-10 03:30:00'"
        )
        catch_up(early_files_df, lines_df, table, run_log_dir, 2024)

    for _ in range(2):
        runs_df = catch_up(files_df, lines_df, table, run_log_dir, 2024)
        rows = assert_matches_sql(runs_df, loading_sql.HOURLY_RUNS, awkward)
        assert table.read().count() == max(row.total_rows for row in rows)
