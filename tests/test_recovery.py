"""Tests for quarantine replay and file tailing. All non-standard lines are synthetic."""

from datetime import datetime

import pytest

from fleetlog.operators.parsing import parse_extended_lines
from fleetlog.plans.quarantine import (
    quarantine_rejects,
    read_quarantine,
    replay_quarantine,
)
from fleetlog.plans.tails import FileTailer
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.event_table import EventTable
from tests.support import at, to_multiset, make_df, make_log_line_rows


def test_extended_parser_ignores_syslog_priority_and_utc_offset(spark):
    valid_timestamps = {
        "<0>Mar 10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "<191>2021-12-31T23:59:59.999-05:00": datetime(2021, 12, 31, 23, 59, 59),
        "0001-01-01T00:00:00Z": datetime.min,
        "2024-02-29T00:00:00+99:99": datetime(2024, 2, 29),
    }
    invalid_timestamps = [
        "<1234>Mar 10 02:30:00",
        "<1><1>Mar 10 02:30:00",
        "2024-03-10T02:30:00",
    ]
    invalid_timestamps += [
        f"{day}T00:00:00Z" for day in ("2023-02-29", "2024-13-01", "0000-01-01")
    ]
    invalid_timestamps += [
        "2024-03-10T02:30:60Z",
        "2024-03-10T02:30:00.Z",
        "2024-03-10T02:30:00Z0",
    ]
    lines = make_log_line_rows(
        *(
            f"{raw_ts} h1 sshd[7]: denied"
            for raw_ts in [*valid_timestamps, *invalid_timestamps]
        )
    )
    events = parse_extended_lines(make_df(spark, lines, "log_lines"), 2024)
    assert to_multiset(
        events.select("raw_line", "ts", "host", "pid", "severity")
    ) == to_multiset(
        (f"{raw_ts} h1 sshd[7]: denied", ts, "h1", 7, "SECURITY")
        for raw_ts, ts in valid_timestamps.items()
    )


def test_replay_is_idempotent_after_crash_before_quarantine_cleanup(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_args):
        raise InterruptedError

    line = "<13>Mar 10 02:30:00 h1 app: x"
    table = EventTable(spark, f"{tmp_path}/events")
    quarantine_path = f"{tmp_path}/quarantine"
    lines = make_df(spark, make_log_line_rows(line, "junk", line, None), "log_lines")
    quarantine_rejects(lines, quarantine_path, "monday", 2024)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CommitLog, "commit_next", simulate_crash)
        replay_quarantine(quarantine_path, "monday", table, 2024)
    assert read_quarantine(spark, quarantine_path, "monday").count() == 4

    assert replay_quarantine(quarantine_path, "monday", table, 2024).isEmpty()
    assert [row.raw_line for row in table.read().collect()] == [line]
    remaining = read_quarantine(spark, quarantine_path, "monday").select(
        "line_no", "reason"
    )
    assert to_multiset(remaining) == to_multiset([(2, "no_match"), (4, "blank")])


def test_subsequent_replay_removes_recovered_lines_from_quarantine(spark, tmp_path):
    table = EventTable(spark, f"{tmp_path}/events")
    quarantine_path = f"{tmp_path}/quarantine"
    lines = make_log_line_rows("<13>Feb 29 02:30:00 h1 app: x", "junk")
    quarantine_rejects(make_df(spark, lines, "log_lines"), quarantine_path, "a/b", 2023)
    for year, remaining_count in ((2023, 2), (2024, 1)):
        replay_quarantine(quarantine_path, "a/b", table, year)
        assert (
            read_quarantine(spark, quarantine_path, "a/b").count()
            == remaining_count
            == 2 - table.read().count()
        )


def test_tailer_emits_new_lines_exactly_once(spark, tmp_path):
    snapshots = [
        ["a", None],
        ["a", None],
        ["a", None, "b"],
        ["a", "", "b"],
        ["a"],
        ["z"],
        [],
        ["z"],
    ]
    file_defaults = {"host": "h1", "size_bytes": 1}
    files = [
        file_defaults
        | {"file_id": n, "path": f"{n}/log", "collected_at": at(hours=9 * n)}
        for n in range(len(snapshots))
    ]
    rows = [
        row
        for n, snapshot in enumerate(snapshots)
        for row in make_log_line_rows(*snapshot, file_id=n)
    ]
    renumbered_rows = [
        row | {"line_no": row["line_no"] * (1 + 40_000 * row["file_id"])}
        for row in rows
    ]
    tailer = FileTailer(spark, str(tmp_path))
    lines = make_df(spark, renumbered_rows, "log_lines")

    def tail_files(file_count: int):
        new_lines = tailer.follow(
            make_df(spark, files[:file_count], "log_files"), lines
        )
        return to_multiset(new_lines.select("file_id", "line"))

    assert tail_files(3) == to_multiset([(0, "a"), (0, None), (2, "b")])
    assert tail_files(8) == to_multiset([(3, ""), (3, "b"), (5, "z"), (7, "z")])
    assert not tail_files(8) and tailer.tails().count() == 7
    assert tailer.changes().orderBy("file_id").select("kept", "change").collect() == [
        *[(0, "first"), (2, "unchanged"), (2, "grew"), (1, "altered")],
        *[(1, "altered"), (0, "replaced"), (0, "replaced"), (0, "grew")],
    ]
