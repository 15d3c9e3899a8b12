"""Tests for the batch log that tracks files processed by streaming ingestion."""

import os
from datetime import datetime

import pytest

from fleetlog.cli import main
from fleetlog.sources.event_table import EventTable
from tests.support import write_log

A, B, C = (f"Mar 10 02:30:00 h1 app[1]: {text}" for text in "abc")
UNSUPPORTED_FORMAT_LINE = '{"level": "info"}'


@pytest.fixture
def table(spark, tmp_path) -> EventTable:
    return EventTable(spark, str(tmp_path / "events"))


def collect_by_file_name(df, *columns: str) -> list[tuple]:
    selected_df = df.selectExpr("substring_index(location, '/', -1)", *columns)
    return sorted(map(tuple, selected_df.collect()))


def test_cli_follow_handles_year_rollover(table, tmp_path, capsys):
    lines = "Dec 31 23:59:59 h1 app: old", "Jan  1 00:00:01 h1 app: new"
    mtime = datetime(2024, 1, 2, 12).timestamp()
    os.utime(write_log(tmp_path / "landing" / "syslog", *lines), (mtime, mtime))
    checkpoint_args = ["--checkpoint", str(tmp_path / "checkpoint")]
    with pytest.raises(SystemExit, match="no checkpoint"):
        main(["followed", *checkpoint_args])

    path_args = [
        "--table",
        table.location,
        "--landing",
        str(tmp_path / "landing"),
        *checkpoint_args,
    ]
    main(["follow", *path_args, "--record", "--year-from-files"])
    years = {row.message: row.ts.year for row in table.read().collect()}
    assert years == {"old": 2023, "new": 2024}
    main(["followed", *checkpoint_args])
    assert "/landing/syslog|1|2|0|loaded|2|0|false|" in capsys.readouterr().out.replace(
        " ", ""
    )
