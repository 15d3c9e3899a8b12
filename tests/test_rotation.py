"""Tests for renamed, copied, compressed and truncated logs. All corruption is synthetic."""

import gzip
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from fleetlog.cli import main
from fleetlog.plans.run_log import RunLog
from fleetlog.sources import task_files
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.log_files import LogFiles
from tests.support import to_multiset, write_log

A, B, C, D = (f"Mar 10 02:30:00 h1 app[1]: {text}" for text in "abcd")
LARGE_LOG_LINES = [
    f"Mar 10 02:30:00 h1 app[1]: {Random(n).randbytes(100).hex()}" for n in range(3000)
]


@pytest.fixture
def table(spark, tmp_path) -> EventTable:
    return EventTable(spark, str(tmp_path / "events"))


def encode_lines(*lines: str) -> bytes:
    return "".join(f"{line}\n" for line in lines).encode()


def with_offsets(lines: list[str]) -> list[tuple]:
    offsets = accumulate((len(line) + 1 for line in lines), initial=0)
    return [("syslog", offset, line.encode()) for line, offset in zip(lines, offsets)]


def test_run_deduplicates_lines_across_rotated_files(table, tmp_path):
    write_log(tmp_path / "logs" / "syslog", B, C)
    (tmp_path / "logs" / "syslog.2.gz").write_bytes(gzip.compress(encode_lines(A, B)))
    path_args = ["--table", table.location, "--reports", f"{tmp_path}/reports"]
    main(
        [
            "run",
            *path_args,
            "--logs",
            f"{tmp_path}/logs",
            "--load-only",
            "--merge-rotated",
        ]
    )
    stored = table.read().select("source_file", "raw_line")
    assert to_multiset(stored) == to_multiset(("syslog", line) for line in (A, B, C))
    latest_run = RunLog(table).latest().orderBy("location")
    assert latest_run.select("inserted", "duplicates").collect() == [(2, 0), (1, 1)]


def test_intact_files_skip_truncation_check(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(task_files, "mark_cut_off")
    (tmp_path / "syslog.gz").write_bytes(gzip.compress(encode_lines(A)))
    assert LogFiles(spark, [str(tmp_path)]).feed(lambda lines: lines.count()) == 1
