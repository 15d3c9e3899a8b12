"""Tests for interval aggregates and the root command audit trail. Names and IPs are synthetic."""

from random import Random

from pyspark.sql import functions as F

from fleetlog.operators.intervals import with_interval_aggregates
from fleetlog.operators.logins import privileged_command_trail
from tests.support import at, to_multiset, event, make_df


def test_aggregates_count_each_containing_interval_once(spark):
    rng = Random(0)
    starts = [rng.randrange(-20, 300) for _ in range(300)]
    intervals = [
        (start, rng.choice([None, start + rng.randrange(200), start]))
        for start in starts
    ]
    events_df = spark.createDataFrame(
        [(n, "k", at(seconds=n % 257)) for n in range(400)],
        "id INT, k STRING, ts TIMESTAMP_NTZ",
    )
    intervals_df = spark.createDataFrame(
        [
            ("k", at(seconds=start), None if end is None else at(seconds=end), 1, start)
            for start, end in intervals
        ],
        "k STRING, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ, n INT, start INT",
    )
    actual_df = with_interval_aggregates(
        events_df, intervals_df, ["k"], {"n": F.sum, "start": F.max}, "id"
    )
    active_starts = [
        [start for start, end in intervals if start <= n and (end is None or n <= end)]
        for n in range(257)
    ]
    assert to_multiset(actual_df.select("id", "n", "start")) == to_multiset(
        (n, len(active_starts[n % 257]), max(active_starts[n % 257]))
        for n in range(400)
    )


def test_command_is_attributed_to_latest_open_session(spark):
    def make_auth_event(second: int, pid: int, message: str) -> dict:
        return event(
            at(seconds=second),
            process="sshd",
            pid=pid,
            message=message,
            event_type="auth",
        )

    commands = [
        event(
            at(seconds=second), process="sudo", message="ann ran cat x as root as root"
        )
        for second in (-1, 0, 20, 21)
    ]
    rows = [
        *commands,
        event(process="sudo", message="ann ran  as root"),
        make_auth_event(-5, 1, "Accepted key for ann from 192.0.2.1 port 22"),
        make_auth_event(0, 1, "Accepted key for ann from 192.0.2.9 port 22"),
        make_auth_event(0, 1, "Accepted key for ann from 192.0.2.2 port 22"),
        make_auth_event(0, 1, "session opened for user ann"),
        make_auth_event(10, 2, "session opened for user ann"),
        make_auth_event(11, 2, "Accepted key for ann from 192.0.2.3 port 22"),
        make_auth_event(20, 2, "session closed for user ann"),
    ]
    trail = sorted(privileged_command_trail(make_df(spark, rows)).collect())
    assert {row.command for row in trail} == {"cat x as root"}
    assert [row[5:] for row in trail] == [
        (0, None, None, None),
        (1, 1, at(), "192.0.2.2"),
        (2, 2, at(seconds=10), None),
        (1, 1, at(), "192.0.2.2"),
    ]
