"""Tests for log line parsing and tagging. All lines, including malformed ones, are synthetic."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlog.functions.text import WHITE_SPACE
from fleetlog.operators.parsing import parse_lines, rejected_lines
from tests import brute_force
from tests.support import make_df, make_log_line_rows

LINE_PREFIX = "Jan  5 03:14:07 h1"
FIELDS = (
    "raw_line",
    "ts",
    "host",
    "process",
    "pid",
    "message",
    "severity",
    "event_type",
)


def parsed(spark, lines, *columns, year=2024) -> dict:
    """Map each successfully parsed line to a tuple of the selected column values."""
    lines = list(lines)
    events = parse_lines(make_df(spark, make_log_line_rows(*lines), "log_lines"), year)
    rows = events.select("line_no", *columns).collect()
    return {lines[line_no - 1]: tuple(values) for line_no, *values in rows}


def test_parses_process_pid_and_message(spark):
    expected = {
        f"{LINE_PREFIX} sshd[77]: Failed password": ("sshd", 77, "Failed password"),
        f"{LINE_PREFIX} sudo: pam(sudo:auth): no": ("sudo", None, "pam(sudo:auth): no"),
        f"{LINE_PREFIX} postfix/smtpd[007]: [1]: x": ("postfix/smtpd", 7, "[1]: x"),
        f"{LINE_PREFIX} app[0]: x": ("app", 0, "x"),
        f"{LINE_PREFIX} my app [12]: x": ("my app", 12, "x"),
        f"{LINE_PREFIX} app:\thello\t": ("app", None, "hello"),
        f"{LINE_PREFIX} app:  ": ("app", None, ""),
        f"{LINE_PREFIX}  : x": ("", None, "x"),
        f"{LINE_PREFIX} 12]: x": ("12]", None, "x"),
        f"{LINE_PREFIX} app[2147483647]: x": ("app", 2147483647, "x"),
        f"{LINE_PREFIX} app[99999999999]: x": ("app", None, "x"),
    }
    assert parsed(spark, expected, "process", "pid", "message") == expected


def test_parses_timestamp_and_host(spark):
    expected = {
        "Feb 29 03:14:07 h1 app: x": (datetime(2024, 2, 29, 3, 14, 7), "h1"),
        "feb  5 03:14:07 h1 app: x": (datetime(2024, 1, 5, 3, 14, 7), "h1"),
        "Dec\t31 23:59:59\th1 app: x": (datetime(2024, 12, 31, 23, 59, 59), "h1"),
        "Mar 10 02:30:00 h1 app: x": (datetime(2024, 3, 10, 2, 30), "h1"),
        "Jan  5 03:14:07 sshd[1]: error: lost": (
            datetime(2024, 1, 5, 3, 14, 7),
            "sshd[1]:",
        ),
    }
    assert parsed(spark, expected, "ts", "host") == expected


def test_tagging_uses_first_rule_with_a_substring_match(spark):
    expected = {
        f"{LINE_PREFIX} sshd: FAILED password for invalid user": ("ERROR", "auth"),
        f"{LINE_PREFIX} SSHD: Invalid user guest": ("SECURITY", "auth"),
        f"{LINE_PREFIX} kernel: Out of memory: Killed process 9": ("INFO", "memory"),
        f"{LINE_PREFIX} kernel: link up": ("INFO", "service"),
        f"{LINE_PREFIX} app: Failed to start cache": ("ERROR", "service"),
        f"{LINE_PREFIX} smtpd: warning: relay denied": ("WARN", "general"),
        f"{LINE_PREFIX} supervisord: out of memory": ("INFO", "auth"),
        f"{LINE_PREFIX} app: room has 0 errors": ("ERROR", "memory"),
        f"{LINE_PREFIX} error: sshd is fine": ("INFO", "general"),
    }
    assert parsed(spark, expected, "severity", "event_type") == expected


def test_message_is_tagged_before_truncation_to_2000_code_points(spark):
    line = f"{LINE_PREFIX} app: {'😀' * 2000} fatal"
    assert parsed(spark, [line], "severity", "message", "raw_line") == {
        line: ("ERROR", "😀" * 2000, line[:2000])
    }


def test_rejected_lines_include_rejection_reason(spark):
    lines_by_reason = {
        "blank": [None, "", " \t\N{IDEOGRAPHIC SPACE}"],
        "no_match": [
            "\tat com.example.Main.run(Main.java:10)",
            f"{LINE_PREFIX} last message repeated 3 times",
            f"{LINE_PREFIX} app:hello",
            f"{LINE_PREFIX} app: ",
            f"{LINE_PREFIX} app[main]: hello",
            f"<34>{LINE_PREFIX} app: hello",
            "2024-01-05T03:14:07+00:00 h1 app: hello",
        ],
        "bad_timestamp": [
            f"{raw_ts} h1 app: hello"
            for raw_ts in (
                "Feb 29 03:14:07",
                "Jan 0 03:14:07",
                "Jan 5 24:00:00",
                "Jan 5 23:59:60",
            )
        ],
    }
    expected = {
        line: reason for reason, lines in lines_by_reason.items() for line in lines
    }
    lines = make_df(spark, make_log_line_rows(*expected), "log_lines")
    assert (
        dict(rejected_lines(lines, 2023).select("line", "reason").collect()) == expected
    )
    assert parse_lines(lines, 2023).isEmpty()


def test_year_defaults_to_current_year(spark):
    is_current_year = F.year("ts") == F.year(F.current_date())
    assert parsed(spark, [f"{LINE_PREFIX} app: x"], is_current_year, year=None) == {
        f"{LINE_PREFIX} app: x": (True,)
    }


def test_long_whitespace_runs_parse_in_linear_time(spark):
    assert parsed(spark, [LINE_PREFIX + " " * 500_000 + "no colon"], "ts") == {}


def test_trim_characters_match_regex_whitespace_class(spark):
    characters = "".join(map(chr, range(0x3100)))
    regex_whitespace = F.regexp_replace(F.lit(characters), r"(?U)\S", "")
    assert sorted(spark.range(1).select(regex_whitespace).first()[0]) == sorted(
        WHITE_SPACE
    )


_NOISE = st.text(
    WHITE_SPACE.replace("\n", "").replace("\r", "") + "[]:09aÉ_\x1c😀", max_size=2
)
_LINE_FRAGMENTS = "Feb| |29| |23:5|9|:|59| |h| |su|[|1|]|:| |oom".split("|")


@st.composite
def damaged_lines(draw) -> str:
    fragments = list(_LINE_FRAGMENTS)
    for index in draw(st.lists(st.integers(0, len(fragments) - 1), max_size=3)):
        fragments[index] = draw(_NOISE)
    return "".join(fragments)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(damaged_lines(), min_size=100, max_size=200))
def test_malformed_line_parsing_matches_reference(spark, lines):
    expected = {
        line: fields for line in lines if (fields := brute_force.parse(line, 2024))
    }
    assert parsed(spark, lines, *FIELDS) == expected
