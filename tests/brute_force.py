"""Plain Python reference implementations of log reading and parsing, used to verify Spark results."""

import re
from datetime import datetime

from fleetlog.functions.line_format import MONTH_NAMES
from fleetlog.functions.tags import EVENT_TYPE_RULES, SEVERITY_RULES
from fleetlog.functions.text import WHITE_SPACE

_WHITESPACE_PATTERN = f"[{WHITE_SPACE}]+"
_LINE_PATTERN = re.compile(
    rf"(\w\w\w){_WHITESPACE_PATTERN}([0-9][0-9]?){_WHITESPACE_PATTERN}([0-9][0-9]):([0-9][0-9]):([0-9][0-9]){_WHITESPACE_PATTERN}"
    rf"([^{WHITE_SPACE}]+){_WHITESPACE_PATTERN}([^\[:]+)(?:\[([0-9]+)\])?:{_WHITESPACE_PATTERN}(.+)",
    re.DOTALL,
)


def split_lines(content: bytes | None) -> list[str]:
    """Decode file content as UTF-8 and split it into lines."""
    lines = re.split(
        "\r\n|\r|\n", (content or b"").decode("utf-8-sig", errors="replace")
    )
    return lines if lines[-1] else lines[:-1]


def parse_month(line: str) -> int:
    """Parse the month at the start of a line, defaulting to January."""
    return MONTH_NAMES.index(line[:3]) + 1 if line[:3] in MONTH_NAMES else 1


def parse(line: str | None, year: int) -> tuple | None:
    """Parse a line into ``(raw_line, ts, host, process, pid, message, severity, event_type)``.

    Return None if the line is malformed.
    """
    match = _LINE_PATTERN.fullmatch(line or "")
    if not match:
        return None
    _, *day_and_time, host, process, raw_pid, message = match.groups()
    try:
        ts = datetime(year, parse_month(line), *map(int, day_and_time))
    except ValueError:
        return None
    fields = {
        "process": process.strip(WHITE_SPACE),
        "message": message.strip(WHITE_SPACE),
    }

    def classify(rules, default: str) -> str:
        labels = (
            r.label
            for r in rules
            for keyword in r.keywords
            if keyword in fields[r.looks_at].lower()
        )
        return next(labels, default)

    pid = int(raw_pid) if raw_pid and int(raw_pid) < 2**31 else None
    tags = classify(SEVERITY_RULES, "INFO"), classify(EVENT_TYPE_RULES, "general")
    return (
        line[:2000],
        ts,
        host,
        fields["process"],
        pid,
        fields["message"][:2000],
        *tags,
    )


def backfill(archives: list[dict]) -> list[tuple]:
    """Return the deduplicated events of an initial load, each prefixed with its file name."""
    events_by_key = {}
    for archive in sorted(archives, key=lambda row: row["archive_id"]):
        file_name = archive["path"].rpartition("/")[2]
        modified_at = archive["modified_at"]
        for line in split_lines(archive["content"]):
            if fields := parse(
                line, modified_at.year - (parse_month(line) > modified_at.month)
            ):
                events_by_key.setdefault((file_name, fields[0]), (file_name, *fields))
    return list(events_by_key.values())
