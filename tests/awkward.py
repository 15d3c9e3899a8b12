"""Edge-case input tables for query tests.

A small set of hosts, accounts and IP addresses is combined with timestamps exactly on, and one
second off, the query thresholds, around midnight and in the daylight saving gap. All names,
addresses and malformed text are synthetic.
"""

from datetime import datetime, timedelta
from random import Random

from fleetlog.operators.multiline import BLOCK_LINES
from tests.support import at, event

HOSTS = ["h1", "h2", "h3", "H1", "h4", "kernel:", "", "<b>../é😀"]
FILE_NAMES = [
    "syslog",
    "auth.log",
    "a b+c%20.log",
    "_app.log",
    ".log",
    "app:1",
    "x.gz",
    "[é]*{1}",
]

_IP_ADDRESSES = [
    "192.0.2.1",
    "192.0.2.10",
    "192.0.2.2",
    "2001:db8::1",
    "10.0.0.1",
    "10.0.0.2",
]
_ACCOUNTS = ["root", "Root", "ops", "", "a from b", "from", "ünï"]
_UNITS = ["web", "Web", "db", "a.service", ""]
_OFFSETS = [0, 0, 1, 299, 300, 301, 599, 600, 601, 900, 1200]
_BASE_TIMESTAMPS = [
    at(hours=23, minutes=55),
    at(hours=26, minutes=20),
    at(hours=47, minutes=50),
]

_MESSAGES = {
    "auth": [
        *["Failed password for {account} from {address} port 22"] * 6,
        "INVALID USER {account}  from  {address}",
        "pam: authentication failure for {account} from {address} from",
        "from {address} failed password",
        "Failed password for {account}\tfrom\t{address}",
        "Failed password for {account} From {address}",
        *["Accepted key for {account} from {address} port 22"] * 2,
        "accepted key for {account} from {address}",
        "Accepted invalid user {account} from {address}",
        "session opened for user {account} by x",
        "session closed for user {account}",
        "session closed for user x, session opened for user {account}",
        "Session Opened for user {account}",
    ],
    "service": [
        *["Started {unit}.service"] * 3,
        "Stopped {unit}.service, db.service",
        "FAILED TO START {unit}.service (code 1)",
        "Restart queued for {unit}.service",
        "stopped and restarted {unit}.service",
        "worker restarted",
        "link 5 up",
    ],
    "memory": [
        "Out of memory: Killed process 12 ({unit}) holding {size} kB",
        "KILLED PROCESS 7 ({unit})",
        "killed process x (no) killed process 1 (db) holding 1234567890123 kB",
        "killed process 1 (web) and killed process 2 (db) holding 5 kB",
        "room  4/b is free",
    ],
    "general": [
        "",
        "hello",
        "error-page 100% full",
        "<script>&é😀" * 12,
        "terror; Error",
        "a_b  ٣ /",
    ],
}

_NBSP = "\N{NO-BREAK SPACE}"
_WIDE = "\N{IDEOGRAPHIC SPACE}"
_SEPARATOR = "\N{LINE SEPARATOR}"
_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

_TIMESTAMPS = [
    *["Mar 10 02:30:00", "Mar  9 23:59:59", "Dec 31 23:00:00", "Jan 01 00:00:00"] * 3,
    *["Feb 29 01:02:03", "Feb 30 01:02:03", "mar 5 01:02:03", f"Mär{_NBSP}5\t01:02:03"],
    *[
        "Mar 10 24:00:00",
        "Mar 10 23:59:60",
        "Mar 0 01:02:03",
        "Mar ٣ 01:02:03",
        "1_3 4 01:60:03",
    ],
    *[" Mar 10 01:02:03", f"{_BOM}Mar 10 01:02:03", "Mar" + " " * 30 + "10 01:02:03"],
]
_SENDERS = [
    *["h1 sshd[7]:", "h2 kernel:", "H1 my app [007]:"] * 3,
    *[
        "sshd[1]: error:",
        "h1  :",
        "h1 :",
        "h1 a]b[2147483648]:",
        "h1 app[x]:",
        "h1 app[]:",
        "h1",
    ],
    f"h1{_WIDE}SuperVisor{_NBSP}[2147483647]:",
]
_BODIES = [
    *[
        " hello",
        " Failed password for root",
        " room has 0 ERRORS",
        "\tWarning: denied\t",
    ]
    * 2,
    *[
        "",
        " ",
        "  ",
        "tight",
        " hello ",
        f" a{_SEPARATOR}b\x85",
        " \x1cx\x00",
        " worker restarted",
    ],
    *[
        " " + "😀" * 2000,
        " " + "😀" * 2000 + " fatal",
        " last message repeated 3 times",
    ],
]
_OTHER_LINES = [
    *[None, "", " \t", _WIDE, f" {_NBSP}", "-- MARK --"],
    *["\tat a.b(C.java:1)", "  caused by: x"] * 4,
    *[
        f"Mar 10 01:02:03 h1 last message repeated {n} times"
        for n in (1, "007", 10**9 - 1, 10**9)
    ],
    "x last message repeated 2 times\x85",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    lines = _generate_lines(rng)
    existing_events = [
        event(
            at(days=-40),
            source_file=row["source_file"],
            raw_line=(row["line"] or "")[:2000],
        )
        for row in rng.choices(lines, k=60)
    ]
    events = [
        *_generate_clustered_events(rng),
        *_generate_hourly_events(rng),
        *existing_events,
    ]
    events += [_make_reingested_event(rng, row) for row in rng.choices(events, k=150)]
    events += _generate_root_commands(Random(seed))
    ids = rng.sample(range(-1000, 10**6), len(events))
    return {
        "log_events": [
            row | {"id": event_id} for row, event_id in zip(events, ids, strict=True)
        ],
        "log_lines": lines,
        "log_files": _generate_files(rng),
        "log_archives": _generate_archives(rng),
        "fleet_hosts": _make_fleet_hosts(),
        "severity_reviews": [
            {"event_id": event_id, "label": rng.choice(["ERROR", "INFO", "info", None])}
            for event_id in [*rng.choices(ids, k=80), 10**7]
        ],
        "tag_rules": _make_rules(),
    }


def _skewed_choice(rng: Random, values: list[str]) -> str:
    return rng.choices(values, [0.6**rank for rank in range(len(values))])[0]


def _generate_clustered_events(rng: Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        event_type = rng.choice(
            ["auth", "auth", "auth", "service", "service", "memory", "general"]
        )
        ts = rng.choice(_BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(_OFFSETS))
        is_rare = rng.random() < 0.15
        rare_address = f"198.51.100.{rng.randrange(40)}"
        message = rng.choice(_MESSAGES[event_type]).format(
            account=f"u{rng.randrange(4)}" if is_rare else rng.choice(_ACCOUNTS),
            address=rare_address if is_rare else _skewed_choice(rng, _IP_ADDRESSES),
            unit=_skewed_choice(rng, _UNITS),
            size=rng.choice([1, 999_999_999_999]),
        )
        rows.append(
            event(
                ts,
                host=_skewed_choice(rng, HOSTS),
                process=_skewed_choice(
                    rng, ["sshd", "SSHD", "", "db.service", "a:1", "ｚ", "😀"]
                ),
                pid=rng.choice([None, 0, 7]),
                message=message,
                severity=rng.choice(["ERROR", "WARN", "SECURITY", "INFO"]),
                event_type=event_type if rng.random() < 0.95 else "general",
                ingested_at=ts
                + timedelta(seconds=rng.choice([-0.5, 0, 7200.5, 7201, 7e5])),
            )
        )
    return rows


def _generate_root_commands(rng: Random) -> list[dict]:
    rows = []
    sudo_messages = [
        "ran ls as root",
        "ran a\nb as root as root",
        "ran  as root",
        "ran ls as Root",
    ]
    for _ in range(200):
        ts = rng.choice(_BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(_OFFSETS))
        account, pid = rng.choice(["root", "Root", "ann"]), rng.randrange(5)
        command = {
            "process": "sudo",
            "message": f"{account} {_skewed_choice(rng, sudo_messages)}",
        }
        auth_messages = [
            f"session {verb} for user {account}" for verb in ("opened", "closed")
        ]
        auth_messages.append(
            f"Accepted key for {account} from 203.0.113.{rng.randrange(9)}"
        )
        login = {
            "process": "sshd",
            "message": rng.choice(auth_messages),
            "event_type": "auth",
        }
        rows.append(event(ts, pid=pid, **rng.choice([command, login, login])))
    return rows


def _generate_hourly_events(rng: Random) -> list[dict]:
    hourly_counts_by_host = {
        "flat": [3] * 7 + [1] + [3] * 3,
        "edges": [8, 12] * 3 + [16, 0, 0, 7, 30, 40, 2],
        "outage": [2] * 26 + [0] * 30 + [2, 2],
        "clipped": [1] * 30 + [4, 15, 60],
        "young": [5] * 5,
        "h1": [rng.choice([0, 1, 1, 2, 9]) for _ in range(200)],
        "h2": [1] * 10 + [9, 20] + [0] * 5 + [1] + [0] * 6 + [1],
        "h3": [1] * 10 + [9, 1],
    }
    return [
        event(
            at(days=-8, hours=hour),
            host=host,
            process=rng.choice(["sshd", "app", ""]),
            severity="INFO" if host == "young" else rng.choice(["ERROR", "INFO"]),
            ingested_at=at(days=10, hours=rng.randrange(3, 7)),
        )
        for host, counts in hourly_counts_by_host.items()
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]


def _make_reingested_event(rng: Random, row: dict) -> dict:
    suffix = rng.choice(["", "", ".1", ".1.2", "-20240305", "-2024030", ".1\x85"])
    ingested_at = row["ingested_at"] - timedelta(hours=rng.choice([0, 1]))
    return row | {
        "source_file": row["source_file"] + suffix,
        "ingested_at": ingested_at,
    }


def _generate_line(rng: Random) -> str | None:
    if rng.random() < 0.45:
        return rng.choice(_OTHER_LINES)
    return f"{rng.choice(_TIMESTAMPS)} {rng.choice(_SENDERS)}{rng.choice(_BODIES)}"


def _generate_lines(rng: Random) -> list[dict]:
    long_line = "Mar 10 02:30:00 h1 app: " + "x" * 2000
    pool = [
        *(_generate_line(rng) for _ in range(300)),
        *[long_line, f"{long_line} panic"] * 4,
    ]
    rows = []
    for file_id in range(-2, 18):
        line_no = 0
        name = FILE_NAMES[file_id % len(FILE_NAMES)]
        for _ in range(60):
            line_no += rng.choice([1, 1, 2, BLOCK_LINES // 2, 2 * BLOCK_LINES])
            line = rng.choice(pool)
            rows.append(
                {
                    "file_id": file_id,
                    "line_no": line_no,
                    "source_file": name,
                    "line": line,
                }
            )
    rng.shuffle(rows)
    iso_timestamps = [
        "2024-03-10T02:30:00.5+01:00",
        "<7>1999-12-31T23:59:59Z",
        "2023-02-29T00:00:00Z",
    ]
    alt_format_lines = [f"<13>{line}" for line in pool[-40:]] + [
        f"{ts} h1 su: denied" for ts in iso_timestamps
    ] * 2
    return rows + [
        {"file_id": 18, "line_no": number, "source_file": "syslog", "line": line}
        for number, line in enumerate(alt_format_lines, 1)
    ]


def _generate_files(rng: Random) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "host": rng.choice(["h1", "h2", "H1", "", None]),
            "path": f"landing/{file_id}/{FILE_NAMES[file_id % 2]}",
            "collected_at": at(hours=24, minutes=rng.randrange(400)),
            "size_bytes": rng.choice([None, 0, 10, 10]),
        }
        for file_id in range(24)
    ]


def _generate_archives(rng: Random) -> list[dict]:
    line_endings = [
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\xff\n",
        b"\xe2\x82\n",
        b"\xed\xa0\x80\r\r\n",
    ]
    pool = [(_generate_line(rng) or "").encode() for _ in range(80)]
    bom = _BOM.encode()
    contents = [
        None,
        b"",
        bom,
        bom + bom + b"x",
        b"\n",
        b"\r\n\n",
        b"\0\0",
        bom + b"\r",
    ]
    for _ in range(12):
        body = b"".join(rng.choice(pool) + rng.choice(line_endings) for _ in range(30))
        contents.append(rng.choice([b"", bom]) + body + rng.choice([b"", pool[0]]))
    modification_times = [
        datetime(2024, 1, 2),
        datetime(2024, 3, 10, 2, 30),
        datetime(2023, 12, 31),
    ]
    return [
        {
            "archive_id": 10 - index,
            "path": rng.choice(["", "old copies/h1/"])
            + FILE_NAMES[index % len(FILE_NAMES)],
            "modified_at": rng.choice(modification_times),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _make_fleet_hosts() -> list[dict]:
    hosts = [
        ("h1", "web", "north", "10.0.0.1"),
        ("h2", "web", "north", "10.0.0.2"),
        ("h3", "web", "north", "10.0.0.2"),
        ("h4", "web", None, "2001:db8::1"),
        ("", None, "unknown", None),
        ("flat", "db", "south", None),
        ("never", "db", "south", "192.0.2.2"),
    ]
    return [
        dict(zip(("host", "role", "site", "address"), row, strict=True))
        for row in hosts
    ]


def _make_rules() -> list[dict]:
    rules = [
        (5, "severity", "message", "FAILED Password", "SECURITY"),
        (-1, "severity", "message", "ÜNÏ", "NOTICE"),
        (7, "severity", "message", "failed", "ERROR"),
        (8, "severity", "message", "% full", "WARN"),
        (9, "severity", "message", "h_llo", "WARN"),
        (1, "severity", "message", "", "WARN"),
        (2, "severity", "message", None, "WARN"),
        (3, "severity", "host", "h1", "WARN"),
        (4, "colour", "message", "hello", "red"),
        (2**40, "event_type", "process", "sshd", "auth"),
        (11, "event_type", "message", " (db) ", "service"),
    ]
    fields = ("rule_id", "sets_tag", "looks_at", "keyword", "label")
    return [dict(zip(fields, rule, strict=True)) for rule in rules]
