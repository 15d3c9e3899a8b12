"""Tests with hand-computed results on small synthetic logs, mostly covering boundary cases."""

from datetime import datetime

import pytest

from fleetlog.operators import (
    collection,
    fleet,
    incidents,
    logins,
    multiline,
    noise,
    overview,
    parsing,
    patterns,
    services,
    tag_rules,
)
from tests.support import START, at, to_multiset, event, make_df, make_log_line_rows

DAY_ONE, DAY_TWO = START.date(), at(days=1).date()
BODIES = [
    "sshd[77]: Failed password for ops from 192.0.2.1",
    "sshd[78]: Invalid user guest",
    "sudo: pam_unix(sudo:auth): authentication failure",
    "kernel: Out of memory: Killed process 9",
    "systemd[1]: Failed to start cache",
    "postfix/smtpd[007]: warning: relay denied",
    "supervisord: out of memory",
    "app[0]: room has 0 errors",
]
BASE_LINE = "Mar  9 00:00:00 h1 app: boom"


def second(number: int) -> datetime:
    return at(seconds=number)


def make_message_event(event_type: str, number: int, message: str, **fields) -> dict:
    return event(second(number), event_type=event_type, message=message, **fields)


def guess(number: int, address: str = "A", account: str = "root", **fields) -> dict:
    return make_message_event(
        "auth", number, f"Failed password for {account} from {address} port 1", **fields
    )


def volume(counts: list[int], hours_apart: int = 1, **fields) -> list[dict]:
    hours = [
        step * hours_apart for step, count in enumerate(counts) for _ in range(count)
    ]
    return [event(at(hours=hour), **fields) for hour in hours]


def make_hosts_df(spark, *rows: tuple):
    fields = ("host", "site", "role")
    return make_df(
        spark, [dict(zip(fields, row, strict=False)) for row in rows], "fleet_hosts"
    )


def assert_rows_equal(result, *expected: tuple) -> None:
    assert to_multiset(result) == to_multiset(expected)


@pytest.fixture(scope="module")
def eight(spark):
    """Return the eight events parsed from ``BODIES``, one per second starting at 00:00:01."""
    lines = [f"Mar  9 00:00:0{n} h1 {body}" for n, body in enumerate(BODIES, 1)]
    return parsing.parse_lines(
        make_df(spark, make_log_line_rows(*lines), "log_lines"), 2024
    ).cache()


def test_overview_aggregates_for_sample_events(eight):
    assert_rows_equal(overview.summary(eight), (8, 4, 1, 1, second(1), second(8), 1, 7))
    assert_rows_equal(overview.health_status(eight), ("ISSUES DETECTED",))
    assert_rows_equal(
        overview.health_status(eight.where("severity = 'WARN'")), ("ALL CLEAR",)
    )
    expected_severities = [
        ("ERROR", 4, 50.0),
        ("INFO", 2, 25.0),
        ("SECURITY", 1, 12.5),
        ("WARN", 1, 12.5),
    ]
    assert overview.severity_split(eight).collect() == expected_severities
    expected_types = [("auth", 4), ("memory", 2), ("general", 1), ("service", 1)]
    assert overview.event_type_split(eight).collect() == expected_types
    expected_processes = [("app", 1), ("sshd", 1), ("sudo", 1), ("systemd", 1)]
    assert overview.noisiest_processes(eight).collect() == expected_processes
    assert_rows_equal(
        overview.failed_login_sources(eight), ("sshd", 2, second(1), second(2))
    )
    assert_rows_equal(overview.errors_by_hour(eight), (START, 4))
    assert_rows_equal(overview.hourly_volume(eight), (START, 8, 4, 1))


def test_overview_event_lists_for_sample_events(eight):
    results = [query_fn(eight).collect() for query_fn in overview.EVENT_LISTS.values()]
    assert [[row.ts.second for row in rows] for rows in results] == [
        [3, 2, 1],
        [5],
        [2],
        [8, 4],
    ]


def test_empty_input(spark):
    events = make_df(spark, [])
    assert_rows_equal(overview.summary(events), (0, 0, 0, 0, None, None, 0, 0))
    assert_rows_equal(overview.health_status(events), ("ALL CLEAR",))
    assert_rows_equal(
        noise.noise_score(events).select("available", "verdict"), (False, None)
    )


def test_ties_break_by_hour_descending_and_name_ascending(spark):
    rows = [event(at(hours=n), process=f"p{n:02}", severity="ERROR") for n in range(60)]
    events = make_df(spark, rows)
    hours_desc = [at(hours=n) for n in reversed(range(60))]
    assert [
        row.hour for row in overview.errors_by_hour(events).collect()
    ] == hours_desc[:24]
    assert [row.hour for row in overview.hourly_volume(events).collect()] == hours_desc[
        :48
    ]
    assert overview.noisiest_processes(events).collect() == [
        (f"p{n:02}", 1) for n in range(10)
    ]


def test_account_and_address_are_split_on_last_from_keyword(spark):
    rows = [
        guess(0),
        guess(0),
        guess(5, account="a from b", host="h2"),
        guess(9, "B", "Root"),
    ]
    events = make_df(
        spark,
        [
            *rows,
            guess(86_400, "B"),
            make_message_event("auth", 1, "Invalid user x from"),
        ],
    )
    assert_rows_equal(
        logins.failed_logins_by_address(events),
        ("A", 3, 2, 2, second(0), second(5)),
        ("B", 2, 1, 2, second(9), second(86_400)),
    )
    assert_rows_equal(
        logins.targeted_accounts(events, limit=2),
        (DAY_ONE, 1, "root", 2, 1, 1),
        (DAY_ONE, 2, "Root", 1, 1, 1),
        (DAY_TWO, 1, "root", 1, 1, 1),
    )


def test_burst_allows_gap_of_300_seconds_but_not_301(spark):
    rows = [guess(300 * n, account=f"u{n % 2}") for n in range(5)] + [guess(1501)] * 4
    bursts = logins.brute_force_bursts(make_df(spark, rows))
    assert_rows_equal(bursts, ("h1", "A", START, second(1200), 5, 2))


def test_ten_minute_failed_login_lookback_includes_both_bounds(spark):
    accepted = [
        make_message_event("auth", n, "Accepted key for ops from A") for n in (600, 601)
    ]
    rows = [*accepted, *map(guess, (-1, 0, 0, 300, 600, 600)), guess(599, "B")]
    suspicious_logins = logins.login_after_failures(make_df(spark, rows))
    assert_rows_equal(suspicious_logins, (1, second(600), "h1", "A", "ops", 5, START))


def test_reused_pid_leaves_earlier_session_open(spark):
    actions = [
        (0, "closed"),
        (10, "opened"),
        (20, "opened"),
        (20, "closed"),
        (30, "opened"),
    ]
    actions += [(90_000, "closed"), (90_001, "closed")]
    rows = [
        make_message_event("auth", n, f"session {action} for user u{n} by x", pid=7)
        for n, action in actions
    ]
    assert_rows_equal(
        logins.login_sessions(make_df(spark, rows)).drop("host", "process", "pid"),
        (second(10), "u10", None, None),
        (second(20), "u20", second(20), 0),
        (second(30), "u30", second(90_000), 89_970),
    )


def test_five_state_changes_count_as_flapping_within_600_seconds_but_not_601(spark):
    rows = [
        make_message_event("service", n, "Started a.service")
        for n in (0, 1, 2, 3, 2000)
    ]
    rows += [make_message_event("service", 600, "Failed to start a.service")]
    rows += [
        make_message_event("service", n, "Stopped b.service")
        for n in (0, 1, 1, 2, 3, 601)
    ]
    flapping = services.flapping_services(make_df(spark, rows))
    assert_rows_equal(flapping, ("h1", "a.service", 6, 1, 5, second(600)))


def test_stop_and_start_in_same_second_is_zero_duration_outage(spark):
    actions = [(0, "Started"), (5, "Started"), (5, "Stopped"), (10, "Stopped")]
    actions += [
        (20, "Failed to start"),
        (30, "Started"),
        (40, "Stopped"),
        (50, "Restart queued for"),
    ]
    rows = [
        make_message_event("service", n, f"{action} a.service") for n, action in actions
    ]
    assert_rows_equal(
        services.service_downtime(make_df(spark, rows)).drop("host", "unit"),
        (second(5), second(5), 0),
        (second(10), second(30), 20),
        (second(40), None, None),
    )


def test_service_failure_lookback_includes_start_and_excludes_end(spark):
    failure = make_message_event("service", 0, "Failed to start a")
    rows = [
        make_message_event("memory", n, "oom", severity="ERROR")
        for n in (-601, -600, 0)
    ]
    rows += [
        make_message_event("general", -1, "x", severity="ERROR"),
        make_message_event("memory", -1, "oom", host="h2"),
    ]
    contexts = services.service_failure_context(make_df(spark, [failure, *rows]))
    assert_rows_equal(
        contexts, (1, START, "h1", "Failed to start a", 2, 1, second(-600))
    )


def test_oom_kills_are_deduplicated_and_memory_size_is_optional(spark):
    rows = [
        make_message_event("memory", 0, "Killed process 1 (db) holding 10 kB")
    ] * 2 + [
        make_message_event(
            "memory", 1, "KILLED PROCESS 2 (db) holding 15 kB", host="h2"
        ),
        make_message_event("memory", 2, "killed process 3 (db)"),
        make_message_event("memory", 3, "Killed process 4 (DB) holding lots"),
    ]
    assert_rows_equal(
        services.memory_kill_victims(make_df(spark, rows)),
        ("db", 3, 2, 15, 12.5, START, second(2)),
        ("DB", 1, 1, None, None, second(3), second(3)),
    )


def test_signals_600_seconds_apart_are_one_incident(spark):
    rows = [guess(n, severity="ERROR") for n in (0, 100, 200, 300, 400)]
    rows += [
        make_message_event("auth", 50, "Accepted key for ops from A"),
        make_message_event("general", 1001, "between"),
    ]
    rows += [make_message_event("memory", 1000, "Killed process 1 (db)")] * 2
    rows += [
        make_message_event("service", 1601, "Failed to start db", severity="ERROR"),
        event(second(-1)),
    ]
    signal_types = ["brute force", "error burst", "memory kill"]
    assert_rows_equal(
        incidents.host_incidents(make_df(spark, rows)),
        ("h1", START, second(1000), 3, signal_types, "brute force", 8, 5),
        ("h1", second(1601), second(1601), 1, ["failed start"], "failed start", 1, 1),
    )


def test_volume_spike_is_attributed_by_excess_over_baseline_not_raw_count(spark):
    rows = volume([10] * 5 + [11], process="busy") + volume(
        [1, 0, 0, 0, 0, 4], process="new"
    )
    causes = noise.loud_hour_causes(make_df(spark, rows))
    assert_rows_equal(causes, ("h1", at(hours=5), 15, "new", 4, 3.8))


def test_hour_without_events_ends_high_volume_episode(spark):
    events = make_df(spark, volume([1, 1, 1, 1, 1, 7, 7, 0, 50]))
    assert_rows_equal(
        noise.loud_episodes(events),
        ("h1", at(hours=5), at(hours=6), 2, 14, 7),
        ("h1", at(hours=8), at(hours=8), 1, 50, 50),
    )


def test_site_wide_spike_requires_at_least_20_percent_of_hosts(spark):
    hosts = [
        (f"{site}{n}", n)
        for site, size in (("x", 10), ("listed", 11))
        for n in range(size)
    ]
    rows = [
        row
        for host, n in hosts
        for row in volume([1] * 5 + [3 if n < 2 else 1], host=host)
    ]
    inventory = make_hosts_df(
        spark, *((f"listed{n}", "north") for n in range(11)), ("x0", None)
    )
    spikes = noise.site_wide_loud_hours(make_df(spark, rows), inventory)
    assert_rows_equal(spikes, ("unknown", at(hours=5), 10, 2, 0.2, 6))


def test_seasonal_baseline_uses_same_hour_of_previous_days(spark):
    rows = volume([1, 1, 1, 1, 6, 8], hours_apart=24) + [event(at(hours=119))] * 30
    scored = noise.noise_by_hour_of_day(make_df(spark, rows))
    assert_rows_equal(
        scored, ("h1", at(days=5), 8, 2.0, 2.0, 3.0, "a bit louder than usual")
    )


def test_error_spike_must_exceed_three_standard_deviations(spark):
    series = {
        "at": [1, 1, 1, 1, 6, 8],
        "over": [1, 1, 1, 1, 6, 9],
        "rise": [2] * 5 + [3],
    }
    series["drop"] = [2] * 5 + [1]
    rows = [
        row
        for name, c in series.items()
        for row in volume(c, process=name, severity="ERROR")
    ]
    assert_rows_equal(
        noise.error_spikes_by_process(make_df(spark, rows)),
        ("over", at(hours=5), 9, 2.0, 2.0, 3.5),
        ("rise", at(hours=5), 3, 2.0, 0.0, None),
    )


def test_stack_traces_and_repeat_notices_span_boundary_at_line_65536(spark):
    format_notice = "Mar  9 00:00:01 h1 last message repeated {} times".format
    texts = {
        1: format_notice(9),
        65_534: BASE_LINE,
        65_535: " at a",
        65_536: "\tat b",
        200_000: " at c",
    }
    texts |= {
        200_001: " ",
        200_002: " orphan",
        200_003: format_notice(3),
        400_000: format_notice("004"),
    }
    rows = [
        make_log_line_rows(text)[0] | {"line_no": line_no}
        for line_no, text in texts.items()
    ]
    lines = make_df(
        spark,
        rows + make_log_line_rows(" other", format_notice(1), file_id=2),
        "log_lines",
    )
    parent_event = (1, 65_534, START, "h1", "app", "boom")
    assert_rows_equal(
        multiline.stitch_multiline_events(lines, 2024),
        (*parent_event, 3, " at a\n\tat b\n at c"),
    )
    assert_rows_equal(
        multiline.suppressed_repeat_counts(lines, 2024), (*parent_event, 2, 7)
    )


def test_coverage_includes_inventory_and_unlisted_hosts(spark):
    files = [
        {
            "file_id": n,
            "host": host,
            "path": "p",
            "collected_at": at(hours=n),
            "size_bytes": size,
        }
        for n, (host, size) in enumerate(
            [("h1", 9), ("h1", 0), ("h1", None), (None, 5)], 1
        )
    ]
    lines = make_log_line_rows(BASE_LINE, BASE_LINE, None, "junk") + make_log_line_rows(
        BASE_LINE, file_id=99
    )
    tables = make_df(spark, files, "log_files"), make_df(spark, lines, "log_lines")
    assert_rows_equal(
        collection.collection_coverage(
            *tables, make_hosts_df(spark, ("h1",), ("h2",)), 2024
        ),
        ("h1", True, 3, 1, 1, at(hours=2), 4, 2),
        ("h2", True, 0, 0, 0, None, 0, 0),
        (None, False, 1, 0, 0, at(hours=4), 0, 0),
    )


def test_ingest_lag_rounds_down_and_exactly_two_hours_is_not_late(spark):
    rows = [event(ingested_at=at(seconds=lag)) for lag in (-0.5, 0.5, 7200.9, 7201)]
    assert_rows_equal(
        collection.ingest_lag(make_df(spark, rows)), ("h1", 4, 1, 1, 0, 7201, 7201)
    )


def test_keyword_audit_flags_substring_match_only_without_whole_word_match(spark):
    rows = [
        event(message=text, process="Supervisor")
        for text in ("Room", "room OOM", "1oom_")
    ]
    audit = tag_rules.keyword_match_audit(make_df(spark, rows)).collect()
    assert len(audit) == 29
    matched_rows = [row for row in audit if row.events]
    assert_rows_equal(matched_rows, ("oom", "message", 3, 1), ("su", "process", 3, 3))


def test_severity_rollup_aggregates_at_every_level(spark):
    rows = [event(severity="WARN"), event(host="h2", severity="SECURITY")]
    inventory = make_hosts_df(spark, ("h1", "north", "web"), ("h2", "north", None))
    healthy = (1, 1, 0, 1, 0, "ALL CLEAR")
    unhealthy = (1, 1, 0, 0, 1, "ISSUES DETECTED")
    assert_rows_equal(
        fleet.fleet_severity_rollup(make_df(spark, rows), inventory),
        ("host", "north", "web", "h1", *healthy),
        ("host", "north", "unknown", "h2", *unhealthy),
        ("role", "north", "web", None, *healthy),
        ("role", "north", "unknown", None, *unhealthy),
        ("site", "north", None, None, 2, 2, 0, 1, 1, "ISSUES DETECTED"),
        ("fleet", None, None, None, 2, 2, 0, 1, 1, "ISSUES DETECTED"),
    )


def test_peers_with_equal_error_rates_have_same_rank(spark):
    host_severities = {
        "a": ["ERROR"],
        "b": ["ERROR"] * 2,
        "c": ["ERROR", "INFO"],
        "d": ["WARN"],
    }
    host_severities["unlisted"] = ["ERROR"]
    rows = [
        event(host=host, severity=level)
        for host, levels in host_severities.items()
        for level in levels
    ]
    inventory = make_hosts_df(spark, *((host, None, "web") for host in "abcd"))
    assert_rows_equal(
        fleet.error_share_against_peers(make_df(spark, rows), inventory).drop(
            "event_date", "role"
        ),
        ("a", 1, 1, 1.0, 4, 0.75, 1),
        ("b", 2, 2, 1.0, 4, 0.75, 1),
        ("c", 2, 1, 0.5, 4, 0.75, 3),
        ("d", 1, 0, 0.0, 4, 0.75, 4),
    )


def test_error_trend_looks_back_exactly_seven_days(spark):
    events = make_df(
        spark, volume([7, 0, 0, 0, 0, 0, 0, 14, 1], hours_apart=24, severity="ERROR")
    )
    assert_rows_equal(
        patterns.daily_error_trend(events).drop("process", "total"),
        (DAY_ONE, 7, 0, 0.0, None),
        (at(days=7).date(), 14, 7, 1.0, 14.0),
        (at(days=8).date(), 1, 0, 2.0, 0.5),
    )


def test_templates_mask_whole_tokens_and_preserve_case_and_whitespace(spark):
    history = [
        event(message="read  /a 1x"),
        make_message_event("general", 5, "read  7 b/", severity="ERROR"),
    ]
    templates = patterns.extract_message_templates(make_df(spark, history))
    assert_rows_equal(templates, ("app", "read  <*> <*>", 2, 1, 1, START, second(5)))
    new_rows = [
        event(message="read  8 9"),
        *(event(message="Read  1 2", host=host) for host in "ba"),
    ]
    new_templates = patterns.find_new_message_templates(
        make_df(spark, new_rows), make_df(spark, history)
    )
    assert_rows_equal(new_templates, ("app", "Read  <*> <*>", 2, 0, 2, START, "a"))
