"""Tests that streaming views converge to batch results regardless of order, batching or restarts."""

import os
import shutil
import time
from random import Random

import pytest

from fleetlog.operators.overview import hourly_counts
from fleetlog.plans.maintenance import (
    archive_old_events,
    compact_events,
    remove_reloaded_events,
)
from fleetlog.queries import live_sql, noise_sql, overview_sql
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.schemas import EVENT_SCHEMA
from fleetlog.sources.tables import read_table, stream_events
from fleetlog.streaming.alerts import ErrorBursts, FailedLoginAlerts
from fleetlog.streaming.history import NoiseHistory
from fleetlog.streaming.services import MemoryKillRecovery, ServiceState
from fleetlog.streaming.volume import HourlyVolume, NoiseMonitor, SilentHosts
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    write_event_file,
    event,
    uncommit_last_batch,
    make_df,
    read_rows,
)

REFERENCE_SQL = {
    HourlyVolume: overview_sql.HOURLY_COUNTS,
    NoiseMonitor: noise_sql.NOISE_SCORE_BY_HOST,
    NoiseHistory: noise_sql.NOISE_HISTORY_BY_HOST,
    SilentHosts: live_sql.SILENT_HOSTS,
    FailedLoginAlerts: live_sql.FAILED_LOGIN_ALERTS,
    ErrorBursts: live_sql.ERROR_BURSTS,
    ServiceState: live_sql.SERVICE_STATES,
    MemoryKillRecovery: live_sql.MEMORY_KILL_RECOVERIES,
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes one event file, restarts the view and returns its result."""

    def process_batch(view, *rows):
        if rows:
            write_event_file(tmp_path / "arrivals", rows)
        return view.catch_up(
            spark.readStream.schema(EVENT_SCHEMA).parquet(f"{tmp_path}/arrivals")
        )

    return process_batch


@pytest.mark.parametrize("kind", REFERENCE_SQL, ids=lambda view_cls: view_cls.__name__)
def test_view_matches_batch_after_reordering_restarts_and_replay(
    spark, awkward, tmp_path, feed, kind
):
    extra_args = (
        [read_table(spark, awkward, "fleet_hosts")] if kind is SilentHosts else []
    )
    view = kind(spark, str(tmp_path / "view"), *extra_args)
    rows = read_rows(awkward, "log_events")
    Random(0).shuffle(rows)

    feed(view, *rows[:1000])
    feed(view, *rows[1000:-100])
    uncommit_last_batch(tmp_path / "view" / "_checkpoint")
    assert_matches_sql(feed(view, *rows[-100:]), REFERENCE_SQL[kind], awkward)


def test_late_data_completes_fleet_baseline(spark, tmp_path, feed):
    view = HourlyVolume(spark, str(tmp_path / "view"))
    feed(view, *(event(at(hours=hour), host=f"h{hour}") for hour in range(5)))
    assert not view.noise_score().first().available
    feed(view, event(at(days=-60)))
    assert view.noise_score().select("hour", "verdict").first() == (
        at(hours=4),
        "normal range",
    )


def test_late_error_merges_two_bursts_across_midnight(spark, tmp_path, feed):
    view = ErrorBursts(spark, str(tmp_path / "view"))
    before, between, after = (
        event(at(seconds=s), severity="ERROR") for s in (-301, -1, 299)
    )
    assert feed(view, *[before, after] * 5).count() == 2
    assert to_multiset(feed(view, between)) == to_multiset(
        [("h1", before["ts"], after["ts"], 11)]
    )


def test_oom_kill_matches_earliest_restart_regardless_of_arrival_order(
    spark, tmp_path, feed
):
    view = MemoryKillRecovery(spark, str(tmp_path / "view"))
    kill_event = event(
        at(seconds=-100), event_type="memory", message="Killed process 1 (web)"
    )

    def make_start_event(seconds: int) -> dict:
        return event(
            at(seconds=seconds), event_type="service", message="Started web.service"
        )

    assert feed(view, make_start_event(501)).isEmpty()
    assert feed(view, kill_event).first().seconds is None
    assert feed(view, make_start_event(500)).first().seconds == 600
    assert feed(view, make_start_event(-80_000)).first().seconds == 600
    assert [row.seconds for row in feed(view, make_start_event(0)).collect()] == [100]


def test_host_is_marked_silent_by_batch_without_its_events(spark, tmp_path, feed):
    view = SilentHosts(
        spark, str(tmp_path / "view"), make_df(spark, [{"host": "h3"}], "fleet_hosts")
    )

    def get_states_after(*rows):
        return dict(feed(view, *rows).select("host", "state").collect())

    assert get_states_after(event()) == {"h1": "active", "h3": "never seen"}
    assert get_states_after(event(at(hours=6), host="h2"))["h1"] == "silent"


def test_monitor_keeps_streaming_across_table_compaction(spark, tmp_path):
    table = EventTable(spark, str(tmp_path / "events"))
    monitor = NoiseMonitor(spark, str(tmp_path / "view"))
    table.insert(make_df(spark, [event(at(hours=hour)) for hour in range(5)]))
    query = monitor.start(table.read_stream(), every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert not monitor.read().first().available
        compact_events(table)
        table.insert(make_df(spark, [event(at(days=-20))]))
        query.processAllAvailable()
    finally:
        query.stop()
    assert monitor.read().select("hour", "verdict").first() == (
        at(hours=4),
        "normal range",
    )
    assert to_multiset(monitor.counts.read()) == to_multiset(
        hourly_counts(table.read(), ["host"])
    )


def test_new_view_starts_from_current_snapshot_without_double_counting(spark, tmp_path):
    table = EventTable(spark, str(tmp_path / "events"))

    def refresh_counts(view_name: str):
        view = HourlyVolume(spark, str(tmp_path / view_name))
        return to_multiset(view.catch_up(table.read_stream(view.location)))

    table.append(
        make_df(spark, [event(at(days=-30)), event(), event(), event(at(hours=1))])
    )
    remove_reloaded_events(table.read(), table)
    table.append(make_df(spark, [event(at(days=-20), id=8), event(at(hours=2), id=9)]))
    archive_old_events(table)
    table.append(make_df(spark, [event(at(days=-10), id=10)]))
    assert table.read().count() == 4
    assert refresh_counts("early") == to_multiset(hourly_counts(table.read()))

    compact_events(table)
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    table.append(make_df(spark, [event(id=11)]))
    assert (
        refresh_counts("early")
        == refresh_counts("late")
        == to_multiset(hourly_counts(table.read()))
    )


def test_stream_processes_file_with_nine_day_old_mtime(spark, tmp_path):
    view = HourlyVolume(spark, str(tmp_path / "view"))
    events_dir = tmp_path / "log_events.parquet"
    write_event_file(events_dir, [event()])
    query = view.start(stream_events(spark, str(tmp_path)), every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_event_file(tmp_path / "late", [event()])
        (late_file,) = (tmp_path / "late").iterdir()
        os.utime(late_file, (time.time() - 9 * 86_400,) * 2)
        late_file.rename(events_dir / late_file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert view.read().first().total == 2
