"""Tests that incremental jobs scan only new data. Files they must skip are made unreadable."""

from pathlib import Path

import pytest

from fleetlog.operators import noise, overview
from fleetlog.operators.report import build_report
from fleetlog.plans import maintenance, recent
from fleetlog.plans.findings import refresh_findings
from fleetlog.queries import overview as overview_queries
from fleetlog.queries.loading import import_events
from fleetlog.sources import storage
from fleetlog.sources.event_table import EventTable
from tests.support import at, event, make_df, unreadable

A, B, C = (f"Mar 10 02:30:00 h1 app[1]: {text}" for text in "abc")


@pytest.fixture
def table(spark, tmp_path) -> EventTable:
    return EventTable(spark, str(tmp_path / "my [tables] 100%" / "log_events"))


def test_refresh_reads_only_changed_partitions_and_matches_full_rebuild(
    spark, awkward, tmp_path
):
    table = import_events(spark, awkward)
    state_dir = str(tmp_path)
    refresh_findings(table, state_dir, ["host"])
    old_batches = set(tmp_path.glob("state_date=*/batch=*"))
    table.insert(
        make_df(
            spark, [event(at(days=days), severity="SECURITY") for days in (-40, 90)]
        )
    )
    with unreadable(table.location, "2024-03-*"):
        for _ in range(2):
            findings = refresh_findings(table, state_dir, ["host"])
        reports = [sorted(findings.report(keys).collect()) for keys in ([], ["host"])]
    written_partitions = sorted(
        batch.parent.name
        for batch in set(tmp_path.glob("state_date=*/batch=*")) - old_batches
    )
    assert written_partitions == ["state_date=2024-01-29", "state_date=2024-06-07"]
    assert reports == [
        sorted(build_report(table.read(), keys).collect()) for keys in ([], ["host"])
    ]


def test_refresh_recovers_from_interruption_and_reflects_archival_and_deduplication(
    spark, table, tmp_path, monkeypatch
):
    def refresh_and_count() -> int:
        return sum(
            n
            for (n,) in refresh_findings(table, f"{tmp_path}/store")
            .totals([])
            .collect()
        )

    def raise_interrupted(*_args):
        raise InterruptedError

    table.append(
        make_df(spark, [event(at(days=-30)), event(), event(), event(at(hours=1))])
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "make_marker", raise_interrupted)
        refresh_and_count()
    assert refresh_and_count() == 4
    maintenance.archive_old_events(table)
    assert refresh_and_count() == 3
    maintenance.remove_reloaded_events(table.read(), table)
    assert refresh_and_count() == 2


def test_recent_event_queries_skip_old_partitions(spark, table):
    security_events = [
        event(at(hours=-hour), severity="SECURITY") for hour in range(0, 24 * 9, 2)
    ]
    table.append(
        make_df(spark, [*security_events, event(at(days=-50), event_type="memory")])
    )
    events_df = table.read()
    data_dir = str(Path(table.location).parent)
    full_scan_dfs = overview.recent_security_events(events_df), noise.noise_score(
        events_df
    )
    expected = [
        df.collect() for df in (*full_scan_dfs, overview.hourly_volume(events_df))
    ]
    with unreadable(table.location, "2024-0[12]-*"):
        pruned_dfs = overview_queries.recent_security_events(
            spark, data_dir
        ), recent.noise_score(table)
        assert [
            df.collect() for df in (*pruned_dfs, recent.hourly_volume(table))
        ] == expected
    assert [
        row.ts for row in overview_queries.memory_events(spark, data_dir).collect()
    ] == [at(days=-50)]
