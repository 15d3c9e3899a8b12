"""Tests for replaying stored events through streaming views in ingestion order."""

import json

import pytest

from fleetlog.cli import main
from fleetlog.functions.scoring import STRONG_SPIKE, NORMAL
from fleetlog.operators.overview import hourly_counts
from fleetlog.streaming.history import NoiseHistory
from fleetlog.streaming.replay import get_last_midnights, replay_loads
from fleetlog.streaming.volume import HourlyVolume
from tests.support import at, to_multiset, event, make_df


def test_late_data_retracts_alert_after_day_without_loads(spark, tmp_path, capsys):
    rows = [event(at(hours=hour)) for hour in [*range(9), *range(8)]]
    events = make_df(spark, [*rows, event(at(hours=8), ingested_at=at(days=2))])
    view = NoiseHistory(spark, str(tmp_path / "view"))
    assert get_last_midnights(events, 3) == [at(days=1), at(days=2), at(days=3)]
    replay_loads(view, events, get_last_midnights(events, 3))

    def get_alerts(*options: str) -> list[tuple]:
        main(["alerts", "--view", view.location, *options])
        alerts = map(json.loads, capsys.readouterr().out.splitlines())
        return [
            (alert["batch_id"], alert["change"], alert["verdict"]) for alert in alerts
        ]

    assert get_alerts() == [(0, "raised", STRONG_SPIKE), (2, "withdrew", NORMAL)]
    assert get_alerts("--after", "0") == [(2, "withdrew", NORMAL)]


def test_stateful_view_processes_each_load_once_up_to_last_cutoff(spark, tmp_path):
    rows = [event(at(hours=hour % 3), ingested_at=at(hours=hour)) for hour in range(10)]
    view = HourlyVolume(spark, str(tmp_path / "view"))
    result = replay_loads(
        view, make_df(spark, rows), [at(hours=8), at(hours=4), at(hours=4)]
    )
    assert to_multiset(result) == to_multiset(
        hourly_counts(make_df(spark, rows[:8])).select(*result.columns)
    )
    with pytest.raises(FileExistsError):
        replay_loads(view, make_df(spark, rows), [at(days=1)])
