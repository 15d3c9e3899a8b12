"""Tests for the streaming noise history: incremental updates, partition pruning and alerts."""

from pathlib import Path
from random import Random

import pytest

from fleetlog.functions.scoring import STRONG_SPIKE, NORMAL
from fleetlog.operators.noise import noise_history
from fleetlog.streaming.history import NoiseHistory
from tests.support import at, to_multiset, event, make_df


@pytest.fixture
def view(spark, tmp_path) -> NoiseHistory:
    return NoiseHistory(spark, str(tmp_path / "view"))


def test_incremental_scores_and_alerts_match_full_recompute(spark, view):
    rng, published_rows = Random(0), []
    history = [
        event(at(hours=hour), host=f"every {step}")
        for step in (1, 5, 24, 61)
        for hour in range(0, 60 * step, step)
        for _ in range(rng.choice([1, 2, 2, 9]))
    ]
    late_rows = [
        event(at(hours=30 * step), host=f"every {step}") for step in (1, 5, 24, 61)
    ] * 40
    for batch_id, rows in enumerate(
        [history, [], [*late_rows, event(at(days=-9), host="every 5")]]
    ):
        view.publish(make_df(spark, rows), batch_id)
        published_rows += rows
        assert to_multiset(view.read()) == to_multiset(
            noise_history(make_df(spark, published_rows), ["host"])
        )

    latest_verdicts = {
        (row.host, row.hour): row.verdict for row in sorted(view.alerts().collect())
    }
    anomalies = view.read().where(f"verdict != '{NORMAL}'").collect()
    assert {
        key: verdict for key, verdict in latest_verdicts.items() if verdict != NORMAL
    } == {(row.host, row.hour): row.verdict for row in anomalies}


def test_late_data_retracts_alert_once_and_skips_unaffected_partitions(
    spark, view, monkeypatch
):
    hourly_rows = [event(at(hours=hour)) for hour in range(24 * 9)]
    late_row = event(at(hours=100))
    view.publish(
        make_df(
            spark, [*hourly_rows, *(row for row in hourly_rows if row != late_row)]
        ),
        0,
    )
    initial_alerts = view.alerts().select("hour", "change", "verdict").collect()
    assert initial_alerts == [(late_row["ts"], "raised", STRONG_SPIKE)]

    affected_partitions = {f"state_date={at(days=day).date()}" for day in (3, 4, 5)}
    score_files = Path(view.location, "scores").rglob("*.parquet")
    unaffected_files = {
        file: file.read_bytes()
        for file in score_files
        if file.parts[-3] not in affected_partitions
    }
    for file in unaffected_files:
        file.write_bytes(b"made up, so that opening the file would fail")

    def simulate_crash(*_args) -> None:
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(view._scores, "upsert", simulate_crash)
        view.publish(make_df(spark, [late_row]), 1)
    for _ in range(2):
        view.publish(make_df(spark, [late_row]), 1)
    for file, content in unaffected_files.items():
        file.write_bytes(content)

    new_alerts = view.alerts(after_batch=0).select(
        "hour", "change", "earlier_verdict", "verdict"
    )
    assert new_alerts.collect() == [(late_row["ts"], "withdrew", STRONG_SPIKE, NORMAL)]
    assert unaffected_files and to_multiset(view.read()) == to_multiset(
        noise_history(make_df(spark, hourly_rows * 2), ["host"])
    )
    assert view.alerts(after_batch=1).isEmpty()
