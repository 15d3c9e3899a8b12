"""Evaluate the models on holdout data and on synthetic data with known patterns."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlog.functions.clock import timestamp_ntz_literal
from fleetlog.functions.tags import EVENT_TYPES, SEVERITIES
from fleetlog.learning.forecast import forecast_volume
from fleetlog.learning.host_groups import cluster_hosts
from fleetlog.learning.severity import (
    SeverityModel,
    load_holdout_agreement,
    train_severity_model,
)
from fleetlog.learning.templates import assign_templates, mine_templates
from fleetlog.queries import estimates
from fleetlog.queries.estimates import FORECAST_START, SEVERITY_HOLDOUT_START
from fleetlog.sources.tables import read_events
from tests.support import at, to_multiset, event, make_df, read_rows, write_tables

# Synthetic user and resource names.
NAMES = ["".join(parts) for parts in product("bdklm", "aeiou", "nrst")]


def test_severity_model_outperforms_keyword_rules_on_holdout(spark, sample):
    result = {
        row.id: row for row in estimates.learned_severity(spark, sample).collect()
    }
    events = read_rows(sample, "log_events")
    assert set(result) == {
        row["id"] for row in events if row["ts"] >= SEVERITY_HOLDOUT_START
    }
    holdout = [
        (result[row["event_id"]], row["label"])
        for row in read_rows(sample, "severity_reviews")
        if row["event_id"] in result and row["label"] in SEVERITIES
    ]
    accuracy = np.mean([row.predicted == label for row, label in holdout])
    assert accuracy >= 0.88
    assert accuracy > np.mean([row.severity == label for row, label in holdout])


def test_holdout_labels_are_used_only_for_evaluation(spark, tmp_path):
    messages = ["disk on fire", "all is well"]
    events = make_df(
        spark, [event(at(days=day), message=m) for day in (0, 2) for m in messages]
    )
    labels = [
        (1, "ERROR"),
        (1, "ERROR"),
        (1, "WARN"),
        (2, "INFO"),
        (4, "INFO"),
        *[(3, "WARN")] * 9,
    ]
    reviews = make_df(
        spark, [{"event_id": i, "label": tag} for i, tag in labels], "severity_reviews"
    )
    train_severity_model(events, reviews, at(days=1), str(tmp_path))

    predictions = SeverityModel.load(spark, str(tmp_path)).predict(events).orderBy("id")
    assert [row.predicted for row in predictions.collect()] == ["ERROR", "INFO"] * 2
    assert to_multiset(load_holdout_agreement(spark, str(tmp_path))) == to_multiset(
        [(10, 0.1, 0.1)]
    )


def test_severity_model_learns_process_and_process_word_interactions(spark):
    labels = {("db", "tick"): "ERROR", ("web", "tick"): "INFO", ("db", "slow"): "WARN"}
    labels |= {("web", "slow"): "INFO", ("db", "gone"): "INFO", ("web", "gone"): "WARN"}
    rows = [
        event(process=p, message=m, severity=label) for (p, m), label in labels.items()
    ]
    events = make_df(spark, rows).withColumns(
        {"label": F.col("severity"), "weight": F.lit(200)}
    )
    assert (
        SeverityModel.fit(events).predict(events).where("predicted != label").isEmpty()
    )


def test_severity_model_defaults_to_info_without_labels(spark):
    events = make_df(spark, [event(message=text) for text in ("fatal error 5", "")])
    model = SeverityModel.fit(
        events.limit(0).withColumns({"label": F.lit(""), "weight": F.lit(1)})
    )
    assert to_multiset(model.predict(events).select("predicted")) == {("INFO",): 2}


def test_forecast_outperforms_previous_week_average(spark, large_sample):
    active_dates = defaultdict(set)
    last_week = Counter()
    actual = Counter()
    for row in read_rows(large_sample, "log_events"):
        host, ts = row["host"], row["ts"]
        actual[host, ts.replace(minute=0, second=0)] += 1
        if ts < FORECAST_START:
            active_dates[host].add(ts.date())
            last_week[host] += ts >= FORECAST_START - timedelta(days=7)
    hosts = [host for host in active_dates if len(active_dates[host]) >= 7]
    hours = [FORECAST_START + timedelta(hours=hour) for hour in range(72)]

    result = estimates.learned_volume_forecast(spark, large_sample).collect()
    expected = [(*key, actual[key]) for key in product(hosts, hours)]
    assert to_multiset(row[:3] for row in result) == to_multiset(expected)
    assert all(0 <= row.forecast < float("inf") for row in result)
    sse = sum((row.actual - row.forecast) ** 2 for row in result)
    assert sse <= 0.8 * sum(
        (row.actual - last_week[row.host] / 168) ** 2 for row in result
    )


def test_forecast_does_not_leak_future_data(spark, sample):
    events = read_events(spark, sample)
    history = events.where(F.col("ts") < timestamp_ntz_literal(FORECAST_START))
    with_future, without_future = (
        forecast_volume(df, FORECAST_START) for df in (events, history)
    )
    assert to_multiset(with_future.drop("actual")) == to_multiset(
        without_future.drop("actual")
    )


def test_forecast_seasonality_includes_earlier_weeks(spark):
    recent = [event(at(days=-day, hours=3)) for day in range(1, 8)]
    earlier = [event(at(days=-day, hours=15)) for day in range(15, 22)]
    result = forecast_volume(make_df(spark, recent + earlier), at())
    forecast = dict(result.select("hour", "forecast").collect())
    assert forecast[at(hours=3)] > forecast[at(hours=15)] > forecast[at(hours=9)] == 0


def test_forecast_is_zero_for_long_inactive_host(spark):
    events = make_df(spark, [event(at(days=-day)) for day in range(20, 27)])
    assert to_multiset(
        forecast_volume(events, at(), hours=30).select("hour", "forecast")
    ) == to_multiset((at(hours=hour), 0.0) for hour in range(30))


def test_host_clusters_are_compact_and_match_nearest_centroid(spark, large_sample):
    host_counts = defaultdict(Counter)
    for row in read_rows(large_sample, "log_events"):
        day_quarter = row["ts"].hour // 6
        host_counts[row["host"]].update(
            ["all", row["severity"], row["event_type"], day_quarter]
        )
    result = estimates.learned_host_groups(spark, large_sample).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (host, counts["all"])
        for host, counts in host_counts.items()
        if counts["all"] >= 50
    )

    features = [*SEVERITIES, *EVENT_TYPES, *range(4)]
    profiles = np.array(
        [[host_counts[r.host][key] / r.events for key in features] for r in result]
    )
    cluster_ids = np.array([row.group_id for row in result])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[cluster_ids == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(cluster_ids)), cluster_ids]
    assert [row.distance for row in result] == pytest.approx(assigned_distances)
    assert np.mean(distances.argmin(axis=1) == cluster_ids) >= 0.95
    assert (assigned_distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_identical_profiles_share_a_cluster_and_no_cluster_is_empty(spark, kinds):
    severities = [*SEVERITIES[:kinds], *[SEVERITIES[0]] * 50]
    events = [
        event(host=f"h{index}", severity=tag) for index, tag in enumerate(severities)
    ]
    result = cluster_hosts(make_df(spark, events), min_events=1).collect()
    assert {row.group_id for row in result} == set(range(kinds))
    assert {row.distance for row in result} == {0.0}


def test_templates_mask_variables_and_preserve_constant_tokens(spark):
    rng = Random(0)
    patterns = [
        "session opened for user {}",
        "session closed for user {}",
        "{} moved the ticket to {} today",
        "Started {}",
    ]
    expected = {
        pattern.format(*rng.sample(NAMES, 2)): pattern.format("<*>", "<*>")
        for pattern in patterns * 30
    }
    expected |= {
        "disk 7 is  full": "disk <*> is  full",
        "": "",
        "something rare": "something rare",
    }
    events = make_df(spark, [event(message=message) for message in expected])
    templates = mine_templates(events.where(F.col("message") != "something rare"))
    assigned = assign_templates(events, templates).select("message", "template")
    assert dict(assigned.collect()) == expected


def test_all_events_match_a_template_and_top_templates_cover_most(spark, sample):
    result = estimates.learned_message_templates(spark, sample).collect()
    events = read_rows(sample, "log_events")
    assert sorted(row.id for row in result) == sorted(row["id"] for row in events)
    for row in result:
        token_pairs = zip(row.message.split(" "), row.template.split(" "), strict=True)
        assert all(
            template_token in (token, "<*>") for token, template_token in token_pairs
        )
    top_templates = Counter(row.template_id for row in result).most_common(150)
    assert sum(count for _, count in top_templates) >= 0.9 * len(result)


def test_anomalous_event_distribution_ranks_above_volume_spike(spark, tmp_path):
    rng = Random(0)
    normal = [
        {"process": "web", "message": "served page"},
        {"process": "db", "message": "flushed"},
    ]
    anomaly = {"process": "miner", "message": "found a block", "severity": "WARN"}
    events = [
        event(at(hours=hour), **(anomaly if hour == 20 else rng.choice(normal)))
        for hour in range(48)
        for _ in range(500 if hour == 30 else 20)
    ]
    events += [
        event(at(hours=hour), host="mine", **anomaly)
        for hour in range(48)
        for _ in range(20)
    ]
    result = estimates.learned_unusual_hours(
        spark, write_tables(tmp_path, log_events=events)
    )
    first, second, *others = result.orderBy(F.desc("score")).collect()
    assert len(others) == 2 * 48 - 2
    assert first[:5] == ("h1", 1, at(hours=20), 20, True)
    assert (first.odd_process, first.odd_template) == ("miner", "found a block")
    assert first.score > 20 * second.score


def test_every_hour_is_ranked_and_short_histories_are_flagged(spark, awkward):
    hours_by_host = defaultdict(set)
    for row in read_rows(awkward, "log_events"):
        hours_by_host[row["host"]].add(row["ts"].replace(minute=0, second=0))
    ranked = estimates.learned_unusual_hours(spark, awkward)
    assert to_multiset(
        ranked.select("host", "position", "short_history")
    ) == to_multiset(
        (host, i + 1, len(hours) < 24)
        for host, hours in hours_by_host.items()
        for i in range(len(hours))
    )


@pytest.mark.parametrize("tables", ["awkward", "empty"])
@pytest.mark.parametrize(
    "query",
    [
        estimates.learned_severity,
        estimates.learned_volume_forecast,
        estimates.learned_host_groups,
        estimates.learned_message_templates,
        estimates.learned_unusual_hours,
    ],
    ids=lambda query: query.__name__,
)
def test_model_output_is_non_null_and_finite_on_edge_cases(
    spark, request, query, tables
):
    rows = query(spark, request.getfixturevalue(tables)).collect()
    assert bool(rows) == (tables == "awkward")
    values = [value for row in rows for value in row]
    assert None not in values
    assert np.isfinite([value for value in values if isinstance(value, float)]).all()
