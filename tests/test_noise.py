"""Boundary tests for the noise score, with hand-computed expected values."""

from pyspark.sql import functions as F

from fleetlog.functions.scoring import (
    STRONG_SPIKE,
    MILD_SPIKE,
    NORMAL,
    VOLUME_DROP,
    Baseline,
    verdict,
)
from fleetlog.operators import noise
from tests.support import at, to_multiset, event, make_df

VARYING_COUNTS = [8, 12] * 3

# Hourly counts (oldest first) and the expected mean, stddev, z-score and verdict for the last hour.
CASES = {
    "too young": ([10] * 4 + [50], (None, None, None, None)),
    "flat": ([10] * 6, (10.0, 0.0, 0.0, NORMAL)),
    "flat, then a rise": ([10] * 5 + [11], (10.0, 0.0, None, STRONG_SPIKE)),
    "flat, then a drop": ([10] * 5 + [1], (10.0, 0.0, None, STRONG_SPIKE)),
    "at 1.5": ([*VARYING_COUNTS, 13], (10.0, 2.0, 1.5, NORMAL)),
    "above 1.5": ([*VARYING_COUNTS, 14], (10.0, 2.0, 2.0, MILD_SPIKE)),
    "at 3": ([*VARYING_COUNTS, 16], (10.0, 2.0, 3.0, MILD_SPIKE)),
    "above 3": ([*VARYING_COUNTS, 17], (10.0, 2.0, 3.5, STRONG_SPIKE)),
    "at -1.5": ([*VARYING_COUNTS, 7], (10.0, 2.0, -1.5, NORMAL)),
    "below -1.5": ([*VARYING_COUNTS, 6], (10.0, 2.0, -2.0, VOLUME_DROP)),
    "old spike has dropped out": (
        [1000, *VARYING_COUNTS * 4, 17],
        (10.0, 2.0, 3.5, STRONG_SPIKE),
    ),
    "silent hours are skipped": (
        [8, 0, 12, 0, 0, 8, 12, 8, 12, 0, 17],
        (10.0, 2.0, 3.5, STRONG_SPIKE),
    ),
    "halves go up": ([10, 10, 10, 11] * 2 + [10], (10.3, 0.4, -0.58, NORMAL)),
    "small machine, large rise": (
        [30, 50] * 3 + [200],
        (40.0, 10.0, 16.0, STRONG_SPIKE),
    ),
    "large machine, small rise": (
        [4800, 5200] * 3 + [5200],
        (5000.0, 200.0, 1.0, NORMAL),
    ),
}


def make_hourly_events_df(spark, counts_by_host: dict[str, list[int]]):
    rows = []
    for host, counts in counts_by_host.items():
        for hour, count in enumerate(counts):
            rows += [event(at(hours=hour), host=host)] * count
    return make_df(spark, rows)


def test_noise_score_boundary_cases(spark):
    events = make_hourly_events_df(
        spark, {name: counts for name, (counts, _) in CASES.items()}
    )
    scores = noise.noise_score(events, by=["host"]).collect()
    assert {row.host: row[-4:] for row in scores} == {
        name: case[1] for name, case in CASES.items()
    }
    available_scores = [row for row in scores if row.available]
    assert to_multiset(available_scores) <= to_multiset(
        noise.noise_history(events, by=["host"])
    )


def test_verdicts_stay_exact_for_trillions_of_events_per_hour(spark):
    scale = 10**12
    baseline = Baseline.of_array(F.lit([count * scale for count in VARYING_COUNTS]))
    verdicts = [verdict(F.lit(16 * scale + offset), baseline) for offset in (0, 1)]
    assert tuple(spark.range(1).select(verdicts).first()) == (MILD_SPIKE, STRONG_SPIKE)


def test_outage_alerts_as_volume_drop_until_baseline_adapts(spark):
    events = make_hourly_events_df(spark, {"down": VARYING_COUNTS * 4, "up": [1] * 100})
    alerts = noise.noise_alerts_zero_filled(events)
    assert to_multiset(
        alerts.select("host", "hour", "latest_count", "verdict")
    ) == to_multiset(("down", at(hours=hour), 0, VOLUME_DROP) for hour in range(24, 31))


def test_sigma_clipping_iterates_until_convergence(spark):
    counts_by_host = {
        "spiky": [1] * 30 + [4, 15, 60],
        "flat": [2] * 6,
        "young": [1] * 5,
    }
    assert to_multiset(
        noise.clipped_noise_baseline(make_hourly_events_df(spark, counts_by_host))
    ) == to_multiset([("spiky", 33, 30, 3, 1.0, 0.0), ("flat", 6, 6, 0, 2.0, 0.0)])


def test_host_silence_requires_gap_of_at_least_six_hours(spark):
    timestamps = [at(), at(hours=6, seconds=-1), at(hours=12, seconds=-1)]
    events = make_df(spark, [*map(event, timestamps), event(at(hours=30), host="h2")])
    assert to_multiset(noise.host_silences(events)) == to_multiset(
        [
            ("h1", timestamps[1], timestamps[2], 21_600),
            ("h1", timestamps[2], None, 64_801),
        ]
    )
