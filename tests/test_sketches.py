"""Tests that sketch estimates stay within their error bounds of exact pure-Python results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlog.operators.sketches import frequent_messages
from fleetlog.plans.summaries import DistinctCountSketches, LineBloomFilter
from fleetlog.queries import estimates
from fleetlog.sources.tables import read_events
from tests import brute_force
from tests.support import at, to_multiset, event, make_df, read_rows


@pytest.fixture(params=["large_sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    by_date = defaultdict(list)
    for row in read_rows(folder, "log_events"):
        by_date[row["ts"].date()].append(row)
        by_date[None].append(row)
    result = estimates.approx_distinct_summary(spark, folder).collect()
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (day, len(rows)) for day, rows in by_date.items()
    )
    for row in result:
        for estimate, column in zip(
            row[2:], ("host", "process", "message"), strict=True
        ):
            exact = len({record[column] for record in by_date[row.event_date]})
            assert abs(estimate - exact) <= 0.05 * exact


def test_sketches_merge_across_loads(spark, tmp_path):
    sketches = DistinctCountSketches(spark, str(tmp_path))
    sketches.merge(1, make_df(spark, [event(message=""), event(message="a")]))
    sketches.merge(
        2, make_df(spark, [event(message="a"), event(message="b", host="h2")])
    )
    assert to_multiset(sketches.estimates()) == to_multiset(
        [(at().date(), 4, 2, 1, 3), (None, 4, 2, 1, 3)]
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    role_by_host = {
        row["host"]: row["role"] for row in read_rows(folder, "fleet_hosts")
    }
    events = read_rows(folder, "log_events")
    host_hour_counts = Counter(
        (row["host"], row["ts"].date(), row["ts"].hour) for row in events
    )
    counts_by_role = defaultdict(list)
    for (host, *_), count in host_hour_counts.items():
        counts_by_role[role_by_host.get(host) or "unknown"].append(count)
    result = estimates.approx_volume_percentiles(spark, folder).collect()
    assert sorted(row.role for row in result) == sorted(counts_by_role)
    for row in result:
        counts, size = counts_by_role[row.role], len(counts_by_role[row.role])
        assert (row.host_hours, row.max_count) == (size, max(counts))
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in counts
            assert (
                sum(count < value for count in counts) <= (quantile + 0.005) * size + 1
            )
            assert (
                sum(count <= value for count in counts) >= (quantile - 0.005) * size - 1
            )


def test_frequent_messages_includes_all_heavy_hitters_and_no_rare_messages(
    spark, folder
):
    exact = Counter(
        (row["process"], row["message"]) for row in read_rows(folder, "log_events")
    )
    total = exact.total()
    result = estimates.approx_frequent_messages(spark, folder).collect()
    assert {row[:2] for row in result} >= {
        item for item, n in exact.items() if n * 500 >= total
    }
    for row in result:
        assert exact[row[:2]] * 1000 >= total == row.total
        assert abs(row.estimate - exact[row[:2]]) * 1000 <= total


def test_frequent_messages_respects_threshold_boundaries_in_a_million_rows(spark):
    row_id = F.col("id")
    message = (
        F.when(row_id % 500 == 0, "just frequent")
        .when(row_id < 1000, "just rare")
        .otherwise(row_id.cast("string"))
    )
    events = spark.range(0, 10**6, 1, 20).withColumns(
        {"process": F.lit(""), "message": message}
    )
    (row,) = frequent_messages(events).collect()
    assert row.message == "just frequent" and abs(row.estimate - 2000) < 500


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    stored_keys = {
        (row["source_file"], row["raw_line"]) for row in read_rows(folder, "log_events")
    }
    dedup_keys = {
        (row["file_id"], row["line_no"]): (row["source_file"], row["line"][:2000])
        for row in read_rows(folder, "log_lines")
        if brute_force.parse(row["line"], 2024)
    }
    result = estimates.approx_seen_lines(spark, folder).collect()
    assert sorted(row[:2] for row in result) == sorted(dedup_keys)
    positives = {dedup_keys[row[:2]] for row in result if row.maybe_stored}
    negatives = {dedup_keys[row[:2]] for row in result if row.maybe_stored is False}
    assert positives | negatives == set(dedup_keys.values())
    assert not negatives & (stored_keys | positives)
    assert len(positives - stored_keys) <= 0.02 * len(
        set(dedup_keys.values()) - stored_keys
    )


def test_bloom_filter_uses_under_four_bytes_per_event(spark, large_sample, tmp_path):
    events = read_events(spark, large_sample)
    LineBloomFilter(spark, str(tmp_path)).rebuild(events)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 4 * events.count()
    )
