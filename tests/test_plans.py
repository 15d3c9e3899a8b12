"""Tests for physical plan properties that keep queries fast on large tables."""

import re

import pytest

from fleetlog.operators.dedup import count_line_occurrences
from fleetlog.queries import fleet, loading, noise, overview, security, services, upkeep
from fleetlog.sources import scratch
from fleetlog.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture
def plan_of(spark, sample, configure):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda query: physical_plan(query(spark, sample))


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(
    overview.failed_logins,
    overview.service_flaps,
    overview.recent_security_events,
    overview.memory_events,
)
def test_event_lists_push_down_filters_and_avoid_shuffle(plan_of, query):
    plan = plan_of(query)
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan
    assert re.search(r"PushedFilters: \[.*EqualTo\((severity|event_type),", plan)


@parametrize_queries(loading.parse_lines, loading.tag_lines)
def test_parsing_uses_single_regex_and_avoids_shuffle(plan_of, query):
    plan = plan_of(query)
    assert plan.count("regexp_extract") == 1 and "Exchange" not in plan


@parametrize_queries(
    noise.noise_score_by_host, noise.noise_history_by_host, noise.clipped_noise_baseline
)
def test_noise_queries_prune_columns_to_ts_and_host(plan_of, query):
    read_schemas = re.findall("ReadSchema: (.*)", plan_of(query))
    assert read_schemas == ["struct<ts:timestamp_ntz,host:string>"]


@parametrize_queries(
    fleet.host_recent_events, fleet.host_noisiest_processes, security.targeted_accounts
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query))


@parametrize_queries(
    overview.build_report,
    loading.collection_coverage,
    loading.stitch_multiline_events,
    noise.noise_alerts_zero_filled,
    noise.site_wide_loud_hours,
    noise.host_silences,
    security.login_after_failures,
    services.service_failure_context,
    fleet.error_share_against_peers,
    fleet.error_process_pairs,
    fleet.search_with_context,
    upkeep.ingest_lag,
)
def test_plan_has_no_broadcast_cartesian_product_or_python_udf(plan_of, query):
    assert not re.search("Broadcast|Cartesian|Python|InPandas|InArrow", plan_of(query))


@parametrize_queries(loading.new_events, loading.ingest_stats, loading.dedupe_lines)
def test_history_is_shuffled_as_digests_and_only_fingerprints_are_broadcast(
    plan_of, query
):
    plan = plan_of(query)
    assert re.search(
        r"Exchange hashpartitioning\(digest.*\n.*Aggregate\(keys=\[digest#\d+\]", plan
    )
    assert not re.search(r"Exchange.*raw_line|Cartesian|Python|InPandas|InArrow", plan)
    assert re.findall(r"BroadcastExchange.*\n.*Project \[(\w+)#\d+L\]", plan) == [
        "fingerprint"
    ]
    assert plan.count("BroadcastExchange") == 1


def test_line_counts_use_hash_aggregate_without_sort(spark, sample):
    plan = physical_plan(
        count_line_occurrences(read_table(spark, sample, "log_lines"), 2024)
    )
    assert "HashAggregate" in plan and "Sort" not in plan


@parametrize_queries(
    overview.build_report, overview.host_reports, overview.report_snapshots
)
def test_reports_are_built_from_two_scans(plan_of, query, monkeypatch):
    plans = []
    original_checkpoint = scratch.checkpoint

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(scratch, "checkpoint", checkpoint_spy)
    assert "log_events" not in plan_of(query)
    assert [plan.count("log_events.parquet") for plan in plans] == [1, 1]
