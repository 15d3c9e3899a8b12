"""Tests that the data skew helpers split large groups and still match native windows and joins."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetlog.functions.clock import DAY, HOUR, period_index, to_seconds
from fleetlog.operators import salting
from fleetlog.operators.ranking import rank_values
from fleetlog.operators.salting import (
    join_salted_lookup,
    merge_salts,
    collect_salts,
    with_group_aggregates,
)
from fleetlog.operators.search import search_with_context
from fleetlog.operators.sequences import (
    join_as_of,
    with_lag_lead,
    with_sliding_aggregates,
)
from fleetlog.queries import estimates, fleet, fleet_sql, security, security_sql
from tests.support import assert_matches_sql, at, to_multiset, event, make_df


@pytest.fixture(scope="module")
def seconds(spark):
    """Build dense and sparse time series, unique on (host, ts), with a small integer in ``pid``."""
    rng = Random(5)
    rows = [
        event(at(minutes=30 * step), host=f"h{size}", pid=rng.randrange(-20, 20))
        for size in (1, 2, 5, 30, 250)
        for step in rng.sample(range(300), size)
    ]
    return make_df(spark, rows).select("host", "ts", "pid")


@pytest.mark.parametrize("offsets", [[1], [-1], [-3, 0, 2]], ids=str)
def test_lag_lead_matches_native_window(spark, seconds, offsets):
    specs = {f"at {offset}": (F.col("pid"), offset) for offset in offsets}
    actual_df = with_lag_lead(
        seconds, ["host"], ["ts"], period_index("ts", 6 * HOUR), specs
    )
    window = Window.partitionBy("host").orderBy("ts")
    expected_cols = {
        name: F.lead(value, offset).over(window)
        for name, (value, offset) in specs.items()
    }
    assert to_multiset(actual_df) == to_multiset(seconds.withColumns(expected_cols))


@pytest.mark.parametrize(
    "span", [(-HOUR, 0), (-HOUR, -1), (0, HOUR), (-3 * DAY, DAY)], ids=str
)
def test_sliding_aggregates_match_native_range_frame(spark, seconds, span):
    window = Window.partitionBy("host").orderBy(to_seconds("ts")).rangeBetween(*span)
    actual_df = with_sliding_aggregates(seconds, ["host"], span, {"sum": F.sum("pid")})
    assert to_multiset(actual_df) == to_multiset(
        seconds.withColumn("sum", F.sum("pid").over(window))
    )


def test_as_of_join_matches_running_max(spark, seconds):
    is_marker = F.col("pid") > 17
    window = (
        Window.partitionBy("host")
        .orderBy("ts")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = seconds.select(
        "host", "ts", F.max(F.when(is_marker, F.col("ts"))).over(window)
    )
    assert to_multiset(
        join_as_of(seconds, seconds.where(is_marker), ["host"], "mark")
    ) == to_multiset(expected_df)


def test_bucketed_rank_matches_native_rank(spark, seconds):
    host_window = Window.partitionBy("host")
    ranks_df = rank_values(seconds, ["host"], "pid", F.floor(F.col("pid") / 7))
    expected_df = seconds.select(
        "host",
        "pid",
        F.rank().over(host_window.orderBy("pid")) - 1,
        F.count("*").over(host_window),
    )
    assert to_multiset(
        ranks_df.select("host", "pid", "below", "population")
    ) == to_multiset(expected_df.distinct())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, seconds, how):
    host_rows = [{"host": host, "role": "web"} for host in ("h1", "h250", "absent")]
    hosts_df = make_df(spark, host_rows, "fleet_hosts")
    actual_df = join_salted_lookup(seconds, hosts_df, ["host"], "ts", how)
    assert to_multiset(actual_df) == to_multiset(seconds.join(hosts_df, "host", how))


def test_skewed_group_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 30)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(90_000).withColumn("key", key)
    actual_df = with_group_aggregates(
        skewed_df, ["key"], {"size": F.count("*")}, spread_by="id"
    )
    assert to_multiset(actual_df.groupBy("size").count()) == to_multiset(
        [(30_000, 30_000), (1, 60_000)]
    )
    partition_sizes_df = (
        actual_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < 7_000


def test_salt_count_scales_with_partitions_only_for_hot_keys(spark, configure):
    configure("spark.sql.shuffle.partitions", 1000)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, 30_000, 1, 2).withColumn("key", key)
    partial_df = skewed_df.groupBy("key", F.col("id") % 7).agg(
        collect_salts("id", among=F.col("id") != 1)
    )
    salts_df = partial_df.groupBy("key").agg(merge_salts())
    salt_count = F.aggregate(
        F.array("salts.*"), F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    assert to_multiset(salts_df.select(salt_count)) == {
        (315,): 1,
        (1,): 19_999,
        (None,): 1,
    }

    configure("spark.sql.shuffle.partitions", 8)
    joined_df = salting.join_salted(skewed_df, salts_df, ["key"], "id")
    assert to_multiset(joined_df.select("id")) == to_multiset(
        (n,) for n in range(30_000) if n != 1
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (security.login_after_failures, security_sql.LOGIN_AFTER_FAILURES),
        (security.privileged_command_trail, security_sql.PRIVILEGED_COMMAND_TRAIL),
        (fleet.error_share_against_peers, fleet_sql.ERROR_SHARE_AGAINST_PEERS),
        (fleet.error_process_pairs, fleet_sql.ERROR_PROCESS_PAIRS),
    ],
    ids=["logins", "commands", "peers", "pairs"],
)
def test_queries_match_sql_with_many_salts(spark, awkward, monkeypatch, query, sql):
    monkeypatch.setattr(salting, "_words", lambda: 3)
    assert assert_matches_sql(query(spark, awkward), sql, awkward)


def test_templates_are_independent_of_salt_count(spark, awkward, monkeypatch):
    expected = to_multiset(estimates.learned_message_templates(spark, awkward))
    monkeypatch.setattr(salting, "_words", lambda: 3)
    assert to_multiset(estimates.learned_message_templates(spark, awkward)) == expected


@pytest.mark.parametrize("context", [0, 3])
def test_search_returns_context_rows_when_timestamps_are_identical(
    spark, configure, context
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    hits = set(Random(1).sample(range(200), 25))
    rows = [
        event(id=row_id, message="a NEEDLE" if row_id in hits else "hay")
        for row_id in range(200)
    ]
    distances = {
        row_id: min(abs(row_id - hit) for hit in hits) for row_id in range(200)
    }
    actual_df = search_with_context(make_df(spark, rows), "Needle", context).select(
        "id", "distance"
    )
    assert to_multiset(actual_df) == to_multiset(
        item for item in distances.items() if item[1] <= context
    )
