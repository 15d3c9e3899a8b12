"""Comparative metrics across hosts, sites and roles.

The host inventory grows with the fleet, so it never gets a broadcast hint. Events are aggregated
per host before being joined to it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import event_date
from fleetlog.functions.tags import severity_counts, overall_status
from fleetlog.operators.overview import MOST_ERRORS, event_lists, process_errors
from fleetlog.operators.ranking import rank_values, value_at_rank
from fleetlog.operators.salting import join_salted, collect_salts, with_group_aggregates
from fleetlog.sources import scratch

UNKNOWN = "unknown"

_SHARE_BLOCKS = 1024


def with_host_attributes(
    df: DataFrame, fleet: DataFrame, *attributes: str
) -> DataFrame:
    """Add host inventory columns, using ``unknown`` for unlisted hosts and null values."""
    joined = df.join(fleet.select("host", *attributes), "host", "left")
    return joined.fillna(UNKNOWN, subset=list(attributes))


def host_recent_events(events: DataFrame) -> DataFrame:
    """Return each host's latest failed logins, service changes, and security and memory events."""
    entries = event_lists(events, by=["host"])
    return entries.select("host", "section", "position", "ts", "process", "message")


def host_noisiest_processes(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return each host's top processes by error count, with their share of the host's errors."""
    counts = process_errors(events, by=["host"])
    totals = counts.groupBy("host").agg(F.sum("errors").alias("host_errors"))
    share = (F.col("errors") / F.col("host_errors")).alias("share")
    ranked = MOST_ERRORS.numbered(counts, limit, ["host"])
    return ranked.join(totals, "host").select(
        "host", "position", "process", "errors", share
    )


def fleet_severity_rollup(events: DataFrame, fleet: DataFrame) -> DataFrame:
    """Roll up severity counts and status by host, role within a site, site, and fleet."""
    severities = ("errors", "warnings", "security")
    per_host = events.groupBy("host").agg(*severity_counts(*severities))
    level = (
        F.when(F.grouping("site") == 1, "fleet")
        .when(F.grouping("role") == 1, "site")
        .when(F.grouping("host") == 1, "role")
        .otherwise("host")
    )
    sums = [F.sum(name).alias(name) for name in ("total", *severities)]
    return (
        with_host_attributes(per_host, fleet, "site", "role")
        .rollup("site", "role", "host")
        .agg(level.alias("level"), F.count("*").alias("hosts"), *sums)
        .select("level", "site", "role", "host", "hosts", "total", *severities)
        .withColumn("status", overall_status(F.col("errors"), F.col("security")))
    )


def error_share_against_peers(events: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return each host's daily error rate, with its role's median and its rank in that role."""
    roles = fleet.where(F.col("role").isNotNull()).select("host", "role")
    daily = scratch.checkpoint(
        events.groupBy("host", event_date())
        .agg(*severity_counts("errors"))
        .join(roles, "host")
        .select("host", "event_date", "role", "total", "errors")
        .withColumn("error_share", F.col("errors") / F.col("total"))
    )
    peer_keys = ["role", "event_date"]
    block = F.floor(F.col("error_share") * _SHARE_BLOCKS)
    ranks = scratch.checkpoint(
        rank_values(daily, peer_keys, "error_share", block, collect_salts("host"))
    )
    peer_count = F.col("population")
    middle_sum = value_at_rank("error_share", peer_count / 2) + value_at_rank(
        "error_share", (peer_count + 1) / 2
    )
    ranks = with_group_aggregates(
        ranks, peer_keys, {"peer_median": middle_sum / 2}, "error_share"
    )
    return join_salted(daily, ranks, [*peer_keys, "error_share"], "host").select(
        *daily.columns,
        peer_count.alias("peers"),
        "peer_median",
        (peer_count - F.col("below") - F.col("copies") + 1).alias("peer_rank"),
    )
