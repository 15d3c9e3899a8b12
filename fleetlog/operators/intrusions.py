"""Attack campaign detection and lateral movement analysis across addresses and hosts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import hour_start
from fleetlog.operators.graphs import connected_components, earliest_arrivals
from fleetlog.operators.logins import (
    login_after_failures,
    remote_failures,
    remote_logins,
)
from fleetlog.operators.salting import join_salted_lookup, with_group_aggregates
from fleetlog.sources import scratch


def attack_campaigns(events: DataFrame) -> DataFrame:
    """Group addresses that targeted the same account on the same host in the same hour.

    Each campaign is a connected component, identified by its smallest address. Addresses that share
    a target are linked to a single hub address rather than pairwise.
    """
    target_keys = ["host", "account", "hour"]
    attempts = scratch.materialize(
        remote_failures(events)
        .groupBy("host", "account", hour_start(), "address")
        .count()
    )
    edges = with_group_aggregates(
        attempts, target_keys, {"hub": F.min("address")}, "address", min_rows=2
    )
    components = connected_components(edges.select("address", "hub").toDF("a", "b"))
    members = scratch.checkpoint(
        attempts.groupBy("address")
        .agg(F.sum("count").alias("own_attempts"))
        .join(components.withColumnRenamed("node", "address"), "address", "left")
        .withColumn("component", F.coalesce("component", "address"))
    )
    aggregates = {
        "campaign": F.min("address"),
        "addresses": F.count("*"),
        "attempts": F.sum("own_attempts"),
    }
    campaigns = with_group_aggregates(
        members, ["component"], aggregates, spread_by="address"
    )
    return campaigns.select("address", *aggregates)


def intrusion_reach(events: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return the hosts reachable from likely break-ins, with the earliest arrival time for each.

    An accepted login reaches its host if it comes from the address of a host reached by then.
    Graph nodes are addresses, so an address shared by many hosts causes no join fan-out.
    """
    host_addresses = fleet.where(F.col("address").isNotNull()).select(
        "host", F.col("address").alias("node")
    )
    break_ins = scratch.checkpoint(
        login_after_failures(events).groupBy("host").agg(F.min("ts").alias("ts"))
    )
    logins = scratch.checkpoint(
        remote_logins(events)
        .where(F.col("ts") >= break_ins.agg(F.min("ts")).scalar())
        .select(F.col("address").alias("origin"), "host", "ts")
        .distinct()
    )
    origins = host_addresses.select(F.col("node").alias("origin")).distinct()
    login_key = F.struct("origin", "host", "ts")
    internal_logins = join_salted_lookup(logins, origins, ["origin"], login_key)
    hops = scratch.materialize(
        join_salted_lookup(internal_logins, host_addresses, ["host"], login_key, "left")
    )
    compromised = earliest_arrivals(
        break_ins.join(host_addresses, "host"), hops.where(F.col("node").isNotNull())
    )
    reachable_hops = join_salted_lookup(
        hops, compromised.toDF("origin", "since"), ["origin"], login_key
    ).where(F.col("ts") >= F.col("since"))
    return (
        break_ins.withColumn("broken_in", F.col("ts"))
        .unionByName(reachable_hops.select("host", "ts"), allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.min("ts").alias("reached_at"),
            F.min("ts").eqNullSafe(F.min("broken_in")).alias("direct"),
        )
    )
