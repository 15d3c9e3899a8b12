"""Correlation of five alarm types into a single list of incidents per host."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import HOUR, MINUTE, period_index
from fleetlog.functions.messages import (
    is_accepted_login,
    is_failed_login,
    is_failed_start,
)
from fleetlog.functions.tags import has_severity, has_type, severity_counts
from fleetlog.operators.logins import brute_force_bursts, login_after_failures
from fleetlog.operators.overview import time_range_aggregates
from fleetlog.operators.sequences import with_burst_start
from fleetlog.operators.services import memory_kills
from fleetlog.sources import scratch


def error_bursts(
    events: DataFrame, gap: int = 5 * MINUTE, min_errors: int = 5
) -> DataFrame:
    """Find bursts of errors per host, with consecutive errors at most ``gap`` seconds apart."""
    periods = (
        events.where(has_severity("ERROR"))
        .groupBy("host", period_index("ts", gap))
        .agg(*time_range_aggregates(), F.count("*").alias("errors"))
    )
    return _merge_intervals(periods, gap, F.sum("errors").alias("errors")).where(
        f"errors >= {min_errors}"
    )


def alarm_signals(events: DataFrame) -> DataFrame:
    """Return distinct alarms with their ``host``, ``kind``, and ``first`` and ``last`` times."""
    interval_alarms = {
        "brute force": brute_force_bursts(events),
        "error burst": error_bursts(events),
    }
    point_alarms = {
        "break-in": login_after_failures(events),
        "memory kill": memory_kills(events),
        "failed start": events.where(is_failed_start()),
    }
    for kind, df in point_alarms.items():
        interval_alarms[kind] = df.withColumns(
            {"first": F.col("ts"), "last": F.col("ts")}
        )
    signals = (
        df.select("host", F.lit(kind).alias("kind"), "first", "last")
        for kind, df in interval_alarms.items()
    )
    return reduce(DataFrame.union, signals).distinct()


def host_incidents(events: DataFrame, gap: int = 10 * MINUTE) -> DataFrame:
    """Merge each host's ``alarm_signals`` that overlap or are at most ``gap`` seconds apart.

    ``opened_by`` is the earliest alarm's kind, with ties broken alphabetically. ``events`` and
    ``errors`` cover everything the host logged during the incident. The input is scanned twice:
    once for the few events that can raise an alarm, and once for these counts.
    """
    is_alarm_candidate = is_failed_login() | is_accepted_login() | is_failed_start()
    relevant_events = events.where(
        is_alarm_candidate | has_severity("ERROR") | has_type("memory")
    ).select("id", "ts", "host", "message", "severity", "event_type")
    with scratch.materialized(relevant_events) as candidates:
        # Signals starting in the same period always merge, so pre-aggregate to bound rows per host.
        periods = (
            alarm_signals(candidates)
            .groupBy("host", period_index("first", gap))
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.count("*").alias("signals"),
                F.collect_set("kind").alias("kinds"),
                F.min(F.struct("first", "kind")).alias("opening"),
            )
        )
        kinds = F.array_distinct(F.flatten(F.collect_set("kinds")))
        aggregates = (
            F.sum("signals").alias("signals"),
            F.sort_array(kinds).alias("kinds"),
            F.min("opening")["kind"].alias("opened_by"),
        )
        incidents = scratch.materialize(_merge_intervals(periods, gap, *aggregates))
    return incidents.join(_count_incident_events(incidents, events), ["host", "first"])


def _merge_intervals(intervals: DataFrame, gap: int, *aggregates: Column) -> DataFrame:
    return (
        with_burst_start(intervals, ["host"], gap)
        .groupBy("host", F.col("burst_start").alias("first"))
        .agg(F.max("last").alias("last"), *aggregates)
    )


def _count_incident_events(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Count events and errors per incident using a range join binned by hour.

    Each join key has at most 3,600 timestamps and only a few incidents.
    """
    hours = F.sequence(period_index("first", HOUR), period_index("last", HOUR))
    incident_hours = incidents.select(
        "host", "first", "last", F.explode(hours).alias("hour")
    )
    return (
        events.groupBy("host", "ts")
        .agg(*severity_counts("errors"))
        .withColumn("hour", period_index("ts", HOUR))
        .join(incident_hours, ["host", "hour"])
        .where(F.col("ts").between(F.col("first"), F.col("last")))
        .groupBy("host", "first")
        .agg(F.sum("total").alias("events"), F.sum("errors").alias("errors"))
    )
