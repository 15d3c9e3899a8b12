"""Common summary queries over an events table.

Each function covers the whole table, or each group if ``by`` is given, such as ``by=["host"]``.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import hour_start
from fleetlog.functions.messages import (
    is_failed_login,
    is_invalid_credential,
    is_service_change,
)
from fleetlog.functions.tags import (
    has_severity,
    has_type,
    severity_counts,
    overall_status,
)
from fleetlog.operators.ranking import Ranking

LISTED_COLUMNS = ("ts", "host", "process", "message")

NEWEST_EVENTS = Ranking(("ts",), ("host", "process", "message"))
NEWEST_HOURS = Ranking(("hour",))
WORST_HOURS = Ranking(("count", "hour"))
MOST_ERRORS = Ranking(("errors",), ("process",))
MOST_ATTEMPTS = Ranking(("attempts",), ("process",))
MOST_FREQUENT_SEVERITY = Ranking(("count",), ("severity",))
MOST_FREQUENT_TYPE = Ranking(("count",), ("event_type",))


class EventListSpec(NamedTuple):
    """A query for the latest ``limit`` events that match a condition."""

    condition: Callable[[], Column]
    limit: int

    def __call__(self, events: DataFrame, limit: int | None = None) -> DataFrame:
        """Return the matching events, latest first. Each task keeps only its local top N rows."""
        matching = events.where(self.condition()).select(*LISTED_COLUMNS)
        return NEWEST_EVENTS.top(matching, self.limit if limit is None else limit)


failed_logins = EventListSpec(is_failed_login, limit=20)
service_flaps = EventListSpec(is_service_change, limit=20)
recent_security_events = EventListSpec(lambda: has_severity("SECURITY"), limit=15)
memory_events = EventListSpec(lambda: has_type("memory"), limit=10)

EVENT_LISTS = {
    "failed_logins": failed_logins,
    "service_flaps": service_flaps,
    "recent_security_events": recent_security_events,
    "memory_events": memory_events,
}


def event_lists(
    events: DataFrame,
    specs: Mapping[str, EventListSpec] = EVENT_LISTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build several lists in one scan: one row per entry, with its ``section`` and ``position``."""
    sections = F.array(
        *(F.when(spec.condition(), name) for name, spec in specs.items())
    )
    limit = F.coalesce(
        *(F.when(F.col("section") == n, spec.limit) for n, spec in specs.items())
    )
    entries = events.select(
        *dict.fromkeys([*by, *LISTED_COLUMNS]), F.explode(sections).alias("section")
    ).where(F.col("section").isNotNull())
    max_limit = max(spec.limit for spec in specs.values())
    ranked = NEWEST_EVENTS.numbered(entries, max_limit, [*by, "section"])
    return ranked.where(F.col("position") <= limit)


def time_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum ``ts``."""
    return [F.min("ts").alias("first"), F.max("ts").alias("last")]


def hourly_counts(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``total``, ``errors`` and ``security`` counts for each non-empty clock hour."""
    return events.groupBy(*by, hour_start()).agg(*severity_counts("errors", "security"))


def summary(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return counts by severity, the time range, and exact distinct host and process counts."""
    host_count = F.lit(1).cast("long") if "host" in by else F.count_distinct("host")
    return events.groupBy(*by).agg(
        *severity_counts("errors", "warnings", "security"),
        F.min("ts").alias("earliest"),
        F.max("ts").alias("latest"),
        host_count.alias("hosts"),
        F.count_distinct("process").alias("processes"),
    )


def health_status(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a status indicating whether any error or security event exists, regardless of age."""
    counts = events.groupBy(*by).agg(*severity_counts("errors", "security"))
    return counts.select(*by, overall_status(F.col("errors"), F.col("security")))


def failed_login_sources(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count wrong-password and unknown-account login attempts per process, highest count first."""
    attempts = (
        events.where(is_invalid_credential())
        .groupBy(*by, "process")
        .agg(F.count("*").alias("attempts"), *time_range_aggregates())
    )
    return MOST_ATTEMPTS.top(attempts, None, by)


def errors_by_hour(
    events: DataFrame, limit: int = 24, by: Sequence[str] = ()
) -> DataFrame:
    """Return the hours with the most errors across the full history."""
    counts = events.where(has_severity("ERROR")).groupBy(*by, hour_start()).count()
    return WORST_HOURS.top(counts, limit, by)


def process_errors(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``errors`` per process, omitting processes with none."""
    errors = events.where(has_severity("ERROR"))
    return errors.groupBy(*by, "process").agg(F.count("*").alias("errors"))


def noisiest_processes(
    events: DataFrame, limit: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the processes with the most errors, ignoring other severities."""
    return MOST_ERRORS.top(process_errors(events, by), limit, by)


def severity_split(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the event count and percentage (to one decimal place) for each severity."""
    counts = events.groupBy(*by, "severity").count()
    totals = counts.groupBy(*by).agg(
        F.collect_list(F.struct("severity", "count")).alias("severities"),
        F.sum("count").alias("total"),
    )
    percentages = (
        totals.select(*by, F.inline("severities"), "total")
        .withColumn("pct", F.round(F.col("count") * 100 / F.col("total"), 1))
        .drop("total")
    )
    return MOST_FREQUENT_SEVERITY.top(percentages, None, by)


def event_type_split(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count events per event type."""
    return MOST_FREQUENT_TYPE.top(events.groupBy(*by, "event_type").count(), None, by)


def hourly_volume(
    events: DataFrame, hours: int = 48, by: Sequence[str] = ()
) -> DataFrame:
    """Return counts for the latest non-empty hours; empty hours don't count toward the limit."""
    return NEWEST_HOURS.top(hourly_counts(events, by), hours, by)
