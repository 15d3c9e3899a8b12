"""Build a report that combines all overview queries in one nested row.

Events are scanned twice: once for all counts and once for the four event lists. The partial results
are mergeable, so per-host, fleet-wide and historical reports need no additional scan.
"""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import hour_start
from fleetlog.functions.messages import is_invalid_credential
from fleetlog.functions.scoring import score_latest_hour
from fleetlog.functions.tags import has_severity, overall_status
from fleetlog.functions.text import clip
from fleetlog.operators import overview
from fleetlog.session import run_concurrently
from fleetlog.sources import scratch

# Display limits for the report's lists.
MAX_DISPLAY_ENTRIES = 15
MAX_DISPLAY_MESSAGE_LENGTH = 80
_WORST_HOURS = 24
_NEWEST_HOURS = 48
_NOISIEST = 10

LIST_SECTIONS = (
    "failed_logins",
    "failed_login_sources",
    "service_flaps",
    "errors_by_hour",
    "noisiest_processes",
    "severity_split",
    "event_type_split",
    "recent_security",
    "memory_events",
    "hourly_volume",
)

_EVENT_SECTIONS = {
    "failed_logins": overview.failed_logins._replace(limit=MAX_DISPLAY_ENTRIES),
    "service_flaps": overview.service_flaps._replace(limit=MAX_DISPLAY_ENTRIES),
    "recent_security": overview.recent_security_events,
    "memory_events": overview.memory_events,
}
# Maps each metric to the aggregate function that merges its partial results.
_METRIC_AGGREGATORS = {
    **dict.fromkeys(["total", "errors", "warnings", "security", "attempts"], F.sum),
    **dict.fromkeys(["earliest", "first"], F.min),
    **dict.fromkeys(["latest", "last"], F.max),
}


class Findings(NamedTuple):
    """Intermediate results for building reports: partial aggregates and latest-event lists."""

    tallies: DataFrame
    listed: DataFrame

    @classmethod
    def of(cls, events: DataFrame, by: Sequence[str] = ()) -> "Findings":
        """Eagerly compute and checkpoint the findings for each group."""
        scans = (partial(scratch.checkpoint, df) for df in cls.planned(events, by))
        return cls(*run_concurrently(events.sparkSession, *scans))

    @classmethod
    def planned(cls, events: DataFrame, by: Sequence[str] = ()) -> "Findings":
        """Build the same findings as ``of`` lazily, for callers that store them."""
        latest_events = overview.event_lists(events, _EVENT_SECTIONS, by).drop(
            "position"
        )
        return cls(_compute_partial_metrics(events, by), latest_events)

    def totals(self, by: Sequence[str]) -> DataFrame:
        """Return partial counts, as ``total``, that sum to each group's event count."""
        return self.tallies.where(F.isnotnull("hour")).select(*by, "total")

    def where(self, condition: Column) -> "Findings":
        """Filter the findings to the groups that match a condition."""
        return Findings(*(df.where(condition) for df in self))

    def report(self, by: Sequence[str] = ()) -> DataFrame:
        """Build one overall report, or one per value of ``by``, a subset of the grouping keys."""
        merged = _aggregate_by_facet(self.tallies, by)
        processes = merged.where("facet = 'process'").withColumnRenamed(
            "name", "process"
        )
        noisiest = overview.MOST_ERRORS.top(
            processes.where("errors > 0"), _NOISIEST, by
        ).select(*by, F.struct("process", "errors").alias("noisiest_processes"))
        entry_dfs = (
            merged.withColumns(_build_count_entries()),
            noisiest,
            _build_event_entries(self.listed, by),
        )
        entries = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), entry_dfs
        )

        def with_percentage(entry: Column) -> Column:
            return entry.withField(
                "pct", F.round(entry["count"] * 100 / F.col("summary.total"), 1)
            )

        return (
            entries.groupBy(*by)
            .agg(
                _summary_aggregate(),
                *(
                    section.alias(name)
                    for name, section in _section_aggregates().items()
                ),
            )
            .withColumn(
                "severity_split", F.transform("severity_split", with_percentage)
            )
            .select(
                *by,
                overall_status(F.col("summary.errors"), F.col("summary.security")),
                "summary",
                score_latest_hour(F.col("hourly_volume")).alias("noise"),
                *LIST_SECTIONS,
            )
        )


def build_report(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a row of ``status``, ``summary``, ``noise`` and the lists, overall or per group."""
    return Findings.of(events, by).report(by)


def host_overview(reports: DataFrame) -> DataFrame:
    """Select the key metrics from reports built with ``by=["host"]``."""
    metrics = (
        "total",
        "errors",
        "warnings",
        "security",
        "earliest",
        "latest",
        "processes",
    )
    return reports.select(
        "host",
        "status",
        *(f"summary.{name}" for name in metrics),
        *headline_columns(),
    )


def headline_columns() -> list[Column]:
    """Return columns for a report's ``worst_hour``, ``noisiest_process`` and ``verdict``."""
    return [
        F.get("errors_by_hour", 0)["hour"].alias("worst_hour"),
        F.get("noisiest_processes", 0)["process"].alias("noisiest_process"),
        F.col("noise.verdict"),
    ]


def _merge_metrics() -> list[Column]:
    return [
        agg_func(name).alias(name) for name, agg_func in _METRIC_AGGREGATORS.items()
    ]


def _compute_partial_metrics(events: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics per (hour, severity, event type), per process and per host in one scan."""
    attempted_at = F.when(is_invalid_credential(), F.col("ts"))
    metrics = {
        "total": F.lit(1),
        "errors": has_severity("ERROR").cast("int"),
        "warnings": has_severity("WARN").cast("int"),
        "security": has_severity("SECURITY").cast("int"),
        "attempts": attempted_at.isNotNull().cast("int"),
        **dict.fromkeys(["earliest", "latest"], F.col("ts")),
        **dict.fromkeys(["first", "last"], attempted_at),
    }
    # Prefix the facet columns so they don't collide with the grouping keys in ``by``.
    facets = {
        f"of_{name}": F.col(name)
        for name in ("severity", "event_type", "process", "host")
    }
    df = events.select(
        *by, hour_start(), *(c.alias(n) for n, c in (facets | metrics).items())
    )
    grouping_sets = [
        ["hour", "of_severity", "of_event_type"],
        ["of_process"],
        ["of_host"],
    ]
    grouped = df.groupingSets(
        [[*by, *keys] for keys in grouping_sets], *by, "hour", *facets
    )
    return grouped.agg(*_merge_metrics())


def _aggregate_by_facet(partial_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge partial metrics by ``hour`` for the hour facet, and by ``name`` for the others."""
    stack_args = ", ".join(
        f"'{facet}', NULL, of_{facet}"
        for facet in ("severity", "event_type", "process", "host")
    )
    facets = F.expr(f"stack(5, 'hour', hour, NULL, {stack_args})").alias(
        "facet", "hour", "name"
    )
    return (
        partial_metrics.select(*by, facets, *_METRIC_AGGREGATORS)
        .where("hour IS NOT NULL OR name IS NOT NULL")
        .groupBy(*by, "facet", "hour", "name")
        .agg(*_merge_metrics())
    )


def _when_facet(facet: str, value: Column) -> Column:
    return F.when(F.col("facet") == facet, value)


def _build_count_entries() -> dict[str, Column]:
    name = F.col("name")
    count = F.col("total").alias("count")
    attempts = F.struct(name.alias("process"), "attempts", "first", "last")
    errors = F.struct("hour", F.col("errors").alias("count"))
    return {
        "failed_login_sources": _when_facet(
            "process", F.when(F.col("attempts") > 0, attempts)
        ),
        "errors_by_hour": _when_facet("hour", F.when(F.col("errors") > 0, errors)),
        "severity_split": _when_facet(
            "severity", F.struct(name.alias("severity"), count)
        ),
        "event_type_split": _when_facet(
            "event_type", F.struct(name.alias("event_type"), count)
        ),
        "hourly_volume": _when_facet(
            "hour", F.struct("hour", "total", "errors", "security")
        ),
    }


def _build_event_entries(latest_events: DataFrame, by: Sequence[str]) -> DataFrame:
    message = clip(F.col("message"), MAX_DISPLAY_MESSAGE_LENGTH).alias("message")
    event = F.struct("ts", "host", "process", message).alias("event")
    ranked = overview.NEWEST_EVENTS.numbered(
        latest_events, MAX_DISPLAY_ENTRIES, [*by, "section"]
    )
    return ranked.select(*by, "section", "position", event)


def _summary_aggregate() -> Column:
    counters = ("total", "errors", "warnings", "security")
    return F.struct(
        *(
            F.zeroifnull(F.sum(_when_facet("hour", F.col(name)))).alias(name)
            for name in counters
        ),
        F.min("earliest").alias("earliest"),
        F.max("latest").alias("latest"),
        F.count_if(F.col("facet") == "host").alias("hosts"),
        F.count_if(F.col("facet") == "process").alias("processes"),
    ).alias("summary")


def _section_aggregates() -> dict[str, Column]:
    """Return the list aggregates. Hours have low cardinality, so collecting them all is safe."""
    sections = {
        "failed_login_sources": overview.MOST_ATTEMPTS.collect("failed_login_sources"),
        "errors_by_hour": F.slice(
            overview.WORST_HOURS.collect("errors_by_hour"), 1, _WORST_HOURS
        ),
        "noisiest_processes": overview.MOST_ERRORS.collect("noisiest_processes"),
        "severity_split": overview.MOST_FREQUENT_SEVERITY.collect("severity_split"),
        "event_type_split": overview.MOST_FREQUENT_TYPE.collect("event_type_split"),
        "hourly_volume": F.slice(
            overview.NEWEST_HOURS.collect("hourly_volume"), 1, _NEWEST_HOURS
        ),
    }
    for name, spec in _EVENT_SECTIONS.items():
        entry = F.when(F.col("section") == name, F.struct("position", "event"))
        sections[name] = F.slice(
            F.sort_array(F.collect_list(entry))["event"], 1, spec.limit
        )
    return sections
