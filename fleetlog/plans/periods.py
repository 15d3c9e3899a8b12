"""Reports by week, month, site and role, rolled up from stored findings without reading events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.operators.report import Findings, headline_columns

PERIOD_UNITS = ("day", "week", "month", "quarter", "year")


def with_attributes(
    findings: Findings, hosts: DataFrame, attributes: Sequence[str]
) -> Findings:
    """Enrich per-host findings with ``attributes`` from the host inventory, for grouping reports.

    Hosts missing from the inventory get nulls. Findings have few rows per host and date regardless
    of log volume, so a high-volume host does not skew the join.
    """
    host_attributes = hosts.select("host", *attributes)
    return Findings(*(df.join(host_attributes, "host", "left") for df in findings))


def period_reports(
    findings: Findings, unit: str = "week", by: Sequence[str] = ()
) -> DataFrame:
    """Build a full report for each group and non-empty ``period``, identified by its start date.

    Weeks start on Monday. Each report equals ``build_report`` over the events that it covers.
    """
    period = _truncate_to_period(F.col("event_date"), unit)
    period_findings = Findings(*(df.withColumn("period", period) for df in findings))
    return period_findings.report([*by, "period"])


def period_overview(
    reports: DataFrame, unit: str = "week", by: Sequence[str] = ()
) -> DataFrame:
    """Return the headline metrics from ``period_reports``.

    ``errors_before`` is the error count of the immediately preceding period, or 0 if that period
    has no report.
    """
    previous = F.lag(F.struct("period", "errors")).over(
        Window.partitionBy(*by).orderBy("period")
    )
    is_adjacent = previous["period"] == _truncate_to_period(
        F.date_sub("period", 1), unit
    )
    metrics = (f"summary.{name}" for name in ("total", "errors", "hosts", "processes"))
    return reports.select(
        *by, "period", "status", *metrics, *headline_columns()
    ).withColumn("errors_before", F.when(is_adjacent, previous["errors"]).otherwise(0))


def _truncate_to_period(day: Column, unit: str) -> Column:
    if unit not in PERIOD_UNITS:
        raise ValueError(f"the unit must be one of {', '.join(PERIOD_UNITS)}")
    return day if unit == "day" else F.trunc(day, unit)
