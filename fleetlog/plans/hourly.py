"""The scheduled job: load new lines, store the report, publish its page and log the run."""

import logging
from collections.abc import Sequence
from datetime import datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators.parsing import Year
from fleetlog.plans.ingest import load_lines
from fleetlog.plans.reporting import ReportSite
from fleetlog.plans.run_log import RunLog, file_outcomes
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.log_files import FILE_ORDER, LogFiles

logger = logging.getLogger(__name__)


class Mode(Enum):
    """Which stages a run performs."""

    FULL = "full"
    LOAD_ONLY = "load-only"
    REPORT_ONLY = "report-only"


def run_hourly(
    spark: SparkSession,
    log_paths: Sequence[str],
    table_location: str,
    report_location: str,
    *,
    mode: Mode = Mode.FULL,
    quiet: bool = False,
    per_host: bool = False,
    year: Year = None,
    generated_at: datetime | None = None,
    expected: DataFrame | None = None,
    merge_rotated: bool = False,
) -> DataFrame:
    """Run the job once and return one row with ``inserted`` and any report's headline metrics.

    Per-file outcomes are recorded in the table's ``RunLog``; see ``file_outcomes`` for ``expected``.
    ``per_host`` also builds a report and a page for each host, and ``merge_rotated`` is passed to
    ``load_lines``. The job is safe to rerun after an interruption at any point.
    """
    table = EventTable(spark, table_location)
    generated_at = generated_at or datetime.now().replace(microsecond=0)
    inserted, outcomes, page = 0, None, None
    if mode is not Mode.REPORT_ONLY:
        files = LogFiles(spark, log_paths)
        options = {"year": year, "by": "path", "merge_rotated": merge_rotated}
        load_result = files.feed(
            partial(load_lines, table=table, order=FILE_ORDER, **options)
        )
        inserted = load_result.inserted
        outcomes = file_outcomes(
            files.listing, load_result.groups, files.missing, expected
        )

    metrics = spark.range(1).select()
    if mode is not Mode.LOAD_ONLY:
        site = ReportSite(spark, report_location)
        report, page = site.update(table, generated_at, per_host)
        logger.info("the report page is %s", page)
        metrics = report.select("summary.*", "status", "noise.*").drop(
            "earliest",
            "latest",
            "hosts",
            "processes",
            "baseline_mean",
            "baseline_stdev",
        )
    if outcomes is not None:
        RunLog(table).record(outcomes, generated_at, page)

    summary = metrics.select(F.lit(inserted).cast("long").alias("inserted"), "*")
    if page and not quiet:
        print(f"{describe_run(summary.first())}\nPage:   {page}")
    return summary


def describe_run(summary: Row) -> str:
    """Format the row returned by ``run_hourly`` for terminal output."""
    noise = summary.reason
    if summary.available:
        z_score = (
            "flat baseline" if summary.z_score is None else f"z-score {summary.z_score}"
        )
        noise = f"{summary.verdict} at {summary.hour}, {summary.latest_count:,} events, {z_score}"
    return (
        f"{summary.status}\n"
        f"Events: {summary.total:,} stored, {summary.inserted:,} new\n"
        f"Errors: {summary.errors:,}, warnings: {summary.warnings:,}, "
        f"security: {summary.security:,}\n"
        f"Noise:  {noise}"
    )
