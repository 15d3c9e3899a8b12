"""Build, store and publish reports."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import timestamp_ntz_literal
from fleetlog.operators.pages import host_folder_name, render_report_page
from fleetlog.operators.report import Findings, build_report
from fleetlog.plans.findings import refresh_findings
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.named_files import write_named_files
from fleetlog.sources.report_store import ReportStore
from fleetlog.sources.storage import create_empty_df

_HISTORY_SCHEMA = (
    "generated_at TIMESTAMP_NTZ, is_latest BOOLEAN, status STRING, total BIGINT, errors BIGINT, "
    "warnings BIGINT, security BIGINT, latest TIMESTAMP_NTZ, z_score DOUBLE, verdict STRING"
)


class ReportSite:
    """Report snapshots and HTML pages stored under one root location.

    ``fleet`` and ``hosts`` hold the snapshots. Fleet pages are written to ``pages`` and host pages
    to ``pages/hosts/<host>``, both with a timestamped name and as ``latest.html``. ``findings``
    holds the per-date partial results that reports are built from.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.fleet = ReportStore(spark, f"{location}/fleet")
        self.hosts = ReportStore(spark, f"{location}/hosts")
        self.pages = f"{location}/pages"
        self._findings = f"{location}/findings"

    def findings(
        self,
        table: EventTable,
        per_host: bool = False,
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> Findings:
        """Refresh and return the stored findings per date, and optionally per host."""
        subdir, group_cols = ("hosts", ["host"]) if per_host else ("fleet", [])
        return refresh_findings(
            table, f"{self._findings}/{subdir}", group_cols, start_date, end_date
        )

    def update(
        self, table: EventTable, generated_at: datetime, per_host: bool = False
    ) -> tuple[DataFrame, str]:
        """Store and publish the fleet report, and optionally the per-host reports.

        Only reads dates that changed since the last update. Returns the stored fleet report and
        the path of the latest fleet page.
        """
        findings = self.findings(table, per_host)
        report = self.fleet.write_snapshot(findings.report(), generated_at)
        page_path = self.publish_fleet_page().select("page_path").first()[0]
        if per_host:
            self.hosts.write_snapshot(findings.report(["host"]), generated_at)
            self.publish_host_pages()
        return report, f"{self.pages}/{page_path}"

    def store_past_reports(
        self, events: DataFrame, cutoffs: Sequence[datetime]
    ) -> None:
        """Backfill one fleet report per cutoff, covering the events ingested before it."""
        cutoff_exprs = [
            F.when(
                F.col("ingested_at") < timestamp_ntz_literal(ts),
                timestamp_ntz_literal(ts),
            )
            for ts in cutoffs
        ]
        with_cutoff = events.withColumn(
            "seen_from", F.array_min(F.array(*cutoff_exprs))
        )
        findings = Findings.of(with_cutoff, ["seen_from"])
        for cutoff in cutoffs:
            findings_at_cutoff = findings.where(
                F.col("seen_from") <= timestamp_ntz_literal(cutoff)
            )
            self.fleet.write_snapshot(findings_at_cutoff.report(), cutoff)

    def store_fleet_report(
        self, events: DataFrame, generated_at: datetime
    ) -> DataFrame:
        """Write a report over all events and return the stored snapshot."""
        return self.fleet.write_snapshot(build_report(events), generated_at)

    def store_host_reports(
        self, events: DataFrame, generated_at: datetime
    ) -> DataFrame:
        """Write one report per host and return the stored snapshot."""
        return self.hosts.write_snapshot(
            build_report(events, by=["host"]), generated_at
        )

    def fleet_history(self) -> DataFrame:
        """Return summary metrics for each stored fleet report, flagging the one served as latest."""
        if self.fleet.is_empty():
            return create_empty_df(self._spark, _HISTORY_SCHEMA)
        latest_generated_at = (
            self.fleet.latest_snapshot().select("generated_at").scalar()
        )
        return self.fleet.snapshots().select(
            "generated_at",
            (F.col("generated_at") == latest_generated_at).alias("is_latest"),
            "status",
            *(
                f"summary.{name}"
                for name in ("total", "errors", "warnings", "security", "latest")
            ),
            "noise.z_score",
            "noise.verdict",
        )

    def publish_fleet_page(self) -> DataFrame:
        """Write the latest fleet report page and return its paths and ``html``."""
        report = self.fleet.latest_snapshot()
        file_stem = F.concat(F.lit("report_"), _format_generated_at("_"))
        return self._publish(report, [], F.lit("all machines"), F.lit(""), file_stem)

    def publish_host_pages(self) -> DataFrame:
        """Write each host's latest report page and return the paths and ``html``."""
        page_dir = F.concat(
            F.lit("hosts/"), host_folder_name(F.col("host")), F.lit("/")
        )
        reports = self.hosts.latest_snapshot()
        return self._publish(
            reports, ["host"], F.col("host"), page_dir, _format_generated_at("T")
        )

    def _publish(
        self,
        reports: DataFrame,
        key_cols: list[str],
        subject: Column,
        page_dir: Column,
        file_stem: Column,
    ) -> DataFrame:
        pages = reports.select(
            *key_cols,
            "generated_at",
            "status",
            F.concat(page_dir, file_stem, F.lit(".html")).alias("page_path"),
            F.concat(page_dir, F.lit("latest.html")).alias("latest_path"),
            render_report_page(subject).alias("html"),
        )
        paths = F.array("page_path", "latest_path").alias("paths")
        content = F.col("html").cast("binary").alias("content")
        write_named_files(pages.select(paths, content), self.pages)
        return pages


def _format_generated_at(separator: str) -> Column:
    """Format ``generated_at`` as digits, with ``separator`` between the date and time."""
    return F.translate(F.col("generated_at").cast("string"), " -:", separator)
