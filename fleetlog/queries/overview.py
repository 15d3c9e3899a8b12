"""Overview queries on the event table and the reports built from them."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators import overview, report
from fleetlog.operators.dedup import LINE_ORDER
from fleetlog.plans import periods, recent
from fleetlog.plans.findings import daily_overview
from fleetlog.plans.ingest import load_lines
from fleetlog.plans.reporting import ReportSite
from fleetlog.queries.loading import DELIVERY_YEAR, import_events
from fleetlog.session import run_concurrently
from fleetlog.sources import scratch
from fleetlog.sources.tables import open_events, read_events, read_table


def summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return totals by severity, the time range, and distinct host and process counts."""
    return overview.summary(read_events(spark, sf_dir))


def health_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the overall status, based on whether any error or security event exists."""
    return overview.health_status(read_events(spark, sf_dir))


def failed_logins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 20 failed logins."""
    return recent.get_latest_events(open_events(spark, sf_dir), overview.failed_logins)


def failed_login_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count failed-password and invalid-user attempts per process, with their time range."""
    return overview.failed_login_sources(read_events(spark, sf_dir))


def service_flaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 20 service starts, stops, restarts and failed starts."""
    return recent.get_latest_events(open_events(spark, sf_dir), overview.service_flaps)


def errors_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 24 hours by error count across the full history."""
    return overview.errors_by_hour(read_events(spark, sf_dir))


def noisiest_processes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 processes by error count."""
    return overview.noisiest_processes(read_events(spark, sf_dir))


def severity_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event counts and percentages by severity."""
    return overview.severity_split(read_events(spark, sf_dir))


def event_type_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events by event type."""
    return overview.event_type_split(read_events(spark, sf_dir))


def recent_security_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 15 security events."""
    return recent.get_latest_events(
        open_events(spark, sf_dir), overview.recent_security_events
    )


def memory_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 10 memory pressure events."""
    return recent.get_latest_events(open_events(spark, sf_dir), overview.memory_events)


def hourly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return total, error and security counts for the latest 48 hours that have events."""
    return recent.hourly_volume(open_events(spark, sf_dir))


def newest_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the four latest-event sections, reading only the most recent date partitions."""
    table = import_events(spark, sf_dir)

    def build_section(section: str) -> DataFrame:
        section_df = recent.get_latest_events(table, overview.EVENT_LISTS[section])
        return section_df.select(F.lit(section).alias("section"), "*")

    tasks = (partial(build_section, section) for section in overview.EVENT_LISTS)
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


def newest_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 48 hourly counts, with a noise verdict for the most recent hour.

    Only the required date partitions are read.
    """
    table = import_events(spark, sf_dir)
    score_df = recent.noise_score(table).select("hour", "z_score", "verdict")
    return recent.hourly_volume(table).join(score_df, "hour", "left")


def build_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the health status and all twelve report sections as a single nested row."""
    return report.build_report(read_events(spark, sf_dir))


def incremental_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the incoming batch, refresh stored findings for its dates, and return daily metrics."""
    table = import_events(spark, sf_dir)
    report_site = ReportSite(spark, scratch.new_scratch_path(spark))
    previous_findings = report_site.findings(table)
    load_lines(read_table(spark, sf_dir, "log_lines"), table, LINE_ORDER, DELIVERY_YEAR)
    findings = report_site.findings(table)
    report_site.fleet.write_snapshot(findings.report(), datetime.now())
    return daily_overview(findings, previous_findings)


def weekly_site_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build weekly reports per site from stored findings, with a week-over-week comparison."""
    report_site = ReportSite(spark, scratch.new_scratch_path(spark))
    findings = report_site.findings(import_events(spark, sf_dir), per_host=True)
    enriched_findings = periods.with_attributes(
        findings, read_table(spark, sf_dir, "fleet_hosts"), ["site"]
    )
    reports_df = scratch.materialize(
        periods.period_reports(enriched_findings, "week", ["site"])
    )
    return periods.period_overview(reports_df, "week", ["site"])


def report_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write report snapshots for the last three hourly runs and read back the history.

    Each snapshot includes only the events ingested before its run time.
    """
    events_df = read_events(spark, sf_dir)
    report_site = ReportSite(spark, scratch.new_scratch_path(spark))
    last_run = _last_run_time(events_df)
    if last_run:
        report_site.store_past_reports(
            events_df,
            [last_run - timedelta(hours=hours_ago) for hours_ago in (2, 1, 0)],
        )
    return report_site.fleet_history()


def report_page(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the fleet report as a web page, in timestamped and latest versions."""
    events_df = read_events(spark, sf_dir)
    report_site = ReportSite(spark, scratch.new_scratch_path(spark))
    report_site.store_fleet_report(
        events_df, _last_run_time(events_df) or datetime.now()
    )
    return report_site.publish_fleet_page()


def host_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a full report for each host and return its summary metrics."""
    report_site = ReportSite(spark, scratch.new_scratch_path(spark))
    return report.host_overview(
        report_site.store_host_reports(read_events(spark, sf_dir), datetime.now())
    )


def host_report_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each host's report as a web page, in timestamped and latest versions."""
    events_df = read_events(spark, sf_dir)
    report_site = ReportSite(spark, scratch.new_scratch_path(spark))
    report_site.store_host_reports(
        events_df, _last_run_time(events_df) or datetime.now()
    )
    return report_site.publish_host_pages()


def _last_run_time(events_df: DataFrame) -> datetime | None:
    """Return the next hour boundary after the latest ingestion, or None if nothing was ingested."""
    last_ingested_at = events_df.agg(F.max("ingested_at")).first()[0]
    return last_ingested_at and last_ingested_at.replace(
        minute=0, second=0, microsecond=0
    ) + timedelta(hours=1)
