"""Tests for reports by date range and host group, built from persisted findings."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetlog.cli import main
from fleetlog.operators.report import Findings, build_report
from fleetlog.plans import periods
from fleetlog.plans.reporting import ReportSite
from fleetlog.queries.loading import import_events
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.tables import read_table
from tests.support import at, to_multiset, event, make_df, unreadable


def test_reports_by_role_and_month_match_full_recompute(spark, awkward, tmp_path):
    table = import_events(spark, awkward)
    site = ReportSite(spark, str(tmp_path))
    hosts = read_table(spark, awkward, "fleet_hosts")
    site.findings(table, per_host=True)
    with unreadable(table.location):
        findings = periods.with_attributes(
            site.findings(table, per_host=True), hosts, ["role"]
        )
        reports = to_multiset(periods.period_reports(findings, "month", ["role"]))
    events = table.read().join(hosts, "host", "left")
    events_with_period = events.withColumn(
        "period", F.make_date(F.year("ts"), F.month("ts"), F.lit(1))
    )
    assert len(reports) > 1 and reports == to_multiset(
        build_report(events_with_period, ["role", "period"])
    )


def test_errors_are_compared_only_with_previous_calendar_week(spark):
    # The first two days are a Saturday and a Sunday.
    rows = [event(at(days=day), severity="ERROR") for day in (0, 1, 2, 16)]
    events_with_date = make_df(spark, rows).withColumn(
        "event_date", F.col("ts").cast("date")
    )
    findings = Findings.planned(events_with_date, ["event_date"])
    weekly_overview = periods.period_overview(periods.period_reports(findings))
    assert sorted(
        weekly_overview.select("period", "errors", "errors_before").collect()
    ) == [
        (date(2024, 3, 4), 2, 0),
        (date(2024, 3, 11), 1, 2),
        (date(2024, 3, 25), 1, 0),
    ]
    with pytest.raises(ValueError, match="unit"):
        periods.period_reports(findings, "fortnight")


def test_date_range_prunes_other_partitions(spark, tmp_path, capsys):
    table = EventTable(spark, str(tmp_path / "events"))
    rows = [
        event(at(days=-30), severity="ERROR"),
        event(),
        event(at(days=1)),
        event(at(days=2)),
    ]
    table.append(make_df(spark, rows))

    def run_period_command(*options: str) -> str:
        main(
            [
                "period",
                "--table",
                table.location,
                "--reports",
                f"{tmp_path}/reports",
                *options,
            ]
        )
        return capsys.readouterr().out

    with unreadable(table.location, "2024-02-*"):
        report = json.loads(
            run_period_command("--first", "2024-03-09", "--last", "2024-03-10")
        )
        weekly_output = run_period_command(
            "--first", "2024-03-01", "--per", "week"
        ).replace(" ", "")
    assert (report["status"], report["summary"]["total"]) == ("ALL CLEAR", 2)
    assert (
        "|2024-03-04|ALLCLEAR|2|" in weekly_output
        and "|2024-03-11|ALLCLEAR|1|" in weekly_output
    )
    with pytest.raises(SystemExit, match="lies after"):
        run_period_command("--first", "2024-03-10", "--last", "2024-03-09")
