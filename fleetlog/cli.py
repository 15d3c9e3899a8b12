"""Command-line interface: ``python -m fleetlog``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from fleetlog import queries
from fleetlog.operators.parsing import Year
from fleetlog.plans import export, maintenance, periods
from fleetlog.plans.hourly import Mode, run_hourly
from fleetlog.plans.ingest import backfill_files, year_of_last_write
from fleetlog.plans.reporting import ReportSite
from fleetlog.plans.run_log import RunLog
from fleetlog.session import session_builder
from fleetlog.sources import storage
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.state_table import find_superseded_folders
from fleetlog.sources.tables import read_table, stream_events
from fleetlog.streaming.alerts import ErrorBursts, FailedLoginAlerts
from fleetlog.streaming.batch_log import BatchLog
from fleetlog.streaming.history import NoiseHistory
from fleetlog.streaming.ingest import LogTail, ingest_stream
from fleetlog.streaming.services import MemoryKillRecovery, ServiceState
from fleetlog.streaming.volume import HourlyVolume, NoiseMonitor, SilentHosts

_VIEWS = {
    "noise": NoiseMonitor,
    "noise-history": NoiseHistory,
    "hourly-volume": HourlyVolume,
    "silent-hosts": SilentHosts,
    "failed-logins": FailedLoginAlerts,
    "error-bursts": ErrorBursts,
    "service-state": ServiceState,
    "memory-kills": MemoryKillRecovery,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a message and status 1 on a missing table or invalid path."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetlog").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    try:
        args.action(session_builder().getOrCreate(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as exc:
        raise SystemExit(f"fleetlog: {exc}") from exc


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries in ``fleetlog.queries``, keyed by name."""
    modules = pkgutil.iter_modules(queries.__path__, prefix=f"{queries.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new log lines, then store the report and publish its page."""
    option_names = ("mode", "quiet", "per_host", "merge_rotated")
    options = {name: getattr(args, name) for name in option_names}
    run_hourly(
        spark, args.logs, args.table, args.reports, year=_resolve_year(args), **options
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill historical logs, inferring each line's year from the file modification time."""
    backfill_files(args.logs, EventTable(spark, args.table), args.merge_rotated)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest files as they arrive in a landing folder."""
    table = EventTable(spark, args.table)
    options = dict(
        ignore=args.ignore, settle_seconds=args.settle, merge_rotated=args.merge_rotated
    )
    options |= dict(year=_resolve_year(args), every=args.every, record=args.record)
    ingest_stream(args.landing, table, args.checkpoint, **options).awaitTermination()


def _resolve_year(args: argparse.Namespace) -> Year:
    return year_of_last_write() if args.year_from_files else args.year


def _tail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Tail log files and ingest newly appended lines."""
    tail = LogTail(
        EventTable(spark, args.table), args.checkpoint, args.year, args.merge_rotated
    )
    tail.start(args.logs, args.every, ignore=args.ignore).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export events as one gzip log file per host and day, and verify the output."""
    files_df = export.export_logs(EventTable(spark, args.table).read(), args.output)
    if not args.quiet:
        print(f"{files_df.count():,} files written to {args.output} and verified")


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain a streaming view of the events."""
    view_cls = _VIEWS[args.view]
    extra_args = (
        [read_table(spark, args.data, "fleet_hosts")] if view_cls is SilentHosts else []
    )
    view = view_cls(spark, args.output, *extra_args)
    view.start(
        stream_events(spark, args.data, view.location), args.every
    ).awaitTermination()
    if not args.quiet:
        view.read().show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query."""
    if args.output is not None and storage.exists(spark, args.output):
        raise FileExistsError(f"{args.output} exists already")
    result_df = get_named_queries()[args.name](spark, args.data)
    if args.output is None:
        result_df.show(args.rows, truncate=80)
    else:
        result_df.write.parquet(args.output)


def _show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the latest stored report as JSON."""
    site = ReportSite(spark, args.reports)
    if args.host is None:
        report_df = site.fleet.latest_snapshot()
    else:
        report_df = site.hosts.host_report(args.host)
    json_row = _to_json_rows(report_df).first()
    if json_row is None:
        raise ValueError(f"the latest reports include none for {args.host}")
    print(json_row[0])


def _period(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the report for a date range as JSON, or a weekly or monthly overview."""
    if args.first > args.last:
        raise ValueError("--first lies after --last")
    site = ReportSite(spark, args.reports)
    table = EventTable(spark, args.table)
    findings = site.findings(table, args.per_host, args.first, args.last)
    if args.per is None:
        print(_to_json_rows(findings.report()).first()[0])
        return
    group_cols = ["host"] if args.per_host else []
    overview_df = periods.period_overview(
        periods.period_reports(findings, args.per, group_cols), args.per, group_cols
    )
    overview_df.orderBy(overview_df.period.desc(), *group_cols).show(
        args.rows, truncate=False
    )


def _alerts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the alerts raised, updated or retracted by a noise-history view as JSON Lines."""
    if not storage.exists(spark, args.view):
        raise FileNotFoundError(f"no view at {args.view}")
    alerts_df = (
        NoiseHistory(spark, args.view)
        .alerts(args.after)
        .orderBy("batch_id", "host", "hour")
    )
    for (line,) in _to_json_rows(alerts_df).toLocalIterator():
        print(line)


def _to_json_rows(df: DataFrame) -> DataFrame:
    return df.selectExpr("to_json(struct(*), map('ignoreNullFields', 'false'))")


def _followed(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show per-file ingestion stats from follow --record, files that no longer parse first."""
    if not storage.exists(spark, args.checkpoint):
        raise FileNotFoundError(f"no checkpoint at {args.checkpoint}")
    stats_df = BatchLog(spark, args.checkpoint).by_file()
    sort_cols = stats_df.stopped_parsing.desc(), stats_df.unparsed.desc(), "location"
    stats_df.orderBy(*sort_cols).show(args.rows, truncate=False)


def _files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show per-file ingestion stats for the latest run, by descending unparsed line count."""
    stats_df = RunLog(EventTable(spark, args.table)).latest().drop("page_path")
    stats_df.orderBy(stats_df.unparsed.desc(), "location").show(
        args.rows, truncate=False
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old events to the table's archive."""
    table = EventTable(spark, args.table)
    maintenance.archive_old_events(table, args.keep_days)
    _print_superseded_folders(table.superseded_folders())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the event table into fewer, larger files."""
    table = EventTable(spark, args.table)
    maintenance.compact_events(table)
    _print_superseded_folders(table.superseded_folders())


def _expired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the superseded partitions of a streaming view or report site."""
    _print_superseded_folders(find_superseded_folders(spark, args.folder))


def _print_superseded_folders(folders: Iterable[str]) -> None:
    for folder in folders:
        print(f"no longer needed: {folder}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fleetlog", description="System-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        sub.set_defaults(action=action)
        for option, help_text in path_options.items():
            sub.add_argument(
                f"--{option}", required=True, metavar="FOLDER", help=help_text
            )
        sub.add_argument(
            "--quiet", action="store_true", help="no summary and no progress messages"
        )
        return sub

    table_help = "the event table"
    reports_help = "stored reports and their pages"
    data_help = "the tables, among them the event table as log_events"
    every_kwargs = {"help": "an interval such as '1 hour'; without it, stop when done"}
    logs_kwargs = {
        "nargs": "+",
        "metavar": "PATH",
        "help": "log files, folders or glob patterns",
    }
    year_kwargs = {
        "type": int,
        "help": "the year of the lines; by default the current one",
    }

    run = add_command("run", _run, table=table_help, reports=reports_help)
    run.add_argument("--logs", default=[], **logs_kwargs)
    run.add_argument(
        "--per-host", action="store_true", help="also report on every machine"
    )
    mode_group = run.add_mutually_exclusive_group()
    for mode in (Mode.LOAD_ONLY, Mode.REPORT_ONLY):
        mode_group.add_argument(
            f"--{mode.value}", dest="mode", action="store_const", const=mode
        )
    run.set_defaults(mode=Mode.FULL)

    backfill = add_command("backfill", _backfill, table=table_help)
    backfill.add_argument("--logs", required=True, **logs_kwargs)

    follow = add_command(
        "follow",
        _follow,
        table=table_help,
        landing="where files arrive",
        checkpoint="progress so far",
    )
    follow.add_argument(
        "--settle", type=float, default=0, help="seconds a file must lie still"
    )
    follow.add_argument(
        "--record", action="store_true", help="keep what each file gave"
    )
    for subparser in (run, follow):
        year_group = subparser.add_mutually_exclusive_group()
        year_group.add_argument("--year", **year_kwargs)
        year_group.add_argument(
            "--year-from-files", action="store_true", help="go by last writes"
        )
    tail = add_command(
        "tail",
        _tail,
        table=table_help,
        checkpoint="positions, and the lines read so far",
    )
    tail.add_argument(
        "--logs", required=True, **logs_kwargs | {"help": "log files or folders"}
    )
    tail.add_argument("--year", **year_kwargs)
    for stream_parser in (follow, tail):
        stream_parser.add_argument("--every", **every_kwargs)
        stream_parser.add_argument(
            "--ignore", default="", metavar="REGEX", help="names that are no logs"
        )
    for subparser in (run, backfill, follow, tail):
        subparser.add_argument(
            "--merge-rotated", action="store_true", help="take syslog.1 for syslog"
        )

    add_command(
        "export",
        _export,
        table=table_help,
        output="the compressed logs and their manifest",
    )

    watch = add_command(
        "watch", _watch, data=data_help, output="the view and its progress"
    )
    watch.add_argument("view", choices=_VIEWS)
    watch.add_argument("--every", **every_kwargs)

    query = add_command("query", _query, data=data_help)
    query.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument(
        "--output", metavar="FOLDER", help="write all rows to this new folder"
    )
    query.add_argument(
        "--rows", type=int, default=50, help="or print this many (default: 50)"
    )

    add_command("show", _show, reports=reports_help).add_argument(
        "--host", help="one machine's report"
    )

    period = add_command("period", _period, table=table_help, reports=reports_help)
    for flag, default in (("--first", date.min), ("--last", date.max)):
        period.add_argument(
            flag, type=date.fromisoformat, default=default, metavar="YYYY-MM-DD"
        )
    period.add_argument(
        "--per", choices=periods.PERIOD_UNITS, help="one row for each of these"
    )
    period.add_argument(
        "--per-host", action="store_true", help="use the findings per machine"
    )

    alerts = add_command("alerts", _alerts, view="the output of watch noise-history")
    alerts.add_argument(
        "--after", type=int, default=-1, metavar="BATCH", help="the last one seen"
    )

    files = add_command("files", _files, table=table_help)
    followed = add_command("followed", _followed, checkpoint="that of follow")
    for listing_parser in (period, files, followed):
        listing_parser.add_argument(
            "--rows", type=int, default=50, help="print this many (default: 50)"
        )

    archive = add_command("archive", _archive, table=table_help)
    archive.add_argument(
        "--keep-days", type=int, default=7, help="days that stay (default: 7)"
    )

    add_command("compact", _compact, table=table_help)
    add_command("expired", _expired).add_argument(
        "folder", help="a view, or stored reports"
    )
    return parser
