"""Incremental refresh of report findings, without rescanning the full history."""

import json
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.operators.report import Findings, headline_columns
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.state_table import StateTable


def refresh_findings(
    table: EventTable,
    location: str,
    by: Sequence[str] = (),
    start_date: date = date.min,
    end_date: date = date.max,
) -> Findings:
    """Incrementally refresh the findings stored per ``event_date`` and return the stored result.

    Each date's findings record the version of their source event files, and only dates whose files
    have changed are read, whether the cause was a load, a stream, retagging or an interrupted job.
    Each date's findings are overwritten atomically, so the refresh is idempotent. Use a separate
    ``location`` for each ``by``.

    Dates before ``start_date`` or after ``end_date`` are not refreshed, read or returned.
    """
    snapshot = table.snapshot()
    keys = ["event_date", *by]
    schema = _pack_findings(
        Findings.planned(snapshot.events.limit(0), keys)
    ).schema.toDDL()
    store = StateTable(
        table.spark, location, f"{schema}, version STRING", dated_by="event_date"
    )

    all_versions = snapshot.versions_by_date().items()
    versions = {
        day: version for day, version in all_versions if start_date <= day <= end_date
    }
    stored_versions = dict(
        store.read(versions).select("event_date", "version").distinct().collect()
    )
    stale = {
        day: version
        for day, version in versions.items()
        if stored_versions.get(day) != version
    }
    if stale:
        versions_json = json.dumps(
            {str(day): version for day, version in stale.items()}
        )
        version_map = F.from_json(F.lit(versions_json), "MAP<STRING, STRING>")
        version = F.try_element_at(version_map, F.col("event_date").cast("string"))
        recomputed = _pack_findings(
            Findings.planned(snapshot.events.where(version.isNotNull()), keys)
        )
        store.overwrite(uuid.uuid4().hex, recomputed.withColumn("version", version))

    packed = store.read(versions)
    return Findings(
        *(packed.where(F.isnotnull(n)).select(f"{n}.*") for n in Findings._fields)
    )


def daily_overview(findings: Findings, previous: Findings) -> DataFrame:
    """Return headline metrics per date, plus a grand total row with a null ``event_date``.

    ``added`` is the change in event count since the ``previous`` findings.
    """
    by_date = findings.report(["event_date"])
    reports = by_date.unionByName(findings.report(), allowMissingColumns=True)
    previous_totals = (
        previous.totals(["event_date"]).rollup("event_date").agg(F.sum("total"))
    )
    is_same_date = F.col("event_date").eqNullSafe(F.col("earlier_date"))
    return reports.join(
        previous_totals.toDF("earlier_date", "earlier_total"), is_same_date, "left"
    ).select(
        "event_date",
        (F.col("summary.total") - F.zeroifnull("earlier_total")).alias("added"),
        "status",
        *(f"summary.{name}" for name in ("total", "errors", "hosts", "processes")),
        *headline_columns(),
    )


def _pack_findings(findings: Findings) -> DataFrame:
    """Union both findings DataFrames, nesting each in its own struct column."""
    tallies, listed = (
        df.select("event_date", F.struct("*").alias(name))
        for name, df in findings._asdict().items()
    )
    return tallies.unionByName(listed, allowMissingColumns=True)
