"""Record per-file outcomes of each scheduled run to detect files that stop parsing."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.sources.event_table import EventTable
from fleetlog.sources.log_files import decode_uri
from fleetlog.sources.report_store import ReportStore

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("inserted", "duplicates", "unparsed")


def file_outcomes(
    listed_files: DataFrame,
    counts: DataFrame,
    missing_paths: Sequence[str] = (),
    expected_files: DataFrame | None = None,
) -> DataFrame:
    """Return each file's ``location``, ``state`` and counts, given the ``counts`` per ``path``.

    ``listed_files`` has the ``path`` of each file found, and ``missing_paths`` lists those not found.
    ``expected_files`` lists the files that should exist, by absolute ``location``, so that absent
    ones are reported as missing. Its other columns are passed through.
    """
    file_counts = (
        listed_files.select("path")
        .unionByName(counts, allowMissingColumns=True)
        .groupBy(_strip_uri_scheme(decode_uri(F.col("path"))))
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS))
    )
    missing_location = F.explode(
        F.lit(list(missing_paths)).cast("ARRAY<STRING>")
    ).alias("location")
    requested_files = counts.sparkSession.range(0, 1, 1, 1).select(missing_location)
    if expected_files is not None:
        requested_files = expected_files.unionByName(
            requested_files, allowMissingColumns=True
        )
    state = (
        F.when(F.isnull("inserted"), "missing")
        .when(F.col("inserted") > 0, "loaded")
        .when(F.col("duplicates") > 0, "nothing new")
        .when(F.col("unparsed") > 0, "nothing parsed")
        .otherwise("empty")
    )
    return (
        requested_files.withColumn("location", _strip_uri_scheme(F.col("location")))
        .join(file_counts, "location", "full")
        .select(*requested_files.columns, state.alias("state"), *_COUNT_COLUMNS)
        .fillna(0, list(_COUNT_COLUMNS))
    )


def warn_on_failed_files(outcomes: DataFrame) -> None:
    """Log warnings with the number of missing and unparseable files, and an example of each."""
    failures_by_state = outcomes.where(
        F.col("state").isin("missing", "nothing parsed")
    ).groupBy("state")
    for state, count, example in failures_by_state.agg(
        F.count("*"), F.min("location")
    ).collect():
        logger.warning("%s: %d files, such as %s", state, count, example)


class RunLog:
    """Audit log of an event table's ingestion runs, keyed by timestamp."""

    def __init__(self, table: EventTable):
        self._store = ReportStore(table.spark, f"{table.location}/runs")

    def record(
        self, outcomes: DataFrame, generated_at: datetime, page_path: str | None
    ) -> None:
        """Store a run's ``file_outcomes`` and warn about missing or unparseable files."""
        with_page_path = outcomes.withColumn(
            "page_path", F.lit(page_path).cast("string")
        )
        warn_on_failed_files(self._store.write_snapshot(with_page_path, generated_at))

    def read(self) -> DataFrame:
        """Return one row per run and file."""
        return self._store.snapshots()

    def latest(self) -> DataFrame:
        """Return one row per file for the latest run."""
        return self._store.latest_snapshot()


def _strip_uri_scheme(location: Column) -> Column:
    return F.regexp_replace(location, r"^[\w+.-]+:(//[^/]*)?(?=/)", "").alias(
        "location"
    )
