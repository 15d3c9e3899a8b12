"""Storage for report snapshots, keyed by timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import timestamp_ntz_literal
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.storage import read_parquet


class ReportStore:
    """Stores one snapshot per ``generated_at``, with a single report row or one row per host."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._log = CommitLog(spark, location)

    def write_snapshot(self, report: DataFrame, generated_at: datetime) -> DataFrame:
        """Write a report unless one exists for ``generated_at``, and return the stored snapshot."""
        snapshot_df = report.select(
            timestamp_ntz_literal(generated_at).alias("generated_at"), "*"
        )
        if "host" in report.columns:
            snapshot_df = snapshot_df.sortWithinPartitions("host")
        snapshot_dir = self._log.commit(
            f"{generated_at:%Y%m%dT%H%M%S%f}", snapshot_df.write.parquet
        )
        return read_parquet(self._spark, [snapshot_dir], snapshot_df.schema)

    def is_empty(self) -> bool:
        """Return True if no report has been stored yet."""
        return self._log.newest() is None

    def snapshots(self) -> DataFrame:
        """Read all report snapshots."""
        return read_parquet(self._spark, self._folders())

    def latest_snapshot(self) -> DataFrame:
        """Read the snapshot with the latest timestamp, without opening any others."""
        return read_parquet(self._spark, self._folders()[-1:])

    def host_report(self, host: str) -> DataFrame:
        """Return a host's row in the latest snapshot. Files are sorted by host for fast lookups."""
        return self.latest_snapshot().where(F.col("host") == host)

    def _folders(self) -> list[str]:
        snapshot_dirs = list(self._log.entries().values())
        if not snapshot_dirs:
            raise FileNotFoundError(f"no report has been stored at {self._location}")
        return snapshot_dirs
