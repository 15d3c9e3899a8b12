"""Incrementally extract new lines from log files that are repeatedly collected in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators import growth
from fleetlog.sources import scratch, storage
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.schemas import SCHEMAS

_CHANGES_SCHEMA = (
    "file_id BIGINT, host STRING, file_name STRING, previous_id BIGINT, lines BIGINT, kept BIGINT, "
    "new_lines BIGINT, change STRING"
)


class FileTailer:
    """Tracks the new lines and change record of each processed file version under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._log = CommitLog(spark, location)

    def follow(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Store the new lines of unprocessed file versions and return them for ingestion.

        Lines and change records are committed atomically, so a failure cannot duplicate or lose lines.
        Each version is compared once, against the latest earlier version available at that time.
        """
        with scratch.Workspace() as workspace:
            new_versions = growth.link_file_versions(files).join(
                self.changes(), "file_id", "left_anti"
            )
            pending = workspace.save(new_versions)
            if pending.isEmpty():
                return lines.limit(0)
            file_ids = pending.select(
                F.explode(F.array("file_id", "previous_id")).alias("file_id")
            )
            indexed_lines = workspace.save(growth.with_line_positions(lines, file_ids))
            changes = workspace.save(growth.detect_file_changes(pending, indexed_lines))

            def write_outputs(output_dir: str) -> None:
                changes.write.parquet(f"{output_dir}/changes")
                growth.extract_new_lines(changes, indexed_lines).write.parquet(
                    f"{output_dir}/tails"
                )

            commit_dir = self._log.commit_next(write_outputs)
        return storage.read_parquet(
            self._spark, [f"{commit_dir}/tails"], SCHEMAS["log_lines"]
        )

    def changes(self) -> DataFrame:
        """Return one row per processed file version, as produced by ``growth.detect_file_changes``."""
        return self._read("changes", _CHANGES_SCHEMA)

    def tails(self) -> DataFrame:
        """Return all lines emitted so far."""
        return self._read("tails", SCHEMAS["log_lines"])

    def _read(self, subdir: str, schema: str) -> DataFrame:
        paths = [
            f"{commit_dir}/{subdir}" for commit_dir in self._log.entries().values()
        ]
        if not paths:
            return storage.create_empty_df(self._spark, schema)
        return storage.read_parquet(self._spark, paths, schema)
