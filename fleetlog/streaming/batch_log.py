"""Per-file ingestion metrics for each batch of a streaming load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.plans.run_log import warn_on_failed_files
from fleetlog.sources import storage
from fleetlog.sources.commits import CommitLog

_SCHEMA = (
    "batch_id BIGINT, location STRING, state STRING, "
    "inserted BIGINT, duplicates BIGINT, unparsed BIGINT"
)


class BatchLog:
    """The audit log of ``ingest_stream``, stored in its checkpoint folder.

    Counts are committed only once, before their events are appended. A batch replayed after a
    restart finds its own events already in the table, but the log still reports them as inserted.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self._spark = spark
        self._log = CommitLog(spark, f"{checkpoint}/files")

    def record(self, batch_id: int, step: int, outcomes: DataFrame) -> None:
        """Commit the ``file_outcomes`` of one batch step and warn about files that didn't parse."""
        batch_outcomes = outcomes.withColumn("batch_id", F.lit(batch_id).cast("long"))
        folder = self._log.commit(
            f"{batch_id:012d}-{step}", batch_outcomes.write.parquet
        )
        warn_on_failed_files(self._read([folder]))

    def read(self, after_batch: int = -1) -> DataFrame:
        """Return one row per file read after ``after_batch``, without opening earlier entries."""
        commits = self._log.entries().items()
        return self._read(
            [path for name, path in commits if int(name.split("-")[0]) > after_batch]
        )

    def by_file(self) -> DataFrame:
        """Return each file's total ``reads`` and ``inserted`` events, and its last read's metrics.

        A file that has grown is reread in full, so its old lines keep its state at ``nothing new``
        when its format changes. ``stopped_parsing`` flags this case: the file produced events
        before, but its last read inserted none and had either more unparsed lines than the previous
        read or only unparsed lines.
        """
        prev_unparsed = F.lag("unparsed").over(
            Window.partitionBy("location").orderBy("batch_id")
        )
        only_new_rejects = (F.col("inserted") == 0) & (
            F.col("unparsed") > F.zeroifnull(prev_unparsed)
        )
        metrics = F.struct(
            F.col("batch_id").alias("last_batch"),
            "state",
            (F.col("inserted") + F.col("duplicates") + F.col("unparsed")).alias(
                "lines"
            ),
            "unparsed",
            (only_new_rejects | (F.col("state") == "nothing parsed")).alias(
                "stopped_parsing"
            ),
        )
        return (
            self.read()
            .select("location", "inserted", metrics.alias("last"))
            .groupBy("location")
            .agg(F.count("*"), F.sum("inserted"), F.max("last"))
            .toDF("location", "reads", "inserted", "last")
            .select("location", "reads", "inserted", "last.*")
            .withColumn(
                "stopped_parsing", F.col("stopped_parsing") & (F.col("inserted") > 0)
            )
        )

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return storage.create_empty_df(self._spark, _SCHEMA)
        return storage.read_parquet(self._spark, folders, _SCHEMA)
