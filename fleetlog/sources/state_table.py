"""Incrementally updated state tables, stored as plain Parquet partitions."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.sources import scratch, storage
from fleetlog.sources.commits import CommitLog


class StateTable:
    """A versioned Parquet table partitioned as ``state_date=<date>/batch=<number>``.

    Reads use the latest committed batch of each date. A batch fully rewrites every date it affects,
    so there is no merge on read and the cost of a batch doesn't grow with history. A batch becomes
    visible once its commit marker exists, and writes are idempotent per batch id. The partition
    date comes from the ``dated_by`` column; without one, all rows go into a single partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        dated_by: str | None = None,
    ):
        self._spark = spark
        self._location = location
        self._log = CommitLog(spark, location)
        self._schema = schema
        self._dated_by = dated_by

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows for ``dates`` (default: all), without listing other partitions."""
        folders = self._newest(dates, self._log.entries())
        if not folders:
            return storage.create_empty_df(self._spark, self._schema)
        return storage.read_parquet(self._spark, folders, self._schema)

    def overwrite(self, batch_id: str | int, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df``."""

        def write_batch(attempt: str) -> None:
            day = F.col(self._dated_by).cast("date") if self._dated_by else F.lit("all")
            output_df = df.withColumns(
                {"state_date": day, "batch": F.lit(_get_commit_serial(attempt))}
            )
            writer = output_df.hint("rebalance", "state_date").write.partitionBy(
                "state_date", "batch"
            )
            writer.parquet(self._location, mode="append")

        commits = self._log.entries()
        if not _has_batch(commits, batch_id):
            self._log.commit_next(write_batch, str(batch_id), serial=len(commits))

    def upsert(
        self,
        batch_id: str | int,
        df: DataFrame,
        keys: Sequence[str],
        merge_funcs: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> None:
        """Upsert ``df``, which must have at most one row per key, into its date partitions.

        Each column takes the new value unless ``merge_funcs`` maps it to an aggregate like ``sum``.
        """

        def merge_column(name: str) -> Column:
            return (
                merge_funcs[name](name)
                if name in (merge_funcs or ())
                else F.max_by(name, "is_new")
            )

        commits = self._log.entries()
        if not commits or _has_batch(commits, batch_id):
            self.overwrite(batch_id, df)
            return
        with scratch.cached(df) as updates:
            existing = self.read(
                self._dated_by and collect_dates(updates, F.col(self._dated_by))
            )
            combined = existing.withColumn("is_new", F.lit(False)).unionByName(
                updates.withColumn("is_new", F.lit(True))
            )
            aggs = [
                merge_column(name).alias(name)
                for name in existing.columns
                if name not in keys
            ]
            self.overwrite(batch_id, combined.groupBy(*keys).agg(*aggs))

    def superseded_folders(self) -> list[str]:
        """List superseded and uncommitted partition folders, to be expired between batches."""
        latest_folders = set(self._newest(None, self._log.entries()))
        all_folders = self._partitions(None).select("folder").distinct().collect()
        return sorted(
            folder for (folder,) in all_folders if folder not in latest_folders
        )

    def _newest(
        self, dates: Iterable[date] | None, commits: dict[str, str]
    ) -> list[str]:
        """Return the folder of the latest committed batch for each date."""
        if not commits:
            return []
        serials = F.lit(" ".join(map(_get_commit_serial, commits.values())))
        committed = self._partitions(dates).where(serials.contains(F.col("batch")))
        return [
            row[1]
            for row in committed.groupBy("state_date").agg(F.max("folder")).collect()
        ]

    def _partitions(self, dates: Iterable[date] | None) -> DataFrame:
        """Parse each file's partition from its path, without opening the file."""
        names = {n for n in storage.list_names(self._spark, self._location) if "=" in n}
        if dates is not None:
            names &= {f"state_date={day}" for day in dates}
        files = storage.list_paths(
            self._spark, [f"{self._location}/{name}" for name in names]
        )
        path_pattern = "(.*/state_date=(.*)/batch=(.*))/"
        partition_cols = (
            F.regexp_extract("path", path_pattern, group) for group in (1, 2, 3)
        )
        return files.select(*partition_cols).toDF("folder", "state_date", "batch")


def find_superseded_folders(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield ``superseded_folders`` for every table at or below a folder, such as a live view's."""
    names = storage.list_names(spark, folder)
    if any(name.startswith("state_date=") for name in names):
        yield from StateTable(spark, folder, schema="").superseded_folders()
    elif "_commits" not in names:
        for child_path in (
            f"{folder}/{name}" for name in names if not name.startswith("_")
        ):
            if storage.is_folder(spark, child_path):
                yield from find_superseded_folders(spark, child_path)


def collect_dates(
    df: DataFrame, start: Column, end: Column | None = None
) -> list[date]:
    """Collect the sorted distinct dates from each row's ``start`` through its optional ``end``.

    A batch spans few dates, so they are safe to collect to the driver.
    """
    end = start if end is None else end
    dates = df.select(F.explode(F.sequence(start.cast("date"), end.cast("date"))))
    return sorted(day for (day,) in dates.distinct().collect())


def _has_batch(commits: dict[str, str], batch_id: str | int) -> bool:
    return any(name.partition("-")[2] == str(batch_id) for name in commits)


def _get_commit_serial(attempt: str) -> str:
    """Return a commit's serial plus the suffix that distinguishes it from uncommitted attempts."""
    name = attempt.rpartition("/")[2]
    return f"{name.partition('-')[0]}.{name.rpartition('.')[2]}"
