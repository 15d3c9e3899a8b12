"""The event table: Parquet files partitioned by date."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import date
from functools import cached_property, reduce
from hashlib import sha256

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import event_date
from fleetlog.functions.line_format import line_day
from fleetlog.sources import storage
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA

_PARTITION_COLUMNS = ("event_date", "line_day")
_STORED_SCHEMA = f"{EVENT_SCHEMA}, event_date DATE, line_day INT"

# Commit label for a full table rewrite. Any other label is a retention cutoff date.
_REWRITE = "rewrite"


def compute_version(files: Iterable[str]) -> str:
    """Hash event file paths into a version. Files are immutable, so it identifies their rows."""
    relative_paths = sorted("/".join(file.rsplit("/", 3)[1:]) for file in files)
    return sha256("\n".join(relative_paths).encode()).hexdigest()[:24]


def parse_write_job_id(file: str) -> str:
    """Extract the write job id from a file named ``part-<task>-<job>.<...>``."""
    return file.rpartition("/")[2].split("-", 2)[-1].partition(".")[0]


class Snapshot:
    """A point-in-time view of a table: its ``events`` and the data files Spark listed for them."""

    def __init__(self, spark: SparkSession, parts: Sequence[tuple[DataFrame, date]]):
        self._parts = parts
        retained_dfs = (
            df.where(F.col("event_date") >= str(cutoff)) for df, cutoff in parts
        )
        self.events = reduce(
            DataFrame.unionByName,
            retained_dfs,
            storage.create_empty_df(spark, _STORED_SCHEMA),
        )

    def files(self) -> Iterator[str]:
        """Yield the path of every data file."""
        for files in self._files_by_date.values():
            yield from files

    def files_from(self, first_id: int, line_days: Sequence[int]) -> Iterator[str]:
        """Return all files from jobs that wrote an id >= ``first_id`` to any of ``line_days``."""
        predicate = (F.col("id") >= first_id) & F.col("line_day").isin(line_days)
        name_dfs = (
            df.where(predicate).select("_metadata.file_name") for df, _ in self._parts
        )
        job_ids = {
            parse_write_job_id(name)
            for df in name_dfs
            for (name,) in df.distinct().collect()
        }
        return (file for file in self.files() if parse_write_job_id(file) in job_ids)

    def since(self, previous: "Snapshot") -> DataFrame:
        """Return the events appended since the ``previous`` snapshot, opening only new files."""
        job_ids = {
            parse_write_job_id(file)
            for file in set(self.files()).difference(previous.files())
        }
        if not job_ids:
            return self.events.limit(0)
        appended_df, _ = self._parts[-1]
        return appended_df.where(F.col("_metadata.file_name").rlike("|".join(job_ids)))

    def versions_by_date(self) -> dict[date, str]:
        """Return a version hash per date partition that changes whenever its events do."""
        return {
            day: compute_version(files) for day, files in self._files_by_date.items()
        }

    @cached_property
    def _files_by_date(self) -> dict[date, list[str]]:
        files_by_date = defaultdict(list)
        for df, cutoff in self._parts:
            for file in storage.input_files(df):
                if (
                    day := date.fromisoformat(file.split("/")[-3].partition("=")[2])
                ) >= cutoff:
                    files_by_date[day].append(file)
        return files_by_date


class EventTable:
    """The event table stored at ``location``. Supports only one writer at a time.

    Queries prune by the partition column ``event_date``. Loads prune by ``line_day``, the month and
    day in the raw line, because a line's deduplication key has no year. The two normally match, so
    the second partition level adds no files.

    Loads write their files under ``appended``. Table rewrites and drops of old date partitions are
    committed atomically under ``changes``. Neither deletes any files, so in-flight readers can
    finish.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._changes = CommitLog(spark, f"{location}/changes")
        self._appends = f"{location}/appended"
        self._id_marks = f"{location}/_id_marks"

    @property
    def archive(self) -> "EventTable":
        """The archive table for old events. It exists only once events have been archived."""
        return EventTable(self.spark, f"{self.location}/archive")

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return storage.exists(self.spark, self._appends)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        storage.make_folder(self.spark, self._appends)

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the events with their partition columns, listing only ``dates`` if given.

        Files are listed at call time, so every action on the result sees the same rows.
        """
        return self.snapshot(dates).events

    def snapshot(self, dates: Iterable[date] | None = None) -> Snapshot:
        """Return a snapshot with the same events as ``read``, plus their data files."""
        self._require()
        parts = []
        requested_dates = None if dates is None else set(dates)
        for directory, cutoff in self._parts().items():
            live_dates = {day for day in self._dates_in(directory) if day >= cutoff}
            date_paths = [
                f"{directory}/event_date={day}"
                for day in live_dates.intersection(requested_dates or ())
            ]
            if paths := (
                [directory] if live_dates and requested_dates is None else date_paths
            ):
                df = storage.read_parquet(
                    self.spark, paths, _STORED_SCHEMA, basePath=directory
                )
                parts.append((df, cutoff))
        return Snapshot(self.spark, parts)

    def dates(self) -> set[date]:
        """Return the dates that have events, based on partition directory names."""
        self._require()
        parts = self._parts().items()
        return {
            day
            for path, cutoff in parts
            for day in self._dates_in(path)
            if day >= cutoff
        }

    def size_and_free_id(self, snapshot: Snapshot) -> tuple[int, int]:
        """Return the row count and ``first_free_id``, given the current snapshot.

        Both are persisted between loads. Data files are scanned only after other kinds of change.
        """
        if cached_counts := storage.list_names(self.spark, self._size_folder(snapshot)):
            return int(cached_counts[0]), self._id_mark()
        row_count, max_id = snapshot.events.agg(F.count("*"), F.max("id")).first()
        return row_count, self._free_id_above(max_id)

    def carry_size(
        self, snapshot: Snapshot, row_count: int, max_id: int | None
    ) -> None:
        """Persist the row count and id high-water mark after a load, for ``size_and_free_id``."""
        self._free_id_above(max_id)
        storage.make_marker(self.spark, f"{self._size_folder(snapshot)}/{row_count}")

    def with_archived(self, events: DataFrame) -> DataFrame:
        """Union the result of ``read`` with the archived events, if any."""
        return (
            events.unionByName(self.archive.read()) if self.archive.exists() else events
        )

    def read_stream(
        self, view_location: str | None = None, **options: str
    ) -> DataFrame:
        """Stream an initial snapshot of the table, followed by every append.

        Later rewrites don't affect the stream. To preserve this across restarts, pass the location
        of the consuming view, where the starting table version is recorded.
        """
        self._require()
        version = len(self._changes.entries())
        if view_location is not None:
            marker_dir = f"{view_location}/_table_version"
            version = min(
                map(int, storage.list_names(self.spark, marker_dir)), default=version
            )
            storage.make_marker(self.spark, f"{marker_dir}/{version}")

        def open_stream(directory: str) -> DataFrame:
            reader = storage.file_stream_reader(self.spark).options(
                recursiveFileLookup=True, **options
            )
            return reader.schema(EVENT_SCHEMA).parquet(storage.escape_glob(directory))

        appended_df = open_stream(self._appends)
        if version == 0:
            return appended_df
        # Path layout: appended/<version>/<event_date>/<line_day>/<name>.
        file_version = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-4)).cast(
            "int"
        )
        parts = self._parts(version)
        cutoffs = [
            parts.pop(f"{self._appends}/{n}", date.max) for n in range(version + 1)
        ]
        cutoff = F.get(
            F.lit(list(map(str, cutoffs))), F.least(file_version, F.lit(version))
        )
        min_version = cutoffs.count(date.max)
        events = appended_df.where(file_version >= min_version).where(
            event_date() >= cutoff.cast("date")
        )
        for rewrite_dir, min_date in parts.items():
            events = events.union(
                open_stream(rewrite_dir).where(event_date() >= str(min_date))
            )
        return events

    def append(self, events: DataFrame) -> None:
        """Append events that already have ids and ingestion times, creating the table if needed."""
        _write(_rebalance_by_date(events), self._append_folder())

    def insert(
        self,
        events: DataFrame,
        first_id: int | None = None,
        observation: Observation | None = None,
    ) -> int:
        """Insert new events, assigning each an id and an ingestion time.

        Returns the lower bound of the new ids, which is greater than all earlier ids. Pass
        ``first_id`` if ``first_free_id`` was already computed since the table last changed.
        ``observation`` collects the ``rows`` and ``highest_id`` metrics from the write tasks.
        """
        first_id = self.first_free_id() if first_id is None else first_id
        # Assign ids after the last shuffle so they stay unique when tasks are retried.
        events_with_ids = _rebalance_by_date(events).withColumns(
            {
                "id": F.monotonically_increasing_id() + first_id,
                "ingested_at": F.localtimestamp(),
            }
        )
        if observation is not None:
            metrics = F.count("*").alias("rows"), F.max("id").alias("highest_id")
            events_with_ids = events_with_ids.observe(observation, *metrics)
        _write(events_with_ids, self._append_folder())
        return first_id

    def first_free_id(self, current_df: DataFrame | None = None) -> int:
        """Return the next available id and record it as the high-water mark.

        Only ids at or above the previous mark are scanned, so Parquet statistics skip all but the
        latest load. Pass an up-to-date ``read`` result as ``current_df`` to avoid a file listing.
        """
        self.create()
        events = self.read() if current_df is None else current_df
        recent_events = events.where(F.col("id") >= self._id_mark())
        return self._free_id_above(recent_events.agg(F.max("id")).first()[0])

    def replace(self, events: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Atomically replace the table's contents with ``events``. Deleted ids are never reused."""
        self.first_free_id()
        sorted_df = _rebalance_by_date(events).sortWithinPartitions(
            *_PARTITION_COLUMNS, *sort_by
        )
        self._changes.commit_next(
            lambda directory: _write(sorted_df, directory), _REWRITE
        )

    def drop_dates_before(self, cutoff: date) -> None:
        """Logically delete existing rows dated before ``cutoff``, without rewriting any data."""
        self.first_free_id()
        self._changes.commit_next(lambda _directory: None, cutoff.isoformat())

    def superseded_folders(self) -> list[str]:
        """List obsolete partition directories. Delete them once no reader or stream uses them."""
        parts = self._parts()
        append_dirs = [
            f"{self._appends}/{n}"
            for n in storage.list_names(self.spark, self._appends)
        ]
        return [
            f"{directory}/event_date={day}"
            for directory in [*append_dirs, *self._changes.entries().values()]
            for day in self._dates_in(directory)
            if directory not in parts or day < parts[directory]
        ]

    def _id_mark(self) -> int:
        return max(map(int, storage.list_names(self.spark, self._id_marks)), default=1)

    def _free_id_above(self, max_id: int | None) -> int:
        if max_id is not None and max_id > 0:
            storage.make_marker(self.spark, f"{self._id_marks}/{max_id + 1}")
        return self._id_mark()

    def _size_folder(self, snapshot: Snapshot) -> str:
        return f"{self.location}/_sizes/{compute_version(snapshot.files())}"

    def _require(self) -> None:
        if not self.exists():
            raise FileNotFoundError(
                f"no event table at {self.location}; load some logs first"
            )

    def _parts(self, version: int | None = None) -> dict[str, date]:
        """Map each data directory as of ``version`` (default: latest) to its retention cutoff."""
        parts = {f"{self._appends}/0": date.min}
        changes = list(self._changes.entries().items())[:version]
        for commit_version, (name, directory) in enumerate(changes, 1):
            label = name.partition("-")[2]
            if label == _REWRITE:
                parts = {directory: date.min}
            else:
                parts = {
                    path: max(day, date.fromisoformat(label))
                    for path, day in parts.items()
                }
            # Later loads use a new directory so late-arriving rows for dropped dates stay visible.
            parts[f"{self._appends}/{commit_version}"] = date.min
        return parts

    def _append_folder(self) -> str:
        return next(reversed(self._parts()))

    def _dates_in(self, directory: str) -> list[date]:
        names = [
            name.partition("=") for name in storage.list_names(self.spark, directory)
        ]
        return [
            date.fromisoformat(value)
            for column, _, value in names
            if column == "event_date"
        ]


def _rebalance_by_date(events: DataFrame) -> DataFrame:
    """Add the partition columns and rebalance by date, splitting skewed dates across tasks."""
    rebalanced_df = events.withColumn("event_date", event_date()).hint(
        "rebalance", "event_date"
    )
    return rebalanced_df.withColumn("line_day", line_day(F.col("raw_line")))


def _write(events: DataFrame, directory: str) -> None:
    output_df = events.select(*EVENT_COLUMNS, *_PARTITION_COLUMNS)
    output_df.write.partitionBy(*_PARTITION_COLUMNS).parquet(directory, mode="append")
