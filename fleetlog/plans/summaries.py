"""Materialized aggregates and sketches that serve queries without rescanning events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.operators import sketches
from fleetlog.operators.dedup import with_line_identity
from fleetlog.operators.overview import hourly_counts
from fleetlog.operators.parsing import Year
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.state_table import StateTable
from fleetlog.sources.storage import read_parquet


class HourlyRollup:
    """Incrementally updated ``total``, ``errors`` and ``security`` counts per host and hour."""

    def __init__(self, spark: SparkSession, location: str):
        schema = (
            "host STRING, hour TIMESTAMP_NTZ, total BIGINT, errors BIGINT, security BIGINT, "
            "added BIGINT, load_id STRING"
        )
        self._table = StateTable(spark, location, schema, dated_by="hour")

    def merge(self, load_id: str | int, events: DataFrame) -> None:
        """Merge a load's events into the rollup, however late they are. Idempotent per ``load_id``."""
        self.merge_counts(load_id, hourly_counts(events, ["host"]))

    def merge_counts(self, load_id: str | int, counts: DataFrame) -> None:
        """Upsert a load's precomputed per-host ``hourly_counts``. See ``merge``."""
        updates = counts.withColumns(
            {"added": F.col("total"), "load_id": F.lit(str(load_id))}
        )
        aggregations = dict.fromkeys(["total", "errors", "security"], F.sum)
        self._table.upsert(load_id, updates, ["host", "hour"], aggregations)

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._table.read().drop("added", "load_id")

    def read_with_effect(self, load_id: str | int) -> DataFrame:
        """Return the current counts with the latest load's ``added`` count and upsert ``action``."""
        added = F.when(F.col("load_id") == str(load_id), F.col("added")).otherwise(0)
        action = (
            F.when(F.col("added") == 0, "unchanged")
            .when(F.col("added") == F.col("total"), "inserted")
            .otherwise("updated")
        )
        counts = self._table.read().withColumn("added", added).drop("load_id")
        return counts.withColumn("action", action)


class DistinctCountSketches:
    """Daily HyperLogLog sketches for estimating distinct counts over any set of dates."""

    def __init__(self, spark: SparkSession, location: str):
        schema = "event_date DATE, total BIGINT, hosts BINARY, processes BINARY, messages BINARY"
        self._table = StateTable(spark, location, schema, dated_by="event_date")

    def merge(self, load_id: str | int, events: DataFrame) -> None:
        """Merge a load's events into the sketches. Idempotent per ``load_id``."""
        sketch_aggs = dict.fromkeys(["hosts", "processes", "messages"], F.hll_union_agg)
        daily_sketches = sketches.daily_sketches(events)
        self._table.upsert(
            load_id, daily_sketches, ["event_date"], {"total": F.sum, **sketch_aggs}
        )

    def estimates(self) -> DataFrame:
        """Return estimated distinct counts per date, plus an overall row with a null date."""
        return sketches.distinct_estimates(self._table.read())


class LineBloomFilter:
    """Stored Bloom filter of line identities, for duplicate checks without reading the event table."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._log = CommitLog(spark, location)

    def rebuild(self, events: DataFrame) -> None:
        """Build and store a new filter sized for ``events``."""
        self._log.commit_next(sketches.build_bloom_filter(events).write.parquet)

    def screen(self, lines: DataFrame, year: Year = None) -> DataFrame:
        """Return ``maybe_stored`` for each parseable numbered line. False means definitely new."""
        commit_dir = self._log.newest()
        if commit_dir is None:
            raise FileNotFoundError(f"no filter has been stored at {self._location}")
        bloom_filter = read_parquet(
            self._spark, [commit_dir], "word BIGINT, bits BIGINT, words BIGINT"
        )
        valid_lines = with_line_identity(lines, year).where(F.col("ts").isNotNull())
        return sketches.probe_bloom_filter(valid_lines, bloom_filter)
