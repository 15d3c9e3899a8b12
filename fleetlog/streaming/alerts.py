"""Live alert views for brute-force login attempts and error bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import MINUTE, event_date, period_index
from fleetlog.functions.tags import has_severity
from fleetlog.operators.logins import remote_failures
from fleetlog.operators.overview import time_range_aggregates
from fleetlog.operators.sequences import with_burst_start
from fleetlog.sources.scratch import cached
from fleetlog.sources.state_table import StateTable, collect_dates
from fleetlog.streaming.base import LiveView

_WINDOW_KEYS = ["address", "window_start", "window_end"]


class FailedLoginAlerts(LiveView):
    """Addresses with at least ``min_attempts`` failed logins fleet-wide in a sliding window."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        min_attempts: int = 10,
        window: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, location)
        self._min_attempts = min_attempts
        self._window = F.window("ts", window, slide)
        schema = (
            "address STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, "
            "attempts BIGINT, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ"
        )
        self._alerts = StateTable(
            spark, f"{location}/alerts", schema, dated_by="window_start"
        )
        self._counts = StateTable(
            spark, f"{location}/counts", schema, dated_by="window_start"
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        windowed = remote_failures(events).select(
            "address", "ts", self._window.alias("window")
        )
        return windowed.select("ts", "address", "window.*").toDF("ts", *_WINDOW_KEYS)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(_WINDOW_KEYS).agg(
            F.count("*").alias("attempts"), *time_range_aggregates()
        )
        with cached(counts) as updates:
            merge_funcs = {"attempts": F.sum, "first": F.min, "last": F.max}
            self._counts.upsert(batch_id, updates, _WINDOW_KEYS, merge_funcs)
            totals = self._counts.read(collect_dates(updates, F.col("window_start")))
        self._alerts.overwrite(
            batch_id, totals.where(F.col("attempts") >= self._min_attempts)
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class ErrorBursts(LiveView):
    """Each host's errors, sessionized into bursts with at most ``gap`` seconds between errors.

    Bursts of every size are stored, since a late-arriving error can merge two small ones. Stored
    bursts are split at midnight and merged on read, so a batch needs only its own date partitions,
    even during a burst that has lasted for months.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        gap: int = 5 * MINUTE,
        min_errors: int = 5,
    ):
        super().__init__(spark, location)
        self._gap = gap
        self._min_errors = min_errors
        schema = "host STRING, first TIMESTAMP_NTZ, last TIMESTAMP_NTZ, errors BIGINT"
        self._runs = StateTable(spark, f"{location}/runs", schema, dated_by="first")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.where(has_severity("ERROR")).select("host", "ts")

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        period_counts = (
            batch.groupBy(
                "host", event_date(), period_index("ts", self._gap).alias("period")
            )
            .agg(*time_range_aggregates(), F.count("*").alias("errors"))
            .drop("event_date", "period")
        )
        with cached(period_counts) as updates:
            intervals = updates.unionByName(
                self._runs.read(collect_dates(updates, F.col("first")))
            )
            bursts = self._joined(
                intervals.select("*", event_date("first")), ["host", "event_date"]
            )
            self._runs.overwrite(batch_id, bursts.drop("event_date"))

    def read(self) -> DataFrame:
        return self._joined(self._runs.read(), ["host"]).where(
            F.col("errors") >= self._min_errors
        )

    def _joined(self, intervals: DataFrame, keys: list[str]) -> DataFrame:
        return (
            with_burst_start(intervals, keys, self._gap)
            .groupBy(*keys, F.col("burst_start").alias("first"))
            .agg(F.max("last").alias("last"), F.sum("errors").alias("errors"))
        )
