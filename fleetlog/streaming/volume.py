"""Live views of log volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import HOUR, seconds_between
from fleetlog.operators.noise import score_hourly_counts
from fleetlog.operators.overview import hourly_counts
from fleetlog.plans.summaries import HourlyRollup
from fleetlog.session import run_concurrently
from fleetlog.sources.scratch import cached
from fleetlog.sources.state_table import StateTable
from fleetlog.streaming.base import LiveView


class HourlyVolume(LiveView):
    """Fleet-wide ``total``, ``errors`` and ``security`` counts per hour."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "hour TIMESTAMP_NTZ, total BIGINT, errors BIGINT, security BIGINT"
        self._hours = StateTable(spark, f"{location}/hours", schema)

    def prepare(self, events: DataFrame) -> DataFrame:
        return hourly_counts(events)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_id, batch, ["hour"])

    def read(self) -> DataFrame:
        return self._hours.read()

    def noise_score(self) -> DataFrame:
        """Compute the fleet's noise score for the latest hour from the published counts."""
        return score_hourly_counts(self.read()).drop("hours")


class NoiseMonitor(LiveView):
    """Each host's hourly ``counts`` and the noise score of its latest hour.

    A host's row retains the 25 hours that its score depends on. Hours are only ever added, so an
    evicted hour can't re-enter that window, and a batch is scored without reading older counts.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.counts = HourlyRollup(spark, f"{location}/counts")
        schema = (
            "host STRING, hours ARRAY<STRUCT<hour: TIMESTAMP_NTZ, total: BIGINT>>, "
            "available BOOLEAN, reason STRING, hour TIMESTAMP_NTZ, latest_count BIGINT, "
            "baseline_mean DOUBLE, baseline_stdev DOUBLE, z_score DOUBLE, verdict STRING"
        )
        self._scores = StateTable(spark, f"{location}/scores", schema)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("host", "ts", "severity")

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        with cached(hourly_counts(batch, ["host"])) as updates:
            totals = (
                self._scores.read()
                .select("host", F.inline("hours"))
                .unionByName(updates.select("host", "hour", "total"))
                .groupBy("host", "hour")
                .agg(F.sum("total").alias("total"))
            )
            run_concurrently(
                self.spark,
                lambda: self.counts.merge_counts(batch_id, updates),
                lambda: self._scores.overwrite(
                    batch_id, score_hourly_counts(totals, ["host"])
                ),
            )

    def read(self) -> DataFrame:
        return self._scores.read().drop("hours")


class SilentHosts(LiveView):
    """Each host's last event time and state: ``active``, ``silent`` or ``never seen``.

    Inactivity is measured against the latest event time across all hosts, not wall-clock time, so
    any batch can change the state of hosts that are absent from it.
    """

    output_mode = "complete"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        fleet: DataFrame,
        silent_after: int = 6 * HOUR,
    ):
        super().__init__(spark, location)
        self._listed = fleet.select("host", F.lit(True).alias("listed"), "site")
        self._silent_after = silent_after
        schema = (
            "host STRING, listed BOOLEAN, site STRING, last_seen TIMESTAMP_NTZ, "
            "silent_seconds BIGINT, state STRING"
        )
        self._states = StateTable(spark, f"{location}/states", schema)

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.groupBy("host").agg(F.max("ts").alias("last_seen"))

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        state = (
            F.when(F.isnull("last_seen"), "never seen")
            .when(F.col("silent_seconds") >= self._silent_after, "silent")
            .otherwise("active")
        )
        max_event_time = batch.agg(F.max("last_seen")).scalar()
        states = (
            batch.join(self._listed, "host", "full")
            .fillna({"listed": False})
            .withColumn("silent_seconds", seconds_between("last_seen", max_event_time))
            .withColumn("state", state)
        )
        self._states.overwrite(batch_id, states)

    def read(self) -> DataFrame:
        return self._states.read()
