"""Live views of service state and of recovery from out-of-memory (OOM) kills."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import DAY, MINUTE, add_seconds, event_date
from fleetlog.operators.services import (
    extract_kill_and_start_signals,
    match_kills_to_restarts,
    service_states,
)
from fleetlog.sources.scratch import cached
from fleetlog.sources.state_table import StateTable, collect_dates
from fleetlog.streaming.base import LiveView


class ServiceState(LiveView):
    """Each service's up/down state. Only the latest timestamps matter, so late data is safe."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "host STRING, unit STRING, state STRING, last_up TIMESTAMP_NTZ, last_down TIMESTAMP_NTZ"
        self._states = StateTable(spark, f"{location}/states", schema)

    def prepare(self, events: DataFrame) -> DataFrame:
        return service_states(events)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        self._states.upsert(batch_id, batch, ["host", "unit"])

    def read(self) -> DataFrame:
        return self._states.read()


class MemoryKillRecovery(LiveView):
    """OOM-killed processes, each matched to its restart within ``max_delay`` seconds, if any.

    A kill is published immediately and updated when its restart arrives. The two can arrive out of
    order, so both are stored, and a batch recomputes only the services and dates that it affects.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_delay: int = 10 * MINUTE
    ):
        super().__init__(spark, location)
        self._span = max_delay
        self._marks = StateTable(
            spark,
            f"{location}/marks",
            "event_date DATE, host STRING, victim STRING, ts TIMESTAMP_NTZ, "
            "killed BOOLEAN, started BOOLEAN",
            dated_by="event_date",
        )
        self._kills = StateTable(
            spark,
            f"{location}/kills",
            "host STRING, victim STRING, killed_at TIMESTAMP_NTZ, restarted_at TIMESTAMP_NTZ, "
            "seconds BIGINT",
            dated_by="killed_at",
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return extract_kill_and_start_signals(events)

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        signals = batch.groupBy(event_date(), "host", "victim", "ts").agg(
            F.bool_or("killed").alias("killed"), F.bool_or("started").alias("started")
        )
        with cached(signals) as updates:
            merge_funcs = {"killed": F.bool_or, "started": F.bool_or}
            self._marks.upsert(
                batch_id, updates, ["event_date", "host", "victim", "ts"], merge_funcs
            )
            self._kills.upsert(
                batch_id, self._changed(updates), ["killed_at", "host", "victim"]
            )

    def read(self) -> DataFrame:
        return self._kills.read()

    def _changed(self, updates: DataFrame) -> DataFrame:
        # A signal affects kills up to `max_delay` earlier, and each kill looks that far ahead.
        since = add_seconds(F.col("ts"), -self._span).cast("date")
        until = add_seconds(F.col("event_date").cast("timestamp_ntz"), DAY + self._span)
        signals = self._marks.read(collect_dates(updates, since, until))
        affected = updates.select(
            "host",
            "victim",
            F.explode(F.sequence(since, "event_date")).alias("event_date"),
        ).distinct()
        recoveries = match_kills_to_restarts(signals, self._span)
        changed = recoveries.select("*", event_date("killed_at")).join(
            affected, affected.columns
        )
        return changed.select(recoveries.columns)
