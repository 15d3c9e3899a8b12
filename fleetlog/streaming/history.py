"""Noise scores per host and hour, recomputed as late events arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlog.functions.scoring import BASELINE_HOURS, NORMAL
from fleetlog.operators.noise import score_every_hour
from fleetlog.operators.overview import hourly_counts
from fleetlog.sources import storage
from fleetlog.sources.commits import CommitLog
from fleetlog.sources.scratch import cached
from fleetlog.sources.state_table import StateTable, collect_dates
from fleetlog.streaming.base import LiveView

# ``hours`` is a bitmask of the hours of the day that have events.
_CALENDAR_SCHEMA = "host STRING, day DATE, hours INT, last_batch BIGINT"
_SCORES_SCHEMA = (
    "host STRING, total BIGINT, available BOOLEAN, reason STRING, hour TIMESTAMP_NTZ, "
    "latest_count BIGINT, baseline_mean DOUBLE, baseline_stdev DOUBLE, z_score DOUBLE, "
    "verdict STRING"
)
_ALERTS_SCHEMA = (
    "batch_id BIGINT, host STRING, hour TIMESTAMP_NTZ, change STRING, earlier_verdict STRING, "
    "verdict STRING, latest_count BIGINT, z_score DOUBLE"
)


class NoiseHistory(LiveView):
    """``noise_history`` per host, plus a changelog of the alerts affected by each batch.

    An event changes the score of its own hour and of the next 24 non-empty hours, which in turn use
    the preceding 24 as a baseline, however far apart those are. A calendar table with one small row
    per host and day indexes these hours, so a batch reads and rewrites only the date partitions
    that contain them.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._calendar = StateTable(spark, f"{location}/calendar", _CALENDAR_SCHEMA)
        self._scores = StateTable(
            spark, f"{location}/scores", _SCORES_SCHEMA, dated_by="hour"
        )
        self._alerts = CommitLog(spark, f"{location}/alerts")

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.select("host", "ts", "severity")

    def publish(self, batch: DataFrame, batch_id: int) -> None:
        batch_id_col = F.lit(batch_id).cast("long")
        with cached(
            hourly_counts(batch, ["host"]).select("host", "hour", "total")
        ) as updates:
            hour_mask = F.bit_or(F.expr("shiftleft(1, hour(hour))")).alias("hours")
            days = updates.groupBy("host", _day_column()).agg(
                hour_mask, batch_id_col.alias("last_batch")
            )
            self._calendar.upsert(batch_id, days, ["host", "day"], {"hours": F.bit_or})
            with (
                cached(
                    _get_rescoring_days(self._calendar.read(), batch_id)
                ) as rescoring_days,
                cached(self._rescored(updates, rescoring_days)) as rescored,
            ):
                # Commit the alerts first: upserting the scores overwrites the previous verdicts.
                alerts = _get_changed_alerts(rescored).withColumn(
                    "batch_id", batch_id_col
                )
                self._alerts.commit(
                    f"{batch_id:012d}", alerts.hint("rebalance").write.parquet
                )
                self._scores.upsert(
                    batch_id, rescored.drop("earlier_verdict"), ["host", "hour"]
                )

    def read(self) -> DataFrame:
        return self._scores.read().drop("total")

    def alerts(self, after_batch: int = -1) -> DataFrame:
        """Return the alert changes (``raised``, ``changed``, ``withdrew``) after ``after_batch``.

        Any verdict other than normal is an alert. For example, a quiet hour's alert is withdrawn
        when its missing lines arrive. A consumer that tracks its last ``batch_id`` sees each change
        exactly once.
        """
        paths = [
            path
            for name, path in self._alerts.entries().items()
            if int(name) > after_batch
        ]
        if not paths:
            return storage.create_empty_df(self.spark, _ALERTS_SCHEMA)
        return storage.read_parquet(self.spark, paths, _ALERTS_SCHEMA)

    def _rescored(self, updates: DataFrame, rescoring_days: DataFrame) -> DataFrame:
        existing = self._scores.read(collect_dates(rescoring_days, F.col("day")))
        counts = (
            _filter_by_days(
                existing.select("host", "hour", "total", "verdict"), rescoring_days
            )
            .unionByName(updates, allowMissingColumns=True)
            .groupBy("host", "hour")
            .agg(
                F.sum("total").alias("total"), F.max("verdict").alias("earlier_verdict")
            )
        )
        scored = score_every_hour(counts, ["host"], keep=["total", "earlier_verdict"])
        return _filter_by_days(scored, rescoring_days.where("is_rescored"))


def _get_rescoring_days(calendar: DataFrame, batch_id: int) -> DataFrame:
    """Return the days whose scores a batch may change (``is_rescored``) and their baseline days."""
    asc_window = Window.partitionBy("host").orderBy("day")
    running_window = asc_window.rowsBetween(Window.unboundedPreceding, 0)
    desc_window = Window.partitionBy("host").orderBy(F.desc("day"))
    is_updated = F.col("last_batch") == batch_id
    start = F.col("start")
    end = F.col("end")
    # Index each host's non-empty hours consecutively; a day covers the range [start, end).
    indexed = calendar.withColumn(
        "end", F.sum(F.bit_count("hours")).over(running_window)
    )
    indexed = indexed.withColumn("start", end - F.bit_count("hours"))
    hours_since_update = start - F.max(F.when(is_updated, end)).over(running_window)
    hours_until_update = F.min(F.when(is_updated, start)).over(desc_window) - end
    return indexed.select(
        "host",
        "day",
        (hours_since_update < BASELINE_HOURS).alias("is_rescored"),
        (hours_until_update < BASELINE_HOURS).alias("is_baseline"),
    ).where("is_rescored OR is_baseline")


def _get_changed_alerts(rescored: DataFrame) -> DataFrame:
    old, new = (
        F.nullif(name, F.lit(NORMAL)) for name in ("earlier_verdict", "verdict")
    )
    change = (
        F.when(old.isNull(), "raised")
        .when(new.isNull(), "withdrew")
        .otherwise("changed")
    )
    detail_cols = "earlier_verdict", "verdict", "latest_count", "z_score"
    changed = rescored.where(~old.eqNullSafe(new))
    return changed.select("host", "hour", change.alias("change"), *detail_cols)


def _filter_by_days(hourly: DataFrame, days: DataFrame) -> DataFrame:
    return (
        hourly.select("*", _day_column())
        .join(days, ["host", "day"], "semi")
        .drop("day")
    )


def _day_column() -> Column:
    return F.col("hour").cast("date").alias("day")
