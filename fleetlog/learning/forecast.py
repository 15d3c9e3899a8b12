"""Hourly log volume forecasting per host.

The model is multiplicative: it combines the host's volume, hour-of-day share and weekend share.
Both shares are smoothed towards a fleet-wide prior, most strongly for low-volume hosts.
All hosts are fitted at once using aggregations.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.clock import DAY, seconds_between, timestamp_ntz_literal
from fleetlog.functions.scoring import STRONG_Z
from fleetlog.operators.overview import hourly_counts
from fleetlog.sources import scratch

_HOURS_PER_DAY = 24
_WEEK_DAYS, _WORKING_DAYS, _WEEKEND_DAYS = 7, 5, 2

# Strength of the fleet-wide priors, as event pseudo-counts.
_HOURLY_PRIOR = 100
_WEEKEND_PRIOR = 1000

# Exponential decay factor applied per week of age.
_WEEKLY_DECAY = 0.5


def forecast_volume(
    events_df: DataFrame, start: datetime, hours: int = 72, min_dates: int = 7
) -> DataFrame:
    """Return each host's ``forecast`` and ``actual`` volume for ``hours`` hours from ``start``.

    The model is trained on all events before ``start``, weighted by recency. Hosts with fewer than
    ``min_dates`` distinct dates in the training data are excluded. A host with no events in the
    week before ``start`` is treated as decommissioned and gets a forecast of zero.
    """
    ts = F.col("ts")
    start_ts = timestamp_ntz_literal(start)
    end_ts = timestamp_ntz_literal(start + timedelta(hours=hours))
    seasonality_df = scratch.checkpoint(
        _fit_seasonality(events_df.where(ts < start_ts), start_ts, min_dates)
    )
    horizon = F.slice(F.sequence(start_ts, end_ts, F.expr("INTERVAL 1 HOUR")), 1, hours)
    forecasts_df = (
        _with_smoothed_shares(seasonality_df)
        .withColumn("hour", F.explode(horizon))
        .select("host", "hour", F.round(_expected_volume(), 4).alias("forecast"))
    )
    actuals_df = hourly_counts(
        events_df.where((ts >= start_ts) & (ts < end_ts)), ["host"]
    )
    return forecasts_df.join(actuals_df, ["host", "hour"], "left").select(
        "host", "hour", F.zeroifnull("total").alias("actual"), "forecast"
    )


def _fit_seasonality(
    train_df: DataFrame, start_ts: Column, min_dates: int
) -> DataFrame:
    """Compute each host's recency-weighted ``volume``, ``weekend`` and ``by_hour`` totals.

    ``weekdays`` and ``weekend_days`` are weighted counts of observed days: every day of the last
    week, plus earlier days with events, since the host may not have existed on the others.
    """
    host_window = Window.partitionBy("host")
    day = F.col("hour").cast("date")
    weeks_ago = F.floor((seconds_between("hour", start_ts) - 1) / (_WEEK_DAYS * DAY))
    weight = F.pow(F.lit(_WEEKLY_DECAY), weeks_ago)
    count = F.col("total")
    is_new_day = ~day.eqNullSafe(F.lag(day).over(host_window.orderBy("hour")))
    observed_hours = (
        F.sum("earlier_day").over(host_window) + _WEEK_DAYS
    ) * _HOURS_PER_DAY
    mean, mean_square = (
        F.sum(weight * count**n).over(host_window) / observed_hours for n in (1, 2)
    )
    # Cap outlier hourly counts, since incident spikes are not seasonal.
    outlier_cap = (
        mean + STRONG_Z * F.sqrt(F.greatest(mean_square - mean * mean, F.lit(0))) + 1
    )

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0.0))

    hour_sums = [
        sum_where("usual", F.col("hour_of_day") == hour)
        for hour in range(_HOURS_PER_DAY)
    ]
    return (
        hourly_counts(train_df, ["host"])
        .withColumn(
            "earlier_day", F.when(is_new_day & (weeks_ago > 0), weight).otherwise(0.0)
        )
        .withColumns(
            {
                "usual": weight * F.least(count, outlier_cap),
                "hour_of_day": F.hour("hour"),
            }
        )
        .groupBy("host")
        .agg(
            F.count_distinct(day).alias("dates"),
            (F.min(weeks_ago) > 0).alias("is_retired"),
            (sum_where("earlier_day", ~_is_weekend()) + _WORKING_DAYS).alias(
                "weekdays"
            ),
            (sum_where("earlier_day", _is_weekend()) + _WEEKEND_DAYS).alias(
                "weekend_days"
            ),
            F.sum("usual").alias("volume"),
            sum_where("usual", _is_weekend()).alias("weekend"),
            F.array(*hour_sums).alias("by_hour"),
        )
        .where(F.col("dates") >= min_dates)
    )


def _with_smoothed_shares(seasonality_df: DataFrame) -> DataFrame:
    """Add each host's ``weekend_share`` and ``hour_shares``, smoothed towards the fleet prior."""
    hour_sums = F.array(
        *(F.sum(F.col("by_hour")[hour]) for hour in range(_HOURS_PER_DAY))
    )
    fleet_volume, fleet_weekend, fleet_by_hour = seasonality_df.agg(
        F.sum("volume"), F.sum("weekend"), hour_sums
    ).first()

    def smooth_share(
        host_count: Column, fleet_count: float | None, prior_weight: int
    ) -> Column:
        fleet_share = fleet_count / fleet_volume if fleet_volume else 0.0
        return (host_count + prior_weight * fleet_share) / (
            F.col("volume") + prior_weight
        )

    hour_shares = [
        smooth_share(F.col("by_hour")[hour], fleet_count, _HOURLY_PRIOR)
        for hour, fleet_count in enumerate(fleet_by_hour)
    ]
    return seasonality_df.select(
        "*",
        smooth_share(F.col("weekend"), fleet_weekend, _WEEKEND_PRIOR).alias(
            "weekend_share"
        ),
        F.array(*hour_shares).alias("hour_shares"),
    )


def _expected_volume() -> Column:
    prev_share, current_share, next_share = (
        F.get("hour_shares", F.pmod(F.hour("hour") + offset, F.lit(_HOURS_PER_DAY)))
        for offset in (-1, 0, 1)
    )
    hour_share = (prev_share + 2 * current_share + next_share) / 4
    day_share = F.when(
        _is_weekend(), F.col("weekend_share") / F.col("weekend_days")
    ).otherwise((1 - F.col("weekend_share")) / F.col("weekdays"))
    return F.when(F.col("is_retired"), 0.0).otherwise(
        F.col("volume") * day_share * hour_share
    )


def _is_weekend() -> Column:
    return F.weekday(F.col("hour").cast("date")) >= _WORKING_DAYS
