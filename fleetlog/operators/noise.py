"""Volume anomaly detection: hourly spikes, drops and logging gaps.

Events are aggregated by hour first. A window partition therefore has at most one row per calendar
hour (8,760 a year), regardless of how much a single host or process logs.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.clock import (
    HOUR,
    add_seconds,
    hour_start,
    period_index,
    seconds_between,
)
from fleetlog.functions.scoring import (
    BASELINE_HOURS,
    STRONG_SPIKE,
    MILD_SPIKE,
    MIN_BASELINE_HOURS,
    VOLUME_DROP,
    STRONG_Z,
    Baseline,
    to_wide_decimal,
    build_score_columns,
    compute_score_metrics,
    score_latest_hour,
    verdict,
)
from fleetlog.functions.tags import has_severity
from fleetlog.operators.fleet import with_host_attributes
from fleetlog.operators.overview import (
    NEWEST_HOURS,
    time_range_aggregates,
    hourly_counts,
)
from fleetlog.operators.sequences import with_burst_start


def score_hourly_counts(hourly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's latest-hour score and the ``hours`` used to compute it, latest first."""
    latest_hours = NEWEST_HOURS.top(hourly, BASELINE_HOURS + 1, by)
    hours = F.sort_array(F.collect_list(F.struct("hour", "total")), asc=False)
    score = F.inline(F.array(score_latest_hour(F.col("hours"))))
    return latest_hours.groupBy(*by).agg(hours.alias("hours")).select("*", score)


def noise_score(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score the latest non-empty hour against up to 24 preceding non-empty hours."""
    return score_hourly_counts(hourly_counts(events, by), by).drop("hours")


def noise_history(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the point-in-time score of every non-empty hour."""
    return score_every_hour(hourly_counts(events, by), by)


def score_every_hour(
    hourly: DataFrame, by: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Score each ``total`` against its group's rolling baseline, retaining the ``keep`` columns."""
    scored = _with_baseline(hourly, *by)
    return scored.select(
        *by, *keep, *build_score_columns(F.col("hour"), F.col("total"), _baseline())
    )


def noise_by_hour_of_day(events: DataFrame, by: Sequence[str] = ("host",)) -> DataFrame:
    """Score each hour against the same hour on previous days to account for daily seasonality."""
    scored = _with_baseline(hourly_counts(events, by), *by, F.hour("hour"))
    return _select_score_metrics(scored.where(_baseline().is_long_enough), by)


def noise_alerts_zero_filled(
    events: DataFrame, by: Sequence[str] = ("host",)
) -> DataFrame:
    """Detect volume spikes and drops, zero-filling missing hours so an outage scores as a drop.

    A group's series runs from its first hour to the latest hour across all ``events``. Only the
    first 24 hours of a gap are filled: after that, count and baseline are zero and score as normal.
    """
    window = Window.partitionBy(*by).orderBy("number")
    hour_index = F.col("number")
    end_index = period_index(_max_event_time(events), HOUR) + 1
    gap_hours = (
        F.coalesce(F.lead(hour_index).over(window), F.col("end")) - hour_index - 1
    )
    filled = (
        hourly_counts(events, by)
        .withColumns({"number": period_index("hour", HOUR), "end": end_index})
        .withColumn("zeros", F.least(gap_hours, F.lit(BASELINE_HOURS)))
        .withColumn("step", F.explode(F.sequence(F.lit(0), "zeros")))
        .select(
            *by,
            add_seconds(F.col("hour"), F.col("step") * HOUR).alias("hour"),
            (hour_index + F.col("step")).alias("number"),
            F.when(F.col("step") == 0, F.col("total")).otherwise(0).alias("total"),
        )
    )
    cumulative_frame = partial(window.rangeBetween, Window.unboundedPreceding)
    size = F.least(hour_index - F.first(hour_index).over(window), F.lit(BASELINE_HOURS))
    zero_filled_baseline = replace(
        Baseline.before(F.col("total"), cumulative_frame), size=size
    )
    scored = filled.withColumn("baseline", zero_filled_baseline.as_struct())
    return _select_score_metrics(
        scored.where(_has_verdict(STRONG_SPIKE, VOLUME_DROP)), by
    )


def loud_hour_causes(events: DataFrame) -> DataFrame:
    """Attribute each strong hourly spike on a host to the process furthest above its own mean."""
    counts = events.groupBy("host", hour_start(), "process").count()
    baseline_window = (
        Window.partitionBy("host").orderBy("hour").rowsBetween(-BASELINE_HOURS, -1)
    )
    compared_hours = (
        _host_hours_with_baseline(events)
        .withColumn("earlier_hours", F.collect_list("hour").over(baseline_window))
        .where(_has_verdict(STRONG_SPIKE))
        .select(
            "host",
            F.col("hour").alias("loud_hour"),
            F.col("total").alias("latest_count"),
            _baseline().size.alias("size"),
            F.explode(F.array_append("earlier_hours", F.col("hour"))).alias("hour"),
        )
    )
    is_spike_hour = F.col("hour") == F.col("loud_hour")
    spike_keys = ["host", "loud_hour", "latest_count", "size"]
    process_counts = (
        compared_hours.join(counts, ["host", "hour"])
        .groupBy(*spike_keys, "process")
        .agg(
            F.sum(F.when(is_spike_hour, F.col("count"))).alias("now"),
            F.sum(F.when(is_spike_hour, 0).otherwise(F.col("count"))).alias("before"),
        )
        .where(F.col("now").isNotNull())
    )
    # Scale the excess by the baseline size to keep it an integer, so ties compare exactly.
    negated_excess = (F.col("before") - F.col("now") * F.col("size")).alias("shortfall")
    return (
        process_counts.groupBy(spike_keys)
        .agg(F.min(F.struct(negated_excess, "process", "now")).alias("cause"))
        .select(
            "host",
            F.col("loud_hour").alias("hour"),
            "latest_count",
            "cause.process",
            F.col("cause.now").alias("process_count"),
            (-F.col("cause.shortfall") / F.col("size")).alias("excess"),
        )
    )


def loud_episodes(events: DataFrame) -> DataFrame:
    """Return one row per incident: consecutive spike hours with at least one strong spike."""
    spike_hours = _host_hours_with_baseline(events).where(
        _has_verdict(STRONG_SPIKE, MILD_SPIKE)
    )
    intervals = spike_hours.withColumns({"first": F.col("hour"), "last": F.col("hour")})
    return (
        with_burst_start(intervals, ["host"], gap=HOUR)
        .groupBy("host", F.col("burst_start").alias("first_hour"))
        .agg(
            F.max("hour").alias("last_hour"),
            F.count("*").alias("hours"),
            F.sum("total").alias("events"),
            F.max("total").alias("peak_count"),
            F.bool_or(_has_verdict(STRONG_SPIKE)).alias("is_incident"),
        )
        .where("is_incident")
        .drop("is_incident")
    )


def site_wide_loud_hours(
    events: DataFrame, fleet: DataFrame, min_hosts: int = 2, min_share: float = 0.2
) -> DataFrame:
    """Find hours in which many hosts at a site had a strong spike, suggesting a common cause."""
    scored = _host_hours_with_baseline(events).where(_baseline().is_long_enough)
    spike_volume = F.when(_has_verdict(STRONG_SPIKE), F.col("total")).alias(
        "loud_count"
    )
    per_site = (
        with_host_attributes(scored.select("host", "hour", spike_volume), fleet, "site")
        .groupBy("site", "hour")
        .agg(
            F.count("*").alias("scored_hosts"),
            F.count("loud_count").alias("loud_hosts"),
            (F.count("loud_count") / F.count("*")).alias("loud_share"),
            F.sum("loud_count").alias("loud_events"),
        )
    )
    return per_site.where(
        (F.col("loud_hosts") >= min_hosts) & (F.col("loud_share") >= min_share)
    )


def error_spikes_by_process(events: DataFrame) -> DataFrame:
    """Find hours in which a process's errors are over three standard deviations above baseline."""
    hourly = hourly_counts(events.where(has_severity("ERROR")), ["process"])
    baseline, errors = _baseline(), F.col("total")
    is_spike = baseline.is_below(errors) & baseline.is_far_from(errors, STRONG_Z)
    return (
        _with_baseline(hourly, "process")
        .where(baseline.is_long_enough & is_spike)
        .select(
            "process",
            "hour",
            errors.alias("errors"),
            baseline.mean.alias("baseline_mean"),
            baseline.stdev.alias("baseline_stdev"),
            baseline.z_score(errors).alias("z_score"),
        )
    )


def host_silences(events: DataFrame, min_seconds: int = 6 * HOUR) -> DataFrame:
    """Find long gaps in each host's log. An ongoing gap has a null ``silent_until``.

    Ongoing gaps are measured up to the latest timestamp in ``events``. No qualifying gap fits in a
    time bucket of ``min_seconds``, so only each bucket's first and last timestamps are compared.
    """
    buckets = events.groupBy("host", period_index("ts", min_seconds)).agg(
        *time_range_aggregates()
    )
    next_event_ts = F.lead("first").over(Window.partitionBy("host").orderBy("first"))
    gaps = buckets.select(
        "host", F.col("last").alias("silent_from"), next_event_ts.alias("silent_until")
    )
    duration = seconds_between(
        "silent_from", F.coalesce("silent_until", _max_event_time(events))
    )
    return gaps.withColumn("seconds", duration).where(F.col("seconds") >= min_seconds)


def clipped_noise_baseline(events: DataFrame) -> DataFrame:
    """Compute each host's baseline hourly volume, removing outliers by iterative sigma clipping.

    Each host is reduced to a histogram of its hourly counts, whose size is bounded by the number of
    calendar hours. Clipping then runs within that single row, avoiding a shuffle per iteration.
    """
    histograms = (
        hourly_counts(events, ["host"])
        .groupBy("host", "total")
        .agg(F.count("*").alias("hours"))
        .groupBy("host")
        .agg(
            F.sum("hours").alias("hours"),
            F.collect_list(F.struct("total", "hours")).alias("bars"),
        )
        .where(F.col("hours") > MIN_BASELINE_HOURS)
    )
    clipped = histograms.select(
        "host", "hours", F.inline(F.array(_clip_outliers(F.col("bars"))))
    )
    return clipped.select(
        "host",
        "hours",
        _baseline().size.alias("kept_hours"),
        "rounds",
        _baseline().mean.alias("baseline_mean"),
        _baseline().stdev.alias("baseline_stdev"),
    )


def _clip_outliers(histogram: Column) -> Column:
    """Return the sigma-clipped ``baseline`` and the number of ``rounds`` that removed bins."""

    def add_bin(acc: Column, bin_: Column) -> Column:
        running = Baseline.of_struct(acc)
        events = bin_["total"] * bin_["hours"]
        squares = running.squares + to_wide_decimal(events) * to_wide_decimal(
            bin_["total"]
        )
        return Baseline(
            running.size + bin_["hours"], running.total + events, squares
        ).as_struct()

    def sum_bins(
        bins: Column, finish: Callable[[Column], Column] | None = None
    ) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            bins,
            Baseline(zero, zero, to_wide_decimal(zero)).as_struct(),
            add_bin,
            finish,
        )

    def drop_outliers(bins: Column) -> Column:
        def filter_bins(baseline_struct: Column) -> Column:
            baseline = Baseline.of_struct(baseline_struct)
            return F.filter(
                bins, lambda bin_: ~baseline.is_far_from(bin_["total"], STRONG_Z)
            )

        return sum_bins(bins, filter_bins)

    def build_state(bins: Column, prev_size: Column, passes: Column) -> Column:
        return F.struct(
            bins.alias("kept"), prev_size.alias("size_before"), passes.alias("tries")
        )

    def clip_once(state: Column, _bin: Column) -> Column:
        size = F.size(state["kept"])
        clipped = build_state(drop_outliers(state["kept"]), size, state["tries"] + 1)
        return F.when(size == state["size_before"], state).otherwise(clipped)

    def finalize(acc: Column) -> Column:
        return F.struct(
            sum_bins(acc["kept"]).alias("baseline"), (acc["tries"] - 1).alias("rounds")
        )

    # Each pass but the last removes a bin and one always remains, so one pass per bin is enough.
    return F.aggregate(
        histogram, build_state(histogram, F.lit(0), F.lit(0)), clip_once, finalize
    )


def _with_baseline(hourly: DataFrame, *partition_cols: Column | str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy("hour")
    make_frame = partial(window.rowsBetween, Window.unboundedPreceding)
    return hourly.withColumn(
        "baseline", Baseline.before(F.col("total"), make_frame).as_struct()
    )


def _host_hours_with_baseline(events: DataFrame) -> DataFrame:
    return _with_baseline(hourly_counts(events, ["host"]), "host")


def _baseline() -> Baseline:
    return Baseline.of_struct(F.col("baseline"))


def _has_verdict(*verdicts: str) -> Column:
    return _baseline().is_long_enough & verdict(F.col("total"), _baseline()).isin(
        *verdicts
    )


def _select_score_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    metrics = compute_score_metrics(F.col("total"), _baseline())
    return scored.select(
        *by, "hour", *(metric.alias(name) for name, metric in metrics.items())
    )


def _max_event_time(events: DataFrame) -> Column:
    return events.agg(F.max("ts")).scalar()
