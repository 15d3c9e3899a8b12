"""Skew-resistant window operations for groups of any size.

A plain window sends an entire group to one task, and a single host, address or file may account for
a third of all rows. These helpers split each group into blocks, process the blocks in parallel, and
combine only the few boundary rows across blocks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetlog.functions.clock import DAY, period_index, seconds_between, to_seconds


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    neighbours: Mapping[str, tuple[Column, int]],
) -> DataFrame:
    """Add ``lag`` and ``lead`` columns within each group.

    ``neighbours`` maps each new column name to a non-null expression and a row offset (negative for
    lag). ``order`` must be unique within a group, and ``block`` non-decreasing in that order.
    """
    window = Window.partitionBy(*keys, "block").orderBy(*order)
    shifted = {
        name: F.lead(value, n).over(window) for name, (value, n) in neighbours.items()
    }
    max_offset = max(abs(offset) for _, offset in neighbours.values())
    has_lag, has_lead = (
        F.lead(order[0], n).over(window).isNotNull() for n in (-max_offset, max_offset)
    )
    # Boundary rows move to a shared null block, where a second pass fills in their missing values.
    return (
        df.withColumn("block", block)
        .withColumns({**shifted, "block": F.when(has_lag & has_lead, F.col("block"))})
        .withColumns(
            {name: F.coalesce(F.col(name), value) for name, value in shifted.items()}
        )
        .drop("block")
    )


def with_sliding_aggregates(
    per_second: DataFrame,
    keys: Sequence[str],
    frame: tuple[int, int],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over a range frame in seconds relative to ``ts``, such as ``(-600, 0)``.

    The input has one row per group and second, so a group has at most 86,400 rows per day. The
    window is partitioned by day, and rows are replicated into other days whose frames include them.
    """
    start, end = frame

    def day_index(offset: int) -> Column:
        return F.floor((F.col("second") + offset) / DAY)

    target_days = F.sequence(day_index(-max(end, 0)), day_index(-min(start, 0)))
    window = Window.partitionBy(*keys, "day").orderBy("second").rangeBetween(start, end)
    return (
        per_second.withColumn("second", to_seconds("ts"))
        .withColumn("day", F.explode(target_days))
        .withColumns(
            {name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )
        .where(F.col("day") == day_index(0))
        .drop("second", "day")
    )


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    """As-of join each distinct ``(keys, ts)`` in ``left`` to the latest prior ``ts`` in ``right``.

    Looks for a match within the same day first, then falls back to daily maxima of earlier days.
    """
    combined = left.select(*keys, "ts", F.lit(True).alias("asked")).unionByName(
        right.select(*keys, "ts", F.col("ts").alias("mark")), allowMissingColumns=True
    )
    per_second = combined.groupBy(
        *keys, period_index("ts", DAY).alias("day"), "ts"
    ).agg(F.max("asked").alias("asked"), F.max("mark").alias("mark"))

    def latest_prior_ts(window: WindowSpec) -> Column:
        return F.max("mark").over(window.rowsBetween(Window.unboundedPreceding, -1))

    prior_day_matches = (
        per_second.groupBy(*keys, "day")
        .agg(F.max("asked").alias("asked"), F.max("mark").alias("mark"))
        .withColumn(
            "carried", latest_prior_ts(Window.partitionBy(*keys).orderBy("day"))
        )
        .where("asked")
        .select(*keys, "day", "carried")
    )
    return (
        per_second.withColumn(
            "nearby", latest_prior_ts(Window.partitionBy(*keys, "day").orderBy("ts"))
        )
        .where("asked")
        .join(prior_day_matches, [*keys, "day"])
        .select(*keys, "ts", F.coalesce("nearby", "carried").alias(output_column))
    )


def with_burst_start(intervals: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Sessionize ``[first, last]`` intervals that overlap or are at most ``gap`` seconds apart.

    Adds ``burst_start``, the start time of the interval's session. Pass one interval per period of
    ``gap`` seconds rather than individual events, so that the time range bounds the group size.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    max_prior_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = seconds_between(max_prior_end, "first") <= gap
    return intervals.withColumn(
        "burst_start", F.when(is_within_gap, None).otherwise(F.col("first"))
    ).withColumn("burst_start", F.max("burst_start").over(window))
