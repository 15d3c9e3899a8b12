"""Noise scoring: the z-score of an hour's log volume against a baseline of preceding hours.

Baselines are stored as integer sums, and thresholds are checked in exact arithmetic. A
floating-point standard deviation would depend on row order and could flip a borderline verdict.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Baseline window size in hours, and the (exclusive) z-score thresholds.
BASELINE_HOURS = 24
MIN_BASELINE_HOURS = 5
STRONG_Z = 3.0
MILD_Z = 1.5

# Verdict labels, and the reason reported when an hour cannot be scored.
STRONG_SPIKE = "unusually loud"
MILD_SPIKE = "a bit louder than usual"
VOLUME_DROP = "unusually quiet"
NORMAL = "normal range"
INSUFFICIENT_HISTORY = "not enough history yet (need ~6+ hourly buckets)"


def to_wide_decimal(value: Column) -> Column:
    """Cast to ``decimal(38,0)``, since squared fleet-wide counts overflow 64 bits."""
    return value.cast("decimal(38,0)")


@dataclass(frozen=True)
class Baseline:
    """Summary statistics for a set of counts: sample size, sum and sum of squares."""

    size: Column
    total: Column
    squares: Column

    @classmethod
    def before(
        cls, count: Column, window_to: Callable[[int], WindowSpec]
    ) -> "Baseline":
        """Build a baseline over offsets -24 to -1; ``window_to(n)`` is the frame ending at n.

        Subtracts two cumulative sums, since a sliding frame would be re-aggregated for every row.
        """

        def rolling_sum(value: Column) -> Column:
            running_sum, expired_sum = (
                F.sum(value).over(window_to(end)) for end in (-1, -BASELINE_HOURS - 1)
            )
            return F.zeroifnull(running_sum) - F.zeroifnull(expired_sum)

        return cls(
            rolling_sum(F.lit(1)),
            rolling_sum(count),
            rolling_sum(to_wide_decimal(count) * to_wide_decimal(count)),
        )

    @classmethod
    def of_array(cls, counts: Column) -> "Baseline":
        """Build a baseline from an array of counts."""
        zero = F.lit(0).cast("long")
        total = F.aggregate(counts, zero, lambda acc, count: acc + count)
        sum_of_squares = F.aggregate(
            counts,
            to_wide_decimal(zero),
            lambda acc, n: acc + to_wide_decimal(n) * to_wide_decimal(n),
        )
        return cls(F.size(counts), total, sum_of_squares)

    @classmethod
    def of_struct(cls, stats: Column) -> "Baseline":
        """Build a baseline from a struct produced by ``as_struct``."""
        return cls(stats["size"], stats["total"], stats["squares"])

    def as_struct(self) -> Column:
        """Return the three statistics as a single struct column."""
        return F.struct(
            self.size.alias("size"),
            self.total.alias("total"),
            self.squares.alias("squares"),
        )

    @property
    def mean(self) -> Column:
        """The mean count."""
        return F.try_divide(self.total, self.size)

    @property
    def stdev(self) -> Column:
        """The population standard deviation."""
        return F.try_divide(F.sqrt(self._scaled_variance), self.size)

    @property
    def is_flat(self) -> Column:
        """Whether the baseline has zero variance."""
        return self._scaled_variance == 0

    @property
    def is_long_enough(self) -> Column:
        """Whether the baseline has enough samples for scoring."""
        return self.size >= MIN_BASELINE_HOURS

    def z_score(self, count: Column) -> Column:
        """Return the z-score of ``count``, or null if the baseline has zero variance."""
        return F.try_divide(self._scaled_excess(count), F.sqrt(self._scaled_variance))

    def is_below(self, count: Column) -> Column:
        """Return whether the mean is less than ``count``."""
        return self._scaled_excess(count) > 0

    def is_far_from(self, count: Column, z_threshold: float) -> Column:
        """Return whether ``count`` is over ``z_threshold`` standard deviations from the mean."""
        numerator, denominator = z_threshold.as_integer_ratio()
        deviation = to_wide_decimal(self._scaled_excess(count) * denominator)
        return deviation * deviation > self._scaled_variance * numerator**2

    def _scaled_excess(self, count: Column) -> Column:
        return self.size * count - self.total

    @cached_property
    def _scaled_variance(self) -> Column:
        return to_wide_decimal(self.size) * self.squares - to_wide_decimal(
            self.total
        ) * to_wide_decimal(self.total)


def verdict(count: Column, baseline: Baseline) -> Column:
    """Classify ``count``. At zero variance, any deviation (even a drop) is a strong spike."""
    return (
        F.when(~baseline.is_far_from(count, MILD_Z), NORMAL)
        .when(baseline.is_flat, STRONG_SPIKE)
        .when(~baseline.is_below(count), VOLUME_DROP)
        .when(baseline.is_far_from(count, STRONG_Z), STRONG_SPIKE)
        .otherwise(MILD_SPIKE)
    )


def compute_score_metrics(count: Column, baseline: Baseline) -> dict[str, Column]:
    """Compute the metrics reported for a scored hour. An infinite z-score becomes null."""
    return {
        "latest_count": count,
        "baseline_mean": F.round(baseline.mean, 1),
        "baseline_stdev": F.round(baseline.stdev, 1),
        "z_score": F.when(count == baseline.mean, 0.0).otherwise(
            F.round(baseline.z_score(count), 2)
        ),
        "verdict": verdict(count, baseline),
    }


def build_score_columns(
    hour: Column, count: Column, baseline: Baseline
) -> list[Column]:
    """Build the score columns. With too little history, metrics are null and ``reason`` is set."""
    is_available = baseline.is_long_enough
    metrics = compute_score_metrics(count, baseline)
    return [
        is_available.alias("available"),
        F.when(~is_available, INSUFFICIENT_HISTORY).alias("reason"),
        hour.alias("hour"),
        *(F.when(is_available, metric).alias(name) for name, metric in metrics.items()),
    ]


def score_latest_hour(hourly_totals: Column) -> Column:
    """Return the score struct for the latest hour in a newest-first ``(hour, total)`` array."""
    latest = F.get(hourly_totals, 0)
    history = Baseline.of_array(F.slice(hourly_totals["total"], 2, BASELINE_HOURS))

    def build_score(stats: Column) -> Column:
        baseline = Baseline.of_struct(stats)
        hour = F.when(baseline.is_long_enough, latest["hour"])
        return F.struct(*build_score_columns(hour, latest["total"], baseline))

    # Wrap the sums in a single-element array so they are evaluated once, not once per metric.
    return F.transform(F.array(history.as_struct()), build_score)[0]
