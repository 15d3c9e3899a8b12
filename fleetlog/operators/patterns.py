"""Log pattern analysis: message templates and error trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.clock import event_date
from fleetlog.functions.messages import message_shape
from fleetlog.functions.tags import severity_counts
from fleetlog.operators.overview import time_range_aggregates

_DAYS_PER_WEEK = 7


def extract_message_templates(events: DataFrame) -> DataFrame:
    """Extract each process's message templates by masking numbers, IDs, addresses and paths."""
    return (
        events.groupBy("process", message_shape())
        .agg(
            *severity_counts("errors"),
            F.count_distinct("host").alias("hosts"),
            *time_range_aggregates()
        )
        .withColumnRenamed("total", "events")
    )


def find_new_message_templates(new_events: DataFrame, history: DataFrame) -> DataFrame:
    """Return each process's templates that appear in ``new_events`` but not in ``history``."""
    known_templates = history.select("process", message_shape()).distinct()
    return (
        new_events.groupBy("process", message_shape(), "host")
        .agg(*severity_counts("errors"), F.min("ts").alias("first"))
        .groupBy("process", "shape")
        .agg(
            F.sum("total").alias("events"),
            F.sum("errors").alias("errors"),
            F.count("*").alias("hosts"),
            F.min("first").alias("first"),
            F.min(F.struct("first", "host"))["host"].alias("first_host"),
        )
        .join(known_templates, ["process", "shape"], "left_anti")
    )


def daily_error_trend(events: DataFrame) -> DataFrame:
    """Compare each process's daily error count with the previous seven calendar days."""
    window = Window.partitionBy("process").orderBy(F.unix_date("event_date"))

    def sum_errors_between(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("errors").over(window.rangeBetween(start_offset, end_offset))
        )

    return (
        events.groupBy("process", event_date())
        .agg(*severity_counts("errors"))
        .withColumn(
            "errors_week_before", sum_errors_between(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
        )
        .withColumn(
            "mean_errors_7d", sum_errors_between(-_DAYS_PER_WEEK, -1) / _DAYS_PER_WEEK
        )
        .withColumn("change", F.try_divide("errors", "mean_errors_7d"))
    )
