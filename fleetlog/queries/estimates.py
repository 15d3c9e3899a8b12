"""Queries based on approximate sketches and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.clock import timestamp_ntz_literal
from fleetlog.learning.forecast import forecast_volume
from fleetlog.learning.host_groups import cluster_hosts
from fleetlog.learning.severity import train_severity_model
from fleetlog.learning.templates import assign_templates, mine_templates
from fleetlog.learning.unusual_hours import rank_anomalous_hours
from fleetlog.operators import sketches
from fleetlog.plans.summaries import DistinctCountSketches, LineBloomFilter
from fleetlog.queries.loading import DELIVERY_YEAR
from fleetlog.sources import scratch
from fleetlog.sources.tables import read_events, read_table

# Models are trained on data before these cutoffs and applied to the remaining data.
SEVERITY_HOLDOUT_START = datetime(2024, 3, 7)
FORECAST_START = datetime(2024, 3, 8)


def approx_distinct_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct hosts, processes and messages per day and overall from stored sketches."""
    sketch_store = DistinctCountSketches(spark, scratch.new_scratch_path(spark))
    sketch_store.merge("log_events", read_events(spark, sf_dir))
    return sketch_store.estimates()


def approx_volume_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate hourly volume percentiles for each host role."""
    hosts = read_table(spark, sf_dir, "fleet_hosts")
    return sketches.volume_percentiles(read_events(spark, sf_dir), hosts)


def approx_frequent_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the verbatim messages that each account for at least 1 in 500 events."""
    return sketches.frequent_messages(read_events(spark, sf_dir))


def approx_seen_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the delivered lines against a stored Bloom filter of all historical events."""
    bloom_filter = LineBloomFilter(spark, scratch.new_scratch_path(spark))
    bloom_filter.rebuild(read_events(spark, sf_dir))
    return bloom_filter.screen(read_table(spark, sf_dir, "log_lines"), DELIVERY_YEAR)


def learned_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier, manually labeled events and predict severity for the holdout period."""
    events = read_events(spark, sf_dir)
    reviews = read_table(spark, sf_dir, "severity_reviews")
    model = train_severity_model(
        events, reviews, SEVERITY_HOLDOUT_START, scratch.new_scratch_path(spark)
    )
    holdout = events.where(F.col("ts") >= timestamp_ntz_literal(SEVERITY_HOLDOUT_START))
    return model.predict(holdout).select("id", "severity", "predicted")


def learned_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's forecast and actual hourly volume over three days."""
    return forecast_volume(read_events(spark, sf_dir), FORECAST_START)


def learned_host_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group hosts into four clusters by logging behavior, with each host's distance to its cluster."""
    return cluster_hosts(read_events(spark, sf_dir))


def learned_message_templates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each event with its mined template, which masks names as well as numbers."""
    events = read_events(spark, sf_dir).select("id", "process", "message")
    return assign_templates(events, mine_templates(events))


def learned_unusual_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each host's hours by process, severity and message distribution, most anomalous first."""
    events = read_events(spark, sf_dir)
    return rank_anomalous_hours(events, mine_templates(events))
