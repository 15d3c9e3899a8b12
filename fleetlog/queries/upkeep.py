"""Event table maintenance: audits, corrections and retention. Changes are applied to a copy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlog.functions.tags import has_severity
from fleetlog.operators import collection, tag_rules
from fleetlog.plans import export, maintenance
from fleetlog.plans.summaries import HourlyRollup
from fleetlog.queries.loading import import_events, new_events
from fleetlog.sources import scratch
from fleetlog.sources.event_table import EventTable
from fleetlog.sources.tables import read_events, read_table


def hourly_rollup_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write hourly counts per host, merge in the incoming batch, and report the changes."""
    rollup = HourlyRollup(spark, scratch.new_scratch_path(spark))
    rollup.merge("log_events", read_events(spark, sf_dir))
    rollup.merge("log_lines", new_events(spark, sf_dir))
    return rollup.read_with_effect("log_lines")


def retag_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the corrected keyword rules to the stored events and return the changes."""
    rules_df = read_table(spark, sf_dir, "tag_rules")
    target_table = EventTable(spark, scratch.new_scratch_path(spark))
    return maintenance.retag_events(read_events(spark, sf_dir), rules_df, target_table)


def keyword_match_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each tagging keyword matches only as a substring of a longer word."""
    return tag_rules.keyword_match_audit(read_events(spark, sf_dir))


def remove_reloaded_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate re-ingested events and return the removed duplicates."""
    target_table = EventTable(spark, scratch.new_scratch_path(spark))
    return maintenance.remove_reloaded_events(read_events(spark, sf_dir), target_table)


def archive_old_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive events older than a week and summarize the live and archive tables by date."""
    live_table = import_events(spark, sf_dir)
    maintenance.archive_old_events(live_table)
    return (
        live_table.read()
        .withColumn("store", F.lit("live"))
        .unionByName(live_table.archive.read().withColumn("store", F.lit("archive")))
        .groupBy("store", "event_date")
        .agg(
            F.count("*").alias("events"),
            F.count_if(has_severity("ERROR")).alias("errors"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def export_compressed_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export one gzip log per host and day with a manifest, then read back and summarize each."""
    return export.export_logs(
        read_events(spark, sf_dir), scratch.new_scratch_path(spark)
    )


def ingest_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure ingestion lag per host and identify hosts whose clocks run ahead."""
    return collection.ingest_lag(read_events(spark, sf_dir))
