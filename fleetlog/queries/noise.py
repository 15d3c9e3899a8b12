"""Queries for log volume anomalies: hourly spikes, drops and logging gaps."""

from pyspark.sql import DataFrame, SparkSession

from fleetlog.operators import noise
from fleetlog.plans import recent
from fleetlog.sources.tables import open_events, read_events, read_table


def noise_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the fleet's latest hourly event count against the preceding hours."""
    return recent.noise_score(open_events(spark, sf_dir))


def noise_score_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each host's latest hourly event count against its own baseline."""
    return noise.noise_score(read_events(spark, sf_dir), by=["host"])


def noise_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fleet-wide noise score for each hour."""
    return noise.noise_history(read_events(spark, sf_dir))


def noise_history_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's noise score for every hour in which it logged events."""
    return noise.noise_history(read_events(spark, sf_dir), by=["host"])


def noise_alerts_zero_filled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hourly volume spikes and drops per host, zero-filling hours with no events."""
    return noise.noise_alerts_zero_filled(read_events(spark, sf_dir))


def noise_by_hour_of_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each host's hourly event counts against the same hour on previous days."""
    return noise.noise_by_hour_of_day(read_events(spark, sf_dir))


def loud_hour_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the process that contributed most to each hourly volume spike on a host."""
    return noise.loud_hour_causes(read_events(spark, sf_dir))


def loud_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge consecutive high-volume hours per host so each incident raises a single alert."""
    return noise.loud_episodes(read_events(spark, sf_dir))


def site_wide_loud_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hours with volume spikes on at least two hosts and 20% of a site's scored hosts."""
    hosts_df = read_table(spark, sf_dir, "fleet_hosts")
    return noise.site_wide_loud_hours(read_events(spark, sf_dir), hosts_df)


def error_spikes_by_process(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hours in which a process's fleet-wide error count spiked above its recent baseline."""
    return noise.error_spikes_by_process(read_events(spark, sf_dir))


def host_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find logging gaps of at least six hours for each host."""
    return noise.host_silences(read_events(spark, sf_dir))


def clipped_noise_baseline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each host's baseline hourly volume, sigma-clipped to exclude past incidents."""
    return noise.clipped_noise_baseline(read_events(spark, sf_dir))
