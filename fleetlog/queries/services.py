"""Queries for service flapping, outages, OOM kills and related incidents."""

from pyspark.sql import DataFrame, SparkSession

from fleetlog.operators import incidents, services
from fleetlog.sources.tables import read_events


def flapping_services(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find services that changed state at least five times within ten minutes."""
    return services.flapping_services(read_events(spark, sf_dir))


def service_downtime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each service outage and its duration."""
    return services.service_downtime(read_events(spark, sf_dir))


def service_failure_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count a host's error and memory events in the ten minutes before each failed start."""
    return services.service_failure_context(read_events(spark, sf_dir))


def memory_kill_victims(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate OOM kills by program, with kill count, host count and memory usage."""
    return services.memory_kill_victims(read_events(spark, sf_dir))


def host_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each host's attacks, error bursts, OOM kills and failed starts into incidents."""
    return incidents.host_incidents(read_events(spark, sf_dir))
