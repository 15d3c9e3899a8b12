"""Queries that compare hosts and processes and analyze their log patterns."""

from pyspark.sql import DataFrame, SparkSession

from fleetlog.operators import cooccurrence, fleet, patterns, search
from fleetlog.queries.loading import new_events
from fleetlog.sources.tables import read_events, read_history, read_table


def host_recent_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's latest failed logins, service changes, security events and memory events."""
    return fleet.host_recent_events(read_events(spark, sf_dir))


def host_noisiest_processes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's top ten processes by error count, with their share of its errors."""
    return fleet.host_noisiest_processes(read_events(spark, sf_dir))


def fleet_severity_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up counts and status at the fleet, site, role and host levels."""
    hosts = read_table(spark, sf_dir, "fleet_hosts")
    return fleet.fleet_severity_rollup(read_events(spark, sf_dir), hosts)


def error_share_against_peers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each host's daily error rate with that of hosts in the same role."""
    hosts = read_table(spark, sf_dir, "fleet_hosts")
    return fleet.error_share_against_peers(read_events(spark, sf_dir), hosts)


def daily_error_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each process's daily error count with the previous week."""
    return patterns.daily_error_trend(read_events(spark, sf_dir))


def error_process_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return process pairs whose errors tend to co-occur on the same host in the same hour."""
    return cooccurrence.error_process_pairs(read_events(spark, sf_dir))


def message_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each process's message templates, with numbers, IDs, addresses and paths masked."""
    return patterns.extract_message_templates(read_events(spark, sf_dir))


def new_message_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return message templates that appear in the delivery but not in the stored history."""
    return patterns.find_new_message_templates(
        new_events(spark, sf_dir), read_history(spark, sf_dir)
    )


def search_with_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each "out of memory" match with the two events before and after it on the same host."""
    return search.search_with_context(
        read_events(spark, sf_dir), "out of memory", context=2
    )
