"""Queries for login activity, brute-force attacks and intrusions."""

from pyspark.sql import DataFrame, SparkSession

from fleetlog.operators import intrusions, logins
from fleetlog.sources.tables import read_events, read_table


def failed_logins_by_address(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate failed logins by remote address."""
    return logins.failed_logins_by_address(read_events(spark, sf_dir))


def targeted_accounts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 accounts per day by failed login count."""
    return logins.targeted_accounts(read_events(spark, sf_dir))


def brute_force_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find bursts of at least five failed logins per host and remote address."""
    return logins.brute_force_bursts(read_events(spark, sf_dir))


def login_after_failures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accepted logins within ten minutes after five or more failures from the same address."""
    return logins.login_after_failures(read_events(spark, sf_dir))


def login_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return login sessions with their account, host and duration."""
    return logins.login_sessions(read_events(spark, sf_dir))


def privileged_command_trail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each command run as root to its login session and originating remote address."""
    return logins.privileged_command_trail(read_events(spark, sf_dir))


def attack_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group attacking addresses into campaigns by shared targets."""
    return intrusions.attack_campaigns(read_events(spark, sf_dir))


def intrusion_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find hosts reachable from suspected intrusions, directly or through lateral movement."""
    hosts_df = read_table(spark, sf_dir, "fleet_hosts")
    return intrusions.intrusion_reach(read_events(spark, sf_dir), hosts_df)
