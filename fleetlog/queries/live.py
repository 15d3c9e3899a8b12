"""Queries that run the streaming views until all of ``log_events`` has been processed."""

from pyspark.sql import DataFrame, SparkSession

from fleetlog.sources import scratch
from fleetlog.sources.tables import read_events, read_table, stream_events
from fleetlog.streaming.alerts import ErrorBursts, FailedLoginAlerts
from fleetlog.streaming.history import NoiseHistory
from fleetlog.streaming.replay import get_last_midnights, replay_loads
from fleetlog.streaming.services import MemoryKillRecovery, ServiceState
from fleetlog.streaming.volume import HourlyVolume, NoiseMonitor, SilentHosts


def monitor_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's noise verdict, updated incrementally as events arrive."""
    view = NoiseMonitor(spark, scratch.new_scratch_path(spark))
    return view.catch_up(stream_events(spark, sf_dir))


def stream_noise_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return noise scores per host and hour, updated as late events arrive."""
    view = NoiseHistory(spark, scratch.new_scratch_path(spark))
    return view.catch_up(stream_events(spark, sf_dir))


def stream_noise_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the noise alerts raised, changed and withdrawn by runs at the last three midnights.

    The first run processes everything ingested by then; each later run adds one day of loads.
    """
    events = read_events(spark, sf_dir).select("host", "ts", "severity", "ingested_at")
    view = NoiseHistory(spark, scratch.new_scratch_path(spark))
    replay_loads(view, events, get_last_midnights(events, 3))
    return view.alerts()


def stream_hourly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return fleet-wide hourly counts, updated incrementally as events arrive."""
    view = HourlyVolume(spark, scratch.new_scratch_path(spark))
    return view.catch_up(stream_events(spark, sf_dir))


def stream_failed_login_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return alerts for addresses with ten or more failed logins in a ten-minute window."""
    view = FailedLoginAlerts(spark, scratch.new_scratch_path(spark))
    return view.catch_up(stream_events(spark, sf_dir))


def stream_error_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's bursts of five or more errors, merging bursts as late errors arrive."""
    view = ErrorBursts(spark, scratch.new_scratch_path(spark))
    return view.catch_up(stream_events(spark, sf_dir))


def stream_service_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each service's current state. Late events never overwrite newer state."""
    view = ServiceState(spark, scratch.new_scratch_path(spark))
    return view.catch_up(stream_events(spark, sf_dir))


def stream_memory_kill_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each OOM-killed process restarted within ten minutes."""
    view = MemoryKillRecovery(spark, scratch.new_scratch_path(spark))
    return view.catch_up(stream_events(spark, sf_dir))


def stream_silent_hosts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each host's last-seen time, flagging hosts that are silent or have never logged."""
    view = SilentHosts(
        spark, scratch.new_scratch_path(spark), read_table(spark, sf_dir, "fleet_hosts")
    )
    return view.catch_up(stream_events(spark, sf_dir))
