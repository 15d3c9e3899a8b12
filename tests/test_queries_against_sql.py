"""Compare every query expressible in SQL with its DuckDB reference result on three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlog.queries import (
    fleet,
    fleet_sql,
    incidents_sql,
    live,
    live_sql,
    loading,
    loading_sql,
    noise,
    noise_sql,
    overview,
    overview_sql,
    security,
    security_sql,
    services,
    services_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    loading.parse_lines: loading_sql.PARSED_LINES,
    loading.tag_lines: loading_sql.TAGGED_LINES,
    loading.rejected_lines: loading_sql.REJECTED_LINES,
    loading.recover_rejected_lines: loading_sql.RECOVERED_EVENTS,
    loading.follow_growing_files: loading_sql.FILE_CHANGES,
    loading.dedupe_lines: loading_sql.DISTINCT_LINES,
    loading.new_events: loading_sql.NEW_EVENTS,
    loading.ingest_stats: loading_sql.INGEST_STATS,
    loading.reload_stats: loading_sql.RELOAD_STATS,
    loading.ingest_rotated_files: loading_sql.NEW_EVENTS_ACROSS_ROTATIONS,
    loading.ingest_hourly_runs: loading_sql.HOURLY_RUNS,
    loading.store_and_load_events: loading_sql.EVENTS_BY_DATE,
    loading.stitch_multiline_events: loading_sql.MULTILINE_EVENTS,
    loading.suppressed_repeat_counts: loading_sql.SUPPRESSED_REPEATS,
    loading.collection_coverage: loading_sql.COLLECTION_COVERAGE,
    overview.summary: overview_sql.SUMMARY,
    overview.health_status: overview_sql.HEALTH_STATUS,
    overview.failed_logins: overview_sql.FAILED_LOGINS,
    overview.failed_login_sources: overview_sql.FAILED_LOGIN_SOURCES,
    overview.service_flaps: overview_sql.SERVICE_FLAPS,
    overview.errors_by_hour: overview_sql.ERRORS_BY_HOUR,
    overview.noisiest_processes: overview_sql.NOISIEST_PROCESSES,
    overview.severity_split: overview_sql.SEVERITY_SPLIT,
    overview.event_type_split: overview_sql.EVENT_TYPE_SPLIT,
    overview.recent_security_events: overview_sql.RECENT_SECURITY_EVENTS,
    overview.memory_events: overview_sql.MEMORY_EVENTS,
    overview.hourly_volume: overview_sql.HOURLY_VOLUME,
    overview.newest_events: overview_sql.NEWEST_EVENTS,
    overview.newest_hours: overview_sql.NEWEST_HOURS,
    overview.build_report: overview_sql.REPORT,
    overview.incremental_report: overview_sql.DAILY_REPORTS,
    overview.weekly_site_reports: overview_sql.WEEKLY_SITE_REPORTS,
    overview.report_snapshots: overview_sql.REPORT_SNAPSHOTS,
    overview.host_reports: overview_sql.HOST_REPORTS,
    noise.noise_score: noise_sql.NOISE_SCORE,
    noise.noise_score_by_host: noise_sql.NOISE_SCORE_BY_HOST,
    noise.noise_history: noise_sql.NOISE_HISTORY,
    noise.noise_history_by_host: noise_sql.NOISE_HISTORY_BY_HOST,
    noise.noise_alerts_zero_filled: noise_sql.NOISE_ALERTS_ZERO_FILLED,
    noise.noise_by_hour_of_day: noise_sql.NOISE_BY_HOUR_OF_DAY,
    noise.loud_hour_causes: noise_sql.LOUD_HOUR_CAUSES,
    noise.loud_episodes: noise_sql.LOUD_EPISODES,
    noise.site_wide_loud_hours: noise_sql.SITE_WIDE_LOUD_HOURS,
    noise.error_spikes_by_process: noise_sql.ERROR_SPIKES_BY_PROCESS,
    noise.host_silences: noise_sql.HOST_SILENCES,
    noise.clipped_noise_baseline: noise_sql.CLIPPED_NOISE_BASELINE,
    security.failed_logins_by_address: security_sql.FAILED_LOGINS_BY_ADDRESS,
    security.targeted_accounts: security_sql.TARGETED_ACCOUNTS,
    security.brute_force_bursts: security_sql.BRUTE_FORCE_BURSTS,
    security.login_after_failures: security_sql.LOGIN_AFTER_FAILURES,
    security.login_sessions: security_sql.LOGIN_SESSIONS,
    security.privileged_command_trail: security_sql.PRIVILEGED_COMMAND_TRAIL,
    security.attack_campaigns: security_sql.ATTACK_CAMPAIGNS,
    security.intrusion_reach: security_sql.INTRUSION_REACH,
    services.flapping_services: services_sql.FLAPPING_SERVICES,
    services.service_downtime: services_sql.SERVICE_DOWNTIME,
    services.service_failure_context: services_sql.SERVICE_FAILURE_CONTEXT,
    services.memory_kill_victims: services_sql.MEMORY_KILL_VICTIMS,
    services.host_incidents: incidents_sql.HOST_INCIDENTS,
    fleet.host_recent_events: fleet_sql.HOST_RECENT_EVENTS,
    fleet.host_noisiest_processes: fleet_sql.HOST_NOISIEST_PROCESSES,
    fleet.fleet_severity_rollup: fleet_sql.FLEET_SEVERITY_ROLLUP,
    fleet.error_share_against_peers: fleet_sql.ERROR_SHARE_AGAINST_PEERS,
    fleet.daily_error_trend: fleet_sql.DAILY_ERROR_TREND,
    fleet.error_process_pairs: fleet_sql.ERROR_PROCESS_PAIRS,
    fleet.message_shapes: fleet_sql.MESSAGE_TEMPLATES,
    fleet.new_message_shapes: fleet_sql.NEW_MESSAGE_TEMPLATES,
    fleet.search_with_context: fleet_sql.SEARCH_WITH_CONTEXT,
    upkeep.hourly_rollup_merge: upkeep_sql.MERGED_HOURLY_ROLLUP,
    upkeep.retag_events: upkeep_sql.CHANGED_TAGS,
    upkeep.keyword_match_audit: upkeep_sql.KEYWORD_MATCH_AUDIT,
    upkeep.remove_reloaded_events: upkeep_sql.REINGESTED_DUPLICATES,
    upkeep.archive_old_events: upkeep_sql.LIVE_AND_ARCHIVED_DATES,
    upkeep.ingest_lag: upkeep_sql.INGEST_LAG,
    live.monitor_stream: noise_sql.NOISE_SCORE_BY_HOST,
    live.stream_noise_history: noise_sql.NOISE_HISTORY_BY_HOST,
    live.stream_noise_alerts: live_sql.NOISE_ALERT_CHANGES,
    live.stream_hourly_volume: overview_sql.HOURLY_COUNTS,
    live.stream_failed_login_alerts: live_sql.FAILED_LOGIN_ALERTS,
    live.stream_error_bursts: live_sql.ERROR_BURSTS,
    live.stream_service_state: live_sql.SERVICE_STATES,
    live.stream_memory_kill_recovery: live_sql.MEMORY_KILL_RECOVERIES,
    live.stream_silent_hosts: live_sql.SILENT_HOSTS,
}

ORDERED_QUERIES = {
    overview.failed_logins,
    overview.failed_login_sources,
    overview.service_flaps,
    overview.errors_by_hour,
    overview.noisiest_processes,
    overview.severity_split,
    overview.event_type_split,
    overview.recent_security_events,
    overview.memory_events,
    overview.hourly_volume,
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since Spark planning time dominates small queries."""

    def compare(query, data_dir: str) -> list:
        result = query(spark, data_dir)
        return assert_matches_sql(
            result, REFERENCE_SQL[query], data_dir, query in ORDERED_QUERIES
        )

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["query"], item.callspec.params["tables"])
        for item in selected
    ]
    data_dirs = {tables: request.getfixturevalue(tables) for _, tables in cases}
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (query, tables): pool.submit(compare, query, data_dirs[tables])
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query, tables):
    rows = comparisons[query, tables].result()
    assert (
        rows or tables == "empty"
    ), "these tables should give the query something to find"
