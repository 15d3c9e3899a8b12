"""DuckDB SQL equivalents of the queries in ``fleetlog.queries.overview``."""

from fleetlog.queries.loading_sql import NEW_EVENTS
from fleetlog.queries.noise_sql import NOISE_SCORE, NOISE_SCORE_BY_HOST

IS_FAILED_LOGIN = """(event_type = 'auth'
    AND regexp_matches(lower(message), 'failed password|invalid user|authentication failure'))"""
IS_SERVICE_CHANGE = """(event_type = 'service'
    AND regexp_matches(lower(message), 'started|stopped|restart|failed to start'))"""

ERRORS = "count(*) FILTER (severity = 'ERROR') AS errors"
WARNINGS = "count(*) FILTER (severity = 'WARN') AS warnings"
SECURITY = "count(*) FILTER (severity = 'SECURITY') AS security"
STATUS = """CASE WHEN bool_or(severity IN ('ERROR', 'SECURITY'))
    THEN 'ISSUES DETECTED' ELSE 'ALL CLEAR' END AS status"""


def _newest(condition: str, limit: int) -> str:
    return f"""
    SELECT ts, host, process, message FROM log_events WHERE {condition}
    ORDER BY ts DESC, host, process, message LIMIT {limit}
    """


FAILED_LOGINS = _newest(IS_FAILED_LOGIN, 20)
SERVICE_FLAPS = _newest(IS_SERVICE_CHANGE, 20)
RECENT_SECURITY_EVENTS = _newest("severity = 'SECURITY'", 15)
MEMORY_EVENTS = _newest("event_type = 'memory'", 10)

SUMMARY = f"""
SELECT count(*) AS total, {ERRORS}, {WARNINGS}, {SECURITY}, min(ts) AS earliest, max(ts) AS latest,
       count(DISTINCT host) AS hosts, count(DISTINCT process) AS processes
FROM log_events
"""

HEALTH_STATUS = f"SELECT {STATUS} FROM log_events"

FAILED_LOGIN_SOURCES = """
SELECT process, count(*) AS attempts, min(ts) AS first, max(ts) AS last FROM log_events
WHERE event_type = 'auth' AND regexp_matches(lower(message), 'failed password|invalid user')
GROUP BY process ORDER BY attempts DESC, process
"""

ERRORS_BY_HOUR = """
SELECT date_trunc('hour', ts) AS hour, count(*) AS count FROM log_events WHERE severity = 'ERROR'
GROUP BY hour ORDER BY count DESC, hour DESC LIMIT 24
"""

NOISIEST_PROCESSES = f"""
SELECT process, {ERRORS} FROM log_events
GROUP BY process HAVING errors > 0 ORDER BY errors DESC, process LIMIT 10
"""

SEVERITY_SPLIT = """
SELECT severity, count(*) AS count,
       round(1000 * count(*) / (SELECT count(*) FROM log_events)) / 10 AS pct
FROM log_events GROUP BY severity ORDER BY count DESC, severity
"""

EVENT_TYPE_SPLIT = """
SELECT event_type, count(*) AS count FROM log_events
GROUP BY event_type ORDER BY count DESC, event_type
"""

HOURLY_COUNTS = f"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS total, {ERRORS}, {SECURITY}
FROM log_events GROUP BY hour
"""

HOURLY_VOLUME = f"{HOURLY_COUNTS} ORDER BY hour DESC LIMIT 48"

NEWEST_EVENTS = f"""
SELECT 'failed_logins' AS section, * FROM ({FAILED_LOGINS})
UNION ALL SELECT 'service_flaps', * FROM ({SERVICE_FLAPS})
UNION ALL SELECT 'recent_security_events', * FROM ({RECENT_SECURITY_EVENTS})
UNION ALL SELECT 'memory_events', * FROM ({MEMORY_EVENTS})
"""

NEWEST_HOURS = f"""
SELECT hour, total, errors, security, z_score, verdict
FROM ({HOURLY_VOLUME}) LEFT JOIN ({NOISE_SCORE}) USING (hour)
"""


def _section(source_sql: str, order: str, entry_expr: str = "entry") -> str:
    return f"(SELECT coalesce(list({entry_expr} ORDER BY {order}), []) FROM ({source_sql}) AS entry)"


def _event_section(source_sql: str) -> str:
    entry_expr = "struct_pack(ts, host, process, message := left(message, 80))"
    return f"list_slice({_section(source_sql, 'ts DESC, host, process, message', entry_expr)}, 1, 15)"


REPORT = f"""
SELECT ({HEALTH_STATUS}) AS status,
       (SELECT entry FROM ({SUMMARY}) AS entry) AS summary,
       (SELECT entry FROM ({NOISE_SCORE}) AS entry) AS noise,
       {_event_section(FAILED_LOGINS)} AS failed_logins,
       {_section(FAILED_LOGIN_SOURCES, "attempts DESC, process")} AS failed_login_sources,
       {_event_section(SERVICE_FLAPS)} AS service_flaps,
       {_section(ERRORS_BY_HOUR, "count DESC, hour DESC")} AS errors_by_hour,
       {_section(NOISIEST_PROCESSES, "errors DESC, process")} AS noisiest_processes,
       {_section(SEVERITY_SPLIT, "count DESC, severity")} AS severity_split,
       {_section(EVENT_TYPE_SPLIT, "count DESC, event_type")} AS event_type_split,
       {_event_section(RECENT_SECURITY_EVENTS)} AS recent_security,
       {_event_section(MEMORY_EVENTS)} AS memory_events,
       {_section(HOURLY_VOLUME, "hour DESC")} AS hourly_volume
"""


def _snapshot_query(hours_ago: int) -> str:
    return f"""(
    WITH run AS MATERIALIZED (
        SELECT date_trunc('hour', max(ingested_at)) + to_hours({1 - hours_ago}) AS generated_at
        FROM log_events
    ), loaded AS MATERIALIZED (FROM log_events, run WHERE ingested_at < generated_at)
    SELECT generated_at, {hours_ago} = 0 AS is_latest, status, total, errors, warnings, security,
           latest, z_score, verdict
    FROM run, (
        WITH log_events AS (FROM loaded) FROM ({HEALTH_STATUS}), ({SUMMARY}), ({NOISE_SCORE})
    ) WHERE generated_at IS NOT NULL
    )"""


REPORT_SNAPSHOTS = " UNION ALL ".join(map(_snapshot_query, (2, 1, 0)))

HOST_REPORTS = f"""
SELECT totals.*, worst_hour, noisiest_process, verdict
FROM (
    SELECT host, {STATUS}, count(*) AS total, {ERRORS}, {WARNINGS}, {SECURITY},
           min(ts) AS earliest, max(ts) AS latest, count(DISTINCT process) AS processes
    FROM log_events GROUP BY host
) AS totals LEFT JOIN (
    SELECT host, date_trunc('hour', ts) AS worst_hour FROM log_events WHERE severity = 'ERROR'
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, worst_hour DESC) = 1
) USING (host) LEFT JOIN (
    SELECT host, process AS noisiest_process FROM log_events WHERE severity = 'ERROR'
    GROUP BY 1, 2 QUALIFY row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, process) = 1
) USING (host) JOIN ({NOISE_SCORE_BY_HOST}) USING (host)
"""

# Reuse HOST_REPORTS by treating each date, and the full history, as a separate host.
DAILY_REPORTS = f"""
WITH loaded AS MATERIALIZED (
    SELECT ts, host, process, severity, false AS is_added FROM log_events
    UNION ALL SELECT ts, host, process, severity, true FROM ({NEW_EVENTS})
), scoped AS MATERIALIZED (SELECT unnest([ts::DATE::VARCHAR, 'all']) AS scope, * FROM loaded),
counts AS (
    SELECT scope, count(*) FILTER (is_added) AS added, count(DISTINCT host) AS hosts
    FROM (FROM scoped UNION ALL BY NAME SELECT 'all' AS scope) GROUP BY scope
)
SELECT nullif(scope, 'all')::DATE AS event_date, added, coalesce(status, 'ALL CLEAR') AS status,
       coalesce(total, 0) AS total, coalesce(errors, 0) AS errors, hosts,
       coalesce(processes, 0) AS processes, worst_hour, noisiest_process, verdict
FROM counts LEFT JOIN (
    WITH log_events AS (SELECT ts, scope AS host, process, severity FROM scoped)
    FROM ({HOST_REPORTS})
) ON scope = host
"""

# Reuse HOST_REPORTS by treating each (site, week) pair as a separate host.
WEEKLY_SITE_REPORTS = f"""
WITH scoped AS MATERIALIZED (
    SELECT site, date_trunc('week', ts)::DATE AS period, ts, host, process, severity,
           dense_rank() OVER (ORDER BY site, period) AS scope
    FROM log_events LEFT JOIN fleet_hosts USING (host)
)
SELECT site, period, status, total, errors, hosts, processes, worst_hour, noisiest_process, verdict,
       if(lag(period) OVER weeks = period - 7, lag(errors) OVER weeks, 0) AS errors_before
FROM (SELECT scope, site, period, count(DISTINCT host) AS hosts FROM scoped GROUP BY ALL) JOIN (
    WITH log_events AS (SELECT ts, scope AS host, process, severity FROM scoped)
    FROM ({HOST_REPORTS})
) ON scope = host
WINDOW weeks AS (PARTITION BY site ORDER BY period)
"""
