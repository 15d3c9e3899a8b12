"""DuckDB SQL equivalents of the queries in ``fleetlog.queries.services``."""

from fleetlog.queries.overview_sql import IS_SERVICE_CHANGE

_UNIT = """coalesce(
    [word FOR word IN string_split(message, ' ') IF ends_with(word, '.service')][1], process
) AS unit"""

SERVICE_SIGNALS = f"""
SELECT host, {_UNIT}, ts, NOT regexp_matches(lower(message), 'stopped|failed to start') AS is_up
FROM log_events
WHERE event_type = 'service' AND regexp_matches(lower(message), 'started|stopped|failed to start')
"""

# Use explicit character classes: (?i) would also match the Kelvin sign for k and the long s for s.
MEMORY_KILLS = r"""
SELECT host, ts, kill.victim AS victim, try_cast(kill.kb AS BIGINT) AS kb
FROM (
    SELECT DISTINCT host, ts, message, regexp_extract(
        message, '[kK](?i:illed proce)[sS]{2} \d+ \(([^)]+)\)(?: holding (\d{1,12}) kB)?',
        ['victim', 'kb']
    ) AS kill
    FROM log_events WHERE event_type = 'memory'
) WHERE kill.victim <> ''
"""

FLAPPING_SERVICES = f"""
SELECT host, unit, count(*) AS changes,
       count(*) FILTER (contains(lower(message), 'failed to start')) AS failed_starts,
       max(recent) AS peak_changes, first(ts ORDER BY recent DESC, ts) AS peak_at
FROM (
    SELECT *, count(*) OVER (
        PARTITION BY host, unit ORDER BY ts RANGE INTERVAL 600 SECONDS PRECEDING
    ) AS recent
    FROM (
        SELECT DISTINCT host, ts, process, message, {_UNIT}
        FROM log_events WHERE {IS_SERVICE_CHANGE}
    )
) GROUP BY host, unit HAVING max(recent) >= 5
"""

SERVICE_DOWNTIME = f"""
SELECT host, unit, ts AS down_at, up_at, date_diff('second', ts, up_at) AS seconds
FROM (
    SELECT *, lag(is_up, 1, true) OVER w AS was_up,
           min(ts) FILTER (is_up) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS up_at
    FROM ({SERVICE_SIGNALS}) WINDOW w AS (PARTITION BY host, unit ORDER BY ts, is_up)
) WHERE was_up AND NOT is_up
"""

SERVICE_FAILURE_CONTEXT = """
SELECT failure.id, failure.ts, failure.host, failure.message,
       count(*) FILTER (earlier.severity = 'ERROR' AND earlier.ts >= since) AS errors_before,
       count(*) FILTER (earlier.event_type = 'memory' AND earlier.ts >= since) AS memory_before,
       max(earlier.ts) FILTER (earlier.event_type = 'memory') AS last_memory_at
FROM (
    SELECT *, ts - INTERVAL 600 SECONDS AS since FROM log_events
    WHERE event_type = 'service' AND contains(lower(message), 'failed to start')
) AS failure
LEFT JOIN log_events AS earlier ON earlier.host = failure.host AND earlier.ts < failure.ts
GROUP BY 1, 2, 3, 4
"""

MEMORY_KILL_VICTIMS = f"""
SELECT victim, count(*) AS kills, count(DISTINCT host) AS hosts, max(kb) AS max_kb,
       avg(kb) AS mean_kb, min(ts) AS first, max(ts) AS last
FROM ({MEMORY_KILLS}) GROUP BY victim
"""
