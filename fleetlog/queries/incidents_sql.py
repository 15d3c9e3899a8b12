"""DuckDB reference SQL for ``fleetlog.queries.services.host_incidents``."""

from fleetlog.queries.live_sql import ERROR_BURSTS
from fleetlog.queries.security_sql import BRUTE_FORCE_BURSTS, LOGIN_AFTER_FAILURES
from fleetlog.queries.services_sql import MEMORY_KILLS

HOST_INCIDENTS = f"""
WITH signals AS (
    SELECT host, 'brute force' AS kind, first AS opens, last AS ends FROM ({BRUTE_FORCE_BURSTS})
    UNION SELECT host, 'error burst', first, last FROM ({ERROR_BURSTS})
    UNION SELECT host, 'break-in', ts, ts FROM ({LOGIN_AFTER_FAILURES})
    UNION SELECT host, 'memory kill', ts, ts FROM ({MEMORY_KILLS})
    UNION SELECT host, 'failed start', ts, ts FROM log_events
    WHERE event_type = 'service' AND contains(lower(message), 'failed to start')
), spaced AS (
    SELECT *, date_diff('second', max(ends) OVER (
        PARTITION BY host ORDER BY opens ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), opens) AS gap
    FROM signals
), incidents AS (
    SELECT host, min(opens) AS first, max(ends) AS last, count(*) AS signals,
           list_sort(list(DISTINCT kind)) AS kinds, first(kind ORDER BY opens, kind) AS opened_by
    FROM (
        SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY host ORDER BY opens) AS incident
        FROM spaced
    ) GROUP BY host, incident
)
SELECT incidents.*, count(*) AS events, count(*) FILTER (severity = 'ERROR') AS errors
FROM incidents JOIN log_events
  ON log_events.host = incidents.host AND ts BETWEEN incidents.first AND incidents.last
GROUP BY ALL
"""
