"""DuckDB reference SQL for ``fleetlog.queries.fleet``."""

from fleetlog.queries.loading_sql import NEW_EVENTS
from fleetlog.queries.overview_sql import (
    ERRORS,
    IS_FAILED_LOGIN,
    IS_SERVICE_CHANGE,
    SECURITY,
    STATUS,
    WARNINGS,
)

_MESSAGE_TEMPLATE_EXPR = (
    "regexp_replace(message, '[^ ]*[0-9/][^ ]*', '<*>', 'g') AS shape"
)

HOST_RECENT_EVENTS = f"""
SELECT host, section,
       row_number() OVER (PARTITION BY host, section ORDER BY ts DESC, process, message)::INT
           AS position,
       ts, process, message
FROM (
    SELECT *, 'failed_logins' AS section, 20 AS entries FROM log_events WHERE {IS_FAILED_LOGIN}
    UNION ALL SELECT *, 'service_flaps', 20 FROM log_events WHERE {IS_SERVICE_CHANGE}
    UNION ALL SELECT *, 'recent_security_events', 15 FROM log_events WHERE severity = 'SECURITY'
    UNION ALL SELECT *, 'memory_events', 10 FROM log_events WHERE event_type = 'memory'
) QUALIFY position <= entries
"""

HOST_NOISIEST_PROCESSES = """
SELECT host, row_number() OVER (PARTITION BY host ORDER BY count(*) DESC, process)::INT AS position,
       process, count(*) AS errors, count(*) / sum(count(*)) OVER (PARTITION BY host) AS share
FROM log_events WHERE severity = 'ERROR' GROUP BY host, process QUALIFY position <= 10
"""

FLEET_SEVERITY_ROLLUP = f"""
SELECT CASE grouping(site, role, host) WHEN 0 THEN 'host' WHEN 1 THEN 'role' WHEN 3 THEN 'site'
            ELSE 'fleet' END AS level,
       site, role, host, count(DISTINCT machine) AS hosts, count(*) AS total,
       {ERRORS}, {WARNINGS}, {SECURITY}, {STATUS}
FROM (
    SELECT coalesce(site, 'unknown') AS site, coalesce(role, 'unknown') AS role, host,
           host AS machine, severity
    FROM log_events LEFT JOIN fleet_hosts USING (host)
) GROUP BY ROLLUP (site, role, host) HAVING count(*) > 0
"""

ERROR_SHARE_AGAINST_PEERS = f"""
SELECT *, count(*) OVER w AS peers, median(error_share) OVER w AS peer_median,
       rank() OVER (w ORDER BY error_share DESC) AS peer_rank
FROM (
    SELECT host, ts::DATE AS event_date, role, count(*) AS total, {ERRORS},
           errors / total AS error_share
    FROM log_events JOIN fleet_hosts USING (host) WHERE role IS NOT NULL GROUP BY 1, 2, 3
) WINDOW w AS (PARTITION BY role, event_date)
"""

DAILY_ERROR_TREND = f"""
WITH days AS (
    SELECT process, ts::DATE AS event_date, count(*) AS total, {ERRORS}
    FROM log_events GROUP BY 1, 2
)
SELECT *, errors / nullif(mean_errors_7d, 0) AS change
FROM (
    SELECT today.process, today.event_date, today.total, today.errors,
           coalesce(max(past.errors) FILTER (past.event_date = today.event_date - 7), 0)
               AS errors_week_before,
           coalesce(sum(past.errors), 0) / 7 AS mean_errors_7d
    FROM days AS today LEFT JOIN days AS past
      ON past.process = today.process AND today.event_date - past.event_date BETWEEN 1 AND 7
    GROUP BY 1, 2, 3, 4
)
"""

ERROR_PROCESS_PAIRS = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY process) AS slots
    FROM (
        SELECT DISTINCT host, date_trunc('hour', ts) AS hour, process
        FROM log_events WHERE severity = 'ERROR'
    )
)
SELECT a.process AS process_a, b.process AS process_b, count(*) AS together,
       a.slots AS slots_a, b.slots AS slots_b,
       count(*) * (SELECT count(DISTINCT (host, hour)) FROM members) / (a.slots * b.slots) AS lift
FROM members AS a JOIN members AS b USING (host, hour) WHERE a.process < b.process
GROUP BY a.process, b.process, a.slots, b.slots HAVING count(*) >= 3
"""

MESSAGE_TEMPLATES = f"""
SELECT process, {_MESSAGE_TEMPLATE_EXPR}, count(*) AS events, {ERRORS}, count(DISTINCT host) AS hosts,
       min(ts) AS first, max(ts) AS last
FROM log_events GROUP BY process, shape
"""

NEW_MESSAGE_TEMPLATES = f"""
SELECT process, shape, count(*) AS events, {ERRORS}, count(DISTINCT host) AS hosts,
       min(ts) AS first, first(host ORDER BY ts, host) AS first_host
FROM (SELECT *, {_MESSAGE_TEMPLATE_EXPR} FROM ({NEW_EVENTS}))
ANTI JOIN (SELECT process, {_MESSAGE_TEMPLATE_EXPR} FROM log_events) USING (process, shape)
GROUP BY process, shape
"""

SEARCH_WITH_CONTEXT = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY ts, id) AS place FROM log_events
)
SELECT id, host, ts, process, message, min(abs(place - hit))::INT AS distance
FROM placed
JOIN (SELECT host, place AS hit FROM placed WHERE contains(lower(message), 'out of memory'))
USING (host)
WHERE abs(place - hit) <= 2 GROUP BY id, host, ts, process, message
"""
