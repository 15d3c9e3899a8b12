"""DuckDB reference SQL for the final results of ``fleetlog.queries.live``."""

from fleetlog.queries.noise_sql import NOISE_HISTORY_BY_HOST
from fleetlog.queries.security_sql import REMOTE_FAILURES, build_bursts_sql
from fleetlog.queries.services_sql import MEMORY_KILLS, SERVICE_SIGNALS

# Score each (batch_id, host) pair as a separate host, using only events ingested before that run.
NOISE_ALERT_CHANGES = f"""
WITH runs AS (
    SELECT batch_id, last_day + (batch_id - 1)::INT AS run_at
    FROM (SELECT max(ingested_at)::DATE AS last_day FROM log_events), range(3) AS batches(batch_id)
), seen AS MATERIALIZED (
    SELECT struct_pack(batch_id, host) AS series, ts
    FROM log_events JOIN runs ON ingested_at < run_at
), scores AS (
    SELECT unnest(host), hour, verdict, latest_count, z_score
    FROM (WITH log_events AS (SELECT series AS host, ts FROM seen) FROM ({NOISE_HISTORY_BY_HOST}))
), compared AS (
    SELECT *, lag(verdict) OVER (PARTITION BY host, hour ORDER BY batch_id) AS earlier_verdict,
           nullif(earlier_verdict, 'normal range') AS was, nullif(verdict, 'normal range') AS alert
    FROM scores
)
SELECT batch_id, host, hour,
       CASE WHEN was IS NULL THEN 'raised' WHEN alert IS NULL THEN 'withdrew' ELSE 'changed'
       END AS change,
       earlier_verdict, verdict, latest_count, z_score
FROM compared WHERE was IS DISTINCT FROM alert
"""

FAILED_LOGIN_ALERTS = f"""
SELECT address, window_start, window_start + INTERVAL 10 MINUTES AS window_end,
       count(*) AS attempts, min(ts) AS first, max(ts) AS last
FROM (
    SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(unnest([0, 5])) AS window_start
    FROM ({REMOTE_FAILURES})
) GROUP BY address, window_start HAVING count(*) >= 10
"""

ERROR_BURSTS = f"""
SELECT host, min(ts) AS first, max(ts) AS last, count(*) AS errors
FROM ({build_bursts_sql("FROM log_events WHERE severity = 'ERROR'", "host")})
GROUP BY host, burst HAVING count(*) >= 5
"""

SERVICE_STATES = f"""
SELECT host, unit,
       CASE WHEN last(is_up ORDER BY ts, is_up) THEN 'up' ELSE 'down' END AS state,
       max(ts) FILTER (is_up) AS last_up, max(ts) FILTER (NOT is_up) AS last_down
FROM ({SERVICE_SIGNALS}) GROUP BY host, unit
"""

MEMORY_KILL_RECOVERIES = f"""
SELECT kills.host, victim, kills.ts AS killed_at, min(starts.ts) AS restarted_at,
       date_diff('second', kills.ts, min(starts.ts)) AS seconds
FROM ({MEMORY_KILLS}) AS kills LEFT JOIN (FROM ({SERVICE_SIGNALS}) WHERE is_up) AS starts
  ON starts.host = kills.host AND unit = victim || '.service'
 AND starts.ts BETWEEN kills.ts AND kills.ts + INTERVAL 600 SECONDS
GROUP BY 1, 2, 3
"""

SILENT_HOSTS = """
SELECT host, listed IS NOT NULL AS listed, site, last_seen,
       date_diff('second', last_seen, max(last_seen) OVER ()) AS silent_seconds,
       CASE WHEN last_seen IS NULL THEN 'never seen' WHEN silent_seconds >= 21600 THEN 'silent'
            ELSE 'active' END AS state
FROM (SELECT host, max(ts) AS last_seen FROM log_events GROUP BY host)
FULL JOIN (SELECT host, site, true AS listed FROM fleet_hosts) USING (host)
"""
