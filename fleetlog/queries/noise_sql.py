"""DuckDB SQL equivalents of the queries in ``fleetlog.queries.noise``."""

HOST_HOURS = """
SELECT host, date_trunc('hour', ts) AS hour, count(*) AS x FROM log_events GROUP BY 1, 2
"""

_FLEET_HOURS = (
    "SELECT date_trunc('hour', ts) AS hour, count(*) AS x FROM log_events GROUP BY 1"
)
_SCORE_COLUMNS = "latest_count, baseline_mean, baseline_stdev, z_score, verdict"
_INSUFFICIENT_HISTORY_REASON = "'not enough history yet (need ~6+ hourly buckets)'"


def _score_hours(hourly_counts_sql: str, partition_by: str) -> str:
    """Build SQL that scores each count ``x`` against the 24 preceding rows in its partition."""
    return f"""
    WITH sums AS (
        SELECT *, count(x) OVER w AS n, sum(x) OVER w AS s, sum(x::HUGEINT * x) OVER w AS q
        FROM ({hourly_counts_sql})
        WINDOW w AS (PARTITION BY {partition_by} ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
    ), spreads AS (
        SELECT *, n >= 5 AS available, n * x - s AS d, n * q - s * s AS v FROM sums
    )
    SELECT *, x AS latest_count,
           round(10 * s / n) / 10 AS baseline_mean,
           round(10 * sqrt(v) / n) / 10 AS baseline_stdev,
           CASE WHEN d = 0 THEN 0 WHEN v > 0 THEN round(100 * d / sqrt(v)) / 100 END AS z_score,
           CASE WHEN v = 0 AND d <> 0 OR d > 0 AND d * d > 9 * v THEN 'unusually loud'
                WHEN d > 0 AND 4 * d * d > 9 * v THEN 'a bit louder than usual'
                WHEN d < 0 AND 4 * d * d > 9 * v THEN 'unusually quiet'
                ELSE 'normal range' END AS verdict
    FROM spreads WHERE available
    UNION ALL BY NAME
    SELECT *, {_INSUFFICIENT_HISTORY_REASON} AS reason FROM spreads WHERE NOT available
    """


NOISE_HISTORY = f"SELECT available, reason, hour, {_SCORE_COLUMNS} FROM ({_score_hours(_FLEET_HOURS, 'true')})"

NOISE_HISTORY_BY_HOST = f"""
SELECT host, available, reason, hour, {_SCORE_COLUMNS} FROM ({_score_hours(HOST_HOURS, "host")})
"""

NOISE_SCORE = f"""
SELECT * FROM (
    SELECT * FROM ({NOISE_HISTORY}) WHERE available
    UNION ALL BY NAME SELECT false AS available, {_INSUFFICIENT_HISTORY_REASON} AS reason
) ORDER BY hour DESC NULLS LAST LIMIT 1
"""

NOISE_SCORE_BY_HOST = f"""
SELECT host, available, reason, CASE WHEN available THEN hour END AS hour, {_SCORE_COLUMNS}
FROM (FROM ({NOISE_HISTORY_BY_HOST}) QUALIFY hour = max(hour) OVER (PARTITION BY host))
"""

_ZERO_FILLED_HOURS = f"""
SELECT host, hour, coalesce(x, 0) AS x
FROM (
    SELECT host, unnest(generate_series(first_hour, newest, INTERVAL 1 HOUR)) AS hour
    FROM (SELECT host, date_trunc('hour', min(ts)) AS first_hour FROM log_events GROUP BY host),
         (SELECT max(ts) AS newest FROM log_events)
) LEFT JOIN ({HOST_HOURS}) USING (host, hour)
"""

NOISE_ALERTS_ZERO_FILLED = f"""
SELECT host, hour, {_SCORE_COLUMNS} FROM ({_score_hours(_ZERO_FILLED_HOURS, "host")})
WHERE verdict IN ('unusually loud', 'unusually quiet')
"""

NOISE_BY_HOUR_OF_DAY = f"""
SELECT host, hour, {_SCORE_COLUMNS} FROM ({_score_hours(HOST_HOURS, "host, hour(hour)")}) WHERE available
"""

LOUD_HOUR_CAUSES = f"""
WITH hours AS (
    SELECT *, row_number() OVER (PARTITION BY host ORDER BY hour) AS place
    FROM ({NOISE_HISTORY_BY_HOST})
), counts AS (
    SELECT * FROM hours JOIN (
        SELECT host, date_trunc('hour', ts) AS hour, process, count(*) AS process_count
        FROM log_events GROUP BY 1, 2, 3
    ) USING (host, hour)
), rises AS (
    SELECT *, least(place - 1, 24) AS n, process_count * least(place - 1, 24) - coalesce(
        sum(process_count) OVER (
            PARTITION BY host, process ORDER BY place RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING
        ), 0) AS rise
    FROM counts
)
SELECT host, hour, latest_count, process, process_count, rise / n AS excess
FROM rises WHERE verdict = 'unusually loud'
QUALIFY row_number() OVER (PARTITION BY host, hour ORDER BY rise DESC, process) = 1
"""

LOUD_EPISODES = f"""
SELECT host, min(hour) AS first_hour, max(hour) AS last_hour, count(*) AS hours,
       sum(latest_count)::BIGINT AS events, max(latest_count) AS peak_count
FROM (
    SELECT *, hour - to_hours(row_number() OVER (PARTITION BY host ORDER BY hour)) AS episode
    FROM ({NOISE_HISTORY_BY_HOST}) WHERE verdict IN ('unusually loud', 'a bit louder than usual')
) GROUP BY host, episode HAVING bool_or(verdict = 'unusually loud')
"""

SITE_WIDE_LOUD_HOURS = f"""
SELECT site, hour, scored_hosts, loud_hosts, loud_hosts / scored_hosts AS loud_share, loud_events
FROM (
    SELECT coalesce(site, 'unknown') AS site, hour, count(*) AS scored_hosts,
           count(*) FILTER (verdict = 'unusually loud') AS loud_hosts,
           (sum(latest_count) FILTER (verdict = 'unusually loud'))::BIGINT AS loud_events
    FROM ({NOISE_HISTORY_BY_HOST}) LEFT JOIN fleet_hosts USING (host)
    WHERE available GROUP BY 1, 2
) WHERE loud_hosts >= 2 AND 5 * loud_hosts >= scored_hosts
"""

_PROCESS_ERROR_HOURS = """
SELECT process, date_trunc('hour', ts) AS hour, count(*) AS x
FROM log_events WHERE severity = 'ERROR' GROUP BY 1, 2
"""

ERROR_SPIKES_BY_PROCESS = f"""
SELECT process, hour, x AS errors, s / n AS baseline_mean, sqrt(v) / n AS baseline_stdev,
       CASE WHEN v > 0 THEN d / sqrt(v) END AS z_score
FROM ({_score_hours(_PROCESS_ERROR_HOURS, "process")}) WHERE available AND d > 0 AND d * d > 9 * v
"""

HOST_SILENCES = """
SELECT *, date_diff('second', silent_from,
                    coalesce(silent_until, (SELECT max(ts) FROM log_events))) AS seconds
FROM (
    SELECT host, ts AS silent_from, lead(ts) OVER (PARTITION BY host ORDER BY ts) AS silent_until
    FROM log_events
) WHERE seconds >= 21600
"""

CLIPPED_NOISE_BASELINE = f"""
WITH RECURSIVE clipping AS (
    SELECT host, count(*) AS hours, list(x) AS kept, 0 AS rounds
    FROM ({HOST_HOURS}) GROUP BY host HAVING count(*) >= 6
    UNION ALL
    SELECT host, hours, inliers, rounds + 1
    FROM (
        SELECT *, [x FOR x IN kept IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS inliers
        FROM (
            SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q
            FROM clipping
        )
    ) WHERE len(inliers) < n
)
SELECT host, hours, len(kept) AS kept_hours, rounds,
       list_avg(kept) AS baseline_mean, list_stddev_pop(kept) AS baseline_stdev
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY host)
"""
