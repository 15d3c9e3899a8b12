"""DuckDB SQL equivalents of the queries in ``fleetlog.queries.security``."""

from fleetlog.queries.overview_sql import IS_FAILED_LOGIN


def _with_account_and_address(condition: str) -> str:
    return f"""
    SELECT id, ts, host, process, pid, words[place + 1] AS address, words[place - 1] AS account
    FROM (
        SELECT *, list_max([i FOR i IN range(2, len(words)) IF words[i] = 'from']) AS place
        FROM (
            SELECT *, [word FOR word IN string_split(message, ' ') IF word <> ''] AS words
            FROM log_events WHERE {condition}
        )
    ) WHERE place IS NOT NULL
    """


REMOTE_FAILURES = _with_account_and_address(IS_FAILED_LOGIN)
_REMOTE_LOGINS = _with_account_and_address(
    "event_type = 'auth' AND starts_with(message, 'Accepted ')"
)

FAILED_LOGINS_BY_ADDRESS = f"""
SELECT address, count(*) AS attempts, count(DISTINCT host) AS hosts,
       count(DISTINCT account) AS accounts, min(ts) AS first, max(ts) AS last
FROM ({REMOTE_FAILURES}) GROUP BY address
"""

TARGETED_ACCOUNTS = f"""
SELECT event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, account)::INT AS position,
       account, count(*) AS attempts, count(DISTINCT address) AS addresses,
       count(DISTINCT host) AS hosts
FROM (SELECT *, ts::DATE AS event_date FROM ({REMOTE_FAILURES}))
GROUP BY event_date, account QUALIFY position <= 10
"""


def build_bursts_sql(source_sql: str, partition_by: str) -> str:
    """Build SQL that assigns each row a burst number; a gap over 300 seconds starts a new burst."""
    return f"""
    SELECT *, count(*) FILTER (gap > 300) OVER (PARTITION BY {partition_by} ORDER BY ts) AS burst
    FROM (
        SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY {partition_by} ORDER BY ts), ts) AS gap
        FROM ({source_sql})
    )
    """


BRUTE_FORCE_BURSTS = f"""
SELECT host, address, min(ts) AS first, max(ts) AS last, count(*) AS attempts,
       count(DISTINCT account) AS accounts
FROM ({build_bursts_sql(REMOTE_FAILURES, "host, address")}) GROUP BY host, address, burst HAVING count(*) >= 5
"""

LOGIN_AFTER_FAILURES = f"""
SELECT login.id, login.ts, host, address, login.account,
       count(*) AS failures, min(failure.ts) AS first_failure
FROM ({_REMOTE_LOGINS}) AS login JOIN ({REMOTE_FAILURES}) AS failure USING (host, address)
WHERE date_diff('second', failure.ts, login.ts) BETWEEN 0 AND 600
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 5
"""

LOGIN_SESSIONS = """
WITH marks AS (
    SELECT *, contains(message, 'session opened for user ') AS opens
    FROM log_events WHERE event_type = 'auth' AND pid IS NOT NULL
), openings AS (
    SELECT host, process, pid, ts AS opened_at,
           min(regexp_extract(message, 'session opened for user ([^ ]*)', 1)) AS account,
           lead(ts) OVER (PARTITION BY host, process, pid ORDER BY ts) AS reopened_at
    FROM marks WHERE opens GROUP BY host, process, pid, ts
), sessions AS (
    SELECT host, process, pid, opened_at, account, (
        SELECT min(ts) FROM marks
        WHERE NOT opens AND contains(message, 'session closed for user ')
          AND host = o.host AND process = o.process AND pid = o.pid
          AND ts >= o.opened_at AND coalesce(ts < o.reopened_at, true)
    ) AS closed_at
    FROM openings AS o
)
SELECT *, date_diff('second', opened_at, closed_at) AS seconds FROM sessions
"""

PRIVILEGED_COMMAND_TRAIL = f"""
WITH commands AS (
    SELECT id, ts, host, split_part(message, ' ', 1) AS account,
           message[length(account) + 6 : -9] AS command
    FROM log_events
    WHERE process = 'sudo' AND regexp_full_match(message, '(?s)[^ ]+ ran .+ as root')
), sessions AS (
    SELECT *, (
        SELECT first(address ORDER BY ts DESC, id DESC) FROM ({_REMOTE_LOGINS})
        WHERE host = s.host AND process = s.process AND pid = s.pid AND account = s.account
          AND ts <= s.opened_at
    ) AS address
    FROM ({LOGIN_SESSIONS}) AS s
)
SELECT id, ts, c.host, c.account, command, count(pid) OVER (PARTITION BY id) AS open_sessions,
       pid AS session_pid, opened_at, address
FROM commands AS c LEFT JOIN sessions AS s
  ON c.host = s.host AND c.account = s.account
 AND opened_at <= ts AND ts <= coalesce(closed_at, 'infinity')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY opened_at DESC, pid DESC, process) = 1
"""

ATTACK_CAMPAIGNS = f"""
WITH RECURSIVE tries AS (SELECT *, date_trunc('hour', ts) AS hour FROM ({REMOTE_FAILURES})),
links AS (
    SELECT DISTINCT a.address, b.address AS other
    FROM tries AS a JOIN tries AS b USING (host, account, hour)
), reach(address, origin) AS (
    SELECT address, address FROM tries
    UNION SELECT other, origin FROM reach JOIN links USING (address) WHERE origin < other
), members AS (SELECT address, min(origin) AS campaign FROM reach GROUP BY address)
SELECT address, campaign, addresses, attempts FROM members JOIN (
    SELECT campaign, count(DISTINCT address) AS addresses, count(*) AS attempts
    FROM members JOIN tries USING (address) GROUP BY campaign
) USING (campaign)
"""

INTRUSION_REACH = f"""
WITH RECURSIVE logins AS MATERIALIZED ({_REMOTE_LOGINS}),
reached(host, ts, direct) AS (
    SELECT host, ts, true FROM ({LOGIN_AFTER_FAILURES})
    UNION
    SELECT logins.host, logins.ts, false
    FROM reached JOIN fleet_hosts USING (host) JOIN logins USING (address)
    WHERE logins.ts >= reached.ts
)
SELECT host, min(ts) AS reached_at, first(direct ORDER BY ts, direct DESC) AS direct
FROM reached GROUP BY host
"""
