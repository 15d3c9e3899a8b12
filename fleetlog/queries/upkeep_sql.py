"""DuckDB SQL equivalents of the queries in ``fleetlog.queries.upkeep``."""

from fleetlog.queries.loading_sql import NEW_EVENTS
from fleetlog.queries.overview_sql import ERRORS, SECURITY

MERGED_HOURLY_ROLLUP = f"""
SELECT host, date_trunc('hour', ts) AS hour, count(*) AS total, {ERRORS}, {SECURITY},
       count(*) FILTER (is_new) AS added,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM (
    SELECT host, ts, severity, false AS is_new FROM log_events
    UNION ALL SELECT host, ts, severity, true FROM ({NEW_EVENTS})
) GROUP BY 1, 2
"""

CHANGED_TAGS = """
WITH winners AS (
    SELECT id, sets_tag, min(rule_id) AS rule_id, arg_min(label, rule_id) AS label
    FROM log_events, tag_rules
    WHERE keyword <> '' AND contains(
        lower(CASE looks_at WHEN 'message' THEN message WHEN 'process' THEN process END),
        lower(keyword)
    ) GROUP BY id, sets_tag
)
SELECT * FROM (
    SELECT e.id, e.severity AS old_severity, coalesce(s.label, e.severity) AS severity,
           s.rule_id AS severity_rule, e.event_type AS old_event_type,
           coalesce(t.label, e.event_type) AS event_type, t.rule_id AS event_type_rule
    FROM log_events AS e
    LEFT JOIN (FROM winners WHERE sets_tag = 'severity') AS s ON s.id = e.id
    LEFT JOIN (FROM winners WHERE sets_tag = 'event_type') AS t ON t.id = e.id
) WHERE severity <> old_severity OR event_type <> old_event_type
"""

KEYWORD_MATCH_AUDIT = """
WITH keywords AS (
    SELECT 'message' AS looks_at, unnest([
        'error', 'failed', 'failure', 'critical', 'fatal', 'panic',
        'warn', 'warning', 'deprecated',
        'invalid', 'refused', 'denied', 'unauthorized', 'reject',
        'oom', 'out of memory', 'killed process',
        'started', 'stopped', 'restart', 'failed to start'
    ]) AS keyword
    UNION ALL
    SELECT 'process', unnest(['sshd', 'su', 'sudo', 'pam', 'login', 'systemd', 'kernel', 'init'])
), texts AS (
    SELECT 'message' AS looks_at, lower(message) AS text FROM log_events
    UNION ALL SELECT 'process', lower(process) FROM log_events
)
SELECT keyword, keywords.looks_at, count(text) AS events,
       count(*) FILTER (NOT regexp_matches(text, '(^|[^a-z])' || keyword || '($|[^a-z])'))
           AS inside_word_only
FROM keywords LEFT JOIN texts ON texts.looks_at = keywords.looks_at AND contains(text, keyword)
GROUP BY 1, 2
"""

REINGESTED_DUPLICATES = r"""
SELECT id, ts, host, source_file, first_value(id) OVER w AS kept_id,
       CASE WHEN source_file = first_value(source_file) OVER w THEN 'same_file' ELSE 'rotated' END
           AS reason
FROM log_events
WINDOW w AS (
    PARTITION BY regexp_replace(source_file, '(\.\d+|-\d{8})$', ''), raw_line
    ORDER BY ingested_at, id
) QUALIFY id <> kept_id
"""

LIVE_AND_ARCHIVED_DATES = f"""
SELECT CASE WHEN ts < (SELECT max(ingested_at)::DATE - 7 FROM log_events) THEN 'archive'
            ELSE 'live' END AS store,
       ts::DATE AS event_date, count(*) AS events, {ERRORS}, min(id) AS min_id, max(id) AS max_id
FROM log_events GROUP BY 1, 2
"""

INGEST_LAG = """
SELECT host, count(*) AS events, count(*) FILTER (lag > 7200) AS late,
       count(*) FILTER (lag < 0) AS ahead,
       list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag,
       list_sort(list(lag))[(95 * count(*) + 99) // 100] AS p95_lag, max(lag) AS max_lag
FROM (
    SELECT host, floor((epoch_us(ingested_at) - epoch_us(ts)) / 1e6)::BIGINT AS lag FROM log_events
) GROUP BY host
"""

# Paths are omitted because the export directory changes on every run.
EXPORTED_FILES = """
SELECT host, event_date, lines, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM (
    SELECT host, ts::DATE AS event_date, count(*) AS lines,
           string_agg(translate(raw_line, chr(13) || chr(10), '  ') || chr(10), '' ORDER BY ts, id)
               AS content
    FROM log_events GROUP BY 1, 2
)
"""
