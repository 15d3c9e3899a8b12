"""DuckDB SQL equivalents of the queries in ``fleetlog.queries.loading``."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"
_WHITESPACE_PATTERN = f"[{_WHITESPACE_CHARS}]+"
_SENDER_AND_MESSAGE_PATTERN = rf"{_WHITESPACE_PATTERN}([^{_WHITESPACE_CHARS}]+){_WHITESPACE_PATTERN}([^\[:]+)(?:\[(\d+)\])?:{_WHITESPACE_PATTERN}(.+)$"
_SYSLOG_TIMESTAMP_PATTERN = rf"([\pL\pN_]{{3}}){_WHITESPACE_PATTERN}(\d\d?){_WHITESPACE_PATTERN}(\d\d):(\d\d):(\d\d)"
_ISO_TIMESTAMP_PATTERN = (
    r"(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)"
)


def _strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def _extract_fields(relation: str, timestamp_pattern: str) -> str:
    """Build SQL that parses the log lines in ``relation`` into fields.

    ``timestamp_pattern`` must capture an ISO timestamp, followed by the syslog timestamp parts.
    """
    return f"""
    SELECT file_id, line_no, source_file, line, left(line, 2000) AS raw_line,
           part.host <> '' AS fits,
           CASE WHEN part.whole >= '0001' THEN try_cast(part.whole AS TIMESTAMP)
                WHEN part.hh < '24' AND part.mm < '60' AND part.ss < '60' THEN try_strptime(
                    concat_ws(' ', 2024, month_name, part.dd, part.hh, part.mm, part.ss),
                    '%Y %b %d %H %M %S'
                ) END AS ts,
           part.host AS host, {_strip_whitespace("part.process")} AS process,
           try_cast(part.pid AS INTEGER) AS pid, {_strip_whitespace("part.message")} AS whole_message,
           left(whole_message, 2000) AS message
    FROM (
        SELECT *, regexp_extract(
                   line, '(?s)^{timestamp_pattern}{_SENDER_AND_MESSAGE_PATTERN}',
                   ['whole', 'mon', 'dd', 'hh', 'mm', 'ss', 'host', 'process', 'pid', 'message']
               ) AS part,
               CASE WHEN regexp_matches(part['mon'], 'Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec')
                    THEN part['mon'] ELSE 'Jan' END AS month_name
        FROM {relation}
    )
    """


def _tag_events(fields_sql: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN regexp_matches(said, 'error|failed|failure|critical|fatal|panic') THEN 'ERROR'
        WHEN regexp_matches(said, 'warn|warning|deprecated') THEN 'WARN'
        WHEN regexp_matches(said, 'invalid|refused|denied|unauthorized|reject') THEN 'SECURITY'
        ELSE 'INFO'
    END AS severity, CASE
        WHEN regexp_matches(lower(process), 'sshd|su|sudo|pam|login') THEN 'auth'
        WHEN regexp_matches(said, 'oom|out of memory|killed process') THEN 'memory'
        WHEN regexp_matches(lower(process), 'systemd|kernel|init')
          OR regexp_matches(said, 'started|stopped|restart|failed to start') THEN 'service'
        ELSE 'general'
    END AS event_type
    FROM (SELECT *, lower(whole_message) AS said FROM ({fields_sql}) WHERE ts IS NOT NULL)
    """


def _strip_rotation_suffix(source_sql: str) -> str:
    base_name_expr = r"regexp_extract(source_file, '(?s)^(.+?)(?:\.\d+|-\d{8}|\.(?:gz|bz2|xz|zst))*$', 1)"
    return f"SELECT * REPLACE ({base_name_expr} AS source_file) FROM ({source_sql})"


def _exclude_stored_events(events_sql: str, stored_sql: str = "FROM log_events") -> str:
    return f"""
    SELECT source_file, raw_line, ts, host, process, pid, message, severity, event_type
    FROM ({events_sql}) ANTI JOIN ({stored_sql}) USING (source_file, raw_line)
    QUALIFY row_number() OVER (PARTITION BY source_file, raw_line ORDER BY file_id, line_no) = 1
    """


_EXTRACTED_FIELDS = _extract_fields("log_lines", f"(){_SYSLOG_TIMESTAMP_PATTERN}")
TAGGED_EVENTS = _tag_events(_EXTRACTED_FIELDS)

PARSED_LINES = f"""
SELECT file_id, line_no, source_file, ts, host, process, pid, message, raw_line
FROM ({TAGGED_EVENTS})
"""

TAGGED_LINES = f"SELECT file_id, line_no, severity, event_type FROM ({TAGGED_EVENTS})"

REJECTED_LINES = f"""
SELECT file_id, line_no, source_file, line,
       CASE WHEN coalesce({_strip_whitespace("line")}, '') = '' THEN 'blank'
            WHEN fits THEN 'bad_timestamp' ELSE 'no_match' END AS reason
FROM ({_EXTRACTED_FIELDS}) WHERE ts IS NULL
"""

DISTINCT_LINES = f"""
SELECT source_file, raw_line, count(*) AS copies, count(DISTINCT file_id) AS files,
       min(file_id) AS first_file_id, first(line_no ORDER BY file_id, line_no) AS first_line_no,
       bool_or(stored IS NOT NULL) AS already_stored
FROM ({PARSED_LINES})
LEFT JOIN (SELECT DISTINCT source_file, raw_line, true AS stored FROM log_events)
USING (source_file, raw_line)
GROUP BY source_file, raw_line
"""

NEW_EVENTS = _exclude_stored_events(TAGGED_EVENTS)

NEW_EVENTS_ACROSS_ROTATIONS = _exclude_stored_events(
    _strip_rotation_suffix(TAGGED_EVENTS), _strip_rotation_suffix("FROM log_events")
)

RECOVERED_EVENTS = _exclude_stored_events(
    _tag_events(
        _extract_fields(
            f"({REJECTED_LINES})",
            rf"(?:<\d{{1,3}}>)?(?:{_ISO_TIMESTAMP_PATTERN}|{_SYSLOG_TIMESTAMP_PATTERN})",
        )
    )
)

FILE_CHANGES = """
WITH copies AS (
    SELECT file_id, host, string_split(path, '/')[-1] AS file_name, coalesce(text, []) AS text,
           CASE WHEN host IS NOT NULL THEN lag(file_id) OVER (
               PARTITION BY host, file_name ORDER BY collected_at, file_id
           ) END AS previous_id
    FROM log_files
    LEFT JOIN (SELECT file_id, list(line ORDER BY line_no) AS text FROM log_lines GROUP BY file_id)
    USING (file_id)
    WHERE size_bytes IS NOT NULL
), compared AS (
    SELECT own.*, len(own.text) AS lines, coalesce(len(earlier.text), 0) AS lines_before,
           [i FOR i IN range(len(own.text))
            IF own.text[i + 1] IS DISTINCT FROM earlier.text[i + 1]][1] AS differs_at
    FROM copies AS own LEFT JOIN copies AS earlier ON earlier.file_id = own.previous_id
)
SELECT file_id, host, file_name, previous_id, lines,
       least(differs_at, lines, lines_before) AS kept, lines - kept AS new_lines,
       CASE WHEN previous_id IS NULL THEN 'first'
            WHEN kept = lines AND kept = lines_before THEN 'unchanged'
            WHEN kept = lines_before THEN 'grew'
            WHEN kept = 0 THEN 'replaced' ELSE 'altered' END AS change
FROM compared
"""

INGEST_STATS = f"""
WITH per_name AS (
    SELECT source_file, coalesce(fresh, 0) AS inserted, parsed - inserted AS duplicates, unparsed
    FROM (
        SELECT source_file, count(ts) AS parsed, count(*) - count(ts) AS unparsed
        FROM ({_EXTRACTED_FIELDS}) GROUP BY source_file
    ) LEFT JOIN (SELECT source_file, count(*) AS fresh FROM ({NEW_EVENTS}) GROUP BY source_file)
    USING (source_file)
)
FROM per_name
UNION ALL BY NAME
SELECT *, rows_before + inserted AS rows_after
FROM (
    SELECT coalesce(sum(inserted), 0)::BIGINT AS inserted,
           coalesce(sum(duplicates), 0)::BIGINT AS duplicates,
           coalesce(sum(unparsed), 0)::BIGINT AS unparsed,
           (SELECT count(*) FROM log_events) AS rows_before
    FROM per_name
)
"""

RELOAD_STATS = f"""
WITH first_load AS MATERIALIZED ({INGEST_STATS})
SELECT 1 AS "load", * FROM first_load
UNION ALL
SELECT 2, source_file, 0, inserted + duplicates, unparsed, rows_after, rows_after FROM first_load
"""

HOURLY_RUNS = f"""
WITH files AS (
    SELECT file_id, size_bytes, date_trunc('hour', collected_at) AS run_hour FROM log_files
), lines AS (FROM ({_EXTRACTED_FIELDS}) JOIN files USING (file_id)),
first_seen AS (
    SELECT min(run_hour) AS run_hour FROM lines ANTI JOIN log_events USING (source_file, raw_line)
    WHERE ts IS NOT NULL GROUP BY source_file, raw_line
), runs AS (
    SELECT run_hour, count(*) AS files, count(*) - count(size_bytes) AS missing_files,
           (SELECT count(*) FROM first_seen WHERE run_hour = files.run_hour) AS inserted,
           (SELECT count(ts) FROM lines WHERE run_hour = files.run_hour) AS parsed,
           (SELECT count(*) FROM lines WHERE run_hour = files.run_hour) AS lines
    FROM files GROUP BY run_hour
)
SELECT run_hour, files, missing_files, inserted, parsed - inserted AS duplicates,
       lines - parsed AS unparsed,
       (SELECT count(*) FROM log_events) + (sum(inserted) OVER (ORDER BY run_hour))::BIGINT
           AS total_rows
FROM runs
"""

MULTILINE_EVENTS = rf"""
WITH marked AS (
    SELECT *, coalesce(regexp_matches(line, '^[ \t]') AND regexp_matches(line, '[^ \t]'), false)
        AS continues
    FROM log_lines
), owned AS (
    SELECT *, max(line_no) FILTER (NOT continues) OVER (PARTITION BY file_id ORDER BY line_no)
        AS head
    FROM marked
)
SELECT file_id, line_no, ts, host, process, message, extra_lines, trace
FROM ({PARSED_LINES}) JOIN (
    SELECT file_id, head AS line_no, count(*) AS extra_lines,
           string_agg(line, chr(10) ORDER BY owned.line_no) AS trace
    FROM owned WHERE continues GROUP BY file_id, head
) USING (file_id, line_no)
"""

SUPPRESSED_REPEATS = rf"""
WITH owned AS (
    SELECT *, regexp_extract(line, ' last message repeated (\d{{1,9}}) times$', 1) AS repeats,
           max(line_no) FILTER (ts IS NOT NULL) OVER (PARTITION BY file_id ORDER BY line_no) AS head
    FROM ({_EXTRACTED_FIELDS})
)
SELECT file_id, line_no, ts, host, process, message, notices, suppressed
FROM ({PARSED_LINES}) JOIN (
    SELECT file_id, head AS line_no, count(*) AS notices, sum(repeats::BIGINT)::BIGINT AS suppressed
    FROM owned WHERE ts IS NULL AND repeats <> '' GROUP BY file_id, head
) USING (file_id, line_no)
"""

COLLECTION_COVERAGE = f"""
SELECT host, bool_or(listed IS NOT NULL) AS listed, count(file_id) AS files,
       count(file_id) - count(size_bytes) AS missing_files,
       count(*) FILTER (size_bytes = 0) AS empty_files,
       max(collected_at) FILTER (size_bytes IS NOT NULL) AS last_delivery,
       coalesce(sum(lines), 0)::BIGINT AS lines, coalesce(sum(unparsed), 0)::BIGINT AS unparsed
FROM log_files LEFT JOIN (
    SELECT file_id, count(*) AS lines, count(*) - count(ts) AS unparsed
    FROM ({_EXTRACTED_FIELDS}) GROUP BY file_id
) USING (file_id) FULL JOIN (SELECT host, true AS listed FROM fleet_hosts) USING (host)
GROUP BY host
"""

EVENTS_BY_DATE = """
SELECT ts::DATE AS event_date, count(*) AS events, count(pid) AS with_pid,
       min(id) AS min_id, max(id) AS max_id, min(ts) AS earliest, max(ts) AS latest,
       sum(length(message))::BIGINT AS message_chars, sum(length(raw_line))::BIGINT AS raw_chars
FROM log_events GROUP BY event_date
"""
