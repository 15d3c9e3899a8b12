"""Schema definitions for the input tables."""

EVENT_SCHEMA = (
    "id BIGINT, ts TIMESTAMP_NTZ, host STRING, process STRING, pid INT, message STRING, "
    "severity STRING, event_type STRING, source_file STRING, raw_line STRING, "
    "ingested_at TIMESTAMP_NTZ"
)
EVENT_COLUMNS = tuple(field.split()[0] for field in EVENT_SCHEMA.split(","))

SCHEMAS = {
    # Previously ingested events.
    "log_events": EVENT_SCHEMA,
    # Collected files pending ingestion: their numbered lines, and one metadata row per file.
    "log_lines": "file_id BIGINT, line_no BIGINT, source_file STRING, line STRING",
    "log_files": (
        "file_id BIGINT, host STRING, path STRING, collected_at TIMESTAMP_NTZ, size_bytes BIGINT"
    ),
    # Old rotated files as raw bytes.
    "log_archives": "archive_id BIGINT, path STRING, modified_at TIMESTAMP_NTZ, content BINARY",
    # Host inventory.
    "fleet_hosts": "host STRING, role STRING, site STRING, os_family STRING, address STRING",
    # Manually assigned severity labels for stored events.
    "severity_reviews": "event_id BIGINT, label STRING",
    # Team-defined overrides for the built-in keyword rules.
    "tag_rules": "rule_id BIGINT, sets_tag STRING, looks_at STRING, keyword STRING, label STRING",
}
