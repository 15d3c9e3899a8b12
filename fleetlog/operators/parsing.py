"""Parse raw log lines into events.

Every function takes a DataFrame with a ``line`` column and passes its other columns through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.line_format import (
    MAX_STORED_TEXT_LENGTH,
    normalize_syslog_line,
    parse_line_fields,
    extract_header,
    parse_log_timestamp,
)
from fleetlog.functions.tags import tag_event_type, tag_severity
from fleetlog.functions.text import clip, strip

# Syslog timestamps omit the year: pass an integer, a column, or None for the current year.
Year = int | Column | None


def parse_timestamps(lines: DataFrame, year: Year = None) -> DataFrame:
    """Add each line's ``header`` and timestamp ``ts``, which is null if parsing fails."""
    matched = lines.withColumn(
        "matched", F.nullif(extract_header(F.col("line")), F.lit(""))
    )
    header = F.col("matched")
    fields = F.struct(
        header.alias("header"),
        parse_log_timestamp(header, _resolve_year(year)).alias("ts"),
    )
    # A generator blocks predicate pushdown, so downstream filters don't re-evaluate the regex.
    return matched.select(*lines.columns, F.inline(F.array(fields)))


def split_rejects(parsed_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``parse_timestamps`` into valid and rejected lines.

    Rejected lines get a ``reason``: ``blank``, ``no_match`` or ``bad_timestamp``.
    """
    reason = (
        F.when(F.col("header").isNotNull(), "bad_timestamp")
        .when(strip(F.col("line")) != "", "no_match")
        .otherwise("blank")
    )
    is_valid = F.col("ts").isNotNull()
    rejected = (
        parsed_lines.where(~is_valid).withColumn("reason", reason).drop("header", "ts")
    )
    return parsed_lines.where(is_valid), rejected


def tag_events(events: DataFrame) -> DataFrame:
    """Add ``severity`` and ``event_type``, derived from ``process`` and ``message``."""
    process = F.col("process")
    message = F.col("message")
    return events.withColumns(
        {
            "severity": tag_severity(message),
            "event_type": tag_event_type(process, message),
        }
    )


def normalize_fields(events: DataFrame) -> DataFrame:
    """Truncate ``message`` and ``line`` for storage, and rename ``line`` to ``raw_line``."""
    return events.withColumns(
        {
            "message": clip(F.col("message"), MAX_STORED_TEXT_LENGTH),
            "raw_line": clip(F.col("line"), MAX_STORED_TEXT_LENGTH),
        }
    ).drop("line")


def to_events(lines: DataFrame) -> DataFrame:
    """Convert validated lines to events by extracting their fields and adding tags.

    Tagging uses the untruncated message. ``header`` is reused if present and extracted otherwise.
    """
    if "header" not in lines.columns:
        lines = lines.withColumn("header", extract_header(F.col("line")))
    events = lines.withColumns(parse_line_fields(F.col("line"), F.col("header"))).drop(
        "header"
    )
    return normalize_fields(tag_events(events))


def parse_lines(lines: DataFrame, year: Year = None) -> DataFrame:
    """Parse each line into a tagged event, dropping lines that fail to parse."""
    valid_lines, _ = split_rejects(parse_timestamps(lines, year))
    return to_events(valid_lines)


def parse_extended_lines(lines: DataFrame, year: Year = None) -> DataFrame:
    """Parse like ``parse_lines``, but also accept a priority prefix or an ISO 8601 timestamp.

    An example with both is ``<13>2024-03-12T07:15:02.5+01:00 HOST PROCESS: MESSAGE``. ``raw_line``
    holds the line as it was before normalization.
    """
    normalized_line, explicit_year = normalize_syslog_line(F.col("line"))
    normalized = lines.withColumns(
        {
            "as_it_came": F.col("line"),
            "line": normalized_line,
            "stated_year": explicit_year,
        }
    )
    events = parse_lines(normalized, F.coalesce("stated_year", _resolve_year(year)))
    raw_line = clip(F.col("as_it_came"), MAX_STORED_TEXT_LENGTH)
    return events.withColumn("raw_line", raw_line).drop("as_it_came", "stated_year")


def rejected_lines(lines: DataFrame, year: Year = None) -> DataFrame:
    """Return the lines that ``parse_lines`` drops, unchanged, each with a rejection ``reason``."""
    _, rejected = split_rejects(parse_timestamps(lines, year))
    return rejected


def _resolve_year(year: Year) -> Column:
    return F.year(F.current_date()) if year is None else F.lit(year)
