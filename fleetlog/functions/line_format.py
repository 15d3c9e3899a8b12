"""Parsing for BSD syslog lines: ``Mar 12 07:15:02 HOST PROCESS[PID]: MESSAGE``.

Regex matching dominates ingestion cost, so only one regex runs per line. It validates the full
grammar and captures the *header* (timestamp and host). All fields are then extracted by
position.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlog.functions.text import strip

# Syslog month abbreviations. Matching is case-sensitive; unrecognized names default to January.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Maximum length, in code points, of a message or raw line stored in the event table.
MAX_STORED_TEXT_LENGTH = 2000

# The line grammar. Adjacent parts use disjoint character classes, so matching takes linear time.
_MONTH_AND_DAY = r"[\p{L}\p{N}_]{3}\s+[0-9][0-9]?"
_TIME_AND_HOST = r"\s+[0-9][0-9]:[0-9][0-9]:[0-9][0-9]\s+\S+"
_PROCESS_PID_AND_MESSAGE = r"\s[^\[:]+(?:\[[0-9]+\])?:\s."
_LINE_PATTERN = rf"(?sU)^({_MONTH_AND_DAY}{_TIME_AND_HOST}){_PROCESS_PID_AND_MESSAGE}"

# Format variants used by some senders: a priority prefix and an ISO 8601 timestamp with offset.
_PRIORITY_PATTERN = r"^<[0-9]{1,3}>"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
)


def normalize_syslog_line(line: Column) -> tuple[Column, Column]:
    """Strip the priority prefix, convert an ISO timestamp to BSD format and return (line, year).

    The time is kept as written, minus fraction and offset. The year is null for non-ISO lines.
    """
    unprefixed = F.regexp_replace(line, _PRIORITY_PATTERN, "")
    iso_ts = F.regexp_substr(unprefixed, F.lit(_ISO_TIMESTAMP_PATTERN))
    month = F.get(F.lit(list(MONTH_NAMES)), F.substring(iso_ts, 6, 2).cast("int") - 1)
    day_and_time = F.translate(F.substring(iso_ts, 8, 12), "-T", "  ")
    normalized = F.concat(
        month, day_and_time, F.substr(unprefixed, F.length(iso_ts) + 1)
    )
    return F.coalesce(normalized, unprefixed), F.substring(iso_ts, 1, 4).cast("int")


def extract_header(line: Column) -> Column:
    """Extract the timestamp and host prefix, or an empty string if the line is malformed."""
    return F.regexp_extract(line, _LINE_PATTERN, 1)


def parse_month(line: Column) -> Column:
    """Parse the month (1 to 12) at the start of a line or header."""
    position = F.array_position(F.lit(list(MONTH_NAMES)), F.substring(line, 1, 3))
    return F.greatest(position, F.lit(1)).cast("int")


def parse_log_timestamp(header: Column, year: Column) -> Column:
    """Parse a header into a ``TIMESTAMP_NTZ`` in ``year``; null if the date or time is invalid."""
    colon_pos = F.instr(header, ":")
    day = strip(F.substring(header, 4, colon_pos - 6)).cast("int")
    hour, minute, second = (
        F.substring(header, colon_pos + offset, 2).cast("int") for offset in (-2, 1, 4)
    )
    ts = F.try_make_timestamp_ntz(year, parse_month(header), day, hour, minute, second)
    # Reject second 60, which Spark would roll over into the next minute.
    return F.when(second < 60, ts)


def infer_year(line: Column, modified_at: Column) -> Column:
    """Infer a line's year from its file's modification time, ``modified_at``.

    A month later than the modification month must belong to the previous year.
    """
    return F.year(modified_at) - (parse_month(line) > F.month(modified_at)).cast("int")


def parse_line_fields(line: Column, header: Column) -> dict[str, Column]:
    """Extract the host, process, PID and untruncated message from a well-formed line.

    A PID that overflows 32 bits becomes null, so a single bad record cannot fail the load.
    """
    body = F.substr(line, F.length(header) + 1)
    syslog_tag = F.substring_index(body, ":", 1)
    pid_str = F.substring_index(F.substring_index(syslog_tag, "[", -1), "]", 1)
    return {
        "host": strip(F.substr(header, F.instr(header, ":") + 7)),
        "process": strip(F.substring_index(syslog_tag, "[", 1)),
        "pid": F.when(syslog_tag.contains("["), pid_str.try_cast("int")),
        "message": strip(F.substr(body, F.length(syslog_tag) + 3)),
    }


def line_day(raw_line: Column) -> Column:
    """Encode the line's month and day as an integer (312 for ``Mar 12``); a missing day is 0.

    The value depends only on the text, so duplicate lines share it regardless of assigned year.
    """
    day = F.regexp_extract(F.substring(raw_line, 1, 16), r"(?U)^...\s+([0-9][0-9]?)", 1)
    return parse_month(raw_line) * 100 + F.concat(F.lit("0"), day).cast("int")


def line_digest() -> Column:
    """Hash ``source_file`` and ``raw_line`` with SHA-256, length-prefixed to avoid ambiguity."""
    hash_input = F.concat_ws(
        ":", F.octet_length("source_file"), "source_file", "raw_line"
    )
    return F.unhex(F.sha2(hash_input, 256)).alias("digest")
