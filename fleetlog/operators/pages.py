"""Render stored reports as self-contained HTML pages using Spark string functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlog.functions.html import escaped, table

# Format arguments: subject, status CSS class, status, timestamp and rendered sections.
_PAGE_TEMPLATE = """<!doctype html>
<html lang="en">
<head>
<meta charset="utf-8">
<title>Log report: %1$s</title>
<style>
body { font: 15px/1.45 system-ui, sans-serif; max-width: 70em; margin: 2em auto; padding: 0 1em }
h2 { font-size: 1.1em; margin-top: 2em }
table { border-collapse: collapse; min-width: 30em }
th, td { border-bottom: 1px solid gainsboro; padding: .3em 1em .3em 0; text-align: left }
td { font-variant-numeric: tabular-nums; overflow-wrap: break-word }
.alarm { color: firebrick }
.calm { color: seagreen }
</style>
</head>
<body>
<h1>Log report: %1$s</h1>
<p><strong class="%2$s">%3$s</strong> as of %4$s</p>
%5$s
</body>
</html>
"""

# The fields shown in each table, mapped to their column headings.
_SUMMARY_LABELS = {
    "total": "Events",
    "errors": "Errors",
    "warnings": "Warnings",
    "security": "Security",
    "hosts": "Machines",
    "processes": "Processes",
    "earliest": "From",
    "latest": "To",
}
_NOISE_LABELS = {
    "verdict": "Verdict",
    "hour": "Hour starting",
    "latest_count": "Events",
    "baseline_mean": "Usual",
    "baseline_stdev": "Deviation",
    "z_score": "z-score",
}
_EVENT_LABELS = {
    "ts": "When",
    "host": "Machine",
    "process": "Process",
    "message": "Message",
}
_LIST_SECTION_LABELS = {
    "severity_split": (
        "By severity",
        {"severity": "Severity", "count": "Events", "pct": "%"},
    ),
    "event_type_split": ("By type", {"event_type": "Type", "count": "Events"}),
    "failed_logins": ("Newest failed logins", _EVENT_LABELS),
    "failed_login_sources": (
        "Processes that receive failed logins",
        {"process": "Process", "attempts": "Attempts", "first": "From", "last": "To"},
    ),
    "recent_security": ("Newest security events", _EVENT_LABELS),
    "service_flaps": ("Newest service changes", _EVENT_LABELS),
    "memory_events": ("Newest memory events", _EVENT_LABELS),
    "errors_by_hour": ("Hours with most errors", {"hour": "Hour", "count": "Errors"}),
    "noisiest_processes": (
        "Noisiest processes",
        {"process": "Process", "errors": "Errors"},
    ),
    "hourly_volume": (
        "Newest hours with events",
        {"hour": "Hour", "total": "Events", "errors": "Errors", "security": "Security"},
    ),
}


def render_report_page(subject: Column) -> Column:
    """Render a stored report row for ``subject`` as an HTML page with no external resources."""
    sections = F.array(
        _build_section("array(summary)", "Overview", _SUMMARY_LABELS),
        _build_section(
            "filter(array(noise), n -> n.available)",
            "Noise in the newest hour",
            _NOISE_LABELS,
        ).withField("if_empty", F.col("noise.reason")),
        *(
            _build_section(name, title, labels)
            for name, (title, labels) in _LIST_SECTION_LABELS.items()
        ),
    )
    has_issues = F.col("summary.errors") + F.col("summary.security") > 0
    return F.format_string(
        _PAGE_TEMPLATE,
        escaped(subject),
        F.when(has_issues, "alarm").otherwise("calm"),
        "status",
        F.col("generated_at").cast("string"),
        F.array_join(F.transform(sections, _render_section), "\n"),
    )


def host_folder_name(host: Column) -> Column:
    """Return a safe, unique directory name for an arbitrary host string from a log line.

    Simple lowercase names are unchanged; others are sanitized and get a hash of the original.
    """
    sanitized = F.substring(F.regexp_replace(host, "[^A-Za-z0-9-]", "-"), 1, 60)
    return F.when(host.rlike(r"^[a-z0-9][a-z0-9.-]{0,99}\z"), host).otherwise(
        F.concat(
            F.lit("host_"), sanitized, F.lit("_"), F.substring(F.sha2(host, 256), 1, 20)
        )
    )


def _build_section(entries_sql: str, title: str, labels: dict[str, str]) -> Column:
    """Build a plain-text section from ``entries_sql``, a SQL expression for an array of structs."""
    cells = ", ".join(f"string(entry.{field})" for field in labels)
    return F.struct(
        F.lit(title).alias("title"),
        F.lit(list(labels.values())).alias("headings"),
        F.expr(f"transform({entries_sql}, entry -> array({cells}))").alias("rows"),
        F.lit("None recorded.").alias("if_empty"),
    )


def _render_section(section: Column) -> Column:
    content = F.when(
        F.size(section["rows"]) > 0, table(section["headings"], section["rows"])
    )
    placeholder = F.format_string("<p>%s</p>", escaped(section["if_empty"]))
    return F.format_string(
        "<h2>%s</h2>\n%s", section["title"], content.otherwise(placeholder)
    )
