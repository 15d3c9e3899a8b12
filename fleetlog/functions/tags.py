"""Keyword-based classification of log lines by severity and event type."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlog.functions.text import contains_any_keyword


class KeywordRule(NamedTuple):
    """A rule that assigns ``label`` when the ``looks_at`` column contains any of the keywords."""

    label: str
    looks_at: str
    keywords: tuple[str, ...]


# Allowed values for each tag. The last value is the default when no rule matches.
SEVERITIES = ("ERROR", "WARN", "SECURITY", "INFO")
EVENT_TYPES = ("auth", "memory", "service", "general")

# Tagging keywords. Rules are evaluated in order and the first match wins.
SERVICE_CHANGE_KEYWORDS = ("started", "stopped", "restart", "failed to start")
SEVERITY_RULES = (
    KeywordRule(
        "ERROR", "message", ("error", "failed", "failure", "critical", "fatal", "panic")
    ),
    KeywordRule("WARN", "message", ("warn", "warning", "deprecated")),
    KeywordRule(
        "SECURITY",
        "message",
        ("invalid", "refused", "denied", "unauthorized", "reject"),
    ),
)
EVENT_TYPE_RULES = (
    KeywordRule("auth", "process", ("sshd", "su", "sudo", "pam", "login")),
    KeywordRule("memory", "message", ("oom", "out of memory", "killed process")),
    KeywordRule("service", "process", ("systemd", "kernel", "init")),
    KeywordRule("service", "message", SERVICE_CHANGE_KEYWORDS),
)

_COUNTED_SEVERITIES = {"errors": "ERROR", "warnings": "WARN", "security": "SECURITY"}


def _first_matching_label(
    rules: Sequence[KeywordRule], default: str, **columns: Column
) -> Column:
    label = F.lit(default)
    for rule in reversed(rules):
        label = F.when(
            contains_any_keyword(columns[rule.looks_at], rule.keywords), rule.label
        ).otherwise(label)
    return label


def tag_severity(message: Column) -> Column:
    """Classify a message as ``ERROR``, ``WARN``, ``SECURITY`` or ``INFO``."""
    return _first_matching_label(SEVERITY_RULES, SEVERITIES[-1], message=message)


def tag_event_type(process: Column, message: Column) -> Column:
    """Classify an event as ``auth``, ``memory``, ``service`` or ``general``."""
    return _first_matching_label(
        EVENT_TYPE_RULES, EVENT_TYPES[-1], process=process, message=message
    )


def has_severity(severity: str) -> Column:
    """Match events whose ``severity`` column equals the given value."""
    return F.col("severity") == severity


def has_type(event_type: str) -> Column:
    """Match events whose ``event_type`` column equals the given value."""
    return F.col("event_type") == event_type


def severity_counts(*names: str) -> list[Column]:
    """Return count aggregates: ``total`` and any requested ``errors``/``warnings``/``security``."""
    counts = [
        F.count_if(has_severity(_COUNTED_SEVERITIES[name])).alias(name)
        for name in names
    ]
    return [F.count("*").alias("total"), *counts]


def overall_status(error_count: Column, security_count: Column) -> Column:
    """Return the overall status for a set of events. Warnings alone do not count as issues."""
    return (
        F.when(error_count + security_count > 0, "ISSUES DETECTED")
        .otherwise("ALL CLEAR")
        .alias("status")
    )
