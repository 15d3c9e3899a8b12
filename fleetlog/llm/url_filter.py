"""Allow or block pages by URL. All rules are evaluated in a single pass, without a shuffle."""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import tasks
from fleetlog.llm.globs import GlobSet, escape

Verdict = Literal["allow", "block"]
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# An address with no userinfo, port, trailing host dot, percent-escape or dot segment is canonical.
_MAYBE_NON_CANONICAL_PATTERN = r"^[^/]*([@:]|\.(/|$))|%|/\."


class SiteRule(NamedTuple):
    """Allows or blocks paths starting with ``path`` on a host and all its subdomains."""

    verdict: Verdict
    host: str
    path: str = "/"


class GlobRule(NamedTuple):
    """Allows or blocks URLs whose ``canonical`` host and path match a ``GlobSet`` pattern."""

    verdict: Verdict
    pattern: str


def apply_url_rules(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    glob_rules: Sequence[GlobRule] = (),
    default: Verdict = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``pattern`` and ``verdict`` columns based on ``url``.

    The host runs from the first ``://`` to a slash, ``?`` or ``#``, with ASCII letters lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching site rule takes precedence and is recorded in ``rule``; ties go to the
    first one listed. Otherwise the first matching glob rule applies and is recorded in ``pattern``.
    If nothing matches, the verdict is ``default``. Site rules match the URL as written, while glob
    rules match its ``canonical`` form. Each row is evaluated independently.

    Long URLs are not truncated, and empty input returns no rows. Existing columns are preserved,
    except that those with the same name as an output column are overwritten.
    """
    if any(not site.path.startswith("/") for site in site_rules):
        raise ValueError("the path of a site rule must start with a slash")
    site_patterns, outcomes = [], []
    for site in sorted(site_rules, key=lambda site: -len(site.host + site.path)):
        rule_name = site.host.encode().lower().decode() + site.path
        site_patterns += [f"{escape(rule_name)}**", f"*.{escape(rule_name)}**"]
        outcomes += [(rule_name, None, site.verdict)] * 2
    outcomes += [(None, glob.pattern, glob.verdict) for glob in glob_rules] + [
        (None, None, default)
    ]
    site_matcher = GlobSet(site_patterns)
    glob_matcher = GlobSet([*(glob.pattern for glob in glob_rules), "**"])
    outcome_columns = [
        pa.array(column, pa.string()) for column in zip(*outcomes, strict=True)
    ]

    def evaluate_rules(addresses: pa.Array) -> tasks.Columns:
        site_idx = site_matcher.first_match(addresses)
        glob_idx = glob_matcher.first_match(_canonicalize_urls(addresses))
        outcome_idx = np.where(site_idx >= 0, site_idx, len(site_patterns) + glob_idx)
        rule, pattern, verdict = (
            column.take(outcome_idx) for column in outcome_columns
        )
        return {"rule": rule, "pattern": pattern, "verdict": verdict}

    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    parsed_pages = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    schema = "rule STRING, pattern STRING, verdict STRING"
    return tasks.annotate(
        parsed_pages, F.concat("host", "path"), evaluate_rules, schema
    )


def canonical(address: bytes) -> bytes:
    """Normalize a host and path to their canonical form, based on RFC 3986.

    Percent-escapes of unreserved characters are decoded and all others are uppercased. Userinfo,
    port and trailing dot are stripped from the host, and dot segments in the path are resolved.
    """

    def normalize_escape(match: re.Match) -> bytes:
        byte = bytes([int(match[1], 16)])
        return byte if byte.isalnum() or byte in b"-._~" else match[0].upper()

    authority, *segments = re.sub(
        rb"%([0-9A-Fa-f]{2})", normalize_escape, address
    ).split(b"/")
    resolved = [re.sub(rb"\.?(:[0-9]*)?\Z", b"", authority.rpartition(b"@")[2]).lower()]
    for segment in segments:
        if segment == b".." and len(resolved) > 1:
            resolved.pop()
        elif segment not in (b".", b".."):
            resolved.append(segment)
    needs_trailing_slash = segments[-1:] in ([b"."], [b".."])
    return b"/".join(resolved + [b""] * needs_trailing_slash)


def _canonicalize_urls(addresses: pa.Array) -> pa.Array:
    addresses = addresses.cast(pa.binary())
    candidate_mask = pc.match_substring_regex(addresses, _MAYBE_NON_CANONICAL_PATTERN)
    canonicalized = map(canonical, addresses.filter(candidate_mask).to_pylist())
    return pc.replace_with_mask(
        addresses, candidate_mask, pa.array(canonicalized, pa.binary())
    )
