"""Detect and mask personally identifiable information (PII).

A single Aho-Corasick pass finds the anchors for every PII kind: at-signs, digits, URL schemes and
context keywords. A small parser then inspects only the text around each anchor, so runtime is
linear in the text length for any input. No shuffle is required.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from string import digits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import pii_parsers as parsers
from fleetlog.llm import tasks


class _PiiKind(NamedTuple):
    """Detection rule for a PII kind. With ``is_cue``, anchors match only at the start of a word."""

    name: str
    parse: Callable[[str, int, int, int], parsers.Match | None]
    anchors: Iterable[str]
    is_cue: bool = False


_PII_KINDS = (
    _PiiKind("email", parsers.email, ["@"]),
    _PiiKind("ip", parsers.ip, [f"{digit}." for digit in digits]),
    _PiiKind("card", parsers.card, digits),
    _PiiKind("phone", parsers.phone, [f"+{digit}" for digit in digits]),
    _PiiKind("spelled_email", parsers.spelled_email, ["[at]", "(at)"]),
    _PiiKind("ipv6", parsers.ipv6, [":"]),
    _PiiKind(
        "street", parsers.street, [" street", " avenue", " road", " lane", " boulevard"]
    ),
    _PiiKind("login", parsers.login, ["://"]),
    _PiiKind(
        "local_phone",
        parsers.local_phone,
        ["tel", "telephone", "phone", "mobile", "fax"],
        True,
    ),
    _PiiKind("iban", parsers.iban, ["iban"], True),
    _PiiKind(
        "account",
        parsers.account,
        ["account", "acct", "passport", "ssn", "tax id"],
        True,
    ),
    _PiiKind(
        "secret",
        parsers.secret,
        ["password", "passwd", "secret", "token", "api_key"],
        True,
    ),
    _PiiKind(
        "access_key", parsers.access_key, ["akia", "ghp_", "sk_live_", "xoxb-"], True
    ),
)
# PII kinds identifiable by format alone, without a keyword or other context.
BASIC_KINDS = ("email", "ip", "card", "phone")


def detect_pii(docs: DataFrame) -> DataFrame:
    """Detect PII in the ``text`` column and add ``spans`` and ``masked_text``.

    Each span is ``(kind, start, end)`` in code points, with ``end`` exclusive. Spans are sorted by
    start, with ties in ``_PII_KINDS`` order. Within a kind, matches are leftmost and
    non-overlapping, and a match that fails validation is dropped without backtracking. Spans of
    different kinds may overlap; ``masked_text`` merges them into one placeholder such as
    ``<EMAIL>``. Invalid UTF-8 bytes are treated as U+FFFD. Rows are processed independently.

    Null text is treated as empty, long text is not truncated, and empty input returns no rows.
    Other columns are preserved, unless an added column of the same name overwrites them.
    """
    schema = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>, masked_text STRING"
    annotated_df = tasks.annotate(
        docs, F.make_valid_utf8("text"), _detect_and_mask, schema
    )
    return annotated_df.withColumn(
        "masked_text", F.coalesce("masked_text", "text", F.lit(""))
    )


def find_pii_spans(lower_text: str) -> list[tuple[str, int, int]]:
    """Return the PII spans in a text whose ASCII letters are already lowercased."""
    spans = []
    min_starts = [0] * len(_PII_KINDS)
    for last_idx, (length, kind_ids) in _build_automaton().iter(lower_text):
        start = last_idx + 1 - length
        for kind_id in kind_ids:
            kind = _PII_KINDS[kind_id]
            if (
                start < min_starts[kind_id]
                or kind.is_cue
                and lower_text[start - 1 : start].isalnum()
            ):
                continue
            if match := kind.parse(
                lower_text, start, last_idx + 1, min_starts[kind_id]
            ):
                min_starts[kind_id] = match.end
                if match.valid:
                    spans.append((match.start, kind_id, match.end))
    return [
        (_PII_KINDS[kind_id].name, start, end) for start, kind_id, end in sorted(spans)
    ]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    kind_ids_by_anchor = defaultdict(list)
    for kind_id, kind in enumerate(_PII_KINDS):
        for anchor in kind.anchors:
            kind_ids_by_anchor[anchor].append(kind_id)
    automaton = ahocorasick.Automaton()
    for anchor, kind_ids in kind_ids_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), kind_ids))
    automaton.make_automaton()
    return automaton


def _detect_and_mask(texts: pa.Array) -> tasks.Columns:
    spans = [find_pii_spans(text) for text in pc.ascii_lower(texts).to_pylist()]
    # Return null for unchanged texts to avoid sending them back to the JVM.
    masked = [
        _mask_spans(texts[i].as_py(), row_spans) if row_spans else None
        for i, row_spans in enumerate(spans)
    ]
    return {"spans": spans, "masked_text": masked}


def _mask_spans(text: str, spans: list[tuple[str, int, int]]) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
