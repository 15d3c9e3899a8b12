"""Auditing of built-in keywords and rule-based correction of stored tags."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetlog.functions.tags import EVENT_TYPE_RULES, SEVERITY_RULES
from fleetlog.sources import scratch

_TAG_COLUMNS = ("severity", "event_type")
_TEXT_COLUMNS = ("message", "process")


def keyword_match_audit(events: DataFrame) -> DataFrame:
    """Count the events containing each built-in keyword, and those with only partial-word matches.

    All keywords are counted in a single scan.
    """
    counters = []
    for rule in (*SEVERITY_RULES, *EVENT_TYPE_RULES):
        text = F.col(rule.looks_at)
        for keyword in rule.keywords:
            is_whole_word = text.rlike(rf"(?<![a-z]){re.escape(keyword)}(?![a-z])")
            counters.append(
                F.struct(
                    F.lit(keyword).alias("keyword"),
                    F.lit(rule.looks_at).alias("looks_at"),
                    F.count_if(text.contains(keyword)).alias("events"),
                    F.count_if(text.contains(keyword) & ~is_whole_word).alias(
                        "inside_word_only"
                    ),
                )
            )
    lowercased = events.select(*(F.lower(name).alias(name) for name in _TEXT_COLUMNS))
    return lowercased.agg(F.array(*counters).alias("keywords")).select(
        F.inline("keywords")
    )


def apply_tag_rules(
    events: DataFrame, rules: DataFrame, rules_per_pass: int = 256
) -> DataFrame:
    """Set each tag to the ``label`` of the matching rule with the lowest ``rule_id``, if any.

    A rule matches if its ``looks_at`` column contains ``keyword`` as a case-insensitive literal.
    Adds ``old_<tag>`` and ``<tag>_rule``, the id of the applied rule. Rules are compiled to column
    expressions to avoid joining or shuffling events, and applied in batches of ``rules_per_pass``.
    """
    no_match = F.lit(None).cast("struct<rule_id:bigint,label:string>")
    retagged = events.withColumns({f"{tag}_winner": no_match for tag in _TAG_COLUMNS})
    for index, batch in enumerate(_batch_rules(rules, rules_per_pass)):
        if index:
            retagged = scratch.materialize(retagged)
        retagged = (
            retagged.withColumns(
                {f"lowered_{name}": F.lower(name) for name in _TEXT_COLUMNS}
            )
            .withColumns({f"{tag}_winner": _winner(tag, batch) for tag in _TAG_COLUMNS})
            .select(retagged.columns)
        )
    for tag in _TAG_COLUMNS:
        retagged = retagged.withColumns(
            {
                f"old_{tag}": F.col(tag),
                tag: F.coalesce(f"{tag}_winner.label", tag),
                f"{tag}_rule": F.col(f"{tag}_winner.rule_id"),
            }
        ).drop(f"{tag}_winner")
    return retagged


def tag_changes(retagged: DataFrame) -> DataFrame:
    """Return the rows from ``apply_tag_rules`` where at least one tag value changed."""
    columns = [
        name for tag in _TAG_COLUMNS for name in (f"old_{tag}", tag, f"{tag}_rule")
    ]
    old_tags = F.array(*(f"old_{tag}" for tag in _TAG_COLUMNS))
    new_tags = F.array(*_TAG_COLUMNS)
    # The generator blocks predicate pushdown, which would evaluate every rule a second time.
    return retagged.select(F.inline(F.array(F.struct("id", *columns)))).where(
        old_tags != new_tags
    )


def _batch_rules(rules: DataFrame, batch_size: int) -> Iterator[list[Row]]:
    """Yield valid rules in ``rule_id`` order, in batches of at most ``batch_size``."""
    valid_rules = rules.where(
        F.col("sets_tag").isin(*_TAG_COLUMNS)
        & F.col("looks_at").isin(*_TEXT_COLUMNS)
        & (F.col("keyword") != "")
    ).withColumn("keyword", F.lower("keyword"))
    remaining = valid_rules
    while batch := remaining.orderBy("rule_id").take(batch_size):
        yield batch
        if len(batch) < batch_size:
            return
        remaining = valid_rules.where(F.col("rule_id") > batch[-1].rule_id)


def _winner(tag: str, rules: list[Row]) -> Column:
    matches = [
        F.when(
            F.col(f"lowered_{rule.looks_at}").contains(rule.keyword),
            F.struct(
                F.lit(rule.rule_id).cast("long").alias("rule_id"),
                F.lit(rule.label).alias("label"),
            ),
        )
        for rule in rules
        if rule.sets_tag == tag
    ]
    return F.coalesce(F.col(f"{tag}_winner"), *matches)
