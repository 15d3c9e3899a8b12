"""Deduplicate incoming log lines within a batch and against stored history.

A line is identified by the exact key ``(source_file, raw_line)``. Both the batch and the history
are deduplicated before they are joined, so even a heavily repeated line is shuffled only once per
task. Stored text is never shuffled: only the day partitions present in the batch are read, and
their lines are joined on a SHA-256 digest.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.line_format import MAX_STORED_TEXT_LENGTH, line_day, line_digest
from fleetlog.functions.text import clip
from fleetlog.operators.parsing import Year, parse_timestamps, to_events
from fleetlog.operators.salting import join_salted, collect_salts
from fleetlog.sources import scratch

IDENTITY_COLUMNS = ("source_file", "raw_line")

# Sort order for a table of numbered lines.
LINE_ORDER = ("file_id", "line_no")

# Maximum number of incoming line fingerprints to broadcast.
MAX_BROADCAST_ROWS = 1_000_000

# File names repeat and lines share long prefixes, so sorting on the identity columns alone is slow.
# A leading hash resolves nearly every comparison, and the columns after it keep the match exact.
_DEDUP_KEYS = ["fingerprint", *IDENTITY_COLUMNS]


def fingerprint() -> Column:
    """Hash the identity columns. Collisions are possible, so a match does not prove equality."""
    return F.xxhash64(*IDENTITY_COLUMNS)


def with_line_identity(lines: DataFrame, year: Year = None) -> DataFrame:
    """Add ``ts`` and ``raw_line``, both null for lines that fail to parse."""
    raw_line = F.when(
        F.col("ts").isNotNull(), clip(F.col("line"), MAX_STORED_TEXT_LENGTH)
    )
    return parse_timestamps(lines, year).drop("header").withColumn("raw_line", raw_line)


def deduplicate_lines(
    lines: DataFrame, order: Sequence[str], year: Year = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key, with its count (``copies``) and ``first`` occurrence by ``order``.

    Unparsed lines are counted in one row per source file, with a null ``raw_line``. The text is
    shuffled only once, as the key: ``first`` holds just the overflow beyond the stored length. If
    ``by`` is given, each group is deduplicated separately.
    """
    is_long = F.col("ts").isNotNull() & (
        F.octet_length("line") > MAX_STORED_TEXT_LENGTH
    )
    overflow = F.when(
        is_long, F.substr("line", F.lit(MAX_STORED_TEXT_LENGTH + 1))
    ).otherwise("")
    occurrence = F.struct(*order, "ts", overflow.alias("overflow"))
    return (
        _with_fingerprint(with_line_identity(lines, year))
        .groupBy(*_DEDUP_KEYS, *by)
        .agg(F.count("*").alias("copies"), F.min(occurrence).alias("first"))
    )


def count_line_occurrences(lines: DataFrame, year: Year = None) -> DataFrame:
    """Count lines per key like ``deduplicate_lines``, omitting ``first`` to avoid sorting text."""
    return (
        _with_fingerprint(with_line_identity(lines, year))
        .groupBy(_DEDUP_KEYS)
        .agg(F.count("*").alias("copies"))
    )


def deduplicate_events(
    events: DataFrame, order: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Deduplicate already parsed events, keeping the first by ``order`` for each key."""
    other_cols = [
        name for name in events.columns if name not in (*order, *IDENTITY_COLUMNS)
    ]
    first_events = (
        _with_fingerprint(events)
        .groupBy(_DEDUP_KEYS)
        .agg(F.min(F.struct(*order, *other_cols)).alias("first"))
    )
    return first_events.select(*_DEDUP_KEYS, "first.*")


def merge_distinct_lines(distinct_lines: DataFrame) -> DataFrame:
    """Merge ``deduplicate_lines`` output from multiple groups or batches into one row per key."""
    aggregates = F.sum("copies").alias("copies"), F.min("first").alias("first")
    return distinct_lines.groupBy(_DEDUP_KEYS).agg(*aggregates)


def count_lines_per_day(distinct_lines: DataFrame) -> dict[int, int]:
    """Count distinct parsed lines by the month and day in their raw text."""
    parsed_lines = distinct_lines.where(F.col("raw_line").isNotNull())
    return dict(parsed_lines.groupBy(line_day(F.col("raw_line"))).count().collect())


def split_days_by_broadcast_limit(
    day_counts: dict[int, int], max_broadcast: int
) -> tuple[list[int], list[int]]:
    """Return the smallest days that total at most ``max_broadcast`` lines, and the remaining days."""
    days_by_count = sorted(day_counts, key=day_counts.get)
    cutoff = bisect_right(
        list(accumulate(day_counts[day] for day in days_by_count)), max_broadcast
    )
    return days_by_count[:cutoff], days_by_count[cutoff:]


def prune_history(
    history: DataFrame,
    distinct_lines: DataFrame,
    day_counts: dict[int, int],
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Return the stored events that could match one of ``distinct_lines``.

    Only partitions for the days in ``day_counts`` are read. To avoid shuffling a whole day of
    digests for a few late-arriving lines, the days with the fewest incoming lines are prefiltered
    with a broadcast semi join on fingerprint. At most ``max_broadcast`` fingerprints are broadcast;
    the remaining days are returned unfiltered.
    """
    lines_with_day = distinct_lines.withColumn("line_day", line_day(F.col("raw_line")))
    return _prune_history_by_fingerprint(
        history, lines_with_day, day_counts, max_broadcast
    )


def _prune_history_by_fingerprint(
    history: DataFrame,
    incoming_lines: DataFrame,
    day_counts: dict[int, int],
    max_broadcast: int,
) -> DataFrame:
    """Like ``prune_history``, for lines that already have ``fingerprint`` and ``line_day``."""
    small_days, large_days = split_days_by_broadcast_limit(day_counts, max_broadcast)
    hashes = incoming_lines.where(F.col("line_day").isin(small_days)).select(
        "fingerprint"
    )
    prefiltered = history.where(F.col("line_day").isin(small_days)).join(
        F.broadcast(hashes), fingerprint() == F.col("fingerprint"), "left_semi"
    )
    return prefiltered.unionByName(history.where(F.col("line_day").isin(large_days)))


def unstored(
    distinct_lines: DataFrame,
    history: DataFrame,
    day_counts: dict[int, int] | None = None,
) -> DataFrame:
    """Return the parsed rows of ``deduplicate_lines`` output that are not in ``history``."""
    marked_lines = mark_stored(distinct_lines.where(_is_parsed()), history, day_counts)
    return marked_lines.where(~F.col("already_stored")).drop("already_stored")


def find_new_lines_by_digest(
    distinct_lines: DataFrame,
    history: DataFrame,
    day_counts: dict[int, int],
    digests: DataFrame,
    large_days: list,
) -> DataFrame:
    """Like ``unstored``, using precomputed ``digests`` of all lines stored for ``large_days``.

    If the digests are bucketed, only the incoming side of the join is shuffled.
    """
    if not large_days:
        return unstored(distinct_lines, history, day_counts)
    is_large_day = line_day(F.col("raw_line")).isin(large_days)
    small_day_counts = {
        day: count for day, count in day_counts.items() if day not in large_days
    }
    candidates = distinct_lines.where(_is_parsed() & is_large_day).select(
        "*", line_digest()
    )
    new_lines = candidates.join(digests.hint("merge"), "digest", "left_anti").drop(
        "digest"
    )
    return (
        new_lines.unionByName(
            unstored(distinct_lines.where(~is_large_day), history, small_day_counts)
        )
        if small_day_counts
        else new_lines
    )


def classify_lines(
    lines: DataFrame,
    history: DataFrame,
    order: Sequence[str],
    workspace: scratch.Workspace,
    year: Year = None,
) -> DataFrame:
    """Add a ``state`` column to ``lines``: ``unparsed``, ``known`` or ``new``.

    Lines are read, parsed and hashed once, then saved to the workspace. The history lookup uses
    only digests, so the text is shuffled at most once, to join the result back.
    """
    digest = F.when(_is_parsed(), line_digest()).alias("digest")
    day = line_day(F.col("raw_line")).alias("line_day")
    position_hash = F.hash(*order).alias("place")
    fingerprinted = _with_fingerprint(with_line_identity(lines, year))
    staged_lines = workspace.save(
        fingerprinted.select(*lines.columns, "fingerprint", digest, day, position_hash)
    )
    parsed_lines = staged_lines.where(F.col("digest").isNotNull())

    day_counts = dict(parsed_lines.groupBy("line_day").count().collect())
    stored_digests = (
        _prune_history_by_fingerprint(
            history, parsed_lines, day_counts, MAX_BROADCAST_ROWS
        )
        .select(line_digest())
        .distinct()
    )
    incoming_digests = parsed_lines.groupBy("digest").agg(collect_salts("place"))
    known_digests = incoming_digests.join(
        stored_digests, "digest", "left_semi"
    ).withColumn("state", F.lit("known"))
    classified_lines = join_salted(
        parsed_lines, known_digests, ["digest"], "place", "left"
    ).fillna({"state": "new"})
    unparsed_lines = staged_lines.where(F.isnull("digest")).withColumn(
        "state", F.lit("unparsed")
    )
    return classified_lines.unionByName(unparsed_lines).select(*lines.columns, "state")


def mark_stored(
    distinct_lines: DataFrame,
    history: DataFrame,
    day_counts: dict[int, int] | None = None,
) -> DataFrame:
    """Add an ``already_stored`` flag. Both loads and dry runs use this lookup.

    ``distinct_lines`` is read multiple times, and ``history`` must have a ``line_day`` column. Pass
    ``day_counts`` to reuse an existing result of ``count_lines_per_day``.
    """
    day_counts = (
        count_lines_per_day(distinct_lines) if day_counts is None else day_counts
    )
    pruned_history = prune_history(history, distinct_lines, day_counts)
    stored_digests = (
        pruned_history.select(line_digest())
        .distinct()
        .withColumn("already_stored", F.lit(True))
    )
    marked_lines = distinct_lines.select("*", line_digest()).join(
        stored_digests, "digest", "left"
    )
    return marked_lines.drop("digest").fillna({"already_stored": False})


def parse_first_occurrences(distinct_lines: DataFrame) -> DataFrame:
    """Convert parsed rows of ``deduplicate_lines`` output to events.

    Each event keeps the ordering columns of its first occurrence.
    """
    line = F.concat("raw_line", "first.overflow").alias("line")
    return to_events(
        distinct_lines.select("source_file", "first.*", line).drop("overflow")
    )


def find_new_events(
    lines: DataFrame,
    history: DataFrame,
    order: Sequence[str] = LINE_ORDER,
    year: Year = None,
) -> DataFrame:
    """Return the events that loading ``lines`` would add to ``history``; only these are tagged."""
    return parse_first_occurrences(
        unstored(scratch.materialize(deduplicate_lines(lines, order, year)), history)
    )


def summarize_line_occurrences(
    lines: DataFrame, history: DataFrame, year: Year = None
) -> DataFrame:
    """Return occurrence counts, first location and stored status for each distinct parsed line."""
    per_file = (
        _with_fingerprint(
            with_line_identity(lines, year).where(F.col("ts").isNotNull())
        )
        .groupBy(*_DEDUP_KEYS, "file_id")
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
    )
    per_line = per_file.groupBy(_DEDUP_KEYS).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("files"),
        F.min("file_id").alias("first_file_id"),
        F.min_by("line_no", "file_id").alias("first_line_no"),
    )
    return mark_stored(scratch.materialize(per_line), history).drop("fingerprint")


def ingest_stats(
    lines: DataFrame, events: DataFrame, history: DataFrame, year: Year = None
) -> DataFrame:
    """Return dry-run counts for loading ``lines`` into ``events``; see ``summarize_ingest_counts``."""
    marked_lines = mark_stored(
        scratch.materialize(count_line_occurrences(lines, year)), history
    )
    is_new = _is_parsed() & ~F.col("already_stored")
    partial_counts = to_partial_counts(marked_lines, inserted=is_new.cast("long"))
    return summarize_ingest_counts(
        partial_counts, rows_before=events.agg(F.count("*")).scalar()
    )


def count_outcomes_by_group(
    distinct_lines: DataFrame, new_lines: DataFrame, by: str
) -> DataFrame:
    """Count inserted, duplicate and unparsed lines per source file and group.

    A new line counts as inserted in the group of its first occurrence.
    """
    keys = ["source_file", by]
    inserted_lines = new_lines.select(
        "source_file", f"first.{by}", F.lit(1).alias("inserted")
    )
    partial_counts = to_partial_counts(distinct_lines, F.lit(0), keys).unionByName(
        inserted_lines, allowMissingColumns=True
    )
    return partial_counts.groupBy(keys).agg(
        F.sum("inserted").alias("inserted"),
        (F.zeroifnull(F.sum("parsed")) - F.sum("inserted")).alias("duplicates"),
        F.zeroifnull(F.sum("unparsed")).alias("unparsed"),
    )


def to_partial_counts(
    distinct_lines: DataFrame, inserted: Column, keys: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Convert ``deduplicate_lines`` output to partial counts for ``summarize_ingest_counts``."""
    return distinct_lines.select(
        *keys,
        inserted.alias("inserted"),
        F.when(_is_parsed(), F.col("copies")).alias("parsed"),
        F.when(~_is_parsed(), F.col("copies")).alias("unparsed"),
    )


def summarize_ingest_counts(
    partial_counts: DataFrame, rows_before: Column
) -> DataFrame:
    """Aggregate partial counts into inserted, duplicate and unparsed totals per source file.

    An extra row with a null ``source_file`` holds the grand totals and the table's row count before
    and after the load.
    """
    # A rollup of empty input has no grand total row, so add an all-null placeholder row.
    placeholder = partial_counts.sparkSession.range(0, 1, 1, 1).select()
    totals = (
        partial_counts.unionByName(placeholder, allowMissingColumns=True)
        .rollup("source_file")
        .agg(
            (F.grouping("source_file") == 1).alias("is_total"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("inserted", "parsed", "unparsed")
            ),
        )
    )
    return (
        totals.where(F.col("is_total") | F.col("source_file").isNotNull())
        .select(
            "source_file",
            "inserted",
            (F.col("parsed") - F.col("inserted")).alias("duplicates"),
            "unparsed",
            F.when(F.col("is_total"), rows_before).alias("rows_before"),
        )
        .withColumn("rows_after", F.col("rows_before") + F.col("inserted"))
    )


def _is_parsed() -> Column:
    return F.col("raw_line").isNotNull()


def _with_fingerprint(df: DataFrame) -> DataFrame:
    return df.withColumn("fingerprint", fingerprint())
