"""Grouping of continuation lines and repeat notices under their parent log line.

The input is a table of numbered lines: ``file_id``, ``line_no`` and ``line``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.operators.parsing import Year, parse_timestamps, parse_lines

BLOCK_LINES = 65_536

_REPEAT_NOTICE_PATTERN = r" last message repeated ([0-9]{1,9}) times\z"
_PARENT_COLUMNS = ("file_id", "line_no", "ts", "host", "process", "message")


def stitch_multiline_events(lines: DataFrame, year: Year = None) -> DataFrame:
    """Return events directly followed by indented lines, with those lines joined as ``trace``."""
    is_continuation = F.coalesce(F.col("line").rlike(r"^[ \t]+[^ \t]"), F.lit(False))
    flagged_lines = lines.withColumns(
        {"follows": is_continuation, "owns": ~is_continuation}
    )
    partials = _aggregate_by_parent_line(
        flagged_lines, _concat_in_line_order(F.when(F.col("follows"), F.col("line")))
    )
    traces = partials.groupBy("file_id", "owner").agg(
        F.sum("followers").alias("extra_lines"),
        _concat_in_line_order(F.col("piece")).alias("trace"),
    )
    return _parse_parent_lines(traces, year, "extra_lines", "trace")


def suppressed_repeat_counts(lines: DataFrame, year: Year = None) -> DataFrame:
    """Events that "last message repeated N times" notices refer to, with the volume they hide.

    A notice belongs to the nearest earlier line of its file that parses.
    """
    is_parseable = F.col("ts").isNotNull()
    is_notice = F.coalesce(
        ~is_parseable & F.col("line").rlike(_REPEAT_NOTICE_PATTERN), F.lit(False)
    )
    flagged_lines = parse_timestamps(lines, year).withColumns(
        {"follows": is_notice, "owns": is_parseable}
    )
    repeat_count = F.when(
        F.col("follows"), F.regexp_extract("line", _REPEAT_NOTICE_PATTERN, 1)
    ).cast("long")
    totals = (
        _aggregate_by_parent_line(
            flagged_lines.where(F.col("follows") | F.col("owns")), F.sum(repeat_count)
        )
        .groupBy("file_id", "owner")
        .agg(F.sum("followers").alias("notices"), F.sum("piece").alias("suppressed"))
    )
    return _parse_parent_lines(totals, year, "notices", "suppressed")


def _aggregate_by_parent_line(flagged_lines: DataFrame, aggregate: Column) -> DataFrame:
    """Aggregate child lines (``follows``) under the nearest preceding parent line (``owns``).

    Files are partitioned into blocks of lines, so a parent may get a partial aggregate (``piece``)
    from each of several blocks. Only a block's first and last partials enter the file-wide window.
    """
    block_window = Window.partitionBy("file_id", "block").orderBy("line_no")
    last_parent = F.last("owner", ignorenulls=True).over(block_window)
    partials = (
        flagged_lines.withColumn("block", F.expr(f"line_no div {BLOCK_LINES}"))
        .repartition("file_id", "block")
        .withColumn("owner", F.when(F.col("owns"), F.struct("line_no", "line")))
        .withColumns(
            {
                "owner": last_parent,
                "ends_block": F.lead("line_no").over(block_window).isNull(),
            }
        )
        .where(F.col("follows") | F.col("ends_block"))
        .groupBy("file_id", "block", "owner")
        .agg(
            F.min("line_no").alias("line_no"),
            F.bool_or("ends_block").alias("ends_block"),
            F.count_if("follows").alias("followers"),
            aggregate.alias("piece"),
        )
    )
    is_interior = F.col("owner").isNotNull() & ~F.col("ends_block")
    return (
        partials.withColumn("block", F.when(is_interior, F.col("block")))
        .withColumn("owner", last_parent)
        .where((F.col("followers") > 0) & F.col("owner").isNotNull())
    )


def _concat_in_line_order(text: Column) -> Column:
    """Build an aggregate that joins non-null values with newlines, in ``line_no`` order."""
    ordered = F.sort_array(F.collect_list(F.struct("line_no", text.alias("text"))))
    return F.array_join(ordered["text"], "\n")


def _parse_parent_lines(
    aggregated: DataFrame, year: Year, *agg_columns: str
) -> DataFrame:
    parents = parse_lines(aggregated.select("file_id", "owner.*", *agg_columns), year)
    return parents.select(*_PARENT_COLUMNS, *agg_columns)
