"""Change detection between consecutive collected versions of a log file.

Lines are numbered and compared in blocks, so large files are distributed across many tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.clock import DAY, period_index
from fleetlog.operators.multiline import BLOCK_LINES
from fleetlog.operators.sequences import with_lag_lead

_BLOCK_KEYS = ["file_id", "block"]


def link_file_versions(files: DataFrame) -> DataFrame:
    """Link each delivered file to the ``previous_id`` for its host and ``file_name``, if any."""
    versions = files.where(F.col("size_bytes").isNotNull()).withColumns(
        {
            "file_name": F.substring_index("path", "/", -1),
            "alone": F.when(F.isnull("host"), F.col("file_id")),
        }
    )
    linked = with_lag_lead(
        versions,
        keys=["host", "file_name", "alone"],
        order=["collected_at", "file_id"],
        block=period_index("collected_at", DAY),
        neighbours={"previous_id": (F.col("file_id"), -1)},
    )
    return linked.select("file_id", "host", "file_name", "previous_id")


def with_line_positions(lines: DataFrame, file_ids: DataFrame) -> DataFrame:
    """Return the given files' lines with a ``block`` and a gapless, zero-based index ``place``."""
    block_lines = lines.withColumn("block", F.floor(F.col("line_no") / BLOCK_LINES))
    running_count = F.sum("count").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = (
        block_lines.groupBy(_BLOCK_KEYS)
        .count()
        .join(file_ids, "file_id", "left_semi")
        .select(*_BLOCK_KEYS, (running_count - F.col("count")).alias("offset"))
    )
    index_in_block = (
        F.row_number().over(Window.partitionBy(*_BLOCK_KEYS).orderBy("line_no")) - 1
    )
    indexed_lines = block_lines.join(offsets, _BLOCK_KEYS).withColumn(
        "place", F.col("offset") + index_in_block
    )
    return indexed_lines.select(*lines.columns, "block", "place")


def detect_file_changes(versions: DataFrame, indexed_lines: DataFrame) -> DataFrame:
    """Add each version's line count (``lines``), common prefix length (``kept``) and ``change``.

    ``versions`` comes from ``link_file_versions``. ``indexed_lines`` comes from
    ``with_line_positions`` and must cover both these versions and their predecessors.
    """
    blocks = indexed_lines.groupBy(_BLOCK_KEYS).count()
    file_sizes = blocks.groupBy("file_id").agg(F.sum("count").alias("lines"))
    successor_blocks = blocks.join(versions.where("previous_id IS NOT NULL"), "file_id")
    previous_lines = indexed_lines.select("file_id", "place", "line").toDF(
        "previous_id", "place", "was"
    )
    differences = (
        indexed_lines.join(
            successor_blocks.select(*_BLOCK_KEYS, "previous_id"), _BLOCK_KEYS
        )
        .join(previous_lines, ["previous_id", "place"])
        .where(~F.col("line").eqNullSafe(F.col("was")))
        .groupBy("file_id")
        .agg(F.min("place").alias("differs_at"))
    )
    line_count = F.col("lines")
    previous_count = F.col("lines_before")
    prefix_length = F.least("differs_at", line_count, previous_count)
    change_type = (
        F.when(F.isnull("previous_id"), "first")
        .when(
            (prefix_length == previous_count) & (prefix_length == line_count),
            "unchanged",
        )
        .when(prefix_length == previous_count, "grew")
        .when(prefix_length == 0, "replaced")
        .otherwise("altered")
    )
    return (
        versions.join(file_sizes, "file_id", "left")
        .join(differences, "file_id", "left")
        # Versions without a predecessor join on their own id to avoid skew on a null join key.
        .withColumn("sought", F.coalesce("previous_id", "file_id"))
        .join(file_sizes.toDF("sought", "lines_before"), "sought", "left")
        .withColumn("lines_before", F.when(F.isnotnull("previous_id"), previous_count))
        .fillna(0, ["lines", "lines_before"])
        .withColumns(
            {
                "kept": prefix_length,
                "new_lines": line_count - prefix_length,
                "change": change_type,
            }
        )
        .select(*versions.columns, "lines", "kept", "new_lines", "change")
    )


def extract_new_lines(changes: DataFrame, indexed_lines: DataFrame) -> DataFrame:
    """Return each version's lines after the common prefix of ``kept`` lines, unmodified."""
    block_ends = indexed_lines.groupBy(_BLOCK_KEYS).agg(F.max("place").alias("last"))
    changed_blocks = (
        block_ends.join(changes, "file_id")
        .where("last >= kept")
        .select(*_BLOCK_KEYS, "kept")
    )
    return (
        indexed_lines.join(changed_blocks, _BLOCK_KEYS)
        .where("place >= kept")
        .drop("block", "place", "kept")
    )
