"""Log collection health metrics: coverage, ingestion lag and duplicate loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import DAY, HOUR, seconds_between
from fleetlog.operators.parsing import Year, parse_timestamps
from fleetlog.operators.ranking import rank_values, value_at_rank
from fleetlog.operators.salting import join_salted, collect_salts, with_group_aggregates
from fleetlog.sources import scratch

# The suffix that log rotation appends to a file name, as in auth.log.1 and secure-20240305.
_ROTATION_SUFFIX = r"(\.[0-9]+|-[0-9]{8})\z"


def collection_coverage(
    files: DataFrame, lines: DataFrame, fleet: DataFrame, year: Year = None
) -> DataFrame:
    """Count files, lines and unparsed lines for each host in ``fleet`` or ``files``.

    Files with no recorded host are grouped into one row with a null ``host``.
    """
    line_counts = (
        parse_timestamps(lines, year)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("ts").isNull()).alias("unparsed"),
        )
    )
    size = F.col("size_bytes")
    is_file = F.col("file_id").isNotNull()
    return (
        files.join(line_counts, "file_id", "left")
        .unionByName(fleet.select("host"), allowMissingColumns=True)
        .groupBy("host")
        .agg(
            F.bool_or(~is_file).alias("listed"),
            F.count_if(is_file).alias("files"),
            F.count_if(is_file & size.isNull()).alias("missing_files"),
            F.count_if(size == 0).alias("empty_files"),
            F.max(F.when(size.isNotNull(), F.col("collected_at"))).alias(
                "last_delivery"
            ),
            F.zeroifnull(F.sum("lines")).alias("lines"),
            F.zeroifnull(F.sum("unparsed")).alias("unparsed"),
        )
    )


def ingest_lag(events: DataFrame, late_after: int = 2 * HOUR) -> DataFrame:
    """Summarize per-host lag from event time to ingestion, in seconds, with exact percentiles.

    ``late`` counts lags above ``late_after``; ``ahead`` counts negative lags caused by clock skew.
    """
    lag = F.col("lag")
    frequency = F.col("copies")
    population = F.col("population")
    lags = events.select("host", seconds_between("ts", "ingested_at").alias("lag"))
    return (
        rank_values(lags, ["host"], "lag", block=F.floor(lag / DAY))
        .groupBy("host")
        .agg(
            F.sum(frequency).alias("events"),
            F.sum(F.when(lag > late_after, frequency).otherwise(0)).alias("late"),
            F.sum(F.when(lag < 0, frequency).otherwise(0)).alias("ahead"),
            value_at_rank("lag", population / 2).alias("median_lag"),
            value_at_rank("lag", population * 95 / 100).alias("p95_lag"),
            F.max(lag).alias("max_lag"),
        )
    )


def find_reloaded_duplicates(events: DataFrame) -> DataFrame:
    """Return events that duplicate a line already loaded from the same file or a rotation of it.

    ``kept_id`` is the ID of the first occurrence loaded; ``reason`` is ``same_file`` or ``rotated``.
    """
    fingerprinted = (
        events.select("id", "ts", "host", "source_file", "raw_line", "ingested_at")
        .withColumn("base_name", F.regexp_replace("source_file", _ROTATION_SUFFIX, ""))
        .withColumn("fingerprint", F.xxhash64("base_name", "raw_line"))
    )
    # Most lines have a unique hash and so cannot be duplicates. Only the rest are compared as text.
    hash_counts = fingerprinted.groupBy("fingerprint").agg(
        F.count("*").alias("lines"), collect_salts("id")
    )
    duplicate_hashes = scratch.materialize(
        hash_counts.where(F.col("lines") > 1).drop("lines")
    )
    candidates = with_group_aggregates(
        scratch.checkpoint(
            join_salted(fingerprinted, duplicate_hashes, ["fingerprint"], "id")
        ),
        ["fingerprint", "base_name", "raw_line"],
        {"kept": F.min(F.struct("ingested_at", "id", "source_file"))},
        spread_by="id",
    )
    is_same_file = F.col("source_file") == F.col("kept.source_file")
    return candidates.where(F.col("id") != F.col("kept.id")).select(
        "id",
        "ts",
        "host",
        "source_file",
        F.col("kept.id").alias("kept_id"),
        F.when(is_same_file, "same_file").otherwise("rotated").alias("reason"),
    )
