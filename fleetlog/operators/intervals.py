"""Aggregates over the intervals that contain a timestamp, without a range join.

As in a segment tree, time is split into aligned blocks of 1, 2, 4, ... seconds. Any interval
decomposes into at most two blocks per level, and a timestamp falls in one block per level.
Intervals are pre-aggregated per block, so each timestamp merges only a few partial aggregates,
however many intervals overlap it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import to_seconds
from fleetlog.operators.salting import join_salted, join_salted_lookup, collect_salts
from fleetlog.sources import scratch


def with_interval_aggregates(
    df: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
    spread_by: Column | str,
) -> DataFrame:
    """Add aggregates over the intervals in each row's group that contain its ``ts`` (null if none).

    An interval runs from ``first`` to ``last`` inclusive, and is open-ended if ``last`` is null.
    ``agg_funcs`` maps interval columns to aggregate functions that can merge their own partial
    results, such as ``sum`` and ``min``. Times are whole seconds. ``spread_by`` determines each
    row's salt; see ``salting``.
    """
    aggregates = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    with_seconds = df.withColumn("second", to_seconds("ts"))
    timestamps = scratch.checkpoint(
        with_seconds.groupBy(*keys, "second").agg(collect_salts(spread_by))
    )
    min_second, max_second = (
        bound or 0 for bound in timestamps.agg(F.min("second"), F.max("second")).first()
    )
    level = F.explode(
        F.sequence(F.lit(0), F.lit((max_second - min_second).bit_length()))
    ).alias("level")

    def to_block_index(second: Column) -> Column:
        return F.call_function("shiftright", second - min_second, F.col("level"))

    # At each level, blocks [start, end) are fully inside the interval. Keep only boundary blocks
    # whose sibling is outside that range; higher levels cover the rest.
    start = to_block_index(F.greatest(to_seconds("first"), F.lit(min_second)) - 1) + 1
    end = to_block_index(F.least(to_seconds("last"), F.lit(max_second)) + 1)
    boundary_blocks = F.array(
        F.when(start % 2 == 1, start), F.when(end % 2 == 1, end - 1)
    )
    block_aggregates = (
        intervals.select(*keys, "first", "last", *agg_funcs, level)
        .where(start < end)
        .withColumn("block", F.explode(boundary_blocks))
        .where("block IS NOT NULL")
        .groupBy(*keys, "level", "block")
        .agg(*aggregates)
    )
    point_queries = timestamps.withColumnRenamed("salts", "own_salts").select(
        "*", level
    )
    point_queries = point_queries.withColumn("block", to_block_index(F.col("second")))
    point_aggregates = (
        join_salted_lookup(
            point_queries, block_aggregates, [*keys, "level", "block"], "second"
        )
        .groupBy(*keys, "second")
        .agg(*aggregates, F.max("own_salts").alias("salts"))
    )
    return join_salted(
        with_seconds, point_aggregates, [*keys, "second"], spread_by, "left"
    ).drop("second")
