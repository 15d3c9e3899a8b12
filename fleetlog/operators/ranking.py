"""Top-N queries and exact ranks that avoid sorting an entire group in a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ranking:
    """A sort order: the ``descending`` columns first, then the ``ascending`` columns."""

    descending: tuple[str, ...]
    ascending: tuple[str, ...] = ()

    def top(
        self, df: DataFrame, limit: int | None, by: Sequence[str] = ()
    ) -> DataFrame:
        """Return the top ``limit`` rows (all if None): sorted globally, or unsorted per group."""
        if by:
            return (
                df if limit is None else self.numbered(df, limit, by).drop("position")
            )
        ordered = df.orderBy(self._sort_keys())
        return ordered if limit is None else ordered.limit(limit)

    def numbered(self, df: DataFrame, limit: int, by: Sequence[str]) -> DataFrame:
        """Return the top ``limit`` rows of each group with their 1-based ``position``.

        Spark applies the limit in each task before the shuffle, so groups can be any size.
        """
        position = F.row_number().over(
            Window.partitionBy(*by).orderBy(*self._sort_keys())
        )
        return df.withColumn("position", position).where(F.col("position") <= limit)

    def collect(self, struct_col: str) -> Column:
        """Aggregate the non-null values of a struct column into an array in this sort order."""
        comparisons = [(name, ">", "<") for name in self.descending]
        comparisons += [(name, "<", ">") for name in self.ascending]
        cases = " ".join(
            f"WHEN a.{name} {before_op} b.{name} THEN -1 WHEN a.{name} {after_op} b.{name} THEN 1"
            for name, before_op, after_op in comparisons
        )
        return F.expr(
            f"array_sort(collect_list({struct_col}), (a, b) -> CASE {cases} ELSE 0 END)"
        )

    def _sort_keys(self) -> list[Column]:
        return [*map(F.desc, self.descending), *map(F.asc, self.ascending)]


def rank_values(
    df: DataFrame, keys: Sequence[str], value: str, block: Column, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with ``aggregates`` and rank statistics.

    ``copies`` is the value's frequency, ``below`` counts the rows with a smaller value, and
    ``population`` is the group size. ``block`` must be non-decreasing in the value. Each block is
    ranked independently and then offset by the row count of the preceding blocks, so a large group
    is distributed across many tasks.
    """
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias("copies"), *aggregates)
    histogram = histogram.withColumn("block", F.zeroifnull(block))

    def prefix_sum(window: WindowSpec) -> Column:
        return F.zeroifnull(
            F.sum("copies").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    group_window = Window.partitionBy(*keys)
    offsets = (
        histogram.groupBy(*keys, "block")
        .agg(F.sum("copies").alias("copies"))
        .select(
            *keys,
            "block",
            prefix_sum(group_window.orderBy("block")).alias("offset"),
            F.sum("copies").over(group_window).alias("population"),
        )
    )
    return (
        histogram.withColumn(
            "below", prefix_sum(Window.partitionBy(*keys, "block").orderBy(value))
        )
        .join(offsets, [*keys, "block"])
        .withColumn("below", F.col("below") + F.col("offset"))
        .drop("block", "offset")
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate ``rank_values`` output to the value at ``rank`` (1-based, rounded up)."""
    return F.min(F.when(F.col("below") + F.col("copies") >= rank, F.col(value)))
