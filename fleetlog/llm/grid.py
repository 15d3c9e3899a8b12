"""Block nested-loop search of query vectors against all candidates in a single job.

Queries and candidates are each hash-partitioned into blocks of bounded size. Every pair of blocks
forms a grid cell that is processed by one task. No vectors are collected or broadcast.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlog.llm import tasks
from fleetlog.sources.shipping import ship_package

# Size of a row excluding its vector, measured in numeric values.
_ROW_OVERHEAD = 4


class VectorBlock(NamedTuple):
    """Rows with the same embedding dimension, and a matrix with one embedding per row."""

    rows: pa.Table
    matrix: np.ndarray

    def column(self, name: str) -> np.ndarray:
        """Return the named column as a NumPy array."""
        return self.rows[name].to_numpy()


def search_in_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: Callable[[VectorBlock, VectorBlock], Iterable[tasks.Columns]],
    schema: str,
    block_values: int,
    results_per_query: int,
) -> DataFrame:
    """Apply ``search_fn`` to each pair of query and candidate blocks, returning rows of ``schema``.

    Both inputs need an ``embedding`` column, and only vectors of equal dimension are compared. A
    block holds about ``block_values`` numeric values, including its query results. Rows are
    partitioned by a hash of all columns, which avoids skew from a frequent vector, label or id and
    keeps task retries deterministic.
    """
    spark = queries.sparkSession
    ship_package(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_shards = _blocks(candidates, _ROW_OVERHEAD, block_values)
    num_blocks = max(
        _blocks(
            queries, _ROW_OVERHEAD + len(arrow_schema) * results_per_query, block_values
        ),
        math.ceil(spark.sparkContext.defaultParallelism / num_shards),
    )

    def search_cell(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidates_by_dim = dict(_group_by_dimension(candidate_table))
        batches = [
            tasks.to_record_batch(result, arrow_schema)
            for dim, query_block in _group_by_dimension(query_table)
            if dim in candidates_by_dim
            for result in search_fn(query_block, candidates_by_dim[dim])
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    # An explicit count stops Spark from coalescing cells, which are compute-heavy for their size.
    num_partitions = min(
        2 * num_blocks * num_shards, 100 * spark.sparkContext.defaultParallelism
    )

    def group_by_cell(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            hash_col, F.pmod(F.hash(*df.columns), F.lit(num_buckets))
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    grouped_queries = group_by_cell(
        queries.toDF(*queries.columns), "block", num_blocks, "shard", num_shards
    )
    grouped_candidates = group_by_cell(
        candidates, "shard", num_shards, "block", num_blocks
    )
    return grouped_queries.cogroup(grouped_candidates).applyInArrow(search_cell, schema)


def _blocks(df: DataFrame, row_overhead: int, block_values: int) -> int:
    total_values = df.agg(F.sum(F.size("embedding") + row_overhead)).first()[0]
    return math.ceil((total_values or 1) / block_values)


def _group_by_dimension(table: pa.Table) -> Iterator[tuple[int, VectorBlock]]:
    if not len(table):
        return
    dims = table["embedding"].combine_chunks().value_lengths().to_numpy()
    for dim in np.unique(dims).tolist():
        group = table.filter(dims == dim)
        values = group["embedding"].combine_chunks().flatten().to_numpy()
        yield dim, VectorBlock(
            group.drop_columns("embedding"), values.reshape(len(group), dim)
        )
