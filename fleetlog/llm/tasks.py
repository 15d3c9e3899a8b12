"""Helpers for running NumPy code in Spark tasks on slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlog.sources.shipping import ship_package

# Limit the input processed at once, since intermediate arrays are tens of times its size.
SLICE_BYTES = 1 << 20
_SMALL_SHARE_BYTES = 32 << 20
_MAX_FILTER_WORDS = 1 << 21

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]


def slice_by_bytes(
    rows: pa.Array | pa.RecordBatch, max_bytes: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split rows, in order, into non-empty slices that fit in ``max_bytes`` or hold one row."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        midpoint = len(rows) // 2
        yield from slice_by_bytes(rows.slice(0, midpoint), max_bytes)
        yield from slice_by_bytes(rows.slice(midpoint), max_bytes)
    elif len(rows):
        yield rows


def map_slices(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to each partition's slices, producing any number of ``schema`` rows."""
    ship_package(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice
            for batch in batches
            for batch_slice in slice_by_bytes(batch, max_bytes)
        )
        for columns in compute(slices):
            yield to_record_batch(columns, arrow_schema)

    return rows.mapInArrow(run, schema)


def annotate(
    rows: DataFrame,
    input_col: str | Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the ``schema`` columns, computed per row from a string column with nulls read as empty.

    Only that column is sent to Python; the others stay in the JVM and can still be pruned.
    """
    return with_computed_columns(
        rows, F.coalesce(input_col, F.lit("")), compute, schema, max_bytes
    )


def with_computed_columns(
    rows: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``annotate``, but the input can be of any type and reaches ``compute`` unchanged."""
    ship_package(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    @F.arrow_udf(result_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_by_bytes(batch, max_bytes):
                yield to_record_batch(
                    compute(batch_slice), arrow_schema
                ).to_struct_array()

    result_col = unique_column_name(rows, "result")
    # Mark the UDF non-deterministic so a downstream filter on its result does not re-evaluate it.
    computed = rows.withColumn(result_col, run.asNondeterministic()(input_col))
    return computed.withColumns(
        {name: F.col(result_col)[name] for name in arrow_schema.names}
    ).drop(result_col)


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a small table with too few files to use all cores; otherwise return it as is."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    plan = table._jdf.queryExecution().optimizedPlan()
    is_small = plan.stats().sizeInBytes() < num_cores * _SMALL_SHARE_BYTES
    return (
        table.repartition(num_cores)
        if is_small and len(table.inputFiles()) * 2 < num_cores
        else table
    )


def collect_blocks(
    rows: DataFrame, size: Column, max_size: int, seed: int = 0
) -> Iterator[pa.Table]:
    """Collect ``rows``, which must be distinct, in blocks small enough to broadcast.

    A block is collected only after checking that it fits in ``max_size`` or is a single row.
    Empty input yields one empty block.
    """
    total_size, num_rows = rows.agg(F.sum(size), F.count("*")).first()
    if num_rows <= 1 or total_size <= max_size:
        yield rows.toArrow()
        return
    num_buckets = total_size * 5 // (max_size * 4) + 1
    bucket = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(num_buckets))
    for bucket_id in range(num_buckets):
        blocks = collect_blocks(
            rows.where(bucket == bucket_id), size, max_size, seed + 1
        )
        yield from filter(len, blocks)


def to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    """Convert Arrow, NumPy or Python columns to a record batch with exactly the given schema."""

    def to_arrow_array(
        values: np.ndarray | pa.Array | Sequence, data_type: pa.DataType
    ) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    arrays = [to_arrow_array(columns[field.name], field.type) for field in arrow_schema]
    return pa.record_batch(arrays, schema=arrow_schema)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def never_broadcast(findings: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for joining texts to a narrow table that grows with the corpus.

    Spark would decide whether to broadcast from the compressed size, which is tens of times smaller
    than the in-memory size. A shuffle hash join is safe at any size and avoids sorting the texts.
    """
    return findings.hint("shuffle_hash")


def attach(
    rows: DataFrame, findings: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Left-join the columns of ``findings`` onto ``rows`` by ``keys``; unmatched rows get nulls.

    ``findings`` must have at most one row per join key.
    """
    struct_col = unique_column_name(rows, "found")
    packed = never_broadcast(
        findings.select(F.struct(*findings.columns).alias(struct_col))
    )
    joined = rows.join(
        packed,
        [key_expr == F.col(struct_col)[key] for key, key_expr in keys.items()],
        "left",
    )
    new_columns = {
        name: F.col(struct_col)[name] for name in findings.columns if name not in keys
    }
    return joined.withColumns(new_columns).drop(struct_col)


def attach_with_bloom_filter(
    rows: DataFrame, findings: DataFrame, keys: Mapping[str, Column]
) -> DataFrame:
    """Like ``attach``, but rows that definitely have no match skip the shuffle.

    They are identified by a broadcast Bloom filter on the first join key of ``findings``, which
    should be materialized. The filter size is capped, so the fuller it gets, the more false
    positives go through the join. ``rows`` is scanned twice.
    """
    num_words = min(findings.count() // 4 + 1, _MAX_FILTER_WORDS)

    def compute_word_and_mask(key: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(key)
        # Shifting a long uses only the low six bits of the shift amount.
        bit_positions = (F.hash(key_hash, F.lit(probe)) for probe in range(3))
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        )
        return F.pmod(key_hash, F.lit(num_words)), reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )

    word_col = unique_column_name(rows, "filter_word")
    bits_col = unique_column_name(rows, "filter_bits")
    key_name, key_expr = next(iter(keys.items()))
    word_index, mask = compute_word_and_mask(key_name)
    bloom_filter = findings.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    word_index, mask = compute_word_and_mask(key_expr)
    might_contain = (word_index == F.col(word_col)) & (
        F.col(bits_col).bitwiseAND(mask) == mask
    )
    rows = rows.drop(*(name for name in findings.columns if name not in keys))
    candidates, unmatched = (
        rows.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )
    return attach(candidates, findings, keys).unionByName(
        unmatched, allowMissingColumns=True
    )


def document_keys() -> dict[str, Column]:
    """Return join keys that distinguish documents even when ids are null or duplicated.

    Identical rows get the same keys.
    """
    return {
        "doc_id": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")),
        "version": F.hash("text"),
    }
