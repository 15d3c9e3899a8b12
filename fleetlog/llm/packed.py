"""Shuffle many small records efficiently by packing each task's records into one row per bucket."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlog.llm import arrays, tasks

SCHEMA = "bucket BIGINT, records BINARY"


def pack(records: np.ndarray, buckets: np.ndarray) -> tasks.Columns:
    """Pack a structured array into one ``SCHEMA`` row per bucket, given each record's bucket."""
    order = np.argsort(buckets, kind="stable")
    offsets = np.append(
        np.flatnonzero(arrays.run_start_mask(buckets[order])), len(order)
    )
    payloads = arrays.binary_array(
        records[order].view(np.uint8), offsets * records.itemsize
    )
    return {"bucket": buckets[order[offsets[:-1]]], "records": payloads}


def map_buckets(
    packed_df: DataFrame,
    dtype: np.dtype,
    func: Callable[[Iterator[np.ndarray]], tasks.Columns],
    schema: str,
) -> DataFrame:
    """Repartition packed rows by bucket and apply ``func`` to each bucket's unpacked records."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterable[tasks.Columns]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(*batch.to_pydict().values(), strict=True)
        )
        for _, bucket_rows in groupby(pairs, itemgetter(0)):
            yield func(np.frombuffer(records, dtype) for _, records in bucket_rows)

    return tasks.map_slices(
        packed_df.repartition("bucket").sortWithinPartitions("bucket"),
        process_partition,
        schema,
    )
