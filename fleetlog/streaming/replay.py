"""Replay stored events through a live view in ingestion order."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import timestamp_ntz_literal
from fleetlog.sources import storage
from fleetlog.streaming.base import LiveView


def replay_loads(
    view: LiveView, events: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Run a new view as if it had been triggered at each cutoff, and return its final result.

    Batch ``n`` contains the events whose ``ingested_at`` is in ``[cutoff n-1, cutoff n)`` and runs
    even if it is empty, so late-arriving lines keep their original delay.
    The batches are copied to the view's location, so pass only the columns that it needs.
    """
    if storage.list_names(view.spark, view.location):
        raise FileExistsError(
            f"{view.location} is not empty, and a replay needs a new view"
        )
    staging_path = f"{view.location}/_loads"
    ingested_at = F.col("ingested_at")
    for start, end in pairwise([None, *sorted(set(cutoffs))]):
        batch = events.where(ingested_at < timestamp_ntz_literal(end))
        if start is not None:
            batch = batch.where(ingested_at >= timestamp_ntz_literal(start))
        batch.write.parquet(staging_path, mode="append")
        reader = storage.file_stream_reader(view.spark).schema(events.schema)
        view.start(reader.parquet(storage.escape_glob(staging_path))).awaitTermination()
    return view.read()


def get_last_midnights(events: DataFrame, num_days: int) -> list[datetime]:
    """Return the midnights that end the last ``num_days`` days, through the latest ingestion day.

    The result is in ascending order, and is empty if nothing has been ingested.
    """
    last_ingested_at = events.agg(F.max("ingested_at")).first()[0]
    if last_ingested_at is None:
        return []
    end = datetime.combine(last_ingested_at.date(), time()) + timedelta(days=1)
    return [end - timedelta(days=days_ago) for days_ago in reversed(range(num_days))]
