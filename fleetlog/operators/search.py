"""Text search that returns each match with surrounding events, like ``grep -C`` per host."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.clock import MINUTE, period_index
from fleetlog.operators.salting import join_salted, collect_salts
from fleetlog.operators.sequences import with_lag_lead
from fleetlog.sources import scratch

_PERIOD_SECONDS = 10 * MINUTE


def search_with_context(events: DataFrame, phrase: str, context: int = 2) -> DataFrame:
    """Return events whose message contains ``phrase``, plus up to ``context`` events on each side.

    Matching is case-insensitive, and each host's events are ordered by timestamp and id.
    ``distance`` is the number of rows to the nearest match. Matches are rare, so only the periods
    around them are sorted.
    """
    is_hit = F.lower("message").contains(F.lower(F.lit(phrase)))
    output_columns = ["id", "host", "ts", "process", "message"]
    events = events.select(
        *output_columns, period_index("ts", _PERIOD_SECONDS).alias("period")
    )

    # Each aggregated period has at least one event, so `context` periods per side are enough.
    context_window = (
        Window.partitionBy("host").orderBy("period").rowsBetween(-context, context)
    )
    candidate_periods = scratch.materialize(
        events.groupBy("host", "period")
        .agg(F.bool_or(is_hit).alias("has_hit"), collect_salts("id"))
        .withColumn("is_near", F.bool_or("has_hit").over(context_window))
        .where("is_near")
        .select("host", "period", "salts")
    )
    # Sampled range partitioning keeps blocks balanced, even with millions of events in one second.
    candidates = (
        join_salted(events, candidate_periods, ["host", "period"], "id")
        .repartitionByRange("host", "ts", "id")
        .withColumns({"is_hit": is_hit, "range": F.spark_partition_id()})
    )
    offsets = sorted(range(-context, context + 1), key=abs)
    hits = {
        f"hit_{index}": (F.col("is_hit"), offset)
        for index, offset in enumerate(offsets)
    }
    distance = F.coalesce(
        *(F.when(F.col(name), abs(offset)) for name, (_, offset) in hits.items())
    )
    return (
        with_lag_lead(candidates, ["host"], ["ts", "id"], F.col("range"), hits)
        .select(*output_columns, distance.alias("distance"))
        .where(F.col("distance").isNotNull())
    )
