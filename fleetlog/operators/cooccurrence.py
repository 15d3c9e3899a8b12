"""Find processes whose errors co-occur.

A *slot* is a ``(host, hour)`` pair. A full self-join would be quadratic in the number of processes
per slot, so this module uses an exact overlap join with prefix filtering (Chaudhuri, Ganti and
Kaushik, "A primitive operator for similarity joins in data cleaning", 2006). A process's ``n - 1``
largest slots form its *suffix* and the rest form its *prefix*. Processes that share ``n`` slots must
share at least one prefix slot. Only prefix slots generate candidate pairs, so an outage in which
every process fails at once generates none.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import hour_start
from fleetlog.functions.tags import has_severity
from fleetlog.operators.ranking import Ranking
from fleetlog.operators.salting import (
    join_salted,
    join_salted_lookup,
    collect_salts,
    with_group_aggregates,
)
from fleetlog.sources import scratch

_SLOT_KEYS = ["host", "hour"]
_SLOT_SIZE_ORDER = ("size", *_SLOT_KEYS)
_PROCESSES_PER_TILE = 500


def error_process_pairs(events: DataFrame, min_overlap: int = 3) -> DataFrame:
    """Return pairs of processes that logged errors in at least ``min_overlap`` of the same slots.

    ``lift`` is the ratio of observed co-occurrences to the number expected under independence.
    """
    error_slots = (
        events.where(has_severity("ERROR"))
        .select("host", hour_start(), "process")
        .distinct()
    )
    process_slots = scratch.materialize(
        with_group_aggregates(
            error_slots, _SLOT_KEYS, {"size": F.count("*")}, spread_by="process"
        )
    )
    profiles = scratch.materialize(_build_process_profiles(process_slots, min_overlap))
    total_slots = process_slots.agg(F.count_distinct(*_SLOT_KEYS)).scalar()
    overlap = F.col("together")
    slot_count_product = F.col("slots_a").cast("double") * F.col("slots_b")
    with scratch.materialized(_find_candidate_pairs(process_slots, profiles)) as pairs:
        pair_counts = _count_shared_slots(pairs, process_slots, profiles).where(
            overlap >= min_overlap
        )
    return pair_counts.withColumn(
        "lift", overlap.cast("double") * total_slots / slot_count_product
    )


def _slot_sort_key() -> Column:
    return F.struct(*_SLOT_SIZE_ORDER)


def _build_process_profiles(process_slots: DataFrame, min_overlap: int) -> DataFrame:
    """Build a profile for each process with at least ``min_overlap`` slots.

    ``last_paired`` is its largest prefix slot and ``set_aside`` holds its suffix slots.
    """
    slot_counts = process_slots.groupBy("process").agg(
        F.count("*").alias("slots"), collect_salts(_slot_sort_key())
    )
    return (
        Ranking(_SLOT_SIZE_ORDER)
        .top(process_slots, min_overlap, by=["process"])
        .groupBy("process")
        .agg(F.sort_array(F.collect_list(_slot_sort_key())).alias("crowded"))
        .join(slot_counts.where(F.col("slots") >= min_overlap), "process")
        .select(
            F.col("crowded")[0].alias("last_paired"),
            "process",
            "slots",
            F.slice("crowded", 2, min_overlap).alias("set_aside"),
            "salts",
        )
    )


def _find_candidate_pairs(process_slots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return process pairs whose prefixes overlap, with the size of that overlap as ``paired``."""
    with_profile = join_salted(process_slots, profiles, ["process"], _slot_sort_key())
    prefix_slots = with_profile.where(_slot_sort_key() <= F.col("last_paired"))
    # Split any remaining large slots into tiles. Set the partition count explicitly, because Spark
    # would otherwise size tasks based on the join's small input.
    num_tiles = F.ceil(F.col("size") / _PROCESSES_PER_TILE)
    assigned_tile = F.pmod(F.hash("process"), num_tiles).alias("tile")
    all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile")
    num_partitions = int(
        process_slots.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    side_a = prefix_slots.select(
        *_SLOT_KEYS, assigned_tile, F.col("process").alias("process_a")
    )
    side_b = prefix_slots.select(
        *_SLOT_KEYS, all_tiles, F.col("process").alias("process_b")
    )
    return (
        side_a.repartition(num_partitions, *_SLOT_KEYS, "tile")
        .join(side_b, [*_SLOT_KEYS, "tile"])
        .where(F.col("process_a") < F.col("process_b"))
        .groupBy("process_a", "process_b")
        .agg(F.count("*").alias("paired"))
    )


def _count_shared_slots(
    pairs: DataFrame, process_slots: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Compute the exact number of shared slots for each candidate pair.

    Any shared slot not yet counted is in the suffix of the process whose prefix ends first.
    """
    profile_structs = profiles.select("process", F.struct("*"))
    enriched_pairs = pairs
    # A common process appears in many pairs and skews the join, so salt each side by the other.
    for side, salt_col in (("a", "process_b"), ("b", "process_a")):
        join_key = f"process_{side}"
        profile_lookup = (
            pairs.groupBy(join_key)
            .agg(collect_salts(salt_col))
            .join(profile_structs.toDF(join_key, side), join_key)
        )
        enriched_pairs = join_salted(
            enriched_pairs, profile_lookup, [join_key], salt_col
        )
        enriched_pairs = enriched_pairs.withColumn(
            f"slots_{side}", F.col(side)["slots"]
        )
    # Profile structs are ordered by their first field, `last_paired`.
    min_profile = F.least("a", "b")
    max_profile = F.greatest("a", "b")
    pair_cols = ["process_a", "process_b", "paired", "slots_a", "slots_b"]
    suffix_probes = enriched_pairs.select(
        *pair_cols,
        max_profile["process"].alias("process"),
        F.inline_outer(min_profile["set_aside"]),
    )
    slot_lookup = process_slots.select(
        *_SLOT_KEYS, "process", F.lit(True).alias("is_shared")
    )
    return (
        join_salted_lookup(
            scratch.materialize(suffix_probes),
            slot_lookup,
            [*_SLOT_KEYS, "process"],
            F.struct(*pair_cols),
            "left",
        )
        .groupBy(pair_cols)
        .agg((F.col("paired") + F.count("is_shared")).alias("together"))
        .select("process_a", "process_b", "together", "slots_a", "slots_b")
    )
