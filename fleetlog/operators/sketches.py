"""Approximate aggregates from compact sketches that can be stored and merged."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.functions.clock import event_date
from fleetlog.operators.dedup import LINE_ORDER, fingerprint
from fleetlog.operators.fleet import with_host_attributes
from fleetlog.operators.overview import hourly_counts
from fleetlog.operators.salting import join_salted_lookup
from fleetlog.sources import scratch

# 2^15 registers: at most 32 KB per sketch and a standard error of 0.6%.
_HLL_BITS = 15
_SKETCH_COLUMNS = {"hosts": "host", "processes": "process", "messages": "message"}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256

# Four keys per 64-bit word and six bits per key give a false positive rate of about 0.4%.
_IDENTITIES_PER_WORD = 4
_BITS_PER_IDENTITY = 6


def daily_sketches(events: DataFrame) -> DataFrame:
    """Return each date's ``total`` and HyperLogLog sketches of hosts, processes and messages."""
    # Hash the values first, because sketches ignore empty strings.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(column), _HLL_BITS).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    return events.groupBy(event_date()).agg(F.count("*").alias("total"), *sketches)


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts from ``daily_sketches``, per date and overall (null date)."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in _SKETCH_COLUMNS
    ]
    return sketches.rollup("event_date").agg(F.sum("total").alias("total"), *estimates)


def volume_percentiles(events: DataFrame, fleet: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact maximum of hourly volume per host role."""
    quantiles = F.percentile_approx(
        "total", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        with_host_attributes(hourly_counts(events, ["host"]), fleet, "role")
        .groupBy("role")
        .agg(
            F.count("*").alias("host_hours"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
            F.max("total").alias("max_count"),
        )
    )


def frequent_messages(events: DataFrame, inverse_support: int = 500) -> DataFrame:
    """Return heavy-hitter ``(process, message)`` pairs, each with a count ``estimate``.

    Messages are compared verbatim. All pairs with a share of at least ``1 / inverse_support`` of
    the ``total`` events are returned, and none with less than half that share. The estimation error
    is below ``total / (4 * inverse_support)``. Only fixed-size frequent-item sketches are shuffled,
    never the long tail of rare messages.
    """
    max_tracked = 16 * inverse_support
    top_k = 2 * inverse_support
    item = F.concat_ws(":", F.length("process"), "process", "message").alias("item")
    partial_sketches = (
        events.select(item, (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("total").alias("total"),
    )
    length_prefix = F.substring_index("item", ":", 1)
    start = F.length(length_prefix) + 2
    length = length_prefix.cast("int")
    return (
        merged.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "total"
        )
        .where(F.col("count") * inverse_support * 4 >= F.col("total") * 3)
        .select(
            F.substr("item", start, length).alias("process"),
            F.substr("item", start + length + 1).alias("message"),
            F.col("count").alias("estimate"),
            "total",
        )
    )


def build_bloom_filter(events: DataFrame) -> DataFrame:
    """Build a Bloom filter of stored deduplication keys, as a table of about three bytes per event.

    All bits for a key fall in one 64-bit word, so the filter is built by an aggregation and probed
    by a join. No single node ever holds the entire filter.
    """
    num_words = events.count() // _IDENTITIES_PER_WORD + 1
    return (
        events.select(_bloom_probe(num_words))
        .groupBy("word")
        .agg(
            F.bit_or("mask").alias("bits"), F.lit(num_words).cast("long").alias("words")
        )
    )


def probe_bloom_filter(line_keys: DataFrame, bloom: DataFrame) -> DataFrame:
    """Return ``maybe_stored`` for each numbered line, using only a ``build_bloom_filter`` result.

    False means the line is definitely new.
    """
    header = bloom.select("words").first()
    probes = scratch.checkpoint(
        line_keys.select(*LINE_ORDER, *_bloom_probe(header.words if header else 1))
    )
    joined = join_salted_lookup(
        probes, bloom.drop("words"), ["word"], F.struct(*LINE_ORDER), "left"
    )
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return joined.select(*LINE_ORDER, all_bits_set.alias("maybe_stored"))


def _bloom_probe(num_words: int) -> list[Column]:
    position_hash = F.xxhash64(fingerprint())
    bits = [
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(position_hash, 6 * index).bitwiseAND(63).cast("int"),
        )
        for index in range(_BITS_PER_IDENTITY)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    return [F.pmod(fingerprint(), F.lit(num_words)).alias("word"), mask.alias("mask")]
