"""Salted joins that add group aggregates to each row without shuffling a group to one partition.

Rows are salted by ``spread_by``, a value that varies within a group. A group's aggregates are
replicated only to the salts that occur in it, so a large group is joined across many tasks and a
single-row group adds no overhead. Adaptive query execution splits these tasks further, but is not
enough on its own: it detects skew by compressed size, and large volumes of identical lines compress
to almost nothing. Join keys must not be null.

There is one salt per three shuffle partitions, from 63 to 2,016 salts, so a hot key with a third of
all rows puts no more load on its tasks than the other keys put on theirs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Each salt is one bit of a positive long, so a bitwise OR aggregate can collect a group's salts.
# The ``salts`` bitmap column is either one such word or a struct of several.
_SALTS_PER_WORD = 63
_MAX_WORDS = 32


def collect_salts(spread_by: Column | str, among: Column | None = None) -> Column:
    """Aggregate the ``salts`` bitmap for ``join_salted``, optionally filtered by ``among``."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _salt(spread_by, words=1))
    bit, num_words = bit if among is None else F.when(among, bit), _words()
    if num_words == 1:
        return _pack_salt_bitmap([bit])
    word_index = F.floor(_salt(spread_by, num_words) / _SALTS_PER_WORD)
    return _pack_salt_bitmap(
        [bit * (word_index == i).cast("long") for i in range(num_words)]
    )


def merge_salts() -> Column:
    """Aggregate partial bitmaps from ``collect_salts`` into the group's ``salts`` bitmap."""
    words = [F.col(f"salts.word_{i}") for i in range(_words())]
    return _pack_salt_bitmap(words if len(words) > 1 else [F.col("salts")])


def join_salted(
    rows: DataFrame,
    aggregated: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``aggregated`` on ``keys`` plus a salt.

    ``aggregated`` must have one row per key, with ``salts`` from ``collect_salts`` over ``rows``.
    """
    salts_type = aggregated.schema["salts"].dataType
    num_words = len(salts_type) if isinstance(salts_type, StructType) else 1
    replicated = (
        _replicate_by_salt_bit(aggregated)
        if num_words == 1
        else _replicate_by_salt_bitmap(aggregated)
    )
    salted = rows.withColumn("salt", _salt(spread_by, num_words))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Column | str,
    min_rows: int = 1,
) -> DataFrame:
    """Add group aggregates to each row, dropping groups with fewer than ``min_rows`` rows."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = (
        rows.groupBy(*keys)
        .agg(*agg_exprs, collect_salts(spread_by), F.count("*").alias("group_rows"))
        .where(F.col("group_rows") >= min_rows)
    )
    return join_salted(rows, aggregated, keys, spread_by).select(
        *rows.columns, *aggregates
    )


def join_salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key. Scans the keys of ``rows`` twice."""
    salts_by_key = rows.groupBy(*keys).agg(collect_salts(spread_by))
    return join_salted(rows, salts_by_key.join(table, list(keys)), keys, spread_by, how)


def _words() -> int:
    num_partitions = int(SparkSession.active().conf.get("spark.sql.shuffle.partitions"))
    return min(max(num_partitions // (3 * _SALTS_PER_WORD), 1), _MAX_WORDS)


def _salt(spread_by: Column | str, words: int) -> Column:
    return F.pmod(F.hash(spread_by), F.lit(words * _SALTS_PER_WORD))


def _pack_salt_bitmap(words: Sequence[Column]) -> Column:
    first_word = F.bit_or(words[0])
    if len(words) == 1:
        return first_word.alias("salts")
    fields = (F.bit_or(word).alias(f"word_{i}") for i, word in enumerate(words))
    return F.when(first_word.isNotNull(), F.struct(*fields)).alias("salts")


def _replicate_by_salt_bit(df: DataFrame) -> DataFrame:
    single_salt = F.array(F.bit_count(F.col("salts") - 1))
    all_salts = F.sequence(F.lit(0), F.lit(_SALTS_PER_WORD - 1))
    candidates = F.when(F.bit_count("salts") == 1, single_salt).otherwise(all_salts)
    replicated = df.withColumn("salt", F.explode(candidates))
    return replicated.where(F.bit_get("salts", "salt") == 1).drop("salts")


def _replicate_by_salt_bitmap(df: DataFrame) -> DataFrame:
    words = F.posexplode(F.array("salts.*")).alias("salt_word", "salt_bits")
    by_word = (
        df.select("*", words).drop("salts").withColumnRenamed("salt_bits", "salts")
    )
    salt = F.col("salt_word") * _SALTS_PER_WORD + F.col("salt")
    return (
        _replicate_by_salt_bit(by_word.where("salts != 0"))
        .withColumn("salt", salt)
        .drop("salt_word")
    )
