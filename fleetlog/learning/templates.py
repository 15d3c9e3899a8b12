"""Log template mining.

A message shape masks numbers and paths, but not names. To detect names, the words of each shape are
sorted by descending frequency, which puts the constant words first. When shapes with a common
prefix branch into many distinct words, that word and all rarer ones are treated as variables. This
is the frequent template tree of Zhang et al., "Syslog processing for switch failure diagnosis and
prediction in datacenter networks" (2017), with the tree stored as a table of word prefixes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.functions.messages import WILDCARD, message_shape
from fleetlog.operators.salting import (
    join_salted,
    merge_salts,
    collect_salts,
    with_group_aggregates,
)
from fleetlog.sources import scratch

# Number of shapes to broadcast. The rest, each at most 0.1% of events, use a salted join.
_COMMON_SHAPES = 1000


def mine_templates(events: DataFrame, min_distinct_words: int = 8) -> DataFrame:
    """Return the ``template`` and event ``count`` for each distinct message ``shape``.

    A position is variable if it has at least ``min_distinct_words`` distinct words. Masking is
    limited to one word or fewer than half of a shape's words, to avoid merging unrelated messages.
    """
    shapes = scratch.materialize(events.groupBy(message_shape()).count())
    tokenized = shapes.withColumns(
        {"shape_id": F.xxhash64("shape"), "words": F.split("shape", " ")}
    )
    masked_words = F.transform(
        "words",
        lambda word, pos: F.when(F.array_contains("places", pos), WILDCARD).otherwise(
            word
        ),
    )
    return scratch.materialize(
        tokenized.join(
            _find_variable_positions(tokenized, min_distinct_words), "shape_id", "left"
        ).select("shape", "count", F.array_join(masked_words, " ").alias("template"))
    )


def assign_templates(events: DataFrame, templates: DataFrame) -> DataFrame:
    """Add ``template`` and a stable ``template_id``, falling back to the shape if unmatched."""
    top_shapes = templates.orderBy(F.desc("count"), "shape").limit(_COMMON_SHAPES)
    top_shapes = top_shapes.select("shape", F.col("template").alias("common"))
    joined = events.select("*", message_shape()).join(
        F.broadcast(top_shapes), "shape", "left"
    )
    unmatched = (
        joined.where(F.isnull("common")).groupBy("shape").agg(collect_salts("id"))
    )
    rare_shapes = (
        unmatched.join(templates, "shape")
        .drop("count")
        .withColumnRenamed("shape", "sought")
    )
    # Key already matched events by id to avoid skew. Shapes have no digits, so ids never match.
    join_key = F.when(F.isnull("common"), F.col("shape")).otherwise(
        F.col("id").cast("string")
    )
    return (
        join_salted(
            joined.withColumn("sought", join_key), rare_shapes, ["sought"], "id", "left"
        )
        .withColumn("template", F.coalesce("common", "template", "shape"))
        .select(
            *events.columns, F.xxhash64("template").alias("template_id"), "template"
        )
    )


def _find_variable_positions(shapes: DataFrame, min_distinct_words: int) -> DataFrame:
    """Return the variable word positions (``places``) for each ``shape_id`` that has any."""
    num_literals = F.size(F.array_remove("words", WILDCARD))
    max_masked = F.greatest(
        F.floor((num_literals - 1) / 2), (num_literals > 1).cast("long")
    )
    with_lengths = shapes.withColumns(
        {"length": F.size("words"), "fixed": F.size("words") - max_masked}
    )
    words = with_lengths.select("*", F.posexplode("words").alias("place", "word"))
    # A token is identified by message length, position and word.
    token = F.xxhash64("length", "place", "word").alias("token")
    tokens = words.select("shape_id", "fixed", "place", token)
    with_counts = with_group_aggregates(
        tokens, ["token"], {"shapes": F.count("*")}, "shape_id"
    )

    by_frequency = Window.partitionBy("shape_id").orderBy(F.desc("shapes"), "place")
    prefix = F.bit_xor("token").over(
        by_frequency.rowsBetween(Window.unboundedPreceding, -1)
    )
    branches = scratch.materialize(
        with_counts.withColumns(
            {"depth": F.row_number().over(by_frequency) - 1, "prefix": prefix}
        )
        .where(F.col("depth") >= F.col("fixed"))
        .select("shape_id", "depth", "prefix", "place", "token")
    )
    forks = (
        branches.groupBy("prefix", "place")
        .agg(F.count_distinct("token").alias("variety"), collect_salts("shape_id"))
        .groupBy("prefix")
        .agg((F.max("variety") >= min_distinct_words).alias("is_fork"), merge_salts())
        .where("is_fork")
    )
    is_variable = F.bool_or("is_fork").over(
        Window.partitionBy("shape_id").orderBy("depth")
    )
    return (
        join_salted(branches, forks, ["prefix"], "shape_id", "left")
        .withColumn("is_variable", is_variable)
        .where("is_variable")
        .groupBy("shape_id")
        .agg(F.collect_list("place").alias("places"))
    )
