"""Cluster documents by Jaccard similarity of word shingles, with no false negatives or positives.

Parity sketches are split into more blocks than two similar sets can differ in, then joined on
matching blocks within size bands (see ``parity_sketch``). The steps are:

1. Prune isolated documents. Most have too many unique blocks to be similar to any other.
2. Deduplicate the remaining documents by shingle set. Join each set on its rarest blocks (prefix
   filtering), so that a passage shared by many documents does not generate candidates.
3. Verify sets that share such a block in tiles of bounded size. Each tile emits only spanning
   edges, so a large cluster of near-duplicates never produces all of its pairs.
4. Compute connected components from the edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm import tasks
from fleetlog.llm.parity_sketch import SizeBands, ShingleSets, find_spanning_edges
from fleetlog.operators.graphs import connected_components
from fleetlog.operators.salting import (
    join_salted,
    merge_salts,
    collect_salts,
    with_group_aggregates,
)
from fleetlog.sources import scratch

# Fixed overhead added to each set's shingle count, which also limits the number of sets per tile.
_SET_WEIGHT = 2048


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_weight: int = 1 << 21,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)`` for each id in documents ``(doc_id, text)``.

    Text is tokenised on ASCII whitespace, with A to Z lower-cased. A text with fewer than
    ``shingle_words`` words forms one shingle; a text with no words has none and matches nothing.
    Two documents are connected if their Jaccard similarity is at least ``threshold``, and
    ``component_id`` is the smallest id in the component. Shingles are compared by 64-bit hashes.

    Rows with a null id are dropped. For duplicate ids, the lexicographically greatest text is used.
    A task verifies about twice ``chunk_weight`` shingles at a time; this doesn't affect the result.

    Null text is treated as empty, long text is not truncated, and empty input returns no rows.
    Extra columns are ignored.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    bands = SizeBands(threshold)
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    with scratch.Workspace() as workspace:
        isolated_docs = workspace.save(
            _find_isolated_documents(texts, shingle_words, bands)
        )
        candidates = workspace.save(
            _with_shingle_sets(
                _filter_candidate_texts(texts, isolated_docs, workspace), shingle_words
            )
        )
        shingle_sets = workspace.save(
            candidates.where("n_shingles > 0")
            .groupBy("digest", "n_shingles", "shingles")
            .agg(F.min("doc_id").alias("node"), collect_salts("doc_id"))
        )
        groups = _build_candidate_groups(shingle_sets, bands, workspace)
        components = _find_connected_components(
            groups, shingle_sets, bands, chunk_weight, workspace
        )
        min_ids = with_group_aggregates(
            components, ["component"], {"least": F.min("node")}, "node"
        )
        component_lookup = shingle_sets.join(min_ids, "node", "left").select(
            "digest", "salts", F.coalesce("least", "node").alias("least")
        )
        members = join_salted(
            candidates.drop("shingles"), component_lookup, ["digest"], "doc_id", "left"
        )
        return scratch.materialize(
            members.unionByName(isolated_docs, allowMissingColumns=True).select(
                "doc_id",
                "n_shingles",
                F.coalesce("least", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_components`` cluster.

    All columns and null-id rows are preserved. Rows that share an id are kept or dropped together.
    """
    components = jaccard_components(docs, shingle_words, threshold)
    flag_col = tasks.unique_column_name(docs, "goes")
    duplicates = components.where("doc_id != component_id").select(
        "doc_id", F.lit(True).alias(flag_col)
    )
    flagged = tasks.attach_with_bloom_filter(
        docs, duplicates, {"doc_id": F.col("doc_id").cast("long")}
    )
    return flagged.where(F.isnull(flag_col)).drop(flag_col)


def _find_isolated_documents(
    texts: DataFrame, shingle_words: int, bands: SizeBands
) -> DataFrame:
    """Return documents with too many unique blocks to be similar to any other document."""

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            shingle_sets = ShingleSets.of_texts(batch["text"], shingle_words)
            for is_guest in (False, True):
                blocks = bands.blocks(shingle_sets, is_guest)
                row_indices = blocks.owner[~blocks.is_empty]
                # These rows dominate the join's shuffle, so the sign of size encodes the guest flag.
                yield {
                    "key": blocks.key[~blocks.is_empty],
                    "doc_id": batch["doc_id"].to_numpy()[row_indices],
                    "size": shingle_sets.sizes()[row_indices] * (-1 if is_guest else 1),
                }

    def filter_isolated(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            doc_ids, sizes, home_counts, guest_counts = (
                column.to_numpy() for column in batch.columns
            )
            is_isolated = (home_counts >= bands.needed(sizes, False)) & (
                guest_counts >= bands.needed(sizes, True)
            )
            yield {"doc_id": doc_ids[is_isolated], "n_shingles": sizes[is_isolated]}

    signed_size = F.col("size").cast("long")
    unique_block_counts = (
        tasks.map_slices(texts, emit_blocks, "key BIGINT, doc_id BIGINT, size INT")
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("size").alias("size"),
            F.count("*").alias("n"),
        )
        .where("n = 1")
        .groupBy("doc_id")
        .agg(
            F.max(F.abs(signed_size)),
            F.count_if(signed_size > 0),
            F.count_if(signed_size < 0),
        )
        .toDF("doc_id", "size", "at_home", "as_guest")
    )
    duplicate_ids = texts.groupBy("doc_id").count().where("count > 1")
    eligible_counts = unique_block_counts.join(duplicate_ids, "doc_id", "anti")
    return tasks.map_slices(
        eligible_counts, filter_isolated, "doc_id BIGINT, n_shingles BIGINT"
    )


def _filter_candidate_texts(
    texts: DataFrame, isolated_docs: DataFrame, workspace: scratch.Workspace
) -> DataFrame:
    """Return texts that may have a match, filtering by id first to avoid shuffling the rest."""
    ids = texts.select("doc_id", F.lit(True).alias("is_open")).distinct()
    candidate_ids = workspace.save(
        ids.join(tasks.never_broadcast(isolated_docs), "doc_id", "anti")
    )
    return tasks.attach_with_bloom_filter(
        texts, candidate_ids, {"doc_id": F.col("doc_id")}
    ).where("is_open")


def _with_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(text_batch: pa.Array) -> tasks.Columns:
        shingle_sets = ShingleSets.of_texts(text_batch, shingle_words)
        return {"n_shingles": shingle_sets.sizes(), "shingles": shingle_sets.packed()}

    deduplicated = texts.groupBy("doc_id").agg(F.max("text").alias("text"))
    shingled = tasks.annotate(
        deduplicated, "text", compute_shingles, "n_shingles BIGINT, shingles BINARY"
    )
    return shingled.drop("text").withColumn("digest", F.unhex(F.sha2("shingles", 256)))


def _build_candidate_groups(
    shingle_sets: DataFrame, bands: SizeBands, workspace: scratch.Workspace
) -> DataFrame:
    """Return rows ``(group, node, weight)`` such that any two similar sets share a group."""

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            batch_sets = ShingleSets.unpacked(batch["shingles"])
            for is_guest in (False, True):
                row_indices, keys, _ = bands.blocks(batch_sets, is_guest)
                yield {
                    "key": keys,
                    "node": batch["node"].to_numpy()[row_indices],
                    "guest": np.full(len(keys), is_guest),
                    "needed": bands.needed(batch_sets.sizes(), is_guest)[row_indices],
                }

    schema = "key BIGINT, node BIGINT, guest BOOLEAN, needed INT"
    blocks = workspace.save(
        tasks.map_slices(shingle_sets.select("node", "shingles"), emit_blocks, schema)
    )
    aggregates = {"holders": F.count("*"), "first_holder": F.min("node")}
    # Blocks are ranked in a global order, so two similar sets both select their first shared block.
    rarity_rank = F.row_number().over(
        Window.partitionBy("node", "guest").orderBy("holders", "key")
    )
    prefix_blocks = workspace.save(
        with_group_aggregates(blocks, ["key"], aggregates, "node")
        .repartition("node")
        .withColumn("rarity", rarity_rank)
        .where("rarity <= needed AND holders > 1")
        .select(
            "key",
            "node",
            F.min("first_holder").over(Window.partitionBy("node")).alias("kin"),
        )
    )
    workspace.release(blocks)
    # Near-duplicates share many blocks. Grouping by smallest neighbour id (kin) merges those blocks.
    grouped_blocks = with_group_aggregates(
        prefix_blocks, ["key"], {"group": F.min("kin")}, "node", min_rows=2
    )
    weights = shingle_sets.select(
        "node", (F.col("n_shingles") + _SET_WEIGHT).alias("weight")
    )
    return workspace.save(
        grouped_blocks.select("group", "node").distinct().join(weights, "node")
    )


def _find_connected_components(
    groups: DataFrame,
    shingle_sets: DataFrame,
    bands: SizeBands,
    chunk_weight: int,
    workspace: scratch.Workspace,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has at least one edge.

    Each group is hash-partitioned into chunks. Comparing adjacent chunks connects most of a large
    group, so only sets outside its largest component then need to be compared with every chunk.
    """

    def count_chunks(weight: Column) -> Column:
        return F.ceil(weight / chunk_weight)

    def assign_chunk(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    sized_groups = with_group_aggregates(
        groups, ["group"], {"chunks": count_chunks(F.sum("weight"))}, "node"
    )
    sized_groups = workspace.save(sized_groups)
    chunk_id = assign_chunk("chunks")
    ring_tile_id = F.explode(
        F.array_distinct(F.array(chunk_id, (chunk_id + 1) % F.col("chunks")))
    ).alias("tile")
    tiles = sized_groups.select(
        "group", ring_tile_id, "node", F.col("node").alias("label")
    )
    components = connected_components(_verify_candidates(tiles, shingle_sets, bands))
    # With three or fewer chunks, all are adjacent in the ring and have already been compared.
    large_groups = sized_groups.where("chunks > 3")
    if large_groups.isEmpty():
        return components

    members = workspace.save(
        large_groups.join(components, "node", "left").withColumn(
            "label", F.coalesce("component", "node")
        )
    )
    disconnected_groups = (
        members.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"), collect_salts("node"))
        .groupBy("group")
        .agg(
            F.max(F.struct("weight", "label"))["label"].alias("core"),
            count_chunks(F.max("weight")).alias("inner"),
            count_chunks(F.sum("weight") - F.max("weight")).alias("outer"),
            merge_salts(),
        )
        .where(F.col("outer") > 0)
    )
    in_largest = F.col("label") == F.col("core")
    outer_chunks = F.col("outer")
    chunk_id = F.when(in_largest, outer_chunks + assign_chunk("inner")).otherwise(
        assign_chunk("outer")
    )
    paired_chunk_ids = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_chunks).otherwise(outer_chunks + F.col("inner")) - 1,
    )
    tile_id = F.least(chunk_id, "partner") * (
        outer_chunks + F.col("inner")
    ) + F.greatest(chunk_id, "partner")
    tiles = (
        join_salted(members, disconnected_groups, ["group"], "node")
        .withColumn("partner", F.explode(paired_chunk_ids))
        .select("group", tile_id.alias("tile"), "node", "label")
    )
    return connected_components(
        _verify_candidates(tiles, shingle_sets, bands).union(components)
    )


def _verify_candidates(
    tiles: DataFrame, shingle_sets: DataFrame, bands: SizeBands
) -> DataFrame:
    """Return edges ``(a, b)`` between the labels of similar sets in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        # Edge selection depends on row order, so sort to keep task retries deterministic.
        tile = tile.sort_by("node")
        tile_sets = ShingleSets.unpacked(tile["shingles"].combine_chunks())
        edges = list(find_spanning_edges(tile_sets, tile["label"].to_numpy(), bands))
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )

    # Repartition explicitly, or Spark may colocate a group's tiles or size tasks by their small input.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shingles = shingle_sets.select("node", "shingles")
    joined = tiles.join(shingles, "node").repartition(num_partitions, "group", "tile")
    return joined.groupBy("group", "tile").applyInArrow(
        verify_tile, "a BIGINT, b BIGINT"
    )
