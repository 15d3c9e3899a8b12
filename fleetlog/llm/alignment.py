"""Token alignment between two tokenizers, for cross-tokenizer distillation.

Both tokenizers encode the same bytes. Given their token-byte incidence matrices A and B, the
entries of ``A @ B.T`` are the *overlap links*: token pairs and the number of bytes they share.
Shared token boundaries split a text into *groups*, and the product of the token-group incidence
matrices gives the *group links*. Each task computes these products on many concatenated texts.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, cached_property, partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlog.llm import arrays, tasks
from fleetlog.llm.csr import Csr
from fleetlog.llm.tokens import Tokenizer, Tokens, with_leading_space
from fleetlog.sources import scratch

# Matrices have one entry per byte of text, and multiply fastest when they fit in the CPU cache.
_SLICE_BYTES = 1 << 17
_SLICES_PER_BATCH = 32
_LINKS_PER_BATCH = 1 << 18
_KEY_SCHEMA = "row_id BIGINT, doc_id BIGINT"
_LINK_SCHEMA = f"{_KEY_SCHEMA}, a_position INT, b_position INT, a_id INT, b_id INT"
# Separator after an id in ``groups``: within a side, after side A, after side B, at the end.
_SEPARATORS = (",", "|", ";", "")


class TokenAlignment:
    """Alignment of tokenizers ``a`` and ``b`` over ``(doc_id, text)`` documents.

    Each text is encoded once in full, with a leading space and special tokens as plain text. The
    ids are materialized to shared storage, and each result is computed without shuffling them.

    A text has no tokens and all-zero counts if it is null or empty, or does not round-trip through
    both tokenizers. Invalid UTF-8 is replaced with U+FFFD. Each row is a separate document
    identified by ``row_id``, regardless of ``doc_id``; rows are not deduplicated. Empty input
    produces no rows, and other columns are ignored.
    """

    def __init__(self, docs: DataFrame, a: Tokenizer, b: Tokenizer) -> None:
        self._tokenizers = docs.sparkSession.sparkContext.broadcast((a, b))
        self._b_size = len(b.lengths)
        encoded = tasks.annotate(
            docs.select(F.col("doc_id").cast("long"), "text"),
            F.make_valid_utf8("text"),
            partial(_encode_both, self._tokenizers),
            "a BINARY, b BINARY",
        )
        row_id = F.monotonically_increasing_id().alias("row_id")
        self._encoded = scratch.materialize(encoded.select(row_id, "doc_id", "a", "b"))

    def tokens(self) -> DataFrame:
        """Return each document's ``a_ids`` and ``b_ids``, which link positions index into."""
        unpack = partial(_to_token_lists, self._tokenizers)
        schema = f"{_KEY_SCHEMA}, a_ids ARRAY<INT>, b_ids ARRAY<INT>"
        return tasks.map_slices(self._encoded, partial(map, unpack), schema)

    def overlap_links(self) -> DataFrame:
        """Return each overlapping token pair's zero-based positions, ids and shared ``n_bytes``."""
        return self._map(_Slice.overlap_links, f"{_LINK_SCHEMA}, n_bytes INT")

    def group_links(self) -> DataFrame:
        """Return one row per token pair within a group. ``groups`` gives the count in advance."""
        return self._map(_Slice.group_links, _LINK_SCHEMA)

    def groups(self) -> DataFrame:
        """Return ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``n_group_links`` per document.

        A ``groups`` column also lists each group's A and B ids in order: ``a1,a2|b1;a3|b2,b3``.
        """
        count_fields = "n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, n_group_links BIGINT"
        return self._map(
            _Slice.described, f"{_KEY_SCHEMA}, {count_fields}, groups STRING"
        )

    def pair_counts(self) -> DataFrame:
        """Return the corpus-wide ``count`` of overlap links for each linked ``(a_id, b_id)`` pair.

        ``is_best`` flags the most frequent pair for each ``b_id``, including ties.
        """
        return self._pairs.drop("pair")

    def agreement(self, max_broadcast_pairs: int = 1_000_000) -> DataFrame:
        """Return each document's number of best-pair links and sum of pair counts over all links.

        The output columns are ``n_best`` and ``count_sum``. The top ``max_broadcast_pairs`` pairs
        are broadcast. Only links of rarer pairs are joined to their counts, which avoids hot keys.
        """
        top_pairs = self._pairs.orderBy(F.desc("count"), "pair").limit(
            max_broadcast_pairs
        )
        packed = (F.col("count") * 2 + F.col("is_best").cast("int")).alias("ranked")
        pairs, stats = (
            column.to_numpy() for column in top_pairs.select("pair", packed).toArrow()
        )
        lookup = top_pairs.sparkSession.sparkContext.broadcast(
            arrays.IntMap(pairs, stats, 0)
        )
        schema = (
            f"{_KEY_SCHEMA}, n_best BIGINT, count_sum BIGINT, rare_pairs ARRAY<BIGINT>"
        )
        scored = self._map(lambda part: part.scored(lookup.value), schema)
        if len(pairs) < max_broadcast_pairs:
            return scored.drop("rare_pairs")

        scored = scratch.materialize(scored)
        rare_links = scored.select(
            "row_id", "doc_id", F.explode("rare_pairs").alias("pair")
        )
        rare_counts = rare_links.join(tasks.never_broadcast(self._pairs), "pair")
        return (
            scored.drop("rare_pairs")
            .union(
                rare_counts.select(
                    "row_id", "doc_id", F.col("is_best").cast("long"), "count"
                )
            )
            .groupBy("row_id", "doc_id")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
        )

    @cached_property
    def _pairs(self) -> DataFrame:
        partial_counts = self._map_partitions(_count_pairs, "pair BIGINT, count BIGINT")
        # Each window partition has at most one row per id in A's vocabulary.
        max_count = F.max("count").over(Window.partitionBy("b_id"))
        return scratch.materialize(
            partial_counts.groupBy("pair")
            .agg(F.sum("count").alias("count"))
            .select(
                "pair",
                F.expr(f"pair DIV {self._b_size}").cast("int").alias("a_id"),
                (F.col("pair") % self._b_size).cast("int").alias("b_id"),
                "count",
            )
            .withColumn("is_best", F.col("count") == max_count)
        )

    def _map(self, func: Callable, schema: str) -> DataFrame:
        return self._map_partitions(
            lambda parts: chain.from_iterable(map(func, parts)), schema
        )

    def _map_partitions(self, func: Callable, schema: str) -> DataFrame:
        tokenizers = self._tokenizers

        def process_partition(
            parts: Iterator[pa.RecordBatch],
        ) -> Iterable[tasks.Columns]:
            return func(_Slice(part, *tokenizers.value) for part in parts)

        return tasks.map_slices(self._encoded, process_partition, schema, _SLICE_BYTES)


def _encode_both(tokenizers: Broadcast, texts: pa.Array) -> tasks.Columns:
    prefixed = with_leading_space(texts)
    encodings = [
        tok.encode(texts if tok.adds_space else prefixed) for tok in tokenizers.value
    ]
    is_valid = np.diff(arrays.flatten(texts)[1]) > 0
    for tokenizer, tokens in zip(tokenizers.value, encodings, strict=True):
        is_valid &= pc.equal(tokenizer.decode(tokens), prefixed).to_numpy(
            zero_copy_only=False
        )
    packed = {}
    for name, tokenizer, tokens in zip("ab", tokenizers.value, encodings, strict=True):
        ids, offsets = tokens.only(is_valid)
        packed[name] = arrays.binary_array(
            ids.astype(_token_id_dtype(tokenizer)), offsets
        )
    return packed


def _token_id_dtype(tokenizer: Tokenizer) -> np.dtype:
    return np.min_scalar_type(len(tokenizer.lengths) - 1)


def _unpack_tokens(packed: pa.Array, tokenizer: Tokenizer) -> Tokens:
    data, offsets = arrays.flatten(packed)
    id_dtype = _token_id_dtype(tokenizer)
    return Tokens(data.view(id_dtype).astype(np.int64), offsets // id_dtype.itemsize)


def _to_token_lists(tokenizers: Broadcast, part: pa.RecordBatch) -> tasks.Columns:
    sides = zip("ab", tokenizers.value, strict=True)
    ids = {
        f"{side}_ids": arrays.list_array(*_unpack_tokens(part[side], tok))
        for side, tok in sides
    }
    return {"row_id": part["row_id"], "doc_id": part["doc_id"]} | ids


def _count_pairs(parts: Iterator["_Slice"]) -> Iterator[tasks.Columns]:
    """Pre-aggregate counts map-side, emitting each pair once per batch of millions of links."""
    while batch := [part.pairs() for part in islice(parts, _SLICES_PER_BATCH)]:
        pairs, counts = np.unique(np.concatenate(batch), return_counts=True)
        yield {"pair": pairs, "count": counts}


@cache
def _build_id_strings(count: int) -> pa.Array:
    """Build a lookup table of every decimal id below ``count`` followed by each separator."""
    return pa.array(
        [f"{token_id}{sep}" for token_id in range(count) for sep in _SEPARATORS]
    )


class _Slice:
    """Both tokenizations of a slice of documents, and their byte overlap matrix."""

    def __init__(self, part: pa.RecordBatch, a: Tokenizer, b: Tokenizer) -> None:
        self._keys = {name: part[name] for name in ("row_id", "doc_id")}
        self._a = _unpack_tokens(part["a"], a)
        self._b = _unpack_tokens(part["b"], b)
        self._sizes = len(a.lengths), len(b.lengths)
        a_bytes = Csr.of_runs(a.lengths[self._a.ids])
        b_bytes = Csr.of_runs(b.lengths[self._b.ids])
        self._overlap = a_bytes @ b_bytes.transposed()
        self._link_offsets = self._overlap.offsets[self._a.offsets]

    def pairs(self) -> np.ndarray:
        """Pack the two token ids of each overlap link into a single integer key."""
        a_ids = np.repeat(self._a.ids, np.diff(self._overlap.offsets))
        return a_ids * self._sizes[1] + self._b.ids[self._overlap.columns]

    def overlap_links(self) -> Iterator[tasks.Columns]:
        yield self._links(self._overlap, 0) | {"n_bytes": self._overlap.values}

    def group_links(self) -> Iterator[tasks.Columns]:
        a_members, b_members = self._members()
        for first_row, block in a_members.transposed().product_blocks(
            b_members, _LINKS_PER_BATCH
        ):
            yield self._links(block, first_row)

    def described(self) -> Iterator[tasks.Columns]:
        a_members, b_members = self._members()
        # Each token belongs to one group, so every term of the product is a distinct group link.
        group_link_offsets = a_members.transposed().terms_before(b_members)
        yield self._keys | {
            "n_a": self._a.counts,
            "n_b": self._b.counts,
            "n_groups": np.diff(np.searchsorted(a_members.offsets, self._a.offsets)),
            "n_links": np.diff(self._link_offsets),
            "n_group_links": np.diff(group_link_offsets[self._a.offsets]),
            "groups": self._spelled(a_members, b_members),
        }

    def scored(self, lookup: arrays.IntMap) -> Iterator[tasks.Columns]:
        """Score each document's links. ``lookup`` maps a pair to ``2 * count + is_best``."""
        pairs = self.pairs()
        stats = lookup[pairs]
        misses = np.flatnonzero(stats == 0)
        yield self._keys | {
            "n_best": np.diff(arrays.lengths_to_offsets(stats & 1)[self._link_offsets]),
            "count_sum": np.diff(
                arrays.lengths_to_offsets(stats >> 1)[self._link_offsets]
            ),
            "rare_pairs": arrays.list_array(
                pairs[misses], np.searchsorted(misses, self._link_offsets)
            ),
        }

    def _members(self) -> tuple[Csr, Csr]:
        """Return the group-token incidence matrices for A and B."""
        # An A token starts a new group unless it overlaps the same B token as its predecessor.
        is_start = arrays.run_start_mask(self._overlap.columns)[
            self._overlap.offsets[:-1]
        ]
        a_members = Csr.of_runs(np.diff(np.flatnonzero(is_start), append=len(is_start)))
        return a_members, a_members @ self._overlap

    def _links(self, matrix: Csr, first_row: int) -> tasks.Columns:
        a_idx = matrix.rows() + first_row
        b_idx = matrix.columns
        doc_idx = np.searchsorted(self._a.offsets, a_idx, "right") - 1
        return {name: key.take(doc_idx) for name, key in self._keys.items()} | {
            "a_position": a_idx - self._a.offsets[doc_idx],
            "b_position": b_idx - self._b.offsets[doc_idx],
            "a_id": self._a.ids[a_idx],
            "b_id": self._b.ids[b_idx],
        }

    def _spelled(self, a_members: Csr, b_members: Csr) -> pa.Array:
        a_positions = a_members.columns + b_members.offsets[a_members.rows()]
        b_positions = b_members.columns + a_members.offsets[b_members.rows() + 1]
        offsets = self._a.offsets + self._b.offsets
        ids, separators = np.zeros((2, offsets[-1]), np.int32)
        ids[a_positions], ids[b_positions] = self._a.ids, self._b.ids
        separators[a_positions[a_members.offsets[1:] - 1]] = _SEPARATORS.index("|")
        separators[b_positions[b_members.offsets[1:] - 1]] = _SEPARATORS.index(";")
        separators[offsets[offsets > 0] - 1] = _SEPARATORS.index("")
        id_strings = _build_id_strings(max(self._sizes)).take(
            ids * len(_SEPARATORS) + separators
        )
        data, byte_offsets = arrays.flatten(id_strings)
        return arrays.binary_array(data, byte_offsets[offsets])
