"""Detect and remove benchmark passages in training documents.

Each task indexes its documents in shards and searches each FM-index for every benchmark window, so
the corpus is never shuffled. Words are compared by their bytes, not by hashes.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import arrays, tasks
from fleetlog.llm.fm_index import FMIndex
from fleetlog.llm.spans import remove_spans
from fleetlog.sources import scratch

_SHARD_BYTES = 4 << 20
_SHARD_WORDS = 1 << 20
_SPAN_TYPE = "STRUCT<start: BIGINT, end: BIGINT, first_word: BIGINT, end_word: BIGINT>"
_MATCHES_SCHEMA = f"n_words BIGINT, spans ARRAY<{_SPAN_TYPE}>, item_ids ARRAY<STRING>"


def find_benchmark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_block_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``clean_text`` to documents.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Each
    benchmark item ``(item_id, text)`` is split into sliding windows of ``window`` words. A shorter
    item forms a single window, and an item without words forms none. A word in ``text`` is a hit if
    a matching window covers it. ``spans`` holds the merged runs of hits as UTF-8 byte offsets and
    word indices, and ``clean_text`` is the text with those spans removed. ``item_ids`` holds the
    distinct ids of matched items, sorted as strings. Items with a null id match but are not listed.

    Rows are evaluated independently, so duplicates get the same result. The benchmark is broadcast
    in blocks of ``max_block_bytes`` of text (or one oversized item), with one pass over ``docs``
    per block. For blocks after the first, only the matches are materialized, and only the matching
    documents are joined to them.

    Null text is treated as empty, long text is not truncated, and empty input returns no rows.
    Existing columns are preserved unless an output column has the same name. An empty benchmark
    produces no matches.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.where(F.col("text").isNotNull()).select(
        F.col("item_id").cast("string"), "text"
    )
    blocks = tasks.collect_blocks(
        items.distinct(), F.octet_length("text"), max_block_bytes
    )
    annotated = _search_benchmark_blocks(docs, blocks, window)
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    clean_bytes = remove_spans(
        F.coalesce("text", F.lit("")).cast("binary"), F.col("spans")
    )
    return annotated.withColumns(
        {
            "item_ids": F.sort_array("item_ids"),
            "n_hit": n_hit,
            "clean_text": clean_bytes.cast("string"),
        }
    )


class _Windows(NamedTuple):
    """Windows of one benchmark block. Each is a range of ``words``, which index ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Windows":
        words = arrays.split_words(
            items["text"].combine_chunks(), arrays.NOT_ALPHANUMERIC
        )
        encoded = words.spelled().dictionary_encode()
        word_counts = np.diff(words.first)
        item_idx, offsets = arrays.enumerate_runs(
            np.maximum(word_counts - window + 1, word_counts > 0)
        )
        starts = words.first[item_idx] + offsets
        ends = starts + np.minimum(word_counts, window)[item_idx]
        item_ids = items["item_id"].to_pylist()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            starts,
            ends,
            item_idx,
            item_ids,
        )


def _search_benchmark_blocks(
    docs: DataFrame, blocks: Iterator[pa.Table], window: int
) -> DataFrame:
    first_block = next(blocks)
    join_keys = tasks.document_keys()
    extra_col = tasks.unique_column_name(docs, "more")
    keyed = docs.select(*(expr.alias(name) for name, expr in join_keys.items()), "text")
    matches = (
        _search_benchmark_items(keyed, block, window).where("size(spans) > 0")
        for block in blocks
    )
    extra_matches = [
        scratch.materialize(df.select(*join_keys, "spans", "item_ids"))
        for df in matches
    ]
    if not extra_matches:
        return _search_benchmark_items(docs, first_block, window)

    agg_exprs = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    aggregated = (
        reduce(DataFrame.union, extra_matches)
        .groupBy(*join_keys)
        .agg(F.struct(*agg_exprs).alias(extra_col))
    )
    joined = tasks.attach_with_bloom_filter(
        docs, scratch.materialize(aggregated), join_keys
    )
    annotated = _search_benchmark_items(joined, first_block, window)
    merged_cols = {
        "spans": _merge_spans(F.concat(F.col(extra_col)["spans"], "spans")),
        "item_ids": F.array_union(F.col(extra_col)["item_ids"], "item_ids"),
    }
    return annotated.withColumns(
        {name: F.coalesce(expr, name) for name, expr in merged_cols.items()}
    ).drop(extra_col)


def _search_benchmark_items(docs: DataFrame, items: pa.Table, window: int) -> DataFrame:
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(
        _Windows.of(items, window)
    )

    def search(texts: pa.Array) -> tasks.Columns:
        return _search_shard(texts, broadcast_windows.value, window)

    return tasks.annotate(docs, "text", search, _MATCHES_SCHEMA, _SHARD_BYTES)


def _search_shard(texts: pa.Array, windows: _Windows, window: int) -> tasks.Columns:
    words = arrays.split_words(texts, arrays.NOT_ALPHANUMERIC)
    # Encode the benchmark vocabulary first so its word ids are the same in every shard.
    # Symbol 1 is the document separator and never appears in a window.
    encoded = pa.concat_arrays(
        [windows.vocabulary, words.spelled()]
    ).dictionary_encode()
    symbols = encoded.indices.to_numpy()[len(windows.vocabulary) :] + 2
    symbols = np.insert(symbols, words.first[1:], 1)
    doc_offsets = words.first + np.arange(len(words.first))

    match_starts, match_ends = [], []
    item_ids = [set() for _ in range(len(texts))]
    # Split long input across several indexes, overlapping them so no window is missed.
    for offset in range(0, len(symbols), _SHARD_WORDS):
        index = FMIndex(symbols[offset : offset + _SHARD_WORDS + window - 1])
        phrase_idx, starts, lengths, items_by_phrase = _find_occurrences(index, windows)
        match_starts.append(starts + offset)
        match_ends.append(starts + offset + lengths)
        doc_idx = np.searchsorted(doc_offsets, starts + offset, "right") - 1
        for pair_key in np.unique(phrase_idx * len(texts) + doc_idx).tolist():
            item_ids[pair_key % len(texts)] |= items_by_phrase[pair_key // len(texts)]

    spans = [[] for _ in range(len(texts))]
    ranges = arrays.merge_ranges(
        np.concatenate(match_starts), np.concatenate(match_ends), touching=True
    )
    for doc_idx, *bounds in zip(
        np.searchsorted(doc_offsets, ranges[0], "right") - 1, *ranges, strict=True
    ):
        start, end = (position - doc_idx for position in bounds)
        byte_offset = words.text_offsets[doc_idx]
        word_offset = words.first[doc_idx]
        byte_range = (
            words.starts[start] - byte_offset,
            words.ends[end - 1] - byte_offset,
        )
        spans[doc_idx].append((*byte_range, start - word_offset, end - word_offset))
    return {
        "n_words": np.diff(words.first),
        "spans": spans,
        "item_ids": list(map(list, item_ids)),
    }


def _find_occurrences(index: FMIndex, windows: _Windows) -> tuple:
    """Return the phrase index, start and length of each occurrence, and the item ids per phrase.

    Identical windows are deduplicated into one phrase, which is located only once.
    """
    ranges = index.search(windows.words + 2, windows.starts, windows.ends)
    matched = np.flatnonzero(ranges[:, 0] < ranges[:, 1])
    phrase_keys = np.column_stack(
        [ranges[matched], (windows.ends - windows.starts)[matched]]
    )
    phrases, inverse = np.unique(phrase_keys, axis=0, return_inverse=True)
    items_by_phrase = [set() for _ in range(len(phrases))]
    for phrase_idx, item_idx in zip(
        inverse.ravel().tolist(), windows.item[matched].tolist(), strict=True
    ):
        if windows.item_ids[item_idx] is not None:
            items_by_phrase[phrase_idx].add(windows.item_ids[item_idx])
    start_rows, end_rows, lengths = phrases.T
    phrase_idx, offsets = arrays.enumerate_runs(end_rows - start_rows)
    return (
        phrase_idx,
        index.locate(start_rows[phrase_idx] + offsets),
        lengths[phrase_idx],
        items_by_phrase,
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans from different benchmark blocks."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field in ("end", "end_word"):
            extended = extended.withField(field, F.greatest(last[field], span[field]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        appended = F.array_append(acc, span)
        return F.when(span.first_word <= last.end_word, merged).otherwise(appended)

    return F.aggregate(
        F.sort_array(spans), F.array().cast(f"ARRAY<{_SPAN_TYPE}>"), merge_span
    )
