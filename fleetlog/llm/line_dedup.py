"""Remove boilerplate lines shared by many documents, such as licences and navigation.

Most lines are unique. A pair of Bloom filters rules out nearly all of those, so only candidate
duplicates are shuffled. Candidates are counted by text, so a false positive never removes a line.
Only documents with lines to drop are then joined to the results; the rest are not shuffled.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import arrays, tasks
from fleetlog.llm.bloom import Layout, DuplicateBloomFilters, build_sparse_filters
from fleetlog.operators.salting import with_group_aggregates
from fleetlog.sources import scratch

# Per-task filters are merged in segments, each of which is folded to this many 64-bit words.
_SEGMENT_WORDS = 2048
# Each task flushes its filters after this many text slices to limit memory usage.
_SLICES_PER_BATCH = 32
_TEXT_EXPR = "coalesce(text, '')"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text`` to documents ``(doc_id, text)``.

    Text is split on line feeds; null or empty text has one empty line. A line's deduplication key
    is the line trimmed of ASCII whitespace, with A to Z lower-cased. If a key has at least
    ``min_chars`` code points and occurs in at least ``min_documents`` documents, its lines are
    dropped from all but the one with the smallest (``keep="first"``) or largest (``"last"``) id.

    Duplicate rows count as one document and get the same result, and rows tied for the selected id
    all keep their lines. A row with a null id is counted, but selected only if no document with the
    key has an id. ``max_filter_bytes`` caps the broadcast; it affects shuffle size, not the result.

    Long text is not truncated, and empty input returns no rows. Existing columns are preserved,
    except that those with the same name as an added column are overwritten.
    """
    if min_documents < 2:
        raise ValueError("min_documents must be at least 2")
    retained_id = {"first": F.min, "last": F.max}[keep]("own_id")
    join_keys = tasks.document_keys()
    texts = docs.select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        F.col("doc_id").cast("long").alias("own_id"),
        F.expr(_TEXT_EXPR).alias("text"),
    )
    layout = Layout.sized_for(_max_key_count(texts, min_chars), max_filter_bytes)
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(
        _build_duplicate_filter(texts, min_chars, layout)
    )
    with scratch.materialized(
        _find_duplicate_candidates(
            texts, min_chars, layout, broadcast_filter
        ).distinct()
    ) as candidates:
        broadcast_filter.destroy()
        duplicates = with_group_aggregates(
            candidates,
            ["key"],
            {"keeper": retained_id},
            spread_by="doc_id",
            min_rows=min_documents,
        )
        lines_to_drop = scratch.materialize(
            duplicates.where(~F.col("own_id").eqNullSafe(F.col("keeper")))
            .groupBy(*join_keys)
            .agg(F.flatten(F.collect_list("line_numbers")))
        )
    dropped_col, lines_col = (
        tasks.unique_column_name(docs, name) for name in ("dropped", "lines")
    )
    joined = tasks.attach_with_bloom_filter(
        docs, lines_to_drop.toDF(*join_keys, dropped_col), join_keys
    )
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    kept_text = F.array_join(
        F.transform(kept_indices, lambda i: F.col(lines_col)[i]), "\n"
    )
    output_columns = {
        "n_lines": F.size(lines_col).cast("long"),
        "n_dropped": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long"),
        "kept_text": F.coalesce(kept_text, F.expr(_TEXT_EXPR)),
    }
    with_lines = joined.withColumn(lines_col, F.split(F.expr(_TEXT_EXPR), "\n"))
    return with_lines.withColumns(output_columns).drop(dropped_col, lines_col)


class _LineKeys(NamedTuple):
    """Line keys that meet the minimum length, with their row indices and 0-based line numbers."""

    text: pa.Array
    hash: np.ndarray
    row: np.ndarray
    line_number: np.ndarray


def _extract_line_keys(texts: pa.Array, min_chars: int) -> _LineKeys:
    lines = pc.split_pattern(texts, "\n")
    row_indices, line_numbers = arrays.enumerate_runs(lines.value_lengths().to_numpy())
    stripped = pc.ascii_trim(lines.flatten(), arrays.WHITESPACE)
    long_enough = pc.utf8_length(stripped).to_numpy() >= min_chars
    keys = pc.ascii_lower(stripped.filter(long_enough))
    data, offsets = arrays.flatten(keys)
    hashes = arrays.hash_ranges(data, offsets[:-1], offsets[1:])
    return _LineKeys(keys, hashes, row_indices[long_enough], line_numbers[long_enough])


def _max_key_count(texts: DataFrame, min_chars: int) -> int:
    """Return an upper bound on the number of lines with at least ``min_chars`` characters."""
    num_bytes = F.octet_length("text")
    num_lines = num_bytes - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    return (
        texts.agg(
            F.sum(F.least(num_lines, F.floor((num_bytes + 1) / (min_chars + 1))))
        ).first()[0]
        or 0
    )


def _build_duplicate_filter(
    texts: DataFrame, min_chars: int, layout: Layout
) -> np.ndarray:
    """Build a folded Bloom filter containing every duplicate key, returned as 64-bit words.

    The unfolded filter pair is never fully materialized: tasks emit only the words they set, and
    merge one segment at a time.
    """
    segment_words = _SEGMENT_WORDS * layout.layers

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        hashes = (
            _extract_line_keys(batch["text"], min_chars).hash for batch in batches
        )
        while chunk := list(islice(hashes, _SLICES_PER_BATCH)):
            word_indices, seen_once, seen_twice = build_sparse_filters(
                *layout.locate(np.concatenate(chunk))
            )
            segment_ids, word_offsets = np.divmod(word_indices, segment_words)
            boundaries = np.append(
                np.flatnonzero(arrays.run_start_mask(segment_ids)), len(word_indices)
            )
            yield {
                "segment": segment_ids[boundaries[:-1]],
                "word": arrays.binary_array(word_offsets.astype(np.uint32), boundaries),
                "once": arrays.binary_array(seen_once, boundaries),
                "twice": arrays.binary_array(seen_twice, boundaries),
            }

    def merge_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for segment_id, segment_rows in groupby(rows, itemgetter(0)):
            filters = DuplicateBloomFilters(segment_words)
            for _, offset_buffer, *filter_buffers in segment_rows:
                seen_once, seen_twice = (
                    np.frombuffer(buffer, np.uint64) for buffer in filter_buffers
                )
                filters.merge(
                    np.frombuffer(offset_buffer, np.uint32), seen_once, seen_twice
                )
            yield {
                "segment": [segment_id],
                "twice": [layout.fold(filters.twice).tobytes()],
            }

    partial_filters = tasks.map_slices(
        texts.select("text"),
        build_partial_filters,
        "segment INT, word BINARY, once BINARY, twice BINARY",
    )
    by_segment = partial_filters.repartition("segment").sortWithinPartitions("segment")
    segments = tasks.map_slices(
        by_segment, merge_partial_filters, "segment INT, twice BINARY"
    )
    merged_filter = np.zeros(
        (layout.words // _SEGMENT_WORDS + 1, _SEGMENT_WORDS), np.uint64
    )
    for segment_id, buffer in segments.collect():
        merged_filter[segment_id] = np.frombuffer(buffer, np.uint64)
    return merged_filter.ravel()


def _find_duplicate_candidates(
    texts: DataFrame, min_chars: int, layout: Layout, broadcast_filter: Broadcast
) -> DataFrame:
    """Return one row per document and key that matches the Bloom filter, with its line numbers."""

    def probe_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            keys = _extract_line_keys(batch["text"], min_chars)
            lines = pa.table(
                {"row": keys.row, "key": keys.text, "line": keys.line_number}
            )
            matches = lines.filter(layout.holds(broadcast_filter.value, keys.hash))
            grouped = matches.group_by(["row", "key"], use_threads=False).aggregate(
                [("line", "list")]
            )
            for match_batch in grouped.to_batches():
                doc_columns = {
                    name: batch[name].take(match_batch["row"])
                    for name in batch.column_names[:-1]
                }
                yield doc_columns | {
                    "key": match_batch["key"],
                    "line_numbers": match_batch["line_list"],
                }

    schema = (
        "doc_id BIGINT, version INT, own_id BIGINT, key STRING, line_numbers ARRAY<INT>"
    )
    return tasks.map_slices(texts, probe_filter, schema)
