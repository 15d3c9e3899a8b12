"""Removes long substrings that occur more than once anywhere in a corpus.

A suffix array only finds duplicates within one task's text, so the text is partitioned by content.
Each window (a substring of the target length) is keyed by its anchor, or minimizer: the minimum
hash of its k-grams. Equal windows have equal anchors, and adjacent windows usually share one, so a
run of them is shuffled as a single segment. A segment with a unique anchor contains no duplicate
and skips the shuffle. All segments of an anchor go to one shard, whose suffix array is built
blockwise.

A passage that many documents share but continue differently skews its anchor, giving it too many
segments for one shard. These are split across as many shards as needed. Each is sorted separately,
and shards are compared by a 128-bit digest per distinct window, so the text is not copied again.

The search reports unique windows rather than duplicates. A unique window has a single location, so
the data can be deduplicated before each shuffle without tracking where the duplicates came from.
"""

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlog.llm import arrays, packed, tasks
from fleetlog.llm.spans import remove_spans
from fleetlog.llm.suffixes import BlockwiseSorter
from fleetlog.operators.salting import join_salted, collect_salts
from fleetlog.sources import scratch

# Longer texts are split into overlapping passages with this many windows each.
_PASSAGE_WINDOWS = 1 << 16
_SLICE_BYTES = 1 << 18
# A passage's location: its document keys and byte offset. Never read for merged duplicates.
_LOCATION_COLUMNS = ("doc_id", "version", "origin")
_LOCATION_SCHEMA = "doc_id BIGINT, version INT, origin INT"
_RUNS_SCHEMA = "doc_id BIGINT, version INT, start INT, end INT"
_WINDOW_DTYPE = np.dtype([("doc_id", "i8"), ("version", "i4"), ("start", "i4")])
_DIGEST_DTYPE = np.dtype(
    [("digest", "S16"), ("repeated", "?"), ("window", _WINDOW_DTYPE)]
)


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 1 << 20,
    passage_words: int | None = None,
) -> DataFrame:
    """Add ``n_bytes``, ``spans`` and ``kept`` to documents ``(doc_id, text)``.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also
    occurs elsewhere, in the same document or another. All occurrences are removed, so no
    tie-breaking is needed. ``spans`` holds the maximal removed ranges ``(start, end)``. ``kept`` is
    the remaining text, as binary because a span boundary may split a character. Each row is treated
    as a document regardless of its id, so duplicate rows count as duplicate text. A task sorts at
    most about twice ``shard_bytes`` of text at a time.

    If ``passage_words`` is set, ``passages`` lists the repeated runs of more than that many words,
    as word indices, even if they are too short to be removed. They are found by running the same
    search on a one-byte hash of each lowercased word, so there are no false negatives, but hash
    collisions extend one in 128 by a word.

    Null text is treated as empty, long text is not truncated, and empty input returns no rows.
    Other columns are preserved, except that those named like an output column are overwritten.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    keys = tasks.document_keys()
    content = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        *(value.alias(key) for key, value in keys.items()), content.alias("data")
    )
    duplicates = _find_duplicate_spans(texts, length, shard_bytes)
    if passage_words:
        word_hashes = tasks.with_computed_columns(
            texts, F.col("data"), _hash_words_to_bytes, "data BINARY"
        )
        with scratch.materialized(word_hashes) as hashed_texts:
            passages = _find_duplicate_spans(
                hashed_texts, passage_words + 1, shard_bytes
            )
        duplicates = scratch.materialize(
            duplicates.join(passages.toDF(*keys, "passages"), [*keys], "full")
        )
    span_columns = {
        name: F.coalesce(name, F.array())
        for name in duplicates.columns
        if name not in keys
    }
    return (
        tasks.attach_with_bloom_filter(docs, duplicates, keys)
        .withColumns(span_columns | {"n_bytes": F.length(content).cast("long")})
        .withColumn("kept", remove_spans(content, F.col("spans")))
    )


def _hash_words_to_bytes(texts: pa.Array) -> tasks.Columns:
    words = arrays.split_words(texts, arrays.WHITESPACE)
    return {"data": arrays.binary_array(words.hashes().astype(np.uint8), words.first)}


def _find_duplicate_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the duplicate ``spans`` of each ``(doc_id, version, data)`` row that has any."""
    texts = texts.withColumn("size", F.length("data")).where(F.col("size") >= length)
    origins = F.sequence(F.lit(0), F.col("size") - length, F.lit(_PASSAGE_WINDOWS))
    passage = F.substring("data", F.col("origin") + 1, _PASSAGE_WINDOWS + length - 1)
    passages = texts.withColumn("origin", F.explode(origins)).select(
        *_LOCATION_COLUMNS, F.lit(False).alias("repeated"), passage.alias("data")
    )
    with scratch.Workspace() as workspace:
        return scratch.materialize(
            _find_unique_windows(passages, length, shard_bytes, workspace)
            .unionByName(texts.drop("data"), allowMissingColumns=True)
            .groupBy("doc_id", "version")
            .agg(
                _compute_removal_spans(
                    _merge_adjacent_runs(), F.max("size"), length
                ).alias("spans")
            )
            .where(F.size("spans") > 0)
        )


def _find_unique_windows(
    passages: DataFrame, length: int, shard_bytes: int, workspace: scratch.Workspace
) -> DataFrame:
    """Return the start offsets of unique windows as runs ``(doc_id, version, start, end)``."""

    def prefilter(df: DataFrame, num_kgrams: int) -> tuple[DataFrame, DataFrame]:
        """Return the runs with a unique anchor, and ``df`` with those runs joined as ``lone``."""
        anchor_runs = workspace.save(_find_unique_anchor_runs(df, length, num_kgrams))
        joined = df.join(
            tasks.never_broadcast(anchor_runs), list(_LOCATION_COLUMNS), "left"
        )
        return anchor_runs.select("doc_id", "version", F.inline("lone")), joined

    num_kgrams = length - min(64, length // 4 + 1) + 1
    unique_runs, candidates = prefilter(passages, num_kgrams)
    segments = workspace.save(_deduplicate_segments(candidates, length, num_kgrams))
    skewed_anchors = workspace.save(
        segments.groupBy("anchor")
        .agg(
            F.sum("size").alias("total"),
            F.count("*").alias("pieces"),
            collect_salts("doc_id"),
        )
        .where((F.col("total") > shard_bytes) & (F.col("pieces") > 1))
    )
    if skewed_bytes := skewed_anchors.agg(F.sum("total")).first()[0]:
        flagged = workspace.save(
            join_salted(segments, skewed_anchors, ["anchor"], "doc_id", "left")
        )
        workspace.release(segments)
        segments = flagged.where("total IS NULL")
        skewed = flagged.where("total IS NOT NULL")
        # An anchor nearly as long as a window is unique once it extends past the shared passage.
        anchor_runs, candidates = prefilter(
            skewed.select(*_LOCATION_COLUMNS, "repeated", "data"), num_kgrams // 16 + 1
        )
        num_buckets = skewed_bytes // shard_bytes + 1
        unique_runs = unique_runs.union(anchor_runs).union(
            _find_unique_runs_across_shards(
                candidates, length, shard_bytes, num_buckets
            )
        )
    return unique_runs.union(
        _find_unique_runs_within_shards(segments, length, shard_bytes)
    )


class _MinimizerRuns(NamedTuple):
    """Maximal runs of windows sharing an anchor, as offsets into the concatenated passages."""

    passage: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def _find_minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, num_kgrams: int
) -> _MinimizerRuns:
    """Group windows into runs by anchor, the minimum hash of a window's ``num_kgrams`` k-grams.

    ``recurs`` flags runs that contain their anchor twice and so may have internal duplicates.
    """
    kgram_size = length - num_kgrams + 1
    hashes = arrays.sliding_uint64(data)[: len(data)] << max(0, 64 - 8 * kgram_size)
    for shift in _doubling_shifts(min(kgram_size, 8), kgram_size):
        mixed = hashes[:-shift] * arrays.GOLDEN_RATIO_64
        mixed ^= mixed >> 29
        hashes = np.add(mixed, hashes[shift:], out=mixed)
    minimizers = hashes = arrays.mix64(hashes)
    for shift in _doubling_shifts(1, num_kgrams):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
    minimizers = minimizers[: len(data) - length + 1]

    is_run_start = arrays.run_start_mask(minimizers)
    limits = offsets[1:] - length + 1
    is_run_start[offsets[:-1]] = is_run_start[limits[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    anchor_recurs = np.append(
        (hashes[: len(minimizers) - 1] == minimizers[:-1]) & ~is_run_start[1:], False
    )
    passage_indices = np.searchsorted(offsets, starts, "right") - 1
    ends = np.append(starts[1:], len(minimizers))
    recurs = np.logical_or.reduceat(anchor_recurs, starts)
    fields = passage_indices, starts, ends, minimizers[starts].view(np.int64), recurs
    return _MinimizerRuns(
        *(field[starts < limits[passage_indices]] for field in fields)
    )


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow ranges from ``width`` to ``target_width`` by combining pairs."""
    while width < target_width:
        shift = min(width, target_width - width)
        width += shift
        yield shift


def _take_locations(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: batch[name].to_numpy()[row_indices] for name in _LOCATION_COLUMNS}


def _is_repeated(batch: pa.RecordBatch) -> np.ndarray:
    return batch["repeated"].to_numpy(zero_copy_only=False)


def _find_unique_anchor_runs(
    passages: DataFrame, length: int, num_kgrams: int
) -> DataFrame:
    """Return each passage's runs of windows with a globally unique anchor, in column ``lone``."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            data, offsets = arrays.flatten(batch["data"])
            runs = _find_minimizer_runs(data, offsets, length, num_kgrams)
            locations = _take_locations(batch, runs.passage)
            shift = locations["origin"] - offsets[runs.passage]
            yield locations | {
                "start": runs.starts + shift,
                "end": runs.ends + shift,
                "anchor": runs.anchor,
                "repeated": runs.recurs | _is_repeated(batch)[runs.passage],
            }

    schema = f"{_LOCATION_SCHEMA}, start INT, end INT, anchor BIGINT, repeated BOOLEAN"
    return (
        tasks.map_slices(passages, extract_anchors, schema, _SLICE_BYTES)
        .groupBy("anchor")
        .agg(
            _any_repeated(),
            *(F.min(name).alias(name) for name in (*_LOCATION_COLUMNS, "start", "end")),
        )
        .where(~F.col("repeated"))
        .groupBy(*_LOCATION_COLUMNS)
        .agg(_merge_adjacent_runs().alias("lone"))
    )


def _any_repeated() -> Column:
    return (F.bool_or("repeated") | (F.count("*") > 1)).alias("repeated")


def _merge_adjacent_runs() -> Column:
    """Aggregate disjoint ``(start, end)`` runs into a sorted array, merging adjacent ones."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    return F.arrays_zip(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
    ).cast("ARRAY<STRUCT<start: INT, end: INT>>")


def _deduplicate_segments(
    candidates: DataFrame, length: int, num_kgrams: int
) -> DataFrame:
    """Return the distinct segments with a non-unique anchor, flagging duplicates ``repeated``."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in batches:
            if not (candidate_runs := list(_iter_candidate_runs(batch, length))):
                continue
            row_indices, origins, texts = zip(*candidate_runs, strict=True)
            buffer, offsets = b"".join(texts), arrays.lengths_to_offsets(
                list(map(len, texts))
            )
            runs = _find_minimizer_runs(
                np.frombuffer(buffer, np.uint8), offsets, length, num_kgrams
            )
            row_indices = np.array(row_indices)[runs.passage]
            bounds = np.column_stack([runs.starts, runs.ends + length - 1]).tolist()
            yield _take_locations(batch, row_indices) | {
                "origin": runs.starts + (origins - offsets[:-1])[runs.passage],
                "repeated": _is_repeated(batch)[row_indices],
                "anchor": runs.anchor,
                "data": [buffer[start:end] for start, end in bounds],
            }

    schema = f"{_LOCATION_SCHEMA}, repeated BOOLEAN, anchor BIGINT, data BINARY"
    return (
        tasks.map_slices(
            candidates, split_segments, schema, min(_SLICE_BYTES, 8192 * num_kgrams)
        )
        .groupBy("anchor", "data")
        .agg(_any_repeated(), *(F.min(name).alias(name) for name in _LOCATION_COLUMNS))
        .withColumn("size", F.length("data"))
    )


def _iter_candidate_runs(
    batch: pa.RecordBatch, length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the row index, document offset and text of each run of possibly duplicate windows."""
    for row_index, passage in enumerate(batch.to_pylist()):
        origin, data = passage["origin"], passage["data"]
        unique_runs = [] if passage["repeated"] else passage["lone"] or []
        starts = [0, *(run["end"] - origin for run in unique_runs)]
        ends = [*(run["start"] - origin for run in unique_runs), len(data) - length + 1]
        for start, end in zip(starts, ends, strict=True):
            if start < end:
                yield row_index, origin + start, data[start : end + length - 1]


def _find_unique_runs_within_shards(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of windows that differ from both neighbours in their shard's suffix array."""

    def find_unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for shard in _shard_by_anchor(batches, shard_bytes):
            data, offsets = arrays.flatten(shard["data"])
            segment_indices, shift = arrays.enumerate_runs(
                np.diff(offsets) - length + 1
            )
            positions = offsets[segment_indices] + shift
            is_duplicate = _compare_adjacent_windows(data, positions, length).any(
                axis=0
            )
            is_duplicate |= _is_repeated(shard)[segment_indices]
            run_starts = np.flatnonzero(
                arrays.run_start_mask(is_duplicate) | (shift == 0)
            )
            is_unique = ~is_duplicate[run_starts]
            sizes = np.diff(run_starts, append=len(is_duplicate))[is_unique]
            run_starts = run_starts[is_unique]
            locations = _take_locations(shard, segment_indices[run_starts])
            starts = locations["origin"] + shift[run_starts]
            yield locations | {"start": starts, "end": starts + sizes}

    partitioned = segments.select(
        "anchor", *_LOCATION_COLUMNS, "repeated", "data"
    ).repartition("anchor")
    return tasks.map_slices(
        partitioned.sortWithinPartitions("anchor"),
        find_unique_runs,
        _RUNS_SCHEMA,
        shard_bytes // 4,
    )


def _find_unique_runs_across_shards(
    candidates: DataFrame, length: int, shard_bytes: int, num_buckets: int
) -> DataFrame:
    """Like ``_find_unique_runs_within_shards``, for candidate windows whose anchor spans shards.

    Each shard uses its suffix array to emit one digest per distinct window. The digests are
    shuffled into ``num_buckets`` buckets for comparison across shards, and the windows with a
    unique digest are then regrouped by document.
    """

    def compute_digests(shards: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for shard in shards:
            if not (candidate_runs := list(_iter_candidate_runs(shard, length))):
                continue
            row_indices, origins, texts = zip(*candidate_runs, strict=True)
            buffer, offsets = b"".join(texts), arrays.lengths_to_offsets(
                list(map(len, texts))
            )
            run_indices, shift = arrays.enumerate_runs(np.diff(offsets) - length + 1)
            positions = offsets[run_indices] + shift
            equals_prev, equals_next = _compare_adjacent_windows(
                np.frombuffer(buffer, np.uint8), positions, length
            )
            run_indices, shift, positions = (
                run_indices[~equals_prev],
                shift[~equals_prev],
                positions[~equals_prev].tolist(),
            )

            records = np.empty(len(run_indices), _DIGEST_DTYPE)
            row_indices = np.array(row_indices)[run_indices]
            windows = (buffer[start : start + length] for start in positions)
            records["digest"] = [
                blake2b(window, digest_size=16).digest() for window in windows
            ]
            records["repeated"] = (
                equals_next[~equals_prev] | _is_repeated(shard)[row_indices]
            )
            locations = _take_locations(shard, row_indices) | {
                "start": np.array(origins)[run_indices] + shift
            }
            for name in _WINDOW_DTYPE.names:
                records["window"][name] = locations[name]
            yield packed.pack(
                records, records["digest"].astype("S8").view(np.int64) % num_buckets
            )

    def filter_unique_windows(batches: Iterator[np.ndarray]) -> tasks.Columns:
        records = _merge_digests(batches)
        unique_windows = records["window"][~records["repeated"]]
        return packed.pack(
            unique_windows, unique_windows["version"].astype(np.int64) % num_buckets
        )

    def merge_into_runs(batches: Iterator[np.ndarray]) -> tasks.Columns:
        windows = np.concatenate(list(batches))
        windows = windows[
            np.lexsort([windows[name] for name in reversed(_WINDOW_DTYPE.names)])
        ]
        # Gaps and islands: start minus index is constant within a run of consecutive windows.
        windows["start"] -= np.arange(len(windows))
        run_starts = np.flatnonzero(arrays.run_start_mask(windows))
        runs = {name: windows[name][run_starts] for name in _WINDOW_DTYPE.names}
        run_ends = np.append(run_starts[1:], len(windows))
        return runs | {
            "start": runs["start"] + run_starts,
            "end": runs["start"] + run_ends,
        }

    digests = tasks.map_slices(candidates, compute_digests, packed.SCHEMA, shard_bytes)
    unique_windows = packed.map_buckets(
        digests, _DIGEST_DTYPE, filter_unique_windows, packed.SCHEMA
    )
    return packed.map_buckets(
        unique_windows, _WINDOW_DTYPE, merge_into_runs, _RUNS_SCHEMA
    )


def _merge_digests(batches: Iterator[np.ndarray]) -> np.ndarray:
    """Return one record per digest, merging incrementally to bound memory for frequent digests."""

    def deduplicate(buffered: list[np.ndarray]) -> np.ndarray:
        records = np.concatenate(buffered)
        _, first_indices, counts = np.unique(
            records["digest"], return_index=True, return_counts=True
        )
        records = records[first_indices]
        records["repeated"] |= counts > 1
        return records

    buffered, num_pending = [next(batches)], 0
    for batch in batches:
        buffered.append(batch)
        if (num_pending := num_pending + len(batch)) > 4 * len(buffered[0]):
            buffered, num_pending = [deduplicate(buffered)], 0
    return deduplicate(buffered)


def _shard_by_anchor(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup segments sorted by anchor into shards, never splitting an anchor across shards."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = pending["anchor"].to_numpy()
        if pending.nbytes >= shard_bytes and (
            split_index := np.searchsorted(anchors, anchors[-1])
        ):
            yield pending.slice(0, split_index)
            pending = pending.slice(split_index)
    if pending is not None:
        yield pending


def _compare_adjacent_windows(
    data: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return two masks: whether each window equals the previous and the next in suffix order."""
    sorter = BlockwiseSorter(data)
    equals_neighbour = np.zeros((2, len(data)), bool)
    ordered = positions[:0]
    for bucket in sorter.buckets(positions):
        ordered = np.concatenate([ordered[-1:], bucket])
        matches = sorter.agree(ordered[:-1], ordered[1:], length)
        equals_neighbour[0, ordered[matches + 1]] = equals_neighbour[
            1, ordered[matches]
        ] = True
    return equals_neighbour.take(positions, axis=1)


def _compute_removal_spans(unique_runs: Column, size: Column, length: int) -> Column:
    """Compute the byte spans covered by duplicate windows from the sorted runs of unique ones."""
    num_windows = F.greatest(size.cast("long") - length + 1, F.lit(0))
    # An interior run of fewer than ``length`` unique windows is fully covered by its neighbours.
    separators = F.filter(
        unique_runs,
        lambda run: (run.start == 0)
        | (run.end == num_windows)
        | (run.end - run.start >= length),
    )
    spans = F.zip_with(
        F.concat(F.array(F.lit(0).cast("long")), separators["end"]),
        F.concat(separators["start"], F.array(num_windows)),
        lambda start, end: F.struct(
            start.alias("start"), (end + length - 1).alias("end")
        ),
    )
    return F.filter(spans, lambda span: span.end - span.start >= length)
