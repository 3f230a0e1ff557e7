"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

Rather than building a corpus-wide suffix array, sliding windows of the minimum length are sharded
by content, so that identical windows are co-located, and each shard is searched with its own
Burrows-Wheeler transform (BWT):

1. The *anchor* of a window is its minimizer: the minimum hash of its k-grams. Adjacent windows tend
   to share an anchor, and a window whose anchor is unique in the corpus cannot repeat.
2. Windows with repeated anchors are extracted as candidate *segments*, which are counted and
   deduplicated before the search. Co-occurring anchors share a shard, which keeps segments long.
3. A shard that is too large for one task, skewed by a passage that appears in many contexts, is
   split recursively using longer anchors. At the last level, anchors span the whole window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.errors import InvalidInputError
from txrisk.functions.arrays import let
from txrisk.llm.buffers import HASH_BLOCK, digest, flatten, rolling_hashes, runs
from txrisk.llm.bwt import find_repeat_starts
from txrisk.llm.frames import (
    nest_extra_columns,
    filter_by_ids,
    save,
    saved,
    select_texts,
    unnest_extra_columns,
    join_annotations,
)
from txrisk.llm.tasks import BATCH_BYTES, Batches, map_batches, map_partitions

SHARD_BYTES = 1 << 20
SEARCH_BYTES = 3 << 18
BYTES_PER_OCCURRENCE = 4096
SEGMENT_LENGTH_FACTOR = 32
# Lower bound on the average size of a word in prose, including the trailing space.
MIN_WORD_BYTES = 4


def _find_minimizers(
    data: np.ndarray, window_size: int, max_shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer changes, and each new minimizer's hash.

    The hashed k-grams are ``max_shift`` bytes shorter than a window. Ties go to the leftmost one.
    """
    block_results = []
    for block_start, hashes in rolling_hashes(data, window_size - max_shift, max_shift):
        position_mask = np.uint64((1 << (HASH_BLOCK + max_shift).bit_length()) - 1)
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= max_shift:
            shift = min(width, max_shift + 1 - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        changes = np.append(0, np.flatnonzero(minima[1:] != minima[:-1]) + 1)
        positions = (minima[changes] & position_mask).astype(np.int64)
        block_results.append(
            (block_start + changes, block_start + positions, hashes[positions])
        )
    starts, positions, anchors = map(np.concatenate, zip(*block_results))
    is_new = np.diff(positions, prepend=-1) != 0
    return starts[is_new], anchors[is_new].view(np.int64)


def _group_adjacent_ranges(
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    keys: np.ndarray,
    max_shift: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each length-capped group of adjacent same-key ranges."""
    is_group_start = np.ones(len(rows), bool)
    is_group_start[1:] = (
        (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1]) | (starts[1:] != ends[:-1])
    )
    buckets = (starts - starts[is_group_start][np.cumsum(is_group_start) - 1]) // (
        SEGMENT_LENGTH_FACTOR * max_shift + 1
    )
    is_group_start[1:] |= buckets[1:] != buckets[:-1]
    return np.flatnonzero(is_group_start), np.flatnonzero(np.roll(is_group_start, -1))


def _find_anchored_ranges(
    texts_df: DataFrame, window_size: int, max_shift: int
) -> DataFrame:
    """Return ranges of window starts with their ``anchor`` and its occurrence count (``places``)."""

    def find_anchors(batches: Batches) -> Iterable[Sequence]:
        for batch in batches:
            data, offsets = flatten(batch["text"])
            limits = offsets[1:] - window_size + 1
            for low in range(0, len(data) - window_size + 1, BATCH_BYTES):
                high = min(low + BATCH_BYTES, limits[-1])
                changes, anchors = _find_minimizers(
                    data[low : high + window_size - 1], window_size, max_shift
                )
                bounds = np.concatenate([low + changes, offsets, limits]).clip(
                    low, high
                )
                bounds.sort()
                rows = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
                is_valid = (bounds[:-1] < bounds[1:]) & (bounds[:-1] < limits[rows])
                rows = rows[is_valid]
                starts = bounds[:-1][is_valid]
                ends = bounds[1:][is_valid]
                anchors = anchors[np.searchsorted(changes, starts - low, "right") - 1]
                first, last = _group_adjacent_ranges(
                    rows, starts, ends, anchors, max_shift
                )
                ids = batch["id"].take(rows[first])
                row_offsets = offsets[rows[first]]
                counts = last - first + 1
                yield [
                    ids,
                    starts[first] - row_offsets,
                    ends[last] - row_offsets,
                    anchors[first],
                    counts,
                ]

    schema = (
        f"id {dict(texts_df.dtypes)['id']}, start int, end int, anchor long, places int"
    )
    return map_partitions(texts_df.select("id", "text"), find_anchors, schema)


def _extract_candidate_segments(
    texts_df: DataFrame, window_size: int, max_shift: int
) -> DataFrame:
    """Extract segments whose windows may repeat. Each such window is in exactly one segment."""
    ranges_df = save(_find_anchored_ranges(texts_df, window_size, max_shift))
    anchor_stats_df = ranges_df.groupBy("anchor").agg(
        F.sum("places").alias("places"),
        F.min(F.xxhash64("id", F.expr(f"start div {BYTES_PER_OCCURRENCE}"))).alias(
            "place"
        ),
    )
    # Give each frequent anchor its own shard, so that its many identical segments are not merged
    # with their differing neighbours and can still be deduplicated.
    shard_key = F.when(F.col("places") <= max_shift, F.col("place")).otherwise(
        F.col("anchor")
    )
    shards_df = save(
        anchor_stats_df.filter("places > 1").select("anchor", shard_key.alias("shard"))
    )
    sorted_ranges = F.sort_array(
        F.collect_list(F.struct("start", "end", "shard"))
    ).alias("ranges")
    candidates_df = ranges_df.join(shards_df, "anchor").groupBy("id").agg(sorted_ranges)

    def extract_segments(batch: pa.RecordBatch) -> Sequence:
        data, offsets = flatten(batch["text"])
        rows = batch["ranges"].value_parent_indices().to_numpy()
        starts, ends, keys = (
            field.to_numpy() for field in batch["ranges"].flatten().flatten()
        )
        first, last = _group_adjacent_ranges(rows, starts, ends, keys, max_shift)
        rows, starts, sizes = (
            rows[first],
            starts[first],
            ends[last] - starts[first] + window_size - 1,
        )
        segments = [
            data[pos : pos + size].tobytes()
            for pos, size in zip(offsets[rows] + starts, sizes)
        ]
        return [
            batch["id"].take(rows),
            starts,
            keys[first],
            list(map(digest, segments)),
            sizes,
            segments,
        ]

    id_type = dict(texts_df.dtypes)["id"]
    schema = f"id {id_type}, start int, shard long, piece binary, size int, text binary"
    return map_batches(
        join_annotations(texts_df, candidates_df, "id", "inner"),
        extract_segments,
        schema,
    )


def _batch_shards(batches: Batches) -> Iterator[list[dict]]:
    """Group shard-sorted segments into batches of whole shards to amortize the cost of a BWT."""
    buffer, buffered_bytes = [], 0
    segments = (segment for batch in batches for segment in batch.to_pylist())
    for _, shard in groupby(segments, itemgetter("shard")):
        for segment in shard:
            buffer.append(segment)
            buffered_bytes += len(segment["text"])
        if buffered_bytes >= SEARCH_BYTES:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _search_shards(unique_segments_df: DataFrame, window_size: int) -> DataFrame:
    """Find each segment's ranges of windows that recur in its shard or in a duplicate segment."""

    def search_shards(batches: Batches) -> Iterable[Sequence]:
        for segments in map(pa.RecordBatch.from_pylist, _batch_shards(batches)):
            data, offsets = flatten(segments["text"])
            is_repeated = find_repeat_starts(data, offsets, window_size)
            for row in np.flatnonzero(segments["copies"].to_numpy() > 1):
                is_repeated[offsets[row] : offsets[row + 1] - window_size + 1] = True
            starts, ends = runs(is_repeated)
            rows = np.searchsorted(offsets, starts, "right") - 1
            yield [
                segments["id"].take(rows),
                starts - offsets[rows],
                ends - offsets[rows],
            ]

    shards_df = unique_segments_df.repartition("shard").sortWithinPartitions("shard")
    return map_partitions(shards_df, search_shards, "id binary, start int, end int")


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    counts_df = segments_df.groupBy("shard", "piece", "text").agg(
        F.count("*").alias("copies")
    )
    return counts_df.withColumnRenamed("piece", "id")


def _find_repeated_ranges(
    texts_df: DataFrame, window_size: int, max_shifts: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return ``id``, ``start`` and ``end`` for each range of offsets where repeated windows start."""
    max_shift, *remaining_shifts = max_shifts
    segments_df = save(_extract_candidate_segments(texts_df, window_size, max_shift))
    sizes_df = (
        segments_df.select("shard", "piece", "size")
        .distinct()
        .groupBy("shard")
        .sum("size")
    )
    large_shards_df = (
        save(sizes_df.filter(F.col("sum(size)") > shard_bytes).select("shard"))
        if remaining_shifts
        else None
    )
    if large_shards_df is None or large_shards_df.isEmpty():
        repeats_df = _search_shards(_deduplicate_segments(segments_df), window_size)
    else:
        skewed_df = save(
            _deduplicate_segments(
                filter_by_ids(segments_df, large_shards_df, "left_semi")
            )
        )
        duplicates_df = skewed_df.filter("copies > 1").selectExpr(
            "id", "0", f"length(text) - {window_size - 1}"
        )
        refined_df = _find_repeated_ranges(
            skewed_df.select("id", "text"), window_size, remaining_shifts, shard_bytes
        )
        repeats_df = _search_shards(
            _deduplicate_segments(
                filter_by_ids(segments_df, large_shards_df, "left_anti")
            ),
            window_size,
        )
        repeats_df = repeats_df.union(duplicates_df).union(refined_df)
    joined_df = segments_df.join(
        save(repeats_df.toDF("piece", "first", "last")), "piece"
    )
    return joined_df.selectExpr("id", "start + first AS start", "start + last AS end")


@saved
def _find_repeated_spans(
    docs_df: DataFrame, min_length: int, shard_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and the maximal byte ``spans`` to remove, for documents with repeats."""
    if min_length < 2:
        raise InvalidInputError("min_length must be at least 2.")
    max_shifts = sorted({min_length // 2, min_length // 16, 0}, reverse=True)
    texts_df = docs_df.selectExpr(
        "doc_id AS id", "CAST(coalesce(text, '') AS binary) AS text"
    )
    ranges_df = _find_repeated_ranges(texts_df, min_length, max_shifts, shard_bytes)
    byte_ranges_df = ranges_df.selectExpr(
        "id AS doc_id", "start", f"end + {min_length - 1} AS end"
    )
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    is_span_start = F.coalesce(
        F.col("start") > F.lag("end").over(doc_window), F.lit(True)
    )
    span_id = F.count_if("opens").over(doc_window)
    numbered_df = byte_ranges_df.withColumn("opens", is_span_start).withColumn(
        "span", span_id
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    spans_df = numbered_df.groupBy("doc_id", "span").agg(span.alias("bounds"))
    return spans_df.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("bounds")).alias("spans")
    )


def _with_spans(docs_df: DataFrame, min_length: int, shard_bytes: int) -> DataFrame:
    """Add each document's repeated ``spans`` and its text as binary (``bytes``)."""
    annotated_df = join_annotations(
        docs_df, _find_repeated_spans(docs_df, min_length, shard_bytes), "doc_id"
    )
    return annotated_df.withColumns(
        {"spans": F.coalesce("spans", F.array()), "bytes": F.col("text").cast("binary")}
    )


def _filter_long_spans(min_length: int, min_words: int) -> Column:
    """Keep the ``spans`` that cover at least ``min_length`` bytes or ``min_words`` whole words."""

    def is_long(padded: Column, span: Column) -> Column:
        size = span["end"] - span["start"]
        span_with_context = F.substring(padded, span["start"] + 1, size + 2).cast(
            "string"
        )
        word_count = F.regexp_count(span_with_context, F.lit(r"\s\S++(?=\s)"))
        return (size >= min_length) | (word_count >= min_words)

    return let(
        F.concat(F.lit(b" "), "bytes", F.lit(b" ")),
        lambda padded: F.filter("spans", lambda span: is_long(padded, span)),
    )


def _with_retained_segments(df: DataFrame) -> DataFrame:
    """Add ``stretches``, the byte segments that lie outside each document's spans."""
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.length("bytes"))

    def slice_segments(content: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start),
        )

    return df.withColumn("stretches", let(F.col("bytes"), slice_segments))


def find_repeats(
    docs_df: DataFrame, min_length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``spans`` to remove and the ``kept`` bytes.

    A byte is removed if any window of ``min_length`` UTF-8 bytes containing it also occurs
    elsewhere, in the same document or another. All occurrences are removed, including overlapping
    ones. Spans have a zero-based ``start`` and an exclusive ``end``. ``shard_bytes`` limits the
    memory used per search and does not affect the result.

    Null, empty and short texts have nothing removed, and long texts are not truncated. Rows with a
    null id are dropped, duplicate ids are resolved to the maximum text, and other columns are
    ignored. Empty input returns no rows.
    """
    return _with_retained_segments(
        _with_spans(select_texts(docs_df, "string"), min_length, shard_bytes)
    ).select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        F.array_join(F.col("stretches").cast("array<string>"), "")
        .cast("binary")
        .alias("kept"),
    )


def _trim_partial_characters(segment: Column) -> Column:
    """Decode UTF-8 bytes, dropping incomplete characters at either end."""
    partial_char_pattern = r"^[\x80-\xBF]+|([\xC0-\xFF]|[\xE0-\xFF][\x80-\xBF]|[\xF0-\xFF][\x80-\xBF]{2})\z"
    trimmed = F.regexp_replace(
        F.decode(segment, "ISO-8859-1"), partial_char_pattern, ""
    )
    valid_text = F.try_validate_utf8(segment.cast("string"))
    return F.coalesce(valid_text, F.encode(trimmed, "ISO-8859-1").cast("string"))


def remove_repeats(
    docs_df: DataFrame, min_length: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each text, preserving all columns.

    Set ``min_words`` to also remove shorter passages with many words. The search then looks for
    repeats of ``MIN_WORD_BYTES * min_words`` bytes, and a span is removed only if it covers at
    least ``min_length`` bytes or ``min_words`` whole words, delimited by ASCII whitespace.

    A character split by a span boundary is removed entirely, so the text stays valid UTF-8.
    Documents left with no text are dropped; those that were already null or empty are unchanged.
    """
    search_length = (
        min_length if min_words is None else min(min_length, MIN_WORD_BYTES * min_words)
    )
    df = _with_spans(nest_extra_columns(docs_df), search_length, SHARD_BYTES)
    if search_length < min_length:
        df = df.withColumn("spans", _filter_long_spans(min_length, min_words))
    df = _with_retained_segments(df)
    retained_text = F.array_join(F.transform("stretches", _trim_partial_characters), "")
    cleaned_df = df.withColumn(
        "text", F.when(F.size("spans") > 0, retained_text).otherwise(F.col("text"))
    )
    return unnest_extra_columns(
        cleaned_df.filter("size(spans) = 0 OR text != ''"), docs_df
    )
