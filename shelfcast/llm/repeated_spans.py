"""Exact substring deduplication using a depth-limited suffix array.

Suffixes are sorted by their first ``window`` bytes only, and the remaining ties are exactly the
repeated windows (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).
One row per suffix would be many times the size of the corpus, so the sort runs in stages:

1. The leading radix digit of a suffix is its anchor (see `shelfcast.llm.suffix_sort`). Suffixes
   whose anchor occurs only once are unique and skip the sort.
2. The rest are shuffled as *segments*: one slice of text per run of adjacent suffixes. Identical
   segments are aggregated into one row with a count before the shuffle.
3. Oversized buckets are split on additional digits, the bytes around the anchor.
4. Each bucket is radix sorted on its raw bytes within a single task.

Anchor hashes are only used for bucketing, so a collision costs time but never changes the result.
The sort returns the *unique* windows: each belongs to exactly one document, so a passage that
appears in a third of all documents never has to be joined back to them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.common.storage import Scratch
from shelfcast.llm import suffix_sort
from shelfcast.llm.columns import bytes_or_empty, unique_column_name, with_struct_fields
from shelfcast.llm.workers import (
    Batches,
    to_byte_buffers,
    map_batches,
    map_rows,
    make_scalar_udf,
    rebatch_by_key,
)

WINDOW_BYTES = 200
MAX_BUCKET_SEGMENTS = 1024

_FAN_OUT = 6
_SEGMENTS_PER_SORT = 1024
_DOC_KEYS = ["doc", "variant"]
_RUNS_SCHEMA = (
    "doc long, variant long, hash array<long>, start array<int>, end array<int>"
)
_SEGMENT_SCHEMA = "doc long, variant long, start int, anchor int, bytes binary"
_RANGE_SCHEMA = "doc long, variant long, start int, end int"
_REMOVAL_SCHEMA = (
    "struct<removed_spans: array<struct<start: long, end: long>>, kept_bytes: binary>"
)


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    max_bucket_segments: int = MAX_BUCKET_SEGMENTS,
) -> DataFrame:
    """Add the maximal ``removed_spans`` and the remaining ``kept_bytes`` of each UTF-8 ``text``.

    A byte is removed if it is part of a ``window``-byte substring that also occurs elsewhere, in
    the same text or another. All occurrences are removed, including overlapping ones, and matches
    never cross document boundaries. ``max_bucket_segments`` only affects how work is partitioned.

    Null text is treated as empty, and text shorter than the window is kept. Rows with a null or
    duplicate ``doc_id`` are processed normally, so duplicate rows match each other. Empty input
    returns no rows. Other columns are preserved unless their names collide with an output column.
    """
    annotated_df, boundaries_col = _with_unique_windows(
        docs, window, max_bucket_segments
    )
    remove_spans_udf = make_scalar_udf(
        docs.sparkSession, partial(_remove_spans, window), _REMOVAL_SCHEMA
    )
    return with_struct_fields(
        annotated_df, remove_spans_udf(bytes_or_empty("text"), boundaries_col)
    ).drop(boundaries_col)


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans identified by `find_repeated_spans` from each document's ``text``.

    A multi-byte character split by a span boundary is removed entirely. Documents with no text
    left are dropped, while those that were already null or empty are returned unchanged.
    """
    annotated_df, boundaries_col = _with_unique_windows(
        docs, window, MAX_BUCKET_SEGMENTS
    )
    remaining_text_udf = make_scalar_udf(
        docs.sparkSession, partial(_remaining_text, window), "string"
    )
    remaining_col = unique_column_name(annotated_df, "_left")
    return (
        annotated_df.withColumn(
            remaining_col, remaining_text_udf(bytes_or_empty("text"), boundaries_col)
        )
        .filter((F.col(remaining_col) != "") | (F.length(bytes_or_empty("text")) == 0))
        .withColumn("text", F.when(F.col("text").isNotNull(), F.col(remaining_col)))
        .drop(boundaries_col, remaining_col)
    )


def _with_unique_windows(
    docs: DataFrame, window: int, max_segments: int
) -> tuple[DataFrame, str]:
    """Add a column of range boundaries for unique window starts, and also return its name."""
    if not suffix_sort.DIGIT_BYTES <= window <= suffix_sort.MAX_WINDOW_BYTES:
        raise ValueError(f"a window has 8 to {suffix_sort.MAX_WINDOW_BYTES} bytes")
    # Content hashes distinguish texts that share an id (64 bits) or have a null id (96 bits).
    doc = F.coalesce(F.col("doc_id").cast("long"), F.hash("text"))
    key_exprs = {"doc": doc, "variant": F.xxhash64("text")}
    texts = docs.select(
        *[expr.alias(name) for name, expr in key_exprs.items()],
        bytes_or_empty("text").alias("bytes"),
    )
    with Scratch(docs.sparkSession) as scratch:
        unique_runs = scratch.table(
            _collect_boundaries_by_doc(_find_unique_anchor_runs(texts, window)),
            "lone-anchors",
        )
        texts_with_runs = texts.join(
            unique_runs.hint("shuffle_hash"), _DOC_KEYS, "left"
        )
        segments = map_rows(
            texts_with_runs, partial(_generate_segments, window), _SEGMENT_SCHEMA
        )
        buckets = _build_bounded_buckets(segments, window, max_segments, scratch)
        unique_ranges = map_batches(
            buckets.repartition(
                _get_shuffle_partitions(docs), "bucket"
            ).sortWithinPartitions("bucket"),
            partial(_find_unique_ranges, window),
            _RANGE_SCHEMA,
        )
        combined_df = unique_runs.unionByName(_collect_boundaries_by_doc(unique_ranges))
        unique_windows = combined_df.groupBy(*_DOC_KEYS).agg(
            F.flatten(F.collect_list("edges")).alias("edges")
        )
        unique_windows = scratch.keep(scratch.table(unique_windows, "unique-windows"))

    aliases = {
        name: unique_column_name(docs, f"_{name}") for name in unique_windows.columns
    }
    join_condition = [expr == F.col(aliases[name]) for name, expr in key_exprs.items()]
    annotated_df = docs.join(
        unique_windows.withColumnsRenamed(aliases).hint("shuffle_hash"),
        join_condition,
        "left",
    )
    return annotated_df.drop(*[aliases[name] for name in key_exprs]), aliases["edges"]


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_unique_anchor_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows whose anchor hash appears in no other run."""
    runs = map_rows(texts, partial(_generate_runs, window), _RUNS_SCHEMA)
    runs = runs.select(*_DOC_KEYS, F.inline(F.arrays_zip("hash", "start", "end")))
    location_aggs = [F.min(name).alias(name) for name in (*_DOC_KEYS, "start", "end")]
    return (
        runs.groupBy("hash")
        .agg(F.count("*").alias("runs"), *location_aggs)
        .filter("runs = 1")
    )


def _collect_boundaries_by_doc(ranges: DataFrame) -> DataFrame:
    # Sort so that the output is deterministic across task retries.
    boundaries = F.sort_array(F.concat(F.collect_list("start"), F.collect_list("end")))
    return (
        ranges.repartition(*_DOC_KEYS)
        .groupBy(*_DOC_KEYS)
        .agg(boundaries.alias("edges"))
    )


def _build_bounded_buckets(
    segments: DataFrame, window: int, max_segments: int, scratch: Scratch
) -> DataFrame:
    """Group distinct segments into buckets of up to ``max_segments``, co-locating equal windows."""
    block_sizes = [1]
    while block_sizes[-1] <= window - suffix_sort.get_anchor_length(window):
        block_sizes.append(block_sizes[-1] * _FAN_OUT)

    pending_df = segments.withColumn("copies", F.lit(1))
    bounded_dfs = []
    for block_size in reversed(block_sizes):
        bucketed_df = scratch.table(
            _deduplicate_segments(_in_blocks(pending_df, window, block_size)),
            "segments",
        )
        bucket_sizes = bucketed_df.groupBy("bucket").count()
        # At block size 1, a bucket holds a single distinct window and cannot be split further.
        oversized_buckets = bucket_sizes.filter(
            (F.col("count") > max_segments) & F.lit(block_size > 1)
        ).select("bucket")
        oversized_buckets = scratch.table(oversized_buckets, "crowded-buckets")
        bounded_dfs.append(bucketed_df.join(oversized_buckets, "bucket", "left_anti"))
        if oversized_buckets.isEmpty():
            break
        pending_df = bucketed_df.join(oversized_buckets, "bucket", "left_semi")
    return reduce(DataFrame.unionByName, bounded_dfs)


def _in_blocks(segments: DataFrame, window: int, block_size: int) -> DataFrame:
    """Split segments so that the anchor offsets of each segment's windows fall in a single block.

    The bucket key hashes the block and the bytes that every window in it must cover. Smaller blocks
    share more bytes, from just the anchor at the largest size to the whole window at size 1.
    """
    anchor = F.col("anchor")
    block_index = F.col("block")
    max_start = F.length("bytes") - window
    blocks = F.sequence(
        ((anchor - max_start) / block_size).cast("int"),
        (anchor / block_size).cast("int"),
    )
    min_offset = block_index * block_size
    max_offset = F.least(
        min_offset + block_size - 1,
        F.lit(window - suffix_sort.get_anchor_length(window)),
    )
    shared_bytes = F.substring(
        "bytes", anchor - min_offset + 1, window - (max_offset - min_offset)
    )
    first_start = F.greatest(anchor - max_offset, F.lit(0))
    last_start = F.least(anchor - min_offset, max_start)
    return segments.withColumn("block", F.explode(blocks)).select(
        F.xxhash64(shared_bytes, block_index, F.lit(block_size)).alias("bucket"),
        F.substring("bytes", first_start + 1, last_start - first_start + window).alias(
            "bytes"
        ),
        (anchor - first_start).alias("anchor"),
        (F.col("start") + first_start).alias("start"),
        "copies",
        *_DOC_KEYS,
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate and count segments. Locations are only valid, and needed, if ``copies`` is 1."""
    location_aggs = [F.min(name).alias(name) for name in (*_DOC_KEYS, "start")]
    copies = F.sum("copies").alias("copies")
    return segments.groupBy("bucket", "bytes", "anchor").agg(copies, *location_aggs)


def _generate_runs(window: int, doc: int, variant: int, text: bytes) -> Iterator[tuple]:
    for runs in suffix_sort.iter_anchored_runs(text, 0, len(text) - window + 1, window):
        yield doc, variant, runs.anchor_hashes, runs.starts, runs.ends


def _generate_segments(
    window: int, doc: int, variant: int, text: bytes, unique_bounds: np.ndarray | None
) -> Iterator[tuple]:
    for range_start, range_end in _complement_ranges(text, unique_bounds, window):
        for runs in suffix_sort.iter_anchored_runs(
            text, range_start, range_end, window
        ):
            for start, end, anchor in zip(*(column.tolist() for column in runs[:3])):
                yield doc, variant, start, anchor - start, text[
                    start : end + window - 1
                ]


def _find_unique_ranges(window: int, batches: Batches) -> Batches:
    """Sort the suffixes in each bucket and yield the ranges where unique windows start."""
    for segments in rebatch_by_key(batches, "bucket", _SEGMENTS_PER_SORT):
        data, offsets = to_byte_buffers(segments["bytes"])
        bucket, anchor, copies, start = (
            segments[name].to_numpy()
            for name in ("bucket", "anchor", "copies", "start")
        )
        segment_indices = np.repeat(
            np.arange(len(segments)), np.diff(offsets) - window + 1
        )
        suffixes = np.arange(len(segment_indices)) + segment_indices * (window - 1)
        anchor_offset = (offsets[:-1] + anchor)[segment_indices] - suffixes
        groups = (
            np.unique(bucket, return_inverse=True)[1][segment_indices] * window
            + anchor_offset
        )

        is_unique = np.zeros(len(data), bool)
        is_unique[suffixes] = (copies == 1)[segment_indices]
        is_unique[suffix_sort.find_tied_suffixes(data, suffixes, groups, window)] = (
            False
        )

        ranges = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2)
        source_indices = np.searchsorted(offsets, ranges[:, 0], side="right") - 1
        starts, ends = (ranges.T + (start - offsets[:-1])[source_indices]).astype(
            np.int32
        )
        doc_keys = {name: segments[name].take(source_indices) for name in _DOC_KEYS}
        yield pa.record_batch(doc_keys | {"start": starts, "end": ends})


def _complement_ranges(
    text: bytes, unique_bounds: np.ndarray | None, window: int
) -> list[tuple[int, int]]:
    """Return the ranges of window starts outside the disjoint ranges given by ``unique_bounds``."""
    sorted_bounds = [] if unique_bounds is None else sorted(unique_bounds.tolist())
    bounds = [0, *sorted_bounds, len(text) - window + 1]
    return [
        (start, end) for start, end in zip(bounds[::2], bounds[1::2]) if start < end
    ]


def _compute_removed_spans(
    text: bytes, unique_bounds: np.ndarray | None, window: int
) -> list[tuple[int, int]]:
    spans: list[tuple[int, int]] = []
    for start, end in _complement_ranges(text, unique_bounds, window):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + window - 1))
    return spans


def _slices_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]


def _remove_spans(
    window: int, text: bytes, unique_bounds: np.ndarray | None
) -> tuple[list, bytes]:
    spans = _compute_removed_spans(text, unique_bounds, window)
    return spans, b"".join(_slices_outside_spans(text, spans))


def _remaining_text(window: int, text: bytes, unique_bounds: np.ndarray | None) -> str:
    chunks = _slices_outside_spans(
        text, _compute_removed_spans(text, unique_bounds, window)
    )
    return "".join(chunk.decode(errors="ignore") for chunk in chunks)
