"""Remove long duplicate substrings by merging Burrows-Wheeler transforms (BWTs).

A suffix array over the whole corpus doesn't fit on one machine, and shuffling every suffix moves
many times the input size. The suffixes are therefore partitioned by content first:

1. Each window of ``min_bytes`` has an anchor (a minimizer): the smallest hash among its shorter
   substrings. Identical windows have the same anchor. Adjacent windows usually share an anchor and
   are shuffled as one segment, initially without its bytes.
2. An anchor that occurs once has no duplicate. Identical segments are deduplicated into one variant
   with a count, so a passage found in a million documents is indexed once.
3. A skewed anchor with too many variants for one task, such as a common line in many different
   contexts, has its segments split again with longer anchors. The longest anchor covers the whole
   window, so this terminates without dropping any segment.
4. Each task shards the variants of a bucket of anchors, builds a BWT per shard and merges them. The
   common prefixes in the merged index give the intervals of duplicate windows.
5. The intervals are mapped to byte spans in every segment of the variant, and those spans are
   removed from the documents.
"""

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zeroifnull,
    zip_with,
)

from tillcast.llm import bwt
from tillcast.llm.arrays import (
    byte_view,
    lengths_to_offsets,
    run_starts,
    scramble,
    expand_run_lengths,
)
from tillcast.llm.documents import document_key, skew_join, text_or_empty, evaluate_once
from tillcast.operators.reshape import union_all
from tillcast.session import shuffle_partitions
from tillcast.sources.scratch import staged

MIN_BYTES = 200
MAX_VARIANTS = 2000

_MAX_WINDOWS_PER_PIECE = 256
# Sized so that the NumPy arrays roughly fit in the CPU cache.
_WINDOWS_PER_STEP = 1 << 15
_SHARD_BYTES = 1 << 15
_BUCKET_BYTES = 1 << 16


def _compute_anchors(data: np.ndarray, min_bytes: int, anchor_bytes: int) -> np.ndarray:
    """Return each window's anchor. The rolling hash and minimum both double their width per step."""
    hashes, width = data.astype(np.uint64), 1
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = (
            hashes[:-step] * pow(0x9E3779B97F4A7C15, width, 1 << 64) + hashes[step:]
        )
        width += step
    hashes = scramble(hashes)
    while width < min_bytes:
        step = min(width - anchor_bytes + 1, min_bytes - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width += step
    return hashes.view(np.int64)


def _split_batch(
    batch: pa.RecordBatch, min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split regions into segments so that every window belongs to exactly one segment."""
    data, offsets = byte_view(batch["bytes"])
    view = memoryview(data)
    region_starts = batch["start"].to_numpy()
    boundaries = np.union1d(offsets, offsets - min_bytes + 1)
    for chunk_start in range(0, len(data) - min_bytes + 1, _WINDOWS_PER_STEP):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + min_bytes - 1]
        anchors = _compute_anchors(chunk, min_bytes, anchor_bytes)
        is_run_start = run_starts(anchors)
        in_chunk = slice(
            *np.searchsorted(boundaries, [chunk_start, chunk_start + len(anchors)])
        )
        is_run_start[boundaries[in_chunk] - chunk_start] = True
        run_offsets = (
            np.append(np.flatnonzero(is_run_start), len(anchors)) + chunk_start
        )
        run_ids, positions = expand_run_lengths(
            -(-np.diff(run_offsets) // _MAX_WINDOWS_PER_PIECE)
        )
        starts = run_offsets[run_ids] + positions * _MAX_WINDOWS_PER_PIECE
        ends = (
            np.minimum(starts + _MAX_WINDOWS_PER_PIECE, run_offsets[run_ids + 1])
            + min_bytes
            - 1
        )
        region_ids = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = ends <= offsets[region_ids + 1]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        region_ids = region_ids[in_bounds]
        spans = zip(starts.tolist(), ends.tolist())
        digests = np.array(
            [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans], np.uint64
        )
        yield pa.record_batch(
            {
                "anchor": anchors[starts - chunk_start],
                "digest": digests.view(np.int64),
                "document": batch["document"].take(region_ids),
                "start": starts - offsets[region_ids] + region_starts[region_ids],
                "size": (ends - starts).astype(np.int32),
                "periodic": _is_periodic(
                    chunk, starts - chunk_start, ends - chunk_start, min_bytes
                ),
            }
        )


def _is_periodic(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_bytes: int
) -> pa.Array:
    """Check whether each segment may contain the same window twice, and so match itself.

    If it does, the bytes common to all its windows must occur again later in the segment.
    """
    text = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    has_repeat = [
        text.find(text[b - min_bytes : a + min_bytes], b - min_bytes + 1, b) >= 0
        for a, b in spans
    ]
    return pa.array(has_repeat, pa.bool_())


def _split_regions(regions: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_batch(batch, min_bytes, anchor_bytes)

    document_type = regions.schema["document"].dataType.simpleString()
    location_fields = f"document {document_type}, start long, size int"
    schema = f"anchor long, digest long, {location_fields}, periodic boolean"
    return regions.select("document", "start", "bytes").mapInArrow(
        split_partition, schema
    )


def _substring(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _with_bytes(segments: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Add each segment's ``bytes``, grouping by document so that each text joins to one row."""

    def extract_segments(text: Column) -> Column:
        def add_bytes(segment: Column) -> Column:
            segment_bytes = _substring(
                text, segment["start"], segment["start"] + segment["size"]
            )
            return segment.withField("bytes", segment_bytes)

        return transform("pieces", add_bytes)

    segments_by_doc = segments.groupBy("document").agg(
        collect_set(struct("*")).alias("pieces")
    )
    joined = distinct_texts.join(segments_by_doc, "document")
    return joined.select(inline(evaluate_once(col("bytes"), extract_segments)))


def _pieces_to_regions(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """The pieces' bytes, to cut again. Two copies show a repeated row as well as all of them."""
    locations = staged(segments.groupBy("document", "start", "size").count())
    matched_texts = texts.dropDuplicates(["document"]).join(
        locations, "document", "left_semi"
    )
    copy_number = explode(sequence(lit(1), least("count", lit(2))))
    return _with_bytes(locations.withColumn("copy", copy_number), matched_texts)


def _candidate_pieces(texts: DataFrame, min_bytes: int, max_variants: int) -> DataFrame:
    """Return the segments that may contain a duplicate window, splitting skewed anchors."""
    regions = texts.withColumn("start", lit(0).cast("long"))
    candidates = []
    for anchor_bytes in (ceil(min_bytes / 3), ceil(min_bytes * 0.9), min_bytes):
        segments = staged(_split_regions(regions, min_bytes, anchor_bytes))
        repeated_anchors = staged(
            segments.groupBy("anchor")
            .agg(count("*").alias("pieces"), bool_or("periodic").alias("periodic"))
            .filter((col("pieces") > 1) | col("periodic"))
            .select("anchor")
        )
        # Sample the join keys: nearly all anchors are distinct, so a full count would reshuffle them.
        segments = skew_join(
            segments, repeated_anchors, "anchor", how="left_semi", sample_step=10
        )
        segments = staged(segments.drop("periodic"))
        variant_counts = segments.groupBy("anchor").agg(
            count_distinct("digest").alias("variants")
        )
        skewed_anchors = staged(
            variant_counts.filter(col("variants") > max_variants).select("anchor")
        )
        if anchor_bytes == min_bytes or skewed_anchors.isEmpty():
            break
        candidates.append(
            skew_join(segments, skewed_anchors, "anchor", how="left_anti")
        )
        regions = _pieces_to_regions(
            skew_join(segments, skewed_anchors, "anchor", how="left_semi"), texts
        )
    return union_all([*candidates, segments])


def repeated_spans(
    strings: pa.Array, copies: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each run of duplicate windows in ``strings``."""
    n_shards = min(len(strings), max(2, ceil(strings.nbytes / _SHARD_BYTES)))
    shard_ids = np.arange(len(strings)) % n_shards
    shard_order = np.argsort(shard_ids, kind="stable")
    data, offsets = byte_view(strings.take(shard_order))
    text = np.insert(
        data.astype(np.min_scalar_type(int(data.max()) + 1)) + 1, offsets[1:], 0
    )
    string_ids, positions = expand_run_lengths(np.diff(offsets) + 1)

    shard_offsets = (offsets + np.arange(len(offsets)))[
        lengths_to_offsets(np.bincount(shard_ids))
    ]
    transforms = [
        bwt.transform(text[start:end], start) for start, end in pairwise(shard_offsets)
    ]
    index = bwt.merge(transforms, min_bytes)
    weights = copies[shard_order][string_ids] * (
        positions + min_bytes <= np.diff(offsets)[string_ids]
    )
    boundaries = np.flatnonzero(
        np.diff(bwt.find_repeat_starts(index, weights, min_bytes), prepend=False)
    )
    first = boundaries[::2]
    last = boundaries[1::2] - 1
    return shard_order[string_ids[first]], positions[first], positions[last] + min_bytes


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, max_variants: int
) -> DataFrame:
    """Return ``document``, ``start`` and ``end`` of spans covering exactly the duplicate bytes.

    The spans may overlap.
    """
    segments = _candidate_pieces(texts, min_bytes, max_variants)
    first_location = F.min(struct("document", "start", "size"))
    variants = staged(
        segments.groupBy("anchor", "digest")
        .agg(count("*").alias("copies"), first_location.alias("one"))
        .select("anchor", "digest", "copies", "one.*")
    )
    (total_bytes,) = variants.agg(zeroifnull(F.sum("size"))).first()
    n_buckets = max(
        ceil(total_bytes / _BUCKET_BYTES), shuffle_partitions(texts.sparkSession)
    )

    def find_bucket_spans(bucket: pa.Table) -> pa.Table:
        strings = bucket["bytes"].combine_chunks()
        copies = bucket["copies"].to_numpy()
        rows, starts, ends = repeated_spans(strings, copies, min_bytes)
        keys = {name: bucket[name].take(rows) for name in ("anchor", "digest")}
        return pa.table({**keys, "first": starts, "after": ends})

    spans = (
        _with_bytes(variants, texts.dropDuplicates(["document"]))
        .select("anchor", "digest", "copies", "bytes")
        .withColumn("bucket", pmod("anchor", lit(n_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_spans, "anchor long, digest long, first long, after long"
        )
    )
    return skew_join(segments, staged(spans), "anchor", "digest").select(
        "document",
        (col("start") + col("first")).alias("start"),
        (col("start") + col("after")).alias("end"),
    )


def _merge_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and ends are sorted independently, so a gap is wherever a start exceeds the previous end.
    """
    starts, ends = col("starts"), col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    merged_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
    )
    spans = zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: struct(a.alias("start"), b.alias("end")),
    )
    distinct_spans = collect_set(struct("start", "end"))
    sorted_bounds = [
        sort_array(distinct_spans[field]).alias(f"{field}s")
        for field in ("start", "end")
    ]
    return (
        duplicate_spans.groupBy("document")
        .agg(*sorted_bounds)
        .select("document", spans.alias("spans"))
    )


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = MIN_BYTES, max_variants: int = MAX_VARIANTS
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. Occurrences may be in the same text and may overlap, but no
    match crosses a text boundary. All occurrences are removed, so duplicate rows become empty
    unless they are shorter than ``min_bytes``. ``max_variants`` bounds the work per task and
    doesn't affect the result.

    Returns per row ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (structs of zero-based
    ``start`` and ``end``) and the ``kept`` bytes. A removal may split a multi-byte character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(document_key(), text_or_empty().cast("binary").alias("bytes"))
    duplicate_spans = staged(
        _merge_spans(_find_duplicate_spans(texts, min_bytes, max_variants))
    )

    def remove_spans(text: Column) -> Column:
        starts = array_prepend("spans.end", lit(0).cast("long"))
        ends = array_append("spans.start", col("n_bytes"))
        parts = zip_with(
            starts, ends, lambda a, b: _substring(text, a, b).cast("string")
        )
        return array_join(parts, "").cast("binary")

    n_bytes = length("bytes").cast("long")
    spans = coalesce("spans", array())
    remaining_bytes = evaluate_once(col("bytes"), remove_spans).alias("kept")
    joined = skew_join(texts, duplicate_spans, "document", how="left")
    annotated = joined.withColumns({"n_bytes": n_bytes, "spans": spans})
    return annotated.select("document.doc_id", "n_bytes", "spans", remaining_bytes)
