"""Find the shingles that occur in more than one text, using a single shuffle.

Most shingles occur in only one text and cannot contribute to a match. Hashes are packed into arrays
for the shuffle, at little more than eight bytes each, and only shared shingles are emitted as rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillcast.llm.arrays import (
    has_equal_neighbour,
    lengths_to_offsets,
    run_starts,
    slice_text_batches,
)
from tillcast.session import shuffle_partitions

# Maps texts to the row index, hash and weight of each text's distinct shingles, sorted by hash.
PostingsFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Low bits of a shingle hash that are reserved for the row index within a batch slice.
_ROW_BITS = 12
ROW_MASK = (1 << _ROW_BITS) - 1
# Sentinel hash that no shingle can have. Its posting holds the text's total shingle weight.
WHOLE_TEXT = 1

_SLICE_BYTES = 4 << 20
# Target bytes of input text per bucket. A bucket's shingles are compared as one group.
_BUCKET_BYTES = 4 << 20


def _pack_postings(
    batch: pa.RecordBatch, postings_fn: PostingsFn, n_buckets: int
) -> pa.RecordBatch:
    """Pack a batch's postings into one row per bucket.

    Only one posting per shingle goes to the shingle's hash bucket. The rest are already ``known``
    to be shared and are salted across buckets, so very common shingles do not cause skew.
    """
    rows, shingles, tf = postings_fn(batch["text"])
    is_first = run_starts(shingles)
    all_rows = np.arange(len(batch))
    bucket_ids = (
        np.append((shingles >> _ROW_BITS) + np.where(is_first, 0, rows), all_rows)
        % n_buckets
    )
    columns = {
        "shingle": np.append(shingles, np.full(len(batch), WHOLE_TEXT)),
        "tf": np.append(tf, np.bincount(rows, tf, len(batch))),
        "known": np.append(has_equal_neighbour(is_first), np.ones(len(batch), bool)),
    }
    rows = np.append(rows, all_rows)
    columns["node"] = batch["node"].to_numpy()[rows]
    # Sort by row within each bucket so that the node ids compress well.
    order = np.argsort(bucket_ids << _ROW_BITS | rows)
    unique_buckets, sizes = np.unique(bucket_ids, return_counts=True)
    list_columns = {
        k: pa.ListArray.from_arrays(lengths_to_offsets(sizes), v[order])
        for k, v in columns.items()
    }
    return pa.record_batch({"bucket": unique_buckets.astype(np.int32), **list_columns})


def _filter_shared_postings(bucket: pa.Table) -> pa.Table:
    columns = {
        name: pc.list_flatten(bucket[name]) for name in ("node", "shingle", "tf")
    }
    shingles = columns["shingle"].to_numpy()
    keep_mask = pc.list_flatten(bucket["known"]).to_numpy()
    order = np.argsort(shingles)
    keep_mask[order[has_equal_neighbour(run_starts(shingles[order]))]] = True
    return pa.table(columns).filter(keep_mask).combine_chunks()


def shared_postings(
    texts: DataFrame, postings_fn: PostingsFn, text_bytes: int
) -> DataFrame:
    """Return ``node``, ``shingle`` and ``tf`` for shared shingles, plus each text's total weight.

    ``texts`` must hold distinct ``text`` values, each with a ``node`` id. ``text_bytes`` is their
    total size.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_buckets = n_partitions * (1 + text_bytes // (_BUCKET_BYTES * n_partitions))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES, 1 << _ROW_BITS):
            yield _pack_postings(batch, postings_fn, n_buckets)

    postings_schema = (
        "shingle array<long>, tf array<double>, known array<boolean>, node array<long>"
    )
    packed = texts.select("node", "text").mapInArrow(
        pack_partition, f"bucket int, {postings_schema}"
    )
    # Assign buckets round-robin. Hash partitioning would give some tasks several times the mean load.
    partitioned = packed.repartitionById(n_partitions, col("bucket"))
    return partitioned.groupBy("bucket").applyInArrow(
        _filter_shared_postings, "node long, shingle long, tf double"
    )
