"""TF-IDF vectors over word shingles, with document frequencies counted over the whole corpus.

A shingle's weight is ``(1 + ln tf) * (1 + ln((1 + texts) / (1 + df)))``. Most shingles are private,
meaning that they occur in only one text. One shuffle of packed hashes filters them out, and each
text's private shingles are replaced by a single feature with their total weight. This preserves the
text's weighted Jaccard similarity to every other text.

The more near duplicates a text has, the more IDF down-weights their common shingles relative to
their edits. Each text therefore also gets a TF-only vector, whose weights do not depend on the corpus.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    inline,
    lit,
    log,
    struct,
    when,
    zeroifnull,
)

from tillcast.llm.arrays import Words, scramble, expand_run_lengths
from tillcast.llm.documents import skew_join
from tillcast.llm.shared_shingles import ROW_MASK, WHOLE_TEXT, shared_postings
from tillcast.sources.scratch import staged


def _build_postings(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, hash and sublinear TF of each text's distinct shingles, sorted by hash."""
    words = Words.of(texts)
    rows, positions = expand_run_lengths(words.counts)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    padded_idx = np.arange(len(rows)) + rows * shingle_words
    padded = np.zeros(len(rows) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[padded_idx] = words.hashes()
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes *= 0x9E3779B97F4A7C15
        hashes += padded[offset : offset + len(hashes)]
    is_start = positions <= np.maximum(words.counts - shingle_words, 0)[rows]
    keys = (
        scramble(hashes[padded_idx[is_start]]).view(np.int64) & ~ROW_MASK
        | rows[is_start]
    )
    keys, counts = np.unique(keys, return_counts=True)
    return keys & ROW_MASK, keys & ~ROW_MASK, 1 + np.log(counts)


def shingle_vectors(
    texts: DataFrame, shingle_words: int, min_shared_ratio: float
) -> DataFrame:
    """Build vectors for texts that share at least ``min_shared_ratio`` of their weight with others.

    ``texts`` is a staged table of distinct ``text`` values, each with a ``node`` id, its ``size`` in
    bytes and a 64-bit ``fingerprint``. Returns ``node``, the ``shared`` and ``private`` weights,
    and ``vector``: a struct of the arrays ``features`` and ``weights``. Each text has up to two
    rows, distinguished by ``with_idf``.
    """
    n_texts, text_bytes = texts.agg(count("*"), zeroifnull(F.sum("size"))).first()

    def idf(doc_freq: Column) -> Column:
        return 1 + log((1 + n_texts) / (1 + doc_freq))

    postings_fn = partial(_build_postings, shingle_words=shingle_words)
    staged_postings = staged(shared_postings(texts, postings_fn, text_bytes))
    postings = staged_postings.filter(col("shingle") != WHOLE_TEXT)
    doc_freqs = staged(postings.groupBy("shingle").count())
    weight = (col("tf") * idf(col("count"))).alias("weight")
    postings_by_node = (
        skew_join(postings, doc_freqs, "shingle")
        .groupBy("node")
        .agg(
            collect_list(struct("shingle", "tf", weight)).alias("entries"),
            F.sum(weight).alias("shared"),
            F.sum("tf").alias("shared_tf"),
        )
    )
    # A term frequency is at least 1, so a smaller remainder is a rounding error.
    remainder = col("tf") - col("shared_tf")
    private_tf = when(remainder > 0.5, remainder).otherwise(0.0)

    def build_vector(
        with_idf: bool, weights_col: str, shared_col: str, private: Column
    ) -> Column:
        def append_private(array_col: str, value: Column) -> Column:
            return when(private > 0, array_append(array_col, value)).otherwise(
                col(array_col)
            )

        vector = struct(
            append_private("entries.shingle", col("fingerprint")).alias("features"),
            append_private(weights_col, private).alias("weights"),
        )
        return struct(
            lit(with_idf).alias("with_idf"),
            col(shared_col).alias("shared"),
            private.alias("private"),
            vector.alias("vector"),
        )

    vectors = array(
        build_vector(True, "entries.weight", "shared", private_tf * idf(lit(1))),
        build_vector(False, "entries.tf", "shared_tf", private_tf),
    )
    return (
        postings_by_node.join(
            staged_postings.filter(col("shingle") == WHOLE_TEXT), "node"
        )
        # Prefilter on TF: private shingles have the highest IDF, so IDF never raises the shared ratio.
        .filter(col("shared_tf") >= min_shared_ratio * (col("shared_tf") + private_tf))
        .join(texts.select("node", "fingerprint"), "node")
        .select("node", inline(vectors))
        .filter(col("shared") >= min_shared_ratio * (col("shared") + col("private")))
    )
