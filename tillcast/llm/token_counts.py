"""Count tokens per section or field of a document.

Tokenizing sections separately gives different tokens at their boundaries than a model would see.
Each document is therefore tokenized once in full, every token is mapped back to its character span,
and those spans are joined to the sections. The join runs on two sorted lists inside the task that
tokenized the text, so tokens are never shuffled.

A token that overlaps several sections is assigned to exactly one by an allocation rule:

- ``first``: the first section that it overlaps;
- ``last``: the last section that it overlaps;
- ``largest``: the section with the largest character overlap, with ties going to the first.
"""

import base64
import os
from collections.abc import Iterator, Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    transform,
)

from tillcast.functions.columns import named
from tillcast.llm.arrays import (
    byte_view,
    lengths_to_offsets,
    run_starts,
    slice_text_batches,
    expand_run_lengths,
)
from tillcast.llm.documents import doc_id_as_long, valid_utf8_text
from tillcast.sources import filesystem

AllocationRule = Literal["first", "last", "largest"]
Spans = tuple[np.ndarray, np.ndarray]

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for byte-level BPE. Very long whitespace runs are matched in chunks to
# avoid a stack overflow in the regex engine.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,500000}(?!\S)|\s"

_SLICE_BYTES = 1 << 20
_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, n_outside long,"
    " sections array<struct<name: string, start: long, end: long, n_tokens: long>>"
)


class _Tokenizer:
    """A byte-level BPE tokenizer. Each vocabulary line holds a base64 token and its rank."""

    def __init__(self, vocabulary: str, pattern: str) -> None:
        entries = (line.split() for line in vocabulary.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            "counting", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: pa.Array) -> tuple[Spans, np.ndarray]:
        """Return each token's character span, relative to the batch, and the token count per text.

        A token that contains part of a multi-byte character spans the whole character.
        """
        encode = self._encoding.encode_to_numpy
        tokens = [encode(text, disallowed_special=()) for text in texts.to_pylist()]
        byte_offsets = lengths_to_offsets(self._sizes[np.concatenate(tokens)])
        cumulative_chars = np.cumsum(byte_view(texts)[0] & 0xC0 != 0x80, dtype=np.int32)
        spans = (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )
        return spans, np.array(list(map(len, tokens)), np.int64)


def allocate_tokens(
    tokens: Spans, sections: Spans, rule: AllocationRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's section index (-1 if none) and the number of sections that it overlaps.

    Both inputs must be sorted, and sections must be non-empty and non-overlapping.
    """
    (token_starts, token_ends), (section_starts, section_ends) = tokens, sections
    first_section = np.searchsorted(section_ends, token_starts, "right")
    n_overlaps = np.searchsorted(section_starts, token_ends, "left") - first_section
    assignments = (
        first_section + n_overlaps - 1 if rule == "last" else first_section.copy()
    )
    if rule == "largest":
        crossing_tokens = np.flatnonzero(n_overlaps > 1)
        crossing_idx, positions = expand_run_lengths(n_overlaps[crossing_tokens])
        token_idx = crossing_tokens[crossing_idx]
        section_idx = first_section[token_idx] + positions
        overlap = np.minimum(token_ends[token_idx], section_ends[section_idx])
        overlap -= np.maximum(token_starts[token_idx], section_starts[section_idx])
        assignments[crossing_tokens] = section_idx[np.lexsort((-overlap, token_idx))][
            run_starts(token_idx)
        ]
    return np.where(n_overlaps > 0, assignments, -1), n_overlaps


def _count_batch_tokens(
    batch: pa.RecordBatch, tokenizer: _Tokenizer, rule: AllocationRule
) -> pa.RecordBatch:
    """Count tokens per document and section in a batch.

    ``layout`` divides each text into contiguous segments. Segments with a name are sections.
    """
    tokens, n_tokens = tokenizer.spans(batch["text"])
    segments = batch["layout"].flatten()
    segment_docs, segment_positions = expand_run_lengths(
        batch["layout"].value_lengths().to_numpy()
    )
    lengths = segments.field("length").to_numpy()
    offsets = lengths_to_offsets(lengths)
    is_section = segments.field("name").is_valid().to_numpy(zero_copy_only=False)
    nonempty_idx = np.flatnonzero(is_section & (lengths > 0))

    assignments, n_overlaps = allocate_tokens(
        tokens, (offsets[nonempty_idx], offsets[nonempty_idx + 1]), rule
    )
    token_counts = np.bincount(
        nonempty_idx[assignments[assignments >= 0]], minlength=len(segments)
    )
    starts = offsets[:-1] - offsets[np.arange(len(segments)) - segment_positions]
    columns = {"start": starts, "end": starts + lengths, "n_tokens": token_counts}
    sections = pa.record_batch({"name": segments.field("name"), **columns}).filter(
        is_section
    )
    section_offsets = lengths_to_offsets(
        np.bincount(segment_docs[is_section], minlength=len(batch))
    )
    token_docs = np.repeat(np.arange(len(batch)), n_tokens)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": n_tokens,
            "n_crossing": np.bincount(token_docs[n_overlaps > 1], minlength=len(batch)),
            "n_outside": np.bincount(token_docs[n_overlaps == 0], minlength=len(batch)),
            "sections": pa.ListArray.from_arrays(
                section_offsets, sections.to_struct_array()
            ),
        }
    )


def _count_section_tokens(
    docs_with_layout: DataFrame,
    vocabulary: str | None,
    rule: AllocationRule,
    pattern: str,
) -> DataFrame:
    if rule not in get_args(AllocationRule):
        raise ValueError(f"rule must be one of {get_args(AllocationRule)}")
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a vocabulary, or set TOKENIZER_DIR to find {DEFAULT_VOCABULARY}"
        )
    spark = docs_with_layout.sparkSession
    path = (
        vocabulary
        or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
    )
    vocabulary_text = filesystem.read_text(spark, path)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _Tokenizer(vocabulary_text, pattern)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield _count_batch_tokens(batch, tokenizer, rule)

    return docs_with_layout.mapInArrow(count_tokens, _SCHEMA)


def _layout_segment(name: Column, text: Column) -> Column:
    return struct(name.cast("string").alias("name"), length(text).alias("length"))


def count_paragraph_tokens(
    docs: DataFrame,
    vocabulary: str | None = None,
    rule: AllocationRule = "largest",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens per row and per paragraph. A paragraph includes its trailing newlines.

    ``vocabulary`` is the path of a BPE rank file, by default one in ``TOKENIZER_DIR``. Strings that
    look like special tokens are treated as ordinary text. A null or empty text has no tokens and no
    sections. A run of over 500,000 whitespace characters is encoded in chunks, which may add a
    token at each chunk boundary.

    Returns ``doc_id``, ``n_tokens``, ``n_crossing`` (tokens that overlap several sections),
    ``n_outside`` (tokens that overlap none) and ``sections``: structs of ``name`` (the zero-based
    paragraph index), ``start`` and ``end`` in code points, and ``n_tokens``. The section counts and
    ``n_outside`` sum to the document's token count.
    """
    paragraphs = regexp_extract_all("text", lit(r"[^\n]+\n*|\n+"), 0)
    layout = transform(paragraphs, lambda paragraph, i: _layout_segment(i, paragraph))
    docs_with_layout = docs.select(doc_id_as_long(), valid_utf8_text()).withColumn(
        "layout", layout
    )
    return _count_section_tokens(docs_with_layout, vocabulary, rule, pattern)


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    separator: str = "\n\n",
    vocabulary: str | None = None,
    rule: AllocationRule = "largest",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Count tokens like ``count_paragraph_tokens``, for ``fields`` concatenated with ``separator``.

    Each field is a section named after its column, and a null field is an empty section. Separators
    belong to no section.
    """
    values = [
        make_valid_utf8(coalesce(named(f).cast("string"), lit(""))) for f in fields
    ]
    separator_segment = _layout_segment(lit(None), lit(separator))
    segments = [
        segment
        for name, value in zip(fields, values)
        for segment in (separator_segment, _layout_segment(lit(name), value))
    ]
    text = concat_ws(separator, *values)
    layout = array(*segments[1:])
    docs_with_layout = records.select(
        doc_id_as_long(), text.alias("text"), layout.alias("layout")
    )
    return _count_section_tokens(docs_with_layout, vocabulary, rule, pattern)
