"""Detect and collapse periodic runs (word-level tandem repeats) in text.

In a run of period q that spans at least three periods, at least 2q consecutive words recur q words
later. If the text is split into blocks of at most q words, one whole block must therefore recur at
that distance. The block size doubles at each scale, and an exact convolution finds all occurrences
of every block in the window that follows it. Each match is a seed, which is extended in both
directions for as long as the words match.

A text of n words takes O(n log^2 n) time, however repetitive it is. Texts are processed in batches
within their input partitions, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillcast.llm.arrays import (
    make_byte_mask,
    factorize,
    lengths_to_offsets,
    run_starts,
    split_words,
    slice_text_batches,
    expand_run_lengths,
)
from tillcast.llm.documents import doc_id_as_long, valid_utf8_text
from tillcast.llm.ntt import block_occurrences

_WORD_BYTES = make_byte_mask(rb"[^ \t-\r]")
_SLICE_BYTES = 2 << 20
_RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,"
    " collapsed string"
)


@dataclass(frozen=True)
class RunThresholds:
    """Minimum length of a run, in words and in periods. ``min_periods`` must be at least 3."""

    min_words: int = 24
    min_periods: int = 3

    def __post_init__(self) -> None:
        if self.min_periods < 3:
            raise ValueError("a run needs at least three periods")

    def shortest(self, period: np.ndarray | int) -> np.ndarray:
        """Return the minimum length in words of a run with this period."""
        return np.maximum(self.min_words, self.min_periods * period)

    def scales(self, n_words: int) -> Iterator[tuple[int, int]]:
        """Yield ``(block_size, min_period)`` for each scale needed for a text of ``n_words``.

        Each scale covers ``block_size`` consecutive periods, starting at ``min_period``.
        """
        block_size = 1 << (max(self.min_words // 3, 1).bit_length() - 1)
        min_period = 1
        while self.shortest(min_period) <= n_words:
            yield block_size, min_period
            min_period += block_size
            block_size = min_period - 1


class _Stretches(NamedTuple):
    """Periodic word spans ``[start, end)``, as offsets into the concatenated texts."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    def take(self, selection: np.ndarray) -> "_Stretches":
        return _Stretches(*(column[selection] for column in self))


def _find_seeds(
    word_ids: np.ndarray, counts: np.ndarray, thresholds: RunThresholds
) -> _Stretches:
    """Find the seeds at all scales. Each spans from a block to the end of one of its repeats."""
    offsets = lengths_to_offsets(counts)
    seeds = [np.empty((4, 0), np.int64)]
    for size, min_period in thresholds.scales(counts.max()):
        texts, blocks = expand_run_lengths(
            (counts - min_period) // size * (counts >= thresholds.shortest(min_period))
        )
        starts = offsets[texts] + blocks * size
        matches = block_occurrences(word_ids, starts, size, min_period)
        # Drop redundant seeds: a previous block that matches at the same distance seeds the same run.
        matches[:, 1:] &= ~matches[:, :-1] | (blocks[1:] == 0)
        shift, block = np.nonzero(matches)
        period = min_period + shift
        seeds.append(
            np.stack(
                [texts[block], starts[block], starts[block] + period + size, period]
            )
        )
    all_seeds = _Stretches(*np.concatenate(seeds, axis=1))
    return all_seeds.take(all_seeds.end <= offsets[all_seeds.text + 1])


def _extend_seeds(
    seeds: _Stretches, word_ids: np.ndarray, counts: np.ndarray
) -> _Stretches:
    """Extend each seed in both directions while its period holds, using binary lifting.

    Prefix doubling first assigns an id to every n-gram of each step length, so a step is a single
    comparison. Extending word by word would take quadratic time on texts with few distinct words.
    """
    has_seed = np.bincount(seeds.text, minlength=len(counts)) > 0
    ngram_ids = {1: word_ids[has_seed.repeat(counts)].astype(np.int32)}
    while 2 * (step := max(ngram_ids)) < counts[has_seed].max(initial=0):
        pairs = ngram_ids[step].astype(np.int64) << 32 | np.roll(ngram_ids[step], -step)
        ngram_ids[2 * step] = factorize(pairs).astype(np.int32)

    text_start = lengths_to_offsets(counts * has_seed)[seeds.text]
    text_end = text_start + counts[seeds.text]
    skipped = lengths_to_offsets(counts)[seeds.text] - text_start
    start = seeds.start - skipped
    end = seeds.end - skipped

    def repeats_at_period(step: int, position: np.ndarray) -> np.ndarray:
        left, right = (
            ngram_ids[step].take(idx, mode="clip")
            for idx in (position, position + seeds.period)
        )
        return left == right

    for step in reversed(ngram_ids):
        start -= step * (
            (start - step >= text_start) & repeats_at_period(step, start - step)
        )
        end += step * (
            (end + step <= text_end) & repeats_at_period(step, end - seeds.period)
        )
    return _Stretches(seeds.text, start + skipped, end + skipped, seeds.period)


def _detect_runs(
    word_ids: np.ndarray, counts: np.ndarray, thresholds: RunThresholds
) -> _Stretches:
    """Return all runs, sorted by start and period.

    Multiples of a period extend to the same span, so only the smallest period is kept.
    """
    spans = _extend_seeds(_find_seeds(word_ids, counts, thresholds), word_ids, counts)
    runs = spans.take(spans.end - spans.start >= thresholds.shortest(spans.period))
    # If two runs have the same start, the one with the longer period ends later.
    sorted_runs = runs.take(np.lexsort([runs.period, runs.end, runs.start]))
    return sorted_runs.take(run_starts(sorted_runs.start) | run_starts(sorted_runs.end))


def _process_batch(batch: pa.RecordBatch, thresholds: RunThresholds) -> pa.RecordBatch:
    words, counts = split_words(batch["text"], _WORD_BYTES)
    runs = _detect_runs(factorize(words), counts, thresholds)
    offsets = lengths_to_offsets(counts)
    fields = [runs.start - offsets[runs.text], runs.end - runs.start, runs.period]
    run_structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])

    repeat_starts = np.bincount(runs.start + runs.period, minlength=len(words) + 1)
    repeat_ends = np.bincount(runs.end, minlength=len(words) + 1)
    keep_mask = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    kept_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(" ", words.type))
    columns = {
        "doc_id": batch["doc_id"],
        "n_words": counts,
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(runs.start, offsets), run_structs
        ),
        "collapsed": collapsed.cast(batch["text"].type),
    }
    return pa.record_batch(columns)


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Find the periodic runs in each row's text and collapse each run to its first period.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of
    words, reported with its smallest period. Runs may overlap or nest, and a word is removed if it
    lies in any run beyond that run's first period. A null or blank text has no words and no runs.
    Duplicate input rows each produce an output row.

    Returns ``doc_id``, ``n_words``, ``runs`` (structs of zero-based ``start``, ``length`` and
    ``period``, sorted by start and period) and ``collapsed`` (the remaining words, space-separated).
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield _process_batch(batch, thresholds)

    return docs.select(doc_id_as_long(), valid_utf8_text()).mapInArrow(
        process_partition, _RESULT_SCHEMA
    )
