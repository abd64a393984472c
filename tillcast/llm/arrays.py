"""NumPy views of Arrow string arrays for vectorized batch processing."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    """Slice batches to at most ``max_bytes`` of ``text``. An oversized text gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def has_equal_neighbour(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking elements in runs longer than one, given a ``run_starts`` mask."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def scramble(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, one code per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def make_byte_mask(pattern: bytes) -> np.ndarray:
    """Return a mask marking which of the 256 byte values match the pattern."""
    return np.array([bool(re.match(pattern, bytes([value]))) for value in range(256)])


def split_words(
    texts: pa.Array, word_byte_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return all words in order, along with the word count per text.

    A word is a maximal run of bytes selected by a mask from ``make_byte_mask``. The mask must
    include either all bytes >= 128 or none, so that multibyte characters are never split.
    """
    data, offsets = byte_view(texts)
    in_word = word_byte_mask[data]
    after_boundary = np.append(True, ~in_word)
    after_boundary[offsets] = True
    is_word_start = in_word & after_boundary[:-1]
    word_data = data[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    buffers = map(pa.py_buffer, (word_offsets, word_data))
    words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return words, np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    # In UTF-8, Latin-1 symbols start with the byte C2, and general punctuation with E2 80.
    symbol_starts = np.flatnonzero(data == 0xC2)
    punctuation_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[symbol_starts[:, None] + np.arange(2)] = False
    in_word[punctuation_starts[:, None] + np.arange(3)] = False
    return in_word


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    return np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))


@dataclass(frozen=True)
class Words:
    """Lowercased words from a batch of texts, split on whitespace and punctuation."""

    loads: np.ndarray  # the eight bytes starting at each offset, as a uint64
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray  # words per text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts, which must be non-null and valid UTF-8."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, offsets = byte_view(
            pc.binary_join_element_wise(pc.utf8_lower(texts), empty, space)
        )
        boundaries = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        return cls(
            _sliding_uint64_view(data),
            starts,
            ends - starts,
            np.diff(np.searchsorted(starts, offsets)),
        )

    def _load(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        return self.loads[positions] << unused_bits

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = scramble(self._load(self.starts, self.lengths))
        long_word_indices = np.flatnonzero(self.lengths > 8)
        run_indices, chunk_indices = expand_run_lengths(
            (self.lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[run_indices]
        chunk_offsets = 8 * (chunk_indices + 1)
        chunk_hashes = scramble(
            self._load(
                self.starts[word_indices] + chunk_offsets,
                self.lengths[word_indices] - chunk_offsets,
            )
        )
        np.add.at(
            hashes,
            word_indices,
            scramble(chunk_hashes + chunk_offsets.astype(np.uint64)),
        )
        return hashes

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash each word's first ``prefix_length`` bytes (max 7), distinct from full-word hashes."""
        return scramble(
            self._load(self.starts, np.minimum(self.lengths, prefix_length))
            | prefix_length
        )


def content_hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across machines. Strings must be non-empty."""
    data, offsets = byte_view(values)
    lengths = np.diff(offsets)
    as_words = Words(
        _sliding_uint64_view(data), offsets[:-1], lengths, np.ones_like(lengths)
    )
    return scramble(as_words.hashes() + lengths.astype(np.uint64))
