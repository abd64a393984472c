"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them without re-sorting.

A collection is an array of symbols in which each string is terminated by 0. Terminators are
treated as distinct, so a common prefix never extends past the end of a string.

The merge refines an interleave of the shards' rows, one symbol of depth per pass (Holt and
McMillan, 2014). The pass that first distinguishes two adjacent rows gives the length of their
longest common prefix, or LCP (Egidi and Manzini, 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillcast.llm.arrays import has_equal_neighbour, lengths_to_offsets, run_starts

# Two ranks and a position are packed into one 64-bit sort key.
_BITS = 21
MAX_SHARD_SYMBOLS = 1 << _BITS
# The initial sort key packs this many leading symbols instead of two ranks.
_LEAD, _SYMBOL_BITS = 4, 9
# The first merge passes touch nearly every row, so they are combined into one step.
_FIRST_PASSES = 63 // _SYMBOL_BITS


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """A BWT with its LCP array and suffix array, one row per suffix in sorted order."""

    symbols: np.ndarray  # symbol preceding the suffix; 0 at the start of a string
    lcp: np.ndarray  # length of the common prefix with the previous row
    positions: np.ndarray  # start position of the suffix (the suffix array)


def _forward_fill_run_starts(
    is_run_start: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Forward-fill each run with its first value. ``values`` must be in ascending order."""
    start_values = values * is_run_start
    return np.maximum.accumulate(start_values, out=start_values)


def _pack_leading_symbols(text: np.ndarray) -> np.ndarray:
    """Pack each suffix's leading symbols into one integer, zero-padded after its terminator."""
    padded = np.pad(text, (0, _LEAD))
    keys = text.astype(np.int64)
    next_symbols = text
    for offset in range(1, _LEAD):
        next_symbols = padded[offset : offset + len(text)] * (next_symbols != 0)
        keys <<= _SYMBOL_BITS
        keys |= next_symbols
    return keys


def transform(text: np.ndarray, first_position: int = 0) -> BurrowsWheelerTransform:
    """Build one shard's BWT by prefix doubling, with positions offset by ``first_position``."""
    if len(text) >= MAX_SHARD_SYMBOLS:
        raise ValueError(f"a shard must have fewer than {MAX_SHARD_SYMBOLS} symbols")
    tied_rows = suffixes = np.arange(len(text))
    order = np.empty_like(tied_rows)
    rank = np.empty_like(tied_rows)
    levels = []
    keys = _pack_leading_symbols(text)
    prefix_len = _LEAD
    while len(tied_rows):
        packed = np.sort(keys << _BITS | suffixes)
        suffixes = packed & (MAX_SHARD_SYMBOLS - 1)
        keys = packed >> _BITS
        is_start = run_starts(keys)
        if not levels:
            is_start |= keys & ((1 << _SYMBOL_BITS) - 1) == 0
        order[tied_rows], rank[suffixes] = suffixes, _forward_fill_run_starts(
            is_start, tied_rows
        )
        levels.append(
            (prefix_len, rank.astype(np.int32), tied_rows.compress(~is_start))
        )
        unresolved = np.flatnonzero(has_equal_neighbour(is_start))
        tied_rows = tied_rows.take(unresolved)
        suffixes = suffixes.take(unresolved)
        keys = rank.take(suffixes) << _BITS | rank.take(suffixes + prefix_len)
        prefix_len = 2 * prefix_len

    # Suffixes with equal ranks at a level share a prefix of that level's length.
    lcp = np.zeros_like(order)
    for prefix_len, ranks, rows in reversed(levels):
        row_lcp = lcp.take(rows)
        is_match = ranks.take(order.take(rows) + row_lcp) == ranks.take(
            order.take(rows - 1) + row_lcp
        )
        lcp[rows] = row_lcp + is_match * prefix_len
    curr_pos = order[1:] + lcp[1:]
    prev_pos = order[:-1] + lcp[1:]
    is_match = True
    for offset in range(_LEAD - 1):
        shifted = np.pad(text, (0, offset))[offset:]
        symbols = shifted.take(curr_pos)
        is_match &= (symbols == shifted.take(prev_pos)) & (symbols != 0)
        lcp[1:] += is_match
    return BurrowsWheelerTransform(text.take(order - 1), lcp, order + first_position)


def _first_to_last_mapping(
    shards: Sequence[BurrowsWheelerTransform], offsets: np.ndarray
) -> np.ndarray:
    """Map each row of each shard to the row of the suffix one symbol shorter (the FL mapping)."""
    mappings = [
        shard.symbols.argsort(kind="stable") + offset
        for shard, offset in zip(shards, offsets)
    ]
    return np.concatenate(mappings)


def _coarse_interleave(
    symbols: np.ndarray, fl_map: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows sorted by their first ``depth`` symbols, and their LCP capped at ``depth``.

    Each shard is already sorted by those symbols, so the stable sort only merges runs.
    """
    first_key = symbols[fl_map].astype(np.int64) << _SYMBOL_BITS * (depth - 1)
    has_next = first_key != 0
    # Row 0 is a terminator, so pointing to it ends a suffix.
    next_rows = fl_map * has_next
    keys = first_key
    lengths = has_next.view(np.uint8)
    for _ in range(1, depth):
        keys = first_key | keys[next_rows] >> _SYMBOL_BITS
        lengths = lengths[next_rows] + has_next
    rows = keys.argsort(kind="stable")
    keys, lcp = keys[rows], np.zeros_like(lengths)
    diff_bits = keys[1:] ^ keys[:-1]
    for n_trailing in range(depth):
        lcp[1:] += diff_bits < 1 << _SYMBOL_BITS * n_trailing
    return rows, np.minimum(lcp, lengths[rows]).astype(np.int64)


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return a mask of run boundaries, with one entry before each value and one after the last."""
    is_boundary = np.empty(len(values) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary


def _in_split_multi_shard_block(
    bounds: np.ndarray, blocks: np.ndarray, shard_ids: np.ndarray
) -> np.ndarray:
    """Flag rows whose parent block, delimited by ``bounds``, has split and spans several shards."""
    starts, ends = bounds[:-1], bounds[1:]
    shard_changes = _run_boundaries(shard_ids)
    shard_changes[bounds] = False
    is_multi_shard = np.logical_or.reduceat(shard_changes, starts)
    return (is_multi_shard & (blocks[starts] != blocks[ends - 1])).repeat(ends - starts)


def _interleave(block_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the merged row order, filling blocks shard by shard and keeping each shard's order."""
    rows = np.arange(len(block_ids))
    interleave = np.empty_like(rows)
    next_free = rows.copy()
    for shard in map(slice, offsets, offsets[1:]):
        blocks = block_ids[shard]
        slots = (
            next_free[blocks]
            + rows[shard]
            - _forward_fill_run_starts(run_starts(blocks), rows[shard])
        )
        interleave[slots] = rows[shard]
        np.add.at(next_free, blocks, 1)
    return interleave


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> BurrowsWheelerTransform:
    """Merge shard BWTs, ordering rows by ``depth`` symbols and capping ``lcp`` at ``depth``.

    Rows with the same prefix so far form a block, within which each shard's order is preserved.
    Each pass stably sorts the rows by their preceding symbol, which orders the extended suffixes
    one symbol deeper. A block can split only if the block it extends has just split, and needs
    splitting only if it spans several shards, so the pass skips all other rows.
    """
    offsets = lengths_to_offsets([len(shard.symbols) for shard in shards])
    symbols = np.concatenate([shard.symbols for shard in shards])
    shard_ids = np.repeat(np.arange(len(shards), dtype=np.uint16), np.diff(offsets))
    fl_map = _first_to_last_mapping(shards, offsets)
    row_indices = np.arange(len(symbols))
    lf_map = np.empty_like(fl_map)
    block_ids = np.empty_like(fl_map)
    lf_map[fl_map] = row_indices

    initial_depth = min(depth, _FIRST_PASSES)
    rows, lcp = _coarse_interleave(symbols, fl_map, initial_depth)
    is_start, (bounds,) = (
        lcp < initial_depth,
        np.append(lcp < initial_depth - 1, True).nonzero(),
    )
    lcp += (depth - initial_depth) * ~is_start
    # A block's id is the index of its first row in the interleave.
    block_ids[rows] = blocks = _forward_fill_run_starts(is_start, row_indices)

    for prefix_len in range(initial_depth, depth):
        active = _in_split_multi_shard_block(bounds, blocks, shard_ids.take(rows))
        rows, blocks = rows[active], blocks[active]
        preceding = symbols.take(rows)
        order = preceding.argsort(kind="stable")[
            len(preceding) - np.count_nonzero(preceding) :
        ]
        if not len(order):
            break
        rows = lf_map.take(rows.take(order))
        parents = block_ids.take(rows)
        is_bound = _run_boundaries(parents)
        (bounds,), (splits,) = (
            is_bound.nonzero(),
            (is_bound | _run_boundaries(blocks[order])).nonzero(),
        )
        starts = splits[:-1]
        is_parent_start = is_bound[starts]
        child_ids = (
            parents[starts] + starts - _forward_fill_run_starts(is_parent_start, starts)
        )
        lcp[child_ids[~is_parent_start]] = prefix_len
        block_ids[rows] = blocks = child_ids.repeat(splits[1:] - starts)

    interleave = _interleave(block_ids, offsets)
    # Adjacent rows from the same shard were also adjacent in that shard, so reuse its LCP.
    shard_lcp = np.minimum(np.concatenate([shard.lcp for shard in shards]), depth)[
        interleave
    ]
    lcp = np.where(run_starts(shard_ids[interleave]), lcp, shard_lcp)
    positions = np.concatenate([shard.positions for shard in shards])
    return BurrowsWheelerTransform(symbols[interleave], lcp, positions[interleave])


def find_repeat_starts(
    index: BurrowsWheelerTransform, counts: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position that starts a repeated substring of ``length`` symbols.

    ``counts`` is the number of occurrences each position represents, or 0 if its string has too
    few symbols left. Equal substrings form an interval of rows with ``lcp`` of at least ``length``.
    """
    intervals = np.cumsum(index.lcp < length)
    is_repeat = np.empty(len(counts), bool)
    is_repeat[index.positions] = (np.bincount(intervals, counts[index.positions]) > 1)[
        intervals
    ]
    return is_repeat
