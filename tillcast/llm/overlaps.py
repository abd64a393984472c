"""Exact, vectorised pairwise intersection weights between two collections of weighted sets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillcast.llm.arrays import factorize, lengths_to_offsets, expand_run_lengths

# Approximate cost of enumerating one sparse pair, in cells of a dense matrix product.
_SPARSE_PAIR_COST = 256
# Number of sparse pairs or dense matrix cells materialised per chunk.
_STEP = 1 << 20


@dataclass(frozen=True)
class WeightedSets:
    """``count`` sets in coordinate format: ``owner`` set, ``feature`` id and positive ``weight``."""

    owner: np.ndarray
    feature: np.ndarray
    weight: np.ndarray
    count: int

    @classmethod
    def of(
        cls, features: pa.ChunkedArray, weights: pa.ChunkedArray | None = None
    ) -> "WeightedSets":
        """Build sets from list columns of features and weights. Weights default to 1."""
        set_ids, _ = expand_run_lengths(pc.list_value_length(features).to_numpy())
        weight = (
            np.ones(len(set_ids))
            if weights is None
            else pc.list_flatten(weights).to_numpy()
        )
        return cls(
            set_ids,
            factorize(pc.list_flatten(features).to_numpy()),
            weight,
            len(features),
        )

    def sizes(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owner, self.weight, self.count)

    def entries(self, selection: np.ndarray) -> "WeightedSets":
        """Select entries by boolean mask or index array, preserving the set ids."""
        columns = self.owner, self.feature, self.weight
        return WeightedSets(*(column[selection] for column in columns), self.count)

    def take(self, set_ids: np.ndarray) -> "WeightedSets":
        """Select the sets with the given distinct ids and reindex them in that order."""
        new_ids = np.full(self.count, -1)
        new_ids[set_ids] = np.arange(len(set_ids))
        selected = self.entries(new_ids[self.owner] >= 0)
        return WeightedSets(
            new_ids[selected.owner], selected.feature, selected.weight, len(set_ids)
        )

    def less(self, weights: np.ndarray) -> "WeightedSets":
        """Subtract per-feature weights and drop the entries that are no longer positive."""
        residual = self.weight - weights[self.feature]
        return WeightedSets(self.owner, self.feature, residual, self.count).entries(
            residual > 0
        )


def _add_sparse_overlaps(
    overlaps: np.ndarray, left: WeightedSets, right: WeightedSets
) -> None:
    """Join the entries on feature and add each pair's minimum weight to ``overlaps``."""
    right = right.entries(np.argsort(right.feature))
    start, end = (
        np.searchsorted(right.feature, left.feature, side) for side in ("left", "right")
    )
    pair_offsets = lengths_to_offsets(end - start)
    split_points = np.searchsorted(
        pair_offsets, np.arange(_STEP, pair_offsets[-1], _STEP)
    )
    for chunk in np.split(np.arange(len(start)), split_points):
        entry_idx, match_idx = expand_run_lengths(end[chunk] - start[chunk])
        left_idx = chunk[entry_idx]
        right_idx = start[chunk][entry_idx] + match_idx
        cells = left.owner[left_idx] * right.count + right.owner[right_idx]
        min_weights = np.minimum(left.weight[left_idx], right.weight[right_idx])
        overlaps += np.bincount(cells, min_weights, overlaps.size).reshape(
            overlaps.shape
        )


def _add_dense_overlaps(
    overlaps: np.ndarray, left: WeightedSets, right: WeightedSets, weights: np.ndarray
) -> None:
    """Add each feature's weight to all set pairs that share it, via indicator matrix products."""
    features = np.flatnonzero(weights)
    chunk_size = _STEP // max(overlaps.shape)
    column_idx = np.cumsum(weights > 0) - 1

    def to_indicator_matrix(sets: WeightedSets, start: int) -> np.ndarray:
        chunk = sets.entries((column_idx[sets.feature] - start) // chunk_size == 0)
        matrix = np.zeros((sets.count, min(chunk_size, len(features) - start)))
        matrix[chunk.owner, column_idx[chunk.feature] - start] = 1
        return matrix

    for start in range(0, len(features), chunk_size):
        weighted = (
            to_indicator_matrix(left, start)
            * weights[features[start : start + chunk_size]]
        )
        overlaps += weighted @ to_indicator_matrix(right, start).T


def weighted_overlaps(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Return the sum of per-feature minimum weights for each pair of ``left`` and ``right`` sets.

    Rare features are handled by enumerating their pairs. Common features use a dense matrix product
    with their minimum weight across all sets, and the residual weights carry over to the next
    iteration.
    """
    overlaps = np.zeros((left.count, right.count))
    while len(left.feature) and len(right.feature):
        n_features = max(left.feature.max(), right.feature.max()) + 1
        pair_counts = np.bincount(left.feature, minlength=n_features)
        pair_counts *= np.bincount(right.feature, minlength=n_features)
        common = pair_counts * _SPARSE_PAIR_COST > overlaps.size
        rare = (pair_counts > 0) & ~common
        if rare.any():
            _add_sparse_overlaps(
                overlaps,
                left.entries(rare[left.feature]),
                right.entries(rare[right.feature]),
            )
        left, right = (sets.entries(common[sets.feature]) for sets in (left, right))
        min_weights = np.where(common, np.inf, 0)
        for sets in (left, right):
            np.minimum.at(min_weights, sets.feature, sets.weight)
        _add_dense_overlaps(overlaps, left, right, min_weights)
        left, right = left.less(min_weights), right.less(min_weights)
    return overlaps
