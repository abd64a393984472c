"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

A weighted set is represented by two arrays: distinct, well-mixed 64-bit feature hashes and their
positive weights. The probability that two sets collide on a sample equals their weighted Jaccard
similarity.
"""

import numpy as np

from tillcast.llm.arrays import scramble

_FEATURES_PER_STEP = 128


def collision_probability(similarity: float, num_bands: int, band_size: int) -> float:
    """Return the probability that two sets match on every sample of at least one LSH band."""
    return 1 - (1 - similarity**band_size) ** num_bands


class WeightedSampler:
    """Deterministic sampler that gives equal sets the same MinHash signature on any executor."""

    def __init__(self, num_samples: int, seed: int = 0) -> None:
        factors = np.random.default_rng(seed).integers(
            0, 1 << 64, (5, num_samples, 1), np.uint64
        )
        self._factors = factors | 1

    def _uniforms(self, features: np.ndarray) -> np.ndarray:
        """Return five uniforms in (0, 1) per sample and feature, using multiply-shift hashing."""
        top_bits = (self._factors * features >> 41).astype(np.int32)
        return (top_bits.astype(np.float32) + 0.5) * 2.0**-23

    def sample(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected feature and its quantized weight."""
        indices = np.arange(self._factors.shape[1])
        min_log_a = np.full(len(indices), np.inf)
        signature = np.zeros(len(indices), np.uint64)
        for start in range(0, len(features), _FEATURES_PER_STEP):
            batch = slice(start, start + _FEATURES_PER_STEP)
            hashes = features[batch].view(np.uint64)
            u1, u2, u3, u4, beta = self._uniforms(hashes)
            # r and c are Gamma(2, 1) distributed.
            r, c = -np.log(u1 * u2), -np.log(u3 * u4)
            level = np.floor(np.log(weights[batch], dtype=np.float32) / r + beta)
            log_a = np.log(c) - r * (level - beta + 1)
            best = log_a.argmin(axis=1)
            candidates = hashes[best] + level[indices, best].astype(np.int64).view(
                np.uint64
            )
            signature = np.where(
                log_a[indices, best] < min_log_a, candidates, signature
            )
            min_log_a = np.minimum(min_log_a, log_a[indices, best])
        return scramble(scramble(signature) + indices.astype(np.uint64))

    def bands(
        self, features: np.ndarray, weights: np.ndarray, band_size: int
    ) -> np.ndarray:
        """Return one hash per LSH band of ``band_size`` consecutive samples."""
        return (
            self.sample(features, weights)
            .reshape(-1, band_size)
            .sum(axis=1)
            .view(np.int64)
        )
