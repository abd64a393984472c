"""Exact pattern matching on integer sequences with the number-theoretic transform (NTT).

A block matches a window at a given shift if and only if their sum of squared differences is zero.
That sum expands to two sums of squares minus twice a cross-correlation, which one convolution
computes for all shifts. All arithmetic is on integers modulo a prime, so there is no rounding error.
Arrays have one row per position and one column per block, and each step is vectorised over blocks.
"""

import numpy as np

# (prime, primitive root) pairs. Each prime is below 2^31 and supports transform lengths up to 2^26.
PRIMES = ((2013265921, 31), (1811939329, 13), (469762049, 3))

# Number of values transformed per chunk, sized to fit in the CPU cache.
_CHUNK_CELLS = 1 << 15


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers


class NumberTheoreticTransform:
    """Cyclic convolution modulo a prime, for columns whose length is a power of two."""

    def __init__(self, length: int, prime: int, generator: int) -> None:
        if length < 2 or length & (length - 1) or (prime - 1) % length:
            raise ValueError(f"There is no transform of {length} values modulo {prime}")
        self.prime, self._half = prime, length // 2
        root = pow(generator, (prime - 1) // length, prime)
        self._roots = _modular_powers(root, self._half, prime)
        self._inverse_roots = _modular_powers(pow(root, -1, prime), self._half, prime)
        self._strides = [1 << stage for stage in range(self._half.bit_length())]

    def reduce(self, values: np.ndarray) -> np.ndarray:
        """Reduce modulo the prime in place. NumPy's scalar division is much faster than ``%``."""
        multiples = values // self.prime
        multiples *= self.prime
        values -= multiples
        return values

    def _forward(self, values: np.ndarray) -> np.ndarray:
        """Return the forward transform in bit-reversed order, as ``_inverse`` expects."""
        for stride in self._strides:
            low = values[: self._half]
            high = values[self._half :]
            values = np.empty(values.shape, np.int64)
            np.add(low, high, out=values[::2])
            np.multiply(
                low - high,
                self._roots[::stride].repeat(stride)[:, None],
                out=values[1::2],
            )
            self.reduce(values)
        return values

    def _inverse(self, values: np.ndarray) -> np.ndarray:
        for stride in reversed(self._strides):
            even = values[::2]
            odd = values[1::2] * self._inverse_roots[::stride].repeat(stride)[:, None]
            values = np.empty(values.shape, np.int64)
            np.add(even, odd, out=values[: self._half])
            np.subtract(even, odd, out=values[self._half :])
            self.reduce(values)
        return self.reduce(values * pow(len(values), -1, self.prime))

    def convolve(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the column-wise cyclic convolution. Input values must be less than the prime."""
        return self._inverse(self.reduce(self._forward(left) * self._forward(right)))

    def squared_differences(
        self, blocks: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Return the sum of squared differences, modulo the prime, for each shift and block.

        Each window must be twice as long as its block.
        """
        size = len(blocks)
        kernels = np.concatenate([blocks[::-1], np.zeros_like(blocks)])
        correlation = self.convolve(kernels, windows)[size - 1 : -1]
        squares = self.reduce(windows * windows)
        prefix_sums = np.cumsum(squares, axis=0)
        rolling_sums = prefix_sums[size - 1 : -1] - prefix_sums[:size] + squares[:size]
        return self.reduce(
            self.reduce(blocks * blocks).sum(axis=0) + rolling_sums - 2 * correlation
        )


def block_occurrences(
    values: np.ndarray, starts: np.ndarray, size: int, gap: int
) -> np.ndarray:
    """Test whether the ``size`` values at each of ``starts`` recur ``gap + shift`` positions later.

    Returns a boolean matrix with one row per shift below ``size`` and one column per start.
    ``size`` must be a power of two and the values must range from 0 to 2^28. Windows that run past
    the end are padded with the last value. The result is exact: a sum counts as zero only if it is
    divisible by primes whose product exceeds the largest possible sum. Only blocks that still have
    a match are checked against the next prime.
    """
    matches = np.ones((size, len(starts)), bool)
    max_sum = size * int(values.max(initial=0)) ** 2
    modulus = 1
    offsets = np.arange(2 * size)[:, None]
    chunk_size = max(1, _CHUNK_CELLS // (2 * size))
    for prime, generator in PRIMES:
        candidates = np.flatnonzero(matches.any(axis=0))
        if modulus > max_sum or not len(candidates):
            break
        transform = NumberTheoreticTransform(2 * size, prime, generator)
        modulus = modulus * prime
        for chunk_start in range(0, len(candidates), chunk_size):
            chunk = candidates[chunk_start : chunk_start + chunk_size]
            blocks = values[starts[chunk] + offsets[:size]]
            windows = values.take(starts[chunk] + gap + offsets, mode="clip")
            matches[:, chunk] &= transform.squared_differences(blocks, windows) == 0
    return matches
