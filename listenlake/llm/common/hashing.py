"""Word hashes and sliding window hashes, computed as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window. Each hash depends only on the values in its window."""
    hashes = values.astype(np.uint64)
    for shift in _doubling_shifts(window_size):
        hashes = _mix_hashes(hashes[:-shift], shift) + hashes[shift:]
    return _mix_hashes(hashes, 0)


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window."""
    for shift in _doubling_shifts(window_size):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def _doubling_shifts(window_size: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to `window_size`, at most doubling it each time."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        yield shift
        current_size += shift


def _mix_hashes(hashes: np.ndarray, seed: int) -> np.ndarray:
    product = hashes * np.uint64(_GOLDEN_RATIO_64 + 2 * seed)
    product ^= product >> np.uint64(32)
    return product
