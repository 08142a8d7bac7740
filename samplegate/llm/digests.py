"""64-bit digests of words and of ranges of symbols, computed inside tasks."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing in which every bit depends on all others (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class RollingHash:
    """Polynomial digests of any range of a sequence of 64-bit symbols, each in constant time."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * _powers(_BASE, len(symbols)), out=self._sums[1:])
        self._shifts = _powers(_INVERSE_BASE, len(symbols) + 1)

    def sliding(self, width: int) -> np.ndarray:
        """The digest of every ``width`` consecutive symbols, by their first position."""
        differences = self._sums[width:] - self._sums[:-width]
        return differences * self._shifts[: len(differences)]

    def whole(self) -> np.ndarray:
        """The digest of all symbols, as an array of one."""
        return self._sums[-1:]

    def without_each(self) -> np.ndarray:
        """For every position, what ``whole`` would be without the symbol there."""
        return self._sums[:-1] + (self._sums[-1] - self._sums[1:]) * np.uint64(
            _INVERSE_BASE
        )


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return factors.cumprod()
