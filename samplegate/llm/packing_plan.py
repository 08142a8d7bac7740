"""Bin packing of chunks into sequences, planned from a histogram of chunk lengths.

Running time and plan size depend on the sequence capacity rather than the number of chunks, because each
combination of lengths is reused for as many sequences as the counts allow.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences, each holding ``lengths[length]`` chunks of each length."""

    lengths: Counter[int]
    n_sequences: int

    @property
    def n_tokens(self) -> int:
        return sum(length * copies for length, copies in self.lengths.items())


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan for ``counts[length]`` chunks of each length from 1 to ``capacity``.

    For each chunk, longest first, search for up to three others that fill its sequence exactly. If there is no
    exact fit, defer the chunk together with the closest-fitting chunks, so that later sequences cannot consume
    them. Deferred chunks are packed with best-fit decreasing at the end.
    """
    inventory = _ChunkInventory(counts, capacity)
    patterns, residuals = [], Counter()
    for longest in sorted(counts, reverse=True):
        while inventory.counts[longest]:
            lengths = _fill_sequence(inventory, longest, capacity)
            pattern = PackingPattern(lengths, inventory.supply(lengths))
            inventory.take(pattern)
            if pattern.n_tokens == capacity:
                patterns.append(pattern)
            else:
                residuals.update(
                    {
                        length: copies * pattern.n_sequences
                        for length, copies in lengths.items()
                    }
                )
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence it fits in, or to a new sequence."""

    def free_space(pattern: PackingPattern) -> int:
        return capacity - pattern.n_tokens

    patterns = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            index = bisect_left(patterns, length, key=free_space)
            target = (
                patterns.pop(index)
                if index < len(patterns)
                else PackingPattern(Counter(), n_remaining)
            )
            copies = min(free_space(target) // length, n_remaining)
            n_filled = min(target.n_sequences, n_remaining // copies)
            insort(
                patterns,
                PackingPattern(target.lengths + Counter({length: copies}), n_filled),
                key=free_space,
            )
            if target.lengths and n_filled < target.n_sequences:
                insort(
                    patterns,
                    PackingPattern(target.lengths, target.n_sequences - n_filled),
                    key=free_space,
                )
            n_remaining -= copies * n_filled
    return patterns


class _ChunkInventory:
    """Unassigned chunk counts, with lookup tables of how many ways one, two or three lengths add up to each sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._singles = np.sign(self.counts)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def complements(self, gap: int) -> Iterator[tuple[int, ...]]:
        """Yield combinations of available lengths that sum to ``gap``, by fewest chunks and then highest count."""
        if gap == 0:
            yield ()
        if self._singles[gap]:
            yield (gap,)
        yield from self._pairs_of(gap)
        if self._triples[gap]:
            for first in _indexes_by_count_desc(
                self.counts[: gap + 1] * np.sign(self._pairs[gap::-1])
            ):
                yield from ((first, *pair) for pair in self._pairs_of(gap - first))

    def supply(self, lengths: Counter[int]) -> int:
        """Return how many sequences with these lengths can be built from the remaining chunks."""
        return min(
            int(self.counts[length]) // copies for length, copies in lengths.items()
        )

    def take(self, pattern: PackingPattern) -> None:
        for length, copies in pattern.lengths.items():
            self.counts[length] -= copies * pattern.n_sequences
            if not self.counts[length]:
                self._forget(length)

    def _pairs_of(self, gap: int) -> Iterator[tuple[int, int]]:
        if self._pairs[gap]:
            pair_counts = np.minimum(self.counts[: gap + 1], self.counts[gap::-1])[
                : gap // 2 + 1
            ]
            yield from (
                (gap - shorter, shorter)
                for shorter in _indexes_by_count_desc(pair_counts)
            )

    def _forget(self, length: int) -> None:
        """Remove ``length`` from the tables by subtracting all ordered pairs and triples that contain it."""

        def shift(table: np.ndarray, copies: int) -> np.ndarray:
            return np.pad(table, (copies * length, 0))[: len(table)]

        unit_impulse = np.zeros_like(self._singles)
        unit_impulse[0] = 1
        self._singles[length] = 0
        self._pairs -= 2 * shift(self._singles, 1) + shift(unit_impulse, 2)
        self._triples -= (
            3 * shift(self._pairs, 1)
            + 3 * shift(self._singles, 2)
            + shift(unit_impulse, 3)
        )


def _fill_sequence(
    inventory: _ChunkInventory, longest: int, capacity: int
) -> Counter[int]:
    """Choose a sequence's chunk lengths, starting from ``longest``. Add chunks greedily while there is no exact fit."""
    lengths = Counter([longest])
    gap = capacity - longest
    while True:
        for complement in inventory.complements(gap):
            if inventory.supply(exact_fit := lengths + Counter(complement)):
                return exact_fit
        candidates = map(int, np.flatnonzero(inventory.counts[: gap + 1])[::-1])
        next_length = next(
            (
                length
                for length in candidates
                if inventory.counts[length] > lengths[length]
            ),
            None,
        )
        if next_length is None:
            return lengths
        lengths[next_length] += 1
        gap -= next_length


def _indexes_by_count_desc(counts: np.ndarray) -> Iterator[int]:
    """Return the indexes of the nonzero counts, ordered by count and then by index, both descending."""
    indexes = np.flatnonzero(counts)
    return map(int, indexes[np.argsort(counts[indexes], kind="stable")[::-1]])
