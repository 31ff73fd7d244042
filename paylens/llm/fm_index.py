"""An FM-index over a sequence of small integers, searched for many patterns at once."""

from __future__ import annotations

import numpy as np


def _suffixes(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order; every 0 is smaller than all before it is told apart
    by its place, so no comparison runs past it."""
    ends = text == 0
    rank = text.astype(np.int64) + ends.sum()
    rank[ends] = np.arange(ends.sum())
    width = 1
    while True:
        following = np.zeros(len(text), np.int64)
        following[:-width] = rank[width:] + 1
        key = rank * (len(text) + int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        new = np.cumsum(np.concatenate(([0], sorted_key[1:] != sorted_key[:-1])))
        rank[order] = new
        width *= 2
        if new[-1] == len(text) - 1 or width >= len(text):
            return order


class FMIndex:
    """Index of ``text``, whose stretches of positive symbols each end in a 0."""

    SAMPLED = 16

    def __init__(self, text: np.ndarray) -> None:
        order = _suffixes(text)
        self.size = len(text)
        before = text[order - 1]
        self.below = np.concatenate(([0], np.cumsum(np.bincount(text))))
        # Every 16th place is kept, and every first of a stretch, where walking back ends.
        kept = (order % self.SAMPLED == 0) | (before == 0)
        self.kept, self.kept_before = kept, np.concatenate(([0], np.cumsum(kept)))
        self.places = order[kept]
        self.levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            ones = (before >> bit) & 1
            bits = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, ones.dtype)).astype(bool), bitorder="little").view("<u8")
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)))
            self.levels.append((bit, bits, counts, len(ones) - int(ones.sum())))
            before = np.concatenate((before[ones == 0], before[ones == 1]))

    @staticmethod
    def _ones(bits: np.ndarray, counts: np.ndarray, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return counts[block] + np.bitwise_count(bits[block] & mask)

    def _rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol precedes one of the first ``at`` suffixes."""
        start, end = np.zeros_like(at), at
        for bit, bits, counts, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            a, b = self._ones(bits, counts, start), self._ones(bits, counts, end)
            start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
        return end - start

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each row of ``patterns``, last symbol first."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for column in reversed(range(patterns.shape[1])):
            live = np.flatnonzero((column < lengths) & (low < high))
            symbols = patterns[live, column]
            known = symbols < len(self.below) - 1
            high[live[~known]] = low[live[~known]]
            live, symbols = live[known], symbols[known]
            low[live] = self.below[symbols] + self._rank(symbols, low[live])
            high[live] = self.below[symbols] + self._rank(symbols, high[live])
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Places in the text of the given suffixes: step back to a kept place and count."""
        at, steps, places = suffixes.copy(), 0, np.zeros(len(suffixes), np.int64)
        open_ = np.arange(len(at))
        while len(open_):
            kept = self.kept[at[open_]]
            done = open_[kept]
            places[done] = self.places[self.kept_before[at[done]]] + steps
            open_ = open_[~kept]
            start, end, symbol = np.zeros(len(open_), np.int64), at[open_], np.zeros(len(open_), np.int64)
            for bit, bits, counts, zeros in self.levels:
                one = (bits[end >> 6] >> (end & 63).astype(np.uint64)) & np.uint64(1) == 1
                a, b = self._ones(bits, counts, start), self._ones(bits, counts, end)
                start, end = np.where(one, zeros + a, start - a), np.where(one, zeros + b, end - b)
                symbol |= one.astype(np.int64) << bit
            at[open_] = self.below[symbol] + end - start
            steps += 1
        return places
