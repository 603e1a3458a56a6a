"""An FM-index over sequences of small integers, for counting and locating phrases.

The text is a collection of runs; symbol 0 ends a run. Terminators compare by
their place, so every suffix is settled within its run and no sort looks
further. The Burrows-Wheeler transform of the text is kept in a wavelet
matrix, whose ranks drive backward search and the walk from an occurrence to
the next sampled suffix position. All steps work on whole arrays of phrases or
occurrences at a time.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling over the suffixes still tied."""
    n, ends = len(text), np.flatnonzero(text == 0)
    first = text.astype(np.int64) + len(ends)
    first[ends] = np.arange(len(ends))
    counts = np.bincount(first)
    rank = (np.cumsum(counts) - counts)[first]
    tied = np.flatnonzero(counts[first] > 1)
    depth = 1
    while len(tied):
        key = rank[tied] * n + rank[tied + depth]
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        group = rank[tied]
        place = np.arange(len(tied))
        new_group = np.r_[True, group[1:] != group[:-1]]
        new_key = np.r_[True, key[1:] != key[:-1]]
        start = np.maximum.accumulate(np.where(new_group, place, 0))
        rank[tied] = group + np.maximum.accumulate(np.where(new_key, place, 0)) - start
        alone = new_key & np.r_[new_key[1:], True]
        tied = tied[~alone]
        depth *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class WaveletMatrix:
    """Symbols of a sequence, one bit plane per level, with constant-time ranks."""

    def __init__(self, symbols: np.ndarray, top: int):
        self.levels = []
        for bit in reversed(range(max(1, int(top).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.packbits(np.r_[ones, np.zeros(64 - len(ones) % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((bit, packed, before, len(ones) - int(before[-1])))
            symbols = np.r_[symbols[~ones], symbols[ones]]

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[word] + np.bitwise_count(packed[word] & below)

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``at``."""
        start = np.zeros_like(at)
        for bit, packed, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low, high = self._ones(packed, before, start), self._ones(packed, before, at)
            start, at = np.where(one, zeros + low, start - low), np.where(one, zeros + high, at - high)
        return at - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        symbol = np.zeros_like(at)
        for bit, packed, before, zeros in self.levels:
            ones = self._ones(packed, before, at)
            one = (packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones, at - ones)
        return symbol


class FMIndex:
    """Index of ``text``, an array of symbols whose runs each end in 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        self.top = int(text.max())
        self.before = np.r_[0, np.cumsum(np.bincount(text, minlength=self.top + 1))]
        self.bwt = WaveletMatrix(text[order - 1], self.top)
        # Run starts are sampled too: the walk back from them would need a terminator's own place.
        sampled = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.sampled, self.positions = sampled, np.where(sampled, order, -1)[sampled]
        self.sample_at = np.cumsum(sampled) - 1

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of each phrase; phrases are rows of symbols > 0, aligned to the right."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.before[-1])
        alive = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            alive = alive[(lengths[alive] >= back) & (low[alive] < high[alive])]
            if not len(alive):
                break
            symbol = phrases[alive, -back].astype(np.int64)
            known = symbol <= self.top
            high[alive[~known]] = low[alive[~known]]
            alive, symbol = alive[known], symbol[known]
            low[alive] = self.before[symbol] + self.bwt.rank(symbol, low[alive])
            high[alive] = self.before[symbol] + self.bwt.rank(symbol, high[alive])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row, walking back to a sampled suffix and adding the steps taken."""
        found, rows, steps = np.empty(len(rows), np.int64), rows.copy(), 0
        left = np.arange(len(rows))
        while len(left):
            here = self.sampled[rows[left]]
            found[left[here]] = self.positions[self.sample_at[rows[left[here]]]] + steps
            left = left[~here]
            symbol = self.bwt.access(rows[left])
            rows[left] = self.before[symbol] + self.bwt.rank(symbol, rows[left])
            steps += 1
        return found
