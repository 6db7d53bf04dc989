"""An FM-index over a sequence of integers, queried for many phrases at once with numpy."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length until all ranks differ.

    With ``depth``, it stops once that many symbols are compared.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[:-step] = rank[step:] if step < n else 0
        pair = rank * (n + 1) + after
        order = np.argsort(pair, kind="stable")
        ordered = pair[order]
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
        step *= 2
        if rank[order[-1]] == n or (depth and step >= depth):
            return order


class WaveletRanks:
    """Rank and access over an integer sequence, one bit plane per level, from the highest bit down."""

    def __init__(self, symbols: np.ndarray):
        self.shifts = range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for shift in self.shifts:
            bit = (symbols >> shift) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before position ``end``."""
        start = np.zeros_like(end)
        for shift, ones, zeros in zip(self.shifts, self.ones, self.zeros):
            high = ((symbol >> shift) & 1).astype(bool)
            start = np.where(high, zeros + ones[start], start - ones[start])
            end = np.where(high, zeros + ones[end], end - ones[end])
        return end - start

    def access(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each position."""
        symbol = np.zeros_like(at)
        for ones, zeros in zip(self.ones, self.zeros):
            high = ones[at + 1] - ones[at]
            symbol = symbol * 2 + high
            at = np.where(high == 1, zeros + ones[at], at - ones[at])
        return symbol


class FMIndex:
    """Backward search over ``symbols`` (integers from 0); every ``sample``-th text position keeps its place."""

    def __init__(self, symbols: np.ndarray, sample: int = 16):
        text = np.append(np.asarray(symbols, np.int64) + 1, 0)
        order = suffix_order(text)
        self.wavelet = WaveletRanks(text[order - 1])
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        kept = order % sample == 0
        self.kept_before = np.concatenate([[0], np.cumsum(kept)])
        self.places = order[kept]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of phrases (rows of ``phrases``, of which the first ``lengths`` symbols count)."""
        n_symbols = len(self.before) - 1
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.before[-1])
        for k in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((lengths > k) & (low < high))
            symbol = phrases[live, k] + 1
            known = symbol < n_symbols
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.before[symbol] + self.wavelet.rank(symbol, low[live])
            high[live] = self.before[symbol] + self.wavelet.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every suffix in the ranges: the index of its range and its text position."""
        counts = high - low
        which = np.repeat(np.arange(len(low)), counts)
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        place, walked = np.full(len(at), -1), np.zeros(len(at), np.int64)
        open_ = np.arange(len(at))
        while len(open_):
            row = at[open_]
            kept = self.kept_before[row + 1] > self.kept_before[row]
            done = open_[kept]
            place[done] = self.places[self.kept_before[at[done]]] + walked[done]
            open_ = open_[~kept]
            row = at[open_]
            symbol = self.wavelet.access(row)
            at[open_] = self.before[symbol] + self.wavelet.rank(symbol, row)
            walked[open_] += 1
        return which, place
