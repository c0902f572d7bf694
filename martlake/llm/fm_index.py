"""FM-index over a sequence of small integers, searched for many phrases at once."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; a suffix that ends sorts first.

    The first pass packs as many symbols as fit into 62 bits, later ones sort
    only suffixes that still tie.
    """
    n, bits = len(symbols), int(symbols.max(initial=0) + 1).bit_length()
    depth = min(max(1, 62 // bits), max(n, 1))
    key = np.zeros(n, np.int64)
    for k in range(depth):
        key <<= bits
        key[:n - k] |= symbols[k:].astype(np.int64) + 1
    order = np.argsort(key, kind="stable")
    rank = np.empty(n, np.int64)
    new = np.concatenate(([True], key[order][1:] != key[order][:-1]))[:n]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = first
    while True:
        tied = ~new
        tied[:-1] |= ~new[1:]
        places = np.flatnonzero(tied)
        if not len(places):
            return order
        held = order[places]
        ahead = held + depth
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1)
        group = rank[held]
        again = np.lexsort((following, group))
        held, following, group = held[again], following[again], group[again]
        order[places] = held
        split = np.concatenate(([True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])))
        new[places] = split
        rank[held] = np.maximum.accumulate(np.where(split, places, 0))
        depth *= 2


class FmIndex:
    """Ranks come from a wavelet tree stored level by level; every
    ``SAMPLED``-th text position is kept to locate occurrences."""

    SAMPLED = 8

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols.astype(np.int64) + 1, 0)
        order = suffix_array(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate(([0], np.cumsum(np.bincount(symbols))))
        self.levels = []
        rest = self.last
        for bit in range(max(1, int(symbols.max()).bit_length()) - 1, -1, -1):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, len(ones) - int(ones.sum()), np.concatenate(([0], np.cumsum(ones, dtype=np.int32)))))
            rest = np.concatenate((rest[~ones], rest[ones]))
        self.marked = order % self.SAMPLED == 0
        self.marks_before = np.cumsum(self.marked) - 1
        self.places = order[self.marked]

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the last column before each end."""
        low, high = np.zeros(len(ends), np.int64), ends
        for bit, zeros, ones in self.levels:
            right = (symbols >> bit & 1).astype(bool)
            low = np.where(right, zeros + ones[low], low - ones[low])
            high = np.where(right, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of all occurrences.  Row ``i`` of ``phrases``
        holds ``lengths[i]`` symbols at its right end."""
        live = np.flatnonzero(lengths > 0)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.last))
        width, done = phrases.shape[1], []
        for step in range(width):
            symbol = phrases[live, width - 1 - step].astype(np.int64) + 1
            known = symbol < len(self.before) - 1
            live, low, high, symbol = live[known], low[known], high[known], symbol[known]
            start = self.before[symbol]
            low, high = start + self.rank(symbol, low), start + self.rank(symbol, high)
            found = high > low
            whole = found & (lengths[live] == step + 1)
            done.append((live[whole], low[whole], high[whole]))
            more = found & ~whole
            live, low, high = live[more], low[more], high[more]
        live, low, high = (np.concatenate(part) for part in zip(*done))
        times = high - low
        rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(live, times), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Step back through the text from each row to a sampled position."""
        found, open_, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(open_):
            hit = self.marked[rows]
            found[open_[hit]] = self.places[self.marks_before[rows[hit]]] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol = self.last[rows]
            rows = self.before[symbol] + self.rank(symbol, rows)
            steps += 1
        return found
