"""An FM-index over a shard of word numbers: search and locate many phrases at once.

The Burrows-Wheeler transform of the shard is kept in a wavelet matrix, whose bit
counts give the rank of any symbol. A phrase is found from its last word to its
first. Every SAMPLE-th text position is stored, and other positions are found by
stepping back to one of them. All steps are numpy passes over all open phrases.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the sorted suffixes, by prefix doubling."""
    _, rank = np.unique(text, return_inverse=True)
    step, n = 1, len(text)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = rank[step:] + 1
        key = rank * np.int64(n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.ones(n, np.int64)
        new[1:] = key[order[1:]] != key[order[:-1]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new) - 1
        step *= 2
        if rank[order[-1]] == n - 1 or step >= n:
            return order


class FMIndex:
    """``text``: positive symbols, with 0 between texts. A final 0 is added."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([text, [0]]).astype(np.int64)
        order = suffix_order(text)
        last = text[order - 1]
        top = int(text.max()) + 1
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=top))])
        self.levels: list[tuple[int, np.ndarray, int]] = []
        level = last
        for bit in reversed(range(max(1, int(top).bit_length()))):
            ones = (level >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, len(level) - int(counts[-1])))
            level = np.concatenate([level[ones == 0], level[ones == 1]])
        self.last = last
        kept = order % SAMPLE == 0
        self.sampled, self.samples = np.concatenate([[0], np.cumsum(kept)]), order[kept]

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol is among the first ``ends`` of the transform."""
        starts = np.zeros(len(symbols), np.int64)
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            starts = np.where(one, zeros + ones[starts], starts - ones[starts])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - starts

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase (a row of
        symbols, padded with -1 on the right)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for column in reversed(range(phrases.shape[1])):
            symbols = phrases[:, column]
            open_ = np.flatnonzero((symbols >= 0) & (low < high))
            inside = symbols[open_] < len(self.before) - 1
            high[open_[~inside]] = low[open_[~inside]]
            open_ = open_[inside]
            s = symbols[open_]
            low[open_] = self.before[s] + self.rank(s, low[open_])
            high[open_] = self.before[s] + self.rank(s, high[open_])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.full(len(rows), -1, np.int64)
        left = np.arange(len(rows))
        while len(left):
            at = rows[left]
            hit = self.sampled[at + 1] > self.sampled[at]
            found[left[hit]] = self.samples[self.sampled[at[hit]]] + steps[left[hit]]
            left, at = left[~hit], at[~hit]
            symbols = self.last[at]
            rows[left] = self.before[symbols] + self.rank(symbols, at)
            steps[left] += 1
        return found
