"""A compressed full-text index over words: Burrows-Wheeler transform and wavelet tree.

The index answers, for many texts in step with each other, where the words read so
far occur: reading a text from its end, each word narrows the range of suffixes
that begin with what was read (backward search). Matching statistics are kept up to a
threshold: when ``window`` words have matched, the last one is dropped by
widening the range to the suffixes that share the other words.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts a symbol's occurrences before any position of a sequence."""

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        for level in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (symbols >> level) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((np.uint64(level), packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def place(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The position's image in the tree's lowest level; images of one symbol differ by its count between."""
        for level, packed, before, zeros in self.levels:
            block = position >> 6
            inside = packed[block] & ((np.uint64(1) << (position & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(inside)
            position = np.where((symbol >> level) & np.uint64(1) == 1, zeros + ones, position - ones)
        return position


class WordIndex:
    """Index of texts given as word hashes end to end, with their bounds and numbers of copies."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray, copies: np.ndarray, window: int):
        self.window = window
        self.known, symbol = np.unique(hashes, return_inverse=True)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        text = np.zeros(len(hashes) + len(bounds), np.int64)
        text[np.arange(len(hashes)) + owner] = symbol + 1
        weight = np.zeros(len(text), np.int64)
        weight[np.arange(len(hashes)) + owner] = copies[owner]

        def paired(rank: np.ndarray, shift: int) -> np.ndarray:
            later = np.zeros_like(rank)
            later[: len(rank) - shift] = rank[shift:] + 1
            return rank * (int(later.max(initial=0)) + 1) + later

        rank, length = text, 1
        while 2 * length < window:
            rank, length = np.unique(paired(rank, length), return_inverse=True)[1], 2 * length
        shorter = paired(rank, window - 1 - length) if window > 1 + length else rank
        order = np.argsort(paired(rank, window - length) if window > length else rank, kind="stable")
        self.tree = WaveletTree(text[order - 1])
        self.first = np.searchsorted(text[order], np.arange(len(self.known) + 2))
        self.root = self.tree.place(np.arange(len(self.known) + 1).astype(np.uint64), np.zeros(len(self.known) + 1, np.int64))
        self.copies = np.concatenate([[0], np.cumsum(weight[order])])
        shorter = shorter[order]
        edges = np.flatnonzero(np.concatenate([[True], shorter[1:] != shorter[:-1], [True]]))
        group = np.searchsorted(edges, np.arange(len(text)), side="right") - 1
        self.widest = edges[group], edges[group + 1]

    def repeated(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each word of the streamed texts: whether the window it starts occurs twice or more in the index."""
        found = np.zeros(len(hashes), bool)
        near = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        symbol = np.where(self.known[near] == hashes, near + 1, 0)
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        last, left = bounds[1:][order] - 1, sizes[order]
        low, high = np.zeros(len(order), np.int64), np.full(len(order), len(self.copies) - 1)
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(-left, -step, side="left"))
            low, high, at = low[:live], high[:live], last[:live] - step
            if step >= self.window:
                some = high > low
                inner = np.minimum(low, len(self.widest[0]) - 1)
                low, high = np.where(some, self.widest[0][inner], low), np.where(some, self.widest[1][inner], high)
            word = symbol[at]
            bits = word.astype(np.uint64)
            low, high = (self.first[word] + self.tree.place(bits, x) - self.root[word] for x in (low, high))
            if step >= self.window - 1:
                found[at] = self.copies[high] - self.copies[low] >= 2
        return found
