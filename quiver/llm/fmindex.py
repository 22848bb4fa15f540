"""A compressed full-text index over sequences of word numbers, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """A sequence of numbers as one packed bit vector per bit of them, with counts to rank in constant time."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels = []
        for bit in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            packed.view(np.uint8)[: -(-len(ones) // 8)] = np.packbits(ones, bitorder="little")
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))[:-1]
            self.levels.append((bit, packed, before.astype(np.uint32), int(len(ones) - ones.sum())))
            values = np.concatenate([values[~ones], values[ones]])
        self.begins = self._down(np.arange(symbols), np.zeros(symbols, np.int64))

    def _down(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = at >> 6
            below = packed[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word].astype(np.int64) + np.bitwise_count(below)
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before position ``at``."""
        return self._down(symbol, at) - self.begins[symbol]


class FMIndex:
    """The Burrows-Wheeler transform of several sequences in a wavelet matrix.

    ``values`` holds the sequences end to end, ``lengths`` their lengths.
    """

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        ids, symbol = np.unique(values, return_inverse=True)
        self.first = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]  # each sequence is followed by an end of its own
        count = len(lengths)
        text = np.zeros(len(values) + count, np.int64)
        ends = self.first + lengths
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = symbol + count
        text[ends] = np.arange(count)
        order = self._suffixes(text)
        self.text = np.where(text >= count, text - count + 1, 0)  # all ends are 0, words count from 1
        self.below = np.concatenate(([0], np.cumsum(np.bincount(self.text, minlength=len(ids) + 1))))[:-1]
        self.last = WaveletMatrix(self.text[order - 1], len(ids) + 1)
        self.size = len(text)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """The suffix array, by doubling the compared length until all suffixes differ."""
        rank, step = text, 1
        while True:
            key = rank << 32
            key[:-step] |= rank[step:] + 1
            order = np.argsort(key)
            new = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
            rank = np.empty_like(new)
            rank[order] = new
            if new[-1] == len(text) - 1 or step >= len(text) // 2 + 1:
                return order
            step *= 2

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns of ``low, high`` with one more symbol in front."""
        both = self.last.rank(np.concatenate([symbol, symbol]), np.concatenate([low, high])) + np.tile(self.below[symbol], 2)
        return both[: len(symbol)], both[len(symbol):]

    def repeats(self, which: np.ndarray, lengths: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal parts of the sequences ``which``, of ``least`` or more words, that occur at least twice in the index.

        Returns sequence, start and end of each part. All sequences are
        streamed through the index together, one word per step: a match grows
        to the left until it is unique; the next one then ends where a window
        of ``least`` words not yet decided would end.
        """
        found = []
        which, stop = which.copy(), lengths[which].copy()
        start, low, high = stop.copy(), np.zeros(len(which), np.int64), np.full(len(which), self.size)
        while len(which):
            a, b = self.extend(self.text[self.first[which] + start - 1], low, high)
            grows = b - a >= 2
            start = start - grows
            low, high = np.where(grows, a, low), np.where(grows, b, high)
            over = ~grows | (start == 0)
            long = over & (stop - start >= least)
            found.append((which[long], start[long], stop[long]))
            stop = np.where(over, np.where(long, start - 1 + least, stop - 1), stop)
            stop = np.where(over & (start == 0) & grows, 0, stop)
            start, low, high = np.where(over, stop, start), np.where(over, 0, low), np.where(over, self.size, high)
            on = stop >= least
            which, start, stop, low, high = which[on], start[on], stop[on], low[on], high[on]
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found))
