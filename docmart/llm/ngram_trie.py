"""A compact n-gram trie, searched where it lies.

It holds n-grams grouped by context (the words before the last, as one hash) and sorted by last
word within a group. Where each context's successors begin is a monotone sequence, stored in
Elias-Fano form (about two bits for each entry) and read from those bits. Counts are short codes of
a table of the counts that occur, so they stay exact.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 64


class MonotoneSequence:
    """Elias-Fano form of a non-decreasing sequence of whole numbers, with access to any entry: the low
    bits as they are, the high parts as gaps in unary, and a count of ones before each block of these."""

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, dtype=np.int64)
        top = int(values[-1]) + 1 if len(values) else 1
        self.low_bits = max(0, int(np.log2(max(1, top / max(1, len(values))))))
        self.low = (values & ((1 << self.low_bits) - 1)).astype(np.min_scalar_type((1 << self.low_bits) - 1))
        blocks = (len(values) + (top >> self.low_bits)) // _BLOCK + 1
        upper = np.zeros(blocks * _BLOCK, dtype=np.uint8)
        upper[(values >> self.low_bits) + np.arange(len(values))] = 1
        ones = upper.reshape(-1, _BLOCK).sum(axis=1)
        self.before = np.cumsum(ones) - ones
        self.upper = np.packbits(upper).reshape(-1, _BLOCK // 8)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        block = np.searchsorted(self.before, index, side="right") - 1
        ones = np.cumsum(np.unpackbits(self.upper[block], axis=1), axis=1, dtype=np.uint8)
        within = (ones <= (index - self.before[block])[:, None]).sum(axis=1)
        return ((block * _BLOCK + within - index) << self.low_bits) + self.low[index]


class Trie:
    """Counts of n-grams, looked up by context and last word."""

    def __init__(self, context: np.ndarray, last: np.ndarray, count: np.ndarray):
        """Takes distinct n-grams sorted by context, then last word."""
        new = np.ones(len(context), bool)
        new[1:] = context[1:] != context[:-1]
        begins = np.flatnonzero(new)
        self.contexts, self.last = context[begins], last
        self.begins = MonotoneSequence(np.append(begins, len(context)))
        self.table, codes = np.unique(count, return_inverse=True)
        self.codes = codes.astype(np.min_scalar_type(max(0, len(self.table) - 1)))

    def counts(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The count of each n-gram; 0 for those it doesn't hold."""
        found = np.zeros(len(word), np.int64)
        if not len(self.last):
            return found
        at = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        asked = np.flatnonzero(self.contexts[at] == context)
        # Many n-grams share a context, so each context's stretch is read once.
        used = np.zeros(len(self.contexts), bool)
        used[at[asked]] = True
        groups, group = np.flatnonzero(used), (np.cumsum(used) - 1)[at[asked]]
        word, low, end = word[asked], self.begins[groups][group], self.begins[groups + 1][group]
        high = end.copy()
        # Binary search among the successors of each context, all n-grams at once.
        while len(going := np.flatnonzero(low < high)):
            middle = (low[going] + high[going]) // 2
            less = self.last[middle] < word[going]
            low[going[less]] = middle[less] + 1
            high[going[~less]] = middle[~less]
        entry = np.minimum(low, len(self.last) - 1)
        held = (low < end) & (self.last[entry] == word)
        found[asked[held]] = self.table[self.codes[entry[held]]]
        return found
