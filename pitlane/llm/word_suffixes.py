"""Suffix sorting of word sequences by doubling, for a whole batch of texts at once."""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np


def coded(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """A number for each word of the texts, each text's end among them, and the different words in the order of their numbers."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes, ends = array("i"), []
    for text in texts:
        codes.extend(map(numbers.__getitem__, text.split()))
        ends.append(len(codes))
    return np.array(codes, np.int64), np.array(ends, np.int64), list(numbers)


def order_by(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """The places of the rows in rising order of ``major``, then ``minor``; neither is negative."""
    if not len(major):
        return np.empty(0, np.int64)
    low, place = int(minor.max()).bit_length(), len(major).bit_length()
    if int(major.max()).bit_length() + low + place > 63:
        return np.lexsort((minor, major))
    keys = (major.astype(np.int64) << low | minor) << place | np.arange(len(major))  # sorting numbers beats sorting places
    keys.sort()
    return keys & ((1 << place) - 1)


class Suffixes:
    """All suffixes of ``codes`` in sorted order.

    ``levels`` holds, for lengths 2, 4, 8 and so on, a rank of each suffix by its first
    so many codes; equal beginnings have equal ranks.  Without ``keep`` only the last is held.
    """

    def __init__(self, codes: np.ndarray, keep: bool = False):
        self.codes, n = codes, len(codes)
        after = np.append(codes[1:] + 1, 0)[:n]
        self.order = order_by(codes, after)
        new = np.append(True, (np.diff(codes[self.order]) != 0) | (np.diff(after[self.order]) != 0))[:n]
        ranks = np.zeros(n + 1, np.int32)  # one more place for what lies behind the end
        ranks[n] = -1
        ranks[self.order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) if n else 0
        self.levels, width = [ranks], 2
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        while len(tied):
            at = self.order[tied]
            group, after = ranks[at], ranks[np.minimum(at + width, n)] + 1
            by = order_by(group, after)
            at, after = at[by], after[by]
            new = np.append(True, (np.diff(group) != 0) | (np.diff(after) != 0))
            self.order[tied] = at
            ranks = ranks.copy() if keep else ranks
            ranks[at] = np.maximum.accumulate(np.where(new, tied, 0))
            self.levels = [*self.levels, ranks] if keep else [ranks]
            tied, width = tied[~(new & np.append(new[1:], True))], 2 * width

    def neighbours(self, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places in the order whose suffix shares its first ``least`` codes or more with the one before, and how many it shares."""
        level = min(max(least, 2).bit_length() - 2, len(self.levels) - 1)
        ranks = (self.levels[level] if least > 1 else self.codes)[self.order]
        at = np.flatnonzero(ranks[1:] == ranks[:-1]) + 1
        one, other = self.order[at - 1], self.order[at]
        shared = np.zeros(len(at), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            same = self.levels[k][one + shared] == self.levels[k][other + shared]
            shared += same * (2 << k)
        ends = np.append(self.codes, -1)
        shared += ends[one + shared] == ends[other + shared]
        return at[shared >= least], shared[shared >= least]
