"""Suffix sorting of bytes in two stages, for finding repeated strings."""

from __future__ import annotations

import numpy as np


def aligned(text: bytes) -> np.ndarray:
    """``text`` as little-endian numbers of eight bytes, for ``words_at``."""
    return np.frombuffer(text + bytes(16 - len(text) % 8), "<u8")


def words_at(numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position, as a little-endian number; zeros follow the text.

    Put together from two neighbours in ``aligned``, as numpy is many times slower at picking unaligned numbers.
    """
    at = np.minimum(at, 8 * len(numbers) - 16)
    low, shift = at >> 3, (at & 7).astype(np.uint64) << np.uint64(3)
    return numbers[low] >> shift | numbers[low + 1] << np.uint64(1) << (np.uint64(63) - shift)


def rising(codes: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one is not."""
    step = np.diff(codes.astype(np.int16), append=-1)
    decides = np.where(step != 0, np.arange(len(codes)), len(codes))  # a run of one byte goes by what ends it
    return step[np.minimum.accumulate(decides[::-1])[::-1]] > 0


def sort_directly(text: bytes, at: np.ndarray, depth: int) -> np.ndarray:
    """``at`` ordered by the ``depth`` or a few more bytes from each position."""
    numbers = aligned(text)
    order, group = at.copy(), np.zeros(len(at), np.int64)
    open_ = np.arange(len(at))
    for k in range(0, depth, 8):
        if not len(open_):
            break
        key = words_at(numbers, order[open_] + k).byteswap()  # sorts like the bytes
        by = np.lexsort((key, group[open_]))
        order[open_], key, held = order[open_[by]], key[by], group[open_]
        new = np.append(True, (key[1:] != key[:-1]) | (held[1:] != held[:-1]))
        first = np.flatnonzero(new)
        group[open_] = np.repeat(open_[first], np.diff(np.append(first, len(open_))))
        size = np.repeat(np.diff(np.append(first, len(open_))), np.diff(np.append(first, len(open_))))
        open_ = open_[size > 1]
    return order


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """All positions of ``text``, ordered by at least the first ``depth`` bytes from each.

    Only suffixes smaller than their successors are sorted directly.  The rest
    follow from one scan over the buckets of equal first bytes in rising order: a
    suffix that is larger than its successor comes up in its own bucket in the order
    in which the successors are met.
    """
    codes = np.frombuffer(text, np.uint8)
    if not len(codes):
        return np.empty(0, np.int64)
    small = rising(codes)
    direct = sort_directly(text, np.flatnonzero(small).astype(np.int32), depth)
    bounds = np.searchsorted(codes[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[codes[-1]].append(np.array([len(codes) - 1], np.int32))
    out = []
    for c in range(256):
        wave, large = np.concatenate(induced[c]) if induced[c] else np.empty(0, np.int32), []
        while len(wave):
            large.append(wave)
            before = wave[wave > 0] - 1
            wave = before[codes[before] == c]
        bucket = np.concatenate([*large, direct[bounds[c] : bounds[c + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[codes[before] > c]
        if len(before):
            by = np.argsort(codes[before], kind="stable")
            chars = codes[before[by]]
            cuts = np.flatnonzero(np.diff(chars)) + 1
            for part in np.split(before[by], cuts):
                induced[codes[part[0]]].append(part)
    return np.concatenate(out).astype(np.int64)


def repeats(text: bytes, order: np.ndarray, size: int) -> np.ndarray:
    """For each suffix in ``order``: whether it shares its first ``size`` bytes with the one before it."""
    numbers = aligned(text)
    same = np.arange(1, len(order))
    for k in [*range(0, size - 8, 8), size - 8]:
        same = same[words_at(numbers, order[same] + k) == words_at(numbers, order[same - 1] + k)]
    out = np.zeros(len(order), bool)
    out[same] = True
    return out
