"""An index of word sequences that counts and locates phrases without reading the texts again.

The last column of the sorted suffixes is kept as a wavelet tree, level by level: one
bit per word and level, with the words that have a zero sorted before the others for the next level.  Counting
the ones before a place is all that a search needs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitlane.llm.word_suffixes import Suffixes


@dataclass
class Bits:
    """A row of bits that tells how many ones lie before any place."""

    words: np.ndarray
    before: np.ndarray

    @staticmethod
    def read(data: bytes) -> Bits:
        words = np.frombuffer(data, "<u8")
        return Bits(words, np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64)))

    @staticmethod
    def packed(bits: np.ndarray) -> bytes:
        """The bits in 64s, with at least one zero behind the last."""
        data = np.packbits(bits, bitorder="little").tobytes()
        return data + bytes(8 + -len(data) % 8)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def at(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


@dataclass
class PhraseIndex:
    """``levels`` from the highest bit of a word's number down; ``marked`` tells which sorted suffixes have their position in ``samples``."""

    size: int
    levels: list[Bits]
    firsts: np.ndarray
    marked: Bits
    samples: np.ndarray

    @staticmethod
    def build(codes: np.ndarray, known: int, every: int = 8) -> dict[str, int | bytes | list[bytes]]:
        """The stored form of the index over word numbers below ``known``; each ``every``-th position and each text's first are sampled.

        Number 0 is no word but ends each text, the last one too.
        """
        order = Suffixes(codes).order
        last, levels = codes[order - 1], []  # the word before each suffix
        sampled = (order % every == 0) | (last == 0)
        for bit in range(max(known - 1, 1).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            levels.append(Bits.packed(ones))
            last = np.concatenate([last[~ones], last[ones]])
        return {"size": len(codes), "levels": levels, "firsts": np.append(0, np.cumsum(np.bincount(codes, minlength=known))).astype("<i4").tobytes(),
                "marked": Bits.packed(sampled), "samples": order[sampled].astype("<i4").tobytes()}

    @staticmethod
    def read(stored: dict) -> PhraseIndex:
        return PhraseIndex(stored["size"], [Bits.read(x) for x in stored["levels"]], np.frombuffer(stored["firsts"], "<i4").astype(np.int64),
                           Bits.read(stored["marked"]), np.frombuffer(stored["samples"], "<i4"))

    def _down(self, at: np.ndarray, bit: np.ndarray, level: Bits) -> np.ndarray:
        ones = level.ones(at)
        return np.where(bit, self.size - level.before[-1] + ones, at - ones)

    def rank(self, words: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each of ``words`` occurs in the last column before its place in ``at``."""
        start = np.zeros_like(at)
        for k, level in enumerate(self.levels):
            bit = words >> (len(self.levels) - 1 - k) & 1
            start, at = self._down(start, bit, level), self._down(at, bit, level)
        return at - start

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each phrase; ``phrases`` has a row of word numbers each, filled up to one width."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for back in range(1, phrases.shape[1] + 1 if len(phrases) else 0):  # from the last word to the first
            at = np.flatnonzero((lengths >= back) & (low < high))
            word = phrases[at, lengths[at] - back]
            low[at], high[at] = self.firsts[word] + self.rank(word, low[at]), self.firsts[word] + self.rank(word, high[at])
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """The positions of sorted suffixes, by steps to the suffix before until one is sampled."""
        out, steps, left = np.zeros_like(at), np.zeros_like(at), np.arange(len(at))
        at = at.copy()
        while len(left):
            here = self.marked.at(at[left]) == 1
            done = left[here]
            out[done] = self.samples[self.marked.ones(at[done])] + steps[done]
            left = left[~here]
            steps[left] += 1
            place, start, word = at[left], np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
            for level in self.levels:
                bit = level.at(place)
                start, place, word = self._down(start, bit, level), self._down(place, bit, level), word << 1 | bit
            at[left] = self.firsts[word] + place - start
        return out
