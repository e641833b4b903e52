"""Fast exact token ids of a byte-level BPE tokenizer."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

FIRST = "\ud800"  # marks a text's first word, which has no space before it; no valid text holds this
MIXER = np.uint64(0x9E3779B97F4A7C15)
WHITE_BEFORE_SPACE = re.compile(r"\s ")
WORD_START = re.compile(r"(?<=\S) ")
#: Characters added to Unicode over the years, which libraries of different age take for letters or not.
RECENT = re.compile("[^\x00-ɏ]")


class ByteBpe:
    """Encodes texts with the tokenizers library, each different word once.

    The tokenizer's split pattern never joins what stands before a space to what
    comes after, so a text encodes word by word.  Words are remembered by 64-bit
    hashes in a table of ``2 ** bits`` places, some 25 bytes a word, for as long as
    the worker process lives; it starts anew when three quarters full.
    """

    def __init__(self, path: str, bits: int = 21):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bits = bits
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._forget()

    def _forget(self, expected: int = 0) -> None:
        size = 1 << max(self.bits, (2 * expected).bit_length())
        self.keys, self.first, self.sizes = (np.zeros(size, kind) for kind in (np.uint64, np.uint32, np.uint32))
        self.ids, self.used, self.words = np.empty(1 << 16, self.kind), 0, 0

    def _places(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's place in the table, or the free one where it belongs."""
        mask = np.uint64(len(self.keys) - 1)
        at, searching = hashes & mask, np.arange(len(hashes))
        while len(searching):
            held = self.keys[at[searching]]
            searching = searching[(held != hashes[searching]) & (held != 0)]
            at[searching] = (at[searching] + np.uint64(1)) & mask
        return at

    def _learn(self, words: list[str], hashes: np.ndarray) -> None:
        found = self.tokenizer.encode_batch_fast([w[1:] if w[0:1] == FIRST else " " + w for w in words], add_special_tokens=False)
        lists = [e.ids for e in found]
        sizes = np.array([len(x) for x in lists], np.uint32)
        new = np.frombuffer(array("I", chain.from_iterable(lists)), np.uint32)
        if self.used + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(max(self.used, len(new)), self.kind)])
        self.ids[self.used : self.used + len(new)] = new
        first = self.used + np.cumsum(sizes, dtype=np.int64) - sizes
        self.used, self.words, left = self.used + len(new), self.words + len(words), np.arange(len(words))
        while len(left):
            at, one = np.unique(self._places(hashes[left]), return_index=True)
            self.keys[at], self.first[at], self.sizes[at] = hashes[left[one]], first[left[one]], sizes[left[one]]
            left = np.delete(left, one)

    def encode_some(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        words, counts = [], []
        for text in texts:
            split = (WORD_START.split(text) if WHITE_BEFORE_SPACE.search(text) else text.split(" ")) if text else []
            if split:
                split[0] = FIRST + split[0]
            words += split
            counts.append(len(split))
        hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        # Python hashes a string's memory, and strings of wide and narrow characters can share that, but not their length
        hashes = (hashes + np.fromiter(map(len, words), np.uint64, len(words)) * MIXER) | np.uint64(1)
        if self.words + len(words) > len(self.keys) * 3 // 4 or self.used > 1 << 27:
            self._forget(len(words))
        at = self._places(hashes)
        if len(missing := np.flatnonzero(self.keys[at] == 0)):
            new, one = np.unique(hashes[missing], return_index=True)
            self._learn([words[k] for k in missing[one]], new)
            at[missing] = self._places(hashes[missing])
        sizes = self.sizes[at].astype(np.int64)
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.first[at] - ends[:-1], sizes) + np.arange(ends[-1])].astype("<u4").tobytes()
        cuts = (4 * ends[np.append(0, np.cumsum(counts, dtype=np.int64))]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: Iterable[str | None], at_once: int = 1 << 20) -> Iterator[bytes]:
        """``encode_some`` for any number of texts, about ``at_once`` characters at a time."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text or "")
            if size >= at_once:
                yield from self.encode_some(held)
                held, size = [], 0
        yield from self.encode_some(held)


@functools.lru_cache(maxsize=1)
def byte_bpe(path: str) -> ByteBpe:
    """This worker's encoder for a tokenizer file."""
    return ByteBpe(path)
