"""Encodes and decodes with a BPE tokenizer that marks word ends, by proposing and checking.

A word's tokens are proposed by taking the longest vocabulary entry again and
again.  BPE yields exactly those tokens if every two neighbours would stay apart
when merged on their own, which is checked for all pairs of many words at once.
Only words with a failing pair go through the merges one by one.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitlane.llm.tables import in_small_batches, return_memory
from pitlane.llm.tokens import RECENT

MEMO_ENTRIES = 1_500_000
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from 256 on for the rest."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class WordBpe:
    """A tokenizer file's vocabulary and merges; ``memo`` maps what stands between spaces to its ids' bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        self.vocab: dict[str, int] = held["model"]["vocab"]
        self.end = held["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in held["added_tokens"]}
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.angled = all("<" in t for t in self.special)
        self.words = regex.compile(held["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.bytes = {c: b for b, c in self.letters.items()}
        self.library = Tokenizer.from_file(path)
        self.longest = max(map(len, self.vocab))
        self.tokens = np.empty(1 + max([*self.vocab.values(), *self.special.values()]), object)
        for text, i in [*self.vocab.items(), *self.special.items()]:
            self.tokens[i] = text
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in held["model"]["merges"]]
        self.ranks = {m: r for r, m in enumerate(merges)}
        size = len(self.tokens)
        self.left, self.right, self.formed = np.full(size, -1), np.full(size, -1), np.full(size, -1)
        pairs = np.empty(len(merges), np.int64)
        for r, (a, b) in enumerate(merges):
            a, b, whole = self.vocab[a], self.vocab[b], self.vocab[a + b]
            pairs[r] = a * size + b
            if self.formed[whole] < 0:
                self.left[whole], self.right[whole], self.formed[whole] = a, b, r
        self.pair_order = np.argsort(pairs)
        self.pairs = pairs[self.pair_order]
        self.memo: dict[str, bytes] = {}

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or NEVER."""
        keys = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.pair_order[at], NEVER)

    def stay_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge ever crosses the border between tokens ``a`` and ``b``.

        Goes back in time through the merges that made the two tokens.  The part of
        ``a`` that touches the border is replaced by its right half, that of ``b`` by
        its left half, the later-made one first.  A merge across the border happens
        if it outranks the merges that made both parts into larger ones; among equal
        ranks the leftmost goes first.
        """
        apart = np.ones(len(a), bool)
        live, next_a, next_b = np.arange(len(a)), np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            across = self.pair_ranks(a, b)
            crossed = (across < next_a) & (across <= next_b) & (across < NEVER)
            apart[live[crossed]] = False
            back_a = self.formed[a] >= self.formed[b]
            back_b = self.formed[b] > self.formed[a]
            on = ~crossed & ((self.formed[a] >= 0) | (self.formed[b] >= 0))
            back_a &= self.formed[a] >= 0
            # equal ranks: the left one was made first, so the right one is taken apart first
            tie = back_a & (self.formed[a] == self.formed[b])
            back_a, back_b = back_a & ~tie, back_b | tie
            next_a, a = np.where(back_a, self.formed[a], next_a), np.where(back_a, self.right[a], a)
            next_b, b = np.where(back_b, self.formed[b], next_b), np.where(back_b, self.left[b], b)
            live, a, b, next_a, next_b = (x[on] for x in (live, a, b, next_a, next_b))
        return apart

    def propose(self, word: str) -> list[int] | None:
        """Greedy longest matches; ``word`` is in byte letters.  None if a letter is unknown."""
        found, at, n, vocab = [], 0, len(word), self.vocab
        ended = word + self.end
        while at < n:
            if n - at <= self.longest and (whole := vocab.get(ended[at:])) is not None:
                found.append(whole)
                return found
            for stop in range(min(n - 1, at + self.longest), at, -1):
                if (token := vocab.get(word[at:stop])) is not None:
                    found.append(token)
                    at = stop
                    break
            else:
                return None
        return found

    def merge(self, word: str) -> list[int]:
        """Exact BPE of one word: always the lowest-ranked pair, leftmost first."""
        parts = [*word[:-1], word[-1] + self.end]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, NEVER), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.vocab[p] for p in parts if p in self.vocab]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of words as the split pattern gives them."""
        spelled = ["".join(map(self.letters.__getitem__, w.encode())) for w in words]
        proposed = [self.propose(w) for w in spelled]
        sizes = np.array([len(p or ()) for p in proposed])
        flat = np.array([i for p in proposed for i in p or ()], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(flat[inside] * len(self.tokens) + flat[inside + 1], return_inverse=True)
        apart = self.stay_apart(pairs // len(self.tokens), pairs % len(self.tokens))
        failing = set(owner[inside[~apart[back]]].tolist())
        return [self.merge(spelled[k]) if k in failing or p is None else p for k, p in enumerate(proposed)]

    def pieces(self, text: str) -> list[str | int]:
        """A text's words in order, and the ids of its special tokens.

        Words with recent characters are cut by the tokenizers library, which may know other ones than this one's patterns.
        """
        found: list[str | int] = []
        for k, part in enumerate(self.special_at.split(text) if "<" in text or not self.angled else [text]):
            if k % 2:
                found.append(self.special[part])
            elif RECENT.search(part):
                cut = self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part))
                found += [bytes(map(self.bytes.__getitem__, w)).decode() for w, _ in cut]
            elif part:
                part = part if part.isascii() else unicodedata.normalize("NFC", part)
                if "\u03a3" in part:  # a capital sigma's lower case doesn't depend on its place here
                    part = part.replace("\u03a3", "\u03c3")
                found += self.words.findall(part.lower())
        return found

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; NULL counts as empty.

        No word spans a space, so what stands between spaces is remembered as a whole.
        """
        split = [t.split(" ") if t else [] for t in texts]
        if len(self.memo) > MEMO_ENTRIES:
            self.memo.clear()
        new = list({c for chunks in split for c in chunks}.difference(self.memo))
        words = [self.pieces(c) for c in new]
        known: dict[str | int, list[int]] = {w: [w] if isinstance(w, int) else [] for group in words for w in group}
        plain = [w for w in known if isinstance(w, str)]
        for k in range(0, len(plain), 50_000):
            known.update(zip(plain[k : k + 50_000], self.encode_words(plain[k : k + 50_000])))
        for chunk, group in zip(new, words):
            self.memo[chunk] = array("I", [i for w in group for i in known[w]]).tobytes()
        return [b"".join(map(self.memo.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' texts with spaces between them, as the file names no decoder."""
        return " ".join(self.tokens[np.frombuffer(ids, "<u4")])


@functools.lru_cache(maxsize=1)
def word_bpe(path: str) -> WordBpe:
    """This worker's encoder for a tokenizer file."""
    return WordBpe(path)


def encoded(docs: DataFrame, column: str, tokenizer: str, at_once: int = 2000) -> DataFrame:
    """``docs`` with a struct ``ids, decoded`` in ``column`` for each whole text.

    ``ids`` are little-endian unsigned 32-bit integers; NULL counts as empty.
    """

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = word_bpe(tokenizer)
        for texts in batches:
            ids = [x for k in range(0, len(texts), at_once) for x in bpe.encode_batch(texts[k : k + at_once].tolist())]
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(x) for x in ids]})
            return_memory()

    return in_small_batches(docs).withColumn(column, both.asNondeterministic()("text"))
