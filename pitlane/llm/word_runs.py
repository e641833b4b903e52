"""Finds periodic runs, stretches of words that repeat the same few words over and over.

Two suffixes of a text that share at least as many words as they lie apart start a run:
the words between them repeat.  Suffixes are united into classes by decreasing number of
shared words, with union-find.  Each class keeps its positions in order, and when two
classes meet, only positions that become neighbours can start a run; every run is
found exactly once this way, with its smallest period.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import in_small_batches, return_memory
from pitlane.llm.word_suffixes import Suffixes, coded

KIND = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def unite(one: list[int], other: list[int]) -> tuple[list[int], list[tuple[int, int]]]:
    """Both ordered position lists as one, and the pairs from different lists that are neighbours in it."""
    many, few = (one, other) if len(one) >= len(other) else (other, one)
    met, last = [], len(few) - 1
    for k, x in enumerate(few):
        at = bisect_left(many, x)
        if at and (not k or few[k - 1] < many[at - 1]):
            met.append((many[at - 1], x))
        if at < len(many) and (k == last or few[k + 1] > many[at]):
            met.append((x, many[at]))
    if len(few) * 16 < len(many):
        for x in few:
            many.insert(bisect_left(many, x), x)
    else:
        many += few
        many.sort()  # two ordered stretches merge in linear time
    return many, met


def find_runs(codes: np.ndarray, least_length: int) -> np.ndarray:
    """``start, length, period`` of every run in ``codes``, by start and period.

    A run is as long as it can be, at least ``least_length`` and twice its smallest period.
    """
    suffixes = Suffixes(codes, keep=True)
    places, shared = suffixes.neighbours(max(1, -(-least_length // 2)))
    by = np.argsort(-shared, kind="stable")
    order, parent, held, found = suffixes.order, {}, {}, []

    def root(k: int) -> int:
        while (up := parent.get(k, k)) != k:
            parent[k] = k = parent.get(up, up)
        return k

    before = np.append(-1, codes)  # the word before each position
    for k, common in zip(places[by].tolist(), shared[by].tolist()):
        a, b = root(k - 1), root(k)
        one, other = held.pop(a, None) or [int(order[a])], held.pop(b, None) or [int(order[b])]
        parent[a] = b
        held[b], met = unite(one, other)
        for x, y in met:
            if y - x <= common and common + y - x >= least_length:
                found.append((x, common + y - x, y - x))
    runs = np.array(found, np.int64).reshape(-1, 3)
    start, period = runs[:, 0], runs[:, 2]
    runs = runs[(start == 0) | (before[start] != before[start + period])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def analysed(texts: list[bytes | None], least_length: int) -> list[dict]:
    """Word count, runs and collapsed text of each text, all sorted together."""
    codes, ends, known = coded(text or b"" for text in texts)
    text = np.repeat(np.arange(len(texts)), np.diff(np.append(0, ends)))
    runs = find_runs(codes + text * len(known), least_length)  # words of different texts are never equal
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    repeated = np.cumsum(change) > 0
    cuts = np.searchsorted(runs[:, 0], np.append(0, ends))
    out = []
    for k, (text, begin, end) in enumerate(zip(texts, [0, *ends.tolist()], ends.tolist())):
        some, mine = (text or b"").split(), runs[cuts[k] : cuts[k + 1]]
        if len(mine):
            some = [x for x, gone in zip(some, repeated[begin:end].tolist()) if not gone]
        out.append({"n_words": end - begin, "runs": [{"start": s - begin, "length": n, "period": p} for s, n, p in mine.tolist()],
                    "collapsed": b" ".join(some).decode("utf-8", "replace")})
    return out


def with_runs(docs: DataFrame, column: str, least_length: int = 12, at_once: int = 1 << 22) -> DataFrame:
    """``docs`` with a struct ``n_words, runs, collapsed`` of each whole text in ``column``.

    Words are what ASCII white space separates, numbered from 0.  ``runs`` lists ``start``,
    ``length`` and ``period`` of every run by start, then period: at least ``least_length``
    words and two periods long, and no neighbouring word continues it.  ``collapsed`` is the
    text, its words joined by single spaces, with one period of each run left.  A NULL, empty or blank
    text has no words, no runs and an empty ``collapsed``.  Each row is judged by itself, so
    repeated rows get equal results.  Texts are sorted together, about ``at_once`` bytes at a time.
    """

    @F.pandas_udf(KIND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out, some, size = [], [], 0
            for text in texts:
                some.append(text)
                size += len(text or b"")
                if size >= at_once:
                    out += analysed(some, least_length)
                    some, size = [], 0
            yield pd.DataFrame(out + analysed(some, least_length), columns=["n_words", "runs", "collapsed"])
            return_memory()

    return in_small_batches(docs).withColumn(column, find(F.col("text").cast("binary")))
