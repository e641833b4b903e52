"""Periodic runs against a comparison of all words at every distance."""

import numpy as np

from pitlane.llm.word_runs import find_runs, with_runs
from pitlane.llm.word_suffixes import Suffixes


def every_run(codes, least):
    found = []
    for period in range(1, len(codes) // 2 + 1):
        start = 0
        while start + period < len(codes):
            end = start
            while end + period < len(codes) and codes[end] == codes[end + period]:
                end += 1
            length = end - start + period
            smaller = any(codes[start : start + length - q] == codes[start + q : start + length] for q in range(1, period))
            if end > start and length >= max(2 * period, least) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_suffix_order_and_shared_codes():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, *rng.integers(3, 60, 100)]:
        codes = rng.integers(0, 3, n)
        suffixes = Suffixes(codes, keep=True)
        want = sorted(range(n), key=lambda i: codes[i:].tolist())
        assert suffixes.order.tolist() == want
        shared = [next((m for m in range(n) if max(a, b) + m >= n or codes[a + m] != codes[b + m]), n) for a, b in zip(want, want[1:])]
        places, found = suffixes.neighbours(3)
        assert list(zip(places.tolist(), found.tolist())) == [(k + 1, m) for k, m in enumerate(shared) if m >= 3]


def test_runs_equal_brute_force():
    rng = np.random.default_rng(2)
    for trial in range(400):
        codes = rng.integers(0, rng.integers(1, 4) + 1, rng.integers(0, 60))
        if trial % 2:
            codes = np.tile(codes[: rng.integers(0, 9)], 7)
        for least in (2, 5, 12):
            assert [tuple(r) for r in find_runs(codes, least).tolist()] == every_run(codes.tolist(), least)


def test_texts(spark):
    texts = [None, "", " \n", "one", "a b " * 6, "x\ty " + "la " * 20 + "end", "x\ty " + "la " * 20 + "end", "é ü " * 12, "a " * 30_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(2)
    for row in with_runs(docs, "found", least_length=12, at_once=100).collect():
        words = (texts[row["doc_id"]] or "").encode().split()
        want = every_run(words, 12) if len(words) < 1000 else [(0, 30_000, 1)]
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert row["found"]["n_words"] == len(words) and [tuple(r) for r in row["found"]["runs"]] == want
        assert row["found"]["collapsed"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone) and row["runs"] == "clash"
    assert with_runs(docs.limit(0), "found").collect() == []
