"""Benchmark passages in texts, against a search for every phrase at every word."""

import random
import re

import numpy as np
import pytest

from pitlane.llm.benchmark_overlap import with_overlaps, without_words
from pitlane.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(5)
    codes = np.append(rng.integers(0, 5, 700), 0)  # 0 ends a text
    index = PhraseIndex.read(PhraseIndex.build(codes, 5))
    phrases, lengths = rng.integers(1, 5, (60, 4)), rng.integers(1, 5, 60)
    for phrase, n, low, high in zip(phrases, lengths, *index.find(phrases, lengths)):
        want = [i for i in range(len(codes) - n + 1) if (codes[i : i + n] == phrase[:n]).all()]
        assert sorted(index.locate(np.arange(low, max(low, high))).tolist()) == want


@pytest.mark.parametrize("block_bytes", [1 << 25, 2000])
def test_overlaps_equal_brute_force(spark, block_bytes):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choices(["Ab", "c", "dé", "7", "É"], k=n))
    items = [(1, passage := prose(30)), (2, passage), (3, prose(6)), (None, prose(14)), (4, None), (5, " ,. "), (6, "ab c"), (10, prose(12))]
    docs = [(1, prose(40) + " -- " + passage.upper() + "! " + prose(9)), (2, passage), (2, passage), (3, None), (4, ""), (5, "?!"),
            (6, prose(3000)), (None, prose(80)), (7, passage[:20]), (8, "AB\x00C dé")]
    frame = spark.createDataFrame([(i, t, t, "x") for i, t in docs], "doc_id long, text string, copy string, shard string").repartition(3)
    found = with_overlaps(frame, spark.createDataFrame(items, "item_id long, text string"), "found", window=10, at_once=2000, block_bytes=block_bytes)
    rows = found.withColumn("rest", without_words("copy", "found.spans")).collect()
    assert sorted((r["doc_id"] or 0, r["copy"] or "") for r in rows) == sorted((i or 0, t or "") for i, t in docs)
    for row in rows:
        text, hit, ids = words(row["copy"]), set(), set()
        for item_id, item in items:
            item = words(item)
            for phrase in {tuple(item[k : k + 10]) for k in range(max(len(item) - 9, min(len(item), 1)))}:
                for k in range(len(text) - len(phrase) + 1):
                    if tuple(text[k : k + len(phrase)]) == phrase:
                        hit |= set(range(k, k + len(phrase)))
                        ids |= {item_id} - {None}
        spans = row["found"]["spans"]
        assert row["found"]["n_words"] == len(text) and row["found"]["items"] == sorted(ids)
        assert [i for x in spans for i in range(x["start"], x["end"])] == sorted(hit)
        assert all(a["end"] < b["start"] for a, b in zip(spans, spans[1:]))
        assert words(row["rest"]) == [w for i, w in enumerate(text) if i not in hit] and row["shard"] == "x"


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert with_overlaps(docs.limit(0), items, "found").collect() == []
    (row,) = with_overlaps(docs, items.limit(0), "found").collect()
    assert (row["found"]["n_words"], row["found"]["spans"], row["found"]["items"]) == (3, [], [])
