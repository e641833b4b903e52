"""Finds benchmark passages in training texts, so that they can be removed.

The texts are indexed once, some million words at a time, and the indexes are stored.
Each one is then asked for all phrases of the benchmark, backwards from their last
word, which takes as long for a rare phrase as for one that every text holds.
A large benchmark is asked for in blocks, over the same stored indexes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.phrase_index import PhraseIndex
from pitlane.llm.tables import in_small_batches, return_memory, stored
from pitlane.llm.word_suffixes import coded

#: ASCII letters in lower case; whatever is neither an ASCII letter or digit nor beyond ASCII becomes a space.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
INDEX = {"size": T.LongType(), "levels": T.ArrayType(T.BinaryType()), "firsts": T.BinaryType(), "marked": T.BinaryType(), "samples": T.BinaryType()}


def phrases_of(column: str, window: int) -> Column:
    """A text's different stretches of ``window`` words, or all its words if there are fewer."""

    @F.pandas_udf("array<binary>")
    def phrases(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            words = (text or b"").translate(FOLDED).split()
            out.append(list({b" ".join(words[k : k + window]) for k in range(max(len(words) - window + 1, min(len(words), 1)))}))
        return pd.Series(out, dtype=object)

    return phrases(F.col(column).cast("binary"))


@dataclass
class Phrases:
    """A block of phrases as word numbers, with the set of items that each belongs to."""

    known: list[bytes]
    words: np.ndarray
    lengths: np.ndarray
    sets: np.ndarray

    @staticmethod
    def of(rows: pa.Table) -> Phrases:
        codes, ends, known = coded(rows["phrase"].to_pylist())
        lengths = np.diff(np.append(0, ends))
        words = np.zeros((len(ends), lengths.max(initial=1)), np.int64)
        row = np.repeat(np.arange(len(ends)), lengths)
        words[row, np.arange(len(codes)) - np.repeat(ends - lengths, lengths)] = codes
        return Phrases(known, words, lengths, rows["set_id"].to_numpy())

    def found_in(self, row: dict[str, pa.Scalar]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, length and item set of every phrase that occurs in an index."""
        number = pc.index_in(pa.array(self.known, pa.binary()), value_set=row["known"].values).fill_null(-1).to_numpy() + 1
        words = number[self.words]
        there = np.flatnonzero((words > 0).all(axis=1, where=np.arange(words.shape[1]) < self.lengths[:, None]))
        index = PhraseIndex.read({c: row[c].as_py() for c in INDEX})
        low, high = index.find(words[there], self.lengths[there])
        counts = np.maximum(high - low, 0)
        at = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        which = np.repeat(there, counts)
        return index.locate(at), self.lengths[which], self.sets[which]


def indexed(docs: DataFrame, at_once: int) -> DataFrame:
    """The stored indexes of ``docs``, each over about ``at_once`` bytes of text, with the documents' other columns."""
    rows = T.StructType([T.StructField("row", docs.drop("text").schema), T.StructField("n_words", T.LongType())])
    schema = T.StructType([T.StructField("shard", T.LongType()), *(T.StructField(c, kind) for c, kind in INDEX.items()),
                           T.StructField("known", T.ArrayType(T.BinaryType())), T.StructField("docs", T.ArrayType(rows))])

    def index(batches: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        whole = pa.Table.from_batches(batches).combine_chunks()
        codes, ends, known = coded((t.as_py() or b"").translate(FOLDED) for t in whole["text"].cast(pa.binary()))
        built = PhraseIndex.build(np.insert(codes + 1, ends, 0), len(known) + 1)
        other = [whole[c].combine_chunks() for c in whole.column_names if c != "text"]
        row = pa.StructArray.from_arrays(other, fields=[f for f in whole.schema if f.name != "text"])
        held = pa.StructArray.from_arrays([row, pa.array(np.diff(np.append(0, ends)))], ["row", "n_words"])
        columns = {"shard": pa.array([number]), **{c: pa.array([built[c]]) for c in INDEX},
                   "known": pa.array([known], pa.list_(pa.binary())), "docs": pa.ListArray.from_arrays([0, len(held)], held)}
        return pa.RecordBatch.from_pydict(columns)

    def build(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in source:
            for k in range(0, batch.num_rows, 100):
                held.append(part := batch.slice(k, 100))
                size += pc.sum(pc.binary_length(part["text"])).as_py() or 0
                if size >= at_once:
                    yield index(held, number)
                    number, held, size = number + 1, [], 0
                    return_memory()
        if held:
            yield index(held, number)

    return stored(in_small_batches(docs).mapInArrow(build, schema), "phrase-indexes")


def merged(column: Column) -> Column:
    """Overlapping and touching stretches as one."""

    @F.pandas_udf("array<struct<start:long,end:long>>")
    def merge(spans: pd.Series) -> pd.Series:
        out = []
        for some in spans:
            joined: list[dict] = []
            for start, end in sorted((x["start"], x["end"]) for x in some):
                if joined and start <= joined[-1]["end"]:
                    joined[-1]["end"] = max(end, joined[-1]["end"])
                else:
                    joined.append({"start": start, "end": end})
            out.append(joined)
        return pd.Series(out, dtype=object)

    return merge(column)


def without_words(text: str, spans: str) -> Column:
    """A text without the stretches of words that ``spans`` lists, and what stands between those words."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, stretches: pd.Series) -> pd.Series:
        out = []
        for whole, some in zip(texts, stretches):
            if whole is not None and some is not None and len(some):
                words, kept, last = [m.span() for m in WORD.finditer(whole)], [], 0
                for x in some:
                    kept.append(whole[last : words[x["start"]][0]])
                    last = words[x["end"] - 1][1]
                whole = "".join(kept) + whole[last:]
            out.append(whole)
        return pd.Series(out, dtype=object)

    return cut(text, spans)


def with_overlaps(docs: DataFrame, items: DataFrame, column: str, window: int = 10, at_once: int = 6 << 20, block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` without ``text``, and with a struct ``n_words, spans, items`` of what each whole text shares with ``items``.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII; the case
    of ASCII letters doesn't count.  ``window`` consecutive words of an item's text, or all
    words of an item that has fewer, make a phrase.  ``spans`` lists the stretches of words, from ``start``
    up to before ``end``, that occurrences of phrases cover together; ``without_words`` removes them.  ``items``
    has the ``item_id`` of every item with a phrase in the text, once and in order; an item without
    an id covers words but isn't listed.  Texts and items that are NULL or hold no words
    have no phrases.  Repeated rows get equal results.  ``docs`` needs one column beside ``text``.
    An index covers about ``at_once`` bytes of text, and phrases are sent to the tasks in blocks of about ``block_bytes``.
    """
    docs = docs.drop(column)
    indexes = indexed(docs, at_once)
    phrases = items.select("item_id", F.explode(phrases_of("text", window)).alias("phrase"))
    phrases = stored(phrases.groupBy("phrase").agg(F.sort_array(F.collect_set("item_id")).alias("items")), "phrases")
    sets = stored(phrases.select("items").distinct().withColumn("set_id", F.monotonically_increasing_id()), "item-sets")
    asked = phrases.join(sets, "items").select("phrase", "set_id")
    total = phrases.agg(F.sum(F.octet_length("phrase") + 100)).first()[0] or 0
    blocks = 1 + total // block_bytes

    def search(block: int) -> DataFrame:
        part = asked.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block)
        held = items.sparkSession.sparkContext.broadcast(Phrases.of(part.toArrow()))

        def find(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in source:
                for k in range(batch.num_rows):
                    row = {c: batch[c][k] for c in batch.schema.names}
                    yield shared(row["shard"].as_py(), row["n_words"].values.to_numpy(), *held.value.found_in(row))
                    return_memory()

        columns = indexes.select("shard", *INDEX, "known", F.col("docs.n_words").alias("n_words"))
        return columns.mapInArrow(find, "shard long, place int, spans array<struct<start:long,end:long>>, sets array<long>")

    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    found = stored(found, "overlaps")
    key = ["shard", "place"]
    spans = found.groupBy(*key).agg(merged(F.flatten(F.collect_list("spans"))).alias("spans")) if blocks > 1 else found.select(*key, "spans")
    held = found.select(*key, F.explode("sets").alias("set_id")).join(sets, "set_id").select(*key, F.explode("items").alias("item_id"))
    held = held.groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    every = indexes.select("shard", F.posexplode("docs").alias("place", "doc"))
    out = every.join(spans.join(held, key, "left"), key, "left")
    none = F.array().cast(spans.schema["spans"].dataType), F.array().cast(held.schema["items"].dataType)
    result = F.struct(F.col("doc.n_words").alias("n_words"), F.coalesce("spans", none[0]).alias("spans"), F.coalesce("items", none[1]).alias("items"))
    return out.select("doc.row", result.alias("_found")).select("row.*", F.col("_found").alias(column))


def shared(shard: int, n_words: np.ndarray, start: np.ndarray, length: np.ndarray, sets: np.ndarray) -> pa.RecordBatch:
    """The covered stretches and item sets of each text of an index, from the phrases found in it."""
    ends = np.cumsum(n_words + 1)  # each text's separator
    change = np.zeros(int(ends[-1]) + 1, np.int32)
    np.add.at(change, start, 1)
    np.add.at(change, start + length, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    first, last = edges[::2], edges[1::2]
    text = np.searchsorted(ends, first, side="right")
    places, cuts = np.unique(text, return_index=True)
    begin = (ends - n_words - 1)[text]
    spans = pa.StructArray.from_arrays([pa.array(first - begin), pa.array(last - begin)], ["start", "end"])
    pairs = np.unique(np.stack([np.searchsorted(ends, start, side="right"), sets]), axis=1)
    set_cuts = np.searchsorted(pairs[0], places)
    columns = {
        "shard": pa.array(np.full(len(places), shard)), "place": pa.array(places.astype(np.int32)),
        "spans": pa.ListArray.from_arrays(np.append(cuts, len(text)).astype(np.int32), spans),
        "sets": pa.ListArray.from_arrays(np.append(set_cuts, pairs.shape[1]).astype(np.int32), pa.array(pairs[1])),
    }
    return pa.RecordBatch.from_pydict(columns)
