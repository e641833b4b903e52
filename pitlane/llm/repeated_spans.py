"""Removes byte strings that occur in an earlier document, by suffix sorting.

A string of ``size`` bytes that repeats has the same rarest-looking short piece
(the one with the smallest hash) wherever it occurs.  That piece decides which task
compares the string, so all its occurrences meet.  Three passes over the texts:

1. Count the pieces.  A string whose piece occurs in one document only is unique.
2. Send the other strings to their tasks, neighbours with one piece as a single
   fragment.  Each task sorts its fragments' suffixes; equal strings become
   neighbours, and each learns the smallest document that holds it.  A piece shared
   by very many documents would overload a task, so its strings travel singly, each
   by its own hash.
3. Cut the strings found in a smaller document.

Texts travel in batches of some megabytes, so a common string is sent once a
batch, whatever the number of documents that share it.  Every batch writes to every
task, so both are large: their product grows with the square of the texts' size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitlane.llm.suffixes import aligned, repeats, suffix_order, words_at
from pitlane.llm.tables import in_small_batches, return_memory, stored

PIECE = 16
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
RESULT = T.StructType([T.StructField("kept", T.BinaryType()), *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
LAST = np.iinfo(np.int64).max


def packed(values: np.ndarray | bytes) -> bytes:
    return zstandard.compress(values if isinstance(values, bytes) else values.tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """A batch's rows one at a time, as each may be large."""
    for k in range(batch.num_rows):
        yield batch.slice(k, 1).to_pylist()[0]
        return_memory()


def piece_runs(body: bytes, ends: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(key, first, last)`` of each run of strings that lie in one document and share their piece.

    ``first`` and ``last`` are the strings' first and last start in ``body``; documents end at ``ends``.
    """
    count = len(body) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    words = np.ndarray((len(body) - 7,), np.uint64, body, strides=(1,))
    hashes = words[: len(body) - PIECE + 1] * MIXERS[0]
    hashes ^= hashes >> np.uint64(29)
    hashes += words[PIECE - 8 :]
    hashes *= MIXERS[1]
    hashes ^= hashes >> np.uint64(32)
    width, covered = size - PIECE + 1, 1
    while covered < width:  # the smallest hash of the pieces in each string
        step = min(covered, width - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    starts = np.append(0, ends[:-1])
    usable = np.zeros(count + 1, np.int8)
    long = ends - starts >= size
    usable[starts[long]] += 1
    np.subtract.at(usable, ends[long] - size + 1, 1)
    usable = np.cumsum(usable[:count], dtype=np.int8).astype(bool)
    begins = np.append(True, hashes[1:] != hashes[:-1])
    begins[starts[starts < count]] = True
    begins[1:] |= usable[1:] != usable[:-1]
    first = np.flatnonzero(begins)
    last = np.append(first[1:], count) - 1
    kept = usable[first]
    return hashes[first[kept]] * MIXERS[0], first[kept], last[kept]


def runs_in_parts(body: bytes, ends: np.ndarray, size: int, at_once: int = 1 << 21) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``piece_runs`` of a few documents at a time, as it needs many times their memory."""
    starts, found = np.append(0, ends[:-1]), []
    for part in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // at_once)) + 1):
        begin = starts[part[0]]
        keys, first, last = piece_runs(body[begin : ends[part[-1]]], ends[part] - begin, size)
        found.append((keys, first + begin, last + begin))
    keys, first, last = map(np.concatenate, zip(*found))
    return keys, first, last


def fingerprints(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``text``; all have eight bytes or more."""
    prints = (ends - starts).astype(np.uint64)
    numbers, open_, k = aligned(text), np.arange(len(prints)), 0
    while len(open_):
        mixed = (prints[open_] ^ words_at(numbers, np.minimum(starts[open_] + k, ends[open_] - 8))) * MIXERS[k // 8 % 2]
        prints[open_] = mixed ^ mixed >> np.uint64(32)
        k += 8
        open_ = open_[starts[open_] + k < ends[open_]]
    return prints


def counted_from(values: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... for each of ``values``, up to one less than it."""
    return np.arange(values.sum()) - np.repeat(np.cumsum(values) - values, values)


def first_seen(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different value stands first, in rising order, and for each value the number of its own in that list."""
    _, at, back = np.unique(values, return_index=True, return_inverse=True)
    order = np.argsort(at)
    number = np.empty(len(at), np.int64)
    number[order] = np.arange(len(at))
    return at[order], number[back]


def key_counts(keys: np.ndarray, first: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The batch's keys in order, and in how many of its documents each occurs."""
    by = np.argsort(keys, kind="stable")
    keys, doc = keys[by], np.searchsorted(ends, first[by], side="right")
    new = np.append(True, (keys[1:] != keys[:-1]) | (doc[1:] != doc[:-1]))[: len(keys)]
    return np.unique(keys[new], return_counts=True)


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def batches_of(docs: DataFrame, batch_bytes: int) -> DataFrame:
    """``docs(doc_id, text, ...)`` as rows of some megabytes: ``batch, n_bytes, body, ends, null_texts, rows``.

    ``rows`` holds the documents' other columns as an Arrow stream.
    """

    def row_of(number: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        texts = [t.as_py() for t in rows.column("text").cast(pa.binary())]
        body = b"".join(t or b"" for t in texts)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, (other := rows.drop_columns("text")).schema) as stream:
            stream.write_batch(other)
        ends, null = np.cumsum([len(t or b"") for t in texts], dtype=np.int64), np.array([t is None for t in texts])
        row = [number, len(body), packed(body), packed(ends), packed(null), packed(sink.getvalue().to_pybytes())]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.int64() if k < 2 else pa.binary()) for k, x in enumerate(row)], ["batch", "n_bytes", "body", "ends", "null_texts", "rows"])

    def gather(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, held_bytes = TaskContext.get().partitionId() << 32, [], 0
        for whole in source:
            sizes = np.array([len(t.as_buffer() or b"") for t in whole.column("text").cast(pa.binary())], np.int64)
            group = np.cumsum(sizes) // batch_bytes
            for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(group)) + 1):
                if not len(part):
                    continue
                if held and held_bytes + sizes[part].sum() > batch_bytes:
                    yield row_of(number, held)
                    number, held, held_bytes = number + 1, [], 0
                held.append(whole.slice(part[0], len(part)))
                held_bytes += sizes[part].sum()
        if held:
            yield row_of(number, held)

    return in_small_batches(docs).mapInArrow(gather, "batch long, n_bytes long, body binary, ends binary, null_texts binary, rows binary")


def doc_ids(rows: bytes) -> np.ndarray:
    """Documents' ids; one without an id comes after all others."""
    ids = pa.ipc.open_stream(zstandard.decompress(rows)).read_all()["doc_id"].cast(pa.int64())
    return ids.fill_null(LAST).to_numpy()


def earliest(fragments: list[bytes], tags: list[int], owner: np.ndarray, docs: np.ndarray, size: int, at_once: int = 1 << 20) -> list[np.ndarray | int]:
    """For each fragment, the smallest document that holds each of its strings.

    ``owner`` and ``docs`` list the fragments' occurrences.  One number stands for
    all strings of a fragment whose tag no other fragment has: nothing else can
    hold them.
    """
    least = np.full(len(fragments), LAST)
    np.minimum.at(least, owner, docs)
    _, back, shared = np.unique(tags, return_inverse=True, return_counts=True)
    compared = np.flatnonzero(shared[back] > 1)
    out: list[np.ndarray | int] = least.tolist()
    if not len(compared):
        return out
    compared = compared[np.argsort(back[compared], kind="stable")]  # equal strings have equal tags, so tags split the work
    sizes = np.cumsum([len(fragments[k]) for k in compared])
    border = np.flatnonzero(np.diff(back[compared])) + 1
    share = sizes[border - 1] // at_once
    for part in np.split(compared, border[np.append(share[:1] > 0, np.diff(share) > 0)] if len(border) else []):
        for k, found in zip(part.tolist(), _earliest_together([fragments[k] for k in part], least[part], size)):
            out[k] = found
    return out


def _earliest_together(fragments: list[bytes], least: np.ndarray, size: int) -> list[np.ndarray]:
    """``earliest`` for fragments that may share strings, by sorting the suffixes of all of them."""
    text = b"".join(fragments)
    lengths = np.array([len(f) for f in fragments])
    ends = np.cumsum(lengths)
    order = suffix_order(text, size)
    fragment = np.searchsorted(ends, order, side="right")
    inside = order + size <= ends[fragment]
    order, fragment = order[inside], fragment[inside]
    starts = np.flatnonzero(~repeats(text, order, size))
    smallest = np.minimum.reduceat(least[fragment], starts)
    found = np.empty(len(text), np.int64)
    found[order] = np.repeat(smallest, np.diff(np.append(starts, len(order))))
    return [found[end - length : end - size + 1].copy() for end, length in zip(ends.tolist(), lengths.tolist())]


def readable(kept: str):
    """Column with the text of ``kept`` bytes, without what is left of characters that a cut broke."""

    @F.pandas_udf("string")
    def decode(parts: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else p.decode("utf-8", "ignore") for p in parts], dtype=object)

    return decode(kept)


def with_repeats_cut(docs: DataFrame, column: str, size: int = 50, batch_bytes: int = 1 << 23, bucket_bytes: int = 1 << 24, common: int = 20_000) -> DataFrame:
    """``docs`` with a struct ``kept, n_bytes, n_removed, n_spans`` of each text's UTF-8 bytes in ``column``.

    A byte goes if it lies in a string of ``size`` bytes that also starts in a document
    with a smaller ``doc_id``, wherever strings overlap; all strings are looked up in the
    texts as given.  ``kept`` is the rest as bytes, which may break a character at a cut;
    for a NULL text it is NULL and the numbers are 0.  Rows with the same ``doc_id``
    remove nothing from each other, and a document without one comes after all others.
    ``common`` is the number of documents from which a shared piece counts as common.
    """
    docs = docs.drop(column) if column in docs.columns else docs
    batches = stored(batches_of(docs, batch_bytes), "text-batches")
    total = batches.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(128, total // bucket_bytes)

    def count_pieces(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in rows_of(batch):
                ends = unpacked(row["ends"], "i8")
                keys, first, _ = runs_in_parts(zstandard.decompress(row["body"]), ends, size)
                keys, counts = key_counts(keys, first, ends)
                cuts = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
                parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
                short = keys.astype(np.uint32)
                yield pa.RecordBatch.from_pydict({
                    "batch": pa.array([row["batch"]] * len(parts), pa.int64()),
                    "bucket": pa.array([k for k, _, _ in parts], pa.int32()),
                    "keys": pa.array([short[a:b].tobytes() for _, a, b in parts], pa.binary()),
                    "counts": pa.array([packed(counts[a:b].astype(np.uint32)) for _, a, b in parts], pa.binary()),
                })

    def tell_shared(rows: pa.Table) -> pa.Table:
        """For each batch's keys, in their order: 0 in one document only, 1 shared, 2 common."""
        keys = [np.frombuffer(k, np.uint32) for k in rows["keys"].to_pylist()]
        counts = np.concatenate([unpacked(c, "u4") for c in rows["counts"].to_pylist()])
        _, back = np.unique(np.concatenate(keys), return_inverse=True)
        docs_with = np.bincount(back, counts)[back]
        codes = (docs_with > 1).astype(np.uint8) + (docs_with > common)
        parts = np.split(codes, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"batch": rows["batch"], "bucket": rows["bucket"], "codes": pa.array([packed(p) for p in parts], pa.binary())})

    keys = batches.select("batch", "body", "ends").mapInArrow(count_pieces, "batch long, bucket int, keys binary, counts binary")
    codes = keys.groupBy("bucket").applyInArrow(tell_shared, "batch long, bucket int, codes binary")
    codes = codes.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("bucket", "codes"))).alias("codes"))

    def send_shared(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in rows_of(batch):
                if not row["codes"]:  # no text is long enough to hold a string
                    continue
                body, ends, ids = zstandard.decompress(row["body"]), unpacked(row["ends"], "i8"), doc_ids(row["rows"])
                keys, first, last = runs_in_parts(body, ends, size)
                known, _ = key_counts(keys, first, ends)
                code = np.concatenate([unpacked(c["codes"], "u1") for c in row["codes"]])[np.searchsorted(known, keys)]
                keys, first, last, code = (x[code > 0] for x in (keys, first, last, code))
                doc = ids[np.searchsorted(ends, first, side="right")]
                single = code == 2
                n = np.where(single, last - first + 1, 1)
                keys, last, doc, single = (np.repeat(x, n) for x in (keys, last, doc, single))
                starts = np.repeat(first, n) + counted_from(n)
                stops = np.where(single, starts, last) + size
                prints = fingerprints(body, starts, stops)
                keys = np.where(single, prints * MIXERS[0], keys)
                bucket = bucket_of(keys, buckets)
                order = np.argsort(bucket, kind="stable")
                out = []
                for own in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
                    at, owners = first_seen(prints[own])
                    at = own[at]
                    fragments = b"".join([body[x:y] for x, y in zip(starts[at].tolist(), stops[at].tolist())])
                    arrays = keys[at].astype(np.uint32), (stops - starts)[at].astype(np.uint32), fragments, owners.astype(np.uint32), starts[own].astype(np.uint32), doc[own]
                    out.append((row["batch"], int(bucket[own[0]]), *map(packed, arrays)))
                names, kinds = ["batch", "bucket", "tags", "lengths", "fragments", "owners", "starts", "docs"], [pa.int64(), pa.int32(), *[pa.binary()] * 6]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out) if out else [[]] * 8, kinds)], names)

    def compare(rows: pa.Table) -> pa.Table:
        """The strings' starts that a smaller document holds too, as runs, for each batch."""
        text = b"".join(zstandard.decompress(f) for f in rows["fragments"].to_pylist())
        tags, lengths = (np.concatenate([unpacked(x, "u4") for x in rows[c].to_pylist()]).astype(np.int64) for c in ("tags", "lengths"))
        ends = np.cumsum(lengths)
        at, number = first_seen(fingerprints(text, ends - lengths, ends))
        fragments = [text[a:b] for a, b in zip((ends - lengths)[at].tolist(), ends[at].tolist())]
        owners, before = [], 0
        for own in rows["owners"].to_pylist():
            owners.append(number[before + (own := unpacked(own, "u4"))])
            before += int(own.max()) + 1
        docs_ = [unpacked(d, "i8") for d in rows["docs"].to_pylist()]
        least = earliest(fragments, tags[at].tolist(), np.concatenate(owners), np.concatenate(docs_), size)
        lengths = lengths[at] - size + 1
        offsets, whole = np.append(0, np.cumsum(lengths)), np.array([isinstance(x, int) for x in least])
        flat = np.repeat(np.array([x if w else 0 for x, w in zip(least, whole)], np.int64), lengths)
        if not whole.all():
            flat[np.repeat(~whole, lengths)] = np.concatenate([x for x, w in zip(least, whole) if not w])
        out = []
        for batch, own, starts, ids in zip(rows["batch"].to_pylist(), owners, rows["starts"].to_pylist(), docs_):
            n = lengths[own]
            inner = counted_from(n)
            covered = flat[np.repeat(offsets[own], n) + inner] < np.repeat(ids, n)
            places = np.sort((np.repeat(unpacked(starts, "u4").astype(np.int64), n) + inner)[covered])
            if len(places):
                head = np.flatnonzero(np.append(True, np.diff(places) > 1))
                runs = np.diff(np.append(head, len(places)))
                out.append((batch, packed(places[head].astype(np.uint32)), packed(runs.astype(np.uint32))))
        columns = list(zip(*out)) or [[], [], []]
        del text, fragments, least, flat, owners, docs_
        return_memory()
        return pa.table({"batch": pa.array(columns[0], pa.int64()), "starts": pa.array(columns[1], pa.binary()), "runs": pa.array(columns[2], pa.binary())})

    kind = "batch long, bucket int, tags binary, lengths binary, fragments binary, owners binary, starts binary, docs binary"
    # The same left side as in the last join, so that Spark shuffles the texts once for both.
    fragments = batches.join(codes, "batch", "left").mapInArrow(send_shared, kind)
    covered = fragments.groupBy("bucket").applyInArrow(compare, "batch long, starts binary, runs binary")
    covered = covered.groupBy("batch").agg(F.collect_list(F.struct("starts", "runs")).alias("covered"))
    docs_columns, names = docs.columns, ["kept", "n_bytes", "n_removed", "n_spans"]

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for row in rows_of(batch):
                body, ends = np.frombuffer(zstandard.decompress(row["body"]), np.uint8), unpacked(row["ends"], "i8")
                change = np.zeros(len(body) + 1, np.int32)
                for x in row["covered"] or ():
                    starts, runs = unpacked(x["starts"], "u4").astype(np.int64), unpacked(x["runs"], "u4")
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + runs + size - 1, -1)
                gone = np.cumsum(change[:-1], dtype=np.int32) > 0
                begins = np.append(0, ends[:-1])
                spans = gone & ~np.append(False, gone[:-1])
                spans[begins[begins < len(gone)]] = gone[begins[begins < len(gone)]]
                removed, runs = (np.diff(np.append(0, np.cumsum(x, dtype=np.int32))[np.append(0, ends)]).astype(np.int64) for x in (gone, spans))
                kept = [body[a:b][~gone[a:b]].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                other = pa.ipc.open_stream(zstandard.decompress(row["rows"])).read_all().combine_chunks()
                null = unpacked(row["null_texts"], "?")
                columns = [pa.array([None if x else k for k, x in zip(kept, null)], pa.binary()), *map(pa.array, (ends - begins, removed, runs))]
                result = pa.StructArray.from_arrays(columns, names)
                held = {c: other[c].combine_chunks() for c in other.column_names} | {"text": pa.array([None if x else body[a:b].tobytes() for a, b, x in zip(begins, ends, null)], pa.binary()).cast(pa.string())}
                yield pa.RecordBatch.from_pydict({c: held[c] for c in docs_columns} | {column: result})

    schema = T.StructType([*docs.schema.fields, T.StructField(column, RESULT)])
    return batches.join(covered, "batch", "left").mapInArrow(cut, schema)
