"""Token ids on disk: frequency-ranked, in byte-aligned variable-length coding.

A file part covers a range of documents in ascending ``doc_id``.  Its blocks
hold, for some consecutive documents, one control stream and one data stream.
Each id is replaced by its rank among the part's most frequent ids and written
in 1 to 4 data bytes; two control bits say how many.  Four ids share a control
byte, so a table lookup by control byte gives the layout of four ids at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import in_small_batches
from pitlane.llm.tokens import byte_bpe

#: Data bytes of each of the four ids that a control byte describes.
WIDTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
SCHEMA = "part long, block long, first_token long, n_tokens long, ranked binary, doc_ids binary, null_ids binary, counts binary, control binary, data binary"


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    widths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = widths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < widths[:, None]]
    return control.tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers behind ``encode_ranks``'s two streams."""
    widths = WIDTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ends = np.cumsum(widths, dtype=np.int64)
    stream = np.frombuffer(data + bytes(3), np.uint8)
    out = stream[ends - widths].astype(np.uint32)
    for k in (1, 2, 3):
        wide = np.flatnonzero(widths > k)
        out[wide] |= stream[ends[wide] - widths[wide] + k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _blocks(part: int, held: list[tuple[list, bytes, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """A part's blocks, of ``(doc_ids, ids, counts)`` each."""
    top = max((int(np.frombuffer(ids, "<u4").max()) for _, ids, _ in held if ids), default=0)
    seen = np.zeros(top + 1, np.int64)
    for _, ids, _ in held:
        seen += np.bincount(np.frombuffer(ids, "<u4"), minlength=top + 1)
    ranked = np.argsort(-seen, kind="stable")[: np.count_nonzero(seen)].astype("<u4")
    rank = np.zeros(top + 1, np.uint32)
    rank[ranked] = np.arange(len(ranked), dtype=np.uint32)
    first = 0
    for block, (doc_ids, ids, counts) in enumerate(held):
        control, data = encode_ranks(rank[np.frombuffer(ids, "<u4")])
        null = np.array([d is None for d in doc_ids])
        row = [part, block, first, int(counts.sum()), ranked.tobytes(), np.array([d or 0 for d in doc_ids], "<i8").tobytes(), np.packbits(null).tobytes(), counts.astype("<u4").tobytes(), control, data]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64() if i < 4 else pa.binary()) for i, x in enumerate(row)], names)
        first += int(counts.sum())


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, block_tokens: int = 1 << 20, part_tokens: int = 1 << 24) -> None:
    """Encode ``docs(doc_id, text)`` and write them at ``path`` in ascending ``doc_id``, NULL ids first.

    ``end_id`` ends each document; a NULL text counts as empty.  Each task
    writes a range of documents and begins a new part, with ranks of its own, after
    ``part_tokens``, which bounds what it holds.  Parts are numbered in document order.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, end = byte_bpe(tokenizer), np.array([end_id], "<u4").tobytes()
        part = TaskContext.get().partitionId() << 32
        held, doc_ids, ids, counts, size, total = [], [], [], [], 0, 0
        for batch in batches:
            for doc_id, coded in zip(batch.column(0).to_pylist(), bpe.encode(t.as_py() for t in batch.column(1))):
                ids.append(coded + end)
                doc_ids.append(doc_id)
                counts.append(len(ids[-1]) // 4)
                size += counts[-1]
                if size >= block_tokens:
                    held.append((doc_ids, b"".join(ids), np.array(counts)))
                    total += size
                    doc_ids, ids, counts, size = [], [], [], 0
                    if total >= part_tokens:
                        yield from _blocks(part, held)
                        part, held, total = part + 1, [], 0
        if doc_ids:
            held.append((doc_ids, b"".join(ids), np.array(counts)))
        yield from _blocks(part, held)

    ordered = in_small_batches(docs).select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(encode, SCHEMA).write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` (and ``ids``, little-endian 32-bit) of every document at ``path``.

    ``start`` counts the ids of all documents before it.
    """
    files = spark.read.schema(SCHEMA).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a part
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    kind = "part long, doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(row["counts"], "<u4").astype(np.int64)
                ranks = decode_ranks(row["control"], row["data"], int(counts.sum()))
                ids = np.frombuffer(row["ranked"], "<u4")[ranks].tobytes()
                ends = np.cumsum(counts)
                texts = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), counts.tolist())]
                null = np.unpackbits(np.frombuffer(row["null_ids"], np.uint8), count=len(counts)).astype(bool)
                columns = [
                    pa.array(np.full(len(counts), row["part"])),
                    pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=null),
                    pa.array(row["first_token"] + ends - counts),
                    pa.array(counts),
                    pa.array([zlib.crc32(x) for x in texts], pa.int64()),
                ] + [pa.array(texts, pa.binary())] * with_ids
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in kind.split(", ")])

    found = files.mapInArrow(decode, kind).join(starts, "part")
    return found.withColumn("start", F.col("start") + F.col("part_start")).drop("part", "part_start")
