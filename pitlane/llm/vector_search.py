"""Nearest vectors by largest inner product, over several shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along Hilbert curves, each
over a grid shifted by another amount.  Every curve is cut into key ranges, and a
query is compared with the ranges around its own on every curve.  How far to
look is calibrated to reach the wanted recall, on the true nearest vectors of a few
sampled ones.  The less structure vectors have that a curve could follow, the wider the windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import stored
from pitlane.llm.vectors import matrix, of_one_length, sample, sampled, usable

DIMENSIONS, BITS = 10, 6
#: Vectors or queries that one comparing task holds, about.
TASK_ROWS = 1 << 16


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid coordinates below ``2 ** bits``.

    From the coarsest bit down, each half-space rule either mirrors the finer bits of
    the first coordinate or swaps them with another one's; what is left is a Gray code.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for k in range(len(x)):
            upper = (x[k] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[k]) & finer)
            x[0] ^= np.where(upper, finer, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for k in range(len(x)):
            keys = keys << 1 | (x[k] >> bit & 1)
    return keys


@dataclass(frozen=True)
class Curves:
    """Projection, grid and shifts; ``cuts`` are each curve's range borders, ``reach`` the ranges to look at on each side."""

    centre: np.ndarray
    axes: np.ndarray
    low: np.ndarray
    step: np.ndarray
    shifts: np.ndarray
    cuts: np.ndarray
    reach: int

    def keys(self, vectors: np.ndarray) -> list[np.ndarray]:
        places = ((vectors - self.centre) @ self.axes - self.low) / self.step
        return [hilbert_keys(np.clip((places + s) / 2, 0, 2**BITS - 1), BITS) for s in self.shifts]

    def ranges(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(c, k, side="right") for c, k in zip(self.cuts, self.keys(vectors))]


def fit(vectors: DataFrame, column: str, rows: int, curves: int, recall: float, k: int, range_rows: int, most: int = 8000, seed: int = 7) -> Curves:
    """Choose the curves on at most about ``most`` vectors, and how far to look by the nearest of some in the whole table."""
    held = sample(vectors, column, most)
    centre = held.mean(axis=0)
    axes = np.linalg.svd(held[:2000] - centre, full_matrices=False)[2][:DIMENSIONS].T
    flat = (held - centre) @ axes
    low, span = flat.min(axis=0), np.ptp(flat, axis=0) + 1e-9
    shifts = np.random.default_rng(seed).uniform(0, 2**BITS, (curves, axes.shape[1]))
    shifts[0] = 0
    count = max(1, -(-rows // range_rows))
    found = Curves(centre, axes, low, span / 2**BITS, shifts, np.empty((curves, 0)), 0)
    keys = found.keys(held)
    cuts = np.array([np.quantile(x, np.arange(1, count) / count) for x in keys]).reshape(curves, count - 1)
    apart = ranges_apart(vectors, column, Curves(centre, axes, low, found.step, shifts, cuts, 0), k)
    # the fewest comparisons that reach the recall, over two curves at least: near vectors can lie far apart on any one
    windows = [int(np.ceil(np.quantile(apart[: n + 1].min(axis=0), recall))) if apart.size else count for n in range(curves)]
    best = min(range(min(1, curves - 1), curves), key=lambda n: (n + 1) * (2 * windows[n] + 1))
    return Curves(centre, axes, low, found.step, shifts[: best + 1], cuts[: best + 1], windows[best])


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best vectors but itself, ties to smaller ids."""
    out = []
    step = max(16, min(256, (1 << 22) // max(len(vectors), 1)))
    for a in range(0, len(queries), step):
        scores = queries[a : a + step] @ vectors.T
        scores[query_ids[a : a + step, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
        q, v = np.nonzero((scores >= least[:, None] - 1e-9 * np.abs(least[:, None])) & (scores > -np.inf) if scores.shape[1] > k else scores > -np.inf)
        exact = np.zeros(len(q))
        for d in range(vectors.shape[1]):  # one order of summation, so equal vectors score the same
            exact += queries[a + q, d] * vectors[v, d]
        by = np.lexsort((ids[v], -exact, q))
        place = np.arange(len(by)) - np.searchsorted(q[by], q[by])
        by = by[place < k]
        out.append((query_ids[a + q[by]], ids[v[by]], exact[by]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def block_width(reach: int, range_rows: int) -> int:
    """Neighbouring ranges to compare in one task, so that wide windows meet few blocks of bounded size."""
    return max(1, min(reach // 4, TASK_ROWS // range_rows))


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` best of ``found(query_id, vec_id, score)``, with their rank; pairs found repeatedly count once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").distinct()


def ranges_apart(vectors: DataFrame, column: str, model: Curves, k: int, most: int = 200) -> np.ndarray:
    """For each curve, how many ranges lie between about ``most`` sampled vectors and each of their ``k`` nearest in the table."""
    asked = sampled(vectors, most).select("vec_id", column).toArrow()
    if not len(asked):
        return np.empty((len(model.shifts), 0))
    ids, x = asked["vec_id"].to_numpy(), matrix(asked[column])
    own = dict(zip(ids.tolist(), np.array(model.ranges(x)).T))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                y, others = matrix(batch[column]), batch["vec_id"].to_numpy()
                query_ids, vec_ids, scores = best_of(x, ids, y, others, k)
                order = np.argsort(others)
                ranges = np.array(model.ranges(y)).T[order[np.searchsorted(others, vec_ids, sorter=order)]]
                columns = [pa.array(query_ids), pa.array(vec_ids), pa.array(scores), pa.array(ranges.tolist(), pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score", "ranges"])

    found = vectors.select("vec_id", column).mapInArrow(compare, "query_id long, vec_id long, score double, ranges array<long>")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    near = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "ranges").collect()  # about most * k rows
    return np.array([np.abs(own[r["query_id"]] - r["ranges"]) for r in near]).reshape(-1, len(model.shifts)).T


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 8, recall: float = 0.95, range_rows: int | None = None, everything: bool = False) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest of ``vectors(vec_id, embedding)`` found.

    ``queries`` has the same columns.  A row with the query's ``vec_id`` is no
    candidate for it.  Nearness is the inner product in double precision, ties go to the
    smaller ``vec_id``; repeated rows count once.  Vectors that are NULL, zero,
    hold a NULL or non-finite component or have another length than most take no part, nor do rows
    without an id.  Of rows with one ``vec_id``, the smallest vector counts.

    Windows are set to find the share ``recall`` of the true nearest.  They are measured in ranges of ``range_rows``
    vectors, by default a 128th of the table and 2048 at most.  ``everything`` compares all rows instead.
    """
    kept = [df.where(usable("embedding") & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("embedding")) for df in (vectors, queries)]
    kept = [stored(df, "vectors") for df in kept]
    kept[0] = of_one_length(kept[0], "embedding")
    rows = kept[0].count()
    if rows:
        width = F.lit(kept[0].select(F.size("embedding")).first()[0])
        kept[1] = kept[1].where(F.size("embedding") == width)
        range_rows = range_rows or min(2048, max(8, rows // 128))
    else:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    model = fit(kept[0], "embedding", rows, 1 if everything else curves, recall, k, range_rows)
    model = replace(model, reach=model.cuts.shape[1]) if everything else model
    count, width = model.cuts.shape[1] + 1, block_width(model.reach, range_rows)
    blocks, parts = -(-count // width), max(1, -(-kept[1].count() // TASK_ROWS))

    def deal(reach: int, asked: bool):
        """Send vectors to their block of ranges, once for each part of the queries, and queries to all blocks in reach."""

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, ids = matrix(batch["embedding"]), batch["vec_id"].to_numpy().astype("<i8")
                part = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)
                for curve, own in enumerate(model.ranges(x) if len(x) else ()):
                    low, high = np.maximum(own - reach, 0) // width, np.minimum(own + reach, count - 1) // width
                    for block in range(int(low.min()), int(high.max()) + 1):
                        inside = (low <= block) & (block <= high)
                        for p in range(parts):
                            at = np.flatnonzero(inside & (part == p) if asked else inside)
                            if len(at):
                                row = [(curve * blocks + block) * parts + p], [ids[at].tobytes()], [x[at].tobytes()]
                                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(row, (pa.int64(), pa.binary(), pa.binary()))], ["task", "ids", "data"])

        return send

    def compare(mine: pa.Table, asked: pa.Table) -> pa.Table:
        ids, data, query_ids, query_data = (b"".join(t[c].to_pylist()) for t in (mine, asked) for c in ("ids", "data"))
        ids, query_ids = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
        if not len(ids) or not len(query_ids):
            found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        else:
            found = best_of(np.frombuffer(query_data).reshape(len(query_ids), -1), query_ids, np.frombuffer(data).reshape(len(ids), -1), ids, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    schema = "task long, ids binary, data binary"
    sides = [df.mapInArrow(deal(*how), schema).groupBy("task") for df, how in zip(kept, ((0, False), (model.reach, True)))]
    return best_rows(sides[0].cogroup(sides[1]).applyInArrow(compare, "query_id long, vec_id long, score double"), k)
