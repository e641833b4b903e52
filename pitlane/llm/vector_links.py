"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Each vector is projected on very many directions and listed under the few where it
reaches furthest.  Every list is sorted by the projected value, and a vector collides
with those in a window around its own value.  Near vectors collide in many lists, others
in few, so only pairs with enough collisions are compared exactly.  The directions
combine one part for each half of the components, which makes their number the
product of two small ones and the furthest of them cheap to find.  Their number grows
with the table, so lists keep their length.  Only groups of near copies make long lists;
those are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.components import components, star_forest
from pitlane.llm.tables import stored
from pitlane.llm.vectors import matrix, of_one_length, usable

#: Lists that a vector may be in: the fewest that reach the wanted recall are used.
LISTS = (24, 32, 48, 64, 96)


def directions(size: int, count: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random rotation and, for each half of the rotated components, ``count`` unit directions."""
    rng = np.random.default_rng(seed)
    turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
    halves = [rng.standard_normal((n, count)) for n in (size // 2, size - size // 2)]
    return turn, *(h / np.maximum(np.linalg.norm(h, axis=0), 1e-12) for h in halves)


def furthest(units: np.ndarray, turn: np.ndarray, one: np.ndarray, two: np.ndarray, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's ``lists`` furthest directions, in rising number, and its projections on them."""
    half, turned, best = len(one), units @ turn, min(lists, one.shape[1])
    parts = []
    for values in (turned[:, :half] @ one, turned[:, half:] @ two):
        at = np.argpartition(-values, best - 1, axis=1)[:, :best]
        parts.append((at, np.take_along_axis(values, at, axis=1)))
    (a, x), (b, y) = parts
    sums = (x[:, :, None] + y[:, None, :]).reshape(len(units), -1)
    numbers = (a[:, :, None] * two.shape[1] + b[:, None, :]).reshape(len(units), -1)
    at = np.argpartition(-sums, min(lists, sums.shape[1]) - 1, axis=1)[:, :lists]
    numbers, sums = np.take_along_axis(numbers, at, axis=1), np.take_along_axis(sums, at, axis=1)
    by = np.argsort(numbers, axis=1)
    return np.take_along_axis(numbers, by, axis=1), np.take_along_axis(sums, by, axis=1)


@dataclass(frozen=True)
class Plan:
    """The directions, how many lists a vector is in, the window in a list, and the collisions that a pair needs to be compared."""

    parts: tuple[np.ndarray, np.ndarray, np.ndarray]
    lists: int
    window: float
    least: int

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return furthest(vectors / np.linalg.norm(vectors, axis=1)[:, None], *self.parts, self.lists)


def calibrated(width: int, total: int, least_cosine: float, recall: float, list_length: int, seed: int, pairs: int = 2000) -> Plan:
    """The plan for ``total`` vectors that finds the share ``recall`` of random pairs at exactly the least cosine.

    A larger table has more directions, so a pair shares fewer lists; then fewer collisions are asked for, or more lists used.
    """
    rng = np.random.default_rng(seed)
    one, other = rng.standard_normal((2, pairs, width))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (one * other).sum(axis=1)[:, None] * one
    other = least_cosine * one + math.sqrt(1 - least_cosine**2) * other / np.maximum(np.linalg.norm(other, axis=1), 1e-12)[:, None]
    # Projections of a pair on a direction, whose halves have length 1 each, differ by more once in some 16,000 cases.
    window = 4 * math.sqrt(2) * math.sqrt(2 - 2 * least_cosine) / math.sqrt(width)
    for lists in LISTS:
        parts = directions(width, max(lists, math.ceil(math.sqrt(total * lists / list_length))), seed)
        numbers, places = furthest(np.concatenate([one, other]), *parts, lists)
        met, _ = collisions(numbers, places, np.arange(pairs), np.arange(pairs, 2 * pairs), window)
        if (least := int(np.quantile(met, 1 - recall, method="lower"))) > 0:
            break
    return Plan(parts, lists, window, max(least, 1))


def collisions(numbers: np.ndarray, places: np.ndarray, i: np.ndarray, j: np.ndarray, window: float) -> tuple[np.ndarray, np.ndarray]:
    """How often each pair ``i, j`` collides over all lists, and the first list where it does."""
    count, first = np.zeros(len(i), np.int64), np.full(len(i), np.iinfo(np.int64).max)
    for a in range(numbers.shape[1]):
        own, place = numbers[i, a, None], places[i, a, None]
        hit = ((numbers[j] == own) & (np.abs(places[j] - place) <= window)).any(axis=1)
        count += hit
        first = np.where(hit, np.minimum(first, own[:, 0]), first)
    return count, first


def window_pairs(lists: np.ndarray, places: np.ndarray, window: float, at_once: int = 1 << 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of entries in one list whose places differ by at most ``window``; entries are sorted by list and place."""
    ends = np.searchsorted(lists, lists, side="right")
    top = np.full(len(lists), 0)
    for a, b in zip(*(lambda new: (new, np.append(new[1:], len(lists))))(np.flatnonzero(np.append(True, np.diff(lists) != 0))[: len(lists)])):
        top[a:b] = a + np.searchsorted(places[a:b], places[a:b] + window, side="right")
    counts = np.minimum(top, ends) - np.arange(len(lists)) - 1
    total = np.cumsum(counts)
    a = 0
    while a < len(lists):
        b = max(a + 1, int(np.searchsorted(total, (total[a - 1] if a else 0) + at_once, side="right")))
        i = np.repeat(np.arange(a, b), counts[a:b])
        yield i, i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(counts[a:b]) - counts[a:b], counts[a:b])
        a = b


@dataclass(frozen=True)
class Tasks:
    """Which task compares which entries: short lists share ``buckets``, a long one has a task for each pair of its blocks.

    ``long`` has the long lists' numbers in rising order, ``blocks`` how many blocks each
    is cut into, and ``starts`` its first task.
    """

    buckets: int
    long: np.ndarray
    blocks: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, buckets: int, sizes: dict[int, int], block_rows: int) -> Tasks:
        long = np.array(sorted(sizes), np.int64)
        blocks = np.array([-(-sizes[x] // block_rows) for x in long.tolist()], np.int64)
        return cls(buckets, long, blocks, buckets + np.cumsum(blocks * blocks) - blocks * blocks)

    def block(self, ids: np.ndarray, blocks: int) -> np.ndarray:
        return ((ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)

    def deal(self, ids: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each task with the rows that it needs, given their ids and list numbers."""
        is_long = np.isin(numbers, self.long)
        goes = np.zeros((len(ids), self.buckets), bool)
        row, column = np.nonzero(~is_long)
        goes[row, numbers[row, column] % self.buckets] = True
        for k in np.flatnonzero(goes.any(axis=0)).tolist():
            yield k, np.flatnonzero(goes[:, k])
        for number in np.unique(numbers[is_long]):
            at = np.searchsorted(self.long, number)
            start, blocks = int(self.starts[at]), int(self.blocks[at])
            rows = np.flatnonzero((numbers == number).any(axis=1))
            own = self.block(ids[rows], blocks)
            for a in np.unique(own).tolist():
                for b in range(blocks):
                    yield start + min(a, b) * blocks + max(a, b), rows[own == a]

    def entries(self, task: int, numbers: np.ndarray) -> np.ndarray:
        """Which of its rows' list entries a task compares."""
        if task < self.buckets:
            return (numbers % self.buckets == task) & ~np.isin(numbers, self.long)
        return numbers == self.long[np.searchsorted(self.starts, task, side="right") - 1]

    def pairs(self, task: int, ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which pairs of rows are this task's, and not that of one block alone."""
        if task < self.buckets:
            return np.ones(len(i), bool)
        at = np.searchsorted(self.starts, task, side="right") - 1
        a, b = divmod(task - int(self.starts[at]), int(self.blocks[at]))
        own = self.block(ids, int(self.blocks[at]))
        return (own[i] != own[j]) | (a == b)


def linked_vectors(vectors: DataFrame, least_cosine: float = 0.95, recall: float = 0.99, list_length: int = 16, seed: int = 11, block_rows: int = 1 << 14) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Vectors link when their cosine in double precision is ``least_cosine`` or more.  Only pairs
    that collide often enough are compared; how often is set to find the share ``recall`` of pairs at
    exactly ``least_cosine``, and more of closer ones, at any size of the table.  Equal
    vectors are compared as one.  A list of more than ``block_rows`` is compared in blocks of
    about that size.  ``component_id`` is the smallest ``vec_id`` that links lead to.

    A vector that is NULL, zero, holds a NULL or non-finite component or has another length than most
    links with nothing.  Rows that repeat a ``vec_id`` and vector count as one vector.  A row without an id
    links with nothing and has no component.
    """
    spark, schema = vectors.sparkSession, "vec_id long, n_links long, component_id long, kept boolean"
    rows = vectors.select("vec_id", "embedding")
    classes = of_one_length(rows.where(usable("embedding") & F.col("vec_id").isNotNull()), "embedding").distinct()
    classes = stored(classes.groupBy("embedding").agg(F.min("vec_id").alias("class"), F.count("*").alias("size")), "vector-classes")
    total = classes.count()
    width = classes.select(F.max(F.size("embedding"))).first()[0]
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    plan = calibrated(width, total, least_cosine, recall, list_length, seed)
    buckets = max(64, total * plan.lists >> 15)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["embedding"])
            if len(x):
                numbers = plan.places(x)[0]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in np.unique(numbers, return_counts=True)], ["list", "n"])

    sizes = classes.select("embedding").mapInArrow(count, "list long, n long").groupBy("list").agg(F.sum("n").alias("n"))
    tasks = Tasks.of(buckets, dict(sizes.where(F.col("n") > block_rows).collect()), block_rows)  # total * plan.lists / block_rows lists at most

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each vector, with all its list numbers and places, to the tasks of its lists."""
        for batch in batches:
            x = matrix(batch["embedding"])
            if not len(x):
                continue
            numbers, places = plan.places(x)
            held = np.column_stack([batch["class"].to_numpy(), batch["size"].to_numpy()]).astype("<i8")
            for task, at in tasks.deal(held[:, 0], numbers):
                out = task, *(a[at].tobytes() for a in (held, numbers.astype("<u4"), places.astype("<f4"), x))
                yield pa.RecordBatch.from_arrays([pa.array([c], kind) for c, kind in zip(out, [pa.int64(), *[pa.binary()] * 4])], ["task", "held", "numbers", "places", "data"])

    def compare(rows: pa.Table) -> pa.Table:
        """Links whose first common list is this task's: summed for each vector, and as a forest."""
        held, numbers, places, data = (b"".join(rows[c].to_pylist()) for c in ("held", "numbers", "places", "data"))
        held = np.frombuffer(held, "<i8").reshape(-1, 2)
        numbers = np.frombuffer(numbers, "<u4").reshape(len(held), -1).astype(np.int64)
        places, x = np.frombuffer(places, "<f4").reshape(len(held), -1), np.frombuffer(data).reshape(len(held), -1)
        norms = np.linalg.norm(x, axis=1)
        task = rows["task"][0].as_py()
        owner, column = np.nonzero(tasks.entries(task, numbers))
        by = np.lexsort((places[owner, column], numbers[owner, column]))
        owner, column = owner[by], column[by]
        links, a, b = np.zeros(len(held), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for p, q in window_pairs(numbers[owner, column], places[owner, column], plan.window):
            own = tasks.pairs(task, held[:, 0], owner[p], owner[q])
            p, q = p[own], q[own]
            i, j, here = owner[p], owner[q], numbers[owner[p], column[p]]
            count, first = collisions(numbers, places, i, j, plan.window)
            on = (count >= plan.least) & (first == here)
            i, j = i[on], j[on]
            near = np.einsum("ij,ij->i", x[i], x[j]) / (norms[i] * norms[j]) >= least_cosine
            i, j = i[near], j[near]
            np.add.at(links, i, held[j, 1])
            np.add.at(links, j, held[i, 1])
            i, j = star_forest(np.concatenate([*a, held[i, 0]]), np.concatenate([*b, held[j, 0]]))
            a, b = [i], [j]
        some = np.flatnonzero(links)
        none = np.full(len(some), -1)
        return pa.table({"a": np.concatenate([held[some, 0], *a]), "b": pa.array(np.concatenate([none, *b]), mask=np.arange(len(some) + len(a[0])) < len(some)), "n": np.concatenate([links[some], np.zeros(len(a[0]), np.int64)])})

    found = classes.mapInArrow(deal, "task long, held binary, numbers binary, places binary, data binary")
    found = stored(found.groupBy("task").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("class")).agg(F.sum("n").alias("n"))
    roots = components(found.where("b is not null").select("a", "b")).select(F.col("node").alias("class"), "root")
    joined = classes.join(counts, "class", "left").join(roots, "class", "left")
    joined = joined.select("embedding", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n"), F.coalesce("root", "class").alias("root"))
    linked = rows.join(joined.withColumn("_found", F.lit(True)), (rows["embedding"] == joined["embedding"]) & rows["vec_id"].isNotNull(), "left")
    out = linked.select(rows["vec_id"], F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("root", rows["vec_id"]).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))).to(spark.createDataFrame([], schema).schema)
