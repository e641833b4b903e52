"""Mines hard negatives: rows of other labels that score almost as high with an anchor as its own label's rows do.

Anchors are clustered by direction.  For each cluster, candidates are sorted once by an upper
bound of what they can score with any member: the angle to a member is at least the angle to the cluster's
centre less the widest angle of a member.  All members walk that one list, and each stops as soon as the
bound shows that nothing further down can enter its result.  Tasks hold a block of
candidates and a part of the anchors each, so no label, cluster or repeated vector
gathers in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.tables import stored
from pitlane.llm.vectors import matrix, of_one_length, sample

#: Candidates and anchors of one task, about; members and candidates compared at a time.
BLOCK_ROWS, PART_ROWS, MEMBERS, STRETCH = 1 << 16, 1 << 13, 512, 1024
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score double, negative_score double"


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and unit vectors; one of length zero stays as it is."""
    lengths = np.linalg.norm(vectors, axis=1)
    return lengths, vectors / np.where(lengths > 0, lengths, 1)[:, None]


def centres(vectors: np.ndarray, count: int, rounds: int = 10, seed: int = 3) -> np.ndarray:
    """Directions of up to ``count`` clusters of the vectors' directions."""
    units = np.unique(directions(vectors)[1], axis=0)
    found = units[np.random.default_rng(seed).permutation(len(units))[:count]]
    for _ in range(rounds):
        own = (units @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, own, units)
        found = np.where(np.bincount(own, minlength=len(found))[:, None] > 0, directions(sums)[1], found)
    return found


def first_of(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of each row's ``k`` highest scores, ties to smaller ids, in order of row and score."""
    by = np.lexsort((ids, -scores, rows))
    place = np.arange(len(by)) - np.searchsorted(rows[by], rows[by])
    return by[place < k]


def walk(asked: dict[str, np.ndarray], candidates: dict[str, np.ndarray], centre: np.ndarray, same_label: bool, k: int) -> tuple[np.ndarray, ...]:
    """``(row, candidate, score)`` of each asked row's ``k`` best candidates within its limits, from one shared list.

    ``asked`` holds ``ids, labels, x, low, high``: only scores from ``low`` to ``high`` count.
    """
    lengths, units = directions(asked["x"])
    widest = np.arccos(np.clip(units @ centre, -1, 1)).max()
    theirs, their_units = directions(candidates["x"])
    angle = np.maximum(np.arccos(np.clip(their_units @ centre, -1, 1)) - widest - 1e-6, 0)
    bound = theirs * np.cos(angle)
    order = np.argsort(-bound)
    x, ids, labels, bound = candidates["x"][order], candidates["ids"][order], candidates["labels"][order], bound[order]
    out = []
    for a in range(0, len(lengths), MEMBERS):
        active = np.arange(a, min(a + MEMBERS, len(lengths)))
        best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        least = asked["low"].copy()
        for b in range(0, len(x), STRETCH):
            most = lengths[active] * bound[b]
            active = active[most + 1e-9 * np.abs(most) + 1e-6 >= least[active]]
            if not len(active):
                break
            scores = asked["x"][active] @ x[b : b + STRETCH].T
            fits = (labels[b : b + STRETCH] == asked["labels"][active, None]) == same_label
            fits &= (scores >= least[active, None]) & (scores <= asked["high"][active, None]) & (ids[b : b + STRETCH] != asked["ids"][active, None])
            row, at = np.nonzero(fits)
            best = tuple(np.concatenate(p) for p in zip(best, (active[row], b + at, scores[row, at])))
            kept = first_of(best[0], best[2], ids[best[1]], k)
            best = tuple(p[kept] for p in best)
            last = np.flatnonzero(np.append(best[0][1:] != best[0][:-1], True)[: len(kept)])
            full = last[np.bincount(best[0], minlength=len(lengths))[best[0][last]] == k]
            least[best[0][full]] = best[2][full]
        out.append(best)
    rows, at, scores = (np.concatenate(p) for p in zip(*out))
    return rows, order[at], scores


def searched(rows: DataFrame, anchors: DataFrame, middles: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """``anchor_id, limit, vec_id, score``: what each block of ``rows`` offers to each anchor, for each of its ``limits``."""
    blocks, parts = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-anchors.count() // PART_ROWS))
    block, part = (F.pmod(F.xxhash64("vec_id"), F.lit(n)) for n in (blocks, parts))
    left = rows.withColumn("task", F.explode(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda p: block * parts + p)))
    right = anchors.withColumn("task", F.explode(F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: b * parts + part)))

    def search(mine: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if len(mine) and len(asked):
            candidates = {"ids": mine["vec_id"].to_numpy(), "labels": mine["label"].to_numpy(), "x": matrix(mine["embedding"])}
            x, limits = matrix(asked["embedding"]), asked["limits"].combine_chunks()
            own = (directions(x)[1] @ middles.T).argmax(axis=1)
            for cluster in np.unique(own):
                members = np.flatnonzero(own == cluster)
                some = limits.take(pa.array(members))
                row = members[some.value_parent_indices().to_numpy()]
                low, high = (some.flatten().field(c).to_numpy() for c in ("low", "high"))
                rows_ = {"ids": asked["vec_id"].to_numpy()[row], "labels": asked["label"].to_numpy()[row], "x": x[row], "low": low, "high": high}
                at, which, scores = walk(rows_, candidates, middles[cluster], same_label, k)
                found.append((rows_["ids"][at], high[at], candidates["ids"][which], scores))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0)]
        return pa.table(dict(zip(("anchor_id", "limit", "vec_id", "score"), columns)))

    return left.groupBy("task").cogroup(right.groupBy("task")).applyInArrow(search, "anchor_id long, limit double, vec_id long, score double")


def mine(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, clusters: int = 16) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: each positive's hardest negatives.

    ``vectors`` and ``anchors`` have ``vec_id, embedding, label``; scores are inner products in double precision.
    An anchor's positives are the ``positives`` highest scoring other rows of its label.  Each gets the
    ``negatives`` highest scoring rows of other labels that score from ``least_percent`` percent of the positive's score up to
    all of it.  Ties go to smaller ids; there are fewer where fewer exist.  Rows without an id, a
    label or a vector take no part, nor do vectors with a NULL or non-finite component
    or of another length than most.  Of rows with one id, the smallest vector and label counts.
    """
    complete = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    kept = vectors.where(complete & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    kept = kept.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("r")).select("vec_id", "r.*")
    kept = of_one_length(stored(kept, "vectors"), "embedding")
    asked = stored(kept.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"), "anchors")
    some = sample(asked, "embedding", 4000)
    middles = centres(some, clusters) if len(some) else np.eye(1, 1)

    no_limit = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    own = searched(kept, asked.withColumn("limits", no_limit), middles, True, positives)
    rank = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    own = own.withColumn("rank", rank).where(F.col("rank") <= positives)
    own = stored(own.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("limit")), "positives")

    limits = own.select("anchor_id", F.struct((F.col("limit") * least_percent / 100).alias("low"), F.col("limit").alias("high")).alias("l"))
    limits = limits.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("l").alias("limits"))  # one for each positive at most
    other = searched(kept, asked.join(limits, "vec_id"), middles, False, negatives)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "limit").orderBy(F.desc("score"), "vec_id"))
    other = other.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return own.join(other, ["anchor_id", "limit"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("limit").alias("positive_score"), F.col("score").alias("negative_score"))
