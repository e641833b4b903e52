"""Near-duplicate texts by SimHash fingerprints, linked by a self-join over their binary trie.

A fingerprint takes the majority of its word shingles' hash bits, so texts that
share most shingles get fingerprints that differ in few bits.  The fingerprints
form a binary trie.  The join walks pairs of its nodes downwards together, adds
up the bits in which their paths differ, and drops a pair once that exceeds the
allowed distance.  The top of the trie is walked once to cut the work into
pairs of subtries of bounded size; tasks walk the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitlane.llm.components import components, star_forest
from pitlane.llm.tables import in_small_batches, return_memory, stored

TOP_BITS = 16
LANES = np.uint64(0x0101010101010101)


def bit_majorities(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``."""
    n = len(hashes)
    ones = np.zeros((8, 8), np.int64)  # [bit within its byte, byte]
    padded = np.zeros(-(-n // 255) * 255, np.uint64)
    padded[:n] = hashes
    for bit in range(8):  # eight counters share a word; 255 additions cannot overflow one
        sums = ((padded >> np.uint64(bit)) & LANES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        ones[bit] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << (8 * byte + bit) for bit in range(8) for byte in range(8) if 2 * ones[bit, byte] > n)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    hashed, k = xxhash.xxh64_intdigest, shingle_words
    if len(words) <= k:
        return hashed(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    return bit_majorities(np.fromiter((hashed(s, 42) for s in shingles), np.uint64, len(words) - k + 1))


def with_fingerprint(docs: DataFrame, column: str, shingle_words: int) -> DataFrame:
    """``docs`` with each text's fingerprint as a signed 64-bit number in ``column``."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))
            return_memory()

    return in_small_batches(docs).withColumn(column, prints.asNondeterministic()("text"))


def subtries(counts: dict[int, int], most: int) -> list[tuple[int, int]]:
    """Cut the trie into ``(depth, prefix)`` nodes of at most ``most`` fingerprints, or of full top depth."""
    levels = [counts]
    for _ in range(TOP_BITS):
        above: dict[int, int] = {}
        for prefix, n in levels[-1].items():
            above[prefix >> 1] = above.get(prefix >> 1, 0) + n
        levels.append(above)
    found, todo = [], [(0, 0)] if counts else []
    while todo:
        depth, prefix = todo.pop()
        if levels[TOP_BITS - depth][prefix] <= most or depth == TOP_BITS:
            found.append((depth, prefix))
        else:
            todo += [(depth + 1, p) for p in (2 * prefix, 2 * prefix + 1) if p in levels[TOP_BITS - depth - 1]]
    return sorted(found, key=lambda node: node[1] << (TOP_BITS - node[0]))


def subtrie_pairs(nodes: list[tuple[int, int]], bits: int) -> list[tuple[int, int]]:
    """Pairs of subtries, by position, whose common path length differs in at most ``bits`` bits."""
    at = {node: i for i, node in enumerate(nodes)}
    inner = {(d, p >> (depth - d)) for depth, p in nodes for d in range(depth)}
    found, todo = [], [((0, 0), (0, 0), 0)] if nodes else []
    while todo:
        a, b, apart = todo.pop()
        if a in at and b in at:
            found.append((at[a], at[b]))
            continue
        split = [[x] if x in at else [y for y in ((x[0] + 1, 2 * x[1]), (x[0] + 1, 2 * x[1] + 1)) if y in at or y in inner] for x in (a, b)]
        for x in split[0]:
            for y in split[1]:
                if a == b and x > y:
                    continue
                level = min(x[0], y[0])
                further = bin((x[1] >> (x[0] - level)) ^ (y[1] >> (y[0] - level))).count("1")
                if further <= bits:
                    todo.append((x, y, further))
    return found


def trie_links(a: np.ndarray, b: np.ndarray, bits: int, at_once: int = 1 << 14) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs from two sorted arrays of distinct fingerprints that differ in at most ``bits`` bits.

    A trie node is a range of an array whose members share their leading bits.
    ``a is b`` walks one trie against itself and gives each pair once.  Work in
    hand is bounded: the walk goes on with ``at_once`` node pairs at a time.
    """
    todo = [(63, *(np.array([x]) for x in (0, len(a), 0, len(b), 0)))]
    while todo:
        bit, a0, a1, b0, b1, apart = todo.pop()
        if len(a0) > at_once:
            todo += [(bit, *(x[i : i + at_once] for x in (a0, a1, b0, b1, apart))) for i in range(0, len(a0), at_once)]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(a[i] ^ b[j]) <= bits
            if a is b:
                near &= i != j
            yield a[i[near]], b[j[near]]
            a0, a1, b0, b1, apart = (x[~single] for x in (a0, a1, b0, b1, apart))
        if bit < 0 or not len(a0):
            continue
        cut = np.uint64(1) << np.uint64(bit)
        below = np.uint64(2 * int(cut) - 1)
        am, bm = (np.clip(np.searchsorted(s, (s[lo] & ~below) | cut), lo, hi) for s, lo, hi in ((a, a0, a1), (b, b0, b1)))
        same = (a0 == b0) if a is b else np.zeros(len(a0), bool)
        parts = [(a0, am, b0, bm, apart), (am, a1, bm, b1, apart), (a0, am, bm, b1, apart + 1), tuple(x[~same] for x in (am, a1, b0, bm, apart + 1))]
        a0, a1, b0, b1, apart = (np.concatenate(x) for x in zip(*parts))
        on = (a0 < a1) & (b0 < b1) & (apart <= bits)
        if on.any():
            todo.append((bit - 1, *(x[on] for x in (a0, a1, b0, b1, apart))))


def fingerprint_links(prints: DataFrame, bits: int, subtrie_size: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the distinct fingerprints ``f`` within ``bits`` bits of each other."""
    top = F.shiftrightunsigned("f", 64 - TOP_BITS).cast("int")
    nodes = subtries({r[0]: r[1] for r in prints.groupBy(top).count().collect()}, subtrie_size)  # 65536 rows at most
    pairs = np.array(subtrie_pairs(nodes, bits), np.int64).reshape(-1, 2)
    starts = np.array([p << (TOP_BITS - d) for d, p in nodes], np.uint64)
    part_of: list[list[tuple[int, int]]] = [[] for _ in nodes]  # each subtrie's pairs, and its side there
    for k, pair in enumerate(pairs.tolist()):
        for side, n in enumerate(pair):
            if side == 0 or pair[0] != n:
                part_of[n].append((k, side))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send each subtrie's members to all pairs that it belongs to, as one block a pair."""
        for rows in batches:
            f = np.sort(rows["f"].to_numpy().view(np.uint64))
            ends = np.searchsorted(f, np.append(starts[1:] << np.uint64(64 - TOP_BITS), 0)) if len(starts) > 1 else np.array([len(f)])
            ends[-1] = len(f)
            begins = np.append(0, ends[:-1])
            out = [(k, side, f[begins[n] : ends[n]].tobytes()) for n in np.flatnonzero(ends > begins).tolist() for k, side in part_of[n]]
            yield pd.DataFrame(out, columns=["pair", "side", "members"])

    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = (np.sort(np.frombuffer(b"".join(rows["members"][rows["side"] == side]), np.uint64)) for side in (0, 1))
        if pairs[rows["pair"].iloc[0]][0] == pairs[rows["pair"].iloc[0]][1]:
            b = a
        x, y, held = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)], 0
        for i, j in trie_links(a, b, bits) if len(a) and len(b) else ():
            x.append(i), y.append(j)
            held += len(i)
            if held > 1 << 17:
                i, j = star_forest(np.concatenate(x), np.concatenate(y))
                x, y, held = [i], [j], 0
        i, j = star_forest(np.concatenate(x), np.concatenate(y))
        return pd.DataFrame({"a": i.view(np.int64), "b": j.view(np.int64)})

    blocks = prints.select("f").mapInPandas(deal, "pair long, side int, members binary")
    return blocks.groupBy("pair").applyInPandas(walk, "a long, b long")


def rooted_fingerprints(docs: DataFrame, shingle_words: int, bits: int, subtrie_size: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``doc_id, f, text_hash``, and each fingerprint's ``f, root, component_id``; a root names one component."""
    prints = with_fingerprint(docs.select("doc_id", "text"), "f", shingle_words).select("doc_id", "f", F.xxhash64("text").alias("text_hash"))
    prints = stored(prints, "fingerprints")
    first = prints.groupBy("f").agg(F.min("doc_id").alias("first_id"))
    links = fingerprint_links(first, bits, subtrie_size)
    roots = components(links)
    rooted = first.join(roots, first["f"] == roots["node"], "left").select("f", "first_id", F.coalesce("root", "f").alias("root"))
    rooted = stored(rooted, "fingerprint-roots")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints, rooted.join(smallest, "root").select("f", "root", "component_id")


def simhash_groups(docs: DataFrame, shingle_words: int = 3, bits: int = 2, subtrie_size: int = 1 << 14) -> DataFrame:
    """``docs(doc_id, text)`` as ``doc_id, fingerprint, component_id``, one row per input row.

    Texts are lower-cased (A-Z) and split at ASCII white space.  Fingerprints link
    when they differ in at most ``bits`` bits; ``component_id`` is the smallest
    ``doc_id`` that links lead to.  A NULL, empty or blank text has fingerprint
    zero and links like any other.  Repeated rows stay; a NULL ``doc_id`` stays
    NULL and takes part in its component without naming it.
    """
    prints, named = rooted_fingerprints(docs, shingle_words, bits, subtrie_size)
    return prints.join(named, "f").select("doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = 3, bits: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest ``doc_id``.

    Of a group's rows that share that ``doc_id``, one stays; texts of other groups may have
    the same ``doc_id`` and stay too.  A document without an id can't be told from others
    and stays.
    """
    prints, named = rooted_fingerprints(docs, shingle_words, bits, subtrie_size=1 << 14)
    first = prints.join(named, "f").where("doc_id = component_id").groupBy("root", "doc_id").agg(F.min("text_hash").alias("_text_hash"))
    first = stored(first.select("doc_id", "_text_hash"), "first-of-group")
    hashed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("_text_hash")).join(first, ["doc_id", "_text_hash"], "left_semi")
    rank = F.row_number().over(Window.partitionBy("doc_id", "_text_hash").orderBy("doc_id"))
    return hashed.withColumn("rank", rank).where("rank = 1").select("row.*").union(docs.where("doc_id is null"))
