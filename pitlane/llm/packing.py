"""Packs tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm works on islands, each holding some of the pieces.
A solution is a set of bins.  Crossover injects whole well-filled bins of one
parent into the other, drops the bins that then hold a piece twice, and places
the displaced pieces by best fit.  Islands keep their well-filled bins; pieces
of poorly filled ones travel to new islands, together with the length patterns
of the fullest bins, which seed the populations there.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitlane.llm.tables import in_small_batches, return_memory, stored
from pitlane.llm.text_ids import text_ids

Bin = list[int]


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens: full ones, behind a first one with the rest."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(start, capacity) for start in range(first, n, capacity)]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``, little-endian 32-bit) of every whole text.

    A NULL or empty text is one piece with the end id alone.  A text of more than ``capacity`` ids has several pieces, however
    long it is.  Repeated rows have pieces each, and other columns are dropped.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, bpe = np.array([end_id], "<u4").tobytes(), text_ids(tokenizer)
        for batch in batches:
            rows, found = [], []
            for k, ids in enumerate(bpe.encode(t.as_py() for t in batch["text"])):
                ids += end
                for piece, (start, n) in enumerate(cut(len(ids) // 4, capacity)):
                    own = ids[4 * start : 4 * (start + n)]
                    rows.append(k)
                    found.append((piece, start, n, zlib.crc32(own), own if with_ids else None))
            piece, start, length, crc, own = zip(*found) if found else [()] * 5
            columns = [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(c, pa.int64()) for c in (start, length, crc))]
            columns += [pa.array(own, pa.binary())] if with_ids else []
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])
            return_memory()

    kind = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(pieces, kind)


def best_fit(bins: list[Bin], items: list[int], sizes: list[int], capacity: int) -> list[Bin]:
    """Add ``items`` in the given order, each to the bin that it fills best, else to a new one."""
    room: defaultdict[int, list[int]] = defaultdict(list)
    free = 0  # bit r is set while some bin has r tokens of room
    for k, members in enumerate(bins):
        if left := capacity - sum(sizes[i] for i in members):
            room[left].append(k)
            free |= 1 << left
    for i in items:
        size = sizes[i]
        if fits := free >> size:
            left = size + (fits & -fits).bit_length() - 1
            k = room[left].pop()
            if not room[left]:
                free ^= 1 << left
            bins[k].append(i)
        else:
            left, k = capacity, len(bins)
            bins.append([i])
        if left := left - size:
            room[left].append(k)
            free |= 1 << left
    return bins


def filled(bins: list[Bin], sizes: list[int]) -> list[int]:
    return [sum(sizes[i] for i in members) for members in bins]


def fitness(bins: list[Bin], sizes: list[int], capacity: int) -> float:
    """Mean squared fill: fewer bins first, then uneven ones, which leave room for more."""
    return sum((f / capacity) ** 2 for f in filled(bins, sizes)) / max(len(bins), 1)


def inject(bins: list[Bin], chosen: list[Bin], sizes: list[int], capacity: int) -> list[Bin]:
    """Crossover: ``chosen`` enter whole, bins sharing a piece with them go, their other pieces are best-fitted."""
    taken = {i for members in chosen for i in members}
    kept, displaced = [list(x) for x in chosen], []
    for members in bins:
        if taken.isdisjoint(members):
            kept.append(list(members))
        else:
            displaced += [i for i in members if i not in taken]
    return best_fit(kept, sorted(displaced, key=lambda i: -sizes[i]), sizes, capacity)


def from_patterns(patterns: list[tuple[int, ...]], sizes: list[int]) -> list[Bin]:
    """Bins after the migrated length patterns, as far as unused pieces of those lengths are there."""
    by_size: defaultdict[int, list[int]] = defaultdict(list)
    for i, size in enumerate(sizes):
        by_size[size].append(i)
    found = []
    for pattern in patterns:
        if all(len(by_size.get(size, ())) >= n for size, n in Counter(pattern).items()):
            found.append([by_size[size].pop() for size in pattern])
    return found


def evolve(sizes: list[int], capacity: int, patterns: list[tuple[int, ...]], seed: int, population: int = 6, generations: int = 30) -> list[Bin]:
    """The best packing found; stops early at the fewest bins that can hold the total."""
    least, rng = -(-sum(sizes) // capacity), np.random.default_rng(seed)
    falling = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    people = [best_fit([], falling, sizes, capacity)]
    if len(people[0]) > least and patterns:
        people.append(inject(people[0], from_patterns(patterns, sizes), sizes, capacity))
    while len(people) < population and min(map(len, people)) > least:
        noise = rng.uniform(0.8, 1, len(sizes))
        people.append(best_fit([], sorted(falling, key=lambda i: -sizes[i] * noise[i]), sizes, capacity))
    for _ in range(generations):
        people.sort(key=lambda bins: -fitness(bins, sizes, capacity))
        if min(map(len, people)) <= least:
            break
        one, other = people[0], people[rng.integers(1, len(people))]
        fullest = sorted(other, key=lambda members: -sum(sizes[i] for i in members))[: max(1, len(other) // 2)]
        chosen = [fullest[k] for k in np.flatnonzero(rng.random(len(fullest)) < 0.5)]
        people[-1] = inject(one, chosen, sizes, capacity)
    return min(people, key=lambda bins: (len(bins), -fitness(bins, sizes, capacity)))


def pack(pieces: DataFrame, capacity: int = 2048, island_size: int = 20_000, keep_fill: float = 0.97, elites: int = 256) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``capacity`` tokens.

    ``pieces`` has ``length`` (1 to ``capacity``) and any other columns but these
    two.  Every row is placed, repeated ones too, and offsets have no gaps.  An
    empty table gives an empty one.  Each round leaves only the pieces of bins
    filled below ``keep_fill`` for the next, until one island holds them all or mixing the
    islands anew saves no more than one sequence in a thousand.
    """
    spark = pieces.sparkSession
    kind = pieces.drop("sequence_id", "offset").schema.simpleString()[7:-1]
    rest, placed, patterns, turn = stored(pieces.drop("sequence_id", "offset"), "pieces"), [], [], 0
    columns, held_in = rest.columns, None
    while True:
        islands = max(1, -(-rest.count() // island_size))

        def settle(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
            island = key[0].as_py()
            rows = rows.select(columns).sort_by([(c, "ascending") for c in columns if pa.types.is_integer(rows.schema.field(c).type)])
            sizes = rows["length"].to_pylist()
            bins = evolve(sizes, capacity, patterns, island)
            out = rows.take(pa.array([i for members in bins for i in members]))
            length, count = out["length"].to_numpy(), np.array([len(members) for members in bins])
            ends, fill = np.cumsum(length), np.repeat(filled(bins, sizes), count)
            first = np.append(0, ends[np.cumsum(count)[:-1] - 1])
            out = out.append_column("sequence_id", pa.array(np.repeat((turn << 56) + (island << 24) + np.arange(len(bins)), count)))
            out = out.append_column("offset", pa.array(ends - length - np.repeat(first, count)))
            return out.append_column("_settled", pa.array((islands == 1) | (fill >= keep_fill * capacity))).append_column("_fill", pa.array(fill))

        dealt = rest.withColumn("_island", F.pmod(F.xxhash64(*columns, F.lit(turn)), F.lit(islands)))
        done = stored(dealt.groupBy("_island").applyInArrow(settle, f"{kind},sequence_id:long,offset:long,_settled:boolean,_fill:long"), "packed")
        bins = done.agg(F.count_if(F.col("offset") == 0).alias("all"), F.count_if((F.col("offset") == 0) & ~F.col("_settled")).alias("left")).first()
        final = islands == 1 or not bins["left"] or (held_in is not None and bins["all"] > 0.999 * held_in)
        placed.append((done if final else done.where("_settled")).select(*columns, "sequence_id", "offset"))
        if final:
            break
        held_in = bins["left"]
        best = done.where("_settled").groupBy("sequence_id").agg(F.max("_fill").alias("fill"), F.sort_array(F.collect_list("length"), False).alias("pattern"))
        best = best.groupBy("pattern").agg(F.max("fill").alias("fill")).orderBy(F.desc("fill"), "pattern").limit(elites)
        patterns = [tuple(r["pattern"]) for r in best.collect()]
        rest, turn = done.where("not _settled").select(*columns), turn + 1
    out = placed[0]
    for more in placed[1:]:
        out = out.union(more)
    return out


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: each sequence's token ids, from packed pieces that carry ``ids``."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("p"))
    return parts.select("sequence_id", F.expr("aggregate(p.ids, cast('' as binary), (a, x) -> concat(a, x))").alias("ids"))
