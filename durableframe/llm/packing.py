"""Pack documents into as few fixed-size training sequences as possible, with a grouping genetic algorithm.

Documents are encoded, and only those longer than a sequence are cut.  The pieces are dealt to islands of bounded
size.  On an island every solution is a list of bins.  Crossover copies whole well-filled bins from one parent into the
other, removes the bins that hold the same pieces, and puts displaced pieces where they fit best.  An island stops as
soon as no solution could use fewer bins.

Elites migrate between two epochs.  Pieces of equal length are interchangeable, so an island sends its fullest bins as
patterns of lengths to the next island, which builds them from its own pieces.  At last the emptiest bins of all islands
are opened and their pieces packed together.
"""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from ..session import materialize, ship_package
from .encoding import encoder, per_text

#: Pieces per island on average.
ISLAND_PIECES = 30_000
POPULATION, GENERATIONS = 4, 10
#: Every so many full bins, one migrates as a pattern.
EVERY = 64
PIECES = T.ArrayType(T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                                   T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]))
Bins = list[list[int]]


def cut(text: str | None, tokenizer: str, capacity: int, end_id: int) -> list[tuple[int, int, int, int]]:
    """The pieces of one document: number, first token, length and checksum of the ids."""
    raw = encoder(tokenizer).encode(text) + end_id.to_bytes(4, "little")
    return [(i // (4 * capacity), i // 4, len(raw[i:i + 4 * capacity]) // 4, zlib.crc32(raw[i:i + 4 * capacity]))
            for i in range(0, len(raw), 4 * capacity)]


def best_fit(pieces: Iterable[int], lengths: list[int], bins: Bins, capacity: int) -> Bins:
    """Put each piece into the fullest bin that has room, or into a new one."""
    by_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has r tokens of room
    for k, b in enumerate(bins):
        room = capacity - sum(lengths[i] for i in b)
        by_room[room].append(k)
        rooms |= 1 << room
    for i in pieces:
        fits = rooms >> lengths[i]
        if fits:
            room = (fits & -fits).bit_length() - 1 + lengths[i]
            k = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            bins[k].append(i)
        else:
            room, k = capacity, len(bins)
            bins.append([i])
        left = room - lengths[i]
        by_room[left].append(k)
        rooms |= 1 << left
    return bins


def inject(into: Bins, chosen: Bins, lengths: list[int], capacity: int) -> Bins:
    """Crossover: take over whole bins, drop those that share pieces with them, and refit the displaced pieces."""
    taken = {i for b in chosen for i in b}
    kept, displaced = [list(b) for b in chosen], []
    for b in into:
        if taken.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in taken]
    return best_fit(sorted(displaced, key=lambda i: -lengths[i]), lengths, kept, capacity)


def from_patterns(patterns: list[list[int]], lengths: list[int]) -> Bins:
    """Build bins with the lengths of other islands' elites, as far as there are pieces of these lengths."""
    free: dict[int, list[int]] = defaultdict(list)
    for i, n in enumerate(lengths):
        free[n].append(i)
    return [[free[n].pop() for n in p] for p in patterns if all(len(free[n]) >= k for n, k in Counter(p).items())]


def evolve(lengths: list[int], capacity: int, patterns: list[list[int]], seed: int, best: Bins | None = None) -> Bins:
    """Pack the pieces of one island into few bins; the result is never worse than ``best``, an earlier packing."""
    least, chance = math.ceil(sum(lengths) / capacity), random.Random(seed)
    falling = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    fill = lambda b: sum(lengths[i] for i in b)
    # Fewer bins first, then uneven ones: one nearly empty bin is close to one bin less.
    cost = lambda bins: (len(bins), -sum(fill(b) ** 2 for b in bins))
    people = [best or best_fit(falling, lengths, [], capacity)]
    if len(people[0]) > least:
        people.append(inject(people[0], from_patterns(patterns, lengths), lengths, capacity))
        for _ in range(POPULATION - len(people)):
            loose = sorted(falling, key=lambda i: -lengths[i] * chance.uniform(0.8, 1.2))
            people.append(best_fit(loose, lengths, [], capacity))
        for _ in range(GENERATIONS):
            people.sort(key=cost)
            if len(people[0]) <= least:
                break
            giver, taker = chance.sample(people, 2)
            full = sorted(giver, key=fill, reverse=True)[:max(len(giver) // 2, 1)]
            people[-1] = inject(taker, chance.sample(full, max(len(full) // 2, 1)), lengths, capacity)
    return min(people, key=cost)


def _settle(pieces: DataFrame, capacity: int, patterns: DataFrame | None, epoch: int) -> DataFrame:
    """Pack every island and return its pieces with their sequence, place and the fill of the sequence.

    Pieces that already have a ``bin`` start from that packing.
    """
    none = F.lit(None).cast("long")
    rows = pieces.select("island", "row", "length", "bin" if "bin" in pieces.columns else none.alias("bin"),
                         F.lit(None).cast("array<long>").alias("pattern"))
    if patterns is not None:
        rows = rows.union(patterns.select("island", none, none, none, "pattern"))

    def pack(table: pa.Table) -> pa.Table:
        own = table.filter(pa.compute.is_valid(table["row"])).sort_by("row")
        lengths = own["length"].to_pylist()
        earlier: dict[int, list[int]] = defaultdict(list)
        for i, k in enumerate(own["bin"].to_pylist()):
            if k is not None:
                earlier[k].append(i)
        bins = evolve(lengths, capacity, [p for p in table["pattern"].to_pylist() if p], epoch, list(earlier.values()))
        order = np.array([i for b in bins for i in b], "i8")
        counts, sizes = np.array([len(b) for b in bins], "i8"), np.array(lengths, "i8")[order]
        before = np.cumsum(sizes) - sizes
        first = np.cumsum(counts) - counts
        offset = before - np.repeat(before[first], counts) if len(bins) else before
        fills = np.add.reduceat(sizes, first) if len(bins) else sizes
        own = own.take(pa.array(order)).select(["island", "row", "length"])
        return own.append_column("bin", pa.array(np.repeat(np.arange(len(bins)), counts))) \
            .append_column("offset", pa.array(offset)).append_column("fill", pa.array(np.repeat(fills, counts)))

    done = rows.groupBy("island").applyInArrow(pack, "island long, row long, length long, bin long, offset long, fill long")
    return materialize(done, "packed")


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack all documents: (id, piece, start, length, ids_crc32, sequence_id, offset), one row per piece.

    Every document ends with ``end_id``; null and empty texts are that token alone.  Pieces of a sequence follow each
    other without gaps from offset 0.  Rows with null or repeated ids are packed like any other.
    """
    ship_package(docs.sparkSession)
    cuts = per_text(lambda x: cut(x, tokenizer, capacity, end_id), PIECES)
    pieces = materialize(docs.select(F.col(id_col).alias("doc_id"), F.explode(cuts(F.col(text_col))).alias("p"))
                         .select("doc_id", "p.*").withColumn("row", F.monotonically_increasing_id()), "pieces")
    islands = max(math.ceil(pieces.count() / ISLAND_PIECES), 1)
    dealt = pieces.withColumn("island", F.pmod(F.xxhash64("row"), F.lit(islands)))
    packed = _settle(dealt, capacity, None, 0)
    if islands > 1:
        bins = packed.groupBy("island", "bin").agg(F.max("fill").alias("fill"), F.collect_list("length").alias("pattern"))
        elites = bins.filter((F.size("pattern") > 1) & (F.col("fill") == capacity) & (F.col("bin") % EVERY == 0)) \
            .select(((F.col("island") + 1) % islands).alias("island"), "pattern")
        packed = _settle(packed, capacity, elites, 1)
        # The emptiest bin of each island is opened; its pieces are packed together with those of the others.
        worst = packed.groupBy("island").agg(F.min_by("bin", "fill").alias("bin")).withColumn("open", F.lit(True))
        marked = packed.join(worst, ["island", "bin"], "left")
        loose = marked.filter("open").select("row", "length")
        again = max(math.ceil(loose.count() / ISLAND_PIECES), 1)
        rest = _settle(loose.withColumn("island", islands + F.pmod(F.xxhash64("row"), F.lit(again))), capacity, None, 2)
        packed = marked.filter("open is null").select(*rest.columns).union(rest)
    return pieces.join(packed.select("row", "offset", F.expr("(island << 32) + bin").alias("sequence_id")), "row") \
        .select(F.col("doc_id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
