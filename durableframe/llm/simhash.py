"""Near copies by SimHash fingerprints, linked through vantage-point trees.

A fingerprint has one bit per majority among the hashes of the text's word shingles.  Two texts are linked when their
fingerprints differ in few bits, and a component holds everything reachable over links.

Search.  Hamming distance is a metric, so ``|d(x, v) - d(y, v)| <= d(x, y)`` for any vantage point v, and whole
distance shells can be skipped.  On full 64-bit fingerprints the shells are no wider than the search radius, and
nothing would be skipped.  The bits are therefore cut into one band more than the allowed difference: a linked pair
agrees on some band, where the radius is 0 and shells do not overlap.  Each band has a tree of two levels, the second
over a band of the remaining bits, and each level splits by the distances to eight vantage points.  Rows that meet in
a leaf are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..session import materialize, ship_package
from .components import components
from .encoding import per_text

BITS = 64
#: Vantage points per tree level; distances below 16 take four bits each, so a level makes half of a 64-bit leaf key.
VANTAGE_POINTS = tuple(xxhash.xxh64_intdigest(b"vantage point %d" % i) for i in range(8))
#: A leaf with more rows is compared in blocks of this many rows.
LEAF_ROWS = 20_000


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles of one text; 0 without words, the whole sequence with few words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column | str, shingle: int = 4) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""
    return per_text(lambda x: _signed(fingerprint(x, shingle)), T.LongType())(text)


def _cut(bits: list[int], parts: int) -> list[list[int]]:
    return [list(x) for x in np.array_split(bits, parts)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def leaves(fp: np.ndarray, max_bits: int) -> np.ndarray:
    """The leaf keys of unsigned fingerprints: a row per fingerprint, a column per tree path a linked pair may share."""

    def shells(bits: list[int]) -> np.ndarray:
        mask, key = np.uint64(sum(1 << int(b) for b in bits)), np.zeros(len(fp), "u8")
        for point in VANTAGE_POINTS:
            key = key << np.uint64(4) | np.bitwise_count((fp ^ np.uint64(point)) & mask)
        return key

    paths = []
    for band in _cut(list(range(BITS)), max_bits + 1):
        outer, rest = shells(band) << np.uint64(32), [b for b in range(BITS) if b not in band]
        paths += [outer | shells(inner) for inner in _cut(rest, max_bits + 1)]
    return np.stack(paths, axis=1)


def _bits_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).astype("u8"))


def _spanning(fp: np.ndarray, side: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all linked rows of one large leaf, without listing all pairs.

    Rows of different blocks are compared when the leaf is a pair of blocks (``side`` 0 and 1).  Rows are ordered by
    their distance to one of them, the vantage point; those whose distance differs by more than ``max_bits`` are skipped.
    """
    away = _bits_apart(fp, fp[0]).astype("i8")
    order = np.argsort(away, kind="stable")
    fp, side, away = fp[order], side[order], away[order]
    one_block = side.min() == side.max()
    shell = np.searchsorted(away, np.arange(-max_bits, BITS + max_bits + 2))  # first row at each distance
    free = np.ones(len(fp), bool)
    for first in range(len(fp)):
        if not free[first]:
            continue
        free[first], queue = False, [first]
        while queue:
            at = queue.pop()
            low, high = shell[away[at]], shell[away[at] + 2 * max_bits + 1]
            open_rows = free[low:high] if one_block else free[low:high] & (side[low:high] != side[at])
            rest = low + np.flatnonzero(open_rows)
            near = rest[_bits_apart(fp[rest], fp[at]) <= max_bits]
            free[near] = False
            queue += near.tolist()
            for x in near.tolist():
                yield int(fp[at]), int(fp[x])


def _compare(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links among rows sorted by leaf; a leaf may continue in the next batch."""

    def links(leaf: np.ndarray, fp: np.ndarray, side: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, leaf[1:] != leaf[:-1]))
        sizes = np.diff(np.append(starts, len(leaf)))
        small = np.repeat(sizes <= 16, sizes)
        a, b = [], []
        for step in range(1, 16):
            same = (leaf[step:] == leaf[:-step]) & small[step:]
            if not same.any():
                break
            hit = np.flatnonzero(same)
            hit = hit[_bits_apart(fp[hit], fp[hit + step]) <= max_bits]
            a.append(fp[hit])
            b.append(fp[hit + step])
        for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
            leaf_rows = slice(start, start + size)
            pairs = np.array(list(_spanning(fp[leaf_rows], side[leaf_rows], max_bits)), "i8").reshape(-1, 2)
            a.append(pairs[:, 0])
            b.append(pairs[:, 1])
        join = (lambda x: np.concatenate(x) if x else np.empty(0, "i8"))
        return pa.record_batch([pa.array(join(a)), pa.array(join(b))], names=["a", "b"])

    held = [np.empty(0, "i8"), np.empty(0, "i8"), np.empty(0, "i4")]
    for batch in batches:
        held = [np.concatenate([h, c.to_numpy(zero_copy_only=False)]) for h, c in zip(held, batch.columns)]
        if len(held[0]):
            done = int(np.searchsorted(held[0], held[0][-1]))
            if done:
                yield links(*(h[:done] for h in held))
            held = [h[done:] for h in held]
    if len(held[0]):
        yield links(*held)


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct values of ``prints.fp`` within ``max_bits`` bits of each other."""
    if not 1 <= max_bits <= 6:
        raise ValueError("max_bits must be from 1 to 6: more bits leave bands that tell few fingerprints apart")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            keys = leaves(fp.view("u8"), max_bits)
            yield pa.record_batch([pa.array(np.repeat(fp, keys.shape[1])), pa.array(keys.ravel().view("i8")),
                                   pa.array(np.tile(np.arange(keys.shape[1], dtype="i4"), len(fp)))],
                                  names=["fp", "path", "tree"])

    ship_package(prints.sparkSession)
    keyed = prints.select("fp").distinct().mapInArrow(place, "fp long, path long, tree int") \
        .select("fp", F.xxhash64("tree", "path").alias("leaf"))
    large = keyed.groupBy("leaf").count().filter(F.col("count") > LEAF_ROWS)
    blocks = F.coalesce(F.ceil(F.col("count") / LEAF_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    # A large leaf becomes one cell per pair of its blocks; any other leaf is a single cell.
    cells = keyed.join(large, "leaf", "left").withColumn("blocks", blocks).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select(F.when(F.col("blocks") == 1, F.col("leaf"))
                .otherwise(F.xxhash64("leaf", F.least("own", "other"), F.greatest("own", "other"))).alias("leaf"),
                "fp", F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"))
    ordered = cells.repartition("leaf").sortWithinPartitions("leaf")
    return ordered.mapInArrow(lambda batches: _compare(batches, max_bits), "a long, b long")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                max_bits: int = 4) -> DataFrame:
    """Fingerprint and component of every document: (id, fingerprint, component_id).

    The component is named by its smallest id.  Null and empty texts have fingerprint 0 and are linked like any other;
    rows with a null id get a component but never name one.  Extra columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)
    prints = materialize(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle).alias("fp")),
                         "fingerprints")
    groups = materialize(prints.groupBy("fp").agg(F.min("id").alias("smallest")), "fingerprint-groups")
    roots = components(link_fingerprints(groups, max_bits))
    named = groups.join(roots.withColumnRenamed("node", "fp"), "fp", "left") \
        .withColumn("root", F.coalesce("root", "fp"))
    names = named.groupBy("root").agg(F.min("smallest").alias("component_id"))
    by_print = named.join(names, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select(F.col("id").alias(id_col),
                                              F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                                              "component_id")
