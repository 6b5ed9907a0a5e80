"""Long passages that several documents share, found with a sparse suffix array.

Only suffixes that start at minimisers are kept: in every passage of ``min_words`` words, the group of eight words with
the smallest hash.  Equal passages select the same places, so a shared passage has at least one kept suffix in each of
its documents.  The suffixes of all documents are sorted, neighbours are compared, and each match is extended to the
right and to the left.

Most suffixes start like no other.  The first pass therefore only gathers the hash of each suffix's first words; the
second reads the texts that share such a beginning and keeps the words around it, as 32-bit codes, up to the borders of
the passages that selected it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_type

from ..session import materialize, ship_package
from .encoding import per_text, values

GROUP = 8
#: Bytes of a word's code in the words around a suffix.
CODE = 4
#: Suffixes with equal first words that one task compares; longer runs are spread over all tasks.
RUN_ROWS = 20_000
SUFFIX = T.StructType([T.StructField("head", T.LongType()), T.StructField("at", T.LongType()),
                       T.StructField("left", T.BinaryType()), T.StructField("right", T.BinaryType())])


def _select(text: str | None, min_words: int) -> tuple[np.ndarray, ...]:
    """Word codes of one text and its kept suffixes: hash of the first words, place, first and last passage choosing it."""
    words = (text or "").encode().split()
    n = len(words) - min_words + 1
    if n < 1:
        return np.empty(0, "<u4"), *[np.empty(0, "<i8")] * 4
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), "<u8", len(words))
    heads = np.zeros(len(words) - GROUP + 1, "<u8")
    for i in range(GROUP):
        heads = heads * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(heads) + i]
    heads ^= heads >> np.uint64(29)
    heads *= np.uint64(0xBF58476D1CE4E5B9)
    heads ^= heads >> np.uint64(32)
    low = np.uint64((1 << len(words).bit_length()) - 1)
    least, width, span = heads & ~low | np.arange(len(heads), dtype="<u8"), 1, min_words - GROUP + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:n], least[span - width:span - width + n])
    place = (least & low).astype("i8")
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))  # first passage that selects each place
    last = np.append(first[1:], n) - 1
    place = place[first]
    return codes.astype("<u4"), heads[place].view("<i8"), place, first, last


def beginnings(text: str | None, min_words: int) -> list[int]:
    """Hashes of the first words of all kept suffixes of one text."""
    return _select(text, min_words)[1].tolist()


def suffixes(text: str | None, min_words: int, shared: list[int]) -> list[tuple[int, int, bytes, bytes]]:
    """The kept suffixes of one text that begin with one of the hashes ``shared``.

    Each has the hash, its place, the words to the left (nearest first) and those to the right.
    """
    codes, *kept = _select(text, min_words)
    right, left, size = codes.tobytes(), codes[::-1].tobytes(), len(codes)
    wanted = np.isin(kept[0], np.array(shared, "<i8"))
    return [(head, p, left[CODE * (size - p):CODE * (size - a)], right[CODE * p:CODE * (b + min_words)])
            for head, p, a, b in zip(*(x[wanted].tolist() for x in kept))]


def _common(codes: pa.Array, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of rows ``a`` and ``b`` of a column of word codes."""
    offsets = np.frombuffer(codes.buffers()[1], "<i4")[codes.offset:codes.offset + len(codes) + 1] // CODE
    flat = np.frombuffer(codes.buffers()[2] or bytes(CODE), "<u4", count=max(int(offsets[-1]), 1))
    out = np.zeros(len(a), "i8")
    for start in range(0, len(a), 20_000):
        x, y = a[start:start + 20_000], b[start:start + 20_000]
        size = np.minimum(offsets[x + 1] - offsets[x], offsets[y + 1] - offsets[y])
        steps = np.arange(int(size.max(initial=0)) + 1)
        inside = steps < size[:, None]
        at = lambda r: flat[np.minimum(offsets[r][:, None] + steps, len(flat) - 1)]
        out[start:start + 20_000] = np.argmin((at(x) == at(y)) & inside, axis=1)
    return out


def _matches(rows: pa.Table, min_words: int) -> list[np.ndarray]:
    """Compare neighbours that start with the same words, and extend each match to both sides.

    Two suffixes are compared directly.  In a longer run the best partner to the right need not be the best to the
    left, so each way to have ``min_words`` words around the start of a suffix is looked up in the whole run.
    """
    head, doc, at = (rows[c].to_numpy() for c in ("head", "doc", "at"))
    right, left = (pa.concat_arrays(rows[c].chunks) for c in ("right", "left"))
    starts = np.flatnonzero(np.append(True, head[1:] != head[:-1]))
    sizes = np.diff(np.append(starts, len(head)))
    a = starts[sizes == 2]
    a = a[doc[a] != doc[a + 1]]
    before, after = _common(left, a, a + 1), _common(right, a, a + 1)
    long = before + after >= min_words
    found = [np.stack([doc[x], at[x] - before[long], at[x] + after[long]]) for x in (a[long], a[long] + 1)]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        run = range(start, start + size)
        ways: dict[tuple, list[int]] = defaultdict(list)
        for i, x, y in zip(run, left.slice(start, size).to_pylist(), right.slice(start, size).to_pylist()):
            for k in range(max(0, min_words - len(y) // CODE), len(x) // CODE + 1):
                ways[x[:CODE * k], y[:CODE * (min_words - k)]].append(i)
        reach: dict[int, tuple[int, int]] = {}
        for (x, _), same in ways.items():
            if len(same) > 1 and len(set(doc[same].tolist())) > 1:
                k = len(x) // CODE
                for i in same:
                    low, high = reach.get(i, (k, k))
                    reach[i] = min(low, k), max(high, k)
        if reach:  # all these passages hold the start of the suffix, so they touch
            i, (low, high) = np.array(list(reach)), np.array(list(reach.values())).T
            found.append(np.stack([doc[i], at[i] - high, at[i] - low + min_words]))
    return found


def _neighbours(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Matches among sorted suffixes; a run with equal first words may continue in the next batch."""

    def matched(rows: pa.Table) -> pa.RecordBatch:
        found = _matches(rows, min_words)
        spans = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.empty((3, 0), "i8")
        return pa.RecordBatch.from_arrays([pa.array(x) for x in spans], ["doc", "start", "end"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held else rows
        if len(held):
            head = held["head"].to_numpy()
            done = int(np.searchsorted(head, head[-1]))
            if done:
                yield matched(held.slice(0, done))
                held = held.slice(done)
    if held and len(held):
        yield matched(held)


def _spread(rows: DataFrame, min_words: int) -> DataFrame:
    """Matches in very long runs: every passage around a suffix is looked up among those of the whole run.

    Passages are counted by hash, which combines before the shuffle, so it does not matter how often one occurs.
    """
    first = F.greatest(F.lit(min_words) - (F.length("right") / CODE).cast("int"), F.lit(0))
    last = (F.length("left") / CODE).cast("int")
    passages = rows.filter(first <= last).select("doc", "at", "head", "left", "right", F.explode(F.sequence(first, last)).alias("k")) \
        .select("doc", "at", "k", F.xxhash64("head", "k", F.expr(f"substring(`left`, 1, {CODE} * k)"),
                                             F.expr(f"substring(`right`, 1, {CODE} * ({min_words} - k))")).alias("passage"))
    shared = materialize(passages.groupBy("passage").agg(F.min("doc").alias("low"), F.max("doc").alias("high"))
                         .filter("low < high").select("passage"), "long-run-passages")
    # All passages of a suffix hold its start, so together they are one span.
    return passages.join(shared, "passage", "left_semi").groupBy("doc", "at").agg(
        (F.col("at") - F.max("k")).alias("start"), (F.col("at") - F.min("k") + min_words).alias("end")).drop("at")


def _around(texts: DataFrame, partners: DataFrame, min_words: int) -> DataFrame:
    """The suffixes of ``texts`` whose beginnings ``partners`` names for their document, with the words around them.

    ``long`` tells whether very many suffixes begin alike.
    """
    kind = T.ArrayType(SUFFIX)

    def run(text: pa.Array, shared: pa.Array) -> pa.Array:
        return pa.array([suffixes(x, min_words, y) for x, y in zip(values(text), values(shared))], to_arrow_type(kind))

    named = partners.groupBy("doc").agg(F.collect_set("head").alias("shared"),
                                        F.collect_set(F.when(F.col("long"), F.col("head"))).alias("frequent"))
    return texts.join(named, "doc").select("doc", "frequent", F.explode(F.arrow_udf(run, kind)("text", "shared")).alias("s")) \
        .select("doc", "s.*", F.array_contains("frequent", F.col("s.head")).alias("long"))


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Documents with passages of at least ``min_words`` words that occur in other documents too.

    Returns (id, n_shared_words, passages); passages are word spans (start, end), merged where they touch.  Documents
    without such a passage are left out, so null, empty and short texts never appear, nor do rows with a null id.
    Rows that share an id count as one document.
    """
    if min_words < 2 * GROUP:
        raise ValueError(f"min_words must be at least {2 * GROUP}")
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).filter("doc is not null")
    heads = per_text(lambda x: beginnings(x, min_words), T.ArrayType(T.LongType()))
    places = materialize(texts.select("doc", F.explode(heads("text")).alias("head")), "suffix-beginnings")
    # Written, so that Spark can split the join at a beginning that very many suffixes have.
    runs = materialize(places.groupBy("head").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("head").alias("n"))
                       .filter("low < high").select("head", (F.col("n") > RUN_ROWS).alias("long")), "runs")
    rows = materialize(_around(texts, places.join(runs, "head"), min_words), "suffixes")
    near = rows.filter("not long").drop("long").repartition("head").sortWithinPartitions("head", "right", "doc", "at") \
        .mapInArrow(lambda batches: _neighbours(batches, min_words), "doc long, start long, end long")
    spans = near.union(_spread(rows.filter("long"), min_words)).distinct()
    earlier = Window.partitionBy("doc").orderBy("start", "end")
    new = F.col("start") > F.coalesce(F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    merged = spans.withColumn("new", new.cast("int")).withColumn("part", F.sum("new").over(earlier)) \
        .groupBy("doc", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy(F.col("doc").alias(id_col)).agg(
        F.sum(F.col("end") - F.col("start")).alias("n_shared_words"),
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"))
