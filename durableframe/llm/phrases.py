"""Frequent phrases whose words occur together more often than their parts suggest.

Texts become blocks of word numbers.  A phrase of k words is a pair of phrases of k - 1 words that overlap, so all
lengths are counted alike: each block counts its pairs, the counts of all blocks are added up, and the frequent pairs
get new numbers, which replace them in the blocks for the next length.  Numbers are ranks by frequency, so the pairs of
frequent phrases fall into few square tiles.  Tiles with many pairs are counted by direct addressing; the pairs of all
others are sorted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ..session import materialize, scratch_path, ship_package

#: Words per block at most, unless one text has more.
BLOCK_WORDS = 4_000_000
#: Numbers per side of a tile, and tiles per side that may be counted by direct addressing.
SIDE, TILES = 2048, 4
#: A byte that never occurs in UTF-8 text.
BORDER = b"\xff"
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * BORDER)


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts of one language: their words with counts, and the text as numbers of words, -1 between pieces."""
    part, blocks = TaskContext.get().partitionId() << 32, 0
    texts: dict[str, list[np.ndarray]] = defaultdict(list)
    numbers: dict[str, dict[bytes, int]] = {}

    def finished() -> Iterator[pa.RecordBatch]:
        nonlocal blocks
        for lang, parts in texts.items():
            tokens = np.concatenate(parts) - 1
            words = list(numbers[lang])[1:]
            counts = np.bincount(tokens[tokens >= 0], minlength=len(words))
            yield pa.record_batch([pa.array([part + blocks]), pa.array([lang]), pa.array([words], pa.list_(pa.binary())),
                                   pa.array([counts], pa.list_(pa.int64())), pa.array([tokens.tobytes()], pa.binary())],
                                  names=["block", "lang", "words", "counts", "tokens"])
            blocks += 1
        texts.clear()
        numbers.clear()

    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").translate(FOLDED).replace(BORDER, b" \xff ").split()
            if lang not in numbers:
                numbers[lang] = known = defaultdict(None, {BORDER: 0})
                known.default_factory = known.__len__
            texts[lang].append(np.fromiter(map(numbers[lang].__getitem__, [*words, BORDER]), "i4", len(words) + 1))
            size += len(words) + 1
            if size >= BLOCK_WORDS:
                yield from finished()
                size = 0
    yield from finished()


def pairs(symbols: np.ndarray) -> np.ndarray:
    """Neighbouring numbers as one number each; -1 where either is missing."""
    left, right = symbols[:-1].astype("i8"), symbols[1:]
    return np.where((left >= 0) & (right >= 0), left << 32 | right, -1)


def count_pairs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs."""
    codes = codes[codes >= 0]
    left, right = codes >> 32, codes & 0xFFFFFFFF
    tiles = np.where(np.maximum(left, right) < SIDE * TILES, left // SIDE * TILES + right // SIDE, TILES * TILES)
    sizes, found = np.bincount(tiles, minlength=TILES * TILES + 1)[:-1], []
    for tile in np.flatnonzero(sizes > SIDE * SIDE // 16):
        inside = tiles == tile
        counts = np.bincount(left[inside] % SIDE * SIDE + right[inside] % SIDE)
        cells = np.flatnonzero(counts)
        found.append(((cells // SIDE + tile // TILES * SIDE) << 32 | cells % SIDE + tile % TILES * SIDE, counts[cells]))
        tiles[inside] = -1
    found.append(np.unique(codes[tiles >= 0], return_counts=True))
    return tuple(np.concatenate([f[i] for f in found]) for i in (0, 1))


def _pair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, symbols in zip(batch["block"].to_pylist(), batch["symbols"]):
            codes, counts = count_pairs(pairs(np.frombuffer(symbols.as_buffer(), "i4")))
            yield pa.record_batch([np.full(len(codes), block), codes, counts], names=["block", "key", "n"])


def _renumber(block: pa.Table, known: pa.Table) -> pa.Table:
    """Replace words or pairs by their new numbers; others become -1, of which one remains between phrases."""
    if not known.num_rows:
        return pa.table({"block": pa.array([], pa.int64()), "symbols": pa.array([], pa.binary())})
    symbols = np.frombuffer(block["symbols"][0].as_buffer(), "i4")
    codes = pairs(symbols) if block["paired"][0].as_py() else symbols
    order = np.argsort(known["key"].to_numpy())
    keys, ids = known["key"].to_numpy()[order], known["id"].to_numpy()[order]
    new = np.full(len(codes), -1, "i4")
    some = np.flatnonzero(codes >= 0)
    at = np.minimum(np.searchsorted(keys, codes[some]), len(keys) - 1)
    hit = keys[at] == codes[some]
    new[some[hit]] = ids[at[hit]]
    keep = new >= 0
    keep[1:] |= keep[:-1]
    return pa.table({"block": block["block"], "symbols": pa.array([new[keep].tobytes()], pa.binary())})


def _store(df: DataFrame, label: str) -> DataFrame:
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def number_frequent(counted: DataFrame, keys: list[str], min_count: int) -> DataFrame:
    """Rows of ``counted`` whose keys occur ``min_count`` times in all blocks, with that total as ``n`` and an ``id``.

    The id is the rank of the keys by falling total, from 0.  A key has one row per block, so none has many.
    """
    total = _store(counted.withColumn("n", F.sum("n").over(Window.partitionBy(*keys))).filter(F.col("n") >= min_count), "frequent")
    order = [F.desc("n"), *keys]
    rows = _store(total.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "frequent")
    rows = rows.withColumn("place", F.dense_rank().over(Window.partitionBy("part").orderBy(*order)))
    sizes = dict(map(tuple, rows.groupBy("part").agg(F.max("place")).collect()))  # a number per partition
    starts = [sum(n for p, n in sizes.items() if p < part) - 1 for part in range(max(sizes, default=0) + 1)]
    return rows.withColumn("id", (F.array(*map(F.lit, starts))[F.col("part")] + F.col("place")).cast("int")).drop("part", "place")


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, limit: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """The best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has 2 to ``max_words`` words, lies between punctuation marks and line ends, and occurs ``a`` times,
    ``min_count`` at least.  Cut in two parts that occur ``l`` and ``r`` times, among ``n`` words of its language, it
    scores floor(1000 * a * n / (l * r)); its lowest-scoring cut counts, the earliest of equal ones.  Phrases that only
    occur inside one longer phrase are left out.  Ties go to the more frequent phrase, then to the first in byte order.

    A to Z are folded to lower case.  Null and empty texts have no words; texts without a language count as "und".
    Repeated rows count as often as they occur.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    blocks = _store(texts.mapInArrow(number_words, "block long, lang string, words array<binary>, counts array<long>, tokens binary"),
                    "word-blocks")
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("key", "w")) \
        .select("block", "lang", F.col("key").cast("long"), F.col("w.words").cast("string").alias("word"), F.col("w.counts").alias("n"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    numbers, none = number_frequent(words, ["lang", "word"], min_count), F.array().cast("array<long>")
    known = materialize(numbers.select("id", "lang", F.array("word").alias("words"), none.alias("heads"), none.alias("tails"), "n")
                        .distinct(), "phrases")
    symbols, found = blocks.select("block", F.col("tokens").alias("symbols")), []
    for size in range(2, max_words + 1):
        numbers = numbers.select("block", "key", "id").toDF("block", "key", "id")
        symbols = _store(symbols.withColumn("paired", F.lit(size > 2)).groupBy("block").cogroup(numbers.groupBy("block"))
                         .applyInArrow(_renumber, "block long, symbols binary"), "phrase-blocks")
        numbers = number_frequent(symbols.mapInArrow(_pair_rows, "block long, key long, n long"), ["key"], min_count)
        frequent = numbers.select("id", "key", "n").distinct()
        pair = frequent.select("id", "n", F.shiftright("key", 32).alias("a"), F.col("key").bitwiseAND(2**32 - 1).alias("b"))
        head = known.select(F.col("id").alias("a"), "lang", "words", "heads", F.col("n").alias("n_head"))
        tail = known.select(F.col("id").alias("b"), F.element_at("words", -1).alias("last"), "tails", F.col("n").alias("n_tail"))
        longer = materialize(pair.join(head, "a").join(tail, "b").select(
            "id", "a", "b", "lang", F.array_append("words", F.col("last")).alias("words"),
            F.array_append("heads", F.col("n_head")).alias("heads"), F.array_prepend("tails", F.col("n_tail")).alias("tails"), "n"), "phrases")
        if size > 2:
            found.append(_alone(known, longer))
        known = longer
    found.append(known.drop("a", "b"))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    return _best(phrases, totals, limit)


def _alone(phrases: DataFrame, longer: DataFrame) -> DataFrame:
    """Phrases that also occur outside of each phrase that is one word longer."""
    inside = longer.select(F.explode(F.array("a", "b")).alias("id"), F.col("n").alias("most")).groupBy("id").agg(F.max("most").alias("most"))
    return phrases.drop("a", "b").join(inside, "id", "left").filter("most is null or most < n").drop("most")


def _best(phrases: DataFrame, totals: DataFrame, limit: int) -> DataFrame:
    """Score the phrases in whole numbers of up to 38 digits, and keep the best of each language."""
    exact = "cast(1000 * cast(a as decimal(16)) * cast(n as decimal(16)) as decimal(38)) div (cast(x as decimal(19)) * cast(y as decimal(19)))"
    scored = phrases.withColumnRenamed("n", "a").join(totals, "lang") \
        .withColumn("scores", F.expr(f"zip_with(heads, tails, (x, y) -> {exact})")).withColumn("score", F.array_min("scores")) \
        .withColumn("cut", F.array_position("scores", F.col("score")).cast("int")) \
        .select("lang", F.array_join("words", " ").alias("phrase"), "a", F.element_at("heads", F.col("cut")).alias("l"),
                F.element_at("tails", F.col("cut")).alias("r"), "n", "score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
