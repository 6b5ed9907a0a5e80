"""Find training documents that contain test items, with a BM25 index of the items and block-max WAND.

The test items are indexed, and every passage of every document is a query.  The score of an item is divided by the
score it would give itself, so one threshold suits short and long items.  Retrieved items are verified: the passage
must contain the word shingles of both the question and the answer.

Most documents never reach the index.  A passage can only score ``threshold`` if it holds enough of an item's
distinctive words, because the other words cannot make up for them; this bound is checked first, per document.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ..session import materialize, ship_package
from .encoding import per_text

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
#: Postings per block that share one maximum.
BLOCK = 16
#: Test items are indexed and broadcast in parts of so many characters, one for each pass over the documents.
INDEX_CHARS = 4_000_000
#: Shortest passage, in words; passages overlap by half.
PASSAGE_WORDS = 128
MATCHES = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("score", T.DoubleType()),
                                    T.StructField("question_overlap", T.DoubleType()),
                                    T.StructField("answer_overlap", T.DoubleType())]))


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass
class Item:
    """A test item: its words, cut where the answer starts."""

    item_id: int
    question: list[str]
    answer: list[str]


def read_item(item_id: int, text: str) -> Item | None:
    """Split an item after its last question mark, else before its last sentence; None without words."""
    cut = text.rfind("?") + 1
    if not words(text[cut:]) or not cut:
        ends = [m.end() for m in re.finditer(r"[.!?:\n]+(?=\s|$)", text.rstrip(" \n.!?:"))]
        cut = ends[-1] if ends else len(text)
    item = Item(item_id, words(text[:cut]), words(text[cut:]))
    return item if item.question or item.answer else None


class Statistics:
    """What the scores need to know about the whole test set: how many items hold each word, and how long items are."""

    def __init__(self, items: Iterable[Item]):
        self.items, self.words, self.longest, self.found = 0, 0, 0, Counter()
        for item in items:
            own = item.question + item.answer
            self.items += 1
            self.words += len(own)
            self.longest = max(self.longest, len(own))
            self.found.update(set(own))

    def rarity(self, term: str) -> float:
        return math.log(1 + (self.items - self.found[term] + 0.5) / (self.found[term] + 0.5))


class ItemIndex:
    """Inverted index with a maximum weight per term and per block of postings."""

    def __init__(self, items: list[Item], threshold: float, of_all: Statistics | None = None):
        self.items, self.threshold, of_all = items, threshold, of_all or Statistics(items)
        mean = of_all.words / max(of_all.items, 1)
        self.postings: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.distinctive: dict[str, list[tuple[int, float]]] = defaultdict(list)
        self.needed = []
        for k, item in enumerate(items):
            counts = Counter(item.question + item.answer)
            length = sum(counts.values())
            weight = {t: of_all.rarity(t) * n * (K1 + 1) / (n + K1 * (1 - B + B * length / mean)) for t, n in counts.items()}
            own = sum(weight.values())
            for t, w in weight.items():
                self.postings[t].append((k, w / own))
            # Distinctive words: the longest, until they carry so much that a match must hold some of them.
            share, aim = 0.0, 1 - threshold / 2
            for t in sorted(weight, key=lambda t: (-len(t), t)):
                if share >= aim:
                    break
                share += weight[t] / own
                self.distinctive[t].append((k, weight[t] / own))
            self.needed.append(threshold - (1 - share) - 1e-9)
        self.most = {t: max(w for _, w in p) for t, p in self.postings.items()}
        self.blocks = {t: [max(w for _, w in p[i:i + BLOCK]) for i in range(0, len(p), BLOCK)]
                       for t, p in self.postings.items()}
        self.passage = max(PASSAGE_WORDS, 2 * of_all.longest)
        self.terms = frozenset(self.distinctive)

    def possible(self, found: set[str]) -> bool:
        """Whether a text with these words can reach the threshold for some item."""
        held: dict[int, float] = defaultdict(float)
        for term in found & self.terms:
            for k, w in self.distinctive[term]:
                held[k] += w
        return any(w >= self.needed[k] for k, w in held.items())

    def search(self, query: set[str]) -> Iterator[tuple[int, float]]:
        """Block-max WAND: every item whose score reaches the threshold.

        The pivot is the first item that the terms up to it can lift over the threshold.  If the blocks around it cannot,
        all items up to the end of the first of these blocks are skipped.
        """
        at = {t: 0 for t in query if t in self.postings}
        here = lambda t: self.postings[t][at[t]][0]

        def move(terms: list[str], item: int) -> None:
            for t in terms:
                at[t] = bisect_left(self.postings[t], (item,), at[t])
                if at[t] == len(self.postings[t]):
                    del at[t]

        while at:
            lists = sorted(at, key=here)
            bound = 0.0
            for depth, term in enumerate(lists):
                bound += self.most[term]
                if bound >= self.threshold:
                    break
            else:
                return
            pivot = here(lists[depth])
            while depth + 1 < len(lists) and here(lists[depth + 1]) == pivot:
                depth += 1
            front, rest = lists[:depth + 1], lists[depth + 1:]
            move(front, pivot)
            front = [t for t in front if t in at]
            if sum(self.blocks[t][at[t] // BLOCK] for t in front) >= self.threshold:
                score = sum(self.postings[t][at[t]][1] for t in front if here(t) == pivot)
                if score >= self.threshold:
                    yield pivot, score
                move(front, pivot + 1)
            else:
                ends = [self.postings[t][min(at[t] // BLOCK * BLOCK + BLOCK, len(self.postings[t])) - 1][0] + 1 for t in front]
                move(front, min([*ends, *map(here, rest[:1])]))


def overlap(part: list[str], passage: list[str], shingle: int) -> float:
    """Share of the part's word shingles that the passage contains; 1 for an empty part."""
    n = min(shingle, len(part))
    if not n:
        return 1.0
    own = set(zip(*(part[i:] for i in range(n))))
    return len(own & set(zip(*(passage[i:] for i in range(n))))) / len(own)


def matches_in(text: str | None, index: ItemIndex, shingle: int, min_overlap: float) -> list[dict]:
    """Verified items of one text, each with its best passage."""
    found = words(text or "")
    if not found or not index.possible(set(found)):
        return []
    best: dict[int, dict] = {}
    step = index.passage // 2
    for start in range(0, max(len(found) - step, 1), step):
        passage = found[start:start + index.passage]
        if not index.possible(set(passage)):
            continue
        for k, score in index.search(set(passage)):
            item = index.items[k]
            question, answer = overlap(item.question, passage, shingle), overlap(item.answer, passage, shingle)
            if min(question, answer) >= min_overlap and score > best.get(item.item_id, {"score": -1})["score"]:
                best[item.item_id] = {"item_id": item.item_id, "score": score, "question_overlap": question,
                                      "answer_overlap": answer}
    return [best[k] for k in sorted(best)]


def _items(items: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[Item, int]]:
    """Items with words, and their size, read one partition at a time."""
    for row in items.select(id_col, text_col).dropna().toLocalIterator():
        item = read_item(row[0], row[1])
        if item:
            yield item, len(row[1])


def scans(items: DataFrame, item_id: str = "item_id", item_text: str = "text", threshold: float = 0.7, shingle: int = 5,
          min_overlap: float = 0.8) -> Iterator[Callable[[Column | str], Column]]:
    """Functions that find test items in a text column, as arrays of (item_id, score, question_overlap, answer_overlap).

    Each function searches a part of the test set of bounded size, so it should be used in a pass of its own; most test
    sets need one.  Scores do not depend on the parts.  Only the words of the test set are counted on the driver.  Items
    without words or with a null id match nothing; null and empty texts have no matches.  Items that repeat are reported
    once per id.
    """
    spark = items.sparkSession
    ship_package(spark)
    of_all = Statistics(item for item, _ in _items(items, item_id, item_text))

    def scan(part: list[Item]) -> Callable[[Column | str], Column]:
        index = spark.sparkContext.broadcast(ItemIndex(part, threshold, of_all))
        return per_text(lambda x: matches_in(x, index.value, shingle, min_overlap), MATCHES)

    part, chars = [], 0
    for item, size in _items(items, item_id, item_text):
        part.append(item)
        chars += size
        if chars >= INDEX_CHARS:
            yield scan(part)
            part, chars = [], 0
    if part:
        yield scan(part)


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Pairs of a document and a test item that it contains: (id, item_id, score, question_overlap, answer_overlap)."""
    found = [materialize(docs.select(id_col, F.explode(scan(F.col(text_col))).alias("match")).select(id_col, "match.*"), "test-items")
             for scan in scans(items, **options)]
    none = docs.limit(0).select(id_col, F.explode(F.array().cast(MATCHES)).alias("match")).select(id_col, "match.*")
    return reduce(DataFrame.union, found, none)


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The documents that contain no test item."""
    for n, scan in enumerate(scans(items, **options)):
        docs = (materialize(docs, "without-items") if n else docs).filter(F.size(scan(F.col(text_col))) == 0)
    return docs
