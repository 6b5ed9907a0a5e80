"""Hard negatives for contrastive training: rows of another label that are nearly as close as a positive.

Both searches, for positives and for negatives, prune by coordinates.  Rows are put into buckets of similar length, and
a bucket keeps a sorted list of each coordinate of its directions.  An anchor that needs at least some score needs at
least some cosine from a bucket, and that bounds where each coordinate of a direction may lie.  The ranges of the
anchor's largest coordinates are cut out of the sorted lists and intersected; what remains is compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..session import materialize
from .vectors import matrices, meet, whole_vectors

BUCKET_ROWS = 1024
#: Coordinates of the anchor whose ranges are intersected.
FOCUS = 4
FOUND = ["anchor_id", "positive_id", "positive_score", "id", "score"]


class Bucket:
    """Vectors of similar length, with a sorted list per coordinate of their directions."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths[0]
        directions = (vectors / np.maximum(lengths, 1e-300)[:, None]).T
        self.order = np.argsort(directions, axis=1)
        self.values = np.take_along_axis(directions, self.order, axis=1)

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray:
        """Every row whose inner product with the anchor can reach ``least``, and possibly others."""
        cosine = (least - 1) / max(length * self.longest, 1e-300) - 1e-9
        if cosine > 1 or cosine <= 0:
            return np.arange(0 if cosine > 1 else len(self.ids))
        hits, used = np.zeros(len(self.ids), "i1"), 0
        for c in np.argsort(-np.abs(anchor))[:FOCUS]:
            x = anchor[c] / length
            middle, reach = x * cosine, np.sqrt((1 - cosine**2) * max(1 - x * x, 0)) + 1e-9
            # The axis itself, or its opposite, may be within the angle that is allowed.
            ends = [-2 if x < -cosine else middle - reach, 2 if x > cosine else middle + reach]
            low, high = np.searchsorted(self.values[c], ends)
            if high - low < len(hits):
                hits[self.order[c, low:high]] += 1
                used += 1
        return np.flatnonzero(hits == used)


def make_buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """Buckets from the longest vectors to the shortest."""
    lengths = np.sqrt(np.square(vectors.astype("f8")).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    parts = (order[i:i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS))
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def best_in_windows(buckets: list[Bucket], anchor_id: int, label: int, anchor: np.ndarray, same_label: bool,
                    windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, ids and scores of its k best rows with the same or with another label."""
    length = float(np.sqrt(np.square(anchor.astype("f8")).sum()))
    best = [(np.empty(0, "i8"), np.empty(0, anchor.dtype)) for _ in windows]
    least = [low for low, _ in windows]
    for bucket in buckets:
        rows = bucket.candidates(anchor, length, min(least))
        rows = rows[((bucket.labels[rows] == label) == same_label) & (bucket.ids[rows] != anchor_id)]
        scores = bucket.vectors[rows] @ anchor
        for w, (_, high) in enumerate(windows):
            fits = (scores >= least[w]) & (scores <= high)
            if fits.any():
                ids, own = (np.concatenate(x) for x in zip(best[w], (bucket.ids[rows[fits]], scores[fits])))
                order = np.lexsort((ids, -own))[:k]
                best[w] = ids[order], own[order]
                if len(order) == k:
                    least[w] = own[order[-1]]
    return best


def _search(anchors: DataFrame, vectors: DataFrame, same_label: bool, k: int, low_percent: int, high_percent: int) -> DataFrame:
    """Best rows for each anchor (same label), or for each of its positives (other labels)."""

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        queries, codes = matrices(asked["codes"], held["codes"])
        buckets = make_buckets(held["id"].to_numpy(), held["label"].to_numpy(), codes)
        out: list[list[np.ndarray]] = [[], [], [], [], []]
        for i, label, query, positives in zip(*(asked[c].to_pylist() for c in ("id", "label")), queries,
                                              asked["positives"].to_pylist()):
            # In whole numbers: low_percent * positive <= 100 * score <= high_percent * positive
            windows = [(-(-low_percent * p["score"] // 100), high_percent * p["score"] // 100) for p in positives] \
                if positives else [(-2**63, 2**63 - 1)]
            open_windows = [w for w, (low, high) in enumerate(windows) if low <= high]
            if open_windows:
                found = best_in_windows(buckets, i, label, query, same_label, [windows[w] for w in open_windows], k)
                for w, (ids, scores) in zip(open_windows, found):
                    of = positives[w] if positives else {"id": i, "score": 0}
                    for column, value in zip(out, (i, of["id"], of["score"])):
                        column.append(np.full(len(ids), value, "i8"))
                    out[3].append(ids)
                    out[4].append(scores.astype("i8"))
        columns = [np.concatenate(c or [np.empty(0, "i8")]) for c in out]
        return pa.table(columns, names=FOUND)

    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return meet(anchors, vectors, search, FOUND).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50,
                        high_percent: int = 95, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and positive:
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Anchors are the rows for which ``is_anchor`` holds, a condition on the id column.  The positives of an anchor are
    the rows of its label with the highest inner products; the negatives are the best rows of other labels whose score
    is between ``low_percent`` and ``high_percent`` of the positive's.  Ties go to smaller ids.  Pairs without such rows
    give no result, nor do anchors without positives.  Components are scaled and rounded down to whole numbers first.
    Rows with a null id, label or vector, or with null or non-finite components, take no part.  Short vectors count as
    filled with zeros.  Of rows that share an id, the one with the smallest vector and label counts.
    """
    vectors = whole_vectors(rows, id_col, vector_col, scale, label=F.col(label_col).cast("long"))
    anchors = vectors.withColumnRenamed("id", id_col).filter(is_anchor).withColumnRenamed(id_col, "id")
    none = F.lit(None).cast("array<struct<id:long,score:long>>")
    close = _search(anchors.withColumn("positives", none), vectors, True, positives, low_percent, high_percent)
    of_anchor = close.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    return _search(materialize(anchors.join(of_anchor, "id"), "anchors"), vectors, False, negatives, low_percent, high_percent) \
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                F.col("score").alias("negative_score"))
