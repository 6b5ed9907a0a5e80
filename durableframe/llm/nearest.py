"""Exact top-k search by inner product, branch and bound over blocks of dimensions.

A tile stores its vectors by dimension, the weightiest dimensions first.  A query adds up inner products one block of
dimensions at a time.  What the missing dimensions can still add is at most the product of both vectors' remaining
lengths, so after each block the rows that can no longer reach the k-th best score are left out, and the next block is
only read for the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .vectors import matrices, meet, whole_vectors

#: Dimensions that are added up before rows are left out again.
BLOCK = 8


def remaining(vectors: np.ndarray) -> np.ndarray:
    """Length of what is left of each vector (rows) after each block of dimensions (columns)."""
    squares = np.square(vectors.astype("f8"))[:, ::-1].cumsum(axis=1)[:, ::-1]
    left = np.zeros((len(vectors), -(-vectors.shape[1] // BLOCK)))
    left[:, :-1] = np.sqrt(squares[:, BLOCK::BLOCK])
    return left


class Tile:
    """Vectors stored by dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.columns = ids, np.ascontiguousarray(vectors.T)
        self.left = np.ascontiguousarray(remaining(vectors).T)

    def best(self, own_id: int, query: np.ndarray, left: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own; ties go to smaller ids."""
        rows = np.flatnonzero(self.ids != own_id)
        sums = np.zeros(len(rows), query.dtype)
        for b in range(len(left)):
            dims = slice(b * BLOCK, (b + 1) * BLOCK)
            sums += query[dims] @ self.columns[dims, rows]
            if left[b] and len(rows) > k:
                leaders = rows[np.argpartition(sums, -k)[-k:]]
                reached = (query @ self.columns[:, leaders]).min()  # k rows have at least this score
                more = left[b] * self.left[b, rows] * (1 + 1e-9) + 1
                keep = sums + more >= reached
                rows, sums = rows[keep], sums[keep]
        order = np.lexsort((self.ids[rows], -sums))[:k]
        return self.ids[rows[order]], sums[order]


def exact_top_k(rows: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
                scale: int = 256) -> DataFrame:
    """For every query, the k other rows with the highest inner product: (query_id, rank, id, score).

    Components are scaled and rounded down to whole numbers first, so scores are exact; beyond 2^27 they count as that.
    Queries are the rows for which ``is_query`` holds, a condition on the id column.  Ties go to smaller ids; a query
    with fewer than k other rows gets all of them.  Rows with a null id or vector, or with null or non-finite
    components, take no part.  Short vectors count as filled with zeros.  Of rows that share an id, the one with the
    smallest vector counts.
    """
    vectors = whole_vectors(rows, id_col, vector_col, scale)
    queries = vectors.withColumnRenamed("id", id_col).filter(is_query).withColumnRenamed(id_col, "id")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        queries, vectors = matrices(asked["codes"], held["codes"])
        order = np.argsort(-np.square(vectors.astype("f8")).sum(axis=0), kind="stable")
        queries, tile = np.ascontiguousarray(queries[:, order]), Tile(held["id"].to_numpy(), vectors[:, order])
        ids = asked["id"].to_numpy()
        found = [tile.best(i, q, left, k) for i, q, left in zip(ids, queries, remaining(queries))]
        counts = [len(x) for x, _ in found]
        flat = [np.concatenate([f[i] for f in found] or [ids[:0]]).astype("i8") for i in (0, 1)]
        return pa.table({"query_id": np.repeat(ids, counts), "id": flat[0], "score": flat[1]})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return meet(queries, vectors, search, ["query_id", "id", "score"]) \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
