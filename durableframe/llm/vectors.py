"""Vectors as whole numbers, and queries against all rows in blocks of bounded size."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ..session import materialize, ship_package

#: Larger components count as this, so that inner products fit into 64 bits.
LIMIT = 2**27
#: Rows of a tile and queries of a block; one task holds one of each.
TILE_ROWS, BLOCK_ROWS = 8192, 16384


def whole(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null for a null vector or one with null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    limited = lambda x: F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(limited(x)).cast("int")))


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, **more: Column) -> DataFrame:
    """Rows (id, codes, ...) of all usable vectors; of rows that share an id, the one with the smallest vector."""
    own = rows.select(F.col(id_col).cast("long").alias("id"), whole(F.col(vector_col), scale).alias("codes"),
                      *(c.alias(name) for name, c in more.items())).dropna()
    return materialize(own.groupBy("id").agg(F.min(F.struct("codes", *more)).alias("v")).select("id", "v.*"), "vectors")


def meet(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], columns: list[str]) -> DataFrame:
    """``search(block of queries, tile of rows)`` for every block and tile; each pair is one task's work.

    All ``columns`` of the result are whole numbers.
    """
    ship_package(rows.sparkSession)

    def both(asked: pa.Table, held: pa.Table) -> pa.Table:
        if asked.num_rows and held.num_rows:
            return search(asked, held)
        return pa.table({c: pa.array([], pa.int64()) for c in columns})

    blocks, tiles = (max(math.ceil(df.count() / size), 1) for df, size in ((queries, BLOCK_ROWS), (rows, TILE_ROWS)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("block", part(blocks)).withColumn("tile", each(tiles))
    # New names for equal columns: both sides may come from the same table.
    right = rows.toDF(*rows.columns).withColumn("tile", part(tiles)).withColumn("block", each(blocks))
    return left.groupBy("block", "tile").cogroup(right.groupBy("block", "tile")) \
        .applyInArrow(both, ", ".join(f"{c} long" for c in columns))


def matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Columns of vectors as matrices of equal width, zeros filling short vectors.

    Their inner products are exact: in floating point where that has enough digits, else in 64-bit integers.
    """
    lists = [c.combine_chunks() for c in columns]
    sizes = [x.value_lengths().to_numpy(zero_copy_only=False) for x in lists]
    flat = [x.flatten().to_numpy() for x in lists]
    width = max(int(s.max(initial=0)) for s in sizes)
    peak = math.prod(int(np.abs(x).max(initial=0)) for x in flat)
    out = []
    for values, size in zip(flat, sizes):
        dense = np.zeros((len(size), width), "f8" if width * peak < 2**53 else "i8")
        row = np.repeat(np.arange(len(size)), size)
        dense[row, np.arange(len(values)) - np.repeat(np.cumsum(size) - size, size)] = values
        out.append(dense)
    return out
