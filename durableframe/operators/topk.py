"""Top-k rows per group without ranking a whole hot group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_per_group(df: DataFrame, group: str, order: list[str], k: Column, rank_col: str = "rank",
                    salts: int = 64) -> DataFrame:
    """The ``k`` first rows of each group by ``order`` (ascending, unique), with their 1-based rank.

    Stage one ranks within ``(group, salt)`` buckets and keeps each bucket's first ``k`` rows;
    stage two ranks the survivors of a group, at most ``k * salts`` rows.  ``k`` is a Column,
    so each group may have its own limit.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(salts))
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    final = Window.partitionBy(group).orderBy(*order)
    return (df.withColumn("_k", k).withColumn("_salt", salt)
            .withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= F.col("_k"))
            .withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= F.col("_k"))
            .drop("_salt", "_r", "_k"))
