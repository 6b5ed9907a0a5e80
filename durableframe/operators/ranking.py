"""Positions within groups that may be huge, without ranking a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def position_in_group(df: DataFrame, group: list[str], order: list[str], chunk: Column,
                      out: str = "position") -> DataFrame:
    """1-based position of each row in its group by ``order`` (ascending, unique within a group).

    ``chunk`` is a coarse, order-preserving key (for example ``event_id div 4096``).  Rows are
    counted per ``(group, chunk)``; a window over those counts gives each chunk its offset, and
    a row's position is its offset plus its rank inside the chunk.  No task ever ranks more
    than one chunk of one group, however large the group is.  Null group values form one group.
    """
    keys = [F.coalesce(F.col(g).cast("string"), F.lit("\u0000")).alias(f"_g{i}") for i, g in enumerate(group)]
    gk = [f"_g{i}" for i in range(len(group))]
    base = df.select("*", *keys, chunk.cast("long").alias("_chunk"))
    counts = base.groupBy(*gk, "_chunk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*gk).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*gk, "_chunk", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*gk, "_chunk").orderBy(*order)
    return (base.join(offsets, gk + ["_chunk"], "inner")
            .withColumn(out, (F.col("_off") + F.row_number().over(inner)).cast("int"))
            .drop(*gk, "_chunk", "_off"))


def assign_operation_ids(calls: DataFrame, order: list[str], execution: str = "execution_id",
                         parent: str = "parent_id", chunk: Column | None = None, out: str = "op_id") -> DataFrame:
    """Stable hierarchical IDs for a table of calls, so reruns join to the ledger.

    The n-th call (1-based, by ``order``) under a parent gets the lower-case hex SHA-256 of
    ``parent "-" n``; at the root (null parent) of the decimal text ``n``.  IDs repeat across
    executions, so join on ``(execution_id, op_id)``.  Positions come from
    :func:`position_in_group`; ``chunk`` defaults to the first order column divided by 4096.
    """
    chunk = chunk if chunk is not None else F.floor(F.col(order[0]) / F.lit(4096))
    ranked = position_in_group(calls, [execution, parent], order, chunk, out="position")
    n = F.col("position").cast("string")
    return ranked.withColumn(out, F.sha2(F.when(F.col(parent).isNull(), n)
                                         .otherwise(F.concat(F.col(parent), F.lit("-"), n)), 256))
