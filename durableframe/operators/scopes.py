"""Ledger rows of scopes and of the steps inside them, under IDs that depend only on their place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..sources.ledger_sink import write_run
from ..sources.tables import is_directory

OPERATION = ["op_id", "parent_id", "name", "sub_type", "status"]


def child_id(context: Column | None, n: Column) -> Column:
    """ID of the n-th operation (from 1) of a context, or of the execution itself."""
    number = n.cast("string")
    return F.sha2(number if context is None else F.concat(context, F.lit("-"), number), 256)


def scope_operations(rows: DataFrame, keys: list[str], scope: Column, context: Column, name: Column, sub_type: str,
                     steps: list[str], outcome: str = "scope", flat: bool = False) -> DataFrame:
    """The operations of one scope per row: (keys, op_id, parent_id, name, sub_type, status).

    ``scope`` is the ID of the scope and ``context`` that of the operation around it.  The scope's row is followed by a
    row for each step that ran; ``outcome`` is a struct with ``status`` and ``steps_run``, as ``run_scope`` makes it.  A
    ``flat`` scope has no row of its own.  Its steps keep their IDs, and the operation around it is their parent.
    """
    ran, status = F.col(f"{outcome}.steps_run"), F.col(f"{outcome}.status")
    fields = lambda *values: F.struct(*(F.lit(v).alias(n) if isinstance(v, str) else v.alias(n) for n, v in zip(OPERATION, values)))
    own = fields(scope, context, name, sub_type, status)
    inner = F.transform(F.sequence(F.lit(1), ran), lambda n: fields(
        child_id(scope, n), context if flat else scope, F.element_at(F.array(*map(F.lit, steps)), n), "Step",
        F.when(n == ran, status).otherwise("SUCCEEDED")))
    return rows.select(*keys, F.explode(inner if flat else F.concat(F.array(own), inner)).alias("op")).select(*keys, "op.*")


def append_operations(rows: DataFrame, ledger: str, run_id: str, keys: list[str]) -> DataFrame:
    """Add the operations that a ledger lacks as a new run, and return the whole ledger."""
    spark = rows.sparkSession
    if is_directory(spark, ledger):
        rows = rows.join(spark.read.schema(rows.schema).parquet(ledger).select(*keys), keys, "left_anti")
    write_run(rows, ledger, run_id)
    return spark.read.schema(rows.schema).parquet(ledger)
