"""The ledger as a Parquet table partitioned by run, with idempotent run writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_run(rows: DataFrame, path: str, run_id: str) -> None:
    """Write ``rows`` as the whole content of run ``run_id`` in the ledger at ``path``.

    The table is partitioned by ``run_id`` and written with dynamic partition overwrite, so
    writing the same run again replaces only that run's partition (the rerun changes nothing)
    and every other run stays untouched.  Readers should ignore runs that are still being
    written; Parquet offers no multi-writer transactions, so one writer per run is assumed.
    """
    (rows.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
