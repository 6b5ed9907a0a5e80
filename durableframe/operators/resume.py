"""Incremental runs over a growing input table, with a ledger of the attempts made so far."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..functions import add_seconds
from ..sources.ledger_sink import write_run
from ..sources.tables import is_directory
from .retry import RetryPolicy


def read_runs(spark: SparkSession, ledger: str, keys: T.StructType) -> DataFrame:
    """All attempts in a ledger; none where it does not exist yet."""
    fields = "attempt int, status string, ran_at timestamp, due_at timestamp, run_id string"
    schema = T.StructType([*keys, *T.StructType.fromDDL(fields)])
    return spark.read.schema(schema).parquet(ledger) if is_directory(spark, ledger) else spark.createDataFrame([], schema)


def run_new(inputs: DataFrame, ledger: str, run_id: str, at: Column, key: Column,
            fails: Callable[[Column, Column], Column], policy: RetryPolicy) -> None:
    """Make one attempt for every input that needs one at time ``at``, and append the outcomes to the ledger.

    All columns of ``inputs`` together identify an input.  Inputs that the ledger lacks get attempt 1.  Those whose last
    attempt failed get the next one once its delay has passed.  Inputs that succeeded or used up their attempts are not
    run again.  ``fails(key, attempt)`` tells whether an attempt fails.

    Only earlier runs are looked at, so repeating a run writes the same rows again.
    """
    names = inputs.columns
    done = read_runs(inputs.sparkSession, ledger, inputs.schema).filter(F.col("ran_at") < at) \
        .groupBy(*names).agg(F.max_by(F.struct("attempt", "due_at"), "attempt").alias("last"))
    due = F.col("last").isNull() | (F.col("last.due_at") <= at)
    attempt = F.coalesce(F.col("last.attempt"), F.lit(0)) + 1
    ran = inputs.join(done, names, "left").filter(due).select(*names, attempt.cast("int").alias("attempt")) \
        .withColumn("failed", F.coalesce(fails(key, F.col("attempt")), F.lit(True)))
    again = F.col("failed") & ~policy.exhausted(F.col("attempt"))
    outcomes = ran.select(*names, "attempt", F.when(F.col("failed"), "FAILED").otherwise("SUCCEEDED").alias("status"),
                          at.alias("ran_at"), F.when(again, add_seconds(at, policy.delay(key, F.col("attempt")))).alias("due_at"))
    write_run(outcomes, ledger, run_id)


def progress(runs: DataFrame, keys: list[str]) -> DataFrame:
    """How far every input of a ledger is: SUCCEEDED, FAILED for good, or PENDING while a retry is to come."""
    last = F.max_by(F.struct("attempt", "status", "due_at"), "attempt").alias("last")
    status = F.when(F.col("last.due_at").isNotNull(), "PENDING").otherwise(F.col("last.status"))
    return runs.groupBy(*keys).agg(last, F.min("ran_at").alias("first_run_at"), F.max("ran_at").alias("last_run_at")) \
        .select(*keys, status.alias("status"), F.col("last.attempt").alias("attempts"), "first_run_at", "last_run_at")
