"""Restartable step processing of an item stream with a retry queue and dead letters.

Every micro-batch (``foreachBatch``) runs attempt 1 for keys it has not seen, plus the queued
retries that are due by the stream's clock (the latest enqueue time seen), and writes

* the attempts it made to ``ledger/v=<id>``,
* the retry queue as it stands after the batch to ``queue/v=<id>``,
* exhausted keys to ``dead_letters/v=<id>``,

each to its own folder, and then commits ``<id>``.  Replaying a micro-batch rewrites exactly
its own folders; readers use committed versions only, and a batch reads the queue of the last
committed batch before it.  :func:`drain` runs the remaining queue after the input ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import add_seconds
from ..operators.retry import DEFAULT, RetryPolicy
from ..session import materialize
from ..sources.tables import is_directory

KEY = ["batch_id", "idx"]
VERSION = "v"
#: Micro-batch n writes version n * DRAINS, which leaves room for the drains that follow it.
DRAINS = 1_000_000
OUTCOME_SCHEMA = ("batch_id long, idx int, attempt int, backoff long, at timestamp, status string, delay_s long, "
                  "due_at timestamp")


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one version of a table to its own folder; rewriting a version replaces it exactly
    (an empty version is written as an empty folder)."""
    df.write.mode("overwrite").parquet(f"{path}/{VERSION}={batch_id}")


def _commit(spark: SparkSession, store: str, batch_id: int) -> None:
    """Mark a batch's outputs complete; readers only trust committed versions."""
    spark.createDataFrame([(batch_id,)], "committed long").write.mode("overwrite").parquet(
        f"{store}/commits/{VERSION}={batch_id}")


def _commits(spark: SparkSession, store: str) -> DataFrame:
    """Committed versions; version -1 marks the empty start."""
    if not is_directory(spark, f"{store}/commits"):
        _commit(spark, store, -1)
    return spark.read.schema("committed long").parquet(f"{store}/commits")


def _last(spark: SparkSession, store: str, before: int | None = None) -> int:
    """The last committed version (before a given one), -1 if there is none."""
    commits = _commits(spark, store)
    found = (commits if before is None else commits.filter(F.col("committed") < before)).agg(F.max("committed")).first()[0]
    return -1 if found is None else found


def _read_version(spark: SparkSession, store: str, name: str, before: int, schema: str) -> DataFrame | None:
    """The last committed version of table ``name`` written before version ``before``."""
    version = _last(spark, store, before)
    return None if version < 0 else spark.read.schema(schema).parquet(f"{store}/{name}/{VERSION}={version}")


class StepStream:
    """Stand-in or real step logic ``fails(key, attempt) -> Column`` under a retry policy."""

    def __init__(self, spark: SparkSession, store: str, key: Column, fails, policy: RetryPolicy = DEFAULT):
        self.spark, self.store, self.key, self.fails, self.policy = spark, store.rstrip("/"), key, fails, policy

    def _attempt(self, rows: DataFrame) -> DataFrame:
        """Run attempt ``attempt`` for rows (KEY, attempt, backoff, at)."""
        k = self.key
        n = F.col("attempt")
        failed = F.coalesce(self.fails(k, n), F.lit(True))
        last = self.policy.exhausted(n)
        delay = F.when(failed & ~last, self.policy.delay(k, n)).otherwise(F.lit(0)).cast("long")
        return rows.select(*KEY, "attempt", "backoff", "at",
                           F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCEEDED")).alias("status"),
                           delay.alias("delay_s"),
                           F.when(failed & ~last, add_seconds(F.col("at"), delay)).alias("due_at"))

    def _run(self, work: DataFrame, clock: Column | None) -> DataFrame:
        outcomes, pending = [], work
        for _ in range(self.policy.max_attempts):
            out = materialize(self._attempt(pending), "attempt")
            outcomes.append(out)
            again = F.col("due_at").isNotNull()
            if clock is not None:
                again = again & (F.col("due_at") <= clock)
            pending = out.filter(again).select(*KEY, (F.col("attempt") + 1).alias("attempt"),
                                              (F.col("backoff") + F.col("delay_s")).alias("backoff"),
                                              F.col("due_at").alias("at"))
        result = outcomes[0]
        for o in outcomes[1:]:
            result = result.unionByName(o)
        return result

    def process(self, batch: DataFrame, batch_id: int, clock_value=None) -> None:
        spark = self.spark
        ledger, queue_path, dead = f"{self.store}/ledger", f"{self.store}/queue", f"{self.store}/dead_letters"
        keys = batch.groupBy(*KEY).agg(F.min("enqueued_at").alias("at")) if batch is not None else None
        if clock_value is None and keys is not None:
            clock_value = keys.agg(F.max("at")).first()[0]
            if clock_value is None:
                return
        clock = F.lit(clock_value).cast("timestamp") if clock_value is not None else None
        work = None
        if keys is not None:
            # The stream de-duplicates keys in its state store, so every key arrives here once.
            work = keys.select(*KEY, F.lit(1).alias("attempt"), F.lit(0).cast("long").alias("backoff"), "at")
        queue = _read_version(spark, self.store, "queue", batch_id, OUTCOME_SCHEMA)
        if queue is not None:
            due = queue if clock is None else queue.filter(F.col("due_at") <= clock)
            waiting = None if clock is None else queue.filter(F.col("due_at") > clock)
            retried = due.select(*KEY, (F.col("attempt") + 1).alias("attempt"),
                                 (F.col("backoff") + F.col("delay_s")).alias("backoff"), F.col("due_at").alias("at"))
            work = retried if work is None else work.unionByName(retried)
        else:
            waiting = None
        if work is None:
            return
        outcomes = self._run(work, clock)
        _write(outcomes, ledger, batch_id)
        written = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{ledger}/{VERSION}={batch_id}")
        final = written.groupBy(*KEY).agg(F.max_by(F.struct("*"), "attempt").alias("o")).select("o.*")
        still = final.filter(F.col("due_at").isNotNull())
        new_queue = still if waiting is None else waiting.unionByName(still)
        _write(new_queue, queue_path, batch_id)
        _write(final.filter((F.col("status") == "FAILED") & F.col("due_at").isNull()), dead, batch_id)
        _commit(spark, self.store, batch_id)

    def start(self, items_stream: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the stream over ``items_stream`` (rows with batch_id, idx, enqueued_at).

        Repeated items are dropped with keyed streaming state (kept in the checkpoint), so each
        key is attempted once however often it arrives, also across restarts.
        """
        writer = (items_stream.select(*KEY, "enqueued_at").dropDuplicates(KEY).writeStream
                  .foreachBatch(lambda df, bid: self.process(df, bid * DRAINS))
                  .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def drain(self) -> None:
        """After the input ends, run every queued retry to completion, one round per version."""
        next_id = _last(self.spark, self.store) + 1
        while True:
            queue = _read_version(self.spark, self.store, "queue", next_id, OUTCOME_SCHEMA)
            if queue is None or queue.isEmpty():
                return
            self.process(None, next_id, clock_value=None)
            next_id += 1

    def result(self) -> DataFrame:
        """Final outcome per key: status, attempts and total backoff waited."""
        ledger = (self.spark.read.schema(OUTCOME_SCHEMA + f", {VERSION} long").parquet(f"{self.store}/ledger")
                  .join(_commits(self.spark, self.store).select(F.col("committed").alias(VERSION)), VERSION, "left_semi"))
        per = ledger.groupBy(*KEY).agg(F.max_by(F.struct("status", "attempt", "backoff", "delay_s"), "attempt").alias("o"))
        return per.select(*KEY, F.col("o.status").alias("status"), F.col("o.attempt").cast("int").alias("attempts"),
                          (F.col("o.backoff") + F.col("o.delay_s")).cast("long").alias("total_backoff_s"))
