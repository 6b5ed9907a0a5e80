"""Retry policies as Column expressions, retry queues and round-by-round re-execution."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import add_seconds, hash_unit
from .steps import apply_callable


@dataclass(frozen=True)
class RetryPolicy:
    """When and after how long a failed attempt is tried again.

    ``kind`` is ``exponential`` (``initial * rate^(n-1)`` capped at ``cap``), ``linear``
    (``initial + increment * (n-1)``), ``capped_linear`` (linear, capped), ``fixed`` (``initial``)
    or ``none`` (never retry).  Jitter NONE, FULL (``u * d``) or HALF (``d/2 + u * d/2``) uses
    ``u`` = first 8 hex digits of sha256(``seed:key:n``) / 2^32, so a task retry recomputes the
    same delay.  Jittered delays are rounded half up and never below one second.
    """

    max_attempts: int = 6
    kind: str = "exponential"
    initial: float = 5.0
    rate: float = 2.0
    cap: float = 60.0
    increment: float = 0.0
    jitter: str = "FULL"
    seed: str = "0"

    def base_delay(self, attempt: Column) -> Column:
        n = attempt.cast("double")
        if self.kind == "exponential":
            return F.least(F.lit(self.initial) * F.pow(F.lit(self.rate), n - 1), F.lit(self.cap))
        if self.kind == "linear":
            return F.lit(self.initial) + F.lit(self.increment) * (n - 1)
        if self.kind == "capped_linear":
            return F.least(F.lit(self.initial) + F.lit(self.increment) * (n - 1), F.lit(self.cap))
        if self.kind == "fixed":
            return F.lit(float(self.initial))
        raise ValueError(f"policy kind {self.kind} has no delay")

    def delay(self, key: Column, attempt: Column) -> Column:
        """Whole seconds to wait after failed attempt ``attempt`` of ``key``; null when nothing is retried."""
        if self.kind == "none":
            return F.lit(None).cast("long")
        base = self.base_delay(attempt)
        if self.kind == "linear" or self.kind == "fixed" or self.jitter == "NONE":
            if self.kind == "capped_linear" or self.kind == "exponential":
                return F.greatest(F.lit(1), F.floor(base + F.lit(0.5))).cast("long")
            return F.floor(base + F.lit(0.5)).cast("long")
        u = hash_unit(F.concat(F.lit(f"{self.seed}:"), key, F.lit(":"), attempt.cast("string")))
        jittered = u * base if self.jitter == "FULL" else base / 2 + u * base / 2
        return F.greatest(F.lit(1), F.floor(jittered + F.lit(0.5))).cast("long")

    def exhausted(self, attempt: Column) -> Column:
        """True when a failure at ``attempt`` is final."""
        if self.kind == "none":
            return F.lit(True)
        return attempt >= F.lit(self.max_attempts)


DEFAULT = RetryPolicy()
LINEAR = RetryPolicy(kind="linear", initial=1.0, increment=1.0, jitter="NONE")
NO_RETRY = RetryPolicy(max_attempts=1, kind="none")


def plan_retries(failures: DataFrame, policy: RetryPolicy, key: Column, attempt: Column, ts: Column,
                 retryable: Column | None = None) -> DataFrame:
    """Route each failure to RETRY (with delay and next attempt time) or DEAD_LETTER.

    ``retryable`` (default: every error) lets a caller send some errors straight to dead letters.
    """
    n = F.coalesce(attempt, F.lit(1))
    dead = policy.exhausted(n)
    if retryable is not None:
        dead = dead | ~F.coalesce(retryable, F.lit(False))
    delay = F.when(~dead, policy.delay(key, n))
    return failures.select(
        "*",
        F.when(dead, F.lit("DEAD_LETTER")).otherwise(F.lit("RETRY")).alias("route"),
        delay.alias("delay_s"),
        F.when(~dead, n + 1).cast("int").alias("next_attempt"),
        F.when(~dead, add_seconds(ts, delay)).alias("next_attempt_at"))


def run_with_retry(spark: SparkSession, rows: DataFrame, key: Column, fails: Callable[[Column], Column],
                   policy: RetryPolicy, store: str) -> DataFrame:
    """Run attempts round by round, re-running only rows whose last attempt failed.

    ``fails(attempt)`` is the step's failure test for one attempt as a Column.  Each round's
    outcomes are written to ``store/attempt=<n>`` before the next round starts, and the next
    round reads its input back from there, so a lost executor or a restarted driver never
    re-runs a finished round and the plan of round ``n`` does not carry the lineage of the
    rounds before it.  Returns one row per input row with ``status``, ``attempts`` and
    ``total_backoff_s``.
    """
    base = rows.select("*", key.alias("_key"))
    current = base.select("*", F.lit(0).cast("long").alias("_backoff"))
    for n in range(1, policy.max_attempts + 1):
        attempt = F.lit(n)
        failed = F.coalesce(fails(attempt), F.lit(True))
        last = policy.exhausted(attempt)
        round_out = current.select(
            "*", F.lit(n).alias("_attempt"),
            F.when(failed, F.lit("FAILED")).otherwise(F.lit("SUCCEEDED")).alias("_status"),
            F.when(failed & ~last, policy.delay(F.col("_key"), attempt)).otherwise(F.lit(0)).alias("_delay"))
        path = f"{store}/attempt={n}"
        round_out.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        if n == policy.max_attempts:
            break
        current = (written.filter(F.col("_status") == "FAILED")
                   .select(*[c for c in base.columns], (F.col("_backoff") + F.col("_delay")).alias("_backoff")))
    outcomes = spark.read.parquet(store)
    final = outcomes.filter((F.col("_status") == "SUCCEEDED") | (F.col("_attempt") == policy.max_attempts))
    return final.select(
        *[c for c in rows.columns], F.col("_status").alias("status"),
        F.col("_attempt").cast("int").alias("attempts"),
        (F.col("_backoff") + F.when(F.col("_status") == "FAILED", F.col("_delay")).otherwise(F.lit(0)))
        .cast("long").alias("total_backoff_s"))


def retry_block(spark: SparkSession, rows: DataFrame, key: Column, transform: Callable[[DataFrame], DataFrame],
                policy: RetryPolicy, store: str) -> DataFrame:
    """Retry a multi-step ``transform`` from its start for the rows that failed anywhere in it.

    ``transform(df)`` receives the rows still to run plus an ``attempt`` column and must return
    them with an ``outcome`` struct (``status``, ``result``, ``error_type``).  After each round
    the outcomes are written to ``store/attempt=<n>``; rows whose block failed run the whole
    transform again after the policy's delay (a zero delay counts as one second), until they
    succeed or the policy is exhausted.  Returns one row per input row with the final outcome,
    ``attempts`` and ``total_backoff_s``.
    """
    base = rows.select("*", key.alias("_key"))
    current = base.select("*", F.lit(0).cast("long").alias("_backoff"))
    for n in range(1, policy.max_attempts + 1):
        ran = transform(current.withColumn("attempt", F.lit(n)))
        failed = F.coalesce(F.col("outcome.status") != "SUCCEEDED", F.lit(True))
        last = policy.exhausted(F.lit(n))
        delay = F.greatest(F.lit(1).cast("long"), policy.delay(F.col("_key"), F.lit(n)))
        out = ran.select("*", F.when(failed & ~last, delay).otherwise(F.lit(0)).cast("long").alias("_delay"))
        path = f"{store}/attempt={n}"
        out.write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path)
        if n == policy.max_attempts:
            break
        current = (written.filter(F.coalesce(F.col("outcome.status") != "SUCCEEDED", F.lit(True)))
                   .select(*base.columns, (F.col("_backoff") + F.col("_delay")).alias("_backoff")))
    outcomes = spark.read.parquet(store)
    final = outcomes.filter((F.col("outcome.status") == "SUCCEEDED") | (F.col("attempt") == policy.max_attempts))
    return final.select(*rows.columns, "outcome", F.col("attempt").cast("int").alias("attempts"),
                        (F.col("_backoff") + F.col("_delay")).cast("long").alias("total_backoff_s"))


def retry_callable(rows: DataFrame, call: Callable[[dict, int], object], delay: Callable[[Column, Column], Column],
                   store: str, max_rounds: int = 1000) -> DataFrame:
    """Run Python code on every row, and again where the caller's policy grants it.

    ``call(row, attempt)`` gets each row as a dict; an exception is the row's own failure.  ``delay(error_type, attempt)``
    looks at the exception's class name and the attempt, and gives the seconds to wait before the next attempt, or null
    when the failure is final.  Each round is written to ``store/attempt=<n>`` before the next one starts, and only rows
    with a granted retry are in it.

    Returns the rows with ``outcome``, ``attempts`` and ``total_backoff_s``.
    """
    spark, columns = rows.sparkSession, rows.columns
    current = rows.withColumn("_waited", F.lit(0).cast("long"))
    for n in range(1, max_rounds + 1):
        wait = F.when(F.col("outcome.status") == "FAILED", delay(F.col("outcome.error_type"), F.lit(n)))
        apply_callable(current, call, n).withColumn("_wait", wait.cast("long")).write.mode("overwrite").parquet(f"{store}/attempt={n}")
        again = spark.read.parquet(f"{store}/attempt={n}").filter("_wait is not null")
        if again.isEmpty():
            done = spark.read.option("basePath", store).parquet(*(f"{store}/attempt={i}" for i in range(1, n + 1)))
            return done.filter("_wait is null").select(*columns, "outcome", F.col("attempt").cast("int").alias("attempts"),
                                                       F.col("_waited").alias("total_backoff_s"))
        current = again.select(*columns, (F.col("_waited") + F.col("_wait")).alias("_waited"))
    raise RuntimeError(f"the policy still grants retries after {max_rounds} attempts")
