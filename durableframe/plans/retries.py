"""Retry jobs: retry queues from recorded failures, round-by-round re-runs, crash recovery."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import add_seconds
from ..operators import retry
from ..session import scratch_path
from ..sources.tables import read_table


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger updates, one row per seq (repeated rows are identical copies)."""
    return read_table(spark, folder, "op_updates").dropDuplicates(["seq"])


def _op_key() -> F.Column:
    return F.concat(F.col("execution_id"), F.lit("/"), F.col("op_id"))


def plan_retries(spark: SparkSession, folder: str, policy: retry.RetryPolicy = retry.DEFAULT) -> DataFrame:
    """Split recorded step failures (RETRY and FAIL updates) into a retry queue and dead letters."""
    failures = _updates(spark, folder).filter(
        (F.col("type") == "STEP") & F.col("action").isin("RETRY", "FAIL"))
    failures = failures.select("execution_id", "op_id", "seq", "attempt", "ts")
    planned = retry.plan_retries(failures, policy, _op_key(), F.col("attempt"), F.col("ts"))
    return planned.select("execution_id", "op_id", "seq",
                          F.coalesce(F.col("attempt"), F.lit(1)).cast("int").alias("attempt"),
                          "route", "delay_s", "next_attempt", "next_attempt_at")


def retry_queue_forecast(spark: SparkSession, folder: str, policy: retry.RetryPolicy = retry.DEFAULT) -> DataFrame:
    """Retries falling due per minute, to size the workers that drain the retry queue.

    One row per UTC minute in which at least one planned retry is due: how many retries,
    how many distinct executions they belong to, and the largest attempt number among them.
    """
    planned = plan_retries(spark, folder, policy).filter(F.col("route") == "RETRY")
    minute = F.timestamp_micros(F.floor(F.unix_micros("next_attempt_at") / F.lit(60_000_000)) * F.lit(60_000_000))
    return planned.groupBy(minute.alias("minute")).agg(
        F.count(F.lit(1)).alias("retries"), F.countDistinct("execution_id").alias("executions"),
        F.max("next_attempt").alias("max_attempt"))


def plan_retries_job(spark: SparkSession, folder: str, out: str) -> dict:
    """Write the retry queue and the dead letters as two tables under ``out``."""
    planned = plan_retries(spark, folder)
    paths = {"retry_queue": f"{out.rstrip('/')}/retry_queue", "dead_letters": f"{out.rstrip('/')}/dead_letters"}
    planned.filter(F.col("route") == "RETRY").write.mode("overwrite").parquet(paths["retry_queue"])
    planned.filter(F.col("route") == "DEAD_LETTER").write.mode("overwrite").parquet(paths["dead_letters"])
    return paths


def item_key() -> F.Column:
    """Key of a batch item: batch_id, a colon and idx."""
    return F.concat(F.col("batch_id").cast("string"), F.lit(":"), F.col("idx").cast("string"))


def stand_in_fails(key: F.Column, attempt: F.Column) -> F.Column:
    """Deterministic stand-in for a flaky call: attempt n of key k fails when the first hex digit of
    sha256(k:n) is a decimal digit."""
    digest = F.sha2(F.concat(key, F.lit(":"), attempt.cast("string")), 256)
    return F.substring(digest, 1, 1).rlike("^[0-9]$")


def retry_with_policy(spark: SparkSession, folder: str, policy: retry.RetryPolicy = retry.DEFAULT,
                      store: str | None = None) -> DataFrame:
    """Re-run only failed items, round after round, until each succeeds or exhausts ``policy``.

    Each round's outcomes are persisted under ``store`` (default: a new folder under the
    session's checkpoint folder) before the next round reads the failed rows back.
    """
    rows = read_table(spark, folder, "work_items").select("batch_id", "idx").dropDuplicates()
    store = store or scratch_path(spark, "retry-rounds")
    return retry.run_with_retry(spark, rows, item_key(), lambda n: stand_in_fails(F.col("_key"), n),
                                policy, store)


class TransientError(Exception):
    """A call that may well succeed at once."""


class ThrottledError(Exception):
    """A call that was refused for now."""


class InvalidItemError(Exception):
    """An item that no call can process."""


def call_service(row: dict, attempt: int) -> None:
    """Stand-in for a caller's code: the first hex digit of sha256(batch:idx:attempt) decides how the call ends."""
    digit = int(hashlib.sha256(f"{row['batch_id']}:{row['idx']}:{attempt}".encode()).hexdigest()[0], 16)
    if digit < 10:
        raise TransientError if digit < 6 else ThrottledError if digit < 9 else InvalidItemError


def delay_by_error(error_type: F.Column, attempt: F.Column, policy: retry.RetryPolicy = retry.DEFAULT) -> F.Column:
    """Transient errors are tried again after a second, twice; throttled calls under ``policy``; all else is final."""
    throttled = (error_type == "ThrottledError") & ~policy.exhausted(attempt)
    return F.when((error_type == "TransientError") & (attempt < 3), F.lit(1).cast("long")) \
        .when(throttled, policy.delay(item_key(), attempt))


def retry_by_error(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run Python code on every item, and let a policy that sees the error decide about retries."""
    rows = read_table(spark, folder, "work_items").select("batch_id", "idx").dropDuplicates()
    done = retry.retry_callable(rows, call_service, delay_by_error, store or scratch_path(spark, "call-rounds"))
    return done.select("batch_id", "idx", "outcome.status", "attempts", "outcome.error_type", "total_backoff_s")


BLOCK_STEPS = ("reserve", "charge", "confirm")


def retry_block(spark: SparkSession, folder: str, policy: retry.RetryPolicy = retry.DEFAULT, store: str | None = None) -> DataFrame:
    """Run three steps per item as one block, and retry the whole block when any of them fails.

    The steps are deterministic stand-ins for flaky calls: step s of attempt n fails for key k when the first hex digit
    of sha256(k:n:s) is 0 to 4.
    """
    rows = read_table(spark, folder, "work_items").select("batch_id", "idx").dropDuplicates()
    store = store or scratch_path(spark, "block-rounds")

    def run(df: DataFrame) -> DataFrame:
        fails = [F.sha2(F.concat_ws(":", "_key", F.col("attempt").cast("string"), F.lit(s)), 256).rlike("^[0-4]") for s in BLOCK_STEPS]
        failed, steps = F.lit(None).cast("string"), F.lit(len(BLOCK_STEPS))
        for i in reversed(range(len(BLOCK_STEPS))):
            failed, steps = F.when(fails[i], BLOCK_STEPS[i]).otherwise(failed), F.when(fails[i], i + 1).otherwise(steps)
        return df.withColumn("outcome", F.struct(failed.alias("failed_step"), steps.alias("steps"))).withColumn(
            "outcome", F.col("outcome").withField("status", F.when(F.col("outcome.failed_step").isNull(), "SUCCEEDED").otherwise("FAILED")))

    final = retry.retry_block(spark, rows, item_key(), run, policy, store)
    steps = spark.read.parquet(store).groupBy("batch_id", "idx").agg(F.sum("outcome.steps").cast("int").alias("steps_run"))
    return final.join(steps, ["batch_id", "idx"]).select(
        "batch_id", "idx", "outcome.status", "attempts", "outcome.failed_step", "steps_run", "total_backoff_s")


def recover_interrupted(spark: SparkSession, folder: str, policy: retry.RetryPolicy = retry.DEFAULT) -> DataFrame:
    """Steps a crashed run left STARTED: under at-most-once, fail that attempt and ask the policy."""
    latest = (_updates(spark, folder).groupBy("execution_id", "op_id")
              .agg(F.max_by(F.struct("type", "action", "attempt", "ts", "run_id"), F.col("seq")).alias("u")))
    started = latest.filter((F.col("u.type") == "STEP") & (F.col("u.action") == "START"))
    n = F.coalesce(F.col("u.attempt"), F.lit(1))
    dead = policy.exhausted(n)
    delay = policy.delay(_op_key(), n)
    return started.select(
        "execution_id", "op_id", F.col("u.run_id").alias("interrupted_run"), n.cast("int").alias("attempt"),
        F.when(dead, F.lit("FAIL")).otherwise(F.lit("RETRY")).alias("decision"),
        F.lit("StepInterruptedException").alias("error_type"),
        F.when(~dead, n + 1).cast("int").alias("next_attempt"),
        F.when(~dead, add_seconds(F.col("u.ts"), delay)).alias("next_attempt_at"))


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
def _delay_sql(key: str, n: str) -> str:
    u = f"(('0x' || substr(sha256('0:' || {key} || ':' || ({n})::varchar), 1, 8))::ubigint / 4294967296.0)"
    return f"greatest(1, floor({u} * least(5 * pow(2, ({n}) - 1), 60) + 0.5))::bigint"


PLAN_RETRIES_SQL = """
with f as (select distinct on (seq) execution_id, op_id, seq, coalesce(attempt, 1) n, ts from op_updates
           where type = 'STEP' and action in ('RETRY', 'FAIL'))
select execution_id, op_id, seq, n::int attempt, case when n >= 6 then 'DEAD_LETTER' else 'RETRY' end route,
  case when n < 6 then """ + _delay_sql("execution_id || '/' || op_id", "n") + """ end delay_s,
  case when n < 6 then n + 1 end::int next_attempt,
  case when n < 6 then ts + to_seconds(""" + _delay_sql("execution_id || '/' || op_id", "n") + """) end next_attempt_at
from f
"""

RETRY_QUEUE_FORECAST_SQL = """
with p as (""" + PLAN_RETRIES_SQL + """)
select make_timestamptz((epoch_us(next_attempt_at) // 60000000) * 60000000) as "minute", count(*) retries,
  count(distinct execution_id) executions, max(next_attempt) max_attempt
from p where route = 'RETRY' group by all
"""

RECOVER_INTERRUPTED_SQL = """
with u as (select distinct on (seq) * from op_updates),
l as (select execution_id, op_id, first(struct_pack(type := type, action := action, n := coalesce(attempt, 1),
        ts := ts, run_id := run_id) order by seq desc) x from u group by all)
select execution_id, op_id, x.run_id interrupted_run, x.n::int attempt,
  case when x.n >= 6 then 'FAIL' else 'RETRY' end decision, 'StepInterruptedException' error_type,
  case when x.n < 6 then x.n + 1 end::int next_attempt,
  case when x.n < 6 then x.ts + to_seconds(""" + _delay_sql("execution_id || '/' || op_id", "x.n") + """) end
    next_attempt_at
from l where x.type = 'STEP' and x.action = 'START'
"""

RETRY_WITH_POLICY_SQL = """
with k as (select distinct batch_id, idx, batch_id::varchar || ':' || idx::varchar k from work_items),
a as (select *, list_filter(range(1, 7), lambda n: not regexp_full_match(substr(sha256(k || ':' || n::varchar), 1, 1),
        '[0-9]'))[1] ok_at from k),
b as (select *, coalesce(ok_at, 6) attempts from a)
select batch_id, idx, case when ok_at is null then 'FAILED' else 'SUCCEEDED' end status, attempts::int attempts,
  coalesce(list_sum(list_transform(range(1, attempts), lambda n: """ + _delay_sql("k", "n") + """)), 0)::bigint
    total_backoff_s
from b
"""

RETRY_BY_ERROR_SQL = """
with recursive r as (
  select distinct batch_id, idx, batch_id::varchar || ':' || idx::varchar k, 0 n, 0::bigint waited, null::varchar error, 0::bigint wait from work_items
  union all
  select batch_id, idx, k, n, waited, error,
    case when error = 'TransientError' and n < 3 then 1 when error = 'ThrottledError' and n < 6 then """ + _delay_sql("k", "n") + """ end
  from (select batch_id, idx, k, n + 1 n, waited + wait waited,
          case when strpos('012345', d) > 0 then 'TransientError' when strpos('678', d) > 0 then 'ThrottledError' when d = '9' then 'InvalidItemError' end error
        from (select *, substr(sha256(k || ':' || (n + 1)::varchar), 1, 1) d from r where wait is not null)))
select batch_id, idx, case when error is null then 'SUCCEEDED' else 'FAILED' end status, n::int attempts, error error_type, waited total_backoff_s
from r where wait is null
"""
