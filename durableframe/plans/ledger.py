"""Jobs over the checkpoint update ledger: current state, drift, change feed, resume, runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import action_status, add_seconds, utc_ts
from ..operators import ledger as L
from ..session import scratch_path
from ..sources.ledger_sink import write_run
from ..sources.tables import read_table


def updates(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger updates, one row per seq (repeated rows are identical copies).

    Copies share their operation, so rows are dealt by operation once, for this step and the folds after it.
    """
    return (read_table(spark, folder, "op_updates").repartition("execution_id", "op_id")
            .dropDuplicates(["execution_id", "op_id", "seq"]))


def current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger folded into one current row per operation (see ``operators.ledger``)."""
    # max_by/min_by/count are insensitive to identical copies except the counts, so dedupe first.
    return L.current_state(updates(spark, folder))


def current_state_job(spark: SparkSession, folder: str, out: str) -> str:
    """Write the current-state table, bucketed by execution for later joins on it."""
    current_state(spark, folder).repartition("execution_id").write.mode("overwrite").parquet(out)
    return out


def detect_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Operations redeclared with another type, name or subtype in an execution's latest run."""
    return L.detect_drift(updates(spark, folder))


def status_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change feed: each update that creates an operation or changes its status."""
    return L.status_changes(updates(spark, folder))


def ledger_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: what it started, finished, retried and left open (crashed runs leave STARTED steps)."""
    return L.run_summary(updates(spark, folder))


def resume_decisions(ledger: DataFrame, at) -> DataFrame:
    """Decide per recorded step at time ``at``: REUSE a stored outcome, RUN a due retry, WAIT, or
    RERUN an attempt a crashed run left STARTED (at-least-once)."""
    seen = ledger.filter(F.col("ts") <= at)
    latest = seen.groupBy("execution_id", "op_id").agg(
        F.max_by(F.struct("type", "name", "action", "ts", "delay_s"), F.col("seq")).alias("u"),
        F.count_if(F.col("action") == "RETRY").alias("retries"))
    steps = latest.filter(F.col("u.type") == "STEP")
    status = action_status(F.col("u.action"))
    due = F.when(status == "PENDING", add_seconds(F.col("u.ts"), F.col("u.delay_s")))
    decision = (F.when(status.isin("SUCCEEDED", "FAILED", "CANCELLED"), F.lit("REUSE"))
                .when(status == "PENDING", F.when(due <= at, F.lit("RUN")).otherwise(F.lit("WAIT")))
                .when(status == "STARTED", F.lit("RERUN")))
    return steps.select(
        "execution_id", "op_id", F.col("u.name").alias("name"), status.alias("status"),
        decision.alias("decision"),
        F.when(decision != "REUSE", F.col("retries") + 1).cast("int").alias("next_attempt"),
        due.alias("due_at"))


def resume_from_ledger(spark: SparkSession, folder: str, as_of: str = "2026-03-20 00:00:00") -> DataFrame:
    """For a rerun at ``as_of``: reuse, run now, rerun or keep waiting, for every recorded step."""
    at = utc_ts(as_of)
    # Copies of one seq are identical, so filtering before de-duplication is equivalent and lets
    # the time bound reach the Parquet scan.
    seen = read_table(spark, folder, "op_updates").filter(F.col("ts") <= at).dropDuplicates(["seq"])
    return resume_decisions(seen, at)


def resume_job(spark: SparkSession, ledger_path: str, run_id: str, as_of: str, logic) -> DataFrame:
    """Run one incremental pass against a ledger folder and append the new outcomes under ``run_id``.

    Stored successes and failures are reused as they are; only RUN and RERUN steps are handed
    to ``logic`` (a function from the decision rows to outcome update rows with the ledger's
    columns).  A second pass at the same ``as_of`` finds those steps finished and computes
    nothing for them.  Returns the decision table of this pass.
    """
    ledger = spark.read.parquet(ledger_path)
    decisions = resume_decisions(ledger.dropDuplicates(["seq"]), utc_ts(as_of))
    todo = decisions.filter(F.col("decision").isin("RUN", "RERUN"))
    write_run(logic(todo), ledger_path, run_id)
    return decisions


def write_ledger(spark: SparkSession, folder: str, run_id: str = "backfill-2026-03",
                 ledger_path: str | None = None) -> DataFrame:
    """Append finished item outcomes to a ledger as one run's update rows, twice; the second write
    replaces the run's partition, so the ledger holds each outcome once."""
    items = (read_table(spark, folder, "work_items").filter(F.col("outcome").isNotNull())
             .dropDuplicates(["batch_id", "idx"]))
    rows = items.select(
        "batch_id", "idx",
        F.when(F.col("outcome.status") == "SUCCEEDED", F.lit("SUCCEED"))
         .when(F.col("outcome.status") == "FAILED", F.lit("FAIL")).alias("action"),
        F.col("outcome.attempt").alias("attempt"), F.col("outcome.result").alias("payload"),
        F.col("outcome.error.type").alias("error_type"), F.col("finished_at").alias("ts"))
    path = ledger_path or scratch_path(spark, "item-ledger")
    write_run(rows, path, run_id)
    write_run(rows, path, run_id)
    stored = spark.read.parquet(path).filter(F.col("run_id") == run_id)
    return stored.select("run_id", "batch_id", "idx", "action", "attempt", "payload", "error_type", "ts")


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
_DISTINCT_UPDATES = "with u as (select distinct on (seq) * from op_updates)"
_STATUS_OF = ("case {a} when 'START' then 'STARTED' when 'SUCCEED' then 'SUCCEEDED' when 'FAIL' then 'FAILED' "
              "when 'RETRY' then 'PENDING' when 'CANCEL' then 'CANCELLED' end")

CURRENT_STATE_SQL = _DISTINCT_UPDATES + """
select execution_id, op_id,
  first(parent_id order by seq desc) parent_id, first(name order by seq desc) name,
  first(type order by seq desc) type, first(sub_type order by seq desc) sub_type,
  """ + _STATUS_OF.format(a="first(action order by seq desc)") + """ status,
  count(*) filter (where action in ('RETRY', 'FAIL', 'SUCCEED')) attempts,
  first(payload order by seq desc) filter (where payload is not null) payload,
  first(error order by seq desc) error,
  count(*) updates, count(distinct run_id) runs, min(ts) first_ts, first(ts order by seq desc) last_ts
from u group by execution_id, op_id
"""

STATUS_CHANGES_SQL = _DISTINCT_UPDATES + """,
s as (select seq, execution_id, op_id, run_id, ts, """ + _STATUS_OF.format(a="action") + """ status from u),
w as (select *, lag(status) over (partition by execution_id, op_id order by seq) previous_status,
             row_number() over (partition by execution_id, op_id order by seq) rn from s)
select seq, execution_id, op_id, run_id, ts, status, previous_status from w
where rn = 1 or status is distinct from previous_status
"""

DETECT_DRIFT_SQL = _DISTINCT_UPDATES + """,
runs as (select execution_id, run_id, min(seq) s from u group by all),
latest as (select execution_id, first(run_id order by s desc) latest_run from runs group by all),
rec as (select u.execution_id, u.op_id,
               first(struct_pack(type := u.type, name := u.name, sub_type := u.sub_type) order by seq desc) r
        from u join latest l on u.execution_id = l.execution_id and u.run_id <> l.latest_run group by all),
cur as (select u.execution_id, u.op_id, l.latest_run,
               first(struct_pack(type := u.type, name := u.name, sub_type := u.sub_type) order by seq) c
        from u join latest l on u.execution_id = l.execution_id and u.run_id = l.latest_run group by all),
j as (select rec.execution_id, rec.op_id, r, c, latest_run from rec join cur using (execution_id, op_id)
      where r.type is not null),
k as (select *, case when r.type is distinct from c.type then 'TYPE'
                     when r.name is distinct from c.name then 'NAME'
                     when r.sub_type is distinct from c.sub_type then 'SUBTYPE' end kind from j)
select execution_id, op_id, kind,
  case kind when 'TYPE' then r.type when 'NAME' then r.name else r.sub_type end recorded,
  case kind when 'TYPE' then c.type when 'NAME' then c.name else c.sub_type end current,
  latest_run current_run
from k where kind is not null
"""

LEDGER_RUN_SUMMARY_SQL = _DISTINCT_UPDATES + """,
last_per_op as (select run_id, execution_id, op_id, first(action order by seq desc) a from u group by all),
open as (select run_id, count(*) filter (where a = 'START') left_open from last_per_op group by all)
select run_id, first(execution_id order by seq) execution_id, count(*) updates,
  count(*) filter (where action = 'START') starts, count(*) filter (where action = 'SUCCEED') succeeds,
  count(*) filter (where action = 'FAIL') fails, count(*) filter (where action = 'RETRY') retries,
  count(*) filter (where action = 'CANCEL') cancels, any_value(o.left_open) left_open, min(ts) first_ts, max(ts) last_ts
from u left join open o using (run_id) group by run_id
"""

RESUME_FROM_LEDGER_SQL = """
with u as (select distinct on (seq) * from op_updates where ts <= timestamptz '2026-03-20 00:00:00+00'),
c as (select execution_id, op_id, first(type order by seq desc) type, first(name order by seq desc) name,
             first(action order by seq desc) action, first(ts order by seq desc) ts,
             first(delay_s order by seq desc) delay_s, count(*) filter (where action = 'RETRY') retries
      from u group by all),
d as (select *, """ + _STATUS_OF.format(a="action") + """ status,
             case when action = 'RETRY' then ts + to_seconds(delay_s) end due_at from c where type = 'STEP')
select execution_id, op_id, name, status,
  case when status in ('SUCCEEDED', 'FAILED', 'CANCELLED') then 'REUSE'
       when status = 'PENDING' and due_at <= timestamptz '2026-03-20 00:00:00+00' then 'RUN'
       when status = 'PENDING' then 'WAIT' when status = 'STARTED' then 'RERUN' end decision,
  case when status in ('SUCCEEDED', 'FAILED', 'CANCELLED') then null else retries + 1 end::int next_attempt,
  due_at
from d
"""

WRITE_LEDGER_SQL = """
select distinct on (batch_id, idx) 'backfill-2026-03' run_id, batch_id, idx,
  case outcome.status when 'SUCCEEDED' then 'SUCCEED' when 'FAILED' then 'FAIL' end action,
  outcome.attempt attempt, outcome.result payload, outcome.error.type error_type, finished_at ts
from work_items where outcome is not null
"""
