"""Jobs over callbacks and chained invokes: resolutions, heartbeats, quarantine and outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import seconds_between, utc_date, utc_ts
from ..operators import callbacks as C
from ..operators import history as H
from ..operators.retry import DEFAULT
from ..sources.tables import read_table
from .retries import stand_in_fails

AS_OF = "2026-03-20 00:00:00"


def _inputs(spark: SparkSession, folder: str, as_of: str | None = None):
    """Requests and signals (one per seq).  With ``as_of``, signals after it are dropped before
    de-duplication (copies are identical), so the bound reaches the Parquet scan."""
    requests = read_table(spark, folder, "callback_requests")
    signals = read_table(spark, folder, "callback_signals")
    if as_of is not None:
        signals = signals.filter(F.col("ts") <= utc_ts(as_of))
    return requests, signals.dropDuplicates(["seq"])


def resolve_callbacks(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Resolve every callback request by its first valid signal as of ``as_of``."""
    requests, signals = _inputs(spark, folder, as_of)
    return C.resolve(requests, signals, utc_ts(as_of)).drop("started_at")


def heartbeat_gaps(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """For callbacks with a heartbeat gap: the first silence longer than the gap, and the timeout."""
    requests, signals = _inputs(spark, folder, as_of)
    return C.heartbeat_gaps(requests, signals, utc_ts(as_of))


def ignored_signals(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Signals that cannot change a resolution, with the reason (for quarantine and alerting)."""
    requests, signals = _inputs(spark, folder)
    return C.ignored(requests, signals, utc_ts(as_of))


def ignored_signals_job(spark: SparkSession, folder: str, out: str, as_of: str = AS_OF) -> str:
    """Write the ignored signals, with the full signal rows, to a quarantine table."""
    requests, signals = _inputs(spark, folder)
    flagged = C.ignored(requests, signals, utc_ts(as_of)).select("seq", "reason")
    signals.join(flagged, "seq", "inner").write.mode("overwrite").parquet(out)
    return out


def submit_and_await(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Submit every callback request with retries, then await the answer; submissions are deterministic stand-ins."""
    requests, signals = _inputs(spark, folder, as_of)
    return C.submit_and_await(requests, signals, utc_ts(as_of), DEFAULT, stand_in_fails)


def callback_sla_breaches(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per day and callback name: how many callbacks were resolved, and how many too late for their service level."""
    requests, signals = _inputs(spark, folder, as_of)
    done = C.resolve(requests, signals, utc_ts(as_of)).filter("resolved_at is not null").select("callback_id", "status", "started_at", "resolved_at")
    named = done.join(requests.select("callback_id", "name"), "callback_id").join(read_table(spark, folder, "callback_levels"), "name")
    over = (F.unix_micros("resolved_at") - F.unix_micros("started_at")) / 1e6 - F.col("limit_s")
    return named.withColumn("over", F.when(over > 0, over)).groupBy(utc_date(F.col("resolved_at")).alias("day"), "name", "limit_s").agg(
        F.count("*").alias("resolved"), F.count("over").alias("breaches"),
        F.count_if(F.col("over").isNotNull() & (F.col("status") == "TIMED_OUT")).alias("timed_out"), F.max("over").alias("max_over_s"))


def callback_resolution_report(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    """Per callback name: how requests were resolved and the mean time to resolve."""
    requests, signals = _inputs(spark, folder, as_of)
    res = C.resolve(requests, signals, utc_ts(as_of)).select("callback_id", "status", "resolved_at")
    r = requests.filter(F.col("started_at") <= utc_ts(as_of)).join(res, "callback_id", "inner")
    done = F.col("status").isin("SUCCEEDED", "FAILED")
    return r.groupBy("name").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("status") == s).alias(n) for s, n in
          [("SUCCEEDED", "succeeded"), ("FAILED", "failed"), ("TIMED_OUT", "timed_out"), ("STARTED", "started")]],
        F.avg(F.when(done, seconds_between(F.col("started_at"), F.col("resolved_at")))).alias("mean_resolve_s"))


def wait_for_callback_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every wait-for-callback block: the callback's result unless its submitter failed."""
    ops = H.fold_operations(read_table(spark, folder, "op_history"))
    blocks = ops.filter((F.col("type") == "CONTEXT") & (F.col("sub_type") == "WaitForCallback"))
    children = ops.filter(F.col("parent_id").isNotNull() & F.col("type").isin("CALLBACK", "STEP"))
    kids = children.groupBy("execution_id", F.col("parent_id").alias("op_id")).agg(
        F.min_by(F.struct("status", "result", "callback_id"),
                 F.when(F.col("type") == "CALLBACK", F.col("op_id"))).alias("cb"),
        F.min_by("status", F.when(F.col("type") == "STEP", F.col("op_id"))).alias("submitter"))
    j = blocks.select("execution_id", "op_id", F.col("status").alias("context_status")).join(
        kids, ["execution_id", "op_id"], "left")
    status = (F.when(F.col("submitter") == "FAILED", F.lit("SUBMITTER_FAILED"))
              .otherwise(F.coalesce(F.col("cb.status"), F.lit("STARTED"))))
    return j.select("execution_id", "op_id", F.col("cb.callback_id").alias("callback_id"), status.alias("status"),
                    F.when(status == "SUCCEEDED", F.col("cb.result")).alias("result"), "context_status")


def callee_outcomes(history: DataFrame) -> DataFrame:
    """Per execution in the history: the last execution-end event's status, result and error type."""
    end = F.col("event_type").isin("EXECUTION_SUCCEEDED", "EXECUTION_FAILED", "EXECUTION_TIMED_OUT",
                                   "EXECUTION_STOPPED")
    agg = history.groupBy("execution_id").agg(
        F.max_by(F.struct("event_type", "payload", F.col("error.type").alias("error_type")),
                 F.when(end, F.col("event_id"))).alias("e"))
    status = F.coalesce(F.regexp_replace(F.col("e.event_type"), "^EXECUTION_", ""), F.lit("STARTED"))
    return agg.select(F.col("execution_id").alias("callee_id"), status.alias("callee_status"),
                      F.when(F.col("e.event_type") == "EXECUTION_SUCCEEDED", F.col("e.payload")).alias("callee_result"),
                      F.col("e.error_type").alias("callee_error"))


def match_invocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each chained invoke call matched to the outcome of the execution it started."""
    calls = read_table(spark, folder, "invoke_calls")
    callees = callee_outcomes(read_table(spark, folder, "op_history"))
    j = calls.join(callees, "callee_id", "left")
    status = (F.when(F.col("callee_id").isNull(), F.lit("NOT_STARTED"))
              .when(F.col("callee_status").isNull(), F.lit("NOT_FOUND"))
              .otherwise(F.col("callee_status")))
    return j.select("execution_id", "op_id", "function", "tenant_id", "callee_id", status.alias("status"),
                    F.when(status == "SUCCEEDED", F.col("callee_result")).alias("result"),
                    F.col("callee_error").alias("error_type"))


def invoke_outcome_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per called function and tenant, how chained invokes ended."""
    m = match_invocations(spark, folder)
    labels = [("SUCCEEDED", "succeeded"), ("FAILED", "failed"), ("TIMED_OUT", "timed_out"), ("STOPPED", "stopped"),
              ("STARTED", "started"), ("NOT_STARTED", "not_started"), ("NOT_FOUND", "not_found")]
    return m.groupBy("function", "tenant_id").agg(
        F.count(F.lit(1)).alias("calls"), *[F.count_if(F.col("status") == s).alias(n) for s, n in labels])


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
_CALLEES = """c as (
  select execution_id callee_id,
    coalesce(first(replace(event_type, 'EXECUTION_', '') order by event_id desc) filter (where event_type in
      ('EXECUTION_SUCCEEDED', 'EXECUTION_FAILED', 'EXECUTION_TIMED_OUT', 'EXECUTION_STOPPED')), 'STARTED') st,
    first(payload order by event_id desc) filter (where event_type = 'EXECUTION_SUCCEEDED'
      and event_id >= (select 0)) pl,
    first(event_type order by event_id desc) filter (where event_type in ('EXECUTION_SUCCEEDED', 'EXECUTION_FAILED',
      'EXECUTION_TIMED_OUT', 'EXECUTION_STOPPED')) et,
    first(error.type order by event_id desc) filter (where event_type in ('EXECUTION_SUCCEEDED', 'EXECUTION_FAILED',
      'EXECUTION_TIMED_OUT', 'EXECUTION_STOPPED')) err
  from (select distinct on (execution_id, event_id) * from op_history) group by all),
m as (select k.execution_id, k.op_id, k.function, k.tenant_id, k.callee_id,
        case when k.callee_id is null then 'NOT_STARTED' when c.callee_id is null then 'NOT_FOUND' else c.st end status,
        case when c.et = 'EXECUTION_SUCCEEDED' then c.pl end result, c.err error_type
      from invoke_calls k left join c on k.callee_id = c.callee_id)"""

MATCH_INVOCATIONS_SQL = "with " + _CALLEES + " select * from m"

INVOKE_OUTCOME_REPORT_SQL = "with " + _CALLEES + """
select function, tenant_id, count(*) calls, count(*) filter (where status = 'SUCCEEDED') succeeded,
  count(*) filter (where status = 'FAILED') failed, count(*) filter (where status = 'TIMED_OUT') timed_out,
  count(*) filter (where status = 'STOPPED') stopped, count(*) filter (where status = 'STARTED') started,
  count(*) filter (where status = 'NOT_STARTED') not_started, count(*) filter (where status = 'NOT_FOUND') not_found
from m group by all
"""

# The callback walk, stated sequentially: one signal per recursion step, carrying the heartbeat.
_WALK = """r as (select * from callback_requests where started_at <= timestamptz '{as_of}'),
s as (select distinct on (seq) * from callback_signals),
x as (select s.*, row_number() over (partition by s.callback_id order by s.ts, s.seq) k
      from s join r using (callback_id) where s.ts >= r.started_at and s.ts <= timestamptz '{as_of}'),
walk as (
  select callback_id, 0::bigint k, started_at beat, null::varchar status, null::timestamptz rts, null::bigint rseq,
         null::varchar payload, false stopped, null::varchar stop_kind, null::bigint stop_seq
  from r
  union all
  select w.callback_id, w.k + 1,
    case when x.kind = 'HEARTBEAT' and not brk then x.ts else w.beat end,
    case when not brk and x.kind = 'SUCCESS' then 'SUCCEEDED' when not brk and x.kind = 'FAILURE' then 'FAILED' end,
    case when not brk and x.kind in ('SUCCESS', 'FAILURE') then x.ts end,
    case when not brk and x.kind in ('SUCCESS', 'FAILURE') then x.seq end,
    case when not brk and x.kind in ('SUCCESS', 'FAILURE') then x.payload end,
    brk or x.kind in ('SUCCESS', 'FAILURE'),
    case when brk then 'BREAK' when x.kind in ('SUCCESS', 'FAILURE') then 'RESOLVED' end, x.seq
  from walk w join r on r.callback_id = w.callback_id
  join x on x.callback_id = w.callback_id and x.k = w.k + 1,
  lateral (select coalesce(x.ts > least(r.started_at + to_seconds(r.timeout_s), w.beat + to_seconds(r.heartbeat_s)),
                           false) brk) b
  where not w.stopped),
fin as (select callback_id, first(struct_pack(k := k, beat := beat, status := status, rts := rts, rseq := rseq,
          payload := payload, stop_kind := stop_kind, stop_seq := stop_seq) order by k desc) f
        from walk group by all),
res as (select r.callback_id, r.execution_id, r.started_at, r.name,
          least(r.started_at + to_seconds(r.timeout_s), f.beat + to_seconds(r.heartbeat_s)) deadline, f
        from r join fin using (callback_id)),
resolved as (select callback_id, execution_id, started_at, name,
    coalesce(f.status, case when deadline < timestamptz '{as_of}' then 'TIMED_OUT' else 'STARTED' end) status,
    case when f.status is not null then f.rts when deadline < timestamptz '{as_of}' then deadline end resolved_at,
    f.rseq signal_seq, f.payload, deadline, f.stop_kind, f.stop_seq, f.k stop_k
  from res)"""

RESOLVE_CALLBACKS_SQL = "with recursive " + _WALK.format(as_of="2026-03-20 00:00:00+00") + """
select callback_id, execution_id, status, resolved_at, signal_seq, payload, deadline from resolved
"""

CALLBACK_RESOLUTION_REPORT_SQL = "with recursive " + _WALK.format(as_of="2026-03-20 00:00:00+00") + """
select name, count(*) requests, count(*) filter (where status = 'SUCCEEDED') succeeded,
  count(*) filter (where status = 'FAILED') failed, count(*) filter (where status = 'TIMED_OUT') timed_out,
  count(*) filter (where status = 'STARTED') started,
  avg(epoch(resolved_at) - epoch(started_at)) filter (where status in ('SUCCEEDED', 'FAILED')) mean_resolve_s
from resolved group by all
"""

IGNORED_SIGNALS_SQL = "with recursive " + _WALK.format(as_of="2026-03-20 00:00:00+00") + """,
allreq as (select callback_id, started_at from callback_requests),
sig as (select s.*, a.started_at, x.k, v.stop_kind, v.stop_k, v.deadline
        from s left join allreq a using (callback_id) left join x using (seq) left join resolved v using (callback_id))
select callback_id, seq, kind, ts,
  case when started_at is null then 'UNKNOWN_CALLBACK' when ts < started_at then 'BEFORE_START'
       when ts > timestamptz '2026-03-20 00:00:00+00' then 'AFTER_AS_OF'
       when stop_kind = 'BREAK' and k >= stop_k then 'AFTER_DEADLINE'
       when stop_kind = 'RESOLVED' and k > stop_k and ts > deadline then 'AFTER_DEADLINE'
       when stop_kind = 'RESOLVED' and k > stop_k then 'AFTER_RESOLUTION' end reason
from sig where reason is not null
"""

HEARTBEAT_GAPS_SQL = """
with r as (select * from callback_requests where heartbeat_s is not null
           and started_at <= timestamptz '2026-03-20 00:00:00+00'),
s as (select distinct on (seq) s.*, r.started_at from callback_signals s join r using (callback_id)
      where s.ts >= r.started_at and s.ts <= timestamptz '2026-03-20 00:00:00+00'),
term as (select callback_id, first(struct_pack(ts := ts, seq := seq) order by ts, seq) t from s
         where kind in ('SUCCESS', 'FAILURE') group by all),
beats as (select callback_id, started_at ts, -1::bigint seq from r
          union all
          select s.callback_id, s.ts, s.seq from s left join term using (callback_id)
          where s.kind = 'HEARTBEAT' and (t is null or (s.ts, s.seq) < (t.ts, t.seq))),
g as (select b.*, coalesce(lead(b.ts) over (partition by b.callback_id order by b.ts, b.seq), term.t.ts,
                           timestamptz '2026-03-20 00:00:00+00') nxt
      from beats b left join term using (callback_id)),
first_gap as (select g.callback_id, min(g.ts) gap_start from g join r using (callback_id)
              where epoch_us(nxt) - epoch_us(g.ts) > r.heartbeat_s * 1000000 group by all),
z as (select r.callback_id, f.gap_start, f.gap_start + to_seconds(r.heartbeat_s) gap_deadline,
        r.started_at + to_seconds(r.timeout_s) overall_deadline, term.t.ts term_ts
      from r left join first_gap f using (callback_id) left join term using (callback_id)),
y as (select *, least(gap_deadline, overall_deadline) first_at from z)
select callback_id, gap_start, gap_deadline, overall_deadline,
  case when first_at < coalesce(term_ts, first_at + interval 1 second)
        and first_at < timestamptz '2026-03-20 00:00:00+00' then first_at end timeout_at,
  case when not (first_at < coalesce(term_ts, first_at + interval 1 second)
                 and first_at < timestamptz '2026-03-20 00:00:00+00') or first_at is null then null
       when overall_deadline = first_at then 'TIMEOUT' else 'HEARTBEAT' end cause
from y
"""


def _wait_for_callback_sql() -> str:
    from .history import _OPS
    return "with " + _OPS + """,
k as (select execution_id, parent_id op_id,
        first(struct_pack(status := status, result := result, callback_id := callback_id) order by op_id)
          filter (where type = 'CALLBACK') cb,
        first(status order by op_id) filter (where type = 'STEP') submitter
      from ops where parent_id is not null group by all)
select b.execution_id, b.op_id, cb.callback_id,
  case when submitter = 'FAILED' then 'SUBMITTER_FAILED' else coalesce(cb.status, 'STARTED') end status,
  case when submitter is distinct from 'FAILED' and cb.status = 'SUCCEEDED' then cb.result end result,
  b.status context_status
from ops b left join k using (execution_id, op_id) where b.type = 'CONTEXT' and b.sub_type = 'WaitForCallback'
"""


WAIT_FOR_CALLBACK_OUTCOMES_SQL = _wait_for_callback_sql()

CALLBACK_SLA_BREACHES_SQL = "with recursive " + _WALK.format(as_of=AS_OF + "+00") + """,
o as (select resolved_at::timestamptz::date as day, name, limit_s, resolved.status,
        (epoch_us(resolved_at) - epoch_us(started_at)) / 1e6 - limit_s over_s
      from resolved join callback_levels using (name) where resolved_at is not null)
select day, name, limit_s, count(*) resolved, count(*) filter (over_s > 0) breaches,
  count(*) filter (over_s > 0 and status = 'TIMED_OUT') timed_out, max(over_s) filter (over_s > 0) max_over_s
from o group by all
"""
