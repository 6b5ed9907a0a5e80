"""Jobs over lifecycle hooks and run logs: trace IDs, spans, replay overhead, clean and linked logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import span_id
from ..operators import traces as T
from ..sources.tables import read_table


def hooks(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle hooks, one row per seq."""
    return read_table(spark, folder, "hook_events").dropDuplicates(["seq"])


def invocation_trace_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every invocation's trace ID, from its trace header when valid, else from its execution ID."""
    return T.invocation_trace_ids(hooks(spark, folder))


def operation_spans(spark: SparkSession, folder: str) -> DataFrame:
    """One trace span per operation executed in an invocation, with deterministic IDs."""
    return T.operation_spans(hooks(spark, folder))


def continuation_spans(spark: SparkSession, folder: str) -> DataFrame:
    """One trace span per operation that an invocation continues, linked to the operation's original span."""
    return T.continuation_spans(hooks(spark, folder))


def replay_overhead(spark: SparkSession, folder: str) -> DataFrame:
    """Per execution: invocations, operation starts, how many were replays, and attempts."""
    h = hooks(spark, folder)
    start = F.col("hook") == "operation_start"
    agg = h.groupBy("execution_id").agg(
        F.countDistinct("request_id").alias("invocations"),
        F.count_if(start).alias("operation_starts"),
        F.count_if(start & F.col("is_replay")).alias("replayed"),
        F.count_if(F.col("hook") == "attempt_start").alias("attempts"))
    share = F.when(F.col("operation_starts") > 0, F.col("replayed") / F.col("operation_starts"))
    return agg.select("execution_id", "invocations", "operation_starts", "replayed",
                      share.cast("double").alias("replay_share"), "attempts")


LOG_COLUMNS = ["ts", "level", "message", "request_id", "attempt", "execution_id", "operation_id", "operation_name"]


def unified_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Run logs without exact repeats, with old and new field names unified."""
    logs = read_table(spark, folder, "run_logs").dropDuplicates()
    return logs.select(
        "ts", "level", "message", F.col("requestId").alias("request_id"), "attempt",
        F.coalesce("executionArn", "durableExecutionArn").alias("execution_id"),
        F.coalesce("operationId", "contextId").alias("operation_id"),
        F.coalesce("operationName", "contextName").alias("operation_name"))


def clean_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Logs with unified field names and without the context lines that replays repeated.

    Step lines are all kept.  For context lines, occurrence k of a message (counted within a
    request by time) is kept only in the earliest request of the execution that has an
    occurrence k; requests are ordered by their first line, then request ID.
    """
    logs = unified_logs(spark, folder)
    firsts = logs.groupBy(F.col("execution_id").alias("_e"), F.col("request_id").alias("_r")).agg(F.min("ts").alias("_req_first"))
    same_request = F.col("execution_id").eqNullSafe(F.col("_e")) & F.col("request_id").eqNullSafe(F.col("_r"))
    occ = Window.partitionBy("execution_id", "request_id", "message").orderBy(*LOG_COLUMNS)
    ctx = (logs.filter(F.col("operation_id").isNull()).join(firsts, same_request).drop("_e", "_r")
           .withColumn("_k", F.row_number().over(occ))
           .withColumn("_x", F.coalesce(F.col("execution_id"), F.lit("\u0000"))))
    # The owning request of occurrence k is a partial aggregate, so a message repeated by every
    # request of a huge execution is pre-aggregated per task before any shuffle.
    owners = ctx.groupBy("_x", "message", "_k").agg(
        F.min(F.struct("_req_first", "request_id")).alias("_owner"))
    kept = (ctx.join(owners, ["_x", "message", "_k"], "inner")
            .filter(F.col("_owner.request_id") == F.col("request_id")).select(*LOG_COLUMNS))
    return logs.filter(F.col("operation_id").isNotNull()).select(*LOG_COLUMNS).unionByName(kept)


def link_log_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Every log line with its invocation's trace ID and, for step lines, its operation span ID."""
    logs = unified_logs(spark, folder)
    traces = (T.invocation_trace_ids(hooks(spark, folder)).groupBy("request_id")
              .agg(F.min("trace_id").alias("trace_id")))
    j = logs.join(traces, "request_id", "left")
    op_span = F.when(F.col("operation_id").isNotNull() & F.col("execution_id").isNotNull(),
                     span_id(F.col("execution_id"), F.col("operation_id")))
    return j.select("ts", "request_id", "execution_id", "operation_id", "message", "trace_id",
                    op_span.alias("op_span_id"))


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
REPLAY_OVERHEAD_SQL = """
with h as (select distinct on (seq) * from hook_events)
select execution_id, count(distinct request_id) invocations,
  count(*) filter (where hook = 'operation_start') operation_starts,
  count(*) filter (where hook = 'operation_start' and is_replay) replayed,
  case when count(*) filter (where hook = 'operation_start') > 0 then
    (count(*) filter (where hook = 'operation_start' and is_replay))::double
    / count(*) filter (where hook = 'operation_start') end replay_share,
  count(*) filter (where hook = 'attempt_start') attempts
from h group by all
"""

_TRACE_IDS = """h as (select distinct on (seq) * from hook_events),
r as (select execution_id, request_id, first(trace_header order by seq) trace_header from h group by all),
parts as (select *, list_filter(string_split(trace_header, ';'),
            lambda x: strpos(x, '=') >= 2 and trim(split_part(x, '=', 1), ' \t\n\r') = 'Root') roots from r),
v as (select *, trim(substr(roots[-1], strpos(roots[-1], '=') + 1), ' \t\n\r') root from parts),
t as (select *, lower(replace(substr(root, 3), '-', '')) cand from v),
ids as (select execution_id, request_id, trace_header,
          case when starts_with(root, '1-') and regexp_full_match(cand, '[0-9a-f]{32}') then cand
               else substr(sha256(execution_id), 1, 32) end trace_id,
          case when starts_with(root, '1-') and regexp_full_match(cand, '[0-9a-f]{32}') then 'HEADER'
               else 'EXECUTION' end source
        from t)"""

INVOCATION_TRACE_IDS_SQL = "with " + _TRACE_IDS + " select * from ids"

LINK_LOG_TRACES_SQL = "with " + _TRACE_IDS + """,
l as (select distinct * from run_logs),
u as (select ts, requestId request_id, coalesce(executionArn, durableExecutionArn) execution_id,
        coalesce(operationId, contextId) operation_id, message from l),
tr as (select request_id, min(trace_id) trace_id from ids group by all)
select u.ts, u.request_id, u.execution_id, u.operation_id, u.message, tr.trace_id,
  case when u.operation_id is not null and u.execution_id is not null
       then substr(sha256(u.execution_id || ':' || u.operation_id), 1, 16) end op_span_id
from u left join tr using (request_id)
"""

OPERATION_SPANS_SQL = "with " + _TRACE_IDS + """,
st as (select execution_id, request_id, op_id, first(struct_pack(seq := seq, ts := ts, name := name,
         sub_type := sub_type, type := type) order by seq) s
       from h where hook = 'operation_start' and not is_replay group by all),
en as (select st.execution_id, st.request_id, st.op_id,
         first(struct_pack(ts := h.ts, status := h.status) order by h.seq) e
       from st join h on h.execution_id = st.execution_id and h.request_id = st.request_id and h.op_id = st.op_id
       where h.hook = 'operation_end' and not h.is_replay and h.seq > st.s.seq group by all),
ie as (select execution_id, request_id, first(ts order by seq) inv_end from h where hook = 'invocation_end'
       group by all)
select st.execution_id, st.request_id, st.op_id, ids.trace_id,
  substr(sha256(st.execution_id || ':' || st.op_id), 1, 16) span_id,
  coalesce(s.name, lower(s.sub_type), s.type) span_name, s.ts started_at, coalesce(e.ts, inv_end) ended_at,
  case when e is null then 'PENDING' else e.status end status
from st left join en using (execution_id, request_id, op_id) left join ie using (execution_id, request_id)
left join ids using (execution_id, request_id)
"""

CLEAN_RUN_LOGS_SQL = """
with l as (select distinct * from run_logs),
u as (select ts, level, message, requestId request_id, attempt,
        coalesce(executionArn, durableExecutionArn) execution_id, coalesce(operationId, contextId) operation_id,
        coalesce(operationName, contextName) operation_name from l),
f as (select execution_id, request_id, min(ts) req_first from u group by all),
c as (select u.*, f.req_first, row_number() over (partition by u.execution_id, u.request_id, u.message
        order by u.ts, u.level, u.message, u.request_id, u.attempt, u.execution_id, u.operation_id,
                 u.operation_name) k
      from u join f on u.execution_id is not distinct from f.execution_id and u.request_id = f.request_id
      where u.operation_id is null),
o as (select *, min(struct_pack(a := req_first, b := request_id)) over (partition by execution_id, message, k) own
      from c)
select ts, level, message, request_id, attempt, execution_id, operation_id, operation_name from u
where operation_id is not null
union all
select ts, level, message, request_id, attempt, execution_id, operation_id, operation_name from o
where own.b = request_id
"""


def lifecycle_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Invocation, operation and attempt spans of every traced invocation, with parents and links."""
    return T.lifecycle_spans(hooks(spark, folder))
