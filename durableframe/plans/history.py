"""Jobs over exported execution history: operation and execution tables and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import FAILED_LIKE, seconds_between, utc_ts
from ..operators import history as H
from ..operators.ranking import assign_operation_ids
from ..session import scratch_path
from ..sources.tables import read_table


def events(spark: SparkSession, folder: str) -> DataFrame:
    """Raw history events (copies from overlapping polls included; folds are immune to them)."""
    return read_table(spark, folder, "op_history")


def distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """History events, one row per ``(execution_id, event_id)``."""
    return events(spark, folder).dropDuplicates(["execution_id", "event_id"])


def fold_operations(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per step, wait, callback, child context and chained invoke."""
    return H.fold_operations(events(spark, folder))


def fold_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Status, input, result and error of every execution, honouring invocation errors."""
    return H.fold_executions(events(spark, folder))


def fold_operations_job(spark: SparkSession, folder: str, out: str) -> str:
    """Write the operations table, clustered by execution and operation."""
    (fold_operations(spark, folder).repartition("execution_id").sortWithinPartitions("execution_id", "op_id")
     .write.mode("overwrite").parquet(out))
    return out


def fold_executions_job(spark: SparkSession, folder: str, out: str) -> str:
    """Write the executions table."""
    fold_executions(spark, folder).write.mode("overwrite").parquet(out)
    return out


def _failed_like(col: str = "status") -> F.Column:
    return F.col(col).isin(*FAILED_LIKE)


def _duration(ops: DataFrame) -> F.Column:
    return seconds_between(F.col("started_at"), F.col("ended_at"))


def operation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Succeeded, failed and open counts, attempts and durations of operations by type and name."""
    ops = fold_operations(spark, folder)
    dur = _duration(ops)
    return ops.groupBy("type", "name").agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(_failed_like()).alias("failed"),
        F.count_if(F.col("status") == "STARTED").alias("open"),
        F.sum(F.coalesce(F.col("attempt"), F.lit(0))).cast("long").alias("attempts"),
        F.sum(dur).alias("total_duration_s"), F.max(dur).alias("max_duration_s"))


def _ops_per_execution(ops: DataFrame) -> DataFrame:
    return ops.groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(_failed_like()).alias("failed"),
        F.count_if(F.col("status") == "STARTED").alias("open"),
        F.max(F.when(F.col("type") == "STEP", F.col("attempt"))).alias("max_attempt"))


def execution_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per execution: status, wall time, invocations and how its operations ended."""
    ev = events(spark, folder)
    execs = H.fold_executions(ev)
    invocations = (ev.filter(F.col("event_type") == "INVOCATION_COMPLETED")
                   .select("execution_id", "event_id").dropDuplicates()
                   .groupBy("execution_id").agg(F.count(F.lit(1)).alias("invocations")))
    ops = _ops_per_execution(H.fold_operations(ev))
    zero = F.lit(0).cast("long")
    return (execs.join(invocations, "execution_id", "left").join(ops, "execution_id", "left").select(
        "execution_id", "status", "started_at", "ended_at",
        seconds_between(F.col("started_at"), F.col("ended_at")).alias("wall_s"),
        F.coalesce("invocations", zero).alias("invocations"),
        F.coalesce("operations", zero).alias("operations"),
        F.coalesce("succeeded", zero).alias("succeeded"), F.coalesce("failed", zero).alias("failed"),
        F.coalesce("open", zero).alias("open"), "max_attempt"))


def blocked_executions(spark: SparkSession, folder: str) -> DataFrame:
    """What each PENDING execution waits on, its next wake-up, and which wait on nothing."""
    ev = events(spark, folder)
    pending = H.fold_executions(ev).filter(F.col("status") == "PENDING").select("execution_id")
    ops = H.fold_operations(ev).filter(F.col("status") == "STARTED")
    per = ops.groupBy("execution_id").agg(
        F.count_if(F.col("type") == "WAIT").alias("open_waits"),
        F.count_if(F.col("type") == "CALLBACK").alias("open_callbacks"),
        F.count_if(F.col("type") == "CHAINED_INVOKE").alias("open_invokes"),
        F.count_if(F.col("type") == "STEP").alias("running_steps"),
        F.min(F.when(F.col("type") == "WAIT", F.col("due_at"))).alias("next_wake_up"))
    zero = F.lit(0).cast("long")
    cols = ["open_waits", "open_callbacks", "open_invokes", "running_steps"]
    out = pending.join(per, "execution_id", "left").select(
        "execution_id", *[F.coalesce(c, zero).alias(c) for c in cols], "next_wake_up")
    return out.withColumn("idle", sum((F.col(c) for c in cols), zero) == 0)


FRAME_PARTS = ["frame_class", "frame_method", "frame_file", "frame_line"]


def top_frame(stack: F.Column) -> F.Column:
    """The first stack frame as a struct (class, method, file, line), null unless well formed."""
    frame = F.try_element_at(stack, F.lit(1))
    parts = F.split(frame, r"\|", -1)
    ok = (F.size(parts) == 4) & F.coalesce(F.element_at(parts, 4).rlike(r"^[0-9]+\z"), F.lit(False))
    ok = F.coalesce(ok & frame.isNotNull(), F.lit(False))
    return F.when(ok, F.struct(
        F.element_at(parts, 1).alias("frame_class"), F.element_at(parts, 2).alias("frame_method"),
        F.element_at(parts, 3).alias("frame_file"),
        F.element_at(parts, 4).try_cast("int").alias("frame_line")))


def error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failures grouped by error type and top stack frame (pipe-separated class|method|file|line)."""
    ops = fold_operations(spark, folder).filter(_failed_like() & F.col("error").isNotNull())
    framed = ops.select("execution_id", F.col("error.type").alias("error_type"),
                        F.col("error.message").alias("message"), top_frame(F.col("error.stack")).alias("fr"))
    return framed.groupBy("error_type", *[F.col(f"fr.{p}").alias(p) for p in FRAME_PARTS]).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("execution_id").alias("executions"),
        F.min("message").alias("sample_message"))


def _tree(spark: SparkSession, folder: str, work: str) -> DataFrame:
    """Every operation with its type, parent, path from its topmost ancestor, and whether that one is an orphan.

    Only operations that others name as their parent are climbed, one level per round, each round written under
    ``work``; every other operation then takes its parent's path in a single join.  On a cycle the climb stops before
    an operation would repeat.
    """
    fold_operations(spark, folder).select("execution_id", "op_id", "parent_id", "type").write.mode("overwrite").parquet(
        f"{work}/operations")
    ops = spark.read.parquet(f"{work}/operations")
    named = ops.select("execution_id", F.col("parent_id").alias("op_id")).filter(F.col("op_id").isNotNull()).distinct()
    ops.join(named, ["execution_id", "op_id"], "left_semi").write.mode("overwrite").parquet(f"{work}/parents")
    parents = spark.read.parquet(f"{work}/parents")
    above = parents.select("execution_id", F.col("op_id").alias("_next"), F.col("parent_id").alias("_next_parent"),
                           F.lit(True).alias("_known"))
    state = parents.select("execution_id", "op_id", F.col("parent_id").alias("_next"), F.array("op_id").alias("path"))
    done, level = None, 0
    while done is None or not state.isEmpty():
        level += 1
        known = F.coalesce(F.col("_known"), F.lit(False))
        repeats = F.coalesce(F.array_contains("path", F.col("_next")), F.lit(False))
        state.join(above, ["execution_id", "_next"], "left").select(
            "execution_id", "op_id", "_next", "_next_parent", "path", (known & ~repeats).alias("_climbs"),
            (F.col("_next").isNotNull() & ~known).alias("orphan")).write.mode("overwrite").parquet(f"{work}/level={level}")
        step = spark.read.parquet(f"{work}/level={level}")
        top = step.filter(~F.col("_climbs")).select("execution_id", F.col("op_id").alias("parent_id"),
                                                    F.col("path").alias("_above"), F.col("orphan").alias("_orphan"))
        done = top if done is None else done.unionByName(top)
        state = step.filter("_climbs").select("execution_id", "op_id", F.col("_next_parent").alias("_next"),
                                              F.concat(F.array("_next"), F.col("path")).alias("path"))
    # An operation on a cycle is itself above its parent: its path starts after that place.
    start = F.array_position("_above", F.col("op_id")).cast("int") + 1
    path = F.concat(F.coalesce(F.slice("_above", start, F.size("_above")), F.array().cast("array<string>")), F.array("op_id"))
    return ops.join(done, ["execution_id", "parent_id"], "left").select(
        "execution_id", "op_id", "parent_id", "type", path.alias("path"),
        F.coalesce("_orphan", F.col("parent_id").isNotNull()).alias("orphan"))


def operation_tree(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Depth, path, root and descendant count of every operation in its execution's context tree.

    Intermediate tables go to ``work`` (a new folder under the checkpoint folder by default).
    """
    tree = _tree(spark, folder, work or scratch_path(spark, "operation-tree"))
    ancestors = tree.select("execution_id", F.explode(F.slice("path", 1, F.size("path") - 1)).alias("op_id"))
    desc = ancestors.groupBy("execution_id", "op_id").agg(F.count(F.lit(1)).alias("descendants"))
    return tree.join(desc, ["execution_id", "op_id"], "left").select(
        "execution_id", "op_id", (F.size("path") - 1).cast("int").alias("depth"), F.col("path")[0].alias("root_id"), "path",
        F.coalesce(F.col("descendants"), F.lit(0)).cast("long").alias("descendants"), "orphan")


def function_name(execution_id: str = "execution_id") -> F.Column:
    """Function that an execution ID names: the part after its first ``:function:``, up to the next colon."""
    return F.substring_index(F.get(F.split(execution_id, ":function:", 2), F.lit(1)), ":", 1)


def operation_tree_depth_report(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Operations, executions and fan-out of contexts per function and depth, to find runaway nesting.

    The fan-out of a context is the number of operations that name it as their parent.  Its 95th percentile comes from
    a histogram, so no task holds the contexts of a whole function.
    """
    tree = _tree(spark, folder, work or scratch_path(spark, "operation-tree"))
    children = (tree.filter(F.col("parent_id").isNotNull()).groupBy("execution_id", F.col("parent_id").alias("op_id"))
                .agg(F.count(F.lit(1)).alias("_children")))
    fan_out = F.when(F.col("type") == "CONTEXT", F.coalesce("_children", F.lit(0)))
    ops = tree.join(children, ["execution_id", "op_id"], "left").select(
        function_name().alias("function"), (F.size("path") - 1).cast("int").alias("depth"), "execution_id",
        fan_out.cast("long").alias("_fan_out"))
    report = ops.groupBy("function", "depth").agg(
        F.count(F.lit(1)).alias("operations"), F.countDistinct("execution_id").alias("executions"),
        F.count("_fan_out").alias("contexts"), F.avg("_fan_out").alias("mean_fan_out"), F.max("_fan_out").alias("max_fan_out"))
    level = Window.partitionBy("function", "depth")
    up_to = F.sum("_n").over(level.orderBy("_fan_out"))
    p95 = (ops.filter(F.col("_fan_out").isNotNull()).groupBy("function", "depth", "_fan_out").agg(F.count(F.lit(1)).alias("_n"))
           .withColumn("_reached", up_to * 100 >= F.sum("_n").over(level) * 95).filter("_reached")
           .groupBy(F.col("function").alias("_function"), F.col("depth").alias("_depth")).agg(F.min("_fan_out").alias("p95_fan_out")))
    same = F.col("function").eqNullSafe(F.col("_function")) & (F.col("depth") == F.col("_depth"))
    return report.join(p95, same, "left").select("function", "depth", "operations", "executions", "contexts",
                                                 "mean_fan_out", "p95_fan_out", "max_fan_out")


VALID_STATUSES = {
    "CALLBACK": ["STARTED", "SUCCEEDED", "FAILED", "TIMED_OUT"],
    "CHAINED_INVOKE": ["STARTED", "SUCCEEDED", "FAILED", "TIMED_OUT", "STOPPED"],
    "STEP": ["STARTED", "SUCCEEDED", "FAILED", "PENDING", "READY"],
}


def audit_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality violations: invalid names, sub-second waits, illegal statuses, missing starts."""
    ev = events(spark, folder)
    ops = H.fold_operations(ev)
    name_ok = (F.length("name") >= 1) & (F.length("name") <= 256) & F.col("name").rlike(r"^[\x20-\x7e]*\z")
    t, st, sub = F.col("type"), F.col("status"), F.col("sub_type")
    legal = (F.when(t == "CALLBACK", st.isin(*VALID_STATUSES["CALLBACK"]))
             .when(t == "CHAINED_INVOKE", st.isin(*VALID_STATUSES["CHAINED_INVOKE"]))
             .when((t == "CONTEXT") & (sub == "Map"), st.isin("STARTED", "SUCCEEDED"))
             .when(t == "CONTEXT", st.isin("STARTED", "SUCCEEDED", "FAILED"))
             .when(t == "STEP", st.isin(*VALID_STATUSES["STEP"]))
             .otherwise(F.lit(True)))
    short_wait = (t == "WAIT") & (seconds_between(F.col("started_at"), F.col("due_at")) < 1)
    violations = F.array(
        F.when(F.col("name").isNotNull() & ~name_ok, F.lit("INVALID_NAME")),
        F.when(F.coalesce(short_wait, F.lit(False)), F.lit("SHORT_WAIT")),
        F.when(~F.coalesce(legal, F.lit(True)), F.lit("ILLEGAL_STATUS")))
    per_op = (ops.select("execution_id", "op_id", F.explode(violations).alias("violation"))
              .filter(F.col("violation").isNotNull()))
    started = ev.filter(F.col("event_type") == "EXECUTION_STARTED").select("execution_id").distinct()
    missing = (ev.select("execution_id").distinct().join(started, "execution_id", "left_anti")
               .select("execution_id", F.lit(None).cast("string").alias("op_id"),
                       F.lit("NO_EXECUTION_ROW").alias("violation")))
    return per_op.unionByName(missing)


def map_context_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """For every map and parallel block: member count, how members ended, last member end."""
    ops = fold_operations(spark, folder)
    blocks = ops.filter((F.col("type") == "CONTEXT") & F.col("sub_type").isin("Map", "Parallel"))
    members = (ops.filter(F.col("parent_id").isNotNull()).groupBy("execution_id", "parent_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("status") == "SUCCEEDED").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "STARTED").alias("open"),
        F.max("ended_at").alias("last_member_end"))
        .withColumnRenamed("parent_id", "op_id"))
    zero = F.lit(0).cast("long")
    return blocks.join(members, ["execution_id", "op_id"], "left").select(
        "execution_id", "op_id", "name", "sub_type", "status",
        *[F.coalesce(c, zero).alias(c) for c in ["members", "succeeded", "failed", "open"]],
        "last_member_end")


def wait_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """How late each finished wait woke up compared with its scheduled end (negative when early)."""
    ops = fold_operations(spark, folder).filter(
        (F.col("type") == "WAIT") & (F.col("status") == "SUCCEEDED") & F.col("due_at").isNotNull()
        & F.col("ended_at").isNotNull())
    return ops.select("execution_id", "op_id", "name", "due_at", "ended_at",
                      seconds_between(F.col("due_at"), F.col("ended_at")).alias("lateness_s"))


def root_cause_failures(spark: SparkSession, folder: str) -> DataFrame:
    """For every failed execution, its operation that failed first (least ended_at, then op_id)."""
    ev = events(spark, folder)
    failed = H.fold_executions(ev).filter(F.col("status") == "FAILED").select("execution_id")
    ops = H.fold_operations(ev).filter(_failed_like() & F.col("ended_at").isNotNull())
    first = ops.groupBy("execution_id").agg(F.min_by(
        F.struct("op_id", "name", "type", "status", F.col("error.type").alias("error_type")),
        F.struct("ended_at", "op_id")).alias("f"))
    return failed.join(first, "execution_id", "left").select(
        "execution_id", "f.op_id", "f.name", "f.type", "f.status", "f.error_type")


def stale_executions(spark: SparkSession, folder: str, as_of: str = "2026-04-01 00:00:00",
                     idle_days: int = 7) -> DataFrame:
    """PENDING executions with no event for ``idle_days`` before ``as_of``, with their open operations."""
    at = utc_ts(as_of)
    ev = events(spark, folder)
    execs = H.fold_executions(ev).filter(F.col("status") == "PENDING").select("execution_id")
    last = ev.groupBy("execution_id").agg(F.max("ts").alias("last_event_at"))
    cutoff = F.timestamp_micros(F.unix_micros(at) - F.lit(idle_days * 86_400_000_000))
    open_ops = (H.fold_operations(ev).filter(F.col("status") == "STARTED")
                .groupBy("execution_id").agg(F.count(F.lit(1)).alias("open_operations")))
    return (execs.join(last, "execution_id", "inner").filter(F.col("last_event_at") < cutoff)
            .join(open_ops, "execution_id", "left").select(
                "execution_id", "last_event_at",
                (seconds_between(F.col("last_event_at"), at) / F.lit(86400.0)).alias("idle_days"),
                F.coalesce(F.col("open_operations"), F.lit(0).cast("long")).alias("open_operations")))


def due_timers(spark: SparkSession, folder: str, as_of: str = "2026-03-20 00:00:00") -> DataFrame:
    """Every wait still open at ``as_of``: its stored end time and whether it has elapsed."""
    at = utc_ts(as_of)
    ev = events(spark, folder).filter(
        (F.col("ts") <= at) & F.col("op_id").isNotNull()
        & F.col("event_type").isin("WAIT_STARTED", "WAIT_SUCCEEDED", "WAIT_CANCELLED"))
    started = F.col("event_type") == "WAIT_STARTED"
    per = ev.groupBy("execution_id", "op_id").agg(
        F.min_by(F.struct("name", "ts", "due_at"), F.when(started, F.col("event_id"))).alias("s"),
        F.count_if(~started).alias("ends"))
    open_waits = per.filter(F.col("s").isNotNull() & (F.col("ends") == 0))
    return open_waits.select("execution_id", "op_id", F.col("s.name").alias("name"),
                             F.col("s.ts").alias("started_at"), F.col("s.due_at").alias("end_at"),
                             (F.col("s.due_at") <= at).alias("elapsed"))


def verify_operation_ids(spark: SparkSession, folder: str, chunk_size: int = 4096) -> DataFrame:
    """Recompute each operation's hierarchical ID from its position among siblings and compare.

    The n-th operation (by first event) under a parent gets sha256(parent_id "-" n), at the
    root sha256(n).  Positions come from :func:`position_in_group`, so a map context with
    millions of iterations is ranked in bounded pieces.
    """
    ev = events(spark, folder).filter(F.col("op_id").isNotNull())
    first = ev.groupBy("execution_id", "op_id").agg(
        F.min_by("parent_id", "event_id").alias("parent_id"), F.min("event_id").alias("first_event"))
    ranked = assign_operation_ids(first, ["first_event", "op_id"], chunk=F.floor(F.col("first_event") / F.lit(chunk_size)),
                                  out="expected_id")
    return ranked.select("execution_id", "op_id", "parent_id", "position", "expected_id",
                         (F.col("op_id") == F.col("expected_id")).alias("matches"))


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
_EVENTS = "e as (select distinct on (execution_id, event_id) * from op_history)"
_OPS = _EVENTS + """,
oe as (select *, regexp_extract(event_type, '^(CHAINED_INVOKE|STEP|CONTEXT|WAIT|CALLBACK)_(.*)$', 1) t,
              regexp_extract(event_type, '^(CHAINED_INVOKE|STEP|CONTEXT|WAIT|CALLBACK)_(.*)$', 2) sfx
       from e where op_id is not null and event_type in (
         'STEP_STARTED', 'STEP_SUCCEEDED', 'STEP_FAILED', 'CONTEXT_STARTED', 'CONTEXT_SUCCEEDED', 'CONTEXT_FAILED',
         'WAIT_STARTED', 'WAIT_SUCCEEDED', 'WAIT_CANCELLED', 'CALLBACK_STARTED', 'CALLBACK_SUCCEEDED',
         'CALLBACK_FAILED', 'CALLBACK_TIMED_OUT', 'CHAINED_INVOKE_STARTED', 'CHAINED_INVOKE_SUCCEEDED',
         'CHAINED_INVOKE_FAILED', 'CHAINED_INVOKE_TIMED_OUT', 'CHAINED_INVOKE_STOPPED')),
ops as (select execution_id, op_id,
          first(parent_id order by event_id) parent_id, first(name order by event_id) name,
          first(t order by event_id) type, first(sub_type order by event_id) sub_type,
          coalesce(first(sfx order by event_id desc) filter (where sfx <> 'STARTED'), 'STARTED') status,
          max(attempt) attempt,
          first(payload order by event_id desc) filter (where sfx <> 'STARTED') result,
          first(error order by event_id desc) filter (where sfx <> 'STARTED') error,
          first(ts order by event_id) filter (where sfx = 'STARTED') started_at,
          first(ts order by event_id desc) filter (where sfx <> 'STARTED') ended_at,
          first(due_at order by event_id) filter (where sfx = 'STARTED') due_at,
          first(callback_id order by event_id) filter (where callback_id is not null) callback_id
        from oe group by execution_id, op_id)"""

_EXECS = _EVENTS + """,
x as (select execution_id,
        first(case when event_type = 'EXECUTION_SUCCEEDED' then 'SUCCEEDED' else 'FAILED' end order by event_id desc)
          filter (where (event_type = 'INVOCATION_COMPLETED' and error is not null)
                  or event_type in ('EXECUTION_SUCCEEDED', 'EXECUTION_FAILED', 'EXECUTION_TIMED_OUT',
                                    'EXECUTION_STOPPED')) st,
        first(error order by event_id desc)
          filter (where (event_type = 'INVOCATION_COMPLETED' and error is not null)
                  or event_type in ('EXECUTION_SUCCEEDED', 'EXECUTION_FAILED', 'EXECUTION_TIMED_OUT',
                                    'EXECUTION_STOPPED')) st_error,
        first(event_type order by event_id desc) filter (where event_type in ('EXECUTION_SUCCEEDED',
          'EXECUTION_FAILED', 'EXECUTION_TIMED_OUT', 'EXECUTION_STOPPED')) end_event,
        first(payload order by event_id desc) filter (where event_type in ('EXECUTION_SUCCEEDED',
          'EXECUTION_FAILED', 'EXECUTION_TIMED_OUT', 'EXECUTION_STOPPED')) end_payload,
        first(ts order by event_id desc) filter (where event_type in ('EXECUTION_SUCCEEDED',
          'EXECUTION_FAILED', 'EXECUTION_TIMED_OUT', 'EXECUTION_STOPPED')) ended_at,
        coalesce(bool_or(event_type = 'INVOCATION_COMPLETED' and error is not null), false) had_invocation_error,
        first(payload order by event_id) filter (where event_type = 'EXECUTION_STARTED') input,
        first(ts order by event_id) filter (where event_type = 'EXECUTION_STARTED') started_at
      from e group by execution_id),
execs as (select execution_id, coalesce(st, 'PENDING') status, end_event,
            case when end_event = 'EXECUTION_SUCCEEDED' then end_payload end result,
            case when st = 'FAILED' then st_error end error, had_invocation_error, input, started_at, ended_at
          from x)"""

FOLD_OPERATIONS_SQL = "with " + _OPS + " select * from ops"
FOLD_EXECUTIONS_SQL = "with " + _EXECS + " select * from execs"

OPERATION_REPORT_SQL = "with " + _OPS + """
select type, name, count(*) operations, count(*) filter (where status = 'SUCCEEDED') succeeded,
  count(*) filter (where status in ('FAILED', 'CANCELLED', 'TIMED_OUT', 'STOPPED')) failed,
  count(*) filter (where status = 'STARTED') open, sum(coalesce(attempt, 0)) attempts,
  sum(epoch(ended_at) - epoch(started_at)) total_duration_s, max(epoch(ended_at) - epoch(started_at)) max_duration_s
from ops group by type, name
"""

EXECUTION_REPORT_SQL = "with " + _OPS + ", " + _EXECS.replace(_EVENTS + ",", "") + """,
inv as (select execution_id, count(*) invocations from e where event_type = 'INVOCATION_COMPLETED' group by all),
po as (select execution_id, count(*) operations, count(*) filter (where status = 'SUCCEEDED') succeeded,
         count(*) filter (where status in ('FAILED', 'CANCELLED', 'TIMED_OUT', 'STOPPED')) failed,
         count(*) filter (where status = 'STARTED') open, max(attempt) filter (where type = 'STEP') max_attempt
       from ops group by all)
select x.execution_id, status, started_at, ended_at, epoch(ended_at) - epoch(started_at) wall_s,
  coalesce(invocations, 0) invocations, coalesce(operations, 0) operations, coalesce(succeeded, 0) succeeded,
  coalesce(failed, 0) failed, coalesce(open, 0) open, max_attempt
from execs x left join inv using (execution_id) left join po using (execution_id)
"""

BLOCKED_EXECUTIONS_SQL = "with " + _OPS + ", " + _EXECS.replace(_EVENTS + ",", "") + """,
o as (select execution_id, count(*) filter (where type = 'WAIT') open_waits,
        count(*) filter (where type = 'CALLBACK') open_callbacks,
        count(*) filter (where type = 'CHAINED_INVOKE') open_invokes,
        count(*) filter (where type = 'STEP') running_steps, min(due_at) filter (where type = 'WAIT') next_wake_up
      from ops where status = 'STARTED' group by all)
select execution_id, coalesce(open_waits, 0) open_waits, coalesce(open_callbacks, 0) open_callbacks,
  coalesce(open_invokes, 0) open_invokes, coalesce(running_steps, 0) running_steps, next_wake_up,
  coalesce(open_waits, 0) + coalesce(open_callbacks, 0) + coalesce(open_invokes, 0) + coalesce(running_steps, 0) = 0
    idle
from execs left join o using (execution_id) where status = 'PENDING'
"""

ERROR_REPORT_SQL = "with " + _OPS + """,
f as (select execution_id, error.type error_type, error.message message,
        case when len(error.stack) > 0 then error.stack[1] end frame from ops
      where status in ('FAILED', 'CANCELLED', 'TIMED_OUT', 'STOPPED') and error is not null),
p as (select *, string_split(frame, '|') parts from f),
ok as (select *, frame is not null and len(parts) = 4 and regexp_full_match(parts[4], '[0-9]+') good from p)
select error_type, case when good then parts[1] end frame_class, case when good then parts[2] end frame_method,
  case when good then parts[3] end frame_file, case when good then try_cast(parts[4] as int) end frame_line,
  count(*) failures, count(distinct execution_id) executions, min(message) sample_message
from ok group by all
"""

MAP_CONTEXT_SUMMARIES_SQL = "with " + _OPS + """,
m as (select execution_id, parent_id op_id, count(*) members, count(*) filter (where status = 'SUCCEEDED') succeeded,
        count(*) filter (where status = 'FAILED') failed, count(*) filter (where status = 'STARTED') open,
        max(ended_at) last_member_end from ops where parent_id is not null group by all)
select b.execution_id, b.op_id, b.name, b.sub_type, b.status, coalesce(members, 0) members,
  coalesce(succeeded, 0) succeeded, coalesce(failed, 0) failed, coalesce(open, 0) open, last_member_end
from ops b left join m using (execution_id, op_id) where b.type = 'CONTEXT' and b.sub_type in ('Map', 'Parallel')
"""

WAIT_LATENESS_SQL = "with " + _OPS + """
select execution_id, op_id, name, due_at, ended_at, epoch(ended_at) - epoch(due_at) lateness_s from ops
where type = 'WAIT' and status = 'SUCCEEDED' and due_at is not null and ended_at is not null
"""

ROOT_CAUSE_FAILURES_SQL = "with " + _OPS + ", " + _EXECS.replace(_EVENTS + ",", "") + """,
f as (select execution_id, first(struct_pack(op_id := op_id, name := name, type := type, status := status,
        error_type := error.type) order by ended_at, op_id) r
      from ops where status in ('FAILED', 'CANCELLED', 'TIMED_OUT', 'STOPPED') and ended_at is not null group by all)
select execution_id, r.op_id, r.name, r.type, r.status, r.error_type from execs left join f using (execution_id)
where execs.status = 'FAILED'
"""

STALE_EXECUTIONS_SQL = "with " + _OPS + ", " + _EXECS.replace(_EVENTS + ",", "") + """,
l as (select execution_id, max(ts) last_event_at from e group by all),
o as (select execution_id, count(*) open_operations from ops where status = 'STARTED' group by all)
select execution_id, last_event_at,
  (epoch(timestamptz '2026-04-01 00:00:00+00') - epoch(last_event_at)) / 86400.0 idle_days,
  coalesce(open_operations, 0) open_operations
from execs join l using (execution_id) left join o using (execution_id)
where status = 'PENDING' and last_event_at < timestamptz '2026-03-25 00:00:00+00'
"""

DUE_TIMERS_SQL = """
with e as (select distinct on (execution_id, event_id) * from op_history
           where ts <= timestamptz '2026-03-20 00:00:00+00' and op_id is not null),
w as (select execution_id, op_id,
        first(struct_pack(name := name, ts := ts, due_at := due_at) order by event_id)
          filter (where event_type = 'WAIT_STARTED') s,
        count(*) filter (where event_type in ('WAIT_SUCCEEDED', 'WAIT_CANCELLED')) ends
      from e group by all)
select execution_id, op_id, s.name, s.ts started_at, s.due_at end_at,
  s.due_at <= timestamptz '2026-03-20 00:00:00+00' elapsed
from w where s is not null and ends = 0
"""

VERIFY_OPERATION_IDS_SQL = """
with e as (select distinct on (execution_id, event_id) * from op_history where op_id is not null),
o as (select execution_id, op_id, first(parent_id order by event_id) parent_id, min(event_id) fe from e group by all),
r as (select *, row_number() over (partition by execution_id, parent_id order by fe, op_id) position from o)
select execution_id, op_id, parent_id, position::int position,
  sha256(case when parent_id is null then position::varchar else parent_id || '-' || position::varchar end)
    expected_id,
  op_id = sha256(case when parent_id is null then position::varchar else parent_id || '-' || position::varchar end)
    matches
from r
"""

AUDIT_OPERATIONS_SQL = "with " + _OPS + """,
v as (
  select execution_id, op_id, 'INVALID_NAME' violation from ops
  where name is not null and not (length(name) between 1 and 256 and regexp_full_match(name, '[\\x20-\\x7e]*'))
  union all
  select execution_id, op_id, 'SHORT_WAIT' from ops
  where type = 'WAIT' and epoch(due_at) - epoch(started_at) < 1
  union all
  select execution_id, op_id, 'ILLEGAL_STATUS' from ops where not (
    case when type = 'CALLBACK' then status in ('STARTED', 'SUCCEEDED', 'FAILED', 'TIMED_OUT')
         when type = 'CHAINED_INVOKE' then status in ('STARTED', 'SUCCEEDED', 'FAILED', 'TIMED_OUT', 'STOPPED')
         when type = 'CONTEXT' and sub_type = 'Map' then status in ('STARTED', 'SUCCEEDED')
         when type = 'CONTEXT' then status in ('STARTED', 'SUCCEEDED', 'FAILED')
         when type = 'STEP' then status in ('STARTED', 'SUCCEEDED', 'FAILED', 'PENDING', 'READY')
         else true end)
  union all
  select execution_id, null, 'NO_EXECUTION_ROW' from e group by execution_id
  having count(*) filter (where event_type = 'EXECUTION_STARTED') = 0)
select * from v
"""

OPERATION_TREE_SQL = "with recursive " + _OPS + """,
up as (select execution_id, op_id, op_id cur, parent_id nxt, [op_id] path, false done, false orphan from ops
       union all
       select u.execution_id, u.op_id, case when p.op_id is not null then p.op_id else u.cur end,
         p.parent_id, case when p.op_id is not null then list_prepend(p.op_id, u.path) else u.path end,
         p.op_id is null or p.parent_id is null, p.op_id is null
       from up u left join ops p on p.execution_id = u.execution_id and p.op_id = u.nxt
       where not u.done and u.nxt is not null),
fin as (select execution_id, op_id, first(struct_pack(cur := cur, path := path, orphan := orphan)
          order by len(path) desc, orphan desc) f from up group by all),
d as (select execution_id, unnest(f.path[1:len(f.path) - 1]) anc from fin),
dc as (select execution_id, anc op_id, count(*) descendants from d group by all)
select execution_id, op_id, (len(f.path) - 1)::int depth, f.cur root_id, f.path, coalesce(descendants, 0) descendants,
  f.orphan orphan
from fin left join dc using (execution_id, op_id)
"""

_FUNCTION = """case when contains(execution_id, ':function:')
  then split_part(substr(execution_id, strpos(execution_id, ':function:') + 10), ':', 1) end"""

OPERATION_TREE_DEPTH_REPORT_SQL = "with recursive t as (" + OPERATION_TREE_SQL + "), " + _OPS + """,
c as (select execution_id, parent_id op_id, count(*) n from ops where parent_id is not null group by all),
x as (select """ + _FUNCTION + """ "function", depth, execution_id,
        case when type = 'CONTEXT' then coalesce(n, 0) end fan_out
      from t join ops using (execution_id, op_id) left join c using (execution_id, op_id))
select "function", depth, count(*) operations, count(distinct execution_id) executions, count(fan_out) contexts,
  avg(fan_out) mean_fan_out, quantile_disc(fan_out, 0.95) p95_fan_out, max(fan_out) max_fan_out
from x group by all
"""
