"""Jobs on when executions run: time spent running and suspended, and executions in flight at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions import utc_ts
from ..operators import history as H
from ..operators.completion import prefix_before
from .history import _EXECS, _FUNCTION, _OPS, events, fold_executions, function_name

HOUR = 3_600_000_000
#: Microseconds of time whose changes one window may hold; longer spans are joined by their sums.
SPAN = 60_000_000


def execution_time_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Wall time of every execution, split into running steps, suspended and other time, in seconds.

    A step runs from each start to its next event.  Between a failed attempt and the next one it is suspended, as are
    waits, callbacks, chained invokes and condition waits from start to end.  What has not ended lasts until the
    execution's latest event.  Time that overlaps counts once, and as running if anything runs.
    """
    ev = events(spark, folder)
    ops = H.fold_operations(ev)
    condition = (F.col("type") == "STEP") & F.coalesce(F.col("sub_type") == "WaitForCondition", F.lit(False))
    attempts = (ev.filter(F.col("op_id").isNotNull() & F.col("event_type").isin("STEP_STARTED", "STEP_SUCCEEDED", "STEP_FAILED"))
                .select("execution_id", "op_id", "event_id", "event_type", "ts").repartition("execution_id", "op_id")
                .dropDuplicates(["execution_id", "op_id", "event_id"])
                .join(ops.filter(condition), ["execution_id", "op_id"], "left_anti"))
    following = F.lead("ts").over(Window.partitionBy("execution_id", "op_id").orderBy("event_id"))
    attempts = attempts.select("execution_id", (F.col("event_type") == "STEP_STARTED").alias("runs"), "event_type",
                               F.col("ts").alias("start"), following.alias("end"))
    attempts = attempts.filter("runs or (event_type = 'STEP_FAILED' and end is not null)").drop("event_type")
    waits = ops.filter(F.col("type").isin("WAIT", "CALLBACK", "CHAINED_INVOKE") | condition).select(
        "execution_id", F.lit(False).alias("runs"), F.col("started_at").alias("start"), F.col("ended_at").alias("end"))
    bounds = ev.groupBy("execution_id").agg(F.unix_micros(F.min("ts")).alias("first"), F.unix_micros(F.max("ts")).alias("last"))
    spans = (attempts.unionByName(waits).join(bounds, "execution_id").select(
        "execution_id", "runs", F.unix_micros("start").alias("start"), F.coalesce(F.unix_micros("end"), "last").alias("end"))
        .filter("start < end"))
    changes = spans.select("execution_id", "runs", F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("change")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("change")))).alias("c"))
    changes = changes.groupBy("execution_id", "c.t").agg(
        F.sum(F.when(F.col("runs"), F.col("c.change")).otherwise(0)).alias("run"),
        F.sum(F.when(F.col("runs"), 0).otherwise(F.col("c.change"))).alias("wait"))
    at = prefix_before(changes, ["execution_id"], "t", ["run", "wait"], SPAN)

    def length(before: Column, after: Column) -> Column:
        """Total time in a state: the times at which it ends less those at which it begins."""
        return F.sum((before.cast("int") - after.cast("int")) * F.col("t").cast("decimal(20,0)"))

    run, wait = F.col("run0") + F.col("run"), F.col("wait0") + F.col("wait")
    spent = at.groupBy("execution_id").agg(
        length(F.col("run0") > 0, run > 0).alias("running"),
        length((F.col("run0") == 0) & (F.col("wait0") > 0), (run == 0) & (wait > 0)).alias("suspended"))
    wall = F.col("last") - F.col("first")
    running, suspended = (F.coalesce(F.col(c).cast("long"), F.lit(0)) for c in ("running", "suspended"))
    return bounds.join(spent, "execution_id", "left").select(
        "execution_id", (wall / 1e6).alias("wall_s"), (running / 1e6).alias("running_s"), (suspended / 1e6).alias("suspended_s"),
        ((wall - running - suspended) / 1e6).alias("other_s"))


def executions_in_flight(spark: SparkSession, folder: str, as_of: str = "2026-04-02 00:00:00") -> DataFrame:
    """Per function and UTC hour: executions started, in flight at any time, and the most in flight at one instant.

    An execution is in flight from its start to its end, both included, or to ``as_of`` if it has not ended by then.
    Starts and ends are counted per instant first, so a busy function is never ranked in one task.
    """
    limit = F.unix_micros(utc_ts(as_of))
    runs = fold_executions(spark, folder).select(
        function_name().alias("function"), F.unix_micros("started_at").alias("start"),
        F.least(F.unix_micros("ended_at"), limit).alias("end")).filter((F.col("start") <= limit) & (F.col("start") <= F.col("end")))
    changes = runs.select("function", F.explode(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("end").alias("t"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("c"))
    # Joins inside the prefix sums drop null keys, so a missing function name gets a flag and an empty text.
    changes = changes.groupBy(F.col("function").isNull().alias("_none"), F.coalesce("function", F.lit("")).alias("function"), "c.t").agg(
        F.sum("c.up").alias("up"), F.sum("c.down").alias("down"))
    at = prefix_before(changes, ["_none", "function"], "t", ["up", "down"], SPAN)
    before = F.col("up0") - F.col("down0")
    hours = at.groupBy("_none", "function", F.floor(F.col("t") / HOUR).alias("hour")).agg(
        F.sum("up").alias("started"), F.min_by(before, "t").alias("before"), F.max(before + F.col("up")).alias("peak"),
        F.max_by(before + F.col("up") - F.col("down"), "t").alias("after"))
    following = F.lead("hour").over(Window.partitionBy("_none", "function").orderBy("hour"))
    # Hours without a change keep what was in flight before them.
    quiet = F.when((F.col("after") > 0) & (following > F.col("hour") + 1), F.sequence(F.col("hour") + 1, following - 1))
    hours = hours.withColumn("quiet", quiet)
    busy = hours.select("_none", "function", "hour", "started", (F.col("before") + F.col("started")).alias("in_flight"), "peak")
    still = hours.select("_none", "function", F.explode("quiet").alias("hour"), F.lit(0).cast("long").alias("started"),
                         F.col("after").alias("in_flight"), F.col("after").alias("peak"))
    return busy.unionByName(still).select(
        F.when(~F.col("_none"), F.col("function")).alias("function"), F.timestamp_micros(F.col("hour") * HOUR).alias("hour"),
        "started", "in_flight", "peak")


# DuckDB SQL stating the same results over the raw tables, used as an independent check: it compares every moment at
# which something changes with every interval.
EXECUTION_TIME_BREAKDOWN_SQL = "with " + _OPS + """,
cond as (select execution_id, op_id from ops where type = 'STEP' and sub_type = 'WaitForCondition'),
b as (select execution_id, min(ts) f, max(ts) l from e group by all),
a as (select execution_id, op_id, event_type, ts, lead(ts) over (partition by execution_id, op_id order by event_id) nxt
      from e where op_id is not null and event_type in ('STEP_STARTED', 'STEP_SUCCEEDED', 'STEP_FAILED')),
i as (select execution_id, event_type = 'STEP_STARTED' runs, ts s, coalesce(nxt, l) f
      from a anti join cond using (execution_id, op_id) join b using (execution_id)
      where event_type = 'STEP_STARTED' or (event_type = 'STEP_FAILED' and nxt is not null)
      union all
      select execution_id, false, started_at, coalesce(ended_at, l) from ops join b using (execution_id)
      where type in ('WAIT', 'CALLBACK', 'CHAINED_INVOKE') or (type = 'STEP' and sub_type = 'WaitForCondition')),
j as (select distinct * from i where s < f),
t as (select distinct execution_id, unnest([s, f]) t from j),
p as (select execution_id, t, lead(t) over (partition by execution_id order by t) u from t),
x as (select p.execution_id, t, u, coalesce(bool_or(runs), false) r, count(runs) > 0 any_
      from p left join j on j.execution_id = p.execution_id and s <= t and f >= u where u is not null group by all),
y as (select execution_id, sum(epoch_us(u) - epoch_us(t)) filter (where r) r,
        sum(epoch_us(u) - epoch_us(t)) filter (where any_ and not r) w from x group by all),
z as (select execution_id, epoch_us(l) - epoch_us(f) wall, coalesce(r, 0) r, coalesce(w, 0) w from b left join y using (execution_id))
select execution_id, wall / 1e6 wall_s, r / 1e6 running_s, w / 1e6 suspended_s, (wall - r - w) / 1e6 other_s from z
"""

EXECUTIONS_IN_FLIGHT_SQL = "with " + _EXECS + """,
r as (select """ + _FUNCTION + """ "function", started_at s, least(ended_at, timestamptz '2026-04-02 00:00:00+00') f from execs
      where started_at <= timestamptz '2026-04-02 00:00:00+00' and (ended_at is null or ended_at >= started_at)),
h as (select *, unnest(range(epoch_us(s) // 3600000000, epoch_us(f) // 3600000000 + 1)) h from r),
n as (select "function", h, count(*) in_flight, count(*) filter (where epoch_us(s) // 3600000000 = h) started from h group by all),
m as (select distinct "function", h, greatest(s, make_timestamptz(h * 3600000000)) t from h),
c as (select m."function", m.h, m.t, count(*) c from m join h on h."function" is not distinct from m."function" and h.h = m.h
        and h.s <= m.t and h.f >= m.t group by all),
k as (select "function", h, max(c) peak from c group by all)
select n."function", make_timestamptz(n.h * 3600000000) as "hour", started, in_flight, peak
from n join k on n."function" is not distinct from k."function" and n.h = k.h
"""
