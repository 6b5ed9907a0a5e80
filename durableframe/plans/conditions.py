"""Condition waits: iterate a check until done, and poll external targets on a schedule."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ..functions import add_seconds, json_integral, json_string, json_value
from ..sources.tables import read_table

#: Default condition policy: 60 attempts, 5 s initial delay growing by 1.5 up to 300 s.
MAX_ATTEMPTS = 60
INITIAL_S, RATE, CAP_S = 5.0, 1.5, 300.0


def condition_requests(history: DataFrame) -> DataFrame:
    """Condition-wait steps with the target and integer threshold of their first STARTED event."""
    starts = history.filter((F.col("event_type") == "STEP_STARTED") & (F.col("sub_type") == "WaitForCondition")
                            & F.col("op_id").isNotNull())
    first = starts.groupBy("execution_id", "op_id").agg(
        F.min_by(F.struct("payload", "ts"), F.col("event_id")).alias("f"))
    v = json_value(F.col("f.payload"))
    return first.select("execution_id", "op_id", F.col("f.ts").alias("started_at"),
                        json_integral(v, "threshold").alias("threshold"), json_string(v, "target").alias("target_id"))


def iterate(initial: Column, step, done, max_attempts: int) -> Column:
    """Feed a state through ``step`` until ``done(state)`` or ``max_attempts`` checks, per row.

    The check runs before the limit is tested, so success on the last attempt counts.  Runs as
    one higher-order ``aggregate`` expression inside the JVM.  Returns a struct of the final
    ``state``, ``done`` and ``checks``.
    """
    start = F.struct(initial.alias("state"), F.lit(False).alias("done"), F.lit(0).alias("checks"))

    def merge(acc, _):
        nxt = step(acc["state"])
        return F.when(acc["done"], acc).otherwise(
            F.struct(nxt.alias("state"), done(nxt).alias("done"), (acc["checks"] + 1).alias("checks")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(max_attempts)), start, merge)


def iterate_until(spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per condition wait: count up from 0 until the threshold is reached or attempts run out."""
    req = condition_requests(read_table(spark, folder, "op_history")).filter(F.col("threshold").isNotNull())
    t = F.col("threshold")
    out = iterate(F.lit(0).cast("long"), lambda s: s + 1, lambda s: s >= t, max_attempts)
    r = req.select("execution_id", "op_id", t.try_cast("int").alias("threshold"), out.alias("o"))
    return r.select("execution_id", "op_id", "threshold",
                    F.when(F.col("o.done"), F.lit("SUCCEEDED")).otherwise(F.lit("FAILED")).alias("status"),
                    F.when(F.col("o.done"), F.col("o.state")).cast("int").alias("result"),
                    F.col("o.checks").cast("int").alias("checks"))


def poll_offsets(max_attempts: int = MAX_ATTEMPTS) -> Column:
    """Seconds from the start to poll k (k = 1..n): the sum of the earlier delays, as an array.

    Delays are whole seconds, halves rounded up: 5, 8, 11, 17 and so on.
    """
    delays = [math.floor(min(INITIAL_S * RATE ** (j - 1), CAP_S) + 0.5) for j in range(1, max_attempts + 1)]
    offsets, total = [], 0
    for d in delays:
        offsets.append(total)
        total += d
    return F.array(*[F.lit(o) for o in offsets])


def latest_as_of(probes: DataFrame, observations: DataFrame, key: str, bucket_seconds: int = 60) -> DataFrame:
    """For each probe row (``key``, time ``t``), the latest observation with ``ts <= t``.

    An as-of join without a range join and without putting a whole key in one task:

    * within a time bucket, probes and observations of one key are unioned and the latest
      observation is carried forward with ``last(..., ignorenulls)`` over ``(key, bucket)``;
    * the latest observation of earlier buckets comes from one row per ``(key, bucket)`` (a
      partial aggregate), carried forward by a window over buckets, whose size is bounded by the
      time span, not by the number of observations.

    ``observations`` has ``key, ts, seq`` and an ``o`` struct; ties on ``ts`` go to the highest
    seq.  Adds ``latest`` (the ``o`` struct or null).
    """
    width = bucket_seconds * 1_000_000
    probes = probes.withColumn("_b", F.floor(F.unix_micros("t") / width))
    obs = observations.withColumn("_b", F.floor(F.unix_micros("ts") / width))
    last_in_bucket = obs.groupBy(key, "_b").agg(F.max_by("o", F.struct("ts", "seq")).alias("_o"))
    buckets = (probes.select(key, "_b").distinct().select(key, "_b", F.lit(0).alias("_kind"), F.lit(None).alias("_o"))
               .unionByName(last_in_bucket.select(key, "_b", F.lit(1).alias("_kind"), "_o")))
    before = Window.partitionBy(key).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carried = (buckets.withColumn("_carry", F.last("_o", ignorenulls=True).over(before))
               .filter(F.col("_kind") == 0).select(key, "_b", "_carry"))
    probe_cols = [c for c in probes.columns if c not in (key, "t", "_b")]
    rows = (probes.select(key, "_b", "t", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("seq"),
                          F.lit(None).cast(observations.schema["o"].dataType).alias("o"), *probe_cols)
            .unionByName(obs.select(key, "_b", F.col("ts").alias("t"), F.lit(0).alias("_kind"), "seq", "o",
                                    *[F.lit(None).cast(probes.schema[c].dataType).alias(c) for c in probe_cols])))
    within = (Window.partitionBy(key, "_b").orderBy("t", "_kind", "seq")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("_in", F.last("o", ignorenulls=True).over(within)).filter(F.col("_kind") == 1)
    return (found.join(carried, [key, "_b"], "left")
            .select(key, "t", *probe_cols, F.coalesce(F.col("_in"), F.col("_carry")).alias("latest")))


def poll_until(spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """For each condition wait, the first scheduled poll at which its target's latest observation
    meets the condition (state DONE or value at or above the threshold)."""
    req = condition_requests(read_table(spark, folder, "op_history")).filter(
        F.col("threshold").isNotNull() & F.col("target_id").isNotNull())
    obs = (read_table(spark, folder, "observations").dropDuplicates(["seq"])
           .select("target_id", "ts", "seq", F.struct("value", "state").alias("o")))
    polls = req.select("execution_id", "op_id", "target_id", "threshold", "started_at",
                       F.posexplode(poll_offsets(max_attempts)).alias("k", "offset"))
    polls = polls.select("execution_id", "op_id", "target_id", "threshold", (F.col("k") + 1).alias("poll"),
                         add_seconds(F.col("started_at"), F.col("offset")).alias("t"))
    latest = latest_as_of(polls, obs, "target_id")
    meets = (F.col("latest.state") == "DONE") | F.coalesce(F.col("latest.value") >= F.col("threshold"), F.lit(False))
    hit = (latest.filter(F.coalesce(meets, F.lit(False))).groupBy("execution_id", "op_id")
           .agg(F.min_by(F.struct("poll", "t", F.col("latest.value").alias("value")), F.col("poll")).alias("h")))
    out = req.join(hit, ["execution_id", "op_id"], "left")
    ok = F.col("h").isNotNull()
    return out.select("execution_id", "op_id", "target_id",
                      F.when(ok, F.lit("SUCCEEDED")).otherwise(F.lit("FAILED")).alias("status"),
                      F.when(ok, F.col("h.poll")).otherwise(F.lit(max_attempts)).cast("int").alias("poll"),
                      F.col("h.t").alias("polled_at"), F.col("h.value").alias("value"))


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
_REQUESTS = """e as (select distinct on (execution_id, event_id) * from op_history),
q0 as (select execution_id, op_id, first(struct_pack(p := payload, ts := ts) order by event_id) f from e
       where event_type = 'STEP_STARTED' and sub_type = 'WaitForCondition' and op_id is not null group by all),
q as (select execution_id, op_id, f.ts started_at,
        case when json_type(try_cast(f.p as json), '$.threshold') in ('UBIGINT', 'BIGINT')
             and json_type(try_cast(f.p as json)) = 'OBJECT'
             then json_extract(f.p, '$.threshold')::bigint end threshold,
        case when json_type(try_cast(f.p as json), '$.target') = 'VARCHAR' and json_type(try_cast(f.p as json)) = 'OBJECT'
             then json_extract_string(f.p, '$.target') end target_id
      from q0)"""

ITERATE_UNTIL_SQL = "with " + _REQUESTS + """
select execution_id, op_id, threshold::int threshold,
  case when greatest(threshold, 1) <= 60 then 'SUCCEEDED' else 'FAILED' end status,
  case when greatest(threshold, 1) <= 60 then greatest(threshold, 1) end::int result,
  least(greatest(threshold, 1), 60)::int checks
from q where threshold is not null
"""

POLL_UNTIL_SQL = "with " + _REQUESTS + """,
d as (select k, floor(least(5 * pow(1.5, k - 1), 300) + 0.5) d from range(1, 61) t(k)),
o as (select k, coalesce(sum(d) over (order by k rows between unbounded preceding and 1 preceding), 0) off from d),
obs as (select distinct on (seq) * from observations),
p as (select q.*, o.k poll, make_timestamptz(epoch_us(q.started_at) + round(o.off * 1000000)::bigint) t
      from q, o where q.threshold is not null and q.target_id is not null),
l as (select p.*, (select first(struct_pack(value := b.value, state := b.state) order by b.ts desc, b.seq desc)
                   from obs b where b.target_id = p.target_id and b.ts <= p.t) x from p),
h as (select execution_id, op_id, first(struct_pack(poll := poll, t := t, v := x.value) order by poll) m from l
      where x.state = 'DONE' or x.value >= threshold group by all)
select q.execution_id, q.op_id, q.target_id, case when m is null then 'FAILED' else 'SUCCEEDED' end status,
  coalesce(m.poll, 60)::int poll, m.t polled_at, m.v value
from q left join h using (execution_id, op_id) where q.threshold is not null and q.target_id is not null
"""
