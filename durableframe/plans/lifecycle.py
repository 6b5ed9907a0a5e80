"""Running a fleet of executions: regressions after a release, work to start again, and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from ..functions import add_seconds, utc_date, utc_ts
from ..operators import history as H
from ..operators.ranking import position_in_group
from ..session import materialize, scratch_path
from .history import FOLD_EXECUTIONS_SQL, FOLD_OPERATIONS_SQL, events, function_name


#: Numbers of events of one execution that are handled together.
SLICE = 10_000


def step_regressions(spark: SparkSession, folder: str, release_at: str = "2026-03-16 00:00:00", percent: int = 95) -> DataFrame:
    """Failures and durations of steps before and since a release, per function and step name.

    The percentile is a duration that occurs.  Steps are ranked in slices of ten seconds, so a busy step is no burden.
    """
    group = ["function", "name"]
    took = F.unix_micros("ended_at") - F.unix_micros("started_at")
    steps = H.fold_operations(events(spark, folder)).filter("type = 'STEP'").select(
        function_name().alias("function"), "name", (F.col("started_at") >= utc_ts(release_at)).cast("string").alias("new"),
        "status", took.alias("took"), "execution_id", "op_id").dropna(subset=["took"])
    ranked = position_in_group(steps, [*group, "new"], ["took", "execution_id", "op_id"], F.floor(F.col("took") / 10_000_000))
    side = lambda new: F.col("new") == new
    counts = steps.groupBy(*group).agg(*(
        x for new, name in (("false", "old"), ("true", "new")) for x in (
            F.count_if(side(new)).alias(f"{name}_steps"),
            F.avg(F.when(side(new), (F.col("status") == "FAILED").cast("double"))).alias(f"{name}_failed_share"))))
    joined = ranked.select(F.col("function").alias("of"), F.col("name").alias("step"), "new", "took", "position") \
        .join(counts, F.expr("function <=> of and name <=> step"))
    reached = lambda new, name: F.min(F.when(side(new) & (F.col("position") * 100 >= F.col(f"{name}_steps") * percent), F.col("took"))) / 1e6
    return joined.groupBy(*counts.columns).agg(reached("false", "old").alias("old_p95_s"), reached("true", "new").alias("new_p95_s")) \
        .select(*group, "old_steps", "new_steps", "old_failed_share", "new_failed_share", "old_p95_s", "new_p95_s")


def redrive_failed_executions(spark: SparkSession, folder: str) -> DataFrame:
    """Work whose latest execution failed: one row per function and input, with its failures since the last success."""
    work = ["function", "input"]
    runs = H.fold_executions(events(spark, folder)).filter("started_at is not null").select(
        function_name().alias("function"), "input", "execution_id", "status", F.col("error.type").alias("error_type"),
        F.struct("started_at", "execution_id").alias("at"))
    latest = runs.groupBy(*work).agg(F.max_by(F.struct("status", "execution_id", "error_type"), "at").alias("last"),
                                     F.max(F.when(F.col("status") == "SUCCEEDED", F.col("at"))).alias("success")) \
        .filter("last.status = 'FAILED'")
    failed = runs.filter("status = 'FAILED'").select(F.col("function").alias("of"), F.col("input").alias("with"), "at")
    since = F.col("success").isNull() | (F.col("at") > F.col("success"))
    return failed.join(latest, F.expr("function <=> of and input <=> with")).filter(since) \
        .groupBy(*work, "last").agg(F.count(F.lit(1)).alias("failures")) \
        .select(*work, "last.execution_id", "last.error_type", "failures")


def redrive_job(spark: SparkSession, folder: str, out: str) -> str:
    """Write the queue of work to start again."""
    redrive_failed_executions(spark, folder).write.mode("overwrite").parquet(out)
    return out


def archive_history(history: DataFrame, archive: str, remaining: str, as_of: str, days: int = 7) -> DataFrame:
    """Move executions that ended and have been quiet for ``days`` days to an archive; returns their archived events.

    Archived events are partitioned by the date their execution ended and by run, all other events are written to the new
    folder ``remaining``.  Both together must hold every event once, else the run fails and ``history`` stays in use.  It
    is never changed here: replace it by ``remaining`` afterwards.  Repeating a run writes the same files again, and a
    run over what remains moves nothing.

    Events are shuffled once, by execution and slices of its events, so that a long execution is spread over many tasks.
    The table of ended executions compresses well and looks small; merge joins keep it off the driver.
    """
    spark, old = history.sparkSession, add_seconds(utc_ts(as_of), F.lit(-86_400 * days))
    quiet = history.groupBy("execution_id").agg(F.max("ts").alias("last")).filter(F.col("last") < old)
    ends = H.fold_executions(history.filter(F.col("event_type").isin(*H.EXECUTION_END)))
    ended = materialize(ends.join(quiet, "execution_id", "left_semi")
                        .select("execution_id", utc_date(F.col("ended_at")).alias("archive_date")), "ended-executions")
    content, seen = F.xxhash64(*history.columns).cast("decimal(38,0)"), Observation()
    sliced = history.withColumn("_slice", F.coalesce(F.floor(F.col("event_id") / SLICE), F.lit(-1)))
    once = sliced.repartition("execution_id", "_slice").dropDuplicates(["execution_id", "_slice", "event_id"]) \
        .observe(seen, F.count(F.lit(1)).alias("events"), F.coalesce(F.sum(content), F.lit(0)).alias("content"))
    dates = sliced.select("execution_id", "_slice").distinct().join(ended.hint("merge"), "execution_id")
    dated = materialize(once.join(dates, ["execution_id", "_slice"], "left").select(*history.columns, "archive_date"), "dated-events")
    dated.filter("archive_date is not null").withColumn("run", F.lit(as_of[:10])).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("archive_date", "run").parquet(archive)
    dated.filter("archive_date is null").drop("archive_date").write.mode("overwrite").parquet(remaining)
    written = T.StructType([*history.schema, T.StructField("archive_date", T.DateType()), T.StructField("run", T.StringType())])
    moved = spark.read.schema(written).parquet(archive).filter(F.col("run") == as_of[:10]).drop("run")
    kept = spark.read.schema(history.schema).parquet(remaining)
    total = lambda df: df.agg(F.count(F.lit(1)), F.coalesce(F.sum("content"), F.lit(0))).first()
    both = (total(moved.select("execution_id", content.alias("content")).join(ended.hint("merge"), "execution_id", "left_semi")),
            total(kept.select(content.alias("content"))))
    if (seen.get["events"], seen.get["content"]) != tuple(map(sum, zip(*both))):
        raise RuntimeError("archive and remaining history do not add up to the history; nothing was removed")
    return moved


def archive_finished_executions(spark: SparkSession, folder: str, as_of: str = "2026-04-01 00:00:00", store: str | None = None) -> DataFrame:
    """Archive finished executions after seven days, and report one row per moved execution."""
    store = store or scratch_path(spark, "history-archive")
    moved = archive_history(events(spark, folder), f"{store}/archive", f"{store}/remaining", as_of)
    sizes = moved.groupBy("execution_id", "archive_date").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.coalesce(F.octet_length("payload"), F.lit(0)).cast("long")).alias("payload_bytes"))
    deciding = F.col("event_type").isin("INVOCATION_COMPLETED", *H.EXECUTION_END)
    return H.fold_executions(moved.filter(deciding)).select("execution_id", "status", "ended_at").join(sizes, "execution_id") \
        .select("execution_id", "status", "ended_at", "archive_date", "events", "payload_bytes")


# DuckDB SQL stating the same results.
_FUNCTION = "split_part(nullif(substr(execution_id, strpos(execution_id, ':function:') + 10), execution_id), ':', 1)"
_FUNCTION = f"case when strpos(execution_id, ':function:') > 0 then {_FUNCTION} end"

STEP_REGRESSIONS_SQL = f"""
with s as (select {_FUNCTION} "function", name, status = 'FAILED' bad, started_at >= '2026-03-16 00:00:00+00' new,
             (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 took from ({FOLD_OPERATIONS_SQL})
           where type = 'STEP' and started_at is not null and ended_at is not null)
select "function", name, count(*) filter (where not new) old_steps, count(*) filter (where new) new_steps,
  avg(bad::int) filter (where not new) old_failed_share, avg(bad::int) filter (where new) new_failed_share,
  quantile_disc(took, 0.95) filter (where not new) old_p95_s, quantile_disc(took, 0.95) filter (where new) new_p95_s
from s group by all
"""

REDRIVE_FAILED_EXECUTIONS_SQL = f"""
with e as (select {_FUNCTION} "function", input, execution_id, status, error.type error_type,
             row_number() over (partition by "function", input order by started_at desc, execution_id desc) back
           from ({FOLD_EXECUTIONS_SQL}) where started_at is not null),
w as (select "function", input, min(back) filter (where status = 'SUCCEEDED') success from e group by all)
select e."function", e.input, first(execution_id order by back) execution_id, first(error_type order by back) error_type,
  count(*) filter (where status = 'FAILED' and (success is null or back < success)) failures
from e join w on e."function" is not distinct from w."function" and e.input is not distinct from w.input
group by e."function", e.input having first(status order by back) = 'FAILED'
"""

ARCHIVE_FINISHED_EXECUTIONS_SQL = f"""
with v as (select distinct on (execution_id, event_id) * from op_history),
q as (select execution_id, max(ts) last, count(*) events, sum(coalesce(strlen(payload), 0))::bigint payload_bytes from v group by all)
select execution_id, status, ended_at, timezone('UTC', ended_at)::date archive_date, events, payload_bytes
from ({FOLD_EXECUTIONS_SQL}) join q using (execution_id) where end_event is not null and last < '2026-03-25 00:00:00+00'
"""
