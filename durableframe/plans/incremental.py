"""Jobs that run again and again over growing input, and record what they did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import utc_ts
from ..operators import resume, retry
from ..operators.completion import builtin_rule, prepare_items, walk_batches
from ..operators.items import DEFAULT_CHUNK, idx_chunk
from ..operators.ranking import position_in_group
from ..operators.scopes import append_operations, child_id, scope_operations
from ..session import scratch_path
from ..sources.tables import read_table
from .retries import item_key, stand_in_fails
from .steps import run_item_scopes

#: Days on which :func:`process_new_items` runs, at midnight UTC.
RUN_DAYS = ("2026-03-08", "2026-03-15", "2026-03-22", "2026-03-29", "2026-04-05", "2026-04-12")


def process_new_items(spark: SparkSession, folder: str, ledger: str | None = None, days: tuple[str, ...] = RUN_DAYS,
                      policy: retry.RetryPolicy = retry.DEFAULT) -> DataFrame:
    """Run once a week over the items that have arrived, and reuse what earlier runs recorded.

    Every run sees the items enqueued so far.  It tries those that the ledger lacks and those whose retry is due, and
    appends the outcomes under its own run.  Give a ``ledger`` folder to keep it; repeating a run changes nothing.
    Returns one row per item seen: how far it is, its attempts, and its first and last run.
    """
    items = read_table(spark, folder, "work_items").groupBy("batch_id", "idx").agg(F.min("enqueued_at").alias("enqueued_at"))
    ledger = ledger or scratch_path(spark, "item-ledger")
    keys = items.select("batch_id", "idx").schema
    for day in days:
        at = utc_ts(f"{day} 00:00:00")
        seen = items.filter(F.col("enqueued_at") <= at).select("batch_id", "idx")
        resume.run_new(seen, ledger, day, at, item_key(), stand_in_fails, policy)
    return resume.progress(resume.read_runs(spark, ledger, keys), ["batch_id", "idx"])


def map_operations(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Run every map batch with a scope of three steps per item, and list its operations, nested and flat.

    A map's ID comes from its place among the maps of its execution, an item's from its index, and a step's from its place
    in the item.  Empty and invalid batches, items past the stop, and steps that did not run have no operations.
    """
    batches = read_table(spark, folder, "work_batches").filter("kind = 'map'")
    by_day = F.floor(F.unix_micros("submitted_at") / F.lit(86_400_000_000))
    maps = position_in_group(batches, ["execution_id"], ["submitted_at", "batch_id"], by_day) \
        .withColumn("map_id", child_id(None, F.col("position")))
    items = run_item_scopes(spark, folder).join(maps.select("batch_id"), "batch_id", "left_semi")
    prepared = prepare_items(items, ["idx"], idx_chunk(chunk_size), F.col("scope.status"))
    walk = walk_batches(prepared, builtin_rule(), config=batches)
    ran = walk.label(prepared).filter(F.col("label").isin("SUCCEEDED", "FAILED")) \
        .select("batch_id", "idx", "scope").join(maps.select("batch_id", "execution_id", "map_id", "map_name"), "batch_id")
    started = maps.join(walk.batches.filter("valid and total > 0"), "batch_id").select(
        "execution_id", F.col("map_id").alias("op_id"), F.lit(None).cast("string").alias("parent_id"),
        F.col("map_name").alias("name"), F.lit("Map").alias("sub_type"), F.lit("SUCCEEDED").alias("status"))
    out = None
    for flat in (False, True):
        name = F.concat("map_name", F.lit("-iteration-"), F.col("idx").cast("string"))
        inner = scope_operations(ran, ["execution_id"], child_id(F.col("map_id"), F.col("idx") + 1), F.col("map_id"), name,
                                 "MapIteration", ["parse", "stock", "confirm"], flat=flat)
        rows = started.unionByName(inner).select(F.lit(flat).alias("flat"), "*")
        out = rows if out is None else out.union(rows)
    return out


def record_map_ledger(spark: SparkSession, folder: str, ledger: str | None = None, run_id: str | None = None) -> DataFrame:
    """Record all map runs in a ledger; a rerun finds every operation by its ID and adds none.

    Give a ``ledger`` folder to keep it.  Each call needs its own ``run_id``; a new one is made where it is left out.
    """
    ledger, run_id = ledger or scratch_path(spark, "operation-ledger"), run_id or scratch_path(spark, "run").rpartition("/")[2]
    return append_operations(map_operations(spark, folder), ledger, run_id, ["flat", "execution_id", "op_id"])


# DuckDB SQL stating the same result.  Delays are far shorter than a week, so a retry is always due at the next run.
PROCESS_NEW_ITEMS_SQL = """
with r(run, due) as (select * from (values (1, timestamptz '2026-03-08 00:00:00+00'), (2, '2026-03-15 00:00:00+00'), (3, '2026-03-22 00:00:00+00'),
  (4, '2026-03-29 00:00:00+00'), (5, '2026-04-05 00:00:00+00'), (6, '2026-04-12 00:00:00+00'))),
i as (select batch_id, idx, min(run) first from (select distinct batch_id, idx, enqueued_at from work_items) join r
      on timezone('UTC', timezone('UTC', enqueued_at)) <= due group by all),
a as (select *, list_filter(range(1, 8 - first), lambda n: not regexp_full_match(
        substr(sha256(batch_id::varchar || ':' || idx::varchar || ':' || n::varchar), 1, 1), '[0-9]'))[1] ok_at from i),
b as (select *, coalesce(ok_at, 7 - first) attempts from a)
select batch_id, idx, case when ok_at is not null then 'SUCCEEDED' when attempts = 6 then 'FAILED' else 'PENDING' end status,
  attempts::int attempts, f.due first_run_at, l.due last_run_at
from b join r f on f.run = first join r l on l.run = first + attempts - 1
"""
