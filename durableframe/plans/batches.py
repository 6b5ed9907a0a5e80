"""Jobs over map and parallel batches: completion walks, combinators and throttles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import utc_ts
from ..operators.completion import (CompletionRule, INVALID, builtin_rule, prepare_items, quorum_rule,
                                    walk_batches)
from ..operators.topk import top_k_per_group
from ..operators.items import DEFAULT_CHUNK, distinct_finished_items, distinct_items, idx_chunk
from ..sources.tables import read_table


#: Chunk of rows whose leading order column is null: walked last.
LAST_CHUNK = 2 ** 62


def _items(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    items = read_table(spark, folder, "work_items")
    return distinct_items(items, idx_chunk(chunk_size))


def _index_walk(spark, folder, chunk_size=DEFAULT_CHUNK):
    batches = read_table(spark, folder, "work_batches")
    items = _items(spark, folder, chunk_size)
    known = items.join(batches.select("batch_id"), "batch_id", "left_semi")
    prepared = prepare_items(known, ["idx"], F.col("_chunk"), F.col("outcome.status"))
    walk = walk_batches(prepared, builtin_rule("kind"), config=batches)
    return batches, items, prepared, walk


def run_map_batches(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Where and why every batch stopped under its completion policy, walking items by index.

    One row per batch row: size, succeeded, failed, skipped, pending, reason and all_succeeded.
    Invalid configurations (``min_successful`` above the size, a fraction on a parallel batch)
    get reason INVALID and zero counts.
    """
    batches, _, _, walk = _index_walk(spark, folder, chunk_size)
    s = walk.batches
    valid = F.coalesce(F.col("reason") != INVALID, F.lit(True))
    zero = F.lit(0).cast("long")
    return (batches.select("batch_id", "map_name").join(s, "batch_id", "inner").select(
        "batch_id", "map_name",
        F.when(valid, F.col("total")).otherwise(zero).alias("size"),
        "succeeded", "failed", "skipped", "pending", "reason",
        F.when(F.col("reason").isNull() | ~valid, F.lit(None).cast("boolean"))
         .otherwise(F.col("failed") == 0).alias("all_succeeded")))


def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows whose batch has no batch row (quarantined by :func:`run_map_batches_job`)."""
    batches = read_table(spark, folder, "work_batches")
    return read_table(spark, folder, "work_items").join(batches.select("batch_id"), "batch_id", "left_anti")


def batch_item_outcomes(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Every item labelled as it ends under its batch's policy (SUCCEEDED, FAILED, SKIPPED, PENDING, INVALID)."""
    _, _, prepared, walk = _index_walk(spark, folder, chunk_size)
    return walk.label(prepared).select(
        "batch_id", "idx", "label", "reason", F.col("stop_ord.idx").cast("int").alias("stop_idx"))


def run_map_batches_job(spark: SparkSession, folder: str, out: str, chunk_size: int = DEFAULT_CHUNK) -> dict:
    """Run the map-batch walk and write its tables under ``out``.

    Writes ``quarantine`` (item rows without a batch row), ``item_outcomes`` (per-item labels
    including SKIPPED) and ``batch_summary``; returns their paths.
    """
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("quarantine", "item_outcomes", "batch_summary")}
    orphan_items(spark, folder).write.mode("overwrite").parquet(paths["quarantine"])
    batch_item_outcomes(spark, folder, chunk_size).write.mode("overwrite").parquet(paths["item_outcomes"])
    run_map_batches(spark, folder, chunk_size).write.mode("overwrite").parquet(paths["batch_summary"])
    return paths


def race_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Replay an observed race: each map batch's policy applied to its finished items in finishing order.

    Items are walked by ``(finished_at, idx)``; unfinished items take no part and are not
    counted in the total.
    """
    batches = read_table(spark, folder, "work_batches").filter(F.col("kind") == "map")
    raw = read_table(spark, folder, "work_items")
    with_rows = raw.select("batch_id").distinct()
    finished = raw.filter(F.col("outcome").isNotNull())
    items = distinct_finished_items(finished.join(batches.select("batch_id"), "batch_id", "left_semi"))
    prepared = prepare_items(items, ["finished_at", "idx"], F.col("_chunk"), F.col("outcome.status"))
    cfg = batches.join(with_rows, "batch_id", "left_semi")
    walk = walk_batches(prepared, builtin_rule(None), config=cfg)
    valid = F.coalesce(F.col("reason") != INVALID, F.lit(True))
    zero = F.lit(0).cast("long")
    return walk.batches.select(
        "batch_id", F.when(valid, F.col("total")).otherwise(zero).alias("size"),
        "succeeded", "failed", "skipped", "reason",
        F.when(valid, F.col("failed") == 0).alias("all_succeeded"))


def custom_completion(spark: SparkSession, folder: str, required_successes: int = 2,
                      failure_limit: int = 2, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Stop each batch by a quorum rule: succeed at ``required_successes``, fail at ``failure_limit`` failures."""
    items = _items(spark, folder, chunk_size)
    prepared = prepare_items(items, ["idx"], F.col("_chunk"), F.col("outcome.status"))
    walk = walk_batches(prepared, quorum_rule(required_successes, failure_limit))
    return walk.batches.select(
        "batch_id", F.col("total").alias("size"), "succeeded", "failed", "skipped", "pending", "reason",
        F.when(F.col("reason") == "CUSTOM_COMPLETION_SUCCEEDED", F.lit(True))
         .when(F.col("reason") == "CUSTOM_COMPLETION_FAILED", F.lit(False)).alias("completion_succeeded"))


LINE_ORDER = ["l_linenumber", "l_partkey", "l_suppkey", "l_shipdate", "l_returnflag"]


def prepare_lines(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Order lines as items of batches, in line order; a returned line is a failed item."""
    lines = read_table(spark, folder, "lineitem").select("l_orderkey", *LINE_ORDER)
    lines = lines.withColumn("batch_id", F.col("l_orderkey")).withColumn(
        "_status", F.when(F.col("l_returnflag") == "R", F.lit("FAILED")).otherwise(F.lit("SUCCEEDED")))
    # Lines equal in every order column share their status, so the walk's position-based counts
    # need no tie-breaking among them.
    chunk = F.coalesce(F.floor(F.col("l_linenumber") / chunk_size).cast("long"), F.lit(LAST_CHUNK))
    prepared = prepare_items(lines, LINE_ORDER, chunk, F.col("_status"))
    # Shuffle before the per-chunk aggregation: its sorted order lists gain nothing from a
    # map-side combine, and after the shuffle every core works on them, not just the scan tasks.
    return prepared.repartition("batch_id", "_chunk")


def returned_lines_tolerance(spark: SparkSession, folder: str, max_failures: int = 1,
                             chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Orders as batches and returned lines as failures, under a tolerance of ``max_failures``.

    Lines are walked by line number, part, supplier, ship date and return flag; a batch stops
    with FAILURE_TOLERANCE_EXCEEDED once failures exceed the tolerance.
    """
    rule = CompletionRule(failure_limit=lambda total: F.lit(max_failures).cast("long"))
    walk = walk_batches(prepare_lines(spark, folder, chunk_size), rule)
    return walk.batches.select("batch_id", F.col("total").alias("size"), "succeeded", "failed",
                               "skipped", "reason")


def all_of_members(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, every result in input order, or the first non-success in input order.

    The first member (by idx) that is not SUCCEEDED decides: FAILED when it failed, OPEN when
    it is unfinished.  Results keep nulls in place.  The decision is a partial aggregate; the
    ordered result list is built only for batches that succeeded.
    """
    items = read_table(spark, folder, "work_items").dropDuplicates(["batch_id", "idx"])
    st = F.col("outcome.status")
    not_ok = F.coalesce(st, F.lit("")) != "SUCCEEDED"
    first_bad = F.min_by(F.struct("idx", st.alias("status"), F.col("outcome.error.type").alias("et")),
                         F.when(not_ok, F.col("idx")))
    decided = items.groupBy("batch_id").agg(
        F.min(F.when(not_ok, F.col("idx"))).alias("first_idx"), first_bad.alias("bad"))
    ok_batches = decided.filter(F.col("first_idx").isNull()).select("batch_id")
    results = (items.join(ok_batches, "batch_id", "left_semi").groupBy("batch_id")
               .agg(F.sort_array(F.collect_list(F.struct("idx", F.col("outcome.result").alias("r"))))
                    .alias("all")))
    status = (F.when(F.col("first_idx").isNull(), F.lit("SUCCEEDED"))
              .when(F.col("bad.status").isNull(), F.lit("OPEN")).otherwise(F.lit("FAILED")))
    return decided.join(results, "batch_id", "left").select(
        "batch_id", status.alias("status"),
        F.when(F.col("first_idx").isNull(), F.transform("all", lambda x: x["r"])).alias("results"),
        F.col("first_idx").cast("int").alias("first_idx"),
        F.when(F.col("bad.status").isNotNull(), F.col("bad.et")).alias("error_type"))


def any_of_members(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch, the first member to finish (smallest finished_at, then idx), even if it failed."""
    items = read_table(spark, folder, "work_items").filter(
        F.col("outcome").isNotNull() & F.col("finished_at").isNotNull())
    first = F.min_by(F.struct("idx", F.col("outcome.status").alias("status"),
                              F.col("outcome.result").alias("result"),
                              F.col("outcome.error.type").alias("error_type"), "finished_at"),
                     F.struct("finished_at", "idx"))
    return items.groupBy("batch_id").agg(first.alias("m")).select(
        "batch_id", "m.idx", "m.status", "m.result", "m.error_type", "m.finished_at")


def admit_next_items(spark: SparkSession, folder: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """Per-batch throttle at ``as_of``: the oldest queued items that fit beside those in flight.

    ``free = max_concurrency - in_flight``; queued items are ranked by (enqueued_at, idx) and the
    first ``free`` are admitted with their 1-based slot.
    """
    at = utc_ts(as_of)
    batches = read_table(spark, folder, "work_batches").filter(F.col("max_concurrency").isNotNull())
    items = (read_table(spark, folder, "work_items").filter(F.col("enqueued_at") <= at)
             .join(batches.select("batch_id"), "batch_id", "left_semi")
             .dropDuplicates(["batch_id", "idx"]))
    in_flight = items.filter(F.col("finished_at") > at).groupBy("batch_id").agg(F.count(F.lit(1)).alias("busy"))
    free = (batches.join(in_flight, "batch_id", "left")
            .select("batch_id", (F.col("max_concurrency") - F.coalesce(F.col("busy"), F.lit(0))).alias("free"))
            .filter(F.col("free") > 0))
    queued = items.filter(F.col("outcome").isNull()).join(free, "batch_id", "inner")
    ranked = top_k_per_group(queued, "batch_id", ["enqueued_at", "idx"], F.col("free"), rank_col="slot")
    return ranked.select("batch_id", "idx", F.col("slot").cast("int"), "enqueued_at")


def batch_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed items grouped by map name and error type."""
    batches = read_table(spark, folder, "work_batches").select("batch_id", "map_name")
    items = (read_table(spark, folder, "work_items").filter(F.col("outcome.status") == "FAILED")
             .dropDuplicates(["batch_id", "idx"]).join(batches, "batch_id", "inner"))
    return items.groupBy("map_name", F.col("outcome.error.type").alias("error_type")).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("batch_id").alias("batches"),
        F.max("outcome.attempt").alias("max_attempt"))


# DuckDB SQL stating the same results over the raw tables, used as an independent check.  The
# SQL walks each batch with running sums in one window per batch, which is the plain sequential
# statement of the completion rule.
def _walk_sql(items: str, config: str, order: str, end_reason: str | None = "'ALL_COMPLETED'",
              success_reason: str = "'MIN_SUCCESSFUL_REACHED'",
              failure_reason: str = "'FAILURE_TOLERANCE_EXCEEDED'") -> str:
    end = f"when u = 0 and p = total then {end_reason}" if end_reason else ""
    end_flag = "or (u = 0 and p = total)" if end_reason else "or (u = 0 and p = total)"
    return f"""
i as ({items}),
t as (select batch_id, count(*) total from i group by all),
c as (select cfg.*, coalesce(t.total, 0) total from ({config}) cfg left join t using (batch_id)),
w as (select i.*, row_number() over o p,
        sum(case when st = 'SUCCEEDED' then 1 else 0 end) over o s,
        sum(case when st is not null and st <> 'SUCCEEDED' then 1 else 0 end) over o f,
        sum(case when st is null then 1 else 0 end) over o u
      from i window o as (partition by batch_id order by {order} rows unbounded preceding)),
ev as (select w.*, c.ms, c.lim, c.total,
         case when st is null and u = 1 then 'PENDING'
              when u = 0 and c.ms is not null and s >= c.ms then {success_reason}
              when u = 0 and c.lim is not null and f > c.lim then {failure_reason}
              {end} end ev,
         (st is null and u = 1) or (u = 0 and ((c.ms is not null and s >= c.ms) or (c.lim is not null and f > c.lim)
           {end_flag})) stops
       from w join c using (batch_id)),
stop as (select batch_id, first(struct_pack(p := p, idx := idx, ev := ev, s := s, f := f) order by p) x
         from ev where stops group by all),
summary as (
  select c.batch_id, c.total, c.invalid,
    case when c.invalid then 'INVALID'
         when c.ms <= 0 then {success_reason} when c.lim < 0 then {failure_reason}
         when c.total = 0 then {end_reason or 'null'}
         when x.ev = 'PENDING' then null else x.ev end reason,
    c.invalid or c.ms <= 0 or c.lim < 0 or c.total = 0 as pre,
    x.p stop_p, x.idx stop_idx, x.ev stop_ev, x.s ws, x.f wf
  from c left join stop using (batch_id)),
counts as (
  select *,
    case when invalid or pre then 0 else ws end succeeded,
    case when invalid or pre then 0 else wf end failed,
    case when invalid then 0 when pre then total when stop_ev = 'PENDING' then 0 else total - stop_p end skipped,
    case when invalid or pre then 0 when stop_ev = 'PENDING' then total - stop_p + 1 else 0 end pending
  from summary)"""


_MAP_ITEMS = "select distinct on (batch_id, idx) batch_id, idx, outcome.status st from work_items"
_MAP_CONFIG = """select batch_id, map_name, min_successful ms,
  least(max_failures, floor((select count(*) from i where i.batch_id = b.batch_id) * max_failure_fraction::double))::bigint lim,
  coalesce(min_successful > (select count(*) from i where i.batch_id = b.batch_id)
           or (kind = 'parallel' and max_failure_fraction is not null), false) invalid
  from work_batches b"""

RUN_MAP_BATCHES_SQL = "with " + _walk_sql(
    _MAP_ITEMS + " where batch_id in (select batch_id from work_batches)", _MAP_CONFIG, "idx") + """
select batch_id, m.map_name, case when invalid then 0 else total end size, succeeded, failed, skipped, pending,
  reason, case when reason is null or reason = 'INVALID' then null else failed = 0 end all_succeeded
from counts join (select batch_id, map_name from c) m using (batch_id)
"""

BATCH_ITEM_OUTCOMES_SQL = "with " + _walk_sql(
    _MAP_ITEMS + " where batch_id in (select batch_id from work_batches)", _MAP_CONFIG, "idx") + """
select w.batch_id, w.idx,
  case when k.invalid then 'INVALID' when k.pre then 'SKIPPED'
       when k.stop_ev = 'PENDING' then case when w.p < k.stop_p then w.st else 'PENDING' end
       when w.p <= k.stop_p then w.st else 'SKIPPED' end label,
  k.reason, case when k.reason is null or k.reason = 'INVALID' or k.pre then null else k.stop_idx end stop_idx
from w join counts k using (batch_id)
"""

RACE_COMPLETION_SQL = "with " + _walk_sql(
    """select distinct on (batch_id, idx) batch_id, idx, finished_at, outcome.status st from work_items
       where outcome is not null and batch_id in (select batch_id from work_batches where kind = 'map')""",
    """select batch_id, min_successful ms,
         least(max_failures, floor((select count(*) from i where i.batch_id = b.batch_id)
                                   * max_failure_fraction::double))::bigint lim,
         coalesce(min_successful > (select count(*) from i where i.batch_id = b.batch_id), false) invalid
       from work_batches b where kind = 'map' and batch_id in (select batch_id from work_items)""",
    "finished_at nulls last, idx") + """
select batch_id, case when invalid then 0 else total end size, succeeded, failed, skipped, reason,
  case when invalid then null else failed = 0 end all_succeeded
from counts
"""

CUSTOM_COMPLETION_SQL = "with " + _walk_sql(
    _MAP_ITEMS, "select distinct batch_id, 2::bigint ms, 1::bigint lim, false invalid from work_items", "idx",
    end_reason=None, success_reason="'CUSTOM_COMPLETION_SUCCEEDED'",
    failure_reason="'CUSTOM_COMPLETION_FAILED'") + """
select batch_id, total size, succeeded, failed, skipped, pending, reason,
  case reason when 'CUSTOM_COMPLETION_SUCCEEDED' then true when 'CUSTOM_COMPLETION_FAILED' then false end
    completion_succeeded
from counts
"""

RETURNED_LINES_TOLERANCE_SQL = "with " + _walk_sql(
    """select l_orderkey batch_id, l_linenumber, l_partkey, l_suppkey, l_shipdate, l_returnflag, 0 idx,
         case when l_returnflag = 'R' then 'FAILED' else 'SUCCEEDED' end st from lineitem""",
    "select distinct l_orderkey batch_id, null::bigint ms, 1::bigint lim, false invalid from lineitem",
    "l_linenumber, l_partkey, l_suppkey, l_shipdate, l_returnflag") + """
select batch_id, total size, succeeded, failed, skipped, reason from counts
"""

ALL_OF_MEMBERS_SQL = """
with i as (select distinct on (batch_id, idx) * from work_items),
b as (select batch_id,
        first(struct_pack(idx := idx, st := outcome.status, et := outcome.error.type) order by idx)
          filter (where outcome.status is distinct from 'SUCCEEDED') bad,
        list(outcome.result order by idx) results
      from i group by all)
select batch_id,
  case when bad is null then 'SUCCEEDED' when bad.st is null then 'OPEN' else 'FAILED' end status,
  case when bad is null then results end results, bad.idx first_idx,
  case when bad.st is not null then bad.et end error_type
from b
"""

ANY_OF_MEMBERS_SQL = """
with i as (select distinct on (batch_id, idx) * from work_items where outcome is not null and finished_at is not null)
select batch_id, first(idx order by finished_at, idx) idx, first(outcome.status order by finished_at, idx) status,
  first(outcome.result order by finished_at, idx) result, first(outcome.error.type order by finished_at, idx) error_type,
  min(finished_at) finished_at
from i group by all
"""

ADMIT_NEXT_ITEMS_SQL = """
with b as (select * from work_batches where max_concurrency is not null),
i as (select distinct on (batch_id, idx) * from work_items
      where enqueued_at <= timestamptz '2026-03-15 00:00:00+00' and batch_id in (select batch_id from b)),
f as (select b.batch_id, b.max_concurrency - count(i.idx) filter (where i.finished_at > timestamptz '2026-03-15 00:00:00+00') free
      from b left join i using (batch_id) group by b.batch_id, b.max_concurrency),
q as (select i.batch_id, idx, enqueued_at, f.free,
        row_number() over (partition by i.batch_id order by enqueued_at, idx) slot
      from i join f using (batch_id) where outcome is null)
select batch_id, idx, slot::int slot, enqueued_at from q where slot <= free
"""

BATCH_ERROR_REPORT_SQL = """
with i as (select distinct on (batch_id, idx) * from work_items where outcome.status = 'FAILED')
select b.map_name, i.outcome.error.type error_type, count(*) failures, count(distinct i.batch_id) batches,
  max(i.outcome.attempt) max_attempt
from i join work_batches b using (batch_id) group by all
"""
