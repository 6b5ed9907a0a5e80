"""Per-item step jobs over batch items: isolated attempts, scopes, fallbacks and branches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions import json_array_len, json_complete, json_field, json_integral, json_kind, json_string, json_value
from ..operators.completion import builtin_rule, prepare_items, walk_batches
from ..operators.items import DEFAULT_CHUNK, distinct_items, idx_chunk, map_items
from ..operators.steps import Step, parallel_branches, run_scope, with_fallback
from ..sources.tables import read_table

#: Error types that a fallback result may replace (transient upstream errors).
FALLBACK_ERROR_TYPES = ["app.flows.UpstreamTimeout", "app.flows.ServiceUnavailable"]

#: A stock keeping unit: SKU- followed by exactly six ASCII digits.
SKU_PATTERN = r"^SKU-[0-9]{6}\z"


def _distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "work_items").dropDuplicates(["batch_id", "idx"])


def _parsed(df: DataFrame) -> DataFrame:
    v = F.when(json_complete(F.col("item")), json_value(F.col("item")))
    return df.select("*", v.alias("_v")).select(
        "*", json_kind(F.col("_v")).alias("_kind"),
        json_integral(F.col("_v"), "qty").alias("_qty"),
        json_string(F.col("_v"), "sku").alias("_sku"))


def parse_step(name: str = "reserve") -> Step:
    """Parse an item: a JSON object with a string ``sku`` and an integral ``qty`` above zero."""
    return Step(name, F.concat(F.col("_sku"), F.lit(":"), F.col("_qty").cast("string")), [
        (F.col("_kind") != "object", "InvalidItem"),
        (F.col("_sku").isNull(), "InvalidItem"),
        (F.col("_qty").isNull() | (F.col("_qty") <= 0), "InvalidItem"),
    ])


def step_parse_items(spark: SparkSession, folder: str) -> DataFrame:
    """One isolated attempt of the reservation step per item; bad items become FAILED outcomes."""
    df = _parsed(_distinct_items(spark, folder))
    o = parse_step().outcome(1)
    return df.select("batch_id", "idx", o["status"].alias("status"), o["result"].alias("result"),
                     o["error_type"].alias("error_type"), o["attempt"].alias("attempt"))


def fallback_on_error(spark: SparkSession, folder: str, error_types: list[str] | None = None) -> DataFrame:
    """Turn items that failed with transient error types into successes with a fallback result."""
    df = _distinct_items(spark, folder)
    sku = json_string(json_value(F.col("item")), "sku")
    o = with_fallback(F.col("outcome"), error_types or FALLBACK_ERROR_TYPES,
                      F.concat(F.lit("fallback:"), sku))
    return df.select("batch_id", "idx", o["status"].alias("status"), o["result"].alias("result"),
                     o["error_type"].alias("error_type"), o["used_fallback"].alias("used_fallback"))


def run_item_scopes(spark: SparkSession, folder: str, max_stock: int = 40) -> DataFrame:
    """Every item with ``scope``: the outcome of parse, stock and confirm, chained until one fails."""
    df = _parsed(_distinct_items(spark, folder))
    steps = [
        Step("parse", F.col("_qty"), parse_step().checks),
        Step("stock", F.col("_qty"), [(F.col("_qty") > max_stock, "OutOfStock")]),
        Step("confirm", F.concat(F.lit("reserved:"), F.col("_sku"), F.lit(":"), F.col("_qty").cast("string"))),
    ]
    return run_scope(df, steps, "scope").select("batch_id", "idx", "scope")


def scoped_steps(spark: SparkSession, folder: str, max_stock: int = 40) -> DataFrame:
    """Chain parse, stock and confirm in one scope per item; the first failing step ends the scope."""
    return run_item_scopes(spark, folder, max_stock).select("batch_id", "idx", "scope.status", "scope.result", "scope.error_type",
                      "scope.failed_step", "scope.steps_run")


def parallel_branch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Three independent, differently typed branches per item, each with its own outcome."""
    df = _parsed(_distinct_items(spark, folder))
    out = parallel_branches(df, {
        "qty": F.when(F.col("_qty") > 0, F.col("_qty")).cast("long"),
        "sku": F.when(F.col("_sku").rlike(SKU_PATTERN), F.col("_sku")),
        "lines": json_array_len(F.col("_v"), "lines").cast("int"),
    })
    return out.select("batch_id", "idx", "qty_status", "qty", "sku_status", "sku", "lines_status", "lines",
                      "failed_branches")


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
_PARSED = """with i as (select distinct on (batch_id, idx) * from work_items),
p as (select *, try_cast(item as json) j from i),
q as (select *, json_type(j) kind,
        case when json_type(j, '$.qty') in ('UBIGINT', 'BIGINT') then json_extract(j, '$.qty')::bigint end qty,
        case when json_type(j, '$.sku') = 'VARCHAR' then json_extract_string(j, '$.sku') end sku,
        case when json_type(j, '$.lines') = 'ARRAY' then json_array_length(j, '$.lines') end lines
      from p)"""

STEP_PARSE_ITEMS_SQL = _PARSED + """
select batch_id, idx, case when ok then 'SUCCEEDED' else 'FAILED' end status,
  case when ok then sku || ':' || qty::varchar end result, case when ok then null else 'InvalidItem' end error_type,
  1 attempt
from (select *, coalesce(kind = 'OBJECT' and sku is not null and qty > 0, false) ok from q)
"""

FALLBACK_ON_ERROR_SQL = """
with i as (select distinct on (batch_id, idx) * from work_items),
f as (select *, coalesce(outcome.status = 'FAILED' and outcome.error.type in
        ('app.flows.UpstreamTimeout', 'app.flows.ServiceUnavailable'), false) used from i)
select batch_id, idx, case when used then 'SUCCEEDED' else outcome.status end status,
  case when used then 'fallback:' || (case when json_type(try_cast(item as json), '$.sku') = 'VARCHAR'
                                      then json_extract_string(item, '$.sku') end)
       else outcome.result end result,
  case when used then null else outcome.error.type end error_type, used used_fallback
from f
"""

SCOPED_STEPS_SQL = _PARSED + """,
s as (select *, coalesce(kind = 'OBJECT' and sku is not null and qty > 0, false) parsed from q)
select batch_id, idx, case when parsed and qty <= 40 then 'SUCCEEDED' else 'FAILED' end status,
  case when parsed and qty <= 40 then 'reserved:' || sku || ':' || qty::varchar end result,
  case when not parsed then 'InvalidItem' when qty > 40 then 'OutOfStock' end error_type,
  case when not parsed then 'parse' when qty > 40 then 'stock' end failed_step,
  case when not parsed then 1 when qty > 40 then 2 else 3 end steps_run
from s
"""

PARALLEL_BRANCH_OUTCOMES_SQL = _PARSED + """,
b as (select batch_id, idx, case when qty > 0 then qty end q,
        case when regexp_full_match(sku, 'SKU-[0-9]{6}') then sku end s, lines l from q)
select batch_id, idx, case when q is null then 'FAILED' else 'SUCCEEDED' end qty_status, q qty,
  case when s is null then 'FAILED' else 'SUCCEEDED' end sku_status, s sku,
  case when l is null then 'FAILED' else 'SUCCEEDED' end lines_status, l::int lines,
  ((q is null)::int + (s is null)::int + (l is null)::int) failed_branches
from b
"""


def reserve_error(item: Column, max_stock: int = 40) -> Column:
    """Why an item cannot be reserved: it is no JSON object, or asks for more than ``max_stock`` pieces."""
    value = F.when(json_complete(item), json_value(item))
    qty = json_field(value, "qty")
    too_many = (json_kind(qty) == "number") & (F.try_variant_get(qty, "$", "double") > max_stock)
    return F.when(~F.coalesce(json_kind(value) == "object", F.lit(False)), "InvalidItem").when(too_many, "OutOfStock")


def _reserved(spark: SparkSession, folder: str, chunk_size: int):
    """The map batches, their items with the outcome of the reservation, and the completion walk over them."""
    batches = read_table(spark, folder, "work_batches").filter("kind = 'map'")
    items = distinct_items(read_table(spark, folder, "work_items").select("batch_id", "idx", "item"), idx_chunk(chunk_size))
    items = items.join(batches.select("batch_id"), "batch_id", "left_semi")
    done = map_items(items, lambda item, _: json_string(json_value(item), "sku"), lambda item, _: reserve_error(item))
    prepared = prepare_items(done, ["idx"], F.col("_chunk"), F.col("outcome.status"))
    return batches, prepared, walk_batches(prepared, builtin_rule(), config=batches)


def map_reserve_items(spark: SparkSession, folder: str, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Reserve every item of every map batch; items past the point where the batch stops are skipped."""
    batches, prepared, walk = _reserved(spark, folder, chunk_size)
    ran = F.col("label").isin("SUCCEEDED", "FAILED")
    return walk.label(prepared).join(batches.select("batch_id", "map_name"), "batch_id").select(
        "batch_id", "idx", F.concat("map_name", F.lit("-iteration-"), F.col("idx").cast("string")).alias("item_name"),
        F.col("label").alias("status"), F.when(ran, F.col("outcome.result")).alias("result"),
        F.when(ran, F.col("outcome.error_type")).alias("error_type"), "reason")


def map_reserve_job(spark: SparkSession, folder: str, out: str, chunk_size: int = DEFAULT_CHUNK) -> dict:
    """Write the item outcomes and one summary row per map batch, empty batches included, under ``out``."""
    paths = {name: f"{out.rstrip('/')}/{name}" for name in ("items", "batches")}
    map_reserve_items(spark, folder, chunk_size).write.mode("overwrite").parquet(paths["items"])
    walk = _reserved(spark, folder, chunk_size)[2]
    walk.batches.drop("stop_ord", "valid").write.mode("overwrite").parquet(paths["batches"])
    return paths
