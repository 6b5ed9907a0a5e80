"""Payload jobs: typed decoding with quarantine, result encoding with a side table for large values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import history as H
from ..operators import payloads as P
from ..sources.tables import read_table

#: The caller's schema used by :func:`decode_payloads`.
PAYLOAD_SCHEMA = [("amount", "double"), ("sku", "string"), ("ok", "boolean")]


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    ev = (read_table(spark, folder, "op_history").filter(F.col("payload").isNotNull())
          .select("execution_id", "event_id", "payload").dropDuplicates(["execution_id", "event_id"]))
    return P.decode(ev, "payload", PAYLOAD_SCHEMA)


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """History payloads typed as {amount double, sku string, ok boolean}; undecodable ones left out."""
    return _decoded(spark, folder).filter("valid").select("execution_id", "event_id", "json_kind", "amount", "sku", "ok")


def decode_payloads_job(spark: SparkSession, folder: str, out: str) -> dict:
    """Write decoded payloads and, separately, the undecodable ones with their keys."""
    d = _decoded(spark, folder)
    paths = {"decoded": f"{out.rstrip('/')}/decoded", "quarantine": f"{out.rstrip('/')}/quarantine"}
    d.filter("valid").drop("payload", "valid").write.mode("overwrite").parquet(paths["decoded"])
    d.filter(~F.col("valid")).select("execution_id", "event_id", "payload").write.mode("overwrite").parquet(
        paths["quarantine"])
    return paths


def _context_results(spark: SparkSession, folder: str) -> DataFrame:
    ops = H.fold_operations(read_table(spark, folder, "op_history"))
    ctx = ops.filter((F.col("type") == "CONTEXT") & (F.col("status") == "SUCCEEDED") & F.col("result").isNotNull())
    return P.route_results(ctx.select("execution_id", "op_id", "result"), "result")


def encode_results(spark: SparkSession, folder: str) -> DataFrame:
    """Successful context results checked to read back, routed INLINE, LARGE or REJECTED."""
    r = _context_results(spark, folder)
    return r.select("execution_id", "op_id", "bytes", "route",
                    F.when(F.col("route") == "INLINE", F.col("result")).alias("inline_result"))


def encode_results_job(spark: SparkSession, folder: str, out: str) -> dict:
    """Write the routed results, with large values in a side table keyed by execution and operation."""
    r = _context_results(spark, folder)
    paths = {"results": f"{out.rstrip('/')}/results", "large": f"{out.rstrip('/')}/large_results"}
    r.select("execution_id", "op_id", "bytes", "route",
             F.when(F.col("route") == "INLINE", F.col("result")).alias("inline_result")).write.mode(
        "overwrite").parquet(paths["results"])
    r.filter(F.col("route") == "LARGE").select("execution_id", "op_id", "result").write.mode("overwrite").parquet(
        paths["large"])
    return paths


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
DECODE_PAYLOADS_SQL = """
with e as (select distinct on (execution_id, event_id) execution_id, event_id, payload from op_history
           where payload is not null),
v as (select *, try_cast(payload as json) j from e where json_valid(payload))
select execution_id, event_id,
  case json_type(j) when 'OBJECT' then 'object' when 'ARRAY' then 'array' when 'VARCHAR' then 'string'
       when 'BOOLEAN' then 'boolean' when 'NULL' then 'null' else 'number' end json_kind,
  case when json_type(j) = 'OBJECT' and json_type(j, '$.amount') in ('UBIGINT', 'BIGINT', 'DOUBLE')
       then json_extract(j, '$.amount')::double end amount,
  case when json_type(j) = 'OBJECT' and json_type(j, '$.sku') = 'VARCHAR' then json_extract_string(j, '$.sku') end sku,
  case when json_type(j) = 'OBJECT' and json_type(j, '$.ok') = 'BOOLEAN' then json_extract(j, '$.ok')::boolean end ok
from v
"""


def _encode_sql() -> str:
    from .history import _OPS
    return "with " + _OPS + """
select execution_id, op_id, strlen(result)::bigint bytes,
  case when not json_valid(result) then 'REJECTED' when strlen(result) < 262144 then 'INLINE' else 'LARGE' end route,
  case when json_valid(result) and strlen(result) < 262144 then result end inline_result
from ops where type = 'CONTEXT' and status = 'SUCCEEDED' and result is not null
"""


ENCODE_RESULTS_SQL = _encode_sql()
