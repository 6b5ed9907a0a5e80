"""Jobs over archived state envelopes and raw history pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources import envelopes as E
from ..sources.history_pages import clean_events
from ..sources.tables import read_table


def ingest_history_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw history pages as one clean event table: one row per event, with its UTC day."""
    return clean_events(read_table(spark, folder, "op_history"))


def ingest_state_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Archived envelopes merged per execution into one typed row per operation."""
    return E.snapshot_operations(read_table(spark, folder, "envelopes"))


def ingest_state_envelopes_job(spark: SparkSession, folder: str, out: str) -> dict:
    """Write quarantined envelopes and the snapshot operations table."""
    env = read_table(spark, folder, "envelopes")
    paths = {"quarantine": f"{out.rstrip('/')}/quarantine", "operations": f"{out.rstrip('/')}/snapshot_operations"}
    E.quarantined(env).write.mode("overwrite").parquet(paths["quarantine"])
    E.snapshot_operations(env).write.mode("overwrite").parquet(paths["operations"])
    return paths


def envelope_page_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every archived execution's state pages form a complete chain."""
    return E.page_check(read_table(spark, folder, "envelopes"))


def snapshot_operation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of archived snapshot operations by type and status."""
    ops = ingest_state_envelopes(spark, folder)
    return ops.groupBy("type", "status").agg(
        F.count(F.lit(1)).alias("operations"), F.countDistinct("execution_id").alias("executions"),
        F.sum(F.coalesce(F.col("attempt"), F.lit(0))).cast("long").alias("attempts"))


# DuckDB SQL stating the same results over the raw tables, used as an independent check.
INGEST_HISTORY_PAGES_SQL = """
select distinct on (execution_id, event_id) *, (ts at time zone 'UTC')::date as "day" from op_history
where event_id is not null
"""

_ENVELOPE_OPS = """v as (select envelope_id, captured_at, body::json j from envelopes
      where json_valid(body) and json_type(body, '$.DurableExecutionArn') = 'VARCHAR'),
o as (select envelope_id, captured_at, j->>'$.DurableExecutionArn' execution_id, j->>'$.CheckpointToken' token,
        unnest(from_json(j->'$.InitialExecutionState.Operations', '["json"]')) op from v),
t as (select *,
        case json_type(op, '$.StartTimestamp') when 'VARCHAR' then try_cast(op->>'$.StartTimestamp' as timestamptz)
          when 'UBIGINT' then make_timestamptz((op->>'$.StartTimestamp')::bigint * 1000)
          when 'BIGINT' then make_timestamptz((op->>'$.StartTimestamp')::bigint * 1000) end started_at,
        case json_type(op, '$.EndTimestamp') when 'VARCHAR' then try_cast(op->>'$.EndTimestamp' as timestamptz)
          when 'UBIGINT' then make_timestamptz((op->>'$.EndTimestamp')::bigint * 1000)
          when 'BIGINT' then make_timestamptz((op->>'$.EndTimestamp')::bigint * 1000) end ended_at,
        case json_type(op, '$.WaitDetails.ScheduledEndTimestamp')
          when 'VARCHAR' then try_cast(op->>'$.WaitDetails.ScheduledEndTimestamp' as timestamptz)
          when 'UBIGINT' then make_timestamptz((op->>'$.WaitDetails.ScheduledEndTimestamp')::bigint * 1000)
          when 'BIGINT' then make_timestamptz((op->>'$.WaitDetails.ScheduledEndTimestamp')::bigint * 1000) end due_at
      from o),
snap as (select execution_id, op->>'$.Id' op_id,
   first(struct_pack(parent_id := op->>'$.ParentId', name := op->>'$.Name', type := op->>'$.Type',
     sub_type := op->>'$.SubType', status := op->>'$.Status', attempt := (op->>'$.StepDetails.Attempt')::int,
     result := op->>'$.StepDetails.Result', started_at := started_at, ended_at := ended_at, due_at := due_at,
     callback_id := op->>'$.CallbackDetails.CallbackId', input_payload := op->>'$.ExecutionDetails.InputPayload',
     error_type := op->>'$.StepDetails.Error.ErrorType', checkpoint_token := token)
     order by captured_at desc, envelope_id desc) w
 from t where op->>'$.Id' is not null group by all)"""

INGEST_STATE_ENVELOPES_SQL = "with " + _ENVELOPE_OPS + """
select execution_id, op_id, w.parent_id, w.name, w.type, w.sub_type, w.status, w.attempt, w.result, w.started_at,
  w.ended_at, w.due_at, w.callback_id, w.input_payload, w.error_type, w.checkpoint_token from snap
"""

SNAPSHOT_OPERATION_REPORT_SQL = "with " + _ENVELOPE_OPS + """
select w.type, w.status, count(*) operations, count(distinct execution_id) executions,
  sum(coalesce(w.attempt, 0)) attempts from snap group by all
"""

ENVELOPE_PAGE_CHECK_SQL = """
with v as (select body::json j from envelopes
           where json_valid(body) and json_type(body, '$.DurableExecutionArn') = 'VARCHAR'),
p as (select j->>'$.DurableExecutionArn' execution_id,
        case when json_type(j, '$.Marker') = 'VARCHAR' then j->>'$.Marker' end marker,
        json_exists(j, '$.Marker') and json_type(j, '$.Marker') <> 'NULL' has_marker,
        j->>'$.InitialExecutionState.NextMarker' nxt from v),
a as (select execution_id, bool_or(not has_marker) has_first, count(distinct marker) markers from p group by all),
m as (select execution_id, count(distinct nxt) missing from p x
      where nxt is not null and not exists (select 1 from p y where y.execution_id = x.execution_id
                                            and y.marker = x.nxt) group by all)
select execution_id, markers + has_first::int pages, coalesce(missing, 0) missing, has_first,
  has_first and coalesce(missing, 0) = 0 complete
from a left join m using (execution_id)
"""
