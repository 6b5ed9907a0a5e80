"""Odd inputs, made up here, that must not fail a job or pass for something they are not."""

import json

from pyspark.sql import DataFrame, functions as F, types as T
from durableframe.plans import conditions
from durableframe.schemas import TABLES
from durableframe.sources.envelopes import snapshot_operations


def put(folder, table: str, rows: DataFrame) -> None:
    """Write rows as a table; columns that they lack are null."""
    rest = [f for f in T.StructType.fromDDL(TABLES[table]) if f.name not in rows.columns]
    rows.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in rest)).write.parquet(f"{folder}/{table}.parquet")


def test_thresholds_beyond_int_run_out_of_attempts(spark, tmp_path):
    rows = spark.createDataFrame([("e", 1, "STEP_STARTED", "a", "WaitForCondition", '{"target": "t", "threshold": 3000000000}'),
                                  ("e", 2, "STEP_STARTED", "b", "WaitForCondition", '{"target": "t", "threshold": 2}')],
                                 "execution_id string, event_id long, event_type string, op_id string, sub_type string, payload string")
    put(tmp_path, "op_history", rows)
    got = {r.op_id: (r.status, r.result, r.checks) for r in conditions.iterate_until(spark, str(tmp_path)).collect()}
    assert got == {"a": ("FAILED", None, 60), "b": ("SUCCEEDED", 2, 2)}


def test_times_without_an_offset_are_null(spark):
    times = ["2026-01-01T00:00:00", "2026-01-01", "2026-01-01T00:00:00Z", "2026-01-01 02:00:00.5+02:00", "2026-01-01T00:00:00-00", 1767225600000]
    body = {"DurableExecutionArn": "e", "InitialExecutionState": {"Operations": [{"Id": str(i), "StartTimestamp": t} for i, t in enumerate(times)]}}
    rows = spark.createDataFrame([(1, json.dumps(body))], "envelope_id long, body string").withColumn("captured_at", F.current_timestamp())
    got = {r.op_id: r.us for r in snapshot_operations(rows).select("op_id", F.unix_micros("started_at").alias("us")).collect()}
    start = 1767225600000000
    assert got == {"0": None, "1": None, "2": start, "3": start + 500_000, "4": start, "5": start}
