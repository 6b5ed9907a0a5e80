"""Fixed schemas of the raw tables.

Jobs read with these schemas instead of inferring them, so a missing column is an error at
plan time and unknown extra columns are pruned by the Parquet reader.
"""

from __future__ import annotations

ERROR = "struct<type:string,message:string,data:string,stack:array<string>>"
OUTCOME = f"struct<status:string,result:string,error:{ERROR},attempt:int>"

TABLES = {
    "op_history": (
        "execution_id string, event_id bigint, ts timestamp, event_type string, op_id string, "
        f"parent_id string, name string, sub_type string, attempt int, payload string, error {ERROR}, "
        "due_at timestamp, callback_id string"),
    "envelopes": "envelope_id bigint, captured_at timestamp, body string",
    "op_updates": (
        "run_id string, execution_id string, seq bigint, ts timestamp, op_id string, parent_id string, "
        "name string, type string, sub_type string, action string, attempt int, payload string, "
        f"error {ERROR}, delay_s bigint"),
    "work_batches": (
        "batch_id bigint, execution_id string, map_name string, kind string, submitted_at timestamp, "
        "min_successful int, max_failures int, max_failure_fraction double, max_concurrency int"),
    "work_items": (
        "batch_id bigint, idx int, item string, enqueued_at timestamp, finished_at timestamp, "
        f"outcome {OUTCOME}"),
    "api_errors": (
        "error_id bigint, execution_id string, ts timestamp, api string, status_code int, "
        "error_code string, message string"),
    "error_rules": (
        "rule_id bigint, priority int, api string, status_from int, status_to int, error_code string, "
        "message_prefix string, retry_class string"),
    "callback_levels": "name string, limit_s bigint",
    "callback_requests": (
        "callback_id string, execution_id string, op_id string, name string, started_at timestamp, "
        "timeout_s bigint, heartbeat_s bigint"),
    "callback_signals": (
        "callback_id string, seq bigint, ts timestamp, received_at timestamp, kind string, payload string"),
    "invoke_calls": (
        "execution_id string, op_id string, function string, tenant_id string, payload string, "
        "callee_id string, started_at timestamp, timeout_s bigint"),
    "hook_events": (
        "execution_id string, request_id string, seq bigint, ts timestamp, hook string, op_id string, "
        "parent_id string, name string, type string, sub_type string, attempt int, status string, "
        "is_replay boolean, trace_header string"),
    "run_logs": (
        "ts timestamp, level string, message string, requestId string, attempt int, executionArn string, "
        "operationId string, operationName string, durableExecutionArn string, contextId string, "
        "contextName string"),
    "observations": "target_id string, seq bigint, ts timestamp, value double, state string",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"),
}
