"""Every query that has DuckDB SQL gives the same rows as that SQL, on sf0.01 and the odd tables."""

import pytest

from durableframe.plans import (batches, callbacks, conditions, history, incremental, ledger, lifecycle, nested, payloads, retries, snapshots, steps,
                                timing, traces, triage)
from oracle import assert_same, duck

CASES = {
    "retry_by_error": (retries.retry_by_error, retries.RETRY_BY_ERROR_SQL),
    "process_new_items": (incremental.process_new_items, incremental.PROCESS_NEW_ITEMS_SQL),
    "check_orders": (nested.check_orders, nested.CHECK_ORDERS_SQL),
    "step_regressions": (lifecycle.step_regressions, lifecycle.STEP_REGRESSIONS_SQL),
    "redrive_failed_executions": (lifecycle.redrive_failed_executions, lifecycle.REDRIVE_FAILED_EXECUTIONS_SQL),
    "archive_finished_executions": (lifecycle.archive_finished_executions, lifecycle.ARCHIVE_FINISHED_EXECUTIONS_SQL),
    "current_state": (ledger.current_state, ledger.CURRENT_STATE_SQL),
    "status_changes": (ledger.status_changes, ledger.STATUS_CHANGES_SQL),
    "detect_drift": (ledger.detect_drift, ledger.DETECT_DRIFT_SQL),
    "ledger_run_summary": (ledger.ledger_run_summary, ledger.LEDGER_RUN_SUMMARY_SQL),
    "resume_from_ledger": (ledger.resume_from_ledger, ledger.RESUME_FROM_LEDGER_SQL),
    "fold_operations": (history.fold_operations, history.FOLD_OPERATIONS_SQL),
    "fold_executions": (history.fold_executions, history.FOLD_EXECUTIONS_SQL),
    "operation_report": (history.operation_report, history.OPERATION_REPORT_SQL),
    "execution_report": (history.execution_report, history.EXECUTION_REPORT_SQL),
    "blocked_executions": (history.blocked_executions, history.BLOCKED_EXECUTIONS_SQL),
    "error_report": (history.error_report, history.ERROR_REPORT_SQL),
    "map_context_summaries": (history.map_context_summaries, history.MAP_CONTEXT_SUMMARIES_SQL),
    "wait_lateness": (history.wait_lateness, history.WAIT_LATENESS_SQL),
    "root_cause_failures": (history.root_cause_failures, history.ROOT_CAUSE_FAILURES_SQL),
    "stale_executions": (history.stale_executions, history.STALE_EXECUTIONS_SQL),
    "due_timers": (history.due_timers, history.DUE_TIMERS_SQL),
    "verify_operation_ids": (history.verify_operation_ids, history.VERIFY_OPERATION_IDS_SQL),
    "audit_operations": (history.audit_operations, history.AUDIT_OPERATIONS_SQL),
    "run_map_batches": (batches.run_map_batches, batches.RUN_MAP_BATCHES_SQL),
    "batch_item_outcomes": (batches.batch_item_outcomes, batches.BATCH_ITEM_OUTCOMES_SQL),
    "race_completion": (batches.race_completion, batches.RACE_COMPLETION_SQL),
    "custom_completion": (batches.custom_completion, batches.CUSTOM_COMPLETION_SQL),
    "returned_lines_tolerance": (batches.returned_lines_tolerance, batches.RETURNED_LINES_TOLERANCE_SQL),
    "all_of_members": (batches.all_of_members, batches.ALL_OF_MEMBERS_SQL),
    "any_of_members": (batches.any_of_members, batches.ANY_OF_MEMBERS_SQL),
    "admit_next_items": (batches.admit_next_items, batches.ADMIT_NEXT_ITEMS_SQL),
    "batch_error_report": (batches.batch_error_report, batches.BATCH_ERROR_REPORT_SQL),
    "step_parse_items": (steps.step_parse_items, steps.STEP_PARSE_ITEMS_SQL),
    "fallback_on_error": (steps.fallback_on_error, steps.FALLBACK_ON_ERROR_SQL),
    "scoped_steps": (steps.scoped_steps, steps.SCOPED_STEPS_SQL),
    "parallel_branch_outcomes": (steps.parallel_branch_outcomes, steps.PARALLEL_BRANCH_OUTCOMES_SQL),
    "triage_api_errors": (triage.triage_api_errors, triage.TRIAGE_API_ERRORS_SQL),
    "triage_with_rules": (triage.triage_with_rules, triage.TRIAGE_WITH_RULES_SQL),
    "callback_sla_breaches": (callbacks.callback_sla_breaches, callbacks.CALLBACK_SLA_BREACHES_SQL),
    "api_error_summary": (triage.api_error_summary, triage.API_ERROR_SUMMARY_SQL),
    "match_invocations": (callbacks.match_invocations, callbacks.MATCH_INVOCATIONS_SQL),
    "invoke_outcome_report": (callbacks.invoke_outcome_report, callbacks.INVOKE_OUTCOME_REPORT_SQL),
    "resolve_callbacks": (callbacks.resolve_callbacks, callbacks.RESOLVE_CALLBACKS_SQL),
    "callback_resolution_report": (callbacks.callback_resolution_report, callbacks.CALLBACK_RESOLUTION_REPORT_SQL),
    "ignored_signals": (callbacks.ignored_signals, callbacks.IGNORED_SIGNALS_SQL),
    "heartbeat_gaps": (callbacks.heartbeat_gaps, callbacks.HEARTBEAT_GAPS_SQL),
    "plan_retries": (retries.plan_retries, retries.PLAN_RETRIES_SQL),
    "retry_queue_forecast": (retries.retry_queue_forecast, retries.RETRY_QUEUE_FORECAST_SQL),
    "recover_interrupted": (retries.recover_interrupted, retries.RECOVER_INTERRUPTED_SQL),
    "retry_with_policy": (retries.retry_with_policy, retries.RETRY_WITH_POLICY_SQL),
    "iterate_until": (conditions.iterate_until, conditions.ITERATE_UNTIL_SQL),
    "poll_until": (conditions.poll_until, conditions.POLL_UNTIL_SQL),
    "operation_spans": (traces.operation_spans, traces.OPERATION_SPANS_SQL),
    "clean_run_logs": (traces.clean_run_logs, traces.CLEAN_RUN_LOGS_SQL),
    "decode_payloads": (payloads.decode_payloads, payloads.DECODE_PAYLOADS_SQL),
    "encode_results": (payloads.encode_results, payloads.ENCODE_RESULTS_SQL),
    "ingest_history_pages": (snapshots.ingest_history_pages, snapshots.INGEST_HISTORY_PAGES_SQL),
    "ingest_state_envelopes": (snapshots.ingest_state_envelopes, snapshots.INGEST_STATE_ENVELOPES_SQL),
    "snapshot_operation_report": (snapshots.snapshot_operation_report, snapshots.SNAPSHOT_OPERATION_REPORT_SQL),
    "envelope_page_check": (snapshots.envelope_page_check, snapshots.ENVELOPE_PAGE_CHECK_SQL),
    "operation_tree": (history.operation_tree, history.OPERATION_TREE_SQL),
    "operation_tree_depth_report": (history.operation_tree_depth_report, history.OPERATION_TREE_DEPTH_REPORT_SQL),
    "execution_time_breakdown": (timing.execution_time_breakdown, timing.EXECUTION_TIME_BREAKDOWN_SQL),
    "executions_in_flight": (timing.executions_in_flight, timing.EXECUTIONS_IN_FLIGHT_SQL),
    "wait_for_callback_outcomes": (callbacks.wait_for_callback_outcomes, callbacks.WAIT_FOR_CALLBACK_OUTCOMES_SQL),
    "write_ledger": (ledger.write_ledger, ledger.WRITE_LEDGER_SQL),
    "replay_overhead": (traces.replay_overhead, traces.REPLAY_OVERHEAD_SQL),
    "invocation_trace_ids": (traces.invocation_trace_ids, traces.INVOCATION_TRACE_IDS_SQL),
    "link_log_traces": (traces.link_log_traces, traces.LINK_LOG_TRACES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    query, sql = CASES[name]
    assert_same(query(spark, folder), duck(folder, sql))
