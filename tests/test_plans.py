"""Plan shape and invariance: batch jobs stay in the JVM, never funnel into one partition, and give
the same rows whatever the number of shuffle partitions."""

import re

import pytest

from durableframe.plans import batches, callbacks, conditions, history, ledger, payloads, snapshots, steps, traces, triage
from oracle import rows

BATCH_JOBS = {
    "run_map_batches": batches.run_map_batches, "batch_item_outcomes": batches.batch_item_outcomes,
    "race_completion": batches.race_completion, "custom_completion": batches.custom_completion,
    "returned_lines_tolerance": batches.returned_lines_tolerance, "all_of_members": batches.all_of_members,
    "any_of_members": batches.any_of_members, "admit_next_items": batches.admit_next_items,
    "parallel_branch_outcomes": steps.parallel_branch_outcomes, "scoped_steps": steps.scoped_steps,
    "current_state": ledger.current_state, "detect_drift": ledger.detect_drift,
    "status_changes": ledger.status_changes, "fold_operations": history.fold_operations,
    "fold_executions": history.fold_executions, "execution_report": history.execution_report,
    "error_report": history.error_report, "verify_operation_ids": history.verify_operation_ids,
    "resolve_callbacks": callbacks.resolve_callbacks, "heartbeat_gaps": callbacks.heartbeat_gaps,
    "ignored_signals": callbacks.ignored_signals, "match_invocations": callbacks.match_invocations,
    "poll_until": conditions.poll_until, "iterate_until": conditions.iterate_until,
    "triage_api_errors": triage.triage_api_errors, "operation_spans": traces.operation_spans,
    "clean_run_logs": traces.clean_run_logs, "decode_payloads": payloads.decode_payloads,
    "ingest_state_envelopes": snapshots.ingest_state_envelopes,
}

PYTHON_NODES = r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|FlatMapCoGroupsInPandas)"


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plan_stays_in_jvm_and_parallel(spark, small, name):
    plan = BATCH_JOBS[name](spark, small)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(PYTHON_NODES, plan), name
    assert "SinglePartition" not in plan, name


@pytest.mark.parametrize("name", ["run_map_batches", "returned_lines_tolerance", "fold_operations",
                                  "resolve_callbacks", "clean_run_logs", "verify_operation_ids", "poll_until"])
def test_same_rows_for_any_partitioning(spark, small, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "23"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            df = BATCH_JOBS[name](spark, small)
            results.append(rows(df.toPandas(), df.columns))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_current_state_shuffles_once(spark, small):
    from durableframe.plans import ledger
    plan = ledger.current_state(spark, small)._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 1


def test_triage_with_rules_neither_sorts_nor_multiplies_errors(spark, small):
    plan = triage.triage_with_rules(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "Generate" not in plan
