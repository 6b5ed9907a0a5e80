"""Lifecycle spans on a hand-built two-invocation execution."""

import datetime as dt

from durableframe.plans import traces
from durableframe.operators.traces import continuation_spans, lifecycle_spans, operation_spans

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _t(s):
    return T0 + dt.timedelta(seconds=s)


def test_two_invocations(spark):
    # Hooks made up for the test: a step with two attempts, a wait left pending by the first
    # invocation and finished by the second, which replays the step.
    h = "Root=1-6a43574f-2cf3140a69b0c8fe165f9503;Sampled=1"
    rows = [
        ("e", "r1", 1, _t(0), "invocation_start", None, None, None, None, None, None, None, False, h),
        ("e", "r1", 2, _t(1), "operation_start", "s", None, "charge", "STEP", "Step", None, None, False, h),
        ("e", "r1", 3, _t(1), "attempt_start", "s", None, "charge", "STEP", "Step", 1, None, False, h),
        ("e", "r1", 4, _t(2), "attempt_end", "s", None, "charge", "STEP", "Step", 1, "FAILED", False, h),
        ("e", "r1", 5, _t(3), "attempt_start", "s", None, "charge", "STEP", "Step", 2, None, False, h),
        ("e", "r1", 6, _t(4), "attempt_end", "s", None, "charge", "STEP", "Step", 2, "SUCCEEDED", False, h),
        ("e", "r1", 7, _t(4), "operation_end", "s", None, "charge", "STEP", "Step", None, "SUCCEEDED", False, h),
        ("e", "r1", 8, _t(5), "operation_start", "w", None, None, "WAIT", "Wait", None, None, False, h),
        ("e", "r1", 9, _t(6), "invocation_end", None, None, None, None, None, None, "PENDING", False, h),
        ("e", "r2", 10, _t(100), "invocation_start", None, None, None, None, None, None, None, False, None),
        ("e", "r2", 11, _t(100), "operation_start", "s", None, "charge", "STEP", "Step", None, None, True, None),
        ("e", "r2", 12, _t(101), "operation_start", "w", None, None, "WAIT", "Wait", None, None, False, None),
        ("e", "r2", 13, _t(102), "operation_end", "w", None, None, "WAIT", "Wait", None, "SUCCEEDED", False, None),
        ("e", "r2", 14, _t(103), "invocation_end", None, None, None, None, None, None, "SUCCEEDED", False, None),
    ]
    schema = ("execution_id string, request_id string, seq long, ts timestamp, hook string, op_id string, "
              "parent_id string, name string, type string, sub_type string, attempt int, status string, "
              "is_replay boolean, trace_header string")
    spans = lifecycle_spans(spark.createDataFrame(rows, schema)).collect()
    by = {(s.request_id, s.kind, s.op_id, s.attempt): s for s in spans}
    assert len(spans) == 7
    inv1 = by[("r1", "INVOCATION", None, None)]
    assert inv1.trace_id == "6a43574f2cf3140a69b0c8fe165f9503" and inv1.status == "PENDING"
    step = by[("r1", "OPERATION", "s", None)]
    assert (step.name, step.status, step.parent_span_id) == ("charge", "SUCCEEDED", inv1.span_id)
    a1, a2 = by[("r1", "ATTEMPT", "s", 1)], by[("r1", "ATTEMPT", "s", 2)]
    assert (a1.name, a1.status, a1.parent_span_id) == ("charge attempt 1", "FAILED", step.span_id)
    assert (a2.status, a2.ended_at) == ("SUCCEEDED", _t(4).replace(tzinfo=None))
    wait1 = by[("r1", "OPERATION", "w", None)]
    assert (wait1.name, wait1.status, wait1.ended_at, wait1.link_span_id) == (
        "wait", "PENDING", _t(6).replace(tzinfo=None), None)
    wait2 = by[("r2", "OPERATION", "w", None)]
    assert (wait2.status, wait2.link_span_id) == ("SUCCEEDED", wait1.span_id) and wait2.span_id != wait1.span_id
    assert ("r2", "OPERATION", "s", None) not in by


def test_continued_operations(spark):
    # Hooks made up for the test: (request, seq, hook, operation, status, replayed).
    hooks = [("r1", 1, "operation_start", "open", None, False), ("r1", 2, "operation_start", "done", None, False),
             ("r1", 3, "operation_end", "done", None, False), ("r1", 4, "operation_start", "late", None, False),
             ("r1", 5, "operation_end", "open", "PENDING", False), ("r1", 6, "invocation_end", None, None, False),
             ("r2", 7, "operation_start", "open", None, True), ("r2", 8, "operation_start", "done", None, True),
             ("r2", 9, "operation_end", "late", "FAILED", False), ("r2", 10, "invocation_end", None, None, False),
             ("r3", 11, "operation_start", "open", None, True), ("r3", 12, "operation_end", "open", None, False)]
    df = spark.createDataFrame([("e", r, s, _t(s), h, o, None, None, "STEP", "Step", None, st, rep, None) for r, s, h, o, st, rep in hooks],
                               "execution_id string, request_id string, seq long, ts timestamp, hook string, op_id string, parent_id string, "
                               "name string, type string, sub_type string, attempt int, status string, is_replay boolean, trace_header string")
    at = lambda s: _t(s).replace(tzinfo=None)
    spans = continuation_spans(df).collect()
    assert {(s.request_id, s.op_id): (s.started_at, s.ended_at, s.status) for s in spans} == {
        ("r2", "open"): (at(7), at(10), "PENDING"), ("r2", "late"): (at(4), at(9), "FAILED"), ("r3", "open"): (at(11), at(12), None)}
    first = {s.op_id: s for s in operation_spans(df).collect()}
    assert first["done"].status is None and first["late"].status == "PENDING"
    assert all(s.linked_span_id == first[s.op_id].span_id for s in spans)
    assert len({s.span_id for s in spans} | {s.span_id for s in first.values()}) == 6


def test_continued_operations_appear_in_lifecycle_spans(spark, folder):
    hooks = traces.hooks(spark, folder)
    linked = {tuple(r) for r in lifecycle_spans(hooks).filter("link_span_id is not null and kind = 'OPERATION'")
              .select("request_id", "op_id", "span_id", "link_span_id", "status").collect()}
    want = {tuple(r) for r in continuation_spans(hooks).select("request_id", "op_id", "span_id", "linked_span_id", "status").collect()}
    assert want and want <= linked
