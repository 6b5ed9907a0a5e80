"""Fold semantics on hand-built histories and ledgers, and invariance under shuffles and repeats."""

import datetime as dt

from pyspark.sql import functions as F

from durableframe.operators import history as H
from durableframe.operators import ledger as L
from durableframe.schemas import TABLES
from oracle import rows

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
ERR = ("app.flows.Boom", "boom", None, ["app.Runner|run|Runner.java|10"])


def _t(s):
    return T0 + dt.timedelta(seconds=s)


def _history(spark, events):
    full = []
    for e in events:
        ex, eid, s, et, op = e[:5]
        extra = dict(e[5]) if len(e) > 5 else {}
        full.append((ex, eid, _t(s), et, op, extra.get("parent"), extra.get("name"), extra.get("sub"),
                     extra.get("attempt"), extra.get("payload"), extra.get("error"), extra.get("due"),
                     extra.get("callback")))
    return spark.createDataFrame(full, TABLES["op_history"])


def test_operation_fold_rules(spark):
    # Events made up for the test.
    ev = _history(spark, [
        ("x", 1, 0, "EXECUTION_STARTED", None, {"payload": "in"}),
        ("x", 2, 1, "STEP_STARTED", "s", {"name": "charge", "sub": "Step", "attempt": 1}),
        ("x", 3, 2, "STEP_FAILED", "s", {"attempt": 1, "error": ERR}),
        ("x", 4, 3, "STEP_STARTED", "s", {"attempt": 2}),
        ("x", 5, 4, "STEP_SUCCEEDED", "s", {"attempt": 2, "payload": "ok"}),
        ("x", 6, 5, "STEP_STARTED", "s", {"attempt": 3}),
        ("x", 7, 6, "WAIT_STARTED", "w", {"due": _t(60)}),
        ("x", 8, 7, "CONTEXT_ANNOTATED", "w"),
        ("x", 9, 8, "CALLBACK_STARTED", "c", {"callback": "cb-1"}),
        ("x", 10, 9, "CALLBACK_TIMED_OUT", "c"),
    ])
    ops = {r.op_id: r for r in H.fold_operations(ev).collect()}
    s = ops["s"]
    assert (s.status, s.result, s.attempt, s.name, s.error) == ("SUCCEEDED", "ok", 3, "charge", None)
    assert s.started_at == _t(1).replace(tzinfo=None) and s.ended_at == _t(4).replace(tzinfo=None)
    assert (ops["w"].type, ops["w"].status, ops["w"].due_at) == ("WAIT", "STARTED", _t(60).replace(tzinfo=None))
    assert (ops["c"].status, ops["c"].callback_id) == ("TIMED_OUT", "cb-1")


def test_execution_fold_rules(spark):
    # Events made up for the test: invocation errors, a later success, a timeout, an open run.
    ev = _history(spark, [
        ("a", 1, 0, "EXECUTION_STARTED", None, {"payload": "in-a"}),
        ("a", 2, 1, "INVOCATION_COMPLETED", None, {"error": ERR}),
        ("a", 3, 2, "EXECUTION_SUCCEEDED", None, {"payload": "out"}),
        ("b", 1, 0, "EXECUTION_STARTED", None),
        ("b", 2, 1, "INVOCATION_COMPLETED", None, {"error": ERR}),
        ("c", 1, 0, "EXECUTION_STARTED", None),
        ("c", 2, 1, "EXECUTION_TIMED_OUT", None, {"error": ERR}),
        ("d", 1, 0, "EXECUTION_STARTED", None),
        ("d", 2, 1, "INVOCATION_COMPLETED", None),
        ("e", 2, 1, "STEP_STARTED", "s"),
    ])
    ex = {r.execution_id: r for r in H.fold_executions(ev).collect()}
    assert (ex["a"].status, ex["a"].result, ex["a"].error, ex["a"].had_invocation_error) == ("SUCCEEDED", "out", None, True)
    assert (ex["b"].status, ex["b"].end_event, ex["b"].error.type) == ("FAILED", None, "app.flows.Boom")
    assert (ex["c"].status, ex["c"].end_event) == ("FAILED", "EXECUTION_TIMED_OUT")
    assert (ex["d"].status, ex["d"].had_invocation_error) == ("PENDING", False)
    assert (ex["e"].status, ex["e"].input, ex["e"].started_at) == ("PENDING", None, None)


def test_folds_ignore_order_and_repeats(spark, small):
    ev = spark.read.parquet(f"{small}/op_history.parquet")
    messy = ev.unionByName(ev.sample(fraction=0.3, seed=3)).repartition(7).orderBy(F.rand(5))
    for fold in (H.fold_operations, H.fold_executions):
        a, b = fold(ev), fold(messy)
        assert rows(a.toPandas(), a.columns) == rows(b.toPandas(), b.columns)


def test_ledger_fold_rules(spark):
    # Updates made up for the test, one operation across two runs.
    schema = TABLES["op_updates"]
    upd = [("r1", "x", 1, _t(0), "s", None, "charge", "STEP", "Step", "START", 1, None, None, None),
           ("r1", "x", 2, _t(1), "s", None, "charge", "STEP", "Step", "RETRY", 1, "p1", ERR, 5),
           ("r2", "x", 3, _t(9), "s", None, "charge", "STEP", "Step", "START", 2, None, None, None),
           ("r2", "x", 4, _t(10), "s", None, "charge", "STEP", "Step", "SUCCEED", 2, None, None, None),
           ("r2", "x", 5, _t(11), "w", None, "nap", "WAIT", "Wait", "CANCEL", None, None, None, None)]
    cur = {r.op_id: r for r in L.current_state(spark.createDataFrame(upd, schema)).collect()}
    s = cur["s"]
    assert (s.status, s.payload, s.attempts, s.updates, s.runs) == ("SUCCEEDED", "p1", 2, 4, 2)
    assert (cur["w"].status, cur["w"].attempts) == ("CANCELLED", 0)
