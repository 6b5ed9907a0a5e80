"""Payload decoding, result routing and envelope reading on hand-built odd rows."""

import datetime as dt
import json

from pyspark.sql import functions as F

from durableframe.operators.payloads import decode, route_results
from durableframe.plans.payloads import PAYLOAD_SCHEMA
from durableframe.sources.envelopes import page_check, quarantined, snapshot_operations


def test_decode_kinds_and_quarantine(spark):
    # Payloads made up for the test, including cut-off and trailing text.
    rows = [(1, '{"amount": 12.5, "sku": "SKU-1", "ok": true, "extra": [1]}'), (2, '{"amount": 3, "sku": 7}'),
            (3, '{"amount": "3", "ok": "yes"}'), (4, "null"), (5, '"text"'), (6, "[1, 2]"), (7, "42"),
            (8, '{"amount": 1'), (9, '{"a": 1} trailing'), (10, "true"), (11, "  {\"sku\": \"x\"}  ")]
    df = decode(spark.createDataFrame(rows, "id int, payload string"), "payload", PAYLOAD_SCHEMA)
    got = {r.id: (r.valid, r.json_kind, r.amount, r.sku, r.ok) for r in df.collect()}
    assert got[1] == (True, "object", 12.5, "SKU-1", True)
    assert got[2] == (True, "object", 3.0, None, None)
    assert got[3] == (True, "object", None, None, None)
    assert got[4] == (True, "null", None, None, None)
    assert got[5][:2] == (True, "string") and got[6][:2] == (True, "array") and got[7][:2] == (True, "number")
    assert got[10][:2] == (True, "boolean") and got[11][:2] == (True, "object") and got[11][3] == "x"
    assert not got[8][0] and not got[9][0]


def test_route_results(spark):
    big = json.dumps({"blob": "x" * 300_000})
    rows = [(1, '{"ok": true}'), (2, big), (3, '{"cut": '), (4, json.dumps("é" * 131_072, ensure_ascii=False))]
    out = {r.id: (r.bytes, r.route) for r in route_results(spark.createDataFrame(rows, "id int, result string"),
                                                           "result").collect()}
    assert out[1] == (12, "INLINE")
    assert out[2][1] == "LARGE"
    assert out[3][1] == "REJECTED"
    assert out[4] == (2 * 131_072 + 2, "LARGE")  # UTF-8 bytes, not characters


def _env(envelope_id, captured, body):
    return (envelope_id, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=captured),
            body if isinstance(body, str) else json.dumps(body))


def test_envelopes(spark):
    # Envelopes made up for the test: two pages of one execution archived twice, a later copy of
    # an operation, a wrong-case key, a truncated body and a body without an ARN.
    first = {"DurableExecutionArn": "arn-1", "CheckpointToken": "t1", "Unknown": 1,
             "InitialExecutionState": {"NextMarker": "page-2", "Operations": [
                 {"Id": "a", "Type": "STEP", "Status": "STARTED", "StartTimestamp": 1772323200000,
                  "StepDetails": {"Attempt": 1, "Result": "\"r1\""}},
                 {"Id": "b", "Type": "WAIT", "Status": "STARTED",
                  "StartTimestamp": "2026-03-01 00:00:00.500000+00:00",
                  "WaitDetails": {"ScheduledEndTimestamp": "2026-03-01 01:00:00+01:00"}}]}}
    second = {"DurableExecutionArn": "arn-1", "CheckpointToken": "t2", "Marker": "page-2",
              "InitialExecutionState": {"NextMarker": "page-3", "Operations": [
                  {"Id": "a", "Type": "STEP", "Status": "SUCCEEDED", "StepDetails": {"Attempt": 2,
                   "Error": {"ErrorType": "E", "ErrorMessage": "m"}}, "EndTimestamp": 1772323260000}]}}
    wrong_case = {"durableExecutionArn": "arn-2", "InitialExecutionState": {"Operations": [{"Id": "z"}]}}
    rows = [_env(1, 0, first), _env(2, 1, second), _env(3, 2, first), _env(4, 3, wrong_case),
            _env(5, 4, '{"DurableExecutionArn": "arn-3", "Initial'), _env(6, 5, {"CheckpointToken": "t"})]
    env = spark.createDataFrame(rows, "envelope_id long, captured_at timestamp, body string")
    ops = {r.op_id: r for r in snapshot_operations(env).collect()}
    assert set(ops) == {"a", "b"}
    # The copy of "a" captured latest is the re-archived first page (envelope 3).
    assert (ops["a"].status, ops["a"].attempt, ops["a"].result, ops["a"].checkpoint_token) == ("STARTED", 1, '"r1"', "t1")
    assert ops["a"].started_at == dt.datetime(2026, 3, 1, 0, 0)
    assert ops["b"].started_at == dt.datetime(2026, 3, 1, 0, 0, 0, 500000)
    assert ops["b"].due_at == dt.datetime(2026, 3, 1, 0, 0)
    assert sorted(r.envelope_id for r in quarantined(env).collect()) == [4, 5, 6]
    check = {r.execution_id: r for r in page_check(env).collect()}
    assert (check["arn-1"].pages, check["arn-1"].missing, check["arn-1"].has_first, check["arn-1"].complete) == (
        2, 1, True, False)
