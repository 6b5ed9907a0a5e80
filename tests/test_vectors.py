"""Known vectors and boundary cases on small hand-built rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from durableframe.operators import callbacks as C
from durableframe.operators import ledger as L
from durableframe.operators.retry import LINEAR, RetryPolicy
from durableframe.operators.traces import trace_from_header
from durableframe.plans.conditions import iterate
from durableframe.plans.steps import parse_step, _parsed


def _delays(spark, policy, attempts, key="k"):
    df = spark.range(1, attempts + 1).select(F.col("id").cast("int").alias("n"))
    return [r.d for r in df.select(policy.delay(F.lit(key), F.col("n")).alias("d")).orderBy("n").collect()]


def test_exponential_without_jitter(spark):
    assert _delays(spark, RetryPolicy(initial=2, rate=2, cap=1000, jitter="NONE"), 4) == [2, 4, 8, 16]


def test_exponential_cap(spark):
    assert _delays(spark, RetryPolicy(initial=5, rate=2, cap=20, jitter="NONE"), 6)[-1] == 20


def test_linear(spark):
    policy = RetryPolicy(kind="linear", initial=2, increment=3, jitter="NONE")
    assert _delays(spark, policy, 4) == [2, 5, 8, 11]


def test_linear_preset(spark):
    assert _delays(spark, LINEAR, 5) == [1, 2, 3, 4, 5]


def test_full_jitter_is_bounded_and_deterministic(spark):
    policy = RetryPolicy()
    first = _delays(spark, policy, 5, key="exec/op")
    assert first == _delays(spark, policy, 5, key="exec/op")
    caps = [5, 10, 20, 40, 60]
    assert all(1 <= d <= c for d, c in zip(first, caps))


def test_first_root_operation_id(spark):
    got = spark.range(1).select(F.sha2(F.lit("1"), 256)).first()[0]
    assert got == "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"


@pytest.mark.parametrize("header,expected", [
    ("Root=1-6a43574f-2cf3140a69b0c8fe165f9503", "6a43574f2cf3140a69b0c8fe165f9503"),
    ("Root=1-6A43574F-2CF3140A69B0C8FE165F9503;Parent=53995c3f42cd8ad8;Sampled=1",
     "6a43574f2cf3140a69b0c8fe165f9503"),
    (" Root = 1-6a43574f-2cf3140a69b0c8fe165f9503 ;Sampled=1", "6a43574f2cf3140a69b0c8fe165f9503"),
    ("Parent=53995c3f42cd8ad8;Root=1-00000000-000000000000000000000001", "00000000000000000000000000000001"),
    ("Root=2-6a43574f-2cf3140a69b0c8fe165f9503", None),
    ("Root=1-6a43574f-2cf3140a69b0c8fe165f95", None),
    ("=Root;Sampled=1", None),
    ("", None),
    (None, None),
])
def test_trace_header(spark, header, expected):
    df = spark.createDataFrame([(header,)], "h string")
    assert df.select(trace_from_header(F.col("h"))).first()[0] == expected


@pytest.mark.parametrize("threshold,status,result,checks", [
    (50, True, 50, 50), (1, True, 1, 1), (0, True, 1, 1), (-5, True, 1, 1), (60, True, 60, 60),
    (61, False, None, 60),
])
def test_iterate_counts_up(spark, threshold, status, result, checks):
    df = spark.createDataFrame([(threshold,)], "t long")
    out = df.select(iterate(F.lit(0).cast("long"), lambda s: s + 1, lambda s: s >= F.col("t"), 60).alias("o")).first().o
    assert out.done == status and out.checks == checks
    assert (out.state if out.done else None) == result


def test_iterate_never_met_three_attempts(spark):
    out = spark.range(1).select(iterate(F.lit(0).cast("long"), lambda s: s + 1, lambda s: F.lit(False), 3).alias("o")).first().o
    assert (out.done, out.checks) == (False, 3)


def test_step_isolates_bad_items(spark):
    # Items made up for the test: valid, fractional, textual, negative, missing sku, not an object, broken.
    rows = [(1, '{"sku":"SKU-000123","qty":7}'), (2, '{"sku":"SKU-000123","qty":7.5}'), (3, '{"sku":"SKU-1","qty":"7"}'),
            (4, '{"sku":"SKU-1","qty":-1}'), (5, '{"qty":3}'), (6, '[1,2]'), (7, '{"sku":"a","qty":1')]
    df = _parsed(spark.createDataFrame(rows, "idx int, item string"))
    out = {r.idx: r for r in df.select("idx", parse_step().outcome(1).alias("o")).select("idx", "o.*").collect()}
    assert (out[1].status, out[1].result, out[1].error_type) == ("SUCCEEDED", "SKU-000123:7", None)
    assert all(out[i].status == "FAILED" and out[i].error_type == "InvalidItem" for i in range(2, 8))


UTC = dt.timezone.utc


def _ts(minutes):
    return dt.datetime(2026, 3, 1, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def _resolve(spark, requests, signals, at_minutes):
    req = spark.createDataFrame(requests, "callback_id string, execution_id string, started_at timestamp, "
                                          "timeout_s long, heartbeat_s long")
    sig = spark.createDataFrame(signals, "callback_id string, seq long, ts timestamp, kind string, payload string")
    at = F.lit(_ts(at_minutes))
    return {r.callback_id: r for r in C.resolve(req, sig, at).collect()}


def test_callback_deadline_boundaries(spark):
    # Requests and signals made up for the test; times in minutes after the start of March.
    requests = [("on-deadline", "e", _ts(0), 600, None), ("late", "e", _ts(0), 600, None),
                ("tie", "e", _ts(0), None, None), ("before-start", "e", _ts(10), 600, None),
                ("heartbeat", "e", _ts(0), None, 300), ("open", "e", _ts(0), 3600, None),
                ("no-limits", "e", _ts(0), None, None)]
    signals = [("on-deadline", 1, _ts(10), "SUCCESS", "ok"), ("late", 2, _ts(11), "SUCCESS", "late"),
               ("tie", 4, _ts(3), "FAILURE", "second"), ("tie", 3, _ts(3), "SUCCESS", "first"),
               ("before-start", 5, _ts(5), "SUCCESS", "early"),
               ("heartbeat", 6, _ts(4), "HEARTBEAT", None), ("heartbeat", 7, _ts(8), "HEARTBEAT", None),
               ("heartbeat", 8, _ts(14), "SUCCESS", "too late")]
    got = _resolve(spark, requests, signals, 30)
    assert (got["on-deadline"].status, got["on-deadline"].signal_seq) == ("SUCCEEDED", 1)
    assert (got["late"].status, got["late"].resolved_at) == ("TIMED_OUT", _ts(10).replace(tzinfo=None))
    assert (got["tie"].status, got["tie"].payload) == ("SUCCEEDED", "first")
    assert got["before-start"].status == "TIMED_OUT"
    assert (got["heartbeat"].status, got["heartbeat"].deadline) == ("TIMED_OUT", _ts(13).replace(tzinfo=None))
    assert (got["open"].status, got["open"].resolved_at) == ("STARTED", None)
    assert (got["no-limits"].status, got["no-limits"].deadline) == ("STARTED", None)


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "run_id string, execution_id string, seq long, op_id string, "
                                       "name string, type string, sub_type string, action string")


def test_drift_null_names_and_types(spark):
    # Ledger rows made up for the test: two runs of one execution.
    rows = [("r1", "e", 1, "a", None, "STEP", "Step", "START"), ("r1", "e", 2, "b", "x", "STEP", "Step", "START"),
            ("r1", "e", 3, "c", "y", None, "Step", "START"), ("r1", "e", 4, "d", "z", "STEP", "Step", "START"),
            ("r2", "e", 5, "a", "now-named", "STEP", "Step", "START"), ("r2", "e", 6, "b", None, "STEP", "Step", "START"),
            ("r2", "e", 7, "c", "y", "WAIT", "Wait", "START"), ("r2", "e", 8, "d", "z", "WAIT", "Wait", "START")]
    got = {r.op_id: (r.kind, r.recorded, r.current) for r in L.detect_drift(_ledger(spark, rows)).collect()}
    assert got == {"a": ("NAME", None, "now-named"), "b": ("NAME", "x", None), "d": ("TYPE", "STEP", "WAIT")}
