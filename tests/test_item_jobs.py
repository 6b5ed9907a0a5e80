"""Reserving items under completion policies, and retrying blocks of steps, against plain models."""

import datetime as dt
import hashlib
import json
import math

import pytest
from pyspark.sql import functions as F

from durableframe.functions import json_complete
from durableframe.operators import retry
from durableframe.plans import callbacks, retries, steps
from durableframe.sources.tables import read_table


def test_map_reserve_items(spark, folder):
    batches = {r.batch_id: r for r in read_table(spark, folder, "work_batches").filter("kind = 'map'").collect()}
    items = {(r.batch_id, r.idx): r.item for r in read_table(spark, folder, "work_items").collect() if r.batch_id in batches}
    want, size = {}, {}
    for b, _ in items:
        size[b] = size.get(b, 0) + 1
    seen = {}
    for (b, i), item in sorted(items.items()):
        p, n = batches[b], size[b]
        limits = [x for x in (p.max_failures, None if p.max_failure_fraction is None else math.floor(n * p.max_failure_fraction)) if x is not None]
        s = seen.setdefault(b, {"ok": 0, "bad": 0, "reason": None})
        try:
            value = json.loads(item)
        except ValueError:
            value = None
        qty = value.get("qty") if isinstance(value, dict) else None
        error = "InvalidItem" if not isinstance(value, dict) else \
            "OutOfStock" if isinstance(qty, (int, float)) and not isinstance(qty, bool) and qty > 40 else None
        sku = value.get("sku") if error is None and isinstance(value.get("sku"), str) else None
        if p.min_successful is not None and p.min_successful > n:
            s["reason"], want[b, i] = "INVALID", ("INVALID", None, None)
        elif s["reason"]:
            want[b, i] = ("SKIPPED", None, None)
        else:
            s["bad" if error else "ok"] += 1
            want[b, i] = ("FAILED" if error else "SUCCEEDED", sku, error)
            s["reason"] = "MIN_SUCCESSFUL_REACHED" if p.min_successful is not None and s["ok"] >= p.min_successful else \
                "FAILURE_TOLERANCE_EXCEEDED" if limits and s["bad"] > min(limits) else None
    got = steps.map_reserve_items(spark, folder).collect()
    assert {(r.batch_id, r.idx): (r.status, r.result, r.error_type) for r in got} == want
    assert all(r.reason == (seen[r.batch_id]["reason"] or "ALL_COMPLETED") for r in got)
    assert all(r.item_name is None or r.item_name.endswith(f"-iteration-{r.idx}") for r in got)


def test_retry_block(spark, small):
    sha = lambda *x: hashlib.sha256(":".join(map(str, x)).encode()).hexdigest()
    for r in retries.retry_block(spark, small).collect():
        key, ran, waited = f"{r.batch_id}:{r.idx}", 0, 0
        for n in range(1, 7):
            failed = next((s for s in retries.BLOCK_STEPS if sha(key, n, s)[0] in "01234"), None)
            ran += retries.BLOCK_STEPS.index(failed) + 1 if failed else 3
            if not failed or n == 6:
                break
            waited += max(1, math.floor(int(sha(0, key, n)[:8], 16) / 2 ** 32 * min(5 * 2 ** (n - 1), 60) + 0.5))
        assert tuple(r)[2:] == ("FAILED" if failed else "SUCCEEDED", n, failed, ran, waited)


def test_submit_and_await(spark, folder):
    sha = lambda *x: hashlib.sha256(":".join(map(str, x)).encode()).hexdigest()
    answers = {r.callback_id: r for r in callbacks.resolve_callbacks(spark, folder).collect()}
    starts = {r.callback_id: r.started_at for r in read_table(spark, folder, "callback_requests").collect()}
    as_of, got = dt.datetime(2026, 3, 20), callbacks.submit_and_await(spark, folder).collect()
    assert {r.callback_id for r in got} == set(answers)
    for r in got:
        key, at, made, end = r.callback_id, starts[r.callback_id], 0, None
        while at <= as_of and not end:
            made += 1
            if sha(key, made)[0] not in "0123456789":
                end = "SUBMITTED"
            elif made == 6:
                end = "SUBMITTER_FAILED"
            else:
                at += dt.timedelta(seconds=max(1, math.floor(int(sha(0, key, made)[:8], 16) / 2 ** 32 * min(5 * 2 ** (made - 1), 60) + 0.5)))
        a = answers[key]
        status = a.status if end == "SUBMITTED" else end or "STARTED"
        ended = at if status == "SUBMITTER_FAILED" else None if status == "STARTED" else max(at, a.resolved_at)
        assert tuple(r) == (key, a.execution_id, status, made, at if end == "SUBMITTED" else None, ended,
                            a.payload if status in ("SUCCEEDED", "FAILED") else None)


def test_without_retries_every_failure_is_a_dead_letter(spark, small):
    routes = retries.plan_retries(spark, small, retry.NO_RETRY).select("route", "delay_s").distinct().collect()
    assert [tuple(r) for r in routes] == [("DEAD_LETTER", None)]


@pytest.mark.parametrize("text,complete", [
    ('{"a":1}', True), ('{"a":1}\n', True), (" 1 ", True), ('"x"', True), ("[1,2]", True), ("null", True), ('{"a":1}}', False),
    ("1 2", False), ('{"a":1} {"b":2}', False), ("1,2", False), ("1],[2", False), ('{"a":', False), ("", False), (None, False)])
def test_complete_json(spark, text, complete):
    assert spark.createDataFrame([(text,)], "t string").select(json_complete(F.col("t"))).first()[0] is complete
