"""Randomized checks: many random cases in one Spark job each, against sequential models."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from durableframe.operators import callbacks as C
from walk_model import resolve_one, walk


def _random_batches(seed, n=300):
    rnd = random.Random(seed)
    items, cfg = [], []
    for b in range(n):
        size = rnd.choice([0, 1, 2, 3, 5, 8, 13, 40])
        statuses = [rnd.choice(["SUCCEEDED", "SUCCEEDED", "FAILED", None if rnd.random() < 0.3 else "FAILED"])
                    for _ in range(size)]
        ms = rnd.choice([None, None, 0, 1, 2, 5, 50])
        mf = rnd.choice([None, None, 0, 1, 3])
        fr = rnd.choice([None, None, 0.0, 0.1, 0.25, 0.5])
        cfg.append((b, ms, mf, fr))
        idxs = rnd.sample(range(size * 3 + 1), size)  # gaps in idx are allowed
        for i, st in zip(sorted(idxs), statuses):
            items.append((b, i, st))
        # Each random batch is a made-up case; statuses, limits and gaps vary independently.
    return items, cfg


BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_callbacks_random(spark):
    rnd = random.Random(5)
    requests, signals, seq = [], [], 0
    for c in range(250):
        start = rnd.randint(0, 500)
        timeout = rnd.choice([None, 60, 200, 1000])
        gap = rnd.choice([None, 30, 90])
        requests.append((f"cb{c}", "e", BASE + dt.timedelta(seconds=start), timeout, gap))
        for _ in range(rnd.randint(0, 6)):
            seq += 1
            ts = start + rnd.choice([-10, 0, 15, 30, 31, 60, 90, 120, 200, 400, 2000])
            kind = rnd.choice(["HEARTBEAT", "HEARTBEAT", "SUCCESS", "FAILURE"])
            signals.append((f"cb{c}", seq, BASE + dt.timedelta(seconds=ts), kind, f"p{seq}"))
        # Requests and signals are made up for the test.
    at_s = 900
    req = spark.createDataFrame(requests, "callback_id string, execution_id string, started_at timestamp, "
                                          "timeout_s long, heartbeat_s long")
    sig = spark.createDataFrame(signals, "callback_id string, seq long, ts timestamp, kind string, payload string")
    moment = F.lit(BASE + dt.timedelta(seconds=at_s))
    got = {r.callback_id: r for r in C.resolve(req, sig, moment).collect()}
    assert got == {r.callback_id: r for r in C.resolve(req, sig, moment, slice_s=3).collect()}
    us = lambda d: int((d - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000)
    for cid, _, started, timeout, gap in requests:
        if us(started) > us(BASE) + at_s * 1_000_000:
            assert cid not in got
            continue
        own = [{"seq": s, "ts_us": us(t), "kind": k, "payload": p} for c2, s, t, k, p in signals if c2 == cid]
        status, resolved, sseq, payload, deadline = resolve_one(
            {"started_us": us(started), "timeout_s": timeout, "heartbeat_s": gap}, own, us(BASE) + at_s * 1_000_000)
        r = got[cid]
        to_us = lambda v: None if v is None else us(v.replace(tzinfo=dt.timezone.utc))
        assert (r.status, to_us(r.resolved_at), r.signal_seq, r.payload, to_us(r.deadline)) == (
            status, resolved, sseq, payload, deadline), cid
