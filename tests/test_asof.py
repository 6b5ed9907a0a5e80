"""The bucketed as-of lookup against a brute-force search, for several bucket widths."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from durableframe.plans.conditions import latest_as_of

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _data(seed=7):
    rnd = random.Random(seed)
    # Observations and probes made up for the test, with equal times, null values and a hot key.
    obs, probes, seq = [], [], 0
    for key in ["hot"] * 6 + ["a", "b", "c"]:
        for _ in range(rnd.randint(0, 40)):
            seq += 1
            t = BASE + dt.timedelta(seconds=rnd.choice([0, 30, 59, 60, 61, 3599, 3600, 7200]) + rnd.randint(0, 20000))
            obs.append((key, t, seq, rnd.choice([None, 1.0, 50.0, 100.0]), rnd.choice(["RUNNING", "DONE"])))
    for i in range(200):
        key = rnd.choice(["hot", "a", "b", "c", "none"])
        probes.append((key, BASE + dt.timedelta(seconds=rnd.randint(-100, 30000)), i))
    return obs, probes


def _brute(obs, probes):
    out = {}
    for key, t, pid in probes:
        cands = [o for o in obs if o[0] == key and o[1] <= t]
        best = max(cands, key=lambda o: (o[1], o[2])) if cands else None
        out[pid] = None if best is None else best[2]
    return out


@pytest.mark.parametrize("width", [1, 60, 3600, 86400 * 30])
def test_latest_as_of_matches_brute_force(spark, width):
    obs, probes = _data()
    odf = spark.createDataFrame(obs, "target_id string, ts timestamp, seq long, value double, state string") \
        .select("target_id", "ts", "seq", F.struct("seq", "value", "state").alias("o"))
    pdf = spark.createDataFrame(probes, "target_id string, t timestamp, pid int")
    got = {r.pid: (None if r.latest is None else r.latest.seq)
           for r in latest_as_of(pdf, odf, "target_id", bucket_seconds=width).collect()}
    assert got == _brute(obs, probes)
