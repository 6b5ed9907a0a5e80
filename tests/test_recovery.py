"""Interrupted batches, finished in one run, against a plain walk over each batch."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from durableframe.plans import batches, recovery
from durableframe.sources.tables import read_table


def ends(batch, idx):
    """Final status of an item that is run with up to six attempts."""
    digits = (hashlib.sha256(f"{batch}:{idx}:{n}".encode()).hexdigest()[0] for n in range(1, 7))
    return "FAILED" if all(d in "0123456789" for d in digits) else "SUCCEEDED"


def expected(spark, folder):
    open_batches = {r.batch_id for r in batches.run_map_batches(spark, folder).filter("reason is null").collect()}
    policy = {r.batch_id: r for r in read_table(spark, folder, "work_batches").collect()}
    items = {}
    for r in read_table(spark, folder, "work_items").filter(F.col("batch_id").isin(*open_batches)).collect():
        items.setdefault(r.batch_id, {})[r.idx] = r.outcome and r.outcome.status
    want, reached = {}, set()
    for b, members in items.items():
        p, n = policy[b], len(members)
        fraction = None if p.max_failure_fraction is None else math.floor(n * p.max_failure_fraction)
        limit = min((x for x in (p.max_failures, fraction) if x is not None), default=n)
        count, reason = {"SUCCEEDED": 0, "FAILED": 0, "reused": 0, "computed": 0}, "ALL_COMPLETED"
        for i, status in sorted(members.items()):
            count["reused" if status else "computed"] += 1
            count[status or ends(b, i)] += 1
            if not status:
                reached.add((b, i))
            if p.min_successful is not None and count["SUCCEEDED"] >= p.min_successful:
                reason = "MIN_SUCCESSFUL_REACHED"
                break
            if count["FAILED"] > limit:
                reason = "FAILURE_TOLERANCE_EXCEEDED"
                break
        walked = count["reused"] + count["computed"]
        want[b] = (n, count["reused"], count["computed"], count["SUCCEEDED"], count["FAILED"], n - walked, reason, count["FAILED"] == 0)
    return want, reached


def test_interrupted_batches_are_finished_once(spark, folder, tmp_path):
    store = str(tmp_path / "store")
    want, reached = expected(spark, folder)
    got = recovery.finish_interrupted_batches(spark, folder, store, ahead=20)
    assert {r.batch_id: tuple(r)[1:] for r in got.collect()} == want and want
    ran = {(r.batch_id, r.idx): r.status for r in spark.read.parquet(f"{store}/outcomes").collect()}
    assert reached <= set(ran) and all(status == ends(*key) for key, status in ran.items())
    dead = {(r.batch_id, r.idx) for r in spark.read.parquet(f"{store}/dead_letters").collect()}
    assert dead == {key for key in reached if ran[key] == "FAILED"}
    assert recovery.finish_interrupted_batches(spark, folder, store).isEmpty()
    assert spark.read.parquet(f"{store}/outcomes").count() == len(ran)


@pytest.mark.parametrize("policy", [(2, None), (None, 0), (None, None)])
def test_nothing_past_the_stop_runs(spark, tmp_path, policy):
    """One batch of six items with the first two recorded as one success and one failure."""
    outcome = "outcome struct<status: string>"
    first = [(1, 0, ("SUCCEEDED",)), (1, 1, ("SUCCEEDED",) if policy == (None, 0) else ("FAILED",))]
    rows = first + [(1, i, None) for i in range(2, 6)]
    spark.createDataFrame(rows, f"batch_id long, idx int, {outcome}").write.parquet(str(tmp_path / "work_items.parquet"))
    spark.createDataFrame([(1, "map", *policy, None)], "batch_id long, kind string, min_successful int, max_failures int, "
                          "max_failure_fraction double").write.parquet(str(tmp_path / "work_batches.parquet"))
    walked, good = [], 1
    for i in range(2, 6):
        walked.append(i)
        good += ends(1, i) == "SUCCEEDED"
        if policy[0] and good >= policy[0] or policy == (None, 0) and ends(1, i) == "FAILED":
            break
    store = str(tmp_path / "store")
    row = recovery.finish_interrupted_batches(spark, str(tmp_path), store, ahead=0).first()
    assert [r.idx for r in spark.read.parquet(f"{store}/outcomes").orderBy("idx").collect()] == walked
    assert row.computed == len(walked) and row.skipped == 4 - len(walked)
