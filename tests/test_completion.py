"""The chunked completion walk against a sequential model, on real tables and hand-made cases."""

from collections import defaultdict

import pandas as pd
import pytest
from durableframe.plans import batches as B
from walk_model import walk


def _model_batches(spark, folder, order_key="idx", finished_only=False, kinds=None):
    items = spark.read.parquet(f"{folder}/work_items.parquet").toPandas()
    batches = spark.read.parquet(f"{folder}/work_batches.parquet").toPandas()
    items = items.drop_duplicates(["batch_id", "idx"])
    items["status"] = items["outcome"].map(lambda o: None if o is None else o["status"])
    if finished_only:
        items = items[items["status"].notna()]
    by_batch = defaultdict(list)
    for row in items.sort_values(order_key).itertuples():
        by_batch[row.batch_id].append(row)
    out = {}
    for b in batches.itertuples():
        if kinds and b.kind not in kinds:
            continue
        rows = by_batch.get(b.batch_id, [])
        ms = None if pd.isna(b.min_successful) else int(b.min_successful)
        mf = None if pd.isna(b.max_failures) else int(b.max_failures)
        fr = None if pd.isna(b.max_failure_fraction) else float(b.max_failure_fraction)
        invalid = (not finished_only) and b.kind == "parallel" and fr is not None
        labels, counts, reason, stop = walk([r.status for r in rows], ms, mf, fr, invalid=invalid)
        out[b.batch_id] = (rows, labels, counts, reason, stop)
    return out


@pytest.mark.parametrize("chunk", [1, 3, 4096])
def test_run_map_batches_matches_model(spark, folder, chunk):
    model = _model_batches(spark, folder)
    got = {r.batch_id: r for r in B.run_map_batches(spark, folder, chunk_size=chunk).collect()}
    assert set(got) == set(model)
    for b, (rows, labels, counts, reason, stop) in model.items():
        r = got[b]
        assert r.reason == reason, b
        assert (r.succeeded, r.failed, r.skipped, r.pending) == (
            counts["succeeded"], counts["failed"], counts["skipped"], counts["pending"]), b
        assert r.size == (0 if reason == "INVALID" else len(rows))


@pytest.mark.parametrize("chunk", [2, 4096])
def test_item_labels_match_model(spark, folder, chunk):
    model = _model_batches(spark, folder)
    got = {(r.batch_id, r.idx): r for r in B.batch_item_outcomes(spark, folder, chunk_size=chunk).collect()}
    expected = {}
    for b, (rows, labels, counts, reason, stop) in model.items():
        for i, (row, label) in enumerate(zip(rows, labels)):
            expected[(b, row.idx)] = (label, reason, None if stop is None or reason in (None, "INVALID")
                                      else rows[stop].idx)
    assert set(got) == set(expected)
    for k, (label, reason, stop_idx) in expected.items():
        assert (got[k].label, got[k].reason, got[k].stop_idx) == (label, reason, stop_idx), k


def test_race_matches_model(spark, folder):
    model = _model_batches(spark, folder, order_key=["finished_at", "idx"], finished_only=True, kinds={"map"})
    raw = spark.read.parquet(f"{folder}/work_items.parquet").select("batch_id").distinct().toPandas()
    with_rows = set(raw.batch_id)
    got = {r.batch_id: r for r in B.race_completion(spark, folder).collect()}
    expected = {b: v for b, v in model.items() if b in with_rows}
    assert set(got) == set(expected)
    for b, (rows, labels, counts, reason, stop) in expected.items():
        r = got[b]
        assert r.reason == reason, b
        assert (r.succeeded, r.failed, r.skipped) == (counts["succeeded"], counts["failed"], counts["skipped"]), b


def test_custom_quorum_matches_model(spark, folder):
    items = spark.read.parquet(f"{folder}/work_items.parquet").toPandas().drop_duplicates(["batch_id", "idx"])
    got = {r.batch_id: r for r in B.custom_completion(spark, folder).collect()}
    assert set(got) == set(items.batch_id)
    for b, grp in items.sort_values("idx").groupby("batch_id"):
        sts = [None if o is None else o["status"] for o in grp.outcome]
        labels, counts, reason, _ = walk(sts, 2, None, None, end_reason=None, limit=1,
                                         success_reason="CUSTOM_COMPLETION_SUCCEEDED",
                                         failure_reason="CUSTOM_COMPLETION_FAILED", validate=False)
        r = got[b]
        assert (r.reason, r.succeeded, r.failed, r.skipped, r.pending) == (
            reason, counts["succeeded"], counts["failed"], counts["skipped"], counts["pending"]), b


# Completion scenarios: S succeeds, F fails; expected (succeeded, failed, skipped, reason).
SCENARIOS = [
    ("SFS", None, 0, None, (1, 1, 1, "FAILURE_TOLERANCE_EXCEEDED")),
    ("SSSS", 2, None, None, (2, 0, 2, "MIN_SUCCESSFUL_REACHED")),
    ("SFS", None, 1, None, (2, 1, 0, "ALL_COMPLETED")),
    ("FFS", None, 1, None, (0, 2, 1, "FAILURE_TOLERANCE_EXCEEDED")),
    ("FFSS", None, None, 0.25, (0, 2, 2, "FAILURE_TOLERANCE_EXCEEDED")),
    ("SFSFSFS", None, None, 0.3, (3, 3, 1, "FAILURE_TOLERANCE_EXCEEDED")),
    ("FFSS", 3, 1, None, (0, 2, 2, "FAILURE_TOLERANCE_EXCEEDED")),
    ("SFS", 3, None, None, (2, 1, 0, "ALL_COMPLETED")),
    ("FFF", None, 3, None, (0, 3, 0, "ALL_COMPLETED")),
    ("", None, None, None, (0, 0, 0, "ALL_COMPLETED")),
    ("SS", 0, None, None, (0, 0, 2, "MIN_SUCCESSFUL_REACHED")),
]
