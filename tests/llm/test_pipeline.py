"""Every stage of the corpus pipeline on small rows made up here: null, empty, repeated and clean ones, and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from test_text_jobs import prose


@pytest.fixture
def folder(spark, tmp_path):
    items = [(i, f"{prose(900 + i, 25)}? {prose(950 + i, 6)}.") for i in range(5)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, i % 2, 0) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), items


def test_stages(spark, docs, folder, tokenizer, monkeypatch):
    path, items = folder
    monkeypatch.setenv("SURROGATE_KEY", "a key for this test")
    stages = dict(corpus_pipeline.STAGES)
    junk = "$$ ## win || click && $$ %% <<>> 00 "
    graded = [(i, prose(i, 80) if i % 2 else junk * 12) for i in range(100, 160)]
    kept = {r.doc_id for r in stages["quality"](spark, docs(graded + [(1, None), (2, ""), (3, prose(3, 80))]), path).collect()}
    assert {i for i in range(100, 160) if i % 2} | {3} <= kept and not kept & set(range(100, 160, 2))

    text = prose(7, 200)
    rows = [(1, text), (1, text), (2, text), (3, text + " end"), (4, prose(8, 90)), (None, text), (5, None), (6, "")]
    kept = stages["near_copies"](spark, docs(rows), path).collect()
    assert Counter(r.doc_id for r in kept) == Counter([1, 4, None, 5])

    rows = [(1, f"{prose(1, 100)} {items[2][1]}"), (2, prose(2, 100)), (2, prose(2, 100)), (3, None), (4, "")]
    assert Counter(r.doc_id for r in stages["decontamination"](spark, docs(rows), path).collect()) == Counter([2, 2, 3, 4])

    rows = [(1, "mail jo@mail.example now"), (2, None), (3, ""), (4, "nothing here"), (4, "nothing here")]
    hidden = Counter((r.doc_id, r.text) for r in stages["personal_data"](spark, docs(rows), path).collect())
    assert hidden - Counter(rows) and not any("jo@mail" in (t or "") for _, t in hidden) and sum((hidden & Counter(rows)).values()) == 4

    packed = stages["packing"](spark, docs([(1, text), (2, None), (3, ""), (4, "a"), (4, "a")]), path).collect()
    assert Counter(r.doc_id for r in packed) == Counter([1, 2, 3, 4, 4]) and len({r.sequence_id for r in packed}) == 1
    for stage in stages.values():
        assert stage(spark, docs([]), path).count() == 0
