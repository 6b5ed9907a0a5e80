"""Archiving keeps every event once, also when a run breaks off or is repeated; codecs read back what they wrote."""

from collections import Counter

from pyspark.sql import functions as F

from durableframe.operators import payloads
from durableframe.operators.codec import Codec, compressed, read_store, write_store
from durableframe.plans.history import distinct_events, events
from durableframe.plans.lifecycle import archive_history
from durableframe.session import scratch_path


def test_archive_and_remaining_history_hold_every_event_once(spark, small):
    work, at = scratch_path(spark, "archive"), "2026-04-01 00:00:00"
    key = lambda df: Counter(map(tuple, df.select(F.xxhash64(*columns), "execution_id", "event_id").collect()))
    history = events(spark, small)
    columns = history.columns
    want = key(distinct_events(spark, small))
    for _ in range(2):  # a repeated run writes the same again
        moved = archive_history(history, f"{work}/archive", f"{work}/remaining", at)
        rest = spark.read.parquet(f"{work}/remaining")
        assert key(moved) + key(rest) == want and moved.count() and rest.count()
    archive_history(rest, f"{work}/archive", f"{work}/next", at)
    assert key(spark.read.parquet(f"{work}/archive")) + key(spark.read.parquet(f"{work}/next")) == want


def test_archiving_handles_each_whole_event_once(spark, small):
    work, handled = scratch_path(spark, "once"), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(payload):
        handled.add(1)
        return payload

    history = events(spark, small)
    seen = history.withColumn("payload", counted("payload"))
    assert archive_history(seen, f"{work}/archive", f"{work}/remaining", "2026-04-01 00:00:00").count()
    assert handled.value < 1.5 * history.count()  # only the ends of executions are looked at before


def test_codecs_read_back_and_quarantine_damage(spark):
    texts = [None, "", " x\n", "{\"sku\": \"ä€😀\"}", "[1, 2", "y" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    plain = Codec(lambda c: F.base64(F.encode(c, "UTF-8")), lambda c: F.decode(F.unbase64(c), "UTF-8"))
    for name, codec in (("zlib", compressed()), ("base64", plain)):
        work = scratch_path(spark, name)
        write_store(rows, "text", codec, f"{work}/store")
        back = read_store(spark, f"{work}/store", "text", codec, f"{work}/bad")
        assert {r.id: r.text for r in back.collect()} == dict(enumerate(texts)) and back.filter("readable").count() == len(texts)
    work, codec = scratch_path(spark, "damage"), compressed()
    write_store(rows, "text", codec, f"{work}/store")
    # Damage made up for the test: cut, garbled and foreign texts.
    broken = [F.expr("substring(text, 1, cast(length(text) / 2 as int))"), F.concat("text", F.lit("AAAA")), F.lit("not encoded"), F.lit("")]
    for i, damage in enumerate(broken):
        spark.read.parquet(f"{work}/store").withColumn("text", F.when(F.col("text").isNotNull(), damage)).write.parquet(f"{work}/{i}")
        back = read_store(spark, f"{work}/{i}", "text", codec, f"{work}/bad-{i}")
        assert [r.id for r in back.filter("readable").collect()] == [0]
        assert spark.read.parquet(f"{work}/bad-{i}").count() == len(texts) - 1
    typed = payloads.decode(spark.read.parquet(f"{work}/store"), "text", [("sku", "string")], codec)
    assert {r.id: r.sku for r in typed.filter("valid").collect()} == {3: "ä€😀"}
