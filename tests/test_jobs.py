"""Jobs that write tables: quarantine and side tables, idempotent ingestion and resumed runs."""

import os

from pyspark.sql import functions as F

from durableframe.functions import utc_ts
from durableframe.plans import batches, callbacks, history, ledger, payloads, retries, snapshots
from durableframe.schemas import ERROR, TABLES
from durableframe.session import scratch_path
from durableframe.sources import history_pages
from durableframe.sources.ledger_sink import write_run


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_map_batch_tables(spark, small):
    paths = batches.run_map_batches_job(spark, small, scratch_path(spark, "map-job"))
    items = spark.read.parquet(f"{small}/work_items.parquet")
    known = spark.read.parquet(f"{small}/work_batches.parquet").select("batch_id")
    orphans = items.join(known, "batch_id", "left_anti").count()
    assert spark.read.parquet(paths["quarantine"]).count() == orphans
    outcomes = spark.read.parquet(paths["item_outcomes"])
    assert outcomes.count() == items.join(known, "batch_id", "left_semi").dropDuplicates(["batch_id", "idx"]).count()
    assert spark.read.parquet(paths["batch_summary"]).count() == known.count()


def test_retry_queue_and_dead_letters(spark, small):
    paths = retries.plan_retries_job(spark, small, scratch_path(spark, "retry-job"))
    queue, dead = spark.read.parquet(paths["retry_queue"]), spark.read.parquet(paths["dead_letters"])
    assert queue.filter(F.col("route") != "RETRY").count() == 0
    assert dead.filter(F.col("route") != "DEAD_LETTER").count() == 0
    assert queue.count() + dead.count() == retries.plan_retries(spark, small).count()


def test_payload_quarantine_and_large_results(spark, small):
    paths = payloads.decode_payloads_job(spark, small, scratch_path(spark, "decode-job"))
    decoded, bad = spark.read.parquet(paths["decoded"]), spark.read.parquet(paths["quarantine"])
    total = (spark.read.parquet(f"{small}/op_history.parquet").filter(F.col("payload").isNotNull())
             .dropDuplicates(["execution_id", "event_id"]).count())
    assert decoded.count() + bad.count() == total
    paths = payloads.encode_results_job(spark, small, scratch_path(spark, "encode-job"))
    results, large = spark.read.parquet(paths["results"]), spark.read.parquet(paths["large"])
    assert large.count() == results.filter(F.col("route") == "LARGE").count()


def test_envelope_quarantine(spark, small):
    paths = snapshots.ingest_state_envelopes_job(spark, small, scratch_path(spark, "envelope-job"))
    assert spark.read.parquet(paths["operations"]).count() == snapshots.ingest_state_envelopes(spark, small).count()
    assert spark.read.parquet(paths["quarantine"]).columns == ["envelope_id", "captured_at", "body"]


def test_tables_written_by_fold_and_state_jobs(spark, small):
    out = scratch_path(spark, "folds")
    assert spark.read.parquet(history.fold_operations_job(spark, small, f"{out}/ops")).count() == \
        history.fold_operations(spark, small).count()
    assert spark.read.parquet(history.fold_executions_job(spark, small, f"{out}/execs")).count() == \
        history.fold_executions(spark, small).count()
    assert spark.read.parquet(ledger.current_state_job(spark, small, f"{out}/state")).count() == \
        ledger.current_state(spark, small).count()
    assert spark.read.parquet(callbacks.ignored_signals_job(spark, small, f"{out}/ignored")).count() == \
        callbacks.ignored_signals(spark, small).count()


def test_history_append_is_idempotent(spark, small):
    table = scratch_path(spark, "event-table")
    pages = spark.read.schema(TABLES["op_history"]).parquet(f"{small}/op_history.parquet")
    history_pages.append_new_events(spark, pages, table)
    first = spark.read.parquet(table).count()
    history_pages.append_new_events(spark, pages.unionByName(pages), table)
    assert spark.read.parquet(table).count() == first
    assert first == snapshots.ingest_history_pages(spark, small).count()


def test_history_stream_restarts_without_duplicates(spark, small):
    work = _local(scratch_path(spark, "event-stream"))
    pages = spark.read.schema(TABLES["op_history"]).parquet(f"{small}/op_history.parquet")
    half = F.pmod(F.xxhash64("execution_id", "event_id"), F.lit(2))
    pages.filter(half == 0).write.parquet(f"{work}/pages/a")
    os.makedirs(f"{work}/in", exist_ok=True)
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"

    def add(name):
        src = f"{work}/pages/{name}"
        for f in os.listdir(src):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, f), f"{work}/in/{name}-{f}")

    add("a")
    history_pages.stream_events(spark, f"{work}/in", table, checkpoint).awaitTermination()
    pages.write.parquet(f"{work}/pages/b")  # everything again, half of it repeated
    add("b")
    history_pages.stream_events(spark, f"{work}/in", table, checkpoint).awaitTermination()
    got = spark.read.parquet(table)
    assert got.count() == got.dropDuplicates(["execution_id", "event_id"]).count()
    assert got.count() == snapshots.ingest_history_pages(spark, small).count()


def test_resume_reuses_and_appends(spark, small):
    ledger_path = scratch_path(spark, "resume-ledger")
    updates = spark.read.schema(TABLES["op_updates"]).parquet(f"{small}/op_updates.parquet")
    updates.write.partitionBy("run_id").parquet(ledger_path)
    as_of = "2026-03-20 00:00:00"

    def run_now(todo):
        # Stand-in step logic: every due step succeeds now, as a new update of this run.
        return todo.select(
            "execution_id", (F.lit(10**12) + F.abs(F.xxhash64("execution_id", "op_id")) % F.lit(10**9)).alias("seq"),
            utc_ts(as_of).alias("ts"), "op_id", F.lit(None).cast("string").alias("parent_id"), "name",
            F.lit("STEP").alias("type"), F.lit("Step").alias("sub_type"), F.lit("SUCCEED").alias("action"),
            F.col("next_attempt").alias("attempt"), F.lit("ok").alias("payload"),
            F.lit(None).cast(ERROR).alias("error"),
            F.lit(None).cast("long").alias("delay_s"))

    first = ledger.resume_job(spark, ledger_path, "resume-1", as_of, run_now)
    todo_first = first.filter(F.col("decision").isin("RUN", "RERUN")).count()
    assert todo_first > 0
    second = ledger.resume_job(spark, ledger_path, "resume-2", as_of, run_now)
    assert second.filter(F.col("decision").isin("RUN", "RERUN")).count() == 0
    assert second.filter(F.col("decision") == "REUSE").count() == first.filter(F.col("decision") == "REUSE").count() + todo_first
