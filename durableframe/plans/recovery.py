"""Finishing map and parallel batches that a crash interrupted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import retry
from ..operators.completion import Walk, builtin_rule, prepare_items, walk_batches
from ..operators.items import DEFAULT_CHUNK, distinct_items, idx_chunk
from ..operators.ranking import position_in_group
from ..session import materialize, scratch_path
from ..sources.tables import read_table
from .retries import item_key, stand_in_fails

OUTCOMES = "batch_id bigint, idx int, status string, attempts int, total_backoff_s bigint"


def _outcomes(spark: SparkSession, store: str) -> DataFrame:
    """Outcomes that this and earlier runs recorded."""
    return spark.read.schema(OUTCOMES).parquet(f"{store}/outcomes").select("batch_id", "idx", F.col("status").alias("_computed"))


def _walk(items: DataFrame, batches: DataFrame, status: str, chunk_size: int) -> Walk:
    return walk_batches(prepare_items(items, ["idx"], idx_chunk(chunk_size), F.col(status)), builtin_rule(), config=batches)


def finish_interrupted_batches(spark: SparkSession, folder: str, store: str | None = None, ahead: int = 1000,
                               policy: retry.RetryPolicy = retry.DEFAULT, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Run the missing items of every interrupted batch, with retries, until its completion policy settles it.

    Recorded outcomes are kept.  Items run in waves.  A wave takes the items of a batch that it reaches whatever their
    outcomes, and at least the next ``ahead`` items, twice as many in each later wave, so that few waves do; with
    ``ahead=0`` no item past the stop is ever run.  Items past the stop count as skipped, even if they ran.

    New outcomes are added to ``store/outcomes`` (default: a new folder under the checkpoint folder), and items before the
    stop that used up their attempts to ``store/dead_letters``.  A rerun with the same ``store`` reuses them: after a crash it goes
    on with the last wave, and after a full run it finds no interrupted batch.  Letters are written before outcomes, so a
    crash between the two repeats a letter and loses none.
    """
    store = (store or scratch_path(spark, "finished-batches")).rstrip("/")
    for table in ("outcomes", "dead_letters"):
        spark.createDataFrame([], OUTCOMES).write.mode("append").parquet(f"{store}/{table}")
    batches = read_table(spark, folder, "work_batches").select(
        "batch_id", "kind", "min_successful", "max_failures", "max_failure_fraction")
    items = (distinct_items(read_table(spark, folder, "work_items").select("batch_id", "idx", "outcome.status"), idx_chunk(chunk_size))
             .drop("_chunk").join(_outcomes(spark, store), ["batch_id", "idx"], "left")
             .select("batch_id", "idx", F.coalesce("status", "_computed").alias("recorded")))
    interrupted = materialize(_walk(items.join(batches, "batch_id", "left_semi"), batches, "recorded", chunk_size).batches
                              .filter("valid and reason is null").select("batch_id"), "interrupted-batches")
    batches = batches.join(interrupted, "batch_id", "left_semi")
    items = materialize(position_in_group(items.join(interrupted, "batch_id", "left_semi"), ["batch_id"], ["idx"],
                                          idx_chunk(chunk_size)), "interrupted-items")
    rule, total = builtin_rule(), F.col("total")
    walked = F.col("position") <= F.col("succeeded") + F.col("failed")
    settle = lambda known: materialize(_walk(known, batches, "status", chunk_size).batches.drop("stop_ord"), "settled-batches")
    settled = settle(items.withColumn("status", F.col("recorded")))
    while True:
        unsettled = settled.filter("reason is null").join(batches, "batch_id")
        if unsettled.isEmpty():
            break
        known = items.join(_outcomes(spark, store), ["batch_id", "idx"], "left").withColumn(
            "status", F.coalesce("recorded", "_computed"))
        # The policy cannot stop a batch before it has this many more successes or failures.
        certain = F.least(rule.min_successful(total) - F.col("succeeded"), rule.failure_limit(total) + 1 - F.col("failed"), total)
        reach = unsettled.select("batch_id", (F.col("succeeded") + F.col("failed") + F.greatest(certain, F.lit(ahead))).alias("_reach"))
        due = known.filter("status is null").join(reach, "batch_id").filter("position <= _reach").select("batch_id", "idx")
        ran = retry.run_with_retry(spark, due, item_key(), lambda n: stand_in_fails(F.col("_key"), n), policy,
                                   scratch_path(spark, "missing-items"))
        tried = ran.select("batch_id", "idx", F.col("status").alias("_new"))
        settled = settle(known.join(tried, ["batch_id", "idx"], "left").withColumn("status", F.coalesce("status", "_new")))
        places = items.join(settled.select("batch_id", "succeeded", "failed"), "batch_id").filter(walked).select("batch_id", "idx")
        ran.filter("status = 'FAILED'").join(places, ["batch_id", "idx"], "left_semi") \
            .write.mode("append").parquet(f"{store}/dead_letters")
        ran.write.mode("append").parquet(f"{store}/outcomes")
        ahead *= 2
    origin = items.join(settled.select("batch_id", "succeeded", "failed"), "batch_id").groupBy("batch_id").agg(
        F.count_if(walked & F.col("recorded").isNotNull()).alias("reused"),
        F.count_if(walked & F.col("recorded").isNull()).alias("computed"))
    return settled.join(origin, "batch_id").select(
        "batch_id", total.alias("size"), "reused", "computed", "succeeded", "failed", "skipped", "reason",
        (F.col("failed") == 0).alias("all_succeeded"))
