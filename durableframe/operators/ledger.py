"""Folds and feeds over the append-only checkpoint ledger (one row per update)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..functions import action_status


def current_state(updates: DataFrame) -> DataFrame:
    """One current row per ``(execution_id, op_id)``: the highest-seq update wins.

    ``payload`` is the last non-null payload; ``attempts`` counts RETRY, FAIL and SUCCEED.  All
    parts are plain aggregates with partial (map-side) aggregation, so repeated rows of one
    seq change nothing and no operation's history is gathered in one place.
    """
    last = F.max_by(F.struct("parent_id", "name", "type", "sub_type", "action", "error", "ts"), F.col("seq"))
    return (updates.groupBy("execution_id", "op_id").agg(
        last.alias("u"),
        F.max_by("payload", F.when(F.col("payload").isNotNull(), F.col("seq"))).alias("payload"),
        F.count_if(F.col("action").isin("RETRY", "FAIL", "SUCCEED")).alias("attempts"),
        F.count(F.lit(1)).alias("updates"),
        F.countDistinct("run_id").alias("runs"),
        F.min("ts").alias("first_ts"))
        .select("execution_id", "op_id", "u.parent_id", "u.name", "u.type", "u.sub_type",
                action_status(F.col("u.action")).alias("status"), "attempts", "payload", "u.error",
                "updates", "runs", "first_ts", F.col("u.ts").alias("last_ts")))


def status_changes(updates: DataFrame) -> DataFrame:
    """Updates that create an operation or change its status, with the previous status.

    The window is per operation, whose update count is bounded by its attempts.
    """
    w = Window.partitionBy("execution_id", "op_id").orderBy("seq")
    with_status = updates.select("seq", "execution_id", "op_id", "run_id", "ts",
                                 action_status(F.col("action")).alias("status"))
    prev = F.lag("status").over(w)
    first = F.row_number().over(w) == 1
    return (with_status.select("*", prev.alias("previous_status"), first.alias("_first"))
            .filter(F.col("_first") | ~F.col("status").eqNullSafe(F.col("previous_status")))
            .drop("_first"))


def detect_drift(updates: DataFrame) -> DataFrame:
    """Operations whose type, name or subtype in an execution's latest run differ from earlier runs.

    Runs are ordered by their least seq.  ``recorded`` is an operation's last update in earlier
    runs, ``current`` its first update in the latest run; type, name and sub_type are compared
    in that order, null-safely, and a null recorded type is never drift.
    """
    fields = F.struct("type", "name", "sub_type")
    per_run = updates.groupBy("execution_id", "op_id", "run_id").agg(
        F.max_by(fields, F.col("seq")).alias("last"), F.min_by(fields, F.col("seq")).alias("first"),
        F.max("seq").alias("max_seq"), F.min("seq").alias("min_seq"))
    runs = per_run.groupBy("execution_id", "run_id").agg(F.min("min_seq").alias("run_seq"))
    latest = runs.groupBy("execution_id").agg(F.max_by("run_id", "run_seq").alias("latest_run"))
    tagged = per_run.join(latest, "execution_id", "inner").withColumn(
        "_is_latest", F.col("run_id") == F.col("latest_run"))
    per_op = tagged.groupBy("execution_id", "op_id").agg(
        F.max_by("last", F.when(~F.col("_is_latest"), F.col("max_seq"))).alias("rec"),
        F.max(F.when(F.col("_is_latest"), F.col("first"))).alias("cur"),
        F.max(F.when(F.col("_is_latest"), F.col("run_id"))).alias("current_run"),
        F.count_if(~F.col("_is_latest")).alias("_earlier"))
    both = per_op.filter((F.col("_earlier") > 0) & F.col("cur").isNotNull() & F.col("rec.type").isNotNull())
    kind = (F.when(~F.col("rec.type").eqNullSafe(F.col("cur.type")), F.lit("TYPE"))
            .when(~F.col("rec.name").eqNullSafe(F.col("cur.name")), F.lit("NAME"))
            .when(~F.col("rec.sub_type").eqNullSafe(F.col("cur.sub_type")), F.lit("SUBTYPE")))
    recorded = (F.when(kind == "TYPE", F.col("rec.type")).when(kind == "NAME", F.col("rec.name"))
                .otherwise(F.col("rec.sub_type")))
    current = (F.when(kind == "TYPE", F.col("cur.type")).when(kind == "NAME", F.col("cur.name"))
               .otherwise(F.col("cur.sub_type")))
    return (both.select("execution_id", "op_id", kind.alias("kind"), recorded.alias("recorded"),
                        current.alias("current"), "current_run")
            .filter(F.col("kind").isNotNull()))


def run_summary(updates: DataFrame) -> DataFrame:
    """Per run: its execution, update counts by action, operations it left STARTED, time span."""
    per_op = (updates.groupBy("run_id", "execution_id", "op_id")
              .agg(F.max_by("action", "seq").alias("last_action"))
              .groupBy("run_id").agg(F.count_if(F.col("last_action") == "START").alias("left_open")))
    counts = updates.groupBy("run_id").agg(
        F.min_by("execution_id", "seq").alias("execution_id"),
        F.count(F.lit(1)).alias("updates"),
        *[F.count_if(F.col("action") == a).alias(n) for a, n in
          [("START", "starts"), ("SUCCEED", "succeeds"), ("FAIL", "fails"), ("RETRY", "retries"),
           ("CANCEL", "cancels")]],
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return counts.join(per_op, "run_id", "left").select(
        "run_id", "execution_id", "updates", "starts", "succeeds", "fails", "retries", "cancels",
        F.coalesce(F.col("left_open"), F.lit(0)).alias("left_open"), "first_ts", "last_ts")
