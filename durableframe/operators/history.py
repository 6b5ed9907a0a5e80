"""Folds of exported history events into operation and execution tables.

History copies left by overlapping polls are identical rows.  Every fold below is built from
``max_by`` / ``min_by`` / ``max`` aggregates, which identical copies cannot change, so the
folds need no separate de-duplication shuffle; counts of events de-duplicate explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Operation event prefixes and the suffixes known for each.
KNOWN_EVENTS = {
    "STEP": ["STARTED", "SUCCEEDED", "FAILED"],
    "CONTEXT": ["STARTED", "SUCCEEDED", "FAILED"],
    "WAIT": ["STARTED", "SUCCEEDED", "CANCELLED"],
    "CALLBACK": ["STARTED", "SUCCEEDED", "FAILED", "TIMED_OUT"],
    "CHAINED_INVOKE": ["STARTED", "SUCCEEDED", "FAILED", "TIMED_OUT", "STOPPED"],
}

#: Execution events that end an execution, and how each sets its status.
EXECUTION_END = {"EXECUTION_SUCCEEDED": "SUCCEEDED", "EXECUTION_FAILED": "FAILED",
                 "EXECUTION_TIMED_OUT": "FAILED", "EXECUTION_STOPPED": "FAILED"}

OPERATION_COLUMNS = ["execution_id", "op_id", "parent_id", "name", "type", "sub_type", "status", "attempt",
                     "result", "error", "started_at", "ended_at", "due_at", "callback_id"]


def operation_events(events: DataFrame) -> DataFrame:
    """Events of known operation types, with ``type`` and ``suffix`` split off ``event_type``."""
    known = [f"{p}_{s}" for p, suffixes in KNOWN_EVENTS.items() for s in suffixes]
    typed = events.filter(F.col("op_id").isNotNull() & F.col("event_type").isin(*known))
    pattern = r"^(CHAINED_INVOKE|STEP|CONTEXT|WAIT|CALLBACK)_(.*)$"
    return typed.select("*", F.regexp_extract("event_type", pattern, 1).alias("_type"),
                        F.regexp_extract("event_type", pattern, 2).alias("_suffix"))


def fold_operations(events: DataFrame) -> DataFrame:
    """One row per ``(execution_id, op_id)``.

    The terminal event with the highest event_id decides status, result, error and ended_at
    (a later start never reopens); without one the operation is STARTED.  parent_id, name,
    sub_type and type come from the lowest event_id; started_at and due_at from the first
    STARTED event; attempt is the maximum; callback_id the first non-null.
    """
    ev = operation_events(events)
    terminal = F.col("_suffix") != "STARTED"
    started = F.col("_suffix") == "STARTED"
    folded = ev.groupBy("execution_id", "op_id").agg(
        F.min_by(F.struct("parent_id", "name", "sub_type", F.col("_type").alias("type")), F.col("event_id")).alias("f"),
        F.max_by(F.struct(F.col("_suffix").alias("status"), F.col("payload").alias("result"), "error",
                          F.col("ts").alias("ended_at")), F.when(terminal, F.col("event_id"))).alias("t"),
        F.min_by(F.struct(F.col("ts").alias("started_at"), "due_at"), F.when(started, F.col("event_id"))).alias("s"),
        F.max("attempt").alias("attempt"),
        F.min_by("callback_id", F.when(F.col("callback_id").isNotNull(), F.col("event_id"))).alias("callback_id"))
    return folded.select(
        "execution_id", "op_id", "f.parent_id", "f.name", "f.type", "f.sub_type",
        F.coalesce(F.col("t.status"), F.lit("STARTED")).alias("status"), "attempt",
        F.col("t.result").alias("result"), F.col("t.error").alias("error"), "s.started_at",
        F.col("t.ended_at").alias("ended_at"), "s.due_at", "callback_id")


def summarize_operations(events: DataFrame) -> DataFrame:
    """What each event says about its operation, in the columns that :func:`merge_operations` merges.

    ``first``, ``ended``, ``begun`` and ``called`` start with the event_id that decides between two of them.
    """
    known = F.col("event_id").isNotNull()
    started = F.col("_suffix") == "STARTED"
    said = lambda applies, *columns: F.when(known & applies, F.struct("event_id", *columns))
    return operation_events(events).select(
        "execution_id", "op_id",
        said(F.lit(True), "parent_id", "name", F.col("_type").alias("type"), "sub_type").alias("first"),
        said(~started, F.col("_suffix").alias("status"), F.col("payload").alias("result"), "error", F.col("ts").alias("ended_at")).alias("ended"),
        said(started, F.col("ts").alias("started_at"), "due_at").alias("begun"),
        said(F.col("callback_id").isNotNull(), "callback_id").alias("called"), "attempt", F.col("ts").alias("seen"))


def merge_operations(summaries: DataFrame, *more) -> DataFrame:
    """One summary per operation, whichever events each row covers and however often they are repeated."""
    return summaries.groupBy("execution_id", "op_id").agg(
        F.min("first").alias("first"), F.max("ended").alias("ended"), F.min("begun").alias("begun"),
        F.min("called").alias("called"), F.max("attempt").alias("attempt"), F.max("seen").alias("seen"), *more)


def summarized_operations(summaries: DataFrame) -> DataFrame:
    """The operation table of merged summaries; equals :func:`fold_operations` over the same events."""
    return summaries.select("execution_id", "op_id", "first.*", "ended.*", "begun.*", "called.*", "attempt") \
        .drop("event_id").withColumn("status", F.coalesce("status", F.lit("STARTED"))).select(*OPERATION_COLUMNS)


def fold_executions(events: DataFrame) -> DataFrame:
    """Status, input, result and error of every execution.

    Status starts PENDING; an INVOCATION_COMPLETED with an error sets FAILED, EXECUTION_SUCCEEDED
    sets SUCCEEDED and the other execution ends set FAILED; the last such event wins.
    """
    et = F.col("event_type")
    inv_error = (et == "INVOCATION_COMPLETED") & F.col("error").isNotNull()
    is_end = et.isin(*EXECUTION_END)
    sets = inv_error | is_end
    set_status = F.when(et == "EXECUTION_SUCCEEDED", F.lit("SUCCEEDED")).otherwise(F.lit("FAILED"))
    agg = events.groupBy("execution_id").agg(
        F.max_by(F.struct(set_status.alias("status"), "error"), F.when(sets, F.col("event_id"))).alias("st"),
        F.max_by(F.struct(et.alias("end_event"), "payload", "ts"), F.when(is_end, F.col("event_id"))).alias("end"),
        F.max(inv_error).alias("had_invocation_error"),
        F.min_by(F.struct("payload", "ts"), F.when(et == "EXECUTION_STARTED", F.col("event_id"))).alias("start"))
    status = F.coalesce(F.col("st.status"), F.lit("PENDING"))
    return agg.select(
        "execution_id", status.alias("status"), F.col("end.end_event").alias("end_event"),
        F.when(F.col("end.end_event") == "EXECUTION_SUCCEEDED", F.col("end.payload")).alias("result"),
        F.when(status == "FAILED", F.col("st.error")).alias("error"),
        F.coalesce(F.col("had_invocation_error"), F.lit(False)).alias("had_invocation_error"),
        F.col("start.payload").alias("input"), F.col("start.ts").alias("started_at"),
        F.col("end.ts").alias("ended_at"))
