"""Trace context: trace IDs from headers or execution IDs, and operation spans from lifecycle hooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import execution_trace_id, span_id

_WS = r"^\s+|\s+$"


def header_root(header: Column) -> Column:
    """The value of the last ``Root`` key of a ``key=value;...`` trace header, trimmed.

    A part is a key and value when its first ``=`` is at position 2 or later.
    """
    parts = F.split(header, ";", -1)
    keyed = F.filter(parts, lambda p: (F.instr(p, "=") >= 2)
                     & (F.regexp_replace(F.substring_index(p, "=", 1), _WS, "") == "Root"))
    last = F.try_element_at(keyed, F.lit(-1))
    return F.regexp_replace(F.substring(last, F.instr(last, "=") + 1, F.lit(1 << 30)), _WS, "")


def trace_from_header(header: Column) -> Column:
    """32-hex trace ID from a header's Root (``1-`` dropped, hyphens removed, lower-cased), else null."""
    root = header_root(header)
    candidate = F.lower(F.regexp_replace(F.substring(root, 3, 1 << 30), "-", ""))
    ok = F.coalesce(root.startswith("1-") & candidate.rlike(r"^[0-9a-f]{32}\z"), F.lit(False))
    return F.when(ok, candidate)


def _trace_id_columns(header: Column, execution_id: Column) -> tuple[Column, Column]:
    from_header = trace_from_header(header)
    trace_id = F.coalesce(from_header, execution_trace_id(execution_id))
    source = F.when(from_header.isNotNull(), F.lit("HEADER")).otherwise(F.lit("EXECUTION"))
    return trace_id, source


def invocation_trace_ids(hooks: DataFrame) -> DataFrame:
    """One row per ``(execution_id, request_id)`` with its trace ID and where it came from."""
    inv = hooks.groupBy("execution_id", "request_id").agg(F.min_by("trace_header", "seq").alias("trace_header"))
    trace_id, source = _trace_id_columns(F.col("trace_header"), F.col("execution_id"))
    return inv.select("execution_id", "request_id", "trace_header", trace_id.alias("trace_id"), source.alias("source"))


def operation_spans(hooks: DataFrame) -> DataFrame:
    """One span per operation executed (not replayed) in an invocation.

    The span starts at the operation's first non-replay start hook and ends at the first later
    non-replay end hook of that operation in the same request; without one it closes as PENDING
    at the request's invocation end (or stays open with a null end).  One window per operation
    within a request pairs the hooks; one aggregate per request gives its trace and end.
    """
    key = ["execution_id", "request_id", "op_id"]
    live = hooks.filter(~F.col("is_replay") & F.col("hook").isin("operation_start", "operation_end"))
    per_op = Window.partitionBy(*key)
    is_start = F.col("hook") == "operation_start"
    first_start = F.min(F.when(is_start, F.col("seq"))).over(per_op)
    paired = live.withColumn("_first_start", first_start)
    end = F.min(F.when(~is_start & (F.col("seq") > F.col("_first_start")),
                       F.struct("seq", F.col("ts").alias("end_ts"), "status"))).over(per_op)
    spans = (paired.withColumn("_end", end).filter(is_start & (F.col("seq") == F.col("_first_start")))
             .select(*key, "ts", "name", "sub_type", "type", "_end"))
    per_request = hooks.groupBy("execution_id", "request_id").agg(
        F.min_by("trace_header", "seq").alias("trace_header"),
        F.min_by("ts", F.when(F.col("hook") == "invocation_end", F.col("seq"))).alias("inv_end"))
    trace_id, _ = _trace_id_columns(F.col("trace_header"), F.col("execution_id"))
    j = spans.join(per_request.select("execution_id", "request_id", trace_id.alias("trace_id"), "inv_end"),
                   ["execution_id", "request_id"], "left")
    name = F.coalesce(F.col("name"), F.lower(F.col("sub_type")), F.col("type"))
    return j.select(*key, "trace_id", span_id(F.col("execution_id"), F.col("op_id")).alias("span_id"),
                    name.alias("span_name"), F.col("ts").alias("started_at"),
                    F.coalesce(F.col("_end.end_ts"), F.col("inv_end")).alias("ended_at"),
                    F.when(F.col("_end").isNull(), "PENDING").otherwise(F.col("_end.status")).alias("status"))


SPAN_COLUMNS = ["execution_id", "request_id", "op_id", "attempt", "trace_id", "span_id", "parent_span_id",
                "link_span_id", "kind", "name", "started_at", "ended_at", "status"]


def _short_hash(*parts: Column) -> Column:
    return F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 16)


def continuation_id() -> Column:
    """ID of the span in which a request continues an operation; differs from the operation's own span ID."""
    return _short_hash(F.lit("continuation"), F.col("execution_id"), F.col("request_id"), F.col("op_id"))


def continuation_spans(hooks: DataFrame) -> DataFrame:
    """One span per operation that an invocation continues rather than starts, linked to its original span.

    A request continues an operation when it replays the start while the operation is still open, or reports the end
    without any start.  An operation is open until its first end that is not PENDING.
    """
    key = ["execution_id", "request_id", "op_id"]
    start, end = F.col("hook") == "operation_start", F.col("hook") == "operation_end"
    rows = hooks.filter(F.col("op_id").isNotNull() & (start | end))
    operations = rows.groupBy("execution_id", "op_id").agg(
        F.min(F.when(end & ~F.col("status").eqNullSafe("PENDING"), F.col("seq"))).alias("closed"),
        F.min(F.when(start, F.struct("seq", "ts"))).alias("first_start"))
    replayed = F.min(F.when(start & F.col("is_replay"), F.struct("seq", "ts"))).over(Window.partitionBy(*key))
    after = end & (F.col("replayed").isNull() | (F.col("seq") > F.col("replayed.seq")))
    found = rows.withColumn("replayed", replayed).groupBy(*key).agg(
        F.count_if(start).alias("starts"), F.count_if(start & ~F.col("is_replay")).alias("fresh"),
        F.first("replayed").alias("replayed"), F.min(F.when(after, F.struct("seq", "ts", "status"))).alias("end")) \
        .filter("fresh = 0").join(operations, ["execution_id", "op_id"])
    is_open = F.col("closed").isNull() | (F.col("replayed.seq") < F.col("closed"))
    found = found.filter((F.col("replayed").isNotNull() & is_open) | ((F.col("starts") == 0) & F.col("end").isNotNull()))
    requests = hooks.groupBy("execution_id", "request_id").agg(
        F.min_by("trace_header", "seq").alias("trace_header"),
        F.min_by("ts", F.when(F.col("hook") == "invocation_end", F.col("seq"))).alias("closing"))
    trace_id, _ = _trace_id_columns(F.col("trace_header"), F.col("execution_id"))
    requests = requests.select("execution_id", "request_id", trace_id.alias("trace_id"), "closing")
    before = F.when(F.col("first_start.seq") < F.col("end.seq"), F.col("first_start.ts"))
    return found.join(requests, ["execution_id", "request_id"]).select(
        *key, "trace_id", continuation_id().alias("span_id"),
        span_id(F.col("execution_id"), F.col("op_id")).alias("linked_span_id"),
        F.when(F.col("replayed").isNotNull(), F.col("replayed.ts")).otherwise(before).alias("started_at"),
        F.when(F.col("end").isNull(), F.col("closing")).otherwise(F.col("end.ts")).alias("ended_at"),
        F.when(F.col("end").isNull(), "PENDING").otherwise(F.col("end.status")).alias("status"))


def lifecycle_spans(hooks: DataFrame) -> DataFrame:
    """Invocation, operation and attempt spans from lifecycle hooks, with parents and links.

    * invocation span: from its start hook to its end hook, ID hashed from the request;
    * operation span: as :func:`operation_spans`; its parent is the parent operation's span, or
      the invocation span at the root; an operation that an earlier invocation of the same
      execution left PENDING gets an ID of its own and links back to the original span;
    * an invocation that goes on with an operation started earlier has a span for it that links back in the same way;
    * attempt span: per non-replay attempt of a step, ID hashed from request, operation and
      attempt, child of the operation span, named ``<operation> attempt <n>``.
    """
    inv = hooks.groupBy("execution_id", "request_id").agg(
        F.min_by("trace_header", "seq").alias("trace_header"),
        F.min_by("ts", F.when(F.col("hook") == "invocation_start", F.col("seq"))).alias("started_at"),
        F.min_by(F.struct("ts", "status"), F.when(F.col("hook") == "invocation_end", F.col("seq"))).alias("e"))
    trace_id, _ = _trace_id_columns(F.col("trace_header"), F.col("execution_id"))
    inv = inv.select("execution_id", "request_id", trace_id.alias("trace_id"),
                     _short_hash(F.lit("invocation"), F.col("request_id")).alias("inv_span"), "started_at",
                     F.col("e.ts").alias("ended_at"), F.col("e.status").alias("inv_status"))
    invocation_spans = inv.select(
        "execution_id", "request_id", F.lit(None).cast("string").alias("op_id"), F.lit(None).cast("int").alias("attempt"),
        "trace_id", F.col("inv_span").alias("span_id"), F.lit(None).cast("string").alias("parent_span_id"),
        F.lit(None).cast("string").alias("link_span_id"), F.lit("INVOCATION").alias("kind"),
        F.lit("invocation").alias("name"), "started_at", "ended_at",
        F.coalesce(F.col("inv_status"), F.lit("PENDING")).alias("status"))

    ops = operation_spans(hooks)
    parents = (hooks.filter(F.col("hook") == "operation_start").groupBy("execution_id", "request_id", "op_id")
               .agg(F.min_by("parent_id", "seq").alias("parent_id")))
    ops = ops.join(parents, ["execution_id", "request_id", "op_id"], "left").join(
        inv.select("execution_id", "request_id", "inv_span", F.col("started_at").alias("inv_started")),
        ["execution_id", "request_id"], "left")
    # An operation that an earlier invocation left pending goes on in a span of its own, linked to the first one.
    pending = ops.filter(F.col("status") == "PENDING").groupBy("execution_id", "op_id").agg(F.min("started_at").alias("_pending"))
    goes_on = F.coalesce(F.col("_pending") < F.col("started_at"), F.lit(False))
    ops = ops.join(pending, ["execution_id", "op_id"], "left").withColumn("_link", F.when(goes_on, F.col("span_id"))) \
        .withColumn("span_id", F.when(goes_on, continuation_id()).otherwise(F.col("span_id")))
    label = F.coalesce(F.col("name"), F.lower("sub_type"), F.col("type"))
    known = hooks.filter("op_id is not null").groupBy("execution_id", "op_id").agg(
        F.min_by(F.struct("parent_id", label.alias("span_name")), "seq").alias("_of"))
    continued = continuation_spans(hooks).join(known, ["execution_id", "op_id"]).join(
        inv.select("execution_id", "request_id", "inv_span"), ["execution_id", "request_id"]) \
        .withColumnRenamed("linked_span_id", "_link").select("*", "_of.*")
    shared = ["execution_id", "request_id", "op_id", "trace_id", "span_id", "span_name", "parent_id", "inv_span", "_link",
              "started_at", "ended_at", "status"]
    ops = ops.select(*shared).union(continued.select(*shared))
    operation_rows = ops.select(
        "execution_id", "request_id", "op_id", F.lit(None).cast("int").alias("attempt"), "trace_id", "span_id",
        F.when(F.col("parent_id").isNotNull(), span_id(F.col("execution_id"), F.col("parent_id")))
         .otherwise(F.col("inv_span")).alias("parent_span_id"),
        F.col("_link").alias("link_span_id"),
        F.lit("OPERATION").alias("kind"), F.col("span_name").alias("name"), "started_at", "ended_at", "status")

    live = hooks.filter(~F.col("is_replay") & F.col("hook").isin("attempt_start", "attempt_end"))
    att = live.groupBy("execution_id", "request_id", "op_id", "attempt").agg(
        F.min_by("ts", F.when(F.col("hook") == "attempt_start", F.col("seq"))).alias("started_at"),
        F.min_by(F.struct("ts", "status"), F.when(F.col("hook") == "attempt_end", F.col("seq"))).alias("e"))
    att = att.filter(F.col("started_at").isNotNull()).join(
        ops.select("execution_id", "request_id", "op_id", "trace_id", F.col("span_id").alias("op_span"), "span_name"),
        ["execution_id", "request_id", "op_id"], "inner")
    attempt_rows = att.select(
        "execution_id", "request_id", "op_id", F.col("attempt").cast("int"), "trace_id",
        _short_hash(F.col("request_id"), F.col("op_id"), F.col("attempt").cast("string")).alias("span_id"),
        F.col("op_span").alias("parent_span_id"), F.lit(None).cast("string").alias("link_span_id"),
        F.lit("ATTEMPT").alias("kind"),
        F.concat(F.col("span_name"), F.lit(" attempt "), F.col("attempt").cast("string")).alias("name"),
        "started_at", F.col("e.ts").alias("ended_at"), F.coalesce(F.col("e.status"), F.lit("PENDING")).alias("status"))
    return invocation_spans.unionByName(operation_rows).unionByName(attempt_rows).select(*SPAN_COLUMNS)
