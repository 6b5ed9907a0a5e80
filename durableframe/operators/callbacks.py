"""Callback resolution: requests matched to their first valid signal under timeouts and heartbeats.

A request's deadline is the least of ``started_at + timeout_s`` and ``last_heartbeat +
heartbeat_s`` (null limits ignored; the start counts as a heartbeat).  Signals are applied in
``(ts, seq)`` order from the start up to ``as_of``: a signal after the deadline in force ends
the walk, a HEARTBEAT moves the last heartbeat, SUCCESS or FAILURE resolves.  A signal exactly
on the deadline counts.

Until the walk stops, every applied signal except the deciding one is a heartbeat, so the
heartbeat in force before a signal is simply the previous signal (or the start).  The walk
therefore reduces to a ``lag`` and a ``min`` of the first stopping signal; no row-by-row state
is carried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..functions import add_seconds
from .retry import RetryPolicy


def _deadline(start: Column, timeout_s: Column, beat: Column, heartbeat_s: Column) -> Column:
    return F.least(add_seconds(start, timeout_s), add_seconds(beat, heartbeat_s))


def first_stops(requests: DataFrame, signals: DataFrame, at: Column, slice_s: int = 3600) -> DataFrame:
    """Where the walk of each callback stops: (callback_id, s, last), for callbacks with signals in range.

    ``s`` is the stopping signal with ``breaks`` (it came after the deadline in force) and ``beat`` (the last heartbeat
    before it), null when the walk goes on; ``last`` is the time of the last signal.

    Signals are compared with the one before them within slices of ``slice_s`` seconds.  Each slice is summed up by its
    first signal, its last one and its first stop, and only these summaries are put in a row, so a callback with millions
    of heartbeats is spread over many tasks.
    """
    known = ["callback_id", "started_at", "timeout_s", "heartbeat_s"]
    j = signals.join(requests.select(*known), "callback_id").filter((F.col("ts") >= F.col("started_at")) & (F.col("ts") <= at)) \
        .withColumn("_slice", F.floor(F.unix_micros("ts") / F.lit(slice_s * 1_000_000)))
    late = lambda ts, beat: F.coalesce(ts > _deadline(F.col("started_at"), F.col("timeout_s"), beat, F.col("heartbeat_s")), F.lit(False))
    final = lambda kind: kind.isin("SUCCESS", "FAILURE")
    signal = ["ts", "seq", "kind", "payload"]
    j = j.withColumn("beat", F.lag("ts").over(Window.partitionBy("callback_id", "_slice").orderBy("ts", "seq"))) \
        .withColumn("breaks", late(F.col("ts"), F.col("beat")))
    inner = F.col("beat").isNotNull() & (F.col("breaks") | final(F.col("kind")))
    slices = j.groupBy(*known, "_slice").agg(
        F.min_by(F.struct(*signal), F.struct("ts", "seq")).alias("first"), F.max("ts").alias("last"),
        F.min_by(F.struct(*signal, "breaks", "beat"), F.when(inner, F.struct("ts", "seq"))).alias("stop"))
    before = F.coalesce(F.lag("last").over(Window.partitionBy("callback_id").orderBy("_slice")), F.col("started_at"))
    slices = slices.withColumn("beat", before).withColumn("breaks", late(F.col("first.ts"), F.col("beat")))
    head = F.struct(*(F.col(f"first.{c}").alias(c) for c in signal), "breaks", "beat")
    stop = F.when(F.col("breaks") | final(F.col("first.kind")), head).otherwise(F.col("stop"))
    return slices.withColumn("stop", stop).groupBy("callback_id").agg(
        F.min_by("stop", F.when(F.col("stop").isNotNull(), F.col("_slice"))).alias("s"), F.max("last").alias("last"))


def resolve(requests: DataFrame, signals: DataFrame, at: Column, slice_s: int = 3600) -> DataFrame:
    """One row per request started by ``at``: status, resolved_at, deciding signal, final deadline.

    ``signals`` must hold one row per seq; see :func:`first_stops` for ``slice_s``.
    """
    reqs = requests.filter(F.col("started_at") <= at)
    per = first_stops(reqs, signals, at, slice_s)
    r = reqs.join(per, "callback_id", "left")
    decided = F.coalesce(F.col("s.kind").isin("SUCCESS", "FAILURE") & ~F.col("s.breaks"), F.lit(False))
    beat = F.coalesce(F.col("s.beat"), F.col("last"), F.col("started_at"))
    deadline = _deadline(F.col("started_at"), F.col("timeout_s"), beat, F.col("heartbeat_s"))
    status = (F.when(decided & (F.col("s.kind") == "SUCCESS"), F.lit("SUCCEEDED"))
              .when(decided, F.lit("FAILED"))
              .when(F.coalesce(deadline < at, F.lit(False)), F.lit("TIMED_OUT"))
              .otherwise(F.lit("STARTED")))
    return r.select(
        "callback_id", "execution_id", "started_at", status.alias("status"),
        F.when(decided, F.col("s.ts")).when(status == "TIMED_OUT", deadline).alias("resolved_at"),
        F.when(decided, F.col("s.seq")).alias("signal_seq"),
        F.when(decided, F.col("s.payload")).alias("payload"),
        deadline.alias("deadline"))


def ignored(requests: DataFrame, signals: DataFrame, at: Column) -> DataFrame:
    """Every signal that cannot change a resolution, with the first matching reason.

    One join of signals to requests and one walk window per callback: signals of unknown
    callbacks, before the start or after ``at`` are flagged directly; in range, a signal is
    ignored when it arrives after the deadline in force or after the walk already stopped.
    """
    known = signals.join(requests.select("callback_id", "started_at", "timeout_s", "heartbeat_s"), "callback_id",
                         "left")
    early = (F.when(F.col("started_at").isNull(), F.lit("UNKNOWN_CALLBACK"))
             .when(F.col("ts") < F.col("started_at"), F.lit("BEFORE_START"))
             .when(F.col("ts") > at, F.lit("AFTER_AS_OF")))
    known = known.withColumn("_early", early)
    in_range = known.filter(F.col("_early").isNull())
    w = Window.partitionBy("callback_id").orderBy("ts", "seq")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("callback_id")
    prev_beat = F.coalesce(F.lag("ts").over(w), F.col("started_at"))
    walked = in_range.withColumn("_dl", _deadline(F.col("started_at"), F.col("timeout_s"), prev_beat,
                                                  F.col("heartbeat_s")))
    walked = walked.withColumn("_breaks", F.coalesce(F.col("ts") > F.col("_dl"), F.lit(False)))
    stops = F.col("_breaks") | F.col("kind").isin("SUCCESS", "FAILURE")
    walked = walked.withColumn("_stops", stops).withColumn(
        "_halted", F.coalesce(F.max("_stops").over(earlier), F.lit(False)))
    last_beat = F.max(F.when(~F.col("_halted") & ~F.col("_stops"), F.col("ts"))).over(whole)
    final = _deadline(F.col("started_at"), F.col("timeout_s"), F.coalesce(last_beat, F.col("started_at")),
                      F.col("heartbeat_s"))
    walked = walked.withColumn("_final", final)
    late = (F.when(~F.col("_halted") & F.col("_breaks"), F.lit("AFTER_DEADLINE"))
            .when(F.col("_halted") & F.coalesce(F.col("ts") > F.col("_final"), F.lit(False)), F.lit("AFTER_DEADLINE"))
            .when(F.col("_halted"), F.lit("AFTER_RESOLUTION")))
    flagged = walked.select("callback_id", "seq", "kind", "ts", late.alias("reason"))
    return (known.filter(F.col("_early").isNotNull()).select("callback_id", "seq", "kind", "ts",
                                                             F.col("_early").alias("reason"))
            .unionByName(flagged.filter(F.col("reason").isNotNull())))


def heartbeat_gaps(requests: DataFrame, signals: DataFrame, at: Column) -> DataFrame:
    """First silence longer than the heartbeat gap, against the overall deadline.

    Beats are the start and the HEARTBEAT signals up to the first terminal signal; a gap runs
    from a beat to the next beat, to that terminal signal, or to ``at``.  Before the first
    terminal signal every signal is a heartbeat, so the next point after a beat is simply the
    next row of start-plus-signals: one window per callback and one aggregate.
    """
    reqs = requests.filter(F.col("heartbeat_s").isNotNull() & (F.col("started_at") <= at))
    sig = (signals.join(reqs.select("callback_id", "started_at", "heartbeat_s"), "callback_id")
           .filter((F.col("ts") >= F.col("started_at")) & (F.col("ts") <= at))
           .select("callback_id", "ts", "seq", F.col("kind").isin("SUCCESS", "FAILURE").alias("_terminal"),
                   "heartbeat_s"))
    points = reqs.select("callback_id", F.col("started_at").alias("ts"), F.lit(-1).cast("long").alias("seq"),
                         F.lit(False).alias("_terminal"), "heartbeat_s").unionByName(sig)
    w = Window.partitionBy("callback_id").orderBy("ts", "seq")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    points = points.select(
        "*", F.lead("ts").over(w).alias("_next"),
        F.coalesce(F.max("_terminal").over(earlier), F.lit(False)).alias("_after_terminal"))
    beat = ~F.col("_terminal") & ~F.col("_after_terminal")
    gap_us = F.unix_micros(F.coalesce(F.col("_next"), at)) - F.unix_micros(F.col("ts"))
    per = points.groupBy("callback_id").agg(
        F.min(F.when(beat & (gap_us > F.col("heartbeat_s") * F.lit(1_000_000)), F.col("ts"))).alias("gap_start"),
        F.min(F.when(F.col("_terminal"), F.struct("ts", "seq"))).alias("term"))
    r = reqs.join(per, "callback_id", "left")
    gap_deadline = add_seconds(F.col("gap_start"), F.col("heartbeat_s"))
    overall = add_seconds(F.col("started_at"), F.col("timeout_s"))
    first = F.least(gap_deadline, overall)
    valid = F.coalesce(first < F.col("term.ts"), F.lit(True)) & (first < at)
    timeout_at = F.when(valid, first)
    cause = (F.when(timeout_at.isNull(), F.lit(None))
             .when(overall.isNotNull() & (overall == first), F.lit("TIMEOUT"))
             .otherwise(F.lit("HEARTBEAT")))
    return r.select("callback_id", "gap_start", gap_deadline.alias("gap_deadline"),
                    overall.alias("overall_deadline"), timeout_at.alias("timeout_at"), cause.alias("cause"))


def submit_and_await(requests: DataFrame, signals: DataFrame, at: Column, policy: RetryPolicy,
                     fails: Callable[[Column, Column], Column]) -> DataFrame:
    """Submit each request with retries, then await its callback; one row per request started by ``at``.

    ``fails(callback_id, attempt)`` tells whether an attempt to submit fails.  Attempts due after ``at`` are not made.
    A request whose last attempt failed is SUBMITTER_FAILED whatever its callback did; one with an attempt still to come
    is STARTED; all others end as :func:`resolve` says.
    """
    asked = resolve(requests, signals, at).withColumn("_due", F.col("started_at")) \
        .withColumn("attempts", F.lit(0)).withColumn("_end", F.lit(None).cast("string"))
    for n in range(1, policy.max_attempts + 1):
        runs = F.col("_end").isNull() & (F.col("_due") <= at)
        failed = F.coalesce(fails(F.col("callback_id"), F.lit(n)), F.lit(True))
        again = add_seconds(F.col("_due"), policy.delay(F.col("callback_id"), F.lit(n)))
        last = F.lit(n == policy.max_attempts)
        asked = asked.withColumn("_runs", runs).withColumn("_failed", failed).select(
            *(c for c in asked.columns if c not in ("_due", "attempts", "_end")),
            F.when(F.col("_runs") & F.col("_failed") & ~last, again).otherwise(F.col("_due")).alias("_due"),
            F.when(F.col("_runs"), n).otherwise(F.col("attempts")).alias("attempts"),
            F.when(F.col("_runs") & ~F.col("_failed"), "SUBMITTED").when(F.col("_runs") & last, "SUBMITTER_FAILED")
            .otherwise(F.col("_end")).alias("_end"))
    status = F.when(F.col("_end") == "SUBMITTER_FAILED", F.col("_end")).when(F.col("_end").isNull(), "STARTED").otherwise(F.col("status"))
    submitted = F.when(F.col("_end") == "SUBMITTED", F.col("_due"))
    ended = F.when(F.col("_end") == "SUBMITTER_FAILED", F.col("_due")).when(status != "STARTED", F.greatest(submitted, "resolved_at"))
    return asked.select("callback_id", "execution_id", status.alias("status"), "attempts", submitted.alias("submitted_at"),
                        ended.alias("ended_at"), F.when(status.isin("SUCCEEDED", "FAILED"), F.col("payload")).alias("payload"))
