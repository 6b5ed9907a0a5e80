"""Sequential model of the completion walk, one item at a time, for tests."""

from __future__ import annotations

import math


def walk(statuses, min_successful=None, max_failures=None, fraction=None, invalid=False,
         end_reason="ALL_COMPLETED", success_reason="MIN_SUCCESSFUL_REACHED",
         failure_reason="FAILURE_TOLERANCE_EXCEEDED", limit=None, validate=True):
    """Walk ``statuses`` (SUCCEEDED, FAILED or None) in order; return (labels, counts, reason, stop)."""
    total = len(statuses)
    if invalid or (validate and min_successful is not None and min_successful > total):
        return ["INVALID"] * total, dict(succeeded=0, failed=0, skipped=0, pending=0), "INVALID", None
    if limit is None:
        limits = []
        if max_failures is not None:
            limits.append(max_failures)
        if fraction is not None:
            limits.append(math.floor(total * float(fraction)))
        limit = min(limits) if limits else None

    def test(s, f, done):
        if min_successful is not None and s >= min_successful:
            return success_reason
        if limit is not None and f > limit:
            return failure_reason
        if done == total and end_reason is not None:
            return end_reason
        return None

    labels, s, f = [], 0, 0
    reason = test(0, 0, 0) if (min_successful is not None and min_successful <= 0) or (
        limit is not None and limit < 0) or (total == 0) else None
    if reason is not None or total == 0:
        return ["SKIPPED"] * total, dict(succeeded=0, failed=0, skipped=total, pending=0), reason, None
    stop = None
    for i, st in enumerate(statuses):
        if st is None:
            rest = total - i
            return labels + ["PENDING"] * rest, dict(succeeded=s, failed=f, skipped=0, pending=rest), None, None
        labels.append(st)
        if st == "SUCCEEDED":
            s += 1
        else:
            f += 1
        reason = test(s, f, i + 1)
        if reason is not None:
            stop = i
            rest = total - i - 1
            return labels + ["SKIPPED"] * rest, dict(succeeded=s, failed=f, skipped=rest, pending=0), reason, stop
    return labels, dict(succeeded=s, failed=f, skipped=0, pending=0), None, total - 1


def resolve_one(request: dict, signals: list[dict], as_of_us: int) -> tuple:
    """Resolve one callback from its request and signals (dicts with micro-second times).

    Signals apply in (ts, seq) order between the start and ``as_of``; a signal after the
    deadline in force ends the walk; a heartbeat moves the deadline; SUCCESS or FAILURE decides.
    """
    start = request["started_us"]
    timeout = request["timeout_s"]
    gap = request["heartbeat_s"]

    def deadline(beat):
        limits = []
        if timeout is not None:
            limits.append(start + timeout * 1_000_000)
        if gap is not None:
            limits.append(beat + gap * 1_000_000)
        return min(limits) if limits else None

    beat = start
    for s in sorted(signals, key=lambda x: (x["ts_us"], x["seq"])):
        if s["ts_us"] < start or s["ts_us"] > as_of_us:
            continue
        d = deadline(beat)
        if d is not None and s["ts_us"] > d:
            break
        if s["kind"] == "HEARTBEAT":
            beat = s["ts_us"]
        elif s["kind"] in ("SUCCESS", "FAILURE"):
            status = "SUCCEEDED" if s["kind"] == "SUCCESS" else "FAILED"
            return status, s["ts_us"], s["seq"], s["payload"], deadline(beat)
    d = deadline(beat)
    if d is not None and d < as_of_us:
        return "TIMED_OUT", d, None, None, d
    return "STARTED", None, None, None, d
