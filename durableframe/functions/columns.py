"""Column expressions used across jobs.

All helpers build built-in Spark expressions, so they stay inside whole-stage code generation
and are evaluated on the executors; none of them calls Python per row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, functions as F

__all__ = [
    "ACTION_STATUS", "FAILED_LIKE", "action_status", "utc_ts", "seconds_between", "add_seconds",
    "utc_date", "sha256_hex", "hash_unit", "exponential_delay", "default_retry_delay",
    "json_value", "json_kind", "json_complete", "json_integral", "json_string", "json_array_len",
    "json_field", "span_id", "execution_trace_id",
]

#: Ledger update actions and the operation status each one leaves behind.
ACTION_STATUS = {"START": "STARTED", "SUCCEED": "SUCCEEDED", "FAIL": "FAILED", "RETRY": "PENDING",
                 "CANCEL": "CANCELLED"}

#: Terminal statuses reported as failures.
FAILED_LIKE = ["FAILED", "CANCELLED", "TIMED_OUT", "STOPPED"]


def action_status(action: Column | str) -> Column:
    """Status an operation has after an update with the given action."""
    action = F.col(action) if isinstance(action, str) else action
    expr = None
    for key, value in ACTION_STATUS.items():
        expr = (F.when(action == key, F.lit(value)) if expr is None
                else expr.when(action == key, F.lit(value)))
    return expr


def utc_ts(text: str) -> Column:
    """Timestamp literal for a UTC wall-clock text such as ``2026-03-20 00:00:00``."""
    moment = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    micros = int(moment.timestamp()) * 1_000_000 + moment.microsecond
    return F.timestamp_micros(F.lit(micros))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def add_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + seconds.cast("long") * F.lit(1_000_000))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of a string column."""
    return F.sha2(text, 256)


def hash_unit(text: Column) -> Column:
    """A deterministic uniform number in [0, 1): the first 8 hex digits of sha256(text) / 2^32."""
    return F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def exponential_delay(attempt: Column, initial: float, rate: float, cap: float) -> Column:
    """Un-jittered exponential delay ``min(initial * rate^(n-1), cap)`` in seconds (double)."""
    return F.least(F.lit(float(initial)) * F.pow(F.lit(float(rate)), attempt.cast("double") - 1),
                   F.lit(float(cap)))


def default_retry_delay(key: Column, attempt: Column, initial: float = 5.0, rate: float = 2.0,
                        cap: float = 60.0, seed: str = "0") -> Column:
    """Delay in whole seconds after failed attempt ``n`` under the default exponential policy.

    Full jitter scales the capped exponential delay by ``u`` from :func:`hash_unit` of
    ``seed:key:n``; the result is rounded half up and never below one second.
    """
    u = hash_unit(F.concat(F.lit(f"{seed}:"), key, F.lit(":"), attempt.cast("string")))
    base = exponential_delay(attempt, initial, rate, cap)
    return F.greatest(F.lit(1).cast("long"), F.floor(u * base + F.lit(0.5)).cast("long"))


def json_value(text: Column) -> Column:
    """Variant of a JSON text, null when it does not parse."""
    return F.try_parse_json(text)


def json_complete(text: Column) -> Column:
    """True when ``text`` is one complete JSON value (nothing cut off, nothing trailing).

    ``try_parse_json`` stops after the first value, so the text is parsed as the first of two array
    elements: the second is only found when the text is exactly one value.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of text"]'))), "$", "array<variant>")
    return F.coalesce((F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == "end of text"),
                      F.lit(False))


def json_kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .otherwise(F.lit("number")))


def json_field(v: Column, key: str) -> Column:
    """Variant of top-level key ``key`` of a JSON object (null when absent or not an object)."""
    path = "$['" + key.replace("'", "\\'") + "']"
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), F.variant_get(v, path, "variant"))


def json_integral(v: Column, key: str) -> Column:
    """Integer value of key ``key`` when it is written as a JSON integer, else null."""
    field = json_field(v, key)
    return F.when(F.schema_of_variant(field).isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                  F.try_variant_get(field, "$", "bigint"))


def json_string(v: Column, key: str) -> Column:
    """String value of key ``key`` when it is a JSON string, else null."""
    field = json_field(v, key)
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def json_array_len(v: Column, key: str) -> Column:
    """Element count of key ``key`` when it is a JSON array, else null."""
    field = json_field(v, key)
    return F.when(F.schema_of_variant(field).startswith("ARRAY"),
                  F.size(F.try_variant_get(field, "$", "array<variant>")))


def span_id(execution_id: Column, op_id: Column) -> Column:
    """Deterministic 16-hex-digit span ID of an operation: sha256(execution_id ":" op_id)."""
    return F.substring(F.sha2(F.concat(execution_id, F.lit(":"), op_id), 256), 1, 16)


def execution_trace_id(execution_id: Column) -> Column:
    """Trace ID derived from an execution ID: the first 32 hex digits of its sha256."""
    return F.substring(F.sha2(execution_id, 256), 1, 32)
