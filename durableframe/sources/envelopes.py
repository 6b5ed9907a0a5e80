"""Archived checkpoint-state envelopes: JSON pages with UpperCamelCase keys, read case-sensitively.

Bodies are parsed once into a variant; keys are looked up by exact name, unknown keys are
ignored, and a body that does not parse completely or has no execution ARN is quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import json_complete

OPERATION_COLUMNS = ["execution_id", "op_id", "parent_id", "name", "type", "sub_type", "status", "attempt", "result",
                     "started_at", "ended_at", "due_at", "callback_id", "input_payload", "error_type",
                     "checkpoint_token"]


def _get(v: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(v, path, kind)


def _kind(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


#: The end of a time of day with its offset from UTC.
OFFSET = r"\d:\d{2}[0-9:.]* ?(?:[Zz]|[+-]\d{2}(?::?\d{2})?)$"


def variant_timestamp(v: Column, path: str) -> Column:
    """A timestamp written either as epoch milliseconds (a JSON number) or as ISO text with an offset."""
    kind = _kind(v, path)
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    millis = _get(v, path, "double")
    text = _get(v, path, "string")
    return (F.when(is_number, F.timestamp_millis(F.floor(millis).cast("long")))
            .when((kind == "STRING") & text.rlike(OFFSET), F.try_to_timestamp(text)))


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Parse bodies; adds ``_v`` (variant), ``execution_id`` and ``valid``."""
    v = F.try_parse_json(F.col("body"))
    arn = F.when(_kind(v, "$.DurableExecutionArn") == "STRING", _get(v, "$.DurableExecutionArn"))
    valid = json_complete(F.col("body")) & arn.isNotNull()
    return envelopes.select("*", v.alias("_v")).select("*", arn.alias("execution_id"), valid.alias("valid"))


def quarantined(envelopes: DataFrame) -> DataFrame:
    """Envelopes that cannot be decoded, kept with their envelope_id for inspection."""
    return decode_envelopes(envelopes).filter(~F.col("valid")).select("envelope_id", "captured_at", "body")


def snapshot_operations(envelopes: DataFrame) -> DataFrame:
    """One typed row per ``(execution_id, op_id)``, merged over all pages of an execution.

    When an operation appears on several pages, the copy from the latest ``captured_at`` wins,
    ties to the highest envelope_id.  The merge is one aggregate keyed by execution and
    operation, so a huge execution is spread over many tasks.
    """
    decoded = decode_envelopes(envelopes).filter("valid")
    ops = decoded.select("execution_id", "envelope_id", "captured_at",
                         _get(F.col("_v"), "$.CheckpointToken").alias("checkpoint_token"),
                         F.explode(F.try_variant_get(F.col("_v"), "$.InitialExecutionState.Operations",
                                                     "array<variant>")).alias("o"))
    o = F.col("o")
    result_kind = _kind(o, "$.StepDetails.Result")
    result = F.when(result_kind == "STRING", _get(o, "$.StepDetails.Result")).when(
        result_kind.isNotNull() & (result_kind != "VOID"), F.to_json(F.variant_get(o, "$.StepDetails.Result", "variant")))
    typed = ops.select(
        "execution_id", "envelope_id", "captured_at", "checkpoint_token",
        _get(o, "$.Id").alias("op_id"), _get(o, "$.ParentId").alias("parent_id"), _get(o, "$.Name").alias("name"),
        _get(o, "$.Type").alias("type"), _get(o, "$.SubType").alias("sub_type"), _get(o, "$.Status").alias("status"),
        _get(o, "$.StepDetails.Attempt", "int").alias("attempt"), result.alias("result"),
        variant_timestamp(o, "$.StartTimestamp").alias("started_at"),
        variant_timestamp(o, "$.EndTimestamp").alias("ended_at"),
        variant_timestamp(o, "$.WaitDetails.ScheduledEndTimestamp").alias("due_at"),
        _get(o, "$.CallbackDetails.CallbackId").alias("callback_id"),
        _get(o, "$.ExecutionDetails.InputPayload").alias("input_payload"),
        _get(o, "$.StepDetails.Error.ErrorType").alias("error_type")).filter(F.col("op_id").isNotNull())
    fields = [c for c in OPERATION_COLUMNS if c not in ("execution_id", "op_id")]
    merged = typed.groupBy("execution_id", "op_id").agg(
        F.max_by(F.struct(*fields), F.struct("captured_at", "envelope_id")).alias("w"))
    return merged.select("execution_id", "op_id", *[F.col(f"w.{c}").alias(c) for c in fields])


def page_check(envelopes: DataFrame) -> DataFrame:
    """Per execution: pages present, markers named but missing, whether the first page is there."""
    decoded = decode_envelopes(envelopes).filter("valid")
    v = F.col("_v")
    marker = F.when(_kind(v, "$.Marker") == "STRING", _get(v, "$.Marker"))
    has_marker_key = F.coalesce(F.variant_get(v, "$.Marker", "variant").isNotNull(), F.lit(False))
    pages = decoded.select("execution_id", marker.alias("marker"), has_marker_key.alias("_has_marker"),
                           _get(v, "$.InitialExecutionState.NextMarker").alias("next_marker"))
    present = pages.groupBy("execution_id").agg(
        F.max(~F.col("_has_marker")).alias("has_first"),
        F.count_distinct(F.col("marker")).alias("_markers"))
    named = pages.filter(F.col("next_marker").isNotNull()).select("execution_id", F.col("next_marker").alias("m")).distinct()
    markers = pages.filter(F.col("marker").isNotNull()).select("execution_id", F.col("marker").alias("m")).distinct()
    missing = (named.join(markers, ["execution_id", "m"], "left_anti").groupBy("execution_id")
               .agg(F.count(F.lit(1)).alias("missing")))
    r = present.join(missing, "execution_id", "left")
    zero = F.lit(0).cast("long")
    return r.select("execution_id",
                    (F.col("_markers") + F.col("has_first").cast("long")).alias("pages"),
                    F.coalesce(F.col("missing"), zero).alias("missing"), "has_first",
                    (F.col("has_first") & (F.coalesce(F.col("missing"), zero) == 0)).alias("complete"))
