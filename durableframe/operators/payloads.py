"""Typed reading of JSON payloads by a caller's schema, and checked encoding of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions import json_complete, json_field, json_kind
from .codec import Codec

#: Results strictly under this many UTF-8 bytes are kept inline.
INLINE_LIMIT = 262144

_KINDS = {
    "double": lambda k: k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL"),
    "string": lambda k: k == "STRING",
    "boolean": lambda k: k == "BOOLEAN",
    "long": lambda k: k.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
}


def decode(df: DataFrame, col: str, schema: list[tuple[str, str]], codec: Codec | None = None) -> DataFrame:
    """Type JSON text column ``col`` by ``schema`` (field name, kind: double, string, boolean, long).

    With a ``codec``, the column holds encoded texts; those that it cannot read are not valid.

    Adds ``valid`` (one complete JSON value), ``json_kind`` and one column per field, read from
    a top-level object key of that exact name and kind, else null.
    """
    df = df.withColumn("_text", codec.decode(F.col(col)) if codec else F.col(col))
    out = df.select("*", F.try_parse_json("_text").alias("_v"), json_complete(F.col("_text")).alias("valid"))
    fields = []
    for name, kind in schema:
        field = json_field(F.col("_v"), name)
        ok = _KINDS[kind](F.schema_of_variant(field))
        fields.append(F.when(ok, F.try_variant_get(field, "$", kind)).alias(name))
    return out.drop("_text").select(*(c for c in df.columns if c != "_text"), "valid", json_kind(F.col("_v")).alias("json_kind"), *fields)


def route_results(df: DataFrame, col: str, limit: int = INLINE_LIMIT, codec: Codec | None = None) -> DataFrame:
    """Add ``bytes`` and ``route``: REJECTED (does not read back as JSON), INLINE (< limit) or LARGE.

    With a ``codec``, the column holds encoded texts, and sizes are those of the encoded texts.
    """
    size = F.octet_length(F.col(col)).cast("long")
    route = (F.when(~json_complete(codec.decode(F.col(col)) if codec else F.col(col)), F.lit("REJECTED"))
             .when(size < limit, F.lit("INLINE")).otherwise(F.lit("LARGE")))
    return df.select("*", size.alias("bytes"), route.alias("route"))
