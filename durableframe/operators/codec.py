"""Stores of encoded texts: any codec of the caller writes them, and what cannot be read back is put aside."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F


@dataclass(frozen=True)
class Codec:
    """How texts are stored.  ``decode`` gives null for anything that ``encode`` did not make."""

    encode: Callable[[Column], Column]
    decode: Callable[[Column], Column]


def compressed(level: int = 6) -> Codec:
    """Texts as zlib data in base64; its length and checksum reveal damage."""

    def pack(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: base64.b64encode(zlib.compress(x.encode(), level)).decode(), na_action="ignore")

    def read(text: str) -> str | None:
        try:
            data = zlib.decompressobj()
            found = data.decompress(base64.b64decode(text, validate=True))
            return found.decode() if data.eof and not data.unused_data else None
        except (ValueError, zlib.error):
            return None

    def unpack(texts: pd.Series) -> pd.Series:
        return texts.map(read, na_action="ignore").astype(object)

    return Codec(F.pandas_udf(pack, "string"), F.pandas_udf(unpack, "string"))


def write_store(rows: DataFrame, column: str, codec: Codec, path: str) -> None:
    """Write ``rows`` with one text column encoded."""
    rows.withColumn(column, codec.encode(F.col(column))).write.mode("overwrite").parquet(path)


def read_store(spark: SparkSession, path: str, column: str, codec: Codec, quarantine: str) -> DataFrame:
    """Read a store back, with ``readable``; rows whose text is damaged are also written to ``quarantine`` as they are.

    A null text is readable and stays null.
    """
    stored = spark.read.parquet(path).withColumn("_text", codec.decode(F.col(column)))
    readable = F.col(column).isNull() | F.col("_text").isNotNull()
    stored.filter(~readable).drop("_text").write.mode("overwrite").parquet(quarantine)
    return stored.withColumn("readable", readable).withColumn(column, F.col("_text")).drop("_text")
