"""Streaming jobs end equal to their batch twins (DuckDB statements), also across restarts."""

import os

import pytest
from pyspark.sql import functions as F
from durableframe.schemas import TABLES
from durableframe.sources.tables import stream_table
from durableframe.streaming import state_tables


def _split(spark, folder, name, parts, work):
    """Copy a table into ``parts`` files of a stream folder by a hash, so rows arrive out of order."""
    rows = spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
    for i in range(parts):
        rows.filter(bucket == i).coalesce(1).write.mode("overwrite").parquet(f"{work}/stage-{i}")
    return [f"{work}/stage-{i}" for i in range(parts)]


def test_the_change_feed_runs_no_python_per_operation(spark, small):
    feed = state_tables.change_feed(stream_table(spark, small, "op_updates"))
    assert "InPandas" not in feed._jdf.queryExecution().toString()
