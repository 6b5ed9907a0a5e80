"""Exported history pages into one clean event table, in batch or as a stream.

Overlapping polls export the same event more than once; copies are identical.  The event
table holds one row per ``(execution_id, event_id)`` and is partitioned by the UTC day of the
event, so readers prune by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import utc_date
from ..schemas import TABLES

KEY = ["execution_id", "event_id"]


def clean_events(pages: DataFrame) -> DataFrame:
    """Drop events without an event_id and repeated copies; add ``day``."""
    return (pages.filter(F.col("event_id").isNotNull()).dropDuplicates(KEY)
            .withColumn("day", utc_date(F.col("ts"))))


def append_new_events(spark: SparkSession, pages: DataFrame, table: str) -> DataFrame:
    """Append to the event table at ``table`` only the events it does not hold yet.

    Idempotent: rerunning with the same pages, or with pages read twice, appends nothing.  The
    existing table is read only for the days the new pages touch (partition pruning), and the
    anti-join is on the event key.  Returns the appended rows' plan.
    """
    fresh = clean_events(pages)
    try:
        existing = spark.read.schema(TABLES["op_history"] + ", day date").parquet(table)
        days = fresh.select("day").distinct()
        existing = existing.join(days, "day", "left_semi").select(*KEY)
        fresh = fresh.join(existing, KEY, "left_anti")
    except Exception as err:  # a table that does not exist yet holds nothing
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    fresh.write.mode("append").partitionBy("day").parquet(table)
    return fresh


def stream_events(spark: SparkSession, pages_folder: str, table: str, checkpoint: str,
                  max_files_per_trigger: int | None = None):
    """Ingest history pages arriving as Parquet files in ``pages_folder`` into ``table``.

    Duplicates are dropped with keyed streaming state, the file sink commits each micro-batch
    once, and the checkpoint lets a stopped run restart without duplicates or gaps.  Returns
    the started query (``availableNow`` trigger: it processes what is there, then stops).
    """
    reader = spark.readStream.schema(TABLES["op_history"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = clean_events(reader.parquet(pages_folder))
    return (stream.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
            .partitionBy("day").outputMode("append").trigger(availableNow=True).start())
