"""Read the raw tables of one folder with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TABLES


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``: one Parquet file or folder per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; known tables use their fixed schema so nothing is inferred."""
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(folder, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, asked through Hadoop's FileSystem (works for any store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream; each new Parquet file arrives in a micro-batch.

    A table stored as a folder of files is streamed from that folder.  A table stored as a
    single ``<name>.parquet`` file is streamed from its parent folder, filtered to files named
    ``<name>*.parquet``, so later files such as ``<name>-0002.parquet`` join the stream.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(folder, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder.rstrip("/"))
