"""Spark session settings the jobs are designed for, and the shared work folder.

Every job is a plain DataFrame plan; the settings below only make sure that adaptive
execution can re-plan joins at run time (broadcast a side that turned out small, split a
skewed partition) and that timestamps are interpreted in UTC.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings a cluster session should carry for these jobs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "durableframe",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings; the web UI stays off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, streaming state and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir`` (Spark applies that setting to the context
    at start-up).  Only a local-mode session without the setting gets a fresh private folder
    (tests, single-machine runs); a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running durableframe jobs")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="durableframe-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for keyed-state and pandas functions).

    On a cluster the package is normally shipped with ``--py-files``; when it is not importable
    there yet, it is zipped once into the checkpoint folder and added with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = tempfile.mkdtemp(prefix="durableframe-pkg-")
    archive = os.path.join(root, "durableframe.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df, label: str):
    """Write ``df`` as Parquet to a new folder under the checkpoint folder and read it back.

    Cuts the lineage and lets several later branches share one computation of ``df``; the
    folder is in the shared checkpoint location, so it survives the loss of an executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
