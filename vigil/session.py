"""Session helpers: UTC time handling and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC, as every report in this package does."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; this function never invents a
    machine-local folder there. Only a local-mode session without the setting
    gets a fresh temporary folder, which is then registered as its checkpoint
    directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="vigil-shared-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return spark.sparkContext.getCheckpointDir() or path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused output folder for one run of a job inside the shared folder."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "vigil-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(base_dir: str, name: str) -> str:
    """Path of one landed parquet table inside a data folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system delete ``path``, which this run has made, when the application ends."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


#: Makes Spark delete the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df, name: str):
    """Write ``df`` to a new folder in the shared location and read it back.

    Used where a result feeds several branches of a plan: it is computed
    once, its lineage is cut, and a lost executor cannot force recomputation.
    Its shuffle files are deleted at once, the folder when the application ends.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
