"""Session helpers: the shared work folder and a session builder for local runs.

Jobs write their stored tables and cut long lineages in the folder that the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder is shared
by every executor, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "placetrail") -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``. Only a
    local-mode session with neither gets a fresh folder of its own; a cluster
    session without a shared folder is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="placetrail-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_released(spark: SparkSession):
    """Shuffle files of what runs inside the block go as soon as it ends. Otherwise they stay on disk
    until the driver happens to collect garbage, next to the stage table that holds the same rows."""
    before = spark.conf.get(RELEASE_SHUFFLES, "false")
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Stage tables for one job, written as Parquet under the shared checkpoint folder.

    Writing a stage and reading it back cuts the lineage in one job, and the files
    survive the loss of an executor. The folder is made by this object and removed
    by ``close()``.
    """

    def __init__(self, spark: SparkSession, purpose: str = "stage"):
        self.spark = spark
        self.root = fresh_folder(spark, purpose)
        self._n = 0

    def keep(self, df):
        """Write the frame once and return a frame that reads the written rows."""
        self._n += 1
        path = f"{self.root}/{self._n:05d}"
        with shuffles_released(self.spark):
            df.write.mode("error").parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p):
            fs.delete(p, True)


_scope = threading.local()


@contextmanager
def stage_scope(spark: SparkSession, purpose: str = "step"):
    """Stage tables written by ``keep`` inside the block go to one folder that is removed
    when the block ends, so a long-running stream does not pile up stage folders. Frames
    read from those stages must not be used after the block."""
    scratch = Scratch(spark, purpose)
    outer = getattr(_scope, "scratch", None)
    _scope.scratch = scratch
    try:
        yield scratch
    finally:
        _scope.scratch = outer
        scratch.close()


def keep(df, partition_by: list[str] | None = None):
    """Write a frame once to a stage table in the shared checkpoint folder and read it back.

    Inside ``stage_scope`` the stage goes to the scope's folder; otherwise to a fresh
    folder of its own. ``partition_by`` lays the stage out in folders so later filters on
    those columns read only the matching files.
    """
    spark = df.sparkSession
    scratch = getattr(_scope, "scratch", None)
    if scratch is not None:
        scratch._n += 1
        path = f"{scratch.root}/{scratch._n:05d}"
    else:
        path = fresh_folder(spark, "stage")
    writer = df.write.mode("error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_released(spark):
        writer.parquet(path)
    # Folder names carry no types, so partition columns are read back with the types they had.
    return (spark.read.schema(df.schema) if partition_by else spark.read).parquet(path)
