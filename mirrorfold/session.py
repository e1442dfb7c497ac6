"""Spark session helpers shared by jobs, tests and command-line use."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job relies on: UTC wall clock, ANSI semantics and
#: adaptive execution (runtime coalescing and skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "mirrorfold",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


#: Whether Spark deletes a query's shuffle files when the query ends, instead of when its plan is collected as garbage.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, binding it to the context if needed.

    The folder comes from the ``spark.checkpoint.dir`` setting the cluster
    provides; jobs never invent a machine-local one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "checkpoint folder to cut lineage")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, name: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Cuts lineage like ``checkpoint()``, but computes the rows once instead of
    twice and compresses them. Values that depend on the partition layout are
    fixed from here on, so a lost executor cannot change them. Nothing reads the
    shuffle files of this query again, so they do not stay on the executors' disks.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_SHUFFLES, None)
    conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(CLEAN_SHUFFLES)
        else:
            conf.set(CLEAN_SHUFFLES, before)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    written.step_path = path
    return written


def discard(*steps: DataFrame) -> None:
    """Delete what :func:`materialize` wrote for these frames, once nothing reads them any more."""
    for step in steps:
        context = step.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(step.step_path)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables and files that jobs write.

    ``mirrorfold.output.dir`` wins when set; otherwise the session's warehouse
    folder, which on a cluster is shared storage.
    """
    root = spark.conf.get("mirrorfold.output.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-before-used folder under the output root for one run."""
    return "/".join([output_root(spark), *parts, uuid.uuid4().hex])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's own file functions can use a path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
