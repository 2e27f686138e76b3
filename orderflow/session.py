"""Session settings every job relies on, and the shared work folder.

All timestamps in the data are zoneless wall-clock values meant as UTC, and
the ISO-8601 parser normalises offsets into the session time zone, so every
entry point pins the session time zone to UTC.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the operators depend on; returns the same session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Tables of many small folders are listed in a few tasks per core, not in one task per folder.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present (a machine-local folder would be
    lost with its executor).  Only a local-mode session without the setting
    gets a fresh private folder, which is then registered as the checkpoint
    directory so later calls agree.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables")
        root = tempfile.mkdtemp(prefix="orderflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A fresh shared folder for intermediate tables; it is deleted when the block ends."""
    path = new_work_dir(spark, name)
    try:
        yield path
    finally:
        remove_work_dir(spark, path)


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_dir` named in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def written(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` as Parquet and read back, so that later steps don't compute it again."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[[Callable], Future]]:
    """Start Spark jobs beside those of the block, which ends when all are done.

    Small jobs mostly wait for planning and commits, so independent ones had better run together.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        yield lambda action: pool.submit(inheritable_thread_target(spark)(action))
