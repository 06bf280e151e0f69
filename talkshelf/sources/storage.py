"""Shared working folders for jobs that write intermediate tables.

Jobs that need somewhere to write (stream checkpoints and sinks, document
round trips, cut lineage of iterative algorithms) use a fresh sub-folder of
the cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
That folder is visible to every executor, so a lost executor never takes a
written table with it. A machine-local temporary folder is never used.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or an object store)"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Registers ``spark.checkpoint.dir`` with the context for ``checkpoint()``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/talkshelf-{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder (survives executor loss).

    The frame is cached while it is written, so it is computed once rather
    than once for the write and once more for the count that triggers it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
