"""Where jobs keep intermediate tables.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and writing jobs need a place for
their output.  Both live under the shared folder named by ``spark.checkpoint.dir``: on a cluster
that is a distributed file system every executor can reach, never a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if the cluster names none."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Store ``df`` once as a reliable checkpoint in the shared checkpoint folder and read it back.

    For an intermediate table that a job reads several times (a count table feeding a total, a
    histogram and the final join): the expensive input behind it is then scanned once, whatever
    the optimizer can or cannot reuse, and a lost executor re-reads the stored table.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder for one run of job ``name``."""
    return f"{checkpoint_dir(spark)}/corpuslog-work/{name}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
