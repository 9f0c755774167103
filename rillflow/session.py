"""Shared working folders.

Jobs that need scratch space (stream checkpoints, staged outputs) take it under the folder
the cluster names in ``spark.checkpoint.dir``: shared storage every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    A session on one machine that names none gets a temporary folder; a cluster must name one.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rillflow-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether Spark has finished writing the folder ``path``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps start from the files, so a lost executor costs no recomputation of what led
    to them, and each step reads only the columns it needs.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
