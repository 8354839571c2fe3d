"""Scratch folders for intermediate tables, under the cluster's checkpoint folder.

Jobs that cut lineage or store state write below ``spark.checkpoint.dir``,
the shared folder the cluster names for checkpoints, so every executor can
read what another wrote.  Where a local session names no such folder, one is
created once per session; a cluster has to name one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a local one only for a local session without any."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="mutewire-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path below the scratch root for ``name``."""
    return f"{scratch_root(spark)}/{name}"


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path below the scratch root."""
    return scratch_path(spark, f"{prefix}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the scratch root and read again, so it is computed once."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
