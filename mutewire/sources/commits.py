"""Commit marks for tables stored as numbered folders, written after a folder's data."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_NUMBER = re.compile(r"/number=(\d+)/")


def mark_commit(spark: SparkSession, path: str, number: int) -> None:
    """Records that folder ``number`` of the table at ``path`` is complete."""
    spark.range(1, numPartitions=1).write.mode("overwrite").parquet(f"{path}-commits/number={number}")


def newest_commit(spark: SparkSession, path: str) -> int | None:
    """The greatest complete folder of the table at ``path``, or None; read from file names alone."""
    try:
        files = spark.read.schema("id long").parquet(f"{path}-commits").inputFiles()
    except AnalysisException:
        return None
    return max((int(m.group(1)) for f in files if (m := _NUMBER.search(f))), default=None)
