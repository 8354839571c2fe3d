"""What several corpus operators share: stored tables, ids, and connected components of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from mutewire.scratch import fresh_path


def store(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read again, which cuts its lineage."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identity(docs: DataFrame, doc_id: str) -> Column:
    """The id of each row: a whole number, or a struct as it is, which can tell rows with one number apart."""
    kind = docs.select(F.col(doc_id)).schema[0].dataType
    return F.col(doc_id) if isinstance(kind, StructType) else F.col(doc_id).cast("long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node of ``links`` (a, b) that isn't its component's smallest.

    Alternates two steps until nothing changes: link every larger neighbour of a
    node to the node's smallest one, then do so with the smaller neighbours.
    Links are joined with a minimum for each node, so a node's neighbours never
    need to be together in one task.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        down = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        first = down.groupBy("u").agg(F.min("v").alias("low"))
        across = down.join(first, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = store(across.unionByName(first.select("u", F.col("low").alias("v"))).distinct(), "links")
