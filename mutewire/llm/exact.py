"""Exact de-duplication of incoming documents against an immutable snapshot.

A snapshot holds every distinct text once, in buckets by its digest, and one
static filter for each bucket.  The distinct texts of a new batch are grouped by
digest and bytes; their digests pass the filters, and only those that may be in
the snapshot are joined with its buckets, where texts are compared byte by byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from mutewire.llm.components import identity, store
from mutewire.llm.fuse import FuseFilter

#: Distinct texts that share one filter.
KEYS_PER_FILTER = 1 << 14


@dataclass(frozen=True)
class Snapshot:
    """``texts``: (digest, mark, text, keep_id, copies); ``filters``: (bucket, seed, segment, cells)."""

    texts: DataFrame
    filters: DataFrame
    buckets: int


def _texts(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows with the SHA-256 digest and a second, independent hash of the text; null counts as empty."""
    rows = docs.select(identity(docs, doc_id).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return rows.withColumns({"digest": F.sha2("text", 256), "mark": F.xxhash64("text")})


def _distinct(texts: DataFrame) -> DataFrame:
    """One row for each distinct text, compared by its bytes; copies meet before any shuffle."""
    return texts.groupBy("digest", "mark", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))


def _key() -> Column:
    return F.xxhash64("digest")


def build_snapshot(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Snapshot:
    """The snapshot of ``docs``, written to the shared scratch folder."""
    texts = store(_distinct(_texts(docs, doc_id, text)), "snapshot")
    buckets = texts.count() // KEYS_PER_FILTER + 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = FuseFilter.build(rows["key"].to_numpy())
        return pd.DataFrame([(rows["bucket"].iloc[0], made.seed, made.segment, made.cells.tobytes())], columns=["bucket", "seed", "segment", "cells"])

    keys = texts.select(_key().alias("key")).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return Snapshot(texts, store(keys.groupBy("bucket").applyInPandas(build, "bucket long, seed int, segment int, cells binary"), "filters"), buckets)


def possible_copies(digests: DataFrame, snapshot: Snapshot, expected: int) -> DataFrame:
    """The rows of ``digests`` (digest) that may be in the snapshot: all that are, and one in 256 others.

    About ``expected`` digests are screened; a bucket is shared by several tasks
    if that is many more than the snapshot holds.
    """
    shares = expected // (snapshot.buckets * KEYS_PER_FILTER) + 1

    def screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(filters):
            return rows[["digest"]].iloc[:0]
        own = filters.iloc[0]
        return rows.loc[FuseFilter(int(own.seed), int(own.segment), np.frombuffer(own.cells, np.uint8)).contains(rows["key"].to_numpy()), ["digest"]]

    keys = digests.select("digest", _key().alias("key")).withColumns({"bucket": F.pmod("key", F.lit(snapshot.buckets)), "share": F.pmod(F.hash("digest"), F.lit(shares)).cast("int")})
    filters = snapshot.filters.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return keys.groupBy("bucket", "share").cogroup(filters.groupBy("bucket", "share")).applyInPandas(screen, "digest string")


def add_batch(snapshot: Snapshot, batch: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(digest, mark, keep_id, copies) of every distinct text of the snapshot and ``batch`` together."""
    new = store(_distinct(_texts(batch, doc_id, text)), "batch")
    found = possible_copies(new.select("digest"), snapshot, new.count()).join(snapshot.texts.select("digest"), "digest", "left_semi")
    # Short keys of the digests on both sides: few enough to be sent to the texts, as a rule, and not the texts to them.
    shared = store(found.select(_key().alias("shared")), "screened")
    here, there = (texts.join(shared, _key() == F.col("shared"), "left_semi") for texts in (new, snapshot.texts))
    arrived = here.select("digest", "text", F.col("keep_id").alias("new_keep"), F.col("copies").alias("new_copies"))
    met = store(
        there.join(arrived, ["digest", "text"])
        .select("digest", "mark", F.greatest("keep_id", "new_keep").alias("keep_id"), (F.col("copies") + F.col("new_copies")).alias("copies")),
        "met",
    )
    apart = snapshot.texts.drop("text").unionByName(new.drop("text")).join(met, ["digest", "mark"], "left_anti")
    return apart.unionByName(met)


def label_copies(docs: DataFrame, classes: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts the largest doc_id is kept, a null one only if there is no other;
    a null text equals the empty one.  Rows
    that repeat a doc_id with the same text count in ``group_size`` and share its
    ``kept``.
    """
    rows = _texts(docs, doc_id, text).drop("text")
    return rows.join(classes, ["digest", "mark"]).select("doc_id", "keep_id", F.col("copies").alias("group_size"), F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
