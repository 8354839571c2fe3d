"""Sharding by histogram sort: shards of nearly equal bytes after a single exchange.

Rows are ordered by a hash of their text, then one of their id.  The keys that
part the shards are found by counting: each round sums the exact bytes below some
probes between a boundary's known limits, until every boundary is close enough
to its share of all bytes.  Only then are whole rows exchanged, once.  Equal texts
share a shard unless their group is too large for that.  The rows of a large shard
are dealt to several tasks by a hash, so only the shards' own boundaries are searched.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mutewire.llm.components import store

#: Probes in each boundary's interval and round.
PROBES = 128
_LOW, _HIGH = -(2**63), 2**63


class Below(NamedTuple):
    """A key and the exact bytes and rows below it."""

    key: int
    size: int
    rows: int


def count_below(keys: DataFrame, column: str, probes: list[int]) -> list[Below]:
    """What lies below each of the sorted ``probes``."""
    edges = np.array(probes, np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, rows = np.zeros(len(edges) + 1), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(edges, batch.column(0).to_numpy(), side="right")
            sizes += np.bincount(place, batch.column(1).to_numpy(), len(sizes))
            rows += np.bincount(place, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sizes[used].astype(np.int64)), pa.array(rows[used])], ["place", "size", "rows"])

    found = keys.select(column, "size").mapInArrow(count, "place long, size long, rows long").groupBy("place").agg(F.sum("size"), F.sum("rows")).collect()
    sums = np.zeros((len(edges) + 1, 2), np.int64)
    for place, size, rows in found:
        sums[place] = size, rows
    return [Below(key, *below) for key, below in zip(probes, np.cumsum(sums, 0).tolist())]


def find_splitters(keys: DataFrame, column: str, targets: list[float], near: float, everything: Below) -> list[tuple[Below, bool]]:
    """For each target a key with about that many bytes below it, and whether it is settled.

    It is settled if it is within ``near`` of the target or only one row lies
    between the target's neighbours; else all rows with that key hold the target.
    """
    low, high = [Below(_LOW, 0, 0)] * len(targets), [everything] * len(targets)
    found: dict[int, tuple[Below, bool]] = {}
    while True:
        for i, target in enumerate(targets):
            if i not in found:
                nearer = min(low[i], high[i], key=lambda x: abs(x.size - target))
                if abs(nearer.size - target) <= near or high[i].rows - low[i].rows <= 1:
                    found[i] = nearer, True
                elif high[i].key - low[i].key == 1:
                    found[i] = low[i], False
        missing = [i for i in range(len(targets)) if i not in found]
        if not missing:
            return [found[i] for i in range(len(targets))]
        probes = {low[i].key + (high[i].key - low[i].key) * k // PROBES for i in missing for k in range(1, PROBES)}
        known = count_below(keys, column, sorted(probes - {_LOW}))
        at = [x.key for x in known]
        for i in missing:
            inside = known[bisect_right(at, low[i].key) : bisect_left(at, high[i].key)]
            low[i] = max([low[i], *(x for x in inside if x.size <= targets[i])])
            high[i] = min([high[i], *(x for x in inside if x.size > targets[i])])


def shard(docs: DataFrame, shards: int, tolerance: float = 0.01, task_bytes: int = 1 << 30, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text, size, shard, slot) for every row of ``docs``, exchanged once.

    ``size`` is the text's UTF-8 bytes (none for null) plus 8 for the id.  A
    boundary between shards is at most ``tolerance`` of a shard's share of all
    bytes from its place, or half a document if that is more.  ``slot`` counts a
    shard's rows from 0.  A shard of more than ``task_bytes`` is made by several tasks.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).withColumns(
        {"size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8, "first": F.xxhash64("text"), "second": F.xxhash64("doc_id", "text", F.lit(1))}
    )
    keys = store(rows.select("first", "second", "size"), "keys")
    total, count = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share = total / shards
    tasks = max(1, math.ceil(share / task_bytes))
    targets = [share * i for i in range(1, shards)]
    splitters: list[tuple[int, int]] = []
    for (split, settled), target in zip(find_splitters(keys, "first", targets, share * tolerance, Below(_HIGH, total, count)), targets):
        second = _LOW
        if not settled:  # one text's copies reach over the boundary: part them by id
            group = keys.where(F.col("first") == split.key)
            held = Below(_HIGH, *group.agg(F.sum("size"), F.count("*")).first())
            second = find_splitters(group, "second", [target - split.size], share * tolerance, held)[0][0].key
        splitters.append((split.key, second))
    splitters.sort()
    first = np.array([min(k, _HIGH - 1) for k, _ in splitters], np.int64)
    second = np.array([min(k, _HIGH - 1) for _, k in splitters], np.int64)

    @F.pandas_udf("int")
    def shard_of(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = a.to_numpy(), b.to_numpy()
        place, after = np.searchsorted(first, a, side="left"), np.searchsorted(first, a, side="right")
        tied = np.flatnonzero(place != after)  # of equal first keys, the second decides
        for key in np.unique(a[tied]):
            rows = tied[a[tied] == key]
            place[rows] += np.searchsorted(second[place[rows[0]] : after[rows[0]]], b[rows], side="right")
        return pd.Series(place.astype(np.int32))

    parts = shards * tasks
    part = shard_of("first", "second") * tasks + F.pmod("second", F.lit(tasks)).cast("int")
    counts = dict(keys.select(part.alias("part")).groupBy("part").count().collect())
    held = np.array([counts.get(i, 0) for i in range(parts)]).reshape(shards, tasks)
    starts = (np.cumsum(held, 1) - held).ravel().tolist()
    sent = rows.withColumn("part", part).repartitionById(parts, F.col("part")).sortWithinPartitions("first", "second", "doc_id")
    begun = F.broadcast(docs.sparkSession.createDataFrame(list(enumerate(starts)), "part int, start long"))  # one row for each task
    numbered = sent.withColumn("at", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    return numbered.join(begun, "part").select("doc_id", "text", "size", (F.col("part") / tasks).cast("int").alias("shard"), (F.col("start") + F.col("at")).alias("slot"))
