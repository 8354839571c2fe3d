"""Mixing of sources to target weights by systematic sampling.

Every document of a source is expected in the mix (target / size) times.  The
running sum of these expectations, shifted by one random offset, is followed
through the source's documents in order of size, and a document is taken once
for each whole number that the sum passes on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from mutewire.llm.components import identity, store

#: A document may be taken so many times at most.
MOST_COPIES = 3
_OFFSETS = 1 << 20


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one row of (source, source_size) for each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the size of all.  No target exceeds ``most`` times its source's size; what is
    cut off is shared again by weight.
    """
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1))
    # Sources reach their limit in this order as the share per weight rises.
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fullest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    limit = F.lit(most) * F.col("source_size")
    open_size = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    shared = ranked.withColumn("share", open_size / open_weight)
    level = F.min(F.when(F.col("share") * F.col("weight") <= limit, F.struct(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source", "share"))).over(everything)
    return shared.select("source", "source_size", F.least(limit.cast("double"), F.coalesce(level["share"] * F.col("weight"), limit.cast("double"))).alias("target"))


def mix(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, size, source, source_size, target, copies) for every row of ``docs``.

    ``size`` counts words split at ASCII white space, 0 for a null text.  A null
    source is a source of its own.  ``copies`` is how often the mix takes the
    row; ``size * copies`` adds up to about the source's target.  The same rows
    and seed give the same copies.  A source without words keeps each row once.
    """
    rows = docs.select(identity(docs, doc_id).alias("doc_id"), F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"), F.col(source).cast("string").alias("source"))
    order = ["source", "size", "doc_id"]
    placed = store(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "sizes")
    # One row for each source, and for each source and task that sorted some of it.
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    runs = placed.groupBy("source", F.shiftright("at", 33).alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = F.coalesce(F.sum("rows").over(Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    steps = runs.withColumn("skip", earlier - F.col("first")).join(targets, runs.source.eqNullSafe(targets.source)).select(runs.source.alias("of"), "part", "skip", "source_size", "target")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source")), F.lit(_OFFSETS)) / _OFFSETS
    passed = lambda rank: F.floor(rank * F.col("expected") + F.col("offset"))
    rank = F.col("at") + F.col("skip")
    return (
        placed.join(F.broadcast(steps), F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("at", 33) == F.col("part")))
        .withColumns({"expected": expected, "offset": offset})
        .select("doc_id", "size", "source", "source_size", "target", (passed(rank + 1) - passed(rank)).alias("copies"))
    )
