"""The prefix trie of conversations: what they share, turn by turn from the start.

Turns are hashed in blocks of fixed length, each together with everything before it.
Conversations are first grouped by these digests, so an equal block is kept once
however many conversations hold it.  Only where different blocks follow the same
beginning are their turns compared one by one; all other blocks are paths.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from mutewire.llm.components import store

#: Bytes of a digest, and the digest of an empty beginning.
DIGEST = 16
ROOT = bytes(DIGEST)
_BLOCK_SCHEMA = "conv_id long, start binary, depth long, nodes array<binary>, costs array<long>, last boolean"


class Trie(NamedTuple):
    """``nodes`` has one row for each distinct beginning, ``ends`` (conv_id, node) one for each conversation.

    A node has its digest ``node``, that of its ``parent`` (null for the root), its
    ``depth`` in turns, ``cost`` of its last turn, ``conv_id`` and ``n_convs`` of the
    conversations that start with it (the smallest, and how many), ``parent_conv_id``,
    ``n_children``, and summed over itself and all nodes below: ``n_leaves``, those
    without children, and ``saved``, the cost of each but for its first use.
    """

    nodes: DataFrame
    ends: DataFrame


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def _blocks(turns: DataFrame, block: int) -> DataFrame:
    """Every block of each conversation with the digests of the beginnings that end in it.

    ``turns`` has conv_id, turn, role, digest and cost; a row without a digest only
    names a conversation.  A conversation's turns are read in order, one at a time.
    """

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, start, nodes, costs = None, 0, None, [], []
        rows: list[tuple] = []

        def close(last: bool) -> None:
            rows.append((conv, start, depth - len(nodes) + 1, nodes, costs, last))

        for batch in batches:
            for now, digest, cost in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if now != conv:
                    if conv is not None:
                        close(True)
                    conv, depth, start, nodes, costs = now, 0, None, [ROOT], [0]
                if digest is None:
                    continue
                if len(nodes) == block or depth == 0:
                    close(False)
                    start, nodes, costs = nodes[-1], [], []
                before = nodes[-1] if nodes else start
                nodes.append(sha256(before + digest).digest()[:DIGEST])
                costs.append(cost)
                depth += 1
            yield _as_batch(rows)
            rows.clear()
        if conv is not None:
            close(True)
            yield _as_batch(rows)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")
    return ordered.select("conv_id", "digest", "cost").mapInArrow(chain, _BLOCK_SCHEMA)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.bool_()]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "start", "depth", "nodes", "costs", "last"])


def _per_node(blocks: DataFrame, shared: DataFrame, values: dict[str, Column]) -> DataFrame:
    """(node, parent, depth, cost, ...) with ``values``, aggregates over the conversations that start with a node.

    ``shared`` names the beginnings that different blocks follow.
    """
    end = F.element_at("nodes", -1)
    same = [F.any_value(c).alias(c) for c in ("start", "depth", "nodes", "costs")]
    distinct = blocks.groupBy(end.alias("end")).agg(*same, *(v.alias(k) for k, v in values.items())).drop("end")
    marked = store(distinct.join(shared.withColumn("diverge", F.lit(True)), "start", "left"), "trie-blocks")
    turn = F.posexplode(F.arrays_zip("nodes", "costs")).alias("place", "at")
    each = lambda rows: rows.select("start", "nodes", "depth", *values, turn).select(
        F.col("at.nodes").alias("node"),
        F.when(F.col("place") == 0, F.col("start")).otherwise(F.get("nodes", F.col("place") - 1)).alias("parent"),
        (F.col("depth") + F.col("place")).alias("depth"),
        F.col("at.costs").alias("cost"),
        *values,
    )
    merged = {"conv_id": F.min("conv_id")} | {k: F.sum(k) for k in values if k != "conv_id"}
    fixed = [F.any_value(c).alias(c) for c in ("parent", "depth", "cost")]
    compared = each(marked.where("diverge")).groupBy("node").agg(*fixed, *(merged[k].alias(k) for k in values))
    return compared.unionByName(each(marked.where("diverge is null")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4, cost: Column | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Trie:
    """The trie of all beginnings of the conversations in ``turns``, one row for each turn.

    Turns are in order of ``turn``, null first; ties go by role, then by a digest of the
    text.  Equal rows are turns of their own.  A null role or text counts as empty, and
    rows without a conversation take no part.  ``conversations`` may name some that have
    no turns; these end at the root.  ``cost`` says what a turn costs, its words unless given.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    digest = F.unhex(F.substring(F.sha2(F.concat(F.octet_length(said[0]).cast("string"), F.lit(":"), *said), 256), 1, 2 * DIGEST))
    spent = word_count(said[1]) if cost is None else cost
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), said[0].alias("role"), digest.alias("digest"), spent.cast("long").alias("cost"))
    if conversations is not None:
        named = conversations.select(F.col(conv_id).cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    blocks = store(_blocks(rows.where("conv_id is not null"), block), "conversation-blocks")

    # A beginning is shared by siblings if different blocks follow it.
    followed = blocks.where("start is not null").groupBy("start", F.element_at("nodes", -1).alias("end")).agg(F.lit(1).alias("one"))
    shared = store(followed.groupBy("start").agg(F.count("*").alias("blocks")).where("blocks > 1").select("start"), "shared-beginnings")
    counted = store(_per_node(blocks, shared, {"conv_id": F.min("conv_id"), "n_convs": F.count("*")}), "trie-nodes")

    # A conversation that is a node's smallest stays so further down: its nodes are one path, with sums from below.
    own = (F.col("n_convs") - 1) * F.col("cost")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    children = counted.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    paths = counted.join(children, "node", "left").withColumns({"n_children": F.coalesce("n_children", F.lit(0)).cast("long"), "from_here": F.sum(own).over(below)})
    paths = store(paths, "trie-paths")
    totals = paths.groupBy("conv_id").agg(F.sum(own).alias("total"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    weighed = blocks.join(store(totals, "path-totals"), "conv_id")
    sums = _per_node(weighed, shared, {"total": F.sum("total"), "leaves": F.sum("leaves")}).select("node", "total", "leaves")
    firsts = counted.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = paths.join(sums, "node").join(totals.select("conv_id", F.col("total").alias("path_total")), "conv_id").join(firsts, "parent", "left")
    saved = F.col("from_here") + F.col("total") - F.col("path_total")
    return Trie(
        nodes.select("node", "parent", "depth", "cost", "conv_id", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), saved.alias("saved")),
        blocks.where("last").select("conv_id", F.element_at("nodes", -1).alias("node")),
    )
