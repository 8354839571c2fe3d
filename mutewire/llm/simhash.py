"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in over half of the hashes
of the text's word shingles.  Fingerprints are compared exactly, tile against
tile, with exclusive-or and bit counts.  Two fingerprints that differ in r bits
have population counts that differ by r at most, in the whole and summed over
their quarters, so tiles are made of fingerprints with equal counts in each
quarter and most pairs of tiles are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh64_intdigest

from mutewire.llm.components import connected, identity, store

_SEED = 42
#: Hashes whose bits are counted at once.
_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of UTF-8 text: A-Z lower-cased, words split at ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else iter([words])
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        part = hashes[i : i + _AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint) for every row; a text without words has fingerprint 0."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(identity(docs, doc_id), F.col(text).cast("string").cast("binary"))
    return rows.mapInArrow(prints, f"doc_id {rows.schema[0].dataType.simpleString()}, fingerprint long")


def _spanning(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same nodes: each node to the first node it reaches."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            rest = np.flatnonzero(label != np.arange(len(nodes)))
            return nodes[rest], nodes[label[rest]]
        label = new


def near_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of two tiles that differ in ``radius`` bits or fewer."""
    a, b = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for i in range(0, len(left), 256):
        rows, columns = np.nonzero(np.bitwise_count(left[i : i + 256, None] ^ right[None, :]) <= radius)
        one, other = left[i + rows], right[columns]
        differ = one != other
        if differ.any():
            a, b = _spanning(np.concatenate([a, one[differ]]), np.concatenate([b, other[differ]]))
    return a, b


def _quarter_counts(value: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(value, 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]


def fingerprint_links(distinct: DataFrame, radius: int, tile: int = 2048) -> DataFrame:
    """(a, b) links that connect all distinct fingerprints within ``radius`` bits."""
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    base = 17 + 2 * radius
    code = lambda counts: sum(((c + radius) * base**i for i, c in enumerate(counts)), F.lit(0)).cast("int")
    cells = distinct.select("fingerprint", code(_quarter_counts(F.col("fingerprint"))).alias("cell"))
    # A cell is four counts of 0 to 16, so there are 17 ** 4 rows at most.
    blocks = F.broadcast(cells.groupBy("cell").agg(F.ceil(F.count("*") / tile).cast("int").alias("blocks")))
    tiles = store(
        cells.join(blocks, "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int").alias("block"))
        .agg(F.collect_list("fingerprint").alias("prints")),
        "tiles",
    )
    moves = F.array(*(F.lit(sum(c * base**i for i, c in enumerate(s))) for s in steps))
    sent = (
        tiles.select(F.col("cell").alias("own"), F.col("block").alias("own_block"), F.col("prints").alias("others"), F.explode(moves).alias("move"))
        .withColumn("cell", F.col("own") + F.col("move"))
        .join(blocks, "cell")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("move <> 0 or own_block <= block")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [near_links(x.values.to_numpy().view(np.uint64), y.values.to_numpy().view(np.uint64), radius) for x, y in zip(batch.column(0), batch.column(1))]
            a, b = (np.concatenate([np.zeros(0, np.uint64), *(pair[i] for pair in found)]).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return sent.join(tiles, ["cell", "block"]).select("others", "prints").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Rows are linked if their fingerprints differ in ``radius`` bits or fewer;
    ``component_id`` is the smallest doc_id reachable over links.  Texts without
    words, null ones included, share fingerprint 0 and link like any other.
    Repeated rows come back as often as they came.
    """
    prints = store(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected(fingerprint_links(distinct.select("fingerprint"), radius))
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
