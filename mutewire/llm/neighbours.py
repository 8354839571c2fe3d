"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few random directions and put in order along a Hilbert
curve, several times with other directions and another shift.  Each order is
range-partitioned and packed into tiles of bounded size.  A query is compared
with the tiles around its own in every order, by exact inner products; the best
of all orders are merged.

How many orders and how wide a window a table needs depends on how it clusters.  A
sample of queries is searched exactly, and the cheapest choice that would have found
the wanted share of their neighbours is taken: many narrow windows for clustered
vectors, one wide window for vectors without clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from mutewire.llm.components import store

#: Directions of a projection, and bits of a coordinate along the curve.
DIRECTIONS, BITS = 3, 10
#: Queries that are searched exactly, and rows that tell where keys lie in their order.
TRIED, PLACED = 100, 20_000
#: Neighbours that a task holds before it hands them on.
HELD = 1_000_000


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each integer point (row) along a Hilbert curve through ``2 ** bits`` cells a side."""
    axes = [column.astype(np.int64) for column in points.T]
    for level in range(bits - 1, 0, -1):  # turn each cell so that the curve enters where the last one left
        half, lower = 1 << level, (1 << level) - 1
        for i, axis in enumerate(axes):
            far = (axis & half) != 0
            swap = np.where(far, 0, (axes[0] ^ axis) & lower)
            axes[0] = axes[0] ^ np.where(far, lower, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ flips) >> bit & 1)
    return keys


def curve_keys(vectors: np.ndarray, order: int) -> np.ndarray:
    """Place of each vector's direction in one of the orders."""
    width = vectors.shape[1]
    random = np.random.default_rng(order)
    directions = np.linalg.qr(random.normal(size=(width, min(DIRECTIONS, width))))[0]
    shift = random.uniform(-0.5, 0.5, directions.shape[1])
    spread = vectors @ directions / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(width)
    return hilbert_keys(np.clip((spread + shift + 5) / 10 * 2**BITS, 0, 2**BITS - 1).astype(np.int64), BITS)


def best_of(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, score) of each query's ``count`` best other rows, ties to the smaller id."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == row_ids[None, :]] = -np.inf
    kept = min(count, len(rows))
    least = np.partition(rough, len(rows) - kept, axis=1)[:, len(rows) - kept]
    # Rounding differs between equal rows in a matrix product, so near ties are scored again row by row.
    slack = 1e-9 * (1 + np.abs(least))
    query, row = np.nonzero((rough >= np.where(np.isfinite(least), least - slack, -np.finfo(float).max)[:, None]) & np.isfinite(rough))
    score = np.concatenate([np.zeros(0), *((queries[query[i : i + 65536]] * rows[row[i : i + 65536]]).sum(1) for i in range(0, len(query), 65536))])
    return leading(query_ids[query], row_ids[row], score, count)


def leading(query: np.ndarray, row: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``count`` rows of greatest score, ties to the smaller id."""
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    top = np.arange(len(query)) - np.searchsorted(query, query) < count
    return query[top], row[top], score[top]


class Windows(NamedTuple):
    """How many orders to search, and which share of all rows on either side of a query."""

    orders: int
    reach: float


def cheapest_windows(query_places: np.ndarray, row_places: np.ndarray, recall: float) -> Windows:
    """The windows that compare least and find ``recall`` of some known neighbours.

    The arguments have one row for each query and neighbour, with their places (0 to 1) in each order.
    """
    apart = np.minimum.accumulate(np.abs(query_places - row_places), axis=1)
    reach = np.quantile(apart, recall, axis=0, method="higher")
    orders = int(np.argmin(np.arange(1, len(reach) + 1) * reach * (2 - reach)))
    return Windows(orders + 1, float(reach[orders]))


def _fit_windows(rows: DataFrame, queries: DataFrame, width: int, count: int, orders: int, recall: float) -> Windows:
    """Windows from an exact search for a sample of ``queries`` among all ``rows`` (vec_id, vector)."""
    draw = F.xxhash64("vec_id", F.lit("tried"))
    tried = queries.orderBy(draw).limit(TRIED).toArrow()
    if not len(tried):
        return Windows(1, 1.0)
    ids, vectors = tried["vec_id"].to_numpy(), tried["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    keys_of = lambda values: np.stack([curve_keys(values, order) for order in range(orders)], 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values, own = batch.column(1).flatten().to_numpy().reshape(-1, width), batch.column(0).to_numpy()
                query, row, score = best_of(vectors, ids, values, own, count)
                order = np.argsort(own)
                keys = keys_of(values[order[np.searchsorted(own[order], row)]])
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(row), pa.array(score), pa.array(list(keys), pa.list_(pa.int64()))], ["query_id", "vec_id", "score", "keys"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(list(keys_of(batch.column(1).flatten().to_numpy().reshape(-1, width))), pa.list_(pa.int64()))], ["keys"])

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = rows.mapInArrow(search, "query_id long, vec_id long, score double, keys array<long>")
    found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count).select("query_id", "keys").toArrow()
    if not len(found):
        return Windows(1, 1.0)
    share = PLACED / max(1, rows.count())
    some = rows.where(F.pmod(F.xxhash64("vec_id", F.lit("placed")), F.lit(1 << 30)) / float(1 << 30) < share)
    known = np.sort(np.array(some.mapInArrow(place, "keys array<long>").toArrow()["keys"].to_pylist() or [[0] * orders]), axis=0)
    places = lambda keys: np.stack([np.searchsorted(known[:, o], keys[:, o]) / len(known) for o in range(orders)], 1)
    sorter = np.argsort(ids)
    of = sorter[np.searchsorted(ids[sorter], found["query_id"].to_numpy())]
    return cheapest_windows(places(keys_of(vectors))[of], places(np.array(found["keys"].to_pylist())), recall)


def nearest(vectors: DataFrame, is_query: str, count: int, recall: float = 0.94, orders: int = 8, windows: Windows | None = None, tile: int = 1024, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's nearest rows by inner product.

    ``is_query`` is a SQL condition on ``vec_id``.  About ``recall`` of the true
    neighbours are found, in up to ``orders`` orders; ``windows`` fixes what is
    searched instead.  No more is compared than an exact search would, but for
    rounding to whole tiles.  Repeated rows with one id count once.
    Vectors that are null, zero, hold a null or non-finite component or differ in
    length from the most frequent length take no part, nor do rows without an id.  Ties go to the smaller id.
    """
    spark = vectors.sparkSession
    valid = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")).where(
        "vec_id is not null and exists(vector, x -> x <> 0) and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    width = lengths["length"]
    valid = valid.where(F.size("vector") == width)
    # Of equal vectors only the smallest ids can be among the nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = store(valid.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1).select("vec_id", "vector", F.lit(False).alias("query")), "vectors")
    if windows is None:
        windows = _fit_windows(rows.select("vec_id", "vector"), valid.where(F.expr(is_query)), width, count, orders, recall)
    orders, reach = windows
    both = rows.unionByName(valid.where(F.expr(is_query)).select("vec_id", "vector", F.lit(True).alias("query")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, width)
            packed = pa.array([v.tobytes() for v in values], pa.binary())
            for order in range(orders):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(batch), order, np.int32)), pa.array(curve_keys(values, order)), batch.column(0), packed, batch.column(2)], ["curve", "key", "vec_id", "vector", "query"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["curve", "ids", "vectors", "query_ids", "query_vectors"]
        for batch in batches:
            curve, ids, query = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 2, 4))
            packed = batch.column(3).to_pylist()
            starts = [i for c in np.unique(curve) for i in range(*np.searchsorted(curve, [c, c + 1]), tile)]
            for a, b in zip(starts, [*starts[1:], len(curve)]):
                sides = [np.flatnonzero(query[a:b] == q) + a for q in (False, True)]
                data = [x for side in sides for x in (ids[side].tobytes(), b"".join(packed[i] for i in side))]
                yield pa.RecordBatch.from_arrays([pa.array([int(curve[a])], pa.int32()), *(pa.array([x], pa.binary()) for x in data)], names)

    placed = both.mapInArrow(place, "curve int, key long, vec_id long, vector binary, query boolean")
    order = ["curve", "key", "vec_id"]
    tiles = placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(fill, "curve int, ids binary, vectors binary, query_ids binary, query_vectors binary")
    tiles = store(tiles.withColumn("at", F.monotonically_increasing_id()), "tiles")
    # One narrow row for each tile.
    index = tiles.select("curve", "at").withColumns({"number": F.row_number().over(Window.partitionBy("curve").orderBy("at")), "tiles": F.count("*").over(Window.partitionBy("curve"))})
    index = store(index, "tile-index")
    around = F.ceil(F.col("tiles") * reach).cast("int")
    sent = (
        tiles.where("length(query_ids) > 0")
        .join(index, ["curve", "at"])
        .select("curve", F.col("number").alias("own"), "query_ids", "query_vectors", F.explode(F.sequence(F.greatest(F.lit(1), F.col("number") - around), F.least("tiles", F.col("number") + around))).alias("number"))
    )
    met = sent.join(tiles.join(index, ["curve", "at"]).select("curve", "number", "ids", "vectors"), ["curve", "number"]).where("length(ids) > 0")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[np.ndarray, ...]] = {}  # of each tile of queries, among all tiles that this task has seen
        held = 0
        for batch in batches:
            for curve, own, query_ids, queries, ids, candidates in zip(*(c.to_pylist() for c in batch.columns)):
                found = best_of(np.frombuffer(queries).reshape(-1, width), np.frombuffer(query_ids, np.int64), np.frombuffer(candidates).reshape(-1, width), np.frombuffer(ids, np.int64), count)
                before = best.pop((curve, own), None)
                if before:
                    held -= len(before[0])
                    found = leading(*(np.concatenate(x) for x in zip(before, found)), count)
                best[curve, own] = found
                held += len(found[0])
                if held > HELD:
                    yield from map(as_batch, best.values())
                    best, held = {}, 0
        yield from map(as_batch, best.values())

    def as_batch(found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    met = met.select("curve", "own", "query_ids", "query_vectors", "ids", "vectors")
    found = met.mapInArrow(compare, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
