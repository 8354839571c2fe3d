import numpy as np

from mutewire.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, rank string"


def brute_force(rows, count):
    valid = {i: np.array(v, np.float32).astype(float) for i, v in rows if v and len(v) == 8 and None not in v and np.isfinite(v).all() and any(v)}
    found = {}
    for q in valid:
        if q % 5 == 0:
            scores = sorted((-float((valid[q] * v).sum()), i) for i, v in valid.items() if i != q)
            found[q] = [(i, -s) for s, i in scores[:count]]
    return found


def search(spark, rows, count=6, **options):
    table = spark.createDataFrame([(i, v, "x", "x") for i, v in rows], SCHEMA).repartition(3)
    found = {}
    for r in sorted(neighbours.nearest(table, "vec_id % 5 = 0", count, **options).collect()):
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.vec_id, r.score))
    return found


def test_one_tile_is_exact_with_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=8).astype(np.float32).tolist()) for i in range(120)]
    rows += [(200 + i, rows[10][1]) for i in range(40)]  # equal vectors: ties go to the smaller id
    rows += [(300, None), (305, [0.0] * 8), (310, [1.0] * 7 + [None]), (315, [float("nan")] * 8), (320, [float("inf")] * 8), (325, [1.0, 2.0]), (330, [])]
    assert search(spark, rows) == brute_force(rows, 6)


def unit(v):
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def test_recall_over_many_tiles(spark):
    rng = np.random.default_rng(4)
    spread = unit(rng.normal(size=(3000, 8)))
    clustered = unit(unit(rng.normal(size=(60, 8)))[rng.integers(0, 60, 3000)] + 0.05 * rng.normal(size=(3000, 8)))
    for vectors in (spread, clustered):
        rows = list(enumerate(vectors.astype(np.float32).tolist()))
        found, wanted = search(spark, rows, tile=64), brute_force(rows, 6)
        assert found.keys() == wanted.keys() and all(len(v) == 6 for v in found.values())
        assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in wanted[q]}) / 6 for q in wanted]) >= 0.9


def test_windows_follow_the_clusters():
    rng = np.random.default_rng(5)
    query, anywhere = rng.uniform(size=(2, 3000, 8))
    orders, reach = neighbours.cheapest_windows(query, anywhere, 0.94)
    assert orders == 1 and orders * reach * (2 - reach) <= 1  # never more than an exact search
    near = np.where(rng.uniform(size=query.shape) < 0.6, query + 0.01 * rng.normal(size=query.shape), anywhere)
    orders, reach = neighbours.cheapest_windows(query, near, 0.94)
    assert orders > 1 and orders * reach * (2 - reach) < 0.3
    assert (np.abs(query - near)[:, :orders].min(1) <= reach).mean() >= 0.94


def test_fewer_rows_than_asked_for(spark):
    assert search(spark, [(0, [1.0] * 8), (1, [2.0] * 8)]) == {0: [(1, 16.0)]}
    assert search(spark, [(0, [1.0] * 8)]) == {}
    assert search(spark, [(0, None)]) == {}
    assert search(spark, []) == {}


def test_hilbert_curve_visits_neighbouring_cells():
    for sides, bits in ((2, 4), (3, 3)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * sides), -1).reshape(-1, sides)
        keys = neighbours.hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()
