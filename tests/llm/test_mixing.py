import re
from collections import Counter, defaultdict

import pytest

from mutewire.llm import mixing


def plain_targets(sizes: dict) -> dict:
    """Shares by weight, the excess over three times a source's size shared again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else rest * weight[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > 3 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 10, None: 5}, {"a": 7}, {"a": 0, "b": 50, "c": 1}, {str(i): i**3 + 1 for i in range(12)}, {"a": 0}])
def test_targets_equal_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets(odd_docs, odd_rows):
    rows = mixing.mix(odd_docs).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r.doc_id, r.size, r.source) for r in rows) == Counter((d, count(t), s) for d, t, _, s in odd_rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert 0 <= r.copies <= 3
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    targets = plain_targets(sizes)
    for r in rows:
        assert (r.source_size, r.target) == (sizes[r.source], pytest.approx(targets[r.source]))
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)


def test_reruns_agree_whatever_the_partitions(odd_docs):
    first = mixing.mix(odd_docs).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, mixing.mix(odd_docs.repartition(7)).collect()))


def test_no_documents(no_docs):
    assert mixing.mix(no_docs).count() == 0
