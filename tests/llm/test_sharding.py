from collections import Counter, defaultdict

from mutewire.llm import sharding


def check(docs, rows, shards, slack, **options):
    found = sharding.shard(docs, shards, **options).collect()
    size = lambda text: len((text or "").encode()) + 8
    assert Counter((r.doc_id, r.text, r.size) for r in found) == Counter((d, t, size(t)) for d, t, *_ in rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    share = sum(sizes.values()) / shards
    assert all(abs(sizes[s] - share) <= slack * share + max(size(t) for _, t, *_ in rows) for s in range(shards))
    return found


def test_odd_rows(odd_docs, odd_rows):
    check(odd_docs, odd_rows, 5, 0.02)


def test_large_group_of_copies_is_parted(make_docs):
    rows = [(i, "same text" if i % 3 else f"text {i}", None, None) for i in range(900)]
    found = check(make_docs(rows), rows, 6, 0.02)
    assert len({r.shard for r in found if r.text == "same text"}) > 2


def test_small_groups_stay_together(make_docs):
    rows = [(i, f"text {i // 2}", None, None) for i in range(4000)]
    shards = defaultdict(set)
    for r in check(make_docs(rows), rows, 4, 0.02):
        shards[r.text].add(r.shard)
    assert all(len(s) == 1 for s in shards.values())


def test_a_shard_of_several_tasks(make_docs):
    rows = [(i, f"text {i}", None, None) for i in range(2000)]
    check(make_docs(rows), rows, 3, 0.02, task_bytes=2000)


def test_no_documents(no_docs):
    assert sharding.shard(no_docs, 4).count() == 0
