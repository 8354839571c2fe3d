import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mutewire.llm import trie


def plain(conversations):
    """(depth, first, parent's first, members, children, leaves, saved) of every node."""
    members = defaultdict(list)
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in below if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        rows.append((len(node), convs[0], members[node[:-1]][0] if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), sum(n not in inner for n in below), saved))
    return Counter(rows)


@pytest.mark.parametrize("block", [1, 2, 4])
def test_equals_plain_trie(spark, block):
    rng = random.Random(block)
    # Made-up chats of few different turns, so many start alike; 200 equal ones and a long one.
    say = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["hi there", "no", "", "one two three"]))
    chats = {i: [say() for _ in range(rng.randint(1, 7))] for i in range(60)} | {100 + i: [("user", "hello all of you")] * 3 for i in range(200)}
    chats[500] = [("user", f"turn {i}") for i in range(300)]
    rows = [(c, i if i else None, r or None, t or None, "x", "y") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "lost", "x", "y")], "conv_id long, turn long, role string, text string, node string, depth string").repartition(5)
    extra = spark.createDataFrame([(-3,), (7,), (None,)], "conv_id long")
    found, ends = trie.prefix_trie(turns, extra, block=block)
    told = Counter(tuple(r) for r in found.select("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved").collect())
    assert told == plain(chats | {-3: []})
    depths = dict(ends.join(found.select("node", "depth"), "node").select("conv_id", "depth").collect())
    assert depths == {c: len(t) for c, t in chats.items()} | {-3: 0}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.prefix_trie(none).nodes.count() == 0
    named = trie.prefix_trie(none, spark.createDataFrame([(4,)], "conv_id long"), cost=F.lit(1)).nodes.collect()
    assert [(r.depth, r.n_convs, r.n_leaves, r.saved) for r in named] == [(0, 1, 1, 0)]
