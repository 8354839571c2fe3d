import hashlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from mutewire.llm import exact
from mutewire.llm.fuse import FuseFilter


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=300))
def test_filter_finds_every_key(keys):
    keys = np.array(keys, np.int64)
    assert FuseFilter.build(keys).contains(keys).all()


def test_filter_finds_few_others():
    rng = np.random.default_rng(1)
    keys, others = (rng.integers(-(2**63), 2**63 - 1, 50_000) for _ in range(2))
    made = FuseFilter.build(keys)
    assert made.contains(keys).all()
    assert made.contains(others).mean() < 0.008
    assert len(made.cells) < 1.4 * len(keys)


def expected(rows):
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[text or ""].append(doc)
    return Counter((doc, max(g := groups[text or ""]), len(g), doc == max(g), hashlib.sha256((text or "").encode()).hexdigest()) for doc, text, *_ in rows)


def test_groups_equal_brute_force(odd_docs, odd_rows):
    for arrived in ("ifnull(doc_id, 0) % 2 = 0", "ifnull(doc_id, 0) < 0", "true", "false"):
        classes = exact.add_batch(exact.build_snapshot(odd_docs.where(f"not ({arrived})")), odd_docs.where(arrived))
        assert Counter(map(tuple, exact.label_copies(odd_docs, classes).collect())) == expected(odd_rows)


def test_no_documents(no_docs):
    classes = exact.add_batch(exact.build_snapshot(no_docs), no_docs)
    assert exact.label_copies(no_docs, classes).count() == 0


def test_texts_with_one_digest_stay_apart(spark, make_docs, monkeypatch):
    monkeypatch.setattr(exact.F, "sha2", lambda text, bits: F.lit("same"))
    docs = make_docs([(1, "a", None, None), (2, "b", None, None), (3, "a", None, None)])
    classes = exact.add_batch(exact.build_snapshot(docs.where("doc_id = 1")), docs.where("doc_id > 1"))
    assert sorted((r.doc_id, r.keep_id) for r in exact.label_copies(docs, classes).collect()) == [(1, 3), (2, 2), (3, 3)]


def test_screen_is_shared_when_the_batch_is_larger(odd_docs):
    snapshot = exact.build_snapshot(odd_docs)
    digests = snapshot.texts.select("digest")
    passed = exact.possible_copies(digests, snapshot, 10 * exact.KEYS_PER_FILTER)
    assert passed.count() == digests.count()
