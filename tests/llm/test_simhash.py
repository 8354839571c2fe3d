import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from mutewire.llm import components, simhash


def plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if bin(prints[a] ^ prints[b]).count("1") <= radius and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def test_equals_brute_force(odd_docs, odd_rows):
    prints = {doc: plain_fingerprint(text, 3) for doc, text, *_ in odd_rows}
    roots = plain_components(prints, 2)
    found = [(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(odd_docs, 3, 2).collect()]
    assert Counter(found) == Counter((doc, prints[doc], roots[doc]) for doc, *_ in odd_rows)


def test_links_reach_over_tiles(spark):
    """Chains of fingerprints one or two bits apart, among many that are near none."""
    rng = np.random.default_rng(3)
    values = [int(v) for v in rng.integers(0, 2**63, 150)]
    for start in values[:6]:
        for _ in range(25):
            start ^= int(sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(1, 3))}))
            values.append(start)
    prints = {i: v for i, v in enumerate(dict.fromkeys(values))}
    roots = plain_components(prints, 2)
    signed = {i: int(np.uint64(v).astype(np.int64)) for i, v in prints.items()}
    distinct = spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long")
    links = simhash.fingerprint_links(distinct, 2, tile=2)
    named = {r.node: r.root for r in components.connected(links).collect()}
    groups = {}
    for i, v in signed.items():
        groups.setdefault(named.get(v, v), set()).add(roots[i])
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(roots.values()))


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected(links).collect()}
    assert found == {**{i: 0 for i in range(1, 201)}, 501: 500}


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs, 3, 2).count() == 0
