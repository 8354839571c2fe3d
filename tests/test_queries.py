"""The jobs over whole tables, against the plain-Python statement of the same rules."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from mutewire.operators.records import decode_messages
from mutewire.plans import jobs
from mutewire.streaming import jobs as streams
from tests.helpers import normalize, rows_of
from tests.plain_model import Model, occurrences, quantile_ok, sessions, split_list, token_counts


@pytest.fixture(scope="module", params=["small", "odd"])
def case(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, Model(folder)


def by_id(df, *cols):
    return {(r["partition"], r["offset"]): tuple(normalize(r[c]) for c in cols) for r in df.collect()}


def test_decode(spark, case):
    folder, model = case
    got = by_id(jobs.decode_messages(spark, folder), "error", "key", "author", "message", "recipient")
    expected = {}
    for pid, (err, out, _, _) in model.decoded.items():
        expected[pid] = (err, None, None, None, None) if err else (None, out["key"], out["author"], out["message"], out["recipient"])
    assert got == expected


def test_validate_and_quarantine(spark, case):
    folder, model = case
    got = by_id(jobs.validate_messages(spark, folder), "error", "value")
    assert got == {pid: (e, v) for pid, (e, _, _, v) in model.decoded.items() if e}
    report = {(r["partition"], r["error"]): r["records"] for r in jobs.quarantine_report(spark, folder).collect()}
    assert report == dict(Counter((pid[0], e) for pid, (e, *_ ) in model.decoded.items() if e))


def test_encode_round_trip(spark, case):
    folder, model = case
    encoded = jobs.encode_messages(spark, folder)
    envelope = encoded.selectExpr("key", "value", "'t' AS topic", "partition", "offset", "CAST(NULL AS TIMESTAMP) AS timestamp")
    back = by_id(decode_messages(envelope), "error", "key", "author", "message", "recipient")
    assert back == {pid: (None, m["key"], m["author"], m["message"], m["recipient"]) for pid, m in model.valid.items()}
    for r in encoded.limit(50).collect():
        value = bytes(r["value"]).decode("utf-8")
        assert list(json.loads(value)) == ["author", "message", "recipient"] and ", " not in value[:2]


def test_moderate(spark, case):
    folder, model = case
    assert by_id(jobs.moderate(spark, folder), "key", "author", "message", "recipient") == model.moderate()


def test_moderate_asof(spark, case):
    folder, model = case
    expected = {}
    for pid, m in model.valid.items():
        blocked, text = model.asof(m)
        if not blocked:
            expected[pid] = (m["key"], m["author"], text, m["recipient"])
    assert by_id(jobs.moderate_asof(spark, folder), "key", "author", "message", "recipient") == expected


def test_lookup_drop_attach_find_mask(spark, case):
    folder, model = case
    looked = by_id(jobs.lookup_blocked_lists(spark, folder), "recipient", "blocked")
    assert looked == {pid: (m["recipient"], tuple(model.lists.get(m["recipient"], []))) for pid, m in model.valid.items()}
    kept = by_id(jobs.drop_blocked_messages(spark, folder), "message")
    assert kept == {pid: (m["message"],) for pid, m in model.valid.items() if not model.blocked(m)}
    attached = by_id(jobs.attach_words(spark, folder), "words")
    assert set(attached.values()) == {(tuple(model.dictionary),)} and len(attached) == len(model.valid)
    found = by_id(jobs.find_banned_words(spark, folder), "hits", "n_hits")
    for pid, m in model.valid.items():
        hits = tuple(w for w in model.dictionary if w in m["message"])
        assert found[pid] == (hits, len(hits))
    masked = by_id(jobs.mask_messages(spark, folder), "message")
    assert masked == {pid: (model.masked(m["message"]),) for pid, m in model.valid.items()}


def test_outcomes_and_summaries(spark, case):
    folder, model = case
    outcomes = by_id(jobs.moderation_outcomes(spark, folder), "outcome", "error")
    expected = {pid: ("invalid", e) if e else (model.outcome(model.valid[pid]), None) for pid, (e, *_) in model.decoded.items()}
    assert outcomes == expected
    per_recipient = defaultdict(Counter)
    per_author = defaultdict(Counter)
    for m in model.valid.values():
        o = model.outcome(m)
        per_recipient[m["recipient"]][o] += 1
        per_author[m["author"]][o] += 1
    got = {r["recipient"]: (r["received"], r["dropped"], r["masked"], r["unchanged"]) for r in jobs.recipient_summary(spark, folder).collect()}
    assert got == {k: (sum(c.values()), c["dropped"], c["masked"], c["unchanged"]) for k, c in per_recipient.items()}
    blockers = Counter(a for toks in model.lists.values() for a in set(toks))
    got = {r["author"]: (r["sent"], r["dropped"], r["masked"], r["blockers"]) for r in jobs.author_summary(spark, folder).collect()}
    assert got == {k: (sum(c.values()), c["dropped"], c["masked"], blockers.get(k, 0)) for k, c in per_author.items()}


def test_word_and_block_reports(spark, case):
    folder, model = case
    texts = [m["message"] for m in model.valid.values()]
    hits = {r["word"]: (r["messages"], r["occurrences"]) for r in jobs.banned_word_hits(spark, folder).collect()}
    assert hits == {w: (sum(w in t for t in texts), sum(occurrences(t, w) for t in texts)) for w in set(model.dictionary)}
    authors = {m["author"] for m in model.valid.values()}
    pairs = {(r, a) for r, toks in model.lists.items() for a in toks}
    assert rows_of(jobs.dead_block_entries(spark, folder)) == Counter({p: 1 for p in pairs if p[1] not in authors})
    traffic = {(r["recipient"], r["author"]): (r["messages"], normalize(r["last_at"])) for r in jobs.block_pair_traffic(spark, folder).collect()}
    for p in pairs:
        times = [m["timestamp"] for m in model.valid.values() if (m["recipient"], m["author"]) == p]
        assert traffic[p] == (len(times), normalize(max(times)) if times else None)
    assert len(traffic) == len(pairs)
    reverse = {(r["partition"], r["offset"]): (r["forward"], r["reverse"]) for r in jobs.order_sensitive_messages(spark, folder).collect()}
    for pid, m in model.valid.items():
        f, b = model.masked(m["message"]), _fold(reversed(model.dictionary), m["message"])
        assert reverse.get(pid) == ((f, b) if f != b else None)


def _fold(words, text):
    for w in words:
        text = text.replace(w, "*")
    return text


def test_history_based_reports(spark, case):
    folder, model = case
    impact = by_id(jobs.rule_change_impact(spark, folder), "snapshot_message", "asof_message")
    attempts = defaultdict(list)
    expected = {}
    for pid, m in model.valid.items():
        snap = None if model.blocked(m) else model.masked(m["message"])
        blocked, text = model.asof(m)
        if blocked:
            attempts[(m["recipient"], m["author"])].append(m["timestamp"])
        if snap != text:
            expected[pid] = (snap, text)
    assert impact == expected
    got = {(r["recipient"], r["author"]): (r["attempts"], normalize(r["first_at"]), normalize(r["last_at"])) for r in jobs.blocked_after_block(spark, folder).collect()}
    assert got == {k: (len(v), normalize(min(v)), normalize(max(v))) for k, v in attempts.items()}


def test_sessions_and_inbox(spark, case):
    folder, model = case
    kept = [m for m in model.valid.values() if not model.blocked(m)]
    by_pair = defaultdict(list)
    for m in kept:
        by_pair[(m["author"], m["recipient"])].append(m["timestamp"])
    expected = Counter()
    for (a, r), times in by_pair.items():
        for start, end, n in sessions(times):
            expected[(a, r, normalize(start), normalize(end), n)] += 1
    assert rows_of(jobs.pair_sessions(spark, folder)) == expected
    inbox = defaultdict(list)
    for pid, m in model.valid.items():
        if not model.blocked(m):
            inbox[m["recipient"]].append((m["timestamp"], pid[0], pid[1], m))
    expected = Counter()
    for r, items in inbox.items():
        items.sort(key=lambda x: (x[0], x[1], x[2]), reverse=True)
        for rank, (ts, p, o, m) in enumerate(items[:20], 1):
            expected[(r, rank, p, o, m["author"], model.masked(m["message"]), normalize(ts))] += 1
    assert rows_of(jobs.recipient_inbox_latest(spark, folder)) == expected


def test_estimates_within_bounds(spark, case):
    folder, model = case
    authors = defaultdict(set)
    for m in model.valid.values():
        authors[m["recipient"]].add(m["author"])
    got = {r["recipient"]: r["authors_estimate"] for r in jobs.approx_distinct_authors(spark, folder).collect()}
    assert set(got) == set(authors)
    assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in authors.items())
    counts = token_counts(m["message"] for m in model.valid.values())
    n = sum(counts.values())
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[99] if len(ranked) >= 100 else 0
    top = {r["token"]: r["count_estimate"] for r in jobs.approx_top_tokens(spark, folder).collect()}
    assert len(top) <= 100
    assert all(t in top for t, c in counts.items() if c > c100 + 0.002 * n)
    assert all(counts[t] >= c100 - 0.002 * n and abs(c - counts[t]) <= 0.001 * n for t, c in top.items())
    lengths = defaultdict(list)
    for m in model.valid.values():
        lengths[model.outcome(m)].append(len(m["message"]))
    for r in jobs.message_length_quantiles(spark, folder).collect():
        values = sorted(lengths[r["outcome"]])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert quantile_ok(values, q, r[col]), (r["outcome"], col)
    masked = {pid: (m["message"], model.masked(m["message"])) for pid, m in model.valid.items() if model.outcome(m) == "masked"}
    sample = by_id(jobs.review_sample(spark, folder), "original", "masked")
    assert all(masked[pid] == v for pid, v in sample.items())
    n = len(masked)
    assert abs(len(sample) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_streaming_jobs_equal_batch(spark, case):
    folder, model = case
    expected = model.moderate()
    for job in (streams.moderate_stream, streams.moderation_app):
        assert by_id(job(spark, folder), "key", "author", "message", "recipient") == expected
    live = by_id(streams.moderate_stream_live(spark, folder), "key")
    assert set(live) <= set(model.valid)
    blocks = {r["recipient"]: r["blocked"] for r in streams.maintain_block_table(spark, folder).collect()}
    assert blocks == model.blocks
    words = {r["entry"]: r["word"] for r in streams.maintain_word_table(spark, folder).collect()}
    assert words == model.word_entries


def test_written_records(spark, case):
    folder, model = case
    written = jobs.write_moderated(spark, folder).collect()
    assert {r["topic"] for r in written} <= {"filtered-messages"}
    decoded = Counter()
    for r in written:
        v = json.loads(bytes(r["value"]))
        key = None if r["key"] is None else int.from_bytes(bytes(r["key"]), "big", signed=True)
        decoded[(key, v["author"], v["message"], v["recipient"])] += 1
    assert decoded == Counter(model.moderate().values())
    outbox = [r for r in _rows(folder, "outbox")]
    published = jobs.publish_messages(spark, folder).collect()
    assert len(published) == len(outbox)
    got = Counter((None if r["key"] is None else int.from_bytes(bytes(r["key"]), "big", signed=True),) + tuple(json.loads(bytes(r["value"])).values()) for r in published)
    assert got == Counter((r["key"], r["author"], r["message"], r["recipient"]) for r in outbox)


def _rows(folder, name):
    from tests.plain_model import load

    return load(folder, name)


def test_split_model_agrees_with_tables(spark, case):
    folder, model = case
    got = Counter((r["recipient"], r["position"], r["author"]) for r in jobs.expand_block_lists(spark, folder).collect())
    assert got == Counter((rcp, i, a) for rcp, v in model.blocks.items() for i, a in enumerate(split_list(v), 1))


def test_small_numbers_of_authors_are_counted_exactly(spark):
    from mutewire.plans.reports import distinct_authors

    rows = [(f"r{r}", f"author {r}.{a % (3 + r % 17)}") for r in range(3000) for a in range(25)]
    found = {r.recipient: r.authors_estimate for r in distinct_authors(spark.createDataFrame(rows, "recipient string, author string")).collect()}
    assert found == {f"r{r}": 3 + r % 17 for r in range(3000)}
