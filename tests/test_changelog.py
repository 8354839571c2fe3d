"""Changelogs: latest value per key, compaction, change feeds, history and running maxima."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mutewire.operators import changelog as cl
from mutewire.operators import rules
from mutewire.plans import reports
from mutewire.plans.writers import merge_changes
from tests.helpers import at, records, rule_log


def test_latest_with_deletes_and_revival(spark):
    log = rule_log(spark, [("k", "a", 1, 0), ("k", None, 2, 1), ("j", "x", 3, 2), ("j", None, 4, 3), ("j", "y", 5, 4)])
    got = {r["entry"]: r["word"] for r in rules.word_table(log).collect()}
    assert got == {"j": "y"}


def test_latest_uses_offset_not_timestamp(spark):
    # The later offset wins even though it is stamped earlier.
    log = rule_log(spark, [("k", "old", 1, 50), ("k", "new", 2, 10)])
    assert rules.word_table(log).first()["word"] == "new"


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.sampled_from(["x", "y", ""]))), min_size=1, max_size=12), st.randoms())
def test_table_ignores_row_order(spark, updates, rnd):
    entries = [(k, v, i, i) for i, (k, v) in enumerate(updates)]
    shuffled = entries[:]
    rnd.shuffle(shuffled)
    a = sorted(map(tuple, rules.word_table(rule_log(spark, entries)).collect()))
    b = sorted(map(tuple, rules.word_table(rule_log(spark, shuffled + shuffled[:2])).collect()))
    expected = {}
    for k, v, _, _ in entries:
        expected[k] = v
    assert a == b
    assert {r[0]: r[1] for r in a} == {k: v for k, v in expected.items() if v is not None}


def test_compaction_replays_to_same_table(spark):
    entries = [("k", "a", 1, 0), ("k", "b", 2, 0), ("d", "z", 3, 0), ("d", None, 4, 0), (None, "q", 5, 0)]
    log = rule_log(spark, entries)
    compacted = cl.compact_log(log)
    assert compacted.count() == 2
    assert sorted(map(tuple, rules.word_table(compacted).collect())) == sorted(map(tuple, rules.word_table(log).collect()))
    got = {bytes(r["key"]): (bytes(r["value"]) if r["value"] is not None else None) for r in compacted.collect()}
    assert got == {b"k": b"b", b"d": None}


def test_change_feed(spark):
    entries = [("k", "a", 1, 0), ("k", "a", 2, 0), ("k", "b", 3, 0), ("k", None, 4, 0), ("k", None, 5, 0), ("k", "b", 6, 0), ("g", None, 7, 0)]
    log = cl.text_log(rule_log(spark, entries + entries[:1]), dedupe=False)
    feed = sorted((r["offset"], r["old_value"], r["new_value"], r["change"]) for r in cl.change_feed(log, "recipient", "old_value", "new_value").collect())
    assert feed == [(1, None, "a", "insert"), (3, "a", "b", "update"), (4, "b", None, "delete"), (6, None, "b", "insert")]


def test_history_and_daily_activity(spark):
    entries = [("k", "a", 1, 0), ("k", None, 2, 60 * 24), ("k", "a", 3, 60 * 25), ("j", "x", 4, 0)]
    log = cl.text_log(rule_log(spark, entries), dedupe=False)
    live = rules.word_table(rule_log(spark, entries))
    hist = {r["entry"]: (r["updates"], r["deletes"], r["distinct_words"], r["live"]) for r in cl.log_history(log, "entry", live, True).collect()}
    assert hist == {"k": (2, 1, 1, True), "j": (1, 0, 1, True)}
    days = sorted((str(r["day"]), r["sets"], r["deletes"], r["keys"]) for r in cl.daily_activity(log, "words").collect())
    assert days == [("2026-03-02", 2, 0, 2), ("2026-03-03", 1, 1, 1)]


def test_table_at(spark):
    entries = [("k", "a", 1, 0), ("k", "b", 2, 100), ("j", "x", 3, 100)]
    log = cl.text_log(rule_log(spark, entries), dedupe=False)
    got = {r["entry"]: r["word"] for r in cl.table_at(log, at(50).strftime("%Y-%m-%d %H:%M:%S+00:00"), "entry", "word").collect()}
    assert got == {"k": "a"}


def test_late_and_retry_reports(spark):
    rows = [(b"k", b"v", 0, 1, at(10)), (b"k", b"v", 0, 2, at(5)), (b"k", b"v", 0, 2, at(5)), (b"k", b"v", 0, 3, at(5)), (None, b"w", 1, 1, at(0))]
    recs = records(spark, rows)
    late = sorted((r["offset"], r["lag_us"]) for r in reports.late_records(recs).collect())
    assert late == [(2, 5 * 60 * 10**6), (3, 5 * 60 * 10**6)]
    dup = [tuple(r) for r in reports.retry_duplicates(recs).collect()]
    assert dup == [(0, 2, 3, 2)]
    prog = sorted(tuple(r)[1:4] for r in reports.partition_progress(recs).collect())
    assert prog == [(0, 3, 1), (1, 1, 1)]


def test_merge_is_idempotent(spark):
    stored = spark.createDataFrame([("a", "x", 1, None), ("b", "y", 2, None)], "recipient string, blocked string, offset long, timestamp timestamp")
    batch = cl.text_log(rule_log(spark, [("a", None, 5, 0), ("c", "z", 6, 0), ("b", "old", 1, 0)]), dedupe=False)
    once = merge_changes(stored, batch, "recipient", "blocked")
    twice = merge_changes(once, batch, "recipient", "blocked")
    expected = {("a", None), ("b", "y"), ("c", "z")}
    assert {(r["recipient"], r["blocked"]) for r in once.collect()} == expected
    assert {(r["recipient"], r["blocked"]) for r in twice.collect()} == expected
