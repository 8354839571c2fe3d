"""Writing jobs: batch moderation with a quarantine, resumable runs, versioned tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from mutewire.operators import rules
from mutewire.plans.writers import (
    OFFSETS_SCHEMA,
    RuleTable,
    VersionedTable,
    beyond_offsets,
    read_moderated,
    resume_moderation,
    rule_table_schema,
    run_batch_moderation,
)
from mutewire.sources.records import Location
from tests.helpers import at, key4, messages, records, rule_log


def write(df, path):
    df.write.mode("overwrite").parquet(path)
    return Location.files(path)


def logs(spark, scratch):
    msgs = messages(spark, [("a", "bad day", "r", 1, 1), ("spam", "x", "r", 2, 2), ("b", "fine", "s", 3, 3)])
    bad = records(spark, [(key4(0), "{oops", 0, 4, at(4))], "messages")
    return (
        write(msgs.unionByName(bad), os.path.join(scratch, "m")),
        write(rule_log(spark, [("r", "spam", 1, 0)]), os.path.join(scratch, "b")),
        write(rule_log(spark, [("w", "bad", 1, 0)]), os.path.join(scratch, "w")),
    )


def test_batch_job_tags_and_writes(spark, scratch):
    m, b, w = logs(spark, scratch)
    out = os.path.join(scratch, "out")
    q = os.path.join(scratch, "q")
    run_batch_moderation(spark, m, b, w, Location.files(out), quarantine_path=q)
    got = {r["offset"]: r["message"] for r in read_moderated(spark, out).collect()}
    assert got == {1: "* day", 3: "fine"}
    assert [(r["offset"], r["error"]) for r in spark.read.parquet(q).collect()] == [(4, "malformed")]


def test_batch_job_strict_fails(spark, scratch):
    m, b, w = logs(spark, scratch)
    with pytest.raises(PySparkException):
        run_batch_moderation(spark, m, b, w, Location.files(os.path.join(scratch, "out")), on_error="fail")


def test_resume_from_offsets(spark, scratch):
    msgs = messages(spark, [("a", "bad", "r", 1, 1), ("b", "bad", "r", 2, 2), ("c", "bad", "r", 3, 3)])
    words = rules.word_table(rule_log(spark, [("w", "bad", 1, 0)]))
    blocks = rules.block_table(rule_log(spark, [("z", "q", 1, 0)]))
    offsets = VersionedTable(spark, os.path.join(scratch, "offsets"), OFFSETS_SCHEMA)
    offsets.commit(spark.createDataFrame([(0, 1)], OFFSETS_SCHEMA))
    sink = os.path.join(scratch, "sink")
    start = resume_moderation(msgs, blocks, words, offsets, sink)
    assert sorted(r["offset"] for r in read_moderated(spark, f"{sink}/run={start}").collect()) == [2, 3]
    assert [tuple(r) for r in offsets.read().collect()] == [(0, 3)]
    # The same run repeated from the same stored offsets (as after a crash before
    # the new offsets were stored) replaces its own output instead of adding to it.
    replay = VersionedTable(spark, os.path.join(scratch, "offsets-copy"), OFFSETS_SCHEMA)
    replay.commit(spark.createDataFrame([(0, 1)], OFFSETS_SCHEMA))
    assert resume_moderation(msgs, blocks, words, replay, sink) == start
    assert read_moderated(spark, sink).groupBy("offset").count().filter(F.col("count") > 1).count() == 0
    more = messages(spark, [("a", "bad", "r", 1, 1), ("d", "bad", "r", 4, 4)])
    later = resume_moderation(more, blocks, words, offsets, sink)
    assert sorted(r["offset"] for r in read_moderated(spark, f"{sink}/run={later}").collect()) == [4]


def test_merging_again_changes_nothing(spark, scratch):
    table = RuleTable(spark, os.path.join(scratch, "t"), "recipient", "blocked")
    assert table.read().count() == 0 and table.current_version() is None
    table.merge(rule_log(spark, [("a", "x", 1, 0), ("b", "y", 2, 0)]))
    batch = rule_log(spark, [("a", None, 3, 0), ("c", "z", 4, 0)])
    table.merge(batch)
    once = sorted((r["recipient"], r["blocked"]) for r in table.read().collect())
    table.merge(batch)
    assert sorted((r["recipient"], r["blocked"]) for r in table.read().collect()) == once == [("b", "y"), ("c", "z")]
    assert table.current_version() == 3


def test_an_old_batch_revives_no_deleted_key(spark, scratch):
    table = RuleTable(spark, os.path.join(scratch, "t"), "recipient", "blocked")
    first = rule_log(spark, [("a", "x", 1, 0)])
    table.merge(first)
    table.merge(rule_log(spark, [("a", None, 2, 0)]))
    assert table.current_version() == 2 and table.read().count() == 0  # an empty version is still the newest
    table.merge(first)
    assert table.read().count() == 0
    table.merge(rule_log(spark, [("a", "again", 3, 0)]))
    assert [r["blocked"] for r in table.read().collect()] == ["again"]


def test_stored_offsets_reach_the_scan(spark, scratch):
    log = write(messages(spark, [("a", "x", "r", i, i) for i in range(5)]), os.path.join(scratch, "m"))
    rest = beyond_offsets(spark.read.parquet(log.path), {0: 2, 1: 7})
    assert sorted(r["offset"] for r in rest.collect()) == [3, 4]
    pushed = next(line for line in rest._jdf.queryExecution().executedPlan().toString().splitlines() if "PushedFilters" in line)
    assert "GreaterThan(offset,2)" in pushed.replace(" ", "") and "Join" not in pushed
    assert beyond_offsets(spark.read.parquet(log.path), {}).count() == 5
    topic = Location.kafka("broker:9092", "messages").after({0: 2, 1: 7})
    assert topic.options["startingOffsets"] == '{"messages": {"0": 3, "1": 8}}'
    assert log.after({0: 2}) == log


def test_unfinished_version_is_ignored(spark, scratch):
    table = VersionedTable(spark, os.path.join(scratch, "t"), rule_table_schema("recipient", "blocked"))
    table.commit(rules.block_table(rule_log(spark, [("a", "x", 1, 0)])))
    rules.block_table(rule_log(spark, [("b", "y", 2, 0)])).write.parquet(f"{table.path}/version=2")  # never named as committed
    assert table.current_version() == 1
    assert [r["recipient"] for r in table.read().collect()] == ["a"]
