"""Streaming: rule tables kept current across restarts, continuous moderation, hourly counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mutewire.operators import changelog as cl
from mutewire.operators import records as R
from mutewire.operators import rules
from mutewire.plans import jobs, moderation, reports
from mutewire.plans.inputs import Inputs
from mutewire.plans.writers import read_moderated
from mutewire.sources.records import Location, log_location, read_records
from mutewire.streaming import jobs as streams
from mutewire.streaming.app import ModerationApp
from mutewire.streaming.moderation import BatchModerator, hourly_counts_stream, moderate_stream, read_latest_counts
from mutewire.streaming.rule_tables import block_store, maintain_table, word_store
from tests.helpers import at, key4, messages, records, rows_of, rule_log


def append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_rule_table_survives_restart(spark, scratch):
    logs = os.path.join(scratch, "log")
    store = block_store(os.path.join(scratch, "table"))
    ckpt = os.path.join(scratch, "ckpt")
    first = rule_log(spark, [("r", "a", 1, 0), ("s", "b", 2, 0), (None, "x", 3, 0), ("t", "c", 4, 0)])
    second = rule_log(spark, [("r", None, 5, 1), ("s", "b;c", 6, 1), ("t", "c", 4, 0), ("u", "", 7, 1)])
    append(first, logs)
    maintain_table(spark, Location.files(logs), store, ckpt).awaitTermination()
    assert rows_of(store.read(spark), ["recipient", "blocked"]) == rows_of(rules.block_table(first), ["recipient", "blocked"])
    append(second, logs)
    maintain_table(spark, Location.files(logs), store, ckpt).awaitTermination()
    expected = rules.block_table(first.unionByName(second))
    assert rows_of(store.read(spark)) == rows_of(expected)
    changed = store.changes(spark).filter(F.col("batch") == 1).select("key").collect()
    assert sorted(r["key"] for r in changed) == ["r", "s", "u"]


def test_stream_moderation_restart_and_copies(spark, scratch):
    logs = {n: os.path.join(scratch, n) for n in ("messages", "blocks", "words")}
    blocks = block_store(os.path.join(scratch, "tables", "blocks"))
    words = word_store(os.path.join(scratch, "tables", "words"))
    append(rule_log(spark, [("r", "spam", 1, 0)]), logs["blocks"])
    append(rule_log(spark, [("w1", "bad", 1, 0)]), logs["words"])
    maintain_table(spark, Location.files(logs["blocks"]), blocks, os.path.join(scratch, "c1")).awaitTermination()
    maintain_table(spark, Location.files(logs["words"]), words, os.path.join(scratch, "c2")).awaitTermination()
    batch1 = messages(spark, [("a", "bad day", "r", 1, 1), ("spam", "buy", "r", 2, 2), ("b", "ok", "r", 3, 3)])
    batch2 = messages(spark, [("c", "so bad", "s", 4, 4)]).unionByName(batch1.filter(F.col("offset") == 1))
    sink = os.path.join(scratch, "sink")
    ckpt = os.path.join(scratch, "cm")
    append(batch1, logs["messages"])
    moderate_stream(spark, Location.files(logs["messages"]), blocks, words, Location.files(sink), ckpt, available_now=True).awaitTermination()
    append(batch2, logs["messages"])
    moderate_stream(spark, Location.files(logs["messages"]), blocks, words, Location.files(sink), ckpt, available_now=True).awaitTermination()
    got = rows_of(read_moderated(spark, sink), ["offset", "author", "message"])
    assert got == rows_of(spark.createDataFrame([(1, "a", "* day"), (3, "b", "ok"), (4, "c", "so *")], "offset long, author string, message string"))


def test_finished_batches_are_logged(spark, scratch):
    stores = block_store(os.path.join(scratch, "b")), word_store(os.path.join(scratch, "w"))
    progress = os.path.join(scratch, "progress")
    step = BatchModerator(*stores, Location.files(os.path.join(scratch, "sink")), os.path.join(scratch, "rules"), None, "tag", progress)
    step(messages(spark, [("a", "hi", "r", 1, 1), ("b", "yo", "r", 4, 2)]), 0)
    step(messages(spark, [("a", "hi", "r", 7, 1)]), 1)
    step(messages(spark, [("a", "hi", "r", 7, 1)]), 1)
    log = spark.read.parquet(progress)
    assert sorted((r.batch_id, r.partition, r.end_offset) for r in log.collect()) == [(0, 0, 4), (1, 0, 7)]
    assert log.where("written_at is null").count() == 0


def test_retried_batch_leaves_sink_unchanged(spark, scratch):
    blocks = block_store(os.path.join(scratch, "b"))
    words = word_store(os.path.join(scratch, "w"))
    sink = os.path.join(scratch, "sink")
    step = BatchModerator(blocks, words, Location.files(sink), os.path.join(scratch, "rules"), None, "tag")
    batch = messages(spark, [("a", "hi", "r", 1, 1), ("b", "yo", "r", 2, 2)])
    step(batch, 0)
    first = rows_of(read_moderated(spark, sink))
    step(batch, 0)
    assert rows_of(read_moderated(spark, sink)) == first
    assert sum(first.values()) == 2


def test_retried_batch_keeps_its_rules(spark, scratch):
    wlog, sink = os.path.join(scratch, "wlog"), os.path.join(scratch, "sink")
    words = word_store(os.path.join(scratch, "w"))
    step = BatchModerator(block_store(os.path.join(scratch, "b")), words, Location.files(sink), os.path.join(scratch, "rules"), None, "tag")
    batch = messages(spark, [("a", "bad", "r", 1, 1)])
    step(batch, 0)
    append(rule_log(spark, [("w1", "bad", 1, 0)]), wlog)
    maintain_table(spark, Location.files(wlog), words, os.path.join(scratch, "ck")).awaitTermination()
    step(batch, 0)
    assert [r["message"] for r in read_moderated(spark, sink).collect()] == ["bad"]


def test_unfinished_rule_batch_is_not_read(spark, scratch):
    words = word_store(os.path.join(scratch, "w"))
    rows = cl.text_log(rule_log(spark, [("w1", "bad", 1, 0)]), dedupe=False)
    rows.select("key", "partition", "offset", "value", "timestamp").write.parquet(f"{words.changes_path}/batch=0")
    assert words.read(spark).count() == 0


def test_rule_updates_apply_from_next_batch(spark, scratch):
    wlog = os.path.join(scratch, "wlog")
    blocks = block_store(os.path.join(scratch, "b"))
    words = word_store(os.path.join(scratch, "w"))
    sink = os.path.join(scratch, "sink")
    step = BatchModerator(blocks, words, Location.files(sink), os.path.join(scratch, "rules"), None, "tag")
    step(messages(spark, [("a", "bad", "r", 1, 1)]), 0)
    append(rule_log(spark, [("w1", "bad", 1, 0)]), wlog)
    maintain_table(spark, Location.files(wlog), words, os.path.join(scratch, "ck")).awaitTermination()
    step(messages(spark, [("a", "bad", "r", 2, 2)]), 1)
    got = {r["offset"]: r["message"] for r in read_moderated(spark, sink).collect()}
    assert got == {1: "bad", 2: "*"}


def test_hourly_counts_equal_batch(spark, small_dir, scratch):
    inputs = Inputs(spark, small_dir)
    folder = Location.files(small_dir, pathGlobFilter="message_records.parquet")
    sink = os.path.join(scratch, "counts")
    hourly_counts_stream(spark, folder, inputs.blocks(), inputs.words(), sink, os.path.join(scratch, "ck"), available_now=True).awaitTermination()
    streamed = rows_of(read_latest_counts(spark, sink))
    labelled = moderation.classify(inputs.decoded(), inputs.blocks(), inputs.words())
    labelled = reports.outcomes(labelled).join(inputs.decoded().select("partition", "offset", "timestamp"), ["partition", "offset"])
    batch = labelled.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count_if(F.col("outcome") != "invalid").alias("valid"),
        F.count_if(F.col("outcome") == "invalid").alias("invalid"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped"),
        F.count_if(F.col("outcome") == "masked").alias("masked"),
        F.count_if(F.col("outcome") == "unchanged").alias("unchanged"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "valid", "invalid", "dropped", "masked", "unchanged")
    assert streamed == rows_of(batch)


def test_snapshots_keep_the_table(spark, scratch):
    logs = os.path.join(scratch, "log")
    store = block_store(os.path.join(scratch, "table"), compact_every=2)
    ckpt = os.path.join(scratch, "ckpt")
    steps = [
        [("r", "a", 1, 0), ("s", "b", 2, 0)],
        [("r", None, 3, 1), ("t", "c", 4, 1)],
        [("s", "b;x", 5, 2), ("s", "b;x", 5, 2)],
        [("r", "z", 6, 3), ("t", None, 7, 3)],
        [("u", "", 8, 4)],
    ]
    seen = []
    for step in steps:
        seen += step
        append(rule_log(spark, step), logs)
        maintain_table(spark, Location.files(logs), store, ckpt).awaitTermination()
        assert rows_of(store.read(spark)) == rows_of(rules.block_table(rule_log(spark, seen)))
    assert store.snapshot_batch(spark) == 4
    assert store.changes(spark).filter(F.col("batch") == 2).count() == 1


def test_watermark_drops_records_later_than_the_bound(spark, scratch):
    logs = os.path.join(scratch, "m")
    empty_rules = spark.createDataFrame([], "recipient string, blocked string, offset long, timestamp timestamp")
    no_words = spark.createDataFrame([], "entry string, word string, offset long, timestamp timestamp")
    sink = os.path.join(scratch, "counts")
    ckpt = os.path.join(scratch, "ck")

    def run():
        hourly_counts_stream(
            spark, Location.files(logs), empty_rules, no_words, sink, ckpt, watermark="2 hours", available_now=True
        ).awaitTermination()

    append(messages(spark, [("a", "x", "r", 1, 10), ("a", "x", "r", 2, 70), ("a", "x", "r", 3, 310)]), logs)
    run()
    # Stamped in hour 0, arriving after the watermark passed 3:10: dropped.  Hour 4 is still open.
    append(messages(spark, [("b", "y", "r", 4, 20), ("b", "y", "r", 5, 250)]), logs)
    run()
    got = sorted((str(r["window_start"]), r["valid"]) for r in spark.read.parquet(sink).collect())
    assert got == [("2026-03-02 00:00:00", 1), ("2026-03-02 01:00:00", 1)]


def test_strict_stream_stops_at_invalid_record(spark, scratch):
    from pyspark.errors import StreamingQueryException

    logs = os.path.join(scratch, "m")
    bad = records(spark, [(key4(0), "{broken", 0, 9, at(1))], "messages")
    append(messages(spark, [("a", "hi", "r", 1, 1)]).unionByName(bad), logs)
    query = moderate_stream(
        spark, Location.files(logs), block_store(os.path.join(scratch, "b")), word_store(os.path.join(scratch, "w")),
        Location.files(os.path.join(scratch, "sink")), os.path.join(scratch, "ck"), on_error="fail", available_now=True,
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_app_does_not_moderate_when_a_rule_job_fails(spark, scratch):
    from pyspark.errors import StreamingQueryException

    from mutewire.streaming.app import ModerationApp

    folders = {n: os.path.join(scratch, n) for n in ("m", "b", "w")}
    append(messages(spark, [("a", "hi", "r", 1, 1)]), folders["m"])
    append(rule_log(spark, [("w", "bad", 1, 0)]), folders["w"])
    os.makedirs(folders["b"])
    # Made up for the test: a file in the block-list log that is not Parquet.
    with open(os.path.join(folders["b"], "part-0.parquet"), "w") as handle:
        handle.write("not parquet")
    app = ModerationApp(spark, *(Location.files(folders[n]) for n in ("m", "b", "w")), os.path.join(scratch, "app"))
    with pytest.raises(StreamingQueryException):
        app.start(continuous=False)
    assert not os.path.exists(app.sink.path)


def test_app_stops_everything_when_a_job_fails_later(spark, scratch):
    from pyspark.errors import StreamingQueryException

    from mutewire.streaming.app import ModerationApp

    folders = {n: os.path.join(scratch, n) for n in ("m", "b", "w")}
    append(messages(spark, [("a", "hi", "r", 1, 1)]), folders["m"])
    append(rule_log(spark, [("r", "x", 1, 0)]), folders["b"])
    append(rule_log(spark, [("w", "bad", 1, 0)]), folders["w"])
    app = ModerationApp(
        spark, *(Location.files(folders[n]) for n in ("m", "b", "w")), os.path.join(scratch, "app"), processing_time="1 second"
    )
    app.start()
    queries = list(app.queries)
    try:
        assert len(queries) == 3
        app.await_termination(timeout=1)
        # Made up for the test: a file in the word log that is not Parquet.
        with open(os.path.join(folders["w"], "part-9.parquet"), "w") as handle:
            handle.write("not parquet")
        with pytest.raises(StreamingQueryException):
            app.await_termination(timeout=60)
        assert not any(q.isActive for q in queries) and app.queries == []
    finally:
        for query in queries:
            query.stop()


def test_output_topic_holds_each_message_once_after_a_restart(spark, small_dir, scratch):
    logs = [log_location(small_dir, name) for name in ("message_records", "block_records", "word_records")]
    for _ in range(2):
        app = ModerationApp(spark, *logs, scratch)
        app.start(continuous=False)
        assert rows_of(spark.read.parquet(app.sink.path), ["key", "value", "topic"]) == rows_of(jobs.write_moderated(spark, small_dir))


@pytest.fixture()
def several_files(spark, scratch) -> str:
    """A folder of logs that are folders of two files each; the messages are made up for the test."""
    chat = messages(spark, [("a", "bad day", "r", 1, 10), ("spam", "buy", "r", 2, 70), ("b", "ok", "s", 3, 310)])
    blocks = rule_log(spark, [("r", "x", 1, 0), ("r", "spam", 2, 1)])
    words = rule_log(spark, [("w1", "bad", 1, 0), ("w2", "ugly", 2, 1)])
    for name, log in (("message_records", chat), ("block_records", blocks), ("word_records", words)):
        append(log.filter("offset < 2"), f"{scratch}/{name}.parquet")
        append(log.filter("offset >= 2"), f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("name, rows", [("message_records", 3), ("block_records", 2), ("word_records", 2)])
def test_log_in_several_files_is_read_whole(spark, several_files, name, rows):
    assert read_records(spark, log_location(several_files, name)).count() == rows


def test_watermarked_counts_of_logs_in_several_files(spark, several_files):
    got = rows_of(streams.hourly_counts_watermarked(spark, several_files).selectExpr("hour(window_start)", "valid", "dropped", "masked"))
    assert got == {(0, 1, 0, 1): 1, (1, 1, 1, 0): 1}  # the last hour is still open


def test_hourly_counts_of_logs_in_several_files(spark, several_files):
    got = rows_of(streams.hourly_moderation_counts(spark, several_files).selectExpr("hour(window_start)", "valid", "dropped", "masked"))
    assert got == {(0, 1, 0, 1): 1, (1, 1, 1, 0): 1, (5, 1, 0, 0): 1}


def test_stream_moderates_logs_in_several_files(spark, several_files):
    got = rows_of(streams.moderate_stream(spark, several_files), ["offset", "author", "message"])
    assert got == {(1, "a", "* day"): 1, (3, "b", "ok"): 1}


def test_live_stream_moderates_logs_in_several_files(spark, several_files):
    got = rows_of(streams.moderate_stream_live(spark, several_files), ["offset", "author"])
    got.pop((2, "spam"), None)  # delivered if its batch came before the block
    assert got == {(1, "a"): 1, (3, "b"): 1}


def test_output_topic_of_logs_in_several_files(spark, several_files):
    got = rows_of(streams.moderate_stream_to_topic(spark, several_files))
    assert got == rows_of(jobs.write_moderated(spark, several_files).select("key", "value", "topic"))
    assert sum(got.values()) == 2


def test_app_moderates_logs_in_several_files(spark, several_files):
    got = rows_of(streams.moderation_app(spark, several_files), ["offset", "author", "message"])
    assert got == {(1, "a", "* day"): 1, (3, "b", "ok"): 1}
