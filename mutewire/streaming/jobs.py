"""Streaming jobs over a folder of input tables, run to the end of the logs.

Each function starts its queries with the available-now trigger in a fresh
folder below the session's checkpoint folder, waits for them, and returns
what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mutewire.plans.inputs import Inputs
from mutewire.plans.writers import read_moderated
from mutewire.scratch import fresh_path
from mutewire.sources.records import log_location
from mutewire.streaming.app import ModerationApp
from mutewire.streaming.moderation import hourly_counts_stream, moderate_stream as start_moderation, read_latest_counts
from mutewire.streaming.rule_tables import block_store, maintain_table, word_store


def _app(spark: SparkSession, folder: str, name: str) -> ModerationApp:
    return ModerationApp(
        spark,
        log_location(folder, "message_records"),
        log_location(folder, "block_records"),
        log_location(folder, "word_records"),
        fresh_path(spark, name),
    )


def maintain_block_table(spark: SparkSession, folder: str) -> DataFrame:
    """The block table as stored by its stream after the whole block log."""
    root = fresh_path(spark, "block-table")
    store = block_store(f"{root}/table")
    maintain_table(spark, log_location(folder, "block_records"), store, f"{root}/checkpoint").awaitTermination()
    return store.read(spark)


def maintain_word_table(spark: SparkSession, folder: str) -> DataFrame:
    """The word table as stored by its stream after the whole word log."""
    root = fresh_path(spark, "word-table")
    store = word_store(f"{root}/table")
    maintain_table(spark, log_location(folder, "word_records"), store, f"{root}/checkpoint").awaitTermination()
    return store.read(spark)


def moderate_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous moderation run to the end of the message log, read back from its sink."""
    app = _app(spark, folder, "moderate-stream")
    app.catch_up()
    query = start_moderation(
        spark, app.messages, app.blocks, app.words, app.sink, f"{app.root}/checkpoints/messages",
        quarantine_path=app.quarantine_path, available_now=True,
    )
    query.awaitTermination()
    return read_moderated(spark, app.sink.path)


def moderate_stream_live(spark: SparkSession, folder: str) -> DataFrame:
    """Moderation running at the same time as both rule streams; each batch uses the rules stored then."""
    app = _app(spark, folder, "moderate-stream-live")
    rules = app._rule_queries(available_now=True)
    query = start_moderation(
        spark, app.messages, app.blocks, app.words, app.sink, f"{app.root}/checkpoints/messages",
        quarantine_path=app.quarantine_path, available_now=True,
    )
    for q in [*rules, query]:
        q.awaitTermination()
    return read_moderated(spark, app.sink.path)


def moderation_app(spark: SparkSession, folder: str) -> DataFrame:
    """The service started on the logs and run until it has processed them."""
    app = _app(spark, folder, "moderation-app")
    app.start(continuous=False)
    return app.output()


def moderate_stream_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The records that the service writes to its output topic: kept, masked messages under their own keys."""
    app = _app(spark, folder, "moderate-to-topic")
    app.start(continuous=False)
    return spark.read.parquet(app.sink.path).select("key", "value", "topic")


def _hourly(spark: SparkSession, folder: str, watermark: str | None, name: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    root = fresh_path(spark, name)
    query = hourly_counts_stream(
        spark, log_location(folder, "message_records"), inputs.blocks(), inputs.words(),
        f"{root}/counts", f"{root}/checkpoint", watermark=watermark, available_now=True,
    )
    query.awaitTermination()
    return read_latest_counts(spark, f"{root}/counts")


def hourly_moderation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly outcome counts by record timestamp, late records counted in their own hour."""
    return _hourly(spark, folder, None, "hourly-counts")


def hourly_counts_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly outcome counts with a two-hour lateness bound; later records are dropped."""
    return _hourly(spark, folder, "2 hours", "hourly-counts-watermarked")
