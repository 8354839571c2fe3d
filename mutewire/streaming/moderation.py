"""Continuous moderation and live outcome counts.

:func:`moderate_stream` reads the message log as a stream and, in every
micro-batch, reads the rule tables as stored at that moment, so rule changes
apply from the next batch without a restart.  A retried batch uses the rules of
its first attempt.  Files can hold a record twice (same partition and offset);
a stateful de-duplication removes such copies, also from a later batch.  A topic
delivers each offset once and needs no such state.

The sink is a topic or a folder.  In a folder, each batch's output goes to
``batch=<id>``, replaced when the batch is retried; a topic may hold the
records of a retried batch twice.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from mutewire.operators.records import RECORD_ID, decode_messages, quarantine, valid_messages
from mutewire.plans.moderation import classify, moderate
from mutewire.plans.writers import VersionedTable, write_moderated
from mutewire.sources.records import Location, read_records
from mutewire.streaming.rule_tables import RuleStore

# Which batch of each rule store a message batch is judged by.
RULE_VERSIONS = StructType([StructField("blocks", LongType()), StructField("words", LongType())])


def _start(writer, checkpoint: str, available_now: bool, processing_time: str, name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


class BatchModerator:
    """The per-batch step of :func:`moderate_stream`: moderate a batch against the stored rules."""

    def __init__(self, blocks: RuleStore, words: RuleStore, sink: Location, rules_path: str, quarantine_path: str | None, on_error: str, progress_path: str | None = None):
        self.blocks = blocks
        self.words = words
        self.sink = sink
        self.rules_path = rules_path
        self.quarantine_path = quarantine_path.rstrip("/") if quarantine_path else None
        self.on_error = on_error
        self.progress_path = progress_path.rstrip("/") if progress_path else None

    def _rules(self, spark: SparkSession, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The rule tables of the batch's first attempt, whose versions are stored before anything is written."""
        used = VersionedTable(spark, self.rules_path, RULE_VERSIONS)
        newest = used.current_version()
        if newest is None or newest < batch_id:
            used.commit(spark.createDataFrame([(self.blocks.version(spark), self.words.version(spark))], RULE_VERSIONS).coalesce(1), batch_id)
        versions = used.read(batch_id).first()
        return self.blocks.read(spark, versions["blocks"]), self.words.read(spark, versions["words"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = self.sink if self.sink.is_kafka else replace(self.sink, path=f"{self.sink.path.rstrip('/')}/batch={batch_id}")
        decoded = decode_messages(batch, dedupe=False).persist()
        try:
            write_moderated(moderate(valid_messages(decoded, self.on_error), *self._rules(spark, batch_id)), target)
            if self.quarantine_path:
                quarantine(decoded).write.mode("overwrite").parquet(f"{self.quarantine_path}/batch={batch_id}")
            if self.progress_path:
                reached = decoded.groupBy(F.lit(batch_id).cast("bigint").alias("batch_id"), "partition").agg(F.max("offset").alias("end_offset"))
                reached.withColumn("written_at", F.current_timestamp()).write.mode("overwrite").parquet(f"{self.progress_path}/batch={batch_id}")
        finally:
            decoded.unpersist()


def moderate_stream(
    spark: SparkSession,
    messages: Location,
    blocks: RuleStore,
    words: RuleStore,
    sink: Location,
    checkpoint: str,
    quarantine_path: str | None = None,
    on_error: str = "tag",
    available_now: bool = False,
    processing_time: str = "5 seconds",
    name: str | None = None,
    progress_path: str | None = None,
) -> StreamingQuery:
    """Starts continuous moderation of the message log into ``sink``, a topic or a folder.

    ``on_error="fail"`` stops the query at the first invalid record;
    ``"tag"`` writes invalid records to ``quarantine_path`` when given.  Each
    finished batch's last offsets and time are added below ``progress_path``
    when given, as :func:`mutewire.plans.reports.moderation_latency` reads them.
    """
    stream = distinct_stream(read_records(spark, messages, streaming=True), messages)
    step = BatchModerator(blocks, words, sink, f"{checkpoint}/rules-used", quarantine_path, on_error, progress_path)
    return _start(stream.writeStream.foreachBatch(step), checkpoint, available_now, processing_time, name)


def hourly_outcome_counts(labelled: DataFrame) -> DataFrame:
    """Per UTC hour of the record timestamp: valid, invalid, dropped, masked, unchanged counts.

    ``labelled`` holds every record with an ``outcome`` (invalid ones too).
    If the stream has a watermark, an hour closes once the watermark passes its
    end and records arriving later than its delay are dropped.
    """
    counts = labelled.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count_if(F.col("outcome") != "invalid").alias("valid"),
        F.count_if(F.col("outcome") == "invalid").alias("invalid"),
        F.count_if(F.col("outcome") == "dropped").alias("dropped"),
        F.count_if(F.col("outcome") == "masked").alias("masked"),
        F.count_if(F.col("outcome") == "unchanged").alias("unchanged"),
    )
    return counts.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "valid", "invalid", "dropped", "masked", "unchanged",
    )


def classify_stream(stream: DataFrame, blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Every record of a message stream with timestamp and outcome, against fixed rules."""
    labelled = classify(decode_messages(stream, dedupe=False), blocks, words)
    return labelled.select("partition", "offset", "timestamp", "outcome")


def distinct_stream(stream: DataFrame, messages: Location, watermark: str | None = None) -> DataFrame:
    """A message stream with each record once.

    Files can hold a record twice.  Its id is remembered for as long as the
    ``watermark`` delay, without one forever.  A topic delivers each offset once and needs no such state.
    """
    if watermark:
        stream = stream.withWatermark("timestamp", watermark)
    if messages.is_kafka:
        return stream
    return stream.dropDuplicatesWithinWatermark(RECORD_ID) if watermark else stream.dropDuplicates(RECORD_ID)


class UpdatedRows:
    """foreachBatch step that stores each batch's updated rows under ``path/batch=<id>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")


def hourly_counts_stream(
    spark: SparkSession,
    messages: Location,
    blocks: DataFrame,
    words: DataFrame,
    sink: str,
    checkpoint: str,
    watermark: str | None = None,
    available_now: bool = False,
    processing_time: str = "30 seconds",
    name: str | None = None,
) -> StreamingQuery:
    """Starts the hourly outcome counts over the message log.

    Without a watermark the query runs in update mode: every batch stores
    the hours it changed with their running totals, and late records count in
    their own hour however late they come.  With a watermark it runs in
    append mode and stores each hour once, when it closes.
    """
    stream = distinct_stream(read_records(spark, messages, streaming=True), messages, watermark)
    counts = hourly_outcome_counts(classify_stream(stream, blocks, words))
    mode = "append" if watermark else "update"
    writer = counts.writeStream.outputMode(mode).foreachBatch(UpdatedRows(sink))
    return _start(writer, checkpoint, available_now, processing_time, name)


def read_latest_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The final counts stored by :func:`hourly_counts_stream`: each hour's row from its last batch."""
    rows = spark.read.parquet(sink)
    latest = rows.groupBy("window_start").agg(F.max(F.struct("batch", *[c for c in rows.columns if c not in ("batch", "window_start")])).alias("_r"))
    return latest.select("window_start", "_r.window_end", "_r.valid", "_r.invalid", "_r.dropped", "_r.masked", "_r.unchanged")
