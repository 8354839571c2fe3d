"""Jobs that write: moderated output, compacted logs, merged tables, resumable runs.

Folder sinks are written so that running a write again gives the same
content: whole outputs are replaced, and streaming or resumable outputs are
written per batch into a folder named after the batch, replaced on retry.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from mutewire.functions.codec import encode_key, encode_message_value
from mutewire.operators.changelog import compact_log, latest_by_key, text_log
from mutewire.operators.records import decode_messages, quarantine, valid_messages
from mutewire.operators.rules import block_table, word_table
from mutewire.plans.moderation import moderate, moderate_asof
from mutewire.sources import publish
from mutewire.sources.commits import mark_commit, newest_commit
from mutewire.sources.records import Location, read_records, write_records

# Topic of the moderated messages.
MODERATED_TOPIC = "filtered-messages"

# Columns of a moderated-output folder: the record plus its source position.
SINK_COLUMNS = ["key", "value", "topic", "source_partition", "source_offset"]


def moderated_records(kept: DataFrame, topic: str = MODERATED_TOPIC) -> DataFrame:
    """Kept messages as output records keyed like their source, with source partition and offset."""
    return kept.select(
        encode_key("key").alias("key"),
        encode_message_value("author", "message", "recipient").alias("value"),
        F.lit(topic).alias("topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def write_moderated(
    kept: DataFrame,
    location: Location,
    by_key: bool = False,
    partitions: int | None = None,
    mode: str = "overwrite",
) -> None:
    """Writes kept messages as records under their original key.

    With ``by_key`` the records are placed by key and ordered by source
    offset within each key, as a keyed topic would hold them.
    """
    out = moderated_records(kept, location.topic or MODERATED_TOPIC)
    if by_key:
        n = partitions or out.sparkSession.sparkContext.defaultParallelism
        out = out.repartition(n, "key").sortWithinPartitions("key", "source_offset")
    write_records(out, location, mode=mode)


def read_moderated(spark: SparkSession, path: str) -> DataFrame:
    """Reads a moderated-output folder back as (partition, offset, key, author, message, recipient)."""
    sink = spark.read.parquet(path)
    as_records = sink.select(
        F.col("source_partition").alias("partition"),
        F.col("source_offset").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        "key",
        "value",
    )
    decoded = decode_messages(as_records, dedupe=False)
    return decoded.select("partition", "offset", "key", "author", "message", "recipient")


def write_compacted(records: DataFrame, location: Location) -> None:
    """Writes the compacted log (latest record per key, tombstones kept) as envelope records."""
    write_records(compact_log(records), location)


def rule_table_schema(key: str, value: str) -> StructType:
    """Schema of a stored rule table: key, value, offset and timestamp of the current record."""
    return StructType(
        [
            StructField(key, StringType()),
            StructField(value, StringType()),
            StructField("offset", LongType()),
            StructField("timestamp", TimestampType()),
        ]
    )


class VersionedTable:
    """A table stored as numbered versions ``path/version=N``; readers see the greatest.

    A commit writes a new version, never rewrites the one it read, and names it
    under ``path-commits`` last, so a version that was not finished is never read.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def current_version(self) -> int | None:
        """The greatest committed version, or None before the first commit.

        Read from the names of the commit marks, so no data file is opened
        however many versions exist.
        """
        return newest_commit(self.spark, self.path)

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version`` (default: the greatest); empty before the first commit."""
        version = self.current_version() if version is None else version
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/version={version}")

    def commit(self, rows: DataFrame, version: int | None = None) -> int:
        """Writes ``rows`` as ``version`` (default: the next one) and returns its number.

        Writing the same version again replaces it, so a retried commit leaves
        one copy.
        """
        version = (self.current_version() or 0) + 1 if version is None else version
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/version={version}")
        mark_commit(self.spark, self.path, version)
        return version


class RuleTable(VersionedTable):
    """A stored rule table that batches of log records are merged into.

    Deleted keys stay in the stored versions, with a null value, and are hidden when
    the table is read.  So a record older than a delete, merged late or again, revives nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, value: str):
        super().__init__(spark, path, rule_table_schema(key, value))
        self.key, self.value = key, value

    def read(self, version: int | None = None) -> DataFrame:
        """The live rows of ``version`` (default: the greatest)."""
        return super().read(version).filter(F.col(self.value).isNotNull())

    def merge(self, batch_records: DataFrame) -> int:
        """Merges a batch of raw log records and commits a new version."""
        return self.commit(merge_changes(super().read(), text_log(batch_records, dedupe=False), self.key, self.value))


def merge_changes(stored: DataFrame, log: DataFrame, key: str, value: str) -> DataFrame:
    """Merges changelog records into a stored table: insert, replace, delete.

    A key's latest record in ``log`` applies only when it is newer (greater
    offset) than the stored row, so merging the same records again changes
    nothing.  A deleted key keeps its row, with a null value.
    """
    latest = latest_by_key(log.filter(F.col("key").isNotNull())).select(
        F.col("key").alias(key),
        F.col("value").alias("_nv"),
        F.col("offset").alias("_no"),
        F.col("timestamp").alias("_nt"),
    )
    joined = stored.join(latest, key, "full")
    newer = F.col("_no").isNotNull() & (F.col("offset").isNull() | (F.col("_no") > F.col("offset")))
    return joined.select(
        key,
        F.when(newer, F.col("_nv")).otherwise(F.col(value)).alias(value),
        F.when(newer, F.col("_no")).otherwise(F.col("offset")).alias("offset"),
        F.when(newer, F.col("_nt")).otherwise(F.col("timestamp")).alias("timestamp"),
    )


OFFSETS_SCHEMA = StructType([StructField("partition", IntegerType()), StructField("offset", LongType())])


def stored_offsets(offsets: DataFrame) -> dict[int, int]:
    """The greatest offset of each topic partition; topics have a fixed, small number of partitions."""
    return dict(offsets.groupBy("partition").agg(F.max("offset")).collect())


def _reached(offsets: dict[int, int]) -> Column:
    """True for records at or before their partition's offset."""
    each = [(F.col("partition") == p) & (F.col("offset") <= o) for p, o in sorted(offsets.items())]
    return reduce(or_, each, F.lit(False))


def beyond_offsets(records: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Records past their partition's offset; all records of a partition without one.

    The offsets are literals, so files of earlier records are skipped by their statistics.
    """
    each = [(F.col("partition") == p) & (F.col("offset") > o) for p, o in sorted(offsets.items())]
    new = ~F.col("partition").isin(*offsets) if offsets else F.lit(True)
    return records.filter(reduce(or_, each, new))


def resume_moderation(
    message_records: DataFrame | Location,
    blocks: DataFrame,
    words: DataFrame,
    offsets: VersionedTable,
    sink: str,
    on_error: str = "tag",
) -> int:
    """Moderates the message records past the stored offsets and then stores new offsets.

    The records are a DataFrame or the place of a log; of a topic, only offsets that
    were not processed are fetched.  The output of a run goes to ``sink/run=<v>``, named after the offsets
    version it started from and replaced if that run is repeated, so a run
    retried from the same offsets writes nothing twice.  New offsets (the
    greatest offset seen per partition, invalid records included) are
    found first, bound what the run reads, and are
    committed only after the output is written.  Returns the offsets version
    the run started from.
    """
    start = offsets.current_version() or 0
    done = stored_offsets(offsets.read())
    if isinstance(message_records, Location):
        message_records = read_records(offsets.spark, message_records.after(done))
    todo = beyond_offsets(message_records, done)
    reached = stored_offsets(todo.select("partition", "offset"))
    kept = moderate(valid_messages(decode_messages(todo.filter(_reached(reached))), on_error), blocks, words)
    moderated_records(kept).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/run={start}")
    offsets.commit(offsets.spark.createDataFrame(sorted((done | reached).items()), OFFSETS_SCHEMA), start + 1)
    return start


def run_batch_moderation(
    spark: SparkSession,
    messages: Location,
    block_log: Location,
    word_log: Location,
    output: Location,
    quarantine_path: str | None = None,
    on_error: str = "tag",
    replay: bool = False,
) -> None:
    """The batch moderation job from record logs to the filtered-messages records.

    All three logs are read with the declared envelope schema.  With
    ``on_error="fail"`` the job fails at the first invalid message record;
    with ``"tag"`` invalid records (partition, offset, timestamp, error) are
    written to ``quarantine_path`` when given.  Rules are the final snapshot
    of both logs, or with ``replay`` the rules in force at each message's
    timestamp.  Kept messages are written to ``output`` under their original
    key with the value encoded as compact JSON.
    """
    decoded = decode_messages(read_records(spark, messages))
    if on_error == "tag" and quarantine_path:
        quarantine(decoded).write.mode("overwrite").parquet(quarantine_path)
    valid = valid_messages(decoded, on_error)
    blocks = read_records(spark, block_log)
    words = read_records(spark, word_log)
    if replay:
        kept = moderate_asof(valid, text_log(blocks, dedupe=False), text_log(words, dedupe=False))
    else:
        kept = moderate(valid, block_table(blocks), word_table(words))
    write_moderated(kept, output)


def publish_and_moderate(spark: SparkSession, outbox: DataFrame, block_lists: DataFrame, banned_words: DataFrame, root: str) -> str:
    """Publishes queued messages and rules to empty logs below ``root`` and moderates them by all those rules.

    Logs are the folders ``messages``, ``blocked-users`` and ``deprecated-words``; what
    cannot be published or decoded goes to ``rejected/<log>`` with its reason.
    A user's list is the one requested last, of equally late ones the greatest in
    byte order.  Returns the folder of the moderated records.
    """
    log = lambda name: f"{root}/{name}"
    write_records(publish.message_records(outbox), Location.files(log("messages")))
    write_records(publish.block_list_records(block_lists, "requested_at"), Location.files(log("blocked-users")))
    write_records(publish.banned_word_records(banned_words), Location.files(log("deprecated-words")))
    publish.block_list_rejections(block_lists).write.mode("overwrite").parquet(log("rejected/blocked-users"))

    text = lambda c: F.col(c).cast("string")
    latest = F.max(F.struct("requested_at", text("value").alias("blocked")))["blocked"]
    blocks = spark.read.parquet(log("blocked-users")).groupBy(text("key").alias("recipient")).agg(latest.alias("blocked"))
    words = spark.read.parquet(log("deprecated-words")).select(text("key").alias("entry"), text("value").alias("word")).distinct()
    place = [F.lit(None).cast(kind).alias(name) for name, kind in (("partition", "int"), ("offset", "bigint"), ("timestamp", "timestamp"))]
    decoded = decode_messages(spark.read.parquet(log("messages")).select("key", "value", *place), keep_value=True, dedupe=False)
    decoded.filter(F.col("error").isNotNull()).select("error", "value").write.mode("overwrite").parquet(log("rejected/messages"))
    write_moderated(moderate(valid_messages(decoded), blocks, words), Location.files(log(MODERATED_TOPIC)))
    return log(MODERATED_TOPIC)
