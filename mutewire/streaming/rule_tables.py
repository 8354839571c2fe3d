"""Rule tables kept current by a stream over their changelog.

The stream reduces the log to the latest record per key with a stateful
aggregation in update mode: each micro-batch emits only the keys it changed,
with their new latest record (a null value is a delete).  The state lives in
the query's checkpoint, so a restart continues from it instead of rereading
the log.  It also knows in which batch each key's latest record arrived, so keys
that only got copies or older records are left out without a look at the table.

Each batch's changes are written to ``path/changes/batch=<id>``; a retried
batch replaces its own folder.  Because every change row carries its key's
global latest record, the current table is the latest row per key across all
change folders, deleted keys removed, and can be read by moderation jobs at
any time, also while the stream runs: a batch counts once its commit mark is
written, which is done last.

Every ``compact_every`` batches the store writes a snapshot of the latest
record per key (tombstones included) to ``path/snapshots/upto=<id>``; readers
start from the newest snapshot and read only the change folders after it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from mutewire.operators.changelog import latest_by_key, text_log
from mutewire.sources.commits import mark_commit, newest_commit
from mutewire.sources.records import Location, read_records

CHANGE_SCHEMA = StructType(
    [
        StructField("key", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("value", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("batch", LongType()),
    ]
)


RECORD_SCHEMA = StructType(CHANGE_SCHEMA.fields[:-1])


class RuleStore:
    """A stored rule table fed by :func:`maintain_table`.

    ``key_name`` and ``value_name`` name the key and value columns of the
    table as read (recipient/blocked, entry/word).
    """

    def __init__(self, path: str, key_name: str, value_name: str, compact_every: int = 50):
        self.path = path.rstrip("/")
        self.key_name = key_name
        self.value_name = value_name
        self.compact_every = compact_every

    @property
    def changes_path(self) -> str:
        return f"{self.path}/changes"

    @property
    def snapshots_path(self) -> str:
        return f"{self.path}/snapshots"

    def changes(self, spark: SparkSession) -> DataFrame:
        """All stored change rows, with the batch that wrote them; empty before the first batch."""
        try:
            return spark.read.schema(CHANGE_SCHEMA).parquet(self.changes_path)
        except AnalysisException:
            return spark.createDataFrame([], CHANGE_SCHEMA)

    def snapshot_batch(self, spark: SparkSession) -> int | None:
        """The batch the newest complete snapshot covers, or None before the first snapshot."""
        return newest_commit(spark, self.snapshots_path)

    def version(self, spark: SparkSession) -> int:
        """The newest batch that is stored completely; -1 before the first."""
        newest = newest_commit(spark, self.changes_path)
        return -1 if newest is None else newest

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest record of every key seen (deletes as null values), up to batch ``before``."""
        upto = self.snapshot_batch(spark)
        if before is not None and upto is not None and upto >= before:
            upto = None
        changes = self.changes(spark)
        if before is not None:
            changes = changes.filter(F.col("batch") < before)
        if upto is not None:
            base = spark.read.schema(RECORD_SCHEMA).parquet(f"{self.snapshots_path}/upto={upto}")
            changes = changes.filter(F.col("batch") > upto).unionByName(
                base.withColumn("batch", F.lit(upto).cast("bigint"))
            )
        return latest_by_key(changes)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The table after batch ``version`` (default: the newest): key, value, offset, timestamp of each live key."""
        version = self.version(spark) if version is None else version
        live = self.latest(spark, before=version + 1).filter(F.col("value").isNotNull())
        return live.select(
            F.col("key").alias(self.key_name), F.col("value").alias(self.value_name), "offset", "timestamp"
        )

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Writes a snapshot of the latest record per key over batches up to ``upto``."""
        snapshot = self.latest(spark, before=upto + 1).select("key", "partition", "offset", "value", "timestamp")
        snapshot.write.mode("overwrite").parquet(f"{self.snapshots_path}/upto={upto}")
        mark_commit(spark, self.snapshots_path, upto)

    def store_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Writes the keys one micro-batch changed; a retry of the batch replaces it.

        Every ``compact_every`` batches a snapshot is written.
        """
        spark = changes.sparkSession
        changes.write.mode("overwrite").parquet(f"{self.changes_path}/batch={batch_id}")
        mark_commit(spark, self.changes_path, batch_id)
        if batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(spark, batch_id)


def block_store(path: str, compact_every: int = 50) -> RuleStore:
    """A store for the block table (recipient, blocked)."""
    return RuleStore(path, "recipient", "blocked", compact_every)


def word_store(path: str, compact_every: int = 50) -> RuleStore:
    """A store for the word table (entry, word)."""
    return RuleStore(path, "entry", "word", compact_every)


def latest_changes(log_stream: DataFrame) -> DataFrame:
    """The streaming reduction: keys whose record with the greatest offset is new in this batch, with that record.

    All records of a batch share one time, the batch's own, which a retry keeps.  Of
    equal records the one that came first counts, so a copy doesn't renew a key.
    """
    now = F.unix_micros(F.current_timestamp())
    log = text_log(log_stream, dedupe=False).filter(F.col("key").isNotNull()).withColumn("arrived", -now)
    latest = F.max(F.struct("offset", "partition", "value", "timestamp", "arrived"))
    changed = log.groupBy("key").agg(latest.alias("_r")).filter(-F.col("_r.arrived") == now)
    return changed.select("key", "_r.partition", "_r.offset", "_r.value", "_r.timestamp")


def maintain_table(
    spark: SparkSession,
    location: Location,
    store: RuleStore,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str = "10 seconds",
    name: str | None = None,
) -> StreamingQuery:
    """Starts the stream that keeps ``store`` current from the log at ``location``.

    With ``available_now`` the query processes everything present and stops,
    which is how a job catches up; otherwise it runs every
    ``processing_time`` until stopped.
    """
    stream = read_records(spark, location, streaming=True)
    writer = (
        latest_changes(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(store.store_batch)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
