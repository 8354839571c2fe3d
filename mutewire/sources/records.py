"""Record logs as DataFrames.

A log is read as rows of Spark's Kafka envelope: ``key`` and ``value`` bytes,
``topic``, ``partition``, ``offset`` and ``timestamp``.  The same schema is
declared for envelope Parquet dumps, so the schema is never inferred and a
folder of dumps and a live topic feed the same operators.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]

# Producer settings for publishing: wait for all in-sync replicas, retry three times.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}

# How logs are read unless a location says otherwise; the limits bound a stream's micro-batch.
READER_OPTIONS = {
    "kafka": {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "50000000"},
    "batch": {"startingOffsets": "earliest"},
    "files": {"maxFilesPerTrigger": "200"},
}


@dataclass(frozen=True)
class Location:
    """Where a log lives: a Kafka topic or a folder of files of a given format.

    ``options`` are passed to the reader or writer unchanged; for Kafka they
    carry ``kafka.*`` client settings.
    """

    format: str
    path: str | None = None
    topic: str | None = None
    options: dict = field(default_factory=dict)

    @classmethod
    def files(cls, path: str, format: str = "parquet", **options: str) -> "Location":
        return cls(format=format, path=path, options=dict(options))

    @classmethod
    def kafka(cls, bootstrap_servers: str, topic: str, **options: str) -> "Location":
        opts = {"kafka.bootstrap.servers": bootstrap_servers, **options}
        return cls(format="kafka", topic=topic, options=opts)

    def after(self, offsets: dict[int, int]) -> "Location":
        """The same log without what lies up to these offsets of a topic; a folder stays whole.

        ``offsets`` have to name every partition of the topic, or none.
        """
        if not self.is_kafka or not offsets:
            return self
        starts = json.dumps({self.topic: {str(p): o + 1 for p, o in sorted(offsets.items())}})
        return replace(self, options={**self.options, "startingOffsets": starts})

    @property
    def is_kafka(self) -> bool:
        return self.format == "kafka"


def read_records(spark: SparkSession, location: Location, streaming: bool = False) -> DataFrame:
    """Reads a log as envelope rows, from its earliest record.

    Files are read with the declared envelope schema.  A Kafka topic is
    subscribed from the earliest offset; its extra columns are dropped.
    """
    if location.is_kafka:
        reader = spark.readStream if streaming else spark.read
        df = (
            reader.format("kafka")
            .options(**{**READER_OPTIONS["kafka" if streaming else "batch"], **location.options})
            .option("subscribe", location.topic)
            .load()
        )
        return df.select(*ENVELOPE_COLUMNS)
    reader = spark.readStream if streaming else spark.read
    options = {**READER_OPTIONS["files"], **location.options} if streaming else location.options
    return reader.format(location.format).schema(ENVELOPE_SCHEMA).options(**options).load(location.path)


def write_records(
    records: DataFrame,
    location: Location,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Writes rows with at least ``key`` and ``value`` bytes to a topic or a folder.

    Kafka writes use the producer settings in :data:`PRODUCER_OPTIONS` unless
    the location overrides them; a failed send fails the job.  Folder writes
    replace the folder by default, so a retried write leaves the same content.
    """
    if location.is_kafka:
        opts = {**PRODUCER_OPTIONS, **location.options}
        (
            records.select("key", "value")
            .write.format("kafka")
            .options(**opts)
            .option("topic", location.topic)
            .save()
        )
        return
    writer = records.write.format(location.format).options(**location.options).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location.path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def log_location(folder: str, name: str) -> Location:
    """The envelope Parquet dump ``name``.parquet in ``folder``, one file or a folder of files, as a location.

    The braces make the path a pattern that only this name matches.  A file
    stream source takes a single file only by a pattern; batch reads accept the
    same form.
    """
    return Location.files(f"{folder.rstrip('/')}/{{{name}.parquet}}")
