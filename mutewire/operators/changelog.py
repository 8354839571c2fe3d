"""Changelogs: turning a log of keyed upserts and deletes into tables.

A changelog row is (partition, offset, timestamp, key, value) with key and
value as text; a null value deletes the key and a null key is skipped.  A key
always stays in one topic partition, so its latest record is the one with the
greatest offset; the partition only breaks ties between keys that would break
that promise.  Every reduction here is an aggregation that combines map-side,
so a key holding a large share of the log is pre-reduced before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutewire.operators.prefix import bucket_width, prefix_max
from mutewire.operators.records import RECORD_ID, distinct_records


def text_log(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Envelope rows as a changelog with key and value decoded from UTF-8."""
    df = distinct_records(records) if dedupe else records
    return df.select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def _latest(columns: list[str]) -> Column:
    # Structs compare field by field, so the max is the greatest (offset, partition).
    return F.max(F.struct(F.col("offset"), F.col("partition"), *[F.col(c) for c in columns]))


def latest_by_key(log: DataFrame, key: str = "key", columns: tuple[str, ...] = ("value", "timestamp")) -> DataFrame:
    """The latest record of each non-null key, deletes included (value null).

    Output: key, partition, offset and ``columns``.  Duplicate records and row
    order do not change the result.
    """
    latest = log.filter(F.col(key).isNotNull()).groupBy(key).agg(_latest(list(columns)).alias("_r"))
    return latest.select(key, "_r.partition", "_r.offset", *[f"_r.{c}" for c in columns])


def current_table(log: DataFrame, key_name: str, value_name: str) -> DataFrame:
    """The live rows of a changelog: latest value per key, deleted keys removed.

    Output: ``key_name``, ``value_name``, offset, timestamp.
    """
    latest = latest_by_key(log).filter(F.col("value").isNotNull())
    return latest.select(
        F.col("key").alias(key_name), F.col("value").alias(value_name), "offset", "timestamp"
    )


def table_at(log: DataFrame, instant: str | Column, key_name: str, value_name: str) -> DataFrame:
    """The live rows as they stood at ``instant``: only records with timestamp <= instant count."""
    when = F.lit(instant).cast("timestamp") if isinstance(instant, str) else instant
    return current_table(log.filter(F.col("timestamp") <= when), key_name, value_name)


def compact_log(records: DataFrame) -> DataFrame:
    """Keeps the latest raw record per non-null key, tombstones included.

    The bytes, partition, offset and timestamp of each kept record are
    unchanged, so the output is a smaller log that replays to the same table.
    """
    latest = (
        records.filter(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max(F.struct("offset", "partition", "timestamp", "value", "topic")).alias("_r"))
    )
    return latest.select("key", "_r.value", "_r.topic", "_r.partition", "_r.offset", "_r.timestamp")


def change_feed(log: DataFrame, key_name: str, old_name: str, new_name: str) -> DataFrame:
    """The records of each key that change its value, labelled insert, update or delete.

    The value before a key's first record, and after a delete, is null.  A
    record whose value equals the previous one (null equals null) is no change.
    The previous record comes from a bucketed running maximum, so a key with
    a long history is not sorted in one task.
    """
    keyed = distinct_records(log).filter(F.col("key").isNotNull())
    previous = F.struct(F.col("offset"), F.col("partition"), F.col("value"))
    width = bucket_width(log.select("offset"), "offset")
    feed = prefix_max(keyed, ["key"], "offset", previous, "_prev", tiebreak=["partition"], width=width)
    old = F.col("_prev.value")
    change = (
        F.when(old.isNull(), F.lit("insert"))
        .when(F.col("value").isNull(), F.lit("delete"))
        .otherwise(F.lit("update"))
    )
    return feed.filter(~old.eqNullSafe(F.col("value"))).select(
        "partition",
        "offset",
        "timestamp",
        F.col("key").alias(key_name),
        old.alias(old_name),
        F.col("value").alias(new_name),
        change.alias("change"),
    )


def log_history(log: DataFrame, key_name: str, live: DataFrame, distinct_values: bool = False) -> DataFrame:
    """Per key: updates, deletes, first and last timestamp, and whether it is live.

    ``live`` holds the keys of the current table in column ``key_name``.
    """
    keyed = distinct_records(log).filter(F.col("key").isNotNull())
    aggs = [
        F.count("value").alias("updates"),
        F.count_if(F.col("value").isNull()).alias("deletes"),
    ]
    if distinct_values:
        aggs.append(F.count_distinct("value").alias("distinct_words"))
    aggs += [F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")]
    history = keyed.groupBy(F.col("key").alias(key_name)).agg(*aggs)
    flags = live.select(key_name, F.lit(True).alias("live"))
    return history.join(flags, key_name, "left").withColumn("live", F.coalesce("live", F.lit(False)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_activity(log: DataFrame, name: str) -> DataFrame:
    """Per UTC day of the record timestamp: sets, deletes and distinct keys touched."""
    keyed = distinct_records(log).filter(F.col("key").isNotNull())
    day = utc_day(F.col("timestamp"))
    return keyed.groupBy(day.alias("day")).agg(
        F.count("value").alias("sets"),
        F.count_if(F.col("value").isNull()).alias("deletes"),
        F.count_distinct("key").alias("keys"),
    ).select(F.lit(name).alias("log"), "day", "sets", "deletes", "keys")


__all__ = [
    "RECORD_ID",
    "change_feed",
    "compact_log",
    "current_table",
    "daily_activity",
    "latest_by_key",
    "log_history",
    "table_at",
    "text_log",
]
