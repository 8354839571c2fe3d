"""Building small record tables for tests and comparing results."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from mutewire.sources.records import ENVELOPE_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def key4(k: int | None) -> bytes | None:
    return None if k is None else k.to_bytes(4, "big", signed=True)


def message_value(author, message, recipient) -> bytes:
    return json.dumps({"author": author, "message": message, "recipient": recipient}, ensure_ascii=False,
                      separators=(",", ":")).encode("utf-8")


def records(spark: SparkSession, rows: list[tuple], topic: str = "t") -> DataFrame:
    """Envelope rows from (key, value, partition, offset, timestamp) tuples; str is encoded as UTF-8."""
    def enc(x):
        return x.encode("utf-8") if isinstance(x, str) else x

    data = [(enc(k), enc(v), topic, p, o, ts) for (k, v, p, o, ts) in rows]
    return spark.createDataFrame(data, ENVELOPE_SCHEMA)


def rule_log(spark: SparkSession, entries: list[tuple], topic: str = "rules") -> DataFrame:
    """A rule log from (key, value, offset, minutes) tuples, all in partition 0."""
    return records(spark, [(k, v, 0, o, at(m)) for (k, v, o, m) in entries], topic)


def messages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Valid message records from (author, message, recipient, offset, minutes) tuples."""
    return records(
        spark, [(key4(i % 10), message_value(a, m, r), 0, o, at(t)) for i, (a, m, r, o, t) in enumerate(rows)],
        "messages",
    )


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of(df: DataFrame, columns: list[str] | None = None) -> Counter:
    """The rows of a DataFrame as a multiset of tuples."""
    columns = columns or df.columns
    return Counter(tuple(normalize(r[c]) for c in columns) for r in df.select(*columns).collect())


def tuples(rows, columns) -> Counter:
    return Counter(tuple(normalize(r[c]) for c in columns) for r in rows)
