"""Decoding, validating and encoding message records.

A message record's value is a JSON object with the string fields ``author``,
``message`` and ``recipient``; its key is a 4-byte big-endian int.  Decoding
names the reason a record is invalid instead of stopping, so one pass serves
a strict job (fail on any invalid record), a tagging job (quarantine them) and
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutewire.functions.codec import (
    MESSAGE_FIELDS,
    cut_at_quotes,
    decode_key,
    encode_key,
    encode_message_value,
    field_text,
    key_error,
    message_error,
    parse_message_value,
    plain_fields,
    read_as_text,
    utf8_text,
)

RECORD_ID = ["partition", "offset"]
MESSAGE_COLUMNS = ["partition", "offset", "timestamp", "key", *MESSAGE_FIELDS]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: verbatim copies at the same partition and offset count once.

    Rows equal in topic, partition and offset are copies, equal in every
    column, so removing equal rows is exact.  Grouping by whole rows keeps a
    hash aggregation (binary values cannot sit in a hash-aggregation buffer)
    that combines map-side before its shuffle.
    """
    return records.distinct()


def _computed_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Adds columns through a one-row generator.

    The optimizer does not push filters below a generator, so a later filter
    on these columns (such as keeping valid records) reads them instead of
    inlining their expressions, and each record is parsed once.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def decode_messages(records: DataFrame, keep_value: bool = False, dedupe: bool = True) -> DataFrame:
    """Turns raw message records into typed rows with an ``error`` column.

    Output columns: partition, offset, timestamp, key (INT), author, message,
    recipient, error (null for a valid record; see
    :data:`mutewire.functions.codec.ERROR_CODES`).  On error rows the decoded
    columns are null.  With ``keep_value`` the raw value bytes are kept.
    """
    df = distinct_records(records) if dedupe else records
    staged = df.select(
        "partition", "offset", "timestamp", F.col("key").alias("_key"), F.col("value").alias("_value"),
        utf8_text("value").alias("_text"),
    )
    # Only values in another form go through the JSON parser, as the text is null for the rest.
    staged = _computed_once(staged, cut_at_quotes(F.col("_text")).alias("_cut"))
    staged = staged.withColumn("_plain", plain_fields(F.col("_cut"))).drop("_cut")
    plain = F.col("_plain")
    staged = staged.withColumn("_text", F.when(plain.isNull(), F.col("_text")))
    staged = _computed_once(
        staged,
        parse_message_value(F.col("_text")).alias("_parsed"),
        F.json_object_keys("_text").alias("_keys"),
    )
    staged = _computed_once(staged, read_as_text(F.col("_text"), F.col("_parsed")).alias("_reread"))
    parts = (F.col(c) for c in ("_value", "_key", "_text", "_parsed", "_reread", "_keys"))
    error = F.when(plain.isNotNull(), key_error(F.col("_key"))).otherwise(message_error(*parts))
    staged = _computed_once(staged, error.alias("error"))
    ok = F.col("error").isNull()
    cols = [
        "partition",
        "offset",
        "timestamp",
        F.when(ok, decode_key("_key")).alias("key"),
        *[F.when(ok, F.coalesce(plain[f], field_text(F.col("_parsed"), F.col("_reread"), f))).alias(f) for f in MESSAGE_FIELDS],
        "error",
    ]
    if keep_value:
        cols.append(F.col("_value").alias("value"))
    return staged.select(*cols)


def validate_messages(records: DataFrame) -> DataFrame:
    """The invalid records: partition, offset, error and the raw value bytes."""
    decoded = decode_messages(records, keep_value=True)
    return decoded.filter(F.col("error").isNotNull()).select("partition", "offset", "error", "value")


def fail_on_invalid(decoded: DataFrame) -> DataFrame:
    """Makes any job over ``decoded`` fail at its first invalid record.

    The check is a filter, which the optimizer never prunes, so even a job
    that only counts rows evaluates it.
    """
    message = F.concat(
        F.lit("invalid message record at partition "), F.col("partition").cast("string"),
        F.lit(", offset "), F.col("offset").cast("string"), F.lit(": "), F.col("error"),
    )
    return decoded.filter(F.when(F.col("error").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def valid_messages(decoded: DataFrame, on_error: str = "tag") -> DataFrame:
    """The valid decoded messages without the error column.

    ``on_error="fail"`` raises on the first invalid record; ``"tag"`` drops them
    (write :func:`quarantine` separately to keep them).  In fail mode the
    raising filter is the only filter on ``error``, so no other condition can
    be evaluated before it and discard an invalid record silently.
    """
    if on_error not in ("fail", "tag"):
        raise ValueError(f"on_error must be 'fail' or 'tag', not {on_error!r}")
    if on_error == "fail":
        return fail_on_invalid(decoded).select(*MESSAGE_COLUMNS)
    return decoded.filter(F.col("error").isNull()).select(*MESSAGE_COLUMNS)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Invalid records with partition, offset, timestamp and error, for a quarantine table."""
    return decoded.filter(F.col("error").isNotNull()).select("partition", "offset", "timestamp", "error")


def encode_messages(messages: DataFrame) -> DataFrame:
    """Typed messages back to record bytes: a 4-byte key and compact JSON value."""
    return messages.select(
        "partition",
        "offset",
        encode_key("key").alias("key"),
        encode_message_value("author", "message", "recipient").alias("value"),
    )
