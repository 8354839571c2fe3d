"""Turning publisher inputs into records of the three logs.

* queued messages become keyed JSON records of the message log;
* block-list requests become one upsert each of the blocked-users log;
* candidate banned words become (word, word) records, so publishing a word
  again leaves the word table unchanged.

Each function returns the records; :func:`mutewire.sources.records.write_records`
sends them to a topic (all-replica acknowledgement, three retries) or a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutewire.functions.codec import encode_key, encode_message_value
from mutewire.functions.text import LIST_SEPARATOR


def message_records(outbox: DataFrame) -> DataFrame:
    """One record per queued message, repeats included: 4-byte key and compact JSON value."""
    return outbox.select(
        encode_key("key").alias("key"),
        encode_message_value("author", "message", "recipient").alias("value"),
    )


def block_list_rejections(block_lists: DataFrame) -> DataFrame:
    """Requests that cannot be published, with the reason: null user, null list or null element."""
    reason = (
        F.when(F.col("user").isNull(), F.lit("null_user"))
        .when(F.col("blocked_users").isNull(), F.lit("null_list"))
        .when(F.exists("blocked_users", lambda x: x.isNull()), F.lit("null_element"))
    )
    return block_lists.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def block_list_records(block_lists: DataFrame, *keep: str) -> DataFrame:
    """One upsert per valid request: key = user, value = the list joined by ';' as given.

    ``keep`` names columns of the request to keep beside them.
    """
    ok = (
        F.col("user").isNotNull()
        & F.col("blocked_users").isNotNull()
        & ~F.exists("blocked_users", lambda x: x.isNull())
    )
    return block_lists.filter(ok).select(
        F.encode("user", "UTF-8").alias("key"),
        F.encode(F.array_join("blocked_users", LIST_SEPARATOR), "UTF-8").alias("value"),
        *keep,
    )


def banned_word_records(banned_words: DataFrame) -> DataFrame:
    """One (word, word) record per non-null candidate word, duplicates included."""
    words = banned_words.filter(F.col("word").isNotNull())
    return words.select(F.encode("word", "UTF-8").alias("key"), F.encode("word", "UTF-8").alias("value"))
