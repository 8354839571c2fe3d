"""Moderation: drop messages from blocked authors, mask banned words in the rest.

Three ways to pick the rules a message is decided by:

* :func:`moderate` uses one snapshot of both rule tables (the final state of
  the logs in a batch job, the stored tables in a streaming micro-batch);
* :func:`moderate_asof` replays history, deciding each message by the rules
  in force at its own timestamp;
* :func:`classify` keeps every message and labels it, for reports.

Inputs are decoded messages (see :mod:`mutewire.operators.records`), the
block table and word table (see :mod:`mutewire.operators.rules`), or for the
replay the two text changelogs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutewire.operators.asof import mask_asof, with_block_state
from mutewire.operators.blocking import drop_blocked, flag_blocked
from mutewire.operators.masking import mask_words

OUTPUT_COLUMNS = ["partition", "offset", "key", "author", "message", "recipient"]


def moderate(messages: DataFrame, blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Kept messages with masked text, labelled against one snapshot of the rules.

    Blocking runs first, so only kept messages are masked.  Other columns of
    ``messages`` pass through unchanged.
    """
    return mask_words(drop_blocked(messages, blocks), words, text="message")


def classify(messages: DataFrame, blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Every message with ``blocked``, ``masked`` (null when blocked) and ``outcome``.

    Outcome is dropped, masked (the text changed) or unchanged.  Rows with a
    non-null ``error`` column, when present, are labelled invalid.
    """
    flagged = flag_blocked(messages, blocks)
    kept_text = F.when(~F.col("blocked"), F.col("message"))
    masked = mask_words(flagged.withColumn("_kept", kept_text), words, text="_kept", out="masked").drop("_kept")
    outcome = (
        F.when(F.col("blocked"), F.lit("dropped"))
        .when(F.col("masked") != F.col("message"), F.lit("masked"))
        .otherwise(F.lit("unchanged"))
    )
    if "error" in messages.columns:
        outcome = F.when(F.col("error").isNotNull(), F.lit("invalid")).otherwise(outcome)
    return masked.withColumn("outcome", outcome)


def classify_asof(messages: DataFrame, block_log: DataFrame, word_log: DataFrame) -> DataFrame:
    """Every message with ``blocked_asof`` and ``masked_asof`` (null when blocked).

    ``block_log`` and ``word_log`` are text changelogs; the rules applied to a
    message are those in force at its timestamp.
    """
    flagged = with_block_state(messages, block_log)
    kept_text = F.when(~F.col("blocked_asof"), F.col("message"))
    return mask_asof(flagged.withColumn("_kept", kept_text), word_log, text="_kept", out="masked_asof").drop("_kept")


def moderate_asof(messages: DataFrame, block_log: DataFrame, word_log: DataFrame) -> DataFrame:
    """Kept messages with masked text, each decided by the rules in force at its timestamp."""
    flagged = with_block_state(messages, block_log).filter(~F.col("blocked_asof")).drop("blocked_asof")
    return mask_asof(flagged, word_log, text="message")
