"""Blocking: a recipient's current block list drops messages from the authors on it.

Blocking is directional (the recipient's list is looked up, the author is
tested) and exact (case, spaces and Unicode form matter).  The joins are left
to the planner: a small pair table is broadcast, a large one sort-merge
joined, and adaptive execution splits a recipient that draws a large share
of the messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutewire.functions.text import split_block_list
from mutewire.operators.rules import block_pairs, expand_block_lists


def lookup_blocked(messages: DataFrame, blocks: DataFrame, user: str = "recipient", name: str = "blocked") -> DataFrame:
    """Adds the tokens of ``user``'s current list as array ``name``; empty when there is none."""
    lists = blocks.select(F.col("recipient").alias("_user"), split_block_list("blocked").alias("_tokens"))
    joined = messages.join(lists, messages[user] == lists["_user"], "left")
    return joined.withColumn(name, F.coalesce("_tokens", F.array().cast("array<string>"))).drop("_user", "_tokens")


def drop_blocked(messages: DataFrame, blocks: DataFrame, author: str = "author", recipient: str = "recipient") -> DataFrame:
    """Removes messages whose author is a token of their recipient's current list."""
    pairs = expand_block_lists(blocks).select(
        F.col("recipient").alias("_recipient"), F.col("author").alias("_author")
    )
    cond = (messages[recipient] == pairs["_recipient"]) & (messages[author] == pairs["_author"])
    return messages.join(pairs, cond, "left_anti")


def flag_blocked(messages: DataFrame, blocks: DataFrame, author: str = "author", recipient: str = "recipient") -> DataFrame:
    """Adds boolean ``blocked``: the author is a token of the recipient's current list."""
    pairs = block_pairs(blocks).select(
        F.col("recipient").alias("_recipient"), F.col("author").alias("_author"), F.lit(True).alias("_hit")
    )
    cond = (messages[recipient] == pairs["_recipient"]) & (messages[author] == pairs["_author"])
    joined = messages.join(pairs, cond, "left")
    return joined.withColumn("blocked", F.coalesce("_hit", F.lit(False))).drop("_recipient", "_author", "_hit")
