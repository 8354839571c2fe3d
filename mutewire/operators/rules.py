"""The two rule tables and the views moderation reads from them.

The block table maps a recipient to the ';'-joined authors they block.  The
word table maps an entry id to a banned word; the dictionary is the live
words other than "", ordered by entry in binary (UTF-8 byte) order, which is
the order masking applies them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mutewire.functions.text import split_block_list
from mutewire.operators.changelog import current_table, table_at, text_log


def block_table(block_records: DataFrame) -> DataFrame:
    """Each recipient's current block list: recipient, blocked, offset, timestamp."""
    return current_table(text_log(block_records, dedupe=False), "recipient", "blocked")


def word_table(word_records: DataFrame) -> DataFrame:
    """The live banned-word entries: entry, word, offset, timestamp ("" included)."""
    return current_table(text_log(word_records, dedupe=False), "entry", "word")


def block_table_at(block_records: DataFrame, instant: str) -> DataFrame:
    """Each recipient's block list as it stood at ``instant``."""
    return table_at(text_log(block_records, dedupe=False), instant, "recipient", "blocked")


def word_table_at(word_records: DataFrame, instant: str) -> DataFrame:
    """The banned-word entries as they stood at ``instant``."""
    return table_at(text_log(word_records, dedupe=False), instant, "entry", "word")


def expand_block_lists(blocks: DataFrame) -> DataFrame:
    """One row per token of each current list: recipient, position (1-based), author.

    Tokens are exact: nothing is trimmed, empty inner tokens are kept and
    repeated tokens give repeated rows.
    """
    return blocks.select(
        "recipient", F.posexplode(split_block_list("blocked")).alias("position", "author")
    ).select("recipient", (F.col("position") + 1).cast("int").alias("position"), "author")


def block_pairs(blocks: DataFrame) -> DataFrame:
    """Distinct (recipient, author) pairs of the current lists."""
    return expand_block_lists(blocks).select("recipient", "author").distinct()


def dictionary_entries(words: DataFrame) -> DataFrame:
    """The word-table rows masking applies: entry and word, empty words excluded."""
    return words.filter(F.col("word") != "").select("entry", "word")


def dictionary(words: DataFrame) -> DataFrame:
    """One row with ``words``: the dictionary in masking order (by entry, binary order)."""
    entries = dictionary_entries(words)
    ordered = F.array_sort(F.collect_list(F.struct("entry", "word")))
    return entries.agg(F.transform(ordered, lambda e: e["word"]).alias("words"))
