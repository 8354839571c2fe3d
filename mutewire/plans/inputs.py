"""The input tables of a moderation deployment, read from one folder.

Record logs are envelope Parquet dumps named after their topic's table:
``message_records``, ``block_records`` and ``word_records``.  Publisher inputs
are ``outbox``, ``block_lists`` and ``banned_words``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mutewire.operators.changelog import text_log
from mutewire.operators.records import decode_messages, valid_messages
from mutewire.operators.rules import block_table, word_table
from mutewire.sources.records import log_location, read_records, read_table


class Inputs:
    """Readers for the tables in ``folder``; every reader declares its schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def records(self, name: str, streaming: bool = False) -> DataFrame:
        return read_records(self.spark, log_location(self.folder, name), streaming)

    def message_records(self) -> DataFrame:
        return self.records("message_records")

    def block_records(self) -> DataFrame:
        return self.records("block_records")

    def word_records(self) -> DataFrame:
        return self.records("word_records")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def decoded(self) -> DataFrame:
        return decode_messages(self.message_records())

    def messages(self, on_error: str = "tag") -> DataFrame:
        return valid_messages(self.decoded(), on_error)

    def blocks(self) -> DataFrame:
        return block_table(self.block_records())

    def words(self, log: str = "word_records") -> DataFrame:
        return word_table(self.records(log))

    def block_log(self) -> DataFrame:
        return text_log(self.block_records(), dedupe=False)

    def word_log(self) -> DataFrame:
        return text_log(self.word_records(), dedupe=False)
