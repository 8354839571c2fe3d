"""The moderation service: rule-table streams first, then continuous moderation.

:class:`ModerationApp` starts both rule-table jobs, waits until each has
processed its log to the end (a failure there stops the start-up, so
moderation never runs on half-loaded rules), then keeps the rule tables
current and moderates the message stream until stopped.  All three queries
checkpoint under ``root``, so starting the app again with the same ``root``
resumes each one where it stopped.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mutewire.plans.writers import read_moderated
from mutewire.sources.records import Location
from mutewire.streaming.moderation import moderate_stream
from mutewire.streaming.rule_tables import block_store, maintain_table, word_store


class ModerationApp:
    """Runs the three moderation queries over the logs at the given locations.

    Kept messages go to ``sink``, a topic or a folder; by default a folder below ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        messages: Location,
        block_log: Location,
        word_log: Location,
        root: str,
        on_error: str = "tag",
        processing_time: str = "5 seconds",
        sink: Location | None = None,
    ):
        self.spark = spark
        self.messages = messages
        self.block_log = block_log
        self.word_log = word_log
        self.root = root.rstrip("/")
        self.on_error = on_error
        self.processing_time = processing_time
        self.blocks = block_store(f"{self.root}/tables/blocks")
        self.words = word_store(f"{self.root}/tables/words")
        self.sink = sink or Location.files(f"{self.root}/filtered-messages")
        self.queries: list[StreamingQuery] = []

    @property
    def quarantine_path(self) -> str:
        return f"{self.root}/quarantine"

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def _rule_queries(self, available_now: bool) -> list[StreamingQuery]:
        return [
            maintain_table(
                self.spark, self.block_log, self.blocks, self._checkpoint("blocks"),
                available_now=available_now, processing_time=self.processing_time,
            ),
            maintain_table(
                self.spark, self.word_log, self.words, self._checkpoint("words"),
                available_now=available_now, processing_time=self.processing_time,
            ),
        ]

    def catch_up(self) -> None:
        """Brings both rule tables up to the end of their logs; raises if either job fails."""
        pending = self._rule_queries(available_now=True)
        try:
            for query in pending:
                query.awaitTermination()
        finally:
            for query in pending:
                if query.isActive:
                    query.stop()

    def start(self, continuous: bool = True) -> None:
        """Catches up the rules, then starts moderation.

        With ``continuous`` all three queries keep running until :meth:`stop`;
        otherwise moderation processes what is available and the call returns
        when it is done.
        """
        self.catch_up()
        if continuous:
            self.queries = self._rule_queries(available_now=False)
        moderation = moderate_stream(
            self.spark, self.messages, self.blocks, self.words, self.sink, self._checkpoint("messages"),
            quarantine_path=self.quarantine_path, on_error=self.on_error,
            available_now=not continuous, processing_time=self.processing_time,
        )
        if continuous:
            self.queries.append(moderation)
        else:
            moderation.awaitTermination()

    def await_termination(self, timeout: float | None = None) -> None:
        """Waits for the running queries; as soon as one fails, stops the others and raises its error."""
        end = None if timeout is None else time.monotonic() + timeout
        while True:
            failed = next((e for q in self.queries if not q.isActive and (e := q.exception())), None)
            if failed:
                self.stop()
                raise failed
            if not any(q.isActive for q in self.queries) or (end is not None and time.monotonic() >= end):
                return
            time.sleep(0.2)

    def stop(self) -> None:
        """Stops every running query; each resumes from its checkpoint on the next start."""
        for query in self.queries:
            query.stop()
        self.queries = []

    def output(self) -> DataFrame:
        """The moderated messages in a folder sink so far, with their source partition and offset."""
        return read_moderated(self.spark, self.sink.path)
