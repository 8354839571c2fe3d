"""Packing of tokenised documents into training sequences of power-of-two length.

Each document's token count is written as a sum of powers of two, none above
the longest sequence, and the document is cut into pieces of those lengths.
Every piece is a whole sequence: no sequence holds two documents and none needs
padding.  Training reads one length at a time (``write_buckets``), so a batch has
equal sequences.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from mutewire.llm.words import parts, split_words

#: A worker forgets its tokenised words beyond this number.
REMEMBERED_WORDS = 500_000
#: Words tokenised at once; the tokenizer's own results take far more memory than the ids.
ENCODED_WORDS = 4_000


class WordTokenizer:
    """Token ids of texts, for a tokenizer whose tokens never span white space.

    It must also ignore case and start a new token at a stop or comma after a
    letter, so that ``Word,`` and ``word`` count as one word to remember.  Special
    strings in a text, such as an end mark, get their special ids.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        if self.tokenizer.encode("Word, WORD.").ids != self.tokenizer.encode("word , word .").ids:
            raise ValueError("the tokenizer must ignore case and split words from punctuation")
        self._forget()

    def _forget(self) -> None:
        """No known words; word number i has the ids from ``begins[i]`` to ``begins[i + 1]``."""
        self.known: dict[str, int] = {}
        self.ids, self.begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        ids, lengths = [self.ids], []
        for i in range(0, len(words), ENCODED_WORDS):
            encoded = self.tokenizer.encode_batch_fast(words[i : i + ENCODED_WORDS], add_special_tokens=False)
            ids.append(np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32))
            lengths += map(len, encoded)
        self.ids = np.concatenate(ids)
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(np.array(lengths, np.int64))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text begins (one more for the end)."""
        texts = pc.fill_null(texts, "")
        lower = pc.ascii_lower(texts)
        for special in self.special:  # these alone depend on letter case
            lower = pc.if_else(pc.match_substring(lower, special), texts, lower)
        # Not after İ: its lower case ends in a combining mark, which stays with the stop.
        words = split_words(pc.replace_substring_regex(lower, r"([^\PLİ])([.,;:!?])", r"\1 \2"))
        distinct = words.distinct.to_pylist()
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.known])
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[words.codes]
        begins = self.begins[numbers]
        counts = self.begins[numbers + 1] - begins
        ends = np.concatenate([[0], np.cumsum(counts)])
        return self.ids[np.repeat(begins - ends[:-1], counts) + np.arange(ends[-1])], ends[words.offsets]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """This process's tokenizer, kept between tasks with the words that it knows."""
    return WordTokenizer(definition)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two up to ``longest``, largest first, that add up to ``tokens``."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, longest: int = 4096, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row of ``docs`` tokenised, ended by ``end_id`` and cut into sequences.

    Returns (doc_id, start, length, doc_tokens, sequence_id, offset, tokens), one
    row for each sequence; ``tokens`` holds little-endian unsigned 32-bit ids and
    ``start`` counts the document's ids before them.  A null or empty text is its
    end id alone.  Repeated rows are packed as often as they come.  ``longest``
    must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition.value)
        for batch in parts(batches, 1):
            ids, begins = tokenizer.encode(batch.column(1))
            rows: list[tuple] = []
            for doc, a, b in zip(batch.column(0).to_pylist(), begins[:-1], begins[1:]):
                own, start = np.append(ids[a:b], np.uint32(end_id)).astype("<u4"), 0
                for length in piece_lengths(len(own), longest):
                    rows.append((doc, start, length, len(own), own[start : start + length].tobytes()))
                    start += length
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "doc_tokens", "tokens"])

    pieces = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, tokens binary")
    return pieces.select("doc_id", "start", "length", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "tokens")


def write_buckets(packed: DataFrame, path: str) -> None:
    """Write sequences as one folder for each length."""
    packed.write.partitionBy("length").parquet(path)
