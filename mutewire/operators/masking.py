"""Masking banned words in text columns.

The dictionary is read in masking order when a job is built and broadcast in
parts of bounded size, so masking needs no join and no shuffle.  Nearly every
dictionary is one part.  A larger one is applied part after part, each going on
from the stored result of the one before, which keeps the order of words exact
and holds one part in memory at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mutewire.functions.text import MASK, count_occurrences
from mutewire.functions.wordlist import WordList, cuts_word
from mutewire.operators.rules import dictionary, dictionary_entries
from mutewire.scratch import fresh_path

# Largest part of a dictionary that tasks hold at once: words and characters.
MAX_DICTIONARY_WORDS = 250_000
MAX_DICTIONARY_CHARS = 4 << 20

# Words found in another letter case, with the form in the text.
VARIANTS = "array<struct<word: string, form: string>>"


def word_lists(rows: DataFrame, order: list[str], mask: str = MASK, reverse: bool = False, key: str | None = None) -> Iterator[Broadcast]:
    """Broadcast word lists of bounded size that together hold ``rows`` in order.

    ``rows`` has a column ``word`` and, where words apply for a time only,
    ``from_us`` and ``to_us``.  With ``key``, the first column to order by, the
    lists know the keys of their words.
    """
    timed = "from_us" in rows.columns
    context = rows.sparkSession.sparkContext
    part: list = []
    size, first = 0, None

    def sent(end: str | None) -> Broadcast:
        spans = [(row["from_us"], row["to_us"]) for row in part] if timed else None
        keys = [row[key] for row in part] if key else None
        return context.broadcast(WordList([row["word"] for row in part], spans, mask, keys, (first, end)))

    for row in rows.orderBy(*order, ascending=not reverse).toLocalIterator():
        full = len(part) >= MAX_DICTIONARY_WORDS or size + len(row["word"]) > MAX_DICTIONARY_CHARS
        if part and full and not (key and row[key] == part[-1][key]):
            yield sent(row[key] if key else None)
            part, size, first = [], 0, row[key] if key else None
        part.append(row)
        size += len(row["word"])
    if part:
        yield sent(None)


def masker(words: Broadcast) -> Callable[..., Column]:
    """A function of (text, time in microseconds) that masks a text."""

    @F.pandas_udf("string")
    def masked(text: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(map(words.value.mask_text, text, at), dtype=object)

    # Keeps later filters on the result from masking every text again.
    return masked.asNondeterministic()


def finder(words: Broadcast) -> Callable[..., Column]:
    """A function of (text, time in microseconds) that lists the words in a text."""

    @F.pandas_udf("array<string>")
    def found(text: pd.Series, at: pd.Series) -> pd.Series:
        return pd.Series(map(words.value.find, text, at), dtype=object)

    return found.asNondeterministic()


def variant_finder(words: Broadcast) -> Callable[..., Column]:
    """A function of (text) that lists the words in it that are written in another letter case."""

    @F.pandas_udf(VARIANTS)
    def found(text: pd.Series) -> pd.Series:
        return pd.Series([[{"word": w, "form": f} for w, f in words.value.case_variants(t)] for t in text], dtype=object)

    return found.asNondeterministic()


def tracer(words: Broadcast) -> Callable[..., Column]:
    """A function of (text, time in microseconds) that masks a text and lists the keys of the words that changed it."""

    @F.pandas_udf("text string, changed array<string>")
    def traced(text: pd.Series, at: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(words.value.trace, text, at)), columns=["text", "changed"])

    return traced.asNondeterministic()


def reach_finder(words: Broadcast) -> Callable[..., Column]:
    """A function of (text) that lists the keys of all words that can change it."""

    @F.pandas_udf("array<string>")
    def reached(text: pd.Series) -> pd.Series:
        return pd.Series(map(words.value.reachable, text), dtype=object)

    return reached.asNondeterministic()


def adding_masker(words: Broadcast) -> Callable[..., Column]:
    """A function of (text, word) that masks a text as if the word were in the list as well."""

    @F.pandas_udf("string")
    def masked(text: pd.Series, added: pd.Series) -> pd.Series:
        return pd.Series(map(words.value.mask_with, text, added), dtype=object)

    return masked.asNondeterministic()


def _cuts(text: str, word: str) -> Column:
    """Whether the word in one column cuts a longer word of the text in the other."""

    @F.pandas_udf("boolean")
    def cuts(text: pd.Series, word: pd.Series) -> pd.Series:
        return pd.Series(map(cuts_word, text, word), dtype=bool)

    return cuts(text, word)


def apply_lists(df: DataFrame, lists: Iterator[Broadcast], step: Callable[[DataFrame, Broadcast], DataFrame]) -> DataFrame:
    """``df`` after ``step`` with each word list in turn, stored between two of them.

    A stream cannot be stored here, so its tasks hold all lists at once.
    """
    for number, words in enumerate(lists):
        if number and not df.isStreaming:
            path = fresh_path(df.sparkSession, "masked")
            df.write.parquet(path)
            df = df.sparkSession.read.schema(df.schema).parquet(path)
        df = step(df, words)
    return df


def attach_words(df: DataFrame, words: DataFrame, name: str = "words") -> DataFrame:
    """Adds the whole dictionary, in masking order, as array column ``name``.

    Every row carries all words; to mask or to search texts, use the functions below.
    """
    whole = F.coalesce(dictionary(words).scalar(), F.array().cast("array<string>"))
    return df.withColumn(name, whole)


def mask_words(
    df: DataFrame, words: DataFrame, text: str = "message", mask: str = MASK, out: str | None = None, reverse: bool = False
) -> DataFrame:
    """Masks every dictionary word in column ``text``, words applied in dictionary order.

    Each non-overlapping occurrence, found left to right, becomes one ``mask``;
    an earlier word's mask can complete a later word.  The result replaces
    ``text`` unless ``out`` names a new column.  Null text stays null.
    ``reverse`` applies the words from last to first.  The dictionary is the
    one that ``words`` holds when this is called.
    """
    out = out or text
    lists = word_lists(dictionary_entries(words), ["entry"], mask, reverse)
    return apply_lists(df.withColumn(out, F.col(text)), lists, lambda d, part: d.withColumn(out, masker(part)(out, F.lit(0))))


def _find(df: DataFrame, lists: Iterator[Broadcast], text: str, name: str) -> DataFrame:
    start = df.withColumn(name, F.array().cast("array<string>"))
    return apply_lists(start, lists, lambda d, part: d.withColumn(name, F.concat(name, finder(part)(text, F.lit(0)))))


def find_banned_words(df: DataFrame, words: DataFrame, text: str = "message") -> DataFrame:
    """Adds ``hits``: dictionary words found in ``text`` (dictionary order, repeats kept), and ``n_hits``."""
    return _find(df, word_lists(dictionary_entries(words), ["entry"]), text, "hits").withColumn("n_hits", F.size("hits"))


def find_distinct_words(df: DataFrame, words: DataFrame, text: str, name: str = "words") -> DataFrame:
    """Adds ``name``: the distinct dictionary words found in ``text``, in binary order."""
    return _find(df, word_lists(dictionary_entries(words).select("word").distinct(), ["word"]), text, name)


def find_case_variants(df: DataFrame, words: DataFrame, text: str = "message", name: str = "variants") -> DataFrame:
    """Adds ``name``: distinct (word, form) of dictionary words that ``text`` holds in another letter case.

    A form equals its word, character by character, under Unicode simple case folding.
    """
    lists = word_lists(dictionary_entries(words).select("word").distinct(), ["word"])
    start = df.withColumn(name, F.array().cast(VARIANTS))
    return apply_lists(start, lists, lambda d, part: d.withColumn(name, F.concat(name, variant_finder(part)(text))))


def word_hits(texts: DataFrame, words: DataFrame, text: str = "message") -> DataFrame:
    """Per distinct dictionary word: messages containing it and total occurrences.

    Every word gets a row, zero hits included.  Only (word, count) pairs of hits
    are shuffled, pre-aggregated map-side.
    """
    distinct = dictionary_entries(words).select("word").distinct()
    present = find_distinct_words(texts.select(text).filter(F.col(text).isNotNull()), words, text, "_found")
    hits = (
        present.select(text, F.explode("_found").alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("messages"), F.sum(count_occurrences(text, "word")).alias("occurrences"))
    )
    return distinct.join(hits, "word", "left").select(
        "word",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
    )


def candidate_impact(texts: DataFrame, words: DataFrame, candidates: DataFrame, text: str = "message") -> DataFrame:
    """Adds ``candidate`` and ``cuts`` to the rows of ``texts`` that a candidate word would change, once for each such word.

    A candidate is banned alone, as an entry named like the word, so it acts at its
    place in masking order and takes the place of a word that this entry holds now.
    ``cuts`` tells whether the original text holds it next to or inside a longer word.
    Only texts that can change are masked again.
    """
    entries = dictionary_entries(words)
    proposed = candidates.select("word").where("word <> ''").distinct()
    replaced = entries.join(proposed.select(F.col("word").alias("entry")), "entry", "left_semi")
    probes = proposed.select(F.col("word").alias("entry"), "word").unionByName(replaced)
    start = texts.withColumn("_reached", F.array().cast("array<string>"))
    reached = apply_lists(start, word_lists(probes, ["entry", "word"], key="entry"), lambda d, part: d.withColumn("_reached", F.array_union("_reached", reach_finder(part)(text))))
    now = mask_words(reached.where(F.size("_reached") > 0), words, text, out="_now")
    each = now.select(*texts.columns, "_now", F.explode("_reached").alias("candidate")).withColumn("_then", F.col(text))
    lists = list(word_lists(entries, ["entry"], key="entry")) or [texts.sparkSession.sparkContext.broadcast(WordList([], keys=[]))]
    then = apply_lists(each, iter(lists), lambda d, part: d.withColumn("_then", adding_masker(part)("_then", "candidate")))
    return then.where("_now <> _then").withColumn("cuts", _cuts(text, "candidate")).drop("_now", "_then")
