"""Spelling variants: words that differ from a more frequent one by a single character.

The vocabulary is sorted twice, forwards and backwards.  Two words that are one
edit apart share the first half in one of the two orders, so each range of words
with an equal half is searched on its own; ranges that are too long are halved
again.  Within a range, the rows of the edit matrix belong to prefixes of the
sorted list: words reuse the rows of the prefix that they share with the word
before, and all words below a prefix that is more than one edit away are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from mutewire.llm.components import store

#: Words of a range that are compared in one piece, and characters handled at once.
RANGE, CHARACTERS = 2000, 1 << 18


def edit_pairs(group: np.ndarray, short: np.ndarray, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, other, common): places of words one edit apart within a group, and how many first characters they share.

    ``words`` are distinct and sorted within each group, and as long as the group's
    ``short`` or one character longer.  A pair has at least one word of length
    ``short``; it comes once for each of its words.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    width = int(size.max(initial=0)) + 1
    letters = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, width)
    new = np.diff(group, prepend=group[:1] - 1) != 0
    common = np.zeros(len(words), np.int64)  # with the word before
    if len(words) > 1:
        differ = letters[1:] != letters[:-1]
        common[1:] = np.where(differ.any(1), differ.argmax(1), width)
    common[new] = -1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(words))
    owner = np.cumsum(new) - 1
    word = np.flatnonzero((size == short) & ((last - first)[owner] > 1))
    start, end = first[owner[word]], last[owner[word]]
    # Of each row of a word's edit matrix, two cells can be one edit or less: with equal lengths, and with one more character in the other word.
    even, more, shared = np.zeros(len(word), np.int64), np.full(len(word), 2), np.zeros(len(word), np.int64)
    found = []
    for depth in range(width):
        ends = size[start] == depth  # the shortest word below a prefix comes first
        near = ends & (np.where(depth == size[word], even, more) == 1)
        found.append((word[near], start[near], shared[near]))
        branches = np.flatnonzero(common <= depth)
        low, high = np.searchsorted(branches, start + ends), np.searchsorted(branches, end)
        count = high - low
        of = np.repeat(np.arange(len(word)), count)
        at = low[of] + np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        bounds = np.append(branches, len(words))
        letter, own = letters[branches[at], depth], letters[word[of], depth]
        before = letters[word[of], depth - 1] if depth else np.zeros(len(of), np.uint32)
        longer = np.minimum(even[of] + 1, more[of] + (letter != before))
        equal = np.where(depth < size[word[of]], even[of] + (letter != own), 2)
        same = shared[of] + ((shared[of] == depth) & (letter == own))
        kept = np.minimum(longer, equal) <= 1
        word, start, end = word[of][kept], branches[at][kept], np.minimum(bounds[at + 1], end[of])[kept]
        even, more, shared = equal[kept], longer[kept], same[kept]
        if not len(word):
            break
    one, other, shared = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    back = size[other] > size[one]  # words of equal length have found each other
    return np.concatenate([one, other[back]]), np.concatenate([other, one[back]]), np.concatenate([shared, shared[back]])


def _halves(rows: DataFrame) -> DataFrame:
    """Each row once with the first and once with the last half of ``rest`` moved to ``fixed``.

    Two words whose rests share more than ``most`` first characters meet in another row.
    """
    half = F.floor(F.col("short") / 2).cast("int")
    back = F.col("short") - half
    mark = lambda side, part: F.concat("fixed", F.lit(side), F.col("short").cast("string"), F.lit(":"), part)
    cut = lambda text, start, length: F.substring(text, start, length)
    size = F.char_length("rest")
    first = F.struct(mark("<", cut("rest", F.lit(1), half)).alias("fixed"), cut("rest", half + 1, size - half).alias("rest"), back.alias("short"), (F.col("most") - half).alias("most"))
    last = F.struct(mark(">", cut("rest", size - back + 1, back)).alias("fixed"), cut("rest", F.lit(1), size - back).alias("rest"), half.alias("short"), F.least("most", half).alias("most"))
    return rows.select("word", "n", F.inline(F.array(first, last)))


def _ranges(vocabulary: DataFrame, limit: int) -> DataFrame:
    """(word, n, fixed, rest, short, most): words by the parts that they share, in ranges of ``limit`` words at most.

    Ranges whose words differ in one or two characters only are left as they are.
    """
    size = F.char_length("word")
    whole = vocabulary.select("word", "n", F.lit("").alias("fixed"), F.col("word").alias("rest"), F.explode(F.array(size, size - 1)).alias("short"), (size + 1).alias("most"))
    done, rows = None, store(_halves(whole.where("short > 0")), "word-ranges")
    while True:
        long = store(rows.groupBy("fixed", "short").count().where((F.col("count") > limit) & (F.col("short") > 1)).select("fixed", "short"), "long-ranges")
        if long.isEmpty():
            return rows if done is None else done.unionByName(rows)
        fit = rows.join(long, ["fixed", "short"], "left_anti").select(rows.columns)
        done = fit if done is None else done.unionByName(fit)
        rows = store(_halves(rows.join(long, ["fixed", "short"], "left_semi").select(rows.columns)), "word-ranges")


def near_words(vocabulary: DataFrame, limit: int = RANGE) -> DataFrame:
    """(word, near, near_n): every ordered pair of words of ``vocabulary`` (word, n) one edit apart."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            rows = pa.Table.from_batches(held).combine_chunks()
            key = pc.binary_join_element_wise(rows["fixed"], rows["short"].cast(pa.string()), " ").combine_chunks().dictionary_encode().indices.to_numpy()
            cut = int(np.flatnonzero(key != key[-1])[-1]) + 1 if len(key) and key[0] != key[-1] else 0
            if cut:  # the last range may go on in the next batch
                yield from compare(rows.slice(0, cut), key[:cut])
            held = rows.slice(cut).to_batches()
        if held:
            rows = pa.Table.from_batches(held)
            yield from compare(rows, np.zeros(len(rows), np.int64))

    def compare(rows: pa.Table, key: np.ndarray) -> Iterator[pa.RecordBatch]:
        rests, short = rows["rest"].to_pylist(), rows["short"].to_numpy()
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        filled = np.maximum.accumulate(short[starts] + 2) * starts // CHARACTERS
        cuts = [*starts[np.flatnonzero(np.diff(filled, prepend=-1))].tolist(), len(key)]
        most = rows["most"].to_numpy()
        for a, b in zip(cuts[:-1], cuts[1:]):
            one, other, common = edit_pairs(key[a:b], short[a:b], rests[a:b])
            here = common < most[a:b][one]
            one, other = pa.array(one[here] + a), pa.array(other[here] + a)
            yield pa.RecordBatch.from_arrays([rows["word"].take(one).combine_chunks(), rows["word"].take(other).combine_chunks(), rows["n"].take(other).combine_chunks()], ["word", "near", "near_n"])

    ranges = _ranges(vocabulary, limit).repartition("fixed", "short").sortWithinPartitions("short", "fixed", "rest")
    return ranges.mapInArrow(scan, "word string, near string, near_n long")


def group_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5, word: str = "word") -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every distinct word that is long and frequent enough.

    ``words`` has one row for each use of a word.  ``n_near`` counts the words one
    inserted, deleted or replaced character away.  ``form`` is the most frequent of
    these, ties to the smallest in code-point order, if it is ``ratio`` times as
    frequent as the word; ``root`` follows forms to the last one.  Rows without a word
    are left out.
    """
    counted = words.where(F.char_length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = store(counted.where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.fewer") >= ratio * F.col("n")
    told = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, F.col("best.form")).alias("form"), F.when(often, -F.col("best.fewer")).alias("form_n")
    )
    told = store(told, "variants")
    roots = _roots(told.where("form is not null").select("word", F.col("form").alias("root")))
    return told.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame) -> DataFrame:
    """(word, root) with ``root`` followed to the last one.

    Each form is several times as frequent as the word before, so ways are short;
    every pass doubles the part of them that is known.
    """
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = store(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")


def letter_runs(docs: DataFrame, letters: str = "[A-Za-z\\u00C0-\\u00FF]+", text: str = "text") -> DataFrame:
    """``docs`` with one row for each run of ``letters`` in its whole text, as ``word`` with A-Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(F.col(text).cast("string"), capitals, capitals.lower()), F.lit(letters), F.lit(0))
    return docs.select(*(c for c in docs.columns if c not in (text, "word")), F.explode(runs).alias("word"))
