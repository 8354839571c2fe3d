"""Language-model scores of documents by stupid backoff over the corpus's own n-grams.

The corpus is tokenised once, in parts of some megabytes.  Every part sends each of
its n-grams once, with its uses there, to the group that the n-gram's hash names.
The group adds up the uses in the whole corpus and answers every part that asked.
So what is shuffled are the distinct n-grams of parts, not those of documents.

An n-gram that other documents hold scores its share among all with the same tokens
before the last; another one backs off to its ending without the first token, times
a fixed discount, down to the last token's share of all tokens.  The document's own
uses don't make an n-gram seen, but they count in every share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mutewire.llm.components import store
from mutewire.llm.packing import word_tokenizer
from mutewire.llm.words import parts

DISCOUNT = 0.4


def packed(numbers: np.ndarray) -> bytes:
    """The numbers compressed, after their size in bytes."""
    return numbers.nbytes.to_bytes(8, "little") + pa.compress(numbers.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    """The numbers of that kind that were packed."""
    data = data.as_py()
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd"), kind)


class Grams(NamedTuple):
    """N-grams of ``order`` tokens as numbers whose digits to ``base`` are the tokens.

    The digit base - 2 stands before a text's first token, and base - 1 for any token.
    """

    order: int
    base: int

    def codes(self, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The n-gram that ends at each token; text i has the tokens from ``begins[i]`` to ``begins[i + 1]``."""
        place = np.arange(len(ids)) - np.repeat(begins[:-1], np.diff(begins))
        codes = ids.astype(np.int64)
        for back in range(1, self.order):
            before = np.full(len(ids), self.base - 2, np.int64)
            inside = np.flatnonzero(place >= back)
            before[inside] = ids[inside - back]
            codes += before * self.base**back
        return codes

    def hide(self, codes: np.ndarray, place: int) -> np.ndarray:
        """The n-grams with any token at ``place``, counted from the last."""
        return codes + (self.base - 1 - codes // self.base**place % self.base) * self.base**place

    def needed(self, grams: np.ndarray) -> np.ndarray:
        """All whose counts the scores of these n-grams are made of: them, their endings, and both with any last token."""
        found = []
        for size in range(self.order, 0, -1):
            found += [grams, _distinct(self.hide(grams, 0))]
            grams = _distinct(self.hide(grams, size - 1))
        return np.sort(np.concatenate(found))

    def counted(self, codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the n-grams need, in the same order, and its uses, negative where one text alone holds it."""
        found, table = [], _summed(codes, np.ones_like(codes), owner, owner)
        for size in range(self.order, 0, -1):
            found += [table, _summed(self.hide(table[0], 0), *table[1:])]
            table = _summed(self.hide(table[0], size - 1), *table[1:])
        codes, uses, first, last = map(np.concatenate, zip(*found))
        by = np.argsort(codes, kind="stable")  # quick on runs that are sorted already
        return codes[by], np.where(first == last, -uses, uses)[by]

    def scores(self, grams: np.ndarray, known: np.ndarray, counts: np.ndarray, discount: float) -> np.ndarray:
        """The logarithm of each n-gram's score, from the corpus's counts of all ``known``."""
        scores, left, ending = np.zeros(len(grams)), np.arange(len(grams)), grams
        for size in range(self.order, 0, -1):
            uses = counts[np.searchsorted(known, ending)]
            seen = (uses > 0) | (size == 1)
            same_start = counts[np.searchsorted(known, self.hide(ending[seen], 0))]
            scores[left[seen]] = np.log(np.abs(uses[seen] / same_start)) + (self.order - size) * math.log(discount)
            left, ending = left[~seen], self.hide(ending[~seen], size - 1)
        return scores


def _distinct(codes: np.ndarray) -> np.ndarray:
    """Each code once, sorted."""
    codes = np.sort(codes)
    return codes[np.diff(codes, prepend=-1) > 0]


def _summed(codes: np.ndarray, uses: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct code, sorted, with all its uses and the first and last text that holds it."""
    by = np.argsort(codes)
    codes = codes[by]
    starts = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[starts], np.add.reduceat(uses[by], starts), np.minimum.reduceat(first[by], starts), np.maximum.reduceat(last[by], starts)


def _grouped(codes: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the codes by group, and where each group begins there (one more for the end)."""
    # The upper bits of a product with a large odd number depend on every token.
    group = (codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)
    return np.argsort(group.astype(np.min_scalar_type(groups)), kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(group.astype(np.int64), minlength=groups))])


def _add_up(asked: pa.Table) -> pa.Table:
    """Answers each part with the uses of its n-grams in all parts, negative where one text alone holds one."""
    grams = [np.cumsum(unpacked(g)) for g in asked["grams"]]
    codes, uses = np.concatenate(grams), np.concatenate([unpacked(u) for u in asked["uses"]])
    by = np.argsort(codes)
    starts = np.flatnonzero(np.diff(codes[by], prepend=-1))
    holders = np.diff(starts, append=len(codes))
    total = np.add.reduceat(np.abs(uses)[by], starts)
    several = (holders > 1) | (np.maximum.reduceat(uses[by], starts) > 0)
    counts = np.empty_like(uses)
    counts[by] = np.repeat(np.where(several, total, -total), holders)
    answers = np.split(counts, np.cumsum([len(g) for g in grams])[:-1])
    return pa.table({"part": asked["part"], "group": asked["group"], "counts": pa.array(map(packed, answers), pa.binary())})


def score_documents(docs: DataFrame, tokenizer_path: str, discount: float = DISCOUNT, doc_id: str = "doc_id", text: str = "text", order: int = 2) -> DataFrame:
    """(doc_id, tokens, log_score, perplexity) for every doc_id of ``docs``.

    ``order`` is the length of the longest n-grams.  ``log_score`` sums the natural
    logarithm of each token's score.  A text that is null or has no tokens gets 0
    tokens, log_score 0 and no perplexity.  Rows that repeat a doc_id, a null one
    too, are scored as one document.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    base = word_tokenizer(definition).tokenizer.get_vocab_size() + 2
    if order < 2 or base**order >= 1 << 63:
        raise ValueError(f"order must be from 2 to {int(63 / math.log2(base))} for this tokenizer")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    grams, kind = Grams(order, base), np.min_scalar_type(base)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        for batch in parts(batches, 1):
            ids, begins = tokenizer.encode(batch.column(1))
            columns = [pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([begins], pa.list_(pa.int64())), pa.array([packed(ids.astype(kind))], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_ids", "begins", "ids"])

    def read(begins: pa.Scalar, ids: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        """The n-gram at each token of a part, and the number of its text."""
        begins = begins.values.to_numpy()
        return grams.codes(unpacked(ids, kind), begins), np.repeat(np.arange(len(begins) - 1), np.diff(begins))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, begins, ids in zip(*(batch[name] for name in ("part", "begins", "ids"))):
                codes, uses = grams.counted(*read(begins, ids))
                by, bounds = _grouped(codes, groups)
                filled = np.flatnonzero(np.diff(bounds))
                own = [by[bounds[g] : bounds[g + 1]] for g in filled]
                columns = [pa.array([part.as_py()] * len(own), pa.int64()), pa.array(filled), *(pa.array(map(packed, c), pa.binary()) for c in ((np.diff(codes[o], prepend=0) for o in own), (uses[o] for o in own)))]
                yield pa.RecordBatch.from_arrays(columns, ["part", "group", "grams", "uses"])

    def score(answers: pa.Table, part: pa.Table) -> pa.Table:
        codes, owner = read(part["begins"][0], part["ids"][0])
        distinct, uses = np.unique(codes, return_counts=True)
        known = grams.needed(distinct)
        counts = np.zeros(len(known), np.int64)
        if len(known):
            counts[_grouped(known, groups)[0]] = np.concatenate([unpacked(c) for c in answers.sort_by("group")["counts"]])
        scores = np.empty(len(codes))
        scores[np.argsort(codes)] = np.repeat(grams.scores(distinct, known, counts, discount), uses)
        doc_ids = part["doc_ids"][0].values
        return pa.table({"doc_id": doc_ids, "tokens": np.bincount(owner, minlength=len(doc_ids)), "log_score": np.bincount(owner, scores, len(doc_ids))})

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    tokens = store(rows.mapInArrow(tokenise, "doc_ids array<long>, begins array<long>, ids binary").withColumn("part", F.monotonically_increasing_id()), "tokens")
    # As many groups as parts, so that a group takes about as much memory as a part.
    groups = max(1, tokens.count())
    asked = tokens.mapInArrow(ask, "part long, group long, grams binary, uses binary")
    answers = asked.groupBy("group").applyInArrow(_add_up, "part long, group long, counts binary")
    scored = answers.groupBy("part").cogroup(tokens.groupBy("part")).applyInArrow(score, "doc_id long, tokens long, log_score double")
    sums = scored.groupBy("doc_id").agg(F.sum("tokens").alias("tokens"), F.sum("log_score").alias("log_score"))
    return sums.withColumn("perplexity", F.exp(-F.col("log_score") / F.nullif("tokens", F.lit(0))))
