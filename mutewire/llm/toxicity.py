"""Toxic passages by maximum-scoring segments, and a calibrated score for each document.

Every word carries its log-odds of toxic against clean documents.  A Dirichlet prior
with the word's share of all documents draws them towards nothing, and so does their
standard error.  A linear-time scan finds every maximal segment of positive sum.  In
clean text, the best segment of m words reaches a score s above some t with probability
1 - exp(-k m exp(t - s)), as sums of log-odds do.  t and k are fitted on clean documents
kept out of the word counts, and the probability turns into the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mutewire.llm.sampling import per_class
from mutewire.llm.words import letter_words, parts

#: A word without evidence of its own has that of its longest beginning with some, of this many letters.
BEGINNINGS = range(7, 2, -1)
#: What every word takes from a passage beside its log-odds, so that passages in clean text end.
DRIFT = 0.05
#: Passages expected less often than this in clean text of the same length are reported.
SIGNIFICANT = 0.05
#: Only scores above those of this share of clean documents speak for a toxic text; a few may be marked wrongly.
CALM = 0.98
#: No lower score does: such a passage is not even e times as likely in toxic text.
LEAST = 1.0


def features(word: str) -> list[str]:
    """The word, marked as whole, and its beginnings, longest first."""
    return [f"{word}$", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal segments (first place, last place, sum) of ``scores``."""
    found: list[list] = []  # sum before, sum after, first, last, last earlier segment that starts lower
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    rising = np.flatnonzero(scores > 0)
    for place, before, total in zip(rising.tolist(), sums[rising].tolist(), sums[rising + 1].tolist()):
        first = last = place
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][0] >= before:
                at = found[at][4]
            if at < 0 or found[at][1] >= total:
                found.append([before, total, first, place, at])
                break
            before, first, below = found[at][0], found[at][2], found[at][4]
            del found[at:]
            at = below
    return [(first, end, after - before) for before, after, first, end, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words and beginnings, how often (for each word) clean text has segments above ``high``, and the share of toxic documents."""

    evidence: dict[str, float] = field(default_factory=dict)
    rate: float = 1e-4
    high: float = LEAST
    prior: float = 0.1

    def passages(self, texts: pa.Array) -> tuple[list[int], list[list[tuple[int, int, float]]]]:
        """Per text its number of words and its segments."""
        words = letter_words(texts)
        odds = np.array([next((self.evidence[f] for f in features(w) if f in self.evidence), 0.0) for w in words.distinct.to_pylist()], float)
        scores = (odds - DRIFT)[words.codes]
        return np.diff(words.offsets).tolist(), [segments(scores[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:])]

    def expected(self, words: int, score: float) -> float:
        """How many segments of this score or more clean text of so many words has by chance; known above ``high`` only."""
        return self.rate * words * math.exp(self.high - score) if score > self.high else math.inf

    def score(self, words: int, found: list[tuple[int, int, float]]) -> float:
        """The probability of a toxic document, from the chance p of its best segment in clean text.

        Such a segment speaks for a toxic text with odds of 1 to -e p ln(p) at most.
        """
        chance = -math.expm1(-self.expected(words, max(s for *_, s in found))) if found else 1.0
        odds = -math.e * chance * math.log(chance) if 0 < chance < 1 / math.e else float(chance > 0)
        return self.prior / (self.prior + (1 - self.prior) * odds)


def _feature_counts(rows: DataFrame) -> DataFrame:
    """(feature, toxic, clean): in how many documents of each label a feature occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 0):
            words = letter_words(batch.column(0))
            names: dict[str, int] = {}
            own = [[names.setdefault(f, len(names)) for f in features(w)] for w in words.distinct.to_pylist()]
            sizes = np.fromiter(map(len, own), np.int64, len(own))
            flat, begins = np.array([f for fs in own for f in fs], np.int64), np.cumsum(sizes) - sizes
            many = sizes[words.codes]
            doc = np.repeat(np.repeat(np.arange(len(batch)), np.diff(words.offsets)), many)
            feature = flat[np.repeat(begins[words.codes] - (np.cumsum(many) - many), many) + np.arange(many.sum())]
            once = np.unique(doc * max(1, len(names)) + feature)
            doc, feature = np.divmod(once, max(1, len(names)))
            toxic = batch.column(1).to_numpy()[doc] == 1
            counts = [pa.array(np.bincount(feature[x], minlength=len(names)).astype(np.int64)) for x in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(list(names), pa.string()), *counts], ["feature", "toxic", "clean"])

    return rows.select("text", "toxic").mapInArrow(count, "feature string, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 5000, strength: float = 0.3, certainty: float = 1.3, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model from about ``sample`` whole documents of each label, equal texts once.

    ``labels`` marks documents as toxic (1) or clean (0); others teach nothing.
    The prior adds ``strength`` times as many documents as there are to either
    label.  Log-odds move ``certainty`` standard errors towards 0, at most to it.
    """
    marked = labels.select(F.col(doc_id).cast("long").alias("id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = dict(marked.groupBy("toxic").count().collect())
    if not totals.get(0) or not totals.get(1):
        return ToxicityModel()
    chosen = F.broadcast(per_class(marked, "toxic", "id", sample))  # two labels, about `sample` rows of each
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
    rows = texts.join(chosen, "id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    apart = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    rows = rows.withColumn("apart", apart).persist()
    sizes = dict(rows.where("not apart").groupBy("toxic").count().collect())
    every = sum(sizes.values())
    prior = strength * (F.col("toxic") + F.col("clean"))
    share = lambda column, label: (F.col(column) + prior) / (sizes.get(label, 0) + strength * every)
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    odds = F.log(share("toxic", 1) / share("clean", 0))
    sure = F.signum(odds) * F.greatest(F.abs(odds) - certainty * error, F.lit(0.0))
    evidence = dict(_feature_counts(rows.where("not apart")).select("feature", sure.alias("odds")).where("odds <> 0").collect())
    model = ToxicityModel(evidence)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 0):
            words, found = model.passages(batch.column(0))
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array([max((s for *_, s in f), default=0.0) for f in found], pa.float64())], ["words", "score"])

    # Two numbers for each document of the sample.
    clean = rows.where("apart and toxic = 0").select("text").mapInArrow(best, "words long, score double").toPandas()
    rows.unpersist()
    high = max(LEAST, float(clean.score.quantile(CALM)) if len(clean) else LEAST)
    rate = ((clean.score > high).sum() + 1) / (clean.words.sum() + 1)
    return ToxicityModel(evidence, float(rate), high, min(0.4, totals[1] / (totals[0] + totals[1])))


def find_toxic(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, passages) for every row of ``docs``, from the whole text.

    ``passages`` are the significant ones: first and last word (runs of letters
    counted from 0), score, and how many such are expected by chance.  A null
    text or one without letters scores as one without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("score", pa.float64()), ("expected", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1):
            sizes, found = shared.value.passages(batch.column(1))
            scores = [shared.value.score(n, f) for n, f in zip(sizes, found)]
            told = [[(a, b, s, e) for a, b, s in f if (e := shared.value.expected(n, s)) <= SIGNIFICANT] for n, f in zip(sizes, found)]
            rows = [[dict(zip(("first_word", "last_word", "score", "expected"), x)) for x in f] for f in told]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(rows, kind)], ["doc_id", "score", "passages"])

    rows = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string"))
    return rows.mapInArrow(scan, "doc_id long, score double, passages array<struct<first_word: long, last_word: long, score: double, expected: double>>")
