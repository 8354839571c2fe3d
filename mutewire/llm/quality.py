"""Text quality by the votes of the nearest labelled documents.

A document is counted by its words, the forms of its words (letter case, digits,
marks) and how often a word follows itself.  A truncated singular value
decomposition of the labelled documents turns such counts into short vectors.  The
labelled vectors are broadcast; every document is compared with all of them, block
by block, and its nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from mutewire.llm.sampling import per_class
from mutewire.llm.words import parts, split_words

#: What stands for a run of such characters in a word's form.
FORMS = ((r"\p{Lu}+", "A"), (r"[\p{L}\p{M}]*[\p{Ll}\p{Lo}\p{Lm}\p{M}][\p{L}\p{M}]*", "a"), (r"\p{N}+", "0"))
#: Term for a word that equals the one before it.
AGAIN = "&"
#: How much more a form or a repeat weighs than a word: what a text is about says little of its quality.
FORM_WEIGHT = 5.0
#: Documents compared at once.
BLOCK = 1024


def _form(words: pa.Array) -> pa.Array:
    """Each word with its runs of capitals, other letters and digits shortened to one character."""
    for pattern, short in FORMS:
        words = pc.replace_substring_regex(words, pattern, short)
    return words


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(text, term) of every use of a term in ``texts``, as places, and the distinct terms."""
    words = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    mark = lambda sign, names: pc.binary_join_element_wise(pa.scalar(sign, names.type), names, pa.scalar("", names.type))
    lower, form = mark("=", pc.utf8_lower(words.distinct)), mark("~", _form(words.distinct))
    named = pa.concat_arrays([lower, form, pa.array([AGAIN], lower.type)]).dictionary_encode()
    place = named.indices.to_numpy()
    count = len(words.distinct)
    again = np.flatnonzero((words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])) + 1
    uses = np.concatenate([place[words.codes], place[count + words.codes], np.full(len(again), place[-1])])
    return np.concatenate([owner, owner, owner[again]]), uses, named.dictionary


def _nothing() -> np.ndarray:
    return np.zeros((0, 0), np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Known terms with their weights and directions, and the labelled vectors with their labels and shares."""

    known: pa.Array = field(default_factory=lambda: pa.array([], pa.large_string()))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))
    directions: np.ndarray = field(default_factory=_nothing)
    vectors: np.ndarray = field(default_factory=_nothing)
    labels: np.ndarray = field(default_factory=lambda: np.zeros(0))
    shares: np.ndarray = field(default_factory=lambda: np.zeros(0))
    prior: float = 0.5
    neighbours: int = 7

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Weighted log counts of the known terms (text by term), each row of length 1 or 0."""
        owner, uses, distinct = terms(texts)
        place = pc.fill_null(pc.index_in(distinct.cast(self.known.type), self.known), -1).to_numpy()[uses]
        flat = np.bincount((owner * len(self.known) + place)[place >= 0], minlength=len(texts) * len(self.known))
        return unit(np.log1p(flat.reshape(len(texts), -1)).astype(np.float32) * self.weights)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest labelled vectors, by similarity; without any, the overall share."""
        near = vectors @ self.vectors.T
        count = min(self.neighbours, len(self.vectors))
        best = np.argpartition(-near, count - 1, axis=1)[:, :count]
        weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(float) * self.shares[best]
        total = weight.sum(1)
        return np.where(total > 0, (weight * self.labels[best]).sum(1) / np.where(total > 0, total, 1), self.prior).clip(0, 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        if not len(self.vectors):
            return np.full(len(texts), self.prior)
        blocks = (texts[i : i + BLOCK] for i in range(0, len(texts), BLOCK))
        return np.concatenate([np.zeros(0), *(self.vote(unit(self.counts(b) @ self.directions)) for b in blocks)])


def unit(rows: np.ndarray) -> np.ndarray:
    """Each row at length 1; rows of zeros stay."""
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def leading_directions(rows: np.ndarray, count: int, passes: int = 5) -> np.ndarray:
    """About the first ``count`` right singular vectors of ``rows``, as columns, by subspace iteration."""
    count = min(count, *rows.shape)
    start = np.random.default_rng(0).normal(size=(rows.shape[1], min(count + 10, *rows.shape))).astype(np.float32)
    for _ in range(passes):
        start = np.linalg.qr(rows.T @ (rows @ start))[0]
    turned = np.linalg.svd(rows @ start, full_matrices=False)[2]
    return (start @ turned.T)[:, :count]


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 2000, vocabulary: int = 4096, rank: int = 32, neighbours: int = 7, doc_id: str = "doc_id", text: str = "text", quality: str = "quality") -> QualityModel:
    """A model from about ``sample`` whole documents of each label, equal texts once.

    ``labels`` marks documents as good (1) or bad (0); others teach nothing.  The
    ``vocabulary`` terms found in most of these documents are known.  Counts of known
    terms reach the driver, texts do not.  Votes are weighted so that the labels
    count as often as they occur among all labelled rows.
    """
    marked = labels.select(F.col(doc_id).cast("long").alias("id"), F.col(quality).cast("int").alias("quality")).where("quality in (0, 1)")
    totals = dict(marked.groupBy("quality").count().collect())
    prior = (totals.get(1, 0) + 1) / (sum(totals.values()) + 2)
    if not totals:
        return QualityModel(prior=prior)
    chosen = F.broadcast(per_class(marked, "quality", "id", sample))  # two labels, about `sample` rows of each
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("text is not null")
    rows = texts.join(chosen, "id").groupBy("text").agg(F.min("quality").alias("quality")).persist()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 0):
            owner, uses, distinct = terms(batch.column(0))
            once = np.unique(owner * len(distinct) + uses) % len(distinct)
            yield pa.RecordBatch.from_arrays([distinct.cast(pa.string()), pa.array(np.bincount(once, minlength=len(distinct)))], ["term", "docs"])

    found = rows.select("text").mapInArrow(spread, "term string, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    top = found.where("docs > 1").orderBy(F.desc("docs"), "term").limit(vocabulary).collect()
    size = rows.count()
    weights = np.array([np.log((1 + size) / r.docs) * (1 if r.term.startswith("=") else FORM_WEIGHT) for r in top], np.float32)
    known = QualityModel(pa.array([r.term for r in top], pa.large_string()), weights)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 0):
            for i in range(0, len(batch), BLOCK):
                counted = known.counts(batch.column(0)[i : i + BLOCK])
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in counted], pa.binary()), batch.column(1)[i : i + BLOCK]], ["counts", "quality"])

    learned = rows.select("text", "quality").mapInArrow(count, "counts binary, quality int").orderBy("counts", "quality").toArrow() if top else None
    rows.unpersist()
    if not learned:
        return QualityModel(prior=prior)
    matrix = np.stack([np.frombuffer(row.as_buffer(), np.float32) for row in learned["counts"]])
    marks = learned["quality"].to_numpy().astype(int)
    directions = leading_directions(matrix, rank)
    shares = np.array([totals.get(k, 0) / max(1, (marks == k).sum()) for k in (0, 1)])[marks]
    return QualityModel(known.known, weights, directions, unit(matrix @ directions), marks.astype(float), shares, prior, neighbours)


def rate_quality(docs: DataFrame, model: QualityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score) for every row of ``docs``, from the whole text.

    A text that is null, empty or holds no known term gets the share of good
    documents among all labelled ones.  Equal texts get equal scores; other columns
    are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.score(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(rate, "doc_id long, score double")
