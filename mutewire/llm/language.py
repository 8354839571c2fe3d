"""Language identification by unigram pieces, summed over every way to cut a word.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of
the product of its pieces' probabilities; a forward pass over the word's letters
gives that sum.  Piece probabilities are fitted by expectation maximisation on a
bounded sample of texts with a known language.

A text also fits its likeliest language more or less well, which tells texts in
none of the known languages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor

from mutewire.llm.components import identity
from mutewire.llm.sampling import per_class
from mutewire.llm.words import Words, letter_words, parts

UNKNOWN = "und"
#: What SentencePiece vocabularies put before a word.
WORD_START = "▁"
#: Distinct words handled at once, which bounds a task's memory.
CHUNK = 20_000
#: Longer runs of letters, as in scripts without spaces, are summed a letter at a time, so many of them at once.
LONG, LETTERS = 40, 1 << 16
#: A text fits no language if its letters are so many times as surprising as those of the usual known text.
SURPRISE = 2.5
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_TABLE_BITS = 22


class Lattice:
    """Every vocabulary piece found at every place of some words."""

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        joined = "".join(f"{WORD_START}{w}\0" for w in words)
        letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.ends = np.flatnonzero(letters == 0)
        self.starts = np.concatenate([[0], self.ends[:-1] + 1]) if len(words) else self.ends
        self.size = len(letters)
        word = np.repeat(np.arange(len(words)), self.ends - self.starts + 1)
        room = self.ends[word] - np.arange(self.size)
        found, hashes = [], np.zeros(self.size, np.uint64)
        for length in range(1, vocabulary.longest + 1):
            usable = self.size - length + 1
            if usable <= 0:
                break
            hashes = hashes[:usable] * _STEP + letters[length - 1 :]
            at, piece = vocabulary.find(hashes, room[:usable] >= length)
            if length == 1:  # a letter outside the vocabulary still lets the word be cut
                single = np.full(self.size, vocabulary.unknown)
                single[at] = piece
                at = np.flatnonzero(room >= 1)
                piece = single[at]
            found.append((at, np.full(len(at), length), piece))
        at, length, piece = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 3
        group = (at - self.starts[word[at]]) * (vocabulary.longest + 1) + length
        order = np.argsort(group, kind="stable")
        self.at, self.to, self.piece, self.word = at[order], (at + length)[order], piece[order], word[at[order]]
        self.cuts = np.flatnonzero(np.diff(group[order], prepend=-1, append=-1)) if len(order) else np.zeros(1, int)

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of all ways to reach each place; chances: piece by language."""
        sums = np.zeros((self.size, chances.shape[1]))
        sums[self.starts] = 1
        for a, b in zip(self.cuts[:-1], self.cuts[1:]):  # no place is reached twice within a group
            sums[self.to[a:b]] += sums[self.at[a:b]] * chances[self.piece[a:b]]
        return sums

    def backward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of all ways from each place to the word's end."""
        sums = np.zeros((self.size, chances.shape[1]))
        sums[self.ends] = 1
        for a, b in zip(self.cuts[-2::-1], self.cuts[:0:-1]):
            sums[self.at[a:b]] += sums[self.to[a:b]] * chances[self.piece[a:b]]
        return sums


class Vocabulary:
    """Pieces of letters, found by a rolling hash."""

    def __init__(self, pieces: Iterable[str]):
        kept = sorted({p for p in pieces if p and (p.lstrip(WORD_START) or p).isalpha() or p == WORD_START})
        self.unknown, self.longest = len(kept), max(map(len, kept), default=1)
        hashes = np.zeros(len(kept), np.uint64)
        for i, piece in enumerate(kept):
            value = 0
            for letter in piece:
                value = (value * int(_STEP) + ord(letter)) % 2**64
            hashes[i] = value
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << _TABLE_BITS, bool)
        self.seen[self._slot(hashes)] = True

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """The pieces of a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=path)
        return cls(model.id_to_piece(i) for i in range(model.get_piece_size()))

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * _SPREAD) >> np.uint64(64 - _TABLE_BITS)

    def endings(self, letters: np.ndarray, start: int) -> np.ndarray:
        """(letter, length): the piece that ends at each letter from ``start`` on, by its length less one; -1 for none."""
        found = np.full((len(letters), self.longest), -1)
        found[:, 0] = self.unknown
        hashes = np.zeros(len(letters), np.uint64)
        for length in range(1, min(self.longest, len(letters)) + 1):
            hashes = hashes[: len(letters) - length + 1] * _STEP + letters[length - 1 :]
            at, piece = self.find(hashes, np.ones(len(hashes), bool))
            found[at + length - 1, length - 1] = piece
        return found[start:]

    def find(self, hashes: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places whose hash is a piece's, and the piece."""
        at = np.flatnonzero(self.seen[self._slot(hashes)] & allowed)
        near = np.minimum(np.searchsorted(self.hashes, hashes[at]), self.unknown - 1)
        hit = self.hashes[near] == hashes[at] if self.unknown else np.zeros(len(at), bool)
        return at[hit], self.order[near[hit]]


class LanguageModel:
    """Piece probabilities of each language."""

    def __init__(self, vocabulary: Vocabulary, languages: list[str], chances: np.ndarray, least_fit: float = -np.inf):
        self.vocabulary, self.languages, self.chances, self.least_fit = vocabulary, languages, chances, least_fit

    @classmethod
    def fit(cls, vocabulary: Vocabulary, texts: list[str], labels: list[str], passes: int = 4, prior: float = 0.1) -> LanguageModel:
        """Expectation maximisation from equal chances; ``prior`` is added to each piece's count.

        Runs of over ``LONG`` letters teach nothing.
        """
        languages = sorted(set(labels))
        pieces = vocabulary.unknown + 1
        chances = np.full((pieces, len(languages)), 1 / pieces)
        if not languages:
            return cls(vocabulary, languages, chances)
        words = letter_words(pa.array(texts, pa.string()))
        owner = np.repeat(np.searchsorted(languages, labels), np.diff(words.offsets))
        uses = np.stack([np.bincount(words.codes[owner == k], minlength=len(words.distinct)) for k in range(len(languages))], 1)
        short = np.flatnonzero(pc.utf8_length(words.distinct).to_numpy() <= LONG)
        words, uses = words._replace(distinct=words.distinct.take(pa.array(short))), uses[short]
        parts = [(Lattice(vocabulary, words.distinct[i : i + CHUNK].to_pylist()), uses[i : i + CHUNK]) for i in range(0, len(words.distinct), CHUNK)]
        for _ in range(passes):
            counts = np.full(chances.shape, prior)
            for lattice, used in parts:
                ahead, behind = lattice.forward(chances), lattice.backward(chances)
                share = used / np.maximum(ahead[lattice.ends], 1e-300)
                for k in range(len(languages)):
                    weight = ahead[lattice.at, k] * chances[lattice.piece, k] * behind[lattice.to, k] * share[lattice.word, k]
                    counts[:, k] += np.bincount(lattice.piece, weight, pieces)
            chances = counts / counts.sum(0)
        return cls(vocabulary, languages, chances)

    def word_scores(self, distinct: pa.Array) -> np.ndarray:
        """Log probability of each word in each language."""
        scores = np.zeros((len(distinct), len(self.languages)))
        long = pc.utf8_length(distinct).to_numpy() > LONG
        short = np.flatnonzero(~long)
        for i in range(0, len(short), CHUNK):
            some = short[i : i + CHUNK]
            lattice = Lattice(self.vocabulary, distinct.take(pa.array(some)).to_pylist())
            scores[some] = np.log(np.maximum(lattice.forward(self.chances)[lattice.ends], 1e-300))
        for i in np.flatnonzero(long):
            scores[i] = self._long_score(distinct[int(i)].as_py())
        return scores

    def _long_score(self, word: str) -> np.ndarray:
        """Log probability of a word of any length: only the sums for its last few letters are kept, scaled to stay in range."""
        letters = np.frombuffer(f"{WORD_START}{word}".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        chances = np.vstack([self.chances, np.zeros(len(self.languages))])  # the last row is that of no piece
        longest = self.vocabulary.longest
        sums = np.zeros((longest, len(self.languages)))  # for all ways to the letter before, the one before that, and so on
        sums[0] = 1
        scale = np.zeros(len(self.languages))
        for start in range(0, len(letters), LETTERS):
            before = min(start, longest - 1)
            for pieces in self.vocabulary.endings(letters[start - before : start + LETTERS], before):
                total = (sums * chances[pieces]).sum(0)
                sums = np.vstack([total, sums[:-1]])
                if total.min() < 1e-100:
                    most = np.maximum(sums.max(0), 1e-300)
                    sums, scale = sums / most, scale + np.log(most)
        return np.log(np.maximum(sums[0], 1e-300)) + scale

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text, its probability among the known ones, and the mean log probability of a letter in it."""
        words: Words = letter_words(texts)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.full(len(texts), -np.inf)
        scores = self.word_scores(words.distinct)
        sums = np.stack([words.sums(scores[:, k]) for k in range(len(self.languages))], 1)
        letters = words.sums(pc.utf8_length(words.distinct).to_numpy() + 1.0)
        best = sums.argmax(1)
        certain = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
        none = letters == 0
        fit = np.where(none, -np.inf, sums.max(1) / np.maximum(letters, 1))
        return [UNKNOWN if n else self.languages[k] for k, n in zip(best, none)], np.where(none, 0.0, certain), fit


def fit_languages(labelled: DataFrame, vocabulary_path: str, sample: int = 250, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """A model from about ``sample`` whole texts of each language in ``labelled``.

    Only the sampled texts reach the driver.  Rows without a language or text
    teach nothing.  Every fifth text is held out, to tell how well known texts fit.
    """
    rows = labelled.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null")
    chosen = per_class(rows, "lang", "id", sample).select("id", "text", "lang").toPandas().sort_values(["id", "text"])
    apart = np.arange(len(chosen)) % 5 == 4
    model = LanguageModel.fit(Vocabulary.load(vocabulary_path), chosen.text[~apart].tolist(), chosen.lang[~apart].tolist())
    fit = model.predict(pa.array(chosen.text[apart], pa.string()))[2]
    if np.isfinite(fit).any():
        model.least_fit = SURPRISE * float(np.median(fit[np.isfinite(fit)]))
    return model


def identify(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score, known) for every row of ``docs``, from the whole text.

    ``known`` is false for texts that fit none of the model's languages; ``lang_pred``
    is the likeliest one all the same.  A text that is null or has no letter gets the
    language ``und`` with score 0 and isn't known.
    Equal texts get equal results; other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 1):
            languages, scores, fit = shared.value.predict(batch.column(1))
            known = pa.array(np.isfinite(fit) & (fit >= shared.value.least_fit))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores), known], ["doc_id", "lang_pred", "score", "known"])

    rows = docs.select(identity(docs, doc_id), F.col(text).cast("string"))
    return rows.mapInArrow(predict, f"doc_id {rows.schema[0].dataType.simpleString()}, lang_pred string, score double, known boolean")
