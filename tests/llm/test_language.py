import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from mutewire.llm import language
from mutewire.llm.sampling import learnable
from mutewire.llm.words import letter_words

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_forward_sums_every_segmentation():
    vocabulary = language.Vocabulary(["a", "ab", "b", "ba", "▁", "▁a", "bab"])
    chances = np.random.default_rng(0).random((vocabulary.unknown + 1, 2))
    pieces = sorted(["a", "ab", "b", "ba", "▁", "▁a", "bab"])
    words = ["abab", "b", "acb", "babbaba"]
    model = language.LanguageModel(vocabulary, ["x", "y"], chances)
    for word, scores in zip(words, model.word_scores(pa.array(words))):
        text, total = f"▁{word}", np.zeros(2)
        for cuts in itertools.product([0, 1], repeat=len(text) - 1):
            ends = [i + 1 for i, c in enumerate(cuts) if c] + [len(text)]
            parts = [text[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in pieces or len(p) == 1 for p in parts):
                total += np.prod([chances[pieces.index(p) if p in pieces else -1] for p in parts], axis=0)
        assert np.exp(scores) == pytest.approx(total)


def test_long_words_are_summed_whole(monkeypatch):
    rng = np.random.default_rng(1)
    vocabulary = language.Vocabulary(["a", "ab", "b", "ba", "▁", "▁a", "bab", "abbab"])
    model = language.LanguageModel(vocabulary, ["x", "y"], rng.random((vocabulary.unknown + 1, 2)))
    words = ["".join(rng.choice(list("abc"), n)) for n in (1, 5, 17, 40)]
    whole = model.word_scores(pa.array(words))
    monkeypatch.setattr(language, "LETTERS", 7)
    assert np.allclose([model._long_score(w) for w in words], whole)
    # Twice as long is about twice as rare, also far below the smallest float.
    once, twice = model.word_scores(pa.array(["abc" * 3000, "abc" * 6000]))
    assert np.allclose(twice, 2 * once, rtol=1e-2) and (once < -1000).all()


def test_vowel_signs_belong_to_words():
    assert letter_words(pa.array(["हिन्दी भाषा, e\u0301a 12"])).distinct.to_pylist() == ["हिन्दी", "भाषा", "e\u0301a"]


def test_held_out_texts(odd_docs, odd_rows):
    model = language.fit_languages(odd_docs.where(learnable()), PATH)
    found = {r.doc_id: r for r in language.identify(odd_docs, model).collect()}
    for doc, text, lang, _ in odd_rows:
        if not text or not any(c.isalpha() for c in text):
            assert (found[doc].lang_pred, found[doc].score) == ("und", 0.0)
        elif lang and doc and 0 < doc <= 60:
            assert found[doc].lang_pred == lang
        assert 0 <= found[doc].score <= 1
    assert language.identify(odd_docs, model).count() == len(odd_rows)


def test_real_texts(spark, oracle_dir):
    docs = spark.read.parquet(f"{oracle_dir}/documents.parquet")
    model = language.fit_languages(docs.where(learnable()), PATH, sample=50)
    held_out = docs.where(~learnable())
    rows = language.identify(held_out, model).join(held_out.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    assert np.mean([r.known for r in rows]) > 0.995
    # In Japanese, Russian and Greek, and typed at random.
    others = ["これは日本語の文章です。今日は天気がいいですね。", "Это русский текст о погоде и людях в городе.", "Αυτό είναι ένα κείμενο για τον καιρό", "xkq zvbn wqrt plkj mnbv qwzx hjkl gfds"]
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(others)], "doc_id long, text string")
    assert [r.known for r in language.identify(texts, model).collect()] == [False] * 4


def test_nothing_to_learn_from(odd_docs, no_docs):
    model = language.fit_languages(no_docs, PATH)
    assert {r.lang_pred for r in language.identify(odd_docs, model).collect()} == {"und"}
    assert language.identify(no_docs, model).count() == 0
