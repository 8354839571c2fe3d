import random

import pytest

from mutewire.llm import variants


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters, longest, limit", [("abc", 7, 2000), ("ab", 9, 4), ("aé𐐷", 5, 1)])
def test_every_near_pair_once(spark, letters, longest, limit):
    rng = random.Random(3)
    words = sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(250)} | {"b" * 3000, "b" * 3001, "b" * 1500 + "a" + "b" * 1499})
    vocabulary = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = sorted(tuple(r) for r in variants.near_words(vocabulary, limit).collect())
    assert found == sorted((a, b, i) for a in words for i, b in enumerate(words) if one_edit(a, b))


def test_groups(spark):
    uses = {"colour": 200, "color": 300, "colouor": 8, "colouir": 8, "colouurr": 1, "colours": 40, "letters": 7, "lettres": 7, "tree": 9}
    # Longer each time, and five times as rare: a way of three steps.
    uses |= {"abcdefghijk": 5, "abcdefghij": 25, "abcdefghi": 125, "abcdefgh": 625}
    rows = [(w, "x") for w, n in uses.items() for _ in range(n)] + [(None, "x")] * 9
    found = {r.word: r for r in variants.group_variants(spark.createDataFrame(rows, "word string, form string")).collect()}
    assert found.keys() == {w for w, n in uses.items() if n >= 5 and len(w) >= 6}
    assert [(found[w].form, found[w].n_near, found[w].form_n) for w in ("colour", "colouor", "colours", "letters")] == [(None, 3, None), ("colour", 2, 200), ("colour", 1, 200), (None, 0, None)]
    assert {found[w].root for w in uses if w.startswith("abc")} == {"abcdefgh"} and found["letters"].root == "letters"


def test_no_words(spark):
    assert variants.group_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(odd_docs, odd_rows):
    runs = variants.letter_runs(odd_docs)
    assert [r.word for r in runs.where("doc_id = 91").collect()] == ["Ünïcode", "traße", "xÜnïcode", "traße", "xÜnïcode", "traße", "x"]
    assert runs.where("doc_id in (70, 71, 72)").count() == 0
    assert runs.where("doc_id = 96").first().word == "x" * 5000
