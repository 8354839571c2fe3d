"""Small made-up document tables with odd rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, digest string, bucket string, copies string, fingerprint string, shard string, score string, at string"
SYLLABLES = {"en": ["the", "ing", "wh", "er", "sh", "ly"], "de": ["sch", "ung", "ich", "ein", "pf", "heit"]}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    """Words that look like nothing but their language's syllables."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source) with nulls, empty, blank and very long texts, ties and repeated rows."""
    rng = random.Random(5)
    rows = [(i, sentence(rng, "en" if i % 2 else "de", rng.randint(1, 60)), "en" if i % 2 else "de", f"s{i % 3}") for i in range(1, 61)]
    same = rows[7][1]
    rows += [(70, None, None, None), (71, "", "en", "s0"), (72, " \t\n ", None, "s1"), (73, "12 34 ## 56", "de", None), (74, sentence(rng, "en", 30_000), "en", "s1")]
    rows += [(80 + i, same, "en", "s2") for i in range(9)] + [(90, same + " end", "en", "s2"), (91, "Ünïcode  ẞtraße\r\nẞ x" * 3, "de", "ß")]
    rows += [(-5, same.upper(), None, "s0"), (95, None, "en", "s1"), (96, "x" * 5000, "en", "s1"), (None, "no id " + same[:40], "en", "s1")]
    return rows + [rows[3], rows[3], rows[60]]


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds documents whose other columns have names that the operators use themselves."""

    def make(rows: list[tuple]):
        return spark.createDataFrame([(*r, None, *["x"] * 8) for r in rows], SCHEMA).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs, odd_rows):
    return make_docs(odd_rows)


@pytest.fixture(scope="session")
def no_docs(make_docs):
    return make_docs([])
