import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from mutewire.llm import quality


def test_votes_equal_plain_ones():
    rng = np.random.default_rng(2)
    labelled, others = (quality.unit(rng.normal(size=(n, 5))) for n in (40, 30))
    labels, shares = rng.integers(0, 2, 40).astype(float), rng.uniform(1, 3, 40)
    model = quality.QualityModel(vectors=labelled, labels=labels, shares=shares, neighbours=6)
    for vector, score in zip(others, model.vote(others)):
        near = sorted(((float(vector @ v), label, share) for v, label, share in zip(labelled, labels, shares)), reverse=True)[:6]
        assert np.isclose(score, sum(s * l * c for c, l, s in near) / sum(s * c for c, _, s in near))


def test_terms_of_a_text():
    owner, uses, distinct = quality.terms(pa.array(["The THE the, 12x!", None, "", "so so so"]))
    found = sorted((int(o), distinct[int(u)].as_py()) for o, u in zip(owner, uses))
    assert [t for o, t in found if o == 0] == ["=12x!", "=the", "=the", "=the,", "~0a!", "~A", "~a", "~a,"]
    assert [t for o, t in found if o == 3] == ["&", "&", "=so", "=so", "=so", "~a", "~a", "~a"]


def test_made_up_noise(spark, make_docs, odd_docs, odd_rows, no_docs):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(300):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(rng.randint(8, 60))]
        rows.append((i, " ".join(f"{w}##" for w in words) if i % 5 == 0 else " ".join(words), None, None))  # invented markup left in the text
        labels.append((i, int(i % 5 != 0), "x"))
    docs, marked = make_docs(rows), spark.createDataFrame(labels + [(900, None, "x"), (None, 1, "x")], "doc_id long, quality int, text string")
    model = quality.fit_quality(docs, marked.where("doc_id % 3 <> 0 or doc_id is null"))
    scores = {r.doc_id: r.score for r in quality.rate_quality(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 != 0) for i in range(300))
    odd = quality.rate_quality(odd_docs, model).collect()
    texts = {d: t for d, t, *_ in odd_rows}
    assert len(odd) == len(odd_rows) and all(0 <= r.score <= 1 for r in odd)
    assert all(r.score == model.prior for r in odd if not (texts[r.doc_id] or "").strip())
    assert quality.rate_quality(no_docs, model).count() == 0


def test_nothing_to_learn_from(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.rate_quality(odd_docs, quality.fit_quality(odd_docs, none)).collect()} == {0.5}
    some = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert quality.fit_quality(no_docs, some).score(pa.array(["a"])).tolist() == [2 / 3]


def test_held_out_real_texts(spark, oracle_dir):
    docs, labels = (spark.read.parquet(f"{oracle_dir}/{n}.parquet") for n in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality(docs, labels.where(~held_out))
    rows = quality.rate_quality(docs, model).join(labels.where(held_out), "doc_id").collect()
    good, bad = ([r.score >= 0.7 for r in rows if r.quality == k] for k in (1, 0))
    assert sum(good) >= 0.97 * len(good) and sum(bad) <= 0.15 * len(bad)
