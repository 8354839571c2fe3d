"""The folder-level jobs: the columns that they derive from what the operators return."""

import os
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from mutewire.llm import jobs, simhash


@pytest.fixture(scope="module")
def folder(spark, odd_docs, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]).write.parquet(f"{path}/documents.parquet")
    labels = [(d, d % 2, int(d % 3 == 0)) for d, *_ in odd_rows[:60]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def texts(odd_rows):
    return {d: t or "" for d, t, *_ in odd_rows if d is not None}


def rest(doc_id, parts):
    return crc32(str(doc_id).encode()) % parts


def test_scores_say_what_was_held_out(spark, folder, texts):
    for job, held_out, least in ((jobs.document_languages, lambda d: rest(d, 5) == 0, None), (jobs.toxic_documents, lambda d: rest(d, 5) == 0, 0.5), (jobs.document_quality, lambda d: rest(d, 4) == 2, 0.7)):
        rows = job(spark, folder).collect()
        assert sorted(r.doc_id for r in rows) == sorted(texts)
        assert all(r.held_out == held_out(r.doc_id) and 0 <= r.score <= 1 for r in rows)
        assert least is None or all(r.predicted == (r.score >= least) for r in rows)


def test_taken_words(spark, folder, texts):
    rows = jobs.source_mix(spark, folder).collect()
    totals = defaultdict(int)
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].encode().split()) and r.taken == r["size"] * r.copies <= 3 * r["size"]
        totals[r.source] += r["size"]
    assert all(r.source_size == totals[r.source] for r in rows)
    assert round(sum({r.source: r.target for r in rows}.values())) == sum(totals.values())


def test_fingerprints_in_hex(spark, folder, texts):
    rows = jobs.near_duplicates(spark, folder).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {d: f"{simhash.fingerprint(t.encode(), 3):016x}" for d, t in texts.items()}


def test_checksums_of_packed_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {d: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for d, t in texts.items()}
    covered = Counter()
    for r in jobs.packed_sequences(spark, folder).collect():
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == crc32(b"".join(i.to_bytes(4, "little") for i in own)) and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id] += r.length
    assert covered == {d: len(i) for d, i in ids.items()}


def test_shards_and_copies(spark, folder, texts):
    rows = jobs.document_shards(spark, folder).collect()
    assert all(r.text_crc32 == crc32(texts[r.doc_id].encode()) and r["size"] == len(texts[r.doc_id].encode()) + 8 for r in rows)
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)} and sorted(r.doc_id for r in rows) == sorted(texts)
    copies = Counter(texts.values())
    assert all(r.group_size == copies[texts[r.doc_id]] and r.keep_id == max(d for d in texts if texts[d] == texts[r.doc_id]) for r in jobs.exact_copies(spark, folder).collect())
