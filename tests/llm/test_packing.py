import os

import numpy as np
from tokenizers import Tokenizer

from mutewire.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_give_back_every_token(odd_docs, odd_rows):
    tokenizer = Tokenizer.from_file(PATH)
    wanted = sorted([doc or 0, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc, text, *_ in odd_rows)
    rows = packing.pack(odd_docs, PATH, end_id=2, longest=256).collect()
    assert all(r.offset == 0 and r.length <= 256 and r.length & (r.length - 1) == 0 and len(r.tokens) == 4 * r.length for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)
    found, current = [], None
    for r in sorted(rows, key=lambda r: r.sequence_id):
        if r.start == 0:
            current = [r.doc_id or 0]
            found.append(current)
        assert len(current) == 1 + r.start
        current += np.frombuffer(r.tokens, "<u4").tolist()
        assert r.doc_tokens >= r.start + r.length
    assert sorted(found) == wanted


def test_ids_are_those_of_the_whole_text(make_docs):
    texts = ["<|endoftext|> A", "A<|endoftext|>B c.<|ENDOFTEXT|> <|startoftext|>, d", "a b c\x1cd\x85e​f", "ΑΣ σΣ ς", "é ́x İ", "don't\tDON'T\x0b's", "12345 ½ ² …!!!", "İ. İİ, iİ!",  "Ab.C,,d;'s. e.\u0301 i\u0307:!?x É.É"]
    tokenizer = Tokenizer.from_file(PATH)
    rows = packing.pack(make_docs([(i, t, None, None) for i, t in enumerate(texts)]), PATH, end_id=2).orderBy("doc_id", "start").collect()
    for i, text in enumerate(texts):
        ids = np.frombuffer(b"".join(r.tokens for r in rows if r.doc_id == i), "<u4").tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 2], text


def test_buckets_hold_one_length(odd_docs, spark, scratch):
    packing.write_buckets(packing.pack(odd_docs, PATH, end_id=2, longest=64), f"{scratch}/packed")
    assert {int(n.removeprefix("length=")) for n in os.listdir(f"{scratch}/packed") if n.startswith("length=")} <= {1, 2, 4, 8, 16, 32, 64}
    assert spark.read.parquet(f"{scratch}/packed/length=64").where("length(tokens) <> 256").count() == 0


def test_no_documents(no_docs):
    assert packing.pack(no_docs, PATH, end_id=2).count() == 0
