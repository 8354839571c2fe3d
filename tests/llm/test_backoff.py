import math
import os
import random
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from mutewire.llm import backoff
from tests.llm.conftest import sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_scores_equal_brute_force(odd_docs, odd_rows):
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    texts = {doc: Counter() for doc, *_ in odd_rows}
    for doc, text, *_ in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        texts[doc].update(zip([None, *ids], ids))
    repeated = Counter(doc for doc, *_ in odd_rows)  # each row's pairs are seen in its repeats
    pairs = sum(texts.values(), Counter())
    first, second = Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    for r in backoff.score_documents(odd_docs, PATH).collect():
        own, total = texts[r.doc_id], 0.0
        for (a, b), n in own.items():
            seen = pairs[a, b] > n / repeated[r.doc_id]
            total += n * math.log(pairs[a, b] / first[a] if seen else 0.4 * second[b] / pairs.total())
        assert (r.tokens, r.log_score) == (own.total(), pytest.approx(total))
        assert r.perplexity == (pytest.approx(math.exp(-total / own.total())) if own else None)


@pytest.mark.parametrize("order", [3, 4])
def test_longer_runs_back_off_step_by_step(make_docs, order):
    texts = ["the cat sat on the mat", "the cat sat on a hat", "a dog sat on the mat the cat sat on", "on the mat on the mat on the mat", "mat the on sat cat the", ""]
    tokenizer = Tokenizer.from_file(PATH)
    runs = [[*[None] * (order - 1), *tokenizer.encode(t, add_special_tokens=False).ids] for t in texts]
    own = [Counter(tuple(r[i - n + 1 : i + 1]) for i in range(order - 1, len(r)) for n in range(1, order + 1)) for r in runs]
    every = sum(own, Counter())
    tokens = sum(n for gram, n in every.items() if len(gram) == 1)

    def score(gram, uses):
        if len(gram) == 1:
            return every[gram] / tokens
        if every[gram] > uses[gram]:
            return every[gram] / sum(n for g, n in every.items() if len(g) == len(gram) and g[:-1] == gram[:-1])
        return 0.4 * score(gram[1:], uses)

    wanted = {i: sum(n * math.log(score(g, uses)) for g, n in uses.items() if len(g) == order) for i, uses in enumerate(own)}
    found = backoff.score_documents(make_docs([(i, t, None, None) for i, t in enumerate(texts)]), PATH, order=order).collect()
    assert {r.doc_id: r.log_score for r in found} == pytest.approx(wanted)


def test_no_documents(no_docs):
    assert backoff.score_documents(no_docs, PATH).count() == 0


def test_ngrams_that_documents_share_take_little_disk(spark):
    """Shuffled are the distinct n-grams of the corpus's parts, not those of every document."""
    rng = random.Random(7)
    sentences = [sentence(rng, "en", 12) for _ in range(300)]  # made up for the test
    texts = [". ".join(rng.sample(sentences, 60)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    folders = list(spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())

    def shuffled() -> dict[Path, int]:
        return {file: file.stat().st_size for folder in folders for file in Path(folder).rglob("shuffle_*.data")}

    before, limit = shuffled(), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as where the counts are too large to broadcast
    try:
        assert len(backoff.score_documents(docs, PATH, order=3).collect()) == len(texts)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sum(size for file, size in shuffled().items() if file not in before) < sum(map(len, texts))
