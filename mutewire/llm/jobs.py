"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic, quality) and
``embeddings`` (vec_id, embedding) are Parquet tables in the folder.  Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from mutewire.llm import backoff, exact, language, licences, mixing, neighbours, packing, quality, sharding, simhash, toxicity
from mutewire.llm.sampling import learnable


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), "vec_id % 20 = 0", 20)


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How predictable each document is from runs of up to three tokens in the corpus, itself included."""
    return backoff.score_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), order=3)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and the licence notices in it."""
    return licences.scan_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays.

    Half of the documents, by a hash of their id, are the snapshot; the others
    come in as a new batch.
    """
    docs = _table(spark, folder, "documents")
    arrived = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    classes = exact.add_batch(exact.build_snapshot(docs.where(~arrived)), docs.where(arrived))
    return exact.label_copies(docs, classes)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = language.fit_languages(docs.where(learnable()), tokenizer_file("piece_bpe_32k.model"))
    return language.identify(docs, model).select("doc_id", (~learnable()).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles, and its group at 2 differing bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, radius=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies, with a checksum of its ids."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, with its toxic passages."""
    docs = _table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").where(learnable()))
    found = toxicity.find_toxic(docs, model)
    return found.select("doc_id", (~learnable()).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal bytes."""
    placed = sharding.shard(_table(spark, folder, "documents"), 24)
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return placed.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being of good quality, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.rate_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
