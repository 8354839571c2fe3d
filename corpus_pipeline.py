"""Prepares a corpus for training: from raw documents to packed token sequences.

``run(spark, folder)`` applies the stages in turn to the folder's documents.  Each
stage reads what the one before it kept, written as Parquet below the session's
checkpoint folder.  Every row is a document of its own, also if it shares its doc_id
with others or has none: of rows that came twice, one stays.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from mutewire.llm import exact, language, mixing, packing, simhash
from mutewire.llm.components import store
from mutewire.llm.jobs import tokenizer_file
from mutewire.llm.sampling import learnable
from mutewire.scratch import fresh_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text fits one of the labelled languages; those in others and those without any letter go."""
    model = language.fit_languages(docs.where(learnable()), tokenizer_file("piece_bpe_32k.model"))
    rows = _with_rows(docs)
    known = language.identify(rows, model, doc_id="_row").where("known")
    return _keep(rows, known.select("doc_id"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest doc_id."""
    arrived = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1
    rows = _with_rows(docs, null_first=True)
    classes = exact.add_batch(exact.build_snapshot(rows.where(~arrived), doc_id="_row"), rows.where(arrived), doc_id="_row")
    return _keep(rows, classes.select("keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest doc_id."""
    rows = _with_rows(docs)
    return _keep(rows, simhash.near_duplicates(rows, shingle=3, radius=2, doc_id="_row").where("doc_id <=> component_id").select("doc_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    rows = _with_rows(docs)
    copies = mixing.mix(rows, doc_id="_row").where("copies > 0").select(*_place("doc_id"), F.col("copies").cast("int").alias("_copies"))
    taken = _at_place(rows, copies, "inner")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), "_copies")).alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two length, ready to be read in batches of equal length."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


def _with_rows(docs: DataFrame, null_first: bool = False) -> DataFrame:
    """``docs`` with ``_row``, which orders rows by doc_id and tells all of them apart by their places in the stored files.

    ``docs`` is a Parquet table as it was read; anything that isn't read from files is stored first.
    """
    group = F.col("doc_id").isNotNull() if null_first else F.col("doc_id").isNull()
    row = F.struct(group.alias("group"), F.col("doc_id").cast("long").alias("doc_id"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return docs.withColumn("_row", row)
    except AnalysisException:
        return store(docs, "rows").withColumn("_row", row)


def _place(row: str) -> list[Column]:
    """Where a row lies in the stored files."""
    return [F.col(f"{row}.file").alias("_file"), F.col(f"{row}.place").alias("_place")]


def _at_place(rows: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """``rows`` joined with ``chosen`` (_file, _place, ...) by their places."""
    return rows.join(chosen, (F.col("_row.file") == F.col("_file")) & (F.col("_row.place") == F.col("_place")), how)


def _keep(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows that the only column of ``chosen`` names."""
    return _at_place(rows, chosen.select(*_place(chosen.columns[0])), "left_semi").drop("_row")


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents after all stages, stored as one folder for each length."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    packed, path = STAGES[-1][1](spark, docs, folder), fresh_path(spark, "packing")
    packing.write_buckets(packed, path)
    return spark.read.schema(packed.schema).parquet(path).select(packed.columns)
