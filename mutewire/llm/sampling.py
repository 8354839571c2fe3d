"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def learnable(doc_id: str = "doc_id") -> Column:
    """True for the four fifths of the ids that models may learn from; the rest is held out."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 != 0


def per_class(rows: DataFrame, label: str, doc_id: str, size: int) -> DataFrame:
    """About ``size`` rows of each label value, or all where it has fewer, chosen by a hash of the id."""
    known = rows.where(F.col(label).isNotNull())
    rates = known.groupBy(F.col(label).alias("_label")).agg((F.lit(float(size)) / F.count("*")).alias("_rate"))
    draw = F.pmod(F.xxhash64(F.col(doc_id), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    # One row for each value of the label.
    return known.join(F.broadcast(rates), (F.col(label) == F.col("_label")) & (draw < F.col("_rate"))).drop("_label", "_rate")
