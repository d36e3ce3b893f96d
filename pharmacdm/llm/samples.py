"""Bounded samples of labelled rows for fitting classifiers, and folds that hold rows out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no classifier learns from; rows without id are held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(True))


def per_label(documents: DataFrame, labels: DataFrame, label: str, most: int) -> list:
    """Text and label of at most ``most`` rows of each label, chosen by a hash of doc_id, in a fixed order.

    ``labels`` has doc_id and the label.  The rows are chosen without their
    texts, so that only those of the sample, ``most`` for each label, are moved.
    Of a label with many rows only those with the lowest hashes, about twice
    ``most``, are put in order, so no task sees all rows of a label.
    """
    hashed = F.xxhash64("doc_id")
    sizes = labels.groupBy(label).agg(F.count(F.lit(1)).alias("size"))
    low = labels.select("doc_id", label).join(F.broadcast(sizes), label).filter(hashed / 2.0**64 + 0.5 <= F.lit(2.0 * most) / F.col("size"))
    place = F.row_number().over(Window.partitionBy(label).orderBy(hashed, "doc_id"))
    chosen = low.withColumn("place", place).filter(F.col("place") <= most).select("doc_id", label)
    texts = documents.filter("text <> ''").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return sorted((r["text"], r[label]) for r in texts.select("text", label).collect())
