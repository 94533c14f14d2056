"""Bounded samples of labelled documents, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket(doc_id: F.Column, folds: int) -> F.Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def examples(docs: DataFrame, known: DataFrame, rows: int) -> DataFrame:
    """(label, text) of up to ``rows`` documents of each label, whole and not empty, chosen
    by a hash of the id.

    ``known`` (doc_id, label) may hold several labels per document; the least counts. Only
    ids are compared to choose the sample. The texts are then read in one scan that looks
    for at most ``rows`` ids per label, so no text is shuffled."""
    labelled = known.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    first = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("place", F.row_number().over(first)).where(F.col("place") <= rows)
    picked = chosen.select("doc_id", "label").collect()
    ids = docs.sparkSession.createDataFrame(picked, labelled.schema)
    found = docs.where(F.col("doc_id").isin([r["doc_id"] for r in picked])) if picked else docs.limit(0)
    return found.where("text <> ''").join(F.broadcast(ids), "doc_id").select("label", "text")


def quality_texts(docs: DataFrame, labels: DataFrame, rows: int) -> tuple[list[str], list[str]]:
    """Texts of good and of bad quality, up to ``rows`` each, in the same order every time."""
    found = examples(docs, labels.select("doc_id", F.col("quality").alias("label")).where("label in (0, 1)"), rows).collect()
    return tuple(sorted(r["text"] for r in found if r["label"] == value) for value in (1, 0))
