"""Labelled documents for training and held-out tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in FOLDS is held out.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id as text, modulo FOLDS, is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Texts and labels ``(doc_id, text, label)`` of up to ``limit`` documents that are not held out.

    The choice depends on a hash of the ids alone. Null labels are ignored; of
    several labels for a document the largest counts. The labels kept are at
    most ``limit`` short rows, so they are broadcast and no text is shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.groupBy(F.col("doc_id").cast("long").alias("labelled_id")).agg(F.max(label).cast("int").alias("label"))
    known = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(limit)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(F.broadcast(known), F.col("doc_id") == F.col("labelled_id")).select("doc_id", "text", "label")
