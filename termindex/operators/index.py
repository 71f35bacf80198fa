"""Term frequencies, statistics and posting lists.

``tf`` rows ``(term, doc, tf)`` are the large-scale form of the index: one
row per posting. Statistics are aggregated from them with partial (map-side)
aggregation at both levels, so a word that occurs everywhere or a document
that holds a third of the corpus never concentrates raw rows in one task.
Only tables with one row per word and all of its postings build a per-word
array; index and report records are written posting by posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termindex.functions.text import record_order


def term_frequency(tokens: DataFrame) -> DataFrame:
    """``(term, doc, tf)``: occurrences of each word in each document, ``tf >= 1``."""
    return tokens.groupBy("term", "doc").agg(F.count(F.lit(1)).alias("tf"))


def _statistics(tf: DataFrame):
    return [
        F.sum("tf").alias("cf"),
        F.count(F.lit(1)).alias("df"),
    ]


def term_statistics(tf: DataFrame) -> DataFrame:
    """``(term, cf, df, avg_tf)``: total occurrences, containing documents, and their ratio.

    ``avg_tf`` is the mean count per containing document, so it is at least
    1; the corpus size plays no part.
    """
    stats = tf.groupBy("term").agg(*_statistics(tf))
    return stats.select("term", "cf", "df", (F.col("cf") / F.col("df")).alias("avg_tf"))


def _postings() -> F.Column:
    # Structs compare field by field, and strings by their UTF-8 bytes, so the
    # postings come out in byte order of document name ('10' before '9').
    return F.sort_array(F.collect_list(F.struct("doc", "tf"))).alias("postings")


def posting_lists(tf: DataFrame) -> DataFrame:
    """``(term, postings)`` with ``postings`` an array of ``(doc, tf)`` in document byte order."""
    return tf.groupBy("term").agg(_postings())


def index_entries(tf: DataFrame) -> DataFrame:
    """``(term, cf, df, avg_tf, postings)``: statistics and posting list in one aggregate."""
    entries = tf.groupBy("term").agg(*_statistics(tf), _postings())
    return entries.select(
        "term", "cf", "df", (F.col("cf") / F.col("df")).alias("avg_tf"), "postings"
    )


def postings_in_record_order(tf: DataFrame) -> DataFrame:
    """``(record_key, term, doc, tf, place, cf, df)``: postings range-partitioned in record order.

    Within a word the postings stand in byte order of document name, ``place``
    counts them from 1, and ``cf`` and ``df`` are the word's totals. A word's
    postings are sorted and totalled in buffers that spill to disk and never
    gathered in an array, so a word may stand in any number of documents.
    """
    # The record key holds the word, which need not be shuffled beside it.
    keyed = tf.select(record_order(F.col("term")).alias("record_key"), "doc", "tf").repartitionByRange("record_key")
    word = Window.partitionBy("record_key").orderBy("doc")
    whole = word.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return keyed.select(
        "record_key",
        F.left("record_key", F.length("record_key") - 1).alias("term"),
        "doc",
        "tf",
        F.row_number().over(word).alias("place"),
        F.sum("tf").over(whole).alias("cf"),
        F.count(F.lit(1)).over(whole).alias("df"),
    ).sortWithinPartitions("record_key", "doc")
