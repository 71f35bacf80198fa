"""What the index is asked for: ranked documents, keywords and neighbouring words.

All of them start from counts, so a word or document that holds a large part
of the corpus is a few pre-aggregated rows by the time of a join or ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termindex.functions.text import words

# BM25: how soon repeats of a word stop counting, and how much length matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def _best(scored: DataFrame, group: str, tie: str, limit: int) -> DataFrame:
    """The ``limit`` highest scores of each group with their ``rank``, ties in byte order of ``tie``."""
    order = Window.partitionBy(group).orderBy(F.desc("score"), tie)
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def document_keywords(tf: DataFrame, limit: int = 10) -> DataFrame:
    """``(doc, rank, term, tf, score)``: the words that set each document apart, by TF-IDF.

    ``tf`` is read several times, so pass a written table.
    """
    documents = tf.agg(F.count_distinct("doc")).scalar()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    score = F.round(F.col("tf") * F.ln(documents / F.col("df")), 6)
    scored = tf.join(df, "term").select("doc", "term", "tf", score.alias("score"))
    return _best(scored, "doc", "term", limit).select("doc", "rank", "term", "tf", "score")


def ranked_search(tf: DataFrame, queries: DataFrame, limit: int = 10) -> DataFrame:
    """``(query, rank, doc, score)``: the best documents of each query, by BM25.

    ``queries`` holds ``(query, term)``; repeated rows count once. ``tf`` is
    read several times, so pass a written table.
    """
    lengths = tf.groupBy("doc").agg(F.sum("tf").alias("length"))
    documents = lengths.agg(F.count(F.lit(1))).scalar()
    mean_length = lengths.agg(F.avg("length")).scalar()
    hits = tf.join(queries.select("query", "term").distinct(), "term")
    df = tf.join(queries.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.ln(1 + (documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    weight = rarity * F.col("tf") * (SATURATION + 1) / (F.col("tf") + damping)
    scored = hits.join(df, "term").join(lengths, "doc").groupBy("query", "doc").agg(F.round(F.sum(weight), 6).alias("score"))
    return _best(scored, "query", "doc", limit).select("query", "rank", "doc", "score")


def neighbour_counts(lines: DataFrame) -> DataFrame:
    """``(first_term, second_term, pairs)``: how often a word directly follows another in a line."""
    found = lines.select(words(F.col("text")).alias("words")).where(F.size("words") > 1)
    ends = F.arrays_zip(
        F.slice("words", F.lit(1), F.size("words") - 1).alias("first_term"),
        F.slice("words", F.lit(2), F.size("words") - 1).alias("second_term"),
    )
    return found.select(F.inline(ends)).toDF("first_term", "second_term").groupBy("first_term", "second_term").agg(F.count(F.lit(1)).alias("pairs"))


def collocations(counts: DataFrame, least: int = 5) -> DataFrame:
    """Neighbours seen ``least`` times or more, with their pointwise mutual information.

    ``counts`` comes from ``neighbour_counts`` and is read several times, so
    pass a written table. Rarer pairs count in the totals.
    """
    total = counts.agg(F.sum("pairs")).scalar()
    firsts = counts.groupBy("first_term").agg(F.sum("pairs").cast("double").alias("as_first"))
    seconds = counts.groupBy("second_term").agg(F.sum("pairs").cast("double").alias("as_second"))
    joined = counts.where(F.col("pairs") >= least).join(firsts, "first_term").join(seconds, "second_term")
    strength = F.ln(F.col("pairs").cast("double") * total / (F.col("as_first") * F.col("as_second")))
    return joined.select("first_term", "second_term", "pairs", strength.alias("pmi"))
