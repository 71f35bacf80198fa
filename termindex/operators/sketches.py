"""Approximate statistics with stated error bounds, from mergeable sketches.

Each estimate is a single aggregate whose per-task state is a fixed-size
sketch (HyperLogLog++ registers or a Greenwald-Khanna summary), merged across
tasks, so its memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation. 0.007 gives 2^15 registers and a
# standard error near 0.57%, so a 2% bound lies about 3.5 standard errors away;
# 2^16 registers would double the cost of every partial sketch.
VOCABULARY_RSD = 0.007

# Greenwald-Khanna accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000

DF_QUANTILES = (0.5, 0.9, 0.99, 0.999)
LENGTH_QUANTILES = (0.5, 0.9, 0.99)


def approx_vocabulary_size(tokens: DataFrame, rsd: float = VOCABULARY_RSD) -> DataFrame:
    """One row ``distinct_terms``: the HyperLogLog++ estimate of distinct words (0 if none)."""
    return tokens.agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))


def approx_quantiles(values: DataFrame, column: str, probabilities, out: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row per probability ``p``: a value of ``column`` held by some row near rank ``p``.

    The Greenwald-Khanna summary returns values that occur in the data, with
    rank error at most ``1/accuracy`` of the rows. No rows if ``values`` is
    empty.
    """
    probs = list(probabilities)
    summary = values.agg(F.percentile_approx(column, probs, accuracy).alias("q"))
    exploded = summary.where(F.col("q").isNotNull()).select(
        F.posexplode("q").alias("i", out)
    )
    p_of = F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1)
    return exploded.select(p_of.alias("p"), F.col(out).cast("long").alias(out))


def heavy_terms(stats: DataFrame, documents: DataFrame, share: float = 0.01) -> DataFrame:
    """Words in at least ``share`` of the documents: ``(term, approx_df)``.

    ``stats`` holds ``(term, df)`` and ``documents`` one row per document.
    The document frequencies come from the partially aggregated index and are
    exact, which is inside any stated error. The document count is a single
    number read once before the filter.
    """
    n_docs = documents.count()
    return stats.where(F.col("df") >= F.lit(share * n_docs)).select(
        "term", F.col("df").cast("double").alias("approx_df")
    )
