"""How much of a benchmark stands in a corpus.

Texts are compared by runs of consecutive words, so case, marks and white
space do not matter. All runs are hashed inside Spark, in one pass over the
corpus however many benchmark items there are.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are runs of letters, marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(WORD), 0)


def _run(words: str, length: int | Column, start: Column) -> Column:
    """A run's first word, counted from 0, and 96 bits that stand for its words."""
    run = F.slice(words, start + 1, length)
    return F.struct(start.alias("start"), F.xxhash64(run).alias("key"), F.hash(run).alias("check"))


def _runs(words: str, length: int) -> Column:
    """Every run of ``length`` words."""
    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, partial(_run, words, length))


def benchmark_leaks(benchmark: DataFrame, documents: DataFrame, run: int = 8) -> DataFrame:
    """``(item_id, documents, whole_documents, top_share)``: where each benchmark item has leaked to.

    A document holds a word of an item if it has that word and its neighbours,
    ``run`` words in a row, or all words of a shorter item. ``documents`` counts
    those that hold any word, ``whole_documents`` those that hold all, and
    ``top_share`` is the largest share of an item's words in one document.

    ``benchmark`` needs ``item_id`` and ``text``, ``documents`` needs ``doc_id``
    and ``text``. Repeated rows count once. Texts under one doc_id are parts of
    one document; of different texts under one item_id the first in byte order
    counts. Items without words have zeros; rows without a doc_id are left out.
    """
    items = benchmark.groupBy("item_id").agg(F.min("text").alias("text")).select("item_id", _words(F.col("text")).alias("words"))
    items = items.select("item_id", "words", F.size("words").alias("size"), F.least(F.size("words"), F.lit(run)).alias("length"))
    # At most one length for each number up to ``run``.
    lengths = sorted(r.length for r in items.where("length > 0").select("length").distinct().collect())
    if not lengths:
        return items.select("item_id", *(F.lit(0).cast("long").alias(c) for c in ("documents", "whole_documents")), F.lit(0.0).alias("top_share"))

    def all_runs(words: str) -> Column:
        return F.concat(*(_runs(words, length) for length in lengths))

    own = F.transform(F.sequence(F.lit(0), F.col("size") - F.col("length")), lambda start: _run("words", F.col("length"), start))
    wanted = items.where("length > 0").select("item_id", "size", "length", F.inline(own))
    texts = documents.where("doc_id is not null").select("doc_id", _words(F.col("text")).alias("words"))
    seen = texts.select("doc_id", F.inline(all_runs("words"))).select("doc_id", "key", "check")
    hits = seen.join(wanted, ["key", "check"]).select("item_id", "doc_id", "size", "length", "start").distinct()

    # Runs overlap, so each adds the words up to the next one.
    following = F.lead("start").over(Window.partitionBy("item_id", "doc_id").orderBy("start"))
    held = hits.withColumn("words", F.least(F.col("length"), following - F.col("start")))
    shares = held.groupBy("item_id", "doc_id").agg((F.sum("words") / F.max("size")).alias("share"))
    found = shares.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("share") == 1).alias("whole_documents"), F.max("share").alias("top_share")
    )
    matched = found.withColumnRenamed("item_id", "found_id")
    return items.join(matched, F.col("item_id").eqNullSafe(F.col("found_id")), "left").select("item_id", "documents", "whole_documents", "top_share").na.fill(0, ["documents", "whole_documents", "top_share"])
