"""Incremental indexing: save per-(word, document) counts, add later lines, merge.

Counts are additive, so the index of old and new lines together is the sum
of the saved counts and the counts of the new lines; statistics are then
derived from the merged counts exactly as from a full rebuild. Copies of a
landed line share its ``landed`` time, so splitting lines by ``landed`` never
puts a line and its copy on different sides.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.functions.text import DOC_SUFFIX_CHARS
from termindex.functions.time import utc_day
from termindex.operators import cells as cell_ops
from termindex.operators.corpus import load_corpus
from termindex.operators.index import term_frequency, term_statistics
from termindex.operators.tokens import token_occurrences
from termindex.sources import storage
from termindex.sources.term_table import read_term_table, write_term_table


def merge_counts(saved: DataFrame, fresh: DataFrame) -> DataFrame:
    """Sum two ``(term, doc, tf)`` count tables."""
    both = saved.select("term", "doc", "tf").unionByName(fresh.select("term", "doc", "tf"))
    return both.groupBy("term", "doc").agg(F.sum("tf").alias("tf"))


def index_before(lines: DataFrame, cutoff: datetime.datetime, state: str, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """Run one: count the lines landed before ``cutoff`` and save the counts to ``state``.

    If ``state`` already holds a complete save (a restarted run), it is reused.
    """
    spark = lines.sparkSession
    if complete := storage.saved(spark, state):
        return spark.read.parquet(complete)
    early = lines.where(F.col("landed") < F.lit(cutoff))
    tf = term_frequency(token_occurrences(load_corpus(early, strip_chars, with_landed=False)))
    return storage.save(tf, state)


def index_after(lines: DataFrame, cutoff: datetime.datetime, state: str, merged: str,
                strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """Run two: add the lines landed at or after ``cutoff`` to the saved counts.

    Only later lines are read; the saved counts are not changed, so repeating
    run two gives the same merged counts, plus those of any lines landed since.
    Returns the word statistics.
    """
    spark = lines.sparkSession
    complete = storage.saved(spark, state)
    if complete is None:
        raise FileNotFoundError(f"no complete counts of earlier lines in {state}")
    saved = spark.read.parquet(complete)
    late = lines.where(F.col("landed") >= F.lit(cutoff))
    fresh = term_frequency(token_occurrences(load_corpus(late, strip_chars, with_landed=False)))
    return term_statistics(storage.save(merge_counts(saved, fresh), merged))


def save_index(lines: DataFrame, state: str, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """Count all ``lines`` and save the counts to ``state``; a complete save is reused."""
    spark = lines.sparkSession
    if complete := storage.saved(spark, state):
        return spark.read.parquet(complete)
    return storage.save(term_frequency(token_occurrences(load_corpus(lines, strip_chars, with_landed=False))), state)


def withdraw(withdrawn: DataFrame, state: str, remaining: str, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """Take the ``withdrawn`` lines out of the counts in ``state`` and save the rest to ``remaining``.

    Only the withdrawn lines are read. The counts in ``state`` stay as they
    are, so a repeated or restarted withdrawal subtracts nothing twice. Returns
    every withdrawn word with its counts before (``cf``, ``df``) and after
    (``cf_left``, ``df_left``, 0 if no occurrence is left).
    """
    spark = withdrawn.sparkSession
    complete = storage.saved(spark, state)
    if complete is None:
        raise FileNotFoundError(f"no complete counts in {state}")
    full = spark.read.parquet(complete)
    gone = storage.save(term_frequency(token_occurrences(load_corpus(withdrawn, strip_chars, with_landed=False))), f"{remaining}/withdrawn")
    left = merge_counts(full, gone.withColumn("tf", -F.col("tf"))).where(F.col("tf") > 0)
    after = term_statistics(storage.save(left, f"{remaining}/counts"))
    after = after.select("term", F.col("cf").alias("cf_left"), F.col("df").alias("df_left"))
    before = term_statistics(full).select("term", "cf", "df")
    return before.join(gone.select("term").distinct(), "term", "left_semi").join(after, "term", "left").na.fill(0, ["cf_left", "df_left"])


def daily_means(lines: DataFrame, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """``(day, term, cf, df, avg_tf)``: word statistics of each landing day on its own."""
    corpus = load_corpus(lines, strip_chars).withColumn("day", utc_day(F.col("landed")))
    tokens = token_occurrences(corpus, keep=("day", "doc"))
    tf = tokens.groupBy("day", "term", "doc").agg(F.count(F.lit(1)).alias("tf"))
    stats = tf.groupBy("day", "term").agg(F.sum("tf").alias("cf"), F.count(F.lit(1)).alias("df"))
    return stats.select("day", "term", "cf", "df", (F.col("cf") / F.col("df")).alias("avg_tf"))


def replay_daily_upserts(lines: DataFrame, table: str, work: str, strip_chars: int = DOC_SUFFIX_CHARS) -> str:
    """Replay the index job's upsert once per landing day, in date order.

    The per-day statistics of all days are computed in one pass and saved,
    partitioned by day, to ``work``; then each day's means are upserted into
    ``table`` as its own snapshot. ``work/progress`` records the last day
    completed, so a restarted replay resumes after it (re-running a day that
    was written but not yet recorded writes the same cells again). Returns
    the final snapshot.
    """
    spark = lines.sparkSession
    per_day_path = f"{work}/daily_means"
    if complete := storage.saved(spark, per_day_path):
        per_day = spark.read.parquet(complete)
    else:
        # A few files a day instead of one from every task.
        by_day = daily_means(lines, strip_chars).repartition("day", F.pmod(F.hash("term"), F.lit(4)))
        per_day = storage.save(by_day, per_day_path, ("day",))
    # One row per landing day: bounded by the length of the landing window.
    days = sorted(row["day"] for row in per_day.select("day").distinct().collect())
    progress_file = f"{work}/progress"
    done = storage.read_marker(spark, progress_file)
    last_done = datetime.date.fromisoformat(done.strip()) if done else None
    snapshot = None
    for day in days:
        if last_done is not None and day <= last_done:
            continue
        stats = per_day.where(F.col("day") == F.lit(day)).select("term", "avg_tf")
        snapshot = write_term_table(cell_ops.upsert_means(read_term_table(spark, table), stats), table)
        storage.write_marker(spark, progress_file, day.isoformat())
    return snapshot
