"""Search, keywords, neighbours, relatives, leaks and late files, against values worked out by hand."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from termindex.operators.corpus import distinct_lines
from termindex.operators.leaks import benchmark_leaks
from termindex.operators.reports import document_lengths
from termindex.operators.search import collocations, document_keywords, neighbour_counts, ranked_search
from termindex.streaming import queries, streams


@pytest.fixture(scope="module")
def tf(spark):
    """Document a holds x twice and y once, document b holds y once."""
    return spark.createDataFrame([("x", "a", 2), ("y", "a", 1), ("y", "b", 1)], "term string, doc string, tf long")


def test_keywords(tf):
    found = sorted(map(tuple, document_keywords(tf).collect()))
    assert found == [("a", 1, "x", 2, round(2 * math.log(2), 6)), ("a", 2, "y", 1, 0.0), ("b", 1, "y", 1, 0.0)]


def test_ranked_search(spark, tf):
    words = spark.createDataFrame([("q", "x"), ("q", "y"), ("q", "x"), ("none", "z")], "query string, term string")
    found = sorted(map(tuple, ranked_search(tf, words).collect()))
    # Rarity: ln 2 of x, ln 1.2 of y. Damping: 1.65 in a (3 words), 0.75 in b (1 word); the mean is 2 words.
    first = math.log(2) * 2 * 2.2 / (2 + 1.65) + math.log(1.2) * 2.2 / (1 + 1.65)
    assert found == [("q", 1, "a", pytest.approx(first, abs=1e-6)), ("q", 2, "b", pytest.approx(math.log(1.2) * 2.2 / 1.75, abs=1e-6))]


def test_collocations(spark):
    counts = neighbour_counts(spark.createDataFrame([("a b a b c",), ("a",), (None,)], "text string"))
    # Of 4 pairs, a comes first in 2 and b second in 2.
    assert [tuple(r) for r in collocations(counts, least=2).collect()] == [("a", "b", 2, pytest.approx(math.log(2)))]


def test_benchmark_leaks(spark):
    items = [(1, "One two, three FOUR five"), (2, "six seven"), (3, None), (4, "never seen words"), (None, "seven"), (2, "six seven")]
    texts = [(1, "zero one-two three x four FIVE"), (2, "one two three four five six"), (3, "Six\nseven!"), (3, "six seven"), (None, "six seven"), (4, None)]
    benchmark, documents = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(texts, "doc_id long, text string")
    found = {tuple(r) for r in benchmark_leaks(benchmark, documents, run=3).collect()}
    assert found == {(1, 2, 1, 1.0), (2, 1, 1, 1.0), (3, 0, 0, 0.0), (4, 0, 0, 0.0), (None, 1, 1, 1.0)}
    part = benchmark_leaks(benchmark.where("item_id = 1"), documents.where("doc_id = 1"), run=2).collect()
    # All five words are in runs of two, though not in one stretch.
    assert [tuple(r) for r in part] == [(1, 1, 1, 1.0)]
    assert {tuple(r)[1:] for r in benchmark_leaks(benchmark, documents.limit(0)).collect()} == {(0, 0, 0.0)}
    assert benchmark_leaks(benchmark.limit(0), documents).collect() == []


def test_late_files(spark, tmp_path):
    start = datetime.datetime(2026, 1, 1)
    hours = {"a/in-time": 24, "a/late": 24.5, "a/_hidden": 48, "a/not-landed": None}
    rows = [(path, os.path.basename(path), 1, start, None if h is None else start + datetime.timedelta(hours=h)) for path, h in hours.items()]
    spark.createDataFrame(rows, "path string, file_name string, size long, modified timestamp, landed timestamp").write.parquet(str(tmp_path / "corpus_files.parquet"))
    found = {(r.path, r.lag_hours) for r in queries.late_file_arrivals(spark, str(tmp_path)).collect()}
    assert found == {("a/late", 24.5), ("a/_hidden", 48.0)}


def test_lines_of_a_file_stay_together(spark):
    """Copies go, and one task has all lines of a stretch, so that it can add up their words."""
    rows = [(f"in/{name}.txt.segmented", k * 10, "a b") for name in "abcdefgh" for k in range(50)]
    kept = distinct_lines(spark.createDataFrame(rows + rows[:7], "path string, offset long, text string"), with_landed=False)
    parts = kept.groupBy("path", F.spark_partition_id().alias("part")).count().collect()
    assert sorted(r["count"] for r in parts) == [50] * 8


def test_document_lengths_read_the_corpus_once(spark):
    rows = [("a", "x/a", "p q p"), ("a", "y/a", None), ("a", "x/a", ""), ("b", "b", " ")]
    found = document_lengths(spark.createDataFrame(rows, "doc string, path string, text string"))
    assert {tuple(r) for r in found.collect()} == {("a", 2, 3, 3, 2), ("b", 1, 1, 0, 0)}


def test_saved_batches_are_replaced_not_added(spark, tmp_path):
    """A repeated micro-batch counts once, and touched words get the counts of all micro-batches."""
    first, second = (spark.createDataFrame(rows, "doc string, text string") for rows in ([("a", "x x y")], [("a", "x"), ("b", "x")]))
    for lines, number in ((first, 0), (first, 0), (second, 1), (second, 1)):
        found = {tuple(r) for r in streams.term_stat_updates(lines, str(tmp_path / "counts"), number).collect()}
    assert found == {("x", 4, 2, 2.0)}
