"""Withdrawing files from a saved index, worked out by hand."""

from __future__ import annotations

from termindex.plans import incremental
from termindex.sources import storage

# Two copies of a document in two folders, and another document.
LINES = [
    ("a/one.txt.segmented", 0, "x x y"),
    ("b/one.txt.segmented", 0, "x z"),
    ("a/two.txt.segmented", 0, "y"),
    ("a/two.txt.segmented", 2, None),
]


def test_repeated_withdrawal_subtracts_once(spark, scratch):
    lines = spark.createDataFrame(LINES, "path string, offset long, text string")
    incremental.save_index(lines, f"{scratch}/index")
    for _ in range(2):
        report = incremental.withdraw(lines.where("path like 'b/%'"), f"{scratch}/index", f"{scratch}/remaining")
        assert sorted(map(tuple, report.collect())) == [("x", 3, 1, 2, 1), ("z", 1, 1, 0, 0)]
        left = spark.read.parquet(storage.saved(spark, f"{scratch}/remaining/counts"))
        assert sorted((r.term, r.doc, r.tf) for r in left.collect()) == [("x", "one", 2), ("y", "one", 1), ("y", "two", 1)]


def test_withdrawing_nothing_reports_nothing(spark, scratch):
    lines = spark.createDataFrame(LINES, "path string, offset long, text string")
    incremental.save_index(lines, f"{scratch}/index")
    assert incremental.withdraw(lines.where("false"), f"{scratch}/index", f"{scratch}/remaining").isEmpty()
