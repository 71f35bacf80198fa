"""Hand-built cases with expected outputs worked out by hand.

All text below is made up for the tests.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from termindex.functions.numbers import shortest_double, two_decimals_half_even, two_decimals_half_up
from termindex.functions.text import record_order
from termindex.operators import cells as cell_ops
from termindex.operators.index import posting_lists, term_frequency, term_statistics
from termindex.operators.tokens import drop_ascii_led, drop_stop_terms, token_occurrences
from termindex.plans import jobs
from termindex.sources import read_lines, read_term_table, read_text_files, write_term_table
from termindex.sources.tables import TERM_CELLS_SCHEMA


def _write(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(data)


def _lines_in_order(spark, path, record_end=None):
    # Part files in name order hold the records in order.
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    out = []
    for part in parts:
        out.extend(r.line for r in read_lines(spark, os.path.join(path, part), record_end).collect())
    return out


@pytest.fixture
def two_files(scratch):
    folder = os.path.join(scratch, "corpus")
    os.makedirs(folder)
    _write(folder, "alpha.txt.segmented", "江湖 江湖 大侠\n江湖 abc\n".encode())
    _write(folder, "beta.txt.segmented", "江湖 は 大侠 大侠\n\n9号 剑\n".encode())
    return folder


def test_index_job_on_two_files(spark, scratch, two_files):
    corpus = jobs.corpus_from_text_files(read_text_files(spark, two_files))
    out, table = os.path.join(scratch, "index"), os.path.join(scratch, "table")
    jobs.index_job(corpus, out, table)
    assert _lines_in_order(spark, out) == [
        "9号\t1.00,\tbeta:1;",
        "abc\t1.00,\talpha:1;",
        "は\t1.00,\tbeta:1;",
        "剑\t1.00,\tbeta:1;",
        "大侠\t1.50,\talpha:1;beta:2;",
        "江湖\t2.00,\talpha:3;beta:1;",
    ]
    cells = {(r.row_key, r.family, r.qualifier): r.value for r in read_term_table(spark, table).collect()}
    assert cells == {
        ("9号", "value", "num"): "1.00",
        ("abc", "value", "num"): "1.00",
        ("は", "value", "num"): "1.00",
        ("剑", "value", "num"): "1.00",
        ("大侠", "value", "num"): "1.50",
        ("江湖", "value", "num"): "2.00",
    }
    export = os.path.join(scratch, "export")
    jobs.export_job(spark, table, "value", export)
    assert _lines_in_order(spark, export) == ["9号\t1.0", "abc\t1.0", "は\t1.0", "剑\t1.0", "大侠\t1.5", "江湖\t2.0"]


def test_rebuild_and_report_on_two_files(spark, scratch, two_files):
    files = read_text_files(spark, two_files)
    table = os.path.join(scratch, "table")
    jobs.table_rebuild_job(jobs.corpus_from_text_files(files), table)
    cells = {r.row_key: (r.family, r.qualifier, r.value) for r in read_term_table(spark, table).collect()}
    assert cells["大侠"] == ("properties", "frequent", "1.5")
    assert cells["江湖"] == ("properties", "frequent", "2.0")
    report = os.path.join(scratch, "report")
    jobs.report_job(jobs.corpus_from_text_files(files, strip_chars=0), report)
    assert _lines_in_order(spark, report, "].\n") == [
        "剑\t\n\t<beta.txt.segmented,1>;\n\t[total=1/1,average=1.00].",
        "大侠\t\n\t<alpha.txt.segmented,1>;\n\t<beta.txt.segmented,2>;\n\t[total=3/2,average=1.50].",
        "江湖\t\n\t<alpha.txt.segmented,3>;\n\t<beta.txt.segmented,1>;\n\t[total=4/2,average=2.00].",
    ]


@pytest.mark.parametrize(
    "text, expected",
    [
        (" a  b\tc\fd\r\ne ", ["a", "b", "c", "d", "e"]),
        ("The the the,", ["The", "the", "the,"]),
        ("a\x0bb c\u3000d e\xa0f", ["a\x0bb", "c\u3000d", "e\xa0f"]),
        ("", []),
        ("   ", []),
        (None, []),
        ("c c# a#b #x", ["c", "c#", "a#b", "#x"]),
    ],
)
def test_words(spark, text, expected):
    df = spark.createDataFrame([("d", text)], "doc string, text string")
    assert [r.term for r in token_occurrences(df).collect()] == expected


@pytest.mark.parametrize(
    "cf, df, half_even, half_up",
    [(9, 8, "1.12", "1.13"), (11, 8, "1.38", "1.38"), (43, 40, "1.07", "1.08"), (49, 40, "1.23", "1.23"),
     (201, 200, "1.00", "1.01"), (12345, 1, "12345.00", "12345.00")],
)
def test_rounding(spark, cf, df, half_even, half_up):
    row = spark.createDataFrame([(cf, df)], "cf long, df long").select(
        two_decimals_half_even(F.col("cf") / F.col("df")).alias("even"),
        two_decimals_half_up(F.col("cf"), F.col("df")).alias("up"),
    ).first()
    assert (row.even, row.up) == (half_even, half_up)


def test_filters(spark):
    words = ["abc", "Z", "9号", "は", "プ", "江湖a", "éa", "(a", "\uff41", "はは", "の", "a b"]
    df = spark.createDataFrame([(w,) for w in words], "term string")
    kept = [r.term for r in drop_stop_terms(drop_ascii_led(df)).collect()]
    assert kept == ["江湖a", "éa", "(a", "\uff41", "はは", "の", "a b"]
    listed = spark.createDataFrame([("はは",), ("の",), ("の",), (None,)], "term string")
    left = [r.term for r in drop_stop_terms(df, listed).collect()]
    assert sorted(left) == sorted(w for w in words if w not in ("はは", "の"))


def test_record_order_and_posting_order(spark):
    terms = ["a", "a$", "9", "\U00020000", "B", "\uff5e", "a!", "10"]
    df = spark.createDataFrame([(t,) for t in terms], "term string")
    ordered = [r.term for r in df.orderBy(record_order(F.col("term"))).collect()]
    assert ordered == ["10", "9", "B", "a!", "a", "a$", "\uff5e", "\U00020000"]
    tf = term_frequency(spark.createDataFrame([("9", "x"), ("10", "x")], "doc string, term string"))
    postings = posting_lists(tf).first().postings
    assert [(p.doc, p.tf) for p in postings] == [("10", 1), ("9", 1)]


def test_file_names_and_lines(spark, scratch):
    folder = os.path.join(scratch, "files")
    os.makedirs(folder)
    _write(folder, "金庸 a+b%20c.txt.segmented", "x\n".encode())
    _write(folder, "m.txt.segmented", "y\n".encode())
    _write(folder, "m.TXT.segmented", "y z\n".encode())
    _write(folder, "_h.txt.segmented", "hidden\n".encode())
    _write(folder, ".d.txt.segmented", "hidden\n".encode())
    _write(folder, "empty.txt.segmented", b"")
    _write(folder, "bom.txt.segmented", "\ufeffx y\r\nz\rw\n".encode())
    _write(folder, "bad.txt.segmented", b"a\xff b\xfe a\xfe\n")
    corpus = jobs.corpus_from_text_files(read_text_files(spark, folder))
    stats = {(r.term, r.doc): r.tf for r in term_frequency(token_occurrences(corpus)).collect()}
    assert stats[("x", "金庸 a+b%20c")] == 1
    assert stats[("y", "m")] == 2 and stats[("z", "m")] == 1
    assert "hidden" not in {t for t, _ in stats}
    assert {t for t, d in stats.items() if t[1] == "bom"} == {("x", "bom"), ("y", "bom"), ("z", "bom"), ("w", "bom")}
    assert stats[("a\ufffd", "bad")] == 2 and stats[("b\ufffd", "bad")] == 1


def test_short_file_name_fails(spark, scratch):
    folder = os.path.join(scratch, "short")
    os.makedirs(folder)
    _write(folder, "a.txt", b"word\n")
    corpus = jobs.corpus_from_text_files(read_text_files(spark, folder))
    with pytest.raises(Exception, match="suffix"):
        token_occurrences(corpus).collect()
    whole = jobs.corpus_from_text_files(read_text_files(spark, folder), strip_chars=0)
    assert [r.doc for r in whole.collect()] == ["a.txt"]


def test_existing_output_fails_and_leaves_table(spark, scratch, two_files):
    corpus = jobs.corpus_from_text_files(read_text_files(spark, two_files))
    out, table = os.path.join(scratch, "index"), os.path.join(scratch, "table")
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        jobs.index_job(corpus, out, table)
    assert read_term_table(spark, table).count() == 0


def _cells(spark, rows):
    ts = datetime.datetime(2026, 1, 1)
    return spark.createDataFrame([(*r, ts) for r in rows], TERM_CELLS_SCHEMA)


START = [("a", "value", "num", "1.50"), ("a", "value", "x", "2"), ("b", "other", "q", "1"), ("c", "value", "num", "10000000.00")]


def test_export_and_unknown_family(spark, scratch):
    table = os.path.join(scratch, "table")
    write_term_table(_cells(spark, START), table)
    jobs.export_job(spark, table, "value", os.path.join(scratch, "out"))
    assert _lines_in_order(spark, os.path.join(scratch, "out")) == ["a\t1.5", "a\t2.0", "c\t1.0E7"]
    jobs.export_job(spark, table, "nothing", os.path.join(scratch, "none"))
    assert _lines_in_order(spark, os.path.join(scratch, "none")) == []


def test_export_fails_on_non_number_and_writes_nothing(spark, scratch):
    table = os.path.join(scratch, "table")
    write_term_table(_cells(spark, START + [("d", "value", "num", "n/a")]), table)
    out = os.path.join(scratch, "out")
    with pytest.raises(Exception, match="not a number"):
        jobs.export_job(spark, table, "value", out)
    assert not os.path.exists(out)


def test_upsert_and_rebuild(spark, scratch):
    table = os.path.join(scratch, "table")
    write_term_table(_cells(spark, START), table)
    stats = spark.createDataFrame([("a", 3.5), ("e", 1.0)], "term string, avg_tf double")
    jobs.upsert_means(spark, table, stats)
    cells = {(r.row_key, r.family, r.qualifier): r.value for r in read_term_table(spark, table).collect()}
    assert cells == {
        ("a", "value", "num"): "3.50",
        ("a", "value", "x"): "2",
        ("b", "other", "q"): "1",
        ("c", "value", "num"): "10000000.00",
        ("e", "value", "num"): "1.00",
    }
    jobs.upsert_means(spark, table, stats)
    again = {(r.row_key, r.family, r.qualifier): r.value for r in read_term_table(spark, table).collect()}
    assert again == cells
    corpus = spark.createDataFrame([("d1", "a a"), ("d2", "a"), ("d3", "a a")], "doc string, text string")
    jobs.table_rebuild_job(corpus, table)
    rebuilt = [(r.row_key, r.family, r.qualifier, r.value) for r in read_term_table(spark, table).collect()]
    assert rebuilt == [("a", "properties", "frequent", "1.6666666666666667")]


def test_shortest_double(spark):
    values = [1.5, 3.0, 0.035, -0.0, 1e7, 2.5e8, 1.6666666666666667, 12345.0, 1e-4]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(shortest_double(F.col("x")).alias("s"))
    assert [r.s for r in rows.collect()] == ["1.5", "3.0", "0.035", "-0.0", "1.0E7", "2.5E8", "1.6666666666666667",
                                             "12345.0", "1.0E-4"]


def test_current_cells_takes_newest_version(spark):
    old, new = datetime.datetime(2025, 1, 1), datetime.datetime(2025, 6, 1)
    rows = [("a", "value", "num", "1.00", old), ("a", "value", "num", "2.00", new),
            ("a", "value", "num", "2.00", new), ("b", "meta", "note", " x ", old)]
    current = cell_ops.current_cells(spark.createDataFrame(rows, TERM_CELLS_SCHEMA))
    assert sorted((r.row_key, r.value) for r in current.collect()) == [("a", "2.00"), ("b", " x ")]


def test_statistics_laws(spark):
    corpus = spark.createDataFrame([("d1", "x y x"), ("d1", "x"), ("d2", "y z"), ("d3", None)], "doc string, text string")
    stats = {r.term: (r.cf, r.df, r.avg_tf) for r in term_statistics(term_frequency(token_occurrences(corpus))).collect()}
    assert stats == {"x": (3, 1, 3.0), "y": (2, 2, 1.0), "z": (1, 1, 1.0)}
