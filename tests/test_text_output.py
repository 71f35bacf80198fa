"""Text written piece by piece, read back whole and by ranges."""

import os

import pytest

from termindex.operators.index import postings_in_record_order
from termindex.plans import jobs
from termindex.plans.lookup import index_with_directory_job, look_up
from termindex.sources import read_lines, read_range, write_text


def _text(path):
    return b"".join(open(os.path.join(path, p), "rb").read() for p in sorted(os.listdir(path)) if p.startswith("part-"))


def test_pieces_are_written_one_after_another(spark, scratch):
    pieces = [f"{k}é" + "\n" * (k % 3 == 0) for k in range(5000)] + ["", "end\n"]
    table = spark.createDataFrame([(p,) for p in pieces], "text string").coalesce(1)
    write_text(table, f"{scratch}/one")
    assert _text(f"{scratch}/one").decode() == "".join(pieces)
    write_text(table.limit(0), f"{scratch}/none")
    assert _text(f"{scratch}/none") == b"" and read_lines(spark, f"{scratch}/none").count() == 0
    with pytest.raises(FileExistsError):
        write_text(table, f"{scratch}/one")


def test_failed_write_leaves_nothing(spark, scratch):
    with pytest.raises(Exception, match="stops on purpose"):
        write_text(spark.range(9).selectExpr("if(id = 7, raise_error('stops on purpose'), 'x') AS text"), f"{scratch}/out")
    assert os.listdir(scratch) == []


def test_a_word_in_every_document(spark, scratch):
    docs = [(f"d{k:05d}", "all all" if k % 2 else "all b") for k in range(20_000)]
    corpus = spark.createDataFrame(docs, "doc string, text string")
    assert "collect_list" not in postings_in_record_order(jobs.corpus_term_frequency(corpus))._jdf.queryExecution().toString()
    jobs.index_records_job(corpus, f"{scratch}/index")
    postings = "".join(f"{doc}:{text.count('all')};" for doc, text in docs)
    rare = "".join(f"{doc}:1;" for doc, _ in docs[::2])
    assert _text(f"{scratch}/index").decode() == f"all\t1.50,\t{postings}\nb\t1.00,\t{rare}\n"


def test_words_that_start_with_a_byte_order_mark_are_read_back(spark, scratch):
    # U+FEFF inside a line belongs to its word. It sorts behind most words, so here it opens a part file.
    corpus = spark.createDataFrame([("d1", "﻿a ﻿b c"), ("d2", "﻿a")], "doc string, text string")
    jobs.index_records_job(corpus.where("doc = 'd2'"), f"{scratch}/alone")
    assert [r.line for r in read_lines(spark, f"{scratch}/alone").collect()] == ["﻿a\t1.00,\td2:1;"]
    jobs.index_records_job(corpus, f"{scratch}/index")
    lines = {r.line for r in read_lines(spark, f"{scratch}/index").collect()}
    assert lines == {"c\t1.00,\td1:1;", "﻿a\t1.00,\td1:1;d2:1;", "﻿b\t1.00,\td1:1;"}
    jobs.report_job(corpus, f"{scratch}/report")
    assert {r.line[:2] for r in read_lines(spark, f"{scratch}/report", "].\n").collect()} == {"﻿a", "﻿b"}


def test_records_are_found_by_their_directory(spark, scratch):
    corpus = spark.createDataFrame([("d1", "x é x a!"), ("d2", "é a 中文"), ("d3", None)], "doc string, text string")
    places = index_with_directory_job(corpus, f"{scratch}/index", f"{scratch}/directory").collect()
    whole = _text(f"{scratch}/index")
    end = 0
    for row in sorted(places, key=lambda r: r.start):
        assert row.start == end
        end += row.bytes
        assert read_range(spark, f"{scratch}/index", row.start, row.bytes).encode() == whole[row.start : end]
    assert end == len(whole)
    assert look_up(spark, f"{scratch}/index", f"{scratch}/directory", "é") == "é\t1.00,\td1:1;d2:1;"
    assert look_up(spark, f"{scratch}/index", f"{scratch}/directory", "none") is None
    with pytest.raises(FileExistsError):
        index_with_directory_job(corpus, f"{scratch}/new", f"{scratch}/directory")
    empty = index_with_directory_job(corpus.limit(0), f"{scratch}/empty", f"{scratch}/nothing")
    assert empty.collect() == []
