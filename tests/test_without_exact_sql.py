"""Queries whose results are approximate, nested or depend on arrival order.

Each is checked against an exact computation (DuckDB over the same tables) and
the error bound it promises, or against a small stream built by the test.
"""

from __future__ import annotations

import datetime
import os

import pytest

from termindex.plans import catalog, reference_sql
from termindex.sources.tables import CORPUS_LINES_SCHEMA
from termindex.streaming import queries, streams
from tests.compare import duckdb_rows, same_rows

POSTING_LISTS = (
    "WITH" + reference_sql.LOADED + "," + reference_sql.INDEX
    + "\nSELECT term, list(struct_pack(doc := doc, tf := tf) ORDER BY doc) AS postings FROM tf GROUP BY term"
)

EXACT_DF = "WITH" + reference_sql.LOADED + "," + reference_sql.INDEX + "\nSELECT term, df FROM stats"

DOC_LENGTHS = (
    "WITH" + reference_sql.LOADED + r""",
lengths AS (
  SELECT doc, sum(len(regexp_extract_all(coalesce(text, ''), '[^ \t\n\r\f]+'))) AS n FROM named GROUP BY doc
)
SELECT n FROM lengths"""
)

# Hours closed by the watermark: those ending at least one hour before the
# latest landing time seen among visible lines.
HOURLY_CLOSED = (
    "WITH" + reference_sql.LOADED
    + ",\nhourly AS (SELECT date_trunc('hour', landed AT TIME ZONE 'UTC') AS hour, term, count(*) AS occurrences"
    + " FROM tokens GROUP BY ALL)"
    + "\nSELECT * FROM hourly WHERE hour + INTERVAL 2 HOUR <= (SELECT max(landed AT TIME ZONE 'UTC') FROM loaded)"
)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_posting_lists(spark, tables):
    got = catalog.posting_lists(spark, tables).collect()
    ok, diff = same_rows(got, duckdb_rows(tables, POSTING_LISTS))
    assert ok, diff


def test_vocabulary_estimate_within_two_percent(spark, tables):
    exact = len(duckdb_rows(tables, EXACT_DF))
    estimate = catalog.approx_vocabulary_size(spark, tables).first().distinct_terms
    assert abs(estimate - exact) <= 0.02 * exact


def test_heavy_terms_bounds(spark, tables):
    exact = dict(duckdb_rows(tables, EXACT_DF))
    n_docs = catalog.corpus_profile(spark, tables).first().documents
    got = {r.term: r.approx_df for r in catalog.approx_heavy_terms(spark, tables).collect()}
    assert {t for t, df in exact.items() if df >= 0.01 * n_docs} <= set(got)
    assert all(exact[t] >= 0.009 * n_docs for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.001 * n_docs for t in got)


def _within_rank(values, p, found, slack):
    ordered = sorted(values)
    n = len(ordered)
    low, high = max(0, int((p - slack) * n) - 1), min(n - 1, int((p + slack) * n) + 1)
    return found in ordered[low : high + 1]


def test_df_quantiles_within_rank_error(spark, tables):
    dfs = [df for _, df in duckdb_rows(tables, EXACT_DF)]
    for row in catalog.approx_df_quantiles(spark, tables).collect():
        assert _within_rank(dfs, row.p, row.df_at, 0.001)


def test_document_length_quantiles_within_rank_error(spark, tables):
    lengths = [n for (n,) in duckdb_rows(tables, DOC_LENGTHS)]
    rows = catalog.approx_document_length_quantiles(spark, tables).collect()
    assert [r.p for r in rows] == [0.5, 0.9, 0.99]
    for row in rows:
        assert _within_rank(lengths, row.p, row.tokens, 0.01)


def test_hourly_counts_in_one_batch_emit_every_closed_hour(spark, tables):
    got = queries.streaming_hourly_terms_watermarked(spark, tables).collect()
    ok, diff = same_rows(got, duckdb_rows(tables, HOURLY_CLOSED))
    assert ok, diff


def test_hourly_counts_drop_lines_behind_the_watermark(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    checkpoint, out = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "hourly")

    def land(name, rows):
        spark.createDataFrame(rows, CORPUS_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))

    def run():
        query = streams.start_hourly_term_counts(
            streams.landed_line_stream(spark, os.path.join(landing, "*")), out, checkpoint
        )
        query.awaitTermination()

    def t(h, m):
        return datetime.datetime(2026, 1, 5, h, m)

    # Lines of made-up files, landed at the times given.
    land("b1", [("f/x.txt.segmented", 0, "a b", t(10, 5)), ("f/x.txt.segmented", 9, "a", t(12, 30))])
    run()
    land("b2", [("f/y.txt.segmented", 0, "late", t(9, 30)), ("f/y.txt.segmented", 5, "a", t(13, 10))])
    run()
    land("b3", [("f/z.txt.segmented", 0, "c", t(15, 0))])
    run()
    rows = {(r.hour, r.term): r.occurrences for r in spark.read.parquet(out).collect()}
    assert rows[(t(10, 0), "a")] == 1 and rows[(t(10, 0), "b")] == 1
    assert rows[(t(12, 0), "a")] == 1
    assert (t(9, 0), "late") not in rows
