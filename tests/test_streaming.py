"""Streaming queries equal their batch results whatever the micro-batch boundaries.

The landed lines are cut, in table order, into chunk files. Half of them land,
the stream runs to the end of what is available and stops; the rest land and
the stream restarts from its checkpoint. Re-delivered copies therefore arrive
in later micro-batches than the lines they copy.
"""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from termindex.operators import cells as cell_ops
from termindex.plans import catalog, jobs
from termindex.sources.tables import read_term_cells, table_path
from termindex.sources.term_table import read_term_table
from termindex.streaming import keyed_table, queries, streams
from tests.compare import same_rows

CHUNKS = 6


@pytest.fixture(scope="module")
def landed_chunks(data_dir, tmp_path_factory):
    source = table_path(os.path.join(data_dir, "sf0.01"), "corpus_lines")
    table = pq.read_table(source)
    folder = str(tmp_path_factory.mktemp("chunks"))
    step = (table.num_rows + CHUNKS - 1) // CHUNKS
    paths = []
    for i in range(CHUNKS):
        path = os.path.join(folder, f"chunk-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _land(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for path in paths:
        shutil.copy(path, folder)


def _run_in_two_landings(spark, chunks, scratch, start):
    landing = os.path.join(scratch, "landing")
    checkpoint = os.path.join(scratch, "checkpoint")
    half = len(chunks) // 2
    for batch in (chunks[:half], chunks[half:]):
        _land(batch, landing)
        stream = streams.landed_line_stream(spark, landing, max_files_per_trigger=1)
        query = start(stream, checkpoint)
        query.awaitTermination()
        assert query.exception() is None


def test_streaming_index_equals_batch(spark, data_dir, landed_chunks, scratch):
    root = os.path.join(scratch, "stats")
    _run_in_two_landings(spark, landed_chunks, scratch, lambda s, c: streams.start_index(s, root, c))
    got = keyed_table.read(spark, root, queries.STATS_SCHEMA).collect()
    expected = catalog.term_statistics(spark, os.path.join(data_dir, "sf0.01")).collect()
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_streaming_corpus_load_equals_batch(spark, data_dir, landed_chunks, scratch):
    out = os.path.join(scratch, "corpus")
    _run_in_two_landings(spark, landed_chunks, scratch, lambda s, c: streams.start_corpus_load(s, out, c))
    got = spark.read.parquet(out).select("doc", "path", "offset", "text").collect()
    tables = os.path.join(data_dir, "sf0.01")
    expected = jobs.load_corpus(catalog.landed_lines(spark, tables)).select("doc", "path", "offset", "text").collect()
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_streaming_upsert_equals_batch(spark, data_dir, landed_chunks, scratch):
    tables = os.path.join(data_dir, "sf0.01")
    table = os.path.join(scratch, "term_table")
    jobs.import_term_cells(read_term_cells(spark, table_path(tables, "term_cells")), table)
    _run_in_two_landings(spark, landed_chunks, scratch, lambda s, c: streams.start_term_table_upsert(s, table, c))
    got = read_term_table(spark, table).select("row_key", "family", "qualifier", "value").collect()
    expected = cell_ops.upsert_means(catalog.current_term_cells(spark, tables), catalog.term_statistics(spark, tables))
    ok, diff = same_rows(got, expected.select("row_key", "family", "qualifier", "value").collect())
    assert ok, diff


def test_daily_reports_equal_batch(spark, data_dir, landed_chunks, scratch):
    from tests.compare import duckdb_rows
    from termindex.plans import reference_sql

    volume_root = os.path.join(scratch, "volume")
    _run_in_two_landings(spark, landed_chunks, os.path.join(scratch, "v"),
                         lambda s, c: streams.start_daily_landing_volume(s, volume_root, c))
    tables = os.path.join(data_dir, "sf0.01")
    got = keyed_table.read(spark, volume_root, queries.DAILY_VOLUME_SCHEMA).collect()
    ok, diff = same_rows(got, duckdb_rows(tables, reference_sql.DAILY_LANDING_VOLUME))
    assert ok, diff

    first_root = os.path.join(scratch, "first")
    _run_in_two_landings(spark, landed_chunks, os.path.join(scratch, "f"),
                         lambda s, c: streams.start_first_days(s, first_root, c))
    first = keyed_table.read(spark, first_root, queries.FIRST_DAY_SCHEMA)
    got = first.groupBy("first_day").count().collect()
    ok, diff = same_rows(got, duckdb_rows(tables, reference_sql.DAILY_NEW_TERMS))
    assert ok, diff


def test_replayed_batch_is_not_applied_twice(spark, scratch):
    root = os.path.join(scratch, "keyed")
    first = spark.createDataFrame([("a", 1), ("b", 2)], "term string, n long")
    keyed_table.merge_batch(first, root, ["term"], 0)
    second = spark.createDataFrame([("b", 5), ("c", 1)], "term string, n long")
    keyed_table.merge_batch(second, root, ["term"], 1)
    keyed_table.merge_batch(second, root, ["term"], 1)
    rows = sorted(tuple(r) for r in keyed_table.read(spark, root, first.schema).collect())
    assert rows == [("a", 1), ("b", 5), ("c", 1)]


def test_late_copies_are_no_new_lines(spark, scratch):
    """A line counts in the first micro-batch that holds it, also when that one is repeated."""
    rows = [[("in/a.txt.segmented", 0, "x y"), ("in/a.txt.segmented", 0, "x y"), ("in/_a.txt.segmented", 0, "x")],
            [("in/a.txt.segmented", 0, "x y"), ("in/a.txt.segmented", 4, "z"), ("in/b.txt.segmented", 0, None)]]
    expected = [{("a", "x y")}, {("a", "z"), ("b", None)}]
    for number in (0, 0, 1, 1):
        lines = spark.createDataFrame(rows[number], "path string, offset long, text string")
        found = [tuple(r) for r in streams.new_lines(lines, f"{scratch}/lines", number).collect()]
        assert len(found) == len(expected[number]) and set(found) == expected[number]


def test_index_stream_keeps_no_state_in_memory(spark, landed_chunks, scratch):
    stream = streams.landed_line_stream(spark, os.path.dirname(landed_chunks[0]))
    query = streams.start_index(stream, f"{scratch}/stats", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert query.exception() is None and query.recentProgress
    assert not any(progress["stateOperators"] for progress in query.recentProgress)
