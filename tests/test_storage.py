"""Work-folder helpers: markers, fresh run folders and staged tables."""

from __future__ import annotations

import os

from termindex.sources import storage


def test_marker_round_trip(spark, scratch):
    path = os.path.join(scratch, "progress")
    assert storage.read_marker(spark, path) is None
    storage.write_marker(spark, path, "2026-03-01")
    assert storage.read_marker(spark, path) == "2026-03-01"
    storage.write_marker(spark, path, "2026-03-02")
    assert storage.read_marker(spark, path) == "2026-03-02"


def test_run_folders_are_fresh_and_under_the_work_folder(spark):
    first, second = storage.new_run_dir(spark, "job"), storage.new_run_dir(spark, "job")
    assert first != second
    assert first.startswith(storage.work_dir(spark).rstrip("/"))


def test_stage_writes_and_reads_back(spark, scratch):
    df = spark.createDataFrame([("a", 1), ("b", 2)], "term string, n long")
    staged = storage.stage(df, os.path.join(scratch, "staged"))
    assert sorted(tuple(r) for r in staged.collect()) == [("a", 1), ("b", 2)]


def test_replay_resumes_after_last_completed_day(spark, data_dir, scratch):
    from termindex.plans import catalog, incremental, jobs
    from termindex.sources.tables import read_term_cells, table_path
    from termindex.sources.term_table import current_snapshot, read_term_table

    tables = os.path.join(data_dir, "sf0.001")
    table, work = os.path.join(scratch, "table"), os.path.join(scratch, "replay")
    jobs.import_term_cells(read_term_cells(spark, table_path(tables, "term_cells")), table)
    lines = catalog.landed_lines(spark, tables)
    last = incremental.replay_daily_upserts(lines, table, work)
    before = sorted(tuple(r) for r in read_term_table(spark, table).select("row_key", "family", "qualifier", "value").collect())
    assert incremental.replay_daily_upserts(lines, table, work) is None
    assert current_snapshot(spark, table) == last
    after = sorted(tuple(r) for r in read_term_table(spark, table).select("row_key", "family", "qualifier", "value").collect())
    assert after == before


def test_incremental_runs_repeat_to_the_same_result(spark, data_dir, scratch):
    import datetime

    from termindex.plans import catalog, incremental

    tables = os.path.join(data_dir, "sf0.001")
    lines = catalog.landed_lines(spark, tables)
    cutoff = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    state, merged = os.path.join(scratch, "run_one"), os.path.join(scratch, "merged")
    incremental.index_before(lines, cutoff, state)
    incremental.index_before(lines, cutoff, state)
    first = sorted(tuple(r) for r in incremental.index_after(lines, cutoff, state, merged).collect())
    again = sorted(tuple(r) for r in incremental.index_after(lines, cutoff, state, merged).collect())
    full = sorted(tuple(r) for r in catalog.term_statistics(spark, tables).collect())
    assert first == again == full
