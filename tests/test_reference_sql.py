"""Every named query with reference SQL returns exactly what the SQL states.

The Spark queries run over the small landed tables and over the odd copy
(nulls, repeated rows and repeated keys); DuckDB runs the reference SQL over
the same Parquet files.
"""

from __future__ import annotations

import os

import pytest

from termindex.plans import catalog, reference_sql
from tests.compare import duckdb_rows, same_rows

CHECKED = {
    "token_occurrences": reference_sql.TOKEN_OCCURRENCES,
    "term_frequency": reference_sql.TERM_FREQUENCY,
    "term_statistics": reference_sql.TERM_STATISTICS,
    "doc_names": reference_sql.DOC_NAMES,
    "corpus_load": reference_sql.CORPUS_LOAD,
    "corpus_quarantine": reference_sql.CORPUS_QUARANTINE,
    "filtered_term_statistics": reference_sql.FILTERED_TERM_STATISTICS,
    "documents_index_entries": reference_sql.DOCUMENTS_INDEX_ENTRIES,
    "documents_index_job": reference_sql.DOCUMENTS_INDEX_JOB,
    "documents_report_job": reference_sql.DOCUMENTS_REPORT_JOB,
    "index_job": reference_sql.INDEX_JOB,
    "report_job": reference_sql.REPORT_JOB,
    "report_job_stop_list": reference_sql.REPORT_JOB_STOP_LIST,
    "table_rebuild_job": reference_sql.TABLE_REBUILD_JOB,
    "export_properties_job": reference_sql.EXPORT_PROPERTIES_JOB,
    "term_table_current": reference_sql.TERM_TABLE_CURRENT,
    "cell_frequencies": reference_sql.CELL_FREQUENCIES,
    "term_table_upsert": reference_sql.TERM_TABLE_UPSERT,
    "term_table_unparsable_cells": reference_sql.TERM_TABLE_UNPARSABLE_CELLS,
    "rebuild_then_export": reference_sql.REBUILD_THEN_EXPORT,
    "export_job": reference_sql.EXPORT_JOB,
    "index_then_export": reference_sql.INDEX_THEN_EXPORT,
    "incremental_index_merge": reference_sql.INCREMENTAL_INDEX_MERGE,
    "corpus_profile": reference_sql.CORPUS_PROFILE,
    "document_lengths": reference_sql.DOCUMENT_LENGTHS,
    "top_terms_by_df": reference_sql.TOP_TERMS_BY_DF,
    "df_histogram": reference_sql.DF_HISTOGRAM,
    "index_record_sizes": reference_sql.INDEX_RECORD_SIZES,
    "document_exclusive_terms": reference_sql.DOCUMENT_EXCLUSIVE_TERMS,
    "document_merge_audit": reference_sql.DOCUMENT_MERGE_AUDIT,
    "redelivered_lines_audit": reference_sql.REDELIVERED_LINES_AUDIT,
    "idle_files": reference_sql.IDLE_FILES,
    "rounding_mode_audit": reference_sql.ROUNDING_MODE_AUDIT,
    "index_term_order": reference_sql.INDEX_TERM_ORDER,
    "stop_list_effect": reference_sql.STOP_LIST_EFFECT,
    "stale_term_cells": reference_sql.STALE_TERM_CELLS,
    "term_table_drift": reference_sql.TERM_TABLE_DRIFT,
    "replay_daily_upserts": reference_sql.REPLAY_DAILY_UPSERTS,
    "collection_frequency": reference_sql.COLLECTION_FREQUENCY,
    "document_frequency": reference_sql.DOCUMENT_FREQUENCY,
    "average_frequency": reference_sql.AVERAGE_FREQUENCY,
    "drop_ascii_terms": reference_sql.DROP_ASCII_TERMS,
    "drop_stop_terms": reference_sql.DROP_STOP_TERMS,
    "index_lines": reference_sql.INDEX_LINES,
    "report_lines": reference_sql.REPORT_LINES,
    "export_lines": reference_sql.EXPORT_LINES,
    "document_keywords_job": reference_sql.DOCUMENT_KEYWORDS,
    "ranked_search_job": reference_sql.RANKED_SEARCH,
    "collocations_job": reference_sql.COLLOCATIONS,
    "index_withdrawal_job": reference_sql.INDEX_WITHDRAWAL,
    "index_lookup_job": reference_sql.INDEX_LOOKUP,
    "related_documents_job": reference_sql.RELATED_DOCUMENTS,
    "benchmark_leak_report": reference_sql.BENCHMARK_LEAKS,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_query_matches_reference_sql(spark, data_dir, name, folder):
    tables = os.path.join(data_dir, folder)
    got = getattr(catalog, name)(spark, tables).collect()
    expected = duckdb_rows(tables, CHECKED[name])
    ok, diff = same_rows(got, expected)
    assert ok, diff
