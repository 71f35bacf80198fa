"""Named queries over a folder of landed tables.

Each query takes ``(spark, tables)`` where ``tables`` is a folder holding the
landed tables as ``<name>.parquet`` (``corpus_lines``, ``corpus_files``,
``term_cells``, ``stop_terms``, ``documents``), and returns a DataFrame.
Queries that write (jobs) write into a fresh folder under the shared work
folder and return what they read back from their own output.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termindex.functions.text import DOC_SUFFIX_CHARS
from termindex.operators import cells as cell_ops
from termindex.operators import corpus as corpus_ops
from termindex.operators import index as index_ops
from termindex.operators import leaks, related, reports, running_text, search, sketches, topics
from termindex.operators import tokens as token_ops
from termindex.operators import render
from termindex.operators.render import REPORT_RECORD_END, postings_text
from termindex.plans import incremental, jobs, lookup
from termindex.sources import storage
from termindex.sources.tables import (
    read_corpus_files,
    read_corpus_lines,
    read_documents,
    read_stop_terms,
    read_term_cells,
    table_path,
)
from termindex.sources.term_table import read_term_table
from termindex.sources.text_sink import read_lines

# The named stop list used by the stop-list variant of the report job.
REPORT_STOP_LIST = "punct"


# -- inputs ------------------------------------------------------------------


def landed_lines(spark: SparkSession, tables: str, with_row_ids: bool = False) -> DataFrame:
    return read_corpus_lines(spark, table_path(tables, "corpus_lines"), with_row_ids)


def index_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """``(doc, text)`` as the index job names documents (suffix cut)."""
    return jobs.corpus_from_lines(landed_lines(spark, tables), DOC_SUFFIX_CHARS)


def report_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """``(doc, text)`` as the report job names documents (whole file name)."""
    return jobs.corpus_from_lines(landed_lines(spark, tables), 0)


def documents_corpus(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.spread(read_documents(spark, table_path(tables, "documents")))


def landed_term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return jobs.corpus_term_frequency(index_corpus(spark, tables))


def landed_term_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return index_ops.term_statistics(landed_term_frequency(spark, tables))


def current_term_cells(spark: SparkSession, tables: str) -> DataFrame:
    return cell_ops.current_cells(read_term_cells(spark, table_path(tables, "term_cells")))


def _imported_table(spark: SparkSession, tables: str, run: str) -> str:
    """A term table created from the landed dump, inside ``run``."""
    table = f"{run}/term_table"
    jobs.import_term_cells(read_term_cells(spark, table_path(tables, "term_cells")), table)
    return table


def _term_and_line(lines: DataFrame) -> DataFrame:
    return lines.select(F.substring_index("line", "\t", 1).alias("term"), "line")


def _table_rows(spark: SparkSession, table: str) -> DataFrame:
    return read_term_table(spark, table).select("row_key", "family", "qualifier", "value")


# -- corpus loading ----------------------------------------------------------


def _load(spark: SparkSession, tables: str) -> str:
    run = storage.new_run_dir(spark, "corpus-load")
    jobs.load_job(landed_lines(spark, tables, with_row_ids=True), f"{run}/corpus", f"{run}/quarantine")
    return run


def corpus_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load the clean corpus table (and its quarantine) and return the corpus rows."""
    run = _load(spark, tables)
    return spark.read.parquet(f"{run}/corpus").select("doc", "path", "offset", "text")


def corpus_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Load the corpus and return the rows set aside, with the reason."""
    run = _load(spark, tables)
    return spark.read.parquet(f"{run}/quarantine").select("path", "offset", "landed", "reason")


def doc_names(spark: SparkSession, tables: str) -> DataFrame:
    return corpus_ops.doc_names(landed_lines(spark, tables))


def token_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    kept = corpus_ops.distinct_lines(landed_lines(spark, tables), with_landed=False)
    return token_ops.token_occurrences(kept, keep=("path", "offset"))


# -- the index -----------------------------------------------------------------


def term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return landed_term_frequency(spark, tables)


def posting_lists(spark: SparkSession, tables: str) -> DataFrame:
    return index_ops.posting_lists(landed_term_frequency(spark, tables))


def term_statistics(spark: SparkSession, tables: str) -> DataFrame:
    return landed_term_statistics(spark, tables)


def filtered_term_statistics(spark: SparkSession, tables: str) -> DataFrame:
    tf = jobs.filtered_term_frequency(report_corpus(spark, tables))
    return index_ops.term_statistics(tf)


def documents_index_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Per word of the documents table: counts, mean and postings rendered as text."""
    tf = jobs.corpus_term_frequency(documents_corpus(spark, tables))
    entries = index_ops.index_entries(tf)
    return entries.select("term", "cf", "df", "avg_tf", postings_text(F.col("postings")).alias("postings"))


# -- jobs --------------------------------------------------------------------


def index_job(spark: SparkSession, tables: str) -> DataFrame:
    """Run the index job against a copy of the term table; return its records."""
    run = storage.new_run_dir(spark, "index-job-run")
    table = _imported_table(spark, tables, run)
    jobs.index_job(index_corpus(spark, tables), f"{run}/index", table)
    return _term_and_line(read_lines(spark, f"{run}/index"))


def documents_index_job(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "documents-index")
    out = f"{run}/index"
    jobs.index_records_job(documents_corpus(spark, tables), out)
    return _term_and_line(read_lines(spark, out))


def report_job(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "report-job")
    jobs.report_job(report_corpus(spark, tables), f"{run}/report")
    return _term_and_line(read_lines(spark, f"{run}/report", REPORT_RECORD_END))


def report_job_stop_list(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "report-job")
    stops = read_stop_terms(spark, table_path(tables, "stop_terms"))
    listed = stops.where(F.col("list_name") == REPORT_STOP_LIST).select("term")
    jobs.report_job(report_corpus(spark, tables), f"{run}/report", listed)
    return _term_and_line(read_lines(spark, f"{run}/report", REPORT_RECORD_END))


def documents_report_job(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "documents-report")
    jobs.report_job(documents_corpus(spark, tables), f"{run}/report")
    return _term_and_line(read_lines(spark, f"{run}/report", REPORT_RECORD_END))


def table_rebuild_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild a copy of the term table from the corpus; return the new table."""
    run = storage.new_run_dir(spark, "table-rebuild")
    table = _imported_table(spark, tables, run)
    jobs.table_rebuild_job(index_corpus(spark, tables), table)
    return _table_rows(spark, table)


def _export(spark: SparkSession, tables: str, family: str) -> DataFrame:
    """Export ``family`` of a copy of the term table; return the exported records.

    Export records carry no qualifier, so the rows returned are the records
    rendered from the exported table itself, with their cell keys.
    """
    run = storage.new_run_dir(spark, "export-job")
    table = _imported_table(spark, tables, run)
    jobs.export_job(spark, table, family, f"{run}/export")
    return render.export_lines(cell_ops.cell_frequencies(read_term_table(spark, table), family))


def export_job(spark: SparkSession, tables: str) -> DataFrame:
    return _export(spark, tables, "value")


def export_properties_job(spark: SparkSession, tables: str) -> DataFrame:
    return _export(spark, tables, "properties")


def index_lookup_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write the index with its directory, and return the directory."""
    run = storage.new_run_dir(spark, "index-lookup")
    return lookup.index_with_directory_job(index_corpus(spark, tables), f"{run}/index", f"{run}/directory")


# -- the term table ----------------------------------------------------------

CELL_FREQUENCY_FAMILY = "properties"


def term_table_current(spark: SparkSession, tables: str) -> DataFrame:
    return current_term_cells(spark, tables)


def cell_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    return cell_ops.cell_frequencies(current_term_cells(spark, tables), CELL_FREQUENCY_FAMILY)


def term_table_unparsable_cells(spark: SparkSession, tables: str) -> DataFrame:
    return cell_ops.unparsable_cells(current_term_cells(spark, tables))


def term_table_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert every word's two-decimal mean into a copy of the term table; return the table."""
    run = storage.new_run_dir(spark, "term-table-upsert")
    table = _imported_table(spark, tables, run)
    jobs.upsert_means(spark, table, landed_term_statistics(spark, tables))
    return _table_rows(spark, table)


def index_then_export(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the corpus means into a copy of the table, then export family 'value'."""
    run = storage.new_run_dir(spark, "index-then-export")
    table = _imported_table(spark, tables, run)
    jobs.upsert_means(spark, table, landed_term_statistics(spark, tables))
    jobs.export_job(spark, table, "value", f"{run}/export")
    return render.export_lines(cell_ops.cell_frequencies(read_term_table(spark, table), "value"))


def rebuild_then_export(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild a copy of the table of unrounded means, then export family 'properties'."""
    run = storage.new_run_dir(spark, "rebuild-then-export")
    table = _imported_table(spark, tables, run)
    jobs.table_rebuild_job(index_corpus(spark, tables), table)
    jobs.export_job(spark, table, "properties", f"{run}/export")
    return render.export_lines(cell_ops.cell_frequencies(read_term_table(spark, table), "properties"))


def stale_term_cells(spark: SparkSession, tables: str) -> DataFrame:
    kept = corpus_ops.distinct_lines(landed_lines(spark, tables), with_landed=False)
    terms = token_ops.token_occurrences(kept, keep=()).distinct()
    return reports.stale_term_cells(current_term_cells(spark, tables), terms)


def term_table_drift(spark: SparkSession, tables: str) -> DataFrame:
    return reports.term_table_drift(current_term_cells(spark, tables), landed_term_statistics(spark, tables))


# -- corpus and index reports ------------------------------------------------


def _loaded(spark: SparkSession, tables: str) -> DataFrame:
    return corpus_ops.load_corpus(landed_lines(spark, tables), DOC_SUFFIX_CHARS, with_landed=False)


def corpus_profile(spark: SparkSession, tables: str) -> DataFrame:
    corpus = _loaded(spark, tables)
    stats = index_ops.term_statistics(jobs.corpus_term_frequency(corpus))
    return reports.corpus_profile(corpus, stats)


def document_lengths(spark: SparkSession, tables: str) -> DataFrame:
    return reports.document_lengths(_loaded(spark, tables))


def top_terms_by_df(spark: SparkSession, tables: str) -> DataFrame:
    return reports.top_terms_by_df(landed_term_statistics(spark, tables))


def index_record_sizes(spark: SparkSession, tables: str) -> DataFrame:
    return reports.index_record_sizes(landed_term_frequency(spark, tables))


def df_histogram(spark: SparkSession, tables: str) -> DataFrame:
    return reports.df_histogram(landed_term_statistics(spark, tables))


def document_exclusive_terms(spark: SparkSession, tables: str) -> DataFrame:
    corpus = _loaded(spark, tables)
    return reports.document_exclusive_terms(corpus, jobs.corpus_term_frequency(corpus))


def document_merge_audit(spark: SparkSession, tables: str) -> DataFrame:
    return reports.document_merge_audit(_loaded(spark, tables))


def redelivered_lines_audit(spark: SparkSession, tables: str) -> DataFrame:
    return reports.redelivered_lines_audit(landed_lines(spark, tables))


def idle_files(spark: SparkSession, tables: str) -> DataFrame:
    files = read_corpus_files(spark, table_path(tables, "corpus_files"))
    return reports.idle_files(files, landed_lines(spark, tables))


def rounding_mode_audit(spark: SparkSession, tables: str) -> DataFrame:
    return reports.rounding_mode_audit(landed_term_statistics(spark, tables))


def index_term_order(spark: SparkSession, tables: str) -> DataFrame:
    kept = corpus_ops.distinct_lines(landed_lines(spark, tables), with_landed=False)
    terms = token_ops.token_occurrences(kept, keep=()).distinct()
    return reports.index_term_order(terms, storage.new_run_dir(spark, "term-order"))


def stop_list_effect(spark: SparkSession, tables: str) -> DataFrame:
    kept = corpus_ops.distinct_lines(landed_lines(spark, tables), with_landed=False)
    counts = token_ops.token_occurrences(kept, keep=()).groupBy("term").agg(F.count(F.lit(1)).alias("cf"))
    stops = read_stop_terms(spark, table_path(tables, "stop_terms"))
    return reports.stop_list_effect(stops, counts)


# -- approximate statistics ----------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    kept = corpus_ops.distinct_lines(landed_lines(spark, tables), with_landed=False)
    return sketches.approx_vocabulary_size(token_ops.token_occurrences(kept, keep=()))


def approx_heavy_terms(spark: SparkSession, tables: str) -> DataFrame:
    corpus = _loaded(spark, tables)
    stats = index_ops.term_statistics(jobs.corpus_term_frequency(corpus))
    return sketches.heavy_terms(stats, corpus.select("doc").distinct())


def approx_df_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    stats = landed_term_statistics(spark, tables)
    return sketches.approx_quantiles(stats, "df", sketches.DF_QUANTILES, "df_at")


def approx_document_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    lengths = reports.document_token_counts(_loaded(spark, tables))
    return sketches.approx_quantiles(lengths, "tokens", sketches.LENGTH_QUANTILES, "tokens")


# -- incremental runs ----------------------------------------------------------

# The split point of the incremental merge: lines landed before it are indexed
# by run one, the rest by run two.
INCREMENTAL_CUTOFF = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def incremental_index_merge(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "incremental-index")
    lines = landed_lines(spark, tables)
    incremental.index_before(lines, INCREMENTAL_CUTOFF, f"{run}/run_one")
    return incremental.index_after(lines, INCREMENTAL_CUTOFF, f"{run}/run_one", f"{run}/merged")


def replay_daily_upserts(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "daily-replay")
    table = _imported_table(spark, tables, run)
    incremental.replay_daily_upserts(landed_lines(spark, tables), table, f"{run}/replay")
    return _table_rows(spark, table)


# Folders whose files are withdrawn from the index.
WITHDRAWN_FOLDERS = ("landing/shared/", "mirror/")


def index_withdrawal_job(spark: SparkSession, tables: str) -> DataFrame:
    """Save the index, take the withdrawn folders out of it, and compare each withdrawn word's counts."""
    run = storage.new_run_dir(spark, "index-withdrawal")
    lines = landed_lines(spark, tables)
    incremental.save_index(lines, f"{run}/index")
    shared, mirror = (F.col("path").startswith(folder) for folder in WITHDRAWN_FOLDERS)
    return incremental.withdraw(lines.where(shared | mirror), f"{run}/index", f"{run}/remaining")


# -- search and keywords -------------------------------------------------------


def _saved_term_frequency(spark: SparkSession, tables: str) -> DataFrame:
    return storage.stage(landed_term_frequency(spark, tables), storage.new_run_dir(spark, "term-frequency"))


def document_keywords_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten most distinctive words of every document."""
    return search.document_keywords(_saved_term_frequency(spark, tables))


def ranked_search_job(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best documents for each named word list, taken as a query."""
    stops = read_stop_terms(spark, table_path(tables, "stop_terms"))
    return search.ranked_search(_saved_term_frequency(spark, tables), stops.withColumnRenamed("list_name", "query"))


def collocations_job(spark: SparkSession, tables: str) -> DataFrame:
    """Neighbouring words that belong together, such as names the segmentation has split."""
    kept = corpus_ops.distinct_lines(landed_lines(spark, tables), with_landed=False)
    counts = storage.stage(search.neighbour_counts(kept), storage.new_run_dir(spark, "neighbours"))
    return search.collocations(counts)


def unsegmented_search_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every row key of the term table in the running text, beside its occurrences as a word."""
    corpus = storage.stage(index_corpus(spark, tables), storage.new_run_dir(spark, "running-text"))
    keys = read_term_cells(spark, table_path(tables, "term_cells")).select("row_key")
    hits = running_text.hits_in_running_text(corpus, keys)
    words = token_ops.token_occurrences(corpus, keep=()).groupBy("term").agg(F.count(F.lit(1)).alias("word_hits"))
    return hits.join(words, "term", "left").select(F.col("term").alias("row_key"), "hits", F.coalesce("word_hits", F.lit(0)).alias("word_hits"), "docs")


def document_topics_job(spark: SparkSession, tables: str) -> DataFrame:
    """The themes of the landed corpus and every document's share of them."""
    return topics.document_topics(_saved_term_frequency(spark, tables))


def related_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """The five documents closest in vocabulary to every document."""
    return related.related_documents(_saved_term_frequency(spark, tables))


def benchmark_leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every benchmark item, how many documents hold it and how much of it."""
    benchmark, documents = (spark.read.parquet(table_path(tables, name)).select(key, "text") for name, key in (("benchmark", "item_id"), ("documents", "doc_id")))
    return leaks.benchmark_leaks(benchmark, documents)


# -- single steps of the index, each over the whole landed corpus ------------


def collection_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """``(term, cf)``: total occurrences of each word."""
    return landed_term_statistics(spark, tables).select("term", "cf")


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """``(term, df)``: documents containing each word."""
    return landed_term_statistics(spark, tables).select("term", "df")


def average_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """``(term, avg_tf)``: mean occurrences per containing document."""
    return landed_term_statistics(spark, tables).select("term", "avg_tf")


def _kept_occurrences(spark: SparkSession, tables: str) -> DataFrame:
    kept = corpus_ops.distinct_lines(landed_lines(spark, tables), with_landed=False)
    return token_ops.token_occurrences(kept, keep=("path", "offset"))


def drop_ascii_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Word occurrences ``(path, offset, term)`` left after dropping ASCII-led words."""
    return token_ops.drop_ascii_led(_kept_occurrences(spark, tables))


def drop_stop_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Word occurrences ``(path, offset, term)`` left after dropping the 29 built-in kana."""
    return token_ops.drop_stop_terms(_kept_occurrences(spark, tables))


def index_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``(term, line)``: the index records of the landed corpus, written as text without a term table."""
    out = f"{storage.new_run_dir(spark, 'index-lines')}/index"
    jobs.index_records_job(index_corpus(spark, tables), out)
    return _term_and_line(read_lines(spark, out))


def report_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``(term, line)``: the report records of the landed corpus, as the report job writes them."""
    return report_job(spark, tables)


def export_lines(spark: SparkSession, tables: str) -> DataFrame:
    """``(row_key, qualifier, line)``: export records of family 'value' of the current cells, not written."""
    return render.export_lines(cell_ops.cell_frequencies(current_term_cells(spark, tables), "value"))
