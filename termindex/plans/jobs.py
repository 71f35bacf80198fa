"""End-to-end jobs: build and write the index, the report and the term table.

Every job takes a *corpus*, a DataFrame ``(doc, text)`` with any number of
rows per document, so landed lines, plain text files and a documents table
all run through the same plan:

* ``index_job``: word statistics and posting lists → ordered index records,
  plus an upsert of each word's two-decimal mean into the term table.
* ``table_rebuild_job``: replaces the term table with one cell per word
  holding its unrounded mean.
* ``export_job``: one family of the term table → ordered ``row_key TAB
  number`` records.
* ``report_job``: the index after dropping ASCII-led words and stop words,
  rendered as multi-line report records.

The per-(word, document) counts are the expensive part (scan, de-duplication,
tokenizing and two shuffles). When they feed two sinks they are written once
to the shared work folder, which also cuts the lineage, so a lost executor
never recomputes the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termindex.functions.text import DOC_SUFFIX_CHARS, doc_name
from termindex.operators import cells as cell_ops
from termindex.operators.corpus import load_corpus
from termindex.operators.index import postings_in_record_order, term_frequency, term_statistics
from termindex.operators.render import export_lines, index_text, report_text
from termindex.operators.tokens import (
    DEFAULT_STOP_TERMS,
    drop_ascii_led,
    drop_stop_terms,
    token_occurrences,
)
from termindex.sources import storage
from termindex.sources.term_table import read_term_table, scan_family, write_term_table
from termindex.sources.text_sink import check_absent, write_lines, write_text


def corpus_from_lines(lines: DataFrame, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """``(doc, text)`` from landed lines: copies and hidden files dropped, documents named."""
    return load_corpus(lines, strip_chars, with_landed=False).select("doc", "text")


def corpus_from_text_files(files: DataFrame, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """``(doc, text)`` from ``read_text_files`` output, documents named by file name."""
    return files.select(doc_name(F.col("file_name"), strip_chars).alias("doc"), "text")


#: Stored bytes of a corpus for each task that counts or sorts its words.
TASK_BYTES = 8 << 20


def spread(corpus: DataFrame) -> DataFrame:
    """Spread a ``(doc, text)`` corpus over the cluster by document.

    A large Parquet row group or an unsplittable file is read by one task; this
    lets every core tokenize. Counting words by document then needs no further
    shuffle. A larger corpus gets more tasks, not larger ones, since a task
    holds the counts of all its documents.
    """
    tasks = -(-storage.input_bytes(corpus) // TASK_BYTES)
    return corpus.repartition(max(corpus.sparkSession.sparkContext.defaultParallelism, tasks), "doc")


def sized_tasks(corpus: DataFrame):
    """While this context lasts, shuffles have more partitions the larger the files of ``corpus`` are.

    So counts and sorted postings fit in a task's memory and are not spilled.
    Adaptive execution joins partitions that turn out small, but only up to
    twice TASK_BYTES: counts take many times as much memory as when shuffled.
    """
    spark, name = corpus.sparkSession, "spark.sql.shuffle.partitions"
    tasks = -(-storage.input_bytes(corpus) // TASK_BYTES)
    joined = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(2 * TASK_BYTES)}
    return storage.settings(spark, {name: str(max(int(spark.conf.get(name)), tasks)), **joined})


def corpus_term_frequency(corpus: DataFrame) -> DataFrame:
    """``(term, doc, tf)`` of a ``(doc, text)`` corpus."""
    return term_frequency(token_occurrences(corpus))


def filtered_term_frequency(corpus: DataFrame, stop_terms: Iterable[str] | DataFrame = DEFAULT_STOP_TERMS) -> DataFrame:
    """``(term, doc, tf)`` after the report job's filters (ASCII-led words, stop words)."""
    return drop_stop_terms(term_frequency(drop_ascii_led(token_occurrences(corpus))), stop_terms)


def write_index(tf: DataFrame, output: str) -> None:
    """Write ordered index records of ``(term, doc, tf)`` counts to ``output``."""
    write_text(index_text(postings_in_record_order(tf)), output)


def write_report(tf: DataFrame, output: str) -> None:
    """Write ordered report records of ``(term, doc, tf)`` counts to ``output``."""
    write_lines(report_text(postings_in_record_order(tf)), output, presorted=True)


def upsert_means(spark: SparkSession, table: str, stats: DataFrame) -> str:
    """Upsert each word's two-decimal mean into the term table; returns the new snapshot.

    A missing table is created. The new snapshot is complete before readers
    see it, and every other cell keeps its current value.
    """
    current = read_term_table(spark, table)
    return write_term_table(cell_ops.upsert_means(current, stats), table)


def index_job(corpus: DataFrame, output: str, table: str) -> str:
    """Build the index of ``corpus``, write its records to ``output`` and upsert the table.

    Fails before any write if ``output`` exists. The records are written
    before the table changes, so a failing write leaves the table as it was.
    Returns the new table snapshot.
    """
    spark = corpus.sparkSession
    check_absent(spark, output)
    run = storage.new_run_dir(spark, "index-job")
    with sized_tasks(corpus):
        tf = storage.stage(corpus_term_frequency(corpus), f"{run}/term_frequency")
        write_index(tf, output)
    return upsert_means(spark, table, term_statistics(tf))


def index_records_job(corpus: DataFrame, output: str) -> None:
    """Write the ordered index records of ``corpus`` to ``output``, without a term table.

    Fails before any work if ``output`` exists.
    """
    check_absent(corpus.sparkSession, output)
    with sized_tasks(corpus):
        write_index(corpus_term_frequency(corpus), output)


def table_rebuild_job(corpus: DataFrame, table: str) -> str:
    """Replace the term table with one ``properties:frequent`` cell per word (unrounded mean).

    No old cell of any family survives. The old table stays readable until
    the new snapshot is complete. Returns the new snapshot.
    """
    stats = term_statistics(corpus_term_frequency(corpus))
    return write_term_table(cell_ops.rebuilt_cells(stats), table)


def export_job(spark: SparkSession, table: str, family: str, output: str) -> None:
    """Write every cell of ``family`` as ``row_key TAB number``, ordered by row key then qualifier.

    Fails, writing nothing, if the output exists or any cell of the family is
    not a number. An unknown family writes an empty output.
    """
    check_absent(spark, output)
    frequencies = cell_ops.cell_frequencies(scan_family(spark, table, family), family)
    write_lines(export_lines(frequencies), output, order=[F.col("row_key"), F.col("qualifier")])


def report_job(corpus: DataFrame, output: str, stop_terms: Iterable[str] | DataFrame = DEFAULT_STOP_TERMS) -> None:
    """Write the filtered multi-line report of ``corpus`` to ``output``.

    ``corpus`` names documents by whole file names (``strip_chars=0``).
    """
    check_absent(corpus.sparkSession, output)
    with sized_tasks(corpus):
        write_report(filtered_term_frequency(corpus, stop_terms), output)


def import_term_cells(dump: DataFrame, table: str) -> str:
    """Create a term table from a versioned dump, keeping each cell's newest version."""
    return write_term_table(cell_ops.current_cells(dump), table)


def load_job(lines: DataFrame, corpus_out: str, quarantine_out: str, strip_chars: int = DOC_SUFFIX_CHARS) -> None:
    """Load landed lines into a clean corpus table and a quarantine table next to it.

    ``lines`` must carry ``row_id`` (``read_corpus_lines(with_row_ids=True)``).
    The corpus holds ``(doc, path, offset, text, landed)``, one row per kept
    line; the quarantine holds every set-aside row with its reason.
    """
    from termindex.operators.corpus import quarantine

    spark = lines.sparkSession
    check_absent(spark, corpus_out)
    check_absent(spark, quarantine_out)
    load_corpus(lines.drop("row_id"), strip_chars).write.mode("errorifexists").parquet(corpus_out)
    quarantine(lines).write.mode("errorifexists").parquet(quarantine_out)
