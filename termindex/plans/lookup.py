"""An index with a directory, so that one word's record can be read without the rest.

The directory has, for every word, the first byte of its record in the written
index and the record's length. Both follow from the counts, so no record is
built or read for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termindex.functions.text import record_order
from termindex.operators.order import running_total
from termindex.operators.reports import index_record_sizes
from termindex.plans.jobs import corpus_term_frequency, write_index
from termindex.sources import storage
from termindex.sources.text_sink import check_absent, read_range


def record_places(tf: DataFrame, work: str) -> DataFrame:
    """``(term, start, bytes)``: where each word's record stands in the index, counted through all part files."""
    sizes = index_record_sizes(tf).select("term", (F.col("record_bytes") + 1).alias("bytes"))
    placed = running_total(sizes, [record_order(F.col("term"))], F.col("bytes"), work)
    return placed.select("term", F.col("before").cast("long").alias("start"), "bytes")


def index_with_directory_job(corpus: DataFrame, output: str, directory: str) -> DataFrame:
    """Write the index records of ``corpus`` to ``output`` and their directory, a Parquet table, to ``directory``.

    Fails before any work if either exists, and afterwards if the directory
    does not account for every byte of the index. Returns the directory.
    """
    spark = corpus.sparkSession
    for path in (output, directory):
        check_absent(spark, path)
    run = storage.new_run_dir(spark, "index-directory")
    tf = storage.stage(corpus_term_frequency(corpus), f"{run}/term_frequency")
    write_index(tf, output)
    places = storage.stage(record_places(tf, f"{run}/order"), directory)
    written = sum(storage.data_files(spark, output).values())
    if written != (places.agg(F.sum("bytes")).first()[0] or 0):
        raise ValueError(f"the directory does not match the {written} bytes of {output}")
    return places


def look_up(spark: SparkSession, output: str, directory: str, term: str) -> str | None:
    """The index record of one word, read by its directory entry alone; None for a word that has none."""
    entry = spark.read.parquet(directory).where(F.col("term") == term).first()
    return entry and read_range(spark, output, entry.start, entry.bytes).removesuffix("\n")
