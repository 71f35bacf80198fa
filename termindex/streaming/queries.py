"""Named streaming queries over a folder of landed tables.

Each query reads its landed table as a stream, runs until everything
available is processed (``availableNow``), and returns the maintained table.
Checkpoints and outputs live in a fresh folder under the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from termindex.plans import jobs
from termindex.sources import storage
from termindex.sources.tables import read_term_cells, table_path
from termindex.sources.term_table import read_term_table
from termindex.streaming import keyed_table, streams

STATS_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("cf", LongType()),
        StructField("df", LongType()),
        StructField("avg_tf", DoubleType()),
    ]
)

DAILY_VOLUME_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("files", LongType()),
        StructField("lines", LongType()),
        StructField("tokens", LongType()),
    ]
)

FIRST_DAY_SCHEMA = StructType([StructField("term", StringType()), StructField("first_day", DateType())])


def _lines(spark: SparkSession, tables: str) -> DataFrame:
    return streams.landed_line_stream(spark, streams.table_glob(tables, "corpus_lines"))


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a new stream: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_corpus_load(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "streaming-corpus-load")
    query = streams.start_corpus_load(_lines(spark, tables), f"{run}/corpus", f"{run}/checkpoint",
                                  state_partitions=_state_partitions(spark))
    _run(query)
    return spark.read.parquet(f"{run}/corpus").select("doc", "path", "offset", "text")


def streaming_index(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "streaming-index")
    query = streams.start_index(_lines(spark, tables), f"{run}/stats", f"{run}/checkpoint")
    _run(query)
    return keyed_table.read(spark, f"{run}/stats", STATS_SCHEMA)


def streaming_term_table_upsert(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "streaming-upsert")
    table = f"{run}/term_table"
    jobs.import_term_cells(read_term_cells(spark, table_path(tables, "term_cells")), table)
    query = streams.start_term_table_upsert(_lines(spark, tables), table, f"{run}/checkpoint")
    _run(query)
    return read_term_table(spark, table).select("row_key", "family", "qualifier", "value")


def daily_landing_volume(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "daily-volume")
    query = streams.start_daily_landing_volume(_lines(spark, tables), f"{run}/volume", f"{run}/checkpoint",
                                  state_partitions=_state_partitions(spark))
    _run(query)
    return keyed_table.read(spark, f"{run}/volume", DAILY_VOLUME_SCHEMA)


def daily_new_terms(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "daily-new-terms")
    query = streams.start_first_days(_lines(spark, tables), f"{run}/first_days", f"{run}/checkpoint",
                                  state_partitions=_state_partitions(spark))
    _run(query)
    first_days = keyed_table.read(spark, f"{run}/first_days", FIRST_DAY_SCHEMA)
    return first_days.groupBy(F.col("first_day").alias("day")).agg(F.count(F.lit(1)).alias("new_terms"))


def late_file_arrivals(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "late-files")
    files = streams.landed_file_stream(spark, streams.table_glob(tables, "corpus_files"))
    query = streams.start_late_file_arrivals(files, f"{run}/late", f"{run}/checkpoint",
                                  state_partitions=_state_partitions(spark))
    _run(query)
    return spark.read.parquet(f"{run}/late").select("path", "modified", "landed", "lag_hours")


def streaming_hourly_terms_watermarked(spark: SparkSession, tables: str) -> DataFrame:
    run = storage.new_run_dir(spark, "hourly-terms")
    query = streams.start_hourly_term_counts(_lines(spark, tables), f"{run}/hourly", f"{run}/checkpoint",
                                  state_partitions=_state_partitions(spark))
    _run(query)
    return spark.read.parquet(f"{run}/hourly").select("hour", "term", "occurrences")
