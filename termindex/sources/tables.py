"""Readers for the landed inputs, each with an explicit schema.

Nothing is inferred: a schema fixed in code keeps plans stable, lets Parquet
prune columns and push filters, and makes empty inputs behave like full ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CORPUS_LINES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("offset", LongType()),
        StructField("text", StringType()),
        StructField("landed", TimestampType()),
    ]
)

CORPUS_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("file_name", StringType()),
        StructField("size", LongType()),
        StructField("modified", TimestampType()),
        StructField("landed", TimestampType()),
    ]
)

TERM_CELLS_SCHEMA = StructType(
    [
        StructField("row_key", StringType()),
        StructField("family", StringType()),
        StructField("qualifier", StringType()),
        StructField("value", StringType()),
        StructField("ts", TimestampType()),
    ]
)

STOP_TERMS_SCHEMA = StructType(
    [
        StructField("list_name", StringType()),
        StructField("term", StringType()),
        StructField("added", TimestampType()),
    ]
)

DOCUMENTS_SCHEMA = StructType(
    [
        StructField("doc_id", LongType()),
        StructField("text", StringType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Location of a landed table called ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_corpus_lines(spark: SparkSession, path: str, with_row_ids: bool = False) -> DataFrame:
    """Landed lines ``(path, offset, text, landed)``.

    With ``with_row_ids`` the rows also carry ``row_id``, the physical position
    (file and row index) of each stored row, which tells apart exact copies.
    """
    df = spark.read.schema(CORPUS_LINES_SCHEMA).parquet(path)
    if with_row_ids:
        df = df.withColumn(
            "row_id",
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ),
        )
    return df


def read_corpus_files(spark: SparkSession, path: str) -> DataFrame:
    """The landing listing ``(path, file_name, size, modified, landed)``."""
    return spark.read.schema(CORPUS_FILES_SCHEMA).parquet(path)


def read_term_cells(spark: SparkSession, path: str) -> DataFrame:
    """A versioned dump of the term table ``(row_key, family, qualifier, value, ts)``."""
    return spark.read.schema(TERM_CELLS_SCHEMA).parquet(path)


def read_stop_terms(spark: SparkSession, path: str) -> DataFrame:
    """Named stop lists ``(list_name, term, added)``."""
    return spark.read.schema(STOP_TERMS_SCHEMA).parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A documents table as ``(doc, text)`` with ``doc`` the decimal ``doc_id``.

    Several rows with the same ``doc_id`` are all parts of that one document.
    """
    df = spark.read.schema(DOCUMENTS_SCHEMA).parquet(path)
    return df.select(F.col("doc_id").cast("string").alias("doc"), "text")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files (a file, folder or glob) as ``(file_name, text)``, one row per line.

    Lines end at LF, CR or CRLF; files whose names start with '_' or '.' are
    skipped and compressed files are decoded by Spark's text source. The file
    name is Spark's percent-encoded base name decoded back to its real form,
    and invalid UTF-8 becomes U+FFFD.
    """
    df = spark.read.text(path)
    raw_name = F.col("_metadata.file_name")
    return df.select(
        F.url_decode(F.replace(raw_name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.make_valid_utf8(F.col("value")).alias("text"),
    )
