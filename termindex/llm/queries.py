"""The operators applied to a folder of tables.

Each function takes ``(spark, tables)``, where ``tables`` holds
``<name>.parquet``, and works on its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termindex.llm.clustering import cluster_vectors
from termindex.llm.contamination import find_contamination
from termindex.llm.licenses import license_report
from termindex.llm.mixing import mix_sources
from termindex.llm.near_duplicates import near_duplicates
from termindex.llm.pieces import decode_documents, encode_documents
from termindex.llm.quality import quality_scores
from termindex.llm.repeated_passages import passage_report
from termindex.llm.resampling import importance_sample
from termindex.llm.token_files import read_token_summary, write_token_files
from termindex.llm.toxicity import toxicity_scores
from termindex.llm.vector_search import largest_products
from termindex.sources.storage import new_run_dir
from termindex.sources.tables import table_path


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file in the folder TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str = "piece_bpe_32k.model") -> bytes:
    """Content of a SentencePiece model in the folder TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(read(spark, tables, "documents"), read(spark, tables, "labels"))


def mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(read(spark, tables, "documents"))


def duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near duplicates (85% of word shingles in common) of every document."""
    return near_duplicates(read(spark, tables, "documents"), percent=85)


def licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_report(read(spark, tables, "documents"))


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the place of each."""
    return find_contamination(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, with the labelled documents it rests on."""
    return toxicity_scores(read(spark, tables, "documents"), read(spark, tables, "labels"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner product."""
    return largest_products(read(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 20 words that stand earlier."""
    return passage_report(read(spark, tables, "documents"), window=20)


def token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document in token files written and read back."""
    folder = new_run_dir(spark, "tokens")
    shards = write_token_files(read(spark, tables, "documents"), folder, tokenizer_file())
    return read_token_summary(spark, folder, shards)


def resampled(spark: SparkSession, tables: str) -> DataFrame:
    """A tenth of all documents, drawn for their likeness to the benchmark, with weights and scores of all."""
    return importance_sample(read(spark, tables, "documents"), read(spark, tables, "benchmark"), percent=10, longest=1)


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest of 16 centroids for every vector."""
    return cluster_vectors(read(spark, tables, "embeddings"))


def piece_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Number and digest of the SentencePiece ids of every document, and digest of the text they decode to."""
    model = piece_model()
    decoded = decode_documents(encode_documents(read(spark, tables, "documents"), model), model)
    ids = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids.alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
