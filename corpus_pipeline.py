"""From raw documents to token files for training.

Each stage takes what its predecessor kept, as a table with the columns of
``documents``, and its result is written before the next one reads it:

1. documents of low quality go;
2. of each group of near duplicates the one with the smallest doc_id stays;
3. documents that hold benchmark items go;
4. sources are mixed to target weights, small ones repeated up to twice;
5. the mix is written as token files, and read back for a summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termindex.llm.contamination import remove_contaminated
from termindex.llm.mixing import mixed_documents
from termindex.llm.near_duplicates import keep_one_of_each
from termindex.llm.quality import keep_quality
from termindex.llm.queries import read, tokenizer_file
from termindex.llm.token_files import read_token_summary, write_token_files
from termindex.sources.storage import new_run_dir, stage


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_quality(docs, read(spark, tables, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return remove_contaminated(docs, read(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    folder = new_run_dir(spark, "corpus-tokens")
    return read_token_summary(spark, folder, write_token_files(docs, folder, tokenizer_file()))


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mix", mixed),
    ("token_files", token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, tables, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables), f"{folder}/{name}")
    return docs
