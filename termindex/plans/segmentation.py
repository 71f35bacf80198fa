"""Make texts without word separators ready for the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.operators.running_text import segment
from termindex.operators.tokens import token_occurrences
from termindex.sources import storage
from termindex.sources.text_sink import check_absent, write_lines


def segmentation_job(known_lines: DataFrame, texts: DataFrame, words: str, output: str) -> DataFrame:
    """Split ``texts`` into words that occur in ``known_lines`` and write them as text.

    The known words with their counts are saved to the table ``words``. The
    split texts go to the folder ``output`` as lines, which ``read_text_files``
    and the index job take. Fails before any work if either exists. Returns
    the columns of ``texts`` with ``segmented`` and ``score`` in place of
    ``text``.
    """
    for path in (words, output):
        check_absent(texts.sparkSession, path)
    counts = token_occurrences(known_lines, keep=()).groupBy("term").agg(F.count(F.lit(1)).alias("cf"))
    known = storage.stage(counts, words)
    split = storage.stage(segment(texts, known), f"{storage.new_run_dir(texts.sparkSession, 'segmented')}/texts")
    write_lines(split.select(F.col("segmented").alias("line")), output)
    return split
