"""Steps that keep all columns of a table, whatever their names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as make it no column of ``table``."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose doc_id is not in the only column of ``ids``."""
    removed = free_name(docs, "removed")
    return docs.join(ids.toDF(removed).distinct(), F.col("doc_id") == F.col(removed), "left_anti")
