"""Render index, report and export records as text lines.

``\\t`` and ``\\n`` below stand for TAB and LF.

* Index record: ``term\\t1.50,\\tdocA:1;docB:2;`` (mean half-even).
* Report record: ``term\\t`` then ``\\n\\t<doc,tf>;`` per posting, then
  ``\\n\\t[total=cf/df,average=1.50].`` (mean half-up).
* Export record: ``row_key\\t1.5`` with the number in shortest round-trip form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.functions.numbers import (
    shortest_double,
    two_decimals_half_even,
    two_decimals_half_up,
)

# Every report record ends with these characters and the line feed after them.
REPORT_RECORD_END = "].\n"


def _posting(doc: F.Column, tf: F.Column) -> F.Column:
    return F.concat(doc, F.lit(":"), tf.cast("string"), F.lit(";"))


def postings_text(postings: F.Column) -> F.Column:
    """Postings as ``doc:tf;`` repeated, in the order of the array."""
    return F.array_join(F.transform(postings, lambda p: _posting(p["doc"], p["tf"])), "")


def _report_posting(doc: F.Column, tf: F.Column) -> F.Column:
    return F.concat(F.lit("\n\t<"), doc, F.lit(","), tf.cast("string"), F.lit(">;"))


def _report_total() -> F.Column:
    return F.concat(
        F.lit("\n\t[total="),
        F.col("cf").cast("string"),
        F.lit("/"),
        F.col("df").cast("string"),
        F.lit(",average="),
        two_decimals_half_up(F.col("cf"), F.col("df")),
        F.lit("]."),
    )


def index_text(postings: DataFrame) -> DataFrame:
    """``text``: the index records cut into one piece per posting; put together, they are the whole index.

    ``postings`` comes from ``postings_in_record_order``. A word's first piece opens its
    record and its last one ends it with a line feed, so a word may stand in any
    number of documents.
    """
    opening = F.concat("term", F.lit("\t"), two_decimals_half_even(F.col("cf") / F.col("df")), F.lit(",\t"))
    return postings.select(
        F.concat(
            F.when(F.col("place") == 1, opening).otherwise(""),
            _posting(F.col("doc"), F.col("tf")),
            F.when(F.col("place") == F.col("df"), "\n").otherwise(""),
        ).alias("text")
    )


def report_text(postings: DataFrame) -> DataFrame:
    """``line``: the text of all report records, one row per posting.

    ``postings`` comes from ``postings_in_record_order``. A word's first row
    opens its record and its last row adds the totals, so the rows written one
    after another give the same text as ``report_lines``.
    """
    posting = F.substring_index(_report_posting(F.col("doc"), F.col("tf")), "\n", -1)
    return postings.select(
        F.concat(
            F.when(F.col("place") == 1, F.concat("term", F.lit("\t\n"))).otherwise(""),
            posting,
            F.when(F.col("place") == F.col("df"), _report_total()).otherwise(""),
        ).alias("line")
    )


def export_lines(frequencies: DataFrame) -> DataFrame:
    """``(row_key, qualifier, line)`` export records from parsed cell frequencies."""
    return frequencies.select(
        "row_key",
        "qualifier",
        F.concat(F.col("row_key"), F.lit("\t"), shortest_double(F.col("frequency"))).alias("line"),
    )
