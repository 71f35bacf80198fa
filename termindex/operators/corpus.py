"""Turn landed lines into a clean document corpus.

Landed lines may be re-delivered (exact copies of a stored row), may come
from hidden files, and the first line of a file may start with a byte-order
mark. Loading keeps one row per (path, offset) from visible files, drops the
mark and names each line's document after its file.

At scale the de-duplication is one hash shuffle of the lines by file and
stretch of offsets. A long file spreads over all tasks by its stretches, and
since the lines of a stretch stay together, later counts per word and document
shrink before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.functions.text import (
    DOC_SUFFIX_CHARS,
    base_name,
    doc_name,
    is_hidden,
    without_mark,
)

LINE_KEY = ["path", "offset"]

#: Bytes of a file whose lines are kept together.
STRETCH = 1 << 20


def visible_lines(lines: DataFrame) -> DataFrame:
    """Rows of landed lines whose file is not hidden."""
    return lines.where(~is_hidden(base_name(F.col("path"))))


def distinct_lines(lines: DataFrame, with_landed: bool = True) -> DataFrame:
    """One row per (path, offset) of visible files, byte-order mark removed.

    Columns ``path, offset, text`` and, with ``with_landed``, ``landed``;
    null text stays null.
    """
    # Rows equal in (path, offset) are identical copies, so a distinct over the
    # row keeps one per line; it runs as a hash aggregate, where keeping the
    # first text per (path, offset) would need a sort of the whole corpus.
    # Leaving out ``landed`` when it is not needed keeps it out of the shuffle.
    # The stretch is one of the columns compared, so the distinct needs no shuffle of its own.
    extra = ["landed"] if with_landed else []
    stretch = F.floor(F.col("offset") / STRETCH).alias("stretch")
    kept = visible_lines(lines).select(*LINE_KEY, "text", *extra, stretch).repartition("path", "stretch").distinct()
    return kept.select(
        *LINE_KEY,
        without_mark(F.col("text"), F.col("offset")).alias("text"),
        *extra,
    )


def load_corpus(lines: DataFrame, strip_chars: int = DOC_SUFFIX_CHARS, with_landed: bool = True) -> DataFrame:
    """The clean corpus ``(doc, path, offset, text, landed)``, one row per kept line.

    ``doc`` is the file's base name minus its last ``strip_chars`` characters
    (folders are ignored, so copies of a file in other folders merge); with
    ``strip_chars=0`` it is the whole base name. A visible file whose name is
    not longer than the suffix fails the job.
    """
    kept = distinct_lines(lines, with_landed)
    return kept.select(
        doc_name(base_name(F.col("path")), strip_chars).alias("doc"),
        *LINE_KEY,
        "text",
        *(["landed"] if with_landed else []),
    )


def doc_names(lines: DataFrame, strip_chars: int = DOC_SUFFIX_CHARS) -> DataFrame:
    """``(path, file_name, doc, report_doc)`` for every visible path with lines.

    ``doc`` is how the index job names the path's document and ``report_doc``
    (the whole base name) how the report job names it. Names are taken
    literally: spaces, '+', '%', ':' and '#' are never decoded.
    """
    paths = visible_lines(lines).select("path").distinct()
    name = base_name(F.col("path"))
    return paths.select(
        "path",
        name.alias("file_name"),
        doc_name(name, strip_chars).alias("doc"),
        name.alias("report_doc"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Every landed row that loading sets aside: ``(path, offset, landed, reason)``.

    Rows of hidden files get reason ``hidden``. Of the n stored rows of a
    (path, offset) in a visible file, n - 1 get reason ``copy``. Copies are
    identical rows, so counting them tells how many to report; no row has to be
    matched with its survivor.
    """
    hidden = is_hidden(base_name(F.col("path")))
    aside = lines.where(hidden).select(*LINE_KEY, "landed", F.lit("hidden").alias("reason"))
    counted = lines.where(~hidden).groupBy(*LINE_KEY, "landed").count().where("count > 1")
    each = F.explode(F.sequence(F.lit(2).cast("long"), F.col("count")))
    copies = counted.select(*LINE_KEY, "landed", F.lit("copy").alias("reason"), each.alias("nth"))
    return aside.unionByName(copies.drop("nth"))
