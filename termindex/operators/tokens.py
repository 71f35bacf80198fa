"""Words of the corpus and the report job's word filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.functions.text import is_ascii_led, word_pieces

# The report job's built-in stop list: these 29 single kana.
DEFAULT_STOP_TERMS = (
    "プ", "フ", "ハ", "ネ", "ヌ", "ツ", "チ", "ゼ", "シ", "ザ", "サ", "ゲ", "ケ", "イ", "ィ",
    "ァ", "は", "ね", "ぬ", "に", "な", "つ", "ち", "そ", "せ", "ず", "し", "ぃ", "ぁ",
)


def token_occurrences(corpus: DataFrame, keep: Iterable[str] = ("doc",)) -> DataFrame:
    """One row per word occurrence: the ``keep`` columns plus ``term``.

    Null, empty and blank lines give no rows. Words are kept exactly as
    written: no case folding, normalisation or punctuation stripping.
    """
    pieces = corpus.select(*keep, F.explode(word_pieces(F.col("text"))).alias("term"))
    return pieces.where(F.col("term") != "")


def drop_ascii_led(tokens: DataFrame) -> DataFrame:
    """Drop words that start with an ASCII letter or digit (``9号`` and ``abc`` go; ``(a`` stays)."""
    return tokens.where(~is_ascii_led(F.col("term")))


def drop_stop_terms(tokens: DataFrame, stop_terms: Iterable[str] | DataFrame = DEFAULT_STOP_TERMS) -> DataFrame:
    """Drop rows whose ``term`` is exactly equal to a stop term.

    ``stop_terms`` is a short sequence of strings or a one-column DataFrame,
    which is anti-joined; nulls and repeats in it do not matter. Drop words
    from counts rather than from occurrences, so that a frequent stop word is a
    few rows by the time of the join.
    """
    if isinstance(stop_terms, DataFrame):
        column = stop_terms.columns[0]
        return tokens.join(stop_terms.select(F.col(column).alias("term")), "term", "left_anti")
    terms = list(stop_terms)
    if not terms:
        return tokens
    return tokens.where(~F.col("term").isin(terms))
