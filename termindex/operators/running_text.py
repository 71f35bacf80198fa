"""Running text, where no blanks tell the words apart: finding terms in it and splitting it into words.

Terms are searched all at once with an Aho-Corasick automaton, in one pass over
a text whatever their number and length. Terms are taken in blocks of about
BLOCK characters, so an executor never holds more than one block of them, and
the texts are read once for each block.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termindex.functions.text import DELIMITER_PATTERN
from termindex.sources import storage

BLOCK = 3_000_000


def running_text(text: Column) -> Column:
    """The words of a text, joined without anything in between; null has none."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), DELIMITER_PATTERN, "")


def _blocks(terms: DataFrame) -> Iterator[list]:
    """Rows of ``terms``, whose first column is ``term``, in blocks of bounded size."""
    size = terms.agg(F.sum(F.length("term") + 5)).first()[0] or 0
    count = -(-size // BLOCK)
    for block in range(count):
        yield terms.where(F.pmod(F.xxhash64("term"), F.lit(count)) == block).collect()


@lru_cache(maxsize=1)
def _finder(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds every place of every term: ``(last character, number of the term)``. One per Python worker."""
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(term, number)
    found.make_automaton()
    return found


def _count_hits(terms: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(terms)
        for batch in batches:
            hits: dict[str, Counter] = {}
            for doc, text in zip(*(column.to_pylist() for column in batch.columns)):
                hits.setdefault(doc, Counter()).update(number for _, number in finder.iter(text))
            rows = [(terms[number], doc, n) for doc, own in hits.items() for number, n in own.items()]
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["term", "doc", "hits"])

    return run


def hits_in_running_text(corpus: DataFrame, terms: DataFrame) -> DataFrame:
    """``(term, hits, docs)``: how often each term stands in the running text of ``(doc, text)`` lines.

    ``corpus`` is read once for each block of terms, so pass a written table.
    Overlapping places count each, and it does not matter where words end. Only
    the first column of ``terms`` is read; null, empty and repeated terms are
    ignored. Terms without a hit have zeros.
    """
    wanted = terms.select(F.col(terms.columns[0]).alias("term")).where("term != ''").distinct()
    texts = corpus.select("doc", running_text(F.col("text")).alias("text")).where("text != ''")
    found = [texts.mapInArrow(_count_hits(tuple(r.term for r in block)), "term string, doc string, hits long") for block in _blocks(wanted)]
    if not found:
        return wanted.select("term", F.lit(0).cast("long").alias("hits"), F.lit(0).cast("long").alias("docs"))
    in_docs = reduce(DataFrame.union, found).groupBy("term", "doc").agg(F.sum("hits").alias("hits"))
    totals = in_docs.groupBy("term").agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("docs"))
    return wanted.join(totals, "term", "left").na.fill(0, ["hits", "docs"])


def _note_words(terms: tuple[str, ...], chances: np.ndarray):
    """Add the places of known words to each text: their ends, lengths and chances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, sizes = _finder(terms), [len(t) for t in terms]
        for batch in batches:
            ends, lengths, logs = (batch[name].to_pylist() for name in ("ends", "lengths", "chances"))
            for k, text in enumerate(batch["text"].to_pylist()):
                places = list(finder.iter(text)) if text else []
                ends[k] += [end + 1 for end, _ in places]
                lengths[k] += [sizes[number] for _, number in places]
                logs[k] += [chances[number] for _, number in places]
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"ends": pa.array(ends, pa.list_(pa.int32())), "lengths": pa.array(lengths, pa.list_(pa.int32())), "chances": pa.array(logs, pa.list_(pa.float64()))}
            yield pa.record_batch(list(columns.values()), list(columns))

    return run


def best_split(text: str, places: list[tuple[int, int, float]], other: float) -> tuple[str, float]:
    """Split a text into known words and single characters so that the sum of their chances is greatest.

    ``places`` are the known words in it, as end, length and chance, by
    ascending end; any single character has the chance ``other``.
    """
    best, size, following = [0.0], [0], iter([*places, (0, 0, 0.0)])
    end, length, chance = next(following)
    for at in range(1, len(text) + 1):
        top, own = best[at - 1] + other, 1
        while end == at:
            if best[at - length] + chance > top:
                top, own = best[at - length] + chance, length
            end, length, chance = next(following)
        best.append(top)
        size.append(own)
    words, at = [], len(text)
    while at:
        words.append(text[at - size[at] : at])
        at -= size[at]
    return " ".join(reversed(words)), best[-1]


def _split(other: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, *places in zip(*(batch[name].to_pylist() for name in ("text", "ends", "lengths", "chances"))):
                found.append(best_split(text or "", sorted(zip(*places)), other))
            columns = {n: c for n, c in zip(batch.schema.names, batch.columns) if n not in ("text", "ends", "lengths", "chances")}
            columns |= {"segmented": pa.array((t for t, _ in found), pa.string()), "score": pa.array((s for _, s in found), pa.float64())}
            yield pa.record_batch(list(columns.values()), list(columns))

    return run


def segment(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Split texts that come without blanks into the likeliest words.

    ``known`` holds ``(term, cf)``, words and how often they occur, and is read
    several times, so pass a written table. A word's probability is its share
    of all occurrences; any character that is no known word counts as one that
    occurs once. Returns the columns of ``texts`` with ``segmented`` (words
    joined by spaces) and ``score`` (the natural log of their joint
    probability) in place of ``text``. A null text is empty.
    """
    run = storage.new_run_dir(texts.sparkSession, "segmentation")
    total = max(known.agg(F.sum("cf")).first()[0] or 0, 1)
    none = {"ends": "array<int>", "lengths": "array<int>", "chances": "array<double>"}
    rows = texts.withColumns({name: F.array().cast(kind) for name, kind in none.items()})
    for k, block in enumerate(_blocks(known.select("term", "cf"))):
        rows = storage.stage(rows, f"{run}/{k}") if k else rows
        chances = np.array([math.log(r.cf / total) for r in block])
        rows = rows.mapInArrow(_note_words(tuple(r.term for r in block), chances), rows.schema)
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text"]
    return rows.mapInArrow(_split(-math.log(total)), ", ".join([*kept, "segmented string", "score double"]))
