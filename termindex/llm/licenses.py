"""Licence notices in texts, exact and with small edits.

Exact phrases give the base labels. Longer notices are searched with up to one
character edit in ten: a notice that may hold k edits is cut into k + 1 pieces,
one of which must stand unchanged (the pigeonhole principle). Only around such
a piece does the regex library look for the whole notice with at most k edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.llm.words import PLAIN

#: Phrases that are found exactly, by label.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Short notices that are found with edits, by label. Lower case, words joined by one space.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "gpl-3.0": "licensed under the gnu general public license version 3",
    "isc": "permission to use copy modify and or distribute this software for any purpose",
    "mit": "permission is hereby granted free of charge to any person",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "reserved": "all rights reserved",
}
EDITS_PER_CHARACTER = 0.1

_WORD_BYTES = PLAIN.tobytes()

_MATCH = "label string, first_word long, n_words long, n_chars int, edits int, exact boolean"
_RESULT = f"doc_id long, n_words long, matches array<struct<{_MATCH.replace(' ', ':').replace(',:', ',')}>>"


def _cut(notice: bytes, parts: int) -> list[tuple[int, bytes]]:
    """Offsets and pieces of a notice cut into near-equal parts."""
    ends = [round(k * len(notice) / parts) for k in range(parts + 1)]
    return [(a, notice[a:b]) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def _searches() -> list[tuple]:
    found = []
    for label, notice in NOTICES.items():
        edits = int(len(notice) * EDITS_PER_CHARACTER)
        whole, shorter = (regex.escape(n.encode(), literal_spaces=True) for n in (notice, notice.rpartition(" ")[0]))
        pattern = rb"(?:%b){e<=%d}(?= )" % (whole, edits)
        # The library misses a notice whose last word is gone, so this is searched by itself.
        gone = len(notice) - len(notice.rpartition(" ")[0])
        if gone <= edits:
            pattern += rb"|(?P<short>(?:%b){e<=%d})(?= )" % (shorter, edits - gone)
        found.append((label, len(notice), edits, gone, _cut(notice.encode(), edits + 1), regex.compile(rb"(?e)(?<= )(?:%b)" % pattern)))
    return found


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def _regions(text: bytes, length: int, edits: int, pieces: list[tuple[int, bytes]]) -> list[list[int]]:
    """Stretches of text that may hold a notice, from the places of its pieces."""
    spots = sorted({at - offset for offset, piece in pieces for at in _places(text, piece)})
    regions: list[list[int]] = []
    for spot in spots:
        low, high = max(0, spot - edits - 1), spot + length + edits + 1
        if regions and low <= regions[-1][1]:
            regions[-1][1] = high
        else:
            regions.append([low, high])
    return regions


def find_notices(text: str) -> tuple[int, list[dict]]:
    """Number of words of a text, and every licence phrase and notice in it."""
    words = text.encode().translate(_WORD_BYTES).split()
    joined = b" %b " % b" ".join(words)
    places = [(label, at + 1, at + 1 + len(phrase), 0, True) for label, phrase in PHRASES.items() for at in _places(joined, b" %b " % phrase.encode())]
    for label, length, edits, gone, pieces, pattern in _searches():
        for low, high in _regions(joined, length, edits, pieces):
            for match in pattern.finditer(joined, low, high):
                wrong = sum(match.fuzzy_counts) + gone * (match.lastgroup == "short")
                places.append((label, match.start(), match.end(), wrong, False))
    if not places:
        return len(words), []
    # The blank in front of each word.
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    first, after = (np.searchsorted(blanks, [place[k] for place in places]).tolist() for k in (1, 2))
    names = ("label", "first_word", "n_words", "n_chars", "edits", "exact")
    return len(words), [dict(zip(names, (label, a - 1, b - a + 1, end - start, edits, exact))) for (label, start, end, edits, exact), a, b in zip(places, first, after)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("n_chars", pa.int32()), ("edits", pa.int32()), ("exact", pa.bool_())])
    for batch in batches:
        found = [find_notices(x.as_py() or "") for x in batch.column(1)]
        columns = [batch.column(0), pa.array((n for n, _ in found), pa.int64()), pa.array((m for _, m in found), pa.list_(match))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "matches"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every licence phrase and notice of each text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words
    are runs of ASCII letters and digits and non-ASCII characters, A-Z folded.
    Returns one row per input row: ``doc_id``, ``n_words`` and ``matches``,
    each with its label, first word (from 0), length in words and bytes, edits, and
    whether it is one of the exact PHRASES. A null text has no words.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_scan, _RESULT)


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: places and labels of its licence phrases and notices.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    exact phrases, ``labels`` adds the notices found with edits. ``score`` is
    the share of characters the best match has right, 0 without a match.
    """
    exact = F.filter("matches", lambda m: m["exact"])
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda m: m["label"]))), ",")
    wrong = F.array_min(F.transform("matches", lambda m: m["edits"] / m["n_chars"]))
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda m: m["first_word"])).alias("last_word"),
        joined(exact).alias("base_labels"),
        joined(F.col("matches")).alias("labels"),
        F.greatest(F.lit(0.0), F.coalesce(1 - wrong, F.lit(0.0))).alias("score"),
    )
