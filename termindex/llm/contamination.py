"""Benchmark passages in training texts, verbatim or edited.

Smith-Waterman alignment of a test item with a text tells how much of the item
is there: matching words count 1, changed, missing and extra words -1.

Only places that can reach the wanted score are aligned. An alignment with
score s has at most m - s edits between its m matching words, so these form at
most m - s + 1 unbroken stretches and hold at least s - 1 pairs of neighbouring
words. Of an item's pairs, some that it shares with most other items are not
looked up; each lowers the number of pairs that a place must hold by one.

Test items are taken in blocks of about BLOCK characters, so what the executors
receive is bounded however many and however long they are. A block holds some
tens of thousands of usual items, and the texts are read once for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termindex.llm.tables import without
from termindex.llm.words import PLAIN, Words, sliced_words

#: Least score of a match, as far as the item has so many words; characters of test items looked for at once.
LEAST_WORDS, BLOCK = 3, 8_000_000
#: Characters of scripts that put no blanks between words; each counts as a word.
#: All are from U+0E00 on, which is quicker to tell than the script of a character.
UNSPACED = r"[\u0E00-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]]"


def _comparable(text: Column) -> Column:
    """A text without differences of case, and with blanks around each character of UNSPACED."""
    return F.regexp_replace(F.lower(F.upper(text.cast("string"))), UNSPACED, " $0 ")


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Best local alignment score of two word sequences, and where it ends in ``text``."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    best, end = 0, 0
    for word in item:
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(text == word, 1, -1), row[1:] - 1)
        # A gap in the item costs 1 a word: carry the best start along the row.
        row = np.maximum(np.maximum.accumulate(new + steps) - steps, 0)
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
    return best, end


class Items:
    """Words of a block of test items, and the pairs of words by which they are found.

    An item of one word is found by that word.
    """

    def __init__(self, rows: list[tuple[int, str]], least: float) -> None:
        self.ids = [i for i, _ in rows]
        self.words: list[np.ndarray] = []
        runs = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for first, _, words in sliced_words(pa.array([t for _, t in rows], pa.string()), PLAIN):
            sizes = np.diff(words.bounds)
            for length in (1, 2):
                starts, hashes = words.runs(length)
                item = np.searchsorted(words.bounds, starts, "right") - 1
                own = np.minimum(sizes[item], 2) == length
                runs.append((hashes[own], first + item[own]))
            self.words += np.split(words.hashes, words.bounds[1:-1])
        self.hashes, self.item = map(np.concatenate, zip(*runs))
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.least = np.maximum(np.ceil(least * self.sizes - 1e-9).astype(np.int64), np.minimum(self.sizes, LEAST_WORDS))
        self.hits = np.maximum(self.least - 1, 1)
        self.lengths = [n for n in (1, 2) if (np.minimum(self.sizes, 2) == n).any()]
        self._drop_shared()
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.item = self.hashes[order], self.item[order]
        self.distinct, self.heads = np.unique(self.hashes, return_index=True)
        self.tails = np.append(self.heads[1:], len(self.hashes))

    def _drop_shared(self) -> None:
        """Leave out the most shared pairs of each item, half as many as a match must hold."""
        _, number, times = np.unique(self.hashes, return_inverse=True, return_counts=True)
        order = np.lexsort((-times[number], self.item))
        self.hashes, self.item = self.hashes[order], self.item[order]
        place = np.arange(len(order)) - np.searchsorted(self.item, self.item)
        dropped = self.hits // 2
        keep = place >= dropped[self.item]
        self.hashes, self.item, self.hits = self.hashes[keep], self.item[keep], self.hits - dropped

    def places(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, and first and last word (exclusive) of every stretch that may hold the item."""
        if not len(self.distinct):
            return
        found = []
        for length in self.lengths:
            starts, hashes = words.runs(length)
            number = np.minimum(np.searchsorted(self.distinct, hashes), len(self.distinct) - 1)
            known = np.flatnonzero(self.distinct[number] == hashes)
            found.append((starts[known], number[known]))
        at, number = map(np.concatenate, zip(*found))
        counts = self.tails[number] - self.heads[number]
        entry = np.repeat(self.heads[number] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, at = self.item[entry], np.repeat(at, counts)
        text = np.searchsorted(words.bounds, at, "right") - 1
        order = np.lexsort((at, item, text))
        text, item, at = text[order], item[order], at[order]
        # With the last of the pairs that a match needs in reach, the match is less than two item lengths away.
        last = np.arange(len(at)) + self.hits[item] - 1
        near = np.flatnonzero(last < len(at))
        last = last[near]
        near_enough = (text[near] == text[last]) & (item[near] == item[last]) & (at[last] - at[near] < 2 * self.sizes[item[near]])
        near, last = near[near_enough], last[near_enough]
        text, item, reach = text[near], item[near], 2 * self.sizes[item[near]]
        low = np.maximum(at[near] - reach, words.bounds[text])
        high = np.minimum(at[last] + reach + 1, words.bounds[text + 1])
        new = np.ones(len(near), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(near))[: len(heads)] - 1
        yield from zip(text[heads].tolist(), item[heads].tolist(), low[heads].tolist(), high[tails].tolist())


def _search(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple[int, int, int]] = {}
            for first, _, words in sliced_words(batch["text"], PLAIN):
                for text, item, low, high in items.places(words):
                    wanted, part = items.words[item], words.hashes[low:high]
                    score, end = align(wanted, part)
                    if score >= items.least[item] and score > best.get((first + text, item), (0,))[0]:
                        length = align(wanted[::-1], part[:end][::-1])[1]
                        end += low - int(words.bounds[text])
                        best[first + text, item] = (score, end - length, end)
            if best:
                rows = [(batch["doc_id"][text].as_py(), items.ids[item], score / len(items.words[item]), *place) for (text, item), (score, *place) in best.items()]
                types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "item_id", "score", "first_word", "end_word"])

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """Training documents that hold a test item, or most of it.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Case and ASCII marks do not matter.
    In scripts without blanks between words, each character is a word.
    Returns one row per document and item that align with a ``score`` of
    ``least`` or more: ``doc_id``, ``item_id``, ``score`` (1: the whole item
    verbatim), and the words of the best place, ``first_word`` to ``end_word``
    (exclusive). At least LEAST_WORDS more words must match than differ, so
    items of up to so many words are found verbatim only. Null texts and items
    without words match nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _comparable(F.col("text")).alias("text"))
    tests = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), _comparable(F.col("text")).alias("text")).distinct()
    size = tests.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK))
    found = []
    for block in range(blocks):
        own = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items(sorted(map(tuple, own.collect()), key=lambda r: (r[0] is None, r)), least)
        found.append(docs.mapInArrow(_search(items), "doc_id long, item_id long, score double, first_word long, end_word long"))
    return reduce(DataFrame.union, found)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no test item."""
    return without(docs, find_contamination(docs, benchmark, least).select("doc_id"))
