"""Removal of passages that already stand earlier in the corpus.

The corpus is parsed relative to itself, in the manner of relative Lempel-Ziv:

1. Index. Of every window of WINDOW words, the run of SEED words with the
   smallest hash is its seed, so equal windows always share a seed, wherever
   they stand. About one word in eight starts a seed. Only windows whose seed
   occurs again can repeat, and only these enter the reference index, which
   maps a window's hash to the first document that has it.
2. Factors. Each document is read from left to right. A factor goes on as long
   as the next window stands earlier, in another document or in its own. Where
   one source ends and another begins, the windows across the seam are looked
   up as well, so no factor is cut short or joined wrongly.
3. The words of every factor, which has at least WINDOW words, are removed.

The result is exact up to collisions of 64-bit hashes. All steps group by hash
with partial aggregation, or by document; nothing gathers the copies of a
passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.llm.words import Words, sliced_words
from termindex.sources.storage import new_run_dir, stage

SEED = 6
SEED_BITS = (1 << 31) - 1


def _window_seeds(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of every window, and the position and hash of its seed."""
    firsts, hashes = words.runs(SEED)
    width = window - SEED + 1
    if len(firsts) < width:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    inside = np.flatnonzero(firsts[width - 1 :] - firsts[: len(firsts) - width + 1] == width - 1)
    lowest = inside + np.lib.stride_tricks.sliding_window_view(hashes, width)[inside].argmin(1)
    return firsts[inside], firsts[lowest], hashes[lowest]


def _seeds(window: int):
    """Each seed of a text, and at how many places in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in sliced_words(batch.column(1)):
                _, places, hashes = _window_seeds(words, window)
                if len(places):
                    places, at = np.unique(places, return_index=True)
                    text, hashes = np.searchsorted(words.bounds, places, "right") - 1, hashes[at]
                    order = np.lexsort((hashes, text))
                    text, hashes = text[order], hashes[order]
                    heads = np.flatnonzero(np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])))
                    ids = batch.column(0).slice(first, last - first).take(pa.array(text[heads]))
                    columns = [pa.array(hashes[heads].view(np.int64)), ids, pa.array(np.diff([*heads, len(order)]).astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["seed", "doc_id", "places"])

    return run


def _lists(column: pa.Array, first: int, last: int) -> list[np.ndarray]:
    return [np.asarray(x.values if x.is_valid else [], np.int64) for x in column.slice(first, last - first)]


def _repeating_windows(words: Words, shared: list[np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows whose seed may be one of ``shared``, the seeds that occur again in the corpus.

    Of seeds only SEED_BITS are compared. A few windows more do no harm.
    """
    starts, _, seeds = _window_seeds(words, window)
    starts = starts[np.isin(seeds.view(np.int64) & SEED_BITS, np.concatenate(shared))]
    firsts, hashes = words.runs(window)
    return starts, hashes[np.searchsorted(firsts, starts)]


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in sliced_words(batch["text"]):
                starts, hashes = _repeating_windows(words, _lists(batch["shared"], first, last), window)
                if len(starts):
                    text = np.searchsorted(words.bounds, starts, "right") - 1
                    ids = batch["doc_id"].slice(first, last - first).take(pa.array(text))
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids], ["passage", "doc_id"])

    return run


def _copied(words: Words, starts: np.ndarray, hashes: np.ndarray, own: list[np.ndarray]) -> np.ndarray:
    """Starts of the windows that stand earlier, ``own`` being each text's windows that no earlier document has."""
    cuts = np.searchsorted(starts, words.bounds)
    kept = np.zeros(len(starts), bool)
    for low, high, new in zip(cuts, cuts[1:], own):
        if len(new):
            distinct, first = np.unique(hashes[low:high].view(np.int64), return_index=True)
            kept[low + first[np.isin(distinct, new)]] = True
    return starts[~kept]


def _kept_text(words: list[bytes], kept: np.ndarray | None = None) -> str:
    return hashlib.sha256(b" ".join(words if kept is None else compress(words, kept.tolist()))).hexdigest()


def _remove(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], [], []]
            for first, last, words in sliced_words(batch["text"]):
                copied = np.zeros(len(words.hashes) + 1, np.int64)
                starts = _copied(words, *_repeating_windows(words, _lists(batch["shared"], first, last), window), _lists(batch["earliest"], first, last))
                np.add.at(copied, starts, 1)
                np.add.at(copied, starts + window, -1)
                kept = np.cumsum(copied[:-1]) == 0
                for k in range(last - first):
                    mask = kept[words.bounds[k] : words.bounds[k + 1]]
                    low, high = (words.starts[words.bounds[k]], words.ends[words.bounds[k + 1] - 1]) if len(mask) else (0, 0)
                    text = words.data[low:high].tobytes().split()
                    out[0].append(len(mask) - int(mask.sum()))
                    out[1].append(_kept_text(text, mask))
                    out[2].append(b" ".join(compress(text, mask.tolist())).decode())
                    out[3].append(_kept_text(text))
            columns = [pa.array(out[0], pa.int64()), *(pa.array(x, pa.string()) for x in out[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_removed", "kept_sha256", "kept_text", "whole_sha256"])

    return run


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(x.as_py() or "").encode().split() for x in batch.column(1)]
        columns = [batch.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(_kept_text, texts), pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "whole_sha256"])


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find the text that is left when repeated passages are removed.

    A word goes if a run of ``window`` words around it also starts earlier: in
    a document with a smaller doc_id, or earlier in its own. Runs are judged on
    the input. ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored. Returns one row per input row that loses words: ``doc_id``,
    ``n_removed``, ``kept_text`` (the words left, joined by one space), its
    ``kept_sha256``, and ``whole_sha256`` of all its words. Documents that lose nothing, null and empty texts and rows
    without a doc_id have no row. Rows that share a doc_id, with equal or
    different texts, do not remove each other's words.
    """
    folder = new_run_dir(docs.sparkSession, "repeated-passages")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    seeds = docs.mapInArrow(_seeds(window), "seed long, doc_id long, places int")
    again = seeds.groupBy("seed").agg(F.sum("places").alias("total")).where("total > 1")
    # Written first, so that the join has no aggregate in it and Spark can split a common seed.
    again = stage(again.select("seed"), f"{folder}/again")
    shared = seeds.join(again, "seed").groupBy("doc_id").agg(F.collect_set(F.col("seed").bitwiseAND(SEED_BITS).cast("int")).alias("shared"))
    involved = stage(docs.join(shared, "doc_id"), f"{folder}/involved")
    passages = involved.mapInArrow(_windows(window), "passage long, doc_id long")
    earliest = passages.groupBy("passage").agg(F.min("doc_id").alias("doc_id"))
    earliest = earliest.groupBy("doc_id").agg(F.collect_list("passage").alias("earliest"))
    removed = involved.join(earliest, "doc_id", "left")
    return removed.mapInArrow(_remove(window), "doc_id long, n_removed long, kept_sha256 string, kept_text string, whole_sha256 string").where("n_removed > 0")


def passage_report(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per document: its words, how many are removed, and the SHA-256 of what is left.

    Every input row has a row; see ``remove_repeated_passages``. Words left are
    joined by one space; a null text has no words.
    """
    whole = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_summaries, "doc_id long, n_words long, whole_sha256 string")
    removed = remove_repeated_passages(docs, window).select("doc_id", "whole_sha256", "n_removed", "kept_sha256").distinct()
    return whole.join(removed, ["doc_id", "whole_sha256"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept_sha256", "whole_sha256").alias("kept_sha256")
    )
