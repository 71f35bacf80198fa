"""Drawing documents that resemble a target collection, by importance weights.

Runs of words are hashed to buckets with CRC-32. A bucket's gain is the log of
its share in the target texts over its share in the corpus; a document's weight
is the mean gain of its runs. With random noise from the Gumbel distribution
added, the highest scores are a draw in proportion to the weights.

The corpus is hashed with a vocabulary of two parts. The CRC states of frequent
words and runs are looked up in a table that every task has (the head); all
others are computed (the tail), a run's state from that of its beginning. Both
give the same exact values, so which words are frequent never matters.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.llm.words import PLAIN
from termindex.operators.order import running_total
from termindex.sources.storage import new_run_dir, stage

#: Words and runs in the head; how many each task proposes.
HEAD, PROPOSED = 50_000, 5_000

_WORD_BYTES = PLAIN.tobytes()


def text_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z folded."""
    return (text or "").encode().translate(_WORD_BYTES).split()


class States(dict):
    """CRC-32 of words and of runs of words joined by one space; a run is a pair of its beginning's CRC and its last word."""

    def __missing__(self, key: bytes | tuple[int, bytes]) -> int:
        return zlib.crc32(key) if isinstance(key, bytes) else zlib.crc32(b" " + key[1], key[0])

    def features(self, words: list[bytes], longest: int) -> list[int]:
        """CRC-32 of all runs of 1 to ``longest`` words."""
        last = list(map(self.__getitem__, words))
        found = last
        for size in range(2, longest + 1):
            last = list(map(self.__getitem__, zip(last, words[size - 1 :])))
            found = found + last
        return found


def _frequent(longest: int):
    """Words and runs that are frequent in a task: ``(start, word, times)``, ``start`` the CRC of what stands before the word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, states = Counter(), States()
        for batch in batches:
            for text in batch["text"]:
                words = text_words(text.as_py())
                counts.update(words)
                last = words and list(map(states.__getitem__, words))
                for size in range(2, longest + 1):
                    keys = list(zip(last, words[size - 1 :]))
                    counts.update(keys)
                    last = list(map(states.__getitem__, keys))
                if len(counts) > 40 * PROPOSED:
                    counts = Counter(dict(counts.most_common(10 * PROPOSED)))
        rows = [(None, k, n) if isinstance(k, bytes) else (*k, n) for k, n in counts.most_common(PROPOSED)]
        start, word, times = zip(*rows) if rows else ([], [], [])
        yield pa.record_batch([pa.array(start, pa.int64()), pa.array(word, pa.binary()), pa.array(times, pa.int64())], ["start", "word", "times"])

    return run


def frequent_states(texts: DataFrame, longest: int) -> States:
    """CRC states of the HEAD most frequent words and runs, as far as single tasks can tell."""
    proposed = texts.mapInArrow(_frequent(longest), "start long, word binary, times long")
    top = proposed.groupBy("start", "word").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "start", "word").limit(HEAD)
    states, keys = States(), [bytes(r.word) if r.start is None else (r.start, bytes(r.word)) for r in top.collect()]
    return States({key: states[key] for key in keys})


def _hash_runs(states: States, buckets: int, longest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                words = text_words(text.as_py())
                sizes.append(len(words))
                found.append(np.array(states.features(words, longest), np.int64) % buckets)
            offsets = np.append(0, np.cumsum([len(x) for x in found])).astype(np.int32)
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).astype(np.int32) if found else [], pa.int32()))
            yield pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), lists], ["doc_id", "n_words", "buckets"])

    return run


def _count_buckets(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["bucket", "times"])

    return run


def bucket_totals(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall in each bucket."""
    counted = hashed.select("buckets").mapInArrow(_count_buckets(buckets), "bucket long, times long")
    total = np.zeros(buckets, np.int64)
    for bucket, times in counted.groupBy("bucket").agg(F.sum("times")).collect():
        total[bucket] = times
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of each bucket's share in the target over that in the corpus, one added to every count; rounded down."""
    s, t, size = int(corpus.sum()), int(target.sum()), len(corpus)
    ratios = ((b + 1) * (s + size) / ((a + 1) * (t + size)) for a, b in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios])


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["buckets"]
            sums = np.append(0, np.cumsum(gains[lists.flatten().to_numpy()]))
            counts = lists.value_lengths().to_numpy()
            ends = np.cumsum(counts)
            weight = (sums[ends] - sums[ends - counts]) // np.maximum(counts, 1)
            yield pa.record_batch([batch["doc_id"], batch["n_words"], pa.array(counts.astype(np.int64)), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"])

    return run


def importance_sample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, least_words: int = 20, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` % of the documents, preferring those that resemble the ``target`` texts.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other
    columns are ignored. Documents are compared by their runs of 1 to
    ``longest`` words; those of fewer than ``least_words`` words are not drawn
    and do not count in the percentage. Returns one row per input row:
    ``doc_id``, ``n_features`` (its runs), ``weight``, ``score`` and ``rank``
    (from 1 in the order of the draw, highest score first, ties to the smaller
    doc_id; null if not drawn). The noise depends on ``seed`` and the doc_id
    alone, so reruns agree. Null texts have no words. Rows without a doc_id
    share one value of the noise, and come first among equals; equal rows are
    drawn one by one.
    """
    folder = new_run_dir(docs.sparkSession, "resampling")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    wanted = target.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashing = _hash_runs(frequent_states(texts, longest), buckets, longest), "doc_id long, n_words long, buckets array<int>"
    hashed = stage(texts.mapInArrow(*hashing), f"{folder}/hashed")
    gains = bucket_gains(bucket_totals(hashed, buckets), bucket_totals(wanted.mapInArrow(*hashing), buckets))

    rows = hashed.mapInArrow(_weigh(gains), "doc_id long, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.left(F.sha2(key, 256), F.lit(8)), 16, 10).cast("long") + 0.5) / 4294967296.0
    rows = rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.ln(-F.ln(chance))).cast("long"))
    order = [F.desc("able"), F.desc("score"), F.col("doc_id")]
    ranked = running_total(rows.withColumn("able", F.col("n_words") >= least_words), order, F.lit(1), f"{folder}/order")
    able = ranked.where("able").count()
    rank = F.when(F.col("able") & (F.col("before") < percent * able // 100), F.col("before") + 1)
    return ranked.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
