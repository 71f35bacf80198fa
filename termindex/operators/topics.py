"""Themes that run through a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.sources import storage

#: Words that themes are made of; words that describe a theme.
VOCABULARY, SHOWN = 5_000, 10

#: Steps of the fit, and the percentage of all documents that each one learns from.
STEPS, PART = 40, 30

#: Documents whose words are kept in one file, and so are read by one task.
FILE_DOCUMENTS = 5_000

#: Theme weights of a document stand when a round changes them by less than this on average.
CLOSE = 1e-3

#: Places for words in a block of documents that are fitted together.
BLOCK = 1 << 15


def theme_words(tf: DataFrame, documents: int) -> list[str]:
    """Up to VOCABULARY words that can tell themes apart: in two documents or more, but in no more than a third."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where((F.col("df") > 1) & (F.col("df") * 3 <= documents))
    return [r.term for r in df.orderBy(F.desc("df"), "term").limit(VOCABULARY).collect()]


def _digamma(x: np.ndarray) -> np.ndarray:
    far = x + 6
    square = 1 / (far * far)
    series = np.log(far) - 0.5 / far - square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240)))
    # 1 / x + ... + 1 / (x + 5), the first with the last and so on.
    ends = x * (x + 5)
    return series - (2 * x + 5) * (1 / ends + 1 / (ends + 4) + 1 / (ends + 6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    far = x + 6
    square = 1 / (far * far)
    series = 1 / far + square / 2 + square / far * (1 / 6 - square * (1 / 30 - square * (1 / 42 - square / 30)))
    return series + sum(1 / (x + k) ** 2 for k in range(6))


def _mean_logs(weights: np.ndarray) -> np.ndarray:
    """Expected logarithms of shares that are spread by Dirichlet distributions, one in each row of ``weights``."""
    return _digamma(weights) - _digamma(weights.sum(-1, keepdims=True))


def theme_weights(favour: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """How much of each document belongs to each theme, in words.

    ``favour`` is (documents, themes, words), ``counts`` is (documents, words).
    Plain rounds need hundreds of repeats where themes are alike, so every two
    of them are followed by a leap along their path (the SQUAREM method). It ends
    where plain rounds end, at weights that a round leaves as they are.
    """

    def next_round(weights: np.ndarray) -> np.ndarray:
        shares = np.exp(_mean_logs(weights))
        chances = (shares[:, None] @ favour)[:, 0] + 1e-100
        return prior + shares * (favour @ (counts / chances)[..., None])[..., 0]

    found = np.empty((len(counts), len(prior)))
    open_rows, weights, rounds = np.arange(len(counts)), np.ones_like(found), 0
    while len(open_rows):
        first = next_round(weights)
        second = next_round(first)
        found[open_rows] = second
        going = np.abs(second - first).mean(1) >= CLOSE
        # Leaps are made between logarithms, which keeps weights above 0. Plain rounds alone always settle.
        rounds += 1
        if rounds < 500:
            start, one, two = np.log(weights), np.log(first), np.log(second)
            speed, bend = one - start, two - 2 * one + start
            leap = np.sqrt((speed**2).sum(1) / np.maximum((bend**2).sum(1), 1e-300)).clip(1, 100)[:, None]
            ahead = start + 2 * leap * speed + leap**2 * bend
            weights = next_round(np.exp(ahead.clip(np.log(prior), np.log(prior + counts.sum(1, keepdims=True)))))
        else:
            weights = second
        if going.mean() < 0.75:
            open_rows, weights, favour, counts = open_rows[going], weights[going], favour[going], counts[going]
    return found


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(rows, numbers, counts)`` of documents of similar length; shorter ones are filled up with counts of 0."""
    numbers, counts = (batch.column(name) for name in ("numbers", "counts"))
    ends = numbers.offsets.to_numpy() - numbers.offsets[0].as_py()
    numbers, counts, sizes = numbers.flatten().to_numpy(), counts.flatten().to_numpy(), np.diff(ends)
    order, start = np.argsort(sizes, kind="stable"), 0
    while start < len(order):
        end = start + 1
        while end < len(order) and (end + 1 - start) * sizes[order[end]] <= BLOCK:
            end += 1
        rows, start = order[start:end], end
        place = np.arange(sizes[rows[-1]])
        filled = place < sizes[rows, None]
        source = np.where(filled, ends[rows, None] + place, 0)
        yield rows, np.where(filled, numbers[source], 0), np.where(filled, counts[source], 0).astype(float)


def _favour(themes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(themes[:, numbers].transpose(1, 0, 2))


def _learn(themes: np.ndarray, prior: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What documents add to each word of each theme; then two rows with the sum of their logarithms and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((themes.shape[0], themes.shape[1] + 2))
        for batch in batches:
            for _, numbers, counts in _blocks(batch):
                favour = _favour(themes, numbers)
                logs = _mean_logs(theme_weights(favour, counts, prior))
                shares = np.exp(logs)
                each = counts / ((shares[:, None] @ favour)[:, 0] + 1e-100)
                for k, theme in enumerate(found):
                    amounts = shares[:, k, None] * each * favour[:, k]
                    theme[:-2] += np.bincount(numbers.ravel(), amounts.ravel(), themes.shape[1])
                found[:, -2] += logs.sum(0)
                found[:, -1] += len(counts)
        yield pa.record_batch([np.arange(found.shape[1]), *found], ["number", *(f"theme{k}" for k in range(len(found)))])

    return run


def _better_prior(prior: np.ndarray, mean_logs: np.ndarray, pace: float) -> np.ndarray:
    """``prior`` moved by a Newton step towards the one that makes the documents' shares likeliest."""
    slope, curve, whole = mean_logs - _mean_logs(prior), -_trigamma(prior), _trigamma(prior.sum())
    common = (slope / curve).sum() / (1 / whole + (1 / curve).sum())
    moved = prior - pace * (slope - common) / curve
    return moved if (moved > 0).all() else prior


def fit_themes(documents: DataFrame, words: int, topics: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``(themes, prior)``: the weight of every word in every theme, and of every theme in a document.

    Online variational Bayes for latent Dirichlet allocation: each step fits
    the shares of PART percent of ``documents`` to the themes, in all tasks, and
    moves the themes towards what their words add up to.
    """
    # Few themes a document and few words a theme.
    prior, fewest = np.full(topics, 0.1), 0.05
    weights = np.random.default_rng(seed).gamma(100, 0.01, (topics, words))
    columns = [f"theme{k}" for k in range(topics)]
    schema = ", ".join(["number long", *(f"{c} double" for c in columns)])
    for step in range(1, STEPS + 1):
        part = documents.where(F.pmod(F.xxhash64("doc", F.lit(seed), F.lit(step)), F.lit(100)) < PART)
        learnt = part.mapInArrow(_learn(np.exp(_mean_logs(weights)), prior), schema)
        sums = learnt.groupBy("number").agg(*(F.sum(c).alias(c) for c in columns)).toArrow().sort_by("number")
        found = np.array([sums[c].to_numpy() for c in columns])
        if not found.size or not found[0, -1]:
            continue
        pace = (10 + step) ** -0.51
        weights = (1 - pace) * weights + pace * (found[:, :-2] * 100 / PART + fewest)
        prior = _better_prior(prior, found[:, -2] / found[0, -1], pace)
    return weights, prior


def _shares(themes: np.ndarray, prior: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = np.empty((len(batch), len(prior)))
            for rows, numbers, counts in _blocks(batch):
                weights = theme_weights(_favour(themes, numbers), counts, prior)
                shares[rows] = weights / weights.sum(1, keepdims=True)
            yield pa.record_batch([batch["doc"], pa.array(list(shares), pa.list_(pa.float64()))], ["doc", "shares"])

    return run


def document_topics(tf: DataFrame, topics: int = 10, seed: int = 1) -> DataFrame:
    """``(doc, topic, share, words)``: how much of each document belongs to each theme.

    Themes are found by latent Dirichlet allocation over ``(term, doc, tf)``
    counts, which are read several times, so pass a written table. ``words``
    are the words a theme favours most, joined by spaces. The shares of a
    document add up to 1; documents without a theme word have no rows.
    """
    spark = tf.sparkSession
    documents = tf.agg(F.count_distinct("doc")).first()[0]
    words = theme_words(tf, documents)
    if not words:
        return spark.createDataFrame([], "doc string, topic int, share double, words string")
    numbers = spark.createDataFrame(list(enumerate(words)), "number int, term string")
    tasks = max(2 * spark.sparkContext.defaultParallelism, documents // FILE_DOCUMENTS)
    found = tf.join(F.broadcast(numbers), "term").select("doc", "number", "tf").repartition(tasks, "doc")
    # At most VOCABULARY counts a document, however long it is.
    counts = found.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("number", "tf"))).alias("counts"))
    run = storage.new_run_dir(spark, "topics")
    # Written once, since every step of the fit reads a part of them.
    counts = storage.stage(counts.select("doc", F.col("counts.number").alias("numbers"), F.col("counts.tf").alias("counts")), f"{run}/counts")
    # Long documents have thousands of words, so a task takes fewer of them at a time.
    with storage.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):
        weights, prior = fit_themes(counts, len(words), topics, seed)
        shares = counts.mapInArrow(_shares(np.exp(_mean_logs(weights)), prior), "doc string, shares array<double>")
        shares = storage.stage(shares, f"{run}/shares")
    most = np.argsort(-weights, axis=1, kind="stable")[:, :SHOWN]
    favoured = spark.createDataFrame([(k, " ".join(words[n] for n in row)) for k, row in enumerate(most)], "topic int, words string")
    return shares.select("doc", F.posexplode("shares").alias("topic", "share")).join(F.broadcast(favoured), "topic").select("doc", "topic", "share", "words")
