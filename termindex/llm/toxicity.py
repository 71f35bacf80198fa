"""Toxicity by the nearest labelled examples.

Texts are compared by the cosine of TF-IDF vectors over all words that stand in
an example; document frequencies are counted over the whole corpus. A word
weighs more the more its frequency differs between toxic and other examples
(its log-likelihood ratio), and no word is left out.

Every text is compared with every example: frequent words by one matrix
product for many texts, rare ones by their lists of examples. This is done in
single precision; the examples that may be among the nearest are then compared
in double precision, so neither the order nor the size of batches matters.

The score is the share of toxic neighbours, weighted by cosine and drawn
towards the share among all examples.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.llm.labelled import held_out, training_rows
from termindex.llm.words import PLAIN, sliced_words
from termindex.sources.storage import new_run_dir, stage

#: Labelled documents that texts are compared with, at most; neighbours that vote; texts compared at once.
EXAMPLES, NEIGHBOURS, TEXTS = 20_000, 15, 64
#: A word in more than one of so many examples is frequent.
FREQUENT = 15
#: Weight of the prior among the votes, as a cosine; more than single precision can be wrong by.
PRIOR, SLACK = 0.5, 1e-4


def _known_words(texts: pa.Array, vocabulary: np.ndarray | None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices ``(first, last, text, word, times)`` with one entry per text and word.

    Words are numbers in ``vocabulary``, or hashes without one.
    """
    for first, last, words in sliced_words(texts, PLAIN):
        text = np.repeat(np.arange(last - first), np.diff(words.bounds))
        distinct, number = np.unique(words.hashes, return_inverse=True)
        keys, times = np.unique(text * max(len(distinct), 1) + number, return_counts=True)
        text, number = np.divmod(keys, max(len(distinct), 1))
        if vocabulary is None:
            yield first, last, text, distinct[number], times
            continue
        place = np.minimum(np.searchsorted(vocabulary, distinct), len(vocabulary) - 1)
        known = (vocabulary[place] == distinct)[number]
        yield first, last, text[known], place[number[known]], times[known]


def _count_labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled texts that hold each word: toxic ones, and others."""
    for batch in batches:
        label = batch["label"].to_numpy() > 0
        for first, last, text, hashes, _ in _known_words(batch["text"], None):
            word, number = np.unique(hashes, return_inverse=True)
            toxic = np.bincount(number, label[first:last][text], len(word)).astype(np.int64)
            others = np.bincount(number, minlength=len(word)) - toxic
            yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(toxic), pa.array(others)], ["word", "toxic", "others"])


def _count_documents(vocabulary: np.ndarray):
    """Texts, as word -1, and texts that hold each word of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            texts += batch.num_rows
            for _, _, _, word, _ in _known_words(batch["text"], vocabulary):
                total += np.bincount(word, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], texts))], ["word", "documents"])

    return run


def _vectors(vocabulary: np.ndarray):
    """Words of the vocabulary in each text, and how often they stand there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, text, word, times in _known_words(batch["text"], vocabulary):
                bounds = pa.array(np.searchsorted(text, np.arange(last - first + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (word, times)]
                yield pa.record_batch([batch["doc_id"][first:last], batch["label"][first:last], *lists], ["doc_id", "label", "words", "times"])

    return run


def _contrast(toxic: np.ndarray, others: np.ndarray, n_toxic: int, n_others: int) -> np.ndarray:
    """Log-likelihood ratio of each word's frequencies in toxic and other examples."""
    share = (toxic + others) / max(n_toxic + n_others, 1)
    total = np.zeros(len(toxic))
    for seen, n in ((toxic, n_toxic), (others, n_others)):
        for count, expected in ((seen, n * share), (n - seen, n * (1 - share))):
            some = count > 0
            total[some] += count[some] * np.log(count[some] / expected[some])
    return 2 * np.maximum(total, 0)


def _weights(text: np.ndarray, word: np.ndarray, times: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Weights of the words of unit vectors."""
    values = (1 + np.log(times.astype(float))) * weight[word]
    return values / np.sqrt(np.bincount(text, values**2, texts))[text]


class Examples:
    """Unit vectors of the labelled examples, by example and by word."""

    def __init__(self, bounds: np.ndarray, words: np.ndarray, times: np.ndarray, weight: np.ndarray) -> None:
        self.bounds, self.words, self.size = bounds, words, len(bounds) - 1
        rows = np.repeat(np.arange(self.size), np.diff(bounds))
        self.values = _weights(rows, words, times, weight, self.size)
        order = np.argsort(words, kind="stable")
        self.rows, self.parts = rows[order].astype(np.int32), self.values[order].astype(np.float32)
        self.heads = np.searchsorted(words[order], np.arange(len(weight) + 1))
        frequent = np.flatnonzero(np.diff(self.heads) * FREQUENT > self.size)
        self.column = np.full(len(weight), -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.n_frequent = len(frequent)

    def frequent(self) -> np.ndarray:
        """Weights of the frequent words in every example."""
        table = np.zeros((self.n_frequent, self.size), np.float32)
        column = np.repeat(self.column, np.diff(self.heads))
        own = column >= 0
        table[column[own], self.rows[own]] = self.parts[own]
        return table

    def cosines(self, table: np.ndarray, text: np.ndarray, word: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
        """Cosine of every text with every example, in single precision."""
        column = self.column[word]
        own = column >= 0
        dense = np.zeros((texts, self.n_frequent), np.float32)
        dense[text[own], column[own]] = value[own]
        found = dense @ table
        text, word, value = text[~own], word[~own], value[~own].astype(np.float32)
        counts = self.heads[word + 1] - self.heads[word]
        entry = np.repeat(self.heads[word] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        np.add.at(found.reshape(-1), np.repeat(text * self.size, counts) + self.rows[entry], np.repeat(value, counts) * self.parts[entry])
        return found

    def nearest(self, rough: np.ndarray, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Examples with the ``k`` largest cosines above 0, and those cosines."""
        least = np.partition(rough, -k)[-k] if len(rough) > k else 0
        near = np.flatnonzero(rough >= max(least - SLACK, 1e-12))
        counts = self.bounds[near + 1] - self.bounds[near]
        entry = np.repeat(self.bounds[near] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        cosine = np.bincount(np.repeat(np.arange(len(near)), counts), vector[self.words[entry]] * self.values[entry], len(near))
        best = np.argsort(-cosine, kind="stable")[:k]
        return near[best], cosine[best]


def _vote(known: tuple[np.ndarray, ...], vocabulary: np.ndarray, weight: np.ndarray, ids: np.ndarray, toxic: np.ndarray, prior: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Built here, because word numbers and counts are a quarter of the size to send.
        examples = Examples(*known, weight)
        table, vector = examples.frequent(), np.zeros(len(vocabulary))
        for batch in batches:
            scores, evidence = np.full(batch.num_rows, prior), [[] for _ in range(batch.num_rows)]
            own_ids = batch["doc_id"].to_pylist()
            for first, last, text, word, times in _known_words(batch["text"], vocabulary):
                value = _weights(text, word, times, weight, last - first)
                bounds = np.searchsorted(text, np.arange(last - first + 1))
                for low in range(0, last - first, TEXTS):
                    high = min(low + TEXTS, last - first)
                    part = slice(bounds[low], bounds[high])
                    rough = examples.cosines(table, text[part] - low, word[part], value[part], high - low)
                    for k in range(low, high):
                        own = slice(bounds[k], bounds[k + 1])
                        vector[word[own]] = value[own]
                        # A text does not vote for itself, so one neighbour more is looked up.
                        near, cosine = examples.nearest(rough[k - low], vector, NEIGHBOURS + 1)
                        vector[word[own]] = 0
                        others = np.flatnonzero(ids[near] != own_ids[first + k])[:NEIGHBOURS] if own_ids[first + k] is not None else np.arange(min(len(near), NEIGHBOURS))
                        near, cosine = near[others], cosine[others]
                        scores[first + k] = (cosine @ toxic[near] + PRIOR * prior) / (cosine.sum() + PRIOR)
                        evidence[first + k] = ids[near].tolist()
            yield pa.record_batch([batch["doc_id"], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return run


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """Score every text for the chance that its ``label`` is 1.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``label``; other columns are ignored. Only texts enter a score. Returns one
    row per input row: ``doc_id``, ``held_out`` (never an example), ``score``,
    ``predicted`` (1 from ``threshold`` on) and ``evidence``, the doc_ids of
    the examples that voted, nearest first. Texts that share no word with an
    example, null and empty ones among them, get the share of toxic examples.
    Without labels the score is 0.
    """
    folder = new_run_dir(docs.sparkSession, "toxicity")
    sample = stage(training_rows(docs, labels, label, EXAMPLES), f"{folder}/examples")
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counted = sample.mapInArrow(_count_labelled, "word long, toxic long, others long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others")).toArrow()
    hashes = counted["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    vocabulary = hashes[order]
    known = sample.mapInArrow(_vectors(vocabulary), "doc_id long, label int, words array<int>, times array<int>").toArrow().sort_by("doc_id").combine_chunks() if len(vocabulary) else None
    if known is None:
        prior = sample.agg(F.avg((F.col("label") > 0).cast("double"))).first()[0] or 0.0
        scored = plain.select("doc_id", F.lit(prior).alias("score"), F.array().cast("array<long>").alias("evidence"))
    else:
        ids, toxic = known["doc_id"].to_numpy(), (known["label"].to_numpy() > 0).astype(float)
        contrast = _contrast(*(counted[c].to_numpy()[order] for c in ("toxic", "others")), int(toxic.sum()), int(len(toxic) - toxic.sum()))
        frequency = plain.mapInArrow(_count_documents(vocabulary), "word long, documents long").groupBy("word").agg(F.sum("documents").alias("documents")).toArrow()
        documents = np.zeros(len(vocabulary) + 1)
        documents[frequency["word"].to_numpy()] = frequency["documents"].to_numpy()
        weight = (np.log((documents[-1] + 1) / (documents[:-1] + 1)) + 1) * (1 + contrast)
        lists = known["words"].combine_chunks()
        bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        times = known["times"].combine_chunks().flatten().to_numpy()
        vectors = (bounds, lists.flatten().to_numpy(), times.astype(np.min_scalar_type(times.max())))
        scored = plain.mapInArrow(_vote(vectors, vocabulary, weight, ids, toxic, float(toxic.mean())), "doc_id long, score double, evidence array<long>")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
