"""Text quality from a sparse ensemble of rules.

Each text is described by a few statistics. Boosted trees are grown on
labelled texts and every path through them becomes a rule, a conjunction of
limits on the statistics. A logistic model with an L1 penalty then weighs all
rules together, which leaves most of them at zero. The rest are compiled into
one Spark column expression, and each document's score can be traced to the
rules that hold for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from termindex.llm.labelled import held_out, training_rows
from termindex.llm.trees import Test, boosted_trees, holds, logistic, weighted_conditions
from termindex.llm.words import Words, sliced_words

#: Labelled documents that the rules are fitted on, at most.
TRAINING_ROWS = 20_000
PENALTY = 2e-4

STATISTICS = [
    "word_count",
    "word_length",
    "capitals",
    "digits",
    "marks",
    "odd_marks",
    "marked_words",
    "lone_marks",
    "repeated_next",
    "repeated_words",
    "repeated_runs",
]
_STRUCT = StructType([StructField(name, DoubleType()) for name in STATISTICS])


def _byte_set(keep) -> np.ndarray:
    return np.array([b < 128 and bool(keep(chr(b))) for b in range(256)])


_CAPITAL, _DIGIT = _byte_set(str.isupper), _byte_set(str.isdigit)
_MARK = _byte_set(lambda c: c.isprintable() and not c.isalnum() and c != " ")
_ODD = _byte_set(lambda c: c in "!#$%&*+/<=>@\\^_`{|}~")


def _distinct_share(values: np.ndarray, text: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Share of values that repeat another one of the same text."""
    order = np.lexsort((values, text))
    values, text = values[order], text[order]
    again = (values[1:] == values[:-1]) & (text[1:] == text[:-1])
    return np.bincount(text[1:][again], minlength=len(count)) / np.maximum(count, 1)


def statistics(words: Words) -> np.ndarray:
    """STATISTICS of every text, one row each; all shares are 0 for an empty text."""
    count, size = np.diff(words.bounds), np.maximum(np.diff(words.offsets), 1)
    text = np.repeat(np.arange(len(count)), count)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kind[words.data])])[words.offsets]) / size

    def words_with(flag: np.ndarray) -> np.ndarray:
        return np.bincount(text[: len(flag)][flag], minlength=len(count)) / np.maximum(count, 1)

    last = words.data[words.ends - 1]
    length = words.ends - words.starts
    firsts, runs = words.runs(3)
    return np.stack(
        [
            count.astype(float),
            np.bincount(text, length, len(count)) / np.maximum(count, 1),
            share(_CAPITAL),
            share(_DIGIT),
            share(_MARK),
            share(_ODD),
            words_with(_ODD[last]),
            words_with(_MARK[last] & (length == 1)),
            words_with((words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])),
            _distinct_share(words.hashes, text, count),
            _distinct_share(runs, text[firsts], count),
        ],
        1,
    )


def _describe(position: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, words in sliced_words(batch.column(position)):
                values = pa.StructArray.from_arrays([pa.array(v) for v in statistics(words).T], STATISTICS)
                yield pa.RecordBatch.from_arrays([*batch.slice(first, last - first).columns, values], [*batch.schema.names, _free_name(batch.schema.names)])

    return run


def _free_name(names: list[str]) -> str:
    """A column name that is not taken, in any case."""
    name = "statistics"
    while name in {n.lower() for n in names}:
        name += "_"
    return name


def describe(docs: DataFrame) -> DataFrame:
    """Add a last column, a struct with the STATISTICS of ``text``; a null text counts as empty."""
    schema = StructType([*docs.schema.fields, StructField(_free_name(docs.columns), _STRUCT)])
    return docs.mapInArrow(_describe(docs.columns.index("text")), schema)


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 400) -> tuple[float, np.ndarray]:
    """Intercept and weights of L1-penalised logistic regression, by accelerated proximal steps."""
    x = np.column_stack([np.ones(len(x)), x])
    step = 4 * len(x) / max(np.linalg.norm(x.T @ x, 2), 1e-9)
    weights = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x)
        moved = ahead - step * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - step * penalty, 0)
        ahead = moved + k / (k + 3) * (moved - weights)
        weights = moved
    return float(weights[0]), weights[1:]


def fit_rules(x: np.ndarray, y: np.ndarray) -> tuple[float, list[tuple[tuple[Test, ...], float]]]:
    """Intercept and the weighted rules that remain. Every node of every tree is tried as a rule."""
    base, trees = boosted_trees(x, y, trees=40, depth=3, least=10)
    paths = {leaf.tests[:n] for leaves in trees for leaf in leaves for n in range(1, len(leaf.tests) + 1)}
    rules = sorted(paths)
    if not rules:
        return base, []
    intercept, weights = _lasso(np.stack([holds(r, x) for r in rules], 1).astype(float), y, PENALTY)
    return intercept, [(rule, float(w)) for rule, w in zip(rules, weights) if w]


def fitted_score(docs: DataFrame, labels: DataFrame, label: str, statistics: str) -> Column:
    """The score as an expression over the struct column ``statistics``.

    It is fitted on up to TRAINING_ROWS labelled documents; see ``labelled``.
    """
    sample = describe(training_rows(docs, labels, label, TRAINING_ROWS)).select("statistics.*", "label")
    known = np.array(sorted(map(tuple, sample.collect())), float).reshape(-1, len(STATISTICS) + 1)
    intercept, rules = fit_rules(known[:, :-1], known[:, -1])
    return logistic(weighted_conditions(intercept, rules, [F.col(statistics)[name] for name in STATISTICS]))


def quality_scores(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """Score every text for the chance that its ``label`` is 1.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and
    ``label``; other columns are ignored. Only texts enter a score. Returns one
    row per input row: ``doc_id``, ``held_out`` (never trained on), ``score``
    and ``predicted`` (1 from ``threshold`` on). A null text scores like an
    empty one. Without labels every score is 0.5.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = describe(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), fitted_score(docs, labels, label, "statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores ``threshold`` or more."""
    described = describe(docs)
    added = described.columns[-1]
    return described.where(fitted_score(docs, labels, label, added) >= threshold).drop(added)
