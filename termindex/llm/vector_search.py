"""Exact search for the largest inner products.

Vectors are packed into blocks by descending length. A query's threshold is its
k-th best score among the longest vectors of all. A block of queries meets only
those blocks whose longest vector can reach one of its thresholds. Within a
block, vectors go by in descending length:

* once length times query length is below every threshold, the rest is skipped;
* the directions in which the vectors vary most (from a singular value
  decomposition of the table) are multiplied first; by Cauchy-Schwarz the rest
  adds at most the product of the remaining lengths, and pairs that cannot
  reach the threshold are dropped;
* the scores of the remaining pairs are computed exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termindex.sources.storage import new_run_dir, stage

#: Longest vectors that set the thresholds; vectors looked at together; queries and vectors in a block.
#: Up to 1000 rows of a window, Spark lets each partition first keep only its own (windowGroupLimitThreshold).
HEAD, STEP, QUERY_BLOCK, VECTOR_BLOCK = 1000, 512, 1024, 4096

_BLOCK = "size int, ids array<long>, cells array<long>, longest double"
_QUERIES = "query_size int, query_ids array<long>, query_cells array<long>, least array<long>, needed double"


def _matrix(cells: list[int] | np.ndarray, size: int) -> np.ndarray:
    return np.asarray(cells, np.int64).reshape(-1, size)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles hold them exactly below 2**53."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(float) ** 2).sum(1))


def _pack(rows: int):
    """Pack consecutive vectors of equal size into blocks of ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                for k in range(0, len(own), rows):
                    part = batch.take(pa.array(own[k : k + rows]))
                    cells = part["cells"].flatten().to_numpy()
                    columns = ([size], [part["vec_id"].to_pylist()], [cells], [_lengths(_matrix(cells, size)).max()])
                    types = (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.float64())
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["size", "ids", "cells", "longest"])

    return run


def _thresholds(k: int, heads: dict[int, np.ndarray]):
    """Score that each query's answers have at least, and the length that a vector needs to reach one of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, needed = [], []
            for size, cells in zip(batch["size"].to_pylist(), batch["cells"]):
                queries = _matrix(cells.values.to_numpy(), size)
                first = np.sort(_products(queries, heads[size]), 1)
                # One head vector may be the query itself, so the k-th best other one is at worst the next.
                least.append(first[:, -k - 1] if first.shape[1] > k else np.full(len(queries), np.iinfo(np.int64).min))
                # A little less than needed, for rounding. A query of zeros scores 0 with every vector.
                needed.append(float(((least[-1].astype(float) - 1) / np.maximum(_lengths(queries), 1e-9)).min()) * (1 - 1e-6))
            yield pa.record_batch([batch["size"], batch["ids"], batch["cells"], pa.array(least, pa.list_(pa.int64())), pa.array(needed)], ["query_size", "query_ids", "query_cells", "least", "needed"])

    return run


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, cells in zip(batch["size"].to_pylist(), batch["cells"]):
            x = _matrix(cells.values.to_numpy(), size).astype(float)
            sums[size] = sums.get(size, 0) + x.T @ x
    yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([m.ravel() for m in sums.values()], pa.list_(pa.float64()))], ["size", "moment"])


def _best(k: int, turns: dict[int, np.ndarray]):
    def search(size: int, query_ids, queries, least, ids, vectors) -> tuple[np.ndarray, ...]:
        turn, half = turns[size], max(1, size // 4)
        lengths = _lengths(vectors)
        order = np.argsort(-lengths, kind="stable")
        ids, vectors, lengths = ids[order], vectors[order], lengths[order]
        turned = queries.astype(float) @ turn
        rest = np.sqrt((turned[:, half:] ** 2).sum(1))
        reach = np.sqrt((turned**2).sum(1))
        found: list[tuple[np.ndarray, ...]] = []
        for low in range(0, len(ids), STEP):
            slack = 1e-9 * reach * lengths[low] + 1
            if (reach * lengths[low] + slack < least).all():
                break
            part = vectors[low : low + STEP]
            moved = part.astype(float) @ turn
            bound = turned[:, :half] @ moved[:, :half].T + np.outer(rest, np.sqrt((moved[:, half:] ** 2).sum(1)))
            near = np.flatnonzero((bound + slack[:, None] >= least[:, None]).any(0))
            if len(near):
                scores = _products(queries, part[near])
                q, v = np.nonzero((scores >= least[:, None]) & (query_ids[:, None] != ids[low : low + STEP][near]))
                found.append((query_ids[q], ids[low : low + STEP][near][v], scores[q, v]))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        q, v, s = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((v, -s, q))
        q, v, s = q[order], v[order], s[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        return q[rank < k], v[rank < k], s[rank < k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch["size"][i].as_py()
                row = {c: batch[c][i].values.to_numpy() for c in ("query_ids", "query_cells", "least", "ids", "cells")}
                found = search(size, row["query_ids"], _matrix(row["query_cells"], size), row["least"], row["ids"], _matrix(row["cells"], size))
                yield pa.record_batch(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    return run


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Every component x counts as floor(``scale`` * x). ``is_query`` selects the
    rows that are queries; a row is never its own answer. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id.
    Vectors that are null, empty or hold null or non-finite components take no
    part, nor do rows without a vec_id. Only vectors of equal size are compared.
    Repeated rows count once; of different vectors under one vec_id, the
    shortest counts, and of these the one with the smallest components.
    """
    folder = new_run_dir(vectors.sparkSession, "vectors")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("size"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("cells"),
        is_query.alias("query"),
    )
    # Rows that share an id would take several places among the answers.
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("size", "cells")).alias("v"), F.max("query").alias("query")).select("vec_id", "v.*", "query")
    length = F.aggregate("cells", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = stage(rows.withColumn("length", length), f"{folder}/rows")

    longest = Window.partitionBy("size").orderBy(F.desc("length"), "vec_id")
    top = rows.withColumn("place", F.row_number().over(longest)).where(F.col("place") <= HEAD).select("size", "cells").collect()
    heads = {size: np.array([r.cells for r in top if r.size == size], np.int64) for size in {r.size for r in top}}

    ordered = rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")).select("vec_id", "size", "cells")
    blocks = stage(ordered.mapInArrow(_pack(VECTOR_BLOCK), _BLOCK), f"{folder}/blocks")
    cells = blocks.mapInArrow(_moments, "size int, moment array<double>").select("size", F.posexplode("moment").alias("cell", "part"))
    sums: dict[int, list[float]] = {}
    for row in cells.groupBy("size", "cell").agg(F.sum("part").alias("moment")).orderBy("size", "cell").collect():
        sums.setdefault(row.size, []).append(row.moment)
    turns = {size: np.linalg.svd(np.reshape(m, (size, size)))[0] for size, m in sums.items()}

    queries = rows.where("query").select("vec_id", "size", "cells").mapInArrow(_pack(QUERY_BLOCK), _BLOCK)
    queries = stage(queries.mapInArrow(_thresholds(k, heads), _QUERIES), f"{folder}/queries")
    in_reach = (F.col("size") == F.col("query_size")) & (F.col("longest") >= F.col("needed"))
    pairs = blocks.join(queries, in_reach).select("size", "query_ids", "query_cells", "least", "ids", "cells")
    found = pairs.mapInArrow(_best(k, turns), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
