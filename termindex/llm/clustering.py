"""Clusters around centroids, without comparing every vector with every centroid.

Each vector keeps a lower bound of its distance to all centroids but its own.
When centroids move, the bound is loosened. The members of a cluster lie in a
sphere around its old centroid, so only the sphere matters: in the plane
through its centre and the old and new place of another centroid,

    d(x, old) - d(x, new) = (d(x, old)² - d(x, new)²) / (d(x, old) + d(x, new)).

The numerator is linear in x and greatest at the rim of the sphere, and the
denominator has a least value on the sphere. Their quotient is mostly much less
than the way the centroid has moved, and even below 0 for one that comes from
the far side. Only vectors that may have another nearest centroid by then are
compared with all of them. Distances are exact integers; bounds leave room for
rounding errors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.sources.storage import new_run_dir, stage

#: More than double precision can be wrong by, as a share.
SLACK = 1e-9
#: Vectors compared with all centroids at once.
STEP = 4096

_STATE = "vec_id long, cells array<long>, cluster int, distance long, other double, scanned boolean"


def loosening(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """By how much the other centroids may have come nearer to any vector of each cluster."""
    old, new = old.astype(float), new.astype(float)
    apart = lambda a, b: np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))
    before, after = apart(old, old), apart(old, new)
    moved = np.sqrt(((old - new) ** 2).sum(1))[None]
    rim = radius[:, None]
    above = before**2 - after**2 + 2 * rim * moved
    least = np.maximum(np.maximum(before - rim, 0) + np.maximum(after - rim, 0), moved)
    most = before + after + 2 * rim
    change = np.where(above > 0, np.minimum(above / np.maximum(least, 1e-300), moved), above / np.maximum(most, 1e-300))
    change[moved.repeat(len(old), 0) == 0] = 0
    np.fill_diagonal(change, -np.inf)
    return change.max(1) + SLACK * (before.max() + after.max() + radius)


def _squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    apart = x - centre
    return np.einsum("...i,...i", apart, apart)


def _assign(centres: np.ndarray, loosened: np.ndarray):
    """Give each vector its nearest centroid, its squared distance, and a bound for all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["cells"].flatten().to_numpy().reshape(-1, centres.shape[1])
            cluster, other = batch["cluster"].to_numpy().copy(), batch["other"].to_numpy() - loosened[batch["cluster"].to_numpy()]
            distance = _squares(x, centres[cluster])
            unsure = np.flatnonzero(np.sqrt(distance) * (1 + SLACK) >= other * (1 - SLACK))
            for low in range(0, len(unsure), STEP):
                rows = unsure[low : low + STEP]
                every = np.stack([_squares(x[rows], centre) for centre in centres], 1)
                cluster[rows] = every.argmin(1)
                distance[rows] = every.min(1)
                every = every.astype(float)
                every[np.arange(len(rows)), cluster[rows]] = np.inf
                other[rows] = np.sqrt(every.min(1))
            scanned = np.zeros(len(x), bool)
            scanned[unsure] = True
            yield pa.record_batch([batch["vec_id"], batch["cells"], *map(pa.array, (cluster, distance, other, scanned))], ["vec_id", "cells", "cluster", "distance", "other", "scanned"])

    return run


def _means(state: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New centroids, rounded down, and the radius of each cluster around its old one."""
    sums = [F.sum(F.get("cells", F.lit(k))) for k in range(centres.shape[1])]
    found, radius = centres.copy(), np.zeros(len(centres))
    for cluster, size, far, *total in state.groupBy("cluster").agg(F.count("*"), F.max("distance"), *sums).collect():
        found[cluster] = [t // size for t in total]
        radius[cluster] = np.sqrt(far) * (1 + SLACK)
    return found, radius


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids that move ``rounds`` times.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Every component x counts as floor(``scale`` * x). Vectors that are null,
    have not exactly ``size`` components, or hold null or non-finite ones take
    no part, nor do rows without a vec_id. The centroids start as the vectors
    whose ids have the smallest SHA-256 with ``seed``; with fewer vectors there
    are fewer. Each round assigns all vectors (ties: the smaller number) and
    moves every centroid that has any to their mean, rounded down. Then vectors
    are assigned once more. Components may be up to 2**20.

    Returns one row per vector: ``vec_id``, ``cluster``, ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over its
    cluster and over all), ``centroid_sha256`` (of the centroid's components in
    decimal, joined by commas), and ``scanned``, whether the last assignment
    compared it with every centroid. Repeated rows count each.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "clusters")
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == size) & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long")).alias("cells"),
    )
    # Nothing is known at first: every vector may have any centroid.
    state = kept.select("*", F.lit(0).alias("cluster"), F.lit(-1.0).alias("other"))
    state = stage(state, f"{folder}/start")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = state.orderBy(key, "vec_id", "cells").limit(clusters).select("cells").collect()
    centres = np.array([r.cells for r in first], np.int64).reshape(-1, size)
    loosened = np.zeros(max(len(centres), 1))
    for step in range(rounds + 1):
        if not len(centres):
            state = spark.createDataFrame([], _STATE)
            break
        state = stage(state.select("vec_id", "cells", "cluster", "other").mapInArrow(_assign(centres, loosened), _STATE), f"{folder}/{step}")
        if step < rounds:
            moved, radius = _means(state, centres)
            centres, loosened = moved, loosening(centres, moved, radius)

    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(k, inertia[k], hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centres.tolist()) if k in inertia]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, centroid_sha256 string")
    everything = F.lit(sum(inertia.values())).cast("long").alias("inertia")
    return state.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", everything, "centroid_sha256", "scanned")
