"""A keyed table maintained by a stream, one complete snapshot per micro-batch.

Each micro-batch's changed rows are merged over the previous snapshot and
written as ``batch-<id>-<attempt>``; readers take the newest snapshot carrying
``_SUCCESS``. A batch that is replayed after a failure is merged over the
snapshot before it again and written as a new attempt, so its changes are never
applied twice, readers always have a complete table, and Spark sees the whole
batch consumed, which it needs to commit the batch's state.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termindex.sources import storage

_BATCH = re.compile(r"^batch-(\d{12})-(\d{4})$")


def _batches(spark: SparkSession, root: str) -> list[tuple[int, int, str]]:
    found = []
    for name in storage.child_names(spark, root):
        match = _BATCH.match(name)
        if match:
            found.append((int(match.group(1)), int(match.group(2)), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def _complete(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/_SUCCESS")


def latest(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Newest complete snapshot (optionally with batch id below ``before``)."""
    for batch_id, _, path in reversed(_batches(spark, root)):
        if before is not None and batch_id >= before:
            continue
        if _complete(spark, path):
            return path
    return None


def read(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The current table; empty with ``schema`` before the first batch."""
    path = latest(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _new_attempt(spark: SparkSession, root: str, batch_id: int) -> str:
    attempt = sum(known == batch_id for known, _, _ in _batches(spark, root))
    return f"{root.rstrip('/')}/batch-{batch_id:012d}-{attempt:04d}"


def append_batch(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Save ``rows`` as those of batch ``batch_id`` alone, in place of earlier attempts, and read them back."""
    return storage.stage(rows, _new_attempt(rows.sparkSession, root, batch_id))


def read_batches(like: DataFrame, root: str, before: int) -> DataFrame | None:
    """What ``append_batch`` saved of all batches below ``before``, if any, with the columns of ``like``."""
    spark = like.sparkSession
    # Attempts come in order, so the last complete one of a batch stays.
    newest = {batch_id: path for batch_id, _, path in _batches(spark, root) if batch_id < before and _complete(spark, path)}
    return spark.read.schema(like.schema).parquet(*newest.values()) if newest else None


def merge_batch(changed: DataFrame, root: str, keys: list[str], batch_id: int) -> None:
    """Write snapshot ``batch_id``: the previous snapshot with ``changed`` rows replacing theirs."""
    spark = changed.sparkSession
    previous = latest(spark, root, before=batch_id)
    if previous:
        others = [c for c in changed.columns if c not in keys]
        base = spark.read.schema(changed.schema).parquet(previous).withColumn("turn", F.lit(0))
        both = base.unionByName(changed.withColumn("turn", F.lit(1)))
        newest = both.groupBy(*keys).agg(F.max_by(F.struct(*others), "turn").alias("newest"))
        changed = newest.select(*keys, "newest.*").select(*changed.columns)
    changed.write.mode("errorifexists").parquet(_new_attempt(spark, root, batch_id))
