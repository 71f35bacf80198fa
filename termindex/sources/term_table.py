"""The keyed term table: row key → family → qualifier → value, stored as Parquet.

A table is a folder of numbered snapshots (``snapshot-00000001`` …), each a
complete Parquet copy of the table partitioned by ``family``. A writer always
builds a new snapshot next to the old ones, and readers take the newest one
that carries Spark's ``_SUCCESS`` marker. So a job can read the table it is
replacing, and readers keep seeing the previous table until the new one is
complete. Old snapshots stay in place until ``expire_snapshots`` drops them.

Each cell keeps its current value and the time it was written (``ts``).
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from termindex.sources import storage
from termindex.sources.tables import TERM_CELLS_SCHEMA

CELL_KEYS = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "ts"]

_SNAPSHOT = re.compile(r"^snapshot-(\d{8})$")

# Snapshots that this process wrote or began to write; only these may expire.
_written: set[str] = set()


def _snapshots(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    found = []
    for name in storage.child_names(spark, root):
        match = _SNAPSHOT.match(name)
        if match:
            found.append((int(match.group(1)), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete snapshot, or None for a missing table."""
    for _, path in reversed(_snapshots(spark, root)):
        if storage.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_term_table(spark: SparkSession, root: str) -> DataFrame:
    """Current cells ``(row_key, family, qualifier, value, ts)``; empty if the table is missing."""
    snapshot = current_snapshot(spark, root)
    if snapshot is None:
        return spark.createDataFrame([], TERM_CELLS_SCHEMA)
    return spark.read.schema(TERM_CELLS_SCHEMA).parquet(snapshot).select(*CELL_COLUMNS)


def write_term_table(cells: DataFrame, root: str) -> str:
    """Write ``cells`` as the table's next snapshot and return its path.

    ``cells`` must hold one row per (row_key, family, qualifier). The snapshot
    becomes visible to readers only when Spark commits it with ``_SUCCESS``.
    """
    spark = cells.sparkSession
    taken = _snapshots(spark, root)
    number = (taken[-1][0] + 1) if taken else 1
    path = f"{root.rstrip('/')}/snapshot-{number:08d}"
    _written.add(path)
    try:
        (
            cells.select(*CELL_COLUMNS)
            .sortWithinPartitions("family", "row_key", "qualifier")
            .write.mode("errorifexists")
            .partitionBy("family")
            .parquet(path)
        )
    except AnalysisException:
        # Nothing was written: another writer has taken the number.
        _written.discard(path)
        raise
    return path


def expire_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Drop replaced and unfinished snapshots that this process wrote; return those left besides the newest.

    The newest complete snapshot stays; without one, nothing is dropped. No
    reader or writer of the table may be at work. Snapshots of other processes
    are never deleted: they are in the returned list, for the operator to
    remove.
    """
    current = current_snapshot(spark, root)
    if current is None:
        return []
    left = []
    for _, path in _snapshots(spark, root):
        if path in _written:
            if path != current:
                storage.remove_own(spark, path)
                _written.discard(path)
        elif path != current:
            left.append(path)
    return left


def scan_family(spark: SparkSession, root: str, family: str) -> DataFrame:
    """Every current cell of one column family; the family filter prunes partitions.

    Rows without cells in ``family`` yield nothing, and an unknown family
    yields an empty frame.
    """
    cells = read_term_table(spark, root)
    return cells.where(cells["family"] == family)
