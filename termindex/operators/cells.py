"""Cells of the keyed term table: current versions, parsing, upserts and rebuilds.

A cell is (row_key, family, qualifier). A versioned dump may hold several
rows per cell; the current value is the one with the greatest ``ts`` (rows
equal in key and ``ts`` are identical copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.functions.numbers import (
    is_number,
    parse_number,
    shortest_double,
    two_decimals_half_even,
)

CELL_KEYS = ["row_key", "family", "qualifier"]
CELL_COLUMNS = [*CELL_KEYS, "value", "ts"]

# Where the index job stores a word's two-decimal mean.
MEAN_FAMILY, MEAN_QUALIFIER = "value", "num"
# Where the table rebuild stores a word's unrounded mean.
REBUILD_FAMILY, REBUILD_QUALIFIER = "properties", "frequent"


def current_cells(cells: DataFrame) -> DataFrame:
    """The newest version of every cell: ``(row_key, family, qualifier, value, ts)``.

    One aggregate with a map-side partial step, so cells with many versions
    collapse before the shuffle.
    """
    newest = cells.groupBy(*CELL_KEYS).agg(F.max_by(F.struct("value", "ts"), "ts").alias("v"))
    return newest.select(*CELL_KEYS, F.col("v.value").alias("value"), F.col("v.ts").alias("ts"))


def family_cells(cells: DataFrame, family: str) -> DataFrame:
    return cells.where(F.col("family") == F.lit(family))


def cell_frequencies(cells: DataFrame, family: str) -> DataFrame:
    """``(row_key, qualifier, frequency)``: every cell of ``family`` read as a double.

    Every qualifier of the family counts. A value that is not a number fails
    the job; so does nothing else.
    """
    fam = family_cells(cells, family)
    where = F.concat(F.col("row_key"), F.lit(" "), F.col("family"), F.lit(":"), F.col("qualifier"))
    return fam.select("row_key", "qualifier", parse_number(F.col("value"), where).alias("frequency"))


def unparsable_cells(cells: DataFrame) -> DataFrame:
    """Cells of any family whose value is not a number: ``(row_key, family, qualifier, value)``."""
    return cells.where(~is_number(F.col("value"))).select(*CELL_KEYS, "value")


def mean_cells(stats: DataFrame, ts: F.Column | None = None) -> DataFrame:
    """The index job's cells: ``(term, value, num)`` = the two-decimal mean (half-even)."""
    return stats.select(
        F.col("term").alias("row_key"),
        F.lit(MEAN_FAMILY).alias("family"),
        F.lit(MEAN_QUALIFIER).alias("qualifier"),
        two_decimals_half_even(F.col("avg_tf")).alias("value"),
        (ts if ts is not None else F.current_timestamp()).alias("ts"),
    )


def rebuilt_cells(stats: DataFrame, ts: F.Column | None = None) -> DataFrame:
    """The rebuild's cells: ``(term, properties, frequent)`` = the unrounded mean.

    The value is the double's shortest round-trip text, so reading it back as
    a double gives exactly the mean.
    """
    return stats.select(
        F.col("term").alias("row_key"),
        F.lit(REBUILD_FAMILY).alias("family"),
        F.lit(REBUILD_QUALIFIER).alias("qualifier"),
        shortest_double(F.col("avg_tf")).alias("value"),
        (ts if ts is not None else F.current_timestamp()).alias("ts"),
    )


def upsert(current: DataFrame, new_cells: DataFrame) -> DataFrame:
    """Table after writing ``new_cells`` over ``current``.

    A new cell replaces the current cell with the same key; every other
    current cell survives, including words no longer in the corpus. Values are
    overwritten, never combined.
    """
    written = new_cells.select(*CELL_COLUMNS)
    kept = current.join(written.select(*CELL_KEYS), CELL_KEYS, "left_anti")
    return kept.unionByName(written)


def upsert_means(current: DataFrame, stats: DataFrame, ts: F.Column | None = None) -> DataFrame:
    """Table after the index job's upsert of every word's two-decimal mean.

    Old and new ``value:num`` cells meet in one aggregate, which keeps the new
    one, so the statistics are computed once. All other cells pass straight
    through (and a stored table prunes them by its ``family`` partitions).
    """
    is_mean = (F.col("family") == MEAN_FAMILY) & (F.col("qualifier") == MEAN_QUALIFIER)
    old = current.where(is_mean).select(*CELL_COLUMNS, F.lit(0).alias("turn"))
    both = old.unionByName(mean_cells(stats, ts).withColumn("turn", F.lit(1)))
    newest = both.groupBy(*CELL_KEYS).agg(F.max_by(F.struct("value", "ts"), "turn").alias("v"))
    return current.where(~is_mean).unionByName(newest.select(*CELL_KEYS, "v.value", "v.ts"))
