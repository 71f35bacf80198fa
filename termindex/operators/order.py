"""Positions and running totals over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termindex.sources import storage


def running_total(rows: DataFrame, order: list[Column], amount: Column, work: str) -> DataFrame:
    """``rows`` with ``before``: the sum of ``amount`` over all rows in front of each one.

    ``order`` should leave no ties, else tied rows stand in any order. The rows
    are range-partitioned and sorted, and written to ``work``, so that both
    passes over them see the same order. Sums are taken within partitions, and
    one total per partition is added up in one place. ``rows`` may not have
    columns called ``part``, ``place``, ``amount`` or ``before``.
    """
    ordered = rows.withColumn("amount", amount).repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ordered.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()})
    placed = storage.stage(placed, work)
    parts = placed.groupBy("part").agg(F.sum("amount").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: the size is bounded by the partition count.
    starts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    return totals.join(F.broadcast(starts), "part").select(*rows.columns, (F.col("start") + F.col("inside")).alias("before"))
