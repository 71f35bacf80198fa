"""Running totals in a global order."""

import random

from pyspark.sql import functions as F

from termindex.operators.order import running_total


def test_running_total_over_several_partitions(spark, scratch):
    draw = random.Random(2)
    rows = [(k, draw.randrange(50), draw.randrange(9)) for k in range(3000)]
    table = spark.createDataFrame(rows, "id long, score int, size int").repartition(7)
    found = running_total(table, [F.desc("score"), F.col("id")], F.col("size"), f"{scratch}/order").collect()
    total = 0
    expected = []
    for k, score, size in sorted(rows, key=lambda r: (-r[1], r[0])):
        expected.append((k, score, size, total))
        total += size
    assert sorted(map(tuple, found)) == sorted(expected)


def test_running_total_of_nothing(spark, scratch):
    table = spark.createDataFrame([], "id long, size int")
    assert running_total(table, [F.col("id")], F.col("size"), f"{scratch}/order").collect() == []
