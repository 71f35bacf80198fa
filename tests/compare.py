"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
from collections import Counter

import duckdb

TABLES = ("corpus_lines", "corpus_files", "term_cells", "stop_terms", "documents", "benchmark")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(row) for row in con.execute(sql).fetchall()]


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.12g}")
    if isinstance(value, datetime.datetime):
        # Spark returns naive local times, DuckDB aware ones; compare both in UTC.
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def same_rows(spark_rows, expected_rows) -> tuple[bool, str]:
    left = Counter(_norm(tuple(r)) for r in spark_rows)
    right = Counter(_norm(tuple(r)) for r in expected_rows)
    if left == right:
        return True, ""
    only_left = list((left - right).elements())[:5]
    only_right = list((right - left).elements())[:5]
    return False, (
        f"spark rows {sum(left.values())}, expected rows {sum(right.values())}\n"
        f"only in spark: {only_left}\nonly expected: {only_right}"
    )
