"""Text output, written as ordered part files.

Records are globally ordered by a range-partitioned sort, so the part files
read in name order give the whole output in order, without funnelling it
through one task. ``write_lines`` writes a record per row. ``write_text`` writes
rows that are pieces of records, so a record may be longer than a row can be.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termindex.functions.text import BYTE_ORDER_MARK
from termindex.sources import storage


def check_absent(spark: SparkSession, path: str) -> None:
    """Fail before any work if the output folder already exists."""
    if storage.exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def write_lines(lines: DataFrame, path: str, order: list[Column] | None = None, presorted: bool = False) -> None:
    """Write the ``line`` column of ``lines`` to the folder ``path``.

    ``order`` sorts the records globally; with ``presorted`` the frame is
    already range-partitioned and sorted, and is written as it is. The records
    are written to a folder beside ``path`` that takes its name when complete.
    If the write fails, or ``path`` has appeared meanwhile, only that folder is
    removed.
    """
    spark = lines.sparkSession
    check_absent(spark, path)
    if order and not presorted:
        lines = lines.orderBy(*order)
    own = f"{path.rstrip('/')}.writing-{uuid.uuid4().hex[:12]}"
    try:
        lines.select(F.col("line").cast("string")).write.mode("errorifexists").text(own)
        storage.rename(spark, own, path)
    except Exception:
        storage.remove_own(spark, own)
        raise


def _write_part(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = storage.arrow_file_system(folder)
        name = f"written-{uuid.uuid4().hex}"
        with files.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                texts = batch.column(0).cast(pa.large_string())
                # Arrow keeps the texts of a column one after another, just as the file needs them.
                ends = texts.buffers()[1].slice(8 * texts.offset, 8 * (len(texts) + 1))
                first, last = (int.from_bytes(ends[k : k + 8].to_pybytes(), "little") for k in (0, 8 * len(texts)))
                if last > first:
                    out.write(texts.buffers()[2].slice(first, last - first))
            size = out.tell()
        yield pa.record_batch([[TaskContext.get().partitionId()], [name], [size]], ["part", "name", "size"])

    return run


def write_text(texts: DataFrame, path: str) -> None:
    """Write the only column of ``texts`` to the folder ``path``, row after row with nothing in between.

    Every partition becomes a part file; empty ones have none. Tasks write under names of
    their own, and only files of completed tasks are given a part name. The
    folder takes its name when complete; if the write fails, or ``path`` has
    appeared meanwhile, only the unfinished folder is removed. ``path`` must be on a
    file system that pyarrow reaches: a shared local mount, hdfs, s3 or gs.
    """
    spark = texts.sparkSession
    check_absent(spark, path)
    own = storage.qualified(spark, f"{path.rstrip('/')}.writing-{uuid.uuid4().hex[:12]}")
    try:
        storage.make_dirs(spark, f"{own}/_tasks")
        parts = texts.mapInArrow(_write_part(f"{own}/_tasks"), "part long, name string, size long").collect()
        for part, name, size in parts:
            if size:
                storage.rename(spark, f"{own}/_tasks/{name}", f"{own}/part-{part:05d}.txt")
        storage.remove_own(spark, f"{own}/_tasks")
        storage.write_marker(spark, f"{own}/_SUCCESS")
        storage.rename(spark, own, path)
    except Exception:
        storage.remove_own(spark, own)
        raise


def _restore_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the byte-order mark back in front of the first record of each file."""
    last = None
    for batch in batches:
        lines, places = batch["line"].to_pylist(), list(zip(batch["file"].to_pylist(), batch["begin"].to_pylist()))
        for k, place in enumerate(places):
            if place != last and place[1] == 0:
                lines[k] = BYTE_ORDER_MARK + lines[k]
            last = place
        yield pa.record_batch([pa.array(lines, pa.string())], ["line"])


def read_lines(spark: SparkSession, path: str, record_end: str | None = None) -> DataFrame:
    """Read written records back as ``line``.

    ``record_end`` is the record terminator for records that span several
    lines (it is kept as part of each record); by default a record is a line.
    Spark's reader takes U+FEFF at the start of a file for a byte-order mark;
    in these records it belongs to the first word and is kept.
    """
    reader = spark.read if record_end is None else spark.read.option("lineSep", record_end)
    # The terminator ends with the line feed the writer added; keep the rest.
    line = F.concat("value", F.lit((record_end or "").removesuffix("\n"))).alias("line")
    files = storage.data_files(spark, path)
    marked = [f for f in files if storage.first_bytes(spark, f, 3) == BYTE_ORDER_MARK.encode()]
    if not marked:
        return reader.text(path).select(line)
    place = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("begin")
    restored = reader.text(marked).select(line, *place).mapInArrow(_restore_marks, "line string")
    others = sorted(set(files) - set(marked))
    return restored.union(reader.text(others).select(line)) if others else restored


def read_range(spark: SparkSession, path: str, start: int, size: int) -> str:
    """``size`` bytes of written text from byte ``start`` on, counted through all part files in order.

    Only the part file that holds them is opened, and only that range is read.
    """
    for file, length in storage.data_files(spark, path).items():
        if start < length:
            return storage.first_bytes(spark, file, size, start).decode()
        start -= length
    raise ValueError(f"{path} ends before byte {start}")
