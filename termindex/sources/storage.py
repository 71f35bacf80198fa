"""File-system helpers and the shared work folder.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store. Intermediate tables live under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


@contextlib.contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily change settings of a session."""
    previous = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, which a path without one takes from Spark's settings."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString()


def arrow_file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The pyarrow file system of a qualified path, and the path within it, for use inside tasks."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "/", path)))


def data_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Sizes of the files of a written output (or of the one file ``path``), in order of their names."""
    fs, hpath = _fs_path(spark, path)
    found = [status for status in fs.listStatus(hpath) if status.isFile() and status.getPath().getName()[0] not in "_."]
    return {f.getPath().toString(): f.getLen() for f in sorted(found, key=lambda f: f.getPath().getName())}


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; 0 if it comes from no file."""
    jvm, conf = df.sparkSession.sparkContext._jvm, df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in df.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def first_bytes(spark: SparkSession, path: str, size: int, start: int = 0) -> bytes:
    """Up to ``size`` bytes of a file from byte ``start`` on."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        stream.seek(start)
        return bytes(stream.readNBytes(size))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_path(spark, path)
    fs.mkdirs(hpath)


def write_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(content.encode("utf-8")))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a small marker file, or None when it does not exist."""
    if not exists(spark, path):
        return None
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the current run (never user data)."""
    fs, hpath = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder its final name; fails if that name is taken."""
    fs, hsource = _fs_path(spark, source)
    _, htarget = _fs_path(spark, target)
    if fs.exists(htarget) or not fs.rename(hsource, htarget):
        raise FileExistsError(f"cannot rename {source} to {target}")


def saved(spark: SparkSession, path: str) -> str | None:
    """The newest complete table that ``save`` wrote under ``path``, if any."""
    names = sorted(n for n in child_names(spark, path) if n.startswith("attempt-"))
    complete = [n for n in names if exists(spark, f"{path}/{n}/_SUCCESS")]
    return f"{path}/{complete[-1]}" if complete else None


def save(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a new attempt under ``path`` and read it back.

    What an interrupted attempt left behind is neither read nor touched.
    """
    spark = df.sparkSession
    count = sum(n.startswith("attempt-") for n in child_names(spark, path))
    target = f"{path}/attempt-{count:06d}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    return spark.read.parquet(target)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and streaming checkpoints.

    It is the session's checkpoint directory, which a cluster sets with
    ``spark.checkpoint.dir`` to storage every executor can reach. Without one,
    it is a new folder under Hadoop's ``hadoop.tmp.dir`` in the default file
    system.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            conf = sc._jsc.hadoopConfiguration()
            fs = sc._jvm.org.apache.hadoop.fs.FileSystem.get(conf)
            base = fs.makeQualified(sc._jvm.org.apache.hadoop.fs.Path(conf.get("hadoop.tmp.dir")))
            configured = f"{base.toString()}/termindex-{uuid.uuid4().hex[:12]}"
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back.

    This cuts the lineage: later stages and retries after a lost executor
    start from the written table instead of recomputing the scan, shuffle and
    aggregation that produced it. Use it when a result feeds several sinks.
    """
    spark = df.sparkSession
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
