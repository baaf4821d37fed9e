"""Path checks through the Hadoop file system, so they work for local and cluster storage alike."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from meterlake.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a non-empty folder (or a file)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    st = fs.getFileStatus(p)
    return (not st.isDirectory()) or len(fs.listStatus(p)) > 0


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []


def new_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "outputs", f"{job}-{uuid.uuid4().hex}")


def current_version(spark: SparkSession, table: str) -> int:
    """Number of the newest complete version of a table that ``write_version`` keeps; 0 before the first."""
    numbers = [int(n.removeprefix("version=")) for n in list_names(spark, table) if n.startswith("version=")]
    return max((n for n in numbers if exists(spark, os.path.join(version_path(table, n), "complete"))), default=0)


def version_path(table: str, number: int) -> str:
    return os.path.join(table, f"version={number}")


def write_version(spark: SparkSession, table: str, parts: dict[str, DataFrame]) -> int:
    """Write ``parts`` as the next version of ``table``.  It counts only once all are written: a run that stops
    before leaves the version before it current, and the next run replaces what the stopped one has left."""
    number = current_version(spark, table) + 1
    folder = version_path(table, number)
    for name, part in parts.items():
        part.write.mode("overwrite").parquet(os.path.join(folder, name))
    mark(spark, os.path.join(folder, "complete"))
    return number


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, marker = _fs(spark, path)
    fs.create(marker).close()
