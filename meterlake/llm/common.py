"""Helpers that the text operators share: memoised lookups, even key ranges and files in shared storage."""

from __future__ import annotations

import bisect
import posixpath
import uuid
import weakref
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.session import checkpoint_dir


_memos: list[weakref.ref] = []


def forget_all_but(*kept: Memo) -> None:
    """Empty all other memos: a worker process serves one operator after another and needs only the current one's."""
    for memo in filter(None, [ref() for ref in _memos]):
        if all(memo is not k for k in kept):
            memo.clear()
            memo.older = {}


class Memo(dict):
    """Remembers ``make(key)`` for the keys asked for lately: at most two generations of ``limit`` keys."""

    def __init__(self, make: Callable, limit: int = 400_000):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __new__(cls, *_):
        memo = super().__new__(cls)
        _memos.append(weakref.ref(memo))
        return memo

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.make(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Arrow batches in small steps, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def held_out(doc_id: Column | str) -> Column:
    """A fixed quarter of all documents, told by the CRC-32 of the id's decimal text, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 4 == 2


def range_bounds(df: DataFrame, key: str, parts: int, sample_per_part: int = 50) -> list[int]:
    """Upper ends of at most ``parts`` ranges of ``key`` with about as many rows each; the last is the largest key.

    The ends are existing keys, chosen by their hashes: the same rows give the same ends however they are
    partitioned.  The driver gets about ``parts * sample_per_part`` keys, whatever the number of rows.  No non-null
    key: [].
    """
    keys = df.select(F.col(key).alias("k")).where("k is not null")
    rows, top = keys.agg(F.count("*"), F.max("k")).first()
    if top is None:
        return []
    share = min(1.0, parts * sample_per_part / rows)
    chosen = keys.where(F.pmod(F.xxhash64("k"), F.lit(1 << 40)) < int(share * (1 << 40))).distinct()
    sample = sorted({top, *(r.k for r in chosen.collect())})
    return sorted({sample[len(sample) * i // parts] for i in range(1, parts)} | {top})


def range_number(bounds: list[int]):
    """Column function: number of the range of ``range_bounds`` that holds a key (null: 0)."""

    @F.pandas_udf("int")
    def number(key: pd.Series) -> pd.Series:
        return pd.Series([0 if pd.isna(k) else bisect.bisect_left(bounds, k) for k in key], dtype="int32")

    return number


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the folder that the cluster shares."""
    base = checkpoint_dir(spark)
    return posixpath.join(base if "://" in base or base.startswith("file:") else f"file://{base}", f"{name}-{uuid.uuid4().hex}")


def shared_store(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path of a folder in shared storage (file, HDFS, S3, ...), usable from any task."""
    return arrow_fs.FileSystem.from_uri(uri.replace("file:///", "/", 1) if uri.startswith("file:///") else uri)


def unsigned(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as signed integers, which Spark has."""
    return values.view(np.int64)
