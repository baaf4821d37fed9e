"""Append-only logs with a sealed payload that can be opened in later sessions.

A log's payloads are sealed under a random data key.  That key is stored beside the rows, itself sealed under the
caller's key, so whoever has the caller's key can open all rows, whichever session wrote them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions import crypto as C
from meterlake.session import materialize
from meterlake.sources.paths import exists


def data_key(spark: SparkSession, folder: str, key: bytes) -> bytes:
    """The log's data key, drawn and stored on first use.  An error under another key than the one it was stored with."""
    path = os.path.join(folder, "key")
    if not exists(spark, os.path.join(path, "_SUCCESS")):
        drawn = spark.createDataFrame([(os.urandom(32).hex(),)], "data_key string")
        drawn.select(C.fernet_seal("data_key", key).alias("data_key")).write.mode("overwrite").parquet(path)
    opened = spark.read.parquet(path).select(C.fernet_open("data_key", key)).first()[0]
    if opened is None:
        raise ValueError(f"the key does not open {folder}")
    return bytes.fromhex(opened)


def append_sealed(rows: DataFrame, folder: str, key: bytes, once: tuple[str, ...] = ()) -> None:
    """Append rows, their ``payload`` column sealed.

    With ``once``, rows that the log already holds by these columns are left out, so a repeated run adds nothing twice.
    """
    spark, path = rows.sparkSession, os.path.join(folder, "rows")
    sealed = rows.withColumn("payload", C.fernet_seal("payload", data_key(spark, folder, key)))
    if once and exists(spark, os.path.join(path, "_SUCCESS")):
        sealed = materialize(sealed.join(spark.read.parquet(path).select(*once), [*once], "left_anti").select(sealed.columns))
    sealed.write.mode("append").parquet(path)


def open_log(spark: SparkSession, folder: str, key: bytes) -> DataFrame:
    """All rows with their payload opened; null where one was altered."""
    rows = spark.read.parquet(os.path.join(folder, "rows"))
    return rows.withColumn("payload", C.fernet_open("payload", data_key(spark, folder, key)))
