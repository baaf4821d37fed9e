"""Stream sources, run helpers and the per-batch versioned table layout."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from meterlake.session import checkpoint_dir
from meterlake.sources.paths import has_data, is_folder
from meterlake.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of folder ``root`` as a file stream with its declared schema.

    Any file matching ``<name>.parquet`` (a file or a folder of part files)
    is picked up, so new files landing under the same name are read as they arrive.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    path = os.path.join(root, f"{name}.parquet")
    if is_folder(spark, path):
        src = path
    else:
        r = r.option("pathGlobFilter", f"{name}.parquet")
        src = root
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(src)


def run_dirs(spark: SparkSession, job: str, out_dir: str | None = None) -> tuple[str, str]:
    """(output folder, stream checkpoint folder) for a run; a fresh pair under the shared
    checkpoint folder when ``out_dir`` is not given."""
    base = out_dir or os.path.join(checkpoint_dir(spark), "streams", f"{job}-{uuid.uuid4().hex[:12]}")
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def drain(q: StreamingQuery) -> None:
    """Wait for an available-now run to finish; re-raise its failure."""
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def days_touched(events: DataFrame, margin_s: int = 0) -> list[dt.date]:
    """Dates of the events' ``ts`` and of the times up to ``margin_s`` seconds around it; one value per date reaches the driver."""
    margin = F.make_dt_interval(secs=F.lit(margin_s))
    days = F.explode(F.array(*(F.to_date(t) for t in (F.col("ts") - margin, F.col("ts"), F.col("ts") + margin))))
    return [r.day for r in events.select(days.alias("day")).distinct().where("day is not null").collect()]


def versions_before(spark: SparkSession, path: str, batch_id: int, schema: StructType, days: list[dt.date]) -> DataFrame:
    """Rows of ``days`` that batches before ``batch_id`` have written with ``write_batch``; other dates' files stay unread.

    A retried batch ignores its own earlier, possibly partial, output.  Rows without a time belong to every date.
    """
    schema = StructType([*schema, StructField("batch_id", LongType()), StructField("day", DateType())])
    if not has_data(spark, path):
        # "Never" is a filter the optimizer knows, so it also leaves out all joins with these rows.
        return spark.createDataFrame([], schema).where(F.lit(False))
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .where((F.col("batch_id") < batch_id) & (F.col("day").isin(days) | F.col("day").isNull())).drop("day"))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows into ``path/batch_id=<n>``, replacing that folder if the batch is retried.

    Rows with a time ``ts`` lie in a folder per date.  A small date is written by one task, a large one by several.
    """
    folder = os.path.join(path, f"batch_id={batch_id}")
    if "ts" in df.columns:
        df.withColumn("day", F.to_date("ts")).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(folder)
    else:
        df.write.mode("overwrite").parquet(folder)


def latest_versions(df: DataFrame, key: str) -> DataFrame:
    """The row of the highest batch_id per key."""
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
