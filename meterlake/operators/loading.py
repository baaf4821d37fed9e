"""Loading raw meter readings into a clean, date-partitioned reading table.

The reading table holds the first arrival per (meter_id, ts), accepted or not, with the reason of a rejection,
and is partitioned by ``reading_date``.  A run (first or incremental) reads the newly arrived rows, merges them with
the rows already stored for the dates they touch and overwrites only those partitions.  Because rejected rows stay
in the table, a later correction never takes the place of a rejected first arrival, and a rerun, or a restart after
a failed run, writes every row exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.readings import distinct_readings, quarantine_readings
from meterlake.session import materialize
from meterlake.sources.paths import exists

READING_COLUMNS = ["meter_id", "ts", "reading_id", "energy_kwh", "occupancy", "outdoor_temp_c", "weather",
                   "solar_kwh", "ingested_at"]


def classify(raw: DataFrame, meters: DataFrame) -> DataFrame:
    """Distinct readings with ``reading_date`` and a reject ``reason`` (null when accepted)."""
    d = distinct_readings(raw).select(*READING_COLUMNS)
    return quarantine_readings(d, meters).withColumn("reading_date", F.to_date("ts"))


def merge_readings(spark: SparkSession, new_raw: DataFrame, meters: DataFrame, table_path: str) -> None:
    """Merge newly arrived raw readings into the reading table at ``table_path``."""
    merged = new_raw.select(*READING_COLUMNS)
    if exists(spark, table_path):
        dates = merged.select(F.to_date("ts").alias("reading_date")).distinct()
        stored = spark.read.parquet(table_path).join(dates, "reading_date", "left_semi")
        merged = merged.unionByName(stored.select(*READING_COLUMNS))
    _overwrite_dates(classify(merged, meters), table_path)


def first_arrivals(spark: SparkSession, table_path: str) -> DataFrame:
    """All readings of the table, accepted or not: the distinct readings of everything loaded so far."""
    return spark.read.parquet(table_path).select(*READING_COLUMNS)


def _overwrite_dates(rows: DataFrame, table_path: str) -> None:
    """Replace the dates that occur in ``rows``; a large date is written by several tasks."""
    if exists(rows.sparkSession, table_path):
        rows = materialize(rows)  # stored before the partitions that it was read from are overwritten
    (rows.hint("rebalance", "reading_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("reading_date").parquet(table_path))


def release_readings(spark: SparkSession, meters: DataFrame, table_path: str) -> DataFrame:
    """Judge the readings quarantined for an unknown meter again, now that ``meters`` may know it.

    Afterwards the table is as if it had been loaded with these meters from the start; a run that was stopped is
    simply repeated.  One row per meter that had such readings: ``registered`` and how many were ``released``, are
    kept as ``negative`` or stay ``waiting``.
    """
    stored = spark.read.parquet(table_path)
    quarantined = stored.where("reason = 'unknown_meter'").select(*READING_COLUMNS, "reading_date")
    judged = materialize(quarantine_readings(quarantined, meters))
    dates = judged.where("reason is distinct from 'unknown_meter'").select("reading_date").distinct()
    touched = stored.join(dates, "reading_date", "left_semi").select(*READING_COLUMNS, "reading_date")
    _overwrite_dates(quarantine_readings(touched, meters), table_path)
    waiting = F.count_if(F.col("reason") == "unknown_meter")
    return judged.groupBy("meter_id").agg(
        (waiting == 0).alias("registered"), F.count_if(F.col("reason").isNull()).alias("released"),
        F.count_if(F.col("reason") == "negative_energy").alias("negative"), waiting.alias("waiting"))


def stored_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """Accepted readings of the table."""
    return spark.read.parquet(table_path).where("reason is null").select(*READING_COLUMNS, "reading_date")


def stored_rejects(spark: SparkSession, table_path: str) -> DataFrame:
    """Rejected readings of the table with their ``reason``."""
    return spark.read.parquet(table_path).where("reason is not null").select(*READING_COLUMNS, "reading_date", "reason")
