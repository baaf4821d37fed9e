"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.readings import buildings, distinct_readings
from meterlake.sources.tables import read_table

# DuckDB form of the distinct-reading rule, used by the SQL statements of the jobs.
DISTINCT_READINGS_CTE = """d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, ts ORDER BY reading_id) AS rn
    FROM meter_readings) WHERE rn = 1)"""

BUILDINGS_CTE = """b AS (SELECT meter_id, lower(trim(building, ' \t\n\r')) AS building FROM meters)"""


def rnd(expr: str, digits: int = 2) -> str:
    """DuckDB form of :func:`meterlake.functions.numeric.round_half_up`."""
    return f"round(({expr}) + sign({expr}) * 1e-9, {digits})"


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct meter readings: one row per (meter_id, ts), first arrival."""
    return distinct_readings(read_table(spark, root, "meter_readings"))


def meter_buildings(spark: SparkSession, root: str) -> DataFrame:
    return buildings(read_table(spark, root, "meters"))
