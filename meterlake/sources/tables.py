"""Declared schemas of the telemetry tables and a reader that applies them.

Reading with a declared schema (instead of trusting the file footer or
inferring) pins the column types every job relies on: meter time is local wall
time (``TIMESTAMP_NTZ``); arrival and log times are instants (``TIMESTAMP``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType,
                               TimestampType)


def _s(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "meters": _s(("meter_id", LongType()), ("building", StringType()), ("zone", StringType()),
                 ("kind", StringType()), ("capacity_people", IntegerType()),
                 ("floor_area_m2", DoubleType()), ("panel_kw", DoubleType()),
                 ("installed_on", DateType())),
    "meter_readings": _s(("reading_id", LongType()), ("meter_id", LongType()),
                         ("ts", TimestampNTZType()), ("energy_kwh", DoubleType()),
                         ("occupancy", IntegerType()), ("outdoor_temp_c", DoubleType()),
                         ("weather", IntegerType()), ("solar_kwh", DoubleType()),
                         ("ingested_at", TimestampType())),
    "event_days": _s(("day", DateType()), ("kind", StringType()), ("title", StringType())),
    "export_rows": _s(("row_id", LongType()), ("file_name", StringType()), ("page", IntegerType()),
                      ("cells", ArrayType(StringType()))),
    "vital_events": _s(("seq", LongType()), ("ts", TimestampType()), ("received_at", TimestampType()),
                       ("source", StringType()), ("payload", StringType())),
    "alert_acks": _s(("ack_id", LongType()), ("reading_seq", LongType()), ("acked_by", StringType()),
                     ("acked_at", TimestampType())),
    "wellness_samples": _s(("sample_id", LongType()), ("user_id", StringType()),
                           ("ts", TimestampNTZType()), ("heart_rate", DoubleType()),
                           ("resting_hr", DoubleType()), ("hr_variability", DoubleType()),
                           ("sleep_hours", DoubleType()), ("activity_minutes", DoubleType()),
                           ("is_anomaly", IntegerType())),
    "signups": _s(("reg_seq", LongType()), ("username", StringType()), ("email", StringType()),
                  ("password_hash", StringType()), ("profile_json", StringType()),
                  ("registered_at", TimestampType())),
    "account_changes": _s(("change_seq", LongType()), ("username", StringType()), ("kind", StringType()),
                          ("body", StringType()), ("changed_at", TimestampType())),
    "staff": _s(("staff_id", LongType()), ("login", StringType()), ("role", StringType()),
                ("active", IntegerType()), ("created_at", TimestampType())),
    "access_log": _s(("access_id", LongType()), ("accessed_at", TimestampType()), ("actor", StringType()),
                     ("role", StringType()), ("action", StringType()), ("resource", StringType()),
                     ("detail", StringType())),
    "anomaly_reports": _s(("report_id", LongType()), ("submitted_at", TimestampType()),
                          ("submitted_by", StringType()), ("source", StringType()),
                          ("severity", StringType()), ("status", StringType()), ("reason", StringType()),
                          ("subject_user", StringType()), ("model_score", StringType()),
                          ("verdict", StringType())),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
