"""Meter reading preparation: distinct readings, quarantine, building and day-type lookups.

Meter feeds resend rows (same ``reading_id``) and later send corrections (a new
``reading_id`` for the same meter and time).  The first arrival wins: per
(meter_id, ts) the row with the lowest reading_id is kept.  The shuffle is on
(meter_id, ts), which stays balanced even when one meter sends a large share of
all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import weekday_of
from meterlake.functions.text import norm_label
from meterlake.session import spread

EVENT_KINDS = ("sports_event", "exam")  # calendar kinds that make a day an 'event' day


def distinct_readings(readings: DataFrame, key=("meter_id", "ts"), order: str = "reading_id") -> DataFrame:
    """One row per ``key``: the one with the lowest ``order`` (first arrival).

    Exact resends share ``order`` and are copies, so any of them may be kept.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order))
    return (spread(readings, *key).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def quarantine_readings(distinct: DataFrame, meters: DataFrame) -> DataFrame:
    """Tag each distinct reading with a reject ``reason`` (null when accepted).

    Unknown meters are checked first, then negative energy.  Null measures and
    spikes are kept.  The meter lookup is a left join on the meter key; Spark
    broadcasts it when the meter table is small enough, otherwise adaptive
    execution splits skewed meter partitions.
    """
    known = meters.select("meter_id").distinct().withColumn("_known", F.lit(True))
    return (distinct.join(known, "meter_id", "left")
            .withColumn("reason", F.when(F.col("_known").isNull(), F.lit("unknown_meter"))
                        .when(F.col("energy_kwh") < 0, F.lit("negative_energy")))
            .drop("_known"))


def buildings(meters: DataFrame) -> DataFrame:
    """meter_id -> normalised building label (trimmed, lower-cased)."""
    return meters.select("meter_id", norm_label("building").alias("building"))


def event_calendar(event_days: DataFrame, kinds=EVENT_KINDS) -> DataFrame:
    """Distinct days carrying an event kind (kind trimmed and lower-cased)."""
    return (event_days.where(norm_label("kind").isin(*kinds))
            .select("day").distinct().withColumn("is_event", F.lit(1)))


def exam_calendar(event_days: DataFrame) -> DataFrame:
    return (event_days.where(norm_label("kind") == "exam")
            .select("day").distinct().withColumn("is_exam", F.lit(1)))


def label_day_types(days: DataFrame, event_days: DataFrame, day: str = "day") -> DataFrame:
    """Add ``weekday`` and ``day_type``: event beats weekend, which beats weekday.

    The calendar is a bounded list of dates (one row per event day), so it is
    broadcast.
    """
    ev = F.broadcast(event_calendar(event_days).withColumnRenamed("day", day))
    return (days.join(ev, day, "left")
            .withColumn("weekday", weekday_of(day))
            .withColumn("day_type", F.when(F.col("is_event") == 1, "event")
                        .when(F.col("weekday") >= 5, "weekend").otherwise("weekday"))
            .drop("is_event"))
