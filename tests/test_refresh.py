"""Incremental loading and the scheduled refresh: merges keep first arrivals, reruns write nothing twice."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meterlake.operators.loading import merge_readings, release_readings, stored_readings, stored_rejects
from meterlake.plans import refresh
from meterlake.plans.meter_kpis import LOAD_METER_READINGS_SQL, QUARANTINED_READINGS_SQL
from meterlake.sources.tables import read_table
from tests.oracle import assert_same, duck


def test_incremental_merge_equals_one_load(spark, sf001, scratch):
    raw = read_table(spark, sf001, "meter_readings")
    meters = read_table(spark, sf001, "meters")
    # Arrivals in two runs: the later run also brings corrections of readings stored by the first.
    cut = raw.approxQuantile("reading_id", [0.6], 0.0)[0]
    first, second = raw.where(F.col("reading_id") <= cut), raw.where(F.col("reading_id") > cut)
    table = os.path.join(scratch, "clean")
    merge_readings(spark, first, meters, table)
    merge_readings(spark, second, meters, table)
    merge_readings(spark, second, meters, table)  # the second run repeated after a failure
    assert_same(stored_readings(spark, table), duck(sf001), LOAD_METER_READINGS_SQL)
    assert_same(stored_rejects(spark, table).drop("reading_date").select(*raw.columns, "reason"), duck(sf001),
                QUARANTINED_READINGS_SQL)


def test_later_runs_never_revive_rejected_readings(spark, scratch):
    """Made-up readings: a negative first arrival is corrected later, and a late row displaces the only stored one."""
    columns = ("reading_id long, meter_id long, ts timestamp_ntz, energy_kwh double, occupancy int, outdoor_temp_c double, "
               "weather int, solar_kwh double, ingested_at timestamp")
    noon, later = dt.datetime(2025, 1, 6, 12), dt.datetime(2025, 1, 7, 12)
    row = lambda number, ts, energy: (number, 1, ts, energy, None, None, None, None, ts)
    runs = [[row(1, noon, -1.0), row(9, later, 5.0)], [row(2, noon, 3.0), row(8, later, -2.0)]]
    meters = spark.createDataFrame([(1,)], "meter_id long")
    table = os.path.join(scratch, "readings")
    for rows in runs:
        merge_readings(spark, spark.createDataFrame(rows, columns), meters, table)
    assert stored_readings(spark, table).isEmpty()
    assert sorted(r.reading_id for r in stored_rejects(spark, table).collect()) == [1, 8]


def test_refresh_counts_and_rerun(spark, sf001, scratch):
    out = os.path.join(scratch, "dash")
    first = {r["table_name"]: r["rows_written"] for r in refresh.dashboard_refresh(spark, sf001, out, "r1").collect()}
    assert_same(refresh.dashboard_refresh(spark, sf001, out, "r1"), duck(sf001), refresh.DASHBOARD_REFRESH_SQL)
    assert refresh.read_latest(spark, out, "hourly_profile").count() == first["hourly_profile"]


def test_released_readings_leave_the_table_of_a_single_load(spark, sf001, scratch):
    raw, meters = read_table(spark, sf001, "meter_readings"), read_table(spark, sf001, "meters")
    released, single = os.path.join(scratch, "released"), os.path.join(scratch, "single")
    merge_readings(spark, raw, meters.where("meter_id % 10 <> 0"), released)
    merge_readings(spark, raw, meters, single)
    before = stored_rejects(spark, released).where("reason = 'unknown_meter'").count()
    found = release_readings(spark, meters, released).collect()
    assert sum(r["released"] + r["negative"] + r["waiting"] for r in found) == before
    assert any(r["released"] for r in found) and any(r["waiting"] and not r["registered"] for r in found)
    again = release_readings(spark, meters, released).collect()  # the run repeated
    assert all(r["released"] == r["negative"] == 0 for r in again)
    for stored in (stored_readings, stored_rejects):
        rows = stored(spark, released)
        assert rows.count() == stored(spark, single).count()
        assert rows.exceptAll(stored(spark, single)).isEmpty()


def test_tables_cover_readings_of_earlier_runs(spark, sf0001, scratch):
    """The second run finds only new arrivals; its tables also cover what the first run loaded."""
    raw, out = read_table(spark, sf0001, "meter_readings"), os.path.join(scratch, "dash")
    cut = raw.approxQuantile("reading_id", [0.6], 0.0)[0]
    for run, arrived in (("r1", F.col("reading_id") <= cut), ("r2", F.col("reading_id") > cut)):
        root = os.path.join(scratch, run)
        raw.where(arrived).write.parquet(os.path.join(root, "meter_readings.parquet"))
        for name in ("meters", "event_days"):
            read_table(spark, sf0001, name).write.parquet(os.path.join(root, f"{name}.parquet"))
        refresh.dashboard_refresh(spark, root, out, run)
    covered = refresh.read_latest(spark, out, "daily_totals").agg(F.sum("readings")).first()[0]
    assert covered == raw.select("meter_id", "ts").distinct().count()
