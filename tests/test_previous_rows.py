"""The previous row of a series when only near ones matter: right across midnight, and found in one pass."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterlake.operators.alerts import alert_verdicts
from meterlake.operators.ranking import previous_in_series

#: Made-up readings: user, time, number, pulse. Some have no time or user, one comes twice.
READINGS = [("ada", "2025-03-01 23:59:50", 1, 70.0), ("ada", "2025-03-02 00:00:20", 2, 120.0), ("ada", "2025-03-02 00:00:20", 3, 60.0),
            ("ada", "2025-03-04 00:00:00", 4, 140.0), ("bob", "2025-03-01 23:59:29", 5, 70.0), ("bob", "2025-03-02 00:00:00", 6, 120.0),
            ("bob", None, 7, 60.0), ("bob", None, 8, 120.0), (None, "2025-03-01 12:00:00", 9, 70.0), (None, "2025-03-01 12:00:05", 10, 120.0),
            ("cy", "2025-03-01 10:00:00", 11, 70.0), ("cy", "2025-03-01 10:00:00", 11, 70.0), ("cy", "2025-03-01 10:00:30", 12, 105.0)]


@pytest.fixture
def readings(spark):
    rows = spark.createDataFrame(READINGS, "user_id string, ts string, seq long, bpm double")
    empty = F.lit(None).cast("double")
    return rows.select("user_id", F.to_timestamp("ts").alias("ts"), "seq", "bpm", F.lit("watch").alias("device"),
                       empty.alias("spo2"), empty.alias("temp_c"), F.lit("rest").alias("source"))


@pytest.mark.parametrize("seconds", [0, 30, 31, 86_400, 300_000])
def test_near_previous_rows_are_those_of_the_whole_series(readings, seconds):
    def found(**near):
        before = previous_in_series(readings, ["user_id"], ["ts", "seq"], {"ts": "before", "seq": "number"}, **near)
        apart = F.unix_seconds("ts") - F.unix_seconds("before")
        return sorted(map(str, before.select("user_id", "ts", "seq", F.when(apart <= seconds, F.col("number"))).collect()))

    assert found(within=seconds) == found()


def test_jumps_are_found_across_midnight_in_one_pass(readings):
    verdicts = alert_verdicts(readings)
    jumps = verdicts.where(F.exists("reasons", lambda r: r.startswith("Sudden"))).select("seq")
    assert sorted(r.seq for r in jumps.collect()) == [2, 3, 10, 12]
    assert verdicts._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1


def test_no_readings_give_no_verdicts(readings):
    assert alert_verdicts(readings.where("seq < 0")).count() == 0
