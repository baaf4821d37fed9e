"""Streaming jobs equal their batch forms across micro-batch splits and a restart."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from meterlake.functions.crypto import session_key
from meterlake.plans import wearables as W
from meterlake.streaming import alerts as SA
from meterlake.streaming import ingest as SI
from meterlake.streaming.common import versions_before
from tests.oracle import assert_same, duck


def _split_events(src_root: str, dst: str, parts: int) -> list[str]:
    """Copy vital_events into ``parts`` files in arrival (seq) order under dst/vital_events.parquet/."""
    folder = os.path.join(dst, "vital_events.parquet")
    os.makedirs(folder)
    con = duckdb.connect()
    n = con.sql(f"SELECT count(*) FROM '{src_root}/vital_events.parquet'").fetchall()[0][0]
    step = -(-n // parts)
    files = []
    for i in range(parts):
        f = os.path.join(folder, f"part-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM '{src_root}/vital_events.parquet' ORDER BY seq LIMIT {step} OFFSET {i * step}) "
                    f"TO '{f}' (FORMAT parquet)")
        files.append(f)
    return files


@pytest.mark.parametrize("parts", [4])
def test_alert_stream_equals_batch_over_batches_and_restart(spark, sf001, scratch, parts):
    files = _split_events(sf001, os.path.join(scratch, "in"), parts)
    root = os.path.join(scratch, "in")
    # Hold back the later files to stop the stream half way, then restart from its checkpoint.
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    for f in files[2:]:
        os.rename(f, os.path.join(held, os.path.basename(f)))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    key = session_key(spark)
    SA.drain(SA.start_alert_stream(spark, root, out, ckpt, key, max_files_per_trigger=1))
    for f in sorted(os.listdir(held)):
        os.rename(os.path.join(held, f), os.path.join(root, "vital_events.parquet", f))
    SA.drain(SA.start_alert_stream(spark, root, out, ckpt, key, max_files_per_trigger=1))
    con = duck(sf001)
    assert_same(SA.stored_readings(spark, out), con, W.VITAL_ALERT_STREAM_SQL)
    notes = SA.stored_notifications(spark, out)
    assert notes.count() == con.sql(f"WITH {W.VITAL_ALERT_STREAM_CTE} SELECT count(*) FROM vas WHERE is_anomaly = 1") \
        .fetchall()[0][0]
    rejects = SA.stored_rejects(spark, out)
    want = con.sql(f"WITH {W.VALID_CTE} SELECT count(*) FROM vr WHERE NOT valid").fetchall()[0][0]
    assert rejects.count() == want
    assert rejects.select("seq").distinct().count() == want


def test_retried_batch_writes_nothing_twice(spark, sf001, scratch):
    root = os.path.join(scratch, "in")
    _split_events(sf001, root, 2)
    out = os.path.join(scratch, "out")
    key = session_key(spark)
    events = spark.read.parquet(os.path.join(root, "vital_events.parquet"))
    SA.process_alert_batch(events, 0, out, key)
    SA.process_alert_batch(events, 0, out, key)  # the same batch retried after a failure
    con = duck(sf001)
    assert_same(SA.stored_readings(spark, out), con, W.VITAL_ALERT_STREAM_SQL)


def test_live_tail_and_counters_over_batches(spark, sf001, scratch):
    root = os.path.join(scratch, "in")
    _split_events(sf001, root, 3)
    con = duck(sf001)
    assert_same(SA.live_tail(spark, root, out_dir=os.path.join(scratch, "tail"), max_files_per_trigger=1), con,
                W.LIVE_TAIL_SQL)
    assert_same(SA.live_counters(spark, root, out_dir=os.path.join(scratch, "counters")), con, W.LIVE_COUNTERS_SQL)


def test_sealed_ingest_keeps_first_delivery_once(spark, scratch):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    root = os.path.join(scratch, "in")
    _split_events(odd, root, 3)
    out = os.path.join(scratch, "sealed")
    key = session_key(spark)
    SA.drain(SI.start_sealed_ingest(spark, root, out, os.path.join(scratch, "ck"), key, max_files_per_trigger=1))
    stored = SI.stored_sealed(spark, out)
    opened = SI.open_sealed_vitals(stored, key)
    con = duck(odd)
    want = con.sql("""SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn
                      FROM vital_events) WHERE rn = 1 AND json_valid(payload) AND json_type(payload) = 'OBJECT'""")
    n = want.fetchall()[0][0]
    assert stored.count() == n and stored.select("id").distinct().count() == n
    assert opened.where("measures IS NULL").count() == 0


def test_a_batch_reads_only_the_dates_it_touches(spark, scratch):
    # Made-up readings of three dates.  The stored files of a date that the second batch does not touch are unreadable.
    events = lambda *rows: spark.createDataFrame(
        [(seq, ts, ts, "rest", f'{{"user_id": "u", "bpm": {bpm}}}') for seq, ts, bpm in rows],
        "seq long, ts string, received_at string, source string, payload string").withColumns(
        {c: F.col(c).cast("timestamp") for c in ("ts", "received_at")})
    key, out, sealed = bytes(32), os.path.join(scratch, "alerts"), os.path.join(scratch, "sealed")
    first = events((1, "2025-01-05 12:00:00", 70), (2, "2025-01-06 23:59:50", 70), (3, "2025-01-08 12:00:00", 70))
    second = events((2, "2025-01-06 23:59:50", 70), (4, "2025-01-07 00:00:05", 120))
    SA.process_alert_batch(first, 0, out, key)
    SI.process_sealed_batch(first, 0, sealed, key)
    for folder in (os.path.join(out, "readings"), sealed):
        for day in ("2025-01-05", "2025-01-08"):
            for file in glob.glob(os.path.join(folder, "batch_id=0", f"day={day}", "*.parquet")):
                with open(file, "wb") as f:
                    f.write(b"unreadable")
    SA.process_alert_batch(second, 1, out, key)
    SI.process_sealed_batch(second, 1, sealed, key)
    log = spark.read.schema(SA.READING_LOG).parquet(os.path.join(out, "readings", "batch_id=1")).collect()
    assert [(r.seq, r.reasons[-1]) for r in log] == [(4, "Sudden BPM jump: 50.0 within 15s")]  # across midnight
    assert [r.id for r in spark.read.schema(SI.SEALED_SCHEMA).parquet(os.path.join(sealed, "batch_id=1")).collect()] == [4]


def test_first_batch_is_not_joined_with_stored_readings(spark, sf001, scratch):
    none = versions_before(spark, os.path.join(scratch, "readings"), 0, SA.READING_LOG, [])
    events = spark.read.parquet(os.path.join(sf001, "vital_events.parquet"))
    plan = events.join(none.select("seq"), "seq", "left_anti")._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_late_reading_changes_the_stored_verdict_after_it(spark, scratch):
    """Made-up events: the second batch brings a reading between two stored ones, so only the later one gets a jump."""
    def event(seq: int, second: int, bpm: int) -> tuple:
        at = dt.datetime(2025, 3, 1, 23, 59, 30) + dt.timedelta(seconds=second)
        return seq, at, at, "rest", json.dumps({"user_id": "ada", "bpm": bpm})

    columns = "seq long, ts timestamp, received_at timestamp, source string, payload string"
    key = session_key(spark)
    for batch, events in enumerate([[event(1, 0, 70), event(2, 40, 75), event(3, 300, 120)], [event(4, 35, 115), event(1, 0, 70)]]):
        SA.process_alert_batch(spark.createDataFrame(events, columns), batch, scratch, key)
    log = spark.read.parquet(os.path.join(scratch, "readings")).where("batch_id = 1")
    assert sorted(map(tuple, log.select("seq", "is_new", "is_anomaly", "prev_is_anomaly", "prev_critical").collect())) == [
        (2, 0, 1, 0, 0), (4, 1, 1, 0, 0)]
    assert sorted((r.seq, r.is_anomaly) for r in SA.stored_readings(spark, scratch).collect()) == [(1, 0), (2, 1), (3, 1), (4, 1)]


def test_newest_tail_of_each_user_comes_from_one_scan(spark, scratch):
    """Made-up tails: a user with two versions, one with a single one."""
    rows = [("ada", 1, 1, 10), ("ada", 2, 1, 10), ("ada", 2, 2, 11), ("bob", 1, 1, 12)]
    tails = spark.createDataFrame(rows, "user_id string, version long, pos int, seq long")
    tails.select("*", F.lit(None).cast("timestamp").alias("ts"), F.lit(70.0).alias("bpm")).write.parquet(os.path.join(scratch, "tail"))
    found = SA.current_tails(spark, os.path.join(scratch, "tail"))
    assert sorted((r.user_id, r.pos, r.seq) for r in found.collect()) == [("ada", 1, 10), ("ada", 2, 11), ("bob", 1, 12)]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
