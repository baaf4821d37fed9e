"""Stores that outlast a session: sealed reports, audit trails, rotated keys, and the files that jobs write."""

import os

import pytest
from pyspark.sql import functions as F

from meterlake.operators.sealed_log import append_sealed, open_log
from meterlake.plans import protection
from meterlake.sources.tables import read_table

KEY, OTHER = bytes(range(32)), bytes(32)


def test_sealed_log_opens_in_a_later_session(spark, scratch):
    rows = spark.createDataFrame([(1, "ä"), (2, None)], "id int, payload string")
    append_sealed(rows, scratch, KEY)
    later = spark.newSession()
    append_sealed(later.createDataFrame([(2, "again"), (3, "new")], "id int, payload string"), scratch, KEY, once=("id",))
    assert sorted((r.id, r.payload) for r in open_log(later, scratch, KEY).collect()) == [(1, "ä"), (2, None), (3, "new")]
    with pytest.raises(ValueError):
        open_log(spark, scratch, OTHER)


def test_rotation_repeats_without_losing_a_report(spark, scratch, sf0001):
    reports = read_table(spark, sf0001, "anomaly_reports")
    odd = F.when(F.col("report_id") % 7 == 0, "no token").otherwise(F.col("encrypted_details"))
    protection.store_sealed(protection.seal_reports(reports, OTHER).withColumn("encrypted_details", odd), scratch)
    first = protection.rotate_keys(spark, scratch, OTHER, KEY).collect()
    again = protection.rotate_keys(spark, scratch, OTHER, KEY)
    assert sorted(map(str, again.collect())) == sorted(map(str, first))
    wanted = {r.report_id: (r.reason, r.subject_user) if r.report_id % 7 else (None, None) for r in reports.collect()}
    opened = protection.open_sealed(again, KEY).collect()
    assert {r.report_id: (r.reason, r.user_id) for r in opened} == wanted
    assert all(r.opened == r.rotated == (r.report_id % 7 != 0) for r in opened)
    assert protection.open_sealed(again, OTHER).where("opened").isEmpty()
