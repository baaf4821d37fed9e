"""Boundary cases of the rules, on small hand-built rows (odd rows included)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from meterlake.functions import crypto as C
from meterlake.operators import alerts as A
from meterlake.operators import profiles as P
from meterlake.operators import series as S
from meterlake.operators.outliers import classification_metrics
from meterlake.operators.records import register_accounts
from meterlake.operators.access import validate_reports
from meterlake.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 1, 6, 8, 0, 0, tzinfo=dt.timezone.utc)


def _valid(spark, rows):
    return spark.createDataFrame(rows, "seq long, ts timestamp, user_id string, device string, bpm double, "
                                       "spo2 double, temp_c double, source string")


def _rule(spark, bpm, spo2=None, temp=None):
    f = lambda x: None if x is None else float(x)
    df = A.apply_vital_rules(_valid(spark, [(1, T0, "u", "d", f(bpm), f(spo2), f(temp), "rest")]))
    r = df.first()
    return r["severity"], r["reasons"]


@pytest.mark.parametrize("bpm,sev", [(45, "warning"), (45.1, "info"), (109.9, "info"), (110, "warning"),
                                     (129.9, "warning"), (130, "critical")])
def test_bpm_thresholds(spark, bpm, sev):
    assert _rule(spark, bpm)[0] == sev


@pytest.mark.parametrize("spo2,sev", [(92, "info"), (91.9, "warning"), (None, "info")])
def test_spo2_threshold(spark, spo2, sev):
    assert _rule(spark, 70, spo2=spo2)[0] == sev


@pytest.mark.parametrize("temp,sev", [(37.9, "info"), (38.0, "warning")])
def test_temperature_threshold(spark, temp, sev):
    assert _rule(spark, 70, temp=temp)[0] == sev


def test_reasons_keep_rule_order(spark):
    sev, reasons = _rule(spark, 135, 90, 38.4)
    assert sev == "critical"
    assert reasons == ["Critical BPM: 135.0 >= 130", "Low SpO2: 90.0% < 92%", "High temperature: 38.4C >= 38.0C"]


def _jumps(spark, rows):
    v = _valid(spark, [(i + 1, T0 + dt.timedelta(seconds=s), "u", "d", float(b), None, None, "rest")
                       for i, (s, b) in enumerate(rows)])
    return [(r["seq"], r["reasons"]) for r in A.alert_verdicts(v).orderBy("seq").collect()]


def test_jump_within_window(spark):
    assert _jumps(spark, [(0, 70), (30, 105)])[1][1] == ["Sudden BPM jump: 35.0 within 30s"]
    assert _jumps(spark, [(0, 70), (30.5, 105)])[1][1] == []


def test_jump_drop_counts_and_only_neighbours(spark):
    assert _jumps(spark, [(0, 105), (5, 70)])[1][1] == ["Sudden BPM jump: 35.0 within 5s"]
    assert all(r == [] for _, r in _jumps(spark, [(0, 60), (5, 80), (10, 100)]))


def test_jump_across_midnight_uses_previous_day(spark):
    base = dt.datetime(2025, 1, 6, 23, 59, 50, tzinfo=dt.timezone.utc)
    v = _valid(spark, [(1, base, "u", "d", 70.0, None, None, "rest"),
                       (2, base + dt.timedelta(seconds=20), "u", "d", 110.0, None, None, "rest")])
    out = A.alert_verdicts(v).orderBy("seq").collect()
    assert "Sudden BPM jump: 40.0 within 20s" in out[1]["reasons"]


def _events(spark, payloads):
    rows = [(i + 1, T0, T0, "rest", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, SCHEMAS["vital_events"])


def test_payload_validation(spark):
    # Payloads made up for the test: a missing field, bad numbers, a quoted number and non-objects.
    payloads = [json.dumps({"user_id": "a"}), json.dumps({"bpm": "abc"}), json.dumps({"bpm": "72"}),
                json.dumps({"bpm": True}), json.dumps({"bpm": "NaN"}), json.dumps({"bpm": "72bpm"}),
                json.dumps({"bpm": 70, "spo2": "x"}), "[1, 2]", "ping", json.dumps({"bpm": " 80 ", "user_id": None})]
    out = {r["seq"]: r for r in A.validate_payloads(_events(spark, payloads)).collect()}
    assert out[1]["error"] == "Missing required field: bpm"
    assert out[2]["error"] == "Invalid numeric value for bpm"
    assert out[3]["valid"] and out[3]["bpm"] == 72.0 and out[3]["user_id"] == "anonymous"
    assert out[4]["error"] == out[5]["error"] == out[6]["error"] == "Invalid numeric value for bpm"
    assert out[7]["error"] == "Invalid numeric value for spo2"
    assert out[8]["error"] == out[9]["error"] == "Payload must be a JSON object"
    assert out[10]["valid"] and out[10]["bpm"] == 80.0 and out[10]["user_id"] == "anonymous"


def test_report_validation(spark):
    rows = [(1, " HIGH ", "open"), (2, "urgent", "open"), (3, None, None), (4, "low", "closed"), (5, "\tlow\n", "Resolved ")]
    df = spark.createDataFrame([(i, T0, "x", " src ", s, st, None, None, None, None) for i, s, st in rows],
                               SCHEMAS["anomaly_reports"])
    out = {r["report_id"]: r for r in validate_reports(df).collect()}
    assert out[1]["severity"] == "high" and out[1]["accepted"]
    assert out[2]["error"] == "Invalid severity"
    assert out[3]["severity"] == "medium" and out[3]["status"] == "open" and out[3]["reason"] == "Model flagged abnormal trend."
    assert out[4]["error"] == "Invalid status"
    assert out[5]["severity"] == "low" and out[5]["status"] == "resolved" and out[5]["source"] == "src"


def test_lunch_surge_baselines(spark):
    rows = [(1, dt.datetime(2025, 1, 6, 12), 30.0), (1, dt.datetime(2025, 1, 6, 9), 10.0),
            (1, dt.datetime(2025, 1, 11, 12), 50.0)]
    df = spark.createDataFrame(rows, "meter_id long, ts timestamp_ntz, energy_kwh double")
    assert P.lunch_surge(df).first()["surge"] == 20.0
    assert P.lunch_surge(df, baseline="all").first()["surge"] == 0.0


def test_sequence_windows_and_split_counts(spark):
    rows = [(1, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), float(i)) for i in range(720)]
    df = spark.createDataFrame(rows, "meter_id long, hour_ts timestamp_ntz, energy_kwh double")
    s = S.chronological_split(S.sequence_windows(df, 12), 0.8)
    got = {r["split"]: r["count"] for r in s.groupBy("split").count().collect()}
    assert got == {"train": 566, "test": 142}
    first = s.orderBy("sample_no").first()
    assert first["features"] == [float(i) for i in range(12)] and first["target"] == 12.0


def test_exp_smoothing_seed(spark):
    rows = [(1, dt.datetime(2025, 1, 1, h), v) for h, v in enumerate([10.0, 2.0, 4.0])]
    df = spark.createDataFrame(rows, "meter_id long, hour_ts timestamp_ntz, energy_kwh double")
    out = [r["smoothed_kwh"] for r in S.exp_smoothing(df, 0.3, seed=1.0).orderBy("hour_ts").collect()]
    assert out == pytest.approx([1.0, 1.3, 2.11])


def test_exp_smoothing_long_series_matches_recursion(spark):
    vals = [float((i * 37) % 11) if i % 17 else None for i in range(600)]
    rows = [(1, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "meter_id long, hour_ts timestamp_ntz, energy_kwh double")
    got = [r["smoothed_kwh"] for r in S.exp_smoothing(df, 0.3, seed=5.0).orderBy("hour_ts").collect()]
    s, want = 5.0, []
    for i, v in enumerate(vals):
        if i > 0 and v is not None:
            s = 0.3 * v + 0.7 * s
        want.append(s)
    assert got == pytest.approx(want, rel=1e-12)


def test_registration_first_arrival_wins(spark):
    # Accounts made up for the test; "h" stands in for a password hash.
    rows = [(1, "a", "x", "h"), (2, "a", "y", "h"), (3, "b", "y", "h"), (4, "", "z", "h"), (5, " ", "w", "h"),
            (6, "c", "x", None)]
    df = spark.createDataFrame([(i, u, e, p, None, T0) for i, u, e, p in rows], SCHEMAS["signups"])
    out = {r["reg_seq"]: (r["accepted"], r["error"]) for r in register_accounts(df).collect()}
    assert out[1] == (True, None) and out[3] == (True, None)
    assert out[2] == (False, "Username or email exists")
    assert out[4] == (False, "Missing fields") and out[6] == (False, "Missing fields")
    assert out[5] == (True, None)  # blank spaces are not empty


def test_metrics_zero_denominators(spark):
    df = spark.createDataFrame([(1, 0), (0, 0)], "actual int, predicted int")
    r = classification_metrics(df, "actual", "predicted").first()
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.0, 0.0, 0.0, 0.5)


def test_aes_token_lengths_and_round_trip(spark):
    key = bytes(range(32))
    df = spark.createDataFrame([("a" * 15,), ("b" * 16,), ("Ça dépasse ✓",), (None,)], "t string")
    out = df.select("t", C.aes_seal("t", key).alias("tok")).select(
        "t", F.length("tok").alias("n"), C.aes_open("tok", key).alias("back")).collect()
    assert [r["n"] for r in out[:2]] == [44, 64]
    assert all(r["back"] == r["t"] for r in out)


def test_rolling_stats_matches_sliding_frame(spark):
    from pyspark.sql import Window
    vals = [None, 3.0, 3.0, None, 5.0] + [float((i * 7919) % 23) if i % 13 else None for i in range(400)] + [2.0] * 200
    rows = [(1, dt.datetime(2025, 1, 1) + dt.timedelta(hours=i), v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "meter_id long, hour_ts timestamp_ntz, energy_kwh double")
    for n in (1, 5, 24, 168):
        got = S.rolling_stats(df, n).orderBy("hour_ts").collect()
        w = Window.partitionBy("meter_id").orderBy("hour_ts").rowsBetween(-n, -1)
        v = F.col("energy_kwh")
        want = df.select("hour_ts", F.avg(v).over(w).alias("a"), F.stddev_samp(v).over(w).alias("s"),
                         F.min(v).over(w).alias("lo"), F.max(v).over(w).alias("hi")).orderBy("hour_ts").collect()
        for g, x in zip(got, want):
            assert g["roll_min"] == x["lo"] and g["roll_max"] == x["hi"]
            for a, b in ((g["roll_mean"], x["a"]), (g["roll_std"], x["s"])):
                assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-12)


class _StubSession:
    """A stand-in with just the session parts the checkpoint lookup reads (made up for the test)."""

    def __init__(self, master: str, conf: dict):
        self.conf = self
        self._conf = conf
        self.sparkContext = self
        self.master = master
        self.set_dirs = []

    def get(self, key, default=None):
        return self._conf.get(key, default)

    def set(self, key, value):
        self._conf[key] = value

    def setCheckpointDir(self, d):
        self.set_dirs.append(d)


def test_cluster_session_needs_a_shared_checkpoint_folder():
    from meterlake.session import checkpoint_dir
    with pytest.raises(ValueError):
        checkpoint_dir(_StubSession("yarn", {}))
    shared = _StubSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_dir(shared) == "hdfs:///shared/ckpt"
    assert shared.set_dirs == ["hdfs:///shared/ckpt"]


def test_local_session_gets_its_own_checkpoint_folder():
    from meterlake.session import checkpoint_dir
    s = _StubSession("local[2]", {})
    d = checkpoint_dir(s)
    assert os.path.isdir(d) and s.get("spark.checkpoint.dir") == d
