"""Sealing, opening, tamper detection and digests."""

from __future__ import annotations

import base64
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from meterlake.functions import crypto as C
from meterlake.plans import accounts, protection
from meterlake.plans.protection import open_sealed, seal_reports
from meterlake.sources.tables import read_table

KEY = bytes(range(32))  # a fixed key made up for the test


def test_fernet_tokens_follow_the_format(spark):
    df = spark.createDataFrame([("x",), ("y" * 40,), ("Ça dépasse",)], "t string")
    toks = [r[0] for r in df.select(C.fernet_seal("t", KEY)).collect()]
    for tok in toks:
        raw = base64.urlsafe_b64decode(tok)
        assert raw[0] == 0x80
        assert hmac.new(KEY[:16], raw[:-32], hashlib.sha256).digest() == raw[-32:]
        assert "\n" not in tok and "\r" not in tok
    lens = [r[0] for r in df.select(C.fernet_length(F.octet_length("t"))).collect()]
    assert [len(t) for t in toks] == lens


def test_ciphertexts_differ_per_row_even_for_equal_text(spark):
    df = spark.createDataFrame([("same",)] * 20, "t string")
    toks = {r[0] for r in df.select(C.fernet_seal("t", KEY)).collect()}
    assert len(toks) == 20


def test_seal_open_round_trip_and_tamper(spark, sf001):
    reports = read_table(spark, sf001, "anomaly_reports")
    sealed = seal_reports(reports, KEY).checkpoint(eager=True)
    # Tokens deliberately altered for the test: one character changed in every seventh token.
    ch = F.substring("encrypted_details", 40, 1)
    bad = sealed.withColumn("encrypted_details", F.when(F.col("report_id") % 7 == 0, F.overlay(
        "encrypted_details", F.when(ch == "A", F.lit("B")).otherwise(F.lit("A")), 40, 1)).otherwise(F.col("encrypted_details")))
    opened = open_sealed(bad, KEY).join(reports.select("report_id", F.col("reason").alias("r0"),
                                                       F.col("subject_user").alias("u0")), "report_id")
    rows = opened.collect()
    assert all(r["opened"] == (r["report_id"] % 7 != 0) for r in rows)
    assert all(r["reason"] == r["r0"] and r["user_id"] == r["u0"] for r in rows if r["opened"])
    assert open_sealed(bad, KEY, mode="drop").count() == sum(r["opened"] for r in rows)
    with pytest.raises(Exception):
        open_sealed(bad, KEY, mode="fail").collect()
    wrong = open_sealed(sealed, bytes(32))
    assert wrong.where("opened").count() == 0


def test_layered_store_opens_both_layers(spark, sf001):
    st = protection.layered_records(read_table(spark, sf001, "signups"), b"pass-made-up", KEY)
    opened = protection.open_layered(st, KEY, b"pass-made-up").join(
        read_table(spark, sf001, "signups").select(F.col("reg_seq").alias("id"), F.col("profile_json").alias("p0")), "id")
    rows = opened.collect()
    assert rows and all(r["profile_json"] == r["p0"] for r in rows)
    assert all(len(r["ciphertext"]) == r["encrypted_size"] and len(r["inner_text"]) == r["original_size"] for r in rows)
    assert all(base64.b64decode(r["inner_text"])[:8] == b"Salted__" for r in rows)


@pytest.mark.parametrize("algo,fn", [("sha256", hashlib.sha256), ("sha512", hashlib.sha512), ("md5", hashlib.md5),
                                     ("whirlpool", hashlib.sha256)])
def test_fingerprints(spark, sf001, algo, fn):
    got = {r["reg_seq"]: r["email_hash"] for r in protection.fingerprint_columns(spark, sf001, algo).collect()}
    src = read_table(spark, sf001, "signups").select("reg_seq", "email").collect()
    for r in src:
        want = None if r["email"] is None else fn(r["email"].encode("utf-8")).hexdigest()
        assert got[r["reg_seq"]] == want


def test_registration_matches_sequential_rule(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = {r["reg_seq"]: (r["accepted"], r["error"]) for r in accounts.register_users(spark, root).collect()}
    rows = sorted(read_table(spark, root, "signups").collect(), key=lambda r: r["reg_seq"])
    users, emails = set(), set()
    for r in rows:
        if not r["username"] or not r["email"] or not r["password_hash"]:
            want = (False, "Missing fields")
        elif r["username"] in users or r["email"] in emails:
            want = (False, "Username or email exists")
        else:
            users.add(r["username"])
            emails.add(r["email"])
            want = (True, None)
        assert got[r["reg_seq"]] == want


def test_profiles_and_syncs_follow_change_order(spark, sf001):
    prof = {r["user_id"]: r for r in accounts.update_profiles(spark, sf001).collect()}
    for r in prof.values():
        if r["profile_hash"] is not None:
            assert r["profile_hash"] == hashlib.sha256(r["profile_json"].encode("utf-8")).hexdigest()[:16]
    syncs = accounts.sync_wearables(spark, sf001).collect()
    assert all(r["total_records"] == len(r["records"]) for r in syncs)
    assert all(rec["device"] is not None for r in syncs for rec in r["records"])
    directory = accounts.user_directory(spark, sf001)
    assert "password_hash" not in directory.columns
