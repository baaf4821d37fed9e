"""The stored user table: accounts with their profiles and wearable records, kept current run by run.

A run takes the signups and changes that came after those of the last run, registers the new accounts, applies the
changes and publishes the result as the table's next version.  Changes for usernames without an account are stored
beside it and applied once the account exists.  The greatest sequence numbers taken are part of the version, so a run
that stops half way is simply repeated: it neither loses nor repeats a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.records import SYNC_RECORD, register_accounts, sync_record, valid_changes
from meterlake.session import materialize
from meterlake.sources.paths import current_version, version_path, write_version

USERS = ("user_id bigint, username string, email string, registered_at timestamp, profile_json string, "
         f"profile_hash string, updated_seq bigint, last_change_seq bigint, records array<struct<{SYNC_RECORD}>>")
WAITING = "username string, kind string, change_seq bigint, body string"
DECISIONS = ["reg_seq", "username", "email", "accepted", "error", "user_id"]


def _part(spark: SparkSession, table: str, name: str, schema: str) -> DataFrame:
    version = current_version(spark, table)
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(os.path.join(version_path(table, version), name))


def stored_users(spark: SparkSession, table: str) -> DataFrame:
    """The current user table; it never holds password hashes."""
    return _part(spark, table, "users", USERS)


def waiting_changes(spark: SparkSession, table: str) -> DataFrame:
    """Changes that wait for an account with their username."""
    return _part(spark, table, "waiting", WAITING)


def apply_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Users with newer profiles and further records.  ``changes`` hold JSON objects, newer than those applied before."""
    is_profile, is_sync = F.col("kind") == "profile", F.col("kind") == "sync"
    per_user = changes.where(is_profile | is_sync).groupBy("username").agg(
        F.max_by(F.when(is_profile, F.struct("body", "change_seq")), F.when(is_profile, F.col("change_seq"))).alias("_profile"),
        F.max("change_seq").alias("_last"),
        F.array_sort(F.collect_list(F.when(is_sync, F.struct("change_seq", sync_record().alias("record"))))).alias("_new"))
    body = F.col("_profile.body")
    return users.join(per_user, "username", "left").select(
        "user_id", "username", "email", "registered_at", F.coalesce(body, "profile_json").alias("profile_json"),
        F.coalesce(F.substring(F.sha2(F.encode(body, "UTF-8"), 256), 1, 16), "profile_hash").alias("profile_hash"),
        F.coalesce("_profile.change_seq", "updated_seq").alias("updated_seq"),
        F.coalesce("_last", "last_change_seq").alias("last_change_seq"),
        F.when(F.col("_new").isNull(), F.col("records"))
        .otherwise(F.concat("records", F.transform("_new", lambda n: n["record"]))).alias("records"))


def refresh_users(spark: SparkSession, table: str, signups: DataFrame, changes: DataFrame) -> DataFrame:
    """Take the rows of ``signups`` and ``changes`` that no earlier run has taken; returns the decision on each new signup.

    Both may hold rows taken before.  Each must be taken in the order of its sequence column: rows that turn up later
    with a smaller number than the greatest one taken are not read.
    """
    taken = _part(spark, table, "taken", "reg_seq bigint, change_seq bigint").first() or (-1, -1)
    signups = signups.where(F.col("reg_seq") > taken[0])
    changes = changes.where(F.col("change_seq") > taken[1])
    users = stored_users(spark, table)
    decisions = materialize(register_accounts(signups, users))
    newest = (decisions.agg(F.max("reg_seq")).first()[0], changes.agg(F.max("change_seq")).first()[0])
    if newest != (None, None):
        added = decisions.where("accepted").select(
            "user_id", "username", "email", "registered_at", "profile_json", F.lit(None).cast("string").alias("profile_hash"),
            *(F.lit(None).cast("long").alias(c) for c in ("updated_seq", "last_change_seq")),
            F.array().cast(f"array<struct<{SYNC_RECORD}>>").alias("records"))
        users = materialize(users.unionByName(added))
        due = materialize(valid_changes(changes).select("username", "kind", "change_seq", "body")
                          .unionByName(waiting_changes(spark, table)))
        write_version(spark, table, {
            "users": apply_changes(users, due),
            "waiting": due.join(users.select("username"), "username", "left_anti").select("username", "kind", "change_seq", "body"),
            "taken": spark.createDataFrame([tuple(max(n or -1, t) for n, t in zip(newest, taken, strict=True))],
                                           "reg_seq bigint, change_seq bigint")})
    return decisions.select(DECISIONS)
