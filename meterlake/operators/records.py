"""Account records: bulk registration with unique usernames and emails, profile upserts and wearable syncs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.text import with_json_object
from meterlake.session import checkpoint_dir

MISSING = "Missing fields"
TAKEN = "Username or email exists"
SYNC_RECORD = "timestamp string, heart_rate double, steps bigint, calories double, device string"


def _empty(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def first_come_accounts(candidates: DataFrame) -> DataFrame:
    """Greedy first-come acceptance over two unique columns (username, email).

    A row is accepted when no earlier accepted row shares its username or its
    email; rejected rows block nothing.  Each round accepts every undecided row
    that is the earliest undecided row of both its username and its email (the
    sequential rule would accept it too), then drops the undecided rows that
    clash with a newly accepted one.  Rounds repeat until nothing is undecided;
    each round works with grouped minimums and anti joins, and its result is
    checkpointed to keep the lineage short.
    """
    spark = candidates.sparkSession
    checkpoint_dir(spark)
    undecided = candidates.select("reg_seq", "username", "email")
    accepted_parts = []
    while True:  # every round decides at least the earliest undecided row
        fu = undecided.groupBy("username").agg(F.min("reg_seq").alias("_fu"))
        fe = undecided.groupBy("email").agg(F.min("reg_seq").alias("_fe"))
        firsts = (undecided.join(fu, "username").join(fe, "email")
                  .where((F.col("reg_seq") == F.col("_fu")) & (F.col("reg_seq") == F.col("_fe")))
                  .select("reg_seq", "username", "email")).checkpoint(eager=True)
        accepted_parts.append(firsts.select("reg_seq"))
        undecided = (undecided.join(firsts.select("username"), "username", "left_anti")
                     .join(firsts.select("email"), "email", "left_anti")).checkpoint(eager=True)
        if undecided.isEmpty():
            break
    out = accepted_parts[0]
    for p in accepted_parts[1:]:
        out = out.unionByName(p)
    return out


def register_accounts(signups: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """One row per reg_seq: accepted flag, error and user_id (= reg_seq when accepted).

    ``accounts`` are those accepted before; their usernames and emails are taken.
    """
    missing = _empty("username") | _empty("email") | _empty("password_hash")
    s = signups.withColumn("_missing", missing)
    free = s.where(~F.col("_missing"))
    for name in ("username", "email") if accounts is not None else ():
        free = free.join(accounts.select(name), name, "left_anti")
    accepted = first_come_accounts(free).withColumn("_acc", F.lit(True))
    out = s.join(accepted, "reg_seq", "left")
    acc = F.coalesce(F.col("_acc"), F.lit(False))
    return out.select("reg_seq", "username", "email", acc.alias("accepted"),
                      F.when(F.col("_missing"), F.lit(MISSING)).when(~acc, F.lit(TAKEN)).alias("error"),
                      F.when(acc, F.col("reg_seq")).alias("user_id"),
                      "password_hash", "profile_json", "registered_at")


def _object_flag(changes: DataFrame) -> DataFrame:
    return with_json_object(changes, "body", "_fields").withColumn("_object", F.col("_fields").isNotNull()).drop("_fields")


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes whose body is one whole JSON object."""
    return _object_flag(changes).where("_object").drop("_object")


def sync_record(body: str = "body"):
    """A sync's body as a record; 'unknown' stands for a missing device."""
    rec = F.from_json(body, SYNC_RECORD)
    return F.struct(rec["timestamp"].alias("timestamp"), rec["heart_rate"].alias("heart_rate"),
                    rec["steps"].alias("steps"), rec["calories"].alias("calories"),
                    F.coalesce(rec["device"], F.lit("unknown")).alias("device"))


def latest_profiles(accounts: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the newest profile replacement per account; also return the unmatched or invalid changes.

    Changes are reduced to one row per username (map-side partial aggregation)
    before they meet the account table.
    """
    prof = changes.where(F.col("kind") == "profile")
    valid = valid_changes(prof)
    newest = valid.groupBy("username").agg(F.max_by(F.struct("body", "change_seq"), "change_seq").alias("_c"))
    acc = accounts.select("user_id", "username", "profile_json", "email", "registered_at")
    merged = acc.join(newest, "username", "left").select(
        "user_id", "username", "email", "registered_at",
        F.coalesce(F.col("_c.body"), F.col("profile_json")).alias("profile_json"),
        F.substring(F.sha2(F.encode(F.col("_c.body"), "UTF-8"), 256), 1, 16).alias("profile_hash"),
        F.col("_c.change_seq").alias("updated_seq"))
    known = acc.select("username")
    unknown = valid.join(known, "username", "left_anti").withColumn("problem", F.lit("unknown_username"))
    invalid = _object_flag(prof).where("not _object").drop("_object").withColumn("problem", F.lit("invalid_json"))
    return merged, unknown.unionByName(invalid)


def sync_records(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each account's sync records as an array ordered by change_seq, and its length."""
    syncs = valid_changes(changes.where(F.col("kind") == "sync"))
    lists = (syncs.select("username", F.struct(F.col("change_seq").alias("k"), sync_record().alias("r")).alias("e"))
             .groupBy("username").agg(F.array_sort(F.collect_list("e")).alias("_l")))
    out = accounts.select("user_id", "username").join(lists, "username", "left")
    records = F.coalesce(F.transform("_l", lambda e: e["r"]), F.array().cast(f"array<struct<{SYNC_RECORD}>>"))
    return out.select("user_id", "username", records.alias("records")).withColumn("total_records", F.size("records"))
