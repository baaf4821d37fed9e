"""Account jobs: registration, profile upserts, wearable syncs and the user directory, all through the stored user table.

Jobs without a ``table`` fill a new one; a scheduler passes the same folder every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import records as R
from meterlake.operators.user_table import refresh_users, stored_users
from meterlake.sources.paths import new_folder
from meterlake.sources.tables import read_table


def _refreshed(spark: SparkSession, root: str, table: str | None, kind: str | None = None) -> DataFrame:
    """The user table after taking all new signups, and the new changes (of one ``kind``)."""
    table, changes = table or new_folder(spark, "users"), read_table(spark, root, "account_changes")
    refresh_users(spark, table, read_table(spark, root, "signups"), changes.where(F.col("kind") == kind) if kind else changes)
    return stored_users(spark, table)


def register_users(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bulk registration into the user table: empty fields and taken usernames or emails are rejected, first arrival wins."""
    changes = read_table(spark, root, "account_changes").where("false")
    return refresh_users(spark, table or new_folder(spark, "users"), read_table(spark, root, "signups"), changes)


def update_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Newest profile replacement per account with a 16-hex-digit content hash, merged into the user table."""
    return _refreshed(spark, root, None, "profile").select("user_id", "username", "profile_json", "profile_hash", "updated_seq")


def profile_change_problems(spark: SparkSession, root: str) -> DataFrame:
    """Profile changes for unknown usernames or with invalid JSON."""
    changes = read_table(spark, root, "account_changes")
    accounts = R.register_accounts(read_table(spark, root, "signups")).where("accepted")
    _, problems = R.latest_profiles(accounts, changes)
    return problems.select(*changes.columns, "problem")


def sync_wearables(spark: SparkSession, root: str) -> DataFrame:
    """Each account's wearable sync records in change order, with their count, merged into the user table."""
    return _refreshed(spark, root, None, "sync").select("user_id", "username", "records", F.size("records").alias("total_records"))


def account_refresh(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Bring the user table up to date with new signups, profile changes and wearable syncs, and list it."""
    return _refreshed(spark, root, table).select(
        "user_id", "username", "email", "registered_at", "profile_json", "profile_hash",
        F.size("records").alias("total_records"), "last_change_seq")


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """Accounts without password hashes, with current profile, display name and record count."""
    return _refreshed(spark, root, None).select(
        "user_id", "username", "email", "registered_at", "profile_json",
        F.get_json_object("profile_json", "$.display_name").alias("display_name"), F.size("records").alias("total_records"))


# DuckDB statement of first-come registration: a recursive walk in reg_seq order carrying the taken
# usernames and emails (sequential by nature, so only for checking modest tables).
REGISTRATION_CTE = """s AS (
  SELECT reg_seq, username, email, password_hash, profile_json, registered_at,
    row_number() OVER (ORDER BY reg_seq) AS i,
    (username IS NULL OR username = '' OR email IS NULL OR email = '' OR password_hash IS NULL
     OR password_hash = '') AS missing
  FROM signups),
r(i, users, emails, acc) AS (
  SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[], false
  UNION ALL
  SELECT s.i,
    CASE WHEN NOT s.missing AND NOT list_contains(r.users, s.username) AND NOT list_contains(r.emails, s.email)
         THEN list_append(r.users, s.username) ELSE r.users END,
    CASE WHEN NOT s.missing AND NOT list_contains(r.users, s.username) AND NOT list_contains(r.emails, s.email)
         THEN list_append(r.emails, s.email) ELSE r.emails END,
    NOT s.missing AND NOT list_contains(r.users, s.username) AND NOT list_contains(r.emails, s.email)
  FROM r JOIN s ON s.i = r.i + 1),
reg AS (SELECT s.reg_seq, s.username, s.email, r.acc AS accepted,
  CASE WHEN s.missing THEN 'Missing fields' WHEN NOT r.acc THEN 'Username or email exists' END AS error,
  CASE WHEN r.acc THEN s.reg_seq END AS user_id, s.profile_json, s.registered_at FROM s JOIN r USING (i)),
acc AS (SELECT * FROM reg WHERE accepted)"""

REGISTER_USERS_SQL = f"""WITH RECURSIVE {REGISTRATION_CTE}
SELECT reg_seq, username, email, accepted, error, user_id FROM reg"""

PROFILES_CTE = f"""{REGISTRATION_CTE},
pc AS (SELECT * FROM account_changes WHERE kind = 'profile'
       AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'),
nw AS (SELECT username, arg_max(body, change_seq) AS body, max(change_seq) AS seq FROM pc GROUP BY username),
up AS (SELECT acc.user_id, acc.username, acc.email, acc.registered_at, coalesce(nw.body, acc.profile_json) AS profile_json,
  substr(sha256(nw.body), 1, 16) AS profile_hash, nw.seq AS updated_seq FROM acc LEFT JOIN nw USING (username))"""

UPDATE_PROFILES_SQL = f"""WITH RECURSIVE {PROFILES_CTE}
SELECT user_id, username, profile_json, profile_hash, updated_seq FROM up"""

PROFILE_CHANGE_PROBLEMS_SQL = f"""WITH RECURSIVE {PROFILES_CTE}
SELECT *, 'unknown_username' AS problem FROM pc
WHERE NOT EXISTS (SELECT 1 FROM acc WHERE acc.username = pc.username)
UNION ALL
SELECT *, 'invalid_json' AS problem FROM account_changes
WHERE kind = 'profile' AND NOT coalesce((CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT', false)"""

_NUM = "('DOUBLE', 'BIGINT', 'UBIGINT')"
SYNC_CTE = f"""sc AS (SELECT username, change_seq, body FROM account_changes WHERE kind = 'sync'
       AND (CASE WHEN json_valid(body) THEN json_type(body) END) = 'OBJECT'),
rec AS (SELECT username, list({{'timestamp': CASE WHEN json_type(body, '$.timestamp') NOT IN ('NULL', 'OBJECT', 'ARRAY')
                                               THEN body->>'$.timestamp' END,
  'heart_rate': CASE WHEN json_type(body, '$.heart_rate') IN {_NUM} THEN (body->'$.heart_rate')::DOUBLE END,
  'steps': CASE WHEN json_type(body, '$.steps') IN ('BIGINT', 'UBIGINT') THEN (body->'$.steps')::BIGINT END,
  'calories': CASE WHEN json_type(body, '$.calories') IN {_NUM} THEN (body->'$.calories')::DOUBLE END,
  'device': coalesce(CASE WHEN json_type(body, '$.device') NOT IN ('NULL', 'OBJECT', 'ARRAY')
                          THEN body->>'$.device' END, 'unknown')}} ORDER BY change_seq) AS records
        FROM sc GROUP BY username),
sy AS (SELECT acc.user_id, acc.username, coalesce(rec.records, []) AS records,
  len(coalesce(rec.records, []))::INT AS total_records FROM acc LEFT JOIN rec USING (username))"""

SYNC_WEARABLES_SQL = f"""WITH RECURSIVE {REGISTRATION_CTE}, {SYNC_CTE}
SELECT user_id, username, records, total_records FROM sy"""

USER_DIRECTORY_SQL = f"""WITH RECURSIVE {PROFILES_CTE}, {SYNC_CTE}
SELECT up.user_id, up.username, up.email, up.registered_at, up.profile_json,
  up.profile_json->>'$.display_name' AS display_name, sy.total_records FROM up JOIN sy USING (user_id)"""


ACCOUNT_REFRESH_SQL = f"""WITH RECURSIVE {PROFILES_CTE}, {SYNC_CTE},
lc AS (SELECT username, max(change_seq) AS seq FROM (SELECT username, change_seq FROM pc UNION ALL
       SELECT username, change_seq FROM sc) GROUP BY username)
SELECT up.user_id, up.username, up.email, up.registered_at, up.profile_json, up.profile_hash, sy.total_records,
  lc.seq AS last_change_seq FROM up JOIN sy USING (user_id) LEFT JOIN lc ON lc.username = up.username"""
