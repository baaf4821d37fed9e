"""Table protection jobs: seal and open report details, AES columns, digests, layered store, integrity report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import crypto as C
from meterlake.functions.numeric import round_half_up
from meterlake.sources.paths import current_version, version_path, write_version
from meterlake.sources.tables import read_table

PASSPHRASE_CONF = "spark.meterlake.passphrase"  # client-side passphrase of the layered store


def session_passphrase(spark: SparkSession) -> bytes:
    p = spark.conf.get(PASSPHRASE_CONF, None)
    if not p:
        p = os.urandom(16).hex()
        spark.conf.set(PASSPHRASE_CONF, p)
    return p.encode("utf-8")


def details_json(reason: Column, user_id: Column) -> Column:
    """Compact JSON {"reason": ..., "user_id": ...} with nulls kept."""
    return F.to_json(F.struct(reason.alias("reason"), user_id.alias("user_id")), {"ignoreNullFields": "false"})


DETAILS_SCHEMA = "reason string, user_id string"


def seal_reports(reports: DataFrame, key: bytes) -> DataFrame:
    """Routing columns in clear; reason and subject user sealed into one Fernet token."""
    tok = C.fernet_seal(details_json(F.col("reason"), F.col("subject_user")), key)
    return reports.select("report_id", "source", "severity", "status", tok.alias("encrypted_details"))


def seal_table(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Seal the sensitive fields of filed reports into one authenticated encrypted column."""
    key = key or C.session_key(spark)
    s = seal_reports(read_table(spark, root, "anomaly_reports"), key)
    return s.withColumn("token_chars", F.length("encrypted_details"))


def open_sealed(sealed: DataFrame, key: bytes, mode: str = "flag", token: str = "encrypted_details",
                schema: str = DETAILS_SCHEMA) -> DataFrame:
    """Verify and open tokens, flattening the JSON fields.

    mode 'flag' keeps failed rows with opened false; 'drop' omits them; 'fail'
    stops the job at the first token that does not verify.
    """
    plain = C.fernet_open(token, key)
    out = sealed.withColumn("_plain", plain).withColumn("opened", F.col("_plain").isNotNull())
    if mode == "drop":
        out = out.where("opened")
    elif mode == "fail":
        out = out.withColumn("opened", F.when(F.col("opened"), F.lit(True))
                             .otherwise(F.raise_error(F.concat(F.lit("token failed to verify: "),
                                                               F.col(token).substr(1, 12)))))
    elif mode != "flag":
        raise ValueError(f"unknown mode {mode!r}")
    fields = F.from_json("_plain", schema)
    names = [f.split()[0] for f in schema.split(",")]
    return out.select("*", *[fields[n].alias(n) for n in names]).drop("_plain")


def store_sealed(sealed: DataFrame, table: str) -> None:
    """Write sealed reports as the next version of ``table``."""
    write_version(sealed.sparkSession, table, {"reports": sealed})


def stored_sealed(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a table of sealed reports."""
    return spark.read.parquet(os.path.join(version_path(table, current_version(spark, table)), "reports"))


def rotate_keys(spark: SparkSession, table: str, old_key: bytes, new_key: bytes,
                token: str = "encrypted_details") -> DataFrame:
    """Re-encrypt the sealed reports stored in ``table`` under a new key; returns the stored result.

    Every token is verified first.  One that opens under the old key is sealed anew, one that already opens under the
    new key stays, and for both ``rotated`` is true.  One that opens under neither stays as it is, with ``rotated``
    false.  The result becomes the table's next version as a whole: after a stop the old version still counts and the
    rotation is repeated.
    """
    sealed = stored_sealed(spark, table).withColumns({"_old": C.fernet_open(token, old_key), "_new": C.fernet_open(token, new_key)})
    fresh = F.when(F.col("_new").isNull() & F.col("_old").isNotNull(), C.fernet_seal("_old", new_key)).otherwise(F.col(token))
    opened = F.col("_old").isNotNull() | F.col("_new").isNotNull()
    store_sealed(sealed.withColumns({token: fresh, "rotated": opened}).drop("_old", "_new"), table)
    return stored_sealed(spark, table)


def encrypt_reasons(reports: DataFrame, key: bytes) -> DataFrame:
    tok = C.aes_seal("reason", key)
    t = reports.select("report_id", "reason", tok.alias("reason_token"))
    return t.select("report_id", "reason_token", F.length("reason_token").alias("token_chars"),
                    C.aes_open("reason_token", key).eqNullSafe(F.col("reason")).alias("round_trip_ok"))


def encrypt_columns(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """AES-256-CBC tokens of report reasons, with a decrypt-back check."""
    return encrypt_reasons(read_table(spark, root, "anomaly_reports"), key or C.session_key(spark))


def fingerprint_columns(spark: SparkSession, root: str, algorithm: str = "sha256") -> DataFrame:
    """Hex digest of each signup email (sha256, sha512 or md5; unknown names mean sha256)."""
    s = read_table(spark, root, "signups")
    return s.select("reg_seq", C.digest("email", algorithm).alias("email_hash"))


FINGERPRINT_COLUMNS_SQL = "SELECT reg_seq, sha256(email) AS email_hash FROM signups"


def layered_records(signups: DataFrame, passphrase: bytes, key: bytes) -> DataFrame:
    """Client layer (OpenSSL salted AES-256) inside a server layer (Fernet), with label and sizes."""
    s = signups.where(F.col("profile_json").isNotNull()).select(
        "reg_seq", "username", "profile_json", C.random_salt().alias("_salt"))
    inner = s.select("reg_seq", "username", C.openssl_seal("profile_json", passphrase, F.col("_salt")).alias("_inner"))
    label = F.when(F.col("username").isNull() | (F.col("username") == ""), F.lit("unlabeled")).otherwise(F.col("username"))
    return inner.select(
        F.col("reg_seq").alias("id"), label.alias("label"), F.lit("Fernet+CryptoJS").alias("algorithm"),
        C.fernet_seal("_inner", key).alias("ciphertext"), F.length("_inner").alias("original_size"),
        C.fernet_length(F.length("_inner")).alias("encrypted_size"))


def layered_store(spark: SparkSession, root: str, passphrase: bytes | None = None,
                  key: bytes | None = None) -> DataFrame:
    """Client-encrypted profiles stored inside a second, server-side encryption layer."""
    return layered_records(read_table(spark, root, "signups"), passphrase or session_passphrase(spark),
                           key or C.session_key(spark))


def open_layered(store: DataFrame, key: bytes, passphrase: bytes | None = None) -> DataFrame:
    """Open the outer layer (and the inner one too when a passphrase is given)."""
    out = store.withColumn("inner_text", C.fernet_open("ciphertext", key))
    if passphrase is not None:
        out = out.withColumn("profile_json", C.openssl_open("inner_text", passphrase))
    return out


def store_stats(spark: SparkSession, root: str) -> DataFrame:
    """Record count, total encrypted size and encrypted-to-original size ratio of the layered store."""
    st = layered_store(spark, root)
    return st.agg(F.count(F.lit(1)).alias("records"),
                  F.coalesce(F.sum("encrypted_size"), F.lit(0)).cast("long").alias("total_encrypted_bytes"),
                  round_half_up(F.try_divide(F.sum("encrypted_size"), F.sum("original_size")) * 100, 1)
                  .alias("overhead_pct"))


STORE_STATS_SQL = """WITH s AS (SELECT (4 * ceil((16 + 16 * (floor(octet_length(encode(profile_json)) / 16) + 1)) / 3))::BIGINT AS o
  FROM signups WHERE profile_json IS NOT NULL),
t AS (SELECT o, (4 * ceil((57 + 16 * (floor(o / 16) + 1)) / 3))::BIGINT AS e FROM s)
SELECT count(*) AS records, coalesce(sum(e), 0)::BIGINT AS total_encrypted_bytes,
  round(sum(e) / nullif(sum(o), 0) * 100 + 1e-9, 1) AS overhead_pct FROM t"""


def _protection_work(spark: SparkSession, root: str, key: bytes) -> DataFrame:
    """Every non-null reason with its four protected forms and their checks."""
    r = read_table(spark, root, "anomaly_reports").where(F.col("reason").isNotNull()).select("reason")
    t = r.select("reason", C.digest("reason").alias("sha"), C.fernet_seal("reason", key).alias("fer"),
                 C.aes_seal("reason", key).alias("aes"), C.b64(C.utf8("reason")).alias("b64"))
    return t.select(
        "reason", "sha", "fer", "aes", "b64",
        (F.col("sha") == C.digest("reason")).alias("sha_ok"),
        C.fernet_open("fer", key).eqNullSafe(F.col("reason")).alias("fer_ok"),
        C.aes_open("aes", key).eqNullSafe(F.col("reason")).alias("aes_ok"),
        F.decode(C.unb64(F.col("b64")), "UTF-8").eqNullSafe(F.col("reason")).alias("b64_ok"))


METHODS = ("sha256", "fernet", "aes", "base64")


def verify_protection(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Per method: values, values whose round trip (or recomputation) holds, and output characters."""
    w = _protection_work(spark, root, key or C.session_key(spark))
    cols = dict(zip(METHODS, [("sha", "sha_ok"), ("fer", "fer_ok"), ("aes", "aes_ok"), ("b64", "b64_ok")]))
    agg = w.agg(F.count(F.lit(1)).alias("n"),
                *[F.count_if(F.col(ok)).alias(f"ok_{m}") for m, (_, ok) in cols.items()],
                *[F.sum(F.length(out)).alias(f"ch_{m}") for m, (out, _) in cols.items()])
    rows = F.array(*[F.struct(F.lit(m).alias("method"), F.col("n").alias("value_count"),
                              F.col(f"ok_{m}").alias("ok"),
                              F.coalesce(F.col(f"ch_{m}"), F.lit(0)).cast("long").alias("output_chars"))
                     for m in METHODS])
    return agg.select(F.explode(rows).alias("r")).select("r.*")


_LEN = "octet_length(encode(reason))"
VERIFY_PROTECTION_SQL = f"""WITH r AS (SELECT reason FROM anomaly_reports WHERE reason IS NOT NULL),
m AS (SELECT count(*) AS n, 64 * count(*) AS sha,
  coalesce(sum(4 * ceil((57 + 16 * (floor({_LEN} / 16) + 1)) / 3)), 0) AS fer,
  coalesce(sum(4 * ceil((16 + 16 * (floor({_LEN} / 16) + 1)) / 3)), 0) AS aes,
  coalesce(sum(4 * ceil({_LEN} / 3)), 0) AS b64 FROM r)
SELECT 'sha256' AS method, n AS value_count, n AS ok, sha::BIGINT AS output_chars FROM m
UNION ALL SELECT 'fernet', n, n, fer::BIGINT FROM m
UNION ALL SELECT 'aes', n, n, aes::BIGINT FROM m
UNION ALL SELECT 'base64', n, n, b64::BIGINT FROM m"""


def protection_ledger(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Encrypt, decrypt and hash operation counts and input bytes of an integrity run."""
    w = _protection_work(spark, root, key or C.session_key(spark))
    agg = w.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("reason")).alias("plain"),
                F.sum(F.octet_length("fer") + F.octet_length("aes")).alias("tokens"))
    rows = F.array(
        F.struct(F.lit("encrypt").alias("operation"), (2 * F.col("n")).alias("operations"),
                 (2 * F.col("plain")).alias("input_bytes")),
        F.struct(F.lit("decrypt").alias("operation"), (2 * F.col("n")).alias("operations"),
                 F.col("tokens").alias("input_bytes")),
        F.struct(F.lit("hash").alias("operation"), F.col("n").alias("operations"), F.col("plain").alias("input_bytes")))
    out = agg.select(F.explode(rows).alias("r")).select("r.*")
    return out.select("operation", F.col("operations").cast("long"),
                      F.coalesce(F.col("input_bytes"), F.lit(0)).cast("long").alias("input_bytes"))


PROTECTION_LEDGER_SQL = f"""WITH r AS (SELECT reason FROM anomaly_reports WHERE reason IS NOT NULL),
m AS (SELECT count(*) AS n, coalesce(sum({_LEN}), 0) AS plain,
  coalesce(sum(4 * ceil((57 + 16 * (floor({_LEN} / 16) + 1)) / 3) + 4 * ceil((16 + 16 * (floor({_LEN} / 16) + 1)) / 3)), 0) AS tokens
  FROM r)
SELECT 'encrypt' AS operation, 2 * n AS operations, (2 * plain)::BIGINT AS input_bytes FROM m
UNION ALL SELECT 'decrypt', 2 * n, tokens::BIGINT FROM m
UNION ALL SELECT 'hash', n, plain::BIGINT FROM m"""
