"""Alert delivery jobs: sealed notifications, acknowledgements, counters and newest-first listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions import crypto as C
from meterlake.operators.ranking import previous_in_series, top_n_per_key
from meterlake.plans.compliance import clamp_limit
from meterlake.plans.wearables import VITAL_ALERT_STREAM_CTE, valid_readings, vital_alert_stream_batch
from meterlake.sources.tables import read_table

ALERT_TYPE = "physiological-alert"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
PAYLOAD = ("reasons array<string>, reading struct<device: string, bpm: double, spo2: double, temp_c: double, "
           "source: string, ts: timestamp>")


def notifications_from(verdicts: DataFrame, key: bytes) -> DataFrame:
    """One undelivered notification per anomalous reading, with a sealed alert payload."""
    a = verdicts.where(F.col("is_anomaly") == 1)
    reading = F.struct("user_id", "device", "bpm", "spo2", "temp_c", "source", "ts")
    payload = F.to_json(F.struct(F.lit(ALERT_TYPE).alias("type"), "user_id", "severity", "reasons",
                                 reading.alias("reading"), F.current_timestamp().alias("created_at")),
                        {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT})
    return a.select(F.col("seq").alias("notification_id"), "user_id", "severity",
                    F.array_join("reasons", "; ").alias("reason_summary"),
                    C.fernet_seal(payload, key).alias("encrypted_payload"), F.lit(0).alias("delivered"))


def sealed_notifications(spark: SparkSession, root: str, key: bytes | None = None) -> DataFrame:
    """Sealed, undelivered notifications for every anomalous reading."""
    return notifications_from(vital_alert_stream_batch(spark, root), key or C.session_key(spark))


def open_notifications(notifications: DataFrame, acks: DataFrame, key: bytes) -> DataFrame:
    """List stored notifications with their opened payloads and whether someone has acknowledged them.

    A payload that does not verify gives ``opened`` false and nulls for what it held; it stops nothing.
    """
    acked = acks.select(F.col("reading_seq").alias("notification_id"), F.lit(1).alias("acked")).distinct()
    # Opened once, behind a step that neither filters nor copies of the decryption pass.
    opened = notifications.select("notification_id", "user_id", "severity",
                                  F.explode(F.array(C.fernet_open("encrypted_payload", key))).alias("plain"))
    payload = opened.withColumn("payload", F.from_json("plain", PAYLOAD, {"timestampFormat": TIME_FORMAT}))
    return payload.join(acked, "notification_id", "left").select(
        "notification_id", "user_id", "severity", F.coalesce("acked", F.lit(0)).alias("delivered"),
        F.col("plain").isNotNull().alias("opened"), "payload.reasons",
        *(f"payload.reading.{c}" for c in ("device", "bpm", "spo2", "temp_c", "source", "ts")))


def _notifications_clear(spark: SparkSession, root: str) -> DataFrame:
    a = vital_alert_stream_batch(spark, root).where(F.col("is_anomaly") == 1)
    return a.select(F.col("seq").alias("notification_id"), "user_id", "severity", "ts")


def apply_acks(notifications: DataFrame, acks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark notifications delivered from acknowledgements; also return the unknown acknowledged ids."""
    per_seq = acks.groupBy("reading_seq").agg(F.count(F.lit(1)).alias("ack_count"),
                                              F.min("acked_at").alias("first_acked_at"))
    j = notifications.join(per_seq, notifications["notification_id"] == per_seq["reading_seq"], "left")
    out = j.select("notification_id", "user_id", "severity",
                   F.when(F.col("ack_count") > 0, 1).otherwise(0).alias("delivered"),
                   F.coalesce(F.col("ack_count"), F.lit(0)).alias("ack_count"), "first_acked_at")
    unknown = per_seq.join(notifications, per_seq["reading_seq"] == notifications["notification_id"], "left_anti") \
        .select("reading_seq")
    return out, unknown


def ack_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Notifications with delivered flag, acknowledgement count and first acknowledgement time."""
    out, _ = apply_acks(_notifications_clear(spark, root), read_table(spark, root, "alert_acks"))
    return out


def unknown_acks(spark: SparkSession, root: str) -> DataFrame:
    """Acknowledged ids that match no notification, one row per id."""
    _, unknown = apply_acks(_notifications_clear(spark, root), read_table(spark, root, "alert_acks"))
    return unknown


ACK_CTE = f"""{VITAL_ALERT_STREAM_CTE},
nt AS (SELECT seq AS notification_id, user_id, severity, ts FROM vas WHERE is_anomaly = 1),
pa AS (SELECT reading_seq, count(*) AS ack_count, min(acked_at) AS first_acked_at FROM alert_acks GROUP BY 1),
ak AS (SELECT nt.notification_id, nt.user_id, nt.severity, CASE WHEN pa.ack_count > 0 THEN 1 ELSE 0 END AS delivered,
  coalesce(pa.ack_count, 0) AS ack_count, pa.first_acked_at FROM nt LEFT JOIN pa ON pa.reading_seq = nt.notification_id)"""

ACK_ALERTS_SQL = f"WITH {ACK_CTE} SELECT * FROM ak"

UNKNOWN_ACKS_SQL = f"""WITH {ACK_CTE}
SELECT reading_seq FROM pa WHERE NOT EXISTS (SELECT 1 FROM nt WHERE nt.notification_id = pa.reading_seq)"""


def alert_episodes(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """Each wearer's alerts grouped into episodes; an alert more than ``minutes`` after the one before starts a new one.

    Alerts are first summed up within a day, so that only a few rows per wearer and day meet in one task.
    """
    acks = read_table(spark, root, "alert_acks").groupBy(F.col("reading_seq").alias("seq")).agg(
        F.min("acked_at").alias("acked_at"), F.lit(1).alias("acked"))
    alerts = (vital_alert_stream_batch(spark, root).where("is_anomaly = 1").select("user_id", "ts", "seq", "severity")
              .join(acks, "seq", "left"))
    late = F.col("previous_ts").isNull() | (F.col("ts") > F.col("previous_ts") + F.make_dt_interval(mins=F.lit(minutes)))
    alerts = previous_in_series(alerts, ["user_id"], ["ts", "seq"], {"ts": "previous_ts"},
                                within=minutes * 60).withColumn("starts", late.cast("int"))
    day = F.to_date("ts")
    within_day = Window.partitionBy("user_id", day).orderBy("ts", "seq")
    parts = alerts.withColumn("part", F.sum("starts").over(within_day)).groupBy("user_id", day.alias("day"), "part").agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("alerts"),
        F.max(F.col("severity") == "critical").alias("critical"), F.count("acked").alias("acked_alerts"),
        F.min("acked_at").alias("first_acked_at"), F.max("starts").alias("starts"))
    episode = F.sum("starts").over(Window.partitionBy("user_id").orderBy("day", "part"))
    return parts.withColumn("episode", episode).groupBy("user_id", "episode").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("alerts").alias("alerts"),
        F.when(F.max("critical"), "critical").otherwise("warning").alias("severity"),
        F.sum("acked_alerts").alias("acked_alerts"), F.min("first_acked_at").alias("first_acked_at")).drop("episode")


ALERT_EPISODES_SQL = f"""WITH {VITAL_ALERT_STREAM_CTE},
pa AS (SELECT reading_seq, min(acked_at) AS acked_at FROM alert_acks GROUP BY 1),
gaps AS (SELECT user_id, ts, seq, severity, reading_seq, acked_at, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS starts
  FROM vas LEFT JOIN pa ON reading_seq = seq WHERE is_anomaly = 1 WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
episodes AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, seq) AS episode FROM gaps)
SELECT user_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS alerts,
  CASE WHEN bool_or(severity = 'critical') THEN 'critical' ELSE 'warning' END AS severity,
  count(reading_seq) AS acked_alerts, min(acked_at) AS first_acked_at FROM episodes GROUP BY user_id, episode"""


def alert_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings, alerts, undelivered alerts and critical alerts."""
    readings = valid_readings(spark, root).agg(F.count(F.lit(1)).alias("total_readings"))
    acks = ack_alerts(spark, root).agg(
        F.count(F.lit(1)).alias("total_alerts"), F.count_if(F.col("delivered") == 0).alias("undelivered_alerts"),
        F.count_if(F.col("severity") == "critical").alias("critical_alerts"))
    return readings.join(acks)


ALERT_STATS_SQL = f"""WITH {ACK_CTE}
SELECT (SELECT count(*) FROM v) AS total_readings, (SELECT count(*) FROM ak) AS total_alerts,
  (SELECT count(*) FROM ak WHERE delivered = 0) AS undelivered_alerts,
  (SELECT count(*) FROM ak WHERE severity = 'critical') AS critical_alerts"""

LISTINGS = ("readings", "alerts", "audit")


def newest_records(spark: SparkSession, root: str, listing: str | None = None, limit=None) -> DataFrame:
    """Newest-first listings: valid readings (100), alerts (default 25, 1..100), audit rows (default 100, 1..300).

    ``listing=None`` returns all three listings with their default limits.
    """
    parts = []
    want = LISTINGS if listing is None else (listing,)
    for name in want:
        if name == "readings":
            src = valid_readings(spark, root).select(F.col("seq").alias("id"), "ts")
            n = 100
        elif name == "alerts":
            src = _notifications_clear(spark, root).select(F.col("notification_id").alias("id"), "ts")
            n = clamp_limit(limit, 25, 1, 100)
        elif name == "audit":
            src = read_table(spark, root, "access_log").select(F.col("access_id").alias("id"),
                                                               F.col("accessed_at").alias("ts"))
            n = clamp_limit(limit, 100, 1, 300)
        else:
            raise ValueError(f"unknown listing {name!r}")
        top = top_n_per_key(src.withColumn("listing", F.lit(name)), ["listing"], ["id"], n)
        parts.append(top.select("listing", F.col("rank").cast("int"), "id", "ts"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NEWEST_RECORDS_SQL = f"""WITH {VITAL_ALERT_STREAM_CTE},
a AS (SELECT 'readings' AS listing, row_number() OVER (ORDER BY seq DESC)::INT AS rank, seq AS id, ts FROM v),
b AS (SELECT 'alerts' AS listing, row_number() OVER (ORDER BY seq DESC)::INT AS rank, seq AS id, ts FROM vas WHERE is_anomaly = 1),
c AS (SELECT 'audit' AS listing, row_number() OVER (ORDER BY access_id DESC)::INT AS rank, access_id AS id, accessed_at AS ts FROM access_log)
SELECT * FROM a WHERE rank <= 100 UNION ALL SELECT * FROM b WHERE rank <= 25 UNION ALL SELECT * FROM c WHERE rank <= 100"""
