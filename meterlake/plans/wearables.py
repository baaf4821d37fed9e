"""Wearable reading jobs: validation, alert rules, feeds and activity summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import utc_date
from meterlake.operators import alerts as A
from meterlake.operators.ranking import top_n_per_key
from meterlake.session import materialize
from meterlake.sources.paths import new_folder
from meterlake.sources.tables import read_table

VALIDATE_COLUMNS = ["seq", "ts", "received_at", "source", "user_id", "device", "bpm", "spo2", "temp_c",
                    "valid", "error"]


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return A.validate_payloads(read_table(spark, root, "vital_events"))


def validate_readings(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Typed readings, one per seq, with valid flag and first error.

    The rejects are also written, with their errors, to ``rejects_path`` (default: a new folder).
    """
    checked = materialize(_validated(spark, root).select(*VALIDATE_COLUMNS))
    checked.where("not valid").write.parquet(rejects_path or new_folder(spark, "rejected_readings"))
    return checked


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    return _validated(spark, root).select(*VALIDATE_COLUMNS).where(F.col("valid"))


# DuckDB statement of the validation rule, shared by the statements below.
VALID_CTE = r"""ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at) AS rn
                   FROM vital_events) WHERE rn = 1),
p0 AS (SELECT seq, ts, received_at, source, CASE WHEN json_valid(payload) THEN payload END AS pj FROM ev),
p AS (SELECT seq, ts, received_at, source, CASE WHEN json_type(pj) = 'OBJECT' THEN pj END AS payload,
        coalesce(json_type(pj) = 'OBJECT', false) AS is_obj FROM p0),
f AS (SELECT *, payload->>'$.user_id' AS u, payload->>'$.device' AS dv, payload->>'$.bpm' AS rb,
        payload->>'$.spo2' AS rs, payload->>'$.temp_c' AS rt FROM p),
n AS (SELECT *,
  CASE WHEN regexp_full_match(trim(rb), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(rb) AS DOUBLE) END AS vb,
  CASE WHEN regexp_full_match(trim(rs), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(rs) AS DOUBLE) END AS vs,
  CASE WHEN regexp_full_match(trim(rt), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(trim(rt) AS DOUBLE) END AS vt
  FROM f),
e AS (SELECT *, CASE WHEN NOT is_obj THEN 'Payload must be a JSON object'
    WHEN rb IS NULL THEN 'Missing required field: bpm'
    WHEN vb IS NULL OR NOT isfinite(vb) THEN 'Invalid numeric value for bpm'
    WHEN rs IS NOT NULL AND (vs IS NULL OR NOT isfinite(vs)) THEN 'Invalid numeric value for spo2'
    WHEN rt IS NOT NULL AND (vt IS NULL OR NOT isfinite(vt)) THEN 'Invalid numeric value for temp_c' END AS error FROM n),
vr AS (SELECT seq, ts, received_at, source,
  CASE WHEN is_obj THEN coalesce(u, 'anonymous') END AS user_id, CASE WHEN is_obj THEN coalesce(dv, 'unknown') END AS device,
  CASE WHEN error IS NULL THEN vb END AS bpm, CASE WHEN error IS NULL THEN vs END AS spo2,
  CASE WHEN error IS NULL THEN vt END AS temp_c, error IS NULL AS valid, error, payload FROM e),
v AS (SELECT * FROM vr WHERE valid)"""

VALIDATE_READINGS_SQL = f"""WITH {VALID_CTE}
SELECT seq, ts, received_at, source, user_id, device, bpm, spo2, temp_c, valid, error FROM vr"""


def vital_rules(spark: SparkSession, root: str, **thresholds) -> DataFrame:
    """The five stateless alert rules applied to each valid reading."""
    r = A.apply_vital_rules(valid_readings(spark, root), **thresholds)
    return r.select("seq", "user_id", "bpm", "is_anomaly", "reasons", "severity")


RULES_SQL = """list_filter([
  CASE WHEN bpm >= 130 THEN 'Critical BPM: ' || printf('%.1f', bpm) || ' >= 130' END,
  CASE WHEN bpm >= 110 AND bpm < 130 THEN 'High BPM: ' || printf('%.1f', bpm) || ' >= 110' END,
  CASE WHEN bpm <= 45 THEN 'Low BPM: ' || printf('%.1f', bpm) || ' <= 45' END,
  CASE WHEN spo2 < 92 THEN 'Low SpO2: ' || printf('%.1f', spo2) || '% < 92%' END,
  CASE WHEN temp_c >= 38.0 THEN 'High temperature: ' || printf('%.1f', temp_c) || 'C >= 38.0C' END],
  lambda x: x IS NOT NULL)"""

VITAL_RULES_SQL = f"""WITH {VALID_CTE}, r AS (SELECT seq, user_id, bpm, {RULES_SQL} AS reasons FROM v)
SELECT seq, user_id, bpm, (len(reasons) > 0)::INT AS is_anomaly, reasons,
  CASE WHEN bpm >= 130 THEN 'critical' WHEN len(reasons) > 0 THEN 'warning' ELSE 'info' END AS severity FROM r"""


def jump_alerts(spark: SparkSession, root: str, window_s: float = A.JUMP_WINDOW_S,
                min_jump: float = A.JUMP_BPM) -> DataFrame:
    """Readings whose bpm jumps by at least 35 from the user's previous reading within 30 s."""
    j = A.jump_columns(A.with_previous_reading(valid_readings(spark, root)), window_s, min_jump)
    return j.where("_fires").select("seq", "user_id", "prev_seq", "gap_seconds", "jump",
                                    A.jump_reason(F.col("jump"), F.col("gap_seconds")).alias("reason"))


JUMP_CTE = f"""{VALID_CTE},
pv AS (SELECT *, lag(seq) OVER w AS prev_seq, lag(ts) OVER w AS prev_ts, lag(bpm) OVER w AS prev_bpm
       FROM v WINDOW w AS (PARTITION BY user_id ORDER BY ts, seq)),
jm AS (SELECT *, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_seconds, abs(bpm - prev_bpm) AS jump FROM pv),
jf AS (SELECT *, coalesce(prev_seq IS NOT NULL AND gap_seconds <= 30 AND jump >= 35, false) AS fires FROM jm)"""

JUMP_ALERTS_SQL = f"""WITH {JUMP_CTE}
SELECT seq, user_id, prev_seq, gap_seconds, jump,
  'Sudden BPM jump: ' || printf('%.1f', jump) || ' within ' || floor(gap_seconds)::BIGINT || 's' AS reason
FROM jf WHERE fires"""


def vital_alert_stream_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the streaming alert job: every valid reading with all six rules applied."""
    return A.alert_verdicts(valid_readings(spark, root))


VITAL_ALERT_STREAM_CTE = f"""{JUMP_CTE},
va0 AS (SELECT *, {RULES_SQL} AS r5 FROM jf),
va AS (SELECT seq, ts, user_id, device, bpm, spo2, temp_c, source,
  CASE WHEN fires THEN list_append(r5, 'Sudden BPM jump: ' || printf('%.1f', jump) || ' within ' || floor(gap_seconds)::BIGINT || 's')
       ELSE r5 END AS reasons FROM va0),
vas AS (SELECT seq, ts, user_id, device, bpm, spo2, temp_c, source, (len(reasons) > 0)::INT AS is_anomaly, reasons,
  CASE WHEN bpm >= 130 THEN 'critical' WHEN len(reasons) > 0 THEN 'warning' ELSE 'info' END AS severity FROM va)"""

VITAL_ALERT_STREAM_SQL = f"WITH {VITAL_ALERT_STREAM_CTE} SELECT * FROM vas"


def _number_field(name: str):
    return A._number(F.element_at(F.col("_m"), F.lit(name)))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """REST feed (bpm, spo2) and socket feed (bpm, spo2, steps, calories) as one table, duplicates kept."""
    v = _validated(spark, root).where("valid")
    base = ["seq", "source", "user_id", "ts", "bpm", "spo2"]
    rest = v.where(F.col("source") == "rest").select(*base)
    socket = v.where(F.col("source") == "socket").select(
        *base, _number_field("steps").cast("long").alias("steps"), _number_field("calories").alias("calories"))
    other = v.where(~F.col("source").isin("rest", "socket")).select(*base)
    return (rest.unionByName(socket, allowMissingColumns=True).unionByName(other, allowMissingColumns=True)
            .select(*base, "steps", "calories"))


UNION_FEEDS_CTE = f"""{VALID_CTE},
uf AS (SELECT seq, source, user_id, ts, bpm, spo2,
  CASE WHEN source = 'socket' AND regexp_full_match(trim(payload->>'$.steps'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN trunc(try_cast(trim(payload->>'$.steps') AS DOUBLE))::BIGINT END AS steps,
  CASE WHEN source = 'socket' AND regexp_full_match(trim(payload->>'$.calories'), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN try_cast(trim(payload->>'$.calories') AS DOUBLE) END AS calories FROM v)"""

UNION_FEEDS_SQL = f"WITH {UNION_FEEDS_CTE} SELECT * FROM uf"


def activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per user: active days and truncated means of steps, bpm and calories."""
    u = union_feeds(spark, root)
    return u.groupBy("user_id").agg(
        F.count_distinct(utc_date("ts")).alias("days"),
        F.avg("steps").cast("long").alias("avg_steps"), F.avg("bpm").cast("long").alias("avg_bpm"),
        F.avg("calories").cast("long").alias("avg_calories"))


ACTIVITY_SUMMARY_SQL = f"""WITH {UNION_FEEDS_CTE}
SELECT user_id, count(DISTINCT (ts AT TIME ZONE 'UTC')::DATE) AS days, trunc(avg(steps))::BIGINT AS avg_steps,
  trunc(avg(bpm))::BIGINT AS avg_bpm, trunc(avg(calories))::BIGINT AS avg_calories FROM uf GROUP BY user_id"""


def steps_per_user_day(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-user step total divided by the number of days covered."""
    u = union_feeds(spark, root).where(F.col("steps").isNotNull())
    per_user = u.groupBy("user_id").agg(F.sum("steps").alias("total"))
    users = per_user.agg(F.count(F.lit(1)).alias("users"), F.avg("total").alias("mean_total"))
    days = u.agg(F.count_distinct(utc_date("ts")).alias("days"))
    return users.join(days).select("users", "days",
                                   F.try_divide(F.col("mean_total"), F.col("days")).alias("avg_steps_per_user_day"))


STEPS_PER_USER_DAY_SQL = f"""WITH {UNION_FEEDS_CTE},
s AS (SELECT * FROM uf WHERE steps IS NOT NULL),
pu AS (SELECT user_id, sum(steps) AS total FROM s GROUP BY user_id)
SELECT (SELECT count(*) FROM pu) AS users, (SELECT count(DISTINCT (ts AT TIME ZONE 'UTC')::DATE) FROM s) AS days,
  (SELECT avg(total) FROM pu) / nullif((SELECT count(DISTINCT (ts AT TIME ZONE 'UTC')::DATE) FROM s), 0) AS avg_steps_per_user_day"""


def daily_trends(spark: SparkSession, root: str) -> DataFrame:
    """Per user and UTC day: readings, steps, mean SpO2, devices seen, and the user's steps trend."""
    v = _validated(spark, root).where("valid")
    u = union_feeds(spark, root).join(v.select("seq", "device"), "seq")
    d = u.groupBy("user_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("steps").alias("steps"), F.avg("spo2").alias("mean_spo2"),
        F.array_sort(F.collect_set("device")).alias("devices"))
    x = F.when(F.col("steps").isNotNull(), F.unix_date("day"))
    w = Window.partitionBy("user_id")  # one row per user-day: bounded by the span in days
    slope = F.regr_slope(F.col("steps").cast("double"), x.cast("double")).over(w)
    n = F.count(x).over(w)
    return d.select("user_id", "day", "readings", "steps", "mean_spo2", "devices",
                    F.when(n >= 2, slope).alias("steps_slope"))


DAILY_TRENDS_SQL = f"""WITH {UNION_FEEDS_CTE},
j AS (SELECT uf.*, v.device FROM uf JOIN v USING (seq)),
d AS (SELECT user_id, (ts AT TIME ZONE 'UTC')::DATE AS day, count(*) AS readings, sum(steps) AS steps,
  avg(spo2) AS mean_spo2, list_sort(list(DISTINCT device)) AS devices FROM j GROUP BY 1, 2)
SELECT user_id, day, readings, steps, mean_spo2, devices,
  CASE WHEN count(steps) OVER (PARTITION BY user_id) >= 2
    THEN regr_slope(CASE WHEN steps IS NOT NULL THEN steps END,
                    CASE WHEN steps IS NOT NULL THEN (day - DATE '1970-01-01') END) OVER (PARTITION BY user_id) END
    AS steps_slope FROM d"""


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings stored, distinct users and the reading time of the newest arrival."""
    v = valid_readings(spark, root)
    return v.agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("user_id").alias("users"),
                 F.max_by("ts", "seq").alias("latest_ts"))


INGEST_STATS_SQL = f"""WITH {VALID_CTE}
SELECT count(*) AS readings, count(DISTINCT user_id) AS users, arg_max(ts, seq) AS latest_ts FROM v"""


def approx_daily_active_users(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact reading count and approximate distinct users (HyperLogLog++)."""
    v = valid_readings(spark, root)
    return v.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.approx_count_distinct("user_id", rsd).alias("active_users"))


def recent_anomalies(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The last n flagged readings per user, rank 1 for the newest."""
    a = vital_alert_stream_batch(spark, root).where(F.col("is_anomaly") == 1)
    t = top_n_per_key(a, ["user_id"], ["ts", "seq"], n)
    return t.select("user_id", F.col("rank").cast("int").alias("rank"), "seq", "ts", "severity", "bpm")


RECENT_ANOMALIES_SQL = f"""WITH {VITAL_ALERT_STREAM_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC)::INT AS rank FROM vas WHERE is_anomaly = 1)
SELECT user_id, rank, seq, ts, severity, bpm FROM r WHERE rank <= 20"""


def live_tail_batch(spark: SparkSession, root: str, n: int = 120) -> DataFrame:
    """Batch form of the live tail: each user's newest n readings, pos 1 for the oldest kept."""
    t = top_n_per_key(valid_readings(spark, root), ["user_id"], ["ts", "seq"], n)
    w = Window.partitionBy("user_id").orderBy("ts", "seq")
    return t.select("user_id", F.row_number().over(w).alias("pos"), "seq", "ts", "bpm")


LIVE_TAIL_SQL = f"""WITH {VALID_CTE},
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, seq DESC) AS k FROM v) WHERE k <= 120)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq)::INT AS pos, seq, ts, bpm FROM t"""


def live_counters_batch(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the live counters: per user readings, alerts, critical alerts and last reading time."""
    a = vital_alert_stream_batch(spark, root)
    return a.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("is_anomaly") == 1).alias("alerts"),
        F.count_if(F.col("severity") == "critical").alias("critical"), F.max("ts").alias("last_ts"))


LIVE_COUNTERS_SQL = f"""WITH {VITAL_ALERT_STREAM_CTE}
SELECT user_id, count(*) AS readings, count(*) FILTER (WHERE is_anomaly = 1) AS alerts,
  count(*) FILTER (WHERE severity = 'critical') AS critical, max(ts) AS last_ts FROM vas GROUP BY user_id"""
