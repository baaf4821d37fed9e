"""Streaming alert job, live counters and live tail over wearable events.

Alert job
---------
Each micro-batch validates its events, drops seqs already seen (in an earlier
batch or as a redelivery in the same batch) and applies the six rules.  The
jump rule compares a reading with the user's previous reading by event time,
so a late reading can change the verdict of a stored reading that follows it
within the jump window.  The batch therefore re-judges exactly those stored
readings: only readings within the window after a new one can change, and
their previous reading is always within the window too, so the rules run on
the new readings plus the stored readings of the same users within the window
of any new one (found with an equi-join on 30-second time buckets).

Outputs are version logs laid out as ``batch_id=<n>`` folders: the readings
log holds every new or re-judged reading with its previous verdict, the
notification log one row per such reading (sealed when anomalous, a tombstone
otherwise), the reject log the invalid events.  A retried batch ignores its
own earlier output and rewrites its folder, so restarts never duplicate a
row.  The current tables are the latest version per seq.  Because the logs are
append-only, downstream streams (the live counters) can read them as streams.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from meterlake.functions import crypto as C
from meterlake.operators import alerts as A
from meterlake.plans.alerting import notifications_from
from meterlake.streaming.common import (days_touched, drain, latest_versions, run_dirs, stream_table, versions_before,
                                        write_batch)

VERDICT_FIELDS = [StructField("seq", LongType()), StructField("ts", TimestampType()),
                  StructField("user_id", StringType()), StructField("device", StringType()),
                  StructField("bpm", DoubleType()), StructField("spo2", DoubleType()),
                  StructField("temp_c", DoubleType()), StructField("source", StringType()),
                  StructField("is_anomaly", IntegerType()), StructField("reasons", ArrayType(StringType())),
                  StructField("severity", StringType())]
VERDICT_COLUMNS = [f.name for f in VERDICT_FIELDS]
READING_COLUMNS = VERDICT_COLUMNS[:-3]
READING_LOG = StructType(VERDICT_FIELDS + [StructField("prev_is_anomaly", IntegerType()),
                                           StructField("prev_critical", IntegerType()),
                                           StructField("is_new", IntegerType())])
BATCH_LOG = StructType([*READING_LOG, StructField("batch_id", LongType())])
REJECT_LOG = StructType([StructField("seq", LongType()), StructField("ts", TimestampType()),
                         StructField("received_at", TimestampType()), StructField("source", StringType()),
                         StructField("user_id", StringType()), StructField("device", StringType()),
                         StructField("error", StringType())])
NOTIFICATION_LOG = StructType([StructField("notification_id", LongType()), StructField("user_id", StringType()),
                               StructField("severity", StringType()), StructField("reason_summary", StringType()),
                               StructField("encrypted_payload", StringType()), StructField("delivered", IntegerType()),
                               StructField("deleted", BooleanType())])
BUCKET_S = 30  # time bucket for finding stored readings near a new one; at least the jump window


def _bucket(ts) -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(BUCKET_S * 1_000_000)).cast("long")


def process_alert_batch(batch: DataFrame, batch_id: int, out: str, key: bytes,
                        window_s: float = A.JUMP_WINDOW_S) -> None:
    spark = batch.sparkSession
    readings_path, rejects_path, notes_path = (os.path.join(out, n) for n in ("readings", "rejects", "notifications"))
    parsed = A.validate_payloads(batch).drop("_m").cache()
    # A redelivery has the time of the first delivery, and the jump rule looks at most a window around a reading.
    days = days_touched(parsed, int(max(window_s, BUCKET_S)) + 1)
    prior = versions_before(spark, readings_path, batch_id, READING_LOG, days)
    prior_rejects = versions_before(spark, rejects_path, batch_id, REJECT_LOG, days)
    # Of the stored logs only this batch's dates are read, and these are only filtered by its keys (semi joins the
    # planner can run with the small batch side broadcast), never shuffled whole.
    batch_seqs = parsed.select("seq")
    seen = (prior.select("seq").join(batch_seqs, "seq", "left_semi")
            .unionByName(prior_rejects.select("seq").join(batch_seqs, "seq", "left_semi")))
    fresh = parsed.join(seen, "seq", "left_anti").cache()
    write_batch(fresh.where(~F.col("valid")).select(*REJECT_LOG.fieldNames()), rejects_path, batch_id)
    new = fresh.where("valid").select(*READING_COLUMNS)
    # Stored readings of the same users within the jump window of a new reading.
    probes = new.select("user_id", F.col("ts").alias("_nts"),
                        F.explode(F.array(*[_bucket(F.col("ts")) + d for d in (-1, 0, 1)])).alias("_b"))
    # Every version of a seq has the seq's ts, so all versions of a nearby reading share its bucket.
    nearby = (prior.withColumn("_b", _bucket(F.col("ts")))
              .join(probes.select("user_id", "_b").distinct(), ["user_id", "_b"], "left_semi").drop("_b"))
    current = latest_versions(nearby, "seq")
    since = F.unix_micros("ts") - F.unix_micros("_nts")
    near = (current.withColumn("_b", _bucket(F.col("ts"))).join(probes, ["user_id", "_b"])
            .where(F.abs(since) <= window_s * 1_000_000)
            .groupBy("seq").agg(F.max(since >= 0).alias("after_new"), *[F.first(c).alias(c) for c in VERDICT_COLUMNS[1:]]))
    # Judged together with the new readings; each carries its stored verdict, so that no join has to find it again.
    stored = near.select(*READING_COLUMNS, "after_new", F.col("is_anomaly").alias("prev_is_anomaly"),
                         (F.col("severity") == "critical").cast("int").alias("prev_critical"),
                         F.col("reasons").alias("prev_reasons"), F.col("severity").alias("prev_severity"), F.lit(0).alias("is_new"))
    rows = A.alert_verdicts(new.withColumn("is_new", F.lit(1)).unionByName(stored, allowMissingColumns=True), window_s=window_s,
                            keep=[c for c in stored.columns if c not in READING_COLUMNS])
    changed = rows.where((F.col("is_new") == 1) | (F.col("after_new") & (
        ~F.col("prev_reasons").eqNullSafe(F.col("reasons")) | ~F.col("prev_severity").eqNullSafe(F.col("severity")))))
    log = changed.select(*VERDICT_COLUMNS, F.coalesce("prev_is_anomaly", F.lit(0)).alias("prev_is_anomaly"),
                         F.coalesce("prev_critical", F.lit(0)).alias("prev_critical"), "is_new")
    log = log.checkpoint(eager=True)
    notes = notifications_from(log, key).withColumn("deleted", F.lit(False))
    tomb = log.where((F.col("is_anomaly") == 0) & (F.col("prev_is_anomaly") == 1)).select(
        F.col("seq").alias("notification_id"), "user_id", "severity", F.lit(None).cast("string").alias("reason_summary"),
        F.lit(None).cast("string").alias("encrypted_payload"), F.lit(0).alias("delivered"), F.lit(True).alias("deleted"))
    write_batch(notes.unionByName(tomb), notes_path, batch_id)
    write_batch(log, readings_path, batch_id)
    fresh.unpersist()
    parsed.unpersist()


def start_alert_stream(spark: SparkSession, root: str, out: str, checkpoint: str, key: bytes,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    events = stream_table(spark, root, "vital_events", max_files_per_trigger)
    w = events.writeStream.foreachBatch(lambda df, b: process_alert_batch(df, b, out, key)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def stored_readings(spark: SparkSession, out: str) -> DataFrame:
    """Current verdict of every stored reading (latest version per seq)."""
    log = spark.read.schema(READING_LOG).option("basePath", os.path.join(out, "readings")) \
        .parquet(os.path.join(out, "readings"))
    return latest_versions(log, "seq").select(*VERDICT_COLUMNS)


def stored_notifications(spark: SparkSession, out: str) -> DataFrame:
    p = os.path.join(out, "notifications")
    log = spark.read.schema(NOTIFICATION_LOG).option("basePath", p).parquet(p)
    return latest_versions(log, "notification_id").where(~F.col("deleted")).drop("deleted", "batch_id")


def stored_rejects(spark: SparkSession, out: str) -> DataFrame:
    p = os.path.join(out, "rejects")
    return spark.read.schema(REJECT_LOG).option("basePath", p).parquet(p).drop("batch_id", "day")


def vital_alert_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming alert job over the events available now and return the stored readings."""
    out, ckpt = run_dirs(spark, "vital_alert_stream", out_dir)
    drain(start_alert_stream(spark, root, out, ckpt, C.session_key(spark), max_files_per_trigger))
    return stored_readings(spark, out)


COUNTER_COLUMNS = ["user_id", "readings", "alerts", "critical", "last_ts"]


def start_live_counters(spark: SparkSession, alert_out: str, out: str, checkpoint: str, available_now: bool = True):
    """Per-user running counts over the readings version log, read as a stream.

    Each version row contributes the change it makes: +1 reading when new, and
    the difference between its anomaly / critical flags and the ones it
    replaces.  The sums are kept in checkpointed aggregation state.
    """
    p = os.path.join(alert_out, "readings")
    log = spark.readStream.schema(BATCH_LOG).option("basePath", p).parquet(p)
    crit = (F.col("severity") == "critical").cast("int")
    agg = log.groupBy("user_id").agg(
        F.sum("is_new").alias("readings"), F.sum(F.col("is_anomaly") - F.col("prev_is_anomaly")).alias("alerts"),
        F.sum(crit - F.col("prev_critical")).alias("critical"), F.max("ts").alias("last_ts"))

    def upsert(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out, batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def current_counters(spark: SparkSession, out: str) -> DataFrame:
    log = spark.read.option("basePath", out).parquet(out)
    return latest_versions(log, "user_id").select(*COUNTER_COLUMNS)


def live_counters(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the alert stream and the counter stream over it; return the final per-user counters."""
    out, ckpt = run_dirs(spark, "live_counters", out_dir)
    alert_out = os.path.join(out, "alerts")
    drain(start_alert_stream(spark, root, alert_out, os.path.join(ckpt, "alerts"), C.session_key(spark)))
    drain(start_live_counters(spark, alert_out, os.path.join(out, "counters"), os.path.join(ckpt, "counters")))
    c = current_counters(spark, os.path.join(out, "counters"))
    return c.select("user_id", F.col("readings").cast("long"), F.col("alerts").cast("long"),
                    F.col("critical").cast("long"), "last_ts")


TAIL_OUT = StructType([StructField("user_id", StringType()), StructField("version", LongType()),
                       StructField("pos", IntegerType()), StructField("seq", LongType()),
                       StructField("ts", TimestampType()), StructField("bpm", DoubleType())])
TAIL_STATE = StructType([StructField("version", LongType()), StructField("seqs", ArrayType(LongType())),
                         StructField("tss", ArrayType(TimestampType())), StructField("bpms", ArrayType(DoubleType()))])


def _tail_fn(n: int):
    def update(key, batches, state: GroupState):
        if state.exists:
            version, seqs, tss, bpms = state.get
            cur = pd.DataFrame({"seq": list(seqs), "ts": pd.to_datetime(list(tss)), "bpm": list(bpms)})
        else:
            version, cur = 0, pd.DataFrame({"seq": pd.Series([], dtype="int64"),
                                            "ts": pd.Series([], dtype="datetime64[us]"),
                                            "bpm": pd.Series([], dtype="float64")})
        new = pd.concat([b[["seq", "ts", "bpm"]] for b in batches], ignore_index=True)
        allr = pd.concat([cur, new], ignore_index=True).drop_duplicates("seq")
        tail = allr.sort_values(["ts", "seq"]).tail(n)
        if tail["seq"].tolist() == cur.sort_values(["ts", "seq"])["seq"].tolist():
            return
        version += 1
        state.update((version, tail["seq"].tolist(), [t.to_pydatetime() for t in tail["ts"]],
                      tail["bpm"].tolist()))
        yield pd.DataFrame({"user_id": key[0], "version": version, "pos": range(1, len(tail) + 1),
                            "seq": tail["seq"].to_numpy(), "ts": tail["ts"].to_numpy(), "bpm": tail["bpm"].to_numpy()})
    return update


def start_live_tail(spark: SparkSession, alert_out: str, out: str, checkpoint: str, n: int = 120,
                    available_now: bool = True):
    """Each user's newest n readings, kept in per-user state (at most n rows per user).

    The input is the readings version log of the alert job read as a stream:
    its new-reading rows are the valid readings, one per seq (the earliest
    delivery), so redeliveries never reach the tail.
    """
    p = os.path.join(alert_out, "readings")
    log = spark.readStream.schema(BATCH_LOG).option("basePath", p).parquet(p)
    valid = log.where(F.col("is_new") == 1).select("user_id", "seq", "ts", "bpm")
    tails = valid.groupBy("user_id").applyInPandasWithState(
        _tail_fn(n), TAIL_OUT, TAIL_STATE, "append", GroupStateTimeout.NoTimeout)
    w = tails.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint) \
        .outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def current_tails(spark: SparkSession, out: str) -> DataFrame:
    newest = F.rank().over(Window.partitionBy("user_id").orderBy(F.col("version").desc()))
    tails = spark.read.schema(TAIL_OUT).parquet(out).withColumn("newest", newest).where("newest = 1")
    return tails.select("user_id", "pos", "seq", "ts", "bpm")


def live_tail(spark: SparkSession, root: str, n: int = 120, out_dir: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the alert stream and the live-tail stream over it; return each user's final tail."""
    out, ckpt = run_dirs(spark, "live_tail", out_dir)
    alert_out = os.path.join(out, "alerts")
    drain(start_alert_stream(spark, root, alert_out, os.path.join(ckpt, "alerts"), C.session_key(spark),
                             max_files_per_trigger))
    drain(start_live_tail(spark, alert_out, os.path.join(out, "tail"), os.path.join(ckpt, "tail"), n))
    return current_tails(spark, os.path.join(out, "tail"))
