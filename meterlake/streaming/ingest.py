"""Streaming ingest jobs: sealed wearable readings and scoring of arriving meter readings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

from meterlake.functions import crypto as C
from meterlake.functions.calendar import is_lunch
from meterlake.functions.text import with_json_object
from meterlake.operators import models as MD
from meterlake.plans import load_models as LM
from meterlake.streaming.common import days_touched, drain, run_dirs, stream_table, versions_before, write_batch

# Defaults for a missing or null user / device by feed.
FEED_DEFAULTS = {"rest": ("web", "REST"), "socket": ("ws_user", "WebSocket")}
SEALED_MEASURES = {"heart_rate": "bpm", "steps": "steps", "spo2": "spo2", "calories": "calories"}


def seal_events(events: DataFrame, key: bytes, keep_all: bool = False) -> DataFrame:
    """Events whose payload is a JSON object -> (id, user_id, device, sealed measures, ts).

    The measures keep their JSON types as received (a number stays a number, a
    string a string); missing ones are null.  With ``keep_all`` other events
    are kept too, with nulls and ``is_object`` false, so that their seq is
    remembered as seen.
    """
    v = F.try_parse_json("payload")
    e = with_json_object(events, "payload", "_fields").withColumn("is_object", F.col("_fields").isNotNull())
    if not keep_all:
        e = e.where("is_object")

    def text(field):
        return F.try_variant_get(v, f"$.{field}", "string")

    src = F.col("source")
    d_user = F.when(src == "rest", F.lit(FEED_DEFAULTS["rest"][0])).when(src == "socket", F.lit(FEED_DEFAULTS["socket"][0]))
    d_dev = F.when(src == "rest", F.lit(FEED_DEFAULTS["rest"][1])).when(src == "socket", F.lit(FEED_DEFAULTS["socket"][1]))
    body = F.to_json(F.struct(*[F.try_variant_get(v, f"$.{f}", "variant").alias(k) for k, f in SEALED_MEASURES.items()]),
                     {"ignoreNullFields": "false"})
    ok = F.col("is_object")
    out = e.select(F.col("seq").alias("id"), F.when(ok, F.coalesce(text("user_id"), d_user)).alias("user_id"),
                   F.when(ok, F.coalesce(text("device"), d_dev)).alias("device"),
                   F.when(ok, C.fernet_seal(body, key)).alias("encrypted_payload"), "ts", "is_object")
    return out if keep_all else out.drop("is_object")


SEALED_SCHEMA = StructType([StructField("id", LongType()), StructField("user_id", StringType()),
                            StructField("device", StringType()), StructField("encrypted_payload", StringType()),
                            StructField("ts", TimestampType()), StructField("is_object", BooleanType())])


def process_sealed_batch(batch: DataFrame, batch_id: int, out: str, key: bytes) -> None:
    """Seal the batch's first deliveries of seqs not stored by an earlier batch into ``out/batch_id=<n>``."""
    spark = batch.sparkSession
    w = Window.partitionBy("seq").orderBy("received_at")
    first = batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    prior = versions_before(spark, out, batch_id, SEALED_SCHEMA, days_touched(first))
    stored = prior.select(F.col("id").alias("seq")).join(first.select("seq"), "seq", "left_semi")
    fresh = first.join(stored, "seq", "left_anti")
    write_batch(seal_events(fresh, key, keep_all=True), out, batch_id)


def start_sealed_ingest(spark: SparkSession, root: str, out: str, checkpoint: str, key: bytes,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Append sealed rows to a Parquet table, one folder per micro-batch.

    A seq already stored by an earlier batch is skipped; within a batch the
    earliest delivery wins.  A retried batch rewrites only its own folder.
    """
    events = stream_table(spark, root, "vital_events", max_files_per_trigger)
    w = events.writeStream.foreachBatch(lambda df, b: process_sealed_batch(df, b, out, key)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def sealed_vitals_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the sealed ingest stream over the events available now and return the stored rows."""
    out, ckpt = run_dirs(spark, "sealed_vitals_ingest", out_dir)
    drain(start_sealed_ingest(spark, root, out, ckpt, C.session_key(spark), max_files_per_trigger))
    return stored_sealed(spark, out)


def stored_sealed(spark: SparkSession, out: str) -> DataFrame:
    """The sealed table: one row per seq whose first delivery was a JSON object."""
    log = spark.read.schema(SEALED_SCHEMA).option("basePath", out).parquet(out)
    return log.where("is_object").drop("batch_id", "day", "is_object")


def open_sealed_vitals(stored: DataFrame, key: bytes) -> DataFrame:
    return stored.withColumn("measures", F.from_json(C.fernet_open("encrypted_payload", key),
                                                     "heart_rate string, steps string, spo2 string, calories string"))


SCORE_COLUMNS = ["meter_id", "ts", "building", "actual", "predicted", "is_lunch", "reading_id"]


def process_scoring_batch(batch: DataFrame, batch_id: int, out: str, models: DataFrame, meters: DataFrame,
                          event_days: DataFrame) -> None:
    """Score the batch's readings and keep, per (meter_id, ts), the lowest reading_id seen so far."""
    spark = batch.sparkSession
    from meterlake.operators.readings import buildings, distinct_readings, exam_calendar
    from meterlake.functions.calendar import hour_of, is_weekend, weekday_of
    prior = versions_before(spark, out, batch_id, _SCORE_SCHEMA, days_touched(batch))
    d = distinct_readings(batch)
    best = (prior.join(d.select("meter_id", "ts"), ["meter_id", "ts"], "left_semi")
            .groupBy("meter_id", "ts").agg(F.min("reading_id").alias("_best")))
    d = d.join(best, ["meter_id", "ts"], "left").where(F.col("_best").isNull() | (F.col("reading_id") < F.col("_best")))
    exams = F.broadcast(exam_calendar(event_days))
    f = (d.join(buildings(meters), "meter_id", "inner").withColumn("day", F.to_date("ts")).join(exams, "day", "left")
         .select("meter_id", "ts", "reading_id", "building", hour_of("ts").alias("hour"),
                 weekday_of("ts").alias("weekday"), is_weekend("ts").alias("is_weekend"),
                 F.coalesce(F.col("is_exam"), F.lit(0)).alias("is_exam"), "outdoor_temp_c", "weather", "occupancy",
                 "energy_kwh"))
    # Every distinct reading is recorded, scored or not, so a later correction of a reading that was
    # skipped (null feature, unknown meter, building without a model) cannot take its place.
    complete = F.lit(True)
    for c in LM.FEATURES + [LM.TARGET]:
        complete = complete & F.col(c).isNotNull()
    p = f.join(models.select("building", "intercept", "coefficients"), "building", "left")
    pred = F.col("intercept") + MD.dot(F.col("coefficients"), [F.col(c).cast("double") for c in LM.FEATURES])
    scored = p.select("meter_id", "ts", "building", F.col("energy_kwh").alias("actual"),
                      F.when(complete, F.round(pred, 2)).alias("predicted"), is_lunch("ts").alias("is_lunch"),
                      "reading_id")
    unknown = d.join(meters.select("meter_id"), "meter_id", "left_anti").select(
        "meter_id", "ts", F.lit(None).cast("string").alias("building"), F.col("energy_kwh").alias("actual"),
        F.lit(None).cast("double").alias("predicted"), is_lunch("ts").alias("is_lunch"), "reading_id")
    write_batch(scored.unionByName(unknown), out, batch_id)


_SCORE_SCHEMA = StructType([StructField("meter_id", LongType()), StructField("ts", TimestampNTZType()),
                            StructField("building", StringType()), StructField("actual", DoubleType()),
                            StructField("predicted", DoubleType()), StructField("is_lunch", IntegerType()),
                            StructField("reading_id", LongType())])


def start_stream_scoring(spark: SparkSession, root: str, out: str, checkpoint: str, model_path: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Score arriving readings with the saved per-building models, loaded once for the run."""
    from meterlake.sources.tables import read_table
    models = LM.load_models(spark, model_path).select("building", "intercept", "coefficients").cache()
    meters = read_table(spark, root, "meters").cache()
    days = read_table(spark, root, "event_days").cache()
    src = stream_table(spark, root, "meter_readings", max_files_per_trigger)
    w = src.writeStream.foreachBatch(lambda df, b: process_scoring_batch(df, b, out, models, meters, days)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start()


def scored_readings(spark: SparkSession, out: str) -> DataFrame:
    log = spark.read.schema(_SCORE_SCHEMA).option("basePath", out).parquet(out)
    w = Window.partitionBy("meter_id", "ts").orderBy("reading_id")
    return (log.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) & F.col("predicted").isNotNull())
            .select("meter_id", "ts", "building", "actual", "predicted", "is_lunch"))


def stream_scoring(spark: SparkSession, root: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Train and save the load models, then score the readings stream with the saved models."""
    out, ckpt = run_dirs(spark, "stream_scoring", out_dir)
    model_path = os.path.join(os.path.dirname(out), "models")
    LM.save_models(LM.energy_regression(spark, root), model_path)
    drain(start_stream_scoring(spark, root, out, ckpt, model_path, max_files_per_trigger))
    return scored_readings(spark, out)
