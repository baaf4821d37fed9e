"""Anomaly model jobs on wellness samples: isolation forest scores, saved-forest checks and a
supervised sequence classifier."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.crypto import session_key
from meterlake.operators import isolation as ISO
from meterlake.operators import series as S
from meterlake.operators.access import DEFAULT_REASON
from meterlake.operators.profiles import exact_quantiles
from meterlake.plans.compliance import file_reports
from meterlake.session import materialize
from meterlake.sources.paths import exists, new_folder
from meterlake.sources.tables import read_table

HEART_FEATURES = ["heart_rate", "resting_hr", "hr_variability"]
HEART_DEFAULTS = {"heart_rate": 72.0, "resting_hr": 60.0, "hr_variability": 40.0}  # values used when one is missing
TREES, MAX_SAMPLES, CONTAMINATION = 100, 256, 0.05


def heart_rows(spark: SparkSession, root: str) -> DataFrame:
    s = read_table(spark, root, "wellness_samples")
    return s.select("sample_id", "user_id", "ts", "is_anomaly",
                    *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in HEART_DEFAULTS.items()])


def train_forest(spark: SparkSession, root: str, path: str | None = None, seed: int = 42) -> str:
    """Fit the forest on every sample, compute the 5% offset, and save both to ``path`` (default: a new folder)."""
    rows = heart_rows(spark, root)
    nodes = ISO.fit_forest(rows, "sample_id", HEART_FEATURES, TREES, MAX_SAMPLES, seed)
    scored = ISO.score_rows(spark, rows, nodes, HEART_FEATURES, MAX_SAMPLES)
    # "About 5%": a sketch quantile with rank error near n / 100000 is enough and stays bounded in memory.
    offset = scored.agg(F.percentile_approx("raw_score", CONTAMINATION, 100_000)).first()[0]
    path = path or new_folder(spark, "isolation_forest")
    spark.createDataFrame(nodes).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "nodes"))
    spark.createDataFrame(pd.DataFrame({"offset": [float(offset)], "max_samples": [MAX_SAMPLES]})) \
        .write.mode("overwrite").parquet(os.path.join(path, "meta"))
    return path


def load_forest(spark: SparkSession, path: str) -> tuple[pd.DataFrame, float, int]:
    nodes = spark.read.parquet(os.path.join(path, "nodes")).toPandas()
    meta = spark.read.parquet(os.path.join(path, "meta")).first()
    return nodes, float(meta["offset"]), int(meta["max_samples"])


def isolation_scores(spark: SparkSession, root: str, path: str | None = None, seed: int = 42) -> DataFrame:
    """Isolation-forest score of every heart sample; negative scores (about 5%) are outliers."""
    path = train_forest(spark, root, path, seed)
    nodes, offset, ms = load_forest(spark, path)
    scored = ISO.score_rows(spark, heart_rows(spark, root), nodes, HEART_FEATURES, ms)
    score = F.col("raw_score") - F.lit(offset)
    return scored.select("sample_id", "user_id", "ts", score.alias("score"), (score < 0).cast("int").alias("is_outlier"),
                         "is_anomaly")


def check_readings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Score readings with the forest saved in ``path`` (trained first if there is none); IRREGULAR or NORMAL."""
    if not path or not exists(spark, os.path.join(path, "meta", "_SUCCESS")):
        path = train_forest(spark, root, path)
    nodes, offset, ms = load_forest(spark, path)
    scored = ISO.score_rows(spark, heart_rows(spark, root), nodes, HEART_FEATURES, ms)
    score = F.col("raw_score") - F.lit(offset)
    return scored.select("sample_id", "user_id", *HEART_FEATURES, F.round(score, 4).alias("score"),
                         F.when(score < 0, "IRREGULAR").otherwise("NORMAL").alias("status"))


def sleep_anomaly_reports(spark: SparkSession, root: str, store: str | None = None, audit_path: str | None = None,
                          key: bytes | None = None) -> DataFrame:
    """File a sealed report for every sample that the sleep model flags, with an audit row each; lists the reports.

    ``store`` is the report store (default: a new one).  Samples reported there before are not filed again.
    """
    flagged = sleep_anomaly_scores(spark, root).where("is_flagged = 1")
    reports = materialize(flagged.select(
        F.col("sample_id").alias("report_id"), "user_id", "ts", F.lit("sleep_lstm").alias("source"),
        F.lit("medium").alias("severity"), F.lit("open").alias("status"), F.lit(DEFAULT_REASON).alias("reason"), "probability"))
    filed = reports.withColumns({"actor": F.lit("sleep_lstm"), "submitted_at": F.current_timestamp()})
    file_reports(filed, read_table(spark, root, "staff"), store or new_folder(spark, "sleep_reports"), key or session_key(spark),
                 audit_path)
    return reports


WINDOW = 12
SEQ_FEATURES = ["sleep_hours", "activity_minutes"]


def sleep_samples(spark: SparkSession, root: str, window: int = WINDOW) -> DataFrame:
    """Per user: the previous ``window`` samples of sleep and activity (oldest first) -> label of the current one,
    split 80/20 in time order."""
    s = read_table(spark, root, "wellness_samples")
    w = Window.partitionBy("user_id").orderBy("ts", "sample_id")
    # A missing value repeats the last known one; before any is known it stays null and later counts as the mean.
    sleep = F.last("sleep_hours", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    s = s.withColumn("_pair", F.array(sleep, F.col("activity_minutes")))
    feats = F.collect_list("_pair").over(w.rowsBetween(-window, -1))
    x = s.select("user_id", "sample_id", "ts", "is_anomaly", feats.alias("_f"))
    x = x.where(F.size("_f") == window).select("user_id", "sample_id", "ts", "is_anomaly",
                                               F.flatten("_f").alias("features"))
    return S.chronological_split(x.withColumn("hour_ts", F.col("ts")), 0.8, "user_id", order="hour_ts").drop("hour_ts")


def sleep_anomaly_scores(spark: SparkSession, root: str, layers=(24, 32, 16, 2), quantile: float = 0.92,
                         seed: int = 42, max_iter: int = 100) -> DataFrame:
    """Supervised anomaly probability from the previous 12 samples (standardised on train rows, multilayer
    perceptron); test samples at or above the train 92nd percentile are flagged."""
    d = 2 * WINDOW
    s = materialize(sleep_samples(spark, root))
    train = s.where(F.col("split") == "train")
    stats = train.select(F.posexplode("features").alias("i", "v")).groupBy("i").agg(
        F.avg("v").alias("m"), F.stddev_pop("v").alias("sd"))
    st = stats.agg(F.map_from_entries(F.collect_list(F.struct("i", F.struct("m", "sd")))).alias("_st"))
    z = s.join(F.broadcast(st)).select(
        "user_id", "sample_id", "ts", "split", F.col("is_anomaly").cast("double").alias("label"),
        *[F.coalesce(F.try_divide(F.col("features")[i] - F.col("_st")[i]["m"], F.col("_st")[i]["sd"]), F.lit(0.0))
          .alias(f"z{i}") for i in range(d)])
    vec = VectorAssembler(inputCols=[f"z{i}" for i in range(d)], outputCol="fv")
    zz = materialize(vec.transform(z))
    mlp = MultilayerPerceptronClassifier(featuresCol="fv", labelCol="label", layers=list(layers), seed=seed,
                                         maxIter=max_iter)
    model = mlp.fit(zz.where(F.col("split") == "train"))
    p = model.transform(zz).withColumn("probability", vector_to_array("probability")[1])
    # Exact interpolated quantile of the training scores (one row, so the broadcast is bounded).
    thr = exact_quantiles(p.where(F.col("split") == "train"), [], "probability", [quantile],
                          ["threshold"]).select("threshold")
    out = p.join(F.broadcast(thr))
    flag = F.when(F.col("split") == "test", (F.col("probability") >= F.col("threshold")).cast("int"))
    return out.select("user_id", "sample_id", "ts", "split", "probability", "threshold", flag.alias("is_flagged"),
                      F.col("label").cast("int").alias("is_anomaly"))
