"""Wellness-sample jobs: z-score outliers, their metrics and dashboard KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import outliers as O
from meterlake.sources.tables import read_table


def zscore_anomalies(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Samples whose heart rate or variability is more than k deviations from the user's mean."""
    s = read_table(spark, root, "wellness_samples")
    z = O.zscores(s, "user_id", {"heart_rate": "z_hr", "hr_variability": "z_hrv"}, k)
    return z.select("sample_id", "user_id", "z_hr", "z_hrv", "is_flagged")


ZSCORE_CTE = """st AS (SELECT user_id, avg(heart_rate) AS mh, stddev_pop(heart_rate) AS sh, avg(hr_variability) AS mv,
  stddev_pop(hr_variability) AS sv FROM wellness_samples GROUP BY user_id),
zz AS (SELECT w.sample_id, w.user_id, w.is_anomaly, CASE WHEN sh <> 0 THEN (heart_rate - mh) / sh END AS z_hr,
  CASE WHEN sv <> 0 THEN (hr_variability - mv) / sv END AS z_hrv FROM wellness_samples w JOIN st USING (user_id)),
zf AS (SELECT *, (coalesce(abs(z_hr) > 3, false) OR coalesce(abs(z_hrv) > 3, false))::INT AS is_flagged FROM zz)"""

ZSCORE_ANOMALIES_SQL = f"WITH {ZSCORE_CTE} SELECT sample_id, user_id, z_hr, z_hrv, is_flagged FROM zf"


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the z-score flags against the wellness labels."""
    s = read_table(spark, root, "wellness_samples")
    z = zscore_anomalies(spark, root).select("sample_id", "is_flagged")
    return O.classification_metrics(s.join(z, "sample_id"), "is_anomaly", "is_flagged")


CLASSIFICATION_METRICS_SQL = f"""WITH {ZSCORE_CTE},
c AS (SELECT count(*) FILTER (WHERE is_anomaly = 1 AND is_flagged = 1) AS tp,
  count(*) FILTER (WHERE is_anomaly <> 1 AND is_flagged = 1) AS fp,
  count(*) FILTER (WHERE is_anomaly <> 1 AND is_flagged <> 1) AS tn,
  count(*) FILTER (WHERE is_anomaly = 1 AND is_flagged <> 1) AS fn FROM zf),
r AS (SELECT *, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS acc, coalesce(tp / nullif(tp + fp, 0), 0) AS prec,
  coalesce(tp / nullif(tp + fn, 0), 0) AS rec, coalesce((tp + fp) / nullif(tp + fp + tn + fn, 0), 0) AS rate FROM c)
SELECT tp, fp, tn, fn, round(acc + 1e-9, 4) AS accuracy, round(prec + 1e-9, 4) AS precision, round(rec + 1e-9, 4) AS recall,
  round(coalesce(2 * prec * rec / nullif(prec + rec, 0), 0) + 1e-9, 4) AS f1, round(rate + 1e-9, 4) AS anomaly_rate FROM r"""


def scored_wellness(spark: SparkSession, root: str) -> DataFrame:
    """Z-score flags with a probability-like score min(max(|z_hr|, |z_hrv|) / 6, 1), nulls as 0."""
    z = zscore_anomalies(spark, root)
    p = F.least(F.greatest(F.coalesce(F.abs("z_hr"), F.lit(0.0)), F.coalesce(F.abs("z_hrv"), F.lit(0.0))) / 6, F.lit(1.0))
    return z.select("sample_id", F.col("is_flagged").alias("flag"), p.alias("probability"))


def kpis(scored: DataFrame, flag: str = "flag", probability: str = "probability") -> DataFrame:
    """Scored rows, flagged rows and mean probability (0 when empty)."""
    return scored.agg(F.count(F.lit(1)).alias("scored"), F.count_if(F.col(flag) == 1).alias("flagged"),
                      F.coalesce(F.avg(probability), F.lit(0.0)).alias("mean_probability"))


def anomaly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard KPIs over scored wellness samples: flagged count and mean anomaly probability."""
    return kpis(scored_wellness(spark, root))


ANOMALY_KPIS_SQL = f"""WITH {ZSCORE_CTE}
SELECT count(*) AS scored, count(*) FILTER (WHERE is_flagged = 1) AS flagged,
  coalesce(avg(least(greatest(coalesce(abs(z_hr), 0), coalesce(abs(z_hrv), 0)) / 6, 1)), 0) AS mean_probability FROM zf"""
