"""Hourly series jobs: the gap-free series and the window features built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.operators import series as S
from meterlake.plans.common import DISTINCT_READINGS_CTE, readings


def clean_series(spark: SparkSession, root: str) -> DataFrame:
    """Gap-free hourly series per meter, missing hours filled forward."""
    return S.hourly_series(readings(spark, root))


CLEAN_SERIES_CTE = f"""{DISTINCT_READINGS_CTE},
h AS (SELECT meter_id, date_trunc('hour', ts) AS hour_ts, sum(energy_kwh) AS raw_kwh FROM d GROUP BY 1, 2),
g AS (SELECT meter_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
      FROM h GROUP BY meter_id),
cs AS (SELECT g.meter_id, g.hour_ts, h.raw_kwh,
  last_value(h.raw_kwh IGNORE NULLS) OVER (PARTITION BY g.meter_id ORDER BY g.hour_ts
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS energy_kwh,
  (h.raw_kwh IS NULL)::INT AS filled
  FROM g LEFT JOIN h ON h.meter_id = g.meter_id AND h.hour_ts = g.hour_ts)"""

CLEAN_SERIES_SQL = f"WITH {CLEAN_SERIES_CTE} SELECT * FROM cs"


def moving_average(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Trailing n-hour moving average of each meter's hourly series."""
    return S.moving_average(clean_series(spark, root), n)


MOVING_AVERAGE_SQL = f"""WITH {CLEAN_SERIES_CTE}
SELECT meter_id, hour_ts, energy_kwh, avg(energy_kwh) OVER (PARTITION BY meter_id ORDER BY hour_ts
  ROWS BETWEEN 23 PRECEDING AND CURRENT ROW) AS ma_kwh FROM cs"""


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Lags of 24, 48 and 168 hours per meter (168 only with 14+ days of series)."""
    return S.lag_features(clean_series(spark, root))


LAG_FEATURES_SQL = f"""WITH {CLEAN_SERIES_CTE},
l AS (SELECT meter_id, hour_ts, energy_kwh,
  lag(energy_kwh, 24) OVER w AS lag_24, lag(energy_kwh, 48) OVER w AS lag_48,
  CASE WHEN count(*) OVER (PARTITION BY meter_id) >= 336 THEN lag(energy_kwh, 168) OVER w END AS lag_168,
  count(*) OVER (PARTITION BY meter_id) AS n
  FROM cs WINDOW w AS (PARTITION BY meter_id ORDER BY hour_ts))
SELECT meter_id, hour_ts, energy_kwh, lag_24, lag_48, lag_168 FROM l
WHERE energy_kwh IS NOT NULL AND lag_24 IS NOT NULL AND lag_48 IS NOT NULL AND (n < 336 OR lag_168 IS NOT NULL)"""


def rolling_stats(spark: SparkSession, root: str, n: int = 168) -> DataFrame:
    """Mean, deviation, min and max of the previous 168 hours per meter hour."""
    return S.rolling_stats(clean_series(spark, root), n)


ROLLING_STATS_SQL = f"""WITH {CLEAN_SERIES_CTE}
SELECT meter_id, hour_ts, avg(energy_kwh) OVER w AS roll_mean, stddev_samp(energy_kwh) OVER w AS roll_std,
  min(energy_kwh) OVER w AS roll_min, max(energy_kwh) OVER w AS roll_max
FROM cs WINDOW w AS (PARTITION BY meter_id ORDER BY hour_ts ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING)"""


def sequence_windows(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Samples pairing each hourly value with the previous n values."""
    return S.sequence_windows(clean_series(spark, root), n)


SEQUENCE_WINDOWS_CTE = f"""{CLEAN_SERIES_CTE},
sw0 AS (SELECT meter_id, hour_ts,
  list(energy_kwh) OVER (PARTITION BY meter_id ORDER BY hour_ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS f,
  energy_kwh AS target FROM cs),
sw AS (SELECT meter_id, hour_ts, row_number() OVER (PARTITION BY meter_id ORDER BY hour_ts)::INT AS sample_no,
  f AS features, target FROM sw0
  WHERE len(f) = 24 AND len(list_filter(f, lambda x: x IS NOT NULL)) = 24 AND target IS NOT NULL)"""

SEQUENCE_WINDOWS_SQL = f"WITH {SEQUENCE_WINDOWS_CTE} SELECT * FROM sw"


def chronological_split(spark: SparkSession, root: str, frac: float = 0.8) -> DataFrame:
    """First 80% of each meter's samples train, the rest test."""
    s = S.chronological_split(sequence_windows(spark, root), frac)
    return s.select("meter_id", "hour_ts", "sample_no", "split")


CHRONOLOGICAL_SPLIT_SQL = f"""WITH {SEQUENCE_WINDOWS_CTE}
SELECT meter_id, hour_ts, sample_no,
  CASE WHEN sample_no <= floor(0.8 * count(*) OVER (PARTITION BY meter_id)) THEN 'train' ELSE 'test' END AS split
FROM sw"""


def exp_smoothing(spark: SparkSession, root: str, alpha: float = 0.3, seed: float | None = None) -> DataFrame:
    """Exponentially smoothed hourly load per meter."""
    return S.exp_smoothing(clean_series(spark, root), alpha, seed)


EXP_SMOOTHING_SQL = f"""WITH RECURSIVE {CLEAN_SERIES_CTE},
o AS (SELECT meter_id, hour_ts, energy_kwh, row_number() OVER (PARTITION BY meter_id ORDER BY hour_ts) AS i,
      first_value(energy_kwh IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY hour_ts
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS seed FROM cs),
r AS (SELECT meter_id, hour_ts, energy_kwh, i, seed AS s FROM o WHERE i = 1
      UNION ALL
      SELECT o.meter_id, o.hour_ts, o.energy_kwh, o.i,
        CASE WHEN o.energy_kwh IS NULL THEN r.s ELSE 0.3 * o.energy_kwh + 0.7 * r.s END
      FROM r JOIN o ON o.meter_id = r.meter_id AND o.i = r.i + 1)
SELECT meter_id, hour_ts, energy_kwh, s AS smoothed_kwh FROM r"""


def meter_incidents(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    """Stretches of consecutive hours in which a meter's readings were missing (gap) or its load spiked or dropped.

    An hour is judged by ``factor`` against the meter's median load at that hour of day.
    """
    hour_of_day = Window.partitionBy("meter_id", F.hour("hour_ts"))
    hours = clean_series(spark, root).select("meter_id", "hour_ts", "raw_kwh", F.median("raw_kwh").over(hour_of_day).alias("typical"))
    raw, typical = F.col("raw_kwh"), F.col("typical")
    kind = (F.when(raw.isNull(), "gap").when(typical < 0, None).when(raw > factor * typical, "spike")
            .when(raw < typical / factor, "drop"))
    # Within a run of one kind, the time and the number of hours of that kind so far advance together.
    so_far = F.row_number().over(Window.partitionBy("meter_id", "kind").orderBy("hour_ts"))
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01").cast("timestamp_ntz"), "hour_ts")
    runs = hours.withColumn("kind", kind).where("kind is not null").withColumn("run", hour - so_far)
    return runs.groupBy("meter_id", "kind", "run").agg(
        F.min("hour_ts").alias("started_at"), F.max("hour_ts").alias("last_hour"), F.count("*").alias("hours"),
        F.sum(F.coalesce("raw_kwh", F.lit(0.0)) - F.coalesce("typical", F.lit(0.0))).alias("deviation_kwh")).select(
        "meter_id", "started_at", "kind", "last_hour", "hours", "deviation_kwh")


METER_INCIDENTS_SQL = f"""WITH {CLEAN_SERIES_CTE},
t AS (SELECT meter_id, hour_ts, raw_kwh, median(raw_kwh) OVER (PARTITION BY meter_id, hour(hour_ts)) AS typical FROM cs),
k AS (SELECT *, CASE WHEN raw_kwh IS NULL THEN 'gap' WHEN typical < 0 THEN NULL WHEN raw_kwh > 3 * typical THEN 'spike'
  WHEN raw_kwh < typical / 3 THEN 'drop' END AS kind FROM t),
s AS (SELECT *, kind IS DISTINCT FROM lag(kind) OVER (PARTITION BY meter_id ORDER BY hour_ts) AS starts FROM k),
i AS (SELECT *, sum(starts::INT) OVER (PARTITION BY meter_id ORDER BY hour_ts) AS run FROM s)
SELECT meter_id, min(hour_ts) AS started_at, kind, max(hour_ts) AS last_hour, count(*) AS hours,
  sum(coalesce(raw_kwh, 0) - coalesce(typical, 0)) AS deviation_kwh
FROM i WHERE kind IS NOT NULL GROUP BY meter_id, kind, run"""
