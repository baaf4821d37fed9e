"""Meter profile jobs: surges, hour / weekday / building profiles, contrasts and distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.calendar import hour_of, is_lunch, is_night, weekday_of
from meterlake.operators import profiles as P
from meterlake.operators.readings import exam_calendar, label_day_types
from meterlake.plans.common import BUILDINGS_CTE, DISTINCT_READINGS_CTE, meter_buildings, readings, rnd
from meterlake.sources.tables import read_table


def lunch_surge(spark: SparkSession, root: str, hours=(12, 14), baseline: str = "weekday_other") -> DataFrame:
    """How much higher weekday lunch load is than a baseline, per meter."""
    return P.lunch_surge(readings(spark, root), "meter_id", "ts", "energy_kwh", hours, baseline)


LUNCH_SURGE_SQL = f"""WITH {DISTINCT_READINGS_CTE},
s AS (SELECT meter_id,
        avg(CASE WHEN isodow(ts) <= 5 AND hour(ts) BETWEEN 12 AND 14 THEN energy_kwh END) AS lunch_mean,
        avg(CASE WHEN isodow(ts) <= 5 AND hour(ts) NOT BETWEEN 12 AND 14 THEN energy_kwh END) AS baseline_mean
      FROM d GROUP BY meter_id)
SELECT meter_id, lunch_mean, baseline_mean, {rnd("lunch_mean - baseline_mean")} AS surge FROM s"""


def hourly_profile(spark: SparkSession, root: str, fill: bool = True) -> DataFrame:
    """Mean load by hour of day per meter; all 24 hours present unless ``fill=False``."""
    return P.hourly_profile(readings(spark, root), "meter_id", "ts", "energy_kwh", fill)


HOURLY_PROFILE_SQL = f"""WITH {DISTINCT_READINGS_CTE},
a AS (SELECT meter_id, hour(ts) AS hour, avg(energy_kwh) AS m, count(*) AS n FROM d GROUP BY 1, 2),
k AS (SELECT DISTINCT meter_id FROM d)
SELECT k.meter_id, g.hour::INT AS hour, coalesce({rnd("a.m")}, 0.0) AS mean_kwh, coalesce(a.n, 0) AS readings
FROM k CROSS JOIN (SELECT range AS hour FROM range(24)) g
LEFT JOIN a ON a.meter_id = k.meter_id AND a.hour = g.hour"""


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean load by day of week per meter (Monday = 0), all seven days present."""
    return P.weekday_profile(readings(spark, root)).drop("readings")


WEEKDAY_PROFILE_SQL = f"""WITH {DISTINCT_READINGS_CTE},
a AS (SELECT meter_id, isodow(ts) - 1 AS weekday, avg(energy_kwh) AS m FROM d GROUP BY 1, 2),
k AS (SELECT DISTINCT meter_id FROM d)
SELECT k.meter_id, g.weekday::INT AS weekday, coalesce({rnd("a.m")}, 0.0) AS mean_kwh
FROM k CROSS JOIN (SELECT range AS weekday FROM range(7)) g
LEFT JOIN a ON a.meter_id = k.meter_id AND a.weekday = g.weekday"""


def group_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean load by building and hour of day, zero-filled (24 rows per building)."""
    return (P.group_profile(readings(spark, root), meter_buildings(spark, root), "building",
                            {"hour": P.HOURS}, {"hour": hour_of("ts")})
            .select("building", "hour", "mean_kwh"))


GROUP_HOUR_HEATMAP_SQL = f"""WITH {DISTINCT_READINGS_CTE}, {BUILDINGS_CTE},
j AS (SELECT b.building, d.* FROM d JOIN b USING (meter_id)),
a AS (SELECT building, hour(ts) AS hour, avg(energy_kwh) AS m FROM j GROUP BY 1, 2),
k AS (SELECT DISTINCT building FROM j)
SELECT k.building, g.hour::INT AS hour, coalesce({rnd("a.m")}, 0.0) AS mean_kwh
FROM k CROSS JOIN (SELECT range AS hour FROM range(24)) g
LEFT JOIN a ON a.building = k.building AND a.hour = g.hour"""


def weekly_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean load by building, weekday and hour: a zero-filled 7 x 24 grid per building."""
    return (P.group_profile(readings(spark, root), meter_buildings(spark, root), "building",
                            {"weekday": P.WEEKDAYS, "hour": P.HOURS},
                            {"weekday": weekday_of("ts"), "hour": hour_of("ts")})
            .select("building", "weekday", "hour", "mean_kwh"))


WEEKLY_HEATMAP_SQL = f"""WITH {DISTINCT_READINGS_CTE}, {BUILDINGS_CTE},
j AS (SELECT b.building, d.* FROM d JOIN b USING (meter_id)),
a AS (SELECT building, isodow(ts) - 1 AS weekday, hour(ts) AS hour, avg(energy_kwh) AS m FROM j GROUP BY 1, 2, 3),
k AS (SELECT DISTINCT building FROM j)
SELECT k.building, w.weekday::INT AS weekday, g.hour::INT AS hour, coalesce({rnd("a.m")}, 0.0) AS mean_kwh
FROM k CROSS JOIN (SELECT range AS weekday FROM range(7)) w CROSS JOIN (SELECT range AS hour FROM range(24)) g
LEFT JOIN a ON a.building = k.building AND a.weekday = w.weekday AND a.hour = g.hour"""


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Energy and solar totals per meter and calendar day, partial days included."""
    return (readings(spark, root).groupBy("meter_id", F.to_date("ts").alias("day"))
            .agg(F.sum("energy_kwh").alias("energy_kwh"), F.sum("solar_kwh").alias("solar_kwh"),
                 F.count(F.lit(1)).alias("readings")))


DAILY_TOTALS_SQL = f"""WITH {DISTINCT_READINGS_CTE}
SELECT meter_id, ts::DATE AS day, sum(energy_kwh) AS energy_kwh, sum(solar_kwh) AS solar_kwh, count(*) AS readings
FROM d GROUP BY 1, 2"""


def daily_profile_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One 24-value load profile per meter and day, empty hours as 0."""
    return P.daily_profile_pivot(readings(spark, root))


DAILY_PROFILE_PIVOT_SQL = f"""WITH {DISTINCT_READINGS_CTE},
a AS (SELECT meter_id, ts::DATE AS day, hour(ts) AS hour, avg(energy_kwh) AS m FROM d GROUP BY 1, 2, 3)
SELECT meter_id, day, {", ".join(f"coalesce(max(CASE WHEN hour = {h} THEN m END), 0.0) AS h{h:02d}" for h in range(24))}
FROM a GROUP BY 1, 2"""


def segment_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Weekday vs weekend dip, dark vs light hours and Sunday vs overall mean, per meter."""
    return P.segment_contrast(readings(spark, root))


SEGMENT_CONTRAST_SQL = f"""WITH {DISTINCT_READINGS_CTE},
s AS (SELECT meter_id,
  avg(CASE WHEN isodow(ts) <= 5 THEN energy_kwh END) AS weekday_mean,
  avg(CASE WHEN isodow(ts) >= 6 THEN energy_kwh END) AS weekend_mean,
  avg(CASE WHEN hour(ts) < 7 OR hour(ts) >= 18 THEN energy_kwh END) AS dark_mean,
  avg(CASE WHEN hour(ts) >= 7 AND hour(ts) < 18 THEN energy_kwh END) AS light_mean,
  avg(CASE WHEN isodow(ts) = 7 THEN energy_kwh END) AS sunday_mean,
  avg(energy_kwh) AS overall_mean FROM d GROUP BY meter_id)
SELECT meter_id, weekday_mean, weekend_mean,
  CASE WHEN weekday_mean <> 0 THEN (weekday_mean - weekend_mean) / weekday_mean * 100 END AS weekend_dip_pct,
  dark_mean, light_mean, sunday_mean, overall_mean FROM s"""


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    """Busiest and quietest hour of day per meter, ties to the lower hour."""
    return P.peak_hours(readings(spark, root))


PEAK_HOURS_SQL = f"""WITH {DISTINCT_READINGS_CTE},
a AS (SELECT meter_id, hour(ts)::INT AS hour, avg(energy_kwh) AS m FROM d WHERE energy_kwh IS NOT NULL GROUP BY 1, 2)
SELECT meter_id, arg_max(hour, (m, -hour)) AS peak_hour, max(m) AS peak_mean,
       arg_min(hour, (m, hour)) AS quiet_hour, min(m) AS quiet_mean FROM a GROUP BY meter_id"""


def load_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact load quantiles per meter at 0.33, 0.66 and 0.92."""
    return P.exact_quantiles(readings(spark, root), "meter_id", "energy_kwh",
                             [0.33, 0.66, 0.92], ["q33", "q66", "q92"])


LOAD_QUANTILES_SQL = f"""WITH {DISTINCT_READINGS_CTE}
SELECT meter_id, count(energy_kwh) AS n, quantile_cont(energy_kwh, 0.33) AS q33,
  quantile_cont(energy_kwh, 0.66) AS q66, quantile_cont(energy_kwh, 0.92) AS q92
FROM d WHERE energy_kwh IS NOT NULL GROUP BY meter_id"""


def approx_load_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of load per meter (bounded-memory sketch)."""
    return P.approx_quantiles(readings(spark, root), "meter_id", "energy_kwh", [0.5, 0.95],
                              ["p50", "p95"], accuracy)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles and whiskers per meter for lunch/other, night/day and weekday/weekend."""
    lunch = is_lunch("ts") == 1
    night = is_night("ts") == 1
    weekend = weekday_of("ts") >= 5
    segs = {"lunch": lunch, "other": ~lunch, "night": night, "day": ~night,
            "weekday": ~weekend, "weekend": weekend}
    return P.box_stats(readings(spark, root), segs)


BOX_STATS_SQL = f"""WITH {DISTINCT_READINGS_CTE},
r AS (SELECT meter_id, energy_kwh AS v, hour(ts) AS h, isodow(ts) - 1 AS wd FROM d WHERE energy_kwh IS NOT NULL),
s AS (
  SELECT meter_id, CASE WHEN wd < 5 AND h BETWEEN 12 AND 14 THEN 'lunch' ELSE 'other' END AS segment, v FROM r
  UNION ALL SELECT meter_id, CASE WHEN h >= 18 OR h < 6 THEN 'night' ELSE 'day' END, v FROM r
  UNION ALL SELECT meter_id, CASE WHEN wd >= 5 THEN 'weekend' ELSE 'weekday' END, v FROM r),
q AS (SELECT meter_id, segment, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM s GROUP BY 1, 2)
SELECT q.meter_id, q.segment, q.n, q.q1, q.median, q.q3,
  min(CASE WHEN s.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN s.v END) AS whisker_low,
  max(CASE WHEN s.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN s.v END) AS whisker_high
FROM q JOIN s USING (meter_id, segment) GROUP BY 1, 2, 3, 4, 5, 6"""


def period_flags(spark: SparkSession, root: str, lunch_hours=(12, 14), sunrise: int = 7,
                 sunset: int = 18) -> DataFrame:
    """Hour, weekday and lunch / night / sleep / dark flags for each distinct reading."""
    from meterlake.functions.calendar import with_period_flags
    r = readings(spark, root).select("meter_id", "ts")
    return with_period_flags(r, "ts", lunch_hours, sunrise, sunset)


PERIOD_FLAGS_SQL = f"""WITH {DISTINCT_READINGS_CTE}
SELECT meter_id, ts, hour(ts)::INT AS hour, (isodow(ts) - 1)::INT AS weekday,
  (isodow(ts) >= 6)::INT AS is_weekend, (isodow(ts) <= 5 AND hour(ts) BETWEEN 12 AND 14)::INT AS is_lunch,
  (hour(ts) >= 18 OR hour(ts) < 6)::INT AS is_night, (hour(ts) >= 23 OR hour(ts) < 6)::INT AS is_sleep,
  (hour(ts) < 7 OR hour(ts) >= 18)::INT AS is_dark FROM d"""


def day_type_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar day of the readings labelled event, weekend or weekday."""
    days = read_table(spark, root, "meter_readings").select(F.to_date("ts").alias("day")).distinct()
    return label_day_types(days, read_table(spark, root, "event_days")).select("day", "weekday", "day_type")


DAY_TYPE_LABELS_SQL = """WITH days AS (SELECT DISTINCT ts::DATE AS day FROM meter_readings),
ev AS (SELECT DISTINCT day FROM event_days WHERE lower(trim(kind, ' \t\n\r')) IN ('sports_event', 'exam'))
SELECT days.day, (isodow(days.day) - 1)::INT AS weekday,
  CASE WHEN ev.day IS NOT NULL THEN 'event' WHEN isodow(days.day) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
FROM days LEFT JOIN ev ON ev.day = days.day"""

_DAY_TYPES_CTE = """dt AS (SELECT days.day,
  CASE WHEN ev.day IS NOT NULL THEN 'event' WHEN isodow(days.day) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
  FROM (SELECT DISTINCT ts::DATE AS day FROM meter_readings) days LEFT JOIN
  (SELECT DISTINCT day FROM event_days WHERE lower(trim(kind, ' \t\n\r')) IN ('sports_event', 'exam')) ev
  ON ev.day = days.day)"""


def _with_day_type(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    ev = read_table(spark, root, "event_days")
    return label_day_types(df.withColumn("day", F.to_date("ts")), ev).drop("weekday")


def group_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean, maximum, count and share of the total mean per day type."""
    r = _with_day_type(spark, root, readings(spark, root))
    g = r.groupBy("day_type").agg(F.avg("energy_kwh").alias("mean_kwh"), F.max("energy_kwh").alias("max_kwh"),
                                  F.count(F.lit(1)).alias("readings"))
    # At most three day types: the share is a window over a three-row table.
    from pyspark.sql import Window
    return g.withColumn("share_pct", F.col("mean_kwh") / F.sum("mean_kwh").over(Window.partitionBy()) * 100)


GROUP_STATS_SQL = f"""WITH {DISTINCT_READINGS_CTE}, {_DAY_TYPES_CTE},
g AS (SELECT day_type, avg(energy_kwh) AS mean_kwh, max(energy_kwh) AS max_kwh, count(*) AS readings
      FROM d JOIN dt ON dt.day = d.ts::DATE GROUP BY day_type)
SELECT day_type, mean_kwh, max_kwh, readings, mean_kwh / sum(mean_kwh) OVER () * 100 AS share_pct FROM g"""


def period_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Mean load per meter on exam vs normal days and on Mondays vs other weekdays."""
    exams = F.broadcast(exam_calendar(read_table(spark, root, "event_days")))
    r = (readings(spark, root).where(F.col("energy_kwh").isNotNull())
         .withColumn("day", F.to_date("ts")).join(exams, "day", "left"))
    wd = weekday_of("ts")
    periods = F.array(F.when(F.col("is_exam") == 1, "exam").otherwise("normal"),
                      F.when(wd == 0, "monday").when(wd.between(1, 4), "other_weekday"))
    return (r.select("meter_id", "energy_kwh", F.explode(periods).alias("period"))
            .where(F.col("period").isNotNull())
            .groupBy("meter_id", "period")
            .agg(F.avg("energy_kwh").alias("mean_kwh"), F.count(F.lit(1)).alias("readings")))


PERIOD_BREAKDOWN_SQL = f"""WITH {DISTINCT_READINGS_CTE},
ex AS (SELECT DISTINCT day FROM event_days WHERE lower(trim(kind, ' \t\n\r')) = 'exam'),
r AS (SELECT meter_id, energy_kwh, ts, ex.day IS NOT NULL AS is_exam FROM d LEFT JOIN ex ON ex.day = d.ts::DATE
      WHERE energy_kwh IS NOT NULL),
p AS (SELECT meter_id, CASE WHEN is_exam THEN 'exam' ELSE 'normal' END AS period, energy_kwh FROM r
      UNION ALL SELECT meter_id, CASE WHEN isodow(ts) = 1 THEN 'monday' ELSE 'other_weekday' END, energy_kwh
      FROM r WHERE isodow(ts) <= 5)
SELECT meter_id, period, avg(energy_kwh) AS mean_kwh, count(*) AS readings FROM p GROUP BY 1, 2"""


