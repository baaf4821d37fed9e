"""Reviews of the metering fleet: data quality, sustainability over days, load by meal period, idle load and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import hour_of, is_weekend, weekday_of
from meterlake.functions.text import norm_label
from meterlake.plans.common import BUILDINGS_CTE, DISTINCT_READINGS_CTE, meter_buildings, readings
from meterlake.plans.meter_kpis import SUSTAINABILITY_SCORES_SQL, sustainability_scores
from meterlake.sources.tables import read_table

# Weekday meal periods: first and last hour, both included.
MEAL_PERIODS = {"breakfast": (7, 9), "lunch": (11, 14), "snacks": (15, 17), "dinner": (18, 20)}


def reading_quality(spark: SparkSession, root: str) -> DataFrame:
    """Resends, corrections, missing hours and bad energy values of every meter that is registered or reports.

    Rows are counted per meter and time, then per meter and hour, so a meter with a large share of all rows is
    spread over many tasks until only its hours are left.
    """
    per_time = (read_table(spark, root, "meter_readings").groupBy("meter_id", "ts")
                .agg(F.count("*").alias("rows"), F.count_distinct("reading_id").alias("ids"),
                     F.min_by("energy_kwh", "reading_id").alias("energy_kwh")))
    hour = F.datediff(F.to_date("ts"), F.lit("1970-01-01").cast("date")).cast("long") * 24 + hour_of("ts")
    counts = {"readings": F.count("*"), "resent_rows": F.sum(F.col("rows") - F.col("ids")),
              "corrections": F.sum(F.col("ids") - 1), "null_energy": F.count_if(F.col("energy_kwh").isNull()),
              "negative_energy": F.count_if(F.col("energy_kwh") < 0)}
    per_hour = (per_time.groupBy("meter_id", hour.alias("hour"))
                .agg(*(c.alias(name) for name, c in counts.items()), F.max("ts").alias("last_ts")))
    per_meter = per_hour.groupBy("meter_id").agg(
        *(F.sum(name).alias(name) for name in counts), F.max("last_ts").alias("last_ts"),
        (F.max("hour") - F.min("hour") + 1 - F.count("*")).alias("missing_hours"))
    registered = read_table(spark, root, "meters").select("meter_id").distinct().withColumn("registered", F.lit(True))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return per_meter.join(registered, "meter_id", "full").select(
        "meter_id", F.coalesce("registered", F.lit(False)).alias("registered"), count("readings"), count("resent_rows"),
        count("corrections"), count("missing_hours"), count("null_energy"), count("negative_energy"), "last_ts")


READING_QUALITY_SQL = f"""WITH {DISTINCT_READINGS_CTE},
raw AS (SELECT meter_id, count(*) AS n, count(DISTINCT reading_id) AS ids, count(DISTINCT ts) AS times,
  count(DISTINCT date_trunc('hour', ts)) AS hours, max(ts) AS last_ts,
  date_diff('hour', date_trunc('hour', min(ts)), date_trunc('hour', max(ts))) + 1 AS span FROM meter_readings GROUP BY 1),
bad AS (SELECT meter_id, count(*) FILTER (energy_kwh IS NULL) AS empty, count(*) FILTER (energy_kwh < 0) AS negative
  FROM d GROUP BY 1)
SELECT coalesce(raw.meter_id, m.meter_id) AS meter_id, m.meter_id IS NOT NULL AS registered, coalesce(times, 0) AS readings,
  coalesce(n - ids, 0) AS resent_rows, coalesce(ids - times, 0) AS corrections, coalesce(span - hours, 0) AS missing_hours,
  coalesce(empty, 0) AS null_energy, coalesce(negative, 0) AS negative_energy, last_ts
FROM raw JOIN bad USING (meter_id) FULL JOIN (SELECT DISTINCT meter_id FROM meters) m ON m.meter_id = raw.meter_id"""


def sustainability_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily sustainability score and CO2 figures per building, with the slope of the score over days."""
    per_meter = (sustainability_scores(spark, root).groupBy("meter_id", F.to_date("ts").alias("day"))
                 .agg(F.sum("score").alias("total"), F.count("score").alias("scored"),
                      F.sum("co2_kg").alias("co2_kg"), F.sum("co2_saved_kg").alias("co2_saved_kg")))
    daily = (per_meter.join(meter_buildings(spark, root), "meter_id").groupBy("building", "day")
             .agg(F.try_divide(F.sum("total"), F.sum("scored")).alias("score"),
                  F.coalesce(F.sum("co2_kg"), F.lit(0.0)).alias("co2_kg"),
                  F.coalesce(F.sum("co2_saved_kg"), F.lit(0.0)).alias("co2_saved_kg")))
    number = F.datediff("day", F.min("day").over(Window.partitionBy("building")))
    slope = F.regr_slope("score", "number").over(Window.partitionBy("building"))  # one row per day of the building
    return daily.withColumn("number", number).select("building", "day", "score", "co2_kg", "co2_saved_kg",
                                                     slope.alias("score_slope"))


SUSTAINABILITY_TREND_SQL = f"""WITH {BUILDINGS_CTE}, s AS ({SUSTAINABILITY_SCORES_SQL}),
t AS (SELECT building, ts::DATE AS day, avg(score) AS score, coalesce(sum(co2_kg), 0) AS co2_kg,
  coalesce(sum(co2_saved_kg), 0) AS co2_saved_kg FROM s JOIN b USING (meter_id) GROUP BY 1, 2)
SELECT *, CASE WHEN count(score) OVER (PARTITION BY building) > 1
  THEN regr_slope(score, day - DATE '2025-01-01') OVER (PARTITION BY building) END AS score_slope FROM t"""


def meal_period_load(spark: SparkSession, root: str, periods: dict[str, tuple[int, int]] = MEAL_PERIODS) -> DataFrame:
    """Load and footfall per building in the weekday meal periods and in all other hours."""
    meal = F.coalesce(*(F.when((weekday_of("ts") < 5) & hour_of("ts").between(*hours), name)
                        for name, hours in periods.items()), F.lit("other"))
    per_meter = (readings(spark, root).groupBy("meter_id", meal.alias("period"))
                 .agg(F.count("*").alias("readings"), F.sum("energy_kwh").alias("kwh"), F.count("energy_kwh").alias("measured"),
                      F.max("energy_kwh").alias("max_kwh"), F.sum("occupancy").alias("people"),
                      F.count("occupancy").alias("counted")))
    return (per_meter.join(meter_buildings(spark, root), "meter_id").groupBy("building", "period")
            .agg(F.sum("readings").alias("readings"), F.try_divide(F.sum("kwh"), F.sum("measured")).alias("mean_kwh"),
                 F.max("max_kwh").alias("max_kwh"), F.try_divide(F.sum("people"), F.sum("counted")).alias("mean_occupancy")))


MEAL_PERIOD_LOAD_SQL = f"""WITH {DISTINCT_READINGS_CTE}, {BUILDINGS_CTE}
SELECT building, CASE WHEN isodow(ts) > 5 THEN 'other' WHEN hour(ts) BETWEEN 7 AND 9 THEN 'breakfast'
    WHEN hour(ts) BETWEEN 11 AND 14 THEN 'lunch' WHEN hour(ts) BETWEEN 15 AND 17 THEN 'snacks'
    WHEN hour(ts) BETWEEN 18 AND 20 THEN 'dinner' ELSE 'other' END AS period,
  count(*) AS readings, avg(energy_kwh) AS mean_kwh, max(energy_kwh) AS max_kwh, avg(occupancy) AS mean_occupancy
FROM d JOIN b USING (meter_id) GROUP BY 1, 2"""


def idle_load(spark: SparkSession, root: str) -> DataFrame:
    """Energy that each meter's space uses while nobody is there, against its load in use."""
    idle = F.when(F.col("occupancy") == 0, F.col("energy_kwh"))
    active = F.when(F.col("occupancy") > 0, F.col("energy_kwh"))
    sums = (readings(spark, root).where("energy_kwh is not null and occupancy >= 0").groupBy("meter_id")
            .agg(F.avg(active).alias("active_mean"), F.avg(idle).alias("idle_mean"),
                 F.coalesce(F.sum(idle), F.lit(0.0)).alias("idle_kwh"), F.sum("energy_kwh").alias("total")))
    return sums.select("meter_id", "active_mean", "idle_mean", "idle_kwh",
                       (F.try_divide("idle_kwh", "total") * 100).alias("idle_share_pct"))


IDLE_LOAD_SQL = f"""WITH {DISTINCT_READINGS_CTE}
SELECT meter_id, avg(energy_kwh) FILTER (occupancy > 0) AS active_mean, avg(energy_kwh) FILTER (occupancy = 0) AS idle_mean,
  coalesce(sum(energy_kwh) FILTER (occupancy = 0), 0) AS idle_kwh,
  coalesce(sum(energy_kwh) FILTER (occupancy = 0), 0) / nullif(sum(energy_kwh), 0) * 100 AS idle_share_pct
FROM d WHERE energy_kwh IS NOT NULL AND occupancy >= 0 GROUP BY 1"""


def event_impact(spark: SparkSession, root: str) -> DataFrame:
    """Load per calendar event and building against what the same meters use at such hours on event-free days.

    Such hours: the same hour of day, on weekdays or on weekends.  Readings without a comparison are left out.
    """
    events = read_table(spark, root, "event_days").select("day", norm_label("kind").alias("kind")).distinct()
    days = F.broadcast(events.select("day").distinct().withColumn("is_event", F.lit(True)))  # a calendar: a few rows a year
    rows = (readings(spark, root).where("energy_kwh is not null").join(meter_buildings(spark, root), "meter_id")
            .select("meter_id", "building", "energy_kwh", F.to_date("ts").alias("day"), hour_of("ts").alias("hour"),
                    is_weekend("ts").alias("weekend")).join(days, "day", "left"))
    usual = rows.where("is_event is null").groupBy("meter_id", "hour", "weekend").agg(F.avg("energy_kwh").alias("expected"))
    impact = rows.where("is_event").join(usual, ["meter_id", "hour", "weekend"]).groupBy("day", "building").agg(
        F.count("*").alias("readings"), F.sum("energy_kwh").alias("actual_kwh"), F.sum("expected").alias("expected_kwh"))
    return impact.join(F.broadcast(events), "day").select(
        "day", "kind", "building", "readings", "actual_kwh", "expected_kwh",
        F.try_divide((F.col("actual_kwh") - F.col("expected_kwh")) * 100, F.col("expected_kwh")).alias("impact_pct"))


EVENT_IMPACT_SQL = f"""WITH {DISTINCT_READINGS_CTE}, {BUILDINGS_CTE},
e AS (SELECT DISTINCT day, lower(trim(kind, ' \t\n\r')) AS kind FROM event_days),
r AS (SELECT meter_id, building, energy_kwh, ts::DATE AS day, hour(ts) AS hour, isodow(ts) >= 6 AS weekend,
  ts::DATE IN (SELECT day FROM e) AS is_event FROM d JOIN b USING (meter_id) WHERE energy_kwh IS NOT NULL),
u AS (SELECT meter_id, hour, weekend, avg(energy_kwh) AS expected FROM r WHERE NOT is_event GROUP BY ALL)
SELECT e.day, e.kind, r.building, count(*) AS readings, sum(energy_kwh) AS actual_kwh, sum(expected) AS expected_kwh,
  (sum(energy_kwh) - sum(expected)) / nullif(sum(expected), 0) * 100 AS impact_pct
FROM r JOIN u USING (meter_id, hour, weekend) JOIN e USING (day) WHERE is_event GROUP BY ALL"""
