"""Meter KPI, listing and preparation jobs."""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import hour_of
from meterlake.functions.numeric import round_half_up
from meterlake.functions.text import norm_label
from meterlake.operators.loading import merge_readings, stored_readings
from meterlake.operators.ranking import series_positions, top_n_per_key
from meterlake.operators.readings import distinct_readings, label_day_types, quarantine_readings
from meterlake.plans.common import BUILDINGS_CTE, DISTINCT_READINGS_CTE, meter_buildings, readings, rnd
from meterlake.session import checkpoint_dir
from meterlake.sources.tables import read_table

CO2_KG_PER_KWH = 0.82  # grid emission factor, kg CO2 per kWh


def carbon_kpis(spark: SparkSession, root: str, factor: float = CO2_KG_PER_KWH) -> DataFrame:
    """CO2 from energy, CO2 saved by solar, saved percentage and net, per building and campus-wide.

    Readings are summed per meter first; only that per-meter table meets the
    meter lookup, and ``rollup`` adds the campus row (building null).
    """
    return carbon_from(readings(spark, root), meter_buildings(spark, root), factor)


def carbon_from(distinct: DataFrame, bld: DataFrame, factor: float = CO2_KG_PER_KWH) -> DataFrame:
    per_meter = distinct.groupBy("meter_id").agg(F.sum("energy_kwh").alias("e"), F.sum("solar_kwh").alias("s"))
    j = per_meter.join(bld, "meter_id")
    g = j.rollup("building").agg(F.coalesce(F.sum("e"), F.lit(0.0)).alias("e"),
                                 F.coalesce(F.sum("s"), F.lit(0.0)).alias("s"))
    total = round_half_up(F.col("e") * factor, 2)
    saved = round_half_up(F.col("s") * factor, 2)
    g = g.select("building", total.alias("co2_total_kg"), saved.alias("co2_saved_kg"))
    pct = round_half_up(F.col("co2_saved_kg") / F.greatest(F.col("co2_total_kg"), F.lit(1.0)) * 100, 1)
    return g.select("building", "co2_total_kg", "co2_saved_kg", pct.alias("saved_pct"),
                    (F.col("co2_total_kg") - F.col("co2_saved_kg")).alias("net_kg"))


CARBON_KPIS_SQL = f"""WITH {DISTINCT_READINGS_CTE}, {BUILDINGS_CTE},
g AS (SELECT b.building, coalesce(sum(energy_kwh), 0) AS e, coalesce(sum(solar_kwh), 0) AS s
      FROM d JOIN b USING (meter_id) GROUP BY ROLLUP (b.building)),
r AS (SELECT building, {rnd("e * 0.82")} AS co2_total_kg, {rnd("s * 0.82")} AS co2_saved_kg FROM g)
SELECT building, co2_total_kg, co2_saved_kg, {rnd("co2_saved_kg / greatest(co2_total_kg, 1) * 100", 1)} AS saved_pct,
  co2_total_kg - co2_saved_kg AS net_kg FROM r"""


def sustainability_columns(df: DataFrame, factor: float = CO2_KG_PER_KWH) -> DataFrame:
    e = F.col("energy_kwh")
    solar = F.coalesce(F.col("solar_kwh"), F.lit(0.0))
    raw = F.lit(50.0) + F.lit(100.0) * solar / F.greatest(e, F.lit(1.0)) - F.lit(20.0) * e / F.lit(80.0)
    score = F.when(e.isNotNull(), F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
    return df.select("meter_id", "ts", (e * factor).alias("co2_kg"), (solar * factor).alias("co2_saved_kg"),
                     score.alias("score"))


def sustainability_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per-reading CO2, CO2 saved and a 0-100 sustainability score."""
    return sustainability_columns(readings(spark, root))


SUSTAINABILITY_SCORES_SQL = f"""WITH {DISTINCT_READINGS_CTE}
SELECT meter_id, ts, 0.82 * energy_kwh AS co2_kg, 0.82 * coalesce(solar_kwh, 0) AS co2_saved_kg,
  CASE WHEN energy_kwh IS NOT NULL THEN least(greatest(50 + 100 * coalesce(solar_kwh, 0) / greatest(energy_kwh, 1)
    - 20 * energy_kwh / 80, 0), 100) END AS score FROM d"""


def histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram between the least and greatest value, all bins present.

    The two fitted scalars (lo, hi) form a one-row table that is broadcast to
    every row; the per-bin counts are a grouped aggregate.
    """
    v = df.where(F.col(value).isNotNull()).select(F.col(value).alias("_v"))
    stats = v.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = v.join(F.broadcast(stats)).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = stats.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("values_in_bin")))


def score_histogram(spark: SparkSession, root: str, bins: int = 50) -> DataFrame:
    """Histogram of sustainability scores in 50 equal-width bins."""
    return histogram(sustainability_scores(spark, root), "score", bins)


SCORE_HISTOGRAM_SQL = f"""WITH {DISTINCT_READINGS_CTE},
s AS (SELECT least(greatest(50 + 100 * coalesce(solar_kwh, 0) / greatest(energy_kwh, 1) - 20 * energy_kwh / 80, 0), 100) AS v
      FROM d WHERE energy_kwh IS NOT NULL),
st AS (SELECT min(v) AS lo, max(v) AS hi FROM s),
c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((v - lo) / ((hi - lo) / 50))::INT + 1, 50) END AS bin, count(*) AS n
      FROM s, st GROUP BY 1)
SELECT g.bin::INT AS bin, lo + (g.bin - 1) * ((hi - lo) / 50) AS lower, lo + g.bin * ((hi - lo) / 50) AS upper,
  coalesce(c.n, 0) AS values_in_bin
FROM st CROSS JOIN (SELECT range AS bin FROM range(1, 51)) g LEFT JOIN c ON c.bin = g.bin"""


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Readings, mean / min / max energy, time span and meter count per building."""
    return summary_from(readings(spark, root), meter_buildings(spark, root))


def summary_from(distinct: DataFrame, bld: DataFrame) -> DataFrame:
    per_meter = distinct.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("energy_kwh").alias("s"), F.count("energy_kwh").alias("c"),
        F.min("energy_kwh").alias("lo"), F.max("energy_kwh").alias("hi"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    j = per_meter.join(bld, "meter_id")
    return j.groupBy("building").agg(
        F.sum("n").alias("readings"), F.try_divide(F.sum("s"), F.sum("c")).alias("mean_kwh"),
        F.min("lo").alias("min_kwh"), F.max("hi").alias("max_kwh"), F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"), F.count("meter_id").alias("meters"))


SERIES_SUMMARY_SQL = f"""WITH {DISTINCT_READINGS_CTE}, {BUILDINGS_CTE}
SELECT b.building, count(*) AS readings, avg(energy_kwh) AS mean_kwh, min(energy_kwh) AS min_kwh,
  max(energy_kwh) AS max_kwh, min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT meter_id) AS meters
FROM d JOIN b USING (meter_id) GROUP BY b.building"""


def building_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted buildings (trimmed, lower-cased) with their meter counts."""
    m = read_table(spark, root, "meters")
    return (m.groupBy(norm_label("building").alias("building"))
            .agg(F.count("meter_id").alias("meters")).orderBy("building"))


BUILDING_LIST_SQL = """SELECT lower(trim(building, ' \t\n\r')) AS building, count(meter_id) AS meters
FROM meters GROUP BY 1 ORDER BY 1"""


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading of every meter (greatest ts), nulls allowed."""
    r = readings(spark, root)
    latest = r.groupBy("meter_id").agg(
        F.max_by(F.struct("ts", "reading_id", "energy_kwh", "occupancy", "outdoor_temp_c"), "ts").alias("x"))
    return latest.select("meter_id", "x.ts", "x.reading_id", "x.energy_kwh", "x.occupancy", "x.outdoor_temp_c")


LATEST_READING_SQL = f"""WITH {DISTINCT_READINGS_CTE}
SELECT meter_id, ts, reading_id, energy_kwh, occupancy, outdoor_temp_c FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC) AS k FROM d) WHERE k = 1"""


def series_tail(spark: SparkSession, root: str, n: int = 240) -> DataFrame:
    """Last ``n`` readings of each meter, ``pos`` 1 for the oldest kept."""
    tail = top_n_per_key(readings(spark, root).select("meter_id", "ts", "energy_kwh"), ["meter_id"], ["ts"], n)
    w = Window.partitionBy("meter_id").orderBy("ts")
    return tail.select("meter_id", F.row_number().over(w).alias("pos"), "ts", "energy_kwh")


SERIES_TAIL_SQL = f"""WITH {DISTINCT_READINGS_CTE},
t AS (SELECT meter_id, ts, energy_kwh FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC) AS k FROM d) WHERE k <= 240)
SELECT meter_id, row_number() OVER (PARTITION BY meter_id ORDER BY ts)::INT AS pos, ts, energy_kwh FROM t"""


def timeline_prefix(spark: SparkSession, root: str, days: int = 30, span_days: int = 90) -> DataFrame:
    """First max(floor(n * days / span_days), 24) readings of each meter, by time."""
    r = readings(spark, root).select("meter_id", "ts", "energy_kwh")
    keep = r.groupBy("meter_id").agg(
        F.greatest(F.floor(F.count(F.lit(1)) * days / span_days), F.lit(24)).alias("_k"))
    pos = series_positions(r, ["meter_id"], ["ts"])
    return (pos.join(keep, "meter_id").where(F.col("pos") <= F.col("_k"))
            .select("meter_id", "pos", "ts", "energy_kwh"))


TIMELINE_PREFIX_SQL = f"""WITH {DISTINCT_READINGS_CTE},
p AS (SELECT meter_id, ts, energy_kwh, row_number() OVER (PARTITION BY meter_id ORDER BY ts)::INT AS pos,
      count(*) OVER (PARTITION BY meter_id) AS n FROM d)
SELECT meter_id, pos, ts, energy_kwh FROM p WHERE pos <= greatest(floor(n * 30 / 90), 24)"""

SPAN_START = _dt.date(2025, 1, 6)  # first day of the reporting span (a Monday)


def evening_peaks(spark: SparkSession, root: str, start=SPAN_START, hours=(18, 22)) -> DataFrame:
    """Daily evening peak per meter and its least-squares trend over days."""
    r = readings(spark, root).where(F.col("energy_kwh").isNotNull() & hour_of("ts").between(*hours))
    daily = r.groupBy("meter_id", F.to_date("ts").alias("day")).agg(F.max("energy_kwh").alias("peak_kwh"))
    daily = daily.withColumn("day_index", F.datediff("day", F.lit(start)))
    w = Window.partitionBy("meter_id")  # one row per meter-day: bounded by the span in days
    return daily.select("meter_id", "day", "day_index", "peak_kwh",
                        F.regr_slope("peak_kwh", "day_index").over(w).alias("trend_slope"),
                        F.regr_intercept("peak_kwh", "day_index").over(w).alias("trend_intercept"))


EVENING_PEAKS_SQL = f"""WITH {DISTINCT_READINGS_CTE},
p AS (SELECT meter_id, ts::DATE AS day, (ts::DATE - DATE '2025-01-06')::INT AS day_index, max(energy_kwh) AS peak_kwh
      FROM d WHERE energy_kwh IS NOT NULL AND hour(ts) BETWEEN 18 AND 22 GROUP BY 1, 2, 3)
SELECT meter_id, day, day_index, peak_kwh,
  CASE WHEN var_pop(day_index) OVER (PARTITION BY meter_id) > 0
       THEN regr_slope(peak_kwh, day_index) OVER (PARTITION BY meter_id) END AS trend_slope,
  CASE WHEN var_pop(day_index) OVER (PARTITION BY meter_id) > 0
       THEN regr_intercept(peak_kwh, day_index) OVER (PARTITION BY meter_id) END AS trend_intercept FROM p"""


def meter_drilldown(spark: SparkSession, root: str, building: str | None = None, day_type: str | None = None,
                    start: str | None = None, end: str | None = None) -> DataFrame:
    """Readings filtered by building (exact stored text), day type and an inclusive time range."""
    r = readings(spark, root)
    if start is not None:
        r = r.where(F.col("ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        r = r.where(F.col("ts") <= F.lit(end).cast("timestamp_ntz"))
    m = read_table(spark, root, "meters").select("meter_id", "building")
    if building is not None:
        m = m.where(F.col("building") == building)
    j = r.join(m, "meter_id").withColumn("day", F.to_date("ts"))
    j = label_day_types(j, read_table(spark, root, "event_days"))
    if day_type is not None:
        j = j.where(F.col("day_type") == day_type)
    return j.select("meter_id", "ts", "building", "day_type", "energy_kwh")


METER_DRILLDOWN_SQL = f"""WITH {DISTINCT_READINGS_CTE},
ev AS (SELECT DISTINCT day FROM event_days WHERE lower(trim(kind, ' \t\n\r')) IN ('sports_event', 'exam'))
SELECT d.meter_id, d.ts, m.building,
  CASE WHEN ev.day IS NOT NULL THEN 'event' WHEN isodow(d.ts) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
  d.energy_kwh
FROM d JOIN meters m USING (meter_id) LEFT JOIN ev ON ev.day = d.ts::DATE"""


def split_label(key, seed: int = 42, test_mod: int = 5):
    """'test' when the first 8 hex digits of md5('<seed>:<key>') are divisible by ``test_mod``."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string") if isinstance(key, str)
                                          else key.cast("string"))), 1, 8), 16, 10).cast("long")
    return F.when(h % test_mod == 0, F.lit("test")).otherwise(F.lit("train"))


def holdout_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Reproducible 80/20 split of distinct readings by a hash of the reading id."""
    return readings(spark, root).select("meter_id", "ts", "reading_id", split_label("reading_id", seed).alias("split"))


HOLDOUT_SPLIT_SQL = f"""WITH {DISTINCT_READINGS_CTE}
SELECT meter_id, ts, reading_id,
  CASE WHEN ('0x' || substr(md5('42:' || reading_id::VARCHAR), 1, 8))::BIGINT % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM d"""

MEASURES = ("energy_kwh", "occupancy", "outdoor_temp_c", "solar_kwh")


def correlation_matrix(spark: SparkSession, root: str, measures=MEASURES) -> DataFrame:
    """Pearson correlation and pair count for every unordered pair of measures, in one pass."""
    r = readings(spark, root)
    pairs = [(x, y) for i, x in enumerate(measures) for y in measures[i + 1:]]
    aggs = []
    for i, (x, y) in enumerate(pairs):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"), F.corr(F.col(x).cast("double"), F.col(y).cast("double")).alias(f"c{i}")]
    one = r.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"n{i}").alias("n"),
                              F.col(f"c{i}").alias("corr")) for i, (x, y) in enumerate(pairs)])
    out = one.select(F.explode(rows).alias("p")).select("p.*")
    return out.withColumn("corr", F.when((F.col("n") >= 2) & ~F.isnan("corr"), F.col("corr")))


CORRELATION_MATRIX_SQL = f"""WITH {DISTINCT_READINGS_CTE},
p AS (
  {" UNION ALL ".join(f"SELECT '{x}' AS x, '{y}' AS y, count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS n, corr({y}, {x}) AS c FROM d"
                      for i, x in enumerate(MEASURES) for y in MEASURES[i + 1:])})
SELECT x, y, n, CASE WHEN n >= 2 AND NOT isnan(c) THEN c END AS corr FROM p"""


def load_meter_readings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Load the readings into a table partitioned by reading_date and return the accepted ones.

    ``path`` names a table to merge into; without it a new one is written.  Rejects: :func:`quarantined_readings`.
    """
    path = path or os.path.join(checkpoint_dir(spark), f"readings-{uuid.uuid4().hex}")
    merge_readings(spark, read_table(spark, root, "meter_readings"), read_table(spark, root, "meters"), path)
    return stored_readings(spark, path)


LOAD_METER_READINGS_SQL = f"""WITH {DISTINCT_READINGS_CTE}
SELECT meter_id, ts, reading_id, energy_kwh, occupancy, outdoor_temp_c, weather, solar_kwh, ingested_at,
  ts::DATE AS reading_date
FROM d WHERE meter_id IN (SELECT meter_id FROM meters) AND NOT coalesce(energy_kwh < 0, false)"""


def quarantined_readings(spark: SparkSession, root: str) -> DataFrame:
    """Distinct readings rejected on load, with their reason."""
    raw = read_table(spark, root, "meter_readings")
    q = quarantine_readings(distinct_readings(raw), read_table(spark, root, "meters"))
    return q.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


QUARANTINED_READINGS_SQL = f"""WITH {DISTINCT_READINGS_CTE},
q AS (SELECT d.*, CASE WHEN NOT EXISTS (SELECT 1 FROM meters m WHERE m.meter_id = d.meter_id) THEN 'unknown_meter'
                       WHEN d.energy_kwh < 0 THEN 'negative_energy' END AS reason FROM d)
SELECT * FROM q WHERE reason IS NOT NULL"""
