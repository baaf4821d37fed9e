"""Scheduled dashboard refresh: load new readings, rebuild the dashboard tables, retrain the load models.

Each output is published as ``<out>/<table>/run=<run_id>``; Spark marks a
complete write with ``_SUCCESS``, and readers take the newest complete run, so
a table switches from the previous run to the new one in one step.  A step
whose output for this run already exists is skipped, so a run that failed part
way is restarted with the same ``run_id`` and continues after the last
completed step; a rerun of a finished run rewrites nothing and reports the same
counts.  The tables and models are built from the loaded readings, which are
freed of resends and corrections once, while loading.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.calendar import hour_of, weekday_of
from meterlake.operators import profiles as P
from meterlake.operators.loading import first_arrivals, merge_readings, stored_readings
from meterlake.operators.readings import buildings
from meterlake.plans import load_models as LM
from meterlake.plans.meter_kpis import carbon_from, summary_from
from meterlake.session import checkpoint_dir
from meterlake.sources.paths import exists, list_names
from meterlake.sources.tables import read_table

DASHBOARD_TABLES = ["hourly_profile", "group_hour_heatmap", "weekly_heatmap", "daily_totals", "carbon_kpis",
                    "series_summary"]


def _complete(spark: SparkSession, path: str) -> bool:
    return exists(spark, os.path.join(path, "_SUCCESS"))


def publish(df: DataFrame, out: str, name: str, run_id: str) -> int:
    """Write ``df`` as run ``run_id`` of table ``name`` (skipped when already complete); return its rows."""
    spark = df.sparkSession
    path = os.path.join(out, name, f"run={run_id}")
    if not _complete(spark, path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def read_latest(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The newest complete run of a published table."""
    runs = sorted(n for n in list_names(spark, os.path.join(out, name)) if n.startswith("run="))
    for r in reversed(runs):
        path = os.path.join(out, name, r)
        if _complete(spark, path):
            return spark.read.parquet(path)
    raise FileNotFoundError(f"no complete run of {name}")


def dashboard_tables(distinct: DataFrame, bld: DataFrame) -> dict[str, DataFrame]:
    """The dashboard tables from distinct readings and the meter -> building lookup."""
    return {
        "hourly_profile": P.hourly_profile(distinct),
        "group_hour_heatmap": P.group_profile(distinct, bld, "building", {"hour": P.HOURS},
                                              {"hour": hour_of("ts")}).select("building", "hour", "mean_kwh"),
        "weekly_heatmap": P.group_profile(distinct, bld, "building", {"weekday": P.WEEKDAYS, "hour": P.HOURS},
                                          {"weekday": weekday_of("ts"), "hour": hour_of("ts")})
        .select("building", "weekday", "hour", "mean_kwh"),
        "daily_totals": distinct.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
            F.sum("energy_kwh").alias("energy_kwh"), F.sum("solar_kwh").alias("solar_kwh"),
            F.count(F.lit(1)).alias("readings")),
        "carbon_kpis": carbon_from(distinct, bld),
        "series_summary": summary_from(distinct, bld),
    }


def refresh(spark: SparkSession, root: str, out: str, run_id: str | None = None) -> DataFrame:
    """One scheduled run: load, dashboard tables, models.  Returns (table_name, rows_written)."""
    run_id = run_id or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    checkpoint_dir(spark)
    raw = read_table(spark, root, "meter_readings")
    meters = read_table(spark, root, "meters")
    counts: list[tuple[str, int]] = []
    clean_path = os.path.join(out, "load_meter_readings")
    merge_readings(spark, raw, meters, clean_path)
    counts.append(("load_meter_readings", stored_readings(spark, clean_path).count()))
    distinct = first_arrivals(spark, clean_path)
    bld = buildings(meters)
    for name, df in dashboard_tables(distinct, bld).items():
        counts.append((name, publish(df, out, name, run_id)))
    model_path = os.path.join(out, "energy_regression", f"run={run_id}")
    if not _complete(spark, model_path):
        LM.energy_regression(spark, root, path=model_path, distinct=distinct)
    counts.append(("energy_regression", spark.read.parquet(model_path).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written long")


def dashboard_refresh(spark: SparkSession, root: str, out: str | None = None, run_id: str | None = None) -> DataFrame:
    """Run the scheduled refresh into ``out``.

    Without ``out`` a fresh folder under the shared checkpoint folder is used, so the clean table starts
    empty; a scheduler passes the same ``out`` every run so the load merges incrementally.
    """
    import uuid
    out = out or os.path.join(checkpoint_dir(spark), "dashboard", uuid.uuid4().hex[:12])
    return refresh(spark, root, out, run_id)


def _refresh_sql() -> str:
    from meterlake.plans import meter_kpis as MK
    from meterlake.plans import meter_profiles as MP
    from meterlake.plans.common import BUILDINGS_CTE, DISTINCT_READINGS_CTE
    parts = [("load_meter_readings", MK.LOAD_METER_READINGS_SQL), ("hourly_profile", MP.HOURLY_PROFILE_SQL),
             ("group_hour_heatmap", MP.GROUP_HOUR_HEATMAP_SQL), ("weekly_heatmap", MP.WEEKLY_HEATMAP_SQL),
             ("daily_totals", MP.DAILY_TOTALS_SQL), ("carbon_kpis", MK.CARBON_KPIS_SQL),
             ("series_summary", MK.SERIES_SUMMARY_SQL)]
    models = f"""WITH {DISTINCT_READINGS_CTE}, {BUILDINGS_CTE}
SELECT DISTINCT b.building FROM d JOIN b USING (meter_id)
WHERE ('0x' || substr(md5('42:' || reading_id::VARCHAR), 1, 8))::BIGINT % 5 <> 0
  AND energy_kwh IS NOT NULL AND outdoor_temp_c IS NOT NULL AND weather IS NOT NULL AND occupancy IS NOT NULL"""
    parts.append(("energy_regression", models))
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows_written"
                                for name, sql in parts)


# Row counts the refresh must report: each table's count by its own statement.
DASHBOARD_REFRESH_SQL = _refresh_sql()
