"""Fleet time-series jobs: stationarity screen and ARIMA forecasts for every meter's hourly series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import arima
from meterlake.operators import timeseries as T
from meterlake.plans.series_jobs import clean_series

ADF_SCHEMA = "meter_id long, n long, used_lag int, adf_stat double, p_value double, stationary boolean"


def _series(spark: SparkSession, root: str) -> DataFrame:
    """Hourly series with leading nulls removed."""
    return clean_series(spark, root).where(F.col("energy_kwh").isNotNull()).select("meter_id", "hour_ts", "energy_kwh")


def stationarity_screen(spark: SparkSession, root: str, min_n: int = 20) -> DataFrame:
    """Augmented Dickey-Fuller test per meter; stationary when p <= 0.05.

    Every meter with readings gets a row; a series with fewer than ``min_n``
    values (after its leading nulls) gets nulls.
    """

    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        y = pdf.sort_values("hour_ts")["energy_kwh"].to_numpy(dtype=float)
        y = y[np.argmax(~np.isnan(y)):] if np.any(~np.isnan(y)) else y[:0]
        n, lag, stat, p = T.adf_test(y, min_n)
        return pd.DataFrame([{"meter_id": int(pdf["meter_id"].iloc[0]), "n": n, "used_lag": lag, "adf_stat": stat,
                              "p_value": p, "stationary": None if p is None else bool(p <= 0.05)}])

    series = clean_series(spark, root).select("meter_id", "hour_ts", "energy_kwh")
    return series.groupBy("meter_id").applyInPandas(test, ADF_SCHEMA)


ARIMA_SCHEMA = ("meter_id long, step int, hour_ts timestamp_ntz, forecast double, lower double, upper double, "
                "aic double, bic double, mae double, rmse double, mean_residual double, status string")
#: Meters that are fitted side by side in one task.
METERS_AT_ONCE = 256


def arima_fleet_forecast(spark: SparkSession, root: str, steps: int = 24, alpha: float = 0.05,
                         order: tuple[int, int] = (2, 2), min_n: int = 50) -> DataFrame:
    """Next ``steps`` hours of every meter's hourly series; see ``forecast_meters``."""
    return forecast_meters(_series(spark, root), steps, alpha, order, min_n)


def forecast_meters(series: DataFrame, steps: int = 24, alpha: float = 0.05, order: tuple[int, int] = (2, 2),
                    min_n: int = 50) -> DataFrame:
    """ARIMA(p,1,q) per meter by exact likelihood: the next hours with (1 - ``alpha``) bounds, AIC, BIC and the
    in-sample one-step errors.

    ``series`` has one row per ``meter_id`` and ``hour_ts`` with a filled ``energy_kwh``.  A series with fewer than
    ``min_n`` values ("too_short") or whose hourly changes are all equal ("constant") gets one row with that status.
    """
    p, q = order

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), METERS_AT_ONCE):
                yield _forecasts(batch[start:start + METERS_AT_ONCE], steps, alpha, p, q, min_n)

    hours = F.sort_array(F.collect_list(F.struct("hour_ts", "energy_kwh")))
    tasks = series.sparkSession.sparkContext.defaultParallelism
    return (series.groupBy("meter_id").agg(hours.alias("hours"))
            .select("meter_id", F.element_at("hours", -1)["hour_ts"].alias("last_ts"), F.col("hours.energy_kwh").alias("energy"))
            .repartition(tasks, "meter_id").mapInPandas(fit, ARIMA_SCHEMA))


def _forecasts(meters: pd.DataFrame, steps: int, alpha: float, p: int, q: int, min_n: int) -> pd.DataFrame:
    changes = [np.diff(np.asarray(energy, float)) for energy in meters["energy"]]
    status = np.array(["too_short" if len(c) + 1 < min_n else "constant" if np.ptp(c) == 0 else "ok" for c in changes])
    rows = [meters.loc[status != "ok", ["meter_id"]].assign(status=status[status != "ok"])]
    usable = meters[status == "ok"]
    if len(usable):
        changes = [c for c, s in zip(changes, status, strict=True) if s == "ok"]
        values = np.full((max(map(len, changes)), len(changes)), np.nan)
        for column, change in zip(values.T, changes, strict=True):
            column[-len(change):] = change
        model = arima.fit(values, p, q)
        expected, width = arima.forecast(model, np.array([e[-1] for e in usable["energy"]]), steps, alpha)
        n, free = np.sum(~np.isnan(values), 0), p + q + 1
        per_meter = pd.DataFrame({
            "meter_id": usable["meter_id"].to_numpy(), "last_ts": usable["last_ts"].to_numpy(),
            "aic": 2 * free - 2 * model.log_likelihood, "bic": free * np.log(n) - 2 * model.log_likelihood,
            "mae": np.nanmean(np.abs(model.errors), 0), "rmse": np.sqrt(np.nanmean(model.errors ** 2, 0)),
            "mean_residual": np.nanmean(model.errors, 0), "status": "ok"})
        for step in range(steps):
            rows.append(per_meter.assign(step=step + 1, hour_ts=per_meter["last_ts"] + pd.Timedelta(hours=step + 1),
                                         forecast=expected[step], lower=expected[step] - width[step],
                                         upper=expected[step] + width[step]))
    found = pd.concat(rows).reindex(columns=[name.split()[0] for name in ARIMA_SCHEMA.split(", ")])
    return found.astype({"hour_ts": "datetime64[ns]"})
