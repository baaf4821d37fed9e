"""Forecast jobs against plain calculations over small made-up series."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from meterlake.plans import forecasts
from tests.conftest import data_root

START = dt.date(2025, 1, 6)


def _days(spark, series: dict[int, dict[int, float]], value: str):
    """``series``: meter -> day number -> value."""
    rows = [(meter, START + dt.timedelta(day), v) for meter, days in series.items() for day, v in days.items()]
    return spark.createDataFrame(rows, f"meter_id long, day date, {value} double")


def test_next_peak_matches_least_squares(spark):
    rng = np.random.default_rng(3)
    series = {1: {d: float(rng.uniform(5, 9)) for d in range(60)}, 2: {d: 4.0 for d in range(5)},
              3: {d: float(rng.uniform(5, 9)) for d in range(40) if d != 37}, 4: {d: 2.0 + d % 7 for d in range(30)}}
    got = {r.meter_id: r for r in forecasts.next_peaks(_days(spark, series, "peak_kwh")).collect()}
    assert set(got) == set(series)
    for meter, peaks in series.items():
        lags = lambda d: [peaks.get(d - i) for i in range(1, 8)]
        samples = [d for d in sorted(peaks) if None not in lags(d)]
        cut, ahead, row = len(samples) * 4 // 5, max(peaks) + 1, got[meter]
        assert (row.n_train, row.n_test, row.forecast_day) == (cut, len(samples) - cut, START + dt.timedelta(ahead))
        if not samples:
            assert row.predicted_kwh is None and row.mae is None and row.naive_mae is None
            continue
        x, y = np.array([lags(d) for d in samples]), np.array([peaks[d] for d in samples])
        b = np.linalg.pinv(x[:cut] - x[:cut].mean(0), rcond=1e-9) @ (y[:cut] - y[:cut].mean())
        predict = lambda v: y[:cut].mean() + (v - x[:cut].mean(0)) @ b
        assert row.mae == pytest.approx(np.abs(predict(x[cut:]) - y[cut:]).mean(), abs=1e-6)
        assert row.naive_mae == pytest.approx(np.abs(x[cut:, 6] - y[cut:]).mean())
        if None in lags(ahead):
            assert row.predicted_kwh is None
        else:
            assert row.predicted_kwh == pytest.approx(predict(np.array(lags(ahead))), abs=1e-6)


def test_backtest_scores_both_engines(spark):
    weekly = {d: 100.0 + 30 * (d % 7 >= 5) for d in range(70)}
    got = {r.meter_id: r for r in forecasts.backtest(_days(spark, {
        1: weekly, 2: {d: 5.0 for d in range(10)}, 3: {d: 10.0 + d % 2 for d in range(20)}}, "energy_kwh")).collect()}
    assert (got[1].n_train, got[1].n_test, got[1].best_engine) == (56, 14, "seasonal")
    level = (5 * 100 + 2 * 130) / 7
    assert got[1].trailing_mae == pytest.approx((10 * abs(100 - level) + 4 * abs(130 - level)) / 14)
    assert got[1].trailing_coverage == pytest.approx(10 / 14)
    assert got[1].seasonal_mae < 3
    assert tuple(got[2])[1:] == (0, 10, None, None, None, None, None)
    assert (got[3].n_train, got[3].seasonal_mae, got[3].best_engine) == (6, None, "trailing_mean")


def test_every_meter_with_days_has_a_seasonal_forecast(spark):
    root = os.path.join(data_root(), "sf0.001")
    meters = forecasts.trailing_mean_forecast(spark, root).select("meter_id", "day")
    seasonal = forecasts.seasonal_forecast(spark, root)
    assert seasonal.where("yhat is null or yhat_lower > yhat_upper").count() == 0
    assert sorted(meters.collect()) == sorted(seasonal.select("meter_id", "day").collect())
