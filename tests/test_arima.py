"""ARIMA fits of many series at once: planted coefficients, brute-force likelihood, and the job over all meters."""

from __future__ import annotations

import math

import numpy as np
import pytest

from meterlake.operators import arima
from meterlake.plans import fleet_models


def _simulated(ar, ma, n, rng):
    shocks, x = rng.normal(size=n + 200), np.zeros(n + 200)
    for t in range(2, len(x)):
        x[t] = ar[0] * x[t - 1] + ar[1] * x[t - 2] + shocks[t] + ma[0] * shocks[t - 1] + ma[1] * shocks[t - 2]
    return x[200:]


def test_likelihood_matches_normal_density():
    rng = np.random.default_rng(1)
    ar, ma, n = [0.6, -0.3], [0.5, 0.2], 30
    x = _simulated(ar, ma, n, rng)
    x[[0, 1, 12, 13, 29]] = np.nan
    weights = [1.0]  # of past shocks
    for j in range(1, 400):
        weights.append((ma[j - 1] if j <= 2 else 0) + sum(a * weights[j - i] for i, a in enumerate(ar, 1) if i <= j))
    weights = np.array(weights)
    covariance = np.array([[weights[:400 - abs(i - j)] @ weights[abs(i - j):] for j in range(n)] for i in range(n)])
    seen = ~np.isnan(x)
    known, c = x[seen], covariance[np.ix_(seen, seen)]
    variance = known @ np.linalg.solve(c, known) / len(known)
    expected = -0.5 * (len(known) * math.log(2 * math.pi * variance) + np.linalg.slogdet(c)[1] + len(known))
    errors, variances, _ = arima.kalman(x[:, None], np.array(ar)[:, None], np.array(ma)[:, None])
    got, shock_variance = arima.log_likelihood(errors, variances)
    assert got[0] == pytest.approx(expected, abs=1e-8)
    assert shock_variance[0] == pytest.approx(variance, abs=1e-10)


def test_planted_coefficients_are_recovered_side_by_side():
    rng = np.random.default_rng(2)
    planted = [([0.5, -0.3], [0.4, 0.3]), ([-0.6, 0.2], [0.7, 0.1]), ([1.2, -0.5], [-0.3, 0.4])]
    lengths = [4000, 6000, 5000]
    values = np.full((6000, 3), np.nan)
    for i, ((ar, ma), n) in enumerate(zip(planted, lengths)):
        values[-n:, i] = 10.0 ** i * _simulated(ar, ma, n, rng)
    model = arima.fit(values)
    for i, (ar, ma) in enumerate(planted):
        assert model.ar[:, i] == pytest.approx(ar, abs=0.12)
        assert model.ma[:, i] == pytest.approx(ma, abs=0.12)
        assert math.sqrt(model.variance[i]) == pytest.approx(10.0 ** i, rel=0.05)
        alone = arima.fit(values[-lengths[i]:, i:i + 1])
        assert alone.log_likelihood[0] == pytest.approx(model.log_likelihood[i], abs=1e-3)


def test_bounds_hold_as_many_future_values_as_they_promise():
    rng = np.random.default_rng(3)
    levels = np.cumsum([_simulated([0.5, -0.2], [0.3, 0.1], 612, rng) for _ in range(200)], 1).T
    model = arima.fit(np.diff(levels[:600], axis=0))
    expected, width = arima.forecast(model, levels[599], 12, alpha=0.2)
    inside = np.abs(levels[600:] - expected) <= width
    assert 0.72 < inside.mean() < 0.88


def test_coefficients_survive_the_way_through_unbounded_numbers():
    ar = np.array([[0.5, 1.2], [-0.3, -0.5], [0.1, 0.05]])
    assert arima.stable(arima.unbounded(ar)) == pytest.approx(ar)


def test_every_meter_gets_a_forecast_or_a_reason(spark, sf001):
    found = fleet_models.arima_fleet_forecast(spark, sf001, steps=3).toPandas()
    series = fleet_models.stationarity_screen(spark, sf001).toPandas().set_index("meter_id")["n"]
    assert set(found["meter_id"]) == set(series[series > 0].index)
    fitted = found[found["status"] == "ok"]
    assert len(fitted) and (fitted.groupby("meter_id").size() == 3).all()
    assert (fitted["lower"] < fitted["forecast"]).all() and (fitted["forecast"] < fitted["upper"]).all()
    assert (found[found["status"] == "too_short"]["meter_id"].map(series) < 50).all()


def test_short_and_constant_series_say_why(spark):
    hours = np.datetime64("2025-01-01T00") + np.arange(100).astype("timedelta64[h]")
    rows = [(1, h.item(), 5.0) for h in hours] + [(2, h.item(), float(i % 7)) for i, h in enumerate(hours[:20])]
    series = spark.createDataFrame(rows, "meter_id long, hour_ts timestamp_ntz, energy_kwh double")
    found = fleet_models.forecast_meters(series, steps=2).collect()
    assert {(r["meter_id"], r["status"], r["forecast"]) for r in found} == {(1, "constant", None), (2, "too_short", None)}
