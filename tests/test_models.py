"""Model operators against brute-force computations and planted signals."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.operators import models as MD
from meterlake.operators import timeseries as T
from meterlake.operators.clustering import fleet_kmeans
from meterlake.operators import isolation as ISO


def _frame(spark, X, y, groups):
    rows = [(int(g), *map(float, x), float(t)) for g, x, t in zip(groups, X, y)]
    names = [f"x{i}" for i in range(X.shape[1])]
    return spark.createDataFrame(rows, ["g"] + names + ["y"]), names


def test_fleet_ols_matches_lstsq(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(600, 4)) * [1, 10, 100, 0.1]
    g = np.repeat([1, 2, 3], 200)
    y = X @ [1.5, -0.2, 0.03, 4.0] + g * 2 + rng.normal(scale=0.1, size=600)
    df, names = _frame(spark, X, y, g)
    got = {r["g"]: r for r in MD.fit_ols(df, names, "y", "g").collect()}
    for k in (1, 2, 3):
        m = g == k
        coef, *_ = np.linalg.lstsq(np.c_[np.ones(m.sum()), X[m]], y[m], rcond=None)
        assert got[k]["intercept"] == pytest.approx(coef[0], abs=1e-8)
        assert got[k]["coefficients"] == pytest.approx(list(coef[1:]), abs=1e-8)


def test_rank_deficient_design_gives_minimum_norm(spark):
    rng = np.random.default_rng(2)
    a = rng.normal(size=300)
    X = np.c_[a, a, rng.normal(size=300)]  # a repeated column
    y = 2 * a + X[:, 2] + 1
    df, names = _frame(spark, X, y, np.zeros(300))
    r = MD.fit_ols(df, names, "y").first()
    assert r["coefficients"] == pytest.approx([1.0, 1.0, 1.0], abs=1e-6)
    assert r["intercept"] == pytest.approx(1.0, abs=1e-6)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(200, 3)) * [1, 5, 20]
    y = X @ [1.0, 0.5, -0.1] + 3 + rng.normal(size=200)
    df, names = _frame(spark, X, y, np.zeros(200))
    lam = 0.1
    r = MD.fit_ols(df, names, "y", ridge=lam).first()
    Xc, yc = X - X.mean(0), y - y.mean()
    b = np.linalg.solve(Xc.T @ Xc / len(y) + lam * np.eye(3), Xc.T @ yc / len(y))
    assert r["coefficients"] == pytest.approx(list(b), abs=1e-8)
    assert r["intercept"] == pytest.approx(y.mean() - X.mean(0) @ b, abs=1e-8)


def test_fleet_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(5)
    rows = []
    for key in (1, 2):
        for i in range(60):
            c = i % 3
            rows.append((key, i, [float(10 * c + key + rng.normal(scale=0.1)) for _ in range(4)], float(c)))
    df = spark.createDataFrame(rows, "k long, p long, v array<double>, o double")
    assign, centres = fleet_kmeans(df, "k", "p", "v", 4, 3, init_by="o")
    got = {(r["k"], r["p"]): r["cluster"] for r in assign.collect()}
    for key in (1, 2):
        labels = {}
        for i in range(60):
            labels.setdefault(i % 3, set()).add(got[(key, i)])
        assert all(len(s) == 1 for s in labels.values()) and len({next(iter(s)) for s in labels.values()}) == 3


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(6)
    noise = rng.normal(size=500)
    walk = np.cumsum(rng.normal(size=500))
    assert T.adf_test(noise)[3] < 0.01
    assert T.adf_test(walk)[3] > 0.05
    assert T.adf_test(noise[:10])[2] is None


def test_mackinnon_p_is_monotone_and_bounded():
    ps = [T.mackinnon_p(s) for s in np.linspace(-20, 3, 200)]
    assert all(0 <= p <= 1 for p in ps) and all(a <= b + 1e-12 for a, b in zip(ps, ps[1:]))
    assert T.mackinnon_p(-2.86) == pytest.approx(0.05, abs=0.01)


def test_isolation_forest_flags_planted_outliers(spark):
    rng = np.random.default_rng(8)
    normal = np.c_[rng.normal(67, 3, 950), rng.normal(60, 2, 950), rng.normal(40, 4, 950)]
    odd = np.c_[rng.uniform(110, 160, 50), rng.normal(60, 2, 50), rng.uniform(80, 150, 50)]
    X = np.r_[normal, odd]
    df = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(X)], "id long, a double, b double, c double")
    nodes = ISO.fit_forest(df, "id", ["a", "b", "c"], trees=50, max_samples=256, seed=1)
    s = ISO.score_rows(spark, df, nodes, ["a", "b", "c"], 256).orderBy("raw_score").limit(50).collect()
    assert sum(r["id"] >= 950 for r in s) >= 45


def test_peak_forecast_matches_numpy(spark, sf001):
    from meterlake.plans.forecasts import PEAK_FEATURES, peak_forecast, peak_forecast_rows
    rows = peak_forecast_rows(spark, sf001).toPandas()
    got = {r["meter_id"]: r for r in peak_forecast(spark, sf001).collect()}
    for m, g in rows.groupby("meter_id"):
        tr, te = g[g.split == "train"], g[g.split == "test"]
        if te.empty:
            continue
        X = tr[PEAK_FEATURES].to_numpy(float)
        coef, *_ = np.linalg.lstsq(X - X.mean(0), tr.energy_kwh - tr.energy_kwh.mean(), rcond=None)
        b0 = tr.energy_kwh.mean() - X.mean(0) @ coef
        pred = b0 + te[PEAK_FEATURES].to_numpy(float) @ coef
        err = te.energy_kwh.to_numpy() - pred
        r = got[m]
        assert r["n_test"] == len(te) and r["n_train"] == len(tr)
        assert r["rmse"] == pytest.approx(np.sqrt(np.mean(err ** 2)), rel=1e-6)
        assert r["mae"] == pytest.approx(np.mean(np.abs(err)), rel=1e-6)


def test_sequence_metrics_follow_test_predictions(spark, sf001):
    from meterlake.plans import forecasts
    p = forecasts.sequence_predictions(spark, sf001).toPandas()
    got = forecasts.sequence_forecast_metrics(spark, sf001).toPandas().set_index("meter_id")
    assert set(got.index) == set(p["meter_id"])
    for m, g in p.groupby("meter_id"):
        a, e = g["actual"].to_numpy(), (g["actual"] - g["predicted"]).to_numpy()
        row = got.loc[m]
        assert row["n_test"] == len(g)
        assert math.isclose(row["rmse"], math.sqrt(np.mean(e * e)), rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(row["mae"], np.mean(np.abs(e)), rel_tol=1e-6, abs_tol=1e-9)
        sst = np.sum((a - a.mean()) ** 2)
        if sst > 1e-9:
            assert math.isclose(row["r2"], 1 - np.sum(e * e) / sst, rel_tol=1e-5, abs_tol=1e-6)


def test_sleep_threshold_is_exact_train_quantile(spark, sf001):
    from meterlake.plans import outlier_models
    p = outlier_models.sleep_anomaly_scores(spark, sf001).toPandas()
    train = p.loc[p["split"] == "train", "probability"].to_numpy()
    assert p["threshold"].nunique() == 1
    assert math.isclose(p["threshold"].iloc[0], float(np.quantile(train, 0.92)), rel_tol=1e-9, abs_tol=1e-12)
    test = p[p["split"] == "test"]
    assert ((test["probability"] >= test["threshold"]).astype(int) == test["is_flagged"]).all()
    assert p.loc[p["split"] == "train", "is_flagged"].isna().all()


def test_elastic_net_meets_its_optimality_conditions(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(400, 4)) * [1, 10, 1, 1]
    X[:, 3] = X[:, 0] + 0.1 * X[:, 3]
    y = X @ [2.0, 0.3, 0.01, 0.0] + 5 + rng.normal(scale=0.1, size=400)
    df, names = _frame(spark, X, y, np.ones(400))
    row = MD.fit_ols(df, names, "y", "g", ridge=0.05, lasso=0.05).first()
    b = np.array(row["coefficients"])
    slope = (X - X.mean(0)).T @ (y - row["intercept"] - X @ b) / len(y) - 0.05 * b
    assert b[2] == 0 and np.abs(slope[b == 0]).max() <= 0.05
    assert np.allclose(slope[b != 0], 0.05 * np.sign(b[b != 0]), atol=1e-8)


def test_constant_series_has_no_r2(spark):
    df = spark.createDataFrame([(0.1, 0.1 + i / 10) for i in range(7)], "actual double, predicted double")
    assert MD.regression_metrics(df).first()["r2"] is None
