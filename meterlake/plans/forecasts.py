"""Forecast and sequence-model jobs per meter: peak forecast, sequence regression, trailing mean,
seasonal trend model, residual ensemble and polynomial residual anomalies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.calendar import hour_of, is_dark, is_weekend, weekday_of
from meterlake.operators import models as MD
from meterlake.operators import series as S
from meterlake.operators.ranking import top_n_per_key
from meterlake.plans.common import DISTINCT_READINGS_CTE, readings
from meterlake.plans.meter_kpis import evening_peaks, split_label
from meterlake.plans.meter_profiles import daily_totals
from meterlake.plans.series_jobs import clean_series
from meterlake.session import materialize

PEAK_FEATURES = ["hour", "weekday", "is_weekend", "lag_24", "lag_48", "lag_168", "roll_mean", "roll_std",
                 "roll_min", "roll_max"]


def peak_forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """Lag and past-week features per meter hour, with the chronological 80/20 split.

    Lags and rolling statistics are computed in one pass over each meter's
    hourly series (same window partitioning, no join).  Lag 168 is used only for
    meters with at least 336 hours; for the others it is set to 0 and left out
    of the ranking.
    """
    series = clean_series(spark, root).select("meter_id", "hour_ts", "energy_kwh")
    w = Window.partitionBy("meter_id").orderBy("hour_ts")
    f = S.rolling_stats(series, keep=True).select(
        "*", *[F.lag("energy_kwh", k).over(w).alias(f"lag_{k}") for k in (24, 48, 168)],
        F.count(F.lit(1)).over(Window.partitionBy("meter_id")).alias("_rows"))
    f = f.withColumn("_long", (F.col("_rows") >= 336).cast("int"))
    f = f.withColumn("lag_168", F.when(F.col("_long") == 1, F.col("lag_168")).otherwise(F.lit(0.0)))
    f = f.select("meter_id", "hour_ts", "energy_kwh", hour_of("hour_ts").alias("hour"),
                 weekday_of("hour_ts").alias("weekday"), is_weekend("hour_ts").alias("is_weekend"),
                 "lag_24", "lag_48", "lag_168", "roll_mean", "roll_std", "roll_min", "roll_max", "_long")
    f = f.dropna(subset=PEAK_FEATURES + ["energy_kwh"])
    return S.chronological_split(f, 0.8, "meter_id", order="hour_ts")


def peak_forecast(spark: SparkSession, root: str, top_k: int = 5) -> DataFrame:
    """Per meter: least squares on lag and rolling features, chronological test metrics and top features."""
    rows = materialize(peak_forecast_rows(spark, root))
    model = MD.fit_ols(rows.where(F.col("split") == "train"), PEAK_FEATURES, "energy_kwh", "meter_id")
    test = MD.predict(rows.where(F.col("split") == "test"), model, PEAK_FEATURES, "meter_id")
    metrics = MD.regression_metrics(test.withColumnRenamed("energy_kwh", "actual"), keys="meter_id", mape=True)
    longs = rows.groupBy("meter_id").agg(F.max("_long").alias("_long"))
    names = F.array(*[F.lit(f) for f in PEAK_FEATURES])
    ranked = F.filter(F.arrays_zip(names.alias("f"), F.col("coefficients").alias("w")),
                      lambda z: (z["f"] != "lag_168") | (F.col("_long") == 1))
    ordered = F.array_sort(ranked, lambda a, b: F.when(F.abs(a["w"]) > F.abs(b["w"]), -1)
                           .when(F.abs(a["w"]) < F.abs(b["w"]), 1)
                           .when(a["f"] < b["f"], -1).when(a["f"] > b["f"], 1).otherwise(0))
    top = F.transform(F.slice(ordered, 1, top_k), lambda z: z["f"])
    return (model.join(longs, "meter_id").join(metrics, "meter_id")
            .select("meter_id", "n_train", "n_test", "r2", "rmse", "mae", "mape", top.alias("top_features")))


def sequence_samples(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    s = S.sequence_windows(clean_series(spark, root), n)
    s = S.chronological_split(s, 0.8)
    return s.select("meter_id", "hour_ts", "target", "split", *[F.col("features")[i].alias(f"x{i}") for i in range(n)])


def sequence_predictions(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    feats = [f"x{i}" for i in range(n)]
    s = materialize(sequence_samples(spark, root, n))
    model = MD.fit_ols(s.where(F.col("split") == "train"), feats, "target", "meter_id")
    test = MD.predict(s.where(F.col("split") == "test"), model, feats, "meter_id")
    return test.select("meter_id", "hour_ts", F.col("target").alias("actual"), "predicted",
                       F.lit("linear").alias("engine"))


def sequence_forecast(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    """Next hourly value of each meter from its previous n values (per-meter least squares), test rows."""
    return sequence_predictions(spark, root, n)


def sequence_forecast_metrics(spark: SparkSession, root: str, n: int = 24) -> DataFrame:
    return MD.regression_metrics(sequence_predictions(spark, root, n), keys="meter_id")


def trailing_mean_forecast(spark: SparkSession, root: str, days: int = 7, horizon: int = 14) -> DataFrame:
    """Mean of the last 7 daily totals per meter, held for 14 days with bounds at 0.85 and 1.15."""
    d = daily_totals(spark, root).where(F.col("energy_kwh").isNotNull())
    last = top_n_per_key(d, ["meter_id"], ["day"], days)
    lv = last.groupBy("meter_id").agg(F.avg("energy_kwh").alias("level"), F.max("day").alias("last_day"))
    f = lv.select("meter_id", "level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last_day")
    return f.select("meter_id", F.date_add("last_day", F.col("h")).alias("day"), F.col("level").alias("yhat"),
                    (F.col("level") * 0.85).alias("yhat_lower"), (F.col("level") * 1.15).alias("yhat_upper"))


TRAILING_MEAN_FORECAST_SQL = f"""WITH {DISTINCT_READINGS_CTE},
t AS (SELECT meter_id, ts::DATE AS day, sum(energy_kwh) AS e FROM d GROUP BY 1, 2 HAVING sum(energy_kwh) IS NOT NULL),
l AS (SELECT meter_id, avg(e) AS level, max(day) AS last_day FROM (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY day DESC) AS k FROM t) WHERE k <= 7 GROUP BY meter_id)
SELECT meter_id, (last_day + h::INT) AS day, level AS yhat, level * 0.85 AS yhat_lower, level * 1.15 AS yhat_upper
FROM l, range(1, 15) r(h)"""

# Seasonal trend model: linear trend with hinge changepoints plus weekly Fourier terms, ridge-fitted per meter.
N_CHANGEPOINTS = 4
FOURIER_ORDER = 3
Z_80 = 1.2815515655446004  # standard normal quantile for an 80% two-sided band


def _seasonal_terms(t: F.Column, dow: F.Column) -> dict[str, F.Column]:
    terms = {"t": t}
    for j in range(1, N_CHANGEPOINTS + 1):
        c = 0.8 * j / (N_CHANGEPOINTS + 1)
        terms[f"cp{j}"] = F.greatest(t - F.lit(c), F.lit(0.0))
    for k in range(1, FOURIER_ORDER + 1):
        ang = F.lit(2 * math.pi * k / 7.0) * dow
        terms[f"s{k}"] = F.sin(ang)
        terms[f"c{k}"] = F.cos(ang)
    return terms


def daily_seasonal(train: DataFrame, wanted: DataFrame, ridge: float = 1e-3, least_days: int = 14) -> DataFrame:
    """Trend plus weekly seasonality, fitted to ``train`` (meter_id, day, energy_kwh), for the days of ``wanted``.

    Time is scaled to [0, 1] over each meter's history so the changepoints sit at
    fixed fractions of it; later days extend the scale past 1.  Meters with fewer than ``least_days`` days have no
    rows in the result.
    """
    span = (train.groupBy("meter_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"), F.count("*").alias("nd"))
            .where(F.col("nd") >= least_days))
    scale = F.greatest(F.datediff("d1", "d0"), F.lit(1)).cast("double")
    terms = _seasonal_terms(F.datediff("day", "d0") / scale, F.dayofweek("day").cast("double"))
    names, columns = list(terms), [c.alias(n) for n, c in terms.items()]
    rows = materialize(train.join(span, "meter_id").select("meter_id", "energy_kwh", *columns))
    model = MD.fit_ols(rows, names, "energy_kwh", "meter_id", ridge=ridge)
    error = F.col("energy_kwh") - F.col("predicted")
    sigma = MD.predict(rows, model, names, "meter_id").groupBy("meter_id").agg(F.sqrt(F.avg(error ** 2)).alias("sigma"))
    ahead = wanted.join(span, "meter_id").join(sigma, "meter_id").select("meter_id", "day", "sigma", *columns)
    margin = Z_80 * F.col("sigma")
    return MD.predict(ahead, model, names, "meter_id").select(
        "meter_id", "day", F.col("predicted").alias("yhat"), (F.col("predicted") - margin).alias("yhat_lower"),
        (F.col("predicted") + margin).alias("yhat_upper"))


def seasonal_forecast(spark: SparkSession, root: str, horizon: int = 14, ridge: float = 1e-3) -> DataFrame:
    """14-day daily load forecast per meter from trend plus weekly seasonality, with 80% bounds.

    Meters with under two weeks of daily totals get the trailing-mean forecast; ``engine`` names the method.
    """
    d = daily_totals(spark, root).where(F.col("energy_kwh").isNotNull())
    span = d.groupBy("meter_id").agg(F.max("day").alias("d1"), F.count("*").alias("nd"))
    ahead = span.select("meter_id", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "d1")
    seasonal = daily_seasonal(d, ahead.select("meter_id", F.date_add("d1", F.col("h")).alias("day")), ridge)
    seasonal = seasonal.withColumn("engine", F.lit("seasonal"))
    short = trailing_mean_forecast(spark, root, horizon=horizon).join(span.where(F.col("nd") < 14), "meter_id", "left_semi")
    return seasonal.unionByName(short.withColumn("engine", F.lit("trailing_mean")))


POLY_BASE = ["hour", "weekday", "is_weekend", "occupancy", "is_dark"]


def poly_terms(base: list[str]) -> dict[str, F.Column]:
    """All degree-1 and degree-2 terms without a constant, in the order a, a^2, ab, ... by first factor."""
    terms = {b: F.col(b).cast("double") for b in base}
    for i, a in enumerate(base):
        for b in base[i:]:
            terms[f"{a}*{b}"] = F.col(a).cast("double") * F.col(b).cast("double")
    return terms


def polynomial_residual_anomalies(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Degree-2 polynomial load model for lighting meters; flag readings whose residual exceeds mean + 2 sd
    of the test residuals."""
    m = feature_rows_lighting(spark, root, seed)
    terms = poly_terms(POLY_BASE)
    rows = materialize(m.select("meter_id", "ts", "split", F.col("energy_kwh").alias("actual"),
                                *[c.alias(n) for n, c in terms.items()]))
    names = list(terms)
    model = MD.fit_ols(rows.where(F.col("split") == "train"), names, "actual")
    p = MD.predict(rows, model, names)
    res = F.abs(F.col("actual") - F.col("predicted"))
    thr = p.where(F.col("split") == "test").agg((F.avg(res) + 2 * F.stddev_pop(res)).alias("threshold"))
    out = p.join(F.broadcast(thr))
    flag = (F.abs(F.col("actual") - F.round(F.col("predicted"), 2)) > F.col("threshold")).cast("int")
    return out.select("meter_id", "ts", "actual", "predicted", "threshold", F.coalesce(flag, F.lit(0)).alias("is_anomaly"))


def feature_rows_lighting(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    r = readings(spark, root)
    from meterlake.sources.tables import read_table
    m = read_table(spark, root, "meters").where(F.col("kind") == "lighting").select("meter_id")
    r = r.join(m, "meter_id").where(F.col("energy_kwh").isNotNull() & F.col("occupancy").isNotNull())
    return r.select("meter_id", "ts", "energy_kwh", "occupancy", hour_of("ts").alias("hour"),
                    weekday_of("ts").alias("weekday"), is_weekend("ts").alias("is_weekend"),
                    is_dark("ts").alias("is_dark"), split_label("reading_id", seed).alias("split"))


ENSEMBLE_FEATURES = ["hour", "weekday", "is_weekend", "solar", "temperature"]


def campus_hours(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Campus hourly totals (energy, solar) and mean temperature, with a split on the hour's epoch seconds."""
    r = readings(spark, root)
    h = r.groupBy(S.hour_floor("ts").alias("hour_ts")).agg(
        F.coalesce(F.sum("energy_kwh"), F.lit(0.0)).alias("energy"),
        F.coalesce(F.sum("solar_kwh"), F.lit(0.0)).alias("solar"), F.avg("outdoor_temp_c").alias("temperature"))
    h = h.where(F.col("temperature").isNotNull())
    # Epoch seconds of the wall-clock hour, read as UTC.
    epoch = F.unix_date(F.to_date("hour_ts")).cast("long") * 86400 + F.hour("hour_ts") * 3600
    return h.select("hour_ts", "energy", "solar", "temperature", hour_of("hour_ts").alias("hour"),
                    weekday_of("hour_ts").alias("weekday"), is_weekend("hour_ts").alias("is_weekend"),
                    split_label(epoch.cast("long"), seed).alias("split"))


def residual_ensemble(spark: SparkSession, root: str, alpha: float = 0.3, weight: float = 0.5,
                      seed: int = 42) -> DataFrame:
    """Campus least squares plus ``weight`` times the exponentially smoothed previous residual.

    The smoothing starts from the mean of the last 24 train residuals and runs
    over the test hours in time order; the correction for an hour uses the
    smoothed value before it.  Returns test r2 with and without the correction.
    """
    h = materialize(campus_hours(spark, root, seed))
    model = MD.fit_ols(h.where(F.col("split") == "train"), ENSEMBLE_FEATURES, "energy")
    p = MD.predict(h, model, ENSEMBLE_FEATURES).withColumn("resid", F.col("energy") - F.col("predicted"))
    last = p.where(F.col("split") == "train").orderBy(F.col("hour_ts").desc()).limit(24)
    s0 = last.agg(F.avg("resid").alias("s0"))
    test = p.where(F.col("split") == "test").select("hour_ts", "energy", "predicted", "resid")
    head = s0.select(F.lit(None).cast("timestamp_ntz").alias("hour_ts"), F.lit(None).cast("double").alias("energy"),
                     F.lit(None).cast("double").alias("predicted"), F.lit(None).cast("double").alias("resid"))
    series = (head.unionByName(test).withColumn("_k", F.lit(0))
              .withColumn("_o", F.coalesce(F.unix_micros(F.col("hour_ts").cast("timestamp")), F.lit(-(2 ** 62))))
              .join(F.broadcast(s0)))
    sm = S.exp_smoothing(series.select("_k", "_o", "resid", "s0"), alpha, keys="_k", value="resid", order="_o",
                         seed_col="s0")
    w = Window.partitionBy("_k").orderBy("_o")
    corr = sm.withColumn("_prev", F.lag("smoothed_kwh").over(w)).where(F.col("_o") > -(2 ** 62))
    j = series.where(F.col("hour_ts").isNotNull()).join(corr.select("_o", "_prev"), "_o")
    j = j.withColumn("corrected", F.col("predicted") + weight * F.col("_prev"))
    a = F.col("energy")
    sst = F.sum(a * a) - F.sum(a) ** 2 / F.count(F.lit(1))
    n_train = h.where(F.col("split") == "train").agg(F.count(F.lit(1)).alias("n_train"))
    m = j.agg(F.count(F.lit(1)).alias("n_test"),
              (1 - F.try_divide(F.sum((a - F.col("predicted")) ** 2), sst)).alias("r2"),
              (1 - F.try_divide(F.sum((a - F.col("corrected")) ** 2), sst)).alias("r2_corrected"))
    return n_train.join(m).select("n_train", "n_test", "r2", "r2_corrected")


def forecast_backtest(spark: SparkSession, root: str, horizon: int = 14) -> DataFrame:
    """Forecast each meter's last ``horizon`` dates from its earlier days with both daily engines, and compare them."""
    days = daily_totals(spark, root).where("energy_kwh is not null").select("meter_id", "day", "energy_kwh")
    return backtest(materialize(days), horizon)


def backtest(days: DataFrame, horizon: int = 14, trailing_days: int = 7) -> DataFrame:
    """Errors and interval coverage of both daily engines on the last ``horizon`` dates of each meter.

    ``best_engine`` is the trailing mean unless the seasonal model's error is lower.  A meter whose days all fall
    into the test dates has only its counts.
    """
    last = days.groupBy("meter_id").agg(F.max("day").alias("last_day"))
    split = days.join(last, "meter_id").withColumn("test", F.datediff("last_day", "day") < horizon).drop("last_day")
    train, test = split.where("not test"), split.where("test")
    level = (top_n_per_key(train, ["meter_id"], ["day"], trailing_days).groupBy("meter_id")
             .agg(F.avg("energy_kwh").alias("level")))
    judged = (test.join(level, "meter_id", "left")
              .join(daily_seasonal(train, test.select("meter_id", "day")), ["meter_id", "day"], "left"))
    error = lambda forecast: F.avg(F.abs(F.col("energy_kwh") - F.col(forecast)))
    within = lambda low, high: F.avg(F.col("energy_kwh").between(low, high).cast("double"))
    edges = [F.least(F.col("level") * 0.85, F.col("level") * 1.15), F.greatest(F.col("level") * 0.85, F.col("level") * 1.15)]
    scores = judged.groupBy("meter_id").agg(
        F.count("*").alias("n_test"), error("level").alias("trailing_mae"), within(*edges).alias("trailing_coverage"),
        error("yhat").alias("seasonal_mae"), within(F.col("yhat_lower"), F.col("yhat_upper")).alias("seasonal_coverage"))
    best = F.when(F.col("seasonal_mae") < F.col("trailing_mae"), "seasonal").when(F.col("trailing_mae").isNotNull(), "trailing_mean")
    n_train = train.groupBy("meter_id").agg(F.count("*").alias("n_train"))
    return scores.join(n_train, "meter_id", "left").select(
        "meter_id", F.coalesce("n_train", F.lit(0).cast("long")).alias("n_train"), "n_test", "trailing_mae",
        "trailing_coverage", "seasonal_mae", "seasonal_coverage", best.alias("best_engine"))


def next_evening_peak(spark: SparkSession, root: str) -> DataFrame:
    """Predict every meter's next evening peak load from its peaks of the seven days before."""
    return next_peaks(evening_peaks(spark, root).select("meter_id", "day", "peak_kwh"))


def next_peaks(peaks: DataFrame, lags: int = 7) -> DataFrame:
    """One least-squares model per meter: a day's peak from those of the ``lags`` dates before it.

    Days after a gap teach nothing until ``lags`` dates in a row have a peak.  The first 80% of a meter's samples
    train, the rest test; ``naive_mae`` is the error of repeating the peak of ``lags`` days earlier.
    """
    ahead = peaks.groupBy("meter_id").agg(F.date_add(F.max("day"), 1).alias("day"))
    by_day = Window.partitionBy("meter_id").orderBy("day")  # one row per day
    names = [f"before_{i}" for i in range(1, lags + 1)]
    rows = (peaks.unionByName(ahead, allowMissingColumns=True)
            .withColumns({name: F.lag("peak_kwh", i).over(by_day) for i, name in enumerate(names, 1)})
            .withColumn("whole", F.coalesce(F.datediff("day", F.lag("day", lags).over(by_day)) == lags, F.lit(False))))
    samples = Window.partitionBy("meter_id")
    known = rows.where("whole and peak_kwh is not null").withColumns({
        "place": F.row_number().over(by_day), "n": F.count("*").over(samples)})
    # Whole numbers: 0.8 has no exact binary form.
    known = materialize(known.withColumn("train", F.col("place") <= F.floor(F.col("n") * 4 / 5)))
    model = materialize(MD.fit_ols(known.where("train"), names, "peak_kwh", "meter_id"))
    fitted = MD.predict(known.where("not train"), model, names, "meter_id").groupBy("meter_id").agg(
        F.avg(F.abs(F.col("peak_kwh") - F.col("predicted"))).alias("mae"))
    counts = known.groupBy("meter_id").agg(
        F.count_if("train").alias("n_train"), F.count_if(~F.col("train")).alias("n_test"),
        F.avg(F.when(~F.col("train"), F.abs(F.col("peak_kwh") - F.col(names[-1])))).alias("naive_mae"))
    predicted = MD.predict(rows.where("whole and peak_kwh is null"), model, names, "meter_id").select("meter_id", "predicted")
    none = F.lit(0).cast("long")
    return (ahead.join(predicted, "meter_id", "left").join(counts, "meter_id", "left").join(fitted, "meter_id", "left")
            .select("meter_id", F.col("day").alias("forecast_day"), F.col("predicted").alias("predicted_kwh"),
                    F.coalesce("n_train", none).alias("n_train"), F.coalesce("n_test", none).alias("n_test"), "mae", "naive_mae"))
