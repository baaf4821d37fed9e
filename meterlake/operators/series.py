"""Hourly series preparation and window features.

``hourly_series`` turns raw readings into one row per key and hour from the
key's first to last hour, so row-based window frames equal time frames.  The
hourly series of a key is bounded by its time span (about 8,800 rows a year),
however often the meter reports, so windows partitioned by key stay small even
for the busiest meter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.session import spread


def _cols(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def hour_floor(ts) -> Column:
    """Wall-clock timestamp truncated to the hour, kept as TIMESTAMP_NTZ."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def hourly_series(df: DataFrame, keys="meter_id", ts: str = "ts", value: str = "energy_kwh") -> DataFrame:
    """Gap-free hourly series per key with forward fill.

    raw_kwh is the hour's sum of non-null values (null when none); energy_kwh is
    raw_kwh or the latest earlier non-null raw_kwh; filled is 1 when the value
    was carried forward or is still null.

    The missing hours are generated from the hourly rows themselves: each
    hour is stretched to the hour before the key's next one, so the readings
    are read once and no grid is joined back.  A null key keeps its hours
    but no values, as an equi-join on it would.
    """
    keys = _cols(keys)
    hours = spread(df.select(*keys, hour_floor(ts).alias("hour_ts"), value), *keys, "hour_ts")
    hourly = spread(hours.groupBy(*keys, "hour_ts").agg(F.sum(value).alias("raw_kwh")), *keys)
    w = Window.partitionBy(*keys).orderBy("hour_ts")
    step = F.expr("INTERVAL 1 HOUR")
    spans = hourly.withColumn("_last", F.coalesce(F.lead("hour_ts").over(w) - step, F.col("hour_ts")))
    stretched = spans.select(*keys, "raw_kwh", F.posexplode(F.sequence("hour_ts", "_last", step)).alias("_p", "_h"))
    known = F.lit(True)
    for k in keys:
        known = known & F.col(k).isNotNull()
    full = stretched.select(*keys, F.col("_h").alias("hour_ts"),
                            F.when((F.col("_p") == 0) & known, F.col("raw_kwh")).alias("raw_kwh"))
    wf = w.rowsBetween(Window.unboundedPreceding, 0)
    return full.select(*keys, "hour_ts", "raw_kwh",
                       F.last("raw_kwh", ignorenulls=True).over(wf).alias("energy_kwh"),
                       F.col("raw_kwh").isNull().cast("int").alias("filled"))


def _w(keys, order="hour_ts"):
    return Window.partitionBy(*_cols(keys)).orderBy(order)


def moving_average(series: DataFrame, n: int = 24, keys="meter_id", value: str = "energy_kwh") -> DataFrame:
    """Trailing mean of the non-null values among this row and the n-1 before it."""
    w = _w(keys).rowsBetween(-(n - 1), 0)
    return series.select(*_cols(keys), "hour_ts", value, F.avg(value).over(w).alias("ma_kwh"))


def lag_features(series: DataFrame, lags=(24, 48, 168), long_lag_min_rows: int = 336, keys="meter_id",
                 value: str = "energy_kwh") -> DataFrame:
    """lag_k = value k rows earlier.  The longest lag is only used for series of at least
    ``long_lag_min_rows`` rows; rows with a null value or a null used lag are dropped."""
    keys = _cols(keys)
    w = _w(keys)
    longest = max(lags)
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = series.select(*keys, "hour_ts", value, n_rows.alias("_n"),
                        *[F.lag(value, k).over(w).alias(f"lag_{k}") for k in lags])
    use_long = F.col("_n") >= long_lag_min_rows
    out = out.withColumn(f"lag_{longest}", F.when(use_long, F.col(f"lag_{longest}")))
    keep = F.col(value).isNotNull()
    for k in lags:
        used = F.col(f"lag_{k}").isNotNull()
        keep = keep & (used | ~use_long if k == longest else used)
    return out.where(keep).drop("_n")


def _merge_stats(a: Column, b: Column) -> Column:
    """Combine (n, mean, m2, lo, hi) of two disjoint blocks (Chan, Golub and LeVeque's pairwise update)."""
    na, nb = F.coalesce(a["n"], F.lit(0)), F.coalesce(b["n"], F.lit(0))
    n = na + nb
    delta = b["mean"] - a["mean"]
    merged = F.struct(n.alias("n"), (a["mean"] + delta * nb / n).alias("mean"),
                      (a["m2"] + b["m2"] + delta * delta * na * nb / n).alias("m2"),
                      F.least(a["lo"], b["lo"]).alias("lo"), F.greatest(a["hi"], b["hi"]).alias("hi"))
    return F.when(na == 0, b).when(nb == 0, a).otherwise(merged)


def _block_sizes(n: int) -> list[int]:
    return [1 << j for j in range(n.bit_length() - 1, -1, -1) if n & (1 << j)]


def rolling_stats(series: DataFrame, n: int = 168, keys="meter_id", value: str = "energy_kwh",
                  order: str = "hour_ts", keep: bool = False) -> DataFrame:
    """Mean, sample deviation, min and max of the up to n rows before each row (current excluded).

    A sliding frame of n rows costs n updates per row.  Instead, statistics of
    blocks of 1, 2, 4, ... rows ending at each row are built by doubling (each
    level merges the previous level with itself shifted by ``lag``), and the
    frame is the merge of the blocks of n's binary decomposition: O(log n)
    lag lookups per row, with the numerically stable pairwise merge of
    (count, mean, M2) so a constant stretch has exactly zero spread.  With
    ``keep`` the input columns are kept beside the statistics.
    """
    keys = _cols(keys)
    w = _w(keys, order)
    x = F.col(value).cast("double")
    one = F.struct(x.isNotNull().cast("long").alias("n"), x.alias("mean"),
                   F.when(x.isNotNull(), F.lit(0.0)).alias("m2"), x.alias("lo"), x.alias("hi"))
    sizes = _block_sizes(n)
    top = sizes[0].bit_length() - 1
    passthrough = [c for c in series.columns if c not in keys and c != order] if keep else []
    df = series.select(*keys, order, *passthrough, one.alias("_b0"))
    # Each lag is its own column, so every merge reads one window result instead of repeating it.
    for j in range(1, top + 1):
        df = df.withColumn(f"_l{j}", F.lag(f"_b{j - 1}", 1 << (j - 1)).over(w))
        df = df.withColumn(f"_b{j}", _merge_stats(F.col(f"_l{j}"), F.col(f"_b{j - 1}")))
    offset = 1
    for i, size in enumerate(sizes):
        df = df.withColumn(f"_p{i}", F.lag(f"_b{size.bit_length() - 1}", offset).over(w))
        offset += size
    frame = F.col("_p0")
    for i in range(1, len(sizes)):
        df = df.withColumn(f"_q{i}", _merge_stats(F.col(f"_p{i}"), frame))
        frame = F.col(f"_q{i}")
    df = df.withColumn("_f", frame)
    cnt = F.coalesce(F.col("_f.n"), F.lit(0))
    return df.select(*keys, order, *passthrough,
                     F.when(cnt > 0, F.col("_f.mean")).alias("roll_mean"),
                     F.when(cnt > 1, F.sqrt(F.greatest(F.col("_f.m2"), F.lit(0.0)) / (cnt - 1))).alias("roll_std"),
                     F.when(cnt > 0, F.col("_f.lo")).alias("roll_min"),
                     F.when(cnt > 0, F.col("_f.hi")).alias("roll_max"))


def sequence_windows(series: DataFrame, n: int = 24, keys="meter_id", value: str = "energy_kwh",
                     order: str = "hour_ts") -> DataFrame:
    """Samples (previous n values, oldest first -> current value); samples with a null are dropped.

    ``collect_list`` skips nulls, so a frame holds n values exactly when the row
    has n predecessors and none of them is null.
    """
    keys = _cols(keys)
    w = _w(keys, order)
    feats = F.collect_list(F.col(value).cast("double")).over(w.rowsBetween(-n, -1))
    s = (series.select(*keys, order, feats.alias("features"), F.col(value).cast("double").alias("target"))
         .where((F.size("features") == n) & F.col("target").isNotNull()))
    return s.select(*keys, order, F.row_number().over(w).cast("int").alias("sample_no"), "features", "target")


def chronological_split(samples: DataFrame, frac: float = 0.8, keys="meter_id",
                        order: str = "sample_no") -> DataFrame:
    """'train' for the first floor(frac * m) samples of each key, 'test' for the rest."""
    m = F.count(F.lit(1)).over(Window.partitionBy(*_cols(keys)))
    if order != "sample_no":
        samples = samples.withColumn("sample_no", F.row_number().over(_w(keys, order)))
    return samples.withColumn("split", F.when(F.col("sample_no") <= F.floor(m * frac), "train").otherwise("test"))


def smoothing_depth(alpha: float, tol: float = 1e-17) -> int:
    """Number of past updates after which their weight (1 - alpha)^k falls below ``tol``."""
    if alpha >= 1:
        return 1
    return int(math.ceil(math.log(tol) / math.log(1 - alpha))) + 1


def exp_smoothing(series: DataFrame, alpha: float = 0.3, seed: float | None = None, keys="meter_id",
                  value: str = "energy_kwh", order: str = "hour_ts", seed_col: str | None = None) -> DataFrame:
    """s_0 = seed; s_i = alpha * x_i + (1 - alpha) * s_(i-1); a null x_i keeps s.

    The recursion is unrolled over a window of the last K updates, K chosen so
    that older updates weigh less than 1e-17 (110 for alpha 0.3): each row folds
    its own bounded list, all inside the JVM.  The default seed is the key's
    first non-null value; ``seed_col`` names a column holding a per-key seed.
    """
    keys = _cols(keys)
    w = _w(keys, order)
    k = smoothing_depth(alpha)
    x_eff = F.when(F.row_number().over(w) > 1, F.col(value))
    s = series.select(*keys, order, value, x_eff.alias("_x"), *([seed_col] if seed_col else []))
    s = s.withColumn("_c", F.count("_x").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    if seed_col is not None:
        s = s.withColumn("_sd", F.first(F.col(seed_col), ignorenulls=True).over(Window.partitionBy(*keys)))
    seed_expr = F.col("_sd") if seed_col is not None else F.lit(float(seed)) if seed is not None else F.first(
        value, ignorenulls=True).over(
        Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    wc = Window.partitionBy(*keys).orderBy("_c").rangeBetween(-k, 0)
    s = s.select(*keys, order, value, seed_expr.alias("_seed"),
                 F.collect_list("_x").over(wc).alias("_xs"), F.min("_c").over(wc).alias("_c0"))
    init = F.when(F.col("_c0") == 0, F.col("_seed")).otherwise(F.lit(0.0)).cast("double")
    smoothed = F.aggregate("_xs", init, lambda acc, x: F.lit(alpha) * x + F.lit(1 - alpha) * acc)
    return s.select(*keys, order, value, smoothed.alias("smoothed_kwh"))
