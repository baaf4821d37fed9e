"""Fleet least squares: one small linear model per group, fitted from grouped sums.

Training rows are never collected.  Per group, Spark aggregates the sufficient
statistics of least squares (n, sums of x, y, x x' and x y) with map-side
partial aggregation, so a group holding a large share of all rows is combined
before the shuffle.  The resulting table has one row per group and
(k + 1)(k + 2) / 2 numbers; ``mapInPandas`` solves each group's centred normal
equations with a pseudo-inverse (minimum-norm when rank-deficient) and an
optional ridge penalty.  Predictions and metrics are Spark expressions over the
rows joined to the (small) model table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType


def _cols(keys) -> list[str]:
    return [] if keys is None else ([keys] if isinstance(keys, str) else list(keys))


def normal_sums(df: DataFrame, keys, features: list[str], target: str) -> DataFrame:
    """Per group: n, sums of x, y, y^2, x_i x_j (i <= j) and x_i y."""
    k = len(features)
    x = [F.col(f).cast("double") for f in features]
    y = F.col(target).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    aggs.append(F.array(*[F.sum(xi) for xi in x]).alias("sx"))
    aggs.append(F.array(*[F.sum(xi * y) for xi in x]).alias("sxy"))
    aggs.append(F.array(*[F.sum(x[i] * x[j]) for i in range(k) for j in range(i, k)]).alias("sxx"))
    keys = _cols(keys)
    g = df.groupBy(*keys) if keys else df.groupBy()
    return g.agg(*aggs)


def _solve(row: pd.Series, k: int, ridge: float, lasso: float) -> tuple[float, list[float]]:
    n = float(row["n"])
    sx = np.asarray(row["sx"], dtype=float)
    sy = float(row["sy"])
    sxy = np.asarray(row["sxy"], dtype=float)
    tri = np.asarray(row["sxx"], dtype=float)
    sxx = np.zeros((k, k))
    sxx[np.triu_indices(k)] = tri
    sxx = sxx + np.triu(sxx, 1).T
    mx, my = sx / n, sy / n
    cxx = sxx / n - np.outer(mx, mx)
    cxy = sxy / n - mx * my
    if lasso:
        b = _sparse(cxx + ridge * np.eye(k), cxy, lasso)
    elif ridge:
        b = np.linalg.solve(cxx + ridge * np.eye(k), cxy)
    else:
        b = _least_squares(cxx, cxy)
    return float(my - mx @ b), [float(v) for v in b]


def _sparse(cxx: np.ndarray, cxy: np.ndarray, lasso: float, rounds: int = 20_000) -> np.ndarray:
    """Minimum of b'Cb/2 - c'b + lasso * sum|b|: one coefficient at a time, then exactly for those that are not 0."""
    b = np.zeros(len(cxy))
    for _ in range(rounds):
        before = b.copy()
        for i in np.flatnonzero(np.diag(cxx) > 0):
            rest = cxy[i] - cxx[i] @ b + cxx[i, i] * b[i]
            b[i] = np.sign(rest) * max(abs(rest) - lasso, 0) / cxx[i, i]
        if np.abs(b - before).max(initial=0) <= 1e-12 * np.abs(b).max(initial=0):
            break
    used = np.flatnonzero(b)
    exact = np.linalg.lstsq(cxx[np.ix_(used, used)], cxy[used] - lasso * np.sign(b[used]), rcond=None)[0]
    if (np.sign(exact) == np.sign(b[used])).all():
        b[used] = exact
    return b + 0.0  # no negative zeros


def _least_squares(cxx: np.ndarray, cxy: np.ndarray) -> np.ndarray:
    """Coefficients from covariances, of minimum norm where features repeat each other.

    Rank is judged on correlations, so features of very different scale all count.
    """
    scale = np.sqrt(np.maximum(np.diag(cxx), 0))
    scale[scale == 0] = 1
    values, vectors = np.linalg.eigh(cxx / np.outer(scale, scale))
    real = values > 1e-11 * max(values.max(), 1e-300)
    b = vectors[:, real] @ ((vectors[:, real].T @ (cxy / scale)) / values[real]) / scale
    free = vectors[:, ~real] / scale[:, None]  # directions that change no prediction
    if free.size:
        directions, _ = np.linalg.qr(free / np.linalg.norm(free, axis=0))
        b -= directions @ (directions.T @ b)
    return b


def fit_ols(df: DataFrame, features: list[str], target: str, keys=None, ridge: float = 0.0,
            lasso: float = 0.0) -> DataFrame:
    """Least squares with intercept per group: keys..., n_train, intercept, coefficients.

    ``ridge`` minimises (1/2m) sum (y - b0 - x.b)^2 + (ridge/2) |b|^2 on unscaled
    features, intercept unpenalised; ``lasso`` adds lasso * sum |b|.  Without them a rank-deficient design gets the
    minimum-norm solution for the coefficients.
    """
    keys = _cols(keys)
    k = len(features)
    sums = normal_sums(df, keys, features, target).where(F.col("n") > 0)
    key_fields = [f for f in sums.schema.fields if f.name in keys]
    schema = StructType(key_fields + [StructField("n_train", LongType()), StructField("intercept", DoubleType()),
                                      StructField("coefficients", ArrayType(DoubleType()))])

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                b0, b = _solve(row, k, ridge, lasso)
                out.append({**{c: row[c] for c in keys}, "n_train": int(row["n"]), "intercept": b0,
                            "coefficients": b})
            yield pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return sums.mapInPandas(solve, schema)


def predict(df: DataFrame, model: DataFrame, features: list[str], keys=None, name: str = "predicted") -> DataFrame:
    """Attach the group's model and its prediction intercept + x . b."""
    keys = _cols(keys)
    m = model.select(*keys, "intercept", "coefficients")
    j = df.join(m, keys) if keys else df.join(F.broadcast(m))
    dot = F.lit(0.0)
    for i, f in enumerate(features):
        dot = dot + F.col("coefficients")[i] * F.col(f).cast("double")
    return j.withColumn(name, F.col("intercept") + dot).drop("intercept", "coefficients")


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted", keys=None,
                       mape: bool = False) -> DataFrame:
    """r2 = 1 - SSE/SST, rmse and mae (and mape over non-zero actuals) per group."""
    keys = _cols(keys)
    e = F.col(actual) - F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("n_test"), (1 - F.try_divide(F.sum(e * e), F.var_pop(actual) * F.count(actual))).alias("r2"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae")]
    if mape:
        aggs.append((F.avg(F.when(F.col(actual) != 0, F.abs(e) / F.abs(F.col(actual)))) * 100).alias("mape"))
    g = df.groupBy(*keys) if keys else df.groupBy()
    return g.agg(*aggs)


def dot(coefs: Column, values: list[Column]) -> Column:
    out = F.lit(0.0)
    for i, v in enumerate(values):
        out = out + coefs[i] * v
    return out
