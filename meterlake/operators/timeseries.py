"""Augmented Dickey-Fuller test of one series, run on executors.

Each series is one group of a ``groupBy(key).applyInPandas``; a group holds one
meter's hourly series, which is bounded by its time span, not by how many
readings the meter sent.  Only NumPy and the standard library are used.
A series that cannot be fitted yields a row with a status instead of failing
the job.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

_N = NormalDist()

# MacKinnon (1994) response-surface constants for the ADF test with a constant, one variable:
# test statistics beyond max / below min give p = 1 / 0; below "star" the small-p polynomial applies.
ADF_C_MAX = 2.74
ADF_C_MIN = -18.83
ADF_C_STAR = -1.61
ADF_C_SMALLP = (2.1659, 1.4412, 0.038269)             # c0, c1, c2
ADF_C_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)  # c0, c1, c2, c3


def mackinnon_p(stat: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if stat > ADF_C_MAX:
        return 1.0
    if stat < ADF_C_MIN:
        return 0.0
    coef = ADF_C_SMALLP if stat <= ADF_C_STAR else ADF_C_LARGEP
    z = sum(c * stat ** i for i, c in enumerate(coef))
    return _N.cdf(z)


def _ols(X: np.ndarray, y: np.ndarray):
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    return beta, ssr


def adf_test(y: np.ndarray, min_n: int = 20):
    """ADF with a constant; lag order by lowest AIC over 0..floor(12 (n/100)^0.25) on common rows,
    then the chosen order refitted on all usable rows.  Returns (n, used_lag, stat, p)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < min_n:
        return n, None, None, None
    maxlag = int(math.floor(12 * (n / 100.0) ** 0.25))
    maxlag = max(0, min(maxlag, n // 2 - 2))
    dy = np.diff(y)

    def design(p: int, start: int):
        rows = np.arange(start, len(dy))
        cols = [np.ones(len(rows)), y[rows]]
        cols += [dy[rows - i] for i in range(1, p + 1)]
        return np.column_stack(cols), dy[rows]

    # All candidate orders share the rows of the largest one and are nested in its columns, so one QR
    # of the largest design gives every candidate's residual sum of squares.
    X, t = design(maxlag, maxlag)
    m = len(t)
    q, r = np.linalg.qr(X)
    proj = q.T @ t
    tt = float(t @ t)
    diag_ok = np.abs(np.diag(r)) > 1e-10 * max(1.0, float(np.abs(r).max()))
    best, best_aic = 0, math.inf
    for p in range(maxlag + 1):
        k = p + 2
        if not diag_ok[:k].all():
            continue
        ssr = tt - float(proj[:k] @ proj[:k])
        if ssr <= 0:
            continue
        llf = -m / 2.0 * (math.log(2 * math.pi) + math.log(ssr / m) + 1)
        aic = -2 * llf + 2 * k
        if aic < best_aic - 1e-12:
            best, best_aic = p, aic
    X, t = design(best, best)
    beta, ssr = _ols(X, t)
    dof = len(t) - X.shape[1]
    if dof <= 0 or ssr <= 0:
        return n, best, None, None
    cov = ssr / dof * np.linalg.pinv(X.T @ X)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = float(beta[1] / se)
    return n, best, stat, mackinnon_p(stat)
