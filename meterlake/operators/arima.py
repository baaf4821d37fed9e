"""ARIMA(p,1,q) models of many series at once, by exact maximum likelihood.

The differences of a series follow an ARMA process in state-space form.  One Kalman filter advances all series of a
batch together, one hour per step, with the last axis of every array running over the series.  Shorter series start
later: the hours before them count as missing, which leaves their likelihood as it is.
"""

from __future__ import annotations

import math
from statistics import NormalDist
from typing import NamedTuple

import numpy as np


class Fitted(NamedTuple):
    """Models of a batch; the last axis runs over the series."""

    ar: np.ndarray
    ma: np.ndarray
    variance: np.ndarray        # of one-step errors
    log_likelihood: np.ndarray
    errors: np.ndarray          # one-step errors per hour, NaN where nothing was observed
    state: np.ndarray           # expected state of the hour after the last


def stable(free: np.ndarray) -> np.ndarray:
    """Coefficients of a stationary autoregression from unbounded numbers, by way of partial autocorrelations."""
    partial = free / np.sqrt(1 + free ** 2)
    found = partial[:1]
    for last in partial[1:]:
        found = np.concatenate([found - last * found[::-1], last[None]])
    return found


def unbounded(coefficients: np.ndarray, limit: float = 0.95) -> np.ndarray:
    """Inverse of ``stable``; partial autocorrelations beyond ``limit`` are drawn back to it."""
    left, found = coefficients, []
    while len(left):
        last = np.clip(left[-1], -limit, limit)
        found.append(last / np.sqrt(1 - last ** 2))
        left = (left[:-1] + last * left[:-1][::-1]) / (1 - last ** 2)
    return np.array(found[::-1]).reshape(coefficients.shape)


def _advance(state: np.ndarray, ar: np.ndarray) -> np.ndarray:
    """The state one hour on; ``ar`` is as long as the state."""
    later = ar * state[0]
    later[:-1] += state[1:]
    return later


def _state_space(ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Autoregression and shock loadings, both filled up to the length of the state."""
    size, rest = max(len(ar), len(ma) + 1), ar.shape[1:]
    fill = lambda x: np.concatenate([x, np.zeros((size - len(x), *rest))])
    return fill(ar), fill(np.concatenate([np.ones((1, *rest)), ma]))


def _stationary_covariance(ar: np.ndarray, shock: np.ndarray) -> np.ndarray:
    """Covariance P of the state with P = T P T' + shock shock'."""
    size, rest = len(ar), ar.shape[1:]
    move = np.zeros((*rest, size, size))
    move[..., 0] = np.moveaxis(ar, 0, -1)
    move[..., np.arange(size - 1), np.arange(1, size)] += 1
    both = np.einsum("...ij,...kl->...ikjl", move, move).reshape(*rest, size ** 2, size ** 2)
    target = np.moveaxis(shock[:, None] * shock[None], (0, 1), (-2, -1)).reshape(*rest, size ** 2, 1)
    found = np.linalg.solve(np.eye(size ** 2) - both, target)
    return np.moveaxis(found.reshape(*rest, size, size), (-2, -1), (0, 1))


def kalman(values: np.ndarray, ar: np.ndarray, ma: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One-step errors, their variances (for shocks of variance 1) and the state after the last hour.

    ``values`` is (hours, series) with NaN for missing ones; ``ar`` and ``ma`` are (order, ..., series), so several
    sets of coefficients can be tried on the same series.
    """
    ar, shock = _state_space(ar, ma)
    spread = shock[:, None] * shock[None]
    state, covariance = np.zeros_like(ar), _stationary_covariance(ar, shock)
    errors, variances = (np.full((len(values), *ar.shape[1:]), np.nan) for _ in range(2))
    seen, settled = ~np.isnan(values), False
    whole = seen.all(1)
    for hour, value in enumerate(values):
        if settled and whole[hour]:  # the covariance no longer changes
            error = value - state[0]
            errors[hour], variances[hour] = error, 1
            state = _advance(state + shock * error, ar)
            continue
        known, variance = seen[hour], covariance[0, 0]
        error = np.where(known, value - state[0], 0)
        gain = np.where(known, covariance[:, 0] / variance, 0)
        errors[hour], variances[hour] = np.where(known, error, np.nan), np.where(known, variance, np.nan)
        covariance = covariance - gain[:, None] * covariance[0][None]
        state = _advance(state + gain * error, ar)
        covariance = _advance(_advance(covariance, ar[:, None]).swapaxes(0, 1), ar[:, None]) + spread
        settled = whole[hour] and np.abs(covariance - spread).max() < 1e-10
    return errors, variances, state


def log_likelihood(errors: np.ndarray, variances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact log-likelihood at the best shock variance, and that variance."""
    n = np.sum(~np.isnan(errors), 0)
    variance = np.nansum(errors ** 2 / variances, 0) / n
    return -n / 2 * (np.log(2 * math.pi * variance) + 1) - np.nansum(np.log(variances), 0) / 2, variance


def _first_guess(series: np.ndarray, p: int, q: int) -> np.ndarray:
    """Regression on past values and on the errors of a long autoregression (Hannan and Rissanen)."""
    x = series[~np.isnan(series)]
    past = lambda values, lags, start: [values[start - lag:len(values) - lag] for lag in range(1, lags + 1)]
    long = min(max(p + q + 5, round(math.log(len(x)) ** 2)), len(x) // 3)
    design = np.stack(past(x, long, long), 1)
    errors = np.zeros(len(x))
    errors[long:] = x[long:] - design @ np.linalg.lstsq(design, x[long:], rcond=None)[0]
    start = long + max(p, q)
    return np.linalg.lstsq(np.stack(past(x, p, start) + past(errors, q, start), 1), x[start:], rcond=None)[0]


def fit(differences: np.ndarray, p: int = 2, q: int = 2, rounds: int = 50, tolerance: float = 1e-9) -> Fitted:
    """Fit an ARMA(p,q) without constant to each column of ``differences`` (hours, series; NaN for missing).

    Maximising the exact likelihood is a least-squares problem in the errors scaled by the variances' geometric
    mean, solved for all series side by side with damped Gauss-Newton steps.  Columns must vary.
    """
    scale = np.nanstd(differences, 0)
    values = differences / scale
    shift = 1e-5 * np.vstack([np.zeros(p + q), np.eye(p + q)])  # the point itself, then a nudge to each coefficient

    def coefficients(free: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return stable(free[:p]), -stable(free[p:])

    def measured(free: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        errors, variances, _ = kalman(values, *coefficients(free[:, None] + shift.T[:, :, None]))
        scaled = np.nan_to_num(errors / np.sqrt(variances)) * np.exp(np.nanmean(np.log(variances), 0) / 2)
        slopes = (scaled[:, 1:] - scaled[:, :1]) / 1e-5
        return (np.sum(scaled[:, 0] ** 2, 0), np.einsum("tin,tjn->nij", slopes, slopes),
                np.einsum("tin,tn->ni", slopes, scaled[:, 0]))

    guess = np.stack([_first_guess(column, p, q) for column in values.T], 1)
    free = np.concatenate([unbounded(guess[:p]), unbounded(-guess[p:])])
    loss, curvature, slope = measured(free)
    damping, open_ = np.full(len(loss), 1e-3), np.ones(len(loss), bool)
    for _ in range(rounds):
        ridge = damping[:, None] * (np.einsum("nii->ni", curvature) + 1e-9)
        step = np.linalg.solve(curvature + ridge[:, :, None] * np.eye(p + q), -slope[:, :, None])[..., 0].T
        tried = free + np.where(open_, np.clip(step, -2, 2), 0)
        new_loss, new_curvature, new_slope = measured(tried)
        better = open_ & (new_loss < loss)
        open_ &= np.where(better, loss - new_loss > tolerance * loss, damping < 1e6)
        free = np.where(better, tried, free)
        loss = np.where(better, new_loss, loss)
        curvature = np.where(better[:, None, None], new_curvature, curvature)
        slope = np.where(better[:, None], new_slope, slope)
        damping = np.where(better, damping / 10, damping * 10)
        if not open_.any():
            break
    ar, ma = coefficients(free)
    errors, variances, state = kalman(values, ar, ma)
    likelihood, variance = log_likelihood(errors, variances)
    n = np.sum(~np.isnan(values), 0)
    return Fitted(ar, ma, variance * scale ** 2, likelihood - n * np.log(scale), errors * scale, state * scale)


def forecast(model: Fitted, last: np.ndarray, steps: int, alpha: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Expected values of the series themselves for the next ``steps`` hours, and the half width of the
    (1 - ``alpha``) bounds; both (steps, series).  ``last`` holds each series' last value."""
    ar, shock = _state_space(model.ar, model.ma)
    state, changes, weights = model.state, [], []
    for _ in range(steps):
        changes.append(state[0])
        weights.append(shock[0])
        state, shock = _advance(state, ar), _advance(shock, ar)
    # A shock moves all later values by the sum of its weights so far.
    deviation = np.sqrt(model.variance * np.cumsum(np.cumsum(weights, 0) ** 2, 0))
    return last + np.cumsum(changes, 0), NormalDist().inv_cdf(1 - alpha / 2) * deviation
