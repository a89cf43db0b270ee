"""Linear models ``yhat = w . x + b`` fitted by full-batch gradient descent on mean squared
error, plus scoring and R².

Two ways to run descent, with the same iterates:

* **moments** (default): one distributed pass computes ``G = sum(z z^T)`` and
  ``c = sum(z y)`` with ``z = (x, 1)``.  The MSE gradient is exactly ``2 (G theta - c) / n``,
  so every iterate follows on the driver from ``(d+1)^2`` numbers -- 1,000 updates cost
  one scan.  Narrow inputs use built-in aggregates; wide ones a per-partition NumPy
  product whose partial matrices are summed by Spark.
* **batch**: one distributed gradient aggregate per update (``gradient``), for checking.

Rows may carry a ``weight`` (a multiplicity): identical rows collapsed into one row with
their count give the same sums as the original rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Above this many features the moment sums use per-partition NumPy products instead of
# (d+1)(d+2)/2 separate aggregate expressions.
NARROW_LIMIT = 12


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_features(arr, dim: int) -> list[Column]:
    """The ``dim`` elements of an array column as separate columns."""
    return [F.get(_c(arr), i) for i in range(dim)]


def valid_array(arr, dim: int) -> Column:
    """True when the array is non-NULL, has ``dim`` elements and none of them is NULL."""
    a = _c(arr)
    return (a.isNotNull() & (F.size(a) == dim)
            & ~F.exists(a, lambda v: v.isNull()))


def dot(xs: Sequence[Column], weights: Sequence[float], bias: float) -> Column:
    """``sum(w_i * x_i) + b`` as one native expression; NULL if any ``x_i`` is NULL."""
    out = F.lit(float(bias))
    for x, w in zip(xs, weights):
        out = out + _c(x).cast("double") * F.lit(float(w))
    return out


def predict_array(arr, weights: Sequence[float], bias: float) -> Column:
    """Prediction from an array column; NULL when it is NULL, holds a NULL or is mis-sized."""
    d = len(weights)
    return F.when(valid_array(arr, d), dot(array_features(arr, d), weights, bias))


# ---------------------------------------------------------------------------------------
# Moments


@dataclass
class Moments:
    """Sufficient statistics of a weighted least-squares problem with intercept last."""

    G: np.ndarray  # sum w z z^T, z = (x, 1)
    c: np.ndarray  # sum w z y
    n: float  # sum w
    syy: float  # sum w y^2

    @property
    def dim(self) -> int:
        return self.G.shape[0] - 1


def _moment_sums(xs: list[Column], y: Column, w: Column | None) -> list[Column]:
    """The aggregates behind :class:`Moments`, in the order that :func:`_as_moments` expects."""
    z = xs + [F.lit(1.0)]
    wt = w if w is not None else F.lit(1.0)
    sums = []
    for i in range(len(z)):
        sums += [F.sum(wt * z[i] * z[j]) for j in range(i, len(z))] + [F.sum(wt * z[i] * y)]
    return sums + [F.sum(wt * y * y), F.sum(wt)]


def _as_moments(sums: Sequence, d: int) -> Moments:
    values = iter([0.0 if v is None else float(v) for v in sums])  # None: no rows
    G, c = np.zeros((d + 1, d + 1)), np.zeros(d + 1)
    for i in range(d + 1):
        for j in range(i, d + 1):
            G[i, j] = G[j, i] = next(values)
        c[i] = next(values)
    syy, n = values
    return Moments(G, c, n, syy)


def _narrow_moments(df: DataFrame, xs: list[Column], y: Column, w: Column | None) -> Moments:
    return _as_moments(df.agg(*_moment_sums(xs, y, w)).first(), len(xs))


def moments_by(df: DataFrame, group, xs: Sequence, y, extra: Sequence[Column] = ()) -> dict[object, tuple[Moments, tuple]]:
    """The moments of each of a few groups of rows in one pass, and the ``extra`` aggregates over it.  The
    columns must not hold NULLs."""
    xs = [_c(x).cast("double") for x in xs]
    rows = df.groupBy(_c(group)).agg(*_moment_sums(xs, _c(y).cast("double"), None), *extra).collect()
    cut = -len(extra) or None
    return {r[0]: (_as_moments(r[1:cut], len(xs)), tuple(r)[cut:] if extra else ()) for r in rows}


def _wide_moments(df: DataFrame, xs: list[Column], y: Column, w: Column | None) -> Moments:
    d = len(xs)
    cols = [x.cast("double").alias(f"x{i}") for i, x in enumerate(xs)]
    cols += [y.cast("double").alias("y"), (w if w is not None else F.lit(1.0)).cast("double")
             .alias("w")]
    size = (d + 2) * (d + 2)

    def partial(batches):
        import pandas as pd

        acc = np.zeros((d + 2, d + 2))
        for pdf in batches:
            m = pdf.to_numpy(dtype="float64")
            zy = np.column_stack([m[:, :d], np.ones(len(m)), m[:, d]])
            acc += (zy * m[:, d + 1:d + 2]).T @ zy
        yield pd.DataFrame({"k": np.arange(size, dtype="int64"), "v": acc.ravel()})

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.DoubleType())])
    sums = (df.select(*cols).mapInPandas(partial, schema)
            .groupBy("k").agg(F.sum("v").alias("v")).collect())
    acc = np.zeros(size)
    for r in sums:
        acc[r.k] = r.v
    acc = acc.reshape(d + 2, d + 2)
    # The intercept-by-intercept entry is the sum of the weights: n comes for free.
    return Moments(acc[:d + 1, :d + 1].copy(), acc[:d + 1, d + 1].copy(), float(acc[d, d]),
                   float(acc[d + 1, d + 1]))


def moments(df: DataFrame, xs: Sequence, y, weight=None) -> Moments:
    """One distributed pass for ``G``, ``c``, ``n`` and ``sum y^2`` (intercept last).

    A row with a NULL among its features, label or weight is left out as a whole.
    """
    xs = [_c(x).cast("double") for x in xs]
    y = _c(y).cast("double")
    w = _c(weight).cast("double") if weight is not None else None
    df = df.where(reduce(and_, [v.isNotNull() for v in (*xs, y, *([] if w is None else [w]))]))
    if len(xs) <= NARROW_LIMIT:
        return _narrow_moments(df, xs, y, w)
    return _wide_moments(df, xs, y, w)


# ---------------------------------------------------------------------------------------
# Descent


@dataclass
class Fit:
    """Coefficients after descent, with optional snapshots ``{update: theta}``."""

    weights: np.ndarray
    bias: float
    snapshots: dict[int, np.ndarray] = field(default_factory=dict)

    @property
    def theta(self) -> np.ndarray:
        return np.append(self.weights, self.bias)


def descend(m: Moments, lr: float, iters: int, theta0: np.ndarray | None = None,
            every: int | None = None) -> Fit:
    """``iters`` simultaneous updates ``theta -= lr * 2 (G theta - c) / n`` from ``theta0``."""
    if m.n <= 0:
        raise ValueError("cannot fit a linear model on no rows")
    theta = np.zeros(m.dim + 1) if theta0 is None else np.asarray(theta0, dtype="float64").copy()
    A, b = m.G / m.n, m.c / m.n
    snaps = {}
    for t in range(1, iters + 1):
        theta = theta - lr * 2.0 * (A @ theta - b)
        if every and t % every == 0:
            snaps[t] = theta.copy()
    if not np.all(np.isfinite(theta)):
        raise FloatingPointError("gradient descent diverged; lower the step size or scale inputs")
    return Fit(theta[:-1], float(theta[-1]), snaps)


def least_squares(m: Moments) -> Fit:
    """The exact minimiser of the (weighted) squared error, from the same moments."""
    theta, *_ = np.linalg.lstsq(m.G, m.c, rcond=None)
    return Fit(theta[:-1], float(theta[-1]))


def gradient(df: DataFrame, xs: Sequence, y, weights: Sequence[float], bias: float
             ) -> np.ndarray:
    """Mean MSE gradient ``(avg 2 x_j (yhat - y) ..., avg 2 (yhat - y))`` in one aggregate."""
    xs = [_c(x).cast("double") for x in xs]
    err = dot(xs, weights, bias) - _c(y).cast("double")
    row = df.agg(*[F.avg(2.0 * x * err) for x in xs], F.avg(2.0 * err)).first()
    return np.array([float("nan") if v is None else float(v) for v in row])


def gradient_step(df: DataFrame, xs: Sequence, y, weights: Sequence[float], bias: float,
                  lr: float) -> Fit:
    """One simultaneous update ``theta <- theta - lr * gradient``."""
    g = gradient(df, xs, y, weights, bias)
    theta = np.append(np.asarray(weights, dtype="float64"), bias) - lr * g
    return Fit(theta[:-1], float(theta[-1]))


def fit_batch(df: DataFrame, xs: Sequence, y, lr: float, iters: int,
              theta0: np.ndarray | None = None) -> Fit:
    """Descent with one distributed gradient per update (input cached for the loop)."""
    xs_c = [_c(x).cast("double").alias(f"_x{i}") for i, x in enumerate(xs)]
    data = df.select(*xs_c, _c(y).cast("double").alias("_y")).cache()
    cols = [f"_x{i}" for i in range(len(xs))]
    theta = np.zeros(len(xs) + 1) if theta0 is None else np.asarray(theta0, dtype="float64")
    try:
        for _ in range(iters):
            theta = theta - lr * gradient(data, cols, "_y", theta[:-1], theta[-1])
    finally:
        data.unpersist()
    return Fit(theta[:-1], float(theta[-1]))


def fit_linear(df: DataFrame, xs: Sequence, y, lr: float = 0.1, iters: int = 1000,
               solver: str = "auto", theta0: np.ndarray | None = None, weight=None) -> Fit:
    """Full-batch descent from zeros (or ``theta0``) with a fixed step, no regularisation.

    ``solver="moments"`` runs every update from one pass of moments; ``"batch"`` runs one
    distributed gradient per update (unweighted rows only); ``"auto"`` picks moments.
    """
    if solver not in ("auto", "moments", "batch"):
        raise ValueError(f"unknown solver {solver!r}")
    if solver == "batch":
        if weight is not None:
            raise ValueError("the batch solver takes unweighted rows")
        return fit_batch(df, xs, y, lr, iters, theta0)
    return descend(moments(df, xs, y, weight), lr, iters, theta0)


# ---------------------------------------------------------------------------------------
# Scoring


def r2_scores(df: DataFrame, y, predictions: dict[object, Column], weight=None
              ) -> tuple[int, dict[object, float | None]]:
    """Number of rows and ``1 - SSE / SST`` of several predictions of the same label.

    None where there are no rows or every label is equal.  Not a squared correlation, so it
    can be negative.  Labels are centred on their mean, which a first small aggregate finds:
    the difference of two large sums would lose the spread of nearly equal labels.
    """
    y = _c(y).cast("double")
    w = _c(weight).cast("double") if weight is not None else F.lit(1.0)
    n, mean, low, high = df.agg(F.sum(w), F.sum(w * y) / F.sum(w), F.min(y), F.max(y)).first()
    if not n or low == high:
        return int(n or 0), dict.fromkeys(predictions)
    off = y - F.lit(mean)
    errors = [F.sum(w * (y - _c(p)) * (y - _c(p))) for p in predictions.values()]
    sst, *sse = df.agg(F.sum(w * off * off), *errors).first()
    return int(n), {k: None if e is None else 1.0 - e / sst for k, e in zip(predictions, sse)}


def r2_score(df: DataFrame, y, yhat) -> DataFrame:
    """``(n_rows, r2)`` over the rows of ``df``; SST from the numerically stable variance."""
    y, yhat = _c(y).cast("double"), _c(yhat).cast("double")
    err = (y - yhat) * (y - yhat)
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.when(F.var_pop(y) > 0, 1.0 - F.avg(err) / F.var_pop(y)).alias("r2"))


def r2_history(df: DataFrame, xs: Sequence, y, snapshots: dict[int, np.ndarray],
               weight=None) -> list[tuple[int, float | None]]:
    """R² of every snapshot, all scored in one aggregate over ``df``."""
    predictions = {e: dot(xs, snapshots[e][:-1], snapshots[e][-1]) for e in sorted(snapshots)}
    return list(r2_scores(df, y, predictions, weight)[1].items())
