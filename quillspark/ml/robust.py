"""Linear models that a few wrong labels can't sway."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.ml import linear as lin


def least_absolute(df: DataFrame, xs: Sequence, y: str, weight: str, most_passes: int = 100, close: float = 1e-8) -> lin.Fit:
    """Minimise the mean absolute error by least squares with new row weights in each pass.

    A row weighs the inverse of its last error, so that its squared error counts as an absolute one.
    Weights are bounded by a smallest error, halved in each pass down to a ten-thousandth of the first
    mean error.  The passes end when the error falls by less than a share of ``close``.  Each pass brings
    only its sums to the driver.
    """
    fit = lin.least_squares(lin.moments(df, xs, y, weight))
    error = F.abs(F.col(y) - lin.dot(xs, fit.weights, fit.bias))
    first = df.agg(F.sum(F.col(weight) * error) / F.sum(weight)).first()[0]
    if not first:
        return fit
    smallest, before, best, lowest = first, np.inf, fit, np.inf
    for _ in range(most_passes):
        error = F.abs(F.col(y) - lin.dot(xs, fit.weights, fit.bias))
        m = lin.moments(df, xs, y, F.col(weight) / F.greatest(error, F.lit(smallest)))
        # The weighted squared error of the last fit is its absolute error.
        total = fit.theta @ m.G @ fit.theta - 2 * fit.theta @ m.c + m.syy
        if smallest == first * 1e-4:
            if total < lowest:
                best, lowest = fit, total
            if before - total <= close * abs(total):
                break
            before = total
        fit, smallest = lin.least_squares(m), max(smallest / 2, first * 1e-4)
    return best
