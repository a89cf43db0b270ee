"""Min-max scaling with ranges that are fitted once and stored beside a model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_ranges(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """``{col: (min, max)}`` over non-NULL values, from one aggregate."""
    row = df.agg(*[F.min(c).alias(f"{c}__min") for c in cols],
                 *[F.max(c).alias(f"{c}__max") for c in cols]).first()
    return {c: (row[f"{c}__min"], row[f"{c}__max"]) for c in cols}


def scaled(col, lo, hi) -> Column:
    """``(x - lo) / (hi - lo)``; 0.0 when ``hi == lo``; NULL stays NULL; no clipping.

    ``lo``/``hi`` may be numbers or columns (e.g. scalar subqueries).
    """
    x = F.col(col) if isinstance(col, str) else col
    lo = lo if isinstance(lo, Column) else F.lit(lo)
    hi = hi if isinstance(hi, Column) else F.lit(hi)
    span = hi - lo
    return F.when(x.isNull(), F.lit(None).cast("double")) \
        .when(span == 0, F.lit(0.0)) \
        .otherwise((x - lo) / span)


def min_max_scale(df: DataFrame, cols: Sequence[str],
                  ranges: Mapping[str, tuple[float, float]] | None = None) -> DataFrame:
    """Rescale ``cols`` to [0, 1]; without ``ranges`` they come from ``df`` itself as
    scalar subqueries (Spark merges them into one aggregate)."""
    out = df
    for c in cols:
        if ranges is not None:
            lo, hi = ranges[c]
        else:
            lo, hi = df.agg(F.min(c)).scalar(), df.agg(F.max(c)).scalar()
        out = out.withColumn(c, scaled(c, lo, hi))
    return out
