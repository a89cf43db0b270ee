"""Relational building blocks: projections, filters, extremes, ranges and per-group heads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quillspark.storage import stored

# Ranges of values, about equally full, that running counts are added up in.
RANGES = 200


def drop_empty_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows in which every column (of ``subset``) is NULL."""
    return df.na.drop(how="all", subset=list(subset) if subset else None)


def rows_at_max(df: DataFrame, col: str) -> DataFrame:
    """Every row whose ``col`` equals its maximum (all ties, repeats included).

    The maximum is a scalar subquery, one small aggregate; an all-NULL column has a NULL
    maximum, which no row equals.
    """
    m = df.agg(F.max(col)).scalar()
    return df.where(F.col(col) == m)


def column_ranges(df: DataFrame, cols: Sequence[str], names: Mapping[str, str] | None = None
                  ) -> DataFrame:
    """One row with the minimum and maximum of each column (``<name>_min``/``_max``)."""
    names = dict(names or {})
    aggs = []
    for c in cols:
        base = names.get(c, c)
        aggs += [F.min(c).alias(f"{base}_min"), F.max(c).alias(f"{base}_max")]
    return df.agg(*aggs)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows (a scan stops as soon as it has them)."""
    return df.limit(n)


def head_rows(df: DataFrame, group: str, order_by: str, n: int = 5) -> DataFrame:
    """Per ``group``, the ``n`` rows with the smallest ``order_by`` (a partial window group
    limit keeps only ``n`` rows per group and task before the shuffle)."""
    w = Window.partitionBy(group).orderBy(F.col(order_by).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def tail_rows(df: DataFrame, group: str, order_by: str, n: int = 5) -> DataFrame:
    """Per ``group``, the ``n`` rows with the largest ``order_by``."""
    w = Window.partitionBy(group).orderBy(F.col(order_by).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def running_count(df: DataFrame, keys: Sequence[str], value: str, n: str) -> DataFrame:
    """Add to rows that are unique in ``keys`` and ``value`` how much of ``n`` lies ``below`` their value, how
    much lies there or at the value (``upto``), and the key's ``total``.

    Values are dealt into ranges by estimated quantiles.  Each range is added up by itself and then moved
    by the sum of those before it, so a key with very many values is spread over many tasks.
    """
    keys = list(keys)
    df = stored(df, "counted-values")
    cuts = df.groupBy(*keys).agg(F.percentile_approx(value, [k / RANGES for k in range(1, RANGES)]).alias("_cuts"))
    dealt = df.join(cuts, keys).withColumn("_range", F.size(F.filter("_cuts", lambda c: c < F.col(value)))).drop("_cuts")
    by_key = Window.partitionBy(*keys)
    sums = dealt.groupBy(*keys, "_range").agg(F.sum(n).alias("_n")).select(
        *keys, "_range", (F.sum("_n").over(by_key.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(by_key).alias("total"))
    within = F.sum(n).over(Window.partitionBy(*keys, "_range").orderBy(value))
    return (dealt.withColumn("_within", within).join(sums, [*keys, "_range"])
            .withColumn("upto", F.col("_before") + F.col("_within")).withColumn("below", F.col("upto") - F.col(n))
            .select(*df.columns, "below", "upto", "total"))
