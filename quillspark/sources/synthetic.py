"""Synthetic labelled data for checking solvers: uniform features, noiseless label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import array_to_vector


def uniform_column(seed: int, index: int):
    """A value in [0, 1) per row, from a hash of (seed, row id, column index)."""
    h = F.xxhash64(F.lit(seed), F.col("id"), F.lit(index))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def linear_dataset(spark: SparkSession, n: int, weights: Sequence[float], bias: float = 0.0,
                   seed: int = 42, vector: bool = True) -> DataFrame:
    """``n`` rows of ``features`` (uniform in [0, 1)) and ``targets = x . w + b``.

    Values are pure functions of (seed, row id), so the table is the same on any cluster
    and partitioning; rows are generated in parallel by ``spark.range``.
    """
    xs = [uniform_column(seed, i) for i in range(len(weights))]
    target = F.lit(float(bias))
    for x, w in zip(xs, weights):
        target = target + x * F.lit(float(w))
    df = spark.range(n).select("id", F.array(*xs).alias("features"), target.alias("targets"))
    if vector:
        df = df.withColumn("features", array_to_vector("features"))
    return df
