"""Stored linear models: rows of a model table, and the two-file CSV exchange format."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.ml.linear import dot
from quillspark.ml.scaling import scaled


@dataclass
class LinearModelSpec:
    """Weights and bias over named features, with optional per-feature min-max ranges."""

    feature_names: list[str]
    weights: list[float]
    bias: float
    scale_min: list[float | None] | None = None
    scale_max: list[float | None] | None = None

    def scaled_positions(self) -> list[int]:
        """Positions whose stored range is present, i.e. the features scaled in training."""
        if self.scale_min is None or self.scale_max is None:
            return []
        return [i for i, (lo, hi) in enumerate(zip(self.scale_min, self.scale_max))
                if lo is not None and hi is not None]

    def inputs(self, ranges: dict[int, tuple] | None = None) -> list[Column]:
        """Feature columns in order, scaled with ``ranges`` (default: the stored ones)."""
        cols = []
        stored = set(self.scaled_positions())
        for i, name in enumerate(self.feature_names):
            x = F.col(name).cast("double")
            if ranges is not None and i in ranges:
                lo, hi = ranges[i]
                x = scaled(x, lo, hi)
            elif ranges is None and i in stored:
                x = scaled(x, self.scale_min[i], self.scale_max[i])
            cols.append(x)
        return cols

    def predict(self, ranges: dict[int, tuple] | None = None) -> Column:
        """``sum(w_i * x_i) + b``; NULL when any input is NULL."""
        return dot(self.inputs(ranges), self.weights, self.bias)


def load_model_row(models: DataFrame, model_id: str) -> LinearModelSpec:
    """Fetch one model by id from a model table (a single row; ids are unique)."""
    rows = models.where(F.col("model_id") == model_id).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"expected one model {model_id!r}, found {len(rows)}")
    r = rows[0]
    return LinearModelSpec(list(r.feature_names), [float(w) for w in r.weights], float(r.bias),
                           None if r.scale_min is None else list(r.scale_min),
                           None if r.scale_max is None else list(r.scale_max))


def save_model_csv(spark: SparkSession, weights: list[float], bias: float, folder: str) -> None:
    """Write ``folder/weights`` (one headerless line of weights) and ``folder/bias``.

    Doubles are written in their shortest round-trip form, so reading them back gives
    the same values bit for bit.
    """
    wschema = T.StructType([T.StructField(f"w{i}", T.DoubleType()) for i in range(len(weights))])
    spark.createDataFrame([tuple(float(w) for w in weights)], wschema) \
        .coalesce(1).write.csv(f"{folder}/weights", header=False)
    spark.createDataFrame([(float(bias),)], "bias double") \
        .coalesce(1).write.csv(f"{folder}/bias", header=False)


def load_model_csv(spark: SparkSession, folder: str, n_features: int) -> tuple[list[float], float]:
    """Read back the weights and bias written by :func:`save_model_csv`."""
    wschema = T.StructType([T.StructField(f"w{i}", T.DoubleType()) for i in range(n_features)])
    w = spark.read.schema(wschema).option("mode", "FAILFAST").csv(f"{folder}/weights").collect()
    b = spark.read.schema("bias double").option("mode", "FAILFAST").csv(f"{folder}/bias").collect()
    if len(w) != 1 or len(b) != 1:
        raise ValueError(f"model files in {folder} must hold one line each")
    return [float(v) for v in w[0]], float(b[0].bias)


def save_ranges(spark: SparkSession, ranges: dict[str, tuple[float, float]], folder: str) -> None:
    """Store training min/max per scaled feature as CSV with a header beside the model."""
    rows = [(name, float(lo), float(hi)) for name, (lo, hi) in ranges.items()]
    spark.createDataFrame(rows, "feature string, min double, max double") \
        .coalesce(1).write.csv(f"{folder}/ranges", header=True)


def load_ranges(spark: SparkSession, folder: str) -> dict[str, tuple[float, float]]:
    """Read back the training ranges written by :func:`save_ranges`."""
    rows = (spark.read.schema("feature string, min double, max double").option("header", True)
            .option("mode", "FAILFAST").csv(f"{folder}/ranges").collect())
    return {r.feature: (r.min, r.max) for r in rows}
