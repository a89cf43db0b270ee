"""Feature preparation: split features from the label and assemble feature arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def features_and_label(df: DataFrame, label: str | None = None, key: Sequence[str] = (),
                       features: Sequence[str] | None = None) -> DataFrame:
    """``(*key, features, label)``: the feature columns as one array of doubles.

    By default the label is the last non-key column and the features are all the others,
    in table order.  A NULL value stays a NULL element, so every array has the same length.
    """
    cols = [c for c in df.columns if c not in key]
    label = label or cols[-1]
    feats = list(features) if features is not None else [c for c in cols if c != label]
    return df.select(*key, F.array(*[F.col(c).cast("double") for c in feats]).alias("features"),
                     F.col(label).cast("double").alias("label"))


def _as_array(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, VectorUDT):
        return F.when(c.isNotNull(), vector_to_array(c))
    if isinstance(dtype, T.ArrayType):
        return c.cast("array<double>")
    return F.array(c.cast("double"))


def assemble(df: DataFrame, cols: Sequence[str], output: str = "features") -> tuple[DataFrame, int]:
    """Concatenate vector, array and scalar columns into one array of doubles.

    Returns the DataFrame with ``output`` appended and the dimension, taken from the first
    row whose parts are all present (one small job).  NULL parts make the whole array NULL.
    """
    out = df.withColumn(output, F.concat(*[_as_array(df, c) for c in cols]))
    first = out.where(F.col(output).isNotNull()).select(F.size(output)).limit(1).collect()
    return out, (int(first[0][0]) if first else 0)
