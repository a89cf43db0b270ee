"""A Spark ML estimator for linear regression by fixed-step full-batch gradient descent.

``GDRegressor`` fits ``yhat = w . x + b`` on a vector column and returns a
``GDRegressionModel``; both are pipeline stages that can be saved and loaded (also inside
a ``Pipeline``/``PipelineModel``).  Fitting costs one distributed pass (see
:mod:`quillspark.ml.linear`) whatever ``maxIter`` is; scoring is a native expression.
"""

from __future__ import annotations


import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasMaxIter,
    HasOutputCol,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillspark.ml.linear import array_features, descend, moments, predict_array, valid_array


class _GDParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize,
                HasSeed):
    def __init__(self):
        super().__init__()
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="preds",
                         maxIter=100, stepSize=0.01, seed=42)


class GDRegressor(Estimator, _GDParams, DefaultParamsReadable, DefaultParamsWritable):
    """Linear regression by full-batch gradient descent from a seeded start in [0, 1).

    Rows with a NULL label or a NULL vector are skipped; the fitted model reports their
    number as ``numSkipped``.  Vectors of different sizes fail the fit.
    """

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="preds",
                 maxIter=100, stepSize=0.01, seed=42):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, featuresCol="features", labelCol="label", predictionCol="preds",
                  maxIter=100, stepSize=0.01, seed=42):
        return self._set(**self._input_kwargs)

    def setFeaturesCol(self, value):
        return self._set(featuresCol=value)

    def setLabelCol(self, value):
        return self._set(labelCol=value)

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def setStepSize(self, value):
        return self._set(stepSize=value)

    def setMaxIter(self, value):
        return self._set(maxIter=value)

    def setSeed(self, value):
        return self._set(seed=value)

    def _fit(self, dataset: DataFrame) -> "GDRegressionModel":
        fcol, lcol = self.getFeaturesCol(), self.getLabelCol()
        ftype = dataset.schema[fcol].dataType
        if not isinstance(ftype, VectorUDT):
            raise TypeError(f"column {fcol} must be a vector, got {ftype.simpleString()}")
        arr = F.when(F.col(fcol).isNotNull(), vector_to_array(F.col(fcol)))
        base = dataset.select(arr.alias("_x"), F.col(lcol).cast("double").alias("_y"))
        size = F.when(F.col("_x").isNotNull(), F.size("_x"))
        dim, largest = base.agg(F.min(size), F.max(size)).first()
        if dim is None:
            raise ValueError("no rows with a feature vector to fit on")
        if dim != largest:
            raise ValueError(f"feature vectors have {dim} to {largest} values")
        ok = valid_array("_x", dim) & F.col("_y").isNotNull() & ~F.isnan("_y")
        flagged = base.withColumn("_ok", ok)
        counts = flagged.agg(F.count(F.lit(1)).alias("n"),
                             F.sum(F.col("_ok").cast("long")).alias("good")).first()
        rows = flagged.where("_ok")
        m = moments(rows, array_features("_x", dim), "_y")
        theta0 = np.random.default_rng(self.getSeed()).random(dim + 1)
        fit = descend(m, self.getStepSize(), self.getMaxIter(), theta0)
        model = GDRegressionModel(fit.weights.tolist(), fit.bias)
        model.numSkipped = int(counts.n - (counts.good or 0))
        return self._copyValues(model)


class GDRegressionModel(Model, _GDParams, MLReadable, MLWritable):
    """Fitted coefficients; ``transform`` appends the prediction column.

    The features column may be a vector or an array of doubles.  The prediction is NULL
    where the features are NULL, hold a NULL or have the wrong length.
    """

    def __init__(self, weights=None, intercept: float = 0.0):
        super().__init__()
        self.weights = [float(w) for w in (weights or [])]
        self.intercept = float(intercept)
        self.numSkipped = 0

    @property
    def coefficients(self) -> DenseVector:
        """Weights followed by the intercept, the order used when saving."""
        return DenseVector(self.weights + [self.intercept])

    def setFeaturesCol(self, value):
        return self._set(featuresCol=value)

    def setPredictionCol(self, value):
        return self._set(predictionCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fcol = self.getFeaturesCol()
        ftype = dataset.schema[fcol].dataType
        arr = (F.when(F.col(fcol).isNotNull(), vector_to_array(F.col(fcol)))
               if isinstance(ftype, VectorUDT) else F.col(fcol))
        return dataset.withColumn(self.getPredictionCol(),
                                  predict_array(arr, self.weights, self.intercept))

    def copy(self, extra=None):
        that = GDRegressionModel(self.weights, self.intercept)
        that.numSkipped = self.numSkipped
        that = self._copyValues(that, extra)
        that._resetUid(self.uid)
        return that

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(MLWriter):
    """Params as metadata JSON, coefficients (intercept last) as Parquet in ``vectors/``."""

    def __init__(self, instance: GDRegressionModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession,
                                         extraMetadata={"numSkipped": self.instance.numSkipped})
        schema = T.StructType([T.StructField("coefficients", VectorUDT())])
        self.sparkSession.createDataFrame([(self.instance.coefficients,)], schema) \
            .coalesce(1).write.parquet(f"{path}/vectors")


class _ModelReader(MLReader):
    def __init__(self, cls):
        super().__init__()
        self.cls = cls

    def load(self, path: str) -> GDRegressionModel:
        meta = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        row = self.sparkSession.read.parquet(f"{path}/vectors").first()
        coeffs = row.coefficients.toArray().tolist()
        model = self.cls(coeffs[:-1], coeffs[-1])
        model._resetUid(meta["uid"])
        DefaultParamsReader.getAndSetParams(model, meta)
        model.numSkipped = int(meta.get("numSkipped", 0))
        return model


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                    DefaultParamsWritable):
    """Turn an array of doubles into a dense vector; NULL unless it holds exactly ``size``
    non-NULL values (any length when ``size`` is 0)."""

    size = Param(Params._dummy(), "size", "required number of values (0: any)",
                 typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, size=0):
        super().__init__()
        self._setDefault(size=0)
        self._set(**self._input_kwargs)

    def getSize(self) -> int:
        return self.getOrDefault(self.size)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        a = F.col(self.getInputCol()).cast("array<double>")
        n = self.getSize()
        ok = valid_array(a, n) if n else (a.isNotNull() & ~F.exists(a, lambda v: v.isNull()))
        return dataset.withColumn(self.getOutputCol(), F.when(ok, array_to_vector(a)))


__all__ = ["GDRegressor", "GDRegressionModel", "ArrayToVector"]
