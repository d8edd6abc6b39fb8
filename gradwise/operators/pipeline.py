"""The booster as an MLlib estimator, so it composes with ``VectorAssembler`` in
a ``Pipeline`` and a fitted ``PipelineModel`` adds the usual prediction columns."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasRawPredictionCol
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import functions as F

from gradwise.functions.columns import sigmoid
from gradwise.operators import boosting
from gradwise.operators.boosting import BoostParams


class _BoosterParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasProbabilityCol, HasRawPredictionCol):
    rounds = Param(Params._dummy(), "rounds", "boosting rounds", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "tree depth", typeConverter=TypeConverters.toInt)
    eta = Param(Params._dummy(), "eta", "learning rate", typeConverter=TypeConverters.toFloat)

    def __init__(self):
        super().__init__()
        self._setDefault(rounds=10, maxDepth=4, eta=0.3, featuresCol="features", labelCol="label",
                         predictionCol="prediction", probabilityCol="probability", rawPredictionCol="raw_prediction")


class BoostedClassifier(Estimator, _BoosterParams):
    """Logistic second-order boosting over an assembled feature vector (NaN as missing)."""

    @keyword_only
    def __init__(self, *, rounds=10, maxDepth=4, eta=0.3, featuresCol="features", labelCol="label"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        fc = self.getFeaturesCol()
        size = len(dataset.select(fc).first()[0])
        names = [f"f{i}" for i in range(size)]
        arr = vector_to_array(F.col(fc))
        rows = dataset.select(F.col(self.getLabelCol()).cast("double").alias("label"),
                              *[F.nanvl(arr[i], F.lit(None).cast("double")).alias(n) for i, n in enumerate(names)])
        params = BoostParams(objective="logistic", rounds=self.getOrDefault("rounds"),
                             max_depth=self.getOrDefault("maxDepth"), eta=self.getOrDefault("eta"))
        fitted = boosting.fit(rows, names, "label", params)
        return BoostedClassificationModel(fitted, self)


class BoostedClassificationModel(Model, _BoosterParams):
    def __init__(self, booster=None, parent=None):
        super().__init__()
        self.booster = booster
        if parent is not None:
            self._set(**{p.name: parent.getOrDefault(p) for p in parent.params if parent.isDefined(p)})

    def _transform(self, dataset):
        arr = vector_to_array(F.col(self.getFeaturesCol()))
        names = self.booster.features
        expanded = dataset.select("*", *[F.nanvl(arr[i], F.lit(None).cast("double")).alias(f"__{n}")
                                         for i, n in enumerate(names)])
        margin = F.expr(self.booster.margin_sql().replace("`f", "`__f"))
        p = sigmoid(F.col("__margin"))
        out = expanded.withColumn("__margin", margin)
        out = out.withColumn(self.getRawPredictionCol(), F.array(-F.col("__margin"), F.col("__margin")))
        out = out.withColumn(self.getProbabilityCol(), F.array(F.lit(1.0) - p, p))
        out = out.withColumn(self.getPredictionCol(), (F.col(self.getProbabilityCol())[1] > 0.5).cast("double"))
        return out.drop("__margin", *[f"__{n}" for n in names])
