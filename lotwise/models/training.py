"""Helpers for fitting, saving and applying models."""

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, greatest, least, lit, nanvl

from lotwise.storage.scratch import checkpoint


def bounded(value: Column, limit: float) -> Column:
    """Clip a feature to [-limit, limit] so that a mistyped price cannot dominate. Null and NaN become 0."""
    imputed = nanvl(coalesce(value.cast("double"), lit(0.0)), lit(0.0))
    return greatest(least(imputed, lit(float(limit))), lit(-float(limit)))


def build_feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the `features` vector column used by the models. The mapping's keys serve only as documentation."""
    return array_to_vector(
        array(*(value.cast("double") for value in features.values()))
    ).alias("features")


def build_logistic_regression() -> Estimator:
    """Build an estimator that predicts the probability of a binary `label`.

    With few features, iteratively reweighted least squares (IRLS) converges in few passes over the data.
    """
    return GeneralizedLinearRegression(
        family="binomial", regParam=0.001, maxIter=15, tol=0.01
    )


def fit_and_save(
    estimator: Estimator, training_data: DataFrame, model_path: str, untrained: str
) -> None:
    """Fit the estimator on `features` and `label` and save the model, overwriting any existing one.

    `untrained` is the SQL expression used as the fallback prediction when the training data is empty.
    """
    training_data = checkpoint(training_data)
    fallback = SQLTransformer(
        statement=f"SELECT *, {untrained} AS prediction FROM __THIS__"
    )
    stage = fallback if training_data.isEmpty() else estimator
    Pipeline(stages=[stage]).fit(training_data).write().overwrite().save(model_path)


def predict(df: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and add its `prediction` column to `df`."""
    return PipelineModel.load(model_path).transform(df)
