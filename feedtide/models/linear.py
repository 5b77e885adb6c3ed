"""Linear corrections to a naive forecast.

Both forecast models learn the residual of a "no change" baseline. Fitting takes one pass over the
examples to accumulate a small moment matrix. A model with no training data falls back to the naive
forecast.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

# Just enough L2 regularisation to keep the system solvable with collinear features.
_RIDGE = 1e-3

_log = logging.getLogger(__name__)


def fit_correction(
    examples: DataFrame,
    features: Sequence[Column],
    residual: Column,
    weight: Column,
    model_path: str,
) -> LinearRegressionModel:
    """Fit the naive forecast's ``residual`` and save to ``model_path``, which must not exist."""
    if examples.isEmpty():
        # Fitting requires at least one row. An all-zero row yields a zero correction.
        examples = examples.sparkSession.range(1)
        features = [lit(0.0)] * len(features)
        residual = lit(0.0)
        weight = lit(1.0)
    training = examples.select(array_to_vector(array(*features)), residual, weight)
    regression = LinearRegression(solver="normal", regParam=_RIDGE, weightCol="weight")
    model = regression.fit(training.toDF("features", "label", "weight"))
    model.save(model_path)
    _log.info("saved a model in %s", model_path)
    return model


def load_correction(model_path: str) -> LinearRegressionModel:
    return LinearRegressionModel.load(model_path)


def predict_correction(
    model: LinearRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the prediction as a column expression, keeping scoring in whole-stage codegen."""
    terms = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (feature * coefficient for feature, coefficient in terms), lit(model.intercept)
    )
