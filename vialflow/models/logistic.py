"""Logistic regression on aggregated observations with frequency weights."""

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, posexplode, sqrt, try_divide

_TOLERANCE = 1e-9
# Maximum normalised gradient per feature for a converged fit. A ridge penalty raises the limit.
_GRADIENT_TOLERANCE = 1e-4
_GRADIENT_TOLERANCE_PER_RIDGE = 100


class NotConvergedError(ArithmeticError):
    """Raised when a fit does not converge to the maximum likelihood estimate."""


def fit_logistic(
    observations: DataFrame, ridge: float = 0.0, max_steps: int = 25
) -> GeneralizedLinearRegressionModel:
    """Regress ``label`` on ``features``, weighted by ``count``. The model predicts a probability.

    Weights are scaled by the maximum count, which leaves the estimates unchanged. Spark initialises
    heavily weighted rows close to probability 0 or 1, which makes its Newton steps diverge.

    At the optimum, residuals are uncorrelated with every feature. Raises ``NotConvergedError``
    if this check fails.
    """
    (max_count,) = observations.agg(F.max("count")).first()
    weighted = observations.withColumn("weight", col("count") / max_count)
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=ridge,
        maxIter=max_steps,
        tol=max(_TOLERANCE, ridge),
    ).fit(weighted)

    weight = col("weight")
    value = col("value")
    residual = col("label") - col("prediction")
    with_intercept = array_prepend(vector_to_array(col("features")), 1.0)
    scale = sqrt(F.sum(weight) * F.sum(weight * value * value))
    (max_gradient,) = (
        model.transform(weighted)
        .select("*", posexplode(with_intercept).alias("term", "value"))
        .groupBy("term")
        .agg(
            F.abs(try_divide(F.sum(weight * residual * value), scale)).alias(
                "imbalance"
            )
        )
        .agg(F.max("imbalance"))
        .first()
    )
    if not max_gradient <= _GRADIENT_TOLERANCE + _GRADIENT_TOLERANCE_PER_RIDGE * ridge:
        raise NotConvergedError(
            f"the fit is still off by {max_gradient:.2g} after {max_steps} steps"
        )
    return model
