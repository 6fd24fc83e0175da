"""Shared helpers for the regression models, which both predict counts in log space."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RESIDUAL_SCALE = 0.2

# Ridge penalty as an equivalent number of examples, so it weakens as the training set grows.
_RIDGE_EXAMPLES = 2

# The logarithm of the largest 64-bit count, rounded up.
_MAX_LOG_COUNT = 44.0


@dataclass(frozen=True)
class ErrorMetrics:
    """Mean absolute errors of ``ln(1 + count)`` on held-out rows; None without rows or a model."""

    rows: int
    model: float | None
    plain: float | None

    def __str__(self) -> str:
        if not self.rows:
            return "no held-out rows to measure the error on"
        baseline_summary = f"plain error {self.plain:.3f} on {self.rows} rows"
        if self.model is None:
            return f"no rows to learn from, so the plain rule stands in; {baseline_summary}"
        return f"model error {self.model:.3f}, {baseline_summary}"


def log_count(count: Column) -> Column:
    """Return ``ln(1 + count)``, clamping negative counts to 0."""
    return F.log1p(F.when(count < 0, 0).otherwise(count))


def from_log_count(value: Column) -> Column:
    """Invert :func:`log_count`, clamping the result to a finite, non-negative count."""
    return F.expm1(F.least(F.greatest(value, F.lit(0.0)), F.lit(_MAX_LOG_COUNT)))


def fit_baseline_correction(
    train_df: DataFrame, features: Sequence[Column], actual: Column, baseline: Column
) -> Column:
    """Fit the log residuals of ``baseline`` against ``actual`` and return the corrected prediction.

    A ridge regression is fitted twice. The second fit downweights examples with large residuals
    in the first, so that outliers such as viral videos do not dominate. Each fit is one pass over
    the training data. The result is null if the training set is empty.
    """
    num_examples = train_df.count()
    target = log_count(actual) - log_count(baseline)
    if not num_examples:
        return F.lit(None).cast("double")
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    regression = LinearRegression(
        solver="normal", regParam=_RIDGE_EXAMPLES / num_examples, weightCol="weight"
    )

    def fit(weight: Column) -> Column:
        weighted_df = train_df.select(
            feature_vector, target.alias("label"), weight.alias("weight")
        )
        model = regression.fit(weighted_df)
        terms = (
            feature * float(coef) for feature, coef in zip(features, model.coefficients)
        )
        return sum(terms, F.lit(model.intercept))

    abs_residual = F.abs(target - fit(F.lit(1.0)))
    return from_log_count(
        log_count(baseline) + fit(1 / F.greatest(abs_residual, F.lit(_RESIDUAL_SCALE)))
    )


def compute_holdout_errors(
    test_df: DataFrame, actual: Column, prediction: Column, baseline: Column
) -> ErrorMetrics:
    """Evaluate the model and baseline predictions on rows with a non-null ``actual`` count."""
    errors = (
        F.avg(F.abs(log_count(pred) - log_count(actual)))
        for pred in (prediction, baseline)
    )
    return ErrorMetrics(*test_df.agg(F.count(actual), *errors).first())
