"""Regression metrics as aggregate expressions, so all splits or segments are evaluated in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_squared_error(label: Column, prediction: Column) -> Column:
    """Compute the mean squared error (MSE)."""
    return F.avg(F.pow(label - prediction, 2))


def mean_absolute_error(label: Column, prediction: Column) -> Column:
    """Compute the mean absolute error (MAE)."""
    return F.avg(F.abs(label - prediction))


def r_squared(label: Column, prediction: Column) -> Column:
    """Compute R-squared. For a constant label, return 1 if all predictions are exact, otherwise 0."""
    mse = mean_squared_error(label, prediction)
    return F.when(F.min(label) == F.max(label), (mse == 0).cast("double")).otherwise(
        1 - F.try_divide(mse, F.var_pop(label))
    )
