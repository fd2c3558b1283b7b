"""Aggregate expressions for error metrics. They return 0 on empty input, so report a row count alongside them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stargauge.functions.numbers import safe_divide


def squared_error(prediction: Column, actual: Column) -> Column:
    """Return the squared error of a prediction."""
    error = prediction - actual
    return error * error


def mean(value: Column, weight: Column | None = None) -> Column:
    """Return the mean of ``value``, optionally using ``weight`` as a frequency weight."""
    if weight is None:
        return F.coalesce(F.avg(value), F.lit(0.0))
    return safe_divide(F.sum(value * weight), F.sum(weight))


def root_mean_squared(squared_errors: Column, weight: Column | None = None) -> Column:
    """Return the square root of the optionally weighted mean of ``squared_errors``."""
    return F.sqrt(mean(squared_errors, weight))


def rmse(prediction: Column, actual: Column) -> Column:
    """Return the root mean squared error of a prediction."""
    return root_mean_squared(squared_error(prediction, actual))
