"""Aggregate metrics for forecasts and return series.

Constant series are detected by comparing min and max. Merging partial variances can leave them
with a tiny positive standard deviation, which would make ratios numerically meaningless.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def population_stddev(value: str) -> Column:
    """Compute the population standard deviation; exactly 0 for a constant series."""
    return expr(_stddev_sql(value))


def sharpe_ratio(value: str) -> Column:
    """Compute mean / population stddev, not annualised; NULL for an empty or constant series."""
    return expr(f"try_divide(avg({value}), {_stddev_sql(value)})")


def rmse(actual: str, forecast: str) -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    return expr(f"sqrt(avg(pow({actual} - {forecast}, 2)))")


def pearson(left: str, right: str) -> Column:
    """Compute Pearson correlation over non-null pairs; NULL if either side is constant in them."""
    left_stddev = _stddev_sql(f"IF({right} IS NULL, NULL, {left})")
    right_stddev = _stddev_sql(f"IF({left} IS NULL, NULL, {right})")
    return expr(
        f"try_divide(covar_pop({left}, {right}), {left_stddev} * {right_stddev})"
    )


def _stddev_sql(value: str) -> str:
    return f"IF(min({value}) = max({value}), 0D, stddev_pop({value}))"
