"""Build the security dimension and join its attributes to bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from panelrank.columns import CODE
from panelrank.functions.numeric import finite_or_null
from panelrank.functions.parsing import parse_decimal

CLASS_CODES = ("sector33_code", "sector17_code", "size_code")
SECURITY_FEATURES = (*CLASS_CODES, "market_cap_log", "issued_shares_log", "universe0")


def build_security_dimension(stock_list: DataFrame) -> DataFrame:
    """Cast the stock list's sector and size codes to numbers or NULL, and ``universe0`` to 1 or 0."""
    return stock_list.select(
        CODE,
        *[parse_decimal(f"trim({name})").alias(name) for name in CLASS_CODES],
        finite_or_null("market_cap").alias("market_cap"),
        finite_or_null("issued_shares").alias("issued_shares"),
        expr("tinyint(universe0 IS TRUE) AS universe0"),
    )


def with_security_features(bars: DataFrame, security_dim: DataFrame) -> DataFrame:
    """Add the six security features and ``is_listed``. Unlisted codes get NULL for all six.

    The dimension grows with the market, so there is no broadcast hint. Above Spark's broadcast
    threshold it is shuffled; the feature windows have already partitioned the bars by security.
    """
    attributes = security_dim.selectExpr(
        CODE,
        *CLASS_CODES,
        "log1p(market_cap) AS market_cap_log",
        "log1p(issued_shares) AS issued_shares_log",
        "universe0",
        "true AS is_listed",
    )
    return bars.join(attributes, CODE, "left").select(
        *bars.columns, *SECURITY_FEATURES, isnotnull("is_listed").alias("is_listed")
    )
