"""Safe arithmetic: undefined results are NULL rather than NaN, infinity or an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with NULL."""
    return expr(f"CASE WHEN {_is_finite(value)} THEN {value} END")


def finite_or_zero(value: str) -> Column:
    """Replace NULL, NaN and infinite values with 0."""
    return expr(f"CASE WHEN {_is_finite(value)} THEN {value} ELSE 0 END")


def simple_return(price: str, base_price: str) -> Column:
    """Compute the relative change from ``base_price`` to ``price``; NULL if the base is 0."""
    return expr(f"try_divide({price}, {base_price}) - 1")


def clean_factor(factor: str) -> Column:
    """Default a NULL or zero adjustment factor to 1 (no split)."""
    return expr(f"CASE WHEN {factor} != 0 THEN {factor} ELSE 1D END")


def round_price(price: Column) -> Column:
    """Round a price to the quoted precision of 0.1; NULL if it rounds to 0.

    Rounds the double's decimal representation half away from zero: 250.25 becomes 250.3 and
    0.44999999999999996 becomes 0.4.
    """
    return when(F.abs(price) >= 0.05, F.round(price, 1))


def _is_finite(value: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs({value}) < double('inf')"
