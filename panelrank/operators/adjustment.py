"""Split-adjusted close prices. An adjustment factor applies to its own bar and all earlier ones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, product, when

from panelrank.columns import CLOSE, CODE, DATE, FACTOR
from panelrank.functions.numeric import clean_factor, finite_or_null, round_price
from panelrank.operators.bars import DATE_ASC_WINDOW


def forward_fill(expr: str, window_spec: str = DATE_ASC_WINDOW) -> Column:
    """Return the latest non-null value up to and including each bar, by default per security."""
    return F.expr(f"last({expr}, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)")


def with_filled_close(bars: DataFrame) -> DataFrame:
    """Add ``filled_close``, the last close that is neither NULL nor 0, and its ``source_date``."""
    return bars.withColumns(
        {
            "filled_close": forward_fill(f"IF({CLOSE} != 0, {CLOSE}, NULL)"),
            "source_date": forward_fill(f"IF({CLOSE} != 0, {DATE}, NULL)"),
        }
    )


def with_adjusted_close(bars: DataFrame) -> DataFrame:
    """Add ``cumulative_factor`` and ``adjusted_close`` for the training features.

    A NULL or zero factor is treated as 1. Prices are neither rounded nor forward-filled.
    """
    return bars.withColumn(
        "cumulative_factor", _reverse_cumulative_product(clean_factor(FACTOR))
    ).withColumn("adjusted_close", finite_or_null(f"{CLOSE} * cumulative_factor"))


def with_rounded_adjusted_close(bars: DataFrame) -> DataFrame:
    """Add ``cumulative_factor``, ``adjusted_close`` and ``is_filled`` for the reversal rule.

    Factors are not cleaned: a NULL invalidates its own bar's price, and a 0 also invalidates all
    earlier ones. Prices are rounded to 0.1, and NULL or zero prices are forward-filled.
    """
    cumulative = when(isnotnull(FACTOR), _reverse_cumulative_product(col(FACTOR)))
    return (
        bars.withColumn("cumulative_factor", cumulative)
        .withColumn("_own_price", round_price(F.expr(f"cumulative_factor * {CLOSE}")))
        .withColumn("adjusted_close", forward_fill("_own_price"))
        .withColumn(
            "is_filled", F.expr("_own_price IS NULL AND adjusted_close IS NOT NULL")
        )
        .drop("_own_price")
    )


def _reverse_cumulative_product(factor: Column) -> Column:
    # A running frame takes linear time; an UNBOUNDED FOLLOWING frame is recomputed for every row.
    date_desc_window = Window.partitionBy(CODE).orderBy(desc(DATE))
    return product(factor).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
