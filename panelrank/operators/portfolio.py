"""Build long-short portfolios from daily rankings and compute their returns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, struct

from panelrank.columns import CODE, DATE, LABEL
from panelrank.functions.numeric import finite_or_null
from panelrank.functions.statistics import population_stddev, sharpe_ratio
from panelrank.operators.groups import broadcast_or_materialize, top_n_per_group
from panelrank.sizes import fits_broadcast_threshold

# Number of positions per leg, and the weight of a leg's first position relative to its last.
PORTFOLIO_SIZE = 200
WEIGHT_RATIO = 2.0

# State for updating a series' Sharpe ratio incrementally. ``squares`` sums squared deviations.
MOMENTS_SCHEMA = (
    "n_days bigint, mean double, squares double, lowest double, highest double"
)

# A 1-in-N sample of securities is ranked first to rule out those that cannot be in either leg.
_PROBE_STEP = 16


def select_portfolio_legs(
    rows: DataFrame,
    order: str,
    by: Sequence[str] = (),
    size: int = PORTFOLIO_SIZE,
    weight_ratio: float = WEIGHT_RATIO,
) -> DataFrame:
    """Select each date's long and short positions.

    Rows are sorted by the numeric expression ``order``, best (lowest) first, with missing values
    last and ties broken by code. Of n rows, the first ``leg_size = min(size, n // 2)`` get ``side``
    long and the last ``leg_size`` short. ``leg_pos`` counts from the leg's end of the ranking.

    Each side is a top-k selection, so only the tails of a cross-section are shuffled. Taking
    ``2 * size`` rows is enough to detect dates with too few securities for full legs.
    """
    exploded = rows.withColumns(
        {"_value": _sort_key(order), "_long": expr("explode(array(true, false))")}
    )
    leg_key = [DATE, *by, "_long"]
    leg_order = [
        expr("IF(_long, _value, -_value)"),
        expr(f"IF(_long, {CODE}, ~{CODE})"),
    ]
    return (
        top_n_per_group(exploded, leg_key, leg_order, 2 * size, "leg_pos")
        .withColumn("leg_size", count("*").over(Window.partitionBy(*leg_key)))
        .withColumns(
            {
                "side": expr("IF(_long, 'long', 'short')"),
                "leg_pos": expr("int(leg_pos)"),
                "leg_size": expr("int(leg_size DIV 2)"),
            }
        )
        .filter("leg_pos < leg_size")
        .drop("_value", "_long")
        .transform(with_weights, f"{weight_ratio}D")
    )


def filter_leg_candidates(
    rows: DataFrame, order: str, by: Sequence[str] = (), size: int = PORTFOLIO_SIZE
) -> DataFrame:
    """Prefilter large cross-sections without changing the result of :func:`select_portfolio_legs`.

    If a sample of a date's securities fills both legs, any row ranked between those legs has at
    least ``size`` rows on each side and cannot be selected. Dropping it shrinks the initial sort
    of the top-k selection. The input is read twice, so materialize it first.
    """
    if fits_broadcast_threshold(rows):
        return rows
    rank_key = struct(_sort_key(order).alias("value"), col(CODE).alias("code"))
    sample = rows.filter(f"pmod(xxhash64({CODE}), {_PROBE_STEP}) = 0")
    cutoffs = (
        select_portfolio_legs(sample, order, by, size)
        .filter(f"leg_pos = {size - 1}")
        .groupBy(*by, DATE)
        .agg(F.min(rank_key).alias("_last_long"), F.max(rank_key).alias("_last_short"))
    )
    is_between_legs = (
        (rank_key > col("_last_long"))
        & (rank_key < col("_last_short"))
        & isnotnull(CODE)
    )
    with_cutoffs = rows.join(broadcast_or_materialize(cutoffs), [*by, DATE], "left")
    return with_cutoffs.filter(~is_between_legs.eqNullSafe(True)).select(*rows.columns)


def with_weights(legs: DataFrame, ratio: str) -> DataFrame:
    """Add ``weight``, decaying linearly from the expression ``ratio`` to 1, and ``mean_weight``."""
    return legs.withColumns(
        {
            "weight": expr(
                f"{ratio} - ({ratio} - 1) * leg_pos / greatest(leg_size - 1, 1)"
            ),
            "mean_weight": expr(f"IF(leg_size = 1, {ratio}, ({ratio} + 1) / 2)"),
        }
    )


def daily_spreads(legs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each leg's daily return and the long-minus-short spread from labelled positions.

    A leg's return is its weighted sum of labels divided by its mean weight. A missing label makes
    the leg's return and that day's spread NULL, since the portfolio's return is then unknown.
    """
    return (
        legs.groupBy(*by, DATE)
        .agg(
            expr("max(leg_size) AS leg_size"), _leg_return("long"), _leg_return("short")
        )
        .withColumn("spread_return", expr("long_return - short_return"))
    )


def summarise_spreads(spreads: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, standard deviation and Sharpe ratio of non-null daily spreads."""
    return spreads.groupBy(*by).agg(
        expr("count(spread_return) AS n_days"),
        expr("avg(spread_return) AS mean_spread"),
        population_stddev("spread_return").alias("std_spread"),
        sharpe_ratio("spread_return").alias("sharpe"),
    )


def with_running_sharpe(
    spreads: DataFrame, by: Sequence[str], prior_moments: DataFrame
) -> DataFrame:
    """Add each series' cumulative moments and ``running_sharpe``, including the current date.

    ``prior_moments`` has at most one row per series, holding its moments before these dates.
    """
    running_window = (
        f"OVER (PARTITION BY {', '.join(by)} ORDER BY {DATE} ROWS UNBOUNDED PRECEDING)"
    )
    prior_state = prior_moments.select(
        *by, struct(*prior_moments.drop(*by).columns).alias("_old")
    )
    partial_stats = spreads.join(prior_state, [*by], "left").selectExpr(
        *spreads.columns,
        "coalesce(_old.n_days, 0) AS n_old",
        f"count(spread_return) {running_window} AS n_new",
        f"coalesce(_old.mean, avg(spread_return) {running_window}) AS start",
        f"coalesce(avg(spread_return) {running_window} - _old.mean, 0) AS shift",
        "coalesce(_old.squares, 0) AS old_squares",
        f"coalesce(var_pop(spread_return) {running_window}, 0) AS new_variance",
        f"least(_old.lowest, min(spread_return) {running_window}) AS lowest",
        f"greatest(_old.highest, max(spread_return) {running_window}) AS highest",
    )
    new_fraction = "n_new / greatest(n_old + n_new, 1)"
    moments = partial_stats.selectExpr(
        *spreads.columns,
        "n_old + n_new AS n_days",
        f"start + shift * {new_fraction} AS mean",
        f"old_squares + n_new * new_variance + shift * shift * n_old * {new_fraction} AS squares",
        "lowest",
        "highest",
    )
    sharpe = expr(
        "IF(lowest < highest, try_divide(mean, sqrt(squares / n_days)), NULL)"
    )
    return moments.withColumn("running_sharpe", sharpe)


def _sort_key(order: str) -> Column:
    return coalesce(finite_or_null(f"double({order})"), lit(float("inf")))


def _leg_return(side: str) -> Column:
    in_leg = f"side = '{side}'"
    weighted_return = (
        f"sum(weight * {LABEL}) FILTER (WHERE {in_leg}) / max(mean_weight)"
    )
    has_all_labels = f"count_if({in_leg} AND {LABEL} IS NULL) = 0"
    return expr(f"IF({has_all_labels}, {weighted_return}, NULL) AS {side}_return")
