"""Backtests of signals, forecasts and submitted rankings as daily long-short portfolios."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    desc_nulls_last,
    explode,
    expr,
    get,
    inline,
    least,
    lit,
    posexplode,
    struct,
    substring,
)

from panelrank.columns import CODE, DATE, LABEL, SUBMISSION
from panelrank.functions.parsing import iso_date
from panelrank.functions.statistics import sharpe_ratio
from panelrank.operators.bars import (
    collect_distinct_dates,
    filter_by_dates,
    union_all,
    with_labels,
)
from panelrank.operators.groups import materialize_if_large, number_rows
from panelrank.operators.portfolio import (
    PORTFOLIO_SIZE,
    WEIGHT_RATIO,
    filter_leg_candidates,
    daily_spreads,
    select_portfolio_legs,
    summarise_spreads,
    with_weights,
)
from panelrank.operators.ranking import BlendWeights
from panelrank.operators.validation import IS_VALID
from panelrank.session import create_local_dataframe

GIVEN_RANK = "given_rank"
UNKNOWN_SECTOR = -1.0


def compute_daily_spreads(
    labelled: DataFrame,
    order: str,
    by: Sequence[str] = (),
    size: int = PORTFOLIO_SIZE,
    weight_ratio: float = WEIGHT_RATIO,
) -> DataFrame:
    """The daily spread of going long the rows with the least ``order`` and short the greatest."""
    return daily_spreads(
        select_portfolio_legs(labelled, order, by, size, weight_ratio), by
    )


def backtest(
    labelled: DataFrame,
    order: str,
    by: Sequence[str] = (),
    size: int = PORTFOLIO_SIZE,
    weight_ratio: float = WEIGHT_RATIO,
) -> DataFrame:
    """:func:`spreads_by`, together with the size of each day's cross-section."""
    # Counting through the order makes both branches read the same columns, and so share shuffles.
    n_securities = expr(f"count({order}) + count_if(({order}) IS NULL) AS n_securities")
    spreads = compute_daily_spreads(labelled, order, by, size, weight_ratio)
    return (
        labelled.groupBy(*by, DATE)
        .agg(n_securities)
        .join(spreads.select(*by, DATE, "leg_size", "spread_return"), [*by, DATE])
    )


def compute_forecast_metrics(
    labelled: DataFrame, forecast: str, by: Sequence[str] = ()
) -> DataFrame:
    """The Sharpe ratio of ranking by a forecast, its RMSE, and the dates and rows it covers."""
    days = labelled.groupBy(*by, DATE).agg(
        expr("count(*) AS n_rows"),
        expr(f"count({forecast}) AS n_forecasts"),
        expr(f"sum(pow({forecast} - {LABEL}, 2)) AS squared_error"),
    )
    return (
        days.join(
            compute_daily_spreads(labelled, f"-{forecast}", by), [*by, DATE], "left"
        )
        .groupBy(*by)
        .agg(
            sharpe_ratio("spread_return").alias("validation_sharpe"),
            expr(
                "sqrt(try_divide(sum(squared_error), sum(n_forecasts))) AS validation_rmse"
            ),
            iso_date(f"min({DATE})").alias("validation_start"),
            iso_date(f"max({DATE})").alias("validation_end"),
            expr("sum(n_rows) AS validation_rows"),
        )
    )


def backtest_signals(labelled: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Backtest each column in ``signals`` on its own, higher being better."""
    values = posexplode(array(*signals)).alias("signal_no", "value")
    bars = materialize_if_large(
        labelled.select(*dict.fromkeys([DATE, CODE, LABEL, *signals]))
    )
    ends = filter_leg_candidates(
        bars.select(DATE, CODE, LABEL, values), "-value", ["signal_no"]
    )
    spreads = compute_daily_spreads(ends, "-value", ["signal_no"])
    named = spreads.withColumn("feature", get(lit(list(signals)), "signal_no"))
    return _summarise_by(named, "feature", always=signals)


def summarise_by_month(spreads: DataFrame) -> DataFrame:
    """Summarise a spread series per calendar month and, as the period ``all``, as a whole."""
    periods = explode(array(substring(iso_date(DATE), 1, 7), lit("all")))
    return _summarise_by(
        spreads.withColumn("period_name", periods), "period_name", always=["all"]
    )


def sweep_portfolio_sizes(
    labelled: DataFrame,
    order: str,
    by: Sequence[str],
    sizes: Sequence[int],
    ratios: Sequence[int],
) -> DataFrame:
    """Summarise a backtest for every portfolio size and weight ratio.

    A smaller portfolio is the outer part of a larger one, so the rows are ordered only once.
    """
    settings = [*by, "portfolio_size", "weight_ratio"]
    legs = (
        select_portfolio_legs(labelled, order, by, max(sizes))
        .withColumn("portfolio_size", explode(lit(list(sizes))))
        .withColumn("leg_size", least("leg_size", "portfolio_size"))
        .filter("leg_pos < leg_size")
        .withColumn("weight_ratio", explode(lit(list(ratios))))
        .transform(with_weights, "double(weight_ratio)")
    )
    return summarise_spreads(daily_spreads(legs, settings), settings)


def sweep_blend_weights(
    ranks: DataFrame, by: Sequence[str], blends: Sequence[BlendWeights]
) -> DataFrame:
    """Summarise a backtest of labelled ``model_rank`` and ``rule_rank`` rows for every blend."""
    options = [
        struct(
            lit(round(100 * blend.model)).alias("model_weight_pct"),
            blend.score().alias("blend_score"),
        )
        for blend in blends
    ]
    settings = [*by, "model_weight_pct"]
    stored = materialize_if_large(
        ranks.select(*by, DATE, CODE, LABEL, "model_rank", "rule_rank")
    )
    scores = stored.select(*by, DATE, CODE, LABEL, inline(array(*options)))
    ends = filter_leg_candidates(scores, "blend_score", settings)
    return summarise_spreads(
        compute_daily_spreads(ends, "blend_score", settings), settings
    )


def select_submission_legs(submissions: DataFrame) -> DataFrame:
    """The positions of submitted rankings, valid or not. Rows without a rank are ignored."""
    return select_portfolio_legs(
        submissions.filter(f"{GIVEN_RANK} IS NOT NULL"), GIVEN_RANK, [SUBMISSION]
    )


def compute_submission_spreads(submissions: DataFrame, prices: DataFrame) -> DataFrame:
    """The daily spreads of submitted rankings."""
    return daily_spreads(_select_labelled_legs(submissions, prices), [SUBMISSION])


def build_leaderboard(spreads: DataFrame, checks: DataFrame) -> DataFrame:
    """Summarise the submissions that pass their checks and give each a ``place``, from 1."""
    valid = checks.filter(IS_VALID).select(SUBMISSION)
    summary = summarise_spreads(valid.join(spreads, SUBMISSION, "left"), [SUBMISSION])
    placed = number_rows(summary, [], [desc_nulls_last("sharpe"), SUBMISSION], "place")
    return placed.withColumn("place", expr("int(place + 1)"))


def compute_sector_contributions(
    submissions: DataFrame, prices: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Split each submission's total spread by sector. Days without a spread are left out."""
    day = f"OVER (PARTITION BY {SUBMISSION}, {DATE})"
    return (
        _select_labelled_legs(submissions, prices)
        .withColumn("_unlabelled", expr(f"count_if({LABEL} IS NULL) {day}"))
        .filter("_unlabelled = 0")
        .join(dimension.select(CODE, "sector17_code"), CODE, "left")
        .fillna({"sector17_code": UNKNOWN_SECTOR})
        .groupBy(SUBMISSION, "sector17_code")
        .agg(
            expr("count_if(side = 'long') AS n_long"),
            expr("count_if(side = 'short') AS n_short"),
            expr(
                f"sum(IF(side = 'long', 1, -1) * weight * {LABEL} / mean_weight) AS contribution"
            ),
        )
    )


def _summarise_by(spreads: DataFrame, name: str, always: Sequence[str]) -> DataFrame:
    """Summarise by a text column, with a row for the values in ``always`` even without a spread."""
    blank_days = create_local_dataframe(
        spreads.sparkSession, zip(always), f"{name} string"
    )
    return summarise_spreads(union_all([spreads, blank_days]), [name])


def _select_labelled_legs(submissions: DataFrame, prices: DataFrame) -> DataFrame:
    """Legs are picked before labels are joined, so at most 400 rows a day enter the join."""
    return with_labels(
        select_submission_legs(submissions),
        filter_by_dates(prices, collect_distinct_dates(submissions)),
    )
