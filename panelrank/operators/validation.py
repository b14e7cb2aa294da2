"""Validate that a ranking is a permutation of 0 to n - 1 on each date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.columns import CODE, DATE, KEY, RANK
from panelrank.operators.bars import union_all

CHECKS = (
    "n_rows",
    "n_dates",
    "n_securities",
    "rank_nulls",
    "rank_unique_per_date",
    "rank_zero_based_per_date",
)
IS_VALID = "(rank_unique_per_date AND rank_zero_based_per_date)"

# 2 ** 14 HyperLogLog buckets keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


class InvalidRankingError(ValueError):
    """Raised when a ranking has the wrong columns or its ranks are not a permutation."""


def compute_ranking_checks(
    ranking: DataFrame, rank_col: str = RANK, by: Sequence[str] = ()
) -> DataFrame:
    """Profile and validate a ranking, or one ranking per ``by`` group.

    Excluding ``by``, the columns must be date, code and rank, in that order. No sort is needed:
    n ranks are a permutation if and only if they are distinct, with min 0 and max n - 1.
    """
    actual_cols = [name for name in ranking.columns if name not in by]
    if actual_cols != [*KEY, rank_col]:
        raise InvalidRankingError(
            f"a ranking has the columns {[*KEY, rank_col]}, not {actual_cols}"
        )
    daily_checks = (
        ranking.groupBy(*by, DATE, rank_col)
        .agg(F.expr("count(*) AS copies"))
        .groupBy(*by, DATE)
        .agg(
            F.expr("sum(copies) AS n"),
            F.expr(f"sum(copies) FILTER (WHERE {rank_col} IS NULL) AS nulls"),
            F.expr(f"count_if({rank_col} IS NOT NULL AND copies > 1) > 0 AS has_tie"),
            F.expr(
                f"count({rank_col}) < sum(copies) OR min({rank_col}) != 0"
                f" OR max({rank_col}) != sum(copies) - 1 AS is_bad"
            ),
        )
    )
    securities = ranking.select(*by, CODE).distinct()
    return (
        union_all([daily_checks, securities])
        .groupBy(*by)
        .agg(
            F.expr("coalesce(sum(n), 0) AS n_rows"),
            F.expr(f"count({DATE}) AS n_dates"),
            F.expr(f"count({CODE}) AS n_securities"),
            F.expr("coalesce(sum(nulls), 0) AS rank_nulls"),
            F.expr("count_if(has_tie) = 0 AS rank_unique_per_date"),
            F.expr("count_if(is_bad) = 0 AS rank_zero_based_per_date"),
            F.expr("count_if(is_bad) AS n_bad_dates"),
            F.expr(f"min({DATE}) FILTER (WHERE is_bad) AS first_bad_date"),
        )
    )


def require_valid(checks: DataFrame) -> None:
    """Raise :class:`InvalidRankingError` if any ranking fails, including its check results."""
    failure = checks.filter(f"NOT {IS_VALID}").first()
    if failure:
        raise InvalidRankingError(
            f"ranks are not 0 to n - 1 on every date: {failure.asDict()}"
        )


def approximate_profile(
    ranking: DataFrame, rank_col: str = RANK, by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact row and approximate distinct counts in one pass, shuffling only sketches."""
    sketch_exprs = {
        "approx_dates": f"unix_date({DATE})",
        "approx_securities": CODE,
        "approx_keys": f"xxhash64({DATE}, {CODE})",
    }
    return ranking.groupBy(*by).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({rank_col} IS NULL) AS rank_nulls"),
        *[
            F.expr(
                f"hll_sketch_estimate(hll_sketch_agg({expr}, {_SKETCH_BITS})) AS {name}"
            )
            for name, expr in sketch_exprs.items()
        ],
    )
