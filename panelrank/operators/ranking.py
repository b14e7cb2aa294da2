"""Compute and blend daily rankings. Ranks start at 0 (best) and are unique within a date.

``by`` lists additional grouping columns, such as the model. Each group is ranked separately.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, isnotnull, lit

from panelrank.columns import CODE, DATE, RANK, SCORE, SEQ
from panelrank.functions.numeric import finite_or_null
from panelrank.operators.groups import (
    Order,
    number_rows,
    number_rows_by_orders,
    with_median,
)


class BlendWeights(NamedTuple):
    """Weights for blending the model's rank with the reversal rule's rank."""

    model: float = 0.65
    rule: float = 0.35

    def score(self) -> Column:
        """Return the weighted rank sum as a double (lower is better); NULL if either rank is NULL."""
        return expr(f"{self.model}D * model_rank + {self.rule}D * rule_rank")


DEFAULT_BLEND = BlendWeights()


def rank_daily(
    rows: DataFrame, order_by: Order, rank_col: str = RANK, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's zero-based rank within its date, sorted by ``order_by``."""
    return number_rows(rows, [*by, DATE], order_by, rank_col).withColumn(
        rank_col, expr(f"int({rank_col})")
    )


def rank_by_score(
    rows: DataFrame,
    score_col: str = SCORE,
    rank_col: str = RANK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank by descending score, with missing scores last and ties broken by ascending code."""
    return rank_daily(
        rows, [finite_or_null(score_col).desc_nulls_last(), CODE], rank_col, by
    )


def rank_by_score_and_arrival(
    rows: DataFrame,
    score_col: str = SCORE,
    rank_col: str = RANK,
    by: Sequence[str] = (),
) -> DataFrame:
    """Rank by descending score, with missing scores last and ties broken by arrival order."""
    return rank_daily(
        rows, [finite_or_null(score_col).desc_nulls_last(), SEQ], rank_col, by
    )


def rank_by_rule(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``rule_rank`` by ascending ``rule_score``, then code. NULL scores get a NULL rank."""
    ranked = rank_daily(rows, [asc_nulls_last("rule_score"), CODE], "rule_rank", by)
    return ranked.withColumn(
        "rule_rank", expr("IF(rule_score IS NULL, NULL, rule_rank)")
    )


def rank_by_model_and_rule(
    rows: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add both ``model_rank`` (as in :func:`rank_by_score_and_arrival`) and ``rule_rank``."""
    nulls_last_sentinel = lit(float("inf"))
    orderings = {
        "model_rank": [
            coalesce(0.0 - finite_or_null(score_col), nulls_last_sentinel),
            col(SEQ),
        ],
        "rule_rank": [coalesce("rule_score", nulls_last_sentinel), col(CODE)],
    }
    return number_rows_by_orders(rows, [*by, DATE], CODE, orderings).withColumns(
        {
            "model_rank": expr("int(model_rank)"),
            "rule_rank": expr("IF(rule_score IS NULL, NULL, int(rule_rank))"),
        }
    )


def rank_by_blend(
    rows: DataFrame, weights: BlendWeights = DEFAULT_BLEND, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``blend_score`` and rank by it, then by code. Rows missing either input rank sort last."""
    scored = rows.withColumn("blend_score", weights.score())
    return rank_daily(scored, [asc_nulls_last("blend_score"), CODE], RANK, by)


def neutralise(rows: DataFrame, cohort: DataFrame, score_col: str = SCORE) -> DataFrame:
    """Neutralise a cohort's securities by assigning them the daily median score.

    Adds ``day_median`` (computed over all securities), ``in_cohort`` and ``neutral_score``, which
    is the median for cohort members and the original score otherwise.
    """
    members = cohort.selectExpr(CODE, "true AS in_cohort")
    return (
        with_median(rows, [DATE], score_col, "day_median", spread_by=CODE)
        .join(members, CODE, "left")
        .withColumn("in_cohort", isnotnull("in_cohort"))
        .withColumn("neutral_score", expr(f"IF(in_cohort, day_median, {score_col})"))
    )
