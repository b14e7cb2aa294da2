"""Build the daily ranking by blending the model rank with the reversal rule rank.

Each function takes served bars for any number of days, plus the history it needs.
Batch jobs pass all days at once and streaming jobs a few at a time, with identical results.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelrank.columns import (
    DATE,
    KEY,
    LABEL,
    MODEL,
    PREDICTION,
    RANK,
    SCORE,
    SEQ,
    TRADE_VALUES,
)
from panelrank.models.model import BoostedModel
from panelrank.operators.bars import (
    merge_bars_by_security,
    collect_distinct_dates,
    deduplicate_by_arrival,
    labelled,
    filter_by_dates,
    union_all,
)
from panelrank.operators.groups import broadcast_or_materialize, materialize_if_large
from panelrank.operators.long_horizon import recent_closes, with_long_features
from panelrank.operators.ranking import (
    DEFAULT_BLEND,
    BlendWeights,
    neutralise,
    rank_by_blend,
    rank_by_model_and_rule,
    rank_by_score_and_arrival,
)
from panelrank.operators.reversal import with_rule_score
from panelrank.operators.splits import (
    COHORT_SIZE,
    compute_label_ranges,
    select_narrowest_cohort,
)
from panelrank.operators.template import requested_keys
from panelrank.plans.backtests import compute_daily_spreads
from panelrank.sizes import fits_broadcast_threshold

# Maps each ranking produced by the daily job to its rank column.
RANKINGS = {"model": "model_rank", "rule": "rule_rank", "blend": RANK}


def train_cohort(prices: DataFrame, size: int = COHORT_SIZE) -> DataFrame:
    """Return the codes of the securities used to train the serving model."""
    cohort = select_narrowest_cohort(
        compute_label_ranges(merge_bars_by_security(prices)), size
    )
    return (
        cohort if fits_broadcast_threshold(cohort) else broadcast_or_materialize(cohort)
    )


def with_served_rule_score(served: DataFrame, history: DataFrame) -> DataFrame:
    """Add the reversal rule's features to served bars, using earlier bars from ``history``."""
    return _filter_served(with_rule_score(_union_with_history(history, served)))


def with_served_long_features(served: DataFrame, history: DataFrame) -> DataFrame:
    """Add the nine long-horizon features to served bars, using earlier closes from ``history``."""
    return _filter_served(with_long_features(_union_with_history(history, served)))


def with_prediction(features_df: DataFrame, model: BoostedModel) -> DataFrame:
    """Add the serving model's prediction. Missing prices and volumes are treated as 0."""
    imputed_df = features_df.selectExpr("*", "struct(*) AS _bar").fillna(
        0, list(TRADE_VALUES)
    )
    return model.predict(imputed_df).select("_bar.*", PREDICTION)


def with_supplied_score(served: DataFrame, scores: DataFrame) -> DataFrame:
    """Add an external model's score, or NULL for bars without one."""
    return served.join(
        deduplicate_by_arrival(scores).select(*KEY, SCORE), [*KEY], "left"
    )


def with_model_rank(scored_df: DataFrame, cohort: DataFrame, score: str) -> DataFrame:
    """Add ``model_rank``, neutralising the training cohort so that it ranks in the middle."""
    return rank_by_score_and_arrival(
        neutralise(scored_df, cohort, score), "neutral_score", "model_rank"
    )


def build_blended_ranking(
    scored_df: DataFrame,
    cohort: DataFrame,
    template: DataFrame,
    score: str,
    weights: BlendWeights = DEFAULT_BLEND,
) -> DataFrame:
    """Rank the keys in ``template`` using served bars that have a model score and a rule score.

    Model and rule ranks are computed over all served bars. Requested keys without a bar rank last.
    """
    scores = materialize_if_large(scored_df.select(*KEY, SEQ, score, "rule_score"))
    ranks = rank_by_model_and_rule(neutralise(scores, cohort, score), "neutral_score")
    ranks = ranks.select(*KEY, score, "model_rank", "rule_rank")
    return rank_by_blend(requested_keys(template).join(ranks, [*KEY], "left"), weights)


def replay_daily_ranking(
    bars: DataFrame,
    history: DataFrame,
    cutoff: datetime.date,
    model: BoostedModel,
    cohort: DataFrame,
) -> DataFrame:
    """Replay the daily ranking job on labelled bars, treating every bar as a requested key.

    Model features use all of ``history``; the rule uses only dates on or after ``cutoff``.
    """
    features_df = with_served_long_features(bars.drop(LABEL), recent_closes(history))
    scored_df = with_prediction(features_df, model)
    scored_df = with_served_rule_score(scored_df, history.filter(col(DATE) >= cutoff))
    ranks = build_blended_ranking(scored_df, cohort, bars, PREDICTION)
    return bars.join(ranks, [*KEY]).select(*KEY, LABEL, PREDICTION, *RANKINGS.values())


def compute_ranking_spreads(replay_df: DataFrame) -> DataFrame:
    """Compute the spread return per ``ranking_name`` and date from a replay's labelled rows."""
    stack_args = ", ".join(
        f"'{name}', {rank_col}" for name, rank_col in RANKINGS.items()
    )
    unpivot_sql = f"stack({len(RANKINGS)}, {stack_args}) AS (ranking_name, place)"
    return compute_daily_spreads(
        labelled(replay_df).selectExpr(*KEY, LABEL, unpivot_sql),
        "place",
        ["ranking_name"],
    )


def compute_historical_ranks(scores: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each external model's past ranks, with rule ranks and labels for the same rows."""
    rule_scores = with_rule_score(merge_bars_by_security(prices)).select(
        *KEY, "rule_score", LABEL
    )
    rule_scores = filter_by_dates(rule_scores, collect_distinct_dates(scores))
    joined_df = materialize_if_large(
        deduplicate_by_arrival(scores, [MODEL]).join(rule_scores, [*KEY], "left")
    )
    return rank_by_model_and_rule(joined_df, SCORE, [MODEL])


def _union_with_history(history: DataFrame, served: DataFrame) -> DataFrame:
    return union_all([served.selectExpr("*", "true AS _served"), history])


def _filter_served(bars: DataFrame) -> DataFrame:
    return bars.filter("_served").drop("_served")
