"""Walk-forward hyperparameter tuning based on the out-of-sample returns of a model's rankings.

MLlib's tuners split rows at random. On panel data this leaks validation dates into the training set
and favours the hyperparameters that overfit the most. Here each candidate is evaluated only on
dates after its training period.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import product
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator, Transformer
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelrank.columns import DATE, KEY, LABEL, PREDICTION
from panelrank.models.bins import feature_value
from panelrank.operators import portfolio
from panelrank.operators.bars import collect_distinct_dates, labelled
from panelrank.operators.splits import HOLDOUT_DAYS, Fold, walk_forward_folds
from panelrank.session import create_local_dataframe, run_concurrently

# The label is a forward return that ends this many trading days after its bar.
LABEL_HORIZON = 2

Candidate = dict[Param, object]

_TRIAL_SCHEMA = """candidate_no int, settings string, fold_no int, train_end date, valid_start date,
    valid_end date, metric double, is_chosen boolean"""


class SpreadSharpeEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Computes the Sharpe ratio of going long each date's highest predictions and short its lowest.

    Rows without a finite label are ignored. The ratio is NaN unless the daily spreads vary.
    """

    portfolioSize = Param(
        Params._dummy(), "portfolioSize", "positions in each leg", TypeConverters.toInt
    )
    weightRatio = Param(
        Params._dummy(),
        "weightRatio",
        "a leg's first weight over its last",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(labelCol=LABEL, predictionCol=PREDICTION)
        self._setDefault(
            portfolioSize=portfolio.PORTFOLIO_SIZE, weightRatio=portfolio.WEIGHT_RATIO
        )
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        value_cols = map(feature_value, (self.getLabelCol(), self.getPredictionCol()))
        bars = labelled(dataset.select(*KEY, *value_cols).toDF(*KEY, LABEL, PREDICTION))
        size, ratio = map(self.getOrDefault, (self.portfolioSize, self.weightRatio))
        legs = portfolio.select_portfolio_legs(
            bars, f"-{PREDICTION}", size=size, weight_ratio=ratio
        )
        sharpe = (
            portfolio.summarise_spreads(portfolio.daily_spreads(legs)).first().sharpe
        )
        return math.nan if sharpe is None else sharpe


class SearchResult(NamedTuple):
    """The best params, the model refitted on the full dataset, and one report row per trial."""

    chosen: Candidate
    model: Transformer
    trials: DataFrame


def walk_forward_search(
    bars: DataFrame,
    estimator: Estimator,
    candidates: Sequence[Candidate],
    evaluator: Evaluator,
    days: int = HOLDOUT_DAYS,
    gap: int = LABEL_HORIZON,
) -> SearchResult:
    """Tune any MLlib estimator over ``candidates`` using walk-forward folds of ``days`` dates.

    Each trial trains on all dates before its fold except the last ``gap``, whose labels overlap the
    fold. The candidate with the best mean metric is selected, with ties going to the earlier one.
    Candidates with an undefined metric in any fold are excluded. Every trial reads ``bars``, so
    persist it first.
    """
    if not 0 <= gap < days:
        raise ValueError(
            f"the gap must be shorter than a block of {days} dates, not {gap}"
        )
    spark = bars.sparkSession
    dates = collect_distinct_dates(bars)
    folds = walk_forward_folds(dates, days)
    if not folds:
        raise ValueError(
            f"a search needs {2 * days} dates, but the rows have {len(dates)}"
        )
    train_ends = {fold: dates[dates.index(fold.start) - gap - 1] for fold in folds}
    models = {
        fold: estimator.fitMultiple(bars.filter(col(DATE) <= end), candidates)
        for fold, end in train_ends.items()
    }

    def run_trial(fold: Fold) -> tuple[tuple[int, Fold], float | None]:
        index, model = next(models[fold])
        valid_df = bars.filter(col(DATE).between(fold.start, fold.end))
        metric = evaluator.evaluate(model.transform(valid_df))
        return (index, fold), metric if math.isfinite(metric) else None

    indices = range(len(candidates))
    trials = list(product(indices, folds))
    metrics = dict(
        run_concurrently(spark, *[partial(run_trial, fold) for _, fold in trials])
    )
    fold_metrics = {
        index: [metrics[index, fold] for fold in folds] for index in indices
    }
    means = {
        index: fmean(values)
        for index, values in fold_metrics.items()
        if None not in values
    }
    if not means:
        raise ValueError("no candidate has a defined metric in every block of dates")
    best_index = (max if evaluator.isLargerBetter() else min)(means, key=means.get)

    def build_row(index: int, fold: Fold) -> tuple:
        settings = ", ".join(
            f"{key.name}={value}" for key, value in candidates[index].items()
        )
        period = fold.number, train_ends[fold], fold.start, fold.end
        return index + 1, settings, *period, metrics[index, fold], index == best_index

    report = create_local_dataframe(
        spark, [build_row(*trial) for trial in trials], _TRIAL_SCHEMA
    )
    return SearchResult(
        candidates[best_index], estimator.fit(bars, candidates[best_index]), report
    )
