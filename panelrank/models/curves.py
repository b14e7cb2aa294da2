"""Learning curves: a model's RMSE or correlation after each boosting round."""

import math
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, expr

from panelrank.models.presets import Metric
from panelrank.session import run_concurrently

# One score per round. ``None`` means no rows or, for correlation, constant labels or predictions.
Curve = list[float | None]

# A variance this small relative to the mean square is rounding noise: the series is constant.
_TOLERANCE = 1e-12


class EarlyStopResult(NamedTuple):
    """The best round (one-based) and the round at which early stopping triggered, if it did."""

    best_round: int
    last_round: int | None


def losses(curve: Curve, metric: Metric) -> list[float]:
    """Convert scores to losses, where lower is better and undefined scores become infinity."""
    sign = 1 if metric == "rmse" else -1
    return [math.inf if score is None else sign * score for score in curve]


def early_stop(losses: Iterable[float], patience: int) -> EarlyStopResult:
    """Find the best round, stopping after ``patience`` rounds without a strictly lower loss."""
    best_round, best_loss = 1, math.inf
    for round_no, loss in enumerate(losses, 1):
        if loss < best_loss:
            best_round, best_loss = round_no, loss
        if round_no - best_round >= patience:
            return EarlyStopResult(best_round, round_no)
    return EarlyStopResult(best_round, None)


def scores_by_tree(df: DataFrame, trees: GBTRegressionModel, metric: Metric) -> Curve:
    """Evaluate the metric after each tree is added to the predictions.

    ``df`` holds the feature vector, the ``label`` and the current residual (``error``). MLlib only
    reports the MSE per iteration. Evaluating it against the label, 0 and another constant recovers
    the moments of the predictions, from which the correlation is derived.
    """

    def compute_mse_curve(target: str) -> list[float]:
        shifted_df = df.withColumn("label", expr(f"error + ({target} - label)"))
        return trees.evaluateEachIteration(shifted_df, "squared")

    if df.isEmpty():
        return [None] * trees.getNumTrees
    if metric == "rmse":
        return [math.sqrt(mse) for mse in compute_mse_curve("label")]

    y, yy = df.agg(avg("label"), expr("avg(label * label)")).first()
    scale = math.sqrt(yy) or 1.0
    targets = ("label", "0D", f"{scale!r}D")
    mse_curves = run_concurrently(
        df.sparkSession, *[partial(compute_mse_curve, t) for t in targets]
    )
    curve = []
    for mse, pp, mse_vs_scale in zip(*mse_curves):
        p = (scale * scale + pp - mse_vs_scale) / (2 * scale)
        curve.append(_correlation(y, yy, p, pp, (yy + pp - mse) / 2))
    return curve


def score_from_sums(sums: Sequence[float], metric: Metric) -> float | None:
    """Compute a score from a row count followed by the squared error sum or five moment sums."""
    means = [total / sums[0] for total in sums[1:]]
    return math.sqrt(*means) if metric == "rmse" else _correlation(*means)


def _correlation(y: float, yy: float, p: float, pp: float, py: float) -> float | None:
    """Compute Pearson correlation from the means of labels y, predictions p and their products."""
    scale = math.sqrt(yy) or 1.0
    y_var = yy - y * y
    p_var = pp - p * p
    has_variance = y_var > _TOLERANCE * yy and p_var > _TOLERANCE * (
        pp + scale * math.sqrt(pp)
    )
    return (py - y * p) / math.sqrt(y_var * p_var) if has_variance else None
