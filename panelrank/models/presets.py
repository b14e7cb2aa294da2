"""Hyperparameter presets for gradient boosting with squared-error loss."""

from dataclasses import dataclass, replace
from typing import Literal

from panelrank.operators.splits import SEED

Metric = Literal["rmse", "pearson"]


@dataclass(frozen=True)
class Preset:
    """Boosting hyperparameters. Each round adds one tree, scaled by ``learning_rate``.

    Setting ``patience`` enables early stopping: training ends after that many rounds without an
    improvement in the validation ``metric``, and the best round is kept. If ``set_aside_share`` is
    set, the validation set is sampled from the training rows instead of being supplied.

    A split must leave at least ``min_leaf_rows`` in each child and reduce variance by ``min_gain``.
    """

    name: str
    round_limit: int
    learning_rate: float
    max_leaves: int
    patience: int | None = None
    metric: Metric = "rmse"
    set_aside_share: float | None = None
    feature_share: float = 1.0
    min_leaf_rows: int = 20
    min_gain: float = 0.0
    max_bins: int = 32
    seed: int = SEED

    def __post_init__(self) -> None:
        if (
            self.round_limit < 1
            or self.max_leaves < 2
            or not 0 < self.learning_rate <= 1
        ):
            raise ValueError(
                f"a preset needs a round, two leaves and a rate in (0, 1]: {self}"
            )

    @property
    def max_depth(self) -> int:
        """Maximum depth that stays within ``max_leaves``, since MLlib limits depth, not leaves."""
        return self.max_leaves.bit_length() - 1

    @property
    def tree_weight(self) -> float:
        """Half the learning rate, since MLlib fits the gradient, which is twice the residual."""
        return self.learning_rate / 2

    def limited_to(self, round_limit: int | None) -> "Preset":
        """Return this preset capped at ``round_limit`` rounds, or unchanged for ``None``."""
        if round_limit is None:
            return self
        return replace(self, round_limit=min(round_limit, self.round_limit))


# Batch model: validated on the holdout dates, then refitted on the full dataset.
PRIMARY = Preset("primary", 600, 0.03, 64, patience=60, feature_share=0.85)
PRIMARY_FINAL = Preset("primary_final", 400, 0.035, 64, feature_share=0.85)

# Fallback batch model: early stopping on a random 10% of the training rows; never uses the holdout.
FALLBACK = Preset("fallback", 350, 0.05, 63, patience=30, set_aside_share=0.1)
FALLBACK_FINAL = Preset(
    "fallback_final", 260, 0.05, 63, patience=30, set_aside_share=0.1
)

# Serving model: trained on one cohort of securities; early stopping on correlation in the other.
COHORT = Preset("cohort", 3000, 0.005, 31, patience=300, metric="pearson")

# Shallow trees for the price-difference experiments.
SHALLOW = Preset("shallow", 60, 0.03, 8, feature_share=0.7)
