"""Training jobs: out-of-time validation, the final refit and the cohort model.

When given a ``folder``, training checkpoints there and resumes after an interruption.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, expr, lit, when

from panelrank.columns import CLOSE, CODE, DATE, KEY, LABEL, MODEL, PREDICTION
from panelrank.functions.statistics import rmse
from panelrank.models.bins import SharedBins, feature_value
from panelrank.models.boosting import FitResult, boost
from panelrank.models.model import VALIDATION, BoostedModel, ModelPurpose
from panelrank.models.presets import COHORT, PRIMARY, PRIMARY_FINAL, Preset
from panelrank.operators.bars import collect_distinct_dates, union_all
from panelrank.operators.groups import materialize_if_large
from panelrank.operators.long_horizon import SERVING_FEATURES
from panelrank.operators.ranking import rank_by_score
from panelrank.operators.splits import (
    COHORT_SIZE,
    HOLDOUT_DAYS,
    Fold,
    downsample_rows,
    compute_label_ranges,
    select_narrowest_cohort,
    split_train_holdout,
    walk_forward_folds,
    with_cohort,
)
from panelrank.plans.backtests import backtest, compute_forecast_metrics
from panelrank.plans.features import FEATURES, build_serving_features
from panelrank.session import create_local_dataframe, run_concurrently
from panelrank.sizes import count_full_splits
from panelrank.sources.reports import write_metrics
from panelrank.storage import intermediate_scope, materialize, write_table

COHORT_TABLE = "train_cohort"

_FOLD_SCHEMA = """fold_no int, valid_start date, valid_end date, train_rows bigint,
    valid_rows bigint, valid_rmse double, valid_sharpe double"""


@dataclass(frozen=True)
class Validation:
    """A fit result and its out-of-sample forecasts for labelled bars."""

    fit: FitResult
    forecasts: DataFrame

    @classmethod
    def of(cls, fit: FitResult, holdout: DataFrame) -> "Validation":
        """Score the holdout bars and materialize the forecasts for reuse across reports."""
        return cls(
            fit, materialize(fit.model.predict(holdout).select(*KEY, LABEL, PREDICTION))
        )

    def ranking(self) -> DataFrame:
        """Return the forecasts with their daily ranks."""
        return rank_by_score(self.forecasts, PREDICTION)

    def metrics(self) -> DataFrame:
        """Return one row with the Sharpe ratio, RMSE, date range, row count and model name."""
        metrics = compute_forecast_metrics(self.forecasts, PREDICTION)
        return metrics.withColumn(MODEL, lit(self.fit.model.name))

    def report(self, folder: str) -> None:
        """Save the model, its daily spreads and its metrics."""
        spark = self.forecasts.sparkSession
        self.fit.model.save(spark, folder, VALIDATION)
        spreads = backtest(self.forecasts, f"-{PREDICTION}")
        run_concurrently(
            spark,
            lambda: write_table(spreads, folder, "daily_spreads"),
            lambda: write_metrics(self.metrics(), folder),
        )


def validate_on_holdout(
    features_df: DataFrame,
    preset: Preset = PRIMARY,
    holdout_days: int = HOLDOUT_DAYS,
    row_cap: int | None = None,
    features: Sequence[str] = FEATURES,
    folder: str | None = None,
) -> Validation:
    """Train on earlier dates and forecast the holdout. ``row_cap`` limits only the training set.

    The score is optimistic because of data leakage: ``adjusted_close`` reflects future stock
    splits, the security list is not point-in-time, there is no gap between the training and
    holdout sets, and the primary preset uses the holdout for early stopping.
    """
    train, holdout = split_train_holdout(features_df, holdout_days)
    fit = boost(
        _materialize_sample(train, row_cap, preset.seed),
        features,
        preset,
        holdout,
        folder=folder,
    )
    return Validation.of(fit, holdout)


def fit_final_model(
    features_df: DataFrame,
    preset: Preset = PRIMARY_FINAL,
    row_cap: int | None = None,
    folder: str | None = None,
) -> FitResult:
    """Fit on all labelled bars, including the holdout. Nothing is reused from validation."""
    return boost(
        _materialize_sample(features_df, row_cap, preset.seed),
        FEATURES,
        preset,
        folder=folder,
    )


def fit_presets(
    train: DataFrame,
    features: Sequence[str],
    presets: Sequence[Preset],
    valid: DataFrame | None = None,
    folder: str | None = None,
) -> list[FitResult]:
    """Fit one model per preset concurrently on the same training set."""
    fit = partial(boost, train, features, valid=valid, shared_bins=SharedBins())
    fit_tasks = [
        partial(fit, preset, folder=folder and f"{folder}/fit-{preset_no}")
        for preset_no, preset in enumerate(presets, 1)
    ]
    return run_concurrently(train.sparkSession, *fit_tasks)


def split_by_cohort(
    features_df: DataFrame, train_cohort: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (cohort securities) and a validation set (all others)."""
    tagged_df = with_cohort(features_df, train_cohort)
    return tagged_df.filter("cohort = 'train'"), tagged_df.filter("cohort = 'valid'")


def fit_cohort_model(
    prices: DataFrame,
    folder: str,
    preset: Preset = COHORT,
    adjacent_rows: bool = False,
    cohort_size: int = COHORT_SIZE,
    trace_training: bool = False,
) -> tuple[FitResult, DataFrame]:
    """Train the serving model on the securities with the narrowest label ranges.

    Saves the cohort, the best round with its correlation, and the model. The model is written
    last, so it acts as the job's success marker. Returns the fit result and the validation set
    (all other securities) used for early stopping.
    """
    spark = prices.sparkSession
    features_df = materialize(build_serving_features(prices, adjacent_rows))
    cohort = write_table(
        select_narrowest_cohort(compute_label_ranges(features_df), cohort_size),
        folder,
        COHORT_TABLE,
    )
    train, valid = split_by_cohort(features_df, cohort)
    # Materialize the small cohort subset to avoid a full table scan on every training pass.
    train = materialize_if_large(train)
    fit = boost(train, SERVING_FEATURES, preset, valid, trace_training, folder)
    best_round_metrics = [
        (preset.name, fit.best_round, fit.valid_curve[fit.best_round - 1])
    ]
    schema = f"{MODEL} string, best_round int, valid_pearson double"
    write_metrics(create_local_dataframe(spark, best_round_metrics, schema), folder)
    fit.model.save(spark, folder, ModelPurpose("serving", adjacent_rows))
    return fit, valid


def load_serving_model(
    spark: SparkSession, folder: str, adjacent_rows: bool = False
) -> tuple[BoostedModel, DataFrame]:
    """Load the model and cohort saved by :func:`fit_cohort_model` with this ``adjacent_rows``."""
    model = BoostedModel.load(
        spark, folder, SERVING_FEATURES, ModelPurpose("serving", adjacent_rows)
    )
    return model, spark.read.schema(f"{CODE} bigint").parquet(
        f"{folder}/{COHORT_TABLE}"
    )


def with_feature_effect(
    bars: DataFrame, model: BoostedModel, overrides: Mapping[str, Column]
) -> DataFrame:
    """Add each bar's prediction and the ``effect`` of the features in ``overrides``.

    The effect is the prediction minus the counterfactual prediction with ``overrides`` applied.
    The trees are re-evaluated only for bars whose inputs change.
    """
    feature_values = [
        feature_value(name) for name in overrides if name in model.features
    ]
    # Reciprocals distinguish -0.0 from 0.0, which may fall into different bins.
    inputs = array(*feature_values, *[F.pow(value, -1) for value in feature_values])
    scored = model.predict(bars).select(
        "*", expr("struct(*) AS _bar"), inputs.alias("_inputs")
    )
    rescored = model.predict(scored.withColumns(dict(overrides)), "_otherwise")
    effect = when(inputs == col("_inputs"), 0.0).otherwise(
        expr(f"{PREDICTION} - _otherwise")
    )
    return rescored.select("_bar.*", effect.alias("effect"))


def estimate_feature_effects(
    features_df: DataFrame,
    baselines: Mapping[str, float],
    preset: Preset = PRIMARY_FINAL,
    folder: str | None = None,
) -> DataFrame:
    """Refit with additional candidate features and add their joint ``effect`` to every bar.

    ``baselines`` maps each new feature to the typical value its effect is measured against. This
    shows how the final model would respond to a rare event, such as a halt or a corporate action.
    """
    model = boost(features_df, (*FEATURES, *baselines), preset, folder=folder).model
    return with_feature_effect(
        features_df, model, {name: lit(value) for name, value in baselines.items()}
    )


def evaluate_missing_value_segments(
    model: BoostedModel, train: DataFrame, holdout: DataFrame, stock_list: DataFrame
) -> DataFrame:
    """Evaluate holdout forecasts, grouped by the first matching cause of missing feature values.

    ``mean_shift`` is the mean absolute prediction change after imputing nulls with training means.
    """
    train_means = train.agg(*[avg(name).alias(name) for name in FEATURES]).first()
    imputed_cols = {
        name: coalesce(name, lit(train_means[name] or 0.0)) for name in FEATURES
    }
    segment_expr = f"""CASE
        WHEN {CLOSE} IS NULL THEN 'no_price'
        WHEN ret_20 IS NULL THEN 'no_history'
        WHEN _listed IS NULL THEN 'unlisted'
        WHEN {" OR ".join(f"{name} IS NULL" for name in FEATURES)} THEN 'other'
        ELSE 'none'
    END"""
    bars = holdout.join(stock_list.selectExpr(CODE, "true AS _listed"), CODE, "left")
    return (
        with_feature_effect(
            bars.withColumn("gap_kind", expr(segment_expr)), model, imputed_cols
        )
        .groupBy("gap_kind")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"avg({LABEL}) AS mean_label"),
            expr(f"avg({PREDICTION}) AS mean_prediction"),
            rmse(LABEL, PREDICTION).alias("rmse"),
            expr("avg(abs(effect)) AS mean_shift"),
        )
    )


def build_learning_curve(
    spark: SparkSession, fit: FitResult, preset: Preset, valid_name: str
) -> DataFrame:
    """Return the preset's metric per boosting round. Requires a fit run with ``trace_training``."""
    metric = preset.metric
    rows = [
        (
            round_no,
            preset.round_limit,
            train_score,
            valid_score,
            round_no == fit.best_round,
        )
        for round_no, (train_score, valid_score) in enumerate(
            zip(fit.train_curve, fit.valid_curve, strict=True), 1
        )
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"round_no int, round_limit int, train_{metric} double, {valid_name}_{metric} double,"
        " is_best boolean",
    )


def compare_presets(
    features_df: DataFrame,
    presets: Sequence[Preset],
    holdout_days: int = HOLDOUT_DAYS,
    folder: str | None = None,
) -> DataFrame:
    """Evaluate presets and a ``constant`` baseline (mean training label) on the same holdout."""
    train, holdout = split_train_holdout(features_df, holdout_days)
    train_rows, mean_label = train.agg(count("*"), avg(LABEL)).first()
    fits = fit_presets(train, FEATURES, presets, holdout, folder)
    candidates = [
        (fit.model.name, fit.best_round, fit.model.predict(holdout)) for fit in fits
    ]
    candidates.append(("constant", 0, holdout.withColumn(PREDICTION, lit(mean_label))))
    forecasts = union_all(
        predictions.select(
            *KEY,
            LABEL,
            PREDICTION,
            lit(name).alias("preset_name"),
            lit(n_rounds).alias("n_rounds"),
        )
        for name, n_rounds, predictions in candidates
    )
    metrics = compute_forecast_metrics(
        materialize(forecasts), PREDICTION, ["preset_name", "n_rounds"]
    )
    return metrics.selectExpr(
        "preset_name",
        f"{train_rows}L AS train_rows",
        "validation_rows AS holdout_rows",
        "n_rounds",
        "validation_rmse AS holdout_rmse",
        "validation_sharpe AS holdout_sharpe",
    )


def validate_walk_forward(
    features_df: DataFrame,
    preset: Preset = PRIMARY,
    days: int = HOLDOUT_DAYS,
    folder: str | None = None,
) -> DataFrame:
    """Run walk-forward validation with an expanding training window.

    For large inputs, folds run sequentially so that only one fold is materialized at a time.
    """
    spark = features_df.sparkSession

    def validate_fold(fold: Fold) -> tuple:
        train = features_df.filter(col(DATE) < fold.start)
        valid = features_df.filter(col(DATE).between(fold.start, fold.end))
        fit = boost(
            train,
            FEATURES,
            preset,
            valid,
            folder=folder and f"{folder}/fit-{fold.number}",
        )
        with intermediate_scope(spark):
            metrics = Validation.of(fit, valid).metrics()
            fold_metrics = metrics.select(
                "validation_rows", "validation_rmse", "validation_sharpe"
            )
            return (*fold, fit.train_rows, *fold_metrics.first())

    folds = walk_forward_folds(collect_distinct_dates(features_df), days)
    if count_full_splits(features_df) >= spark.sparkContext.defaultParallelism:
        results = list(map(validate_fold, folds))
    else:
        results = run_concurrently(
            spark, *[partial(validate_fold, fold) for fold in folds]
        )
    return create_local_dataframe(spark, results, _FOLD_SCHEMA)


def _materialize_sample(bars: DataFrame, row_cap: int | None, seed: int) -> DataFrame:
    """Materialize the sample, if one is taken, so training passes don't resample the full table."""
    sampled = downsample_rows(bars, row_cap, seed)
    return bars if sampled is bars else materialize(sampled)
