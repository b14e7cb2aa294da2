"""Training datasets, model training and the jobs built on them.

Each fit uses its full preset unless the job passes a lower ``round_limit``. A job interrupted during
a fit resumes that fit when it is rerun with the same ``output_dir``. If the job trains several
models, those that had already finished are retrained.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from panelrank.columns import DATE, KEY, LABEL, PREDICTION, RANK
from panelrank.models.boosting import boost
from panelrank.models.model import FINAL, VALIDATION
from panelrank.models.presets import (
    COHORT,
    FALLBACK,
    FALLBACK_FINAL,
    PRIMARY,
    PRIMARY_FINAL,
    SHALLOW,
    Preset,
)
from panelrank.models.stages import BoostedRegressor, DailyRanker
from panelrank.models.tuning import SpreadSharpeEvaluator, walk_forward_search
from panelrank.operators import splits
from panelrank.operators.bars import (
    deduplicate_by_arrival,
    labelled,
    collect_labelled_dates,
    union_all,
)
from panelrank.operators.groups import materialize_if_large
from panelrank.operators.portfolio import summarise_spreads
from panelrank.operators.ranking import rank_by_score
from panelrank.plans import ensemble, experiments, training
from panelrank.plans.baseline import QUICK_TRIAL_ROWS, RunOptions, run_baseline
from panelrank.plans.batch_scoring import publish_forecasts
from panelrank.plans.features import (
    FEATURES,
    compute_features_since,
    materialize_training_table,
)
from panelrank.plans.history import (
    HISTORY_CUTOFF,
    get_day_after_training,
    get_history_before,
)
from panelrank.plans.saved_models import (
    default_folder,
    final_model,
    serving_model_folder,
)
from panelrank.queries.features import load_history_bars
from panelrank.sources.market import PRICES, STOCK_LIST, SUPPLEMENT, MarketTables
from panelrank.sources.reports import write_importance, write_metrics
from panelrank.storage import (
    claim_output_path,
    materialize,
    resolve_output_folder,
    write_table,
)

ROW_CAPS = (1_000, QUICK_TRIAL_ROWS)
TUNED_LEAVES = (2, 4, 8)


def holdout_split(
    spark: SparkSession, data_dir: str, holdout_days: int = splits.HOLDOUT_DAYS
) -> DataFrame:
    """Split labelled bars by date: the latest dates for validation, the rest for training."""
    market = MarketTables(spark, data_dir)
    dates = collect_labelled_dates(market.read(PRICES))
    return splits.with_holdout_split(_read_labels(market), holdout_days, dates)


def sample_training_rows(
    spark: SparkSession, data_dir: str, caps: Sequence[int | None] = ROW_CAPS
) -> DataFrame:
    """For each row cap, return a deterministic sample of exactly that many training bars."""
    train_df, _ = splits.split_train_holdout(
        materialize(_read_labels(MarketTables(spark, data_dir)))
    )
    return union_all(
        splits.downsample_rows(train_df, cap).select(
            lit(cap).cast("bigint").alias("row_cap"), "*"
        )
        for cap in caps
    )


def assign_range_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign securities with the narrowest label ranges to training and the rest to validation."""
    ranges_df = materialize(
        splits.compute_label_ranges(load_history_bars(spark, data_dir))
    )
    return splits.with_cohort(ranges_df, splits.select_narrowest_cohort(ranges_df))


def holdout_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Train on earlier dates, then predict, rank and backtest the last 60 labelled dates."""
    features_df = materialize_training_table(MarketTables(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "holdout_backtest")
    validation = training.validate_on_holdout(
        features_df, PRIMARY.limited_to(round_limit), folder=folder
    )
    validation.report(folder)
    return validation.ranking()


def random_holdout_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Run the holdout backtest with the fallback preset, which never uses the holdout to fit."""
    features_df = materialize_training_table(MarketTables(spark, data_dir))
    preset = FALLBACK.limited_to(round_limit)
    folder = resolve_output_folder(spark, output_dir, "random_holdout_fit")
    validation = training.validate_on_holdout(features_df, preset, folder=folder)
    validation.report(folder)
    return validation.ranking()


def compare_presets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Compare the two validation presets and a constant baseline on the same holdout."""
    presets = [preset.limited_to(round_limit) for preset in (PRIMARY, FALLBACK)]
    features_df = materialize_training_table(MarketTables(spark, data_dir))
    return training.compare_presets(features_df, presets, folder=output_dir)


def walk_forward_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Backtest successive 60-date holdout periods, training each model on earlier dates only."""
    features_df = materialize_training_table(MarketTables(spark, data_dir))
    return training.validate_walk_forward(
        features_df, PRIMARY.limited_to(round_limit), folder=output_dir
    )


def gap_segment_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Evaluate the validation model on untraded, new and unlisted securities in the holdout."""
    market = MarketTables(spark, data_dir)
    train_df, holdout_df = splits.split_train_holdout(
        materialize_training_table(market)
    )
    fit = boost(
        train_df,
        FEATURES,
        PRIMARY.limited_to(round_limit),
        holdout_df,
        folder=output_dir,
    )
    return training.evaluate_missing_value_segments(
        fit.model, train_df, holdout_df, market.read(STOCK_LIST)
    )


def early_stopping_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Return training and holdout RMSE per boosting round, and save the best round's model."""
    preset = PRIMARY.limited_to(round_limit)
    train_df, holdout_df = splits.split_train_holdout(
        materialize_training_table(MarketTables(spark, data_dir))
    )
    folder = resolve_output_folder(spark, output_dir, "early_stopping_rmse")
    fit = boost(
        train_df, FEATURES, preset, holdout_df, trace_training=True, folder=folder
    )
    fit.model.save(spark, folder, VALIDATION)
    return training.build_learning_curve(spark, fit, preset, "holdout")


def final_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Refit on all labelled bars, save the model, then reload it to score those bars."""
    market = MarketTables(spark, data_dir)
    preset = PRIMARY_FINAL.limited_to(round_limit)
    features_df = materialize_training_table(market)
    folder = resolve_output_folder(
        spark, output_dir or default_folder(market, preset), "final_model_fit"
    )
    training.fit_final_model(features_df, preset, folder=folder).model.save(
        spark, folder, FINAL
    )
    return (
        final_model(market, folder, preset)
        .predict(features_df)
        .select(*KEY, LABEL, PREDICTION)
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Return each feature's share of the final model's split gain, most important first."""
    model = final_model(
        MarketTables(spark, data_dir), output_dir, PRIMARY_FINAL.limited_to(round_limit)
    )
    importance_df = model.importance(spark)
    write_importance(
        importance_df, resolve_output_folder(spark, output_dir, "feature_importance")
    )
    return importance_df


def batch_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rank every requested security with the final model and publish the ranking file."""
    market = MarketTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "batch_ranking")
    model = final_model(market, output_dir, PRIMARY_FINAL.limited_to(round_limit))
    return publish_forecasts(market, model, folder, strict).ranking


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Score post-training supplemental dates with the saved final model, as an out-of-time test."""
    market = MarketTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "saved_model_scoring")
    model = final_model(market, output_dir, PRIMARY_FINAL.limited_to(round_limit))
    source_dfs = [market.read(SUPPLEMENT), market.read(PRICES)]
    test_df = compute_features_since(
        get_day_after_training(market), source_dfs, market.read(STOCK_LIST)
    )
    predictions_df = materialize_if_large(
        model.predict(test_df).select(*KEY, LABEL, PREDICTION)
    )
    return write_table(rank_by_score(predictions_df, PREDICTION), folder, "predictions")


def baseline_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_days: int = splits.HOLDOUT_DAYS,
    seed: int = splits.SEED,
    row_cap: int | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Run the full batch pipeline. Return its metrics, including checks on the published ranking."""
    options = RunOptions(holdout_days, seed, row_cap, round_limit=round_limit)
    folder = resolve_output_folder(spark, output_dir, "baseline_run")
    return run_baseline(spark, data_dir, folder, options).metrics


def quick_trial_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_cap: int | None = QUICK_TRIAL_ROWS,
    round_limit: int | None = None,
) -> DataFrame:
    """Run the batch pipeline with capped training rows. Return row counts and validation metrics."""
    options = RunOptions(row_cap=row_cap, round_limit=round_limit)
    folder = resolve_output_folder(spark, output_dir, "quick_trial_run")
    run = run_baseline(spark, data_dir, folder, options)
    return run.metrics.selectExpr(
        f"{run.validation.fit.train_rows}L AS train_rows",
        f"{run.validation.forecasts.count()}L AS holdout_rows",
        f"{run.final.train_rows}L AS final_rows",
        "n_rows AS ranked_rows",
        "validation_sharpe",
        "validation_rmse",
    )


def fallback_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_cap: int | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Run the batch pipeline with the fallback preset. Return row counts, rounds and metrics."""
    presets = {"validation_preset": FALLBACK, "final_preset": FALLBACK_FINAL}
    options = RunOptions(row_cap=row_cap, round_limit=round_limit, **presets)
    run = run_baseline(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir, "fallback_run"),
        options,
    )
    validation_fit = run.validation.fit
    final_fit = run.final
    return run.metrics.selectExpr(
        f"{validation_fit.train_rows + validation_fit.aside_rows}L AS train_rows",
        f"{validation_fit.aside_rows}L AS train_aside",
        f"{run.validation.forecasts.count()}L AS holdout_rows",
        f"{final_fit.train_rows + final_fit.aside_rows}L AS final_rows",
        f"{final_fit.aside_rows}L AS final_aside",
        f"{validation_fit.best_round} AS train_rounds",
        f"{final_fit.best_round} AS final_rounds",
        f"{final_fit.model.most_leaves} AS max_leaves",
        "n_rows AS ranked_rows",
        "validation_sharpe",
        "validation_rmse",
    )


def cohort_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Train and save the serving model, then score the securities held out from training."""
    market = MarketTables(spark, data_dir)
    preset = COHORT.limited_to(round_limit)
    folder = resolve_output_folder(
        spark, output_dir or default_folder(market, preset), "cohort_model_fit"
    )
    fit, validation_df = training.fit_cohort_model(market.read(PRICES), folder, preset)
    return fit.model.predict(validation_df).select(*KEY, LABEL, PREDICTION)


def ensemble_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Backtest the serving model, the rule and their blend on post-training supplemental dates."""
    market = MarketTables(spark, data_dir)
    start_date = get_day_after_training(market)
    history_df = materialize(get_history_before(market, start_date, cutoff=None))
    bars_df = materialize(
        deduplicate_by_arrival(market.read(SUPPLEMENT).filter(col(DATE) >= start_date))
    )
    model_dir = output_dir and f"{output_dir}/model"
    model_dir = serving_model_folder(market, model_dir, COHORT.limited_to(round_limit))
    model, cohort = training.load_serving_model(spark, model_dir)

    ranks_df = materialize(
        ensemble.replay_daily_ranking(
            bars_df, history_df, HISTORY_CUTOFF, model, cohort
        )
    )
    spreads_df = materialize(ensemble.compute_ranking_spreads(ranks_df))
    summary_df = summarise_spreads(spreads_df, ["ranking_name"])
    write_metrics(
        summary_df, resolve_output_folder(spark, output_dir, "ensemble_backtest")
    )
    ranking_names = list(ensemble.RANKINGS)
    daily_spreads_df = (
        spreads_df.groupBy(DATE)
        .pivot("ranking_name", ranking_names)
        .max("spread_return")
    )
    daily_spreads_df = daily_spreads_df.toDF(
        DATE, *[f"{name}_spread" for name in ranking_names]
    )
    return ranks_df.join(broadcast(daily_spreads_df), DATE, "left")


def early_stopping_pearson(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Return each cohort's correlation per boosting round, and save the best round's model."""
    preset = COHORT.limited_to(round_limit)
    prices_df = MarketTables(spark, data_dir).read(PRICES)
    folder = resolve_output_folder(spark, output_dir, "early_stopping_pearson")
    fit, _ = training.fit_cohort_model(prices_df, folder, preset, trace_training=True)
    return training.build_learning_curve(spark, fit, preset, "valid")


def tail_trained_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Train on each day's highest and lowest labels only, then rank all holdout bars."""
    features_df = materialize_training_table(MarketTables(spark, data_dir))
    preset = experiments.TAILS.limited_to(round_limit)
    folder = resolve_output_folder(spark, output_dir, "tail_trained_ranking")
    validation = experiments.train_on_tails(features_df, preset, folder=folder)
    validation.report(folder)
    return validation.ranking()


def multi_seed_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Fit a shallow model per seed on price differences; rank the holdout by mean prediction."""
    features_df = experiments.difference_table(
        MarketTables(spark, data_dir).read(PRICES)
    )
    preset = SHALLOW.limited_to(round_limit)
    feature_cols = experiments.DIFFERENCES
    predictions_df = experiments.average_over_seeds(
        features_df, feature_cols, preset, folder=output_dir
    )
    return rank_by_score(predictions_df, PREDICTION)


def close_change_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Rank the holdout bars with a model whose only feature is the latest close price change."""
    preset = SHALLOW.limited_to(round_limit)
    feature_cols = [experiments.CLOSE_CHANGE]
    features_df = experiments.difference_table(
        MarketTables(spark, data_dir).read(PRICES), feature_cols
    )
    folder = resolve_output_folder(spark, output_dir, "close_change_ranking")
    validation = training.validate_on_holdout(
        features_df, preset, features=feature_cols, folder=folder
    )
    validation.report(folder)
    return validation.ranking()


def saved_pipeline_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
) -> DataFrame:
    """Save a shallow model and ranker as an MLlib pipeline, then reload it to rank the holdout."""
    train_df, holdout_df = splits.split_train_holdout(
        materialize_training_table(MarketTables(spark, data_dir))
    )
    folder = resolve_output_folder(spark, output_dir, "saved_pipeline_ranking")
    pipeline = Pipeline(
        stages=[
            _build_regressor(SHALLOW.limited_to(round_limit), folder),
            DailyRanker(),
        ]
    )
    return _rank_with_reloaded_model(pipeline.fit(train_df), holdout_df, folder)


def tuned_holdout_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    round_limit: int | None = None,
    leaves: Sequence[int] = TUNED_LEAVES,
) -> DataFrame:
    """Tune a shallow model's leaf count by walk-forward Sharpe ratio, then rank the holdout.

    The holdout is excluded from tuning. All trials are written to the ``trials`` table. The best
    model is refitted on all training dates and saved to ``pipeline``.
    """
    train_df, holdout_df = splits.split_train_holdout(
        materialize_training_table(MarketTables(spark, data_dir))
    )
    folder = resolve_output_folder(spark, output_dir, "tuned_holdout_ranking")
    regressor = _build_regressor(SHALLOW.limited_to(round_limit), folder)
    param_grid = [{regressor.maxLeaves: max_leaves} for max_leaves in leaves]
    search = walk_forward_search(
        train_df, regressor, param_grid, SpreadSharpeEvaluator()
    )
    write_table(search.trials, folder, "trials")
    return _rank_with_reloaded_model(
        PipelineModel([search.model, DailyRanker()]), holdout_df, folder
    )


def _build_regressor(preset: Preset, folder: str) -> BoostedRegressor:
    return BoostedRegressor(preset, inputCols=list(FEATURES), progressDir=folder)


def _rank_with_reloaded_model(
    pipeline: PipelineModel, bars_df: DataFrame, folder: str
) -> DataFrame:
    path = claim_output_path(bars_df.sparkSession, folder, "pipeline")
    pipeline.write().overwrite().save(path)
    return (
        PipelineModel.load(path)
        .transform(bars_df)
        .select(*KEY, LABEL, PREDICTION, RANK)
    )


def _read_labels(market: MarketTables) -> DataFrame:
    return labelled(deduplicate_by_arrival(market.read(PRICES))).select(*KEY, LABEL)
