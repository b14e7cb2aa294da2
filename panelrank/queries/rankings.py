"""Queries that compute and publish daily rankings from supplied scores and the reversal rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelrank.columns import CODE, DATE, KEY, MODEL, RANK, SCORE, SEQ, TEMPLATE_SEQ
from panelrank.functions.parsing import iso_date
from panelrank.operators import ranking, template
from panelrank.operators.bars import (
    IS_ON_TIME,
    merge_bars_by_security,
    collect_distinct_dates,
    deduplicate_by_arrival,
    filter_by_dates,
    get_served_bars,
    union_all,
)
from panelrank.operators.groups import materialize_if_large
from panelrank.operators.reversal import (
    RULE_FEATURES,
    select_lowest_scoring_quotes,
    with_rule_score,
)
from panelrank.plans import ensemble
from panelrank.plans.batch_scoring import publish_scores, report_unmet
from panelrank.plans.history import get_history_before_feed
from panelrank.sources.csv_files import index_ranking_csv, read_ranking_csv
from panelrank.sources.market import (
    BACKTEST_SCORES,
    FEED,
    LIVE_SCORES,
    PRICES,
    SUPPLEMENT,
    TEMPLATE,
    MarketTables,
)
from panelrank.sources.reports import RANKING, RANKING_FILE, write_ranking
from panelrank.storage import materialize, resolve_output_folder


def rank_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's live scores in descending order, breaking ties by security code."""
    scores = deduplicate_by_arrival(MarketTables(spark, data_dir).read(LIVE_SCORES))
    return ranking.rank_by_score(scores.drop(SEQ))


def rank_by_score_and_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's live scores in descending order, breaking ties by arrival order."""
    return ranking.rank_by_score_and_arrival(
        deduplicate_by_arrival(MarketTables(spark, data_dir).read(LIVE_SCORES))
    )


def neutralise_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank live scores after replacing the training cohort's scores with the daily median."""
    market = MarketTables(spark, data_dir)
    scores = deduplicate_by_arrival(market.read(LIVE_SCORES))
    ranked = ensemble.with_model_rank(
        scores, ensemble.train_cohort(market.read(PRICES)), SCORE
    )
    return ranked.selectExpr(
        *KEY, SCORE, "day_median", "in_cohort", "neutral_score", f"model_rank AS {RANK}"
    )


def rank_by_reversal_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank served bars daily by the reversal rule: lowest returns first, dividend payers last."""
    market = MarketTables(spark, data_dir)
    served_bars = get_served_bars(market.read(FEED))
    scored_bars = ensemble.with_served_rule_score(
        served_bars, get_history_before_feed(market)
    )
    return ranking.rank_by_rule(scored_bars.select(*KEY, *RULE_FEATURES))


def rank_by_lowest_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank securities on each served date by the lowest rule score among their quotes."""
    market = MarketTables(spark, data_dir)
    quotes = select_lowest_scoring_quotes(
        get_history_before_feed(market), market.read(FEED)
    )
    return ranking.rank_by_rule(materialize_if_large(quotes))


def blend_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each external model's historical ranks with the reversal rule ranks."""
    market = MarketTables(spark, data_dir)
    ranks = ensemble.compute_historical_ranks(
        market.read(BACKTEST_SCORES), market.read(PRICES)
    )
    return ranking.rank_by_blend(
        ranks.select(MODEL, *KEY, "model_rank", "rule_rank"), by=[MODEL]
    )


def ensemble_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the blend of live scores and the reversal rule for all served dates in one batch."""
    market = MarketTables(spark, data_dir)
    feed = market.read(FEED)
    template_rows = filter_by_dates(
        market.read(TEMPLATE), collect_distinct_dates(feed.filter(IS_ON_TIME))
    )
    scored_bars = (
        get_served_bars(feed)
        .transform(ensemble.with_supplied_score, market.read(LIVE_SCORES))
        .transform(ensemble.with_served_rule_score, get_history_before_feed(market))
    )
    cohort = ensemble.train_cohort(market.read(PRICES))
    blended = ensemble.build_blended_ranking(scored_bars, cohort, template_rows, SCORE)
    blended = materialize(
        blended.select(*KEY, "model_rank", "rule_rank", RANK, TEMPLATE_SEQ)
    )
    write_ranking(blended, resolve_output_folder(spark, output_dir, "ensemble_ranking"))
    return blended.drop(TEMPLATE_SEQ)


def align_to_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the live score ranks to the template rows."""
    template_rows = MarketTables(spark, data_dir).read(TEMPLATE)
    return template.align_to_template(template_rows, rank_by_score(spark, data_dir))


def missing_ranks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report the dates on which requested securities have no price row in any source."""
    market = MarketTables(spark, data_dir)
    template_rows = market.read(TEMPLATE)
    price_keys = union_all(
        market.read(table).select(*KEY) for table in (FEED, SUPPLEMENT, PRICES)
    )
    folder = resolve_output_folder(spark, output_dir, "missing_ranks")
    unmatched_rows = report_unmet(
        template_rows,
        filter_by_dates(price_keys, collect_distinct_dates(template_rows)),
        folder,
        strict,
    )
    return template.unmet_by_date(template_rows, unmatched_rows)


def write_ranking_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the live scores as a validated ranking file, then read back and return its rows."""
    market = MarketTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "write_ranking_file")
    publish_scores(
        deduplicate_by_arrival(market.read(LIVE_SCORES)), market.read(TEMPLATE), folder
    )
    return read_ranking_csv(spark, f"{folder}/{RANKING}").select(
        expr(f"{SEQ} + 1 AS line_no"), iso_date(DATE).alias(DATE), CODE, RANK
    )


def publish_ranking_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all history by the reversal rule, and publish it as one CSV file in source order.

    Returns the rows read back from the file, each with its starting byte offset.
    """
    scored_bars = with_rule_score(
        merge_bars_by_security(MarketTables(spark, data_dir).read(PRICES))
    )
    scored_bars = materialize_if_large(
        scored_bars.selectExpr(*KEY, f"{SEQ} AS {TEMPLATE_SEQ}", "rule_score")
    )
    ranks = ranking.rank_daily(scored_bars, ["rule_score", CODE]).drop("rule_score")
    folder = resolve_output_folder(spark, output_dir, "publish_ranking_history")
    write_ranking(materialize(ranks), folder, single_file=True)
    return index_ranking_csv(spark, f"{folder}/{RANKING_FILE}").withColumn(
        DATE, iso_date(DATE)
    )
