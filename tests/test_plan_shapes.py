"""Tests for physical plan properties that affect job scalability."""

import re
from pathlib import Path

import pytest

from panelrank.plans.features import labelled_features, build_serving_features
from panelrank.queries import backtests, features, loading, rankings
from panelrank.sources.market import PRICES, MarketTables
from panelrank.storage import get_shared_folder


@pytest.fixture
def plan_of(wide_spark, small_market, capsys):
    def explain(job) -> str:
        df = job(wide_spark, small_market)
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[list[str]]:
    keys = re.findall(r"hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", key) for key in keys]


def test_batch_features_shuffle_prices_once(plan_of):
    plan = plan_of(
        lambda spark, data_dir: labelled_features(MarketTables(spark, data_dir))
    )
    price_keys, stock_list_keys = shuffle_keys(plan)
    assert price_keys == stock_list_keys == ["securities_code"]
    assert "Python" not in plan and "SinglePartition" not in plan


def test_scan_prunes_unused_columns(plan_of):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_of(features.long_returns))
    assert (
        schema
        == "row_seq:bigint,trade_date:date,securities_code:bigint,close_price:double"
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(plan_of):
    plan = plan_of(features.bar_features)
    assert "partial_min_by" in plan and "SortAggregate" not in plan


def test_date_filters_are_pushed_down(plan_of):
    filters = re.findall(r"PushedFilters: (.*)", plan_of(loading.merge_scoring_prices))
    assert len(filters) == 2 and all("In(trade_date" in pushed for pushed in filters)


def test_portfolio_leg_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 400, Partial", plan_of(backtests.portfolio_legs))


@pytest.mark.parametrize("job", [rankings.rank_by_score, rankings.neutralise_cohort])
def test_ranking_jobs_avoid_partitioning_by_date_alone(plan_of, job):
    plan = plan_of(job)
    assert ["trade_date"] not in shuffle_keys(plan) and "Window" not in plan


def test_large_ensemble_materializes_at_most_six_intermediate_tables(
    wide_spark, tiny_market
):
    def list_intermediate_tables() -> set[Path]:
        return set(Path(get_shared_folder(wide_spark)).glob("panelrank/intermediate-*"))

    tables_before = list_intermediate_tables()
    rankings.ensemble_ranking(wide_spark, tiny_market)
    assert len(list_intermediate_tables() - tables_before) <= 6


@pytest.mark.parametrize(
    "table",
    [labelled_features, lambda market: build_serving_features(market.read(PRICES))],
)
def test_feature_codegen_stays_under_jit_method_size_limit(
    spark, small_market, capsys, table
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table(MarketTables(session, small_market)).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("job", [features.lagged_return_stats, features.log_volatility])
def test_deduplication_reuses_window_sort(plan_of, job):
    assert len(re.findall(r"^\(\d+\) Sort$", plan_of(job), re.MULTILINE)) == 1
