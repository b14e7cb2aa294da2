"""Tests for table upserts and for jobs that use stored tables or optional inputs."""

import datetime
from pathlib import Path

import pytest

from panelrank.operators.bars import collect_distinct_dates
from panelrank.plans.features import FEATURES, FeatureStore
from panelrank.plans.history import PriceHistory
from panelrank.queries import backtests, features, loading
from panelrank.queries.features_sql import REFRESHED_FEATURE_TABLE
from panelrank.queries.loading_sql import PRICE_HISTORY
from panelrank.sources.bar_table import BarTable
from panelrank.sources.market import (
    FEED,
    KEY_SCHEMA,
    PRICES,
    STOCK_LIST,
    SUPPLEMENT,
    TEMPLATE,
    MarketTables,
)
from panelrank.sources.reports import read_feature_names
from panelrank.storage import list_committed_tables
from tests.building import (
    collect_column,
    copy_inputs,
    make_cross_section,
    history,
    read_input,
    write_input,
)
from tests.comparing import assert_same_rows, run_sql
from tests.rough_market import HISTORY_DAYS, SUPPLEMENT_DAYS

SCHEMA = f"{KEY_SCHEMA}, x double"


def test_upserts_replace_whole_rows_and_are_compacted(spark, folder):
    table = BarTable(spark, folder, SCHEMA, buckets=1, max_changes=3)
    with pytest.raises(FileNotFoundError):
        table.read()
    for values in ([1.0, 1.0, 1.0], [2.0, None], [3.0]):
        table.upsert(history(spark, x=values))
    previous_df = table.read()
    table.upsert(history(spark, 2, x=[4.0]))
    assert collect_column(previous_df, "x") == [3, None, 1]
    assert collect_column(table.read(), "x") == [3, 4, None, 1]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 1


def test_single_security_upserts_read_and_compact_only_its_bucket(spark, folder):
    def list_buckets(kind: str) -> set[str]:
        return {path.name for path in Path(folder).glob(f"*-{kind}/code_bucket=*")}

    table = BarTable(spark, folder, SCHEMA, max_changes=2)
    table.replace(make_cross_section(spark, x=[0.0] * 60).drop("row_seq"))
    for value in (1.0, 2.0):
        table.upsert(history(spark, 7, x=[value]))
    assert (len(list_buckets("snapshot")), len(list_buckets("fold"))) == (8, 1)
    assert collect_column(table.read(), "x") == [
        2 * (code == 7) for code in range(1, 61)
    ]
    security_df = BarTable(spark, folder, SCHEMA, buckets=3).read(
        history(spark, 7, y=[0.0])
    )
    assert {
        Path(path).parent.name for path in security_df.inputFiles()
    } == list_buckets("fold")
    assert collect_column(security_df, "x") == [2]


def test_writer_expires_only_its_own_old_revisions(spark, folder):
    BarTable(spark, folder, SCHEMA).replace(history(spark, x=[0.0]))
    (other_revision,) = list_committed_tables(spark, folder)
    table = BarTable(spark, folder, SCHEMA, max_changes=2, kept_versions=2)
    for value in range(1, 10):
        table.upsert(history(spark, x=[float(value)]))
        assert len(list_committed_tables(spark, folder)) <= 5
    assert collect_column(table.read(), "x") == [
        9
    ] and other_revision in list_committed_tables(spark, folder)


def test_reads_ignore_uncommitted_upserts(spark, folder):
    table = BarTable(spark, folder, SCHEMA)
    table.upsert(history(spark, x=[1.0, 1.0]))
    writer = history(spark, x=[8.0, 8.0]).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{folder}/00000001-0000-8-changes")
    assert collect_column(table.read(), "x") == [1, 1]
    table.upsert(history(spark, x=[2.0]))
    assert collect_column(table.read(), "x") == [2, 1]


def test_price_history_merges_are_idempotent_and_resumable(spark, rough_market, folder):
    market = MarketTables(spark, rough_market)
    price_history = PriceHistory(spark, folder)
    for table in (PRICES, SUPPLEMENT, SUPPLEMENT):
        price_history.merge(market.read(table), table)
    loading.upsert_price_history(spark, rough_market, folder)
    price_history.merge(market.read(FEED), FEED)
    assert_same_rows(price_history.read(), run_sql(PRICE_HISTORY, rough_market))


def test_feature_refresh_is_idempotent(spark, rough_market, folder):
    market = MarketTables(spark, rough_market)
    features.incremental_feature_refresh(spark, rough_market, folder)
    store = FeatureStore(spark, folder)
    store.refresh(market.read(SUPPLEMENT), market.read(STOCK_LIST))
    assert_same_rows(store.read(), run_sql(REFRESHED_FEATURE_TABLE, rough_market))
    assert read_feature_names(spark, folder) == FEATURES and len(FEATURES) == 32


def test_refresh_rewrites_history_only_for_securities_with_splits(
    spark, rough_market, folder
):
    copy_inputs(rough_market, folder, PRICES, STOCK_LIST)
    bar = {"trade_date": SUPPLEMENT_DAYS[-1], "close_price": 500.0}
    supplement = [
        bar | {"row_seq": code, "securities_code": code, "adjustment_factor": factor}
        for code, factor in ((1, 1.0), (2, 0.5))
    ]
    write_input(folder, SUPPLEMENT, supplement)
    refreshed_df = features.incremental_feature_refresh(spark, folder, folder)
    assert_same_rows(refreshed_df, run_sql(REFRESHED_FEATURE_TABLE, folder))
    upsert_counts = (
        spark.read.parquet(f"{folder}/features/*-changes")
        .groupBy("securities_code")
        .count()
    )
    assert dict(upsert_counts.collect()) == {
        1: 1,
        2: refreshed_df.filter("securities_code = 2").count(),
    }


def test_scoring_requires_feed_but_not_supplement(spark, rough_market, folder):
    copy_inputs(rough_market, folder, PRICES, TEMPLATE)
    with pytest.raises(FileNotFoundError, match=FEED):
        loading.merge_scoring_prices(spark, folder)
    copy_inputs(rough_market, folder, FEED)
    assert set(
        collect_column(loading.merge_scoring_prices(spark, folder), "source_name")
    ) == {FEED}
    with pytest.raises(FileNotFoundError, match=SUPPLEMENT):
        loading.seed_history(spark, folder)


def test_seed_history_starts_at_cutoff_and_has_no_end_date_when_feed_is_empty(
    spark, rough_market, folder
):
    copy_inputs(rough_market, folder, PRICES, SUPPLEMENT)
    write_input(folder, FEED, [])
    dates = collect_distinct_dates(
        loading.seed_history(spark, folder, cutoff=datetime.date(2022, 6, 1))
    )
    assert (dates[0], dates[-1]) == (datetime.date(2022, 6, 1), SUPPLEMENT_DAYS[-1])


def test_scoring_keys_that_overlap_history_are_reported(spark, rough_market, folder):
    def get_last_history_day_codes(table: str) -> set[int]:
        rows = read_input(rough_market, table)
        return {
            row["securities_code"]
            for row in rows
            if row["trade_date"] == HISTORY_DAYS[-1]
        }

    features.scoring_features(spark, rough_market, folder)
    reported = collect_column(
        spark.read.parquet(f"{folder}/overlapping_keys"), "securities_code"
    )
    assert reported == sorted(
        get_last_history_day_codes(PRICES) & get_last_history_day_codes(SUPPLEMENT)
    )


def test_rejected_submissions_are_listed(spark, rough_market, folder):
    backtests.submission_leaderboard(spark, rough_market, folder)
    rejected_df = spark.read.parquet(f"{folder}/rejected_submissions")
    assert collect_column(rejected_df, "submission_id", "submission_id") == [
        5,
        6,
        7,
        8,
        9,
    ]
