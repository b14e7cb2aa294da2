"""Tests for audits and parameter sweeps against hand-computed results, and for job output files."""

from pathlib import Path

import pandas as pd
import pytest
from pytest import approx

from panelrank.operators.long_horizon import SERVING_FEATURES
from panelrank.plans.features import FEATURES
from panelrank.queries import audits, backtests, features, rankings
from panelrank.sources.market import (
    BACKTEST_SCORES,
    FEED,
    PRICES,
    STOCK_LIST,
    SUBMISSIONS,
    SUPPLEMENT,
    TEMPLATE,
)
from panelrank.sources.reports import read_feature_names
from tests.building import NAN, day, read_input, write_input


def write_rows(
    folder: str, table: str, columns: str, rows: list[tuple], **constants
) -> None:
    """Write (day offset, securities code, *columns) tuples, assigning row_seq in input order."""
    names = ["row_seq", "trade_date", "securities_code", *columns.split()]
    data = [(seq, day(offset), *values) for seq, (offset, *values) in enumerate(rows)]
    write_input(
        folder, table, [dict(zip(names, row, strict=True)) | constants for row in data]
    )


@pytest.fixture
def four_securities(folder) -> str:
    """On days 1 and 2, the model ranks four securities by code and the rule ranks in reverse."""
    labels_by_day = {
        0: [None] * 4,
        1: [0.04, 0.01, 0.0, -0.02],
        2: [0.0, 0.03, 0.0, 0.0],
    }
    bars = [
        (offset, code, 100.0 - offset * code, label)
        for offset, labels in labels_by_day.items()
        for code, label in enumerate(labels, 1)
    ]
    write_rows(folder, PRICES, "close_price target_return", bars, adjustment_factor=1.0)
    scores = [(offset, code, -1.0 * code) for offset, code, *_ in bars[4:]]
    write_rows(folder, BACKTEST_SCORES, "score", scores, model_name="m")
    return folder


def test_portfolio_size_sweep(spark, four_securities):
    sweep_rows = backtests.portfolio_size_sweep(spark, four_securities).collect()
    metrics = {(row.portfolio_size, row.weight_ratio): row[3:] for row in sweep_rows}
    # Daily spreads: 0.06 + 0.01 and 0 + 0.03 with equal weights; 0.19 / 2 and 0.03 / 2 with 3:1.
    assert len(metrics) == 9 and metrics[5, 1] == approx((2, 0.05, 0.05 / 0.02))
    assert metrics[200, 3] == approx((2, 0.055, 0.055 / 0.04))


def test_blend_weight_sweep(spark, four_securities):
    sweep = backtests.blend_weight_sweep(spark, four_securities).orderBy(
        "model_weight_pct"
    )
    # The model's spreads are 0.13 / 1.5 and 0.03 / 1.5. Ties in a 50/50 blend are broken by code.
    signs = (-1, -1, 1, 1, 1)
    assert [row[2:] for row in sweep.collect()] == [
        approx((2, s / 18.75, s * 1.6)) for s in signs
    ]


def test_sector_attribution(spark, four_securities):
    ranks = [(offset, code, code - 1) for offset in (0, 1) for code in (1, 2, 3, 4)]
    write_rows(four_securities, SUBMISSIONS, "given_rank", ranks, submission_id=7)
    sectors = [(0, 1, "5"), (0, 2, "-"), (0, 4, "5")]
    write_rows(four_securities, STOCK_LIST, "sector17_code", sectors)
    actual = (
        backtests.sector_attribution(spark, four_securities)
        .orderBy("sector17_code")
        .collect()
    )
    assert actual == [
        (7, -1, 1, 1, approx(0.01 / 1.5)),
        (7, 5, 1, 1, approx(2 * 0.06 / 1.5)),
    ]


def test_security_coverage(spark, folder):
    bars = [(0, 1, NAN, 0.5), (0, 1, 9.0, 2.0), (3, 1, 9.0, 0.0), (2, 2, 9.0, None)]
    write_rows(folder, PRICES, "close_price adjustment_factor", bars)
    write_rows(folder, STOCK_LIST, "", [(0, 1), (0, 3)])
    assert sorted(audits.security_coverage(spark, folder).collect()) == [
        (1, True, 3, 2, day(0), day(3), 1, 1, 1),
        (2, False, 1, 1, day(2), day(2), 0, 0, 0),
        (3, True, 0, 0, None, None, 0, 0, 0),
    ]


def test_source_overlap(spark, folder):
    columns = "close_price adjustment_factor"
    write_rows(
        folder, PRICES, columns, [(0, 1, None, 1.0), (0, 1, 5.0, 1.0), (0, 2, 5.0, 1.0)]
    )
    write_rows(folder, SUPPLEMENT, columns, [(0, 1, NAN, None), (1, 1, 5.0, 1.0)])
    write_rows(folder, FEED, columns, [(1, 1, 6.0, 1.0)], delivery_date=day(2))
    assert sorted(audits.source_overlap_audit(spark, folder).collect()) == [
        (day(0), 1, True, True, False, False, True),
        (day(1), 1, False, True, True, True, False),
    ]


def test_adjustment_mismatches(spark, folder):
    bars = [(0, 1, 101.0, 1.0), (1, 1, 102.0, 1.0), (2, 1, 104.0, 0.25)]
    bars += [(0, 2, 10.0, 1.0), (1, 2, None, 1.0), (2, 2, 12.0, None)]
    write_rows(folder, PRICES, "close_price adjustment_factor", bars)
    assert sorted(audits.adjustment_disagreements(spark, folder).collect()) == [
        (1, 3, 0, 0, 1, approx(102 / 101 - 25.5 / 25.3)),
        (2, 3, 1, 1, 0, 0),
    ]


def test_ensemble_ranking_is_written_in_template_order(spark, rough_market, folder):
    ensemble_rows = rankings.ensemble_ranking(spark, rough_market, folder).collect()
    ranks = {
        (str(row.trade_date), row.securities_code): row.rank_no for row in ensemble_rows
    }
    template = sorted(
        read_input(rough_market, TEMPLATE), key=lambda row: row["row_seq"]
    )
    keys = dict.fromkeys(
        (str(row["trade_date"]), row["securities_code"]) for row in template
    )
    output_pdf = pd.concat(map(pd.read_csv, sorted(Path(folder).glob("ranking/*.csv"))))
    assert output_pdf.to_numpy().tolist() == [
        [*key, ranks[key]] for key in keys if key in ranks
    ]


@pytest.mark.parametrize(
    ("job", "names"),
    [
        (features.feature_matrix, FEATURES),
        (features.long_horizon_features, SERVING_FEATURES),
    ],
)
def test_feature_exports_write_feature_names_in_order(
    spark, rough_market, folder, job, names
):
    job(spark, rough_market, folder)
    assert read_feature_names(spark, folder) == names


def test_reversal_backtest_reports_sharpe_ratio_of_daily_spreads(
    spark, tiny_market, folder
):
    spreads = (
        backtests.reversal_backtest(spark, tiny_market, folder).toPandas().spread_return
    )
    reported_sharpe = spark.read.json(f"{folder}/metrics").first().sharpe
    assert reported_sharpe == approx(spreads.mean() / spreads.std(ddof=0))
