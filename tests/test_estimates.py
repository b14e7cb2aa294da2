"""Tests that approximate profiling statistics are within tolerance of the exact values."""

import numpy as np
import pytest

from panelrank.operators.splits import with_holdout_split
from panelrank.plans.features import FEATURES, labelled_features
from panelrank.queries import audits
from panelrank.queries.shared_sql import MODEL_SCORES
from panelrank.sources.market import MarketTables
from tests.comparing import run_sql


@pytest.fixture(params=["small_market", "rough_market"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_quantile(estimate: float, values: np.ndarray, probability: float) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= probability + 0.005
    assert (values > estimate).mean() <= 1 - probability + 0.005


def test_daily_medians(spark, data_dir):
    rows = run_sql(MODEL_SCORES, data_dir).to_pandas().dropna()
    scores = {
        key: group.score.to_numpy()
        for key, group in rows.groupby(["model_name", "trade_date"])
    }
    estimates = audits.approx_daily_median(spark, data_dir).collect()
    assert {row[:2]: row.n_scores for row in estimates} == {
        k: len(v) for k, v in scores.items()
    }
    for row in estimates:
        assert_is_quantile(row.approx_median, scores[row[:2]], 0.5)


def test_feature_quantiles(spark, data_dir):
    features = with_holdout_split(
        labelled_features(MarketTables(spark, data_dir))
    ).toPandas()
    values = {
        (split, name): rows[name].dropna().to_numpy(float)
        for split, rows in features.groupby("split_name")
        for name in FEATURES
    }
    estimates = audits.approx_feature_quantiles(spark, data_dir).collect()
    assert len({row[:3] for row in estimates}) == len(estimates) == 2 * 32 * 7
    for row in estimates:
        assert row.n_values == len(values[row[:2]])
        if row.n_values:
            assert_is_quantile(row.approx_value, values[row[:2]], row.pct / 100)
        else:
            assert row.approx_value is None


def test_ranking_profile(spark, data_dir):
    exact_sql = """SELECT submission_id, count(*), count(*) - count(given_rank),
        count(DISTINCT trade_date), count(DISTINCT securities_code),
        count(DISTINCT (trade_date, securities_code)) FROM submissions GROUP BY 1 ORDER BY 1"""
    estimates = sorted(audits.approx_ranking_profile(spark, data_dir).collect())
    for estimate, row in zip(
        estimates, run_sql(exact_sql, data_dir).to_pylist(), strict=True
    ):
        counts = tuple(row.values())
        assert estimate[:3] == counts[:3]
        assert estimate[3:] == pytest.approx(counts[3:], rel=0.03)
