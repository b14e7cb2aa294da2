"""Tests that block-based rolling statistics match a direct computation over each window."""

import random
import statistics

import pytest
from pytest import approx

from panelrank.operators.bars import DATE_ASC_WINDOW
from panelrank.operators.rolling import RollingSpec, with_rolling
from tests.building import collect_column, history

MEASURES = {"mean": (statistics.fmean, 1), "std": (statistics.stdev, 2)}


def series(seed: int) -> list[float | None]:
    """Generate values with scattered nulls, all-null blocks, an outlier and a constant run."""
    rng = random.Random(seed)
    noise = [rng.choice([None, rng.gauss(0, 1), rng.gauss(0, 1)]) for _ in range(90)]
    return [*noise[:30], *[None] * 13, 1e9, *noise[30:], *[0.1, None, 0.1] * 25]


def expected_rolling_value(
    values: list, index: int, spec: RollingSpec, following: bool
) -> float | None:
    end = index + 1 + (spec.span if following else 0)
    window = [
        value for value in values[max(0, end - spec.span) : end] if value is not None
    ]
    agg_func, min_count = MEASURES[spec.statistic]
    return agg_func(window) if len(window) >= max(min_count, spec.min_values) else None


@pytest.mark.parametrize("following", [False, True])
@pytest.mark.parametrize(
    "spans", [{5: 2, 10: 5, 20: 10}, {20: 20, 60: 1}, {3: 1, 7: 0}, {1: 1}]
)
def test_rolling_statistics_match_python_reference(spark, spans, following):
    specs = {
        f"{statistic}_{span}": RollingSpec(statistic, "x", span, min_values)
        for statistic in MEASURES
        for span, min_values in spans.items()
    }
    bars = history(spark, 1, x=series(1)).union(history(spark, 2, x=series(2)))
    result_df = with_rolling(bars, specs, DATE_ASC_WINDOW, following)
    assert result_df.columns == [*bars.columns, *specs]
    rows = sorted(
        result_df.collect(), key=lambda row: (row.securities_code, row.trade_date)
    )
    for name, spec in specs.items():
        expected = [
            expected_rolling_value(values, index, spec, following)
            for values in (series(1), series(2))
            for index in range(len(values))
        ]
        expected_approx = [
            None if x is None else approx(x, rel=1e-10, abs=0) for x in expected
        ]
        assert [row[name] for row in rows] == expected_approx


def test_rolling_mean_of_integer_values_is_exact(spark):
    volumes = [float(random.Random(n).randrange(10**9)) for n in range(40)]
    specs = {"mean": RollingSpec("mean", "x", 20, 20)}
    means = collect_column(
        with_rolling(history(spark, x=volumes), specs, DATE_ASC_WINDOW), "mean"
    )
    assert means[19:] == [sum(volumes[start : start + 20]) / 20 for start in range(21)]
