"""Tests for scoring large inputs without binning them."""

import math
import sys

import pytest
from pyspark.ml.feature import Bucketizer

from panelrank.columns import LABEL, PREDICTION
from panelrank.models import boosting
from panelrank.models.presets import Preset
from tests.building import INF, NAN, collect_column, history, make_numbered_bars


@pytest.mark.parametrize("packed_rows", [1, 10_000], ids=["from sums", "from MLlib"])
def test_unbinned_predictions_match_binned_predictions(
    spark, wide_spark, packed_rows, monkeypatch
):
    bars = make_numbered_bars(
        spark,
        2_000,
        "IF(id % 7 = 0, NULL, id % 6 - 2.5D) AS x",
        "double(id % 5 = 0) AS flag",
        "IF(id % 11 = 0, NULL, 5D) AS gap",
        f"coalesce(x + 3 * signum(x), 9) - 4 * flag + coalesce(gap, 0) AS {LABEL}",
    ).coalesce(1)
    monkeypatch.setattr(boosting, "_PACKED_ROWS", packed_rows)
    model = boosting.boost(
        bars, ["x", "flag", "gap"], Preset("edges", 3, 0.3, 16)
    ).model

    edges = model.bins.edges["x"]
    x_values = [
        math.nextafter(edge, direction)
        for edge in edges
        for direction in (-INF, edge, INF)
    ]
    x_values += [-0.0, None, NAN, INF, -INF, sys.float_info.max, -sys.float_info.max]
    cases = [
        (x, flag, gap)
        for x in x_values
        for flag in (0.0, 0.5, None)
        for gap in (-1.0, 1e300, None)
    ]
    feature_values = dict(zip(model.features, zip(*cases)))
    expected = collect_column(
        model.predict(history(spark, **feature_values)), PREDICTION
    )
    assert 0.0 in edges and len(set(expected)) > 10

    monkeypatch.setattr(Bucketizer, "transform", None)
    assert (
        collect_column(model.predict(history(wide_spark, **feature_values)), PREDICTION)
        == expected
    )
