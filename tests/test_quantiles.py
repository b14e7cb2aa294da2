"""Tests for exact quantiles by histogram refinement, checked against a full sort."""

import math
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.models.quantiles import HISTOGRAM_BUCKETS, Bucket, compute_quantiles
from panelrank.session import create_local_dataframe

N_ROWS, N_BINS = 4_000, 7


def make_edge_case_columns() -> dict[str, list]:
    rng = np.random.default_rng(3)
    extremes = [
        -sys.float_info.max,
        -5e-324,
        -0.0,
        0.0,
        5e-324,
        1e-310,
        sys.float_info.max,
    ]
    columns = {
        "heavy_tails": rng.standard_cauchy(N_ROWS) ** 5,
        "last_bits": 1 + rng.integers(0, 900, N_ROWS) * sys.float_info.epsilon,
        "one_hot_value": np.where(
            rng.random(N_ROWS) < 0.4, 1, 1 + rng.normal(0, 1e-9, N_ROWS)
        ),
        "few_and_close": 1000 + rng.integers(0, N_BINS, N_ROWS) * 1e-7,
        "one_too_many": 1000 + np.minimum(np.arange(N_ROWS), N_BINS) * 1e-7,
        "extremes": rng.choice(extremes, N_ROWS),
    }
    sparse = [None if n % 3 else math.sqrt(n) for n in range(N_ROWS)]
    dense_columns = {name: values.tolist() for name, values in columns.items()}
    return dense_columns | {"sparse": sparse, "empty": [None] * N_ROWS}


def expected_spans(feature: int, column: list) -> list[Bucket]:
    ordered = sorted(value for value in column if value is not None)
    distinct = [None, *sorted(set(ordered)), None]
    total = len(ordered)
    quantiles = distinct[1:-1]
    if len(quantiles) > N_BINS:
        quantiles = sorted(
            {ordered[-(-k * total // N_BINS) - 1] for k in range(1, N_BINS)}
        )
    return [
        Bucket(
            feature,
            v,
            v,
            ordered.index(v),
            ordered.count(v),
            total,
            *distinct[n - 1 : n + 2 : 2],
        )
        for v, n in zip(quantiles, map(distinct.index, quantiles))
    ]


@pytest.mark.parametrize(
    "parts", [HISTOGRAM_BUCKETS, 16], ids=["few passes", "many passes"]
)
def test_quantile_values_ranks_and_neighbours_match_full_sort(either_spark, parts):
    columns = make_edge_case_columns()
    schema = ", ".join(f"{name} double" for name in columns)
    df = create_local_dataframe(
        either_spark, zip(*columns.values()), schema
    ).repartition(3)
    expected = [
        span
        for n, col in enumerate(columns.values())
        for span in expected_spans(n, col)
    ]
    assert compute_quantiles(df, list(map(F.col, columns)), N_BINS, parts) == expected


def test_empty_table_has_no_quantiles(spark):
    assert (
        compute_quantiles(
            create_local_dataframe(spark, [], "x double"), [F.col("x")], N_BINS
        )
        == []
    )


def test_input_is_scanned_twice_regardless_of_refinement_passes(spark):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows_read = spark.sparkContext.accumulator(0)
    values = [1 + n * 1e-9 for n in range(300)]
    df = (
        create_local_dataframe(spark, zip(values), "x double")
        .coalesce(1)
        .mapInArrow(count_rows, "x double")
    )
    assert compute_quantiles(df, [F.col("x")], N_BINS, 16) == expected_spans(0, values)
    assert rows_read.value == 2 * len(values)
