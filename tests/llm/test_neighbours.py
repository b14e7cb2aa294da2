"""Tests for inner-product nearest neighbour search against a brute-force reference."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from panelrank.llm import neighbours, queries
from panelrank.llm.neighbours import ForestSettings, nearest_neighbours
from panelrank.session import create_local_dataframe
from tests.building import INF, NAN


def embeddings(spark, rows):
    vectors = create_local_dataframe(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    return vectors.selectExpr("*", "0 AS tree", "0 AS keys", "0 AS rank")


def true_neighbours(matrix: np.ndarray, query_id: int, k: int) -> set[int]:
    return set(
        [n for n in np.argsort(-matrix @ matrix[query_id]).tolist() if n != query_id][
            :k
        ]
    )


def recall(result: pd.DataFrame, matrix: np.ndarray, k: int) -> float:
    by_query = result.groupby("query_id").vec_id
    return np.mean(
        [len(true_neighbours(matrix, n, k) & set(ids)) / k for n, ids in by_query]
    )


@pytest.mark.parametrize(
    "spread_of_norms", [0.0, 0.7], ids=["similar norms", "uneven norms"]
)
def test_recall_is_high_and_scores_are_exact(spark, spread_of_norms):
    rng = np.random.default_rng(15)
    matrix = rng.normal(0.2, 1, (3000, 24)) * rng.lognormal(
        0, spread_of_norms, (3000, 1)
    )
    matrix = matrix.astype(np.float32).astype(float)
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    settings = ForestSettings(range_rows=1000, block_queries=80, sample_queries=40)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id % 20 = 0"), 20, settings
    ).toPandas()

    recalls = []
    for query_id, rows in result.sort_values("rank").groupby("query_id"):
        assert (
            rows["rank"].tolist() == list(range(1, 21))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.to_numpy() == approx(
            matrix[rows.vec_id] @ matrix[query_id], rel=1e-12
        )
        recalls.append(
            len(true_neighbours(matrix, query_id, 20) & set(rows.vec_id)) / 20
        )
    assert len(recalls) == 150 and np.mean(recalls) >= 0.9


def test_shuffle_volume_scales_linearly_on_clustered_data(spark, monkeypatch):
    shuffled_rows = []
    original_meet = neighbours._meet

    def meet_spy(rows, visits, blocks, *args):
        replicated_rows = (
            rows.join(blocks, ["tree", "range"]).selectExpr("sum(blocks)").first()[0]
        )
        shuffled_rows[-1] += replicated_rows + visits.count()
        return original_meet(rows, visits, blocks, *args)

    monkeypatch.setattr(neighbours, "_meet", meet_spy)
    rng = np.random.default_rng(16)
    settings = ForestSettings(range_rows=128, trees_at_once=12)
    for n_clusters in (50, 200):
        matrix = rng.normal(rng.normal(size=(n_clusters, 32)).repeat(40, axis=0), 0.2)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        vectors = embeddings(spark, enumerate(matrix.tolist()))
        shuffled_rows.append(0)
        result = nearest_neighbours(
            vectors, vectors.where("vec_id % 4 = 0"), 10, settings
        )
        assert recall(result.toPandas(), matrix, 10) >= 0.9
    assert shuffled_rows[1] < 4.5 * shuffled_rows[0]


def test_embedding_neighbours_recall_is_at_least_90_percent(spark, small_market):
    vectors = pd.read_parquet(f"{small_market}/embeddings.parquet").sort_values(
        "vec_id"
    )
    assert vectors.vec_id.tolist() == list(range(len(vectors)))
    result = queries.embedding_neighbours(spark, small_market).toPandas()
    assert result.groupby("query_id").size().to_dict() == dict.fromkeys(
        vectors.vec_id[::20], 20
    )
    assert recall(result, np.stack(vectors.embedding).astype(float), 20) >= 0.9


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 7.0]),
        (3, [2.0, 7.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(None, [9.0, 9.0]), (6, [1.0, 1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    vectors = embeddings(spark, rows)
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id >= 6"))
    assert result.orderBy("rank").collect() == [
        (0, 1, 3, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_many_duplicate_vectors_are_ranked_by_id(spark):
    vectors = embeddings(spark, [(n, [0.1, 0.7, -0.3]) for n in range(600)])
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 2"), 4, ForestSettings(8, 100)
    )
    assert [row.vec_id for row in result.orderBy("rank").collect()] == [0, 1, 3, 4]


def test_empty_input_returns_no_neighbours(spark):
    assert nearest_neighbours(embeddings(spark, []), embeddings(spark, [])).count() == 0
