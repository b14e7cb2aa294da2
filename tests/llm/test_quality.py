"""Tests for the byte-level CNN and the quality classifier. Low-quality texts are synthetic."""

import math
import random
import zlib
from itertools import batched, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from panelrank.llm import queries
from panelrank.llm.byte_cnn import ByteNetwork, NetworkSettings
from panelrank.llm.corpus import sample_labelled_documents
from panelrank.llm.quality import QualityClassifier
from panelrank.session import create_local_dataframe
from tests.llm.building import assert_input_columns_preserved, documents, random_text

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture
def network() -> ByteNetwork:
    """Return a small network with random double-precision weights."""
    network = ByteNetwork(NetworkSettings(filters=6, chunk_bytes=16, hidden=4))
    rng = np.random.default_rng(17)
    network.weights = {
        name: rng.normal(0, 0.2, w.shape) for name, w in network.weights.items()
    }
    return network


def test_probabilities_match_reference_implementation(network):
    weights = network.weights

    def predict_reference(text: str) -> float:
        padded = b"\xff" * 3 + text.encode()
        n_half_chunks = max(math.ceil(len(padded) / 8), 2)
        padded = padded.ljust(8 * n_half_chunks + 3, b"\xff")
        activations = [
            sum(
                weights["filters"][offset, byte]
                for offset, byte in enumerate(padded[i : i + 4])
            )
            for i in range(8 * n_half_chunks)
        ]
        chunk_features = []
        for first, second in pairwise(
            np.max(half, axis=0) for half in batched(activations, 8)
        ):
            repetition_term = (
                (first == second).sum() / math.sqrt(len(first)) * weights["echo"]
            )
            pooled = np.maximum(first, second) @ weights["hidden"]
            chunk_features.append(
                np.tanh(pooled + repetition_term + weights["hidden_bias"])
            )
        doc_features = np.append(
            np.mean(chunk_features, axis=0), np.max(chunk_features, axis=0)
        )
        return 1 / (
            1 + math.exp(-doc_features @ weights["output"] - weights["output_bias"][0])
        )

    texts = ["", "é", "x" * 13, "echo " * 20, random_text(random.Random(36), 150)]
    assert network.probabilities(pa.array(texts)) == approx(
        list(map(predict_reference, texts))
    )


def test_gradients_match_finite_differences(network):
    texts = pa.array([random_text(random.Random(18), 12), "", "é!"])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(name: str, step: np.ndarray) -> float:
        network.weights[name] += step
        probabilities = network.probabilities(texts)
        network.weights[name] -= step
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.gradients(texts, labels).items():
        step = np.random.default_rng(19).normal(0, 1e-6, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == approx(
            (gradient * step).sum(), 1e-4
        )


def test_long_text_is_scored_without_truncation_and_independently_of_batch(network):
    text = random_text(random.Random(20), 5_000)
    scores = network.probabilities(
        pa.array(["before", f"{text} AAAA", f"{text} ####", "after"])
    )
    assert scores[1] != scores[2]
    assert scores[1] == approx(
        network.probabilities(pa.array([f"{text} AAAA"]))[0], abs=1e-12
    )


def test_per_class_recall_is_high_on_held_out_documents(spark, small_market):
    scores = queries.quality_scores(spark, small_market).toPandas()
    assert len(scores) == 1000 and scores.score.between(0, 1).all()
    assert scores.predicted.tolist() == (scores.score >= 0.3).tolist()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in scores.doc_id
    ]
    holdout = scores[scores.held_out].merge(
        pd.read_parquet(f"{small_market}/labels.parquet")
    )
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.85


def test_fit_and_score_handle_edge_case_rows(spark):
    rng = random.Random(21)
    rows = [
        (n, random_text(rng, 40).replace(" ", " " if n % 2 else "### "))
        for n in range(40)
    ]
    rows += [
        (None, rows[1][1]),
        (50, None),
        (51, ""),
        rows[0],
        (53, random_text(rng, 300_000)),
    ]
    labels = [(n, n % 2) for n in range(20)] + [
        (None, 0),
        (21, None),
        (50, 1),
        (99, 1),
        (1, 1),
    ]
    docs = documents(spark, rows)
    labels = create_local_dataframe(spark, labels, LABEL_SCHEMA)
    classifier = QualityClassifier.fit(docs, labels, settings=NetworkSettings(steps=40))
    result = classifier.score(docs.selectExpr("*", "'replaced' AS score")).collect()
    scores = {row.doc_id: row.score for row in result}
    assert len(result) == len(rows) and scores[50] == approx(scores[51])
    assert (
        all((scores[n] >= 0.3) == n % 2 for n in (*range(40), 53))
        and scores[None] > 0.5
    )
    assert_input_columns_preserved(result)


def test_score_is_one_half_without_training_labels(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert classifier.score(documents(spark, [(1, "text")])).first().score == 0.5
    assert classifier.score(documents(spark, [])).count() == 0


def test_sample_is_bounded_and_deterministic(spark):
    docs = documents(spark, [(n % 50, str(n)) for n in range(100)])
    labels = create_local_dataframe(spark, [(n, 1) for n in range(50)], LABEL_SCHEMA)
    input_dfs = (docs, docs.repartition(3))
    samples = [
        sample_labelled_documents(df, labels, "quality", 7).collect()
        for df in input_dfs
    ]
    assert len(samples[0]) == 7 and sorted(samples[0]) == sorted(samples[1])
