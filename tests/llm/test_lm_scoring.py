"""Test the attention model and document scoring against unigram counts and held-out text."""

import math
import os
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from panelrank.llm import queries
from panelrank.llm.attention import AttentionSettings, Blocks, Network, ForwardPass
from panelrank.llm.corpus import in_fold, read_table
from panelrank.llm.lm_scoring import LanguageModel
from panelrank.llm.queries_sql import WORD_FREQUENCY_SCORES
from tests.comparing import assert_same_rows
from tests.llm.building import documents, random_text, run_sql
from tests.llm.test_bpe import encode_with_reference

SETTINGS = AttentionSettings(width=6, block=4, branching=3, batch_blocks=2)
END = 9


@pytest.fixture
def network() -> Network:
    """A small network with random weights in double precision."""
    rng = np.random.default_rng(22)
    untrained = Network.untrained(np.arange(END + 1) ** 2, SETTINGS)
    noisy = {
        name: w + rng.normal(0, 0.3, w.shape) for name, w in untrained.weights.items()
    }
    return replace(untrained, weights=noisy)


def make_blocks(
    *texts: list[int], end: int = END, size: int = SETTINGS.block
) -> Blocks:
    ids = np.concatenate([[*text, end] for text in texts])
    return Blocks.of(ids, np.array([len(text) + 1 for text in texts]), size)


def test_each_token_is_scored_once_from_its_causal_window(network):
    weights, tree = network.weights, network.tree

    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    def compute_token_prob(text: list[int], pos: int) -> float:
        context = weights["embeddings"][
            [END, *text][max(pos // 4 * 4 - 4, 0) : pos + 1]
        ]
        bias = weights["distance_bias"][: len(context)][::-1]
        attended = softmax(context @ (context[-1] @ weights["query"]) + bias) @ context
        hidden = [*np.maximum(context[-1] + attended @ weights["output"], 0)[:-1], 1]
        target = [*text, END][pos]
        path = list(zip(tree.nodes[:, target], tree.branches[:, target]))[
            : tree.depths[target]
        ]
        return math.prod(
            softmax(hidden @ weights["branches"][node])[branch] for node, branch in path
        )

    rng = random.Random(23)
    texts = [rng.choices(range(END), k=length) for length in (21, 0, 3, 8)]
    expected = [
        compute_token_prob(text, pos) for text in texts for pos in range(len(text) + 1)
    ]
    assert np.exp(network.log_probabilities(make_blocks(*texts))) == approx(expected)


def test_next_token_probabilities_sum_to_one(network):
    texts = [[3, 1, 4, 1, 5, next_token] for next_token in range(END + 1)]
    assert np.exp(network.log_probabilities(make_blocks(*texts)))[5::7].sum() == approx(
        1
    )


def test_shuffled_batches_preserve_tokens_and_context(network):
    rng = random.Random(28)
    blocks = make_blocks(
        *[rng.choices(range(END), k=length) for length in (700, 0, 5, 333)]
    )
    batches = blocks.shuffled(64, np.random.default_rng(29))
    log_probs = np.concatenate(
        [ForwardPass(network, batch).choices.log_probabilities() for batch in batches]
    )
    assert np.sort(log_probs) == approx(np.sort(network.log_probabilities(blocks)))


def test_gradients_match_finite_differences(network):
    blocks = make_blocks([3, 1, 4, 1, 5, 2, 6, 5, 3], [2, 7])
    weights = network.weights
    grads = ForwardPass(network, blocks).backward()
    sparse = {name: np.zeros_like(weights[name]) for name in ("embeddings", "branches")}
    sparse["embeddings"][grads.ids], sparse["branches"][grads.nodes] = (
        grads.by_id,
        grads.by_node,
    )

    def loss(name: str, step: np.ndarray) -> float:
        perturbed = replace(network, weights=weights | {name: weights[name] + step})
        return -perturbed.log_probabilities(blocks).sum()

    for name, gradient in (grads.dense | sparse).items():
        step = np.random.default_rng(24).normal(0, 1e-6, gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == approx(
            (gradient * step).sum(), 1e-4
        )


def test_attention_learns_dependencies_beyond_previous_token():
    rng = random.Random(25)
    texts = [[cue, 2, 2, cue + 3] for cue in rng.choices([0, 1], k=20_000)]
    untrained = Network.untrained(np.ones(END + 1), replace(SETTINGS, batch_blocks=64))
    eval_blocks = make_blocks([0, 2, 2, 3], [1, 2, 2, 3])
    p_correct, p_wrong = np.exp(
        untrained.trained(make_blocks(*texts)).log_probabilities(eval_blocks)
    )[3::5]
    assert p_correct > 0.9 and p_wrong < 0.1


def test_held_out_scores_depend_on_word_order_and_context(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    model = LanguageModel.train(docs.where(~in_fold(1)))
    held_out = docs.where(in_fold(1))

    def score_per_token(lm: LanguageModel, df) -> pd.Series:
        totals = lm.score(df).toPandas().sum()
        return totals / totals.n_tokens

    rng = random.Random(35)
    texts = [row.text.split() for row in held_out.collect()]
    shuffled = documents(
        spark, [(1, " ".join(rng.sample(words, len(words)))) for words in texts]
    )
    self_only_bias = np.append(
        0, np.full(2 * AttentionSettings.block - 1, -np.inf)
    ).astype(np.float32)
    no_context = replace(
        model.network, weights=model.network.weights | {"distance_bias": self_only_bias}
    )

    result = score_per_token(model, held_out)
    assert result.score > result.base_score + 0.05
    assert result.score > score_per_token(model, shuffled).score + 0.05
    assert (
        result.score
        > score_per_token(replace(model, network=no_context), held_out).score + 0.5
    )


def test_scores_are_independent_of_batch_size_and_frequent_word_limit(spark):
    rng = random.Random(32)
    train = [(n, "the cat " * 3 + random_text(rng, 40)) for n in range(50)]
    rows = [*train, (100, random_text(rng, 200))]
    settings = AttentionSettings(batch_blocks=64)

    def train_and_score(session, frequent_words: int) -> dict:
        model = LanguageModel.train(
            documents(session, train), None, settings, frequent_words, 900
        )
        return dict(
            model.score(documents(session, rows)).select("doc_id", "score").collect()
        )

    small_batch_spark = spark.newSession()
    small_batch_spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    assert train_and_score(small_batch_spark, 5) == approx(
        train_and_score(spark, 10_000)
    )


def test_every_shard_contributes_to_averaged_model(spark):
    rng = random.Random(33)
    docs = documents(spark, [(n, f"{random_text(rng, 40)} {n}") for n in range(60)])
    model = LanguageModel.train(docs, shard_words=250, waves=2)
    per_doc_subwords = [encode_with_reference(f" {n}")[-1] for n in range(60)]
    squares = model.network.weights["embedding_squares"]
    assert squares[per_doc_subwords].min() > squares.min()


def test_base_scores_match_unigram_counts_and_model_prefers_in_distribution_text(spark):
    rng = random.Random(26)
    sentences = [
        "The cat sat on the mat",
        "a dog ran to É é",
        "we like\ttea\x0band\xa0cake",
    ]
    train = [
        (n, " ".join(rng.choices(sentences, k=9)) + f" rare{n % 30}") for n in range(80)
    ]
    train += [(None, None), (90, ""), train[0], (91, "x" * 200)]
    in_distribution = " ".join(sentences * 3)
    shuffled = " ".join(
        rng.sample(in_distribution.split(" "), len(in_distribution.split(" ")))
    )
    rows = [
        *train,
        (100, in_distribution),
        (101, shuffled),
        (102, random_text(rng, 100_000)),
    ]
    settings = AttentionSettings(batch_blocks=4)
    model = LanguageModel.train(
        documents(spark, train), None, settings, 20, 2_000, waves=2
    )
    result = model.score(documents(spark, rows)).collect()

    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for _, text in train for token in tokenize(text))
    denominator = counts.total() + 0.5 * (len(counts) + 1)
    assert len(result) == len(rows)
    for row in result:
        token_counts = [counts[token] for token in tokenize(dict(rows)[row.doc_id])]
        assert row[1:4] == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.base_score == approx(
            sum(math.log10((c + 0.5) / denominator) for c in token_counts)
        )
        assert -math.inf < row.score < 0
    by_id = {row.doc_id: row for row in result}
    assert by_id[100].score > by_id[100].base_score > by_id[101].score

    for doc_id in (None, 0, 91, 101):
        words = tokenize(dict(rows)[doc_id])[:-1]
        ids = [n for word in words for n in encode_with_reference(f" {word.decode()}")]
        blocks = make_blocks(
            ids, end=len(model.network.tree.depths) - 1, size=settings.block
        )
        expected = model.network.log_probabilities(blocks).sum() / math.log(10)
        assert by_id[doc_id].score == approx(expected, rel=1e-4)


def test_empty_training_set_gives_finite_scores(spark):
    model = LanguageModel.train(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert model.score(documents(spark, [])).count() == 0


def test_job_matches_reference_sql_and_holds_out_expected_fold(spark, small_market):
    result = queries.language_model_scores(spark, small_market).toArrow()
    ids = result["doc_id"].to_pylist()
    assert result["held_out"].to_pylist() == [
        zlib.crc32(b"%d" % n) % 5 == 1 for n in ids
    ]
    assert_same_rows(
        result.drop(["score"]), run_sql(WORD_FREQUENCY_SCORES, small_market)
    )
