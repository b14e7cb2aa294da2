"""Test source mixing against pure-Python budget redistribution and truncation. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import cycle

import pytest
from pytest import approx

from panelrank.llm import queries
from panelrank.llm.bpe import BytePairCodec
from panelrank.llm.corpus import store
from panelrank.llm.mixing import MixSettings, mix_documents, mix_tokens, plan_mix
from panelrank.llm.queries_sql import MIX_TARGETS
from panelrank.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.building import to_multiset, random_text, run_sql
from tests.llm.test_bpe import encode_with_reference


def make_docs_with_sources(spark, rows):
    docs = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, text string"
    )
    return docs.selectExpr(
        "*", "-1 AS size", "-1 AS draw", "-1 AS origin", "-1 AS taken"
    )


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def redistribute_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())


def assert_sampled_in_draw_order(plan: list) -> None:
    for source in {row.source for row in plan}:
        source_rows = [row for row in plan if row.source == source]
        source_rows.sort(key=lambda row: (row.draw, -row.taken))
        remaining = math.floor(source_rows[0].target + 0.5)
        expected = [0] * len(source_rows)
        while remaining:
            for i, row in enumerate(source_rows):
                expected[i] += min(remaining, row.size)
                remaining -= min(remaining, row.size)
        assert [row.taken for row in source_rows] == expected
        assert all(row.taken <= 2 * row.size for row in source_rows)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(34)
    counts = {"B": 3, "a": 250, "": 30, "é": 45, "￿": 60, "😀": 70, None: 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, source, random_text(rng, rng.randint(1, 200)))
        for n, source in enumerate(sources)
    ]
    rows += [
        (900, "wordless", None),
        (901, "wordless", " \t"),
        (902, "a", ""),
        *[rows[10]] * 40,
    ]
    return rows + [
        (None, "a", " two\x0bwords only\n"),
        (903, "é", random_text(rng, 30_000)),
    ]


def test_word_budgets_are_redistributed_and_met_exactly(either_spark, rows):
    plan = plan_mix(make_docs_with_sources(either_spark, rows), (5, 2, 1)).collect()
    doc_sizes = [(doc_id, source, count_words(text)) for doc_id, source, text in rows]
    assert to_multiset(plan, "doc_id", "source", "size") == Counter(doc_sizes)

    sizes = Counter()
    for _, source, size in doc_sizes:
        sizes[source] += size
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = redistribute_targets(sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))))
    assert {row.source: row.source_size for row in plan} == sizes
    assert {row.source: row.target for row in plan} == approx(targets)
    assert_sampled_in_draw_order(plan)


def test_plan_depends_on_seed_but_not_partitioning(spark, wide_spark, rows):
    def get_allocations(docs, seed: int) -> Counter:
        return to_multiset(
            plan_mix(docs, (1,), MixSettings(0.5, 1, seed)).collect(), "doc_id", "taken"
        )

    baseline = get_allocations(make_docs_with_sources(spark, rows), 1)
    assert baseline == get_allocations(
        make_docs_with_sources(wide_spark, rows[::-1]).repartition(3), 1
    )
    assert baseline != get_allocations(make_docs_with_sources(spark, rows), 2)


def test_skewed_source_among_many_is_spread_across_partitions(wide_spark):
    docs = wide_spark.range(240_000).selectExpr(
        "id AS doc_id",
        "IF(id % 2 = 0, NULL, string(id)) AS source",
        "'two words' AS text",
    )
    plan = (
        plan_mix(docs, (1,)).selectExpr("*", "spark_partition_id() AS task").drop("doc")
    )
    result = plan.toArrow().to_pandas()
    skewed = result[result.source.isna()]
    others = result.dropna()
    # The small sources are capped at two epochs, so the skewed source fills the remaining budget.
    assert (
        others.taken.tolist() == [4] * 120_000
        and skewed.taken.sum() == 720_000 - 480_000
    )
    assert skewed.task.value_counts(normalize=True).max() < 0.5


def test_mixed_documents_match_planned_word_counts(spark, rows):
    docs = make_docs_with_sources(spark, rows)
    plan = plan_mix(docs, {"B": 0.3, "é": 0.6, None: 0.1}, MixSettings(0.3, 5))
    mixed = mix_documents(docs, plan).collect()
    texts = {row[0]: row[2] for row in rows}
    word_counts = Counter()
    for row in mixed:
        assert count_words(row.text) == row.n_words and texts[row.doc_id].startswith(
            row.text
        )
        word_counts[row.source] += row.n_words
    assert word_counts == {
        row.source: round(row.target) for row in plan.collect() if row.target
    }
    assert word_counts["é"] == approx(6 * word_counts[None], abs=4)
    assert {row.epoch for row in mixed if row.source == "B"} == set(range(5))


def test_token_budgets_are_met_exactly(spark, rows):
    docs = make_docs_with_sources(spark, rows)
    encoded = store(BytePairCodec.compile(docs).encode(docs))
    plan = plan_mix(encoded, (1,), size_column="n_tokens")
    ids = {doc_id: encode_with_reference(text) for doc_id, _, text in rows}
    sizes, token_counts = Counter(), Counter()
    for doc_id, source, _ in rows:
        sizes[source] += len(ids[doc_id])
    for row in mix_tokens(encoded, plan).collect():
        assert row.token_ids == ids[row.doc_id][: row.n_tokens]
        token_counts[row.source] += len(row.token_ids)
    assert token_counts == approx(
        redistribute_targets(sizes, dict.fromkeys(sizes, 1)), abs=0.5
    )


def test_null_and_negative_sizes_are_treated_as_zero(spark):
    docs = make_docs_with_sources(spark, [(n, "a", "word") for n in (-3, 0, 4)])
    plan = plan_mix(
        docs.selectExpr("*", "nullif(doc_id, 0) AS n"), (1,), size_column="n"
    )
    assert to_multiset(plan.collect(), "size", "taken") == {(0, 0): 2, (4, 6): 1}


def test_oversized_budget_is_capped_at_epoch_limit(spark):
    docs = make_docs_with_sources(
        spark, [(1, "a", "one"), (2, "b", "two words"), (3, "c", "left out")]
    )
    plan = plan_mix(docs, (1, 9, 0), MixSettings(share=10))
    assert sorted(plan.select("doc_id", "taken").collect()) == [(1, 2), (2, 4), (3, 0)]


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_docs_with_sources(spark, []), (5, 2, 1)).isEmpty()


def test_job_meets_reference_sql_targets(spark, small_market):
    mix = queries.source_mix(spark, small_market)
    expected = run_sql(MIX_TARGETS, small_market)
    assert_same_rows(mix.select(expected.column_names), expected)
    source_totals = mix.groupBy("source", "target").sum("taken").collect()
    assert all(abs(total - target) <= 0.5 for _, target, total in source_totals)
