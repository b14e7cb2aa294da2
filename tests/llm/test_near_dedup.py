"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from panelrank.llm import near_dedup, queries
from panelrank.llm.components import connected_components
from panelrank.llm.minhash import (
    MinHashSettings,
    cluster_sets,
    build_shingle_sets,
    compute_signatures,
)
from panelrank.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from panelrank.llm.queries_sql import NEAR_DUPLICATES
from panelrank.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.building import (
    assert_input_columns_preserved,
    to_multiset,
    documents,
    random_text,
    run_sql,
    words,
)


def shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + 5])
        for n in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_groups(texts: list[str | None]) -> list[int]:
    """For each text, return the index of the first text in its near-duplicate group."""
    sets, groups = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((groups[i], groups[j]))
            groups = [low if group == high else group for group in groups]
    return groups


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Variants near the Jaccard threshold, a transitive chain with dissimilar ends, and unrelated texts."""
    rng = random.Random(5)
    base = words(rng, 120)
    chain_words = words(rng, 260)
    variants = []
    for n in range(50):
        variant = list(variants[-1] if n % 3 else base)
        for _ in range(rng.randint(1, 5)):
            variant[rng.randrange(len(variant))] = random_text(rng, 1)
        variants.append(variant)
    chain = [chain_words[start : start + 100] for start in range(0, 160, 10)]
    texts = [" ".join(tokens) for tokens in (base, *variants, *chain)] + [
        random_text(rng, 40) for _ in range(9)
    ]
    rng.shuffle(texts)
    return texts


def test_local_clustering_matches_brute_force(texts):
    groups = cluster_sets(
        build_shingle_sets(pa.array(texts), 5), 1, MinHashSettings()
    ).tolist()
    assert [groups.index(group) for group in groups] == brute_force_groups(texts)


def test_similarity_threshold_is_inclusive():
    tokens = words(random.Random(6), 104)
    for length, should_link in ((79, True), (78, False)):
        sets = build_shingle_sets(
            pa.array([" ".join(tokens), " ".join(tokens[:length])]), 5
        )
        assert (len(set(cluster_sets(sets, 1, MinHashSettings()))) == 1) == should_link


def test_minhash_collisions_follow_binomial_distribution_assumed_by_min_matches():
    rng = np.random.default_rng(7)
    settings = MinHashSettings()
    unions = rng.integers(2**64, size=(2000, 80), dtype=np.uint64)
    matches = (
        compute_signatures(unions[:, :70], settings)
        == compute_signatures(unions[:, 10:], settings)
    ).sum(1)
    assert matches.mean() == pytest.approx(
        48, abs=0.3
    ) and matches.var() == pytest.approx(12, 0.1)
    assert matches.min() >= settings.min_matches


def test_long_text_has_same_signature_as_its_min_hash_shingles():
    settings = MinHashSettings()
    (all_shingles,) = build_shingle_sets(
        pa.array([random_text(random.Random(8), 50_000)]), 5
    )
    min_shingles = all_shingles[
        (settings.multipliers * all_shingles.astype(np.uint32)).argmin(axis=1)
    ]
    assert (
        len(
            np.unique(
                compute_signatures([all_shingles, min_shingles], settings), axis=0
            )
        )
        == 1
    )


def test_groups_match_brute_force_with_small_blocks_and_edge_cases(spark, texts):
    edge_cases = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
    ]
    rows = list(enumerate([*texts, *edge_cases, *[texts[0]] * 40]))
    group_ids = brute_force_groups([text for _, text in rows])
    expected = [
        (n, len(shingles(text)), group_ids[n], n == group_ids[n]) for n, text in rows
    ]
    rows += [rows[3], (None, texts[0]), (None, "no other text says this")]
    expected += [expected[3], (None, *expected[0][1:3], False), (None, 1, None, True)]

    result = find_near_duplicate_groups(
        documents(spark, rows), MinHashSettings(block_shingles=3_000)
    )
    assert to_multiset(result.collect(), *result.columns) == Counter(expected)


def test_templated_pages_are_compared_across_blocks_only_if_candidate_duplicates(
    spark, monkeypatch
):
    rng = random.Random(29)
    template = random_text(rng, 160)
    pages = [f"{template} {random_text(rng, 20)}"] + [
        f"{template} {random_text(rng, 60)}" for _ in range(40)
    ]
    pages += [f"{page} end" for page in pages[1:4]]
    original_links = near_dedup._links
    node_counts = []

    def spy_links(members, *args):
        node_counts.append(
            members.filter("NOT in_core").select("node").distinct().count()
        )
        return original_links(members, *args)

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    settings = MinHashSettings(block_shingles=3_000)
    result = find_near_duplicate_groups(
        documents(spark, enumerate(pages)), settings
    ).orderBy("doc_id")
    assert [row.component_id for row in result.collect()] == brute_force_groups(pages)
    # Excluding cluster centers, only the short page and the three near-duplicate pairs can be linked.
    assert node_counts[0] >= 40 and node_counts[1] <= 7


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(random.Random(9), 80)
    rows = [
        (5, text),
        (5, text),
        (9, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
        (8, "x"),
    ]
    deduped = drop_near_duplicates(documents(spark, rows)).collect()
    assert to_multiset(deduped, "doc_id", "text") == Counter(
        [(5, text), (7, None), (8, None), (8, "x")]
    )
    assert_input_columns_preserved(deduped)


def test_connected_components_merges_nodes_transitively(spark):
    path = [4, 9, 2, 8, 3, 7, 1]
    edges = [*zip(path, path[1:]), (20, 21), (21, 20), (30, 30)]
    roots = connected_components(
        create_local_dataframe(spark, edges, "one long, other long")
    )
    assert dict(roots.collect()) == {21: 20} | dict.fromkeys(path[:-1], 1)


def test_job_matches_reference_sql(spark, small_market):
    expected = run_sql(NEAR_DUPLICATES, small_market)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicates(spark, small_market), expected)


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(39)
    prefix = random_text(rng, 100_000)
    suffix = random_text(rng, 60_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {suffix} more",
        f"{prefix} {random_text(rng, 60_000)}",
    ]
    result = (
        find_near_duplicate_groups(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in result] == [0, 0, 2]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
