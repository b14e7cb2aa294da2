"""Test ranked search against brute-force scoring of all item-document pairs. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelrank.llm import queries
from panelrank.llm.batches import splitmix64
from panelrank.llm.corpus import SCHEMAS
from panelrank.llm.heaps import ItemHeaps
from panelrank.llm.lexical_search import SearchSettings, search
from panelrank.llm.queries_sql import BEST_DOCUMENTS
from panelrank.llm.terms import ABSENT, KeyTable
from panelrank.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.building import documents, run_sql


def make_benchmark_items(spark, rows):
    return create_local_dataframe(spark, rows, SCHEMAS["benchmark"]).selectExpr(
        "*", "1 AS item", "2 AS terms"
    )


def extract_terms(text: str | None) -> list[str]:
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force_search(rows: list[tuple], items: list[tuple], k: int) -> Counter:
    term_counts = [(doc_id, Counter(extract_terms(text))) for doc_id, text in rows]
    n_documents = sum(bool(counts) for _, counts in term_counts)
    n_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)

    def score(terms: list[str], counts: Counter) -> int:
        length_norm = 25 + 75 * counts.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term in terms
        )

    expected = Counter()
    for item_id in {item_id for item_id, _ in items}:
        terms = [
            term
            for row_id, text in set(items)
            if row_id == item_id
            for term in extract_terms(text)
        ]
        scored = [(doc_id, score(terms, counts)) for doc_id, counts in term_counts]
        top_k = sorted(scored, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))[
            :k
        ]
        expected.update(
            (item_id, rank, *hit) for rank, hit in enumerate(top_k, 1) if hit[1] > 0
        )
    return expected


@pytest.mark.parametrize(
    "index_postings", [10**6, 25], ids=["one index", "blocks of items"]
)
def test_search_matches_brute_force(spark, index_postings):
    rng = random.Random(31)
    vocabulary = [
        "the",
        "THE",
        "é",
        "É",
        "7",
        "x" * 40,
        "😀",
        *[f"term{n}" for n in range(30)],
    ]

    def make_text(n_words: int) -> str:
        words = rng.choices(vocabulary, [1 / rank for rank in range(1, 38)], k=n_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\x00", "@"]) for word in words
        )

    rows = [(n, make_text(rng.randint(0, 40))) for n in range(-5, 150)]
    rows += [(n, "tied copy") for n in range(1000, 200, -1)]
    rows += [
        (None, "lonely"),
        (2**63 - 1, "lonely"),
        (-(2**63), "lonely"),
        (-(2**63), "lonely"),
    ]
    rows += [
        (2000, None),
        (2001, ""),
        (2002, "?!"),
        (2003, f"{make_text(400_000)} needle"),
    ]
    items = [(n, make_text(rng.randint(1, 12))) for n in range(8)]
    items += [
        items[0],
        (1, "second text the"),
        (10, "copy copy"),
        (11, "Lonely"),
        (None, "needle"),
    ]
    items += [(12, None), (13, ""), (14, "unheard")]

    settings = SearchSettings(index_postings=index_postings)
    result = search(
        documents(spark, rows), make_benchmark_items(spark, items), 5, settings
    ).collect()
    assert Counter(map(tuple, result)) == brute_force_search(rows, items, 5)
    assert sorted(row.doc_id for row in result if row.item_id == 10) == [
        201,
        202,
        203,
        204,
        205,
    ]


def test_search_matches_brute_force_for_many_short_items_with_sparse_hits(spark):
    rng = random.Random(35)

    def make_text(n_words: int) -> str:
        return " ".join(f"term{rng.randrange(2_000)}" for _ in range(n_words))

    rows = [(n, make_text(rng.randint(0, 12))) for n in range(400)]
    items = [(n, make_text(rng.randint(1, 3))) for n in range(600)]
    result = search(
        documents(spark, rows), make_benchmark_items(spark, items), 2
    ).collect()
    assert Counter(map(tuple, result)) == brute_force_search(rows, items, 2)


@pytest.mark.parametrize("k", [1, 2, 3, 10, 400])
def test_heap_top_k_matches_full_sort(k):
    rng, heaps, candidates = random.Random(k), ItemHeaps(8, k), []
    ids = [None, -(2**63), 2**63 - 1, *range(-9, 9)]
    for size in (0, 1, 5, 900, 30, 900):
        items, doc_ids, scores = (
            rng.choices(values, k=size) for values in (range(7), ids, range(12))
        )
        heaps.offer(
            np.array(items, int), pa.array(doc_ids, pa.int64()), np.array(scores, int)
        )
        candidates += [hit for hit in zip(items, doc_ids, scores) if hit[2]]
        candidates.sort(key=lambda hit: (-hit[2], hit[1] is None, hit[1] or 0))
        top_k = [[hit for hit in candidates if hit[0] == item][:k] for item in range(8)]
        actual = zip(*(column.tolist() for column in heaps.contents()))
        assert Counter(actual) == Counter(hit for hits in top_k for hit in hits)
        assert heaps.floors.tolist() == [
            hits[-1][2] if len(hits) == k else 1 for hits in top_k
        ]


def test_term_in_every_document_has_zero_weight(spark):
    docs = documents(spark, [(n, "everywhere") for n in range(600)])
    assert search(docs, make_benchmark_items(spark, [(1, "everywhere")])).isEmpty()


def test_empty_input_returns_no_hits(spark):
    assert search(
        documents(spark, []), make_benchmark_items(spark, [(1, "a")])
    ).isEmpty()
    assert search(
        documents(spark, [(1, "a")]), make_benchmark_items(spark, [])
    ).isEmpty()


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_key_table_finds_only_inserted_keys(size):
    keys, missing_keys = np.split(
        splitmix64(np.arange(size + 50, dtype=np.uint64)), [size]
    )
    table = KeyTable.of(np.sort(keys))
    assert table.places(np.sort(keys)).tolist() == list(range(size))
    assert set(table.places(np.append(missing_keys, ~np.uint64(0)))) == {ABSENT}


def test_job_matches_reference_sql(spark, small_market):
    expected = run_sql(BEST_DOCUMENTS, small_market)
    assert len(expected) > 100
    assert_same_rows(queries.benchmark_search(spark, small_market), expected)
