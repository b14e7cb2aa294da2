"""Test benchmark contamination detection against a brute-force search. All items are synthetic."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelrank.llm import queries
from panelrank.llm.batches import splitmix64
from panelrank.llm.decontamination import find_contamination
from panelrank.llm.queries_sql import BENCHMARK_OVERLAP
from panelrank.llm.window_automaton import WindowAutomaton
from panelrank.session import create_local_dataframe
from tests.comparing import assert_same_rows
from tests.llm.building import assert_input_columns_preserved, documents, run_sql

SEQUENCES = st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6)


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id bigint, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        n = min(window_size, len(item))
        windows = [
            item[start : start + n] for start in range(len(item) - n + 1) if item
        ]
        for start in range(len(words)):
            if words[start : start + n] in windows:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "automaton_words", [10**6, 15], ids=["one automaton", "in sections"]
)
def test_contamination_matches_brute_force(spark, automaton_words):
    rng = random.Random(4)

    def make_text(n_words: int) -> str:
        words = rng.choices(["a", "A", "b", "ab", "é", "É", "7"], k=n_words)
        return "".join(
            word + rng.choice([" ", ", ", "\n", "_", "\x00"]) for word in words
        )

    items = [(n % 5, make_text(rng.randint(2, 9))) for n in range(8)]
    items += [(None, "b b b"), (20, None), (21, "?!"), items[0]]
    rows = [(n, make_text(rng.randint(0, 60))) for n in range(60)]
    rows += [(None, None), (70, ""), (71, make_text(20_000)), rows[5]]
    result = find_contamination(
        documents(spark, rows), benchmark(spark, items), 4, automaton_words
    )
    result = result.collect()
    assert len(result) == len(rows) and {row.contaminated for row in result} == {
        True,
        False,
    }
    assert_input_columns_preserved(result)
    for row in result:
        actual = row.n_words, row.n_hit, row.item_ids, row.contaminated
        assert actual == brute_force_contamination(row.text, items, 4)


@settings(max_examples=300, deadline=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 6))
def test_automaton_finds_all_window_occurrences(items, texts, window_size):
    def flatten_and_hash(sequences: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        words = np.array(
            [word for sequence in sequences for word in sequence], np.uint64
        )
        return splitmix64(words), np.array(list(map(len, sequences)), np.int64)

    texts = [*texts, [3], [word for part in [*items, *texts] for word in part] * 5]
    expected, offset = set(), 0
    for text in texts:
        for item_id, item in enumerate(items):
            size = min(len(item), window_size)
            windows = [item[n : n + size] for n in range(len(item) - size + 1) if item]
            stops = [
                n for n in range(size, len(text) + 1) if text[n - size : n] in windows
            ]
            expected |= {(offset + stop, size, item_id) for stop in stops}
        offset += len(text)

    automaton = WindowAutomaton.compile(
        *flatten_and_hash(items), np.ma.arange(len(items)), window_size
    )
    stops, sizes, windows = automaton.scan(*flatten_and_hash(texts))
    item_ids, counts = automaton.owners_of(windows)
    assert set(zip(stops.repeat(counts), sizes.repeat(counts), item_ids)) == expected


def test_20mb_benchmark_scans_documents_once_without_materializing(spark, capsys):
    words_expr = "transform(sequence(1, 50), n -> conv(xxhash64(id, n) % 250000 + 2000000, 10, 36))"
    items = spark.range(70_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    assert items.selectExpr("sum(length(text))").first()[0] > 20e6
    leaked = " ".join(items.filter("item_id = 69999").first().text.split()[7:19])

    result = find_contamination(
        documents(spark, [(1, f"so {leaked} it is"), (2, "clean")]), items
    )
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "FileScan" not in plan
    assert sorted(result.select("n_hit", "item_ids").collect()) == [
        (0, []),
        (12, [69_999]),
    ]


def test_hit_spans_are_offsets_into_original_text(spark):
    text = "Ünï 😀 intro. WHAT is -- two   plus two? Filler. Four (4)!"
    items = [(7, "What is two plus two"), (7, "four: 4")]
    (row,) = find_contamination(
        documents(spark, [(1, text)]), benchmark(spark, items)
    ).collect()
    passages = [text[span.start : span.stop] for span in row.hit_spans]
    assert passages == ["WHAT is -- two   plus two", "Four (4"] and row.item_ids == [7]


def test_empty_tables(spark):
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert (row.n_words, row.contaminated) == (2, False)
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).count()
        == 0
    )


def test_job_matches_reference_sql(spark, small_market):
    expected = run_sql(BENCHMARK_OVERLAP, small_market)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, small_market), expected)
