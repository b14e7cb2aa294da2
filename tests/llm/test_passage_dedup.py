"""Tests for line, paragraph and passage deduplication against a pure-Python reference."""

import random
import re
from collections import Counter

from pyspark.sql.functions import expr

from panelrank.llm.passage_dedup import remove_repeated_passages
from panelrank.llm.passages import PARAGRAPH, Passages, PassageSettings
from tests.llm.building import (
    assert_input_columns_preserved,
    documents,
    distinct_sorted_by_id,
    random_text,
    words,
)


def words_of(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def brute_force_passage_dedup(
    rows: list[tuple], min_words: int, window_size: int
) -> dict[tuple, tuple]:
    """Return each document's words after deduplicating against every earlier line and window."""
    seen_lines = set()
    seen_windows = set()
    remaining_words = {}
    for row in distinct_sorted_by_id(rows):
        tokens = []
        for line in map(words_of, (row[1] or "").split("\n")):
            tokens += (
                [None] * len(line)
                if len(line) >= min_words and line in seen_lines
                else line
            )
            seen_lines.add(line)
        original, removed = words_of(row[1]), set()
        for start in range(len(tokens) - window_size + 1):
            window = original[start : start + window_size]
            if window in seen_windows:
                removed.update(range(start, start + window_size))
            seen_windows.add(window)
        remaining_words[row] = tuple(
            word for n, word in enumerate(tokens) if word and n not in removed
        )
    return remaining_words


def test_remaining_words_match_brute_force_reference(spark):
    rng = random.Random(12)
    passages = [words(rng, rng.randint(3, 30)) for _ in range(12)]

    def make_fragment() -> str:
        tokens = (
            rng.choice(passages)[rng.randint(0, 1) :]
            if rng.random() < 0.5
            else words(rng, 4)
        )
        return rng.choice([str.upper, str.lower])(rng.choice([" ", ",  "]).join(tokens))

    rows = [
        (n, "".join(make_fragment() + rng.choice([" ", ".\n"]) for _ in range(7)))
        for n in range(50)
    ]
    rows += [(n, rows[9][1]) for n in range(100, 130)]
    rows += [(70, "again " * 12), (71, "tick tack tock " * 9)]
    rows += [
        (None, rows[0][1]),
        (60, None),
        (61, ""),
        rows[4],
        (62, random_text(rng, 30_000) * 2),
    ]
    settings = PassageSettings(min_words=5, window_words=11)
    result = remove_repeated_passages(documents(spark, rows), settings).collect()

    expected = brute_force_passage_dedup(rows, 5, 11)
    originals = dict(rows)
    actual = Counter((row.doc_id, words_of(row.text)) for row in result)
    assert actual == Counter((row[0], expected[row]) for row in rows)
    assert_input_columns_preserved(result)
    for row in result:
        text = originals[row.doc_id]
        for start, stop in reversed(row.removed_spans):
            text = text[:start] + text[stop:]
        assert row.text == text


def test_removes_mid_line_duplicate_of_fifty_words_but_keeps_shorter_one(spark):
    tokens = words(random.Random(13), 50)
    passage = " ".join(tokens)
    shorter = " ".join(tokens[1:])
    rows = [
        (1, f"First {passage} here"),
        (2, f"Then {passage}. Again"),
        (3, f"But {shorter} no"),
    ]
    result = remove_repeated_passages(documents(spark, rows)).select("doc_id", "text")
    assert dict(result.collect()) == dict(rows) | {2: "Then Again"}


def test_removes_entire_duplicate_passage_containing_long_line(spark):
    rng = random.Random(31)
    passage = "\n".join(random_text(rng, count) for count in (12, 5, 25, 4, 12))
    rows = [(1, passage), (2, passage), (3, f"Before {passage} after")]
    result = remove_repeated_passages(documents(spark, rows)).orderBy("doc_id")
    assert result.select("text", "removed_spans").collect() == [
        (passage, []),
        ("", [(0, len(passage))]),
        ("Before after", [(7, len(passage) + 8)]),
    ]


def test_anchors_are_sparse_and_unique_for_text_without_duplicates():
    rng = random.Random(28)
    units = Passages(
        "\n".join(random_text(rng, 10) for _ in range(300)), PassageSettings()
    ).units()
    anchors = [anchor for *_, unit_anchors in units for anchor in unit_anchors]
    assert 100 < len(anchors) == len(set(anchors)) < 300


def test_keeps_best_ranked_duplicate_paragraph(spark):
    rows = [
        (1, "Own.\n\nOne two\nthree\n \nEnd"),
        (2, "ONE, two three!"),
        (3, "one two three"),
    ]
    settings = PassageSettings(PARAGRAPH, min_words=3, window_words=None)
    rank = expr("CASE doc_id WHEN 2 THEN 'a' WHEN 3 THEN 'b' END")
    result = remove_repeated_passages(documents(spark, rows), settings, rank).orderBy(
        "doc_id"
    )
    assert result.select("text", "removed_spans").collect() == [
        ("Own.\n\nEnd", [(6, 22)]),
        ("ONE, two three!", []),
        ("", [(0, 13)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
