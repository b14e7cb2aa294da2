"""Test the suffix array and line deduplication against pure-Python reference implementations."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from panelrank.llm.line_dedup import remove_repeated_runs
from panelrank.llm.suffix_array import build_suffix_array
from panelrank.session import create_local_dataframe
from tests.llm.building import (
    assert_input_columns_preserved,
    to_multiset,
    documents,
    distinct_sorted_by_id,
)


def brute_force_line_dedup(
    rows: list[tuple], min_lines: int, min_chars: int, min_occurrences: int
) -> dict[tuple, str | None]:
    """Deduplicate lines by comparing the suffix starting at each line with every earlier suffix."""
    seen_suffixes, results = [], {}
    counts = Counter(line for _, text in set(rows) for line in (text or "").split("\n"))
    for row in distinct_sorted_by_id(rows):
        lines, removed = row[1].split("\n") if row[1] is not None else [], set()
        for n in range(len(lines)):
            run = max(
                (commonprefix([lines[n:], suffix]) for suffix in seen_suffixes),
                key=len,
                default=[],
            )
            if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                removed.update(range(n, n + len(run)))
            if (
                run
                and counts[lines[n]] >= min_occurrences
                and any(map(str.isalnum, lines[n]))
            ):
                removed.add(n)
            seen_suffixes.append(lines[n:])
        results[row] = row[1] and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
    return results


def test_suffix_array_order_and_lcp_match_brute_force(wide_spark):
    rng = random.Random(10)
    shared = rng.choices(range(3), k=11)
    sequences = [
        [*shared, 0, 1],
        [2, *shared, 1],
        [1] * 9,
        [0, 1, None, 0, 1, 2],
        [2],
        shared,
    ]
    rows = [
        (doc, position, symbol)
        for doc, symbols in enumerate(sequences)
        for position, symbol in enumerate(symbols)
        if symbol is not None
    ]
    symbols = create_local_dataframe(
        wide_spark, rows, "doc long, position int, symbol long"
    )
    result = build_suffix_array(symbols).orderBy("place").collect()

    def get_suffix(doc: int, position: int) -> list[int]:
        rest = [*sequences[doc][position:], None]
        return rest[: rest.index(None)]

    expected = sorted(
        (get_suffix(doc, position), doc, position) for doc, position, _ in rows
    )
    assert [(row.doc, row.position) for row in result] == [
        entry[1:] for entry in expected
    ]
    suffixes = [[], *(entry[0] for entry in expected)]
    assert [row.lcp for row in result] == [
        len(commonprefix(p)) for p in zip(suffixes, suffixes[1:])
    ]
    assert len({row.slice for row in result}) > 1


@pytest.mark.parametrize(
    "min_occurrences", [10, 10_000], ids=["boilerplate", "runs only"]
)
def test_line_dedup_matches_brute_force(wide_spark, min_occurrences):
    rng = random.Random(11)
    lines = ["", "}", "}", "ab", "cdé", "twelve chars", "a line that counts on its own"]

    def make_text(n_lines: int) -> str:
        return "\n".join(
            rng.choice([*lines, f"only {rng.random()}"]) for _ in range(n_lines)
        )

    rows = [(n, make_text(rng.randint(1, 8))) for n in range(0, 120, 2)]
    rows += [(n, rows[7][1]) for n in range(1, 60, 2)]
    rows += [(None, rows[3][1]), (200, None), (201, ""), rows[0], (202, "x\n" * 7)]
    rows += [(203, "long " * 400_000), (204, "long " * 400_000 + "\nown")]
    rng.shuffle(rows)

    result = remove_repeated_runs(
        documents(wide_spark, rows), 3, 14, min_occurrences
    ).collect()
    expected = brute_force_line_dedup(rows, 3, 14, min_occurrences)
    assert to_multiset(result, "doc_id", "text") == Counter(
        (row[0], expected[row]) for row in rows
    )
    assert_input_columns_preserved(result)
    runs = {row.doc_id: row.removed_runs for row in result}
    assert (runs[200], runs[202], runs[204]) == ([], [(1, 6)], [(0, 1)])


def test_removes_frequent_short_lines_unless_punctuation_only(spark):
    rows = [(n, f"All rights reserved.\nown {n}\n}}\nmore {n}\n") for n in range(10)]
    below_threshold = [(n, f"Thank you.\nown {n}") for n in range(10, 19)]
    result = remove_repeated_runs(
        documents(spark, rows + below_threshold * 2)
    ).collect()
    deduped = [(n, text.removeprefix("All rights reserved.\n")) for n, text in rows[1:]]
    assert to_multiset(result, "doc_id", "text") == Counter(
        [rows[0], *deduped, *below_threshold * 2]
    )


def test_short_line_removal_requires_minimum_document_fraction(spark):
    rows = [
        (n, f"own {n}" + "\nIt." * (n < 11) + "\nFooter." * (n > 5900))
        for n in range(6000)
    ]
    result = remove_repeated_runs(documents(spark, rows)).collect()
    line_counts = Counter(line for row in result for line in row.text.split("\n"))
    assert (line_counts["It."], line_counts["Footer."]) == (11, 1)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(documents(spark, [])).isEmpty()


def test_sorts_suffixes_that_need_multiple_ranking_rounds(spark):
    shared = random.Random(30).choices(range(2), k=150)
    sequences = [[*shared, 1], [*shared, 0], shared[:64], shared[:129], [0] * 70]
    rows = [
        (doc, *entry)
        for doc, sequence in enumerate(sequences)
        for entry in enumerate(sequence)
    ]
    symbols = create_local_dataframe(spark, rows, "doc long, position int, symbol long")
    result = build_suffix_array(symbols, max_lcp=140).orderBy("place").collect()
    suffixes = [sequences[row.doc][row.position :] for row in result]
    assert len(result) == len(rows) and suffixes == sorted(suffixes)
    expected = [
        min(len(commonprefix(pair)), 140) for pair in zip([[], *suffixes], suffixes)
    ]
    assert [row.lcp for row in result] == expected


def test_rejects_zero_min_lines(spark):
    with pytest.raises(ValueError, match="at least one line"):
        remove_repeated_runs(documents(spark, []), min_lines=0)
