"""Tests for the line and passage dedup jobs on the sample corpus, and for broadcast pickling."""

import pickle
import subprocess
import sys
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from panelrank.llm import queries
from panelrank.llm.batches import _PickleByValue
from panelrank.llm.terms import KeyTable


@pytest.fixture(scope="module")
def texts(small_market) -> dict[int, str]:
    return (
        pd.read_parquet(f"{small_market}/documents.parquet")
        .set_index("doc_id")
        .text.to_dict()
    )


def count_long_lines(texts) -> Counter:
    return Counter(
        line for text in texts for line in text.split("\n") if len(line.split()) > 50
    )


def test_line_dedup_keeps_one_copy_of_each_long_line(spark, small_market, texts):
    result = queries.deduplicated_lines(spark, small_market).collect()
    before = count_long_lines(texts.values())
    after = count_long_lines(row.text for row in result)
    assert len(result) == len(texts) and before != after == Counter(set(before))
    for row in result:
        removed = {
            n for start, count in row.removed_runs for n in range(start, start + count)
        }
        kept_lines = [
            line
            for n, line in enumerate(texts[row.doc_id].split("\n"))
            if n not in removed
        ]
        assert (row.text, row.removed_lines) == ("\n".join(kept_lines), len(removed))


def test_passage_dedup_removes_duplicate_long_lines(spark, small_market, texts):
    result = queries.deduplicated_passages(spark, small_market).collect()
    assert len(result) == len(texts) and set(
        count_long_lines(row.text for row in result).values()
    ) == {1}
    for row in result:
        removed = {n for start, stop in row.removed_spans for n in range(start, stop)}
        kept_chars = [
            char for n, char in enumerate(texts[row.doc_id]) if n not in removed
        ]
        assert (row.text, row.removed_chars) == ("".join(kept_chars), len(removed))


def test_broadcast_value_unpickles_without_package_installed():
    payload = pickle.dumps(_PickleByValue(KeyTable.of(np.arange(3, dtype=np.uint64))))
    script = "import pickle, sys; sys.modules['panelrank'] = None; "
    script += "print(pickle.load(sys.stdin.buffer).size)"
    assert (
        int(subprocess.check_output([sys.executable, "-c", script], input=payload)) == 3
    )
